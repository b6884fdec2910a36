"""riskloom: behavioural credit-risk scoring as Spark jobs.

Raw card transactions and card-holder records go in; explainable, rule-adjusted
risk scores and accept/reject decisions come out. Every step is a DataFrame
operator over whole tables:

- ``sources``   read and validate raw tables, write clean tables and model tables
- ``functions`` column expressions (money and time parsing, whole days) and the
                distributed exact rank / quantile machinery
- ``operators`` features, cohort split, clustering, scaling, isolation forest,
                tree Shapley attributions, scoring and monitoring reports
- ``plans``     the batch jobs that chain operators and persist their outputs
- ``streaming`` Structured Streaming versions of ingestion and running totals
"""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Python workers may not have this package on their path: functions that run
# inside tasks (tree kernels, sketch summaries) are shipped by value.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
