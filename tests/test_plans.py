"""Physical-plan properties that matter at scale."""

import contextlib
import io
import re

import pytest

from riskloom.operators.activity import daily_activity
from riskloom.plans import feature_jobs
from riskloom.plans.inputs import load_inputs

PYTHON_NODES = r"ArrowEvalPython|BatchEvalPython|MapInPandas|FlatMapGroupsInPandas|PythonUDF"


def _plan(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


@pytest.fixture(scope="module")
def data_dir(data_root):
    return f"{data_root}/sf0.001"


@pytest.mark.parametrize(
    "query",
    [
        feature_jobs.behavioral_features_one_cohort,
        feature_jobs.income_debt_percentile_ranks,
        feature_jobs.transaction_gaps,
        feature_jobs.monthly_spend,
    ],
)
def test_feature_path_stays_in_the_jvm_and_spread(spark, data_dir, query):
    plan = _plan(query(spark, data_dir))
    assert not re.search(PYTHON_NODES, plan)
    assert "SinglePartition" not in plan


def test_day_summary_reads_only_what_it_needs_and_combines_map_side(spark, data_dir):
    plan = _plan(daily_activity(load_inputs(spark, data_dir).transactions))
    schema = re.search(r"ReadSchema: struct<([^>]*)>", plan).group(1)
    for unused in ("errors", "merchant_city", "zip", "use_chip", "card_id"):
        assert unused not in schema
    # A partial aggregate runs before the exchange (map-side combine).
    assert plan.count("HashAggregate") >= 2
