"""One pass of ingestion yields the clean table and the quarantine side table."""

import tempfile

from riskloom.plans import ingest_jobs
from riskloom.sources.raw import read_transactions


def test_every_raw_row_is_clean_or_quarantined_once(spark, data_root):
    d = f"{data_root}/odd"
    out = tempfile.mkdtemp(prefix="riskloom-ingest-")
    clean = ingest_jobs.ingest_transactions(spark, d, out)
    side = ingest_jobs.quarantined_transactions(spark, d, out)
    raw = read_transactions(spark, d)
    assert clean.count() + side.count() == raw.count()
    assert side.count() > 0 and {r.quarantine_reason for r in side.collect()} == {"invalid_date"}
    # Quarantined rows are the raw rows unchanged.
    assert side.drop("quarantine_reason").exceptAll(raw).count() == 0
