import numpy as np
from pyspark.sql import functions as F

from riskloom.llm.mixing import mix_sources, rake, reachable_targets


def test_raking_meets_all_targets():
    tokens = np.random.default_rng(1).integers(1, 1000, 12).astype(float)
    groups = [np.arange(12) // 4, np.arange(12) % 4]
    shares = [np.array([0.5, 0.3, 0.2]), np.array([0.4, 0.3, 0.2, 0.1])]
    fitted = rake(tokens, groups, shares)
    for group, share in zip(groups, shares):
        assert np.allclose(np.bincount(group, fitted), share)


def test_drawn_tokens_meet_targets(spark):
    docs = spark.range(60_000).select(
        F.col("id").alias("doc_id"),
        F.when(F.col("id") % 3 == 0, "big").otherwise(F.concat(F.lit("s"), F.col("id") % 7)).alias("source"),
        F.when(F.col("id") % 10 < 7, "en").when(F.col("id") % 10 < 9, "de").alias("lang"),
        (F.col("id") % 50 + 1).alias("size"),
        F.lit("clash").alias("mix_chance"),
    )
    targets = {"source": {"big": 0.2, "*": 0.8}, "lang": {"en": 0.5, "de": 0.3, "*": 0.2}}
    got = mix_sources(docs, F.col("size"), targets, keep=0.3)
    total = got.agg(F.sum("size")).first()[0]
    assert abs(total / docs.agg(F.sum("size")).first()[0] - 0.3) < 0.01
    share = lambda c: got.where(c).agg(F.sum("size")).first()[0] / total
    assert abs(share("source = 'big'") - 0.2) < 0.02
    assert abs(share("lang = 'de'") - 0.3) < 0.02
    assert abs(share("lang is null") - 0.2) < 0.02
    assert got.exceptAll(mix_sources(docs.repartition(7), F.col("size"), targets, keep=0.3)).count() == 0


def test_odd_rows(spark):
    rows = [(1, None, None), (1, None, None), (None, "a", 5), (2, "a", -3)]
    df = spark.createDataFrame(rows, "doc_id long, source string, size int")
    assert mix_sources(df, F.col("size"), {"source": {"a": 1.0}}, keep=1.0).count() <= 4
    assert mix_sources(df.limit(0), F.col("size"), {"source": {"a": 1.0}}).count() == 0


def test_every_value_has_a_target_that_the_largest_sample_meets(spark):
    docs = spark.range(60_000).select(
        F.col("id").alias("doc_id"),
        F.when(F.col("id") % 3 == 0, "big").otherwise(F.concat(F.lit("s"), F.col("id") % 7)).alias("source"),
        F.when(F.col("id") % 3 == 0, "en").when(F.col("id") % 10 < 8, "de").when(F.col("id") % 10 < 9, "fr").alias("lang"),
        (F.col("id") % 50 + 1).alias("size"),
    )
    targets = reachable_targets(docs, F.col("size"), ["source", "lang"])
    assert set(targets["source"]) == {"*", "big", *(f"s{k}" for k in range(7))} and targets["lang"]["*"] > 0.05
    got = mix_sources(docs, F.col("size"), targets)
    total = got.agg(F.sum("size")).first()[0]
    for column, shares in targets.items():
        found = {r[0] or "*": r[1] / total for r in got.groupBy(column).agg(F.sum("size")).collect()}
        assert all(abs(found.get(value, 0) - share) < 0.01 for value, share in shares.items())
    assert 0.5 < total / docs.agg(F.sum("size")).first()[0] < 1


def test_targets_hold_when_more_is_asked_for_than_there_is(spark):
    docs = spark.range(20_000).select(F.col("id").alias("doc_id"), F.when(F.col("id") % 10 == 0, "rare").otherwise("big").alias("source"))
    got = mix_sources(docs, F.lit(1), {"source": {"rare": 0.5, "big": 0.5}}, keep=0.5)
    assert abs(got.where("source = 'rare'").count() / got.count() - 0.5) < 0.03
