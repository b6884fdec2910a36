"""How well risk scores predicted defaults.

Final scores are whole numbers from 5 to 95, so reports on them are computed from at most
91 rows per segment, whatever the number of loans. ``compare_models`` takes any
measure of risk and ranks the loans.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import DataFrame, Window, functions as F

from riskloom.functions.ranks import DEFAULT_RANK_SETTINGS, RankSettings, percent_ranks
from riskloom.operators.scoring import risk_band
from riskloom.session import materialize

SEGMENTS = (("all", "all"), ("band", "low"), ("band", "medium"), ("band", "high"), ("decision", "ACCEPT"), ("decision", "REJECT"))


def accuracy_by_segment(loans: DataFrame) -> DataFrame:
    """Loans, defaults, losses and AUC: over all loans, by risk band and by decision.

    ``loans`` has ``risk_score, decision, defaulted, loss``. The AUC is the share of
    pairs of a defaulted and a repaid loan in which the defaulted one scored higher,
    ties counting half; it is NULL without such pairs.
    """
    member = F.array(
        F.struct(F.lit("all").alias("segment"), F.lit("all").alias("value")),
        F.struct(F.lit("band").alias("segment"), risk_band(F.col("risk_score")).alias("value")),
        F.struct(F.lit("decision").alias("segment"), F.col("decision").alias("value")),
    )
    bad = F.col("defaulted").cast("bigint")
    by_score = (
        loans.select(F.explode(member).alias("s"), "risk_score", bad.alias("bad"), "loss")
        .groupBy("s.segment", "s.value", "risk_score")
        .agg(F.count(F.lit(1)).alias("loans"), F.sum("bad").alias("defaults"), F.sum("loss").alias("loss"))
    )
    below = Window.partitionBy("segment", "value").orderBy("risk_score").rowsBetween(Window.unboundedPreceding, -1)
    repaid = F.col("loans") - F.col("defaults")
    won = F.col("defaults") * (F.coalesce(F.sum(repaid).over(below), F.lit(0)) + repaid / 2)
    totals = by_score.withColumn("won", won).groupBy("segment", "value").agg(
        F.sum("loans").alias("loans"), F.sum("defaults").alias("defaults"), F.sum("loss").alias("loss"), F.sum("won").alias("won")
    )
    rows = loans.sparkSession.createDataFrame(list(SEGMENTS), "segment string, value string")
    n, d = F.coalesce("loans", F.lit(0)), F.coalesce("defaults", F.lit(0))
    pairs = d * (n - d)
    return rows.join(totals, ["segment", "value"], "left").select(
        "segment",
        "value",
        n.alias("loans"),
        d.alias("defaults"),
        F.when(n > 0, d / n).alias("default_rate"),
        F.coalesce("loss", F.lit(0)).cast("decimal(28,2)").alias("loss"),
        F.when(pairs > 0, F.col("won") / pairs).alias("auc"),
    )


def default_probabilities(loans: DataFrame) -> DataFrame:
    """Default probability per risk score, never falling as the score rises.

    Isotonic regression: of all such curves, the one with the least squared error over the loans
    ``risk_score, defaulted``. Only scores that occur are listed.
    """
    counts = loans.groupBy("risk_score").agg(F.count(F.lit(1)).alias("loans"), F.sum(F.col("defaulted").cast("bigint")).alias("defaults"))
    points = counts.withColumns(
        {"rate": F.col("defaults") / F.col("loans"), "weight": F.col("loans").cast("double"), "score": F.col("risk_score").cast("double")}
    ).persist()
    try:
        if points.isEmpty():
            fitted = points.withColumn("default_probability", F.lit(None).cast("double"))
        else:
            curve = IsotonicRegression(featuresCol="score", labelCol="rate", weightCol="weight", predictionCol="default_probability")
            fitted = curve.fit(points).transform(points)
        # at most one row per score
        rows = fitted.select("risk_score", "loans", "defaults", "default_probability").collect()
    finally:
        points.unpersist()
    return loans.sparkSession.createDataFrame(rows, "risk_score int, loans bigint, defaults bigint, default_probability double")


def acceptance_by_group(people: DataFrame) -> DataFrame:
    """Acceptance, mean score and impact ratio by gender and by age group.

    ``people`` has ``gender, current_age, risk_score, decision``. The impact ratio compares a
    group's share of accepted users with the largest share of a known group; a low one
    shows a group that the model disadvantages.
    """
    gender, age = F.lower(F.trim("gender")), F.col("current_age")
    age_group = F.when(age < 30, "under_30").when(age <= 60, "30_to_60").when(age > 60, "over_60").otherwise("unknown")
    member = F.array(
        F.struct(F.lit("gender").alias("attribute"), F.when(gender != "", gender).otherwise("unknown").alias("group_name")),
        F.struct(F.lit("age").alias("attribute"), age_group.alias("group_name")),
    )
    groups = people.select(F.explode(member).alias("m"), "risk_score", "decision").groupBy("m.attribute", "m.group_name").agg(
        F.count(F.lit(1)).alias("users"), F.count_if(F.col("decision") == "ACCEPT").alias("accepted"), F.avg("risk_score").alias("mean_risk_score")
    )
    share = F.col("accepted") / F.col("users")
    best = F.max(F.when(F.col("group_name") != "unknown", share)).over(Window.partitionBy("attribute"))
    return groups.withColumn("best", best).select(
        "attribute", "group_name", "users", "accepted", share.alias("accept_share"), "mean_risk_score",
        F.when(F.col("best") > 0, share / F.col("best")).alias("impact_ratio"),
    )


def compare_models(loans: DataFrame, models: Sequence[str], settings: RankSettings = DEFAULT_RANK_SETTINGS) -> DataFrame:
    """How well each model's risk tells defaulted from repaid loans, and its lead over the first model.

    ``loans`` has ``request_id, defaulted`` and one column per model, higher meaning riskier.
    A loan's placement is the share of loans with the other outcome that it is on the right side of,
    ties counting half. The AUC is the mean placement of defaulted loans; ``gain_error``, the
    standard error of the gain, allows for both models judging the same loans. Always one row per model.
    """
    rounded = loans.select("request_id", "defaulted", *[F.round(F.col(m).cast("double"), 9).alias(m) for m in models])
    rounded = materialize(rounded, "compared-loans")
    n, bad = rounded.agg(F.count(F.lit(1)), F.count_if("defaulted")).first()
    named = loans.sparkSession.createDataFrame([(i, m) for i, m in enumerate(models)], "position int, model string")
    if not 0 < bad < n:
        empty = [F.lit(None).cast("double").alias(c) for c in ("auc", "gain", "gain_error")]
        return named.select("model", F.lit(n).cast("bigint").alias("loans"), F.lit(bad).cast("bigint").alias("defaults"), *empty)

    among = lambda names, by: percent_ranks(rounded, ["request_id"], models, by, names, settings)
    ranks = among([f"all_{m}" for m in models], []).join(among([f"own_{m}" for m in models], ["defaulted"]), "request_id")
    own = F.when(F.col("defaulted"), bad).otherwise(n - bad)
    passed = lambda m: (F.col(f"all_{m}") * n - F.col(f"own_{m}") * own) / (n - own)
    placement = {m: F.when(F.col("defaulted"), passed(m)).otherwise(1 - passed(m)) for m in models}
    placed = ranks.select("defaulted", *[placement[m].alias(m) for m in models])
    each = F.array(*[F.struct(F.lit(m).alias("model"), F.col(m).alias("at"), (F.col(m) - F.col(models[0])).alias("lead")) for m in models])
    rows = placed.select("defaulted", F.explode(each).alias("s"))
    of = lambda outcome, value: F.when(F.col("defaulted") == outcome, F.col(f"s.{value}"))
    totals = rows.groupBy("s.model").agg(
        F.avg(of(True, "at")).alias("auc"),
        F.avg(of(True, "lead")).alias("gain"),
        F.sqrt(F.var_samp(of(True, "lead")) / bad + F.var_samp(of(False, "lead")) / (n - bad)).alias("gain_error"),
    )
    counts = [F.lit(n).cast("bigint").alias("loans"), F.lit(bad).cast("bigint").alias("defaults")]
    return named.join(totals, "model", "left").select("model", *counts, "auc", "gain", "gain_error")
