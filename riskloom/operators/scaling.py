"""Standardisation of the model columns with train-cohort moments."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, functions as F


def fit_scaler(features: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Mean and population standard deviation of each column, NULLs ignored.

    A constant (or all-NULL) column gets scale 1. One aggregate job; the
    result has one row per column, ``(position, feature, mean, scale)``.
    """
    aggs = []
    for i, c in enumerate(columns):
        x = F.col(c).cast("double")
        aggs += [F.avg(x).alias(f"m{i}"), F.stddev_pop(x).alias(f"s{i}")]
    row = features.agg(*aggs).first()
    rows = []
    for i, c in enumerate(columns):
        mean, sd = row[f"m{i}"], row[f"s{i}"]
        rows.append((i, c, mean, 1.0 if sd is None or sd == 0 else float(sd)))
    return features.sparkSession.createDataFrame(rows, "position int, feature string, mean double, scale double")


def scaler_params(scaler: DataFrame) -> list[tuple[int, str, float | None, float]]:
    """The scaler rows in position order (bounded by the number of columns)."""
    return [(r["position"], r["feature"], r["mean"], r["scale"]) for r in scaler.orderBy("position").collect()]


def scale_columns(features: DataFrame, scaler: DataFrame, keep: Sequence[str] = ("client_id",)) -> DataFrame:
    """``(x - mean) / scale`` per column; a NULL input (no cluster) scales to 0."""
    params = scaler_params(scaler)
    cols = []
    for _, name, mean, scale in params:
        m = 0.0 if mean is None else float(mean)
        z = (F.col(name).cast("double") - F.lit(m)) / F.lit(float(scale))
        cols.append(F.coalesce(z, F.lit(0.0)).alias(name))
    return features.select(*keep, *cols)
