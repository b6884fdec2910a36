"""Document quality by hierarchical empirical Bayes.

A logistic classifier reads each document's surface features. Its evidence is
then weighed against where the document comes from: every site, and every
section of a site, gets a posterior quality from the evidence of its own
documents. Sites with few documents are shrunk toward the global rate, and
sections toward their site. How strongly follows from how much sites really
differ, estimated from the same grouped sums.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F
from pyspark.sql import types as T

from riskloom.llm.samples import labelled_hashes, sampled_texts
from riskloom.llm.words import slices, text_bytes, windows, word_table
from riskloom.session import materialize

_KINDS = {
    "upper": range(65, 91),
    "digit": range(48, 58),
    "mark": [b for b in b"#$%&*<>{}[]=~^_/\\@"],
    "bar": b"|",
    "shout": b"!?",
    "stop": b".,;:",
    "line": b"\n",
    "other": range(128, 256),
}
_BYTE_KIND = np.zeros(256, dtype=np.int64)
for _k, _bytes in enumerate(_KINDS.values()):
    _BYTE_KIND[list(_bytes)] = _k + 1


def surface_features(texts: pa.Array) -> np.ndarray:
    """Shares of character kinds, word lengths and repetition, one row per text."""
    data, bounds = text_bytes(texts)
    n = len(bounds) - 1
    rows = np.repeat(np.arange(n), np.diff(bounds))
    kinds = np.bincount(rows * 9 + _BYTE_KIND[data], minlength=n * 9).reshape(n, 9)
    words = word_table(data, bounds)
    count = words.counts
    owner = words.rows
    length = np.bincount(owner, words.ends - words.starts, n)

    def repeated(keys: np.ndarray, of: np.ndarray) -> np.ndarray:
        order = np.lexsort((keys, of))
        keys, of = keys[order], of[order]
        same = (keys[1:] == keys[:-1]) & (of[1:] == of[:-1])
        return np.bincount(of[1:][same], minlength=n)

    pairs = windows(words.hashes, 3)
    inside = owner[: len(pairs)] == owner[2:] if len(pairs) else np.empty(0, bool)
    triples = repeated(pairs[inside], owner[: len(pairs)][inside])
    follows = np.bincount(owner[1:][(words.hashes[1:] == words.hashes[:-1]) & (owner[1:] == owner[:-1])], minlength=n)
    size = np.maximum(np.diff(bounds), 1)[:, None]
    per_word = np.stack([length, repeated(words.hashes, owner), triples, follows], axis=1) / np.maximum(count, 1)[:, None]
    per_word[:, 0] /= 10
    return np.concatenate([np.sqrt(kinds[:, 1:] / size), per_word, np.log1p(count)[:, None] / 10, (count == 0)[:, None]], axis=1)


@dataclass(frozen=True)
class QualityModel:
    """Logistic weights over standardised surface features and their squares."""

    mean: np.ndarray
    scale: np.ndarray
    weights: np.ndarray
    rate: float

    def inputs(self, features: np.ndarray) -> np.ndarray:
        z = np.clip((features - self.mean) / self.scale, -8, 8)
        return np.concatenate([z, z**2 / 4, np.ones((len(z), 1))], axis=1)

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.inputs(surface_features(texts)) @ self.weights, -12, 12)))


def fit_quality(
    docs: DataFrame, labels: DataFrame | None = None, text_col: str = "text", label_col: str = "quality", id_col: str = "doc_id", max_texts: int = 20_000, seed: int = 5
) -> QualityModel:
    """Fit on about ``max_texts`` distinct labelled texts, drawn by a hash of the text.

    ``labels`` holds the labels by ``id_col``; without it, they are a column of ``docs``.
    Only features reach the driver, never texts. Rows with a null label teach
    nothing; without labels every text has quality 1.
    """
    docs = docs.withColumn(text_col, F.coalesce(text_col, F.lit("")))
    rows = labelled_hashes(docs, labels, (F.col(label_col) > 0).cast("double"), id_col, text_col)
    total = rows.select("hash", "label").distinct().count()
    share = min(1.0, max_texts / max(total, 1))
    chosen = rows.where(F.pmod(F.xxhash64(F.lit(seed), "hash"), F.lit(1_000_000)) < int(share * 1_000_000))
    chosen = chosen.groupBy("hash", "label").agg(F.min("id").alias("id")).limit(2 * max_texts)
    drawn = sampled_texts(docs, chosen, id_col, text_col)

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                values = [*surface_features(part.column("text"))]
                yield pa.RecordBatch.from_arrays([part.column("label"), pa.array(values, pa.list_(pa.float64()))], ["label", "x"])

    sample = drawn.mapInArrow(features, "label double, x array<double>").toArrow()
    wide = len(surface_features(pa.array([""]))[0])
    if not sample.num_rows:
        return QualityModel(np.zeros(wide), np.ones(wide), np.append(np.zeros(2 * wide), 12.0), 1.0)
    x = np.array(sample["x"].to_pylist())
    y = sample["label"].to_numpy()
    model = QualityModel(x.mean(axis=0), x.std(axis=0) + 1e-3, np.zeros(2 * wide + 1), float(np.clip(y.mean(), 1e-3, 1 - 1e-3)))
    z, weights = model.inputs(x), np.zeros(2 * wide + 1)
    for _ in range(25):  # Newton steps of a ridged logistic regression
        chance = 1 / (1 + np.exp(-np.clip(z @ weights, -30, 30)))
        bend = (z * (chance * (1 - chance))[:, None]).T @ z + np.eye(len(weights))
        weights = weights - np.linalg.solve(bend, z.T @ (chance - y) + weights)
    return QualityModel(model.mean, model.scale, weights, model.rate)


def _with_evidence(df: DataFrame, model: QualityModel, text_col: str, into: str) -> DataFrame:
    schema = T.StructType([*df.schema.fields, T.StructField(into, T.DoubleType())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, text_col):
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(model.probabilities(part.column(text_col)))], [*part.schema.names, into])

    return df.mapInArrow(run, schema)


def _strength(groups: DataFrame, prior: Column) -> float:
    """How many documents the prior is worth, by the method of moments.

    The spread of group means beyond what sampling explains is real difference
    between groups; the less there is, the stronger the prior.
    """
    mean = F.col("good") / F.col("n")
    row = groups.where("n > 1").agg(
        F.sum("n").alias("n"), F.sum(F.col("n") * (mean - prior) ** 2).alias("between"),
        F.sum(F.col("squares") - F.col("n") * mean**2).alias("within"), F.count(F.lit(1)).alias("groups"),
    ).first()
    if not row["n"]:
        return 1e6
    noise = max(row["within"] / max(row["n"] - row["groups"], 1), 1e-9)
    real = (row["between"] - noise * row["groups"]) / row["n"]
    return float(np.clip(noise / max(real, 1e-12), 1.0, 1e6))


def site_posteriors(evidence: DataFrame, rate: float) -> DataFrame:
    """Posterior quality per ``site`` and ``section`` from documents' ``evidence``.

    Both sums are grouped with partial aggregation, so a site with a third of
    all documents is a few rows per task.
    """
    sums = [F.sum("n").alias("n"), F.sum("good").alias("good"), F.sum("squares").alias("squares")]
    sections = materialize(
        evidence.groupBy("site", "section").agg(
            F.count(F.lit(1)).alias("n"), F.sum("evidence").alias("good"), F.sum(F.col("evidence") ** 2).alias("squares")
        ),
        "site-sections",
    )
    sites = sections.groupBy("site").agg(*sums)
    whole = sites.agg(*sums).first()
    overall = whole["good"] / whole["n"] if whole["n"] else rate
    worth = _strength(sites, F.lit(overall))
    sites = sites.select(F.col("site").alias("of"), ((F.col("good") + worth * overall) / (F.col("n") + worth)).alias("site_quality"))
    joined = sections.join(sites, F.col("site").eqNullSafe(F.col("of"))).drop("of")
    worth = _strength(joined, F.col("site_quality"))
    quality = (F.col("good") + worth * F.col("site_quality")) / (F.col("n") + worth)
    return joined.select("site", "section", "site_quality", quality.alias("section_quality"), F.lit(overall).alias("overall"))


def score_quality(
    docs: DataFrame, model: QualityModel, site: Column, section: Column, text_col: str = "text", threshold: float = 0.5
) -> DataFrame:
    """Add ``evidence``, ``site_quality``, ``section_quality``, ``quality_score`` and ``good`` to every document.

    ``quality_score`` is the classifier's odds times the section's odds against
    the overall rate; ``good`` holds from ``threshold`` on. Null sites or
    sections are a group of their own, null texts are empty ones, repeated
    rows count each time, and an empty table gives no rows. Columns of these
    names are replaced, all others stay. The site table is joined from its
    written form, so Spark broadcasts it only while it is small.
    """
    made = ["evidence", "site_quality", "section_quality", "quality_score", "good"]
    docs = docs.drop(*made)
    place = {"_site": F.coalesce(site.cast("string"), F.lit("\0")), "_section": F.coalesce(section.cast("string"), F.lit("\0"))}
    slim = _with_evidence(docs.withColumns(place).select("_site", "_section", text_col), model, text_col, "evidence")
    found = site_posteriors(slim.select(F.col("_site").alias("site"), F.col("_section").alias("section"), "evidence"), model.rate)
    found = materialize(found.withColumnsRenamed({"site": "_site", "section": "_section"}), "site-posteriors")
    odds = lambda p: F.log(p / (1 - p))
    within = lambda c: F.least(F.greatest(F.col(c), F.lit(1e-6)), F.lit(1 - 1e-6))
    joined = _with_evidence(docs.withColumns(place), model, text_col, "evidence").join(found, ["_site", "_section"], "left")
    total = odds(within("evidence")) + odds(within("section_quality")) - odds(within("overall"))
    return joined.withColumn("quality_score", 1 / (1 + F.exp(-total))).withColumn("good", F.col("quality_score") >= threshold).drop(
        "_site", "_section", "overall"
    )
