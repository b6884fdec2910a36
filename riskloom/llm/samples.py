"""Bounded samples of labelled texts, drawn without moving any other text.

Labels meet hashes of the texts, never the texts. Copies count once, so a group of
copies can't fill a sample. Only the sampled texts are then read.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from riskloom.session import materialize


def labelled_hashes(docs: DataFrame, labels: DataFrame | None, label: Column, id_col: str, text_col: str) -> DataFrame:
    """``id, hash, chars, label`` of every document with a label that isn't null.

    ``labels`` holds the labels by ``id_col``; without it, they are columns of ``docs``.
    """
    about = [F.col(id_col).alias("id"), F.xxhash64(text_col).alias("hash"), F.length(text_col).alias("chars")]
    if labels is None:
        found = docs.select(*about, label.alias("label"))
    else:
        found = docs.select(*about).join(labels.select(F.col(id_col).alias("id"), label.alias("label")), "id")
    return materialize(found.where("label IS NOT NULL"), "labelled-hashes")


def sampled_texts(docs: DataFrame, chosen: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """The texts of the documents ``id, hash, ...`` in ``chosen``, a sample small enough for every task."""
    texts = docs.select(F.col(id_col).alias("id"), F.xxhash64(text_col).alias("hash"), F.col(text_col).alias("text"))
    return texts.join(F.broadcast(chosen), ["id", "hash"]).drop("id", "hash").distinct()
