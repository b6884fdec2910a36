"""Preparation of a training corpus from raw documents, stage by stage.

Each stage takes ``(spark, docs, data_dir)``, with the documents that its
predecessor kept, and returns a table that is written and read again before the
next stage. All stages but the last return the columns of ``docs``. A null text counts
as an empty one, null sources and languages are groups of their own, and an empty table
gives an empty one.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, functions as F

from riskloom.llm import queries
from riskloom.llm.bpe import encode, read_ranks
from riskloom.llm.jaccard import near_duplicate_components
from riskloom.session import materialize


def keep_good_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that the quality classifier rejects.

    Equal rows are kept or dropped together. Without labels nothing teaches the classifier to reject.
    """
    labels = spark.read.parquet(f"{data_dir.rstrip('/')}/labels.parquet")
    return queries.classify(docs, labels).where("good").select(docs.columns)


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the document with the smallest id of every group of near duplicates.

    Documents without words are no duplicates and all stay, as do rows that repeat the smallest id.
    """
    groups = near_duplicate_components(docs)
    dropped = materialize(groups.where("doc_id <> component_id").select("doc_id"), "near-duplicates")
    return docs.join(dropped, "doc_id", "left_anti").select(docs.columns)


def replace_personal_data(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace personal data in the texts by pseudonyms, equal values by equal ones. All rows stay."""
    changed = queries.pseudonymise(docs)
    return changed.withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def draw_target_mix(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Sample documents so that sources, languages and topics meet their target shares.

    The sample is the largest that meets them. Equal rows are drawn or left out together.
    """
    return queries.draw_mix(docs).select(docs.columns)


def tokenise(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of every remaining text, packed, instead of the text. All rows stay."""
    ranks = read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))
    encoded = encode(docs, ranks).drop("text")
    return encoded.withColumn("n_tokens", F.expr("length(token_ids) div 4").cast("long"))


STAGES = [
    ("quality classifier", keep_good_documents),
    ("near duplicates", keep_one_of_near_duplicates),
    ("personal data", replace_personal_data),
    ("source mix", draw_target_mix),
    ("tokens", tokenise),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents table of ``data_dir``."""
    docs = spark.read.parquet(f"{data_dir.rstrip('/')}/documents.parquet")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
