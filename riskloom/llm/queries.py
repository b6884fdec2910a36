"""Jobs of the training-data operators, each over a whole table of one folder."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from riskloom.llm.bpe import decode, encode, read_ranks
from riskloom.llm.chat import format_chats, read_turns, trained_text
from riskloom.llm.lexical import ranked_search
from riskloom.llm.lines import drop_common_lines, landed_batches
from riskloom.llm.mixing import mix_sources, reachable_targets
from riskloom.llm.perplexity import judge_quality
from riskloom.llm.pii import pseudonymise_column
from riskloom.llm.quality import fit_quality, score_quality
from riskloom.llm.topk import top_k_search
from riskloom.llm.toxicity import fit_toxicity, score_toxicity


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five best matches of every fiftieth embedding among all others."""
    vectors = _table(spark, data_dir, "embeddings")
    return top_k_search(vectors, vectors.where(F.col("vec_id") % 50 == 0), k=5, scale=256)


def chat_digests(conversations: DataFrame) -> DataFrame:
    """Format conversations for training and read turns and trained text back.

    Digests are SHA-256: of role and text lines for the turns, and of the text
    that a model would learn from.
    """
    chats = format_chats(conversations).withColumns(
        {"_turns": read_turns(F.col("formatted")), "_loss": trained_text(F.col("formatted"), F.col("loss_spans"))}
    )
    lines = F.transform("_turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    return chats.select(
        "conv_id",
        F.size("_turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(lines, ""), 256).alias("turns_sha256"),
        F.length("_loss").cast("long").alias("loss_chars"),
        F.sha2("_loss", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
        "formatted",
        "loss_spans",
    )


def token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode every document, decode it again, and return digests of both.

    Reads the rank file ``byte_bpe_multi_50k.tiktoken`` in ``TOKENIZER_DIR``.
    """
    ranks = read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))
    encoded = encode(_table(spark, data_dir, "documents").select("doc_id", "text"), ranks)
    return decode(encoded.drop("text"), ranks).select(
        "doc_id",
        F.expr("length(token_ids) div 4").cast("long").alias("n_tokens"),
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def _outside_fold(fold: int) -> Column:
    """Rows that a model may learn from: all but one fifth of the documents."""
    return F.crc32(F.col("doc_id").cast("string")) % 5 != fold


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of every document, from its text, its source and its language section there."""
    docs, labels = _table(spark, data_dir, "documents"), _table(spark, data_dir, "labels")
    return classify(docs, labels).select(
        "doc_id", "source", "lang", "evidence", "site_quality", "section_quality", "quality_score", F.col("good").alias("kept")
    )


def classify(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``docs`` with quality columns, from a classifier fitted on ``labels``."""
    model = fit_quality(docs, labels)
    return score_quality(docs, model, site=F.col("source"), section=F.col("lang"))


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document, learned from labels outside one held-out fifth."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "text")
    labels = _table(spark, data_dir, "labels").select("doc_id", "toxic").where(_outside_fold(0))
    model = fit_toxicity(docs, labels)
    return score_toxicity(docs, model).select(
        "doc_id",
        (~_outside_fold(0)).alias("held_out"),
        F.col("toxicity").alias("score"),
        (F.col("toxicity") >= 0.5).cast("int").alias("predicted"),
    )


def pseudonymised_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with its personal data replaced by pseudonyms."""
    return pseudonymise(_table(spark, data_dir, "documents"))


def pseudonymise(docs: DataFrame) -> DataFrame:
    """Pseudonyms under the key in the environment variable ``PSEUDONYM_KEY``.

    Without that variable, they are only as secret as this source file.
    """
    return pseudonymise_column(docs, os.environ.get("PSEUDONYM_KEY", "not secret"))


def with_topic(docs: DataFrame) -> DataFrame:
    """Add a coarse topic, the kind of writing: table, list or prose."""
    lines = F.regexp_count("text", F.lit("\n")) + 1
    topic = F.when(F.regexp_count("text", F.lit(r"\|")) >= 2 * lines, "table").when(F.length("text") < 30 * lines, "list").otherwise("prose")
    return docs.withColumn("topic", topic)


def mixed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """A sample of the documents in which rare sources, languages and topics have a larger share."""
    return draw_mix(_table(spark, data_dir, "documents")).drop("text")


def draw_mix(docs: DataFrame) -> DataFrame:
    """The largest sample of ``docs`` that meets a target for every source, language and topic.

    Four bytes count as one token.
    """
    docs, tokens = with_topic(docs), F.ceil(F.octet_length("text") / 4)
    return mix_sources(docs, tokens, reachable_targets(docs, tokens, ["source", "lang", "topic"]))


def rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Text statistics, perplexity and the verdict of the quality rules for every document."""
    return judge_quality(_table(spark, data_dir, "documents").select("doc_id", "text", "lang")).drop("text", "lang")


def documents_without_common_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Line counts and a digest of every document without the lines that ten or more documents share.

    The table's files are added in up to six batches, as if they had landed one after another.
    """
    docs = _table(spark, data_dir, "documents")
    kept = drop_common_lines(landed_batches(docs, 6), docs.select("doc_id", "text"), min_docs=10)
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


def best_documents_per_item(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten documents that match each benchmark item best, to find where a benchmark has leaked."""
    return ranked_search(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"), k=10)
