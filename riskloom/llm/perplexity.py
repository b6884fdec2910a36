"""Quality rules: text statistics and bands of n-gram perplexity per language.

Spark counts the trigrams of bytes in all documents of a language, so case,
symbols and every script show. A modified Kneser-Ney model turns the counts into
smoothed probabilities. Models of the languages with most documents are sent to
all tasks. Texts in any other language meet their model in a shuffle, so the
number of languages isn't limited. Documents whose perplexity lies outside their
language's usual band are rejected: above it is noise, below it is boilerplate.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import lru_cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F
from pyspark.sql import types as T

from riskloom.llm.words import IS_SPACE, slices, sums, text_bytes, windows, word_table
from riskloom.session import materialize

REPEATED_WINDOW = 8
#: Languages whose models are sent to all tasks; the others' are shuffled.
SENT_LANGUAGES = 31
#: Documents of a language that is not sent are read by one task for each so many.
DOCS_PER_TASK = 100_000
#: Trigrams a task holds before it hands its counts on.
HELD_TRIGRAMS = 1 << 21
#: Least width of a band below and above the quartiles, in nats per byte.
SLACK = (0.25, 1.2)
_SYMBOL = np.zeros(256, dtype=bool)
_SYMBOL[list(b"#*$%&|<>")] = True


def text_statistics(texts: pa.Array) -> dict[str, np.ndarray]:
    """Counts of words, characters in words, symbols, repeated lines and words in repeated passages."""
    data, bounds = text_bytes(texts)
    words = word_table(data, bounds, fold_case=False)
    n = len(words.hashes)
    owner = words.rows
    keys = windows(words.hashes, REPEATED_WINDOW)
    inside = np.flatnonzero(owner[: len(keys)] == owner[n - len(keys) :]) if len(keys) else np.empty(0, np.int64)
    order = inside[np.lexsort((keys[inside], owner[inside]))]
    same = (keys[order][1:] == keys[order][:-1]) & (owner[order][1:] == owner[order][:-1])
    repeated = np.zeros(len(order), dtype=bool)
    repeated[1:] |= same
    repeated[:-1] |= same
    edges = np.zeros(n + REPEATED_WINDOW + 1, dtype=np.int64)
    edges[order[repeated]] += 1
    edges[order[repeated] + REPEATED_WINDOW] -= 1
    covered = np.cumsum(edges)[:n] > 0

    def repeated_lines(text: str | None) -> int:
        lines = (text or "").split("\n")
        if len(lines) == len(set(lines)):
            return 0
        lines = [line for line in lines if line.strip(" \t\n\v\f\r")]
        return len(lines) - len(set(lines))

    return {
        "n_words": words.counts.astype(np.int64),
        "word_chars": sums(((data & 0xC0) != 0x80) & ~IS_SPACE[data], bounds),
        "n_symbols": sums(_SYMBOL[data], bounds),
        "n_dup_lines": np.array([repeated_lines(t) for t in texts.to_pylist()], dtype=np.int64),
        "n_repeat_words": sums(covered, words.first),
    }


def _trigrams(data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Code of the trigram that ends at each byte, as if two spaces came before every text."""
    starts = bounds[:-1][bounds[:-1] < bounds[1:]]
    codes = data.astype(np.int32)
    before = codes
    for shift in (8, 16):
        before = np.concatenate([before[:1], before[:-1]])
        before[starts] = 32
        codes = codes | before << shift
    return codes


@dataclass(frozen=True)
class LanguageModel:
    """Log probabilities of seen trigrams, and what stands in for the others."""

    codes: np.ndarray  # seen trigrams, sorted
    logs: np.ndarray  # their log probabilities
    contexts: np.ndarray  # pairs of bytes that begin a seen trigram, sorted
    backoffs: np.ndarray  # their log back-off weights
    pairs: np.ndarray  # 256 x 256: log probability of a byte after one byte

    def log_probabilities(self) -> tuple[np.ndarray, np.ndarray]:
        """Natural log probabilities of every byte, in rows, and the row of each pair of bytes before it.

        Pairs that begin no seen trigram share the row of their last byte.
        """
        seen = self.pairs[self.contexts & 255] + self.backoffs[:, None]
        seen[np.searchsorted(self.contexts, self.codes >> 8), self.codes & 255] = self.logs
        rows = len(self.contexts) + (np.arange(1 << 16) & 255)
        rows[self.contexts] = np.arange(len(self.contexts))
        return np.concatenate([seen, self.pairs]).astype(np.float32), rows


def _discounts(counts: np.ndarray) -> np.ndarray:
    """Modified Kneser-Ney discounts for counts of 0, 1, 2, and 3 or more."""
    n = [max(1, int((counts == k).sum())) for k in range(1, 5)]
    y = n[0] / (n[0] + 2 * n[1])
    return np.array([0.0, *(np.clip(k - (k + 1) * y * n[k] / n[k - 1], 0.05, k - 0.05) for k in (1, 2, 3))])


def kneser_ney(codes: np.ndarray, counts: np.ndarray) -> LanguageModel:
    """Interpolated modified Kneser-Ney over distinct trigram codes and their counts."""
    order = np.argsort(codes)
    codes, counts = codes[order], counts[order]

    def level(codes, counts, lower):
        """Probabilities of n-grams and their contexts' back-off weights."""
        discounts = _discounts(counts)[np.minimum(counts, 3)]
        contexts, owner = np.unique(codes >> 8, return_inverse=True)
        total = np.bincount(owner, counts)
        left = np.bincount(owner, discounts) / total
        return (counts - discounts) / total[owner] + left[owner] * lower, contexts, left

    ends, before = np.unique(codes & 65535, return_counts=True)
    single = np.bincount(ends & 255, minlength=256) + 0.1
    single /= single.sum()
    pair, starts, left = level(ends, before, single[ends & 255])
    pairs = np.tile(single, (256, 1))
    pairs[starts] *= left[:, None]
    pairs[ends >> 8, ends & 255] = pair
    triple, contexts, left = level(codes, counts, pairs[codes >> 8 & 255, codes & 255])
    return LanguageModel(codes, np.log(triple), contexts, np.log(left), np.log(pairs))


def _added(codes: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct codes and the sums of their counts."""
    order = np.argsort(codes, kind="stable")
    codes, counts = codes[order], counts[order]
    first = np.flatnonzero(np.diff(codes, prepend=-1))
    return codes[first], np.add.reduceat(counts, first) if len(first) else counts


def _count_trigrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    totals: dict[str, tuple[np.ndarray, np.ndarray]] = {}

    def counted() -> Iterator[pa.RecordBatch]:
        for lang, (codes, counts) in totals.items():
            yield pa.RecordBatch.from_arrays([pa.array([lang] * len(codes), pa.string()), pa.array(codes), pa.array(counts)], ["_lang", "_code", "_n"])
        totals.clear()

    for batch in batches:
        for part in slices(batch, "text"):
            langs = np.array(part.column("_lang").to_pylist(), dtype=object)
            for lang in set(langs):
                data, bounds = text_bytes(part.column("text").filter(pa.array(langs == lang)))
                plain = (100 * sums(_SYMBOL[data], bounds) <= np.diff(bounds)) & (4 * sums((data >= 65) & (data <= 90), bounds) <= np.diff(bounds))
                found = np.unique(_trigrams(data, bounds)[np.repeat(plain, np.diff(bounds))], return_counts=True)
                totals[lang] = _added(*map(np.concatenate, zip(totals[lang], found))) if lang in totals else found
            if sum(len(codes) for codes, _ in totals.values()) > HELD_TRIGRAMS:
                yield from counted()
    yield from counted()


def count_trigrams(texts: DataFrame) -> DataFrame:
    """Occurrences ``_n`` of every trigram ``_code`` in all whole ``text`` values of a ``_lang``.

    Texts with more than one symbol in 100 bytes, or over a quarter capital
    letters, are no examples of usual writing and aren't counted, so they stay
    surprising however common they are.
    """
    return texts.mapInArrow(_count_trigrams, "_lang string, _code int, _n long").groupBy("_lang", "_code").agg(F.sum("_n").alias("_n"))


#: Text statistics and the perplexity, as ``_measure`` adds them.
_MEASURES = {
    **dict.fromkeys(["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"], T.LongType()),
    "perplexity": T.DoubleType(),
}


def _measure(batch: pa.RecordBatch, text_col: str, logs_of: Callable[[str], tuple[np.ndarray, np.ndarray] | None]) -> Iterator[pa.RecordBatch]:
    """Add the measures to a batch; ``logs_of`` gives a language's log probabilities, if it has any."""
    for part in slices(batch, text_col):
        texts = part.column(text_col)
        found = text_statistics(texts)
        data, bounds = text_bytes(texts)
        before = _trigrams(data, bounds) >> 8
        perplexity = np.full(len(texts), np.nan)
        for k, lang in enumerate(part.column("_lang").to_pylist()):
            here = slice(bounds[k], bounds[k + 1])
            if here.start < here.stop:
                logs = logs_of(lang)
                perplexity[k] = np.exp(-logs[0][logs[1][before[here]], data[here]].mean(dtype=np.float64)) if logs else 256
        values = [pa.array(found[c] if c in found else perplexity, from_pandas=True) for c in _MEASURES]
        yield pa.RecordBatch.from_arrays([*part.columns, *values], [*part.schema.names, *_MEASURES])


def _with_measures(fields: list[T.StructField]) -> T.StructType:
    return T.StructType([*fields, *(T.StructField(c, kind) for c, kind in _MEASURES.items())])


def _measure_with_sent_models(docs: DataFrame, text_col: str) -> DataFrame:
    """Measure texts in few languages: every task gets all their models."""
    table = count_trigrams(docs.select(F.col(text_col).alias("text"), "_lang")).toPandas()  # the trigrams of at most 32 models
    models = {lang: kneser_ney(rows["_code"].to_numpy(), rows["_n"].to_numpy()) for lang, rows in table.groupby("_lang")}
    sent = docs.sparkSession.sparkContext.broadcast(models)

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        logs_of = lru_cache(None)(lambda lang: sent.value[lang].log_probabilities() if lang in sent.value else None)
        for batch in batches:
            yield from _measure(batch, text_col, logs_of)

    return docs.mapInArrow(measure, _with_measures(docs.schema.fields))


def _measure_with_shuffled_models(docs: DataFrame, sizes: DataFrame, text_col: str) -> DataFrame:
    """Measure texts in any number of languages: a task reads a language's trigrams, then its texts.

    Languages of more than ``DOCS_PER_TASK`` documents are spread over several
    tasks, each of which gets the trigrams.
    """
    parts = F.ceil(F.col("count") / DOCS_PER_TASK).cast("int").alias("_parts")
    large = F.broadcast(sizes.where(F.col("count") > DOCS_PER_TASK).select("_lang", parts))  # few: each has many documents
    counts = count_trigrams(docs.select(F.col(text_col).alias("text"), "_lang")).join(large, "_lang", "left")
    counts = counts.withColumn("_part", F.explode(F.sequence(F.lit(0), F.coalesce("_parts", F.lit(1)) - 1)))
    spread = docs.join(large, "_lang", "left").withColumn("_part", F.pmod(F.xxhash64(text_col), F.coalesce("_parts", F.lit(1))).cast("int"))
    rows = spread.select(*docs.columns, "_part").unionByName(counts.drop("_parts"), allowMissingColumns=True)
    rows = rows.repartition("_lang", "_part").sortWithinPartitions("_lang", "_part", F.col("_code").asc_nulls_last())
    columns = docs.columns

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, trigrams, logs = None, [], None
        for batch in batches:
            keys = list(zip(batch.column("_lang").to_pylist(), batch.column("_part").to_pylist(), batch.column("_code").is_null().to_pylist()))
            cuts = [0, *(k for k in range(1, len(keys)) if keys[k] != keys[k - 1]), len(keys)]
            for start, stop in pairwise(cuts):
                *group, is_text = keys[start]
                run = batch.slice(start, stop - start)
                if group != current:
                    current, trigrams, logs = group, [], None
                if not is_text:
                    trigrams.append((run.column("_code").to_numpy(), run.column("_n").to_numpy()))
                    continue
                if trigrams:
                    logs, trigrams = kneser_ney(*map(np.concatenate, zip(*trigrams))).log_probabilities(), []
                yield from _measure(run.select(columns), text_col, lambda _, logs=logs: logs)

    return rows.mapInArrow(measure, _with_measures([rows.schema[c] for c in columns]))


def judge_quality(docs: DataFrame, text_col: str = "text", lang_col: str = "lang", reach: float = 5.0) -> DataFrame:
    """Add text statistics, ``perplexity``, its band, ``base_failed`` and ``kept`` to every document.

    ``base_failed``: fewer than 20 words, or over 30 % of them in repeated
    passages. The rest is kept while the log of its perplexity per byte
    lies within ``reach`` quartile distances beyond its language's quartiles;
    texts of equal perplexity count once there, so copies don't narrow a band.

    Every language has a model and a band of its own, and so have the texts without one.
    A language without countable text has a perplexity of 256. Null texts are empty and fail. Repeated rows stay. An
    empty table gives no rows. Columns of these names are replaced.
    """
    made = [*_MEASURES, "base_failed", "lowest", "highest", "kept"]
    docs = docs.drop(*made, "_lang")
    columns = docs.columns
    named = docs.withColumn("_lang", F.coalesce(F.concat(F.lit("="), F.col(lang_col)), F.lit("")))
    sizes = named.where("_lang != ''").groupBy("_lang").count()
    largest = [row["_lang"] for row in sizes.orderBy(F.desc("count"), "_lang").limit(SENT_LANGUAGES + 1).collect()]
    sent = F.col("_lang").isin("", *largest[:SENT_LANGUAGES])
    measured = _measure_with_sent_models(named.where(sent), text_col)
    if len(largest) > SENT_LANGUAGES:
        measured = measured.unionByName(_measure_with_shuffled_models(named.where(~sent), sizes.where(~sent), text_col))
    measured = measured.withColumn("base_failed", (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words")))

    values = measured.where(~F.col("base_failed")).select("_lang", F.round(F.log("perplexity"), 7).alias("x")).distinct()
    usual = values.groupBy("_lang").agg(F.percentile_approx("x", [0.25, 0.5, 0.75], 10_000).alias("q"))
    low, middle, high = (F.col("q")[k] for k in range(3))
    bands = usual.select(
        "_lang",
        F.exp(low - reach * (middle - low) - SLACK[0]).alias("lowest"),
        F.exp(high + reach * (high - middle) + SLACK[1]).alias("highest"),
    )
    return measured.join(materialize(bands, "perplexity-bands"), "_lang", "left").withColumn(
        "kept", ~F.col("base_failed") & F.coalesce(F.col("perplexity").between(F.col("lowest"), F.col("highest")), F.lit(False))
    ).select(*columns, *made)
