"""Spelling variants: words one edit apart, found through pivotal bigrams.

Bigrams have an order, rare ones first. Every word has a prefix, its three first
bigrams in that order, and two pivots, the pair of prefix bigrams that don't
overlap and are rarest together. One edit can't damage both pivots. So of two
words one edit apart, the one whose prefix ends first has a pivot that the other
holds too, within its prefix.

Position limits decide what is compared: the edit lies before or after the intact
pivot, and the word on that side is cut in two. The edit is in one of these four
parts. All other letters are equal, and the pivot has moved by the difference in
length if the edit is before it, else not at all. Words therefore meet only when
everything but one part agrees, and the edit distance is checked last.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import ceil, log2
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

from riskloom.session import materialize

LETTERS = r"[A-Za-zÀ-ÿ]+"
GRAM_SLOTS = 1 << 16
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def words_of(text: Column | str) -> Column:
    """All runs of Latin letters in a text, as an array; null has none."""
    return F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(f"({LETTERS})"))


def lower_ascii(word: Column | str) -> Column:
    """Lower-case A to Z only."""
    word = F.col(word) if isinstance(word, str) else word
    return F.when(F.length(word) == F.octet_length(word), F.lower(word)).otherwise(F.translate(word, _UPPER, _LOWER))


def _gram_counts(words: DataFrame) -> np.ndarray:
    """How many words' bigrams fall into each slot: a table of fixed size."""
    grams = F.transform(F.sequence(F.lit(1), F.length("word") - 1), lambda i: F.col("word").substr(i, F.lit(2)))
    slot = (F.crc32("gram") % GRAM_SLOTS).cast("int").alias("slot")
    counts = np.zeros(GRAM_SLOTS, dtype=np.int64)
    for row in words.select(F.explode(grams).alias("gram")).groupBy(slot).count().collect():
        counts[row["slot"]] = row["count"]
    return counts


def prefix_and_pivots(word: str, counts: np.ndarray) -> tuple[list[int], tuple[int, int]]:
    """Places of a word's prefix bigrams, ties of the third included, and of its two pivots."""
    grams = [word[i : i + 2] for i in range(len(word) - 1)]
    order = [(int(counts[crc32(g.encode()) % GRAM_SLOTS]), g) for g in grams]
    last = sorted(order)[2]
    prefix = [i for i, gram in enumerate(order) if gram <= last]
    # cheapest pair so far, and cheapest single bigram that ends before the next one
    pair, single, waiting = None, None, 0
    for i in prefix:
        while prefix[waiting] <= i - 2:
            single = min(filter(None, [single, (order[prefix[waiting]][0], prefix[waiting])]))
            waiting += 1
        if single:
            pair = min(filter(None, [pair, (single[0] + order[i][0], single[1], i)]))
    return prefix, pair[1:]


def _anchors(word: str, place: int, change: int) -> Iterator[str]:
    """Keys of what one edit leaves of a word with an intact bigram at ``place``.

    ``change`` is how much longer the word is than its partner, whose layout counts.
    """
    size = len(word) - change
    for side in (0, 1):
        at = place if side else place - change
        if not 0 <= at <= size - 2:
            continue
        start, stop = (at + 2, size) if side else (0, at)
        middle = (start + stop) // 2
        for a, b in ((start, middle), (middle, stop)):
            if b + change >= a:
                yield f"{size},{at},{a},{b},{word[:a]}{word[b + change:]}"


def near_words(words: DataFrame) -> DataFrame:
    """Pairs ``word, near, near_n`` of the distinct words ``word, n`` that are exactly one edit apart.

    Both directions are returned. Words need at least four letters.
    """
    counts = words.sparkSession.sparkContext.broadcast(_gram_counts(words))

    def keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 2000):
                part = batch.slice(at, 2000)
                row, key, pivotal = [], [], []
                for k, word in enumerate(part["word"].to_pylist()):
                    prefix, pivots = prefix_and_pivots(word, counts.value)
                    found = [(a, False) for i in prefix for a in _anchors(word, i, 0)]
                    found += [(a, True) for i in pivots for change in (-1, 0, 1) for a in _anchors(word, i, change)]
                    row += [k] * len(found)
                    key += [a for a, _ in found]
                    pivotal += [p for _, p in found]
                taken = part.take(pa.array(row, pa.int32()))
                yield pa.RecordBatch.from_arrays([*taken.columns, pa.array(key, pa.string()), pa.array(pivotal)], ["word", "n", "anchor", "pivotal"])

    spread = words.select("word", "n").mapInArrow(keys, "word string, n long, anchor string, pivotal boolean")
    spread = materialize(spread.select("word", "n", "pivotal", F.xxhash64("anchor").alias("anchor")), "word-anchors")
    index = spread.where(~F.col("pivotal")).select("anchor", F.col("word").alias("near"), F.col("n").alias("near_n"))
    met = spread.where("pivotal").join(index, "anchor").where((F.col("word") != F.col("near")) & (F.levenshtein("word", "near", 1) == 1))
    pair = lambda a, b: F.struct(F.col(a).alias("word"), F.col(b).alias("near"), F.col("near_n" if b == "near" else "n").alias("near_n"))
    return met.select(F.explode(F.array(pair("word", "near"), pair("near", "word"))).alias("p")).select("p.*").distinct()


def _roots(forms: DataFrame, longest: int) -> DataFrame:
    """``word, root`` for chains ``word, form`` of at most ``longest`` steps, by doubling the steps taken."""
    roots = forms.select("word", F.col("form").alias("root"))
    for _ in range(ceil(log2(max(longest, 1)))):
        roots = materialize(roots, "spelling-roots")
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        roots = roots.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root"))
    return roots


def spelling_variants(occurrences: DataFrame, word_col: str = "word", min_chars: int = 7, min_count: int = 2, ratio: int = 10) -> DataFrame:
    """Group rare spellings under the common word that they are one edit away from.

    ``occurrences`` has one row per word found in a text. Words of at least
    ``min_chars`` letters (four or more) that occur ``min_count`` times are compared. A word's ``form`` is
    its most frequent near word (ties: the first in code-point order) if that occurs at least ``ratio`` times
    as often, else null; ``root`` follows forms to the last. Returns ``word, form,
    root, n, n_near, form_n``. Null words are left out, other columns ignored; an
    empty table gives no rows.
    """
    if min_chars < 4 or ratio < 2:
        raise ValueError("spelling variants need min_chars of at least 4 and a ratio of at least 2")
    counted = occurrences.select(F.col(word_col).alias("word")).where(F.length("word") >= min_chars).groupBy("word")
    words = materialize(counted.agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= min_count), "words")
    best = F.min(F.struct((-F.col("near_n")).alias("less"), F.col("near").alias("form")))
    near = near_words(words).groupBy("word").agg(F.count(F.lit(1)).alias("n_near"), best.alias("best"))
    known = words.join(near, "word", "left").withColumn("form_n", -F.col("best.less"))
    known = known.withColumn("form_n", F.when(F.col("form_n") >= ratio * F.col("n"), F.col("form_n")))
    known = known.select("word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(F.col("form_n").isNotNull(), F.col("best.form")).alias("form"), "form_n")
    known = materialize(known, "spelling-forms")
    # each step multiplies the count by the ratio, so chains are short
    most = known.agg(F.max("n")).first()[0] or 1
    steps = next(k for k in range(1, 65) if ratio**k > most)
    roots = _roots(known.where("form IS NOT NULL"), steps)
    return known.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
