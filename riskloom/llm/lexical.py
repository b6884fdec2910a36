"""Ranked lexical search of many items at once, scoring equal bags of terms once.

A score depends only on how often a document holds the items' terms and on its
length class. Documents are cut down to that bag, and equal bags form one class, so
a page that was copied a million times is scored once:

1. One pass over the texts counts all terms and keeps each document's counts of the
   items' terms.
2. Bags are grouped by hash and compared whole. A class keeps its size and smallest id.
3. Every class is scored against every item that shares a term with it. An item's best ``k`` classes,
   ties by smallest id, hold its best ``k`` documents.
4. The members of these classes are listed by ascending id.

All arithmetic is on whole numbers, so equal documents tie exactly everywhere.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window, functions as F

from riskloom.llm.words import slices, text_bytes, word_table
from riskloom.session import materialize

#: Bytes of item texts that one pass over the documents takes.
ITEM_BYTES = 8_000_000
#: Term matches between bags and items that are added up at once.
MATCHES = 1_000_000
_SEPARATORS = [b for b in range(128) if not chr(b).isalnum()]
_TERM_BYTES = np.arange(256, dtype=np.uint8)
_TERM_BYTES[_SEPARATORS] = 32


def _terms(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Text and hash of every term: runs of ASCII letters and digits and of all other characters beyond ASCII."""
    data, bounds = text_bytes(texts)
    words = word_table(_TERM_BYTES[data], bounds)
    return words.rows, words.hashes


@dataclass(frozen=True)
class Items:
    """Query items as lists of their terms, and for each term the items that hold it."""

    vocabulary: np.ndarray  # sorted hashes
    first: np.ndarray  # per term, its first posting; one more at the end
    item: np.ndarray
    times: np.ndarray
    count: int

    @classmethod
    def of(cls, texts: pa.Array) -> Items:
        item, hashes = _terms(texts)
        vocabulary, term = np.unique(hashes, return_inverse=True)
        pairs, times = np.unique(term * max(len(texts), 1) + item, return_counts=True)
        term, item = np.divmod(pairs, max(len(texts), 1))
        return cls(vocabulary, np.searchsorted(term, np.arange(len(vocabulary) + 1)), item, times, len(texts))

    def bags(self, texts: pa.Array) -> tuple[np.ndarray, list[bytes]]:
        """Each text's number of terms, and its packed pairs of item term and count."""
        row, hashes = _terms(texts)
        sizes = np.bincount(row, minlength=len(texts))
        if not len(self.vocabulary):
            return sizes, [b""] * len(texts)
        term = np.minimum(np.searchsorted(self.vocabulary, hashes), len(self.vocabulary) - 1)
        known = self.vocabulary[term] == hashes
        pairs, counts = np.unique(row[known] * len(self.vocabulary) + term[known], return_counts=True)
        row, term = np.divmod(pairs, len(self.vocabulary))
        packed = np.stack([term, counts], axis=1).astype("<u4")
        ends = np.searchsorted(row, np.arange(len(texts) + 1))
        return sizes, [packed[a:b].tobytes() for a, b in zip(ends[:-1], ends[1:])]


def _unpack(bags: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row, term and count of every entry of packed bags."""
    data, bounds = text_bytes(bags)
    entries = np.frombuffer(data.tobytes(), dtype="<u4").reshape(-1, 2).astype(np.int64)
    return np.repeat(np.arange(len(bags)), np.diff(bounds) // 8), entries[:, 0], entries[:, 1]


def _best(item: np.ndarray, score: np.ndarray, doc: np.ndarray, k: int) -> np.ndarray:
    """Places of each item's ``k`` highest scores, ties by smallest id."""
    order = np.lexsort((doc, -score, item))
    sorted_items = item[order]
    return order[np.arange(len(order)) - np.searchsorted(sorted_items, sorted_items) < k]


def _document_frequencies(classes: DataFrame, n_terms: int) -> np.ndarray:
    """Documents per item term; each task adds up its classes first."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(n_terms, dtype=np.int64)
        for batch in batches:
            row, term, _ = _unpack(batch.column("bag"))
            np.add.at(total, term, batch.column("members").to_numpy()[row])
        held = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(held), pa.array(total[held])], ["term", "docs"])

    out = np.zeros(n_terms, dtype=np.int64)
    sums = classes.select("bag", "members").mapInArrow(count, "term long, docs long").groupBy("term").agg(F.sum("docs").alias("docs"))
    for row in sums.collect():
        out[row["term"]] = row["docs"]
    return out


def _best_classes(classes: DataFrame, items: Items, weight: np.ndarray, k: int) -> DataFrame:
    """Each task's ``k`` best classes per item, with their scores."""

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kept = None
        postings = np.diff(items.first)
        for batch in batches:
            row, term, count = _unpack(batch.column("bag"))
            length = batch.column("length").to_numpy()[row]
            value = weight[term] * ((1_000_000_000 * count) // (1000 * count + 8 * length))
            reach = np.append(0, np.cumsum(postings[term]))
            ends, at = np.searchsorted(row, np.arange(batch.num_rows + 1)), 0
            while at < batch.num_rows:
                # as many classes as have about MATCHES matches, at least one
                stop = max(at + 1, int(np.searchsorted(reach[ends], reach[ends[at]] + MATCHES, "right")) - 1)
                stop = min(stop, at + max(1, 4 * MATCHES // max(items.count, 1)), batch.num_rows)
                entries = np.arange(ends[at], ends[stop])
                sizes = postings[term[entries]]
                of = np.repeat(entries, sizes)
                posting = np.arange(len(of)) - np.repeat(np.cumsum(sizes) - sizes, sizes) + items.first[term[of]]
                table = np.zeros((stop - at) * items.count, dtype=np.int64)
                np.add.at(table, (row[of] - at) * items.count + items.item[posting], value[of] * items.times[posting])
                hit = np.flatnonzero(table)
                place, item = np.divmod(hit, items.count)
                found = pa.table({"item": item, "score": table[hit]}).append_column("row", pa.array(place + at))
                chosen = batch.column("doc").to_numpy()[place + at]
                best = _best(item, table[hit], chosen, k)
                part = found.take(pa.array(best))
                part = pa.table({"item": part["item"], "score": part["score"], **{c: batch.column(c).take(part["row"].combine_chunks()) for c in ("doc", "length", "bag")}})
                kept = part if kept is None else pa.concat_tables([kept, part])
                kept = kept.take(pa.array(_best(*(kept[c].to_numpy() for c in ("item", "score", "doc")), k))).combine_chunks()
                at = stop
        if kept is not None:
            yield from kept.to_batches()

    return classes.select("doc", "length", "bag").mapInArrow(score, "item long, score long, doc long, length long, bag binary")


def _search(docs: DataFrame, items: Items, k: int) -> DataFrame:
    """``item, rank, doc, score`` of the ``k`` best documents ``doc, text`` per item."""

    def reduce(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                sizes, bags = items.bags(part.column("text"))
                yield pa.RecordBatch.from_arrays([part.column("doc"), pa.array(sizes), pa.array(bags, pa.binary())], ["doc", "terms", "bag"])

    bags = materialize(docs.mapInArrow(reduce, "doc long, terms long, bag binary"), "item-bags")
    total = bags.where("terms > 0").agg(F.count(F.lit(1)).alias("docs"), F.sum("terms").alias("terms")).first()
    n, terms = total["docs"], total["terms"] or 1
    bags = bags.where(F.length("bag") > 0).withColumn("length", F.expr(f"25 + (75 * terms * {n}L) div {terms}L"))
    # grouping compares whole bags, not only their hashes
    classes = bags.groupBy("bag", "length").agg(F.count(F.lit(1)).alias("members"), F.min("doc").alias("doc"))
    classes = materialize(classes, "bag-classes")
    held = _document_frequencies(classes, len(items.vocabulary))
    weight = np.floor(1000 * np.log((2 * n + 2) / (2 * held + 1))).astype(np.int64)

    named = classes.where("doc IS NOT NULL")
    order = Window.partitionBy("item").orderBy(F.desc("score"), "doc")
    winners = _best_classes(named, items, weight, k).where("score > 0").withColumn("place", F.row_number().over(order)).where(F.col("place") <= k)
    winners = materialize(winners.drop("doc", "place"), "best-classes")
    # a class may have any number of members; each task passes on only its k smallest ids
    wanted = bags.where("doc IS NOT NULL").select("doc", "bag", "length").join(winners.select("bag", "length").distinct(), ["bag", "length"])
    members = wanted.withColumn("place", F.row_number().over(Window.partitionBy("bag", "length").orderBy("doc"))).where(F.col("place") <= k)
    ranked = winners.join(members.drop("place"), ["bag", "length"]).withColumn("rank", F.row_number().over(order))
    return ranked.where(F.col("rank") <= k).select("item", "rank", "doc", "score")


def ranked_search(
    docs: DataFrame, queries: DataFrame, k: int = 10, id_col: str = "doc_id", text_col: str = "text", item_col: str = "item_id", item_text_col: str = "text"
) -> DataFrame:
    """The ``k`` best documents for every query item, as ``item_col, rank, id_col, score``.

    A term's weight falls with the share of documents that hold it, and its count
    matters less the more often it occurs and the longer the document is. Only
    documents that score above 0 are listed, equal scores by ascending id. The case of A to Z is ignored.
    Documents without a term, such as null and empty texts, count in no statistic.
    Those without an id count but are never listed; repeated documents are listed
    each time. Equal items count once; items that share an id but not the text are
    ranked each on their own. Items are searched in blocks of bounded size.
    """
    spark = docs.sparkSession
    texts = docs.select(F.col(id_col).cast("long").alias("doc"), F.col(text_col).alias("text"))
    items = materialize(queries.select(F.col(item_col).alias("id"), F.col(item_text_col).alias("text")).where("text IS NOT NULL").distinct(), "search-items")
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks, found = size // ITEM_BYTES + 1, []
    for block in range(blocks):
        chosen = items.where(F.pmod(F.xxhash64("id", "text"), F.lit(blocks)) == block).orderBy("id", "text").toArrow()
        numbered = chosen.select(["id"]).append_column("item", pa.array(np.arange(len(chosen))))
        best = _search(texts, Items.of(chosen["text"]), k)
        names = spark.createDataFrame(numbered) if len(chosen) else spark.createDataFrame([], "id long, item long")
        found.append(names.join(best, "item").select(F.col("id").alias(item_col), "rank", F.col("doc").alias(id_col), "score"))
    result = found[0]
    for more in found[1:]:
        result = result.unionByName(more)
    return result
