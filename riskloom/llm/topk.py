"""Exact top-k search over embedding vectors by distributed score histograms.

No score list is ever sorted or shuffled. Every task scores its own vectors
against a block of queries and counts the scores in a few hundred bins per
query. The summed histograms show in which bin each query's k-th best score
lies; that bin is cut into finer bins and counted again until one bin is one
score. A last pass keeps the vectors that reach it, and ties go to smaller ids.

Vectors are compared as integers: each component x becomes
``floor(scale * x)``, so equal scores are equal whatever the order of summing.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import ceil, isqrt

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window, functions as F

from riskloom.session import scratch_path

BINS = 512
CELLS = 1 << 22
_OUT = -(2**63)
_COUNTS = "query int, bin long, n long"


def _by_length(batch: pa.RecordBatch, scale: float) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Ids and integer vectors of the usable rows, one matrix per vector length."""
    lists = batch.column(1)
    batch = batch.filter(pc.and_(lists.is_valid(), batch.column(0).is_valid()))
    ids, lists = batch.column(0).to_numpy(zero_copy_only=False), batch.column(1)
    lengths = pc.list_value_length(lists).to_numpy(zero_copy_only=False).astype(np.int64)
    values = pc.cast(lists.flatten(), pa.float64()).to_numpy(zero_copy_only=False)
    begins = np.cumsum(lengths) - lengths
    for length in np.unique(lengths):
        rows = np.flatnonzero(lengths == length)
        with np.errstate(invalid="ignore", over="ignore"):
            matrix = np.floor(values[begins[rows][:, None] + np.arange(length)] * scale)
            usable = (np.abs(matrix) <= isqrt((2**62) // max(1, int(length)))).all(axis=1)
        yield ids[rows[usable]], matrix[usable]


class _Block:
    """A bounded set of queries, held by every task that scores against them."""

    def __init__(self, rows: pa.Table, scale: float):
        self.ids, self.parts, at = np.empty(0, dtype=np.int64), {}, 0
        for batch in rows.combine_chunks().to_batches():
            for ids, matrix in _by_length(batch, scale):
                self.parts[matrix.shape[1]] = (at, matrix)
                self.ids = np.concatenate([self.ids, ids])
                at += len(ids)
        norms = [np.sqrt((m**2).sum(axis=1)) for _, m in self.parts.values()]
        self.norms = np.concatenate(norms) if norms else np.empty(0)

    def scores(self, batches: Iterator[pa.RecordBatch], scale: float):
        """(first query, candidate ids, integer scores by query and candidate)."""
        for batch in batches:
            for ids, matrix in _by_length(batch, scale):
                if matrix.shape[1] not in self.parts:
                    continue
                at, queries = self.parts[matrix.shape[1]]
                own = self.ids[at : at + len(queries)]
                order = np.argsort(own)
                step = max(1, CELLS // max(1, len(queries)))
                for k in range(0, len(ids), step):
                    some, seen = matrix[k : k + step], ids[k : k + step]
                    exact = np.abs(some).max(initial=0) * np.abs(queries).max(initial=0) * max(1, some.shape[1]) < 2**53
                    scores = (queries @ some.T).astype(np.int64) if exact else queries.astype(np.int64) @ some.astype(np.int64).T
                    place = np.searchsorted(own, seen, sorter=order)
                    same = place < len(own)
                    same[same] = own[order[place[same]]] == seen[same]
                    scores[order[place[same]], np.flatnonzero(same)] = _OUT
                    yield at, seen, scores


def _largest_norm(vectors: DataFrame, scale: float) -> float:
    def norms(batches):
        best = max((float((m**2).sum(axis=1).max(initial=0)) for b in batches for _, m in _by_length(b, scale)), default=0.0)
        yield pa.record_batch([pa.array([best**0.5])], ["norm"])

    return vectors.mapInArrow(norms, "norm double").agg(F.max("norm")).first()[0] or 0.0


def _kth_scores(vectors: DataFrame, block: _Block, k: int, scale: float, norm: float) -> np.ndarray:
    """Each query's k-th best score, or the least possible where there are fewer."""
    reach = np.ceil(block.norms * norm).astype(np.int64) + 1
    low, need = -reach, np.full(len(reach), k)
    width = int(reach.max(initial=0)) * 2 + 1
    open_ = np.ones(len(reach), dtype=bool)
    while width > 1 and open_.any():
        step = ceil(width / BINS)

        def count(batches, low=low, width=width, step=step, need=need, open_=open_):
            counts = np.zeros((len(low), BINS), dtype=np.int64)
            for at, _, scores in block.scores(batches, scale):
                rows = slice(at, at + len(scores))
                inside = (scores >= low[rows, None]) & (scores - low[rows, None] < width) & open_[rows, None]
                query, column = np.nonzero(inside)
                bins = (scores[query, column] - low[rows][query]) // step
                counts[rows] += np.bincount(query * BINS + bins, minlength=len(scores) * BINS).reshape(-1, BINS)
            above = np.cumsum(counts[:, ::-1], axis=1)[:, ::-1] - counts
            # a bin below this task's own k-th best cannot hold the k-th best of all
            query, bins = np.nonzero((counts > 0) & (above < need[:, None]))
            yield pa.record_batch([pa.array(query, pa.int32()), pa.array(bins, pa.int64()), pa.array(counts[query, bins])], ["query", "bin", "n"])

        best_first = Window.partitionBy("query").orderBy(F.desc("bin"))
        sums = vectors.mapInArrow(count, _COUNTS).groupBy("query", "bin").agg(F.sum("n").alias("n"))
        wanted = F.element_at(F.lit(need.tolist()), F.col("query") + 1)
        found = (
            sums.withColumn("upto", F.sum("n").over(best_first))
            .where((F.col("upto") >= wanted) & (F.col("upto") - F.col("n") < wanted))
            .select("query", "bin", (F.col("upto") - F.col("n")).alias("above"))
            .toArrow()  # one row per query of the block
        )
        query = found["query"].to_numpy()
        missing = open_.copy()
        missing[query] = False
        open_ &= ~missing  # fewer than k candidates: all of them are answers
        low = low.copy()
        need = need.copy()
        low[query] += found["bin"].to_numpy() * step
        need[query] -= found["above"].to_numpy()
        low[missing] = -reach[missing]
        width = step
    return low


def _reaching(vectors: DataFrame, block: _Block, least: np.ndarray, k: int, scale: float) -> DataFrame:
    """Vectors that reach the k-th score; a task keeps its k best per query, since more can't be answers."""

    def keep(batches):
        kept = np.empty((0, 3), dtype=np.int64)
        for at, ids, scores in block.scores(batches, scale):
            query, column = np.nonzero((scores >= least[at : at + len(scores), None]) & (scores != _OUT))
            kept = np.concatenate([kept, np.stack([query + at, ids[column], scores[query, column]], axis=1)])
            kept = kept[np.lexsort((kept[:, 1], -kept[:, 2], kept[:, 0]))]
            first = np.searchsorted(kept[:, 0], kept[:, 0])
            kept = kept[np.arange(len(kept)) - first < k]
        yield pa.record_batch(
            [pa.array(block.ids[kept[:, 0]]), pa.array(kept[:, 1]), pa.array(kept[:, 2])], ["query_id", "vec_id", "score"]
        )

    return vectors.mapInArrow(keep, "query_id long, vec_id long, score long")


def top_k_search(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = 5,
    scale: float = 1.0,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    block_rows: int = 2048,
) -> DataFrame:
    """The ``k`` vectors with the highest inner product for every query.

    Returns ``query_id, rank, vec_id, score``; ties go to the smaller id. The
    row with the query's own id is no answer. Queries are taken in blocks of
    about ``block_rows``, each against all vectors, so tasks hold one block.

    Null vectors or ids, null, NaN or infinite components, and components too
    large for an integer product take no part. Vectors are compared with those
    of equal length. A repeated candidate row is a candidate each time; a
    repeated query id is answered once, for its smallest vector. An empty
    table gives no rows. Further columns are ignored.
    """
    spark = vectors.sparkSession
    pick = lambda df: df.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).alias("vector"))
    vectors = pick(vectors)
    queries = pick(queries).where(F.col("id").isNotNull() & F.col("vector").isNotNull())
    queries = queries.groupBy("id").agg(F.min("vector").alias("vector"))
    blocks = max(1, ceil(queries.count() / block_rows))
    norm = _largest_norm(vectors, scale)
    out = scratch_path(spark, "top-k")
    ranked = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    for number in range(blocks):
        block = _Block(queries.where(F.pmod(F.xxhash64("id"), F.lit(blocks)) == number).toArrow(), scale)
        least = _kth_scores(vectors, block, k, scale, norm)
        found = _reaching(vectors, block, least, k, scale).withColumn("rank", F.row_number().over(ranked))
        found.where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score").write.mode("append").parquet(out)
    return spark.read.parquet(out)
