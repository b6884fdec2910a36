"""Removal of lines that many documents share, from levelled runs of line hashes.

Boilerplate such as menus, licence notes and footers repeats line by line in
otherwise different documents. ``LineRuns`` remembers in how many documents each
line was seen:

- Every batch of documents adds one run: its lines' hashes in ascending order,
  each with the number of documents that hold it. Lines that earlier runs already
  know to be common are merged out first, so a line that a third of all documents
  share isn't counted again and again.
- When a level holds ``RUNS_PER_LEVEL`` runs, they are merged into one run of the next level. There
  are thus only a few runs per level, and a hash is rewritten once per level.

Which runs exist follows from the number of batches alone, so nothing else needs to
be kept, and a stopped job goes on where it was.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, functions as F
from pyspark.sql import types as T

from riskloom.llm.words import IS_SPACE, mix, slices, text_bytes, word_table
from riskloom.session import materialize, scratch_path
from riskloom.sources.model_store import table_done, write_table

RUNS_PER_LEVEL = 4
#: Up to this many common lines are sent to every task, as 8 bytes each.
SENT_LINES = 4_000_000


@dataclass(frozen=True)
class Lines:
    """The lines of a column of texts, in order."""

    keys: np.ndarray  # hash of each line without outer white space and case of A to Z
    blank: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray  # per text, its first line's position; one more at the end

    @property
    def rows(self) -> np.ndarray:
        """The text each line belongs to."""
        return np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))


def line_table(data: np.ndarray, bounds: np.ndarray) -> Lines:
    """Find and hash every line of texts given as joined bytes and offsets.

    A line's hash adds up its words and tabs, each mixed with its distance from the
    first word, so that outer white space doesn't count and inner white space does.
    """
    breaks = np.flatnonzero(data == 10)
    starts, ends = np.sort(np.append(bounds[:-1], breaks + 1)), np.sort(np.append(bounds[1:], breaks))
    words = word_table(data, bounds)
    a, b = np.searchsorted(words.starts, starts), np.searchsorted(words.starts, ends)
    blank = a == b
    begin, end = np.zeros(len(starts), np.int64), np.zeros(len(starts), np.int64)
    begin[~blank], end[~blank] = words.starts[a[~blank]], words.ends[b[~blank] - 1]
    distance = (words.starts - np.repeat(begin, b - a)).astype(np.uint64)
    total = np.append(np.uint64(0), np.cumsum(mix(words.hashes + mix(distance + np.uint64(1))), dtype=np.uint64))
    keys = total[b] - total[a]
    tabs = np.flatnonzero(IS_SPACE[data] & (data != 32) & (data != 10))
    of = np.searchsorted(starts, tabs, "right") - 1
    inner = (begin[of] < tabs) & (tabs < end[of])
    tabs, of = tabs[inner], of[inner]
    np.add.at(keys, of, mix(mix((tabs - begin[of]).astype(np.uint64)) + data[tabs]))
    return Lines(mix(keys), blank, starts, ends, np.searchsorted(breaks, bounds) + np.arange(len(bounds)))


def _distinct_lines(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Row and hash of every line that isn't blank, once per text."""
    lines = line_table(*text_bytes(texts))
    rows, keys = lines.rows[~lines.blank], lines.keys[~lines.blank]
    order = np.lexsort((keys, rows))
    rows, keys = rows[order], keys[order]
    new = np.append(True, (rows[1:] != rows[:-1]) | (keys[1:] != keys[:-1]))[: len(rows)]
    return rows[new], keys[new].view(np.int64)


class LineRuns:
    """Counts of documents per line, kept as sorted runs in ``folder``.

    A line is common when at least ``min_docs`` documents hold it. Give every batch
    its number, from 0 on; a batch that was added before isn't counted again.
    """

    def __init__(self, spark: SparkSession, folder: str, min_docs: int = 10):
        self.spark, self.folder, self.min_docs = spark, folder.rstrip("/"), min_docs

    def _path(self, level: int, number: int) -> str:
        return f"{self.folder}/level-{level}/run-{number}"

    def _write(self, counts: DataFrame, path: str) -> None:
        write_table(counts.sortWithinPartitions("line"), path)

    def _run(self, level: int, number: int) -> str:
        """Path of a run; one above level 0 is merged from the level below when first needed."""
        path = self._path(level, number)
        if level and not table_done(self.spark, path):
            parts = [self._run(level - 1, number * RUNS_PER_LEVEL + k) for k in range(RUNS_PER_LEVEL)]
            self._write(self._merged(parts), path)
        return path

    def _merged(self, paths: list[str]) -> DataFrame:
        runs = self.spark.read.schema("line long, docs long").parquet(*paths)
        return runs.groupBy("line").agg(F.sum("docs").alias("docs"))

    def runs(self, batches: int) -> list[str]:
        """The runs that cover the first ``batches`` batches, largest first."""
        level, at, paths = 0, 0, []
        while RUNS_PER_LEVEL ** (level + 1) <= batches:
            level += 1
        while at < batches:
            size = RUNS_PER_LEVEL**level
            if at + size <= batches:
                paths.append(self._run(level, at // size))
                at += size
            else:
                level -= 1
        return paths

    def add(self, docs: DataFrame, number: int, text_col: str = "text") -> None:
        """Count the lines of batch ``number`` and write them as a run of level 0."""
        path = self._path(0, number)
        if table_done(self.spark, path):
            return

        def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for part in slices(batch, "text"):
                    keys, docs = np.unique(_distinct_lines(part.column("text"))[1], return_counts=True)
                    yield pa.RecordBatch.from_arrays([pa.array(keys), pa.array(docs)], ["line", "docs"])

        seen = docs.select(F.col(text_col).alias("text")).mapInArrow(count, "line long, docs long")
        own = seen.groupBy("line").agg(F.sum("docs").alias("docs"))
        earlier = self.runs(number)
        if earlier:
            known = self.spark.read.parquet(*earlier).where(F.col("docs") >= self.min_docs)
            own = own.join(known.select("line").hint("merge"), "line", "left_anti")
        self._write(own, path)

    def common(self, batches: int) -> DataFrame:
        """Hashes of the lines that are common over the first ``batches`` batches."""
        return self._merged(self.runs(batches)).where(F.col("docs") >= self.min_docs).select("line")


def _marked(docs: DataFrame, common: DataFrame, key: Column, text_col: str) -> DataFrame:
    """Add ``_dropped``, the hashes of its common lines, to every document that has any."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                rows, lines = _distinct_lines(part.column("text"))
                yield pa.RecordBatch.from_arrays([part.column("_text").take(pa.array(rows)), pa.array(lines)], ["_text", "line"])

    held = docs.select(key.alias("_text"), F.col(text_col).alias("text")).mapInArrow(find, "_text long, line long")
    dropped = held.join(common, "line").groupBy("_text").agg(F.collect_set("line").alias("_dropped"))
    return docs.withColumn("_text", key).join(materialize(dropped, "dropped-lines"), "_text", "left").drop("_text")


def drop_lines(docs: DataFrame, common: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Take the lines whose hashes are in ``common`` out of every text.

    Returns the rows of ``docs`` with the remaining lines, joined by line feeds, as
    text, and with ``n_lines`` (before) and ``n_dropped``; columns of these names are
    replaced, all others stay. Texts without a common line are unchanged. A null text
    becomes an empty one, which is one blank line. Blank lines always stay. Repeated rows are
    treated alike, and an empty table gives no rows.

    Up to ``SENT_LINES`` common lines go to every task, and texts stay where they are.
    Beyond that, each text is joined with its own common lines.
    """
    docs, common = docs.drop("n_lines", "n_dropped"), materialize(common, "common-lines")
    fields = [f for f in docs.schema.fields if f.name != text_col]
    schema = T.StructType([*fields, T.StructField(text_col, T.StringType()), T.StructField("n_lines", T.LongType()), T.StructField("n_dropped", T.LongType())])
    sent = None
    if common.count() <= SENT_LINES:
        known = np.sort(common.toArrow()["line"].to_numpy())
        sent = docs.sparkSession.sparkContext.broadcast(np.append(known, np.int64(0)))
    else:
        # equal rows drop the same lines, so they can share a key
        docs = _marked(docs, common, F.xxhash64(F.col(id_col), F.col(text_col)), text_col)

    def is_common(part: pa.RecordBatch, lines: Lines) -> np.ndarray:
        keys = lines.keys.view(np.int64)
        if sent is not None:
            known = sent.value[:-1]
            return sent.value[np.searchsorted(known, keys)] == keys if len(known) else np.zeros(len(keys), dtype=bool)
        found, sets = np.zeros(len(keys), dtype=bool), part.column("_dropped")
        for row in np.flatnonzero(sets.is_valid().to_numpy(zero_copy_only=False)):
            here = slice(lines.first[row], lines.first[row + 1])
            found[here] = np.isin(keys[here], sets[row].values.to_numpy())
        return found

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, text_col):
                data, bounds = text_bytes(part.column(text_col))
                lines = line_table(data, bounds)
                gone = is_common(part, lines) & ~lines.blank
                counts = np.bincount(lines.rows, gone, part.num_rows).astype(np.int64)
                texts = part.column(text_col).fill_null("").to_pylist()
                for row in np.flatnonzero(counts):
                    stay = np.flatnonzero(~gone[lines.first[row] : lines.first[row + 1]]) + lines.first[row]
                    texts[row] = b"\n".join([data[lines.starts[k] : lines.ends[k]].tobytes() for k in stay]).decode()
                made = [pa.array(texts, pa.string()), pa.array(np.diff(lines.first)), pa.array(counts)]
                yield pa.RecordBatch.from_arrays([*(part.column(f.name) for f in fields), *made], schema.names)

    return docs.mapInArrow(cut, schema)


def landed_batches(table: DataFrame, most: int) -> list[DataFrame]:
    """Cut a table read from files into at most ``most`` batches of whole files."""
    path = F.col("_metadata.file_path")
    files = sorted(r[0] for r in table.select(path).distinct().collect())
    parts = [files[k::most] for k in range(min(most, len(files)))]
    return [table.where(path.isin(part)) for part in parts]


def drop_common_lines(
    batches: list[DataFrame], docs: DataFrame, min_docs: int = 10, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Take the lines that at least ``min_docs`` documents of all ``batches`` hold out of ``docs``.

    Lines are compared without outer white space and the case of A to Z, by 64-bit
    hashes. See ``drop_lines`` for what is returned. Without batches nothing is dropped.
    """
    runs = LineRuns(docs.sparkSession, scratch_path(docs.sparkSession, "line-runs"), min_docs)
    for number, batch in enumerate(batches):
        runs.add(batch, number, text_col)
    common = runs.common(len(batches)) if batches else docs.sparkSession.createDataFrame([], "line long")
    return drop_lines(docs, common, id_col, text_col)
