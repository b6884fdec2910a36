"""Whole columns of text as NumPy arrays: bytes, words and word hashes.

A word is a run of bytes other than space, tab, line feed, vertical tab, form
feed and carriage return. These bytes never occur inside a longer UTF-8
character, so texts are cut without being decoded. Letters A to Z count as
a to z unless asked otherwise. Words are hashed ``HASHED_AT_ONCE`` bytes at a time, so that work memory
is bounded however long a single text is.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

SEGMENT = 1 << 21
#: Bytes whose words are hashed at a time: eight bytes of several arrays stand for each.
HASHED_AT_ONCE = 1 << 18

_seeds = np.random.default_rng(20240229)
_BYTE_CODES = _seeds.integers(1, 2**64, 256, dtype=np.uint64, endpoint=False)
_BASE = int(_seeds.integers(1, 2**63)) * 2 + 1
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
IS_SPACE = np.zeros(256, dtype=bool)
IS_SPACE[[9, 10, 11, 12, 13, 32]] = True


def _powers(base: int, n: int) -> np.ndarray:
    out = np.empty(n, dtype=np.uint64)
    out[0] = 1
    filled = 1
    while filled < n:
        step = min(filled, n - filled)
        factor = np.uint64(pow(base, filled, 2**64))
        out[filled : filled + step] = out[:step] * factor
        filled += step
    return out


_POWERS: dict[str, np.ndarray] = {}


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash base and of its inverse modulo 2**64."""
    if len(_POWERS.get("up", ())) < n:
        _POWERS["up"] = _powers(_BASE, n)
        _POWERS["down"] = _powers(pow(_BASE, -1, 2**64), n)
    return _POWERS["up"], _POWERS["down"]


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every bit depends on every input bit."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def text_bytes(column: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts end to end, and each text's offsets; null is empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
        if isinstance(column, pa.ChunkedArray):
            column = pa.concat_arrays(column.chunks) if column.num_chunks else pa.array([], column.type)
    column = column.cast(pa.large_binary())
    if column.null_count:
        column = column.fill_null(b"")
    n = len(column)
    _, offsets, data = column.buffers()
    if n == 0 or data is None:
        return np.empty(0, dtype=np.uint8), np.zeros(n + 1, dtype=np.int64)
    bounds = np.frombuffer(offsets, dtype=np.int64)[column.offset : column.offset + n + 1]
    return np.frombuffer(data, dtype=np.uint8)[bounds[0] : bounds[-1]], bounds - bounds[0]


@dataclass
class Words:
    """The words of a column of texts, in order."""

    hashes: np.ndarray  # uint64 per word
    starts: np.ndarray  # first byte of each word in the joined texts
    ends: np.ndarray  # byte after each word
    first: np.ndarray  # per text, its first word's position; one more at the end

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    @property
    def rows(self) -> np.ndarray:
        """The text each word belongs to."""
        return np.repeat(np.arange(len(self.first) - 1), self.counts)


def word_table(data: np.ndarray, bounds: np.ndarray, fold_case: bool = True) -> Words:
    """Find and hash every word of texts given as joined bytes and offsets."""
    edges = np.unique(bounds[(bounds > 0) & (bounds < len(data))])
    hashes, starts, ends = [], [], []
    at = 0
    while at < len(data):
        stop = min(at + HASHED_AT_ONCE, len(data))
        while stop < len(data):  # never cut inside a word
            ahead = np.flatnonzero(IS_SPACE[data[stop : stop + HASHED_AT_ONCE]])
            stop = min(stop + (int(ahead[0]) if len(ahead) else HASHED_AT_ONCE), len(data))
            if len(ahead):
                break
        piece = data[at:stop]
        inside = ~IS_SPACE[piece]
        opens = inside.copy()
        opens[1:] &= ~inside[:-1]
        cuts = edges[np.searchsorted(edges, at, "right") : np.searchsorted(edges, stop)] - at
        opens[cuts] = inside[cuts]
        begin = np.flatnonzero(opens)
        if len(begin):
            closes = np.empty(len(piece), dtype=bool)
            closes[:-1] = inside[:-1] & (~inside[1:] | opens[1:])
            closes[-1] = inside[-1]
            end = np.flatnonzero(closes) + 1
            up, down = _power_tables(len(piece) + 1)
            codes = _BYTE_CODES[_LOWER[piece] if fold_case else piece]
            codes *= up[: len(piece)]
            codes[~inside] = 0
            sums = np.add.reduceat(codes, begin) * down[begin]
            hashes.append(mix(sums + (end - begin).astype(np.uint64)))
            starts.append(begin + at)
            ends.append(end + at)
        at = stop
    join = lambda parts, kind: np.concatenate(parts) if parts else np.empty(0, dtype=kind)
    start = join(starts, np.int64)
    return Words(join(hashes, np.uint64), start, join(ends, np.int64), np.searchsorted(start, bounds))


def slices(batch: pa.RecordBatch, column: str, size: int = SEGMENT) -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of rows with about ``size`` bytes of text each, whole texts only."""
    _, bounds = text_bytes(batch.column(column))
    at = 0
    while at < batch.num_rows:
        stop = max(at + 1, int(np.searchsorted(bounds, bounds[at] + size, "right")) - 1)
        yield batch.slice(at, stop - at)
        at = stop


def windows(hashes: np.ndarray, size: int) -> np.ndarray:
    """Hash of each run of ``size`` words, by its first word; runs may cross texts."""
    n = len(hashes) - size + 1
    if n <= 0:
        return np.empty(0, dtype=np.uint64)
    out = np.zeros(n, dtype=np.uint64)
    for k in range(size):
        out *= np.uint64(0x9E3779B97F4A7C15)
        out += hashes[k : k + n]
    return mix(out)


def sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Per text, the sum of a value given for every byte or word."""
    total = np.concatenate([[0], np.cumsum(values)])
    return total[bounds[1:]] - total[bounds[:-1]]
