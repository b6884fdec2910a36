"""Byte-level BPE encoding and decoding inside Spark tasks.

A text is cut into pieces by a split pattern. The bytes of all pieces that aren't
tokens by themselves lie in one array. Each round merges every piece's leftmost
pair of minimum rank, until no neighbours are in the merge table. Decoding
takes the tokens' bytes from the vocabulary, in order.

Repeated runs of text are looked up, not merged again: a task keeps those of its
latest texts, up to ``KEPT_BYTES``. A piece of many bytes needs as many rounds, so
those above ``LONG_PIECE`` bytes, such as encoded files, take the same merges
from a heap, in a time that hardly grows faster than their length.
"""

from __future__ import annotations

import base64
import re
from array import array
from collections.abc import Iterator
from functools import cached_property, lru_cache
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from riskloom.llm.words import slices, text_bytes

SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
KEPT_BYTES = 120_000_000
#: Python's own bytes for a run and its ids, beside their contents.
RUN_BYTES = 200
TEXT_BYTES = 1 << 22
#: Bytes of pieces that are merged together.
MERGED_AT_ONCE = 1 << 18
LONG_PIECE = 100
TOKENS_AT_ONCE = 250_000
#: Stands for no token; above every rank.
NONE = (1 << 31) - 1

#: Unicode white space. The split pattern always cuts where it begins, so a
#: run of white space with the characters after it is split on its own.
_SPACE = "\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
_RUNS = re.compile(f"[{_SPACE}]*[^{_SPACE}]+|[{_SPACE}]+")


def read_ranks(path: str) -> bytes:
    """A rank file: one line per token, its bytes in base64 and its rank."""
    with open(path, "rb") as file:
        return file.read()


class _Tokenizer:
    """Merge table, vocabulary and the runs of text met last."""

    def __init__(self, ranks: bytes, pattern: str):
        lines = [line.split() for line in ranks.splitlines() if line]
        self.ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
        self.single = np.array([self.ranks[bytes([b])] for b in range(256)])
        self.pattern = regex.compile(pattern)
        self.runs: dict[str, bytes] = {}
        self.older: dict[str, bytes] = {}
        self.kept_bytes = 0

    @cached_property
    def merges(self) -> tuple[np.ndarray, np.ndarray]:
        """Sorted pairs of tokens and what they merge into; made when first needed, as a process may only decode."""
        known, triples = self.ranks, array("q", [NONE, NONE, NONE])
        for word, rank in known.items():
            for k in range(1, len(word)):
                if word[:k] in known and word[k:] in known:
                    triples.extend((known[word[:k]], known[word[k:]], rank))
        left, right, merged = np.array(triples).reshape(-1, 3).T
        pairs = left << 32 | right
        order = np.argsort(pairs)
        return pairs[order], merged[order]

    @cached_property
    def vocabulary(self) -> pa.Array:
        """The bytes of every token by its id, and null at the end."""
        words: list[bytes | None] = [None] * (max(self.ranks.values()) + 2)
        for word, rank in self.ranks.items():
            words[rank] = word
        return pa.array(words, pa.large_binary())

    def _merged(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The tokens that neighbours merge into, or ``NONE``."""
        pairs, merged = self.merges
        wanted = left << 32 | right
        at = np.searchsorted(pairs, wanted)
        return np.where(pairs[at] == wanted, merged[at], NONE)

    def _merge(self, pieces: list[bytes]) -> list[bytes]:
        """Packed token ids of pieces that aren't tokens themselves."""
        tokens = self.single[np.frombuffer(b"".join(pieces), dtype=np.uint8)]
        sizes = np.array([len(p) for p in pieces])
        piece = np.repeat(np.arange(len(pieces)), sizes)
        merged = np.full(len(tokens), NONE)  # what each token and the next of its piece make
        inner = np.flatnonzero(piece[:-1] == piece[1:])
        merged[inner] = self._merged(tokens[inner], tokens[inner + 1])
        done = []
        while len(sizes):
            ends = np.cumsum(sizes)
            best = np.minimum.reduceat(merged << 32 | np.arange(len(merged)), ends - sizes)
            going = best >> 32 < NONE
            kept = np.repeat(going, sizes)
            done.append((piece[~kept], tokens[~kept]))
            at, starts, ends = best[going] & 0xFFFFFFFF, (ends - sizes)[going], ends[going]
            tokens[at] = merged[at]
            merged[at] = NONE
            followed, led = at[at + 2 < ends], at[at > starts]
            merged[followed] = self._merged(tokens[followed], tokens[followed + 2])
            merged[led - 1] = self._merged(tokens[led - 1], tokens[led])
            kept[at + 1] = False
            tokens, piece, merged, sizes = tokens[kept], piece[kept], merged[kept], sizes[going] - 1
        piece, tokens = map(np.concatenate, zip(*done))
        packed = tokens[np.argsort(piece, kind="stable")].astype("<u4").tobytes()
        ends = (4 * np.cumsum(np.bincount(piece))).tolist()
        return [packed[a:b] for a, b in zip([0, *ends[:-1]], ends)]

    def _merge_long(self, piece: bytes) -> bytes:
        """Packed token ids of one piece, its leftmost pair of minimum rank always merged first."""
        rank_of, size = self.ranks.get, len(piece)
        ends = array("q", range(1, size + 1))  # by a token's first byte; 0 inside tokens
        before = array("q", range(-1, size))
        heap = [rank << 40 | at for at in range(size - 1) if (rank := rank_of(piece[at : at + 2])) is not None]
        heapify(heap)
        while heap:
            rank, at = divmod(heappop(heap), 1 << 40)
            middle = ends[at]
            # pairs that have changed since have another rank, or none
            if not 0 < middle < size or rank_of(piece[at : ends[middle]]) != rank:
                continue
            ends[at], ends[middle] = ends[middle], 0
            before[ends[at]] = at
            for start, following in ((before[at], at), (at, ends[at])):
                if start >= 0 and following < size and (rank := rank_of(piece[start : ends[following]])) is not None:
                    heappush(heap, rank << 40 | start)
        ids, at = array("I"), 0
        while at < size:
            ids.append(self.ranks[piece[at : ends[at]]])
            at = ends[at]
        return np.array(ids, "<u4").tobytes()

    def _known(self, run: str) -> bytes | None:
        ids = self.runs.get(run)
        return self.older.get(run) if ids is None else ids

    def _keep(self, run: str, ids: bytes) -> None:
        self.runs[run] = ids
        self.kept_bytes += RUN_BYTES + len(run) + len(ids)

    def _learn(self, runs: list[str]) -> None:
        split = [self.pattern.findall(run) for run in runs]
        pieces, unknown, size = {}, {}, 0
        for piece in set().union(*split):
            data = piece.encode()
            if data in self.ranks:
                pieces[piece] = self.ranks[data].to_bytes(4, "little")
            elif (ids := self._known(piece)) is not None and piece.strip().isalpha():
                pieces[piece] = ids
            elif len(data) > LONG_PIECE:
                pieces[piece] = self._merge_long(data)
            else:
                unknown[piece] = data
                size += len(data)
                if size >= MERGED_AT_ONCE:
                    pieces.update(zip(unknown, self._merge(list(unknown.values()))))
                    unknown, size = {}, 0
        if unknown:
            pieces.update(zip(unknown, self._merge(list(unknown.values()))))
        for run, parts in zip(runs, split):
            self._keep(run, b"".join([pieces[p] for p in parts]))
            # letters are one piece wherever they stand, so they are known on their own too
            if len(parts) > 1 and len(pieces[parts[0]]) > 4 and parts[0] not in self.runs and parts[0].strip().isalpha():
                self._keep(parts[0], pieces[parts[0]])

    def encode(self, texts: list[str | None]) -> list[bytes]:
        cut = [_RUNS.findall(text or "") for text in texts]
        new = []
        for run in set().union(*cut).difference(self.runs):
            ids = self.older.get(run)
            if ids is None:
                new.append(run)
            else:
                self._keep(run, ids)
        if new:
            self._learn(new)
        ids = self.runs.__getitem__
        packed = [b"".join(map(ids, runs)) for runs in cut]
        if self.kept_bytes > KEPT_BYTES // 2:
            # runs that are met again before the next change stay known
            self.older, self.runs, self.kept_bytes = self.runs, {}, 0
        return packed

    def decode(self, packed: list[bytes | None]) -> list[bytes]:
        tokens = np.frombuffer(b"".join(p or b"" for p in packed), dtype="<u4")
        words = self.vocabulary.take(pa.array(np.minimum(tokens, len(self.vocabulary) - 1)))
        data, bounds = text_bytes(words)
        ends = bounds[np.cumsum([len(p or b"") // 4 for p in packed], dtype=np.int64)].tolist()
        return [data[a:b].tobytes() for a, b in zip([0, *ends[:-1]], ends)]


@lru_cache(maxsize=2)
def _tokenizer(ranks: bytes, pattern: str) -> _Tokenizer:
    return _Tokenizer(ranks, pattern)


def _with_column(df: DataFrame, column: str, into: str, size: int, convert) -> DataFrame:
    """Add a binary column, made from ``column`` in runs of rows of bounded size."""
    if into in df.columns:
        df = df.drop(into)
    schema = T.StructType([*df.schema.fields, T.StructField(into, T.BinaryType())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        try:
            for batch in batches:
                for part in slices(batch, column, size):
                    made = pa.array(convert(part.column(column).to_pylist()), pa.binary())
                    yield pa.RecordBatch.from_arrays([*part.columns, made], [*part.schema.names, into])
        finally:
            # Spark keeps worker processes for later jobs, which need the memory
            _tokenizer.cache_clear()
            pa.default_memory_pool().release_unused()

    return df.mapInArrow(run, schema)


def encode(df: DataFrame, ranks: bytes, text_col: str = "text", into: str = "token_ids", pattern: str = SPLIT_PATTERN) -> DataFrame:
    """Add the token ids of every whole text, packed as little-endian unsigned 32-bit integers.

    Strings of special tokens are ordinary text. Null and empty texts have no
    tokens. All rows and other columns stay; a column named ``into`` is replaced.
    """
    return _with_column(df, text_col, into, TEXT_BYTES, lambda texts: _tokenizer(ranks, pattern).encode(texts))


def decode(df: DataFrame, ranks: bytes, ids_col: str = "token_ids", into: str = "decoded", pattern: str = SPLIT_PATTERN) -> DataFrame:
    """Add the bytes that packed token ids stand for; null ids give none, unknown ids are left out."""
    return _with_column(df, ids_col, into, 4 * TOKENS_AT_ONCE, lambda ids: _tokenizer(ranks, pattern).decode(ids))
