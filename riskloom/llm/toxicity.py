"""Toxicity scores from subword bags.

Each word is a bag of character n-grams. Their vectors are averaged and fed to
a linear softmax; vectors and softmax are trained together, so a misspelling
that no one has labelled still shares most of its n-grams with the word it
hides. A text is as toxic as its most toxic word: one insult in a long text
counts as much as in a short one.

Labels belong to texts, not words. Training starts with every word under its
text's label, then lets toxic texts keep only their suspect words as toxic.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, functions as F
from pyspark.sql import types as T

from riskloom.llm.samples import labelled_hashes, sampled_texts
from riskloom.llm.words import SEGMENT, slices, text_bytes

NGRAMS = (3, 4, 5, 6)
SLOT_BITS = 18
DIMENSIONS = 8
#: Evidence from which a word of a toxic text is held to be a cause of its label.
SUSPECT = 1.5
_FACTORS = (np.random.default_rng(7).integers(1, 2**31, max(NGRAMS)) * 2 + 1).astype(np.uint32)
#: Case of A to Z is ignored; white space and ASCII punctuation end a word.
_PLAIN = np.arange(256, dtype=np.uint32)
_PLAIN[65:91] += 32
_PLAIN[[b for b in range(128) if not chr(b).isalnum()]] = 32


def _padded(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Joined bytes with spaces around every text, and where each text begins."""
    data, bounds = text_bytes(texts)
    n = len(bounds) - 1
    out = np.full(len(data) + n + 1, 32, dtype=np.uint8)
    out[np.arange(len(data)) + np.repeat(np.arange(1, n + 1), np.diff(bounds))] = data
    return out, bounds + np.arange(n + 1)


def _word_ngrams(data: np.ndarray) -> tuple[np.ndarray, Iterator[tuple[np.ndarray, np.ndarray]]]:
    """The place before each word, and for each n every position's n-gram slot and whether it counts.

    An n-gram counts if it lies in one word with at most one boundary on either
    side. It belongs to the last word that begins at or after its first byte.
    """
    plain = _PLAIN[data]
    outside = plain == 32
    begins = np.flatnonzero(outside[:-1] & ~outside[1:])

    def each() -> Iterator[tuple[np.ndarray, np.ndarray]]:
        breaks = np.cumsum(outside)
        code = np.zeros(len(plain), dtype=np.uint32)
        for n in range(1, max(NGRAMS) + 1):
            size = max(0, len(plain) - n + 1)
            code[:size] += plain[n - 1 :] * _FACTORS[n - 1]
            if n in NGRAMS:
                counts = np.zeros(len(plain), dtype=bool)
                counts[:size] = breaks[n - 2 : n - 2 + size] == breaks[:size]
                yield ((code ^ (code >> np.uint32(15))) * np.uint32(2654435761)) >> np.uint32(32 - SLOT_BITS), counts

    return begins, each()


@dataclass(frozen=True)
class ToxicityModel:
    """Evidence per n-gram slot, and the logistic scale of a text's strongest word."""

    evidence: np.ndarray
    slope: float
    offset: float

    def word_evidence(self, data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Each word's place and its mean n-gram evidence."""
        places, found, at = [], [], 0
        while at < len(data) - 1:
            stop = min(at + SEGMENT, len(data))
            while stop < len(data) and _PLAIN[data[stop - 1]] != 32:
                stop += 1
            begins, ngrams = _word_ngrams(data[at:stop])
            if len(begins):
                sums, sizes = np.zeros(len(begins)), np.zeros(len(begins))
                for slots, counts in ngrams:
                    sums += np.add.reduceat(np.where(counts, self.evidence[slots], 0), begins)
                    sizes += np.add.reduceat(counts, begins, dtype=np.int64)
                places.append(begins + at)
                found.append(sums / np.maximum(sizes, 1))
            at = stop - 1
        return (np.concatenate(places), np.concatenate(found)) if places else (np.empty(0, np.int64), np.empty(0))

    def strongest(self, texts: pa.Array) -> np.ndarray:
        """Evidence of each text's most toxic word; minus infinity without words."""
        data, starts = _padded(texts)
        places, found = self.word_evidence(data)
        out = np.full(len(starts) - 1, -np.inf)
        np.maximum.at(out, np.searchsorted(starts, places, "right") - 1, found)
        return out

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        strongest = np.clip(self.strongest(texts), -50, 50)
        return 1 / (1 + np.exp(-np.clip(self.slope * strongest + self.offset, -30, 30)))


def _bags(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """All n-gram slots word by word, and where each word's begin."""
    data, _ = _padded(pa.array(words))
    begins, ngrams = _word_ngrams(data)
    owner, slots = [], []
    for slot, counts in ngrams:
        at = np.flatnonzero(counts)
        at = at[at >= begins[0]]
        owner.append(np.searchsorted(begins, at, "right") - 1)
        slots.append(slot[at])
    owner, slots = np.concatenate(owner), np.concatenate(slots)
    order = np.argsort(owner, kind="stable")
    return slots[order].astype(np.int64), np.searchsorted(owner[order], np.arange(len(begins)))


def _train_words(slots, first, toxic, clean, vectors, softmax, steps: int, rate: float = 0.05) -> None:
    """Joint full-batch Adam steps; ``toxic`` and ``clean`` are each word's label weights."""
    used, local = np.unique(slots, return_inverse=True)
    sizes = np.diff(np.append(first, len(slots)))[:, None]
    table = vectors[used]
    total = toxic.sum() + clean.sum()
    moments = [(np.zeros_like(x), np.zeros_like(x)) for x in (table, softmax)]
    for step in range(1, steps + 1):
        means = np.add.reduceat(table[local], first) / sizes
        scores = means @ softmax[:-1] + softmax[-1]
        chance = 1 / (1 + np.exp(scores[:, 0] - scores[:, 1]))
        error = ((toxic + clean) * chance - toxic) / total
        error = np.stack([-error, error], axis=1)
        pull = (error @ softmax[:-1].T) / sizes
        spread = np.repeat(pull, sizes[:, 0], axis=0)
        slopes = (
            np.stack([np.bincount(local, spread[:, d], len(used)) for d in range(table.shape[1])], axis=1) + 1e-7 * table,
            np.vstack([means.T @ error, error.sum(axis=0)]),
        )
        for value, slope, (mean, square) in zip((table, softmax), slopes, moments):
            mean += 0.1 * (slope - mean)
            square += 0.01 * (slope**2 - square)
            value -= rate * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-9)
    vectors[used] = table


def _calibrate(strongest: np.ndarray, toxic: np.ndarray, weights: np.ndarray) -> tuple[float, float]:
    """Slope and offset of a logistic curve through labelled texts (Newton steps, slightly ridged)."""
    inputs = np.stack([strongest, np.ones(len(strongest))], axis=1)
    curve = np.zeros(2)
    for _ in range(30):
        chance = 1 / (1 + np.exp(-np.clip(inputs @ curve, -30, 30)))
        bend = (inputs * (weights * chance * (1 - chance))[:, None]).T @ inputs + 1e-2 * np.eye(2)
        curve -= np.linalg.solve(bend, inputs.T @ (weights * (chance - toxic)) + 1e-2 * curve)
    return float(curve[0]), float(curve[1])


def fit_toxicity(
    docs: DataFrame, labels: DataFrame | None = None, text_col: str = "text", label_col: str = "toxic", id_col: str = "doc_id",
    max_texts: int = 5000, max_chars: int = 20_000, min_texts: int = 3, seed: int = 11,
) -> ToxicityModel:
    """Train on at most ``max_texts`` labelled texts of at most ``max_chars`` characters, half of them toxic if there are enough.

    ``labels`` holds the labels by ``id_col``; without it, they are a column of ``docs``.
    The sample is drawn by a hash of the text, so it doesn't depend on the
    partitioning. Copies with the same label count once in it. Words in fewer than ``min_texts`` of its texts teach nothing. Rows with a null text or label teach nothing. Without both
    labels, every text gets the overall rate of toxic labels.
    """
    rows = labelled_hashes(docs.where(F.col(text_col).isNotNull()), labels, (F.col(label_col) == 1).cast("int"), id_col, text_col)
    counts = {r["label"]: r["count"] for r in rows.groupBy("label").count().collect()}
    rate = counts.get(1, 0) / max(1, sum(counts.values()))
    place = F.xxhash64(F.lit(seed), "hash").alias("place")
    short = rows.where(F.col("chars") <= max_chars).groupBy("hash", "label").agg(F.min("id").alias("id")).select("*", place)
    draw = lambda label: short.where(F.col("label") == label).orderBy("place", "hash").limit(max_texts // 2)
    drawn = sampled_texts(docs, draw(1).unionByName(draw(0)), id_col, text_col).orderBy("place", "text").toArrow()
    sample = [drawn.filter(pc.equal(drawn["label"], label)) for label in (1, 0)]
    flat = ToxicityModel(np.zeros(1 << SLOT_BITS), 0.0, float(np.log((rate + 1e-6) / (1 - rate + 1e-6))))
    if not all(part.num_rows for part in sample):
        return flat
    texts = pa.chunked_array([part["text"].combine_chunks().cast(pa.large_string()) for part in sample]).combine_chunks()
    toxic = np.repeat([1, 0], [part.num_rows for part in sample])

    table = bytes(int(b) if b < 128 else k for k, b in enumerate(_PLAIN))
    words = [sorted({w.decode("utf-8", "ignore") for w in t.encode().translate(table).split()}) for t in texts.to_pylist()]
    shared = {w for w, n in Counter(w for ws in words for w in ws).items() if n >= min_texts}
    words = [[w for w in ws if w in shared] for ws in words]
    names, every = np.unique(np.array([w for ws in words for w in ws], dtype=object), return_inverse=True)
    owner = np.repeat(np.arange(len(words)), [len(ws) for ws in words])
    if not len(names):
        return flat
    slots, first = _bags(names.tolist())
    random = np.random.default_rng(seed)
    vectors = random.normal(0, 0.1, (1 << SLOT_BITS, DIMENSIONS)).astype(np.float32)
    softmax = random.normal(0, 0.1, (DIMENSIONS + 1, 2))
    share = np.array([1 / max(1, (toxic == 0).sum()), 1 / max(1, (toxic == 1).sum())])[toxic] * len(toxic)
    guilty = toxic[owner] == 1
    for steps in (30, 30, 30):
        weights = lambda kept: np.bincount(every[kept], share[owner[kept]], len(names))
        _train_words(slots, first, weights(guilty), weights(~guilty), vectors, softmax, steps)
        evidence = vectors @ (softmax[:-1, 1] - softmax[:-1, 0]) + (softmax[-1, 1] - softmax[-1, 0])
        found = (np.add.reduceat(evidence[slots], first) / np.diff(np.append(first, len(slots))))[every]
        guilty = (toxic[owner] == 1) & (found >= SUSPECT)
    seen = np.bincount(slots, minlength=1 << SLOT_BITS) > 0
    evidence[~seen] = np.median(found)
    model = ToxicityModel(evidence.astype(np.float32), 1.0, 0.0)
    strongest = np.clip(model.strongest(texts), -50, 50)
    truly = np.where(toxic == 1, rate / (toxic == 1).mean(), (1 - rate) / (toxic == 0).mean())
    return ToxicityModel(model.evidence, *_calibrate(strongest, toxic, truly))


def score_toxicity(df: DataFrame, model: ToxicityModel, text_col: str = "text", into: str = "toxicity") -> DataFrame:
    """Add the probability that a text would be labelled toxic, from its words alone.

    Texts are read whole. Null and empty texts get the least score. All rows
    and other columns stay; a column named ``into`` is replaced.
    """
    df = df.drop(into)
    schema = T.StructType([*df.schema.fields, T.StructField(into, T.DoubleType())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, text_col):
                scores = pa.array(model.probabilities(part.column(text_col)))
                yield pa.RecordBatch.from_arrays([*part.columns, scores], [*part.schema.names, into])

    return df.mapInArrow(run, schema)
