import base64
import os
import random
import struct
import sys

import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings, strategies as st

from riskloom.llm import bpe
from riskloom.llm.bpe import SPLIT_PATTERN, _tokenizer, decode, encode, read_ranks

TEXTS = [
    "", None, "Hello world, it's 42!", "  two  spaces \n\n and\t\ttabs \n", "straße élan 你好 😀", "a\n b\n\n  c  d　e", "x" * 3000,
    "\x00\x1c nul \x1f.\x1c", "<|endoftext|> ok", "don't DON'T 'll", "word " * 50_000, " ", "\n", "ünïcödé" * 9, "  x \x85",
]


@pytest.fixture(scope="module")
def ranks(tokenizer_dir):
    return read_ranks(os.path.join(tokenizer_dir, "byte_bpe_multi_50k.tiktoken"))


@pytest.fixture(scope="module")
def expected(ranks):
    table = {base64.b64decode(a): int(b) for a, b in map(bytes.split, ranks.splitlines())}
    return tiktoken.Encoding("own", pat_str=SPLIT_PATTERN, mergeable_ranks=table, special_tokens={}).encode_ordinary


def test_ids_equal_a_public_tokenizer_and_decode_to_the_text(spark, ranks, expected):
    rows = [(i, t, "clash", "clash") for i, t in enumerate(TEXTS)] + [(2, TEXTS[2], None, None)]
    df = spark.createDataFrame(rows, "doc_id long, text string, token_ids string, decoded string")
    got = decode(encode(df, ranks), ranks).collect()
    assert len(got) == len(rows)
    for r in got:
        ids = list(struct.unpack(f"<{len(r['token_ids']) // 4}I", r["token_ids"]))
        assert ids == expected(r["text"] or "")
        assert bytes(r["decoded"]) == (r["text"] or "").encode()
    assert decode(encode(df.limit(0), ranks), ranks).count() == 0


def test_long_runs_and_many_long_pieces(ranks, expected):
    rng = random.Random(5)
    draw = lambda letters, n: "".join(rng.choices(letters, k=n))
    texts = ["x" * 100_000, "=" * 20_001, draw("abcdefghinorst", 50_000), draw("的一是不了人我在有他", 5000)]
    texts.append(" ".join(draw("的一是不了人我在有他", 100) for _ in range(1500)))
    packed = _tokenizer(ranks, SPLIT_PATTERN).encode(texts)
    for ids, text in zip(packed, texts):
        assert list(struct.unpack(f"<{len(ids) // 4}I", ids)) == expected(text)


def test_workers_hold_no_tokenizer_after_a_task(spark, ranks):
    def held(batches):
        for batch in batches:
            yield pa.RecordBatch.from_pydict({"held": pa.array([bpe._tokenizer.cache_info().currsize])})

    texts = spark.range(0, 16, 1, 8).selectExpr("concat('unheardofword', id) AS text")
    assert encode(texts, ranks).where("length(token_ids) > 0").count() == 16
    assert {r["held"] for r in spark.range(0, 16, 1, 8).mapInArrow(held, "held long").collect()} == {0}


def test_kept_runs_are_bounded(ranks, expected):
    tokenizer = bpe._Tokenizer(ranks, SPLIT_PATTERN)
    rng = random.Random(6)
    for _ in range(12):
        text = " ".join("".join(rng.choices("abcdefghinorst", k=8)) for _ in range(60_000))
        (packed,) = tokenizer.encode([text])
        kept = [*tokenizer.runs.items(), *tokenizer.older.items()]
        assert sum(sys.getsizeof(run) + sys.getsizeof(ids) for run, ids in kept) < bpe.KEPT_BYTES
    assert list(struct.unpack(f"<{len(packed) // 4}I", packed)) == expected(text)
    assert tokenizer.decode([packed, None, packed[:40]]) == [text.encode(), b"", tokenizer.decode([packed[:40]])[0]]


@settings(max_examples=60, deadline=None)
@given(st.lists(st.text(alphabet=st.one_of(st.sampled_from(" \n\t\x85 abAB'st.12é"), st.characters(exclude_categories=["Cs"])), max_size=30), min_size=1, max_size=5))
def test_any_text_matches(ranks, expected, texts):
    tokenizer = _tokenizer(ranks, SPLIT_PATTERN)
    packed = tokenizer.encode(texts)
    assert [list(struct.unpack(f"<{len(p) // 4}I", p)) for p in packed] == [expected(t) for t in texts]
    assert tokenizer.decode(packed) == [t.encode() for t in texts]
