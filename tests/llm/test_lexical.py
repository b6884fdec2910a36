import math
import random
import re
from collections import Counter

import pytest

from riskloom.llm import lexical
from riskloom.llm.lexical import ranked_search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text):
    return [re.sub("[A-Z]", lambda m: m[0].lower(), t) for t in TERM.findall(text or "")]


def brute(docs, items, k):
    bags = [(i, Counter(terms(t))) for i, t in docs]
    bags = [(i, b, b.total()) for i, b in bags if b]
    n, total = len(bags), sum(size for *_, size in bags)
    held = Counter(t for _, b, _ in bags for t in b)
    out = []
    for item, text in set(items):
        found = []
        for i, bag, size in bags:
            m = 25 + 75 * size * n // total
            score = 0
            for t in terms(text):
                if t in bag:
                    score += math.floor(1000 * math.log((2 * n + 2) / (2 * held[t] + 1))) * (10**9 * bag[t] // (1000 * bag[t] + 8 * m))
            if score > 0 and i is not None:
                found.append((-score, i))
        out += [(item, r, i, -s) for r, (s, i) in enumerate(sorted(found)[:k], 1)]
    return sorted(out)


@pytest.mark.parametrize("item_bytes", [lexical.ITEM_BYTES, 400])
def test_equals_brute_force_with_copies_and_ties(spark, monkeypatch, item_bytes):
    monkeypatch.setattr(lexical, "ITEM_BYTES", item_bytes)
    monkeypatch.setattr(lexical, "MATCHES", 50)
    rng = random.Random(2)
    words = [a + b for a in "abcÉ" for b in ("", "x", "Y", "9", "ñ")] + ["the"] * 20
    text = lambda n: rng.choice([" ", ", ", "-"]).join(rng.choices(words, k=n))
    docs = [text(rng.choice([1, 3, 30, 200])) for _ in range(120)]
    docs += rng.choices(docs, k=150) + [docs[0]] * 40 + [None, "", "?!", "the " * 3000]
    rng.shuffle(docs)
    docs = list(enumerate(docs)) + [(None, docs[0])]
    items = [(i, text(rng.choice([1, 5, 40]))) for i in range(25)] + [(90, None), (91, ""), (92, "unheard of"), (93, "the")]
    items += items[:2]
    left = spark.createDataFrame([(i, t, 1) for i, t in docs], "doc_id long, text string, score int").repartition(5)
    right = spark.createDataFrame([(i, t, 1) for i, t in items], "item_id long, text string, rank int")
    got = ranked_search(left, right, k=10)
    assert got.columns == ["item_id", "rank", "doc_id", "score"]
    assert sorted(tuple(r) for r in got.collect()) == brute(docs, [i for i in items if i[1] is not None], 10)


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    items = spark.createDataFrame([(1, "a")], "item_id long, text string")
    assert ranked_search(docs.limit(0), items).count() == 0
    assert ranked_search(docs, items.limit(0)).count() == 0
