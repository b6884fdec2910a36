import random
from collections import Counter
from itertools import combinations
from zlib import crc32

import numpy as np
import pytest

from riskloom.llm.spelling import GRAM_SLOTS, lower_ascii, prefix_and_pivots, spelling_variants, words_of


def one_edit(a, b):
    if abs(len(a) - len(b)) > 1 or a == b:
        return False
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    a, b = sorted((a, b), key=len)
    return any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def brute(counts, min_chars, ratio=10):
    words = {w: n for w, n in counts.items() if len(w) >= min_chars and n >= 2}
    near = {w: [] for w in words}
    for a, b in combinations(words, 2):
        if one_edit(a, b):
            near[a].append(b)
            near[b].append(a)
    form = {}
    for w, others in near.items():
        best = min(others, key=lambda x: (-words[x], x), default=None)
        form[w] = best if best and words[best] >= ratio * words[w] else None
    out = []
    for w in words:
        root = w
        while form[root]:
            root = form[root]
        out.append((w, form[w], root, words[w], len(near[w]), words[form[w]] if form[w] else None))
    return sorted(out)


def edited(word, rng, letters):
    i = rng.randrange(len(word))
    return rng.choice([word[:i] + word[i + 1 :], word[:i] + rng.choice(letters) + word[i:], word[:i] + rng.choice(letters) + word[i + 1 :]])


@pytest.mark.parametrize("letters, min_chars", [("ab", 4), ("abcé", 7), ("abcdefghiñ", 7)])
def test_equals_brute_force_on_edited_words(spark, letters, min_chars):
    rng = random.Random(len(letters))
    counts = Counter()
    for _ in range(40):
        word = "".join(rng.choices(letters, k=rng.randrange(min_chars, min_chars + 6)))
        for n in (2000, 150, 12, 2):
            counts[word] += n
            for _ in range(3):
                counts[edited(word, rng, letters)] += rng.choice([1, 2, n // 10 + 1])
            word = edited(word, rng, letters)
    rows = [(w, "clash") for w, n in counts.items() for _ in range(n)] + [(None, "x"), ("", "x")]
    got = spelling_variants(spark.createDataFrame(rows, "word string, anchor string").repartition(4), min_chars=min_chars)
    assert got.columns == ["word", "form", "root", "n", "n_near", "form_n"]
    expected = brute(counts, min_chars)
    assert sorted((tuple(r) for r in got.collect()), key=lambda r: r[0]) == expected
    assert any(form and root != form for _, form, root, *_ in expected)


def test_pivots_are_the_cheapest_pair_that_does_not_overlap():
    rng = random.Random(4)
    counts = np.array(rng.choices(range(9), k=GRAM_SLOTS))
    for _ in range(300):
        word = "".join(rng.choices("abcd", k=rng.randrange(4, 12)))
        cost = [int(counts[crc32(word[i : i + 2].encode()) % GRAM_SLOTS]) for i in range(len(word) - 1)]
        prefix, (a, b) = prefix_and_pivots(word, counts)
        assert b - a >= 2 and {a, b} <= set(prefix)
        assert cost[a] + cost[b] == min(cost[i] + cost[j] for i in prefix for j in prefix if j - i >= 2)


def test_words_are_runs_of_latin_letters(spark):
    texts = [("Über-ÀB c3dĀe_ß",), (None,), ("",)]
    df = spark.createDataFrame(texts, "t string").select(words_of("t").alias("w"))
    assert [r.w for r in df.collect()] == [["Über", "ÀB", "c", "d", "e", "ß"], [], []]
    lowered = spark.createDataFrame([("ÀB",), ("AB",)], "w string").select(lower_ascii("w"))
    assert [r[0] for r in lowered.collect()] == ["Àb", "ab"]


def test_empty_table(spark):
    assert spelling_variants(spark.createDataFrame([], "word string")).count() == 0
