import random
import re

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from riskloom.llm import perplexity
from riskloom.llm.perplexity import judge_quality, kneser_ney, text_statistics
from riskloom.llm.quality import fit_quality, score_quality

PARTS = ["ba", "lo", "mi", "ten", "sur", "ka", "ri", "do"]


def prose(rng, n):
    return " ".join("".join(rng.choices(PARTS, k=rng.randint(1, 3))) for _ in range(n)).capitalize() + "."


def samples(n, seed):
    """Made-up prose, and junk of shouted or symbol-ridden words."""
    rng = random.Random(seed)
    for i in range(n):
        text = prose(rng, rng.randint(30, 80))
        good = int(rng.random() < 0.8)
        yield i, text if good else rng.choice([text.upper() + "!!", text.replace(" ", "### ")]), f"s{i % 9}", good


def test_statistics_equal_brute_force():
    texts = ["", None, "a b", "one two\none two\n\n\n x|y $5\none two", "the " * 40, "é ü " + "a b c d e f g h i " * 2 + "tail z", "A b c d e f g h a b c d e f g h", "\t\n"]
    found = text_statistics(pa.array(texts))
    for k, text in enumerate(texts):
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        spans = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
        covered = {i + j for i, s in enumerate(spans) if spans.count(s) > 1 for j in range(8)}
        lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        want = (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(covered))
        assert tuple(int(found[c][k]) for c in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")) == want


def test_model_probabilities_sum_to_one():
    codes, counts = np.unique(np.random.default_rng(3).integers(0, 20, (5000, 3)) @ [65536, 256, 1], return_counts=True)
    logs, rows = kneser_ney(codes, counts).log_probabilities()
    assert np.allclose(np.exp(logs.astype(float)).sum(axis=1), 1, atol=1e-4)
    assert rows.shape == (65536,) and set(rows) == set(range(len(logs)))


def test_every_language_has_its_own_model(spark, monkeypatch):
    """Languages beyond those sent to all tasks get the same results, also when spread over tasks."""
    rng = random.Random(5)
    rows = []
    for k in range(40):
        letters = [chr(0x4E00 + 50 * k + j) for j in range(50)] if k % 2 else [chr(0x430 + (k + j) % 32) for j in range(12)]
        texts = [" ".join("".join(rng.choices(letters, k=4)) for _ in range(40)) for _ in range(12 + k % 3)]
        rows += [(100 * k + i, text, f"l{k}") for i, text in enumerate(texts)]
    rows += [(-1, rows[0][1], None), (-2, rows[0][1], ""), (-3, None, "none"), (-4, "# $ " * 30, "symbols"), rows[7]]
    df = spark.createDataFrame(rows, "doc_id long, text string, lang string")

    def judged():
        return sorted((r["doc_id"], r["n_words"], round(r["perplexity"] or 0, 4), r["kept"]) for r in judge_quality(df).collect())

    got = judged()
    monkeypatch.setattr(perplexity, "DOCS_PER_TASK", 5)
    assert judged() == got
    monkeypatch.setattr(perplexity, "SENT_LANGUAGES", 100)
    assert judged() == got
    assert len(got) == len(rows)


def test_characters_of_other_scripts_are_told_apart(spark):
    """Made-up Chinese prose of few characters; one text has random characters instead."""
    rng = random.Random(6)
    words = ["".join(chr(0x4E00 + rng.randrange(300)) for _ in range(2)) for _ in range(60)]
    rows = [(i, " ".join(rng.choices(words, k=60))) for i in range(100)]
    rows.append((-1, " ".join("".join(chr(rng.randrange(0x5000, 0x9F00)) for _ in range(2)) for _ in range(60))))
    df = spark.createDataFrame(rows, "doc_id long, text string").withColumn("lang", F.lit("zh"))
    assert [r["doc_id"] for r in judge_quality(df).where("not kept").collect()] == [-1]


def test_rules_keep_prose_and_reject_noise(spark):
    rows = [(i, t, "en", g) for i, t, _, g in samples(400, 1)]
    rows += [(-1, None, None, 0), (-2, "", "en", 0), (-3, "word " * 100, "en", 0), (-4, rows[0][1], "xx", rows[0][3])]
    df = spark.createDataFrame(rows, "doc_id long, text string, lang string, kept int").withColumnRenamed("kept", "good")
    got = judge_quality(df.withColumn("kept", F.lit("clash"))).collect()
    assert len(got) == len(rows)
    assert np.mean([r["kept"] == bool(r["good"]) for r in got]) > 0.97
    assert judge_quality(df.limit(0)).count() == 0


def test_classifier_and_site_posteriors(spark):
    schema = "doc_id long, text string, source string, quality int"
    model = fit_quality(spark.createDataFrame([*samples(500, 3), (-1, None, None, None)], schema))
    held = spark.createDataFrame([*samples(300, 4), (-1, None, None, 0), (-2, "", "s1", 0)], schema).withColumn("good", F.lit("clash"))
    got = score_quality(held, model, F.col("source"), F.col("source")).collect()
    assert len(got) == 302
    assert np.mean([r["good"] == bool(r["quality"]) for r in got]) > 0.97
    assert score_quality(held.limit(0), model, F.col("source"), F.col("source")).count() == 0


def test_copies_teach_the_classifier_once(spark):
    schema = "doc_id long, text string, source string, quality int"
    rows = list(samples(200, 3))
    once, often = (fit_quality(spark.createDataFrame(r, schema), max_texts=10_000) for r in (rows, rows + rows[:1] * 5000))
    assert np.allclose(once.weights, often.weights)


def test_sparse_sites_are_shrunk(spark):
    from riskloom.llm.quality import site_posteriors

    rows = [("good", "x", 1.0)] * 200 + [("bad", "x", 0.0)] * 200 + [("new", "x", 0.0)]
    sites = {r["site"]: r for r in site_posteriors(spark.createDataFrame(rows, "site string, section string, evidence double"), 0.5).collect()}
    assert sites["bad"]["section_quality"] < 0.05 < sites["new"]["section_quality"] < 0.5 < sites["good"]["section_quality"]
