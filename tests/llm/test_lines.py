import random
import re
from collections import Counter

import pytest

from riskloom.llm import lines
from riskloom.llm.lines import RUNS_PER_LEVEL, LineRuns, drop_common_lines

SPACE = " \t\n\v\f\r"


def key(line):
    return re.sub("[A-Z]", lambda m: m[0].lower(), line.strip(SPACE))


def brute(texts, min_docs):
    lines = [(t or "").split("\n") for t in texts]
    docs = Counter(k for ls in lines for k in {key(x) for x in ls} if k)
    kept = [[x for x in ls if docs[key(x)] < min_docs] for ls in lines]
    return [(len(ls), len(ls) - len(k), "\n".join(k)) for ls, k in zip(lines, kept)]


def invented_texts():
    rng = random.Random(3)
    common = ["Home | About", "  home | about\r", "HOME | ABOUT", "all  rights", "all rights", "all\trights", "É", "é", "x" * 5000]
    line = lambda: rng.choice(common) if rng.random() < 0.5 else " ".join(rng.choices("ab cd Ef gh".split(" "), k=rng.choice([1, 2, 6])))
    texts = ["\n".join(line() for _ in range(rng.choice([1, 2, 5, 40]))) for _ in range(90)]
    return texts + [None, "", "\n", " \n\t\n ", "same\nsame\nsame", "Home | About\n", "\nHome | About", " É", "a b"] + texts[:4]


@pytest.mark.parametrize("n_batches, sent_lines", [(1, 1000), (3, 0), (RUNS_PER_LEVEL + 2, 1000)])
def test_equals_brute_force_however_the_texts_arrive(spark, monkeypatch, n_batches, sent_lines):
    monkeypatch.setattr(lines, "SENT_LINES", sent_lines)
    texts = invented_texts()
    rows = [(i, t, "clash", 7) for i, t in enumerate(texts)]
    frame = lambda part: spark.createDataFrame(part, "doc_id long, text string, line string, n_lines int").repartition(3)
    got = drop_common_lines([frame(rows[k::n_batches]) for k in range(n_batches)], frame(rows), min_docs=10)
    assert set(got.columns) == {"doc_id", "text", "line", "n_lines", "n_dropped"}
    found = {r.doc_id: (r.n_lines, r.n_dropped, r.text) for r in got.collect()}
    assert [found[i] for i in range(len(rows))] == brute(texts, 10)


def test_runs_are_merged_level_by_level_and_batches_count_once(spark, tmp_path):
    runs = LineRuns(spark, str(tmp_path), min_docs=3)
    batch = lambda *texts: spark.createDataFrame([(t,) for t in texts], "text string")
    for number in range(RUNS_PER_LEVEL + 1):
        runs.add(batch("once in each", f"only {number}"), number)
        runs.add(batch("once in each", "ignored"), number)
    names = [p.removeprefix(str(tmp_path)) for p in runs.runs(RUNS_PER_LEVEL + 1)]
    assert names == ["/level-1/run-0", f"/level-0/run-{RUNS_PER_LEVEL}"]
    assert runs.common(2).count() == 0
    assert runs.common(RUNS_PER_LEVEL + 1).count() == 1
    # the merged run knows the line as common, so the last batch left it out
    assert spark.read.parquet(f"{tmp_path}/level-0/run-{RUNS_PER_LEVEL}").count() == 1


def test_empty_table_and_no_batches(spark):
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert drop_common_lines([empty], empty).count() == 0
    one = spark.createDataFrame([(1, "a\na")], "doc_id long, text string")
    assert [tuple(r) for r in drop_common_lines([], one).collect()] == [(1, "a\na", 2, 0)]
