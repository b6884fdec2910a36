"""The stages of the corpus pipeline, one after another on a small corpus."""

import os
import random

import corpus_pipeline
from riskloom.llm.bpe import decode, read_ranks

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
# A made-up card number with a valid check digit.
CARD = "4111 1111 1111 1111"


def corpus():
    """Made-up prose with near copies and a card number, and junk in capitals and signs."""
    rng = random.Random(4)
    word = lambda: "".join(rng.choices(["ba", "lo", "mi", "ten", "sur", "ka", "ri", "do"], k=rng.randint(1, 3)))
    good = {i: " ".join(word() for _ in range(60)) for i in range(80)}
    good[70], good[71] = good[3] + " end", good[3]
    good[5] += f" card {CARD} paid"
    junk = {i: " ".join(word().upper() + "###" for _ in range(60)) for i in range(100, 130)}
    rows = [(i, t, ["en", "de", None][i % 3], f"s{i % 4}" if i % 7 else None, len(t)) for i, t in (good | junk).items()]
    return rows + [(200, None, None, None, None), (201, "", "en", "s1", 0)], good, junk


def write(spark, folder, rows):
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{folder}/documents.parquet")
    labels = [(r[0], int(r[0] < 100), 0) for r in rows if r[0] < 200]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")


def test_each_stage_works_on_what_the_one_before_kept(spark, tmp_path, tokenizer_dir):
    rows, good, junk = corpus()
    folder = str(tmp_path)
    write(spark, folder, rows)
    docs, kept = spark.read.parquet(f"{folder}/documents.parquet"), []
    for n, (name, stage) in enumerate(corpus_pipeline.STAGES):
        made = corpus_pipeline.materialize(stage(spark, docs, folder), f"stage-{n}")
        if n < len(corpus_pipeline.STAGES) - 1:
            assert made.dtypes == docs.dtypes, name
            docs = made
        kept.append({r.doc_id: r for r in made.collect()})
    quality, unique, private, mixed, tokens = kept
    assert set(good) <= set(quality) and not set(junk) & set(quality)
    assert set(quality) - set(unique) == {70, 71}
    assert set(private) == set(unique)
    changed = {i for i in unique if private[i].text != unique[i].text}
    assert changed == {5} and CARD not in private[5].text
    assert mixed and all(mixed[i] == private[i] for i in mixed)
    assert set(tokens) == set(mixed)
    ranks = read_ranks(os.path.join(tokenizer_dir, "byte_bpe_multi_50k.tiktoken"))
    texts = {r.doc_id: r.decoded.decode() for r in decode(made, ranks).select("doc_id", "decoded").collect()}
    assert texts == {i: r.text or "" for i, r in mixed.items()}


def test_empty_corpus_stays_empty(spark, tmp_path, tokenizer_dir):
    write(spark, str(tmp_path), [])
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
