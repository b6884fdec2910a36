import random

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from riskloom.llm.toxicity import fit_toxicity, score_toxicity

# Made-up insults stand for toxic language in these tests.
INSULTS = ["zorgblat", "frumpkin", "quexnard"]


def texts(n, seed):
    rng = random.Random(seed)
    parts = ["ba", "lo", "mi", "ten", "sur", "ka", "ri", "do"]
    for i in range(n):
        words = ["".join(rng.choices(parts, k=rng.randint(1, 4))) for _ in range(rng.randint(5, 60))]
        toxic = int(rng.random() < 0.3)
        if toxic:
            words[rng.randrange(len(words))] = rng.choice(INSULTS)
        yield i, " ".join(words), toxic


def test_held_out_accuracy_and_odd_rows(spark):
    schema = "doc_id long, text string, toxic int"
    model = fit_toxicity(spark.createDataFrame([*texts(600, 1), (-1, None, 1), (-2, "", 0), (-3, "x", None)], schema))
    held = spark.createDataFrame([*texts(300, 2), (900, None, 0), (901, "", 0)], schema).withColumn("toxicity", F.lit("clash"))
    rows = score_toxicity(held, model).collect()
    assert len(rows) == 302 and all(0 <= r["toxicity"] <= 1 for r in rows)
    assert np.mean([(r["toxicity"] >= 0.5) == bool(r["toxic"]) for r in rows]) > 0.97
    long = "balo " * 500_000
    clean, hidden, misspelt = model.probabilities(pa.array([long, long + "ZORGBLAT! " + long, "balo zorgblatt mi"]))
    assert clean < 0.5 < hidden and misspelt > 1000 * clean


def test_without_both_labels_every_text_gets_the_same_score(spark):
    df = spark.createDataFrame([(1, "a b", 0), (2, "c", 0)], "doc_id long, text string, toxic int")
    assert len({r["toxicity"] for r in score_toxicity(df, fit_toxicity(df)).collect()}) == 1
    assert score_toxicity(df.limit(0), fit_toxicity(df.limit(0))).count() == 0


def test_copies_dont_fill_the_sample(spark):
    rows = list(texts(600, 1))
    copies = [(1000 + i, text, toxic) for text, toxic in [(f"balo {k} mi", k % 2) for k in range(20)] for i in range(300)]
    model = fit_toxicity(spark.createDataFrame(rows + copies, "doc_id long, text string, toxic int"), max_texts=600)
    alone = fit_toxicity(spark.createDataFrame(rows + copies[::300], "doc_id long, text string, toxic int"), max_texts=600)
    assert np.array_equal(model.evidence, alone.evidence)
