"""The quality classifier on made-up prose and junk."""

import random

import numpy as np
import pyarrow as pa

from adfreq.llm.quality import STATISTICS, boost, fit_quality_model, quality_of, statistics

LABELS = "doc_id long, quality int"


def prose(rng):
    return " ".join("".join(rng.choice("aeioulnrst") for _ in range(rng.randrange(2, 9))) for _ in range(80)).capitalize() + "."


def junk(rng):
    text = prose(rng)
    return rng.choice([text.upper(), text.replace(" ", "### "), " ".join([text.split()[0]] * 80)])


def test_junk_is_told_from_prose_it_was_not_trained_on(spark):
    rng = random.Random(1)
    made = [(i, prose(rng) if i % 3 else junk(rng)) for i in range(900)]
    docs = spark.createDataFrame(made, "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 3 > 0)) for i in range(600)] + [(600, None), (None, 0), (601, 7)], LABELS)
    model = fit_quality_model(docs, labels)
    scored = docs.where("doc_id >= 600").select("doc_id", quality_of(docs.text, model).alias("score")).collect()
    assert sum((r.score >= 0.5) == (r.doc_id % 3 > 0) for r in scored) >= 295


def test_odd_texts_and_labels_of_one_kind(spark):
    x = statistics(pa.array([None, "", " \n", "!!!", "é" * 9, "word " * 50_000]))
    assert x.shape == (6, len(STATISTICS)) and np.isfinite(x).all()
    assert (x[0] == x[1]).all()
    docs = spark.createDataFrame([(1, "a"), (2, None)], "doc_id long, text string")
    for labels, expected in (([(1, 1), (2, 1)], 1), ([(1, 0)], 0), ([], 0.5)):
        model = fit_quality_model(docs, spark.createDataFrame(labels, LABELS))
        assert all(abs(r[0] - expected) < 0.01 for r in docs.select(quality_of(docs.text, model)).collect())


def test_trees_learn_a_rule_of_two_statistics():
    x = np.random.default_rng(3).random((4000, 3))
    y = ((x[:, 0] > 0.5) & (x[:, 2] < 0.3)).astype(float)
    model = boost(x[:3000], y[:3000], np.ones(3000))
    assert np.mean((model.score(x[3000:]) > 0.5) == y[3000:]) > 0.98
