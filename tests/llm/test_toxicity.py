"""Toxicity scores on made-up texts, in which a few invented words offend."""

import random

import pytest

from adfreq.llm.toxicity import fit_toxicity_model, toxicity_of

WORDS = "amber basin cedar delta ember fjord grove haven islet joker knoll ledge".split()
OFFENCES = ["zorgle", "zorgled", "vexnut"]


def sentence(rng, offence=None):
    words = [rng.choice(WORDS) + rng.choice("abcdefgh") for _ in range(9)]
    if offence:
        words[rng.randrange(9)] = offence
    return " ".join(words) + "."


def text(rng, toxic):
    sentences = [sentence(rng) for _ in range(12)]
    if toxic:
        sentences[rng.randrange(12)] = sentence(rng, rng.choice(OFFENCES))
    return " ".join(sentences)


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(1)
    docs = spark.createDataFrame([(i, text(rng, i % 8 == 0)) for i in range(1200)], "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 8 == 0)) for i in range(1200)] + [(None, 1), (3, None)], "doc_id long, toxic int")
    return fit_toxicity_model(docs, labels)


def scores(spark, model, texts):
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    rows = docs.select("doc_id", toxicity_of(docs.text, model).alias("f")).select("doc_id", "f.*").collect()
    return sorted(rows, key=lambda r: r.doc_id)


def test_toxic_texts_it_was_not_trained_on_are_found(spark, model):
    rng = random.Random(2)
    found = scores(spark, model, [text(rng, i % 2 == 0) for i in range(400)])
    assert sum(r.score >= 0.5 for r in found if r.doc_id % 2 == 0) >= 180
    assert sum(r.score >= 0.5 for r in found if r.doc_id % 2) <= 8


def test_long_clean_texts_stay_clean(spark, model):
    rng = random.Random(3)
    once = text(rng, False)
    long = " ".join(text(rng, False) for _ in range(300))
    found = scores(spark, model, [once, once * 5000, long, long + " " + sentence(rng, "zorgle")])
    assert [r.score >= 0.5 for r in found] == [False, False, False, True]


def test_the_offending_sentence_is_located(spark, model):
    rng = random.Random(4)
    before, bad = text(rng, False) + " ", sentence(rng, "vexnut")
    row = scores(spark, model, [before + bad + " " + text(rng, False)])[0]
    assert (row.worst_start, row.worst_end) == (len(before), len(before + bad) - 1)  # up to the full stop


def test_texts_without_words_and_labels_of_one_kind(spark, model):
    found = scores(spark, model, [None, "", " ... "])
    assert len({r.score for r in found}) == 1 and all(0 <= r.score < 0.5 and r.sentences == 0 for r in found)
    docs = spark.createDataFrame([(1, "a"), (2, "b")], "doc_id long, text string")
    clean = fit_toxicity_model(docs, spark.createDataFrame([(1, 0), (2, 0)], "doc_id long, toxic int"))
    assert all(r.score < 0.1 for r in scores(spark, clean, ["a", None]))
