"""Spelling variants against a comparison of all words."""

import random
from collections import Counter

import pytest
from brute import one_edit

from adfreq.llm import spelling


def variants(texts, ratio=10):
    """The same result by comparing every word with every other."""
    counts = Counter(w for t in texts for w in (t or "").split() if len(w) >= 7)
    counts = {w: n for w, n in counts.items() if n >= 2}
    near = {w: [v for v in counts if v != w and one_edit(v, w)] for w in counts}
    form = {}
    for word, n in counts.items():
        best = min(near[word], key=lambda v: (-counts[v], v), default=None)
        form[word] = best if best and counts[best] >= ratio * n else None
    found = set()
    for word, n in counts.items():
        root = word
        while form[root]:
            root = form[root]
        found.add((word, form[word], root, n, len(near[word]), counts.get(form[word])))
    return found


@pytest.mark.parametrize("hot", [8192, 20])
def test_variants_match_a_comparison_of_all_words(spark, monkeypatch, hot):
    monkeypatch.setattr(spelling, "HOT", hot)
    rng, words = random.Random(4), []
    for stem in ("separate", "definitely", "aaaaaaa", "überlegung", "abababab", "accommodation"):
        words += [stem] * 400
        for _ in range(60):  # made up for the test: words with one or two errors
            word = stem
            for _ in range(rng.choice([1, 1, 2])):
                at = rng.randrange(len(word))
                word = word[:at] + rng.choice(["", "x", "é", word[at] * 2]) + word[at + 1:]
            words += [word] * rng.choice([1, 2, 4, 45])
    rng.shuffle(words)
    texts = [" ".join(words[i::50]) for i in range(50)] + [None, "", "short 1234567 !!"]
    docs = spark.createDataFrame([(t, 1, "w") for t in texts], "text string, n int, word string")
    assert {tuple(r) for r in spelling.spelling_variants(docs).collect()} == variants(texts)


def test_words_are_runs_of_letters_with_ascii_lower_cased(spark):
    docs = spark.createDataFrame([("Ärgerlich-ÄRGERLICH, ärgerlich7ärgerLICH",)], "text string")
    assert {tuple(r) for r in spelling.word_counts(docs).collect()} == {("Ärgerlich", 2), ("ärgerlich", 2)}
    assert spelling.spelling_variants(docs.limit(0)).collect() == []
