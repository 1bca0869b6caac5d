"""Near-duplicate groups against a comparison of all pairs."""

import random

import numpy as np
import pytest

from adfreq.llm import near_dedup


def shingles(text, size):
    words = (text or "").lower().split()
    return {tuple(words[i:i + size]) for i in range(max(1, len(words) - size + 1))} if words else set()


def groups(rows, size, percent):
    """doc_id -> smallest doc_id reachable over links, by comparing every pair."""
    sets = [(i, shingles(t, size)) for i, t in rows]
    smallest = {i: i for i, _ in rows}

    def root(i):
        while smallest[i] != i:
            i = smallest[i]
        return i

    for k, (i, a) in enumerate(sets):
        for j, b in sets[:k]:
            if a and b and 100 * len(a & b) >= percent * len(a | b):
                x, y = sorted((root(i), root(j)))
                smallest[y] = x
    return {i: root(i) for i in smallest}


def edited(rng, words, edits):
    words = list(words)
    for _ in range(edits):
        at = rng.randrange(len(words))
        words[at:at + 1] = rng.choice([[], ["new%d" % rng.randrange(10**6)], [words[at], "more"]])
    return words


@pytest.mark.parametrize("block, size, percent", [(1 << 21, 3, 85), (400, 3, 85), (400, 5, 80)])
def test_groups_match_a_comparison_of_all_pairs(spark, monkeypatch, block, size, percent):
    monkeypatch.setattr(near_dedup, "BLOCK", block)
    rng, texts = random.Random(size), [None, "", " ", "one", "One", "one two", "one two three", "one two three"]
    passage = ["p%d" % i for i in range(25)]
    for n in (6, 12, 40, 150):
        original = ["w%d" % rng.randrange(400) for _ in range(n)]
        texts.append(" ".join(original))
        # Many copies lie around the limit: near some others, but not all of them.
        copies = [original]
        for _ in range(60):
            copies.append(edited(rng, rng.choice(copies), rng.choice([0, 1, 1, 2, n // 16, n // 10])))
            texts.append(" ".join(copies[-1]) + (" " + " ".join(passage) if rng.random() < 0.2 else ""))
    rng.shuffle(texts)
    rows = list(enumerate(texts))
    docs = spark.createDataFrame([(i, t, 0, "x") for i, t in rows], "doc_id long, text string, label int, key string")
    found = near_dedup.near_duplicate_groups(docs, size, percent / 100).collect()
    assert {r.doc_id: r.component_id for r in found} == groups(rows, size, percent)
    assert all(r.n_shingles == len(shingles(texts[r.doc_id], size)) and r.kept == (r.doc_id == r.component_id) for r in found)


def test_rare_shingles_count_too(monkeypatch):
    # With bits for four shingles only, most of what two sets share is rare.
    monkeypatch.setattr(near_dedup, "COMMON", 4)
    rng = np.random.default_rng(1)
    base = np.arange(60)
    sets = [np.sort(np.unique(np.concatenate([rng.choice(base, 54, replace=False), rng.integers(100, 9999, 3)]))) for _ in range(40)]
    label = np.arange(40)
    links = near_dedup._cell_links(sets, label, label < 20, label % 2 == 0, 0.8)
    def likeness(x, y):
        return len(np.intersect1d(sets[x], sets[y])) / len(np.union1d(sets[x], sets[y]))
    assert set(links) == {(x, y) for x in range(20) for y in range(0, 40, 2) if x != y and likeness(x, y) >= 0.8}


def test_no_documents(spark):
    assert near_dedup.near_duplicate_groups(spark.createDataFrame([], "doc_id long, text string")).collect() == []
