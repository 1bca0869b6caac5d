"""Periodic runs against a search of every period."""

import random

import numpy as np

from adfreq.llm import periodic_runs as search
from adfreq.llm.periodic_runs import periodic_runs, run_digests

DDL = "doc_id long, text string"


def every_period(words):
    """All maximal runs (start, length, period), the smallest period of each."""
    found = {}
    for period in range(1, len(words) // 2 + 1):
        start = None
        for i in range(len(words) - period + 1):
            if i + period < len(words) and words[i] == words[i + period]:
                start = i if start is None else start
            elif start is not None:
                if i + period - start >= max(12, 2 * period):
                    found.setdefault((start, i + period - start), period)
                start = None
    return sorted((*run, period) for run, period in found.items())


def collapsed(words, runs):
    gone = {i for start, length, period in runs for i in range(start + period, start + length)}
    return " ".join(w for i, w in enumerate(words) if i not in gone)


def test_runs_match_a_search_of_every_period(spark):
    rng, texts = random.Random(2), [None, "", " \n ", "one", "a " * 11, "a " * 12, "é " * 3000, "x y " * 6]
    for _ in range(300):
        words = [rng.choice("abcdefgh"[:rng.choice([1, 2, 3, 8])]) for _ in range(rng.randrange(150))]
        for _ in range(rng.randrange(3)):
            at = rng.randrange(len(words) + 1)
            words[at:at] = words[at:at + rng.randrange(1, 20)] * rng.randrange(1, 6)
        texts.append("  ".join(words))
    docs = spark.createDataFrame(list(enumerate(texts)), DDL).repartition(3)
    found = docs.select("doc_id", periodic_runs(docs.text).alias("f")).select("doc_id", "f.*").collect()
    assert len(found) == len(texts)
    for row in found:
        words = (texts[row.doc_id] or "").split()
        runs = every_period(words)
        assert row.n_words == len(words)
        assert [tuple(r) for r in row.runs] == runs
        assert row.collapsed == collapsed(words, runs)


def test_the_longest_run_is_reported(spark):
    made = [(1, "a b " * 10 + "c " + "d " * 20), (2, None), (None, "e " * 30)]
    found = {r.doc_id: r for r in run_digests(spark.createDataFrame(made, DDL)).collect()}
    assert found[1][1:6] == (2, 0, 20, 2, 10000)
    assert found[2][1:6] == (0, None, None, None, None)
    assert found[None][1:6] == (1, 0, 30, 1, 30000)
    assert run_digests(spark.createDataFrame([], DDL)).collect() == []


def test_equal_ids_keep_a_row_each_and_runs_stay_in_their_text(spark):
    made = [(1, "a b " * 4), (1, "a b " * 4), (1, "a b " * 6), (1, None), (None, None), (None, "\n")]
    found = run_digests(spark.createDataFrame(made, DDL).coalesce(1)).collect()
    assert [(r.doc_id, r.n_runs, r.n_words) for r in found] == [(1, 0, 8), (1, 0, 8), (1, 1, 12), (1, 0, 0), (None, 0, 0), (None, 0, 0)]


def test_pairs_that_occur_once_are_not_counted_again(monkeypatch):
    counted, kinds = [], search._kinds
    monkeypatch.setattr(search, "_kinds", lambda values: counted.append(len(values)) or kinds(values))
    words = np.concatenate([np.arange(5000), np.arange(100, 140), np.arange(100, 140)]).astype(np.uint64)
    start, end, period = search.find_runs(words, np.array([0, len(words)]))
    assert (start.tolist(), end.tolist(), period.tolist()) == ([5000], [5080], [40])
    assert sum(counted) < 2.2 * len(words)  # each word, each pair, and little more
