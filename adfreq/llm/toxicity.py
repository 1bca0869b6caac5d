"""Toxicity scores learned from document labels alone.

A document is a bag of sentences, and it is toxic if any of its sentences is.
Each sentence gets a probability from a linear model over its words and their
beginnings; noisy-or combines them: the document is clean only if every
sentence is.  Training sees document labels only, yet the sentence
probabilities it leads to point at the sentences that gave offence.

In a long clean text, many small doubts would add up to a certainty.  So in a
score only sentences above a floor are combined, and equal ones count once.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from adfreq.llm.sampling import sample_per_label
from adfreq.llm.textbytes import Hashes, blocks, words
from adfreq.sources.tables import read_table

BUCKET_BITS = 18
# A word counts as itself and as its first bytes, so that a stem met with one
# ending is known with others.
STEMS = (4, 5, 6)
FLOOR = 0.2
SENTENCE_ENDS = np.isin(np.arange(256), list(b".!?\n"))
# Everything in ASCII but letters and digits separates words.
NOT_WORD = np.array([not chr(b).isalnum() for b in range(128)] + [False] * 128)


@dataclass(frozen=True)
class ToxicityModel:
    weights: np.ndarray
    bias: float


def _sentences(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, ...]:
    """Feature buckets (feature x word), word starts and ends, the first word
    of each sentence, and the first sentence of each text."""
    starts, ends, first_word = words(data, bounds, NOT_WORD)
    hashes = Hashes(data)
    features = np.stack([hashes.of(starts, ends)] + [
        hashes.of(starts, np.minimum(starts + stem, ends)) + np.uint64(stem) for stem in STEMS
    ]) >> np.uint64(64 - BUCKET_BITS)
    passed = np.concatenate([[0], np.cumsum(SENTENCE_ENDS[data])])[starts]
    opens = np.ones(len(starts), bool)
    opens[1:] = passed[1:] != passed[:-1]
    opens[first_word[first_word < len(starts)]] = True
    first = np.flatnonzero(opens)
    return features.astype(np.int64), starts, ends, first, np.searchsorted(first, first_word)


def _sigmoid(z: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(z, -30, 30)))


def train(
    texts: pa.Array, toxic: np.ndarray, weight: np.ndarray, epochs: int = 6, rate: float = 0.3,
    decay: float = 1e-2, least: int = 6, seed: int = 5,
) -> ToxicityModel:
    """Stochastic gradient steps with per-weight rates, one document each.

    Features of fewer than ``least`` documents get no weight, since they would
    only learn those documents by heart.
    """
    docs = []
    lower = pc.utf8_lower(pc.fill_null(texts.cast(pa.large_string()), ""))
    for _, data, bounds in blocks(lower):
        features, _, _, first, first_sentence = _sentences(data, bounds)
        ends = np.append(first, features.shape[1])
        for a, b in zip(first_sentence[:-1], first_sentence[1:]):
            docs.append((features[:, ends[a]:ends[b]].astype(np.int32), first[a:b] - ends[a]))
    known = np.zeros(1 << BUCKET_BITS, np.int64)
    for features, _ in docs:
        known[np.unique(features)] += 1
    known = known >= least
    w = np.zeros(1 << BUCKET_BITS)
    seen = np.full(len(w), 1e-6)
    bias, bias_seen = -4.0, 1.0
    rng = np.random.default_rng(seed)
    for _ in range(epochs):
        for i in rng.permutation(len(docs)):
            features, first = docs[i]
            if not len(first):
                continue
            p = _sigmoid(np.add.reduceat(w[features].sum(axis=0), first) + bias)
            clean = np.log1p(-p).sum()
            # d loss / d sentence score, for noisy-or and the log loss.
            push = p * (-np.exp(clean) / max(-np.expm1(clean), 1e-9) if toxic[i] else 1.0) * weight[i]
            own = np.repeat(push, np.diff(np.append(first, features.shape[1])))
            at, back = np.unique(features, return_inverse=True)
            slope = np.bincount(back.ravel(), np.tile(own, len(features)), len(at)) + decay * w[at]
            slope *= known[at]
            seen[at] += slope * slope
            w[at] -= rate * slope / np.sqrt(seen[at])
            bias_seen += push.sum() ** 2
            bias -= rate * push.sum() / np.sqrt(bias_seen)
    return ToxicityModel(w.astype(np.float32), float(bias))


def fit_toxicity_model(docs: DataFrame, labels: DataFrame, per_class: int = 3000) -> ToxicityModel:
    """Trains on about ``per_class`` labelled documents of each class.  Both
    classes weigh alike, or the few toxic documents would hardly count.  With one
    class only, every text gets a score near that class."""
    sample = sample_per_label(docs, labels.where(F.col("toxic").isin(0, 1)), "toxic", per_class)
    toxic = np.array(sample["label"].to_pylist(), bool)
    if toxic.all() or not toxic.any():
        return ToxicityModel(np.zeros(1 << BUCKET_BITS, np.float32), 5.0 if toxic.any() else -5.0)
    weight = len(toxic) / 2 / np.where(toxic, toxic.sum(), (~toxic).sum())
    return train(sample["text"].combine_chunks(), toxic, weight)


def score_texts(texts: pa.Array, model: ToxicityModel) -> tuple[np.ndarray, ...]:
    """For each text: its probability, its sentence count, and start, end (in
    bytes) and probability of its most offensive sentence."""
    n = len(texts)
    score, count, worst = np.full(n, _sigmoid(np.array(model.bias))), np.zeros(n, np.int64), np.zeros(n)
    begin, stop = np.zeros(n, np.int64), np.zeros(n, np.int64)
    lower = pc.utf8_lower(pc.fill_null(texts.cast(pa.large_string()), ""))
    for rows, data, bounds in blocks(lower):
        features, starts, ends, first, first_sentence = _sentences(data, bounds)
        if not len(first):
            continue
        p = _sigmoid(np.add.reduceat(model.weights[features].sum(axis=0, dtype=np.float64), first) + model.bias)
        full = np.flatnonzero(np.diff(first_sentence))
        at = first_sentence[full]
        index = full + rows.start
        count[index] = np.diff(first_sentence)[full]
        worst[index] = np.maximum.reduceat(p, at)
        owner = np.repeat(np.arange(len(full)), np.diff(np.append(at, len(p))))
        strong = np.flatnonzero(p > FLOOR)
        strong = strong[np.lexsort((p[strong], owner[strong]))]
        new = np.ones(len(strong), bool)
        new[1:] = (p[strong[1:]] != p[strong[:-1]]) | (owner[strong[1:]] != owner[strong[:-1]])
        strong = strong[new]
        combined = -np.expm1(np.bincount(owner[strong], np.log1p(-p[strong]), len(full)))
        score[index] = np.maximum(combined, worst[index])
        # The first sentence that reaches its text's maximum.
        top = np.flatnonzero(p == worst[index][owner])
        _, pick = np.unique(owner[top], return_index=True)
        top = top[pick]
        begin[index] = starts[first[top]] - bounds[full]
        stop[index] = ends[np.append(first[1:], len(starts))[top] - 1] - bounds[full]
    return score, count, worst, begin, stop


def toxicity_of(text: Column, model: ToxicityModel) -> Column:
    """Struct of ``score`` (0 to 1), ``sentences`` and the likeliest offending
    sentence: ``worst_score`` and its range ``worst_start``, ``worst_end`` in
    bytes of the lower-cased text.  Null and empty texts, and texts without a
    word, have no sentence and get the score of one without words."""
    names = ["score", "sentences", "worst_score", "worst_start", "worst_end"]

    @F.arrow_udf("score double, sentences long, worst_score double, worst_start long, worst_end long")
    def rate(texts: pa.Array) -> pa.Array:
        return pa.StructArray.from_arrays([pa.array(x) for x in score_texts(texts, model)], names)

    return rate(text)


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Toxicity of every document, learned from four fifths of the labels;
    ``held_out`` marks documents whose labels are kept for measuring."""
    docs = read_table(spark, sf_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    model = fit_toxicity_model(docs, read_table(spark, sf_dir, "labels").where(~held_out))
    return docs.select(
        "doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), toxicity_of(F.col("text"), model).alias("found")
    ).select(
        "doc_id", "held_out", "found.score", (F.col("found.score") >= 0.5).cast("int").alias("predicted"),
        "found.sentences", "found.worst_score", "found.worst_start", "found.worst_end",
    )
