"""Language identification with averaged subword embeddings.

A text is the average of the embeddings of its four-byte windows, hashed into
a fixed number of buckets; a linear softmax turns the average into language
probabilities.  Both layers are trained together by stochastic gradient
descent on a bounded sample.  Because the second layer is linear, prediction
needs only one score per bucket and language.

A temperature fitted on sampled texts that training did not see makes the
probabilities honest, and the rejection threshold is set so that hardly any
correctly labelled text falls under it.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from adfreq.llm.sampling import sample_per_label
from adfreq.llm.textbytes import blocks
from adfreq.sources.tables import read_table

UNKNOWN = "und"
BUCKET_BITS = 15
SUBWORD = 4


@dataclass(frozen=True)
class LanguageModel:
    languages: tuple[str, ...]
    scores: np.ndarray  # bucket x language: embedding times output weights
    bias: np.ndarray
    temperature: float
    threshold: float  # probabilities below it are rejected


def _padded(texts: pa.Array) -> pa.Array:
    """Lower-cased texts with blanks around them, so that short texts and
    word edges have subwords too."""
    texts = pc.utf8_lower(pc.fill_null(texts.cast(pa.large_string()), ""))
    edge = pa.scalar("  ", pa.large_string())
    return pc.binary_join_element_wise(edge, texts, edge, pa.scalar("", pa.large_string()))


def _buckets(data: np.ndarray) -> np.ndarray:
    """The bucket of the window that starts at each byte but the last three."""
    wide = data.astype(np.uint32)
    code = wide[:-3] | wide[1:-2] << np.uint32(8) | wide[2:-1] << np.uint32(16) | wide[3:] << np.uint32(24)
    return (code * np.uint32(0x9E3779B1)) >> np.uint32(32 - BUCKET_BITS)


def _log_softmax(z: np.ndarray) -> np.ndarray:
    z = z - z.max(axis=1, keepdims=True)
    return z - np.log(np.exp(z).sum(axis=1, keepdims=True))


def _bags(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct buckets of each text, their shares of it, and text offsets."""
    ids, shares, sizes = [], [], []
    for _, data, bounds in blocks(_padded(texts)):
        bucket = _buckets(data)
        for start, end in zip(bounds[:-1], bounds[1:] - SUBWORD + 1):
            own, counts = np.unique(bucket[start:end], return_counts=True)
            ids.append(own)
            shares.append((counts / counts.sum()).astype(np.float32))
            sizes.append(len(own))
    return np.concatenate(ids), np.concatenate(shares), np.concatenate([[0], np.cumsum(sizes)])


def train(
    texts: pa.Array, labels: list[str], dimensions: int = 16, epochs: int = 8, rate: float = 4.0,
    false_reject: float = 0.002, seed: int = 11,
) -> LanguageModel:
    """Fits embeddings and output weights; every fifth text only calibrates."""
    languages = sorted(set(labels))
    if len(languages) < 2:
        size = (1 << BUCKET_BITS, max(1, len(languages)))
        return LanguageModel(tuple(languages) or (UNKNOWN,), np.zeros(size, np.float32), np.zeros(size[1]), 1.0, 0.0)
    target = np.searchsorted(languages, labels)
    ids, shares, bounds = _bags(texts)
    rng = np.random.default_rng(seed)
    vectors = rng.normal(0, 0.1, (1 << BUCKET_BITS, dimensions)).astype(np.float32)
    weights = np.zeros((dimensions, len(languages)), np.float32)
    bias = np.zeros(len(languages), np.float32)
    order = rng.permutation(len(labels))
    held, fitted = order[::5], np.setdiff1d(order, order[::5])

    def average(i: int) -> np.ndarray:
        own = slice(bounds[i], bounds[i + 1])
        return shares[own] @ vectors[ids[own]]

    for epoch in range(epochs):
        step = rate * (1 - epoch / epochs)
        for i in rng.permutation(fitted):
            own = slice(bounds[i], bounds[i + 1])
            hidden = average(i)
            z = hidden @ weights + bias
            error = np.exp(z - z.max())
            error /= error.sum()
            error[target[i]] -= 1
            back = weights @ error
            weights -= step * 0.1 * np.outer(hidden, error)
            bias -= step * 0.01 * error
            vectors[ids[own]] -= step * np.outer(shares[own], back)

    z = np.stack([average(i) @ weights + bias for i in held])
    truth = target[held]
    rows = np.arange(len(held))
    temperature = min(np.geomspace(0.05, 20, 60), key=lambda t: -_log_softmax(z / t)[rows, truth].mean())
    chance = np.exp(_log_softmax(z / temperature))
    right = chance[rows, truth][chance.argmax(axis=1) == truth]
    threshold = float(np.quantile(right, false_reject)) if len(right) else 0.0
    return LanguageModel(tuple(languages), vectors @ weights, bias, float(temperature), min(threshold, 0.5))


def fit_language_model(labelled: DataFrame, per_language: int = 1000) -> LanguageModel:
    """Trains on about ``per_language`` rows (doc_id, text, lang) of each language."""
    sample = sample_per_label(labelled, labelled, "lang", per_language)
    if not sample.num_rows:
        return train(pa.array([], pa.string()), [])
    return train(sample["text"].combine_chunks(), sample["label"].to_pylist())


def predict(texts: pa.Array, model: LanguageModel) -> tuple[np.ndarray, np.ndarray]:
    """Index of the likeliest language and its probability, for each text."""
    best, chance = np.zeros(len(texts), np.int64), np.zeros(len(texts))
    for rows, data, bounds in blocks(_padded(texts)):
        scores = model.scores[_buckets(data)]
        scores = np.concatenate([scores, np.zeros((SUBWORD - 1, scores.shape[1]), np.float32)])
        for start, end in zip(bounds[1:-1] - SUBWORD + 1, bounds[1:-1]):
            scores[start:end] = 0  # windows that would reach into the next text
        z = np.add.reduceat(scores, bounds[:-1], axis=0, dtype=np.float64)
        z = (z / (np.diff(bounds) - SUBWORD + 1)[:, None] + model.bias) / model.temperature
        p = np.exp(_log_softmax(z))
        best[rows], chance[rows] = p.argmax(axis=1), p.max(axis=1)
    return best, chance


def language_of(text: Column, model: LanguageModel) -> Column:
    """Struct of ``lang_pred``, ``score`` (0 to 1) and ``rejected``.

    Null texts and texts without a letter are ``und`` with score 0, and
    rejected.  Other texts get the likeliest learned language and are rejected
    when its calibrated probability is under the model's threshold.
    """
    kind = pa.struct([("lang_pred", pa.string()), ("score", pa.float64()), ("rejected", pa.bool_())])
    names = pa.array(model.languages)

    @F.arrow_udf("lang_pred string, score double, rejected boolean")
    def identify(texts: pa.Array) -> pa.Array:
        best, chance = predict(texts, model)
        return pa.StructArray.from_arrays(
            [names.take(pa.array(best)), pa.array(chance), pa.array(chance < model.threshold)], fields=list(kind)
        )

    unknown = F.struct(F.lit(UNKNOWN).alias("lang_pred"), F.lit(0.0).alias("score"), F.lit(True).alias("rejected"))
    return F.when(F.coalesce(text.rlike(r"\p{L}"), F.lit(False)), identify(text)).otherwise(unknown)


def keep_identified(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """The documents whose language the model does not reject, unchanged."""
    return docs.where(~language_of(F.col("text"), model)["rejected"])


def language_predictions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predicted language of every document, learned from three quarters of
    the labelled ones; ``held_out`` marks the quarter kept for measuring."""
    docs = read_table(spark, sf_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    model = fit_language_model(docs.where(~held_out))
    return docs.select(
        "doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), language_of(F.col("text"), model).alias("found")
    ).select("doc_id", "held_out", "found.lang_pred", "found.score", "found.rejected")
