"""Quality scores from document statistics by gradient-boosted trees.

Junk shows in plain figures: the share of symbols or capitals, how often a word
follows itself, how many words are new.  Trees combine such figures.  Training
sorts each statistic into few bins and picks splits from sums per bin; the
finished trees are flat arrays, so a batch of documents goes down all trees
together in as many steps as a tree is deep.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from adfreq.llm.sampling import sample_per_label
from adfreq.llm.textbytes import Hashes, blocks, mix, words
from adfreq.sources.tables import read_table

BINS = 64
# Classes of bytes; bytes from 128 on belong to letters outside ASCII.
UPPER, LOWER, DIGIT, SYMBOL, STOP, WIDE = (np.array([test(b) for b in range(256)], bool) for test in (
    lambda b: 65 <= b <= 90,
    lambda b: 97 <= b <= 122,
    lambda b: 48 <= b <= 57,
    lambda b: 33 <= b < 127 and not chr(b).isalnum() and chr(b) not in ".,;:'\"-?",
    lambda b: b in b".?!",
    lambda b: b >= 128,
))
STATISTICS = [
    "log_bytes", "log_words", "word_bytes", "upper", "digits", "symbols", "stops", "wide", "new_words",
    "follows_itself", "without_lower_case", "without_letters", "starts_upper", "ends_in_symbol", "line_words",
]


def statistics(texts: pa.Array) -> np.ndarray:
    """One row of STATISTICS for each text.  Shares are of bytes or words, and
    0 for texts without any."""
    found = [np.empty((0, len(STATISTICS)))]
    for _, data, bounds in blocks(texts):
        starts, ends, first = words(data, bounds)
        n_bytes, n_words = np.diff(bounds), np.diff(first)

        def bytes_in(kind: np.ndarray) -> np.ndarray:
            total = np.concatenate([[0], np.cumsum(kind[data])])[bounds]
            return np.diff(total) / np.maximum(n_bytes, 1)

        def words_with(flags: np.ndarray) -> np.ndarray:
            return np.diff(np.concatenate([[0], np.cumsum(flags)])[first]) / np.maximum(n_words, 1)

        hashes = Hashes(data).of(starts, ends)
        owner = np.repeat(np.arange(len(n_words)), n_words)
        again = np.zeros(len(starts), bool)
        again[1:] = (hashes[1:] == hashes[:-1]) & (owner[1:] == owner[:-1])
        _, new = np.unique(hashes + mix(owner.astype(np.uint64) + np.uint64(1)), return_index=True)
        lower = np.concatenate([[0], np.cumsum((LOWER | WIDE)[data])])
        letters = np.concatenate([[0], np.cumsum((LOWER | UPPER | WIDE)[data])])
        lines = np.diff(np.concatenate([[0], np.cumsum(data == 0x0A)])[bounds]) + 1
        found.append(np.stack([
            np.log1p(n_bytes), np.log1p(n_words),
            np.diff(np.concatenate([[0], np.cumsum(ends - starts)])[first]) / np.maximum(n_words, 1),
            bytes_in(UPPER), bytes_in(DIGIT), bytes_in(SYMBOL), bytes_in(STOP), bytes_in(WIDE),
            np.bincount(owner[new], minlength=len(n_words)) / np.maximum(n_words, 1),
            words_with(again), words_with(lower[ends] == lower[starts]), words_with(letters[ends] == letters[starts]),
            words_with(UPPER[data[starts]]), words_with(SYMBOL[data[ends - 1]]), n_words / lines,
        ], axis=1))
    return np.concatenate(found)


@dataclass(frozen=True)
class Trees:
    """Complete binary trees of one depth: the node's statistic and limit in
    level order, then the values of the leaves."""

    feature: np.ndarray  # tree x inner node
    limit: np.ndarray
    leaf: np.ndarray  # tree x leaf
    bias: float

    def score(self, x: np.ndarray) -> np.ndarray:
        """The probability of label 1 for each row of statistics."""
        trees = np.arange(len(self.feature))
        node = np.zeros((len(x), len(trees)), np.int64)
        rows = np.arange(len(x))[:, None]
        inner = self.feature.shape[1]
        for _ in range(inner.bit_length()):
            node = 2 * node + 1 + (x[rows, self.feature[trees, node]] > self.limit[trees, node])
        total = self.leaf[trees, node - inner].sum(axis=1) + self.bias
        return 1 / (1 + np.exp(-total))


def boost(
    x: np.ndarray, y: np.ndarray, weight: np.ndarray, trees: int = 80, depth: int = 3, rate: float = 0.15,
    smooth: float = 5.0, least: float = 3.0,
) -> Trees:
    """Trees fitted one after the other to what is left to explain.

    Each split has the largest gain of the second-order log loss over all bins of
    all statistics; ``smooth`` pulls leaves towards 0, and a side must hold rows
    of ``least`` total weight.  A node without such a split sends all rows left.
    """
    edges = np.quantile(x, np.linspace(0, 1, BINS + 1)[1:-1], axis=0, method="lower").T
    bins = np.stack([np.searchsorted(e, x[:, f]) for f, e in enumerate(edges)], axis=1)
    features, inner = x.shape[1], (1 << depth) - 1
    share = np.average(y, weights=weight)
    bias = float(np.log(share / (1 - share)))
    feature, limit = np.zeros((trees, inner), np.int64), np.full((trees, inner), np.inf)
    leaf = np.zeros((trees, inner + 1))
    total = np.full(len(x), bias)
    column = np.arange(features) * BINS
    for t in range(trees):
        p = 1 / (1 + np.exp(-total))
        slope, bend = (y - p) * weight, p * (1 - p) * weight
        node = np.zeros(len(x), np.int64)
        for level in range(depth):
            nodes = 1 << level
            place = node - (nodes - 1)
            at = (place[:, None] * features * BINS + column + bins).ravel()
            sums = [np.bincount(at, np.repeat(v, features), nodes * features * BINS) for v in (slope, bend, weight)]
            g, h, w = (np.cumsum(s.reshape(nodes, features, BINS), axis=2) for s in sums)
            rest = [v[:, :, -1:] - v for v in (g, h, w)]
            gain = g**2 / (h + smooth) + rest[0] ** 2 / (rest[1] + smooth) - (g + rest[0]) ** 2 / (h + rest[1] + smooth)
            gain = np.where((w >= least) & (rest[2] >= least), gain, 0)[:, :, :-1].reshape(nodes, -1)
            best = gain.argmax(axis=1)
            own = np.arange(nodes) + nodes - 1
            useful = gain[np.arange(nodes), best] > 1e-9
            split_feature, split_bin = np.divmod(best, BINS - 1)
            feature[t, own] = split_feature
            limit[t, own] = np.where(useful, edges[split_feature, split_bin], np.inf)
            node = 2 * node + 1 + (x[np.arange(len(x)), feature[t, node]] > limit[t, node])
        end = node - inner
        leaf[t] = rate * np.bincount(end, slope, inner + 1) / (np.bincount(end, bend, inner + 1) + smooth)
        total += leaf[t, end]
    return Trees(feature, limit, leaf, bias)


def fit_quality_model(docs: DataFrame, labels: DataFrame, per_class: int = 3000) -> Trees:
    """Trains on about ``per_class`` labelled documents of each class, weighted
    back to the classes' true shares.  ``labels`` has doc_id and quality, 0 or 1;
    other values are left out.  With one class only, every text gets a score near
    that class, without labels 0.5."""
    sample = sample_per_label(docs, labels.where(F.col("quality").isin(0, 1)), "quality", per_class)
    good = np.array(sample["label"].to_pylist(), np.float64)
    if len(np.unique(good)) < 2:
        bias = 0.0 if not len(good) else 5.0 if good[0] else -5.0
        return Trees(np.zeros((1, 1), np.int64), np.full((1, 1), np.inf), np.zeros((1, 2)), bias)
    drawn = np.where(good == 1, (good == 1).sum(), (good == 0).sum())
    weight = np.array(sample["label_rows"].to_pylist()) / drawn
    return boost(statistics(sample["text"].combine_chunks()), good, weight / weight.mean())


def quality_of(text: Column, model: Trees) -> Column:
    """The probability that a text is of good quality; a null counts as empty."""

    @F.arrow_udf("double")
    def rate(texts: pa.Array) -> pa.Array:
        return pa.array(model.score(statistics(texts)))

    return rate(text)


def quality_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Quality of every document, learned from four fifths of the labels;
    ``held_out`` marks documents whose labels are kept for measuring.  A document
    counts as good from 0.3 on, so that few good ones are lost."""
    docs = read_table(spark, sf_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    model = fit_quality_model(docs, read_table(spark, sf_dir, "labels").where(~held_out))
    return docs.select(
        "doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), quality_of(F.col("text"), model).alias("score")
    ).withColumn("predicted", (F.col("score") >= 0.3).cast("int"))
