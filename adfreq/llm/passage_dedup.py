"""Removal of repeated passages of words.

A window is 20 consecutive words.  Consecutive windows that share a minimiser,
the six-word gram with the smallest hash, are one run.  Hashes of runs are
counted by minimiser, and only where several different runs share one, hashes of
their parts and single windows.  A word goes when any window over it also
starts earlier in the corpus.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adfreq.llm.columns import own_columns
from adfreq.llm.repeats import MARKS, Kept, Window, count_within, mark_first_windows, repeated_items
from adfreq.llm.textbytes import Hashes, blocks, words
from adfreq.sources.tables import read_table

WINDOW = Window(size=20, gram=6)


def _word_items(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    starts, ends, bounds = words(data, offsets)
    return Hashes(data, 3).of(starts, ends), bounds


@own_columns
def drop_repeated_passages(docs: DataFrame, window: Window = WINDOW) -> DataFrame:
    """``docs`` (doc_id, text, ...) with ``n_words``, ``n_removed`` and
    ``kept``, the UTF-8 text of the words that stay, joined by single blanks.

    Words are runs of bytes other than ASCII white space and are compared
    unchanged.  Windows are judged on the input, not on what is left of it.
    Null texts have no words.  Columns that already have one of the new names
    are replaced.  See ``mark_first_windows`` for null and repeated ids.
    """

    @F.arrow_udf("n_words long, n_removed long, kept binary")
    def cut(texts: pa.Array, unique: pa.Array, single: pa.Array, parts: pa.Array, firsts: pa.Array) -> pa.Array:
        kept, totals, removed = Kept(), [], []
        for rows, data, offsets in blocks(texts):
            starts, ends, bounds = words(data, offsets)
            items = Hashes(data, 3).of(starts, ends)
            again = repeated_items(rows, items, bounds, window, (unique, single, parts, firsts))
            totals.append(np.diff(bounds))
            removed.append(count_within(again, bounds))
            # The byte after a word becomes the blank before the next kept one.
            owner = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))[~again]
            first, last = starts[~again], ends[~again].copy()
            follows = np.append(owner[1:] == owner[:-1], False) if len(owner) else np.empty(0, bool)
            text = data.copy()
            text[last[follows]] = 0x20
            last[follows] += 1
            edge = np.zeros(len(data) + 1, np.int8)
            edge[first] += 1
            np.subtract.at(edge, last, 1)
            kept.add(text, np.cumsum(edge[:-1], dtype=np.int8) > 0, offsets)
        flat = [pa.array(np.concatenate(x or [np.empty(0, np.int64)])) for x in (totals, removed)]
        return pa.StructArray.from_arrays([*flat, kept.column()], ["n_words", "n_removed", "kept"])

    marked = mark_first_windows(docs, _word_items, window)
    found = marked.withColumn("_cut", cut("text", *MARKS))
    return found.withColumns({c: F.col("_cut")[c] for c in ("n_words", "n_removed", "kept")}).drop(
        "_cut", *MARKS
    )


def passage_digests(spark: SparkSession, sf_dir: str) -> DataFrame:
    """For each document, how many words repeat earlier passages, and a digest
    of the text without them."""
    docs = read_table(spark, sf_dir, "documents").select("doc_id", "text")
    return drop_repeated_passages(docs).select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))
