"""Removal of byte strings that occur earlier in the corpus.

A window is 100 consecutive bytes.  Consecutive windows that share a minimiser,
the 24-byte gram with the smallest hash, are one run.  Hashes of runs are counted
by minimiser, and only where several different runs share one, hashes of their
parts and single windows.  A byte goes when any window over it also starts
earlier in the corpus.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adfreq.llm.columns import own_columns
from adfreq.llm.repeats import MARKS, Kept, Window, count_within, mark_first_windows, repeated_items
from adfreq.llm.textbytes import blocks
from adfreq.sources.tables import read_table

STRING = Window(size=100, gram=24)


def _byte_items(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    return data, offsets


@own_columns
def drop_repeated_strings(docs: DataFrame, window: Window = STRING) -> DataFrame:
    """``docs`` (doc_id, text, ...) with ``n_bytes``, ``n_removed``,
    ``n_spans`` (maximal removed runs) and ``kept``, the bytes that stay.

    A byte goes when a string of ``window.size`` bytes over it also starts
    earlier in the corpus; strings never cross documents and are judged on the
    input.  A cut may fall inside a character, so ``kept`` is binary.  Null
    texts are empty.  Columns that already have one of the new names are
    replaced.  See ``mark_first_windows`` for null and repeated ids.
    """
    names = ["n_bytes", "n_removed", "n_spans", "kept"]

    @F.arrow_udf("n_bytes long, n_removed long, n_spans long, kept binary")
    def cut(texts: pa.Array, unique: pa.Array, single: pa.Array, parts: pa.Array, firsts: pa.Array) -> pa.Array:
        kept, counts = Kept(), [np.empty((3, 0), np.int64)]
        for rows, data, bounds in blocks(texts):
            again = repeated_items(rows, data, bounds, window, (unique, single, parts, firsts))
            opens = again.copy()
            opens[1:] &= ~again[:-1]
            edge = bounds[bounds < len(data)]
            opens[edge] = again[edge]
            counts.append(np.stack([np.diff(bounds), count_within(again, bounds), count_within(opens, bounds)]))
            kept.add(data, ~again, bounds)
        return pa.StructArray.from_arrays([*map(pa.array, np.concatenate(counts, axis=1)), kept.column()], names)

    marked = mark_first_windows(docs, _byte_items, window)
    found = marked.withColumn("_cut", cut("text", *MARKS))
    return found.withColumns({c: F.col("_cut")[c] for c in names}).drop("_cut", *MARKS)


def string_digests(spark: SparkSession, sf_dir: str) -> DataFrame:
    """For each document, how many bytes repeat earlier strings, in how many
    runs, and a digest of the bytes without them."""
    docs = read_table(spark, sf_dir, "documents").select("doc_id", "text")
    return drop_repeated_strings(docs).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256")
    )
