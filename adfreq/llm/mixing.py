"""Mixing sources to target weights by temperature.

Each source's token share is raised to an exponent between 0 and 1: 1 keeps the
corpus as it is, 0 gives every source the same weight.  The exponent is found by
bisection, so that the mixture reaches a given entropy or repeats no source more
often than allowed.

The budget is the smallest that uses every document at least once.  A source
that gets more than its own tokens is repeated in blocks: each block is a new
permutation of its documents, and the last block ends where the budget does.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from adfreq.llm.columns import own_columns
from adfreq.llm.storage import stored
from adfreq.sources.tables import read_table

MAX_REPEATS = 2.0
SLICE_BITS = 10
PROBES = 16


def token_count(text):
    """Words between white space; 0 for null and blank texts."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def _measured(totals: DataFrame, exponents: list[float], what: str) -> list[float]:
    """Entropy (in nats) or largest repetition of the mixture at each exponent."""
    largest = totals.agg(F.max("tokens").alias("most"))
    raised = totals.crossJoin(F.broadcast(largest)).select(
        "tokens", "most", F.posexplode(F.array(*map(F.lit, exponents))).alias("i", "exponent")
    )
    # Relative to the largest source, so that no power overflows.
    raised = raised.withColumn("w", F.pow(F.col("tokens") / F.col("most"), "exponent"))
    entropy = F.log(F.sum("w")) - F.sum(F.col("w") * F.log("w")) / F.sum("w")
    repeats = F.max(F.col("w") * F.col("most") / F.col("tokens"))
    found = raised.groupBy("i").agg((entropy if what == "entropy" else repeats).alias("v")).collect()
    return [r["v"] for r in sorted(found)]


def find_exponent(totals: DataFrame, entropy: float | None = None, max_repeats: float = MAX_REPEATS) -> float:
    """The largest exponent whose mixture has the entropy, if one is given;
    else the smallest one that repeats no source more than ``max_repeats``
    times.  Both measures fall as the exponent rises.  An entropy that can't be
    reached gives 0.  Each step probes several exponents in one small job."""
    what, target = ("entropy", entropy) if entropy is not None else ("repeats", max_repeats)
    low, high = 0.0, 1.0
    if not totals.take(1):
        return high
    for _ in range(5):
        probes = [low + (high - low) * k / PROBES for k in range(PROBES + 1)]
        values = _measured(totals, probes, what)
        above = sum(v > target for v in values)
        low, high = probes[max(above - 1, 0)], probes[min(above, PROBES)]
        if above == 0:
            return low
    return high if what == "repeats" else low


@own_columns
def mix_sources(
    docs: DataFrame, entropy: float | None = None, max_repeats: float = MAX_REPEATS, seed: int = 0
) -> DataFrame:
    """The rows of ``docs`` (doc_id, source, text, ...), each once for every
    block that uses it, with ``block`` (from 1) and ``place``.

    Sorting by block and place gives the training order; ``place`` is a new
    random number per block.  A null source is a source of its own.  Documents
    without words cost no budget and follow their source; a source without any
    words is used once.  Rows that share a doc_id are placed alike.  Columns
    named block or place are replaced.
    """
    docs = docs.drop("block", "place")
    counts = stored(docs.select("doc_id", "source", token_count("text").alias("tokens")), "token-counts")
    totals = stored(counts.groupBy("source").agg(F.sum("tokens").alias("tokens")), "source-totals")
    worded = totals.where("tokens > 0")
    exponent = find_exponent(worded, entropy, max_repeats)

    # Repetitions relative to the largest source, which is used exactly once.
    most = worded.agg(F.max("tokens").alias("most"))
    repeats = F.coalesce(F.pow(F.col("tokens") / F.col("most"), F.lit(exponent - 1)), F.lit(1.0))
    plan = totals.join(F.broadcast(most), F.col("tokens") > 0, "left").select(
        F.col("source").alias("_of"), F.floor(repeats + 1e-9).cast("int").alias("_full"),
        F.floor((repeats + 1e-9 - F.floor(repeats + 1e-9)) * F.col("tokens")).alias("budget"),
    )

    # Where the last block ends: first the slice of the permutation in which the
    # budget runs out, then the document inside it.
    place = F.xxhash64(F.lit(seed), F.col("_full") + 1, F.col("doc_id"))
    last = counts.join(plan.where("budget > 0"), F.col("source").eqNullSafe(F.col("_of"))).withColumn("place", place)
    last = last.withColumn("slice", F.shiftright("place", 64 - SLICE_BITS))
    slices = last.groupBy("_of", "slice", "budget").agg(F.sum("tokens").alias("size"))
    upto = Window.partitionBy("_of").orderBy("slice")
    slices = slices.withColumn("before", F.sum("size").over(upto) - F.col("size"))
    end = slices.where("before <= budget AND before + size > budget").select(F.col("_of").alias("at"), "slice", "before")
    inside = last.join(end, F.col("_of").eqNullSafe(F.col("at")) & (last["slice"] == end["slice"]))
    running = F.sum("tokens").over(Window.partitionBy("_of").orderBy("place")) + F.col("before")
    ends = inside.withColumn("used", running).groupBy("_of").agg(
        F.max(F.when(F.col("used") <= F.col("budget"), F.col("place"))).alias("inner"), F.min("place").alias("edge")
    )
    ends = ends.select(F.col("_of").alias("at"), F.coalesce("inner", F.col("edge") - 1).alias("_final"))
    plan = stored(plan.join(ends, F.col("_of").eqNullSafe(F.col("at")), "left").drop("at", "budget"), "mixing-plan")

    used = docs.join(plan, F.col("source").eqNullSafe(F.col("_of")))
    copies = F.col("_full") + F.coalesce((place <= F.col("_final")).cast("int"), F.lit(0))
    used = used.withColumn("block", F.explode(F.sequence(F.lit(1), copies)))
    return used.withColumn("place", F.xxhash64(F.lit(seed), "block", "doc_id")).drop("_of", "_full", "_final")


def source_mixture(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Which documents the mixture uses, in which block and place."""
    return mix_sources(read_table(spark, sf_dir, "documents")).select("doc_id", "source", "block", "place")
