"""Document fingerprints that can be merged and compared at any size.

A fingerprint keeps every five-word shingle hash below a fixed fraction of the
hash range, so a longer text keeps more.  That makes shares of a small document
found in a very large one as reliable as those between equals, and the
fingerprint of a collection is the union of its documents' fingerprints.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from adfreq.llm.storage import stored
from adfreq.sources.tables import read_table

SHINGLE = 5
NO_ID = -(2**63)  # stands for a null doc_id
FRACTION = 1 / 8
WHITE_SPACE = " \t\n\x0b\f\r"


def _let(value: Column, body) -> Column:
    """``body`` of a value that is computed once."""
    return F.transform(F.array(value), body)[0]


def word_list(text: Column) -> Column:
    """Words between ASCII white space; a text without any is one empty word."""
    return F.split(F.btrim(F.coalesce(text, F.lit("")), F.lit(WHITE_SPACE)), r"[\x20\x09-\x0D]+")


def fingerprint(text: Column, fraction: float = FRACTION) -> Column:
    """Sorted array of the retained shingle hashes of a text.

    If no hash falls below the limit, the smallest one stands for the text, so
    every text has a fingerprint.  Fewer than five words are one shingle; null
    counts as an empty text.
    """
    limit = F.lit(int(-(2**63) + fraction * 2**64))

    def shingles(words: Column) -> Column:
        starts = F.sequence(F.lit(0), F.greatest(F.size(words) - SHINGLE, F.lit(0)))
        return F.transform(starts, lambda i: F.xxhash64(*[F.get(words, i + k) for k in range(SHINGLE)]))

    def retained(hashes: Column) -> Column:
        low = F.filter(hashes, lambda h: h < limit)
        return F.when(F.size(low) > 0, F.array_sort(F.array_distinct(low))).otherwise(F.array(F.array_min(hashes)))

    hashed = F.transform(word_list(text), lambda w: F.xxhash64(w))
    return _let(_let(hashed, shingles), retained)


def merged(a: Column, b: Column, fraction: float = FRACTION) -> Column:
    """The fingerprint of two texts together."""
    low = F.filter(F.array_union(a, b), lambda h: h < F.lit(int(-(2**63) + fraction * 2**64)))
    return F.when(F.size(low) > 0, F.array_sort(low)).otherwise(F.array(F.least(F.array_min(a), F.array_min(b))))


def resemblance(a: Column, b: Column) -> Column:
    """Estimated share of common shingles among those of either text."""
    shared = F.size(F.array_intersect(a, b))
    return shared / (F.size(a) + F.size(b) - shared)


def containment(a: Column, b: Column) -> Column:
    """Estimated share of the first text's shingles that the second has too."""
    return F.size(F.array_intersect(a, b)) / F.size(a)


def as_text(print_: Column) -> Column:
    return F.array_join(F.transform(print_, lambda h: F.lower(F.hex(h))), ",")


def _successors(docs: DataFrame) -> DataFrame:
    """(id, next_id) in descending order of id, the first after the last.

    Ids are dealt into ranges; only one row per range is put in order globally.
    """
    ids = docs.select("id").distinct().repartitionByRange(F.desc("id"))
    ids = stored(ids.withColumn("range", F.spark_partition_id()), "ids")
    edges = ids.groupBy("range").agg(F.max("id").alias("top"))
    around = Window.orderBy(F.desc("top"))
    edges = edges.select(
        "range", F.coalesce(F.lead("top").over(around), F.first("top").over(around)).alias("after")
    )
    within = Window.partitionBy("range").orderBy(F.desc("id"))
    return ids.withColumn("next_id", F.lead("id").over(within)).join(F.broadcast(edges), "range").select(
        "id", F.coalesce("next_id", "after").alias("next_id")
    )


def edited_fingerprints(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each document's fingerprint beside that of an edited copy, whose last
    third is the beginning of the next document, to see how both react.

    ``near_edited`` and ``near_next`` are the resemblance to the edited copy and
    to the next document.  The next document is the one with the next smaller
    doc_id; after the smallest comes the largest.
    """
    text = F.coalesce("text", F.lit(""))
    docs = read_table(spark, sf_dir, "documents").select(
        F.coalesce(F.col("doc_id").cast("long"), F.lit(NO_ID)).alias("id"), text.alias("text")
    )
    order = _successors(docs)
    # Both joins below read the same shuffle of texts and fingerprints.
    own = docs.withColumn("own", fingerprint(F.col("text"))).repartition("id")
    third = F.floor(F.length("text") / 3).cast("int")
    needs = docs.select("id", third.alias("third")).groupBy("id").agg(F.max("third").alias("third")).join(order, "id")
    needs = needs.select(F.col("next_id").alias("id"), F.col("id").alias("for_id"), "third")
    following = own.select("id", "text", "own").join(needs, "id").select(
        F.col("for_id").alias("id"), F.substring("text", F.lit(1), F.col("third")).alias("start"), F.col("own").alias("next"),
    ).dropDuplicates(["id"])
    edited = F.concat(F.substring("text", F.lit(1), F.length("text") - third), F.substring("start", F.lit(1), third))
    both = own.join(following, "id").withColumn("edited", edited).withColumn("other", fingerprint(F.col("edited")))
    return both.select(
        F.nullif("id", F.lit(NO_ID)).alias("doc_id"), F.length("text").cast("long").alias("n_chars"),
        F.sha2("edited", 256).alias("edited_sha256"),
        as_text(F.col("own")).alias("fingerprint"), as_text(F.col("other")).alias("edited_fingerprint"),
        resemblance(F.col("own"), F.col("other")).alias("near_edited"),
        resemblance(F.col("own"), F.col("next")).alias("near_next"),
    )
