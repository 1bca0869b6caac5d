"""Removal of lines that repeat earlier ones, exactly or with one edit.

A line goes if an earlier line equals it or, from 20 characters on, becomes equal
by replacing, adding or deleting one character.  Variants with one character deleted are hashed as
keys, lines that meet in a key are compared by edit distance, and the earliest
stays.

Writing out all variants of all lines would multiply the corpus.  One edit
leaves the beginning or the end of a line as it was, so only lines that share
their beginning or end with a different line are expanded, and only their rest.  The
rests are narrowed down in the same way before that.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from adfreq.llm.columns import own_columns
from adfreq.llm.storage import stored
from adfreq.sources.tables import read_table

SHORTEST = 20  # characters; shorter lines are one edit apart by chance and go only if equal
NARROWINGS = 3  # each about halves what is left to expand
CELL = 1024  # a longer rest is expanded cell by cell, each beside hashes of what surrounds it

REPLACED, LONGER, SHORTER = 0, 1, 2


def _part_length(length: Column) -> Column:
    """Just under half, in steps, so that neighbouring lengths mostly agree."""
    length = F.greatest(length, F.lit(0))
    step = F.greatest(F.lit(1), F.floor(F.pow(F.lit(2), F.floor(F.log2(length.cast("double")))) / 16))
    return (F.floor(length / 2 / step) * step).cast("int")


def _parts(line: Column) -> Column:
    """Beginnings and ends by which a line can meet one with a single edit:
    structs of ``part`` (hash), ``size`` and ``at_end``."""
    length = F.length(line)
    size, other = _part_length(length), _part_length(length - 1)

    def part(size: Column, at_end: bool) -> Column:
        text = F.substring(line, length - size + 1, size) if at_end else F.substring(line, F.lit(1), size)
        return F.struct(F.xxhash64(F.lit(at_end), text).alias("part"), size.alias("size"), F.lit(at_end).alias("at_end"))

    usual = [part(size, False), part(size, True)]
    return F.when(size == other, F.array(*usual)).otherwise(F.array(*usual, part(other, False), part(other, True)))


def _rest(line: Column) -> Column:
    """What a line has beside the part that ``size`` and ``at_end`` tell."""
    size, length = F.col("size"), F.length(line)
    return F.when(F.col("at_end"), F.substring(line, F.lit(1), length - size)).otherwise(F.substring(line, size + 1, length))


def _narrowed(close: DataFrame) -> DataFrame:
    """Those of the rests that share a beginning or end again, without it."""
    parts = close.select(F.col("part").alias("outer"), "at", "rest", F.inline(_parts(F.col("rest"))))
    parts = parts.select(F.xxhash64("outer", "size", "part").alias("part"), "at", _rest(F.col("rest")).alias("rest"))
    shared = parts.groupBy("part").agg(F.min("at").alias("low"), F.max("at").alias("high")).where("low < high")
    return parts.join(shared.select("part"), "part", "left_semi")


def _variants(close: DataFrame) -> DataFrame:
    """(variant, role, part, at) for every way in which the ``rest`` of a line
    can meet that of another with one edit.

    With a character replaced, both lines equal each other without the
    character at that place.  With one added, the longer line without it equals
    the shorter.
    """
    rest = F.col("rest")
    cells = close.select("part", "at", "rest", F.explode(F.sequence(F.lit(0), F.floor(F.length(rest) / CELL).cast("int"))).alias("cell"))
    start = F.col("cell") * CELL
    cells = cells.select(
        "part", "at", "cell", F.xxhash64(F.substring(rest, F.lit(1), start)).alias("before"),
        F.substring(rest, start + 1, F.lit(CELL)).alias("middle"), F.xxhash64(F.substring(rest, start + CELL + 1, F.length(rest))).alias("after"),
        F.xxhash64(F.substring(rest, start + CELL, F.length(rest))).alias("after_shorter"),
    )
    middle, around = F.col("middle"), ("part", "cell", "before")

    def without(i: Column) -> Column:
        return F.concat(F.substring(middle, F.lit(1), i - 1), F.substring(middle, i + 1, F.length(middle)))

    def key(role: int, *values) -> Column:
        return F.struct(F.xxhash64(*around, *values).alias("variant"), F.lit(role).alias("role"))

    places = F.when(F.length(middle) > 0, F.sequence(F.lit(1), F.length(middle))).otherwise(F.array().cast("array<int>"))
    deleted = F.transform(places, lambda i: F.struct(i.alias("i"), F.xxhash64(without(i)).alias("left")))
    keys = F.concat(
        F.transform("deleted", lambda d: key(REPLACED, "after", d.left, d.i)),
        F.array_distinct(F.transform("deleted", lambda d: key(LONGER, "after", d.left))),
        F.array(key(SHORTER, "after_shorter", F.xxhash64(F.substring(middle, 1, CELL - 1)))),
    )
    return cells.withColumn("deleted", deleted).select("part", "at", F.inline(keys))


def repeated_lines(docs: DataFrame) -> DataFrame:
    """(id, place) of each line that repeats an earlier one; ``docs`` has id
    and text.  Earlier means a smaller id, or higher up in the same text."""
    lines = docs.select("id", F.posexplode(F.split("text", "\n")).alias("place", "line")).where("line <> ''")
    at, name = F.struct("id", "place").alias("at"), F.xxhash64("line").alias("a")
    first = lines.select(name, F.xxhash64(F.lit(1), "line").alias("b"), at).groupBy("a", "b").agg(F.min("at").alias("at"))
    first = stored(first, "first-lines")

    # Which different lines share a beginning or end?  Texts stay behind.
    long = lines.where(F.length("line") >= SHORTEST)
    parts = long.select(name, at, F.inline(_parts(F.col("line"))))
    shared = parts.groupBy("part").agg(F.min("a").alias("low"), F.max("a").alias("high")).where("low < high").select("part")
    close = parts.join(shared, "part", "left_semi").join(first.select("at"), "at", "left_semi")
    close = close.select("at.id", "at.place", "part", "size", "at_end")
    close = stored(long.join(close, ["id", "place"]).select("part", at, _rest(F.col("line")).alias("rest")), "close-lines")
    for _ in range(NARROWINGS):
        close = stored(_narrowed(close), "close-lines")

    # Lines that meet in a variant differ in one character, so there are few.
    met = Window.partitionBy("variant")
    shorter = F.min(F.when(F.col("role") == SHORTER, F.col("at"))).over(met)
    others = F.min(F.when(F.col("role") != SHORTER, F.col("at"))).over(met)
    pairs = _variants(close).withColumn("earlier", F.when(F.col("role") == LONGER, shorter).otherwise(others))
    pairs = pairs.where("earlier < at").select("part", "at", "earlier").distinct()
    verified = pairs.join(close, ["part", "at"]).join(
        close.select("part", F.col("at").alias("earlier"), F.col("rest").alias("earlier_rest")), ["part", "earlier"]
    ).where(F.levenshtein("rest", "earlier_rest", 1) >= 0)

    # Only the first copy of a line can stay, if no earlier line is that close.
    stays = first.join(verified.select("at").distinct(), "at", "left_anti").select("at.id", "at.place")
    return lines.select("id", "place").join(stays, ["id", "place"], "left_anti")


def _without_places(text: Column, places: Column) -> Column:
    """The text without the lines at some places."""
    def rest(lines: Column) -> Column:
        left = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), places)
        return F.array_join(F.transform(left, lambda i: F.get(lines, i)), "\n")

    return F.transform(F.array(F.split(text, "\n")), rest)[0]


@own_columns
def drop_repeated_lines(docs: DataFrame) -> DataFrame:
    """``docs`` (doc_id, text, ...) without the repeated lines in ``text``.

    Lines of fewer than 20 characters go only if they equal an earlier one, and
    empty lines stay.  A text that loses all its lines
    becomes empty; texts without a repeated line, and null texts, are unchanged.
    An ``n_chars`` column is brought up to date.  A null doc_id comes before all
    others.  Of rows that share a doc_id, the text's hash decides which is
    earlier; rows that share the text too lose the same lines.
    """
    key = F.struct(F.coalesce(F.col("doc_id").cast("long"), F.lit(-(2**63))).alias("doc"), F.xxhash64("text").alias("version"))
    keyed = docs.withColumn("_id", key)
    gone = repeated_lines(keyed.select(F.col("_id").alias("id"), "text"))
    gone = gone.groupBy(F.col("id").alias("_id")).agg(F.collect_set("place").alias("_gone"))
    changed = F.col("_gone").isNotNull()
    out = keyed.join(gone, "_id", "left")
    out = out.withColumn("text", F.when(changed, _without_places(F.col("text"), F.col("_gone"))).otherwise(F.col("text")))
    if "n_chars" in docs.columns:
        out = out.withColumn("n_chars", F.when(changed, F.length("text")).otherwise(F.col("n_chars")))
    return out.select(docs.columns)


def lines_left(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document with its length before and after repeated lines go."""
    docs = read_table(spark, sf_dir, "documents").select("doc_id", "text", F.length("text").alias("n_before"))
    return drop_repeated_lines(docs).select(
        "doc_id", "n_before", F.length("text").alias("n_after"), F.sha2("text", 256).alias("text_sha256")
    )
