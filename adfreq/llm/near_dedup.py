"""Groups of near-duplicate documents by the overlap of their word shingles.

One hash function orders all shingles, and each document keeps the smallest of
its set: a bottom-k sketch.  Inverted lists over the kept values name candidate
pairs, the sketch of a pair's union estimates their similarity, and pairs that
come near the limit are verified on the full sets.

* Documents with equal sets are one class, and only classes are compared.
* A list's key is one value.  Similar sketches share at least a certain number
  of values, so a document can leave out that many less one of its own and still
  meet every similar one.  It leaves out the most frequent, so a passage that
  many documents have in common makes no long list.
* In a list, every member is compared with one hub: the document with the most
  shared values, since an original shares more than its edited copies.  That
  connects most lists in linear time.
* Lists that stay in several components may hold edited copies that resemble
  each other but not the hub.  Those outside the hub's component are compared with
  all members.  No pair is written out for that: blocks of whole sets meet in a
  task as bitsets, and only links leave it.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from adfreq.llm.storage import stored
from adfreq.llm.textbytes import Hashes, blocks, mix, words
from adfreq.operators.components import connected_components
from adfreq.sources.tables import read_table

SKETCH = 40
# A pair whose estimate is this far under the limit is not verified; with 40
# values that wrongly excludes about one similar pair in a million at a limit of
# 0.85, and five at 0.8.
MARGIN = 0.3
BLOCK = 1 << 21  # shingles in a block of whole sets, or a little more
COMMON = 1 << 14  # shingles of a cell that have a bit; the others are rare

LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A"):ord("Z") + 1] += 32


def shingle_sets(texts: pa.Array, size: int) -> list[np.ndarray]:
    """For each text the sorted hashes of its distinct ``size``-word shingles;
    of the whole sequence, if it has fewer words."""
    sets = []
    for _, data, offsets in blocks(texts):
        data = LOWER[data]
        starts, ends, bounds = words(data, offsets)
        tokens = Hashes(Hashes(data, 3).of(starts, ends))
        grams = tokens.every(size) if len(starts) >= size else np.empty(0, np.uint64)
        for first, last in zip(bounds[:-1], bounds[1:]):
            if last - first >= size:
                own = grams[first:last - size + 1]
            else:
                own = tokens.of(np.array([first]), np.array([last]))[:last - first]
            sets.append(np.unique(own.view(np.int64)))
    return sets


def _sketch_of(text: Column, size: int) -> Column:
    """Struct of the set's size ``n``, its identity ``a``, ``b`` and ``sketch``."""

    @F.arrow_udf("n int, a long, b long, sketch array<long>")
    def sketch(texts: pa.Array) -> pa.Array:
        sets = shingle_sets(texts, size)
        totals = [(len(s), s.sum(), mix(s.view(np.uint64) + np.uint64(1)).sum().astype(np.int64)) for s in sets]
        n, a, b = np.array(totals, np.int64).reshape(-1, 3).T
        return pa.StructArray.from_arrays(
            [pa.array(n, pa.int32()), pa.array(a), pa.array(b), _lists([s[:SKETCH] for s in sets])], ["n", "a", "b", "sketch"]
        )

    return sketch(text)


def _lists(arrays: list[np.ndarray]) -> pa.Array:
    offsets = np.concatenate([[0], np.cumsum([len(x) for x in arrays], dtype=np.int64)]).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate([*arrays, np.empty(0, np.int64)])))


def _set_of(text: Column, size: int) -> Column:
    @F.arrow_udf("array<long>")
    def full(texts: pa.Array) -> pa.Array:
        return _lists(shingle_sets(texts, size))

    return full(text)


def _likely(pairs: DataFrame, classes: DataFrame, similarity: float) -> DataFrame:
    """The pairs (x, y) whose sizes and sketches allow the similarity."""
    left = classes.select(F.col("rep").alias("x"), F.col("n").alias("nx"), F.col("sketch").alias("sx"))
    right = classes.select(F.col("rep").alias("y"), F.col("n").alias("ny"), F.col("sketch").alias("sy"))
    union = F.slice(F.array_sort(F.array_union("sx", "sy")), 1, SKETCH)
    shared = F.size(F.array_intersect(F.array_intersect("sx", "sy"), union))
    return (
        pairs.join(left, "x").join(right, "y")
        .where(F.least("nx", "ny") >= F.greatest("nx", "ny") * F.lit(similarity - 1e-9))
        .where(shared >= F.size(union) * F.lit(similarity - MARGIN))
        .select("x", "y")
    )


def _verified(pairs: DataFrame, docs: DataFrame, size: int, similarity: float) -> DataFrame:
    """The pairs whose full sets have the similarity."""
    ends = pairs.select(F.explode(F.array("x", "y")).alias("doc_id")).distinct()
    sets = docs.join(ends, "doc_id").dropDuplicates(["doc_id"]).select("doc_id", _set_of(F.col("text"), size).alias("own"))
    sets = stored(sets, "shingle-sets")
    both = pairs.join(sets.select(F.col("doc_id").alias("x"), F.col("own").alias("sx")), "x").join(
        sets.select(F.col("doc_id").alias("y"), F.col("own").alias("sy")), "y"
    )
    shared = F.size(F.array_intersect("sx", "sy"))
    # In hundredths, so that a similarity of exactly the limit counts.
    return both.where(
        100 * shared >= round(100 * similarity) * (F.size("sx") + F.size("sy") - shared)
    ).select("x", "y")


def _lists_of(classes: DataFrame, similarity: float) -> DataFrame:
    """(key, rep, shared): the lists each document is in, and how many of its
    values others have too."""
    values = classes.select("rep", F.size("sketch").alias("size"), F.explode("sketch").alias("key"))
    frequent = values.groupBy("key").agg(F.count("*").alias("times")).where("times > 1")
    own = values.join(frequent, "key").groupBy("rep", "size").agg(F.array_sort(F.collect_list(F.struct("times", "key"))).alias("own"))
    # What _likely asks of a pair at least, whatever the other document.
    needed = F.greatest(F.lit(1), F.ceil(F.col("size") * F.lit(similarity - MARGIN) - 1e-9).cast("int"))
    shared = F.size("own")
    own = own.where(shared >= needed).select("rep", shared.alias("shared"), F.explode(F.slice("own", F.lit(1), shared - needed + 1)).alias("own"))
    return own.select("own.key", "rep", "shared")


def _in_several(lists: DataFrame, column: str) -> DataFrame:
    """The lists' rows whose list has more than one value of the column."""
    spread = lists.groupBy("key").agg(F.min(column).alias("low"), F.max(column).alias("high"))
    return lists.join(spread.where("low < high").select("key"), "key")


def _with_hubs(lists: DataFrame) -> DataFrame:
    """The lists' rows with the member of each that has most values in common."""
    first = lists.groupBy("key").agg(F.min(F.struct((-F.col("shared")).alias("less"), "rep")).alias("first"))
    return lists.join(first.select("key", F.col("first.rep").alias("hub")), "key")


def _cell_links(sets: list[np.ndarray], label: np.ndarray, asks: np.ndarray, there: np.ndarray, similarity: float) -> list[tuple]:
    """Places (x, y) of similar sets with different labels, x among those that ask
    and y among those that are there; one link is enough for x and a label."""
    sizes = np.array([len(s) for s in sets])
    row = np.repeat(np.arange(len(sets)), sizes)
    _, kind, times = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    # The most frequent shingles get a bit each.  Of the others, two sets share at
    # most as many as each has, which decides most pairs.
    order = np.argsort(-times, kind="stable")[:COMMON]
    place = np.full(len(times), -1)
    place[order[times[order] > 1]] = np.arange((times[order] > 1).sum())
    place, repeated = place[kind], times[kind] > 1
    bits = np.zeros((len(sets), -(-(place.max() + 1) // 64)), np.uint64)
    common = place >= 0
    np.bitwise_or.at(bits, (row[common], place[common] // 64), np.uint64(1) << (place[common] % 64).astype(np.uint64))
    rare = np.bincount(row[repeated & ~common], minlength=len(sets))
    limit, links = round(100 * similarity), []
    there = np.flatnonzero(there)
    for x in np.flatnonzero(asks):
        others = there[label[there] != label[x]]
        total = sizes[x] + sizes[others]
        most = np.bitwise_count(bits[x] & bits[others]).sum(axis=1, dtype=np.int64) + np.minimum(rare[x], rare[others])
        linked = set()
        for y in others[100 * most >= limit * (total - most)]:
            if label[y] not in linked:
                shared = len(np.intersect1d(sets[x], sets[y], assume_unique=True))
                if 100 * shared >= limit * (sizes[x] + sizes[y] - shared):
                    linked.add(label[y])
                    links.append((x, y))
    return links


def _links_in_groups(members: DataFrame, sets: DataFrame, similarity: float) -> DataFrame:
    """Links (x, y) between components within groups.  ``members`` has hub, rep,
    n, label and hub_label; ``sets`` has doc_id and own.

    Members outside the hub's component ask, all members answer.  Both are dealt
    into blocks of bounded size, and each two blocks meet in a cell, so a group may
    be of any size.
    """
    outside = F.col("label") != F.col("hub_label")
    groups = members.groupBy("hub").agg(
        F.ceil(F.sum(F.when(outside, F.col("n"))) / BLOCK).alias("askers"), F.ceil(F.sum("n") / BLOCK).alias("all")
    )

    def own(count: str, seed: int) -> Column:
        return F.pmod(F.xxhash64("rep", F.lit(seed)), F.col(count))

    def numbers(count: str) -> Column:
        return F.sequence(F.lit(0).cast("long"), F.col(count) - 1)

    dealt = members.join(groups.where("askers > 0"), "hub").withColumns({"i": own("askers", 1), "j": own("all", 2)})
    answers = F.transform(numbers("askers"), lambda i: F.struct(i.alias("x"), F.col("j").alias("y")))
    asks = F.transform(numbers("all"), lambda j: F.struct(F.col("i").alias("x"), j.alias("y")))
    cells = F.explode(F.when(outside, F.array_union(answers, asks)).otherwise(answers)).alias("at")
    rows = dealt.select("*", cells).select(
        "rep", "n", F.xxhash64("label").alias("label"), F.xxhash64("hub", "at.x", "at.y").alias("cell"),
        (outside & (F.col("at.x") == F.col("i"))).alias("asks"), (F.col("at.y") == F.col("j")).alias("there"),
    )
    rows = stored(rows, "cells")
    tasks = 1 + (rows.agg(F.sum("n")).first()[0] or 0) // BLOCK

    def compare(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by("cell").combine_chunks()
        cell, label = rows["cell"].to_numpy(), rows["label"].to_numpy()
        asks, there = (rows[c].to_numpy() for c in ("asks", "there"))
        opens = np.flatnonzero(np.diff(cell, prepend=cell[0] - 1))
        found = [np.empty((0, 2), np.int64)]
        for first, last in zip(opens, np.append(opens[1:], len(cell))):
            sets = [s.values.to_numpy() for s in rows["own"][int(first):int(last)]]
            links = _cell_links(sets, label[first:last], asks[first:last], there[first:last], similarity)
            found.append(np.array(links, np.int64).reshape(-1, 2) + first)
        x, y = np.concatenate(found).T
        return pa.table({"x": rows["rep"].take(pa.array(x)), "y": rows["rep"].take(pa.array(y))})

    kind = rows.schema["rep"].dataType.simpleString()
    whole = rows.join(sets.withColumnRenamed("doc_id", "rep"), "rep")
    return whole.groupBy(F.pmod("cell", F.lit(tasks)).alias("task")).applyInArrow(compare, f"x {kind}, y {kind}")


def near_duplicate_groups(docs: DataFrame, size: int = 5, similarity: float = 0.8) -> DataFrame:
    """One row per row of ``docs`` (doc_id, text): doc_id, ``n_shingles``,
    ``component_id`` (the smallest doc_id it is linked with, directly or through
    others) and ``kept``, whether that is its own.

    Documents are linked when their sets of ``size``-word shingles have a
    Jaccard similarity of ``similarity`` (in whole hundredths) or more.  A-Z are
    lower-cased; a text with fewer words is one shingle; one without words, or a
    null text, is linked with nothing.  Rows without a doc_id are linked with
    nothing and kept.  Rows that share a doc_id stay or go together.
    """
    docs = docs.select("doc_id", "text")
    found = docs.select("doc_id", _sketch_of(F.col("text"), size).alias("s")).select("doc_id", "s.*")
    found = stored(found, "sketches")
    usable = found.where("n > 0 AND doc_id IS NOT NULL")
    classes = usable.groupBy("n", "a", "b").agg(F.min(F.struct("doc_id", "sketch")).alias("m"))
    classes = stored(classes.select("n", "a", "b", F.col("m.doc_id").alias("rep"), "m.sketch"), "classes")

    # Sets that small are similar only if they are equal.
    least = int(similarity / (1 - similarity) + 1e-9) if similarity < 1 else 2**31 - 1
    keys = _lists_of(classes.where(F.col("n") >= least), similarity)
    # Most lists have one member.  All later steps read only the others, and
    # only the texts and sketches of their members.
    keys = stored(_in_several(keys, "rep"), "lists")
    keys = stored(_with_hubs(keys), "hubs")
    listed = stored(keys.select("rep").distinct(), "listed")
    docs = stored(docs.join(listed.withColumnRenamed("rep", "doc_id"), "doc_id", "left_semi"), "listed-texts")
    sketches = classes.join(listed, "rep", "left_semi").select("rep", "n", "sketch")

    met = keys.where("rep <> hub").select(F.least("rep", "hub").alias("x"), F.greatest("rep", "hub").alias("y")).distinct()
    links = stored(_verified(stored(_likely(met, sketches, similarity), "likely-pairs"), docs, size, similarity), "links")
    labels = stored(connected_components(links), "labels")

    def labelled(rows: DataFrame, of: str, name: str) -> DataFrame:
        return rows.join(labels.toDF(of, name), of, "left").withColumn(name, F.coalesce(name, of))

    open_lists = _in_several(labelled(keys, "rep", "label"), "label")
    members = labelled(open_lists.select("hub", "rep", "label").distinct(), "hub", "hub_label")
    members = stored(members.join(sketches.select("rep", "n"), "rep"), "open-groups")
    ends = members.select(F.col("rep").alias("doc_id")).distinct()
    sets = docs.join(ends, "doc_id").dropDuplicates(["doc_id"]).select("doc_id", _set_of(F.col("text"), size).alias("own"))
    more = stored(_links_in_groups(members, sets, similarity), "more-links")
    labels = stored(connected_components(labels.union(more)), "labels")

    groups = classes.join(labels.withColumnRenamed("node", "rep"), "rep", "left").select(
        "n", "a", "b", F.coalesce("label", "rep").alias("group")
    )
    linked = F.when(F.col("doc_id").isNotNull(), F.coalesce("group", "doc_id"))
    return found.join(groups, ["n", "a", "b"], "left").select(
        "doc_id", F.col("n").cast("long").alias("n_shingles"), linked.alias("component_id"),
        F.coalesce(F.col("doc_id") == linked, F.lit(True)).alias("kept"),
    )


def near_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The near-duplicate group of every document, on three-word shingles."""
    return near_duplicate_groups(read_table(spark, sf_dir, "documents"), size=3, similarity=0.85)
