"""Windows of a corpus that also start earlier, found exactly.

A text is a sequence of items (words or bytes); a window is ``size``
consecutive items of one text.  Every window is represented by an anchor, the
short gram with the smallest hash inside it, and neighbouring windows mostly
share theirs, so a run of them moves as one.  Equal windows have equal anchors
at the same place, which allows five exact steps on ever fewer rows:

1. Runs whose anchor occurs once in the corpus hold no repeated window.
2. Of the others, runs that read alike are one class: all windows of every
   member but the first start earlier.  If an anchor has one class only, that
   first member holds first occurrences only.
3. Where an anchor has several classes, the first member of each is split into
   parts by how far the window reaches left of the anchor.  All windows of a
   part have a long core in common; if it occurs once, so do they.
4. Parts that share a core are told apart as runs are: those that read alike are
   one class, and the first member of a core's only class holds first occurrences
   only.
5. Only where a core has several classes are single windows compared, those of
   the first member of each.

What travels back to the documents is what they keep: first occurrences.
These are spread over the corpus, while a passage that half of all documents
share is one row after the first aggregation, so no key becomes hot.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adfreq.llm.textbytes import Hashes, blocks

NO_ID = -(2**63)  # stands for a null doc_id
PARTS = 8

MARKS = ("_unique", "_single", "_parts", "_firsts")

# Bytes and offsets of a block of texts -> items (bytes or word hashes), and
# the index of each text's first item.
Items = Callable[[np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray]]


@dataclass(frozen=True)
class Window:
    size: int
    gram: int


def _smallest(x: np.ndarray, width: int) -> np.ndarray:
    """The minimum of every ``width`` neighbours."""
    have = 1
    while 2 * have <= width:
        x, have = np.minimum(x[:-have], x[have:]), 2 * have
    return np.minimum(x[:have - width], x[width - have:]) if have < width else x


@dataclass
class Runs:
    """Windows that share an anchor: first and last window start of each run
    (item indexes in the block), its text, and the place of its anchor."""

    first: np.ndarray
    last: np.ndarray
    text: np.ndarray
    anchor: np.ndarray


def find_runs(items: np.ndarray, bounds: np.ndarray, window: Window) -> tuple[Runs, Hashes]:
    hashes = Hashes(items)
    starts = len(items) - window.size + 1
    if starts <= 0:
        none = np.empty(0, np.int64)
        return Runs(none, none, none, none), hashes
    # The upper half of each key is the gram's hash, the lower half its place:
    # among equal hashes the leftmost gram wins, wherever the text stands.
    keys = hashes.every(window.gram)
    keys = keys >> np.uint64(32) << np.uint64(32) | np.arange(len(keys), dtype=np.uint64)
    anchor = (_smallest(keys, window.size - window.gram + 1) & np.uint64(2**32 - 1)).astype(np.int64)
    edge = np.zeros(starts + 1, np.int64)
    long = np.diff(bounds) >= window.size
    edge[bounds[:-1][long]] += 1
    np.subtract.at(edge, bounds[1:][long] - window.size + 1, 1)
    inside = np.cumsum(edge[:-1]) > 0
    new = inside.copy()
    new[1:] &= ~inside[:-1] | (anchor[1:] != anchor[:-1])
    new[bounds[:-1][long]] = True
    stop = inside.copy()
    stop[:-1] &= ~inside[1:] | new[1:]
    first = np.flatnonzero(new)
    return Runs(first, np.flatnonzero(stop), np.searchsorted(bounds, first, "right") - 1, anchor[first]), hashes


def _spread(first: np.ndarray, last: np.ndarray) -> np.ndarray:
    """All integers of the ranges first..last, one range after the other."""
    size = last - first + 1
    ends = np.cumsum(size)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(first - ends + size, size)


def _listed(column: pa.Array, rows: slice, bounds: np.ndarray) -> np.ndarray:
    """The item indexes in the block that a column of lists, one list of
    places per text, names."""
    lists = column.slice(rows.start, rows.stop - rows.start)
    if isinstance(lists, pa.ChunkedArray):
        lists = lists.combine_chunks()
    sizes = np.nan_to_num(lists.value_lengths().to_numpy(zero_copy_only=False)).astype(np.int64)
    return lists.flatten().to_numpy(zero_copy_only=False).astype(np.int64) + np.repeat(bounds[:-1], sizes)


def _emit(schema: pa.Schema, *columns: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(x, t.type) for x, t in zip(columns, schema)], schema=schema)


def _signed(x: np.ndarray) -> np.ndarray:
    return x.view(np.int64)


def _check(items: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """32 bits of a second hash; with the first they leave no room for chance
    equality even among trillions of windows."""
    return (Hashes(items, 2).of(start, end) >> np.uint64(32)).astype(np.uint32).view(np.int32)


_ANCHORS = pa.schema([("anchor", pa.int64()), ("id", pa.int64()), ("place", pa.int32())])
_WINDOWS = pa.schema([("a", pa.int64()), ("b", pa.int32()), ("id", pa.int64()), ("place", pa.int32())])
_CLASSES = pa.schema([("anchor", pa.int64()), *_WINDOWS])


def _parsed(batch: pa.RecordBatch, items: Items, window: Window) -> Iterator[tuple]:
    ids = batch["id"].to_numpy(zero_copy_only=False)
    for rows, data, offsets in blocks(batch["text"]):
        own, bounds = items(data, offsets)
        runs, hashes = find_runs(own, bounds, window)
        yield ids[rows][runs.text], rows, own, bounds, runs, hashes


def _anchors(items: Items, window: Window):
    def emit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for ids, _, _, bounds, runs, hashes in _parsed(batch, items, window):
                grams = hashes.of(runs.anchor, runs.anchor + window.gram)
                yield _emit(_ANCHORS, _signed(grams), ids, runs.first - bounds[runs.text])
    return emit


def _classes(items: Items, window: Window):
    def emit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for ids, rows, own, bounds, runs, hashes in _parsed(batch, items, window):
                rest = ~np.isin(runs.first, _listed(batch["unique"], rows, bounds))
                first, last, anchor = runs.first[rest], runs.last[rest] + window.size, runs.anchor[rest]
                yield _emit(
                    _CLASSES, _signed(hashes.of(anchor, anchor + window.gram)), _signed(hashes.of(first, last)),
                    _check(own, first, last), ids[rest], first - bounds[runs.text[rest]],
                )
    return emit


def find_parts(runs: Runs, window: Window, chosen: np.ndarray) -> tuple[np.ndarray, ...]:
    """The chosen runs cut into up to PARTS parts each: index of the run, first
    and last window start, and start and end of the core, the items that every
    possible window of such a part covers."""
    reach = window.size - window.gram
    step = reach // PARTS + 1
    index = np.repeat(np.flatnonzero(chosen), PARTS)
    least = np.tile(np.arange(PARTS) * step, len(index) // PARTS)
    most = np.minimum(least + step - 1, reach)
    anchor = runs.anchor[index]
    first, last = np.maximum(runs.first[index], anchor - most), np.minimum(runs.last[index], anchor - least)
    full = first <= last
    core = (anchor - least)[full], (anchor + window.size - most)[full]
    return index[full], first[full], last[full], *core


def _cores(items: Items, window: Window):
    def emit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for ids, rows, _, bounds, runs, hashes in _parsed(batch, items, window):
                asked = np.isin(runs.first, _listed(batch["compare"], rows, bounds))
                run, first, _, start, end = find_parts(runs, window, asked)
                yield _emit(_ANCHORS, _signed(hashes.of(start, end)), ids[run], first - bounds[runs.text[run]])
    return emit


def _part_classes(items: Items, window: Window):
    def emit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for ids, rows, own, bounds, runs, hashes in _parsed(batch, items, window):
                asked = np.isin(runs.first, _listed(batch["compare"], rows, bounds))
                found = find_parts(runs, window, asked)
                rest = ~np.isin(found[1], _listed(batch["parts"], rows, bounds))
                run, first, last, start, end = (x[rest] for x in found)
                yield _emit(
                    _CLASSES, _signed(hashes.of(start, end)), _signed(hashes.of(first, last + window.size)),
                    _check(own, first, last + window.size), ids[run], first - bounds[runs.text[run]],
                )
    return emit


def _windows(items: Items, window: Window):
    def emit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for ids, rows, own, bounds, runs, hashes in _parsed(batch, items, window):
                places = _listed(batch["compare"], rows, bounds)
                around = np.searchsorted(runs.first, places, "right") - 1
                run, first, last, _, _ = find_parts(runs, window, np.isin(np.arange(len(runs.first)), around))
                asked = np.isin(first, places)
                run = np.repeat(run[asked], (last - first + 1)[asked])
                at = _spread(first[asked], last[asked])
                yield _emit(
                    _WINDOWS, _signed(hashes.of(at, at + window.size)), _check(own, at, at + window.size),
                    ids[run], at - bounds[runs.text[run]],
                )
    return emit


def _places(firsts: DataFrame, name: str) -> DataFrame:
    """One row per document with the places that rows of id and place name."""
    return firsts.groupBy("id").agg(F.collect_list("place").alias(name))


def _by_anchor(rows: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Id and place of the anchors that one row has, and the other anchors."""
    # The count comes last: next to the anchor, ids compress better in the shuffle.
    counted = rows.groupBy("anchor").agg(F.min("id").alias("id"), F.min("place").alias("place"), F.count("*").alias("n"))
    # Nothing here is null; naming all columns makes both results read one shuffle.
    counted = counted.where("anchor IS NOT NULL AND id IS NOT NULL AND place IS NOT NULL")
    return counted.where("n = 1"), counted.where("n > 1").select("anchor")


def _earliest(rows: DataFrame, *keys: str) -> DataFrame:
    """The first id and place of each key."""
    first = rows.groupBy(*keys).agg(F.min(F.struct("id", "place")).alias("first"))
    return first.select(*keys, "first.id", "first.place")


def _first_members(rows: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Id and place of the first member of each class of ``rows``: of classes that
    have their anchor to themselves, and of the others."""
    classes = _earliest(rows.where("anchor IS NOT NULL"), "anchor", "a", "b")
    alone, several = _by_anchor(classes)
    return alone, classes.join(several, "anchor")


def mark_first_windows(docs: DataFrame, items: Items, window: Window) -> DataFrame:
    """``docs`` with the columns MARKS for ``repeated_items``: starts of runs
    (``_unique``, ``_single``), of parts of runs (``_parts``) and of single windows
    (``_firsts``) that are first occurrences.

    Earlier means a smaller doc_id, or an earlier start in the same document.
    A null doc_id comes before all others.  Rows that share a doc_id are told
    apart by place only: a repeated passage may then stay, but no first
    occurrence is lost.
    """
    key = F.coalesce(F.col("doc_id").cast("long"), F.lit(NO_ID))
    anchors = docs.select(key.alias("id"), "text").mapInArrow(
        _anchors(items, window), "anchor long, id long, place int"
    )
    unique = _places(_by_anchor(anchors)[0], "unique")
    # The texts are dealt out by id once: with doc_id and text as the only
    # columns, all joins below read the same shuffle.
    dealt = docs.repartition(key).withColumn("_id", key)
    texts = dealt.select(F.col("_id").alias("id"), "text")
    classes = "anchor long, a long, b int, id long, place int"
    runs = texts.join(unique, "id", "left").mapInArrow(_classes(items, window), classes)
    alone, several = _first_members(runs)
    single = _places(alone, "single")
    compare = texts.join(_places(several, "compare"), "id")
    cores = compare.mapInArrow(_cores(items, window), "anchor long, id long, place int")
    parts = _places(_by_anchor(cores)[0], "parts")
    alone, several = _first_members(compare.join(parts, "id", "left").mapInArrow(_part_classes(items, window), classes))
    both = parts.join(_places(alone, "alike"), "id", "full")
    parts = both.select("id", F.concat(*[F.coalesce(c, F.array().cast("array<int>")) for c in ("parts", "alike")]).alias("parts"))
    compare = texts.join(_places(several, "compare"), "id")
    windows = compare.mapInArrow(_windows(items, window), "a long, b int, id long, place int")
    firsts = _places(_earliest(windows, "a", "b"), "firsts")
    for name, places in zip(MARKS, (unique, single, parts, firsts)):
        dealt = dealt.join(places.toDF("_id", name), "_id", "left")
    return dealt.drop("_id")


def repeated_items(
    rows: slice, items: np.ndarray, bounds: np.ndarray, window: Window, marks: tuple[pa.Array, ...]
) -> np.ndarray:
    """For each item of a block, whether a window that starts earlier too covers it."""
    runs, _ = find_runs(items, bounds, window)
    unique, single, parts, firsts = (_listed(x, rows, bounds) for x in marks)
    rest = ~np.isin(runs.first, np.concatenate([unique, single]))
    _, first, last, _, _ = find_parts(runs, window, rest)
    again = np.zeros(len(items) + window.size, np.int32)
    again[_spread(first, last) + window.size] = 1
    kept = np.isin(first, parts)
    again[_spread(first[kept], last[kept]) + window.size] = 0
    again[firsts + window.size] = 0
    total = np.cumsum(again)
    return total[window.size:] > total[:-window.size]


class Kept:
    """What is left of a column of texts, gathered block by block."""

    def __init__(self) -> None:
        self.parts, self.sizes = [np.empty(0, np.uint8)], [np.zeros(1, np.int64)]

    def add(self, data: np.ndarray, keep: np.ndarray, bounds: np.ndarray) -> None:
        self.parts.append(data[keep])
        self.sizes.append(count_within(keep, bounds))

    def column(self) -> pa.Array:
        offsets = np.cumsum(np.concatenate(self.sizes))
        buffers = [None, pa.py_buffer(offsets), pa.py_buffer(np.concatenate(self.parts))]
        return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(pa.binary())


def count_within(flags: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """How many flags are set in each text."""
    return np.diff(np.concatenate([[0], np.cumsum(flags)])[bounds])
