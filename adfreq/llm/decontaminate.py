"""Finding benchmark passages in documents, edited ones included.

Texts are compared as lower-case letters and digits with single blanks.  Two
strings within a few edits still share most of their q-grams, and on nearby
diagonals (position in the document minus position in the item).  So shared
q-grams are counted in overlapping bands of diagonals; bands that reach the
count which the edit budget implies are aligned, within the band only.
"""

from __future__ import annotations

from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from adfreq.llm.textbytes import Hashes, blocks
from adfreq.sources.tables import read_table

GRAM = 12
EDITS = 0.05  # of an item's length
SHORTEST = 40  # shorter items say too little to call a match a leak
BLOCK_CHARACTERS = 16 << 20
FILTER_BITS = 24

BLANK = np.array([not chr(b).isalnum() for b in range(128)] + [False] * 128)


def _blanks(data: np.ndarray) -> np.ndarray:
    """Whether each byte belongs to white space, a sign or punctuation: in ASCII,
    U+00A0 to U+00BF (but the letters among them) and U+2000 to U+206F, where
    typographic quotes and dashes are."""
    blank = BLANK[data]
    signs = np.flatnonzero((data[:-1] == 0xC2) & ~np.isin(data[1:], [0xAA, 0xB5, 0xBA]))
    second, third = data[1:-1], data[2:]
    marks = np.flatnonzero((data[:-2] == 0xE2) & ((second == 0x80) | (second == 0x81) & (third < 0xB0)))
    blank[np.concatenate([signs, signs + 1, marks, marks + 1, marks + 2])] = True
    return blank


def _plain(column: pa.Array):
    """Blocks of normalised texts: rows, bytes, offsets, and each byte's place
    in the lower-cased block, whose own offsets come last."""
    lower = pc.utf8_lower(pc.fill_null(column.cast(pa.large_string()), ""))
    for rows, data, bounds in blocks(lower):
        blank = _blanks(data)
        keep = ~blank
        keep[1:] |= ~blank[:-1]
        keep[bounds[bounds < len(data)]] = ~blank[bounds[bounds < len(data)]]
        places = np.flatnonzero(keep)
        yield rows, np.where(blank, np.uint8(32), data)[keep], np.searchsorted(places, bounds), places, bounds


class Index:
    """The q-grams of a block of benchmark items."""

    def __init__(self, items: pa.Table):
        self.ids = items["item_id"].to_pylist()
        self.texts = []
        for _, data, bounds, _, _ in _plain(items["text"].combine_chunks()):
            self.texts += [data[a:b] for a, b in zip(bounds[:-1], bounds[1:])]
        self.texts = [t[:-1] if len(t) and t[-1] == 32 else t for t in self.texts]
        size = np.array([len(t) for t in self.texts] or [0])
        self.budget = (size * EDITS).astype(np.int64)
        self.needed = size - GRAM + 1 - GRAM * self.budget
        used = [i for i, t in enumerate(self.texts) if len(t) >= SHORTEST]
        grams = [Hashes(self.texts[i]).every(GRAM) for i in used]
        hashes = np.concatenate([*grams, np.empty(0, np.uint64)])
        order = np.argsort(hashes, kind="stable")
        self.hashes = hashes[order]
        self.item = np.repeat(np.array(used, np.int64), [len(g) for g in grams])[order]
        self.place = np.concatenate([*(np.arange(len(g)) for g in grams), np.empty(0, np.int64)])[order].astype(np.int64)

    def known(self) -> np.ndarray:
        return _known(self.hashes.tobytes())


@cache
def _known(hashes: bytes) -> np.ndarray:
    table = np.zeros(1 << FILTER_BITS, bool)
    table[np.frombuffer(hashes, np.uint64) >> np.uint64(64 - FILTER_BITS)] = True
    return table


def aligned(item: np.ndarray, text: np.ndarray, start: int, reach: int) -> tuple[int, int]:
    """Edit distance of the item to the best part of ``text`` that stays within
    ``reach`` diagonals of ``start``, and where that part ends."""
    padded = np.full(len(item) + 2 * reach + 1, 255, np.uint8)  # 255 equals nothing
    low, high = max(start - reach, 0), min(start + reach + len(item), len(text))
    padded[low - start + reach:high - start + reach] = text[low:high]
    steps = np.arange(2 * reach + 1)
    row = np.zeros(2 * reach + 1, np.int64)
    for i, byte in enumerate(item):
        own = row + (padded[i:i + len(row)] != byte)
        own[:-1] = np.minimum(own[:-1], row[1:] + 1)
        row = np.minimum.accumulate(own - steps) + steps
    best = int(row.argmin())
    return int(row[best]), start - reach + best + len(item)


def matches(data: np.ndarray, bounds: np.ndarray, index: Index) -> list[tuple[int, int, int, int, int]]:
    """(text, item, start, end, edits) of the items found in a block."""
    if len(data) < GRAM or not len(index.hashes):
        return []
    grams = Hashes(data).every(GRAM)
    at = np.flatnonzero(index.known()[grams >> np.uint64(64 - FILTER_BITS)])
    first, last = (np.searchsorted(index.hashes, grams[at], side) for side in ("left", "right"))
    times = last - first
    entry = np.arange(times.sum()) + np.repeat(first - np.cumsum(times) + times, times)
    at = np.repeat(at, times)
    text = np.searchsorted(bounds, at, "right") - 1
    inside = at + GRAM <= bounds[text + 1]
    at, text, item = at[inside], text[inside], index.item[entry[inside]]
    diagonal = at - index.place[entry[inside]] - bounds[text]
    # Bands are two budgets wide and start at every budget.
    width = index.budget[item] + 1
    band = diagonal // width
    keys = np.concatenate([np.stack([text, item, band]), np.stack([text, item, band - 1])], axis=1)
    keys, counts = np.unique(keys, axis=1, return_counts=True)
    found = {}
    for t, i, b in keys[:, counts >= index.needed[keys[1]]].T:
        own, wanted, reach = data[bounds[t]:bounds[t + 1]], index.texts[i], int(index.budget[i])
        edits, end = aligned(wanted, own, int((b + 1) * (reach + 1)), 2 * reach + 1)
        if edits <= reach and found.get((t, i, end), reach + 1) > edits:
            found[t, i, end] = edits
    return [(t, i, max(end - len(index.texts[i]), 0), end, e) for (t, i, end), e in sorted(found.items())]


def benchmark_blocks(benchmark: DataFrame) -> list[Index]:
    """Indexes over all items, in blocks of bounded size."""
    usable = benchmark.select("item_id", "text").where("text IS NOT NULL")
    total = usable.agg(F.sum(F.length("text"))).first()[0] or 0
    count = total // BLOCK_CHARACTERS + 1
    part = F.pmod(F.xxhash64("text"), F.lit(count))
    return [Index(usable.where(part == k).toArrow()) for k in range(count)]


def leaks_in(text: Column, indexes: list[Index]) -> Column:
    """Array of (item_id, start, end, edits): benchmark items in a text, with
    their range in bytes of the lower-cased text.  Empty for null texts."""
    schema = "array<struct<item_id long, start long, end long, edits int>>"

    def search(index: Index):
        @F.arrow_udf(schema)
        def found(texts: pa.Array) -> pa.Array:
            rows = [[] for _ in range(len(texts))]
            for part, data, bounds, places, origin in _plain(texts):
                for t, i, start, end, edits in matches(data, bounds, index):
                    first = places[bounds[t] + start] - origin[t]
                    last = places[min(bounds[t] + end, bounds[t + 1]) - 1] + 1 - origin[t]
                    rows[part.start + t].append({"item_id": index.ids[i], "start": first, "end": last, "edits": edits})
            kind = pa.struct([("item_id", pa.int64()), ("start", pa.int64()), ("end", pa.int64()), ("edits", pa.int32())])
            return pa.array(rows, pa.list_(kind))
        return found(text)

    return F.concat(*[search(index) for index in indexes])


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents in which no benchmark item is found, unchanged."""
    return docs.where(F.size(leaks_in(F.col("text"), benchmark_blocks(benchmark))) == 0)


def benchmark_leaks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """One row per benchmark item found in a document."""
    docs = read_table(spark, sf_dir, "documents")
    indexes = benchmark_blocks(read_table(spark, sf_dir, "benchmark"))
    found = docs.select("doc_id", F.explode(leaks_in(F.col("text"), indexes)).alias("leak"))
    return found.select("doc_id", "leak.*")
