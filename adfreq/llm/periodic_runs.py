"""Stretches of words that repeat with a fixed period, found on a grammar.

Boilerplate that a page repeats back to back, tables of equal rows and stuck
generators leave such runs.  The words of each text are compressed by Re-Pair:
a pair of neighbours that occurs again becomes a rule, until no pair does; what
is left is paired off until one symbol stands for the text.  The derivation
makes the search short:

* Every run lies in one lowest rule and crosses the boundary between that rule's
  halves.  The runs that cross a boundary are computed once for a rule, at its
  first occurrence, and moved to all others.
* A run that goes on beyond a rule shows up there cut short; merging drops every
  stretch that lies in a longer one of the same period.

All texts of a block are compressed together, in rounds that replace many pairs
at once, so the work is a few sorts of the block.  No task needs another's rows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adfreq.llm.textbytes import Hashes, blocks, words

SHORTEST = 12  # words in a run, at least


def _spans(first: np.ndarray, last: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All places of the ranges ``first`` to ``last``, and each one's range."""
    sizes = np.maximum(last - first, 0)
    owner = np.repeat(np.arange(len(first)), sizes)
    return np.arange(len(owner)) - (np.cumsum(sizes) - sizes - first)[owner], owner


def _kinds(values: np.ndarray) -> np.ndarray:
    """Numbers from 0, the same for equal values."""
    return np.unique(values, return_inverse=True)[1]


def _even(opens: np.ndarray) -> np.ndarray:
    """Every other item, from the last one before it that ``opens`` a stretch."""
    places = np.arange(len(opens))
    return (places - np.maximum.accumulate(np.where(opens, places, 0))) % 2 == 0


def _chosen(kind: np.ndarray, times: np.ndarray, joined: np.ndarray) -> np.ndarray:
    """Which pairs to replace at once: frequent ones first, none of them overlapping.
    ``times`` counts each kind of pair; ``joined`` tells which pairs overlap the next."""
    # Powers of two and a scattered order within each: long slopes, where
    # only the top pair could be replaced, are then rare.
    level = np.frexp(times)[1].astype(np.int64)
    scattered = np.arange(len(times)) * 0x9E3779B1 & 0xFFFFFFFF
    rank = (level << 32 | scattered)[kind]
    top, opens = np.ones(len(kind), bool), np.ones(len(kind), bool)
    top[1:] = ~joined | (rank[1:] >= rank[:-1])
    top[:-1] &= ~joined | (rank[:-1] >= rank[1:])
    # Equal pairs in a row, as in "a a a a", overlap: every other one counts.
    opens[1:] = ~joined | (kind[1:] != kind[:-1])
    return np.flatnonzero(top & _even(opens))


def rules(ids: np.ndarray, bounds: np.ndarray) -> Iterator[tuple[np.ndarray, ...]]:
    """Re-Pair on sequences that lie back to back: for each round, where the
    replaced pairs begin, where their second halves begin, where they end, and
    the number of the rule that stands for each.

    A pair that occurs once never occurs again, as all later pairs hold a new
    symbol.  So a round counts only the pairs that the round before found
    repeated and those beside a new symbol.
    """
    size = len(ids)
    # Each symbol is kept at its first word, with the places of its neighbours.
    symbols, before, after = ids.astype(np.int64), np.arange(-1, size), np.arange(1, size + 1)
    inside, stands = np.ones(size + 1, bool), np.ones(size, bool)
    inside[bounds] = False  # the first word of a text is no second half
    fresh, places = size, np.flatnonzero(inside[1:])
    while True:
        kind = _kinds(symbols[places] * (2 * size) + symbols[after[places]])
        times = np.bincount(kind)
        repeated = times[kind] > 1
        places, kind = places[repeated], kind[repeated]
        if not len(places):
            break
        chosen = _chosen(kind, times, after[places[:-1]] == places[1:])
        at, rule = places[chosen], _kinds(kind[chosen])
        middle, end = after[at], after[after[at]]
        yield at, middle, end, rule
        symbols[at] = fresh + rule
        fresh += int(rule.max()) + 1
        after[at], before[end], stands[middle] = end, at, False
        counted = np.zeros(size, bool)
        counted[places] = True
        counted[middle] = False
        counted[at] = inside[end]
        counted[before[at[inside[at]]]] = True
        places = np.flatnonzero(counted)
    # Without a repeated pair, every other pair from the start of each text, so that all shrink by half.
    starts = np.flatnonzero(stands)
    while True:
        ends = np.append(starts[1:], size)
        at = np.flatnonzero(_even(~inside[starts]) & inside[ends])
        if not len(at):
            return
        yield starts[at], ends[at], ends[at + 1], np.arange(len(at))
        starts = np.delete(starts, at + 1)


def _alike(hashes: Hashes, x: np.ndarray, y: np.ndarray, most: np.ndarray, back: bool) -> np.ndarray:
    """How many items after (or before) two places are equal, up to ``most``."""
    found = np.zeros(len(x), np.int64)
    for bit in reversed(range(int(most.max(initial=0)).bit_length())):
        longer = found + (1 << bit)
        ok = np.flatnonzero(longer <= most)
        size = longer[ok]
        a, b = (x[ok] - size, y[ok] - size) if back else (x[ok], y[ok])
        ok = ok[hashes.of(a, a + size) == hashes.of(b, b + size)]
        found[ok] = longer[ok]
    return found


def _crossing(ids: np.ndarray, hashes: Hashes, low: np.ndarray, middle: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, ...]:
    """Runs within each range that cross its middle: range, start, end, period.

    One side of the middle holds a whole period of such a run, so the word next
    to the middle on the other side recurs there, one period away.
    """
    half = (high - low) // 2
    left, owner = _spans(np.maximum(low, middle - half), middle)
    right, other = _spans(middle, np.minimum(high, middle + half))
    same = np.flatnonzero(ids[left] == ids[middle[owner]])
    also = np.flatnonzero(ids[right] == ids[middle[other] - 1])
    x = np.concatenate([left[same], middle[other[also]] - 1])
    y = np.concatenate([middle[owner[same]], right[also]])
    owner = np.concatenate([owner[same], other[also]])
    # Six equal words in a row at least, so a neighbour must be equal too.
    after = (y + 1 < high[owner]) & (ids[x + 1] == ids[np.minimum(y + 1, len(ids) - 1)])
    before = (x > low[owner]) & (ids[x - 1] == ids[y - 1])
    near = np.flatnonzero(after | before)
    x, y, owner = x[near], y[near], owner[near]
    start = x - _alike(hashes, x, y, x - low[owner], back=True)
    end = y + _alike(hashes, x, y, high[owner] - y, back=False)
    period = y - x
    long = np.flatnonzero(end - start >= np.maximum(SHORTEST, 2 * period))
    # A run also has the multiples of its period; the smallest comes first.
    long = long[np.lexsort((period[long], end[long], start[long], owner[long]))]
    owner, start, end, period = (v[long] for v in (owner, start, end, period))
    first = np.ones(len(long), bool)
    first[1:] = (owner[1:] != owner[:-1]) | (start[1:] != start[:-1]) | (end[1:] != end[:-1])
    return owner[first], start[first], end[first], period[first]


def find_runs(tokens: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, end and period of all maximal runs of sequences that lie back to
    back, by start, then period.  ``tokens`` are 64-bit hashes of words."""
    ids = _kinds(tokens)
    hashes = Hashes(tokens)
    found = [np.empty((3, 0), np.int64)]
    for low, middle, high, rule in rules(ids, bounds):
        long = np.flatnonzero(high - low >= SHORTEST)
        if not len(long):
            continue
        low, middle, high = low[long], middle[long], high[long]
        _, first, rule = np.unique(rule[long], return_index=True, return_inverse=True)
        owner, start, end, period = _crossing(ids, hashes, low[first], middle[first], high[first])
        # Every occurrence of a rule repeats the rule's runs.
        counts = np.bincount(owner, minlength=len(first))
        run, place = _spans((np.cumsum(counts) - counts)[rule], np.cumsum(counts)[rule])
        moved = low[place] - low[first][owner[run]]
        found.append(np.stack([start[run] + moved, end[run] + moved, period[run]]))
    start, end, period = np.concatenate(found, axis=1)
    order = np.lexsort((-end, start, period))
    start, end, period = start[order], end[order], period[order]
    # Within one period, a stretch that ends no later than an earlier one is a part of it.
    reach = np.maximum.accumulate(period * (len(tokens) + 1) + end) if len(end) else end
    whole = np.ones(len(end), bool)
    whole[1:] = (period * (len(tokens) + 1) + end)[1:] > reach[:-1]
    start, end, period = start[whole], end[whole], period[whole]
    order = np.lexsort((period, start))
    return start[order], end[order], period[order]


def _joined(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The words of each text joined by single blanks, and the texts' sizes."""
    places, owner = _spans(starts, ends + 1)
    text = np.append(data, np.uint8(0x20))[places]
    sizes = np.concatenate([[0], np.cumsum(ends + 1 - starts)])
    text[sizes[1:] - 1] = 0x20
    limits = sizes[bounds]
    full = limits[1:] > limits[:-1]
    return np.delete(text, limits[1:][full] - 1), np.diff(limits) - full


def periodic_runs(text: Column) -> Column:
    """Struct of ``n_words``, ``runs`` and ``collapsed`` of a text.

    Words are runs of bytes other than ASCII white space, compared unchanged.
    ``runs`` are array of (start, length, period), in words from 0: the longest
    stretches of at least 12 words in which words ``period`` apart are equal, at
    least two periods long, with the smallest such period.  ``collapsed`` is the
    text with only the first period of each run, its words joined by single
    blanks.  Null and blank texts have no words, no runs and an empty rest.
    """

    @F.arrow_udf("n_words long, runs array<struct<start: long, length: long, period: long>>, collapsed string")
    def search(texts: pa.Array) -> pa.Array:
        totals, counts, found = [np.empty(0, np.int64)], [np.zeros(1, np.int64)], [np.empty((3, 0), np.int64)]
        rests, sizes = [np.empty(0, np.uint8)], [np.zeros(1, np.int64)]
        for _, data, offsets in blocks(texts):
            starts, ends, bounds = words(data, offsets)
            start, end, period = find_runs(Hashes(data, 3).of(starts, ends), bounds)
            again = np.zeros(len(starts) + 1, np.int64)
            np.add.at(again, start + period, 1)
            np.subtract.at(again, end, 1)
            stays = np.cumsum(again[:-1]) == 0
            rest, size = _joined(data, starts[stays], ends[stays], np.concatenate([[0], np.cumsum(stays)])[bounds])
            rests.append(rest)
            sizes.append(size)
            owner = np.searchsorted(bounds, start, "right") - 1
            totals.append(np.diff(bounds))
            counts.append(np.bincount(owner, minlength=len(bounds) - 1))
            found.append(np.stack([start - bounds[owner], end - start, period]))
        run = pa.StructArray.from_arrays([pa.array(x) for x in np.concatenate(found, axis=1)], ["start", "length", "period"])
        runs = pa.ListArray.from_arrays(pa.array(np.cumsum(np.concatenate(counts)).astype(np.int32)), run)
        buffers = [None, pa.py_buffer(np.cumsum(np.concatenate(sizes))), pa.py_buffer(np.concatenate(rests))]
        collapsed = pa.Array.from_buffers(pa.large_string(), len(texts), buffers).cast(pa.string())
        return pa.StructArray.from_arrays([pa.array(np.concatenate(totals)), runs, collapsed], ["n_words", "runs", "collapsed"])

    return search(text)


def run_digests(docs: DataFrame) -> DataFrame:
    """For each document (doc_id, text): how many runs it has, the longest of
    them, and digests of all runs and of the text without repetitions."""
    found = docs.select("doc_id", periodic_runs(F.col("text")).alias("found")).select("doc_id", "found.*")
    # The longest run; among equals the first, then that of the smallest period.
    longest = F.array_max(F.transform("runs", lambda r: F.struct(r.length.alias("l"), (-r.start).alias("s"), (-r.period).alias("p"))))
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r.start, r.length, r.period), F.lit("\n")))
    return found.withColumn("top", longest).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"),
        (-F.col("top.s")).alias("start"), F.col("top.l").alias("length"), (-F.col("top.p")).alias("period"),
        F.floor(1000 * F.col("top.l") / -F.col("top.p")).alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"),
        "n_words",
    )
