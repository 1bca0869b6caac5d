"""Spelling variants: each rare word with the frequent word it differs from by
one letter.

Words within one edit of each other agree in their first or in their second
half, so each word meets only those that share a half with it.  Among these a
bit-sliced index finds all partners at once: one bitset for every position and
letter tells which words have that letter there.  Going through a word's letters,
two sets are kept up to date together by plain bit operations: the words without
an error so far, and those with one, whose later letters may stand one position
further on.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adfreq.llm.storage import stored

LETTERS = r"[A-Za-zÀ-ÿ]"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
# Rows in a task's group, words in an index that several halves share, and words
# with one half that are compared without being dealt out to several groups.
GROUP, INDEX, HOT = 50_000, 1024, 8192

NEAR = "word string, n_near long, form string, form_n long"


def word_counts(docs: DataFrame, letters: int = 7) -> DataFrame:
    """(word, n): how often each word of at least ``letters`` letters occurs in
    ``docs`` (text).  A word is a maximal run of letters up to U+00FF; only A-Z are
    lower-cased.  Null texts have none."""
    runs = F.regexp_extract_all("text", F.lit(f"{LETTERS}{{{letters},}}"), F.lit(0))
    counts = docs.select(F.explode(runs).alias("run")).groupBy("run").agg(F.count(F.lit(1)).alias("n"))
    return counts.groupBy(F.translate("run", UPPER, LOWER).alias("word")).agg(F.sum("n").alias("n"))


def _index(letters: np.ndarray) -> np.ndarray:
    """Bitsets of words (position x letter x 64 words); letter 0 is no letter."""
    size = -(-len(letters) // 64) * 64
    flags = np.zeros((letters.shape[1], letters.max() + 1, size), np.uint8)
    word, place = np.indices(letters.shape)
    flags[place, letters, word] = 1
    return np.packbits(flags, axis=2, bitorder="little").view(np.uint64)


def one_edit_pairs(letters: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All pairs (x, y) of different words that one replaced letter, or one more
    letter in y, tells apart; pairs of equal length come once, with x first.

    ``letters`` has a row of letter numbers from 1 for each word, filled up with 0.
    """
    letters = np.pad(letters, ((0, 0), (0, 2)))
    lengths = (letters > 0).sum(axis=1)
    order = np.argsort(-lengths, kind="stable")
    index = _index(letters)
    ended = index[:, 0]  # words shorter than each position
    shape = len(letters), index.shape[2]
    exact = np.full(shape, ~np.uint64(0))
    replaced, longer = np.zeros(shape, np.uint64), np.full(shape, ~np.uint64(0))
    found = []
    for place in range(lengths.max(initial=0)):
        going = np.searchsorted(-lengths[order], -place)  # words longer than place
        letter = letters[order[:going], place]
        here = index[place, letter]
        replaced[:going] = replaced[:going] & here | exact[:going]
        exact[:going] &= here
        # One letter more: from there on, letters stand one position further.
        longer[:going] = longer[:going] & index[place + 1, letter] | exact[:going]
        done = slice(np.searchsorted(-lengths[order], -place - 1), going)
        same = replaced[done] & ~exact[done] & ended[place + 1] & ~ended[place]
        more = longer[done] & ended[place + 2] & ~ended[place + 1]
        for hits, equal in ((same, True), (more, False)):
            row, column = np.nonzero(hits)
            pair, bit = np.nonzero(hits[row, column][:, None] >> np.arange(64, dtype=np.uint64) & np.uint64(1))
            x, y = order[done][row[pair]], column[pair] * 64 + bit
            found.append(np.stack([x, y])[:, (x < y) | ~np.bool_(equal)])
    return tuple(np.concatenate(found, axis=1)) if found else (np.empty(0, np.int64),) * 2


def _near_words(rows: pa.Table) -> pa.Table:
    """For each word of a group with near ones in its cells: their number, and the
    most frequent of them."""
    rows = rows.combine_chunks()
    cell, size, side = (rows[c].to_numpy() for c in ("cell", "size", "side"))
    order = np.argsort(cell, kind="stable")
    opens = np.flatnonzero(np.diff(cell[order], prepend=cell[order[:1]] - 1))
    lengths = np.diff(np.append(opens, len(order)))
    order = order[np.repeat(lengths > 1, lengths)]  # words with company
    opens = np.cumsum(np.concatenate([[0], lengths[lengths > 1]]))
    found = [np.empty((2, 0), np.int64)]
    texts = np.array(rows["word"].take(order).to_pylist(), "U")
    codes = texts.view(np.uint32).reshape(len(texts), -1)
    first = 0
    while first < len(order):
        last = opens[max(np.searchsorted(opens, first + INDEX, "right") - 1, np.searchsorted(opens, first) + 1)]
        known, letters = np.unique(codes[first:last], return_inverse=True)
        letters = letters.reshape(last - first, -1) + (known[0] != 0)
        found.append(np.stack(one_edit_pairs(letters)) + first)
        first = last
    x, y = np.concatenate(found, axis=1)
    a, b = order[x], order[y]
    # Cells are of one size of the shorter word.  Words split over several groups
    # meet in the group of their two shares only.
    ok = (cell[a] == cell[b]) & ((side[a] == 0) | (side[a] != side[b]))
    ok &= np.minimum(*(np.char.str_len(texts[v]) for v in (x, y))) == size[a] if len(x) else True
    # Pairs that agree in the first half too are counted there.
    half = np.where(rows["second"].to_numpy(zero_copy_only=False)[a], size[a] // 2, 0)
    agree = (codes[x] == codes[y]) | (np.arange(codes.shape[1]) >= half[:, None])
    ok &= (half == 0) | ~agree.all(axis=1)
    x, y = np.concatenate([x[ok], y[ok]]), np.concatenate([y[ok], x[ok]])
    n = rows["n"].to_numpy()[order]
    best = np.lexsort((texts[y], -n[y], x))
    x, top, times = np.unique(x[best], return_index=True, return_counts=True)
    y = y[best][top]
    return pa.table({"word": pa.array(texts[x].tolist(), pa.string()), "n_near": times, "form": pa.array(texts[y].tolist(), pa.string()), "form_n": n[y]})


def _cells(words: DataFrame) -> DataFrame:
    """Each word once for each half it may share with a near one.  Of two near
    words, the length of the shorter one says where the halves part."""
    size = F.explode(F.array(F.length("word"), F.length("word") - 1)).alias("size")
    halves = words.select("word", "n", size).select("*", F.explode(F.array(F.lit(False), F.lit(True))).alias("second"))
    half = F.floor(F.col("size") / 2).cast("int")
    part = F.when(F.col("second"), F.right("word", F.col("size") - half)).otherwise(F.left("word", half))
    return halves.withColumn("cell", F.xxhash64("size", "second", part))


def _dealt(cells: DataFrame) -> DataFrame:
    """Splits the words of very common halves into shares; each two shares meet in
    a cell of their own, ``side`` telling them apart."""
    common = stored(cells.groupBy("cell").count().where(F.col("count") > HOT), "common-halves")
    if common.isEmpty():
        return cells.withColumn("side", F.lit(0))
    shares = F.coalesce(F.ceil(F.col("count") / (HOT // 2)), F.lit(1))
    dealt = cells.join(common, "cell", "left").withColumn("shares", shares).withColumn(
        "own", F.pmod(F.xxhash64("word"), F.col("shares"))
    ).withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("shares") - 1)))
    low, high = F.least("own", "other"), F.greatest("own", "other")
    side = F.when(F.col("own") == F.col("other"), 0).when(F.col("own") == low, 1).otherwise(2)
    cell = F.when(F.col("shares") > 1, F.xxhash64("cell", low, high)).otherwise(F.col("cell"))
    return dealt.select("word", "n", "size", "second", cell.alias("cell"), side.alias("side"))


def _roots(forms: DataFrame) -> DataFrame:
    """(word, root): the end of each word's chain of forms.  A step doubles the
    length of all chains followed so far."""
    roots = stored(forms.select("word", F.col("form").alias("root")), "roots")
    while True:
        ahead = roots.select(F.col("word").alias("root"), F.col("root").alias("further"))
        if roots.join(ahead, "root", "left_semi").isEmpty():
            return roots
        roots = stored(roots.join(ahead, "root", "left").select("word", F.coalesce("further", "root").alias("root")), "roots")


def spelling_variants(docs: DataFrame, letters: int = 7, times: int = 2, ratio: int = 10) -> DataFrame:
    """One row for each word of ``docs`` (text) with at least ``letters`` letters
    that occurs ``times`` or more: word, ``form``, ``root``, ``n``, ``n_near``,
    ``form_n``.

    Near words differ by exactly one inserted, deleted or replaced letter, and
    ``n_near`` counts them.  ``form`` is the most frequent of them (the smallest of
    equals) if it occurs at least ``ratio`` times as often as the word, else null;
    ``form_n`` tells how often.  ``root`` is where the forms of forms end, the word
    itself without one.  See ``word_counts`` for what a word is.
    """
    words = stored(word_counts(docs, letters).where(F.col("n") >= times), "words")
    cells = _dealt(_cells(words).where(F.col("size") >= letters))
    groups = F.pmod(F.col("cell"), F.lit(1 + 4 * words.count() // GROUP))
    near = cells.groupBy(groups.alias("part")).applyInArrow(lambda rows: _near_words(rows), NEAR)
    # Words without a near one have only the row that brings their own number.
    best = F.min(F.when(F.col("form").isNotNull(), F.struct((-F.col("form_n")).alias("less"), "form")))
    found = near.withColumn("n", F.lit(None).cast("long")).unionByName(words, allowMissingColumns=True)
    found = found.groupBy("word").agg(F.max("n").alias("n"), F.coalesce(F.sum("n_near"), F.lit(0)).alias("n_near"), best.alias("best"))
    accepted = -F.col("best.less") >= ratio * F.col("n")
    found = stored(found.select(
        "word", F.when(accepted, F.col("best.form")).alias("form"), "n", "n_near", F.when(accepted, -F.col("best.less")).alias("form_n")
    ), "forms")
    roots = _roots(found.where("form IS NOT NULL"))
    return found.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
