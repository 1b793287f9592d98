"""Stretches of text that repeat themselves, found over a compressed grammar.

Crawled and generated texts often hold a phrase over and over.  Such a run has
a period, the number of words after which it repeats.

The words of many texts are compressed together (:class:`Grammar`): in turn,
every block of one repeated symbol becomes a symbol, and every pair of a left
and a right symbol becomes one, until each text is a single symbol.  Equal
stretches of text compress alike but for their ends, so the grammar tells how
far two positions agree in a logarithmic number of steps.

A run of four periods ``p`` or more holds a position ``i`` that is a multiple
of ``3 p`` and agrees with ``i + p``.  Only these positions are tried, about
``n log n`` for a text of ``n`` words; each that agrees is extended both ways.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from placeweave.llm.arrays import Words, column_bytes, parts, words

#: A run has at least so many words, and so many periods.
LEAST_WORDS = 6
LEAST_PERIODS = 4

#: Pairs of positions that are compared at once.
TRIED_AT_ONCE = 1 << 21

_AS_IS = np.arange(256, dtype=np.uint8)

SCHEMA = "doc_id long, n_words long, runs array<struct<start: long, length: long, period: long>>, text string"


class Level:
    """One level of a grammar and how its symbols combine into those of the next level.

    ``up`` holds the next level's position for each position here and
    ``first`` the reverse, the first position here of each one there.
    """

    def __init__(self, symbols: np.ndarray, begins: np.ndarray, blocks: bool):
        self.symbols = symbols
        self.blocks = blocks
        self.up = np.cumsum(begins, dtype=np.int32) - np.int32(1)
        self.first = np.append(np.flatnonzero(begins), len(symbols)).astype(np.int32)

    def left(self, at: np.ndarray, step: int) -> np.ndarray:
        """How many positions of its next-level symbol remain from ``at`` on, itself included."""
        token = self.up[at]
        return self.first[token + 1] - at if step > 0 else at - self.first[token] + 1

    def at_edge(self, at: np.ndarray, step: int) -> np.ndarray:
        """Whether ``at`` is where its next-level symbol begins, seen in the direction of ``step``."""
        token = self.up[at]
        return at == (self.first[token] if step > 0 else self.first[token + 1] - 1)

    def down(self, token: np.ndarray, step: int) -> np.ndarray:
        """Where a next-level symbol begins here, seen in the direction of ``step``."""
        return self.first[token] if step > 0 else self.first[token + 1] - 1


class Grammar:
    """A run-length grammar of several texts.

    ``symbols`` are the words as numbers from 0, with a negative number of
    its own before every text and after the last one.
    """

    def __init__(self, symbols: np.ndarray):
        self.levels: list[Level] = []
        side = np.random.Generator(np.random.PCG64(12))
        while True:
            symbols = self._blocks(symbols)
            word = symbols >= 0
            if not (word[1:] & word[:-1]).any():
                break
            symbols = self._pairs(symbols, side)
        self.levels.append(Level(symbols, np.ones(len(symbols), dtype=bool), False))

    def _blocks(self, symbols: np.ndarray) -> np.ndarray:
        begins = np.ones(len(symbols), dtype=bool)
        begins[1:] = symbols[1:] != symbols[:-1]
        if begins.all():
            return symbols
        level = Level(symbols, begins, True)
        self.levels.append(level)
        size = np.diff(level.first).astype(np.int64)
        kept = symbols[level.first[:-1]]
        return _renamed(kept, kept * (size.max() + 1) + size)

    def _pairs(self, symbols: np.ndarray, side: np.random.Generator) -> np.ndarray:
        kinds = int(symbols.max()) + 1
        # The sides are drawn anew on each level, so any two neighbours meet as a pair at last.
        is_left = side.integers(0, 2, kinds + 1, dtype=np.int8).astype(bool)[np.maximum(symbols, -1)]
        word = symbols >= 0
        paired = word[:-1] & word[1:] & is_left[:-1] & ~is_left[1:]
        begins = np.ones(len(symbols), dtype=bool)
        begins[1:] = ~paired
        level = Level(symbols, begins, False)
        self.levels.append(level)
        first = level.first[:-1]
        kept = symbols[first]
        second = np.where(np.diff(level.first) == 2, symbols[np.minimum(first + 1, len(symbols) - 1)] + 1, 0)
        return _renamed(kept, kept * (kinds + 1) + second)

    def agreeing(self, one: np.ndarray, other: np.ndarray, step: int) -> np.ndarray:
        """How many words agree from ``one`` and from ``other`` on, forward (1) or backward (-1).

        Each pair are two different positions of one text, or the separator
        next to it.
        """
        a, b = one.copy(), other.copy()
        live = np.arange(len(a))
        stopped = []
        for level in self.levels:
            x, y = a[live], b[live]
            same = level.symbols[x] == level.symbols[y]
            stopped.append(live[~same])
            live, x, y = live[same], x[same], y[same]
            if not len(live):
                break
            cut = ~(level.at_edge(x, step) & level.at_edge(y, step))
            if level.blocks:
                rest_x, rest_y = level.left(x, step), level.left(y, step)
                go, even = np.where(cut, np.minimum(rest_x, rest_y), 0), ~cut | (rest_x == rest_y)
            else:
                go, even = cut.astype(x.dtype), np.ones(len(live), dtype=bool)
            x, y = x + step * go, y + step * go
            a[live], b[live] = x, y
            stopped[-1] = np.concatenate((stopped[-1], live[~even]))
            live, x, y = live[even], x[even], y[even]
            a[live], b[live] = level.up[x], level.up[y]
        live = np.zeros(0, dtype=np.int64)
        for level, more in zip(reversed(self.levels[: len(stopped)]), reversed(stopped)):
            if len(live):
                x, y = level.down(a[live], step), level.down(b[live], step)
                same = level.symbols[x] == level.symbols[y]
                go = np.minimum(level.left(x, step), level.left(y, step)) if level.blocks else 1
                a[live], b[live] = x + step * same * go, y + step * same * go
            live = np.concatenate((live, more))
        return np.abs(a - one)


def _renamed(symbols: np.ndarray, names: np.ndarray) -> np.ndarray:
    """Small numbers for ``names``, equal for equal ones; separators stay as they are."""
    word = symbols >= 0
    out = symbols.copy()
    out[word] = pd.factorize(names[word])[0]
    return out


def _spread(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For counts 2, 0, 3: the owners 0 0 2 2 2 and the numbers 0 1 0 1 2."""
    owner = np.repeat(np.arange(len(counts)), counts)
    return owner, np.arange(len(owner)) - np.repeat(np.cumsum(counts) - counts, counts)


def find_runs(symbols: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """All runs of several texts: text, start, length and period, by text, start and period.

    The words of text ``k`` are ``symbols[first[k]:first[k + 1]]``, as numbers from 0.
    """
    sizes, texts = np.diff(first), len(first) - 1
    base = first[:-1] + np.arange(texts) + 1
    marked = np.empty(len(symbols) + texts + 1, dtype=np.int64)
    bars = np.append(base - 1, len(marked) - 1)
    is_word = np.ones(len(marked), dtype=bool)
    is_word[bars] = False
    marked[is_word], marked[bars] = symbols, -1 - np.arange(texts + 1)

    text, period = _spread(sizes // LEAST_PERIODS)
    period += 1
    grid = (LEAST_PERIODS - 1) * period
    tries = -(-(sizes[text] - period) // grid)
    total = np.concatenate(([0], np.cumsum(tries)))
    grammar, found, low = None, [], 0
    while low < len(period):
        high = max(low + 1, int(np.searchsorted(total, total[low] + TRIED_AT_ONCE, side="right")) - 1)
        which, step = _spread(tries[low:high])
        which += low
        at, p = (base[text[which]] + step * grid[which]).astype(np.int32), period[which].astype(np.int32)
        agree = np.flatnonzero(marked[at] == marked[at + p])
        low = high
        if not len(agree):
            continue
        which, at, p = which[agree], at[agree], p[agree]
        grammar = grammar or Grammar(marked)
        after = grammar.agreeing(at, at + p, 1)
        before = grammar.agreeing(at - 1, at + p - 1, -1)
        length = before.astype(np.int64) + after + p
        long = length >= np.maximum(LEAST_WORDS, LEAST_PERIODS * p.astype(np.int64))
        owner = text[which[long]]
        found.append(np.stack((owner, (at - before)[long] - base[owner], length[long], p[long])))
    if not found:
        none = np.zeros(0, dtype=np.int64)
        return none, none, none, none
    runs = np.concatenate(found, axis=1)
    runs = runs[:, np.lexsort((runs[3], runs[2], runs[1], runs[0]))]
    new = np.ones(runs.shape[1], dtype=bool)
    new[1:] = (runs[:3, 1:] != runs[:3, :-1]).any(axis=0)  # a multiple of the period gives the same stretch again
    runs = runs[:, new]
    return tuple(runs[:, np.lexsort((runs[3], runs[1], runs[0]))])


def _joined(text: np.ndarray, found: Words, kept: np.ndarray) -> pa.Array:
    """The kept words of every text with one space between them."""
    row = found.row[kept]
    start, end = found.start[kept], found.end[kept]
    last = np.ones(len(row), dtype=bool)
    last[:-1] = row[1:] != row[:-1]
    text = np.append(text, np.uint8(0x20))
    text[end[~last]] = 0x20  # the blank that ended the word
    change = np.zeros(len(text) + 1, dtype=np.int8)
    change[start] += 1
    change[end + ~last] -= 1
    inside = np.cumsum(change[:-1], dtype=np.int8).astype(bool)
    size = np.bincount(row, weights=end - start + ~last, minlength=len(found.first) - 1).astype(np.int64)
    bounds = np.concatenate(([0], np.cumsum(size)))
    whole = pa.LargeStringArray.from_buffers(len(size), pa.py_buffer(bounds), pa.py_buffer(text[inside]))
    return whole.cast(pa.string())


def _collapse(batch: pa.RecordBatch) -> pa.RecordBatch:
    text, bounds = column_bytes(batch["text"])
    found = words(text, bounds, fold=_AS_IS)
    owner, start, length, period = find_runs(pd.factorize(found.hash)[0], found.first)
    change = np.zeros(len(found.start) + 1, dtype=np.int64)
    np.add.at(change, found.first[owner] + start + period, 1)
    np.add.at(change, found.first[owner] + start + length, -1)
    runs = pa.StructArray.from_arrays([pa.array(start), pa.array(length), pa.array(period)], ["start", "length", "period"])
    offsets = pa.array(np.searchsorted(owner, np.arange(len(batch) + 1)), pa.int32())
    return pa.RecordBatch.from_arrays(
        [
            batch["doc_id"].cast(pa.int64()), pa.array(np.diff(found.first)),
            pa.ListArray.from_arrays(offsets, runs), _joined(text, found, np.cumsum(change[:-1]) == 0),
        ],
        ["doc_id", "n_words", "runs", "text"],
    )


def collapse_runs(docs: DataFrame) -> DataFrame:
    """Every run of every text, and the text with only the first period of each run.

    Returns ``doc_id, n_words, runs, text`` for every row of ``docs``.  Words
    are what stands between ASCII white space, compared exactly.  A run is a
    stretch of at least six words and four periods, of its smallest period,
    that no neighbouring word extends; ``runs`` lists them by start, then
    period.  A word goes if any run holds it after the run's first period.
    The words left are joined by one space.

    Null, empty and blank texts have no words, no runs and an empty text.
    Repeated rows give a result each; other columns are ignored.
    """

    def collapse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in parts(batch):
                yield _collapse(part)

    return docs.select("doc_id", "text").mapInArrow(collapse, SCHEMA)


def longest_repetition(runs: Column) -> Column:
    """The run with the most periods; of equals the one that starts first, then that of the smallest period."""
    ranked = F.transform(
        runs, lambda r: F.struct((-r["length"] / r["period"]).alias("periods"), r["start"], r["period"], r["length"])
    )
    return F.array_min(ranked)


def run_report(collapsed: DataFrame) -> DataFrame:
    """One row per row of :func:`collapse_runs`: its number of runs, its strongest run and digests of runs and text.

    Without runs the four columns of the strongest run are null.
    """
    best = longest_repetition(F.col("runs"))
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    return collapsed.select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        best["start"].alias("start"),
        best["length"].alias("length"),
        best["period"].alias("period"),
        F.floor(1000 * best["length"] / best["period"]).alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"),
        F.sha2("text", 256).alias("collapsed_sha256"),
    )
