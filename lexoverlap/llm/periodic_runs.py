"""Periodic runs of words, found exactly by recompression.

A run is a stretch of words that repeats with a period: words one period apart are
equal, and no neighbouring word could join. A run has at least ``LEAST_WORDS`` words
and two periods, and its period is the smallest that it has.

The words of many texts form one sequence with a different end mark after each text.
Recompression turns it into a run-length grammar: by turns, stretches of one symbol
become one symbol, and so do pairs of neighbours whose symbols a coin put on the left
and on the right. Equal stretches get equal symbols except at their ends. How far
two places read alike is therefore found by climbing the levels while the symbols
agree and going down again where they differ, in a few steps for each level.

A run with period p holds two words p apart that start at a multiple of the grid
width for p. Over all periods these are about ``n * log(n)`` pairs of places; where
the words are equal, the grammar gives the exact extension to both sides.

Null texts have no words. Rows are independent, so repeated rows give repeated results.
A text is handled in one task, with some hundred bytes of memory for each word.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from itertools import count
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lexoverlap.llm.common import free_name, map_texts, slices

LEAST_WORDS = 12
PAIRS_AT_ONCE = 1 << 21


class Level(NamedTuple):
    """The symbols of one level, and how they make up those of the next one."""
    symbols: np.ndarray
    sizes: np.ndarray  # words below each symbol
    parents: np.ndarray  # place in the next level
    firsts: np.ndarray  # for each place in the next level, the first place here; then the end
    stretches: bool  # stretches of one symbol became one, not pairs


def mirrored(level: Level) -> Level:
    """The level read from right to left."""
    above = len(level.firsts) - 2
    return Level(level.symbols[::-1], level.sizes[::-1], (above - level.parents)[::-1],
                 (len(level.symbols) - level.firsts)[::-1], level.stretches)


def coin(symbols: np.ndarray, turn: int) -> np.ndarray:
    """Heads or tails for each symbol, new on each turn."""
    mixed = (symbols.astype(np.uint64) + np.uint64(turn)) * np.uint64(0x9E3779B97F4A7C15)
    return (mixed ^ mixed >> np.uint64(29)) * np.uint64(0xBF58476D1CE4E5B9) >> np.uint64(63) == 1


def grammar(words: np.ndarray) -> list[Level]:
    """The levels above ``words`` (numbers from 0), which end when each text is one symbol.

    Negative numbers are end marks. All differ, one stands at each end of ``words``,
    and they never join others.
    """
    levels, symbols, sizes = [], words, np.ones(len(words), np.int64)
    free, turn = int(words.max(initial=0)) + 1, 0
    while np.any((symbols[1:] >= 0) & (symbols[:-1] >= 0)):
        turn += 1
        stretches = turn % 2 == 1
        if stretches:
            joined = symbols[1:] == symbols[:-1]
        else:
            heads, inner = coin(symbols, turn), symbols >= 0
            joined = (heads & inner)[:-1] & (~heads & inner)[1:]
        if not joined.any():
            continue
        begins = np.append(True, ~joined)
        firsts = np.append(np.flatnonzero(begins), len(symbols))
        above = symbols[firsts[:-1]]
        lengths = np.diff(firsts)
        made = np.flatnonzero(lengths > 1)
        second = lengths[made] if stretches else symbols[firsts[made] + 1]
        kinds, which = np.unique(above[made] * (int(second.max()) + 1) + second, return_inverse=True)
        above[made] = free + which
        free += len(kinds)
        levels.append(Level(symbols, sizes, np.cumsum(begins) - 1, firsts, stretches))
        symbols, sizes = above, np.add.reduceat(sizes, firsts[:-1])
    levels.append(Level(symbols, sizes, np.arange(len(symbols)), np.arange(len(symbols) + 1), False))
    return levels


def alike(level: Level, x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """How many symbols can be passed at once from ``x`` and ``y``: 0 if they differ."""
    same = (level.symbols[x] == level.symbols[y]).astype(np.int64)
    if level.stretches:
        same *= np.minimum(level.firsts[level.parents[x] + 1] - x, level.firsts[level.parents[y] + 1] - y)
    return same


def extensions(levels: list[Level], x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """How many words are equal from ``x`` and ``y`` on (different places of one text)."""
    x, y, out = x.copy(), y.copy(), np.zeros(len(x), np.int64)
    stopped = np.zeros(len(x), np.int64)
    climbing = np.arange(len(x))
    for k, level in enumerate(levels):
        top, walking = k == len(levels) - 1, climbing
        ready = []
        while len(walking):
            a, b = x[walking], y[walking]
            if not top:
                both = (level.firsts[level.parents[a]] == a) & (level.firsts[level.parents[b]] == b)
                ready.append(walking[both])
                walking, a, b = walking[~both], a[~both], b[~both]
            steps = alike(level, a, b)
            go = steps > 0
            stopped[walking[~go]] = k
            walking, a, steps = walking[go], a[go], steps[go]
            out[walking] += steps * level.sizes[a]
            x[walking] += steps
            y[walking] += steps
        if top or not ready:
            break
        climbing = np.concatenate(ready)
        x[climbing], y[climbing] = level.parents[x[climbing]], level.parents[y[climbing]]
    for k in range(int(stopped.max(initial=0)) - 1, -1, -1):
        level, falling = levels[k], np.flatnonzero(stopped > k)
        a, b = level.firsts[x[falling]], level.firsts[y[falling]]
        steps = alike(level, a, b)
        out[falling] += steps * level.sizes[a]
        x[falling], y[falling] = a + steps, b + steps
    return out


def runs_of(words: np.ndarray, starts: np.ndarray, lengths: np.ndarray, least: int = LEAST_WORDS) -> np.ndarray:
    """All runs as columns ``start, length, period``, in order of start and period; ``start`` counts in ``words``.

    The texts begin at ``starts`` in ``words`` and have ``lengths`` words. See ``grammar`` for the marks around them.
    """
    long = lengths >= max(least, 2)
    periods_of = lengths[long] // 2
    at, n = np.repeat(starts[long], periods_of), np.repeat(lengths[long], periods_of)
    period = np.arange(len(at)) - np.repeat(np.cumsum(periods_of) - periods_of, periods_of) + 1
    width = np.maximum(period, least - period)
    grid = (n - 1 - period) // width + 1
    upto = np.cumsum(grid)
    levels: list[Level] = []
    found = [np.zeros((0, 3), np.int64)]
    first = 0
    while first < len(grid):
        before = int(upto[first - 1]) if first else 0
        last = max(first + 1, int(np.searchsorted(upto, before + PAIRS_AT_ONCE, "right")))
        some = slice(first, last)
        step = np.arange(int(upto[last - 1]) - before) - np.repeat(upto[some] - grid[some] - before, grid[some])
        x = np.repeat(at[some], grid[some]) + step * np.repeat(width[some], grid[some])
        p = np.repeat(period[some], grid[some])
        same = np.flatnonzero(words[x] == words[x + p])
        first = last
        if not len(same):
            continue
        x, p = x[same], p[same]
        if not levels:
            levels = grammar(words)
            back = [mirrored(level) for level in levels]
        left = extensions(back, len(words) - x, len(words) - x - p)
        length = left + p + extensions(levels, x, x + p)
        enough = length >= np.maximum(least, 2 * p)
        found.append(np.unique(np.stack([x - left, length, p], 1)[enough], axis=0))
    out = np.unique(np.concatenate(found), axis=0)
    # A stretch has its smallest period first.
    smallest = np.append(True, np.any(out[1:, :2] != out[:-1, :2], axis=1))[:len(out)]
    out = out[smallest]
    return out[np.lexsort((out[:, 2], out[:, 0]))]


def find_runs(docs: DataFrame, keep: list[str], least: int = LEAST_WORDS) -> DataFrame:
    """The columns ``keep`` of ``docs``, the ``runs`` of its ``text``, and the text ``collapsed``.

    ``runs`` is an array of ``start`` (a word number from 0), ``length`` and ``period``.
    ``collapsed`` has the words that no run repeats (all but the first period of each),
    with one space between them. Where ``keep`` has these names itself, an underscore follows the new ones.
    """
    kept = docs.select(*keep)
    text, own = free_name(kept, "text"), [free_name(kept, "runs"), free_name(kept, "collapsed")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            first = 0
            for part in slices(iter([batch.select([text])])):
                texts = [t.split() if t else [] for t in part[text]]
                numbers: dict[bytes, int] = defaultdict(count().__next__)
                lengths = np.fromiter(map(len, texts), np.int64, len(texts))
                starts = np.cumsum(lengths + 1) - lengths
                words = np.empty(int(lengths.sum()) + len(texts) + 1, np.int64)
                words[0], words[starts + lengths] = -1, -2 - np.arange(len(texts))
                for t, at, n in zip(texts, starts, lengths):
                    words[at:at + n] = np.fromiter(map(numbers.__getitem__, t), np.int64, n)
                runs = runs_of(words, starts, lengths, least)
                of = np.searchsorted(starts, runs[:, 0], "right") - 1
                change = np.zeros(len(words) + 1, np.int64)
                np.add.at(change, runs[:, 0] + runs[:, 2], 1)
                np.add.at(change, runs[:, 0] + runs[:, 1], -1)
                single = np.cumsum(change) == 0
                for k in dict.fromkeys(of.tolist()):
                    left = np.flatnonzero(single[starts[k]:starts[k] + lengths[k]])
                    texts[k] = [texts[k][i] for i in left.tolist()]
                ends = np.append(0, np.cumsum(np.bincount(of, minlength=len(texts)))).astype(np.int32)
                columns = [pa.array(c) for c in (runs[:, 0] - starts[of], runs[:, 1], runs[:, 2])]
                found = pa.ListArray.from_arrays(pa.array(ends), pa.StructArray.from_arrays(columns, ["start", "length", "period"]))
                same = batch.slice(first, len(texts))
                first += len(texts)
                yield pa.RecordBatch.from_arrays(
                    [*(same.column(i) for i in range(len(keep))), found, pa.array([b" ".join(t) for t in texts], pa.string())],
                    names=[*keep, *own])

    schema = kept.select("*", F.lit(None).cast("array<struct<start:long,length:long,period:long>>").alias(own[0]),
                         F.lit("").alias(own[1])).schema
    return map_texts(docs.select(*keep, F.col("text").cast("binary").alias(text)), run, schema)
