"""Periodic runs against a search over all periods and places; the texts are made up for the test."""

import random

import numpy as np
import pytest

from lexoverlap.llm import periodic_runs


def plain(words, least=12):
    """All runs by comparing the words for each period; the smallest period of a stretch counts."""
    found = {}
    for p in range(1, len(words) // 2 + 1):
        start = 0
        for i in range(len(words) - p + 1):
            if i == len(words) - p or words[i] != words[i + p]:
                if i - start + p >= max(least, 2 * p):
                    found.setdefault((start, i - start + p), p)
                start = i + 1
    return sorted(((s, n, p) for (s, n), p in found.items()), key=lambda r: (r[0], r[2]))


def collapsed(words, runs):
    again = {i for s, n, p in runs for i in range(s + p, s + n)}
    return " ".join(w for i, w in enumerate(words) if i not in again)


def sequences():
    rnd = random.Random(2)
    yield from ([], ["a"], ["a"] * 11, ["a"] * 12, ["a", "b"] * 6, ["a"] * 500, ["a", "a", "b"] * 90 + ["a", "a", "b", "b"] * 60)
    fib = ["a"], ["a", "b"]
    for _ in range(11):
        fib = fib[1], fib[1] + fib[0]
    yield fib[1]
    for k in range(300):
        some = [rnd.choice("abcdefghij"[:rnd.randint(1, 10)]) for _ in range(rnd.randint(1, 60))]
        for _ in range(rnd.randint(0, 3)):
            at, p = rnd.randrange(len(some)), rnd.randint(1, 15)
            some[at:at] = (some[at:at + p] * rnd.randint(1, 6))[:rnd.randint(1, 60)]
        yield some


@pytest.mark.parametrize("at_once", [1 << 21, 50])
def test_runs_equal_plain_search(spark, monkeypatch, at_once):
    monkeypatch.setattr(periodic_runs, "PAIRS_AT_ONCE", at_once)
    texts = [*sequences()]
    lengths = np.array([*map(len, texts)])
    starts = np.cumsum(lengths + 1) - lengths
    words = np.array([-1, *(x for k, t in enumerate(texts) for x in (*map(ord, t), -2 - k))])
    found = periodic_runs.runs_of(words, starts, lengths)
    got = [[] for _ in texts]
    for s, n, p in found.tolist():
        k = int(np.searchsorted(starts, s, "right")) - 1
        got[k].append((s - starts[k], n, p))
    for t, runs in zip(texts, got):
        assert runs == plain(t), t


def test_grammar_gives_exact_extensions():
    rnd = np.random.default_rng(4)
    words = np.concatenate([[-1], np.tile(rnd.integers(0, 3, 40), 9), rnd.integers(0, 2, 300), [-2]])
    levels = periodic_runs.grammar(words)
    x, y = np.sort(rnd.integers(1, len(words) - 1, (2, 3000)), axis=0)
    x, y = x[x < y], y[x < y]
    for a, b, n in zip(x, y, periodic_runs.extensions(levels, x, y)):
        assert np.array_equal(words[a:a + n], words[b:b + n]) and words[a + n] != words[b + n]


def test_table_of_texts(spark):
    texts = {k: " ".join(t) for k, t in enumerate(sequences())}
    rows = [(k, t, 1, "x", "y") for k, t in texts.items()]
    rows += [(None, "q " * 20, 1, "x", "y"), (-1, None, 1, None, None), (-2, " \t\n", 1, "x", "y"), rows[30],
             (-3, "vé\x0b漢字\x1c a " * 5000, 1, "x", "y")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, words int, start string, runs string").repartition(4)
    found = periodic_runs.find_runs(docs, ["doc_id", "text", "start"]).collect()
    assert sorted(map(str, ((r.doc_id, r.text) for r in found))) == sorted(map(str, ((r[0], r[1]) for r in rows)))
    for r in found:
        words = [w.decode() for w in (r.text or "").encode().split()]
        runs = [tuple(x) for x in r.runs]
        assert runs == ([(0, 15_000, 3)] if r.doc_id == -3 else plain(words))
        assert r.collapsed == collapsed(words, runs)
    assert periodic_runs.find_runs(docs.limit(0), ["doc_id"]).count() == 0
    assert periodic_runs.find_runs(docs, ["runs"]).where("runs = 'y' and runs_ is not null").count() == len(rows) - 1
