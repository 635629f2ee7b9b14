"""Ranges of places against a plain ranking of every reweighting; the counts are made up for the test."""

import math
import random

import numpy as np
import pytest

from lexoverlap.operators.certainty import file_weights, ranking_certainty

SCHEMA = "word string, in_a boolean, file_id long, n long"


def test_weights_are_independent_with_mean_one():
    w = file_weights(np.arange(-500, 1500), 999, 7)
    assert w.shape == (2000, 999) and abs(w.mean() - 1) < 0.01 and abs(w.var() - 1) < 0.01
    assert [round((w == n).mean(), 2) for n in range(4)] == [0.37, 0.37, 0.18, 0.06]
    for x, y in ((w[1:], w[:-1]), (w[:, 1:], w[:, :-1]), (w[:, 4:], w[:, :-4])):
        assert abs(np.corrcoef(x.ravel(), y.ravel())[0, 1]) < 0.01
    assert (file_weights(np.array([3]), 999, 7) == w[503]).all() and (file_weights(np.array([3]), 999, 8) != w[503]).any()


@pytest.mark.parametrize("k", [4, 60])
def test_equals_plain_rankings(spark, k):
    rnd, runs = random.Random(5), 60
    counts = {(w, f < 12, f): rnd.randint(1, 9) for w in ["only", *(f"w{i}" for i in range(40))] for f in range(25) if rnd.random() < 0.4 and (w != "only" or f < 12)}
    counts |= {("rare", True, 3): 2, ("rare", False, 20): 2, ("often", True, 3): 50, ("often", False, 20): 50}
    words = sorted({w for w, _, _ in counts})
    weights = file_weights(np.arange(25), runs, 9)

    def ranking(weight):
        both = {w: min(sum(n * weight[f] for (v, a, f), n in counts.items() if v == w and a == side) for side in (True, False)) for w in words}
        return sorted((-n, w) for w, n in both.items() if n)

    top = [(i + 1, w, int(-n)) for i, (n, w) in enumerate(ranking([1] * 25)[:k])]
    places = {w: [] for _, w, _ in top}
    for r in range(runs):
        order = [w for _, w in ranking(weights[:, r])]
        for w in places:
            places[w].append(order.index(w) + 1 if w in order else len(order) + 1)
    want = [(*t, *(sorted(places[t[1]])[math.ceil(q * runs) - 1] for q in (0.05, 0.95))) for t in top]
    table = spark.createDataFrame([(*key, n) for key, n in counts.items()], SCHEMA).repartition(3)
    found = ranking_certainty(table, spark.createDataFrame(top, "pos int, word string, cnt long"), runs, 9)
    assert sorted(tuple(r) for r in found.collect()) == want


def test_nothing_in_common(spark):
    none = spark.createDataFrame([], "pos int, word string, cnt long")
    assert ranking_certainty(spark.createDataFrame([("a", True, 1, 1)], SCHEMA), none).count() == 0
