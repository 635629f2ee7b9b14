"""Bounded frequent-word summaries against exact counts.

The token rows built here are random and made up for the test; one word in
each group takes about a third of the rows.
"""

import os
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from lexoverlap.operators.heavy_hitters import capacity_for, frequent_words
from lexoverlap.plans.common import all_common_words
from lexoverlap.plans.corpus_stats import approx_top_common_words
from lexoverlap.plans.inputs import files, lines, stop_lines
from lexoverlap.plans.common import kept_tokens


def _rows(seed, n=6000):
    rnd = random.Random(seed)
    out = []
    for _ in range(n):
        g = rnd.choice([1, 2])
        if rnd.random() < 0.33:
            w = "hot"
        else:
            w = f"w{int(rnd.paretovariate(1.1)) % 400}"
        out.append((g, w))
    out.append((3, "only"))  # a group with a single token
    return out


@pytest.mark.parametrize("seed", [1, 2])
@pytest.mark.parametrize("m", [1, 5, 50, 10_000])
def test_summary_error_is_bounded(spark, seed, m):
    rows = _rows(seed)
    df = spark.createDataFrame(rows, "corpus bigint, word string").repartition(7)
    got = {(r["corpus"], r["word"]): r["est"]
           for r in frequent_words(df, "corpus", {1: m, 2: m, 3: m}).collect()}
    true = Counter(rows)
    size = Counter(g for g, _ in rows)
    for (g, w), c in true.items():
        est = got.get((g, w), 0)
        assert 0 <= c - est <= size[g] / (m + 1)
    assert all(key in true for key in got)
    if m >= 10_000:
        assert got == dict(true)


def test_capacity_for():
    assert capacity_for(1000, 10.0) == 99
    assert 1000 / (capacity_for(1000, 7.0) + 1) <= 7.0
    assert capacity_for(0, 1.0) == 1


@pytest.mark.parametrize("eps", [0.0005, 0.01, 0.05])
def test_approx_top_common_words_guarantees(spark, data_root, eps):
    tables = os.path.join(data_root, "sf0.01")
    k = 20
    got = approx_top_common_words(spark, tables, eps=eps, k=k).collect()
    exact = {r["word"]: r["cnt"] for r in all_common_words(spark, tables).collect()}
    kept = kept_tokens(lines(spark, tables), files(spark, tables), stop_lines(spark, tables), "core", [1, 2])
    n = min(r["n"] for r in kept.groupBy("corpus").agg(F.count(F.lit(1)).alias("n")).collect())
    assert len(got) <= k
    assert [r["pos"] for r in got] == list(range(1, len(got) + 1))
    assert [(-r["est_cnt"], r["word"]) for r in got] == sorted((-r["est_cnt"], r["word"]) for r in got)
    for r in got:
        assert r["word"] in exact
        assert abs(r["est_cnt"] - exact[r["word"]]) <= eps * n
    kth = sorted(exact.values(), reverse=True)[k - 1]
    must = {w for w, c in exact.items() if c > kth + 2 * eps * n}
    assert must <= {r["word"] for r in got}
