"""Approximate jobs checked against exact answers computed by brute force."""

import math

import pytest

from lexoverlap.plans import corpus_stats
from lexoverlap.plans.sql_parts import CLINES, LINES, TOK
from tests.oracle import duck

EXACT_COUNTS = f"""WITH {LINES}, {CLINES}, {TOK}
SELECT corpus, word, count(*) AS cnt FROM tok GROUP BY corpus, word"""


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_approx_distinct_words_within_two_percent(spark, data_root, folder):
    tables = f"{data_root}/{folder}"
    got = {r["corpus"]: r["approx_words"]
           for r in corpus_stats.approx_distinct_words(spark, tables).collect()}
    con = duck(tables)
    exact = dict(con.execute(f"SELECT corpus, count(*) FROM ({EXACT_COUNTS}) GROUP BY corpus").fetchall())
    exact[None] = con.execute(f"SELECT count(DISTINCT word) FROM ({EXACT_COUNTS})").fetchone()[0]
    assert set(got) == set(exact)
    for corpus, n in exact.items():
        assert abs(got[corpus] - n) <= 0.02 * n, (corpus, got[corpus], n)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_approx_count_quantiles_rank_error(spark, data_root, folder):
    tables = f"{data_root}/{folder}"
    got = corpus_stats.approx_count_quantiles(spark, tables).collect()
    con = duck(tables)
    counts = {}
    for corpus, cnt in con.execute(f"SELECT corpus, cnt FROM ({EXACT_COUNTS})").fetchall():
        counts.setdefault(corpus, []).append(cnt)
    assert {(r["corpus"], r["q"]) for r in got} == {
        (c, q) for c in counts for q in corpus_stats.QUANTILES}
    for r in got:
        values = sorted(counts[r["corpus"]])
        n = len(values)
        target = math.ceil(r["q"] * n)
        ranks = [i + 1 for i, v in enumerate(values) if v == r["cnt"]]
        assert ranks, r
        assert min(abs(rank - target) for rank in ranks) <= 0.01 * n, r


def test_normalize_text_rules():
    from lexoverlap.functions.normalize import normalize_text
    assert normalize_text("\"Word.") == "word"
    assert normalize_text("été") == "été"
    assert normalize_text("(x)") == "x"
    assert normalize_text("...") == ""
    assert normalize_text("a-b") == "a-b"
