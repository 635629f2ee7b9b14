"""Jobs on small tables made up for the test, with their rows written out by hand."""

import datetime as dt

import pytest

from lexoverlap.plans.common import top_common_words_with_ties
from lexoverlap.plans.rankings import ranking_format_issues
from lexoverlap.plans.stopwords import stopword_list_report
from lexoverlap.plans.stored import stored_counts_audit
from lexoverlap.plans.timeline import late_arrival_report
from lexoverlap.sources import tables

DAY = dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc)


def at(**after):
    return DAY + dt.timedelta(**after)


@pytest.fixture()
def store(spark, scratch):
    def write(**rows):
        for name, table in rows.items():
            spark.createDataFrame(table, getattr(tables, name.upper())).write.parquet(f"{scratch}/{name}.parquet")
        return scratch
    return write


def test_audit_of_stored_counts(spark, store):
    first, second, third = at(hours=1), at(hours=2), at(hours=3)
    rows = [("one", 1, "a", 5, first), ("one", 1, "big", 2_147_483_648, first), ("one", 1, "limit", 2_147_483_647, first),
            # The same rows again, in another order and one of them twice.
            ("again", 1, "a", 5, first), ("again", 2, "b", 6, first), ("again", 2, "b", 6, second), ("again", 1, "a", 5, second), ("again", 1, "a", 5, second),
            # Stopped after one row, then changed.
            ("stopped", 1, "a", 5, first), ("stopped", 1, "a", 5, second), ("stopped", 1, "b", 1, second),
            ("changed", 1, "a", 5, first), ("changed", 1, "a", 6, second), ("changed", 1, "a", 5, third),
            # A large count in an older write is not looked at.
            ("older big", 1, "a", 3_000_000_000, first), ("older big", 1, "a", 3, second)]
    path = store(stored_counts=[(i, *r) for i, r in enumerate(rows)])
    found = {r.batch_id: (r.writes, r.latest_written.astimezone(dt.timezone.utc), r.latest_rows, r.older_rows, r.status, r.big_counts)
             for r in stored_counts_audit(spark, path).collect()}
    assert found == {"one": (1, first, 3, 0, "single", 1), "again": (2, second, 3, 2, "repeated", 0), "stopped": (2, second, 2, 1, "rewritten", 0),
                     "changed": (3, third, 1, 2, "rewritten", 0), "older big": (2, second, 1, 1, "rewritten", 0)}


def test_late_arrivals(spark, store):
    second = dt.timedelta(seconds=1)
    rows = [(1, at(hours=1), at(hours=2)),                       # exactly an hour: not late
            (2, at(hours=1), at(hours=2, microseconds=1)),       # just over
            (3, at(hours=23, minutes=59), at(days=2)),           # counts for the day of writing
            (3, at(hours=23, minutes=59), at(days=9)),           # a later copy counts nowhere
            (4, at(hours=5), at(hours=5, milliseconds=1900)),
            (5, at(days=1), at(days=1) + 7 * second), (6, at(days=1), at(days=1) + 9 * second)]
    path = store(corpus_lines=[(i, 1, i, "text", written, ingested) for i, written, ingested in rows])
    found = sorted(tuple(r) for r in late_arrival_report(spark, path).collect())
    assert found == [(dt.date(2026, 3, 1), 4, 2, 86_460, 3600), (dt.date(2026, 3, 2), 2, 0, 9, 7)]


def test_issues_of_ranking_lines(spark, store):
    cases = [("5\ta", None), ("05\ta", None), (None, "null"), ("", "blank"), (" \t\r", "blank"), ("5", "field_count"), ("5\ta b", "field_count"),
             ("x\ta", "bad_count"), ("-5\ta", "bad_count"), ("٥\ta", "bad_count"), ("5 a", "space_separator"), ("5\t\ta", "space_separator"), ("5 a ", "space_separator"),
             ("5\ta ", "trailing_space"), ("5\ta\r", "trailing_space"), ("5\ta \n", None), ("5\u0085\ta", "bad_count"), (" 5\ta", None),
             ("5\ta\u00a0b", "nbsp"), ("5\ta\u00a0 ", "trailing_space"), ("5\u00a0\ta", "bad_count")]
    path = store(ranking_lines=[(i, "r", "actual", i, line) for i, (line, _) in enumerate(cases)])
    found = {r.line_no: r.issue for r in ranking_format_issues(spark, path).collect()}
    assert found == {i: issue for i, (_, issue) in enumerate(cases) if issue}


def test_ties_are_kept_whole(spark, store):
    texts = [(1, "a a a b b c c d d e the the the the"), (2, "a a a a b b c c c d d e x the the the the")]
    path = store(corpus_lines=[(i, i, 1, text, DAY, DAY) for i, text in texts], corpus_files=[(i, i, "f", None, DAY) for i, _ in texts],
                 stopword_lines=[(1, "core", 1, "the,"), (2, "other", 1, "a")])
    for k, want in {1: [(1, 3, "a")], 2: [(1, 3, "a"), (2, 2, "b"), (2, 2, "c"), (2, 2, "d")],
                    4: [(1, 3, "a"), (2, 2, "b"), (2, 2, "c"), (2, 2, "d")], 5: [(1, 3, "a"), (2, 2, "b"), (2, 2, "c"), (2, 2, "d"), (5, 1, "e")]}.items():
        assert sorted(tuple(r) for r in top_common_words_with_ties(spark, path, k=k).select("rnk", "cnt", "word").collect()) == want


def test_line_separators_are_part_of_stopwords(spark, store):
    lines = [",,", "", ",\u0085", "a \u2028", "b ", None]
    path = store(stopword_lines=[(i, "core", i, line) for i, line in enumerate(lines)])
    report = stopword_list_report(spark, path).first()
    assert (report.empty_lines, report.untrimmed) == (2, 1)
