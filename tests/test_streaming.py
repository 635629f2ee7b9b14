"""Streaming jobs give the batch results, also after a stop and restart."""

import os

import pytest

from lexoverlap.plans import common, corpus_stats, inputs, timeline
from lexoverlap.sources.tables import CORPUS_FILES, CORPUS_LINES
from lexoverlap.streaming import daily
from lexoverlap.streaming import word_counts as W
from lexoverlap.streaming.sources import line_stream
from tests.oracle import rows


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_streaming_word_counts_equal_batch(spark, data_root, scratch, folder):
    tables = f"{data_root}/{folder}"
    got = W.streaming_word_counts(spark, tables, out_dir=scratch).toPandas()
    want = corpus_stats.corpus_word_counts(spark, tables).toPandas()[got.columns]
    assert rows(got) == rows(want)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_streaming_top_common_words_equal_batch(spark, data_root, scratch, folder):
    tables = f"{data_root}/{folder}"
    got = W.streaming_top_common_words(spark, tables, out_dir=scratch).toPandas()
    want = common.top_common_words(spark, tables).toPandas()
    assert rows(got) == rows(want)


@pytest.fixture()
def parts(spark, scratch):
    """A table of three part files, made up for the test.

    Line 1 is delivered again in the last file, and line 4 arrives nine days late.
    """
    from datetime import datetime, timedelta, timezone
    start = datetime(2026, 1, 1, 12, tzinfo=timezone.utc)

    def line(i, file_id, text, written_h, ingested_h):
        return i, file_id, i, text, start + timedelta(hours=written_h), start + timedelta(hours=ingested_h)

    files = [[line(1, 1, "a b a", 0, 0), line(2, 2, "a c", 0, 1)],
             [line(3, 1, "b c", 24, 24)],
             [line(4, 1, "a late", 1, 9 * 24), line(1, 1, "a b a", 0, 9 * 24), line(5, 2, "d", 9 * 24, 9 * 24)]]
    spark.createDataFrame([(1, 1, "x", "en", start), (2, 2, "y", "en", start)], CORPUS_FILES).write.parquet(
        f"{scratch}/corpus_files.parquet")

    def deliver(k):
        (spark.createDataFrame(files[k], CORPUS_LINES).coalesce(1)
         .write.mode("append").parquet(f"{scratch}/corpus_lines.parquet"))
    return scratch, deliver


def values(df):
    return sorted(tuple(map(str, r)) for r in df.collect())


def test_word_counts_over_part_files_with_restarts(spark, parts, monkeypatch):
    tables, deliver = parts
    monkeypatch.setattr(W, "COMPACT_EVERY", 2)
    for k in range(3):
        deliver(k)
        W.start_word_counts(spark, line_stream(spark, tables), inputs.files(spark, tables), f"{tables}/out").awaitTermination()
    assert values(W.current_counts(spark, f"{tables}/out")) == [
        ("1", "a", "3"), ("1", "b", "2"), ("1", "c", "1"), ("1", "late", "1"), ("2", "a", "1"), ("2", "c", "1"), ("2", "d", "1")]


def test_earliest_of_differing_copies_counts(spark, scratch, monkeypatch):
    """The copies are made up for the test; within one part file and across restarts they come in any order."""
    from datetime import datetime, timedelta, timezone
    start = datetime(2026, 1, 1, tzinfo=timezone.utc)
    monkeypatch.setattr(W, "COMPACT_EVERY", 2)
    spark.createDataFrame([(1, 1, "x", "en", start), (2, 2, "y", "en", start)], CORPUS_FILES).write.parquet(f"{scratch}/corpus_files.parquet")
    deliveries = [[(1, 1, "c c", 5), (1, 1, "b", 3), (2, 1, None, 1), (3, 2, "stays", 2), (4, 9, "unknown file", 4)],
                  [(1, 2, "a", 2), (2, 1, "late", 2), (3, 2, "stays", 2), (4, 1, "found", 3)],
                  [(1, 1, "d", 4), (3, 2, "stays", 1), (3, 1, "moves", 0)]]
    expected = [[("1", "b", "1"), ("2", "stays", "1")], [("1", "found", "1"), ("2", "a", "1"), ("2", "stays", "1")],
                [("1", "found", "1"), ("1", "moves", "1"), ("2", "a", "1")]]
    for rows_, want in zip(deliveries, expected):
        lines = [(i, f, 1, text, start, start + timedelta(hours=h)) for i, f, text, h in rows_]
        spark.createDataFrame(lines, CORPUS_LINES).coalesce(1).write.mode("append").parquet(f"{scratch}/corpus_lines.parquet")
        W.start_word_counts(spark, line_stream(spark, scratch), inputs.files(spark, scratch), f"{scratch}/out").awaitTermination()
        assert values(W.current_counts(spark, f"{scratch}/out")) == want
        assert values(corpus_stats.corpus_word_counts(spark, scratch).select("corpus", "word", "cnt")) == want


def test_daily_counts_over_part_files_with_restarts(spark, parts):
    tables, deliver = parts
    emitted = []
    for k in range(3):
        deliver(k)
        daily.start_daily_word_counts(line_stream(spark, tables), inputs.files(spark, tables), f"{tables}/out").awaitTermination()
        emitted.append(daily.daily_counts(spark, f"{tables}/out").count())
    first = [("2026-01-01", "1", "a", "2"), ("2026-01-01", "1", "b", "1"), ("2026-01-01", "2", "a", "1"), ("2026-01-01", "2", "c", "1")]
    second = [("2026-01-02", "1", "b", "1"), ("2026-01-02", "1", "c", "1")]
    assert emitted == [0, 0, 6]
    assert values(daily.daily_counts(spark, f"{tables}/out")) == first + second
    assert values(daily.daily_counts(spark, f"{tables}/out", close_all=True)) == first + second + [("2026-01-10", "2", "d", "1")]
    assert [r.line_id for r in spark.read.parquet(f"{tables}/out/too_late").collect()] == [4]


def test_sessions_over_part_files_with_restarts(spark, parts):
    tables, deliver = parts
    for k in range(3):
        deliver(k)
        daily.start_write_sessions(line_stream(spark, tables), f"{tables}/out").awaitTermination()
    assert values(daily.write_sessions(spark, f"{tables}/out").select("file_id", "lines")) == [
        ("1", "1"), ("1", "1"), ("1", "1"), ("2", "1"), ("2", "1")]
    assert daily.write_sessions(spark, f"{tables}/out", "2 hours").count() == 4


@pytest.mark.parametrize("job", ["daily_word_counts", "file_write_sessions"])
def test_event_time_jobs_equal_batch(spark, data_root, scratch, job):
    for folder in ("sf0.001", "odd") if os.path.isdir(f"{data_root}/odd") else ("sf0.001",):
        tables = f"{data_root}/{folder}"
        batch = {"daily_word_counts": timeline.daily_word_counts_late_cutoff, "file_write_sessions": timeline.file_write_sessions}[job]
        got, want = (f(spark, tables, **a).toPandas() for f, a in ((getattr(daily, job), {"out_dir": f"{scratch}/{folder}"}), (batch, {})))
        assert rows(got) == rows(want[got.columns])
