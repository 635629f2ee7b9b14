"""Rankings of plain text files, and ties in rising words. All texts are made up for the tests."""

import glob
from datetime import datetime, timedelta, timezone

from lexoverlap.plans.rankings import run_and_check
from lexoverlap.plans.text_files import rank_text_files
from lexoverlap.plans.timeline import rising_words
from lexoverlap.sources.tables import SCHEMAS


def test_text_files_give_an_exact_ranking_file(spark, scratch):
    for name, text in {"a": 'x x "q y the\nz\tz\n\nz', "b": 'z z x the\r\nthe "q x x\n', "stop": "the,a b\n,\nThe"}.items():
        with open(f"{scratch}/{name}.txt", "w", newline="") as f:
            f.write(text)
    for _ in range(2):
        found = rank_text_files(spark, f"{scratch}/a.txt", f"{scratch}/b.txt", f"{scratch}/stop.txt", f"{scratch}/out")
    assert [tuple(r) for r in found.orderBy("pos").collect()] == [(1, 2, "x"), (2, 2, "z"), (3, 1, '"q')]
    [file] = glob.glob(f"{scratch}/out/part-*")
    assert open(file, "rb").read() == b'2\tx\n2\tz\n1\t"q\n'


def write_tables(spark, folder, **tables):
    for name, rows in tables.items():
        spark.createDataFrame(rows, SCHEMAS[name]).write.parquet(f"{folder}/{name}.parquet")


def test_equal_rises_are_ordered_by_word(spark, scratch):
    day = datetime(2026, 1, 9, tzinfo=timezone.utc)
    before = day - timedelta(days=1)
    texts = [("b b", before), (" ".join("a" * 9), before), ("b a a", day)]
    write_tables(spark, scratch, corpus_lines=[(i, 1, i, t, at, at) for i, (t, at) in enumerate(texts)], stopword_lines=[])
    found = [(r.word, r.cnt) for r in rising_words(spark, scratch).where("day = '2026-01-09'").orderBy("pos").collect()]
    assert found == [("a", 2), ("b", 1)]


def test_missing_golden_ranking_gives_one_row_without_verdict(spark, scratch):
    write_tables(spark, scratch, corpus_lines=[], corpus_files=[], stopword_lines=[], ranking_lines=[])
    assert [tuple(r) for r in run_and_check(spark, scratch, golden="none").collect()] == [("none", None)]
