"""The count store against full recounts; lines and files are made up for the test."""

import datetime as dt
import random
from collections import Counter

import pytest

from lexoverlap.sources import count_store
from lexoverlap.sources.tables import CORPUS_LINES

T0 = dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)


def recount(lines, corpora):
    first = {}
    for r in sorted(lines, key=lambda r: r[5]):
        first.setdefault(r[0], r)
    return Counter((corpora[f], w) for _, f, _, text, _, _ in first.values() if corpora.get(f) is not None for w in (text or "").split())


def stored(spark, path):
    return {(r.corpus, r.word): r.cnt for r in count_store.read_count_store(spark, path).collect()}


def test_store_follows_file_changes(spark, scratch, monkeypatch):
    rnd = random.Random(4)
    lines = [(k, rnd.randint(1, 12), k, rnd.choice([None, "", " ".join(rnd.choices("abcdeF.", k=9))]), T0, T0 + dt.timedelta(seconds=k)) for k in range(300)]
    # Later copies, some of them said to be of another file: the first copy counts.
    lines += [(k, rnd.randint(1, 12), k, "late", T0, T0 + dt.timedelta(days=1)) for k in range(0, 300, 7)]
    corpora = {f: f % 3 or None for f in range(1, 11)}
    line_table = spark.createDataFrame(lines, CORPUS_LINES)
    path = f"{scratch}/store"

    def files(rows):
        return spark.createDataFrame([*rows.items()], "file_id long, corpus int")

    count_store.create_count_store(line_table, files(corpora), path)
    assert stored(spark, path) == recount(lines, corpora)
    for changes in {1: None, 2: 1, 3: 2, 4: 1}, {1: 2, 2: None, 11: 5}, {f: None for f in range(1, 12)}:
        moved = sum(corpora.get(f) != c for f, c in changes.items())
        # A run that stops before its end leaves counts that nothing reads.
        with monkeypatch.context() as m, pytest.raises(ZeroDivisionError):
            m.setattr(count_store, "_write", lambda counts, files, path: (counts.write.parquet(f"{path}/counts/change=stopped{len(changes)}"), 1 / 0))
            count_store.apply_file_changes(line_table, files(changes), path)
        assert stored(spark, path) == recount(lines, corpora)
        assert count_store.apply_file_changes(line_table, files(changes), path) == moved
        corpora |= changes
        assert stored(spark, path) == recount(lines, corpora)
        assert count_store.apply_file_changes(line_table, files(changes), path) == 0
    assert stored(spark, path) == {}
