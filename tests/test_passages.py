"""Shared passages against a search through all runs of words; the texts are made up for the test."""

import datetime as dt
import random
from collections import Counter
from pathlib import Path

import pytest

from lexoverlap.plans.passages import shared_passages_of
from lexoverlap.session import shared_dir
from lexoverlap.sources.tables import CORPUS_FILES, CORPUS_LINES

T0 = dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)


def runs(texts):
    return Counter(" ".join(t[i:j]) for t in texts for i in range(len(t)) for j in range(i + 1, len(t) + 1))


def plain(a, b, min_words):
    of_a, of_b = runs(a), runs(b)
    both = of_a.keys() & of_b.keys()
    inner = {part for p in both for part in (p.partition(" ")[2], p.rpartition(" ")[0])}
    return {(p, len(p.split(" ")), of_a[p], of_b[p]) for p in both - inner if len(p.split(" ")) >= min_words}


def tables(spark, corpora):
    """Files of each corpus, cut into lines at random; some lines are empty, null, or delivered twice."""
    rnd, lines, files = random.Random(3), [], []
    for corpus, texts in corpora.items():
        for text in texts:
            files.append((len(files) + 1, corpus, "same.txt", None, T0))
            at, number = 0, 0
            while at < len(text):
                n, number = rnd.choice([0, 1, 2, 3, 7]), number + 1
                line = (len(lines) + 1, len(files), number, " ".join(text[at:at + n]) or rnd.choice([None, "", " "]), T0, T0)
                lines.append(line)
                at += n
    lines += [(*r[:3], "late copy of a line", T0, T0 + dt.timedelta(days=1)) for r in lines[::5]]
    lines += [(10_000 + k, 999, k, "a b c d e f", T0, T0) for k in range(3)]
    rnd.shuffle(lines)
    return spark.createDataFrame(lines, CORPUS_LINES).repartition(3), spark.createDataFrame(files, CORPUS_FILES)


@pytest.mark.parametrize("seed,letters,min_words", [(1, "ab", 4), (2, "abc", 1), (3, "abcdef", 3), (4, "a", 5)])
def test_equals_all_runs(spark, seed, letters, min_words):
    rnd = random.Random(seed)
    corpora = {c: [rnd.choices(letters, k=rnd.randint(0, 45)) for _ in range(5)] for c in (1, 2, None)}
    copied = rnd.choices(letters + "xyz", k=70)
    corpora[1].append(["q", *copied, "r"])
    corpora[2] += [copied, [*copied[3:], "s", *copied[:40]]]
    found = [tuple(r) for r in shared_passages_of(*tables(spark, corpora), min_words=min_words).collect()]
    assert len(found) == len(set(found))
    assert set(found) == plain(corpora[1], corpora[2], min_words)


def test_nothing_shared(spark):
    assert shared_passages_of(*tables(spark, {1: ["a b c d".split()], 2: ["a b c e".split()]})).count() == 0
    assert shared_passages_of(*tables(spark, {1: ["a b c d".split()]})).count() == 0


def test_places_without_a_shared_run_are_not_stored(spark):
    """Both texts use the same words but share no passage; what is stored stays near the size of the texts."""
    rnd = random.Random(5)
    words = [f"w{i}" for i in range(900)]
    rows = tables(spark, {c: [rnd.choices(words, k=20_000)] for c in (1, 2)})

    def stored():
        folder = Path(shared_dir(spark).removeprefix("file:"))
        return sum(f.stat().st_size for f in folder.rglob("*") if f.is_file())

    before = stored()
    assert shared_passages_of(*rows).count() == 0
    assert (stored() - before) / 40_000 < 15
