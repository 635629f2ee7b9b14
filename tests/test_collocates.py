"""Collocates against a count over all pairs of places; the texts are made up for the test."""

import random
from collections import Counter, defaultdict
from pathlib import Path

import pytest

from lexoverlap.operators import collocates


def plain(texts, stop, span, k):
    n, together = Counter(), Counter()
    for words in map(str.split, texts):
        n.update(w for w in words if w not in stop)
        for i, a in enumerate(words):
            together.update(tuple(sorted((a, b))) for b in words[i + 1:i + 1 + span] if a != b and not {a, b} & stop)
    ties = defaultdict(list)
    for (a, b), c in together.items():
        score = 2 * c / (n[a] + n[b])
        ties[a].append((-score, b, c))
        ties[b].append((-score, a, c))
    return {(w, i + 1, other, c, -score) for w, found in ties.items() for i, (score, other, c) in enumerate(sorted(found)[:k])}


@pytest.mark.parametrize("numbered", [1, 6, 1 << 17])
def test_equals_all_pairs(spark, monkeypatch, numbered):
    monkeypatch.setattr(collocates, "NUMBERED_WORDS", numbered)
    rnd = random.Random(2)
    texts = [" ".join(rnd.choices("abcdefghijklmno", range(15, 0, -1), k=rnd.randint(0, 12))) for _ in range(60)]
    lines = spark.createDataFrame([(t,) for t in [*texts, None]], "text string")
    found = collocates.collocates(lines, spark.createDataFrame([("b",)], "word string"), span=3, k=4).collect()
    assert len(found) == len(set(found))
    assert set(map(tuple, found)) == plain(texts, {"b"}, 3, 4)


def test_pairs_of_frequent_words_travel_with_their_words_once(spark):
    """About 167,000 different pairs of words of 100 letters: both words of a pair are shuffled once at most."""
    rnd = random.Random(4)
    words = ["".join(rnd.choices("abcdefghijklmnopqrstuvwxyz", k=100)) for _ in range(700)]
    lines = spark.createDataFrame([(" ".join(rnd.choices(words, k=40)),) for _ in range(1500)], "text string").coalesce(1).checkpoint()
    manager = spark.sparkContext._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()

    def shuffled():
        return {f: f.stat().st_size for d in manager.localDirs() for f in Path(d.getPath()).rglob("shuffle_*.data")}

    before = shuffled()
    assert len(collocates.collocates(lines, spark.createDataFrame([], "word string"), k=2).collect()) == 2 * len(words)
    pairs = 167_000
    assert sum(size for f, size in shuffled().items() if f not in before) / pairs < 250
