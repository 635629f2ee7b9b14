"""Similarity join and components against brute force on small generated profiles.

The word-count profiles are random and made up for the test.
"""

import itertools
import random

import pytest
from pyspark.sql import types as T

from lexoverlap.operators import similarity
from lexoverlap.operators.similarity import candidate_pairs, connected_components, similar_pairs

SCHEMA = T.StructType([T.StructField("file_id", T.LongType()), T.StructField("word", T.StringType()),
                       T.StructField("n", T.LongType())])


def _profiles(seed, files=40, vocab=12):
    rnd = random.Random(seed)
    out = {}
    for f in range(1, files + 1):
        base = rnd.choice([0, 1, 2])  # a few families of similar files
        words = {}
        for _ in range(rnd.randint(0, 15)):
            w = f"w{(base * 4 + rnd.randint(0, vocab - 1)) % (vocab + 8)}"
            words[w] = words.get(w, 0) + rnd.randint(1, 3)
        out[f] = words
    return out


def _brute(profiles, t):
    pairs = {}
    for a, b in itertools.combinations(sorted(profiles), 2):
        pa, pb = profiles[a], profiles[b]
        words = set(pa) | set(pb)
        mn = sum(min(pa.get(w, 0), pb.get(w, 0)) for w in words)
        mx = sum(max(pa.get(w, 0), pb.get(w, 0)) for w in words)
        if mx and mn / mx >= t:
            pairs[(a, b)] = mn / mx
    return pairs


@pytest.mark.parametrize("seed", [1, 2, 3])
@pytest.mark.parametrize("t", [0.3, 0.5, 0.8, 1.0])
def test_similar_pairs_equal_brute_force(spark, seed, t):
    profiles = _profiles(seed)
    rows = [(f, w, n) for f, ws in profiles.items() for w, n in ws.items()]
    got = {(r["file_id_a"], r["file_id_b"]): r["sim"]
           for r in similar_pairs(spark.createDataFrame(rows, SCHEMA), t).collect()}
    want = _brute(profiles, t)
    assert set(got) == set(want)
    for k, v in want.items():
        assert got[k] == pytest.approx(v)


def test_pairs_over_several_blocks_come_once(spark, monkeypatch):
    monkeypatch.setattr(similarity, "BLOCK", 5)
    profiles = _profiles(4, files=60)
    rows = [(f, w, n) for f, ws in profiles.items() for w, n in ws.items()]
    found = [(r.file_id_a, r.file_id_b) for r in similar_pairs(spark.createDataFrame(rows, SCHEMA), 0.4).collect()]
    assert sorted(found) == sorted(_brute(profiles, 0.4))


def test_common_words_make_few_candidates(spark):
    rnd = random.Random(6)
    # Every file has 40 of the same 200 words; only the last two files are alike.
    files = [rnd.sample(range(200), 40) for _ in range(100)]
    files.append([*files[-1][1:], 777])
    rows = [(f, f"w{w}", 1) for f, words in enumerate(files) for w in words]
    found = candidate_pairs(spark.createDataFrame(rows, SCHEMA), 0.5, "file_id").collect()
    assert [tuple(r) for r in found] == [(99, 100)]


def test_components_work_out_their_links_once(spark):
    read = spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            read.add(batch.num_rows)
            yield batch

    links = spark.createDataFrame([(i, i + 1) for i in range(0, 40, 2)], "a long, b long").mapInArrow(counted, "a long, b long")
    assert connected_components(links, "a", "b").count() == 40
    assert read.value == 20


def test_components_equal_union_find(spark):
    rnd = random.Random(5)
    edges = [(rnd.randint(1, 60), rnd.randint(1, 60)) for _ in range(45)]
    edges = [(a, b) for a, b in edges if a != b]
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        parent[max(ra, rb)] = min(ra, rb)
    nodes = {n for e in edges for n in e}
    want = {n: min(m for m in nodes if find(m) == find(n)) for n in nodes}
    df = spark.createDataFrame(edges, "a long, b long")
    got = {r["node"]: r["component"] for r in connected_components(df, "a", "b").collect()}
    assert got == want
