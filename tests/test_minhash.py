"""MinHash candidates against exact Jaccard similarity on built word sets.

The word sets are random and made up for the test; a group of identical
files stands for many copies of one document.
"""

import itertools
import random


from lexoverlap.operators.minhash import minhash_candidates, signatures


def _word_sets(seed):
    rnd = random.Random(seed)
    sets = {}
    base = [f"w{i}" for i in range(200)]
    for f in range(1, 31):
        family = rnd.choice([0, 1, 2])
        words = set(rnd.sample(base[family * 60:family * 60 + 80], 40))
        if rnd.random() < 0.3:
            words |= {f"own{f}_{i}" for i in range(rnd.randint(1, 30))}
        sets[f] = words
    for f in range(31, 41):          # ten copies of file 5
        sets[f] = set(sets[5])
    sets[41] = set(sets[5]) | {"extra"}
    sets[42] = {"alone"}
    return sets


def _jaccard(x, y):
    return len(x & y) / len(x | y)


def test_minhash_candidates_against_exact(spark):
    sets = _word_sets(3)
    rows = [(f, w) for f, ws in sets.items() for w in sorted(ws) for _ in range(2)]
    df = spark.createDataFrame(rows, "file_id bigint, word string").repartition(5)
    got = {(r["file_id_a"], r["file_id_b"]): r["agreement"]
           for r in minhash_candidates(df, 0.5).collect()}
    assert all(a < b for a, b in got)
    # Copies of file 5 link to file 5 only, not to each other.
    copies = [f for f in sets if f != 5 and sets[f] == sets[5]]
    for f in copies:
        assert got[(5, f)] == 1.0
    for f, g in itertools.combinations(copies, 2):
        assert (f, g) not in got
    reps = [f for f in sets if f not in copies]
    for a, b in itertools.combinations(sorted(reps), 2):
        s = _jaccard(sets[a], sets[b])
        if (a, b) in got:
            assert abs(got[(a, b)] - s) <= 0.25
        if s >= 0.8:
            assert (a, b) in got
        if s <= 0.2:
            assert (a, b) not in got
    assert not any(42 in pair for pair in got)


def test_signature_agreement_tracks_jaccard(spark):
    sets = {1: {f"a{i}" for i in range(100)}, 2: {f"a{i}" for i in range(50, 150)},
            3: {f"a{i}" for i in range(100)}}
    rows = [(f, w) for f, ws in sets.items() for w in ws]
    sigs = {r["file_id"]: r["sig"] for r in
            signatures(spark.createDataFrame(rows, "file_id bigint, word string")).collect()}
    assert sigs[1] == sigs[3] and len(sigs[1]) == 128
    share = sum(x == y for x, y in zip(sigs[1], sigs[2])) / 128
    assert abs(share - _jaccard(sets[1], sets[2])) <= 0.2
