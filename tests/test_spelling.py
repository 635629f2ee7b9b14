"""Near words against a comparison of all pairs, on words made up for the test."""

import random

import pytest

from lexoverlap.operators.spelling import near_words


def apart(x, y):
    """True if one inserted, removed or replaced character makes one word from the other."""
    if abs(len(x) - len(y)) > 1 or x == y:
        return False
    i = next((i for i, (a, b) in enumerate(zip(x, y)) if a != b), min(len(x), len(y)))
    return x[i + (len(x) >= len(y)):] == y[i + (len(y) >= len(x)):]


def plain(counts, factor):
    out = {}
    for x, n in counts.items():
        near = [(-m, y) for y, m in counts.items() if m >= factor * n and apart(x, y)]
        if near:
            out[x] = (n, min(near)[1], -min(near)[0])
    return out


@pytest.mark.parametrize("factor", [2, 10])
def test_suggestions_equal_all_pairs(spark, factor):
    rnd = random.Random(8)
    words = {"".join(rnd.choices("aab,é漢𝄞", k=rnd.randint(1, 6))) for _ in range(700)}
    long = "".join(rnd.choices("xyz", k=5000))
    words |= {long, long[:2500] + "!" + long[2501:], long[1:], long + "x", "q" * 300, "q" * 301, "á", "á"}
    counts = {w: int(rnd.paretovariate(0.5)) for w in sorted(words)}
    found = near_words(spark.createDataFrame([*counts.items()], "word string, cnt long").repartition(5), factor).collect()
    assert len(found) == len({r.word for r in found})
    assert {r.word: tuple(r[1:]) for r in found} == plain(counts, factor)


def test_no_words_and_bad_factor(spark):
    none = spark.createDataFrame([], "word string, cnt long")
    assert near_words(none).count() == 0
    with pytest.raises(ValueError):
        near_words(none, 1)
