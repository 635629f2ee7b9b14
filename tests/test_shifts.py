"""Lasting shifts against a comparison of all pairs of days; the counts are made up for the test."""

import datetime as dt
import math
import random
from collections import Counter

import pytest

from lexoverlap.plans.shifts import lasting_shifts

SCHEMA = "corpus int, day date, word string, n long"


def plain(counts, max_chance):
    out = {}
    for corpus in {c for c, _, _ in counts}:
        total = Counter()
        for (c, day, _), n in counts.items():
            total[day] += n * (c == corpus)
        days = sorted(d for d in total if total[d])
        for word in {w for c, _, w in counts if c == corpus}:
            seen = [counts.get((corpus, d, word), 0) for d in days]
            rate = [n / total[d] for n, d in zip(seen, days)]
            lifts = {t: sum((y > x) - (y < x) for x in rate[:t] for y in rate[t:]) for t in range(1, len(days))}
            if lifts:
                t = min(lifts, key=lambda t: (-abs(lifts[t]), t))
                chance = 2 * math.exp(-6 * lifts[t] ** 2 / (len(days) ** 3 + len(days) ** 2))
                if chance <= max_chance:
                    sizes = [total[d] for d in days]
                    out[corpus, word] = (days[t], lifts[t], chance, 1e6 * sum(seen[:t]) / sum(sizes[:t]), 1e6 * sum(seen[t:]) / sum(sizes[t:]))
    return out


@pytest.mark.parametrize("max_chance", [0.05, 3.0])
def test_equals_all_pairs_of_days(spark, max_chance):
    rnd, counts = random.Random(6), {}
    for corpus, length in ((1, 40), (2, 9), (3, 1), (4, 2)):
        for d in range(length):
            day = dt.date(2026, 1, 1) + dt.timedelta(days=d * 2)
            usual = {w: rnd.choice([0, 0, 1, 2, 5]) for w in "abcdefgh"}
            usual |= {"steady": 10, "new": 7 * (d >= 25), "gone": 4 * (d < 12), "once": int(d == 5)}
            usual["fill"] = 100 - sum(usual.values())
            counts |= {(corpus, day, w): n for w, n in usual.items() if n}
    found = lasting_shifts(spark.createDataFrame([(*k, n) for k, n in counts.items()], SCHEMA).repartition(5), max_chance).collect()
    got, want = {(r.corpus, r.word): tuple(r)[2:] for r in found}, plain(counts, max_chance)
    assert len(found) == len(got) and got.keys() == want.keys()
    for key, row in want.items():
        assert got[key][:2] == row[:2] and got[key][2:] == pytest.approx(row[2:])
    assert got[1, "new"][0] == dt.date(2026, 1, 1) + dt.timedelta(days=50)
    assert max_chance > 1 or (1, "steady") not in got
    assert lasting_shifts(spark.createDataFrame([], SCHEMA)).count() == 0
