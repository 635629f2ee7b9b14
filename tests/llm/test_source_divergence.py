"""The source audit against a plain version over small tables made up for the test."""

import random
import re
from collections import Counter, defaultdict

from lexoverlap.llm import source_divergence

TERM = re.compile("[^\x00-\x40\x5b-\x60\x7b-\x7f]+")
SCHEMA = "doc_id long, text string, lang string, source string, place int, n long, term string"


def plain(docs, least, top):
    groups, held = defaultdict(Counter), defaultdict(Counter)
    for _, text, lang, source in docs:
        found = [re.sub("[A-Z]", lambda m: m[0].lower(), t) for t in TERM.findall(text or "")]
        groups[lang or "", source or ""].update(found)
        held[lang or ""].update(set(found))
    out = set()
    for lang in held:
        kept = [t for t, n in held[lang].items() if n >= least]

        def share(counts):
            total = sum(counts[t] for t in kept)
            return {t: 1 + 10**9 * (counts[t] + 5) // (total + 5 * len(kept)) for t in kept}

        own = {s: c for (x, s), c in groups.items() if x == lang}
        shares = {s: share(c) for s, c in own.items()}
        whole = share(sum(own.values(), Counter()))
        for s, p in shares.items():
            pairs = [(-sum(abs(p[t] - q[t]) for t in kept), o.encode(), o) for o, q in shares.items() if o != s]
            terms = [(whole[t] - p[t], t.encode(), t) for t in kept if own[s][t] and p[t] > whole[t]]
            for part, items in ("pair", sorted(pairs)), ("term", sorted(terms)[:top]):
                out |= {(lang, s, part, item, -v, k) for k, (v, _, item) in enumerate(items, 1)}
    return out


def documents():
    rnd = random.Random(1)
    words = ["The", "the", "of", "Élan", "élan", "ß", "漢字", "x1y", "a-b", "tie", "TIE", *(f"w{chr(97 + k)}" for k in range(20))]
    docs = [(k, " ".join(rnd.choices(words[k % 5:], k=rnd.randint(0, 30))), rnd.choice(["en", "de", None]),
             rnd.choice(["a", "b", "ß", None, ""])) for k in range(150)]
    return [*docs, docs[0], (None, None, "en", "silent"), (900, "", "zz", "alone"), (901, " 1 2 ", "zz", "other"),
            (902, "tie " * 30_000, "en", "long")]


def frame(spark, docs):
    return spark.createDataFrame([(*d, 1, 2, "x") for d in docs], SCHEMA).repartition(5)


def test_audit_equals_plain_version(spark, monkeypatch):
    docs = documents()
    for held, cells, least, top in (1_000_000, 1 << 20, 8, 5), (40, 7, 3, 50), (40, 7, 999, 50):
        monkeypatch.setattr(source_divergence, "HELD_TERMS", held)
        monkeypatch.setattr(source_divergence, "CELLS_AT_ONCE", cells)
        found = [tuple(r) for r in source_divergence.divergence(frame(spark, docs), least, top).collect()]
        assert len(found) == len(set(found))
        assert set(found) == plain(docs, least, top)


def test_no_documents(spark):
    assert source_divergence.divergence(frame(spark, documents()).limit(0)).count() == 0


def test_shares_of_large_counts_are_exact():
    import numpy as np

    n, total = np.array([10**14, 3, 0]), np.array([9 * 10**14, 10**15, 0])
    assert source_divergence.shares(n, total, 7).tolist() == [1 + 10**9 * (a + 5) // (b + 35) for a, b in zip(n.tolist(), total.tolist())]
