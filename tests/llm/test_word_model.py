"""The word model on texts of two invented languages, against plain counts and on texts it has not seen."""

import math
import random
import re
from collections import Counter

import numpy as np
import pytest

from lexoverlap.llm import word_model

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def documents():
    rnd = random.Random(6)
    words = {lang: [f"{lang}{k}" for k in range(150)] for lang in ("aa", "bb")}
    docs = []
    for k in range(400):
        lang = rnd.choice(["aa", "bb"])
        docs.append((k, " ".join(rnd.choices(words[lang], [1 / (i + 1) for i in range(150)], k=rnd.randint(20, 80))), lang))
    return [*docs, (400, None, None), (401, "", "aa"), (402, " \n", None), (403, "Aa1 É é\x0bß\x1c漢 new-" + "x" * 5000, "bb"), docs[3],
            (404, "aa1 " * 40_000, "aa")]


def frame(spark, docs):
    return spark.createDataFrame([(*d, 1.0, "r", 2) for d in docs], "doc_id long, text string, lang string, score double, row string, key int").repartition(4)


def tokens(text):
    return [*WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or "")), None]


@pytest.mark.parametrize("buckets", [word_model.BUCKETS, 64])
def test_counts_equal_plain_ones_and_unseen_texts_score_better(spark, monkeypatch, buckets):
    monkeypatch.setattr(word_model, "BUCKETS", buckets)
    docs = documents()
    seen = [d for d in docs if d[0] % 5]
    model = word_model.learn(frame(spark, seen))
    found = word_model.score(frame(spark, docs), model, ["doc_id", "score"]).collect()
    counts = Counter(t for d in seen for t in tokens(d[1]))
    total = sum(counts.values())
    assert (model.tokens, model.words) == (total, len(counts)) and len(found) == len(docs)
    texts = {d[0]: tokens(d[1]) for d in docs}
    better = []
    for r in found:
        t = texts[r.doc_id]
        assert (r.n_tokens, r.n_known) == (len(t), sum(x in counts for x in t))
        assert r.base_score == pytest.approx(sum(math.log10((counts[x] + 1) / (total + len(counts) + 1)) for x in t))
        assert r.score == 1.0
        if r.doc_id < 400 and r.doc_id % 5 == 0:
            better.append(r.score_ > r.base_score)
    if buckets > 64:
        assert sum(better) > 0.95 * len(better)


def test_probabilities_of_all_words_add_up_to_one(spark):
    model = word_model.learn(frame(spark, documents()))
    t = model.tables.value
    counts = model.counts.toPandas()
    within = np.bincount(t.classes[counts.key.to_numpy() & word_model.BUCKETS - 1], counts.n + 1, word_model.CLASSES)
    words, places, _ = word_model.tokens_of([b"aa1 bb2 aa3 bb1"])
    classes = np.exp(word_model.class_sums(t.weights, t.bias, word_model.features(words, places)))
    classes /= classes.sum(0)
    assert (within[:, None] + 1) / t.class_sizes[:, None] == pytest.approx(1)
    assert classes.sum(0) == pytest.approx(1)


def test_words_within_a_class_follow_the_words_before(spark):
    # Sixty words of one class, each always followed by the same one.
    texts = [" ".join(f"w{(k + i) % 60}" for i in range(80)) for k in range(300)]
    docs = spark.createDataFrame([(k, t) for k, t in enumerate(texts)], "doc_id long, text string").repartition(2)
    model = word_model.learn(docs)
    t = model.tables.value
    words, places, _ = word_model.tokens_of([b"w1 w2 w3 w4 w5 w6"])
    assert len(set(t.classes[words[places[:-1]] & word_model.BUCKETS - 1])) == 1
    leaves = np.append(np.flatnonzero(t.counts), word_model.BUCKETS + np.arange(word_model.CLASSES))
    classes = np.append(t.classes, np.arange(word_model.CLASSES))[leaves]
    for at in places:
        found = np.repeat(word_model.contexts(words, np.array([at])), len(leaves), 1)
        chances = np.exp(word_model.chance_within(t, t.choices, leaves, found))
        assert np.bincount(classes, chances) == pytest.approx(1, abs=1e-4)
    now = words[places[3:-1]]
    found = word_model.contexts(words, places[3:-1])
    assert (word_model.chance_within(t, t.choices, word_model.leaves_of(t, now), found) > math.log(3 / 60)).all()
    scored = word_model.score(docs, model, ["doc_id"]).first()
    assert scored.score > 0.8 * scored.base_score


def test_every_round_uses_all_documents(spark, monkeypatch):
    seen, train = [], word_model.train_round
    monkeypatch.setattr(word_model, "train_round", lambda docs, tables: (seen.append(docs.count()), train(docs, tables))[1])
    docs = frame(spark, documents())
    word_model.learn(docs, rounds=3)
    assert seen == [docs.count()] * 3


def test_no_documents(spark):
    none = frame(spark, documents()).limit(0)
    model = word_model.learn(none)
    assert word_model.score(none, model, ["doc_id"]).count() == 0
    one = word_model.score(frame(spark, [(1, "a b", None)]), model, ["doc_id"]).first()
    assert (one.n_tokens, one.n_known, one.base_score) == (3, 0, 0.0) and one.score < 0


def test_word_hashes():
    rnd = random.Random(1)
    words = list({bytes(rnd.choices(range(97, 101), k=rnd.randint(1, 9))) for _ in range(50_000)} | {"é".encode(), b"x" * 9000})
    keys, _ = word_model.word_keys(np.frombuffer(b"\t".join(words), np.uint8))
    assert len(set(keys.tolist())) == len(words)
    assert word_model.word_keys(np.frombuffer(words[5].upper(), np.uint8))[0][0] == keys[5]
