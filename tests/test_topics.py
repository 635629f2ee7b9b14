"""Topics planted in files that are made up for the test must be found again."""

import random

from pyspark.sql import functions as F

from lexoverlap.plans import topics


def test_planted_topics_are_found(spark, scratch):
    rnd = random.Random(3)
    subjects = {s: [f"{s}{i}" for i in range(20)] for s in ("sea", "law", "art")}
    rows = []
    for file_id in range(90):
        corpus, subject = (1, rnd.choice(["sea", "law"])) if file_id % 2 else (2, "art")
        rows.append((file_id, corpus if file_id < 80 else None, ["the", *rnd.choices(subjects[subject], k=60)]))
    rows += [(90, 1, []), (91, 1, ["the"])]
    parts = spark.createDataFrame(rows, "file_id long, corpus int, words array<string>")
    found = topics.learn_topics(parts, ["the"], f"{scratch}/model", k=3)
    words = {r.topic: r.words for r in topics.topic_words(spark, f"{scratch}/model").collect()}
    names = {t: w[0][:3] for t, w in words.items()}
    assert sorted(names.values()) == ["art", "law", "sea"]
    assert all(w.startswith(names[t]) for t, own in words.items() for w in own)
    found = found.where(F.col("n") > 0).collect()
    assert {r.file_id for r in found} == set(range(90))
    texts = {r[0]: r[2][1][:3] for r in rows if len(r[2]) > 1}
    assert all(r.topics[t] > 0.9 for r in found for t in names if names[t] == texts[r.file_id])


def test_shares_of_a_corpus_add_up(spark, data_root):
    found = topics.corpus_topics(spark, f"{data_root}/odd", k=4).collect()
    assert {r.corpus for r in found} == {1, 2, 3, 4} and len(found) == 16
    for corpus in range(1, 5):
        assert abs(sum(r.share for r in found if r.corpus == corpus) - 1) < 1e-9
