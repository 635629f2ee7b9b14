"""Topic shares of made-up texts against plain steps towards them."""

import numpy as np
import pyarrow as pa

from lexoverlap.operators import topic_model


def plain(words, counts, prior):
    weights = prior + counts.sum() / len(prior)
    for _ in range(100_000):
        factors = np.exp(topic_model.expected_logs(weights))
        moved = factors * (words @ (counts / (factors @ words))) + prior
        if np.abs(moved - weights).mean() < 1e-6:
            return moved
        weights = moved
    raise AssertionError("no solution")


def test_long_texts_need_few_steps(monkeypatch):
    rnd, steps = np.random.default_rng(1), []
    prior = np.full(4, 0.25)
    texts = [(rnd.gamma(20.0, 0.05, (4, 800)), rnd.integers(1, 5, 800).astype(float)) for _ in range(20)]
    expected = np.array([plain(*t, prior) for t in texts])
    logs = topic_model.expected_logs
    monkeypatch.setattr(topic_model, "expected_logs", lambda w: steps.append(1) or logs(w))
    found = topic_model.solve(texts, prior)
    assert len(steps) < 400
    assert np.abs(found - expected).max() < 0.01 * texts[0][1].sum()


def test_texts_keep_their_own_words():
    n = 2 * topic_model.TEXTS_AT_ONCE + 5
    vectors = [{"indices": [i % 7], "values": [float(i)]} for i in range(n)]
    batch = pa.RecordBatch.from_pydict({"features": pa.array(vectors)})
    parts = list(topic_model._texts(iter([batch]), np.arange(14.0).reshape(2, 7)))
    assert [int(i[0]) for _, ids, _ in parts for i in ids] == [i % 7 for i in range(n)]
    assert [t[1][0] for _, _, texts in parts for t in texts] == list(range(n))
