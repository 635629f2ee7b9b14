"""A topic model (latent Dirichlet allocation) learned in passes over all texts.

Every pass finds the topic shares of each text under the topics so far, in tasks, and sums what the texts say about
each word's topics. Shares are solved to a fixed tolerance. Plain steps towards them take hundreds of rounds for a long text,
so the steps are extrapolated; the solution is the same.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

TOLERANCE = 1e-3
EXTRAPOLATED = 100
TEXTS_AT_ONCE = 256
SLOT_WORDS = 4096


def digamma(x: np.ndarray) -> np.ndarray:
    """The derivative of the logarithm of the gamma function, for positive numbers."""
    shift = sum(1 / (x + i) for i in range(6))
    x = x + 6
    s = 1 / (x * x)
    return np.log(x) - 0.5 / x - s * (1 / 12 - s * (1 / 120 - s * (1 / 252 - s * (1 / 240 - s / 132)))) - shift


def trigamma(x: np.ndarray) -> np.ndarray:
    """The derivative of ``digamma``."""
    shift = sum(1 / (x + i) ** 2 for i in range(6))
    x = x + 6
    s = 1 / (x * x)
    return 1 / x + s / 2 + s / x * (1 / 6 - s * (1 / 30 - s * (1 / 42 - s / 30))) + shift


def expected_logs(weights: np.ndarray) -> np.ndarray:
    """The expected logarithms of shares with the given Dirichlet weights in the last axis."""
    return digamma(weights) - digamma(weights.sum(-1, keepdims=True))


def solve(texts: list[tuple[np.ndarray, np.ndarray]], prior: np.ndarray) -> np.ndarray:
    """The topic weights of each text, given as the topic factors of its words (a column for each) and their counts."""
    def step(weights: np.ndarray, own: np.ndarray) -> np.ndarray:
        factors = np.exp(expected_logs(weights))
        out = np.empty_like(weights)
        for row, i in enumerate(own.tolist()):
            words, counts = texts[i]
            out[row] = words @ (counts / (factors[row] @ words + 1e-100))
        return out * factors + prior

    weights = prior + np.array([counts.sum() for _, counts in texts])[:, None] / len(prior) * np.ones(len(prior))
    left, rounds = np.arange(len(texts)), 0
    while len(left):
        start = weights[left]
        one = step(start, left)
        two = step(one, left)
        first, second = one - start, two - one
        weights[left] = two
        going = np.abs(second).mean(1) > TOLERANCE
        rounds += 1
        if rounds <= EXTRAPOLATED:
            bend = second - first
            far = np.sqrt((first ** 2).sum(1) / np.maximum((bend ** 2).sum(1), 1e-300))[:, None]
            # No solution is below the prior; a topic that seems to vanish keeps a tenth of its weight for now.
            ahead = np.maximum(start + 2 * far * first + far ** 2 * bend, prior + (two - prior) / 10)
            good = going & (far[:, 0] > 1)
            weights[left[good]] = ahead[good]
        left = left[going]
    return weights


def _texts(batches: Iterator[pa.RecordBatch], factors: np.ndarray) -> Iterator[tuple[pa.RecordBatch, list[np.ndarray], list[tuple[np.ndarray, np.ndarray]]]]:
    """The texts with a known word: their rows, the numbers of their words, and what ``solve`` needs."""
    for batch in batches:
        for at in range(0, batch.num_rows, TEXTS_AT_ONCE):
            part = batch.slice(at, TEXTS_AT_ONCE)
            vectors = part.column("features")
            ids, counts = ([v.values.to_numpy() for v in vectors.field(c)] for c in ("indices", "values"))
            yield part, ids, [(factors.take(i, axis=1), n) for i, n in zip(ids, counts)]


def learn(features: DataFrame, n_words: int, k: int, passes: int, seed: int) -> tuple[np.ndarray, np.ndarray]:
    """``(weights, prior)``: a row of ``k`` topic weights for each word, and the prior weights of the topics in a text.

    ``features`` has sparse vectors of word counts. Each pass moves the weights towards what all texts say, by ever smaller steps.
    """
    weights = np.random.default_rng(seed).gamma(100.0, 0.01, (n_words, k))
    prior = np.full(k, 1 / k)
    for number in range(1, passes + 1):
        factors = np.ascontiguousarray(np.exp(expected_logs(weights.T)))
        sums = {r.slot: np.frombuffer(r.sums) for r in _sums(features, factors, prior).collect()}
        if not sums:
            break
        rate = (2.0 + number) ** -0.51
        found = np.concatenate([sums[s] for s in range(len(sums) - 1)]).reshape(n_words, k) * factors.T
        weights = (1 - rate) * weights + rate * (found + 1 / k)
        *logs, n = sums[-1]
        prior = _moved_prior(prior, np.array(logs) / n, n, rate)
    return weights, prior


def _moved_prior(prior: np.ndarray, logs: np.ndarray, n: float, rate: float) -> np.ndarray:
    """A Newton step of the prior towards the mean logarithms of the shares in ``n`` texts."""
    slope = n * (logs - expected_logs(prior))
    curve = -n * trigamma(prior)
    shared = (slope / curve).sum() / (1 / (n * trigamma(prior.sum())) + (1 / curve).sum())
    moved = prior - rate * (slope - shared) / curve
    return moved if (moved > 0).all() else prior


def _sums(features: DataFrame, factors: np.ndarray, prior: np.ndarray) -> DataFrame:
    """``slot, sums``: for each run of ``SLOT_WORDS`` words their share in each topic; slot -1 has the texts' mean logarithms and number."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, logs, n = np.zeros(factors.shape[::-1]), np.zeros(len(prior)), 0
        for _, ids, texts in _texts(batches, factors):
            used = [i for i, own in enumerate(ids) if len(own)]
            if not used:
                continue
            found = expected_logs(solve([texts[i] for i in used], prior))
            logs, n = logs + found.sum(0), n + len(used)
            for i, share in zip(used, np.exp(found)):
                words, counts = texts[i]
                total[ids[i]] += np.outer(counts / (share @ words + 1e-100), share)
        if n:
            slots = [total[at:at + SLOT_WORDS].tobytes() for at in range(0, len(total), SLOT_WORDS)]
            yield pa.RecordBatch.from_pydict({"slot": pa.array([-1, *range(len(slots))], pa.int32()),
                                              "sums": pa.array([np.append(logs, n).tobytes(), *slots], pa.binary())})

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        slot, total = None, 0
        for batch in batches:
            for row in batch.to_pylist():
                slot, total = row["slot"], total + np.frombuffer(row["sums"])
        yield pa.RecordBatch.from_pydict({"slot": pa.array([slot], pa.int32()), "sums": pa.array([total.tobytes()], pa.binary())})

    return features.select("features").mapInArrow(run, "slot int, sums binary").groupBy("slot").applyInArrow(add, "slot int, sums binary")


def with_topics(features: DataFrame, weights: np.ndarray, prior: np.ndarray) -> DataFrame:
    """``features`` with ``topics`` in place of the vector: the share of each topic, or zeros for a text without a known word."""
    factors = np.ascontiguousarray(np.exp(expected_logs(weights.T)))
    rest = features.drop("features")
    kept = rest.columns

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, ids, texts in _texts(batches, factors):
            known = np.array([len(i) > 0 for i in ids])
            found = solve(texts, prior)
            shares = found / found.sum(1, keepdims=True) * known[:, None]
            columns = {c: part.column(c) for c in kept}
            yield pa.RecordBatch.from_pydict(columns | {"topics": pa.array(list(shares), pa.list_(pa.float64()))})

    return features.mapInArrow(run, rest.withColumn("topics", F.array(F.lit(0.0))).schema)
