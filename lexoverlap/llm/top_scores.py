"""Exact top-k search by inner product, with MaxScore pruning over shards.

A vector's components are its terms. In a shard, each term has a list of the
vectors' values and so a bound for what it can add to a query's score. Sorted by
bound, the terms whose bounds sum to less than the query's k-th best score so far
are non-essential: they cannot lift a vector into the result alone. The essential
terms' lists are traversed in full; the others are probed, a few at a time, only for
vectors that can still reach the k-th best score. The shards' results are merged.

Components are ``floor(scale * x)``, so that scores are exact integers. Vectors that
are null, or hold null, non-finite or huge components (over 2^28 after scaling), take
no part. Vectors of different lengths are compared over their common components. Of
queries with one id, the one with the smallest vector is asked.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lexoverlap.llm.common import read
from lexoverlap.session import shared_dir

SHARD_ROWS = 8192
QUERY_ROWS = 512
FIRST_ROWS = 512
PROBED_AT_ONCE = 8
LARGEST = 2.0 ** 28


class Shard:
    """The term lists of some vectors: ``ids`` ascending, ``terms`` with a row for each component."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        order = np.argsort(ids, kind="stable")
        self.ids, self.terms = ids[order], np.ascontiguousarray(vectors[order].T)
        self.high, self.low = self.terms.max(1), self.terms.min(1)

    def best(self, query_id: int, query: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Positions and scores of the ``k`` best vectors but the query's own, ties to the smaller id."""
        def top(at: np.ndarray, scores: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
            if len(at) > k:
                least = np.partition(scores, -k)[-k]
                at, scores = at[scores >= least], scores[scores >= least]
            order = np.lexsort((at, -scores))[:k]
            return at[order], scores[order]

        own = self.ids == query_id
        first = np.flatnonzero(~own[:FIRST_ROWS])
        at, scores = top(first, query @ self.terms[:, first])
        if len(self.ids) <= FIRST_ROWS:
            return at, scores
        least = scores[-1] if len(at) == k else -np.inf
        bounds = np.maximum(query * self.high, query * self.low)
        order = np.argsort(bounds, kind="stable")
        # What the terms up to each place in the order can add at most.
        sums = np.cumsum(bounds[order])
        others = int(np.argmax(sums >= least)) if (sums >= least).any() else len(order)
        essential = order[others:]
        partial = query[essential] @ self.terms[essential, FIRST_ROWS:]
        left = sums[others - 1] if others else 0
        alive = np.flatnonzero(partial + left >= least)
        partial, alive = partial[alive], alive + FIRST_ROWS
        while others:
            begin = max(0, others - PROBED_AT_ONCE)
            probed, others = order[begin:others], begin
            partial = partial + query[probed] @ self.terms[np.ix_(probed, alive)]
            competitive = partial + (sums[begin - 1] if begin else 0) >= least
            partial, alive = partial[competitive], alive[competitive]
        other = ~own[alive]
        return top(np.concatenate((at, alive[other])), np.concatenate((scores, partial[other])))


def components(vector: Column, scale: float) -> Column:
    return F.transform(vector, lambda x: F.floor(x.cast("double") * scale).cast("double"))


def blocks(vectors: DataFrame, rows: int, name: str) -> DataFrame:
    """``vectors`` (``id, vector``) in blocks of about ``rows``: ``<name>, <name>_ids, <name>_vectors``, packed."""
    def pack(table: pa.Table) -> pa.Table:
        ids = table.column("id").to_numpy()
        lists = table.column("vector").to_pylist()
        width = max(map(len, lists))
        values = np.array([v + [0.0] * (width - len(v)) for v in lists], dtype="<f8")
        return pa.table({name: table.column("block")[:1], f"{name}_ids": pa.array([ids.astype("<i8").tobytes()]),
                         f"{name}_vectors": pa.array([values.tobytes()])})

    n = max(1, -(-vectors.count() // rows))
    return (vectors.withColumn("block", F.pmod(F.xxhash64("id", "vector"), F.lit(n)).cast("int")).groupBy("block")
            .applyInArrow(pack, f"{name} int, {name}_ids binary, {name}_vectors binary"))


def search(queries: DataFrame, vectors: DataFrame, k: int, scale: float = 64.0) -> DataFrame:
    """``query_id, rank, id, score``: the ``k`` best of ``vectors`` for each of ``queries`` (both ``id, vector``)."""
    def usable(df: DataFrame) -> DataFrame:
        fits = F.forall("vector", lambda x: x.isNotNull() & (F.abs(x.cast("double") * scale) < LARGEST))
        return (df.where(F.col("id").isNotNull() & fits & (F.size("vector") > 0))
                .select(F.col("id").cast("long"), components(F.col("vector"), scale).alias("vector")))

    shared_dir(vectors.sparkSession)
    shards = blocks(usable(vectors), SHARD_ROWS, "shard").checkpoint()
    numbers = F.sequence(F.lit(0), F.lit(shards.agg(F.max("shard")).first()[0] or 0))
    # Every block of queries visits every shard; a row holds one such visit.
    asked = usable(queries).groupBy("id").agg(F.min("vector").alias("vector"))
    visits = (blocks(asked, QUERY_ROWS, "query").withColumn("shard", F.explode(numbers))
              .repartition("shard", "query").join(shards, "shard"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in (batch.slice(i, 1).to_pylist()[0] for i in range(batch.num_rows)):
                ids, query_ids = (np.frombuffer(row[f"{n}_ids"], dtype="<i8") for n in ("shard", "query"))
                stored, asked = (np.frombuffer(row[f"{n}_vectors"], dtype="<f8").reshape(len(i), -1)
                                 for n, i in (("shard", ids), ("query", query_ids)))
                width = min(stored.shape[1], asked.shape[1])
                shard = Shard(ids, stored[:, :width])
                found = [(q, *shard.best(q, v, k)) for q, v in zip(query_ids.tolist(), asked[:, :width])]
                yield pa.RecordBatch.from_pydict({
                    "query_id": pa.array(np.repeat([q for q, _, _ in found], [len(a) for _, a, _ in found])),
                    "id": pa.array(shard.ids[np.concatenate([a for _, a, _ in found])]),
                    "score": pa.array(np.concatenate([s for _, _, s in found]).astype(np.int64))})

    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    return (visits.select("shard_ids", "shard_vectors", "query_ids", "query_vectors")
            .mapInArrow(run, "query_id long, id long, score long")
            .withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
            .select("query_id", "rank", "id", "score"))


def nearest_embeddings(spark: SparkSession, tables_dir: str, k: int = 20, every: int = 20) -> DataFrame:
    """The ``k`` best other rows of ``embeddings`` for each row whose ``vec_id`` is divisible by ``every``."""
    vectors = read(spark, tables_dir, "embeddings").select(F.col("vec_id").alias("id"), F.col("embedding").alias("vector"))
    return search(vectors.where(F.col("id") % every == 0), vectors, k).withColumnRenamed("id", "vec_id")
