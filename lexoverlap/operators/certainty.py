"""How far the places of a ranking of common words move if files are drawn anew.

In each of many reweightings every file gets a random whole weight, Poisson-distributed with mean 1. A weight
follows from the seed, the file and the number of the reweighting alone, so every task finds the same weights. All reweightings
are worked out in one pass, as the columns of a matrix.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lexoverlap.session import shared_dir

# Weight for each 16-bit random number: the quantiles of the Poisson distribution with mean 1.
_CHANCES = np.cumsum([math.exp(-1) / math.factorial(n) for n in range(20)])
WEIGHTS = np.searchsorted(_CHANCES, (np.arange(1 << 16) + 0.5) / (1 << 16)).astype(np.int64)
ROWS = 1000


def file_weights(files: np.ndarray, runs: int, seed: int) -> np.ndarray:
    """A row of ``runs`` weights for each file id."""
    x = files.astype(np.int64).view(np.uint64)[:, None] * np.uint64(0x9E3779B97F4A7C15) + np.uint64(seed % (1 << 64))
    for step in (np.uint64(0), np.arange(1, -(-runs // 4) + 1, dtype=np.uint64)[None, :] * np.uint64(0xD1B54A32D192ED03)):
        x = x + step
        x = (x ^ x >> np.uint64(30)) * np.uint64(0xBF58476D1CE4E5B9)
        x = (x ^ x >> np.uint64(27)) * np.uint64(0x94D049BB133111EB)
        x = x ^ x >> np.uint64(31)
    return WEIGHTS[np.ascontiguousarray(x).view(np.uint16)[:, :runs]]


def _sums(batches: Iterator[pa.RecordBatch], runs: int, seed: int) -> Iterator[tuple[list[str], np.ndarray]]:
    """Words in the order of the rows, and their weighted counts in A and B: an array of 2 x words x runs."""
    for whole in batches:
        for at in range(0, whole.num_rows, ROWS):
            batch = whole.slice(at, ROWS)
            words = batch.column("word").to_pylist()
            starts = [i for i, w in enumerate(words) if i == 0 or w != words[i - 1]]
            files, of = np.unique(batch.column("file_id").to_numpy(), return_inverse=True)
            n, in_a = batch.column("n").to_numpy(), batch.column("in_a").to_numpy(zero_copy_only=False)
            weights = file_weights(files, runs, seed)[of]
            yield [words[i] for i in starts], np.stack([np.add.reduceat(weights * (n * side)[:, None], starts) for side in (in_a, ~in_a)])


def _rows(word: str | None, place: int | None, values: np.ndarray) -> pa.RecordBatch:
    runs = values.shape[1]
    columns = [pa.array([word] * runs, pa.string()), pa.array([place] * runs, pa.int32()), pa.array(np.arange(runs, dtype=np.int32)), *map(pa.array, values)]
    return pa.RecordBatch.from_arrays(columns, names=["word", "pos", "run", "a", "b"])


def ranking_certainty(counts: DataFrame, top: DataFrame, runs: int = 1000, seed: int = 1) -> DataFrame:
    """The rows of ``top`` (``pos, word, cnt``: the best common words) with ``pos_low`` and ``pos_high``.

    ``counts`` has one row for each ``word, in_a, file_id`` with its ``n``. The two columns are the 5% and 95% quantiles of the word's place over
    all ``runs``. A word that is no longer on both sides comes after the last. The driver holds the counts of ``top`` in each run.
    """
    if runs < 20:
        raise ValueError(f"runs must be at least 20, got {runs}")
    spark, schema = counts.sparkSession, "word string, pos int, run int, a long, b long"
    shared_dir(spark)
    best = top.orderBy("pos").collect()
    if not best:
        return top.select("pos", "word", "cnt", F.col("pos").alias("pos_low"), F.col("pos").alias("pos_high"))
    names = [r.word for r in best]

    def top_sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((len(names), 2, runs), np.int64)
        for words, sums in _sums(batches, runs, seed):
            for i, w in enumerate(words):
                total[names.index(w)] += sums[:, i]
        for name, values in zip(names, total):
            yield _rows(name, None, values)

    rows = counts.select("word", "in_a", "file_id", "n")
    weighted = rows.where(F.col("word").isin(names)).mapInArrow(top_sums, schema).groupBy("word", "run").agg(F.least(F.sum("a"), F.sum("b")).alias("cnt")).collect()
    own = np.zeros((len(names), runs), np.int64)
    for r in weighted:
        own[names.index(r.word), r.run] = r.cnt

    def ahead(words: list[str], cnt: np.ndarray) -> np.ndarray:
        """How many of ``words`` are before each top word in each run."""
        found, most = np.zeros_like(own), cnt.max(axis=1, initial=0)
        for t, name in enumerate(names):
            near = np.flatnonzero(most >= max(own[t].min(), 1))
            first = np.array([words[i] < name for i in near], bool)[:, None]
            found[t] = ((cnt[near] > own[t]) | (first & (cnt[near] == own[t]) & (own[t] > 0))).sum(axis=0)
        return found

    def places(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Words ahead of each top word; and the counts of the first and last word, which other tasks may have too."""
        total, last, started = np.zeros_like(own), None, False
        for words, sums in _sums(batches, runs, seed):
            if last and last[0] == words[0]:
                sums[:, 0] += last[1]
            elif last:
                words, sums = [last[0], *words], np.concatenate([last[1][:, None], sums], axis=1)
            last = words[-1], sums[:, -1].copy()
            words, sums = words[:-1], sums[:, :-1]
            if words and not started:
                yield _rows(words[0], None, sums[:, 0])
                words, sums, started = words[1:], sums[:, 1:], True
            total += ahead(words, sums.min(axis=0))
        if last:
            yield _rows(*(last[0], None, last[1]))
        for t, values in enumerate(total):
            yield _rows(None, t, np.stack([values, values]))

    # No word can count more than its own count times the greatest weight. Those that can't reach a top word are left out.
    reach = max(int(own.min()), 1)
    able = (rows.groupBy("word").agg(F.least(F.sum(F.when(F.col("in_a"), F.col("n"))), F.sum(F.when(~F.col("in_a"), F.col("n")))).alias("c"),
                                     F.count_if("in_a").alias("x"), F.count_if(~F.col("in_a")).alias("y"))
            .where((F.col("x") > 0) & (F.col("y") > 0) & (F.col("c") * int(WEIGHTS.max()) >= reach)).select("word"))
    found = (rows.join(able, "word", "left_semi").repartitionByRange("word", "file_id").sortWithinPartitions("word")
             .mapInArrow(places, schema).checkpoint())
    table = spark.createDataFrame([(t, name, r, int(c)) for t, name in enumerate(names) for r, c in enumerate(own[t])], "pos int, name string, run int, own long")
    # A row for each top word and run.
    split = (found.where("word is not null").groupBy("word", "run").agg(F.least(F.sum("a"), F.sum("b")).alias("c")).where("c > 0")
             .join(F.broadcast(table), "run").where("c > own or (c = own and word < name)").groupBy("pos", "run").agg(F.count(F.lit(1)).alias("a")))
    place = (found.where("word is null").select("pos", "run", "a").unionByName(split).groupBy("pos", "run").agg((F.sum("a") + 1).cast("int").alias("place"))
             .groupBy("pos").agg(F.array_sort(F.collect_list("place")).alias("places")))
    wanted = spark.createDataFrame([(t, r.pos, r.word, r.cnt) for t, r in enumerate(best)], "t int, pos int, word string, cnt long")
    low, high = math.ceil(0.05 * runs), math.ceil(0.95 * runs)
    return wanted.join(place.withColumnRenamed("pos", "t"), "t").select(
        "pos", "word", "cnt", F.element_at("places", low).alias("pos_low"), F.element_at("places", high).alias("pos_high"))
