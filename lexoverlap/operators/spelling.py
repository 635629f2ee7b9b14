"""Near words: for each rare word, the most frequent word that differs from it in one character.

No pairs of words are compared. Every word is listed once for each of its characters
with two hashes: of the word with that place left open, and of the word without the
character. Words with the same open place differ in one character, so the most frequent
word of each such group is the only suggestion that the group can give. A hash without a
character is that of another word if one more character makes the one from the other.

The hashes come from running sums over all characters of a batch, so a word of
50,000 characters takes no more time than many short ones. Words travel as 64-bit hashes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lexoverlap.session import run_dir

ODD = 0x9E3779B97F4A7C15
ODD_INVERSE = pow(ODD, -1, 1 << 64)


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ x >> np.uint64(30)) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ x >> np.uint64(27)) * np.uint64(0x94D049BB133111EB)
    return x ^ x >> np.uint64(31)


def one_character_apart(words: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """``(ids, of, gaps, shorter)``: the hash of each word; then for each character of all words
    the number of its word, the hash with its place open, and the hash without it (that of a word).
    """
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    letters = np.frombuffer("".join(words).encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.uint64)
    ends = np.cumsum(lengths)
    starts = ends - lengths
    power = np.cumprod(np.append(np.uint64(1), np.full(len(letters), ODD, np.uint64)))
    back = np.cumprod(np.append(np.uint64(1), np.full(len(letters), ODD_INVERSE, np.uint64)))
    upto = np.append(np.uint64(0), np.cumsum(_mixed(letters + np.uint64(1)) * power[:-1]))
    ids = (upto[ends] - upto[starts]) * back[starts]
    of, at = np.repeat(np.arange(len(words)), lengths), np.arange(len(letters))
    first, last = starts[of], ends[of]
    shorter = (upto[at] - upto[first] + (upto[last] - upto[at + 1]) * np.uint64(ODD_INVERSE)) * back[first]
    gaps = _mixed(shorter + _mixed((at - first).astype(np.uint64) + np.uint64(1 << 32)))
    return _mixed(ids).view(np.int64), of, gaps.view(np.int64), _mixed(shorter).view(np.int64)


def near_words(counts: DataFrame, factor: int = 10) -> DataFrame:
    """``word, cnt, suggestion, suggestion_cnt`` for words with a neighbour at least ``factor`` (over 1) times as frequent.

    ``counts`` has one row for each ``word`` with its ``cnt``. Neighbours differ by one character (code point)
    inserted, removed or replaced. The most frequent neighbour is suggested; of equally frequent ones, the first in order.
    """
    if factor <= 1:
        raise ValueError(f"factor must be over 1, got {factor}")
    spark, path = counts.sparkSession, run_dir(counts.sparkSession, "near-words")

    def numbered(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = one_character_apart(batch.column("word").to_pylist())[0]
            yield pa.RecordBatch.from_arrays([pa.array(ids), batch.column("word"), batch.column("cnt")], names=["id", "word", "cnt"])

    def listed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, of, gaps, shorter = one_character_apart(batch.column("word").to_pylist())
            cnt = batch.column("cnt").to_numpy()
            for at in range(0, len(of), 100_000):
                some = slice(at, at + 100_000)
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in (ids[of[some]], cnt[of[some]], gaps[some], shorter[some])],
                                                 names=["id", "cnt", "gap", "shorter"])

    counts.select("word", F.col("cnt").cast("long")).mapInArrow(numbered, "id long, word string, cnt long").write.parquet(f"{path}/words")
    words = spark.read.parquet(f"{path}/words")
    characters = words.select("word", "cnt").mapInArrow(listed, "id long, cnt long, gap long, shorter long")

    # Replaced characters. A group has one word for each character that fits its gap.
    group = Window.partitionBy("gap")
    (characters.select("id", "cnt", "gap").withColumns({"most": F.max("cnt").over(group), "least": F.min("cnt").over(group)})
     .where((F.col("most") >= factor * F.col("least")) & ((F.col("cnt") == F.col("most")) | (factor * F.col("cnt") <= F.col("most"))))
     .drop("least").write.parquet(f"{path}/groups"))
    groups = spark.read.parquet(f"{path}/groups")
    best = (groups.where("cnt = most").join(words.select("id", "word"), "id").groupBy("gap")
            .agg(F.min("word").alias("suggestion"), F.max("most").alias("suggestion_cnt")))
    replaced = groups.where("cnt < most").join(best, "gap").select("id", "suggestion", "suggestion_cnt")

    # Inserted and removed characters. At most one word fits each row.
    long, short = characters.select("id", "cnt", "shorter"), words.select(F.col("id").alias("shorter"), F.col("cnt").alias("short_cnt"))
    pairs = (long.join(short, "shorter")
             .where((factor * F.col("cnt") <= F.col("short_cnt")) | (factor * F.col("short_cnt") <= F.col("cnt"))))
    rare_long = F.col("cnt") < F.col("short_cnt")
    moved = (pairs.select(F.when(rare_long, F.col("id")).otherwise(F.col("shorter")).alias("rare"),
                          F.when(rare_long, F.col("shorter")).otherwise(F.col("id")).alias("id"))
             .join(words, "id").select(F.col("rare").alias("id"), F.col("word").alias("suggestion"), F.col("cnt").alias("suggestion_cnt")))

    chosen = (replaced.unionByName(moved).groupBy("id")
              .agg(F.min(F.struct((-F.col("suggestion_cnt")).alias("order"), "suggestion", "suggestion_cnt")).alias("s")))
    return words.join(chosen, "id").select("word", "cnt", "s.suggestion", "s.suggestion_cnt")
