"""A stored index of the words of files, for searches by relevance (BM25).

* ``words``: ``word, file_id, n``, sorted by word, so that a search reads only the parts with its words.
* ``files``: ``file_id, len``, the number of words of each file that has any.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexoverlap.operators.ranking import top_k_per_group


def write_file_index(words: DataFrame, path: str) -> None:
    """Store the index of ``words`` (``file_id, word``, a row for each occurrence) in the new folder ``path``."""
    (words.groupBy("word", "file_id").agg(F.count(F.lit(1)).alias("n")).repartitionByRange("word", "file_id").sortWithinPartitions("word", "file_id")
     .write.parquet(f"{path}/words"))
    words.sparkSession.read.parquet(f"{path}/words").groupBy("file_id").agg(F.sum("n").alias("len")).write.parquet(f"{path}/files")


def search_file_index(spark: SparkSession, path: str, queries: dict[str, list[str]], k: int = 10) -> DataFrame:
    """``query, pos, file_id, score``: the ``k`` most relevant files of each query, best first, then by ``file_id``.

    ``queries`` has the words of each query; repeated words count once. A file needs one of the words.
    """
    # A row for each word asked for.
    asked = spark.createDataFrame([(q, w) for q, words in queries.items() for w in sorted(set(words))], "query string, word string")
    files = spark.read.parquet(f"{path}/files")
    found = spark.read.parquet(f"{path}/words").where(F.col("word").isin(sorted({w for words in queries.values() for w in words})))
    rarity = found.groupBy("word").agg(F.count(F.lit(1)).alias("in_files"))
    size = files.agg(F.count(F.lit(1)).alias("all_files"), F.avg("len").alias("mean_len"))
    n = F.col("n")
    weight = F.log1p((F.col("all_files") - F.col("in_files") + 0.5) / (F.col("in_files") + 0.5))
    score = weight * 2.2 * n / (n + 1.2 * (0.25 + 0.75 * F.col("len") / F.col("mean_len")))
    scored = (found.join(F.broadcast(rarity), "word").join(files, "file_id").crossJoin(F.broadcast(size)).select("word", "file_id", score.alias("score"))
              .join(F.broadcast(asked), "word").groupBy("query", "file_id").agg(F.round(F.sum("score"), 6).alias("score")))
    return top_k_per_group(scored, ["query"], k, [F.desc("score"), F.asc("file_id")]).select("query", "pos", "file_id", "score")
