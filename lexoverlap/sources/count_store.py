"""Stored word counts that follow changes of the files: withdrawn, added to a corpus or moved.

A store is a folder with two Parquet tables, both partitioned by ``change``, the name of one update:

* ``counts``: ``corpus, word, cnt``. The first update holds the counts of all lines,
  later ones corrections, with negative counts for words that left a corpus.
* ``files``: ``file_id, corpus, number``, the files that an update moved, and to which corpus (null: none).
  Updates are numbered from 0.

An update writes its counts first and its files last. Counts whose files are missing belong to a stopped
update and are never read, so running it again is safe. What has to change is found by
comparing with the stored files: applying the same changes again finds none and writes nothing.

One job updates a store at a time. The lines must be those that the store was made from.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexoverlap.operators.lines import unique_lines
from lexoverlap.operators.tokens import tokenize

COUNTS_SCHEMA = "corpus int, word string, cnt long, change string"
FILES_SCHEMA = "file_id long, corpus int, number int, change string"


def _write(counts: DataFrame, files: DataFrame, path: str) -> None:
    change = uuid.uuid4().hex
    counts.write.parquet(f"{path}/counts/change={change}")
    files.write.parquet(f"{path}/files/change={change}")


def _moves(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(FILES_SCHEMA).parquet(f"{path}/files")


def _file_tokens(lines: DataFrame, files: DataFrame) -> DataFrame:
    """``file_id, word`` of the lines that belong to ``files``; of a line's copies, the first counts."""
    # Only lines with a copy in one of the files are shuffled.
    ids = lines.join(files.select("file_id"), "file_id", "left_semi").select("line_id").distinct()
    own = lines.select("line_id", "file_id", "text", "ingested_at").join(ids, "line_id", "left_semi")
    return tokenize(unique_lines(own), keep=["file_id"]).join(files.select("file_id"), "file_id", "left_semi")


def create_count_store(lines: DataFrame, files: DataFrame, path: str) -> None:
    """Count the words of all ``lines`` in the corpora of their ``files`` and store them in the new folder ``path``."""
    own = files.select("file_id", "corpus")
    words = tokenize(unique_lines(lines.select("line_id", "file_id", "text", "ingested_at")), keep=["file_id"])
    counts = (words.join(own.where("corpus is not null"), "file_id").groupBy("corpus", "word").agg(F.count(F.lit(1)).alias("cnt")))
    _write(counts, own.withColumn("number", F.lit(0)), path)


def stored_files(spark: SparkSession, path: str) -> DataFrame:
    """``file_id, corpus``: where the store counts each file (null: nowhere)."""
    return _moves(spark, path).groupBy("file_id").agg(F.max_by("corpus", "number").alias("corpus"))


def apply_file_changes(lines: DataFrame, files: DataFrame, path: str) -> int:
    """Make the store agree with ``files`` (``file_id, corpus``) and return how many files changed.

    Files that ``files`` does not list stay as they are; a null ``corpus`` withdraws a file. Only lines
    of changed files are counted.
    """
    spark = lines.sparkSession
    wanted = files.select("file_id", F.col("corpus").alias("new"))
    changed = (wanted.join(stored_files(spark, path), "file_id", "left").where(~F.col("new").eqNullSafe(F.col("corpus")))
               .select("file_id", "new", F.col("corpus").alias("old")))
    n = changed.count()
    if n:
        number = _moves(spark, path).agg(F.max("number")).first()[0] + 1
        both = F.inline(F.array(F.struct(F.col("old").alias("corpus"), F.lit(-1).alias("sign")),
                                F.struct(F.col("new").alias("corpus"), F.lit(1).alias("sign"))))
        words = _file_tokens(lines, changed).groupBy("file_id", "word").agg(F.count(F.lit(1)).alias("n"))
        counts = (words.join(changed, "file_id").select("word", "n", both).where("corpus is not null")
                  .groupBy("corpus", "word").agg(F.sum(F.col("sign") * F.col("n")).alias("cnt")).where("cnt <> 0"))
        _write(counts, changed.select("file_id", F.col("new").alias("corpus"), F.lit(number).alias("number")), path)
    return n


def read_count_store(spark: SparkSession, path: str) -> DataFrame:
    """``corpus, word, cnt`` as they stand after all finished updates."""
    # One name for each update.
    done = [r.change for r in _moves(spark, path).select("change").distinct().collect()]
    counts = spark.read.schema(COUNTS_SCHEMA).parquet(f"{path}/counts").where(F.col("change").isin(done))
    return counts.groupBy("corpus", "word").agg(F.sum("cnt").alias("cnt")).where("cnt > 0")
