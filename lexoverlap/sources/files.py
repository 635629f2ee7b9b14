"""Text-file sources and sinks.

* ``read_corpus``: plain text files, one row per line.
* ``read_stopword_file``: a stopword file in the same line format as the
  ``stopword_lines`` table.
* ``read_ranking_files``: ranking files (``count<TAB>word`` lines) with their
  file identity and line position, in the shape of ``ranking_lines``.
* ``write_ranking``: one ordered ``count<TAB>word`` text file.
* ``write_counts`` / ``read_counts``: count tables stored as Parquet,
  partitioned by corpus.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

COUNTS_SCHEMA = T.StructType([
    T.StructField("word", T.StringType()),
    T.StructField("cnt", T.LongType()),
    T.StructField("corpus", T.IntegerType()),
])


def read_corpus(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """Scan text files (files, folders or globs), one ``text`` row per line."""
    return spark.read.text(paths).withColumnRenamed("value", "text")


def _lines_with_position(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """Every line of every file with its file path and 1-based line number.

    Each file is read as one value so that line order is kept; this is meant
    for small files such as stopword lists and rankings, never for corpora.
    """
    whole = (spark.read.text(paths, wholetext=True)
             .select(F.col("_metadata.file_path").alias("file_path"), F.col("value")))
    # A trailing line ending does not start another line.
    body = F.regexp_replace("value", "(\\r\\n|\\n|\\r)$", "")
    lines = whole.select(
        "file_path",
        F.posexplode(F.split(body, "\\r\\n|\\n|\\r", -1)).alias("idx", "line"),
        F.length("value").alias("_len"),
    )
    return (lines.where(F.col("_len") > 0)
            .select("file_path", (F.col("idx") + 1).cast("int").alias("line_no"), "line"))


def read_stopword_file(spark: SparkSession, path: str, list_name: str = "core") -> DataFrame:
    """Read a stopword file as rows of ``list_name, line_no, line``."""
    return (_lines_with_position(spark, path)
            .select(F.lit(list_name).alias("list_name"), "line_no", "line"))


def read_ranking_files(spark: SparkSession, paths: str | list[str],
                       ranking_id: str | None = None, role: str = "actual") -> DataFrame:
    """Read ranking text files as ``ranking_id, role, line_no, line`` rows.

    The ranking id is ``ranking_id`` when given, else the folder holding the
    file (Spark writes one folder per output).
    """
    rows = _lines_with_position(spark, paths)
    rid = (F.lit(ranking_id) if ranking_id is not None
           else F.regexp_extract("file_path", "([^/]+)/[^/]+$", 1))
    return rows.select(rid.alias("ranking_id"), F.lit(role).alias("role"), "line_no", "line")


def write_ranking(ranking: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write a ranking as one text file of ``cnt<TAB>word`` lines in ``pos`` order.

    No header and no quoting: the text writer is used because the CSV writer
    would quote words such as ``"Hi``. A ranking is at most k rows, so it is
    gathered into a single task to produce one file.
    """
    order = "pos" if "pos" in ranking.columns else None
    one = ranking.repartition(1)
    if order:
        one = one.sortWithinPartitions(order)
    else:
        one = one.sortWithinPartitions(F.desc("cnt"), F.asc("word"))
    (one.select(F.concat_ws("\t", F.col("cnt").cast("string"), F.col("word")).alias("value"))
        .write.mode(mode).text(path))


def read_ranking(spark: SparkSession, path: str) -> DataFrame:
    """``pos, cnt, word`` of a ranking that ``write_ranking`` wrote."""
    return _lines_with_position(spark, path).select(
        F.col("line_no").alias("pos"), F.expr("substring(line, 1, instr(line, '\t') - 1)").cast("long").alias("cnt"),
        F.expr("substring(line, instr(line, '\t') + 1)").alias("word"))


def write_counts(counts: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Store a ``corpus, word, cnt`` table as Parquet partitioned by corpus.

    Partitioning by corpus lets later jobs that read one or two corpora prune
    the others at the folder level.
    """
    (counts.select("corpus", "word", "cnt")
        .repartition("corpus", "word")
        .write.mode(mode).partitionBy("corpus").parquet(path))


def read_counts(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """Read stored count tables (one or more roots) as ``corpus, word, cnt``.

    Each root is read on its own and the results are unioned, because
    partition discovery cannot span several roots in one call.
    """
    roots = [paths] if isinstance(paths, str) else list(paths)
    parts = [spark.read.schema(COUNTS_SCHEMA).parquet(p).select("corpus", "word", "cnt")
             for p in roots]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


__all__ = [
    "read_corpus",
    "read_stopword_file",
    "read_ranking_files",
    "write_ranking",
    "read_ranking",
    "write_counts",
    "read_counts",
]
