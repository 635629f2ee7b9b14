"""The five Parquet tables of the word-overlap workload.

Each table is read with an explicit schema, so no job depends on schema
inference and the Parquet reader can prune columns and push filters down.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

CORPUS_FILES = T.StructType([
    T.StructField("file_id", T.LongType()),
    T.StructField("corpus", T.IntegerType()),
    T.StructField("path", T.StringType()),
    T.StructField("lang", T.StringType()),
    T.StructField("added_at", T.TimestampType()),
])

CORPUS_LINES = T.StructType([
    T.StructField("line_id", T.LongType()),
    T.StructField("file_id", T.LongType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("text", T.StringType()),
    T.StructField("written_at", T.TimestampType()),
    T.StructField("ingested_at", T.TimestampType()),
])

STOPWORD_LINES = T.StructType([
    T.StructField("entry_id", T.LongType()),
    T.StructField("list_name", T.StringType()),
    T.StructField("line_no", T.IntegerType()),
    T.StructField("line", T.StringType()),
])

STORED_COUNTS = T.StructType([
    T.StructField("count_id", T.LongType()),
    T.StructField("batch_id", T.StringType()),
    T.StructField("corpus", T.IntegerType()),
    T.StructField("word", T.StringType()),
    T.StructField("cnt", T.LongType()),
    T.StructField("written_at", T.TimestampType()),
])

RANKING_LINES = T.StructType([
    T.StructField("rline_id", T.LongType()),
    T.StructField("ranking_id", T.StringType()),
    T.StructField("role", T.StringType()),
    T.StructField("line_no", T.IntegerType()),
    T.StructField("line", T.StringType()),
])

SCHEMAS: dict[str, T.StructType] = {
    "corpus_files": CORPUS_FILES,
    "corpus_lines": CORPUS_LINES,
    "stopword_lines": STOPWORD_LINES,
    "stored_counts": STORED_COUNTS,
    "ranking_lines": RANKING_LINES,
}


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one table of ``tables_dir`` (``<tables_dir>/<name>.parquet``)."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(tables_dir, name))
