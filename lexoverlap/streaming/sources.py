"""Streaming source of corpus lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lexoverlap.operators.lines import unique_lines
from lexoverlap.sources.tables import CORPUS_LINES, table_path


def line_stream(spark: SparkSession, tables_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the ``corpus_lines`` table of ``tables_dir``, a folder of part files or a single file."""
    path = table_path(tables_dir, "corpus_lines")
    where = spark._jvm.org.apache.hadoop.fs.Path(path)
    reader = spark.readStream.schema(CORPUS_LINES)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if where.getFileSystem(spark._jsc.hadoopConfiguration()).getFileStatus(where).isDirectory():
        return reader.parquet(path)
    # A file stream reads folders only.
    return reader.option("pathGlobFilter", where.getName()).parquet(tables_dir)


def new_lines(batch: DataFrame, epoch: int, out_dir: str) -> DataFrame:
    """Lines that no earlier micro-batch had, each by its earliest copy in this one.

    The ids seen are kept under ``out_dir`` without a time limit, so a copy
    delivered any time later is recognised. A replayed batch gives the same lines.
    """
    spark = batch.sparkSession
    lines = unique_lines(batch)
    if epoch > 0:
        seen = spark.read.parquet(f"{out_dir}/seen").where(f"epoch < {epoch}").select("line_id")
        lines = lines.join(seen, "line_id", "left_anti")
    # Stored, as the ids and all results of the batch come from it.
    lines.write.mode("overwrite").parquet(f"{out_dir}/new_lines")
    stored = spark.read.parquet(f"{out_dir}/new_lines")
    stored.select("line_id").write.mode("overwrite").parquet(f"{out_dir}/seen/epoch={epoch}")
    return stored
