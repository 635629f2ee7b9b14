"""Writing the files of the corpora back as plain text."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexoverlap.operators.checksums import crc_followed_by
from lexoverlap.operators.lines import unique_lines
from lexoverlap.operators.positions import running_start
from lexoverlap.plans import inputs
from lexoverlap.session import run_dir, shared_dir

ORDER = ("file_id", "line_no", "line_id")


def export_text_files(spark: SparkSession, tables_dir: str, out_path: str | None = None) -> DataFrame:
    """Write the text of every file and return the manifest: ``file_id, lines, bytes, crc32``.

    The text of a file is in ``texts/file_id=<id>``, each line followed by a line feed. A long text may be in several parts; put together
    in the order of their names, they have the length and the checksum of the manifest. A file without lines has no folder and zeros in the manifest.
    Lines of files that the table of files lacks go to ``unknown_files``. Earlier output at ``out_path`` is
    replaced; without a path the texts go to a new folder under ``spark.checkpoint.dir``.
    """
    shared_dir(spark)
    path = out_path or run_dir(spark, "text-files")
    files = inputs.files(spark, tables_dir).select("file_id").where("file_id is not null").distinct()
    lines = unique_lines(inputs.lines(spark, tables_dir).select(*ORDER, "text", "ingested_at")).select(*ORDER, F.coalesce("text", F.lit("")).alias("value")).checkpoint()
    known = lines.join(files, "file_id", "left_semi")
    (known.repartitionByRange(*ORDER).sortWithinPartitions(*ORDER).select("file_id", "value")
     .write.mode("overwrite").partitionBy("file_id").text(f"{path}/texts"))
    lines.join(files, "file_id", "left_anti").write.mode("overwrite").parquet(f"{path}/unknown_files")

    line = F.encode(F.concat("value", F.lit("\n")), "UTF-8")
    sizes = known.select(*ORDER, F.octet_length(line).cast("long").alias("size"), F.crc32(line).alias("crc"))
    placed = running_start(sizes, [F.col(c) for c in ORDER], "size")
    whole = placed.groupBy("file_id").agg(F.count(F.lit(1)).alias("lines"), F.sum("size").alias("bytes"), F.max(F.col("start") + F.col("size")).alias("end"))
    crcs = (placed.join(whole.select("file_id", "end"), "file_id").groupBy("file_id")
            .agg(F.bit_xor(crc_followed_by("crc", F.col("end") - F.col("start") - F.col("size"))).alias("crc32")))
    return files.join(whole.drop("end"), "file_id", "left").join(crcs, "file_id", "left").na.fill(0, ["lines", "bytes", "crc32"])
