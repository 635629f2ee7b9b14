"""Places of words in the texts of whole files, numbered without gathering a file in one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lexoverlap.functions.text import tokens
from lexoverlap.session import shared_dir

BLOCK_WORDS = 256


def running_start(df: DataFrame, order: list[Column], size: str, out: str = "start") -> DataFrame:
    """Every row with ``out``, the sum of ``size`` over all rows before it in ``order``.

    The sorted rows are summed within each partition, then the totals of the partitions before are added.
    """
    shared_dir(df.sparkSession)
    placed = df.orderBy(*order).withColumn("_at", F.monotonically_increasing_id()).checkpoint()
    placed = placed.withColumn("_part", F.shiftrightunsigned("_at", 33))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    # One row for each partition.
    offsets = placed.groupBy("_part").agg(F.sum(size).alias("_n")).select("_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    within = Window.partitionBy("_part").orderBy("_at").rowsBetween(Window.unboundedPreceding, -1)
    return (placed.withColumn("_within", F.coalesce(F.sum(size).over(within), F.lit(0))).join(F.broadcast(offsets), "_part")
            .withColumn(out, (F.col("_offset") + F.col("_within")).cast("long")).drop("_at", "_part", "_within", "_offset"))


def line_starts(sizes: DataFrame) -> DataFrame:
    """``line_id, start``: the place of the first word of each line in ``sizes`` (``line_id, file_id, line_no, size``; each line once).

    Places go up by one from word to word of a file, also across lines, and leave a gap between files. Lines without words have none.
    """
    sizes = sizes.select("file_id", F.lit(1).alias("_kind"), "line_no", "line_id", "size").where("size > 0")
    gaps = sizes.select("file_id").distinct().select("file_id", F.lit(0).alias("_kind"), F.lit(None).cast("int").alias("line_no"),
                                                     F.lit(None).cast("long").alias("line_id"), F.lit(1).alias("size"))
    starts = running_start(sizes.unionByName(gaps), [F.col(c) for c in ("file_id", "_kind", "line_no", "line_id")], "size")
    return starts.where("_kind = 1").select("line_id", "start")


def text_blocks(lines: DataFrame, starts: DataFrame, side: str, more: int) -> DataFrame:
    """``block, start, side, text``: the words of files in pieces of up to ``BLOCK_WORDS`` places, whatever the length of lines and files.

    ``lines`` has ``line_id, file_id, text`` and ``side``, ``starts`` what ``line_starts`` returns. A block holds the words at places
    from ``block * BLOCK_WORDS`` on, with one space between them, and ``more`` words of the next block. ``start`` is the place of its first word.
    """
    first, last = F.col("start") - more, F.col("start") + F.size("words") - 1
    begin, end = F.greatest("start", F.col("block") * BLOCK_WORDS), (F.col("block") + 1) * BLOCK_WORDS + more
    parts = (lines.join(starts.withColumnRenamed("line_id", "_line"), F.col("line_id").eqNullSafe(F.col("_line")))
             .select("file_id", side, "start", tokens("text").alias("words"))
             .select("*", F.explode(F.sequence(F.floor(first / BLOCK_WORDS), F.floor(last / BLOCK_WORDS))).alias("block"))
             .select("file_id", side, "block", begin.alias("begin"),
                     F.array_join(F.slice("words", (begin - F.col("start") + 1).cast("int"), (end - begin).cast("int")), " ").alias("text")))
    text = F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("begin", "text"))), lambda p: p["text"]), " ")
    return parts.groupBy("file_id", "block", side).agg(F.min("begin").alias("start"), text.alias("text")).select("block", "start", side, "text")
