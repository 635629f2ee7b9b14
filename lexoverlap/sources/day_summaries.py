"""Stored word counts for blocks of 1, 4, 16, 64 and 256 days, from which any span of days can be added up.

Blocks are counted from 1970-01-01. A span needs at most six blocks of each size but the largest, and only
the folders of these blocks are read.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SIZES = (1, 4, 16, 64, 256)
SCHEMA = "corpus int, word string, cnt long, days int, block int"


def write_day_summaries(counts: DataFrame, path: str) -> None:
    """Store ``counts`` (``corpus, day, word, cnt``) in the new folder ``path``. Each size is added up from the one before."""
    rows = counts.withColumn("block", F.unix_date("day"))
    for size in SIZES:
        if size > 1:
            rows = counts.sparkSession.read.schema(SCHEMA).parquet(path).where(F.col("days") == size // 4).withColumn("block", F.floor(F.col("block") / 4).cast("int"))
        rows = rows.groupBy("block", "corpus", "word").agg(F.sum("cnt").alias("cnt"))
        # A block with many words is split over tasks, and small blocks share one.
        rows.repartitionByRange("block", "corpus", "word").write.partitionBy("block").parquet(f"{path}/days={size}")


def blocks_of(first: dt.date, last: dt.date) -> list[tuple[int, int]]:
    """``(days, block)`` of the fewest stored blocks that make up a span, both ends included."""
    epoch, found = dt.date(1970, 1, 1), []
    at, end = (first - epoch).days, (last - epoch).days
    while at <= end:
        size = max(s for s in SIZES if at % s == 0 and at + s - 1 <= end)
        found.append((size, at // size))
        at += size
    return found


def read_spans(spark: SparkSession, path: str, spans: list[tuple[dt.date, dt.date]]) -> DataFrame:
    """``from_day, to_day, corpus, word, cnt`` for each span (first day, last day); spans may overlap."""
    parts = [(first, last, *part) for first, last in dict.fromkeys(spans) for part in blocks_of(first, last)]
    needed = spark.createDataFrame(parts, "from_day date, to_day date, days int, block int")
    stored = [(F.col("days") == s) & F.col("block").isin([b for _, _, size, b in parts if size == s]) for s in SIZES]
    rows = spark.read.schema(SCHEMA).parquet(path).where(reduce(lambda x, y: x | y, stored))
    # A few rows for each span.
    return (rows.join(F.broadcast(needed), ["days", "block"]).groupBy("from_day", "to_day", "corpus", "word").agg(F.sum("cnt").alias("cnt")))
