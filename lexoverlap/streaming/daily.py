"""Event-time results over a stream of lines: daily word counts and writing sessions.

Every micro-batch adds its new lines' share to partial results, which are small
beside the lines: counts for each day, corpus and word, or first and last writing for
each file and half hour. A replayed batch rewrites its own share.

The clock of the stream is the latest ``ingested_at`` so far. A day closes 48 hours
after its end by that clock, and its counts are then emitted once. Whether a line is too
late depends on its own times alone, never on the clock, so a too-late line always
reaches the side table, and an on-time line that is read after its day was emitted
adds its counts to those emitted. The end of a finite table closes what is still open.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from lexoverlap.functions.time import day_start, utc_day
from lexoverlap.operators.lines import attach_corpus
from lexoverlap.operators.tokens import tokenize
from lexoverlap.plans import inputs
from lexoverlap.plans.timeline import (
    CLOSE_AFTER_DAY_END, DAY, SESSION_GAP, on_time, sessions_of, writing_buckets,
)
from lexoverlap.session import run_dir
from lexoverlap.streaming.sources import line_stream, new_lines


def _start(lines: DataFrame, out_dir: str, store, trigger: dict | None) -> StreamingQuery:
    writer = lines.writeStream.option("checkpointLocation", f"{out_dir}/checkpoint").foreachBatch(store)
    return writer.trigger(**(trigger or {"availableNow": True})).start()


def closed(day: str, clock: int | None) -> Column:
    """Whether the day is closed when the clock shows ``clock`` microseconds."""
    return F.lit(False) if clock is None else F.unix_micros(day_start(F.col(day))) + DAY + CLOSE_AFTER_DAY_END < clock


def clock(spark: SparkSession, out_dir: str, before_epoch: int | None = None) -> int | None:
    times = spark.read.parquet(f"{out_dir}/clock")
    if before_epoch is not None:
        times = times.where(F.col("epoch") < before_epoch)
    return times.agg(F.max("micros")).first()[0]


def start_daily_word_counts(lines: DataFrame, files: DataFrame, out_dir: str,
                            trigger: dict | None = None) -> StreamingQuery:
    """Start the stream that keeps ``too_late`` lines, and emits the counts of each ``closed`` day, under ``out_dir``."""
    def store(batch: DataFrame, epoch: int) -> None:
        spark = batch.sparkSession
        new = new_lines(batch, epoch, out_dir).withColumn("_on_time", F.lit(True))
        new = new.withColumn("_on_time", on_time(new)).withColumn("day", utc_day("written_at"))
        (new.where(~F.col("_on_time")).select("line_id", "file_id", "day", "written_at", "ingested_at")
         .write.mode("overwrite").parquet(f"{out_dir}/too_late/epoch={epoch}"))
        counted = attach_corpus(new.where("_on_time"), files)
        (tokenize(counted, keep=["day", "corpus"]).groupBy("day", "corpus", "word").agg(F.count(F.lit(1)).alias("cnt"))
         .write.mode("overwrite").parquet(f"{out_dir}/counts/epoch={epoch}"))
        (new.agg(F.max(F.unix_micros("ingested_at")).alias("micros"))
         .write.mode("overwrite").parquet(f"{out_dir}/clock/epoch={epoch}"))
        # Newly closed days in full, and what this batch adds to days emitted before.
        emitted = (F.col("epoch") < epoch) & closed("day", clock(spark, out_dir, epoch))
        (spark.read.parquet(f"{out_dir}/counts").where(F.col("epoch") <= epoch)
         .where(closed("day", clock(spark, out_dir, epoch + 1)) & ~emitted)
         .groupBy("day", "corpus", "word").agg(F.sum("cnt").alias("cnt"))
         .write.mode("overwrite").parquet(f"{out_dir}/closed/epoch={epoch}"))

    return _start(lines, out_dir, store, trigger)


def daily_counts(spark: SparkSession, out_dir: str, close_all: bool = False) -> DataFrame:
    """``day, corpus, word, cnt`` of the closed days; ``close_all`` adds the days still open."""
    found = spark.read.parquet(f"{out_dir}/closed").drop("epoch")
    if close_all:
        still_open = spark.read.parquet(f"{out_dir}/counts").where(~closed("day", clock(spark, out_dir)))
        found = found.unionByName(still_open.drop("epoch"))
    return found.groupBy("day", "corpus", "word").agg(F.sum("cnt").alias("cnt"))


def daily_word_counts(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Stream all lines of a table and return the counts of all days, the table's end closing the last ones."""
    out = out_dir or run_dir(spark, "daily_word_counts")
    start_daily_word_counts(line_stream(spark, tables_dir), inputs.files(spark, tables_dir), out).awaitTermination()
    return daily_counts(spark, out, close_all=True)


def start_write_sessions(lines: DataFrame, out_dir: str, trigger: dict | None = None) -> StreamingQuery:
    """Start the stream that keeps the writing times from which ``write_sessions`` reads sessions."""
    def store(batch: DataFrame, epoch: int) -> None:
        columns = ["line_id", "file_id", "line_no", "written_at", "ingested_at"]
        new = new_lines(batch.select(columns), epoch, out_dir)
        writing_buckets(new).write.mode("overwrite").parquet(f"{out_dir}/writing/epoch={epoch}")

    return _start(lines, out_dir, store, trigger)


def write_sessions(spark: SparkSession, out_dir: str, cut_off: str | None = None) -> DataFrame:
    """``file_id, session_start, session_end, lines``.

    With ``cut_off``, such as ``"2 hours"``, only sessions that no line written later than
    the latest one less that time can extend. Late lines may still extend or join them.
    """
    times = spark.read.parquet(f"{out_dir}/writing")
    merged = times.groupBy("file_id", "_b").agg(
        F.min("_first").alias("_first"), F.max("_last").alias("_last"), F.sum("_lines").alias("_lines"))
    found = sessions_of(merged)
    if cut_off is None:
        return found
    newest = times.agg((F.max("_last") - F.expr(f"INTERVAL {cut_off}")).alias("_cut"))
    return (found.crossJoin(F.broadcast(newest))
            .where(F.unix_micros("session_end") + SESSION_GAP < F.unix_micros("_cut")).drop("_cut"))


def file_write_sessions(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Stream all lines of a table and return all sessions, the table's end closing the last ones."""
    out = out_dir or run_dir(spark, "file_write_sessions")
    start_write_sessions(line_stream(spark, tables_dir), out).awaitTermination()
    return write_sessions(spark, out)
