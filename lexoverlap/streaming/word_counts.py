"""Continuously maintained word counts and top common words.

Lines arrive at least once, and copies of a line may differ; the one ingested first counts, in
whatever order the copies are read. The stream's state keeps the copies of each ``line_id``. When a
micro-batch brings an earlier copy than those before it, the words of the replaced copy are taken off again.

Every micro-batch writes what it adds and takes off into its own folder, and every
``COMPACT_EVERY``-th writes the whole current table, from which the following
ones go on. A batch that is replayed after a failure rewrites the same folder,
so the output is exactly once, and a reader needs the latest whole table and the
few changes after it.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from lexoverlap.operators import counts as C
from lexoverlap.operators import ranking as R
from lexoverlap.operators.lines import file_corpus
from lexoverlap.operators.stopwords import remove_stopwords, stopword_set
from lexoverlap.operators.tokens import tokenize
from lexoverlap.plans import inputs
from lexoverlap.plans.common import check_pair
from lexoverlap.session import run_dir
from lexoverlap.streaming.sources import line_stream

COMPACT_EVERY = 20
STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
ON_DISK = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def line_copies(lines: DataFrame) -> DataFrame:
    """``line_id, copies`` of a stream of lines: all copies so far of each line in the micro-batch, with the time of their batch."""
    copy = F.struct("ingested_at", "file_id", F.xxhash64("text").alias("hash"), "text", F.current_timestamp().alias("seen"))
    return lines.select("line_id", copy.alias("copy")).groupBy("line_id").agg(F.collect_list("copy").alias("copies"))


def changed_lines(batch: DataFrame) -> DataFrame:
    """``file_id, text, sign`` of the lines that a micro-batch of ``line_copies`` adds (1) and takes off (-1)."""
    now = F.array_max(F.transform("copies", lambda c: c.seen))
    both = batch.select(F.array_min("copies").alias("new"), F.array_min(F.filter("copies", lambda c: c.seen < now)).alias("old"))
    same = F.col("old").isNotNull() & F.col("old.file_id").eqNullSafe(F.col("new.file_id")) & F.col("old.text").eqNullSafe(F.col("new.text"))
    signed = [F.struct(F.col(f"{c}.file_id").alias("file_id"), F.col(f"{c}.text").alias("text"), F.lit(sign).alias("sign"))
              for c, sign in (("new", 1), ("old", -1))]
    return both.where(~same).select(F.inline(F.array(*signed)))


def _summed(changes: DataFrame) -> DataFrame:
    return changes.groupBy("corpus", "word").agg(F.sum("cnt").alias("cnt")).where("cnt <> 0")


def write_epoch(changes: DataFrame, epoch: int, out_dir: str) -> None:
    """Store the changes of a micro-batch, or from time to time the whole table."""
    base = epoch - epoch % COMPACT_EVERY
    if epoch == base > 0:
        before = (changes.sparkSession.read.parquet(f"{out_dir}/updates")
                  .where((F.col("base") == base - COMPACT_EVERY) & (F.col("epoch") < epoch)))
        changes = _summed(before.select("corpus", "word", "cnt").unionByName(changes))
    changes.write.mode("overwrite").parquet(f"{out_dir}/updates/base={base}/epoch={epoch}")


def current_counts(spark: SparkSession, out_dir: str) -> DataFrame:
    """``corpus, word, cnt``: the latest whole table with the changes after it."""
    updates = spark.read.parquet(f"{out_dir}/updates")
    base = updates.agg(F.max("base")).first()[0]
    return _summed(updates.where(F.col("base") == (base or 0)))


def start_word_counts(spark: SparkSession, lines: DataFrame, files: DataFrame, out_dir: str, trigger: dict | None = None,
                      corpora: list[int] | None = None, stop: DataFrame | None = None,
                      after: Callable[[DataFrame], None] | None = None) -> StreamingQuery:
    """Start the per-corpus word count stream writing under ``out_dir``.

    ``corpora`` and ``stop`` limit it to some corpora and to words that are not in ``stop``. After every
    micro-batch, ``after`` gets the current counts.
    """
    lookup = file_corpus(files, corpora)

    def store(batch: DataFrame, epoch: int) -> None:
        words = tokenize(changed_lines(batch).join(lookup, "file_id"), keep=["corpus", "sign"])
        if stop is not None:
            words = remove_stopwords(words, stop)
        write_epoch(_summed(words.withColumnRenamed("sign", "cnt")), epoch, out_dir)
        if after:
            after(current_counts(batch.sparkSession, out_dir))

    copies = line_copies(lines.select("line_id", "file_id", "text", "ingested_at"))
    writer = copies.writeStream.outputMode("update").option("checkpointLocation", f"{out_dir}/checkpoint").foreachBatch(store)
    # The state holds every line, so it belongs on disk. A query keeps the setting it starts with.
    usual = spark.conf.get(STATE_STORE)
    spark.conf.set(STATE_STORE, ON_DISK)
    try:
        return writer.trigger(**(trigger or {"availableNow": True})).start()
    finally:
        spark.conf.set(STATE_STORE, usual)


def streaming_word_counts(spark: SparkSession, tables_dir: str,
                          out_dir: str | None = None) -> DataFrame:
    """Run the word count stream over all lines, stop, restart from the checkpoint, read the table."""
    out = out_dir or run_dir(spark, "streaming_word_counts")
    files = inputs.files(spark, tables_dir)
    for _ in range(2):
        start_word_counts(spark, line_stream(spark, tables_dir), files, out).awaitTermination()
    return current_counts(spark, out)


def start_top_common_words(spark: SparkSession, lines: DataFrame, files: DataFrame,
                           stop_lines: DataFrame, out_dir: str, a: int = 1, b: int = 2,
                           stoplist: str = "core", k: int = 20,
                           trigger: dict | None = None) -> StreamingQuery:
    """Start the stream that keeps the top common words of ``a`` and ``b`` current.

    After every micro-batch, ``ranking`` is rewritten from the current counts.
    """
    R.check_k(k)
    check_pair(a, b)

    def rank(counts: DataFrame) -> None:
        (R.top_k(C.common_words(counts, [a, b], weight="cnt"), k).select("pos", "cnt", "word")
         .write.mode("overwrite").parquet(f"{out_dir}/ranking"))

    return start_word_counts(spark, lines, files, out_dir, trigger, [a, b], stopword_set(stop_lines, stoplist), rank)


def streaming_top_common_words(spark: SparkSession, tables_dir: str, a: int = 1, b: int = 2,
                               stoplist: str = "core", k: int = 20,
                               out_dir: str | None = None) -> DataFrame:
    """Run the ranking stream over all lines (stopped and resumed once) and read the ranking."""
    out = out_dir or run_dir(spark, "streaming_top_common_words")
    files = inputs.files(spark, tables_dir)
    stops = inputs.stop_lines(spark, tables_dir)
    for _ in range(2):
        start_top_common_words(spark, line_stream(spark, tables_dir), files, stops, out,
                               a, b, stoplist, k).awaitTermination()
    return spark.read.parquet(f"{out}/ranking").select("pos", "cnt", "word")


def _reference_sql():
    from lexoverlap.plans.common import TOP_COMMON_WORDS_SQL
    from lexoverlap.plans.corpus_stats import CORPUS_WORD_COUNTS_SQL
    return CORPUS_WORD_COUNTS_SQL, TOP_COMMON_WORDS_SQL


# Once the whole table is consumed, the streams equal the batch jobs.
STREAMING_WORD_COUNTS_SQL, STREAMING_TOP_COMMON_WORDS_SQL = _reference_sql()
