"""Jobs over stored per-batch count tables: resolve, merge, audit and rank."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lexoverlap.functions.time import instant
from lexoverlap.operators import batches as B
from lexoverlap.operators import counts as C
from lexoverlap.operators import ranking as R
from lexoverlap.operators.stopwords import remove_stopwords, stopword_set
from lexoverlap.plans import inputs
from lexoverlap.plans.common import check_pair
from lexoverlap.plans.sql_parts import stop, utc_ts
from lexoverlap.session import run_dir
from lexoverlap.sources.files import write_ranking


def _latest_sql(as_of: str | None = None) -> str:
    cond = "" if as_of is None else f" WHERE written_at <= TIMESTAMPTZ '{as_of}'"
    return f"""sc AS (SELECT * FROM stored_counts{cond}),
latest AS (SELECT sc.* FROM sc JOIN (SELECT batch_id, max(written_at) AS m FROM sc GROUP BY batch_id) x
           ON sc.batch_id = x.batch_id AND sc.written_at = x.m),
res AS (SELECT batch_id, corpus, word, sum(cnt) AS cnt, written_at FROM latest
        GROUP BY batch_id, corpus, word, written_at)"""


# --- resolve_stored_batches --------------------------------------------------------

def resolve_stored_batches(spark: SparkSession, tables_dir: str,
                           out_dir: str | None = None) -> DataFrame:
    """Keep each batch's latest write; report the superseded writes.

    The report (``batch_id, written_at, rows``) is written to
    ``<out_dir>/superseded``; the resolved rows are returned.
    """
    stored = inputs.stored_counts(spark, tables_dir)
    out = out_dir or run_dir(spark, "resolve_stored_batches")
    B.superseded_writes(stored).write.mode("overwrite").parquet(f"{out}/superseded")
    return B.resolve_batches(stored)


RESOLVE_STORED_BATCHES_SQL = f"""WITH {_latest_sql()}
SELECT batch_id, corpus, word, CAST(cnt AS BIGINT) AS cnt, {utc_ts('written_at')} AS written_at FROM res"""


# --- counts_as_of ---------------------------------------------------------------------

def counts_as_of(spark: SparkSession, tables_dir: str,
                 as_of: str = "2026-02-15T00:00:00Z") -> DataFrame:
    """Merged per-corpus word totals as they stood at ``as_of``."""
    stored = inputs.stored_counts(spark, tables_dir)
    return B.merged_counts(stored, instant(as_of)).select("corpus", "word", "cnt", "batches")


COUNTS_AS_OF_SQL = f"""WITH {_latest_sql('2026-02-15 00:00:00+00')}
SELECT corpus, word, CAST(sum(cnt) AS BIGINT) AS cnt, CAST(count(*) AS BIGINT) AS batches
FROM res GROUP BY corpus, word"""


# --- word_totals_upsert ---------------------------------------------------------------

def upsert_word_totals(spark: SparkSession, target_dir: str, incoming: DataFrame) -> DataFrame:
    """Merge stored count rows into the totals table kept under ``target_dir``.

    The table is a ledger of applied batch contributions, stored as Parquet
    partitioned by ``version``; each merge appends the next version and
    returns the totals of it. Earlier versions stay readable.
    """
    path = f"{target_dir}/ledger"
    try:
        existing = spark.read.parquet(path)
        current = existing.agg(F.max("version")).first()[0]
    except Exception as err:  # the first merge finds no table yet
        if "PATH_NOT_FOUND" not in str(err) and "UNABLE_TO_INFER_SCHEMA" not in str(err):
            raise
        existing, current = None, None
    ledger = None if current is None else existing.where(F.col("version") == current).drop(
        "version")
    merged = B.apply_batches(ledger, incoming)
    version = 0 if current is None else current + 1
    (merged.withColumn("version", F.lit(version)).write.mode("append")
     .partitionBy("version").parquet(path))
    stored = spark.read.parquet(path).where(F.col("version") == version).drop("version")
    return B.ledger_totals(stored)


def word_totals_upsert(spark: SparkSession, tables_dir: str,
                       target_dir: str | None = None) -> DataFrame:
    """Merge all stored batches into a totals table twice; the rerun changes nothing."""
    target = target_dir or run_dir(spark, "word_totals")
    stored = inputs.stored_counts(spark, tables_dir)
    upsert_word_totals(spark, target, stored)
    return upsert_word_totals(spark, target, stored).select(
        "corpus", "word", "cnt", "batches", "first_written", "last_written")


WORD_TOTALS_UPSERT_SQL = f"""WITH {_latest_sql()}
SELECT corpus, word, CAST(sum(cnt) AS BIGINT) AS cnt, CAST(count(DISTINCT batch_id) AS BIGINT) AS batches,
       {utc_ts('min(written_at)')} AS first_written, {utc_ts('max(written_at)')} AS last_written
FROM res GROUP BY corpus, word"""


# --- common_words_from_stored_counts --------------------------------------------------------

def stored_ranking(stored: DataFrame, stop_rows: DataFrame, a: int, b: int, stoplist: str,
                   k: int, as_of: str | None = None) -> DataFrame:
    """Top common words of ``a`` and ``b`` from stored counts (latest writes only)."""
    R.check_k(k)
    check_pair(a, b)
    resolved = B.resolve_batches(stored, None if as_of is None else instant(as_of))
    kept = remove_stopwords(resolved.select("corpus", "word", "cnt"),
                            stopword_set(stop_rows, stoplist))
    return R.top_k(C.common_words(kept, [a, b], weight="cnt"), k).select("pos", "cnt", "word")


def common_words_from_stored_counts(spark: SparkSession, tables_dir: str, a: int = 1, b: int = 2,
                                    stoplist: str = "core", k: int = 20,
                                    out_dir: str | None = None) -> DataFrame:
    """Rank common words from stored counts and write the ranking text file."""
    ranking = stored_ranking(inputs.stored_counts(spark, tables_dir),
                             inputs.stop_lines(spark, tables_dir), a, b, stoplist, k)
    out = out_dir or run_dir(spark, "common_words_from_stored_counts")
    write_ranking(ranking, f"{out}/ranking", mode="overwrite")
    return ranking


def _stored_ranking_sql(as_of: str | None, name: str) -> str:
    return f"""{_latest_sql(as_of).replace('sc AS', f'{name}_sc AS').replace('FROM sc', f'FROM {name}_sc')
            .replace('latest AS', f'{name}_latest AS').replace('FROM latest', f'FROM {name}_latest')
            .replace('res AS', f'{name}_res AS').replace('sc.', f'{name}_sc.')},
{name} AS (
  SELECT word, least(sum(cnt) FILTER (WHERE corpus = 1), sum(cnt) FILTER (WHERE corpus = 2)) AS cnt
  FROM {name}_res r WHERE corpus IN (1, 2) AND NOT EXISTS (SELECT 1 FROM stop s WHERE s.word = r.word)
  GROUP BY word
  HAVING count(*) FILTER (WHERE corpus = 1) > 0 AND count(*) FILTER (WHERE corpus = 2) > 0
  ORDER BY cnt DESC, word LIMIT 20)"""


COMMON_WORDS_FROM_STORED_COUNTS_SQL = f"""WITH {stop('core')}, {_stored_ranking_sql(None, 'rk')}
SELECT CAST(row_number() OVER (ORDER BY cnt DESC, word) AS INTEGER) AS pos, CAST(cnt AS BIGINT) AS cnt, word
FROM rk"""


# --- common_words_snapshot_diff ------------------------------------------------------------

def common_words_snapshot_diff(spark: SparkSession, tables_dir: str,
                               t1: str = "2026-02-01T00:00:00Z", t2: str = "2026-03-01T00:00:00Z",
                               a: int = 1, b: int = 2, stoplist: str = "core",
                               k: int = 20) -> DataFrame:
    """Which top common words entered, left, moved or stayed between two past times."""
    stored = inputs.stored_counts(spark, tables_dir)
    stop_rows = inputs.stop_lines(spark, tables_dir)
    r1 = stored_ranking(stored, stop_rows, a, b, stoplist, k, t1).select(
        "word", F.col("pos").alias("pos_1"), F.col("cnt").alias("cnt_1"))
    r2 = stored_ranking(stored, stop_rows, a, b, stoplist, k, t2).select(
        "word", F.col("pos").alias("pos_2"), F.col("cnt").alias("cnt_2"))
    both = r1.join(r2, "word", "full_outer")
    change = (F.when(F.col("pos_1").isNull(), "entered")
              .when(F.col("pos_2").isNull(), "left")
              .when(F.col("pos_1") != F.col("pos_2"), "moved")
              .otherwise("same"))
    return both.select("word", "pos_1", "cnt_1", "pos_2", "cnt_2", change.alias("change"))


COMMON_WORDS_SNAPSHOT_DIFF_SQL = f"""WITH {stop('core')},
{_stored_ranking_sql('2026-02-01 00:00:00+00', 'r1')},
{_stored_ranking_sql('2026-03-01 00:00:00+00', 'r2')},
p1 AS (SELECT word, row_number() OVER (ORDER BY cnt DESC, word) AS pos, cnt FROM r1),
p2 AS (SELECT word, row_number() OVER (ORDER BY cnt DESC, word) AS pos, cnt FROM r2)
SELECT coalesce(p1.word, p2.word) AS word, CAST(p1.pos AS INTEGER) AS pos_1, CAST(p1.cnt AS BIGINT) AS cnt_1,
       CAST(p2.pos AS INTEGER) AS pos_2, CAST(p2.cnt AS BIGINT) AS cnt_2,
       CASE WHEN p1.pos IS NULL THEN 'entered' WHEN p2.pos IS NULL THEN 'left'
            WHEN p1.pos <> p2.pos THEN 'moved' ELSE 'same' END AS change
FROM p1 FULL OUTER JOIN p2 ON p1.word = p2.word"""


# --- stored_counts_audit --------------------------------------------------------------

INT32_MAX = 2147483647


def stored_counts_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per batch: writes, latest write time and rows, older rows, status, counts beyond 32 bits."""
    stored = inputs.stored_counts(spark, tables_dir)
    per_write = stored.groupBy("batch_id", "written_at").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("cnt") > INT32_MAX).alias("big"))
    latest = stored.groupBy("batch_id").agg(F.max("written_at").alias("latest_written"))
    content = stored.select("batch_id", "written_at", "corpus", "word", "cnt").distinct()
    sizes = content.groupBy("batch_id", "written_at").agg(F.count(F.lit(1)).alias("n_set"))
    latest_content = content.join(
        latest.withColumnRenamed("latest_written", "written_at"), ["batch_id", "written_at"],
        "left_semi").drop("written_at")
    matches = (content.join(latest_content, ["batch_id", "corpus", "word", "cnt"])
               .groupBy("batch_id", "written_at").agg(F.count(F.lit(1)).alias("n_match")))
    w = (per_write.join(latest, "batch_id")
         .join(sizes, ["batch_id", "written_at"])
         .join(matches, ["batch_id", "written_at"], "left"))
    is_latest = F.col("written_at") == F.col("latest_written")
    # One row per write of the batch: a handful per batch, however large it is.
    latest_size = F.max(F.when(is_latest, F.col("n_set"))).over(Window.partitionBy("batch_id"))
    w = w.withColumn("_latest_size", latest_size)
    equal = ((F.col("n_set") == F.col("_latest_size"))
             & (F.coalesce(F.col("n_match"), F.lit(0)) == F.col("_latest_size")))
    per_batch = w.groupBy("batch_id", "latest_written").agg(
        F.count(F.lit(1)).cast("int").alias("writes"),
        F.sum(F.when(is_latest, F.col("rows")).otherwise(0)).alias("latest_rows"),
        F.sum(F.when(~is_latest, F.col("rows")).otherwise(0)).alias("older_rows"),
        F.bool_and(F.when(~is_latest, equal).otherwise(True)).alias("_all_equal"),
        F.sum(F.when(is_latest, F.col("big")).otherwise(0)).alias("big_counts"))
    status = (F.when(F.col("writes") == 1, "single")
              .when(F.col("_all_equal"), "repeated").otherwise("rewritten"))
    return per_batch.select("batch_id", "writes", "latest_written",
                            F.col("latest_rows").cast("long"), F.col("older_rows").cast("long"),
                            status.alias("status"), F.col("big_counts").cast("long"))


STORED_COUNTS_AUDIT_SQL = f"""WITH
pw AS (SELECT batch_id, written_at, count(*) AS rows, count(*) FILTER (WHERE cnt > 2147483647) AS big
       FROM stored_counts GROUP BY batch_id, written_at),
lt AS (SELECT batch_id, max(written_at) AS lw FROM stored_counts GROUP BY batch_id),
ct AS (SELECT DISTINCT batch_id, written_at, corpus, word, cnt FROM stored_counts),
eq AS (
  SELECT o.batch_id, o.written_at,
         (SELECT count(*) FROM ct x WHERE x.batch_id = o.batch_id AND x.written_at = o.written_at) AS n_o,
         (SELECT count(*) FROM ct x WHERE x.batch_id = o.batch_id AND x.written_at = l.lw) AS n_l,
         (SELECT count(*) FROM ct x JOIN ct y ON x.batch_id = y.batch_id AND x.corpus = y.corpus
            AND x.word = y.word AND x.cnt = y.cnt
          WHERE x.batch_id = o.batch_id AND x.written_at = o.written_at AND y.written_at = l.lw) AS n_m
  FROM pw o JOIN lt l USING (batch_id) WHERE o.written_at < l.lw)
SELECT pw.batch_id, CAST(count(*) AS INTEGER) AS writes, {utc_ts('lt.lw')} AS latest_written,
       CAST(sum(rows) FILTER (WHERE pw.written_at = lt.lw) AS BIGINT) AS latest_rows,
       CAST(coalesce(sum(rows) FILTER (WHERE pw.written_at < lt.lw), 0) AS BIGINT) AS older_rows,
       CASE WHEN count(*) = 1 THEN 'single'
            WHEN (SELECT bool_and(n_o = n_l AND n_m = n_l) FROM eq WHERE eq.batch_id = pw.batch_id)
              THEN 'repeated' ELSE 'rewritten' END AS status,
       CAST(sum(big) FILTER (WHERE pw.written_at = lt.lw) AS BIGINT) AS big_counts
FROM pw JOIN lt USING (batch_id) GROUP BY pw.batch_id, lt.lw"""
