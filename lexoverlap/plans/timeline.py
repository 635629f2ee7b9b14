"""Time-based jobs: per-day and sliding rankings, rising words, arrival and writing patterns.

Days and hours are UTC calendar units computed from epoch microseconds, so
results do not depend on the session time zone. Wherever a per-group
ordering would otherwise put a hot group (the archive file, a busy day) into
one task, the rows are first reduced to a summary whose size is bounded by
the time span: per-day histograms of delays in whole seconds, per-file
half-hour buckets.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lexoverlap.functions.text import token_count
from lexoverlap.functions.time import day_start, utc_day, utc_hour
from lexoverlap.operators import counts as C
from lexoverlap.operators import ranking as R
from lexoverlap.operators.lines import attach_corpus, unique_lines
from lexoverlap.operators.stopwords import remove_stopwords, stopword_set
from lexoverlap.operators.tokens import tokenize
from lexoverlap.plans import inputs
from lexoverlap.plans.common import check_pair, kept_tokens
from lexoverlap.plans.sql_parts import CLINES, LINES, TOK, stop, utc_day as sql_day, utc_ts
from lexoverlap.session import run_dir

MICROS = 1_000_000


# --- top_common_words_per_day -------------------------------------------------------

def top_common_words_per_day(spark: SparkSession, tables_dir: str, a: int = 1, b: int = 2,
                             stoplist: str = "core", k: int = 10) -> DataFrame:
    """Top common words of ``a`` and ``b`` for each UTC day of writing."""
    R.check_k(k)
    check_pair(a, b)
    kept = kept_tokens(inputs.lines(spark, tables_dir), inputs.files(spark, tables_dir),
                       inputs.stop_lines(spark, tables_dir), stoplist, [a, b],
                       keep=("written_at",))
    daily = kept.select("corpus", utc_day("written_at").alias("day"), "word")
    common = C.common_words(daily, [a, b], by=["day"])
    return R.top_k_per_group(common, ["day"], k).select("day", "pos", "cnt", "word")


TOP_COMMON_WORDS_PER_DAY_SQL = f"""WITH {LINES}, {CLINES}, {TOK}, {stop('core')},
common AS (
  SELECT {sql_day('written_at')} AS day, word,
         least(count(*) FILTER (WHERE corpus = 1), count(*) FILTER (WHERE corpus = 2)) AS cnt
  FROM tok WHERE corpus IN (1, 2) AND NOT EXISTS (SELECT 1 FROM stop s WHERE s.word = tok.word)
  GROUP BY 1, 2
  HAVING count(*) FILTER (WHERE corpus = 1) > 0 AND count(*) FILTER (WHERE corpus = 2) > 0)
SELECT day, CAST(row_number() OVER (PARTITION BY day ORDER BY cnt DESC, word) AS INTEGER) AS pos,
       CAST(cnt AS BIGINT) AS cnt, word
FROM common QUALIFY pos <= 10"""


# --- sliding_common_words -----------------------------------------------------------

WINDOW_DAYS = 7


def sliding_common_words(spark: SparkSession, tables_dir: str, a: int = 1, b: int = 2,
                         stoplist: str = "core", k: int = 10) -> DataFrame:
    """Top common words over seven-day windows ``[s, s + 7 days)`` sliding by one day.

    Tokens are first counted per day; each daily count row is then added to
    the seven windows that contain its day, so the expansion applies to
    aggregated rows rather than to every token.
    """
    R.check_k(k)
    check_pair(a, b)
    kept = kept_tokens(inputs.lines(spark, tables_dir), inputs.files(spark, tables_dir),
                       inputs.stop_lines(spark, tables_dir), stoplist, [a, b],
                       keep=("written_at",))
    daily = (kept.select("corpus", utc_day("written_at").alias("day"), "word")
             .groupBy("day", "corpus", "word").agg(F.count(F.lit(1)).alias("cnt")))
    starts = F.sequence(F.date_sub("day", WINDOW_DAYS - 1), F.col("day"))
    windowed = daily.select(F.explode(starts).alias("start_day"), "corpus", "word", "cnt")
    common = C.common_words(windowed, [a, b], by=["start_day"], weight="cnt")
    top = R.top_k_per_group(common, ["start_day"], k)
    return top.select(day_start("start_day").alias("window_start"), "pos", "cnt", "word")


SLIDING_COMMON_WORDS_SQL = f"""WITH {LINES}, {CLINES}, {TOK}, {stop('core')},
d AS (SELECT {sql_day('written_at')} AS day, corpus, word, count(*) AS cnt
      FROM tok WHERE corpus IN (1, 2) AND NOT EXISTS (SELECT 1 FROM stop s WHERE s.word = tok.word)
      GROUP BY 1, 2, 3),
w AS (SELECT CAST(day - CAST(i AS INTEGER) AS DATE) AS s, corpus, word, cnt FROM d, range(0, 7) r(i)),
common AS (
  SELECT s, word, least(sum(cnt) FILTER (WHERE corpus = 1), sum(cnt) FILTER (WHERE corpus = 2)) AS cnt
  FROM w GROUP BY s, word
  HAVING count(*) FILTER (WHERE corpus = 1) > 0 AND count(*) FILTER (WHERE corpus = 2) > 0)
SELECT CAST(s AS TIMESTAMP) AS window_start,
       CAST(row_number() OVER (PARTITION BY s ORDER BY cnt DESC, word) AS INTEGER) AS pos,
       CAST(cnt AS BIGINT) AS cnt, word
FROM common QUALIFY pos <= 10"""


# --- rising_words ----------------------------------------------------------------------

BASE_DAYS = 7


def rising_words(spark: SparkSession, tables_dir: str, stoplist: str = "core",
                 k: int = 10) -> DataFrame:
    """Each day's words that rose most above their mean count of the seven days before."""
    R.check_k(k)
    lines = unique_lines(inputs.lines(spark, tables_dir).select(
        "line_id", "text", "written_at", "ingested_at"))
    toks = tokenize(lines.select(utc_day("written_at").alias("day"), "text"), keep=["day"])
    kept = remove_stopwords(toks, stopword_set(inputs.stop_lines(spark, tables_dir), stoplist))
    daily = kept.groupBy("day", "word").agg(F.count(F.lit(1)).alias("cnt"))
    later = F.sequence(F.date_add("day", 1), F.date_add("day", BASE_DAYS))
    prior = (daily.select(F.explode(later).alias("day"), "word", F.col("cnt").alias("_c"))
             .groupBy("day", "word").agg(F.sum("_c").alias("_prior")))
    scored = (daily.join(prior, ["day", "word"], "left")
              .withColumn("_prior", F.coalesce("_prior", F.lit(0)))
              .withColumn("base", F.col("_prior") / F.lit(float(BASE_DAYS)))
              # One division of whole numbers, so that equal rises are equal doubles.
              .withColumn("rise", (BASE_DAYS * F.col("cnt") - F.col("_prior")) / F.lit(float(BASE_DAYS))))
    top = R.top_k_per_group(scored, ["day"], k, [F.desc("rise"), F.asc("word")])
    return top.select("day", "pos", "word", "cnt", "base", "rise")


RISING_WORDS_SQL = rf"""WITH {LINES}, {stop('core')},
t AS (SELECT {sql_day('written_at')} AS day, unnest(regexp_extract_all(text, '[^ \t\n\r\f]+')) AS word FROM lines),
d AS (SELECT day, word, count(*) AS cnt FROM t WHERE NOT EXISTS (SELECT 1 FROM stop s WHERE s.word = t.word)
      GROUP BY day, word),
p AS (SELECT CAST(day + CAST(i AS INTEGER) AS DATE) AS day, word, sum(cnt) AS prior FROM d, range(1, 8) r(i) GROUP BY 1, 2),
s AS (SELECT d.day, d.word, d.cnt, coalesce(p.prior, 0) AS prior FROM d
      LEFT JOIN p ON p.day = d.day AND p.word = d.word)
SELECT day, CAST(row_number() OVER (PARTITION BY day ORDER BY 7 * cnt - prior DESC, word) AS INTEGER) AS pos,
       word, CAST(cnt AS BIGINT) AS cnt, CAST(prior AS DOUBLE) / 7.0 AS base,
       CAST(7 * cnt - prior AS DOUBLE) / 7.0 AS rise
FROM s QUALIFY pos <= 10"""


# --- late_arrival_report ------------------------------------------------------------------

LATE_AFTER = 3600 * MICROS


def first_arrivals(line_rows: DataFrame) -> DataFrame:
    """``line_id, written_at, ingested_at`` of every line's first delivery."""
    return line_rows.groupBy("line_id").agg(
        F.min_by("written_at", F.struct("ingested_at", "file_id", "line_no", "written_at"))
        .alias("written_at"),
        F.min("ingested_at").alias("ingested_at"))


def late_arrival_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per UTC day of writing: lines, late lines, largest and lower-median delay in seconds.

    The median is read off a per-day histogram of delays in whole seconds,
    whose size is bounded by the longest delay, not by the number of lines.
    """
    arrivals = first_arrivals(inputs.lines(spark, tables_dir))
    delay = F.unix_micros("ingested_at") - F.unix_micros("written_at")
    per_line = arrivals.select(utc_day("written_at").alias("day"), delay.alias("delay"),
                               F.floor(delay / F.lit(MICROS)).alias("secs"))
    stats = per_line.groupBy("day").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(F.col("delay") > LATE_AFTER).alias("late_lines"),
        F.max("secs").alias("max_delay_seconds"))
    hist = per_line.groupBy("day", "secs").agg(F.count(F.lit(1)).alias("_n"))
    upto = Window.partitionBy("day").orderBy("secs").rowsBetween(Window.unboundedPreceding, 0)
    median = (hist.withColumn("_cum", F.sum("_n").over(upto))
              .join(stats.select("day", "lines"), "day")
              .where(F.col("_cum") >= F.ceil(F.col("lines") / 2))
              .groupBy("day").agg(F.min("secs").alias("median_delay_seconds")))
    return (stats.join(median, "day")
            .select("day", "lines", "late_lines", F.col("max_delay_seconds").cast("long"),
                    F.col("median_delay_seconds").cast("long")))


LATE_ARRIVAL_REPORT_SQL = f"""WITH {LINES},
d AS (SELECT {sql_day('written_at')} AS day, epoch_us(ingested_at) - epoch_us(written_at) AS delay FROM lines),
r AS (SELECT day, delay, row_number() OVER (PARTITION BY day ORDER BY delay) AS rn, count(*) OVER (PARTITION BY day) AS n
      FROM d)
SELECT day, CAST(count(*) AS BIGINT) AS lines, CAST(count(*) FILTER (WHERE delay > 3600000000) AS BIGINT) AS late_lines,
       CAST(floor(max(delay) / 1000000) AS BIGINT) AS max_delay_seconds,
       CAST(floor(max(delay) FILTER (WHERE rn = CAST(ceil(n / 2) AS BIGINT)) / 1000000) AS BIGINT)
         AS median_delay_seconds
FROM r GROUP BY day"""


# --- hourly_ingest_volume ---------------------------------------------------------------------

def hourly_ingest_volume(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per UTC hour of arrival: deliveries, new lines, redeliveries, tokens of new lines."""
    rows = inputs.lines(spark, tables_dir)
    deliveries = (rows.groupBy(utc_hour("ingested_at").alias("hour"))
                  .agg(F.count(F.lit(1)).alias("deliveries")))
    firsts = unique_lines(rows.select("line_id", "file_id", "line_no", "text", "written_at",
                                      "ingested_at"))
    new = (firsts.select(utc_hour("ingested_at").alias("hour"), token_count("text").alias("_t"))
           .groupBy("hour").agg(F.count(F.lit(1)).alias("new_lines"), F.sum("_t").alias("tokens")))
    out = deliveries.join(new, "hour", "left")
    new_lines = F.coalesce(F.col("new_lines"), F.lit(0)).cast("long")
    return out.select("hour", "deliveries", new_lines.alias("new_lines"),
                      (F.col("deliveries") - new_lines).alias("redeliveries"),
                      F.coalesce(F.col("tokens"), F.lit(0)).cast("long").alias("tokens"))


HOURLY_INGEST_VOLUME_SQL = rf"""WITH {LINES},
h AS (SELECT make_timestamp(epoch_us(ingested_at) - epoch_us(ingested_at) % 3600000000) AS hour, count(*) AS deliveries
      FROM corpus_lines GROUP BY 1),
n AS (SELECT make_timestamp(epoch_us(ingested_at) - epoch_us(ingested_at) % 3600000000) AS hour, count(*) AS new_lines,
             sum(coalesce(len(regexp_extract_all(text, '[^ \t\n\r\f]+')), 0)) AS tokens
      FROM lines GROUP BY 1)
SELECT h.hour, CAST(deliveries AS BIGINT) AS deliveries, CAST(coalesce(new_lines, 0) AS BIGINT) AS new_lines,
       CAST(deliveries - coalesce(new_lines, 0) AS BIGINT) AS redeliveries,
       CAST(coalesce(tokens, 0) AS BIGINT) AS tokens
FROM h LEFT JOIN n USING (hour)"""


# --- file_write_sessions ------------------------------------------------------------------------

SESSION_GAP = 30 * 60 * MICROS


def file_write_sessions(spark: SparkSession, tables_dir: str,
                        gap_micros: int = SESSION_GAP) -> DataFrame:
    """Split each file's writing into sessions separated by pauses longer than the gap.

    Lines are first summarised per file and gap-wide time bucket: two lines
    in one bucket are less than a gap apart, so a bucket never straddles a
    session boundary. Sessions are then found over the bucket summaries,
    at most one row per bucket of the time span for each file, so a file
    holding a large share of all lines is never ordered line by line in one
    task.
    """
    lines = unique_lines(inputs.lines(spark, tables_dir).select(
        "line_id", "file_id", "line_no", "written_at", "ingested_at"))
    return sessions_of(writing_buckets(lines, gap_micros), gap_micros)


def writing_buckets(lines: DataFrame, gap_micros: int = SESSION_GAP) -> DataFrame:
    """First and last writing and number of lines for each file and gap-wide time bucket."""
    bucket = F.floor(F.unix_micros("written_at") / F.lit(gap_micros)).alias("_b")
    return lines.groupBy("file_id", bucket).agg(
        F.min("written_at").alias("_first"), F.max("written_at").alias("_last"),
        F.count(F.lit(1)).alias("_lines"))


def sessions_of(buckets: DataFrame, gap_micros: int = SESSION_GAP) -> DataFrame:
    """The sessions that ``writing_buckets`` rows of whole files form."""
    by_file = Window.partitionBy("file_id").orderBy("_b")
    gap = F.unix_micros("_first") - F.unix_micros(F.lag("_last").over(by_file))
    starts = buckets.withColumn("_new", F.when(gap.isNull() | (gap > gap_micros), 1).otherwise(0))
    sessions = starts.withColumn(
        "_s", F.sum("_new").over(by_file.rowsBetween(Window.unboundedPreceding, 0)))
    return (sessions.groupBy("file_id", "_s")
            .agg(F.min("_first").alias("session_start"), F.max("_last").alias("session_end"),
                 F.sum("_lines").cast("long").alias("lines"))
            .select("file_id", "session_start", "session_end", "lines"))


FILE_WRITE_SESSIONS_SQL = f"""WITH {LINES},
g AS (SELECT file_id, written_at, CASE WHEN lag(written_at) OVER w IS NULL
        OR epoch_us(written_at) - epoch_us(lag(written_at) OVER w) > 1800000000 THEN 1 ELSE 0 END AS nw
      FROM lines WINDOW w AS (PARTITION BY file_id ORDER BY written_at)),
s AS (SELECT file_id, written_at, sum(nw) OVER (PARTITION BY file_id ORDER BY written_at
        ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS sid FROM g)
SELECT file_id, {utc_ts('min(written_at)')} AS session_start, {utc_ts('max(written_at)')} AS session_end,
       CAST(count(*) AS BIGINT) AS lines
FROM s GROUP BY file_id, sid"""


# --- daily_word_counts_late_cutoff ----------------------------------------------------------

CLOSE_AFTER_DAY_END = 48 * 3600 * MICROS
DAY = 24 * 3600 * MICROS


def on_time(line_rows: DataFrame) -> DataFrame:
    """Boolean column: the line arrived at most 48 hours after the end of its UTC day."""
    close = F.unix_micros(day_start(utc_day("written_at"))) + F.lit(DAY + CLOSE_AFTER_DAY_END)
    return F.unix_micros("ingested_at") <= close


def daily_word_counts_late_cutoff(spark: SparkSession, tables_dir: str,
                                  out_dir: str | None = None) -> DataFrame:
    """Word counts per UTC day and corpus over lines that arrived before their day closed.

    A day closes 48 hours after it ends; a line whose first delivery comes
    later is written to the ``too_late`` side table instead of being counted.
    ``lexoverlap.streaming.daily`` does the same while lines keep arriving.
    """
    firsts = unique_lines(inputs.lines(spark, tables_dir))
    flagged = firsts.withColumn("_on_time", on_time(firsts))
    out = out_dir or run_dir(spark, "daily_word_counts_late_cutoff")
    (flagged.where(~F.col("_on_time"))
     .select("line_id", "file_id", utc_day("written_at").alias("day"), "written_at", "ingested_at")
     .write.mode("overwrite").parquet(f"{out}/too_late"))
    counted = attach_corpus(flagged.where(F.col("_on_time")), inputs.files(spark, tables_dir))
    toks = tokenize(counted.select(utc_day("written_at").alias("day"), "corpus", "text"),
                    keep=["day", "corpus"])
    return toks.groupBy("day", "corpus", "word").agg(F.count(F.lit(1)).alias("cnt"))


DAILY_WORD_COUNTS_LATE_CUTOFF_SQL = f"""WITH {LINES}, {CLINES},
ot AS (SELECT * FROM clines WHERE epoch_us(ingested_at) <=
         epoch_us(CAST({sql_day('written_at')} AS TIMESTAMP)) + 259200000000),
t AS (SELECT {sql_day('written_at')} AS day, corpus,
             unnest(regexp_extract_all(text, '[^ \\t\\n\\r\\f]+')) AS word FROM ot)
SELECT day, corpus, word, CAST(count(*) AS BIGINT) AS cnt FROM t GROUP BY day, corpus, word"""
