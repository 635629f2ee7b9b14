"""File-level jobs: the inverted index, characteristic words, word sources."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexoverlap.functions.text import tokens
from lexoverlap.operators import counts as C
from lexoverlap.operators import ranking as R
from lexoverlap.operators.lines import unique_lines
from lexoverlap.operators.tokens import tokenize
from lexoverlap.plans import inputs
from lexoverlap.plans.common import check_pair, kept_tokens
from lexoverlap.plans.sql_parts import CLINES, LINES, TOK, stop
from lexoverlap.session import run_dir


def file_word_counts(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Build the inverted index ``word, file_id, cnt, lines`` and store it ordered by word.

    The index is range-partitioned and sorted by word and file before writing,
    so each Parquet file and row group covers a narrow range and a lookup of
    one word reads only the row groups whose statistics contain it. A common
    word's files spread over several ranges. A line gives one mark for each
    occurrence and one for each distinct word, so one shuffle counts both.
    """
    lines = unique_lines(inputs.lines(spark, tables_dir).select(
        "line_id", "file_id", "text", "ingested_at"))
    words = tokens("text")
    marks = F.concat(
        F.transform(words, lambda w: F.struct(w.alias("word"), F.lit(1).alias("_n"), F.lit(0).alias("_line"))),
        F.transform(F.array_distinct(words), lambda w: F.struct(w.alias("word"), F.lit(0).alias("_n"), F.lit(1).alias("_line"))))
    index = (lines.select("file_id", F.inline(marks)).groupBy("word", "file_id")
             .agg(F.sum("_n").alias("cnt"), F.sum("_line").alias("lines")))
    out = f"{out_dir or run_dir(spark, 'file_word_counts')}/index"
    (index.repartitionByRange("word", "file_id").sortWithinPartitions("word", "file_id")
     .write.mode("overwrite").parquet(out))
    return spark.read.parquet(out).select("word", "file_id", "cnt", "lines")


FILE_WORD_COUNTS_SQL = rf"""WITH {LINES},
tok AS (SELECT file_id, line_id, unnest(regexp_extract_all(text, '[^ \t\n\r\f]+')) AS word FROM lines)
SELECT word, file_id, CAST(count(*) AS BIGINT) AS cnt, CAST(count(DISTINCT line_id) AS BIGINT) AS lines
FROM tok GROUP BY word, file_id"""


def tfidf_top_terms(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """The k words of each file with the highest ``tf * ln(N / df)``."""
    R.check_k(k)
    known = inputs.files(spark, tables_dir).select("file_id")
    lines = unique_lines(inputs.lines(spark, tables_dir).select(
        "line_id", "file_id", "text", "ingested_at")).join(known, "file_id")
    tf = tokenize(lines, keep=["file_id"]).groupBy("file_id", "word").agg(
        F.count(F.lit(1)).alias("tf"))
    n_files = tf.select("file_id").distinct().agg(F.count(F.lit(1)).cast("double").alias("_files"))
    df = tf.groupBy("word").agg(F.count(F.lit(1)).alias("df"))
    # The number of files is one row, so this join only adds a column.
    scored = tf.join(df, "word").crossJoin(F.broadcast(n_files)).withColumn(
        "score", F.col("tf") * F.log(F.col("_files") / F.col("df")))
    order = [F.desc("score"), F.asc("word")]
    return R.top_k_per_group(scored, ["file_id"], k, order).select(
        "file_id", "pos", "word", "tf", "df", "score")


TFIDF_TOP_TERMS_SQL = rf"""WITH {LINES},
tok AS (SELECT l.file_id, unnest(regexp_extract_all(l.text, '[^ \t\n\r\f]+')) AS word
        FROM lines l WHERE EXISTS (SELECT 1 FROM corpus_files f WHERE f.file_id = l.file_id)),
tf AS (SELECT file_id, word, count(*) AS tf FROM tok GROUP BY file_id, word),
n AS (SELECT count(DISTINCT file_id) AS n FROM tf),
df AS (SELECT word, count(*) AS df FROM tf GROUP BY word),
s AS (SELECT tf.file_id, tf.word, tf.tf, df.df, tf.tf * ln(CAST(n.n AS DOUBLE) / df.df) AS score
      FROM tf JOIN df USING (word) JOIN n ON true)
SELECT file_id, CAST(row_number() OVER (PARTITION BY file_id ORDER BY score DESC, word) AS INTEGER) AS pos,
       word, CAST(tf AS BIGINT) AS tf, CAST(df AS BIGINT) AS df, score
FROM s QUALIFY pos <= 10"""


def top_word_sources(spark: SparkSession, tables_dir: str, a: int = 1, b: int = 2,
                     stoplist: str = "core", k: int = 20, m: int = 3) -> DataFrame:
    """For each top common word, the m files of each corpus holding most of its occurrences.

    Counts are taken once per corpus, file and word; the ranking and the
    per-file breakdown both read that table, and the k top words reach the
    file counts as a broadcast of k rows.
    """
    R.check_k(k)
    R.check_k(m)
    check_pair(a, b)
    kept = kept_tokens(inputs.lines(spark, tables_dir), inputs.files(spark, tables_dir),
                       inputs.stop_lines(spark, tables_dir), stoplist, [a, b], keep=("file_id",))
    per_file = C.word_count(kept, by=["file_id"])
    top = R.top_k(C.common_words(per_file, [a, b], weight="cnt"), k).select("word")
    sources = per_file.join(F.broadcast(top), "word")
    order = [F.desc("cnt"), F.asc("file_id")]
    ranked = R.top_k_per_group(sources, ["word", "corpus"], m, order, pos="rank_in_corpus")
    return ranked.select("word", "corpus", "rank_in_corpus", "file_id", "cnt")


TOP_WORD_SOURCES_SQL = rf"""WITH {LINES}, {CLINES}, {TOK}, {stop('core')},
kept AS (SELECT * FROM tok WHERE corpus IN (1, 2) AND NOT EXISTS (SELECT 1 FROM stop s WHERE s.word = tok.word)),
common AS (
  SELECT word, least(count(*) FILTER (WHERE corpus = 1), count(*) FILTER (WHERE corpus = 2)) AS cnt
  FROM kept GROUP BY word
  HAVING count(*) FILTER (WHERE corpus = 1) > 0 AND count(*) FILTER (WHERE corpus = 2) > 0),
top AS (SELECT word FROM common ORDER BY cnt DESC, word LIMIT 20),
pf AS (SELECT word, corpus, file_id, count(*) AS cnt FROM kept WHERE word IN (SELECT word FROM top)
       GROUP BY word, corpus, file_id)
SELECT word, corpus,
       CAST(row_number() OVER (PARTITION BY word, corpus ORDER BY cnt DESC, file_id) AS INTEGER) AS rank_in_corpus,
       file_id, CAST(cnt AS BIGINT) AS cnt
FROM pf QUALIFY rank_in_corpus <= 3"""
