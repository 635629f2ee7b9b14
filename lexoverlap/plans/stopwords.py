"""Stopword-list jobs: load lists, report their irregularities, suggest new entries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexoverlap.operators import ranking as R
from lexoverlap.operators.lines import unique_lines
from lexoverlap.operators.stopwords import remove_stopwords, stopword_entries, stopword_set
from lexoverlap.operators.tokens import tokenize
from lexoverlap.plans import inputs
from lexoverlap.plans.sql_parts import LINES, stop

ENTRIES_SQL = """entries AS (
  SELECT list_name, w AS word FROM (
    SELECT list_name, unnest(string_split(line, ',')) AS w FROM stopword_lines WHERE line IS NOT NULL)
  WHERE w <> '')"""


def load_stopwords(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per list and distinct entry, lines split at every comma."""
    return stopword_entries(inputs.stop_lines(spark, tables_dir)).select("list_name", "word")


LOAD_STOPWORDS_SQL = f"WITH {ENTRIES_SQL} SELECT DISTINCT list_name, word FROM entries"


def stopword_list_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per list: raw, null, empty and comma lines; entries, repeated, untrimmed, case variants."""
    rows = inputs.stop_lines(spark, tables_dir)
    per_list = rows.groupBy("list_name").agg(
        F.count(F.lit(1)).alias("raw_lines"),
        F.count_if(F.col("line").isNull()).alias("null_lines"),
        F.count_if(F.col("line").rlike("^,*\\z")).alias("empty_lines"),
        F.count_if(F.instr("line", ",") > 0).alias("comma_lines"))
    pieces = (rows.select("list_name", F.explode(F.split("line", ",", -1)).alias("word"))
              .where(F.col("word") != ""))
    per_entry = pieces.groupBy("list_name", "word").agg(F.count(F.lit(1)).alias("n"))
    lowered = per_entry.select("list_name", F.col("word").alias("lower_word"))
    variants = (per_entry.where(F.col("word") != F.lower("word"))
                .join(lowered, (per_entry.list_name == lowered.list_name)
                      & (F.lower(per_entry.word) == lowered.lower_word), "left_semi")
                .groupBy("list_name").agg(F.count(F.lit(1)).alias("case_variants")))
    per_entries = per_entry.groupBy("list_name").agg(
        F.count(F.lit(1)).alias("entries"),
        F.count_if(F.col("n") > 1).alias("repeated"),
        F.count_if(F.col("word").rlike("^[ \\t\\n\\r\\f]|[ \\t\\n\\r\\f]\\z")).alias("untrimmed"))
    out = per_list.join(per_entries, "list_name", "left").join(variants, "list_name", "left")
    zero = F.lit(0).cast("long")
    return out.select(
        "list_name", "raw_lines", "null_lines", "empty_lines", "comma_lines",
        *[F.coalesce(F.col(c), zero).cast("long").alias(c)
          for c in ("entries", "repeated", "untrimmed", "case_variants")])


STOPWORD_LIST_REPORT_SQL = rf"""WITH {ENTRIES_SQL},
pl AS (
  SELECT list_name, count(*) AS raw_lines, count(*) FILTER (WHERE line IS NULL) AS null_lines,
         count(*) FILTER (WHERE regexp_full_match(line, ',*')) AS empty_lines,
         count(*) FILTER (WHERE contains(line, ',')) AS comma_lines
  FROM stopword_lines GROUP BY list_name),
pe AS (SELECT list_name, word, count(*) AS n FROM entries GROUP BY list_name, word),
agg AS (
  SELECT list_name, count(*) AS entries, count(*) FILTER (WHERE n > 1) AS repeated,
         count(*) FILTER (WHERE regexp_matches(word, '^[ \t\n\r\f]|[ \t\n\r\f]$')) AS untrimmed,
         count(*) FILTER (WHERE word <> lower(word) AND EXISTS (
           SELECT 1 FROM pe p2 WHERE p2.list_name = pe.list_name AND p2.word = lower(pe.word)))
           AS case_variants
  FROM pe GROUP BY list_name)
SELECT pl.list_name, CAST(raw_lines AS BIGINT) AS raw_lines, CAST(null_lines AS BIGINT) AS null_lines,
       CAST(empty_lines AS BIGINT) AS empty_lines, CAST(comma_lines AS BIGINT) AS comma_lines,
       CAST(coalesce(entries, 0) AS BIGINT) AS entries, CAST(coalesce(repeated, 0) AS BIGINT) AS repeated,
       CAST(coalesce(untrimmed, 0) AS BIGINT) AS untrimmed,
       CAST(coalesce(case_variants, 0) AS BIGINT) AS case_variants
FROM pl LEFT JOIN agg USING (list_name)"""


def stopword_candidates(spark: SparkSession, tables_dir: str, stoplist: str = "core",
                        k: int = 50) -> DataFrame:
    """Words spread over the most files that the list does not remove yet."""
    R.check_k(k)
    known = inputs.files(spark, tables_dir).select("file_id")
    lines = unique_lines(inputs.lines(spark, tables_dir).select(
        "line_id", "file_id", "text", "ingested_at")).join(known, "file_id")
    toks = tokenize(lines, keep=["file_id"])
    kept = remove_stopwords(toks, stopword_set(inputs.stop_lines(spark, tables_dir), stoplist))
    per_file = kept.groupBy("word", "file_id").agg(F.count(F.lit(1)).alias("_n"))
    per_word = per_file.groupBy("word").agg(F.count(F.lit(1)).alias("files"),
                                           F.sum("_n").alias("cnt"))
    order = [F.desc("files"), F.desc("cnt"), F.asc("word")]
    return R.top_k(per_word, k, order).select("pos", "word", "files", "cnt")


STOPWORD_CANDIDATES_SQL = rf"""WITH {LINES}, {stop('core')},
tok AS (SELECT l.file_id, unnest(regexp_extract_all(l.text, '[^ \t\n\r\f]+')) AS word
        FROM lines l WHERE EXISTS (SELECT 1 FROM corpus_files f WHERE f.file_id = l.file_id)),
w AS (SELECT word, count(DISTINCT file_id) AS files, count(*) AS cnt FROM tok
      WHERE NOT EXISTS (SELECT 1 FROM stop s WHERE s.word = tok.word) GROUP BY word)
SELECT CAST(row_number() OVER (ORDER BY files DESC, cnt DESC, word) AS INTEGER) AS pos, word,
       CAST(files AS BIGINT) AS files, CAST(cnt AS BIGINT) AS cnt
FROM w QUALIFY pos <= 50"""
