"""Line-level jobs: tokenising, cleaning and auditing the delivered lines.

``corpus_lines`` is delivered at least once, so every job first keeps each
``line_id`` once (the first delivery) unless it audits the deliveries
themselves. Files are hot keys (one archive file receives a tenth of all
lines), so per-file results are built with partial aggregation rather than
per-file windows over raw lines.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexoverlap.functions.text import has_token, token_count, tokens
from lexoverlap.operators.lines import (
    classify_lines,
    counted_lines,
    first_deliveries,
    unique_lines,
)
from lexoverlap.operators.tokens import tokenize
from lexoverlap.plans import inputs
from lexoverlap.plans.sql_parts import CLINES, LINES, TOK, utc_ts
from lexoverlap.session import run_dir

TOKEN_SQL = r"regexp_extract_all(text, '[^ \t\n\r\f]+')"


# --- tokenize_lines ------------------------------------------------------------

def tokenize_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per token occurrence of every distinct line: ``line_id, tok_pos, word``."""
    lines = unique_lines(inputs.lines(spark, tables_dir).select("line_id", "text", "ingested_at"))
    return tokenize(lines, keep=["line_id"], with_pos=True)


TOKENIZE_LINES_SQL = rf"""WITH {LINES}
SELECT line_id, CAST(p AS INTEGER) AS tok_pos, t[p] AS word
FROM (SELECT line_id, {TOKEN_SQL} AS t FROM lines),
     LATERAL (SELECT unnest(range(1, len(t) + 1)) AS p)"""


# --- clean_lines -----------------------------------------------------------------

CLEAN_COLUMNS = ["line_id", "file_id", "corpus", "lang", "line_no", "text", "written_at",
                 "ingested_at"]


def clean_lines_of(line_rows: DataFrame, file_rows: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``(clean, quarantine)``: countable first deliveries, and the others with a reason."""
    classified = classify_lines(line_rows, file_rows)
    clean = classified.where(F.col("reason").isNull()).select(*CLEAN_COLUMNS)
    quarantine = classified.where(F.col("reason").isNotNull()).select("line_id", "file_id",
                                                                      "reason")
    return clean, quarantine


def clean_lines(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Validate lines: drop redelivered copies, attach corpus and language, quarantine the rest.

    Writes ``clean`` and ``quarantine`` tables under ``out_dir`` (a fresh
    folder in the shared work folder when not given) and returns the clean
    table as written.
    """
    out = out_dir or run_dir(spark, "clean_lines")
    clean, quarantine = clean_lines_of(inputs.lines(spark, tables_dir),
                                       inputs.files(spark, tables_dir))
    clean.write.mode("overwrite").parquet(f"{out}/clean")
    quarantine.write.mode("overwrite").parquet(f"{out}/quarantine")
    return spark.read.parquet(f"{out}/clean").select(*CLEAN_COLUMNS)


CLEAN_LINES_SQL = rf"""WITH {LINES}
SELECT l.line_id, l.file_id, f.corpus, f.lang, l.line_no, l.text,
       {utc_ts('l.written_at')} AS written_at, {utc_ts('l.ingested_at')} AS ingested_at
FROM lines l JOIN corpus_files f USING (file_id)
WHERE f.corpus IS NOT NULL AND regexp_matches(l.text, '[^ \t\n\r\f]')"""


# --- vocabulary_stats -------------------------------------------------------------

def vocabulary_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Size of each corpus: files, lines, empty lines, tokens, distinct words, longest token."""
    lines = counted_lines(inputs.lines(spark, tables_dir), inputs.files(spark, tables_dir))
    per_line = lines.select(
        "corpus", "file_id", token_count("text").alias("n_tok"),
        F.coalesce(F.array_max(F.transform(tokens("text"), lambda t: F.length(t))), F.lit(0))
        .alias("longest"))
    per_file = per_line.groupBy("corpus", "file_id").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(F.col("n_tok") == 0).alias("empty_lines"),
        F.sum("n_tok").alias("tokens"),
        F.max("longest").alias("longest"))
    per_corpus = per_file.groupBy("corpus").agg(
        F.count(F.lit(1)).alias("files"),
        F.sum("lines").alias("lines"),
        F.sum("empty_lines").alias("empty_lines"),
        F.sum("tokens").alias("tokens"),
        F.max("longest").cast("int").alias("max_token_chars"))
    words = (tokenize(lines, keep=["corpus"]).select("corpus", "word").distinct()
             .groupBy("corpus").agg(F.count(F.lit(1)).alias("distinct_words")))
    out = per_corpus.join(words, "corpus", "left")
    return out.select(
        "corpus", F.col("files").cast("long"), F.col("lines").cast("long"),
        F.col("empty_lines").cast("long"), F.col("tokens").cast("long"),
        F.coalesce(F.col("distinct_words"), F.lit(0)).cast("long").alias("distinct_words"),
        "max_token_chars")


VOCABULARY_STATS_SQL = rf"""WITH {LINES}, {CLINES},
pl AS (SELECT corpus, file_id, line_id, {TOKEN_SQL} AS t FROM clines),
w AS (SELECT corpus, unnest(t) AS word FROM pl)
SELECT corpus, CAST(count(DISTINCT file_id) AS BIGINT) AS files, CAST(count(*) AS BIGINT) AS lines,
       CAST(count(*) FILTER (WHERE len(t) = 0 OR t IS NULL) AS BIGINT) AS empty_lines,
       CAST(sum(coalesce(len(t), 0)) AS BIGINT) AS tokens,
       CAST((SELECT count(DISTINCT word) FROM w WHERE w.corpus = pl.corpus) AS BIGINT) AS distinct_words,
       CAST(coalesce(max((SELECT max(length(x)) FROM unnest(t) AS u(x))), 0) AS INTEGER) AS max_token_chars
FROM pl GROUP BY corpus"""


# --- duplicate_line_numbers -------------------------------------------------------

def duplicate_line_numbers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Positions of a file claimed by two or more distinct line_ids."""
    lines = unique_lines(inputs.lines(spark, tables_dir))
    per_pos = lines.groupBy("file_id", "line_no").agg(
        F.count(F.lit(1)).alias("line_ids"),
        F.count_distinct(F.coalesce(F.col("text"), F.lit(None))).alias("_texts"),
        F.count_if(F.col("text").isNull()).alias("_nulls"))
    same = ((F.col("_texts") + F.when(F.col("_nulls") > 0, 1).otherwise(0)) == 1)
    return (per_pos.where(F.col("line_ids") >= 2)
            .select("file_id", "line_no", "line_ids", same.alias("same_text")))


DUPLICATE_LINE_NUMBERS_SQL = rf"""WITH {LINES}
SELECT file_id, line_no, CAST(count(*) AS BIGINT) AS line_ids,
       count(DISTINCT coalesce(text, chr(0) || 'null')) = 1 AS same_text
FROM lines GROUP BY file_id, line_no HAVING count(*) >= 2"""


# --- file_line_gaps -----------------------------------------------------------------

def file_line_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per file: first and last line number, positions held and positions missing."""
    lines = unique_lines(inputs.lines(spark, tables_dir).select(
        "line_id", "file_id", "line_no", "ingested_at"))
    per_pos = lines.select("file_id", "line_no").distinct()
    per_file = per_pos.groupBy("file_id").agg(
        F.min("line_no").alias("first_no"), F.max("line_no").alias("last_no"),
        F.count(F.lit(1)).alias("positions"))
    missing = F.col("last_no") - F.col("first_no") + 1 - F.col("positions")
    return per_file.select("file_id", "first_no", "last_no", "positions",
                           missing.cast("long").alias("missing"))


FILE_LINE_GAPS_SQL = rf"""WITH {LINES}
SELECT file_id, min(line_no) AS first_no, max(line_no) AS last_no,
       CAST(count(DISTINCT line_no) AS BIGINT) AS positions,
       CAST(max(line_no) - min(line_no) + 1 - count(DISTINCT line_no) AS BIGINT) AS missing
FROM lines GROUP BY file_id"""


# --- line_quality_report -------------------------------------------------------------

LONG_TOKEN_CHARS = 1000


def line_quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per file: null, blank, tab/CR, odd-space and oversized-token lines, most tokens in a line."""
    lines = unique_lines(inputs.lines(spark, tables_dir).select(
        "line_id", "file_id", "text", "ingested_at"))
    toks = tokens("text")
    per_line = lines.select(
        "file_id",
        F.col("text").isNull().alias("is_null"),
        (F.col("text").isNotNull() & ~has_token("text")).alias("is_blank"),
        F.coalesce(F.col("text").rlike("[\\t\\r\\f]"), F.lit(False)).alias("tab_cr"),
        F.coalesce(F.col("text").rlike("[\\u000B\\u00A0]"), F.lit(False)).alias("odd"),
        F.coalesce(F.exists(toks, lambda t: F.length(t) > LONG_TOKEN_CHARS), F.lit(False))
        .alias("long_tok"),
        token_count("text").alias("n_tok"))
    return per_line.groupBy("file_id").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if("is_null").alias("null_text"),
        F.count_if("is_blank").alias("blank_text"),
        F.count_if("tab_cr").alias("tab_or_cr"),
        F.count_if("odd").alias("odd_space"),
        F.count_if("long_tok").alias("long_token_lines"),
        F.max("n_tok").cast("int").alias("max_tokens"))


LINE_QUALITY_REPORT_SQL = rf"""WITH {LINES},
pl AS (SELECT file_id, text, {TOKEN_SQL} AS t FROM lines)
SELECT file_id, CAST(count(*) AS BIGINT) AS lines,
       CAST(count(*) FILTER (WHERE text IS NULL) AS BIGINT) AS null_text,
       CAST(count(*) FILTER (WHERE text IS NOT NULL AND len(t) = 0) AS BIGINT) AS blank_text,
       CAST(count(*) FILTER (WHERE regexp_matches(text, '[\t\r\f]')) AS BIGINT) AS tab_or_cr,
       CAST(count(*) FILTER (WHERE regexp_matches(text, '[\x0B\xA0]')) AS BIGINT) AS odd_space,
       CAST(count(*) FILTER (WHERE list_max(list_transform(t, lambda x: length(x))) > 1000) AS BIGINT)
         AS long_token_lines,
       CAST(max(coalesce(len(t), 0)) AS INTEGER) AS max_tokens
FROM pl GROUP BY file_id"""


# --- orphan_lines ------------------------------------------------------------------

def orphan_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct lines whose file is missing from the manifest."""
    lines = first_deliveries(inputs.lines(spark, tables_dir))
    known = inputs.files(spark, tables_dir).select("file_id")
    orphans = lines.join(known, "file_id", "left_anti")
    return orphans.select("line_id", "file_id", "line_no", "text", "written_at",
                          F.col("ingested_at").alias("first_ingested"),
                          F.col("copies").cast("long").alias("copies"))


ORPHAN_LINES_SQL = rf"""WITH {LINES},
c AS (SELECT line_id, count(*) AS copies, min(ingested_at) AS first_ingested FROM corpus_lines GROUP BY line_id)
SELECT l.line_id, l.file_id, l.line_no, l.text, {utc_ts('l.written_at')} AS written_at,
       {utc_ts('c.first_ingested')} AS first_ingested, CAST(c.copies AS BIGINT) AS copies
FROM lines l JOIN c USING (line_id)
WHERE NOT EXISTS (SELECT 1 FROM corpus_files f WHERE f.file_id = l.file_id)"""


# --- long_tokens ---------------------------------------------------------------------

def long_tokens(spark: SparkSession, tables_dir: str, limit: int = LONG_TOKEN_CHARS) -> DataFrame:
    """Token occurrences longer than ``limit`` characters, with their size in characters and bytes."""
    lines = unique_lines(inputs.lines(spark, tables_dir).select(
        "line_id", "file_id", "text", "ingested_at"))
    # A line can only hold such a token if it is longer than the limit.
    lines = lines.where(F.length("text") > limit)
    toks = tokenize(lines, keep=["line_id", "file_id"], with_pos=True)
    return (toks.where(F.length("word") > limit)
            .select("line_id", "file_id", "tok_pos",
                    F.length("word").cast("int").alias("chars"),
                    F.octet_length("word").cast("int").alias("utf8_bytes")))


LONG_TOKENS_SQL = rf"""WITH {LINES},
t AS (SELECT line_id, file_id, {TOKEN_SQL} AS t FROM lines),
p AS (SELECT line_id, file_id, CAST(i AS INTEGER) AS tok_pos, t[i] AS w
      FROM t, LATERAL (SELECT unnest(range(1, len(t) + 1)) AS i))
SELECT line_id, file_id, tok_pos, CAST(length(w) AS INTEGER) AS chars,
       CAST(octet_length(encode(w)) AS INTEGER) AS utf8_bytes
FROM p WHERE length(w) > 1000"""


# --- repeated_line_texts ------------------------------------------------------------------

def repeated_line_texts(spark: SparkSession, tables_dir: str, m: int = 3) -> DataFrame:
    """Line texts found in at least ``m`` distinct files, such as boilerplate."""
    lines = unique_lines(inputs.lines(spark, tables_dir).select(
        "line_id", "file_id", "text", "ingested_at")).where(has_token("text"))
    per_file = lines.groupBy("text", "file_id").agg(F.count(F.lit(1)).alias("_lines"))
    per_text = per_file.groupBy("text").agg(F.count(F.lit(1)).alias("files"),
                                           F.sum("_lines").alias("lines"))
    return per_text.where(F.col("files") >= m).select(
        "text", F.col("files").cast("long"), F.col("lines").cast("long"))


REPEATED_LINE_TEXTS_SQL = rf"""WITH {LINES}
SELECT text, CAST(count(DISTINCT file_id) AS BIGINT) AS files, CAST(count(*) AS BIGINT) AS lines
FROM lines WHERE regexp_matches(text, '[^ \t\n\r\f]')
GROUP BY text HAVING count(DISTINCT file_id) >= 3"""


# --- duplicate_deliveries -----------------------------------------------------------------

def duplicate_deliveries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines delivered more than once: copies, first and last arrival, whether copies agree."""
    rows = inputs.lines(spark, tables_dir)
    content = F.struct("file_id", "line_no", F.sha2(F.coalesce(F.col("text"), F.lit("")), 256),
                       F.col("text").isNull(), "written_at")
    per_line = rows.groupBy("line_id").agg(
        F.count(F.lit(1)).alias("copies"),
        F.min("ingested_at").alias("first_ingested"),
        F.max("ingested_at").alias("last_ingested"),
        F.count_distinct(F.xxhash64(content)).alias("_variants"))
    return (per_line.where(F.col("copies") >= 2)
            .select("line_id", F.col("copies").cast("long"), "first_ingested", "last_ingested",
                    (F.col("_variants") == 1).alias("same_content")))


DUPLICATE_DELIVERIES_SQL = rf"""SELECT line_id, CAST(count(*) AS BIGINT) AS copies,
       {utc_ts('min(ingested_at)')} AS first_ingested, {utc_ts('max(ingested_at)')} AS last_ingested,
       count(DISTINCT (file_id, line_no, coalesce(text, chr(0) || 'null'), written_at)) = 1 AS same_content
FROM corpus_lines GROUP BY line_id HAVING count(*) >= 2"""


# --- word_concordance -------------------------------------------------------------------

def word_concordance(spark: SparkSession, tables_dir: str, word: str = "marush") -> DataFrame:
    """Every occurrence of ``word`` with the tokens just before and after it in its line."""
    lines = unique_lines(inputs.lines(spark, tables_dir).select(
        "line_id", "file_id", "text", "ingested_at"))
    # Cheap substring test first: only lines containing the word are tokenised.
    hits = lines.where(F.instr("text", word) > 0).select(
        "line_id", "file_id", tokens("text").alias("toks"))
    pos = hits.select("line_id", "file_id", "toks",
                      F.posexplode("toks").alias("_i", "_w")).where(F.col("_w") == word)
    n = F.size("toks")
    return pos.select(
        "line_id", "file_id", (F.col("_i") + 1).cast("int").alias("tok_pos"),
        F.when(F.col("_i") > 0, F.element_at("toks", F.col("_i"))).alias("prev_word"),
        F.when(F.col("_i") + 2 <= n, F.element_at("toks", (F.col("_i") + 2).cast("int")))
        .alias("next_word"))


WORD_CONCORDANCE_SQL = rf"""WITH {LINES},
t AS (SELECT line_id, file_id, {TOKEN_SQL} AS t FROM lines),
p AS (SELECT line_id, file_id, i, t FROM t, LATERAL (SELECT unnest(range(1, len(t) + 1)) AS i))
SELECT line_id, file_id, CAST(i AS INTEGER) AS tok_pos,
       CASE WHEN i > 1 THEN t[i - 1] END AS prev_word,
       CASE WHEN i < len(t) THEN t[i + 1] END AS next_word
FROM p WHERE t[i] = 'marush'"""
