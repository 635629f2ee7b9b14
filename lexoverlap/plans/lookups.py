"""Jobs that store counts once and answer many questions from them: spans of days, words by pattern, files by their words."""

from __future__ import annotations

import datetime as dt
import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexoverlap.functions.text import TOKEN_PATTERN
from lexoverlap.functions.time import utc_day
from lexoverlap.operators.lines import unique_lines
from lexoverlap.operators.tokens import tokenize
from lexoverlap.plans import inputs
from lexoverlap.plans.similarity import manifest_tokens
from lexoverlap.plans.sql_parts import CLINES, LINES, utc_day as sql_day
from lexoverlap.session import run_dir
from lexoverlap.sources.day_summaries import read_spans, write_day_summaries
from lexoverlap.sources.file_index import search_file_index, write_file_index
from lexoverlap.sources.word_index import search_words, write_word_index

SPANS = (("2026-01-01", "2026-03-31"), ("2026-01-09", "2026-02-19"), ("2026-02-14", "2026-02-14"), ("2026-02-20", "2026-03-08"))
PATTERNS = ("ka*", "*tor", "?lo", "*qui*lin*", "(*)", "*.?", "%*")
QUERIES = ("ush", "sen lomi", "Tor velka 1.5", "quilo ka ka")


def word_counts_for_spans(spark: SparkSession, tables_dir: str, spans: tuple[tuple[str, str], ...] = SPANS) -> DataFrame:
    """``from_day, to_day, corpus, word, cnt`` for each span of UTC days, both ends included, from stored summaries."""
    tokens = inputs.corpus_tokens(inputs.lines(spark, tables_dir), inputs.files(spark, tables_dir), keep=("written_at",))
    path = run_dir(spark, "day-summaries")
    write_day_summaries(tokens.groupBy("corpus", utc_day("written_at").alias("day"), "word").agg(F.count(F.lit(1)).alias("cnt")).where("day is not null"), path)
    return read_spans(spark, path, [(dt.date.fromisoformat(a), dt.date.fromisoformat(b)) for a, b in spans])


WORD_COUNTS_FOR_SPANS_SQL = rf"""WITH {LINES}, {CLINES},
t AS (SELECT corpus, {sql_day('written_at')} AS day, unnest(regexp_extract_all(text, '[^ \t\n\r\f]+')) AS word FROM clines),
s(from_day, to_day) AS (VALUES {', '.join(f"(DATE '{a}', DATE '{b}')" for a, b in SPANS)})
SELECT from_day, to_day, corpus, word, count(*) AS cnt FROM s JOIN t ON day BETWEEN from_day AND to_day GROUP BY ALL"""


def word_pattern_search(spark: SparkSession, tables_dir: str, patterns: tuple[str, ...] = PATTERNS) -> DataFrame:
    """``pattern, word, cnt`` of the words of all lines that fit a pattern with ``*`` and ``?``, from a stored word index."""
    lines = unique_lines(inputs.lines(spark, tables_dir).select("line_id", "text", "ingested_at"))
    path = run_dir(spark, "word-index")
    write_word_index(tokenize(lines.select("text"), keep=[]).groupBy("word").agg(F.count(F.lit(1)).alias("cnt")), path)
    return search_words(spark, path, list(patterns))


WORD_PATTERN_SEARCH_SQL = rf"""WITH {LINES},
t AS (SELECT unnest(regexp_extract_all(text, '[^ \t\n\r\f]+')) AS word FROM lines),
p(pattern) AS (VALUES {', '.join(f"('{p}')" for p in PATTERNS)})
SELECT pattern, word, count(*) AS cnt
FROM t JOIN p ON word LIKE replace(replace(replace(replace(pattern, '%', '!%'), '_', '!_'), '*', '%'), '?', '_') ESCAPE '!' GROUP BY ALL"""


def search_files(spark: SparkSession, tables_dir: str, queries: tuple[str, ...] = QUERIES, k: int = 10) -> DataFrame:
    """``query, pos, file_id, score``: the files most relevant to the words of each query (BM25), from a stored index of all files."""
    path = run_dir(spark, "file-index")
    write_file_index(manifest_tokens(spark, tables_dir), path)
    return search_file_index(spark, path, {q: re.findall(TOKEN_PATTERN, q) for q in queries}, k)


SEARCH_FILES_SQL = rf"""WITH {LINES},
t AS (SELECT file_id, unnest(regexp_extract_all(text, '[^ \t\n\r\f]+')) AS word FROM lines WHERE file_id IN (SELECT file_id FROM corpus_files)),
c AS (SELECT file_id, word, count(*)::DOUBLE AS f FROM t GROUP BY ALL),
len AS (SELECT file_id, sum(f) AS len FROM c GROUP BY ALL),
size AS (SELECT count(*) AS n, avg(len) AS mean FROM len),
q AS (SELECT DISTINCT query, unnest(string_split(query, ' ')) AS word FROM (VALUES {', '.join(f"('{q}')" for q in QUERIES)}) AS v(query)),
d AS (SELECT word, count(*) AS df FROM c GROUP BY ALL),
s AS (SELECT query, file_id, round(sum(ln(1 + (n - df + 0.5::DOUBLE) / (df + 0.5::DOUBLE)) * 2.2::DOUBLE * f / (f + 1.2::DOUBLE * (0.25::DOUBLE + 0.75::DOUBLE * len / mean))), 6) AS score
      FROM q JOIN c USING (word) JOIN d USING (word) JOIN len USING (file_id), size GROUP BY ALL)
SELECT query, CAST(row_number() OVER (PARTITION BY query ORDER BY score DESC, file_id) AS INTEGER) AS pos, file_id, score FROM s QUALIFY pos <= 10"""
