"""Shared pieces of the DuckDB reference SQL that tests run against the jobs.

Each job module composes its own reference query from these parts; the
queries read the tables as views named after them.
"""

# Tokens: maximal runs of characters other than space, tab, LF, CR, form feed.
TOKEN_RE = r"'[^ \t\n\r\f]+'"

# First delivery of every line_id.
LINES = r"""lines AS (
  SELECT * FROM corpus_lines
  QUALIFY row_number() OVER (PARTITION BY line_id
    ORDER BY ingested_at, file_id, line_no, written_at, text NULLS FIRST) = 1
)"""

# Lines that count for a corpus, with corpus and language of their file.
CLINES = r"""clines AS (
  SELECT l.*, f.corpus, f.lang FROM lines l JOIN corpus_files f USING (file_id)
  WHERE f.corpus IS NOT NULL
)"""

# Token rows of counted lines.
TOK = r"""tok AS (
  SELECT line_id, file_id, corpus, lang, written_at,
         unnest(regexp_extract_all(text, '[^ \t\n\r\f]+')) AS word
  FROM clines
)"""


def stop(list_name: str, name: str = "stop") -> str:
    """Distinct entries of one stopword list."""
    return rf"""{name} AS MATERIALIZED (
  SELECT DISTINCT w AS word FROM (
    SELECT unnest(string_split(line, ',')) AS w FROM stopword_lines
    WHERE list_name = '{list_name}' AND line IS NOT NULL) WHERE w <> ''
)"""


def utc_day(col: str) -> str:
    """UTC date of a timestamp column, independent of the session zone."""
    return f"(DATE '1970-01-01' + CAST(floor(epoch_us({col}) / 86400000000) AS INTEGER))"


def utc_ts(col: str) -> str:
    """Timestamp as naive UTC."""
    return f"make_timestamp(epoch_us({col}))"
