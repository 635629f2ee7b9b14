"""Tokenising expressions.

A token is a maximal run of characters other than the five delimiters below.
Vertical tab and no-break space are word characters, nothing is case folded,
trimmed of punctuation or Unicode-normalised, and leading, trailing or repeated
delimiters never produce an empty token. Null text has no tokens.

Everything here is a built-in Spark SQL expression, so tokenising runs inside
whole-stage code generation on the executors.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The five token delimiters: space, tab, line feed, carriage return, form feed.
DELIMITERS = " \t\n\r\f"

# Java regular expression for one token (escapes are passed to the JVM as text).
TOKEN_PATTERN = "[^ \\t\\n\\r\\f]+"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def tokens(text: str | Column) -> Column:
    """Array of the tokens of ``text`` in line order; null for null text."""
    # Group 0 is the whole match; the default group 1 does not exist here.
    return F.regexp_extract_all(_col(text), F.lit(TOKEN_PATTERN), F.lit(0))


def token_count(text: str | Column) -> Column:
    """Number of tokens of ``text``; 0 for null text."""
    return F.coalesce(F.size(tokens(text)), F.lit(0))


def has_token(text: str | Column) -> Column:
    """True when ``text`` holds at least one non-delimiter character."""
    return F.coalesce(_col(text).rlike("[^ \\t\\n\\r\\f]"), F.lit(False))
