"""Parsing ``count<TAB>word`` ranking lines.

A line is split into tokens like corpus text. It is well formed when it has
exactly two tokens and the first is made of ASCII digits; then it gives a
count and a word. Null lines and lines without a token are skipped.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from lexoverlap.functions.text import tokens

# Parse status of a ranking line.
NULL, BLANK, MALFORMED, OK = "null", "blank", "malformed", "ok"


def line_status(line: str | Column) -> Column:
    """``null``, ``blank``, ``malformed`` or ``ok``."""
    line = F.col(line) if isinstance(line, str) else line
    t = tokens(line)
    well = (F.size(t) == 2) & t.getItem(0).rlike("^[0-9]+\\z")
    return (F.when(line.isNull(), F.lit(NULL))
            .when(F.size(t) == 0, F.lit(BLANK))
            .when(well & t.getItem(0).try_cast("long").isNotNull(), F.lit(OK))
            .otherwise(F.lit(MALFORMED)))


def line_count(line: str | Column) -> Column:
    """The count of a well-formed line."""
    return tokens(line).getItem(0).try_cast("long")


def line_word(line: str | Column) -> Column:
    """The word of a well-formed line."""
    return tokens(line).getItem(1)
