"""Stopword lists and their removal.

A stopword line is split at every comma; empty pieces are dropped and pieces
are not trimmed, so ``" x"`` and ``"x "`` are entries distinct from ``"x"``.
Matching is exact and case-sensitive, and a null line holds no entry.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F



def stopword_entries(stop_lines: DataFrame) -> DataFrame:
    """Distinct ``list_name, word`` entries of raw stopword lines."""
    pieces = stop_lines.select(
        "list_name", F.explode(F.split(F.col("line"), ",", -1)).alias("word"))
    return pieces.where(F.col("word") != "").distinct()


def stopword_set(stop_lines: DataFrame, list_name: str) -> DataFrame:
    """Distinct entries (``word``) of one list."""
    one = stop_lines.where(F.col("list_name") == list_name)
    return stopword_entries(one).select("word")


def remove_stopwords(df: DataFrame, stop: DataFrame, col: str = "word") -> DataFrame:
    """Drop rows whose ``col`` is an entry of ``stop`` (a one-column word set).

    A left anti join: unlike ``NOT IN``, a null entry cannot remove every row.
    Spark broadcasts the stopwords while they are below its size threshold.
    Column order of ``df`` is kept.
    """
    words = stop.select(F.col(stop.columns[0]).alias(col)).where(F.col(col).isNotNull())
    return df.join(words, col, "left_anti").select(*df.columns)
