"""Passages that two corpora share word for word: quotations, copied text and boilerplate."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexoverlap.functions.text import token_count
from lexoverlap.operators import passages
from lexoverlap.operators.lines import attach_corpus, counted_lines, first_deliveries
from lexoverlap.operators.positions import line_starts, text_blocks
from lexoverlap.plans import inputs
from lexoverlap.plans.common import check_pair


def shared_passages_of(line_rows: DataFrame, file_rows: DataFrame, a: int = 1, b: int = 2, min_words: int = 4) -> DataFrame:
    """``passage, words, cnt_a, cnt_b`` from tables of lines and files; see ``shared_passages``."""
    check_pair(a, b)
    if min_words < 1:
        raise ValueError(f"min_words must be at least 1, got {min_words}")
    delivered = line_rows.select("line_id", "file_id", "line_no", "text", "ingested_at")
    sizes = attach_corpus(first_deliveries(delivered, text=token_count("text")), file_rows, [a, b])
    starts = line_starts(sizes.withColumnRenamed("text", "size"))
    lines = counted_lines(delivered, file_rows, [a, b]).withColumn("in_a", F.col("corpus") == a)
    return passages.shared_passages(text_blocks(lines, starts, "in_a", min_words - 1).checkpoint(), min_words)


def shared_passages(spark: SparkSession, tables_dir: str, a: int = 1, b: int = 2, min_words: int = 4) -> DataFrame:
    """Each distinct passage of at least ``min_words`` words found in both corpora and not part of a longer one.

    A file's text is the words of its lines in order, so a passage may cross line ends. ``cnt_a`` and ``cnt_b``
    count its occurrences, overlapping ones included. Its length has no limit.
    """
    return shared_passages_of(inputs.lines(spark, tables_dir), inputs.files(spark, tables_dir), a, b, min_words)
