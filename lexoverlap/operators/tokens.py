"""Token rows: one row per token occurrence."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lexoverlap.functions.text import tokens


def tokenize(df: DataFrame, col: str = "text", keep: list[str] | None = None,
             with_pos: bool = False, word_col: str = "word") -> DataFrame:
    """Explode ``col`` into one row per token.

    ``keep`` lists the input columns carried to every token row (default: all
    but ``col``). With ``with_pos`` a 1-based ``tok_pos`` column numbers the
    tokens of each line from left to right.
    """
    keep = [c for c in df.columns if c != col] if keep is None else list(keep)
    if with_pos:
        return df.select(*keep, F.posexplode(tokens(col)).alias("_p", word_col)).select(
            *keep, (F.col("_p") + 1).cast("int").alias("tok_pos"), word_col)
    return df.select(*keep, F.explode(tokens(col)).alias(word_col))


def tag_corpus(df: DataFrame, corpus: int) -> DataFrame:
    """Label every row of one input with its corpus number."""
    return df.withColumn("corpus", F.lit(corpus).cast("int"))


def union_corpora(*dfs: DataFrame) -> DataFrame:
    """``UNION ALL`` of tagged inputs, matched by column name."""
    return reduce(lambda a, b: a.unionByName(b), dfs)
