"""Count tables and the common-word algebra.

A count table has one row per ``corpus, word`` (plus optional grouping
columns) with ``cnt``, the number of token occurrences. Every aggregation
here is a plain ``groupBy``, which Spark runs as a partial aggregate before
the shuffle and a final aggregate after it, so a word that makes up a large
share of all tokens is pre-summed on every map task and never piles up
uncombined in one reducer.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def word_count(tokens: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Occurrences per ``by..., corpus, word`` of token rows."""
    return tokens.groupBy(*by, "corpus", "word").agg(F.count(F.lit(1)).alias("cnt"))


def merge_counts(counts: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Sum partial counts (for example of corpus shards or stored batches)."""
    return counts.groupBy(*by, "corpus", "word").agg(F.sum("cnt").alias("cnt"))


def word_presence(counts: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Per word: smallest per-corpus count, number of corpora, total count.

    ``counts`` must hold one row per corpus and word (see ``merge_counts``);
    then the number of rows of a word is its number of corpora.
    """
    return counts.groupBy(*by, "word").agg(
        F.min("cnt").alias("min_cnt"),
        F.count(F.lit(1)).cast("int").alias("n_corpora"),
        F.sum("cnt").alias("total_cnt"),
    )


def _check_corpora(corpora: Sequence[int]) -> list[int]:
    corpora = list(corpora)
    if not corpora:
        raise ValueError("at least one corpus is needed")
    if len(set(corpora)) != len(corpora):
        raise ValueError(f"corpora must be different, got {corpora}")
    return corpora


def per_corpus_counts(df: DataFrame, corpora: Sequence[int], by: Sequence[str] = (),
                      weight: str | None = None, word: str = "word") -> DataFrame:
    """One row per ``by..., word`` with a count column ``c0, c1, ...`` per corpus.

    ``df`` holds token rows (``weight`` None: each row counts 1) or count rows
    (``weight="cnt"``). Rows of other corpora are filtered out first. This is
    a single conditional aggregation: one shuffle, no join between corpora.
    """
    corpora = _check_corpora(corpora)
    rows = df.where(F.col("corpus").isin(corpora))
    aggs = []
    for i, c in enumerate(corpora):
        hit = F.col("corpus") == F.lit(c)
        if weight is None:
            aggs.append(F.count_if(hit).alias(f"c{i}"))
        else:
            aggs.append(F.coalesce(F.sum(F.when(hit, F.col(weight))), F.lit(0)).cast("long")
                        .alias(f"c{i}"))
    return rows.groupBy(*by, word).agg(*aggs)


def _least(cols: list[Column]) -> Column:
    return cols[0] if len(cols) == 1 else F.least(*cols)


def common_words(df: DataFrame, corpora: Sequence[int], by: Sequence[str] = (),
                 weight: str | None = None, word: str = "word") -> DataFrame:
    """Words present in every listed corpus, scored by their smallest count.

    Returns ``by..., word, cnt``. This is bag intersection in counted form.
    The number of corpora comes from the caller, never from the data, so an
    empty corpus yields no common words.
    """
    corpora = _check_corpora(corpora)
    wide = per_corpus_counts(df, corpora, by, weight, word)
    cols = [F.col(f"c{i}") for i in range(len(corpora))]
    present = None
    for c in cols:
        present = (c > 0) if present is None else (present & (c > 0))
    return wide.where(present).select(*by, word, _least(cols).alias("cnt"))


def match_counts(df: DataFrame, a: int, b: int, by: Sequence[str] = (),
                 weight: str | None = None) -> DataFrame:
    """Counts of words present in both ``a`` and ``b``, side by side."""
    wide = per_corpus_counts(df, [a, b], by, weight)
    return (wide.where((F.col("c0") > 0) & (F.col("c1") > 0))
            .select(*by, "word", F.col("c0").alias("cnt_a"), F.col("c1").alias("cnt_b")))


def exclusive_words(df: DataFrame, a: int, b: int, weight: str | None = None) -> DataFrame:
    """Words with occurrences in ``a`` and none in ``b``, with their count in ``a``."""
    wide = per_corpus_counts(df, [a, b], (), weight)
    return wide.where((F.col("c0") > 0) & (F.col("c1") == 0)).select(
        "word", F.col("c0").alias("cnt"))
