"""How certain the places of the top common words are."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexoverlap.operators import certainty
from lexoverlap.plans import inputs
from lexoverlap.plans.common import kept_tokens, top_common_words
from lexoverlap.session import shared_dir


def ranking_certainty(spark: SparkSession, tables_dir: str, a: int = 1, b: int = 2, stoplist: str = "core", k: int = 20,
                      runs: int = 1000, seed: int = 1) -> DataFrame:
    """The top common words with the range of places (``pos_low`` to ``pos_high``) that each could take if the corpora held other files of the same kind."""
    shared_dir(spark)
    top = top_common_words(spark, tables_dir, a, b, stoplist, k)
    tokens = kept_tokens(inputs.lines(spark, tables_dir), inputs.files(spark, tables_dir), inputs.stop_lines(spark, tables_dir), stoplist, [a, b], keep=("file_id",))
    counts = tokens.groupBy("word", (F.col("corpus") == a).alias("in_a"), "file_id").agg(F.count(F.lit(1)).alias("n"))
    return certainty.ranking_certainty(counts.checkpoint(), top, runs, seed)
