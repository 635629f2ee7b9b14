"""Lasting changes in how often a word is used."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lexoverlap.functions.time import utc_day
from lexoverlap.plans import inputs
from lexoverlap.session import shared_dir


def lasting_shifts(counts: DataFrame, max_chance: float = 0.05) -> DataFrame:
    """Words whose daily rate changed for good, by Pettitt's rank test; see ``word_use_shifts``.

    ``counts`` has one row for each ``corpus, day, word`` with its ``n``. Days on which a word is absent have rate 0
    and need no row: between two days with the word, the lift only rises, so it is largest next to such a day.
    """
    per_corpus = Window.partitionBy("corpus")
    earlier = per_corpus.orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    # One row for each corpus and day.
    days = counts.groupBy("corpus", "day").agg(F.sum("n").alias("tokens")).select(
        "corpus", "day", "tokens", (F.row_number().over(per_corpus.orderBy("day")) - 1).alias("place"), F.count(F.lit(1)).over(per_corpus).alias("days"),
        F.coalesce(F.sum("tokens").over(earlier), F.lit(0)).alias("tokens_before"), F.sum("tokens").over(per_corpus).alias("all_tokens"))

    word = Window.partitionBy("corpus", "word")
    by_rate, before = word.orderBy("rate"), word.orderBy("place").rowsBetween(Window.unboundedPreceding, -1)
    used = F.count(F.lit(1)).over(word)
    up_to = F.count(F.lit(1)).over(by_rate.rangeBetween(Window.unboundedPreceding, Window.currentRow))
    ranked = (counts.join(days.select("corpus", "day", "tokens", "place", "days"), ["corpus", "day"]).withColumn("rate", F.col("n") / F.col("tokens"))
              # Days with a higher rate less days with a lower one, absent days included.
              .withColumns({"used": used, "cnt": F.sum("n").over(word), "higher": used - up_to - (F.rank().over(by_rate) - 1 + F.col("days") - used)})
              .withColumns({"sum_before": F.coalesce(F.sum("higher").over(before), F.lit(0)), "n_before": F.coalesce(F.sum("n").over(before), F.lit(0)),
                            "absent": F.col("place") - F.row_number().over(word.orderBy("place")) + 1}))
    lift = F.col("sum_before") + F.col("used") * F.col("absent")
    splits = F.inline(F.array(
        F.struct(F.col("place").alias("split"), lift.alias("lift"), F.col("n_before").alias("seen")),
        F.struct((F.col("place") + 1).alias("split"), (lift + F.col("higher")).alias("lift"), (F.col("n_before") + F.col("n")).alias("seen"))))
    best = (ranked.select("corpus", "word", "cnt", "days", splits).where("split between 1 and days - 1").groupBy("corpus", "word", "cnt", "days")
            .agg(F.min_by(F.struct("split", "lift", "seen"), F.struct(-F.abs("lift"), "split")).alias("b")).select("corpus", "word", "cnt", "days", "b.*"))
    n, size = F.col("days").cast("double"), F.col("lift").cast("double")
    found = best.withColumn("chance", 2 * F.exp(-6 * size * size / (n * n * n + n * n))).where(F.col("chance") <= max_chance).drop("days")
    at = days.select("corpus", F.col("place").alias("split"), "day", "tokens_before", "all_tokens")
    return found.join(at, ["corpus", "split"]).select(
        "corpus", "word", "day", "lift", "chance", (F.col("seen") * 1e6 / F.col("tokens_before")).alias("rate_before"),
        ((F.col("cnt") - F.col("seen")) * 1e6 / (F.col("all_tokens") - F.col("tokens_before"))).alias("rate_after"))


def word_use_shifts(spark: SparkSession, tables_dir: str, max_chance: float = 0.05) -> DataFrame:
    """Words whose rate of use in a corpus changed lastingly, with the first ``day`` of the new rate.

    ``lift`` counts the pairs of an earlier and a later day between which the rate rises, less those between which it falls, at the day
    where this is greatest. ``chance`` is how likely so great a lift is in a steady series. Rates are per million tokens.
    """
    shared_dir(spark)
    tokens = inputs.corpus_tokens(inputs.lines(spark, tables_dir), inputs.files(spark, tables_dir), keep=("written_at",))
    counts = tokens.groupBy("corpus", utc_day("written_at").alias("day"), "word").agg(F.count(F.lit(1)).alias("n")).where("day is not null")
    return lasting_shifts(counts.checkpoint(), max_chance)
