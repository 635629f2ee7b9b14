"""Stored count batches: every batch counts once, through its latest write.

A *write* is the set of stored rows sharing ``batch_id`` and ``written_at``.
Counting jobs that stopped half way or ran twice leave several writes of a
batch; only the one with the greatest ``written_at`` is valid. The latest
write per batch is found with an aggregate (one row per batch) and applied
with a semi join, so a batch holding a large share of all rows is never
gathered into one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F



def _until(stored: DataFrame, as_of: Column | None) -> DataFrame:
    return stored if as_of is None else stored.where(F.col("written_at") <= as_of)


def latest_writes(stored: DataFrame, as_of: Column | None = None) -> DataFrame:
    """Rows of each batch's latest write (not after ``as_of`` when given)."""
    rows = _until(stored, as_of)
    latest = rows.groupBy("batch_id").agg(F.max("written_at").alias("written_at"))
    return rows.join(latest, ["batch_id", "written_at"], "left_semi")


def resolve_batches(stored: DataFrame, as_of: Column | None = None) -> DataFrame:
    """``batch_id, corpus, word, cnt, written_at``: one row per batch, corpus and word.

    Rows of the latest write that repeat a word are summed.
    """
    return (latest_writes(stored, as_of)
            .groupBy("batch_id", "corpus", "word", "written_at")
            .agg(F.sum("cnt").alias("cnt"))
            .select("batch_id", "corpus", "word", "cnt", "written_at"))


def superseded_writes(stored: DataFrame) -> DataFrame:
    """Older writes that a later write of the same batch replaces, with their row count."""
    writes = stored.groupBy("batch_id", "written_at").agg(F.count(F.lit(1)).alias("rows"))
    latest = stored.groupBy("batch_id").agg(F.max("written_at").alias("written_at"))
    return writes.join(latest, ["batch_id", "written_at"], "left_anti")


def merged_counts(stored: DataFrame, as_of: Column | None = None) -> DataFrame:
    """``corpus, word, cnt, batches``: totals over each batch's latest write."""
    return (resolve_batches(stored, as_of).groupBy("corpus", "word")
            .agg(F.sum("cnt").alias("cnt"), F.count(F.lit(1)).alias("batches")))


def apply_batches(ledger: DataFrame | None, incoming: DataFrame) -> DataFrame:
    """Merge stored rows into a ledger of applied batch contributions.

    The ledger holds ``batch_id, written_at, corpus, word, cnt``: the resolved
    rows of the write each batch was last applied with. A batch seen again
    replaces its earlier contribution when its write is newer, and an
    already-applied write changes nothing, so merging is idempotent and the
    order of application does not matter.
    """
    new = resolve_batches(incoming).select("batch_id", "written_at", "corpus", "word", "cnt")
    both = new if ledger is None else ledger.select(*new.columns).unionByName(new)
    return resolve_batches(both.distinct()).select("batch_id", "written_at", "corpus", "word",
                                                   "cnt")


def ledger_totals(ledger: DataFrame) -> DataFrame:
    """``corpus, word, cnt, batches, first_written, last_written`` of a ledger."""
    return ledger.groupBy("corpus", "word").agg(
        F.sum("cnt").alias("cnt"),
        F.count(F.lit(1)).alias("batches"),
        F.min("written_at").alias("first_written"),
        F.max("written_at").alias("last_written"))
