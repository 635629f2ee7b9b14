"""Ordering, top-k and tie handling of scored words.

The total order is ``cnt`` descending, then ``word`` ascending by code point
(Spark compares strings by their UTF-8 bytes, which is code-point order), so
every ranking is deterministic even where counts tie.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lexoverlap.session import shared_dir


def count_order(cnt: str = "cnt", word: str = "word") -> list[Column]:
    """``cnt`` descending, then ``word`` ascending."""
    return [F.desc(cnt), F.asc(word)]


def check_k(k: int) -> int:
    if not isinstance(k, int) or k < 1:
        raise ValueError(f"k must be an integer of at least 1, got {k!r}")
    return k


def sort_by_count(df: DataFrame, cnt: str = "cnt", word: str = "word") -> DataFrame:
    """All rows, highest count first."""
    return df.orderBy(*count_order(cnt, word))


_ROW_BITS = 33
_ROW_MASK = (1 << _ROW_BITS) - 1


def ranked(df: DataFrame, order: list[Column] | None = None, pos: str = "pos") -> DataFrame:
    """Every row with its 1-based place ``pos`` in ``order``, computed in parallel.

    A window without partitions would move every row to one task. Instead
    the rows are range-partitioned and sorted, each sorted partition numbers
    its own rows (``monotonically_increasing_id`` holds the partition index in
    its upper bits), and a per-partition offset table, one row per partition,
    is broadcast back. The sorted data is checkpointed first, so both the
    offsets and the numbering read exactly the same partitions.
    """
    order = order or count_order()
    shared_dir(df.sparkSession)
    numbered = (df.orderBy(*order)
                .withColumn("_mid", F.monotonically_increasing_id())
                .checkpoint(eager=True))
    part = F.shiftrightunsigned("_mid", _ROW_BITS)
    sizes = numbered.groupBy(part.alias("_part")).agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_part", F.coalesce(F.sum("_n").over(before), F.lit(0))
                           .alias("_offset"))
    # One row per partition of the sorted data: bounded by the partition count.
    out = numbered.withColumn("_part", part).join(F.broadcast(offsets), "_part")
    place = F.col("_offset") + F.col("_mid").bitwiseAND(F.lit(_ROW_MASK)) + 1
    return out.withColumn(pos, place.cast("int")).drop("_part", "_mid", "_offset")


def top_k(df: DataFrame, k: int, order: list[Column] | None = None,
          pos: str = "pos") -> DataFrame:
    """The ``k`` best rows in ``order`` with their place ``pos`` from 1.

    Planned as ``TakeOrderedAndProject``: each task keeps its own k best rows
    and only those k rows per task meet in the final merge.
    """
    check_k(k)
    order = order or count_order()
    best = df.orderBy(*order).limit(k)
    return best.withColumn(pos, F.row_number().over(Window.orderBy(*order)).cast("int"))


def top_k_per_group(df: DataFrame, by: Sequence[str], k: int,
                    order: list[Column] | None = None, pos: str = "pos") -> DataFrame:
    """The ``k`` best rows of every group of ``by``.

    ``row_number() <= k`` lets Spark insert a partial group limit before the
    shuffle, so even a very large group reaches its reducer as at most k rows
    per map task.
    """
    check_k(k)
    order = order or count_order()
    w = Window.partitionBy(*by).orderBy(*order)
    return df.withColumn(pos, F.row_number().over(w).cast("int")).where(F.col(pos) <= k)


def top_k_with_ties(df: DataFrame, k: int, cnt: str = "cnt", rnk: str = "rnk") -> DataFrame:
    """Rows whose rank (1 + rows with a larger ``cnt``) is at most ``k``.

    A tie at the boundary is kept whole. The rank of each count value is
    computed on the k largest distinct counts only (at most k small rows),
    then joined back on ``cnt`` by broadcast, so a huge tie group is never
    gathered in one task.
    """
    check_k(k)
    per_cnt = df.groupBy(cnt).agg(F.count(F.lit(1)).alias("_n"))
    top_counts = per_cnt.orderBy(F.desc(cnt)).limit(k)
    before = Window.orderBy(F.desc(cnt)).rowsBetween(Window.unboundedPreceding, -1)
    ranks = (top_counts
             .withColumn(rnk, (F.coalesce(F.sum("_n").over(before), F.lit(0)) + 1).cast("int"))
             .where(F.col(rnk) <= k)
             .select(cnt, rnk))
    # At most k rows: a size bound that holds whatever the input size.
    return df.join(F.broadcast(ranks), cnt, "inner")


def tie_groups(ranking: DataFrame, by: Sequence[str] = (), cnt: str = "cnt",
               word: str = "word") -> DataFrame:
    """The distinct words listed at each count, sorted, with their number."""
    return (ranking.groupBy(*by, cnt)
            .agg(F.array_sort(F.collect_set(word)).alias("words"))
            .withColumn("n_words", F.size("words").cast("int")))
