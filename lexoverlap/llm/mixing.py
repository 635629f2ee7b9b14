"""Mixing sources to target weights, by fair scheduling of source blocks.

Each source is cut into blocks of ``BLOCK_CHARS`` characters. Slots of the mix are
handed out one block at a time: block ``j`` of a source with weight ``w`` is released
at slot ``j / w`` and due by slot ``(j + 1) / w``, and of the released blocks the one
due first goes next. Every source is then less than one block away from its weight
at every slot.

The slots of all blocks are worked out from the exact weights, however long the mix is: one number
for each ``BLOCK_CHARS`` characters, which every task reads. A source that runs out leaves its slots empty: the
others move up and keep their proportions. No row is dropped or repeated.

A null source is a source of its own. A null text has no characters. Documents of a
source come in an order that hashes fix; rows with equal ``doc_id`` stand together.
"""

from __future__ import annotations

import heapq
import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lexoverlap.llm.common import read

BLOCK_CHARS = 1 << 16
FLATTENING = 0.7


def first_slots(weights: dict[str, float], n: int) -> dict[str, list[int]]:
    """The slots below ``n`` of each source's blocks, earliest deadline first among released blocks."""
    total = math.fsum(weights.values())
    # Whole numbers, so that no release time or deadline is rounded.
    parts = {s: max(1, round(w / total * (1 << 62))) for s, w in weights.items()}
    whole = sum(parts.values())
    slots: dict[str, list[int]] = {s: [] for s in weights}
    released: list[tuple[int, str]] = []
    waiting = [(0, s) for s in sorted(weights)]
    for slot in range(n if weights else 0):
        while waiting and waiting[0][0] <= slot:
            _, s = heapq.heappop(waiting)
            heapq.heappush(released, (-(-(len(slots[s]) + 1) * whole // parts[s]), s))
        _, s = heapq.heappop(released)
        slots[s].append(slot)
        heapq.heappush(waiting, (len(slots[s]) * whole // parts[s], s))
    return slots


def source_key(source: Column) -> Column:
    """The source as a name that is never null."""
    return F.coalesce(F.concat(F.lit("="), source.cast("string")), F.lit(""))


def schedule(docs: DataFrame, weights: dict[str | None, float] | None = None,
             block_chars: int = BLOCK_CHARS) -> DataFrame:
    """``row``, a struct of each row of ``docs``, and ``mix``: ``slot`` in the mix, ``place`` inside the slot, ``block`` of the source, ``weight``.

    ``weights`` names every source; without it a source weighs its number of
    characters to the power ``FLATTENING``, which lifts small sources. The driver
    holds one row for each source with the slots of its blocks, never documents. A source with far
    more text than its weight allows for makes the mix long: ``n`` blocks of weight ``w`` take ``n / w`` slots.
    """
    chars = F.coalesce(F.length("text"), F.lit(0)).cast("long")
    totals = {r.source: r for r in docs.groupBy(source_key(F.col("source")).alias("source"))
              .agg(F.count(F.lit(1)).alias("n"), F.sum(chars).alias("chars")).collect()}
    named = {} if weights is None else {"" if s is None else f"={s}": w for s, w in weights.items()}
    if weights is not None and (missing := set(totals) - {s for s, w in named.items() if w > 0}):
        raise ValueError(f"sources without a positive weight: {sorted(missing)}")
    target = {s: named[s] if named else max(1, r.chars) ** FLATTENING for s, r in totals.items()}
    total = math.fsum(target.values())
    weight = {s: w / total for s, w in target.items()}
    blocks = {s: r.chars // block_chars + 1 for s, r in totals.items()}
    needed = max((math.ceil(blocks[s] / w) for s, w in weight.items()), default=0)
    plan = docs.sparkSession.createDataFrame(
        [(s, weight[s], slots[:blocks[s]]) for s, slots in first_slots(weight, needed + len(weight)).items()],
        "source string, weight double, slots array<long>")

    # A source's running total: inside buckets of documents, and over the buckets before.
    # As many buckets as rows in each keeps both windows short.
    buckets = 1 + math.isqrt(max((r.n for r in totals.values()), default=0))
    order = F.xxhash64("doc_id")
    keyed = docs.select(F.struct("*").alias("row"), source_key(F.col("source")).alias("source"), chars.alias("chars"),
                        order.alias("order"), F.pmod(order, F.lit(buckets)).alias("bucket"))
    by_source = Window.partitionBy("source").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    before = (docs.groupBy(source_key(F.col("source")).alias("source"), F.pmod(order, F.lit(buckets)).alias("bucket"))
              .agg(F.sum(chars).alias("chars"))
              .select("source", "bucket", F.coalesce(F.sum("chars").over(by_source), F.lit(0)).alias("before")))
    in_bucket = (Window.partitionBy("source", "bucket").orderBy("order", "chars")
                 .rowsBetween(Window.unboundedPreceding, -1))
    start = F.col("before") + F.coalesce(F.col("inside"), F.lit(0))
    block = F.floor(F.col("start") / block_chars)
    slot = F.get("slots", block.cast("int"))
    return (keyed.withColumn("inside", F.sum("chars").over(in_bucket))
            .join(before, ["source", "bucket"]).withColumn("start", start)
            .join(F.broadcast(plan), "source")
            .select("row", F.struct(slot.alias("slot"), (F.col("start") % block_chars).alias("place"), block.alias("block"),
                                    "weight").alias("mix")))


def mixed(docs: DataFrame, weights: dict[str | None, float] | None = None) -> DataFrame:
    """``docs`` in the order of the mix: files and their rows follow each other slot by slot."""
    return (schedule(docs, weights).repartitionByRange("mix.slot", "mix.place")
            .sortWithinPartitions("mix.slot", "mix.place").select("row.*"))


def document_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each of ``documents`` stands in the mix: ``doc_id, source, slot, place, block, weight``."""
    return schedule(read(spark, tables_dir, "documents").select("doc_id", "source", "text")).select(
        "row.doc_id", "row.source", "mix.*")
