"""Exact similarity joins between files and connected components of the links.

``similar_pairs`` finds every pair of files whose weighted Jaccard
similarity reaches a threshold. Words are put into ``GROUPS`` groups by their hash, and a
file's words are summed in each. Two files share at most the smaller sum of each
group, so these sums tell for nearly all pairs that their similarity is too low.
Sizes can differ by at most the factor ``t``. What remains is verified exactly
with a join on the shared words.

Files are compared in blocks of about ``BLOCK`` files of similar size. Each pair of blocks is
one piece of work of bounded memory, and only pairs that pass leave it.
"""

from __future__ import annotations

import math
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from lexoverlap.session import shared_dir

GROUPS = 1 << 14
COARSE = 1 << 10
BLOCK = 512


def possible_pairs(sums: np.ndarray, second: np.ndarray | None, t: float) -> list[tuple[int, int]]:
    """Pairs of rows whose similarity may reach ``t``, by their ``sums`` (one column for each group of words).

    Rows where ``second`` is true are compared with the others; without it, all with each other.
    """
    sizes = sums.sum(1)
    coarse = sums.reshape(len(sums), -1, min(COARSE, sums.shape[1])).sum(1)
    order = np.argsort(sizes, kind="stable")
    partners = order if second is None else order[second[order]]
    partner_sizes = sizes[partners]
    out = []
    for at, x in enumerate(order):
        if second is not None and second[x]:
            continue
        first = at + 1 if second is None else np.searchsorted(partner_sizes, sizes[x] * t)
        near = partners[first:np.searchsorted(partner_sizes, sizes[x] / t, side="right")]
        for table in (coarse, sums):
            shared = np.minimum(table[near], table[x]).sum(1)
            near = near[shared >= t * (sizes[near] + sizes[x] - shared)]
        out += [(int(x), int(y)) for y in near]
    return out


def candidate_pairs(counts: DataFrame, t: float, item: str) -> DataFrame:
    """``_a < _b``, each pair once: all items whose similarity may reach ``t``, and few others."""
    group = F.pmod(F.xxhash64("word"), F.lit(GROUPS)).cast("short")
    # Items whose sizes differ by at most the factor t are of the same size class or of neighbouring ones.
    size_class = F.floor(F.log(F.col("_size").cast("double")) / math.log(max(2.0, 1 / t) * 1.001)).cast("int")
    items = (counts.groupBy(item, group.alias("_group")).agg(F.sum("n").alias("_n")).groupBy(item)
             .agg(F.sum("_n").alias("_size"), F.collect_list("_group").alias("_groups"), F.collect_list("_n").alias("_sums"))
             .withColumn("_class", size_class).drop("_size").checkpoint())
    # One row for each size class.
    blocks = F.broadcast(items.groupBy("_class").agg(F.ceil(F.count(F.lit(1)) / BLOCK).cast("int").alias("_blocks")))
    placed = items.join(blocks, "_class")
    for name, step in (("_above", 1), ("_below", -1)):
        placed = placed.join(blocks.select((F.col("_class") - step).alias("_class"), F.col("_blocks").alias(name)), "_class", "left")
    own, c = F.pmod(F.xxhash64(item), F.col("_blocks")).cast("int"), F.col("_class")

    def work(blocks: str, piece: Callable[[Column], tuple[Column, ...]]) -> Column:
        """One piece of work for each of so many ``blocks``: both size classes, both blocks, and whether the item is of the second."""
        n, names = F.coalesce(blocks, F.lit(0)), ("_low", "_high", "_i", "_j", "_second")
        return F.transform(F.filter(F.sequence(F.lit(0), n), lambda k: k < n),
                           lambda k: F.struct(*(x.alias(name) for x, name in zip(piece(k), names))))

    pieces = F.concat(work("_blocks", lambda k: (c, c, F.least(own, k), F.greatest(own, k), own > k)),
                      work("_above", lambda k: (c, c + 1, own, k, F.lit(False))),
                      work("_below", lambda k: (c - 1, c, k, own, F.lit(True))))
    loose = t * (1 - 1e-9)

    def compare(rows: pa.Table) -> pa.Table:
        rows = rows.combine_chunks()
        lists = [rows.column(n).combine_chunks() for n in ("_groups", "_sums")]
        values = lists[1].flatten().to_numpy()
        sums = np.zeros((len(rows), GROUPS), np.int32 if values.sum() < 1 << 31 else np.int64)
        sums[np.repeat(np.arange(len(rows)), lists[0].value_lengths().to_numpy()), lists[0].flatten().to_numpy()] = values
        low, high, i, j = (rows.column(n)[0].as_py() for n in ("_low", "_high", "_i", "_j"))
        second = None if (low, i) == (high, j) else rows.column("_second").to_numpy()
        pairs = np.array(possible_pairs(sums, second, loose), np.int64).reshape(-1, 2)
        ids = rows.column(item)
        return pa.table({"_a": ids.take(pa.array(pairs[:, 0])), "_b": ids.take(pa.array(pairs[:, 1]))})

    kind = counts.schema[item].dataType
    found = (placed.select(item, "_groups", "_sums", F.explode(pieces).alias("_work")).select(item, "_groups", "_sums", "_work.*")
             .groupBy("_low", "_high", "_i", "_j").applyInArrow(compare, StructType([StructField("_a", kind), StructField("_b", kind)])))
    return found.select(F.least("_a", "_b").alias("_a"), F.greatest("_a", "_b").alias("_b"))


def similar_pairs(counts: DataFrame, t: float, item: str = "file_id") -> DataFrame:
    """Pairs ``a < b`` of items with ``sum(min) / sum(max) >= t`` over their word counts.

    ``counts`` has one row per ``item, word`` with a positive ``n``. Returns
    ``<item>_a, <item>_b, shared_words, min_sum, max_sum, sim``.
    """
    if not 0 < t <= 1:
        raise ValueError(f"threshold must be in (0, 1], got {t}")
    shared_dir(counts.sparkSession)
    counts = counts.na.drop(subset=[item, "word"]).checkpoint()
    sizes = counts.groupBy(item).agg(F.sum("n").alias("_size"))
    candidates = (candidate_pairs(counts, t, item)
                  .join(sizes.select(F.col(item).alias("_a"), F.col("_size").alias("_sa")), "_a")
                  .join(sizes.select(F.col(item).alias("_b"), F.col("_size").alias("_sb")), "_b"))
    ca = counts.select(F.col(item).alias("_a"), "word", F.col("n").alias("_na"))
    cb = counts.select(F.col(item).alias("_b"), "word", F.col("n").alias("_nb"))
    shared = (candidates.join(ca, "_a").join(cb, ["_b", "word"])
              .groupBy("_a", "_b", "_sa", "_sb")
              .agg(F.count(F.lit(1)).alias("shared_words"),
                   F.sum(F.least("_na", "_nb")).alias("min_sum")))
    max_sum = F.col("_sa") + F.col("_sb") - F.col("min_sum")
    out = shared.select(
        F.col("_a").alias(f"{item}_a"), F.col("_b").alias(f"{item}_b"), "shared_words",
        "min_sum", max_sum.alias("max_sum"), (F.col("min_sum") / max_sum).alias("sim"))
    return out.where(F.col("sim") >= F.lit(t))


def connected_components(edges: DataFrame, src: str, dst: str) -> DataFrame:
    """``node, component`` where component is the smallest node id linked to the node.

    Alternating large-star and small-star steps: a node hands its smallest
    neighbour first to its larger neighbours, then to its smaller ones. Paths
    shorten by a factor each round, so the number of rounds grows with the
    logarithm of the longest path, and the edge list never grows. Each round is
    checkpointed, so lineage stays short and a lost executor costs one round.
    """
    shared_dir(edges.sparkSession)
    # Stored, as both the first links and the nodes come from them.
    pairs = edges.select(F.col(src).alias("a"), F.col(dst).alias("b")).na.drop().distinct().checkpoint()
    links = (pairs.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
             .distinct().checkpoint())
    before = None
    while True:
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        lowest = both.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))
        # Merge joins, as a broadcast table would pass through the driver in every round.
        large = (both.join(lowest.hint("merge"), "a").where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b"))
                 .distinct())
        lowest = large.groupBy("a").agg(F.min("b").alias("low"))
        links = (large.join(lowest.hint("merge"), "a").where("b <> low").select(F.col("b").alias("a"), F.col("low").alias("b"))
                 .union(lowest).distinct().checkpoint())
        now = links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))).first()
        if now == before:
            break
        before = now
    nodes = pairs.select(F.explode(F.array("a", "b")).alias("a")).distinct()
    return nodes.join(links, "a", "left").select(F.col("a").alias("node"), F.coalesce("b", "a").alias("component"))
