"""Near-duplicate candidates from MinHash signatures, built with aggregations only.

A file's signature is, for each of ``hashes`` seeded hash functions, the
smallest hash of any of its distinct words. Two files agree on one entry
with probability equal to the Jaccard similarity of their word sets, so the
share of agreeing entries estimates it. The signature is computed as one
``min`` aggregate per hash function, grouped by file: tasks combine their
partial minimums before the shuffle, and no file's word set is ever held in
one row or one task.

Candidates come from banding: the signature is cut into ``bands`` bands,
and files with an equal band are candidates. Files with identical
signatures are first merged into one group; each group is represented by
its smallest file, and its other files are linked to that representative
only, so a group of many copies yields one link per copy instead of every
pair. Candidate pairs of representatives are kept when their signature
agreement reaches the threshold.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Signature length and band count: 32 bands of 4 rows. A pair with Jaccard
# similarity s shares a band with probability 1 - (1 - s**4)**32: about
# 0.87 at s = 0.5, 0.99 at s = 0.6 and above 0.9999 at s = 0.8.
SIGNATURE_HASHES = 128
SIGNATURE_BANDS = 32


def _check(hashes: int, bands: int) -> int:
    if hashes < 1 or bands < 1 or hashes % bands:
        raise ValueError(f"hashes ({hashes}) must be a positive multiple of bands ({bands})")
    return hashes // bands


def signatures(file_words: DataFrame, item: str = "file_id", hashes: int = SIGNATURE_HASHES,
               seed: int = 17) -> DataFrame:
    """``item, sig``: the MinHash signature (array of ``hashes`` longs) of each item's words."""
    words = file_words.select(item, "word").distinct()
    mins = [F.min(F.xxhash64(F.lit(seed * 1_000_003 + i), "word")).alias(f"_h{i}")
            for i in range(hashes)]
    return (words.groupBy(item).agg(*mins)
            .select(item, F.array(*[f"_h{i}" for i in range(hashes)]).alias("sig")))


def agreement(a: str, b: str, hashes: int) -> Column:
    """Share of signature entries on which the arrays ``a`` and ``b`` agree."""
    same = F.zip_with(F.col(a), F.col(b), lambda x, y: F.when(x == y, 1).otherwise(0))
    return F.aggregate(same, F.lit(0), lambda acc, v: acc + v) / F.lit(float(hashes))


def minhash_candidates(file_words: DataFrame, min_agreement: float = 0.5,
                       item: str = "file_id", hashes: int = SIGNATURE_HASHES,
                       bands: int = SIGNATURE_BANDS, seed: int = 17) -> DataFrame:
    """Candidate pairs ``<item>_a < <item>_b`` with ``agreement >= min_agreement``.

    ``file_words`` has ``item, word`` rows (repeats allowed). Files with
    identical signatures are linked to the smallest of them with agreement
    1.0; other pairs are found by banding and carry their measured agreement.
    """
    rows = _check(hashes, bands)
    a, b = f"{item}_a", f"{item}_b"
    sigs = signatures(file_words, item, hashes, seed).withColumn("_sk", F.xxhash64("sig"))
    groups = sigs.groupBy("_sk", "sig").agg(F.min(item).alias("_rep"))
    # Every file meets its group's representative in a join on the signature;
    # a group of many copies is one hot key, which adaptive execution splits.
    copies = (sigs.join(groups, ["_sk", "sig"]).where(F.col(item) != F.col("_rep"))
              .select(F.col("_rep").alias(a), F.col(item).alias(b), F.lit(1.0).alias("agreement")))
    reps = groups.select(F.col("_rep").alias(item), "sig")
    band_keys = F.transform(F.sequence(F.lit(0), F.lit(bands - 1)),
                            lambda j: F.xxhash64(j, F.slice("sig", j * rows + 1, rows)))
    banded = reps.select(item, F.posexplode(band_keys).alias("_band", "_key"))
    x, y = banded.alias("x"), banded.alias("y")
    pairs = (x.join(y, (F.col("x._band") == F.col("y._band")) & (F.col("x._key") == F.col("y._key"))
                    & (F.col(f"x.{item}") < F.col(f"y.{item}")))
             .select(F.col(f"x.{item}").alias(a), F.col(f"y.{item}").alias(b)).distinct())
    sa = reps.select(F.col(item).alias(a), F.col("sig").alias("_sa"))
    sb = reps.select(F.col(item).alias(b), F.col("sig").alias("_sb"))
    scored = (pairs.join(sa, a).join(sb, b)
              .select(a, b, agreement("_sa", "_sb", hashes).alias("agreement"))
              .where(F.col("agreement") >= min_agreement))
    return scored.unionByName(copies)
