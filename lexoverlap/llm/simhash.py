"""Near-duplicate groups by SimHash, found through an index of fingerprint bytes.

A fingerprint holds 64 majority bits over the hashes of a text's word shingles.
Fingerprints that differ in four bits or fewer have at least four of their eight
bytes in common, each at its own position. The index therefore files every
distinct fingerprint under byte positions and values, three at a time: twenty of
the triples of positions are enough for any four positions to contain one. Within a
list, shared bytes are tallied for each pair, pairs with fewer than four are
passed over, and the rest are verified by their differing bits.

A list yields a spanning forest of its links, not every pair. Long lists are cut
into blocks, and each pair of blocks is one piece of work, so no list has to fit
one task. Equal fingerprints are one entry, however many documents have them.

Null and blank texts have fingerprint zero. Rows with one ``doc_id`` are one
document; a row without ``doc_id`` links nothing, and takes the component of its
fingerprint if other rows have it, else null.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexoverlap.llm.common import map_texts, read, slices
from lexoverlap.operators.similarity import connected_components
from lexoverlap.session import run_dir

SHINGLE = 4
MAX_BITS = 4
SEED = 42
BLOCK = 10_000
HASHES_AT_ONCE = 1 << 16

# Positions fall into three groups; a triple lies in one group, or has two positions in one
# and one in the next. Any four positions then contain a triple.
GROUP = (0, 0, 0, 1, 1, 1, 2, 2)
TRIPLES = [t for t in combinations(range(8), 3)
           if any(sorted((GROUP[p] - g) % 3 for p in t) in ([0, 0, 0], [0, 0, 1]) for g in range(3))]


def fingerprint(text: str | None, shingle: int = SHINGLE) -> int:
    """The SimHash of a text, as a signed 64-bit integer."""
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    n = max(1, len(words) - shingle + 1)
    last = ends[min(shingle, len(words)) - 1:]
    ones = np.zeros(64, dtype=np.int64)
    for at in range(0, n, HASHES_AT_ONCE):
        part = slice(at, min(n, at + HASHES_AT_ONCE))
        hashes = np.fromiter((xxhash.xxh64_intdigest(joined[a:b], SEED) for a, b in
                              zip(starts[part].tolist(), last[part].tolist())), np.uint64)
        ones += np.unpackbits(hashes.astype(">u8").view(np.uint8).reshape(-1, 8), axis=1).sum(0, dtype=np.int64)
    return int(np.packbits(2 * ones > n).view(">i8")[0])


def fingerprints(docs: DataFrame, shingle: int = SHINGLE) -> DataFrame:
    """``doc_id, fingerprint`` for each row."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            yield pa.RecordBatch.from_pydict({
                "doc_id": pa.array(part["doc_id"], pa.int64()),
                "fingerprint": pa.array([fingerprint(t, shingle) for t in part["text"]], pa.int64())})

    return map_texts(docs.select(F.col("doc_id").cast("long"), "text"), run, "doc_id long, fingerprint long")


def forest(prints: np.ndarray, max_bits: int = MAX_BITS) -> list[tuple[int, int]]:
    """Pairs of positions that connect all of ``prints`` (unsigned) that links connect."""
    out = []
    rest = np.arange(len(prints))
    while len(rest) > 1:
        reached, rest = [rest[0]], rest[1:]
        while reached and len(rest):
            a = reached.pop()
            differing = prints[rest] ^ prints[a]
            shared = (differing.view(np.uint8).reshape(-1, 8) == 0).sum(1)
            near = (shared >= 8 - max_bits) & (np.bitwise_count(differing) <= max_bits)
            found, rest = rest[near], rest[~near]
            out += [(int(a), int(b)) for b in found]
            reached += found.tolist()
    return out


def near_links(prints: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """``a, b``: documents whose links connect all near fingerprints of ``prints`` (``doc_id, fingerprint``)."""
    if not 0 <= max_bits <= 4:
        raise ValueError("the index finds fingerprints that differ in at most four bits")
    byte = [F.shiftrightunsigned("fingerprint", 8 * p).bitwiseAND(F.lit(255)) for p in range(8)]
    keys = F.array(*(F.lit(k << 24) + byte[a] * 65536 + byte[b] * 256 + byte[c]
                     for k, (a, b, c) in enumerate(TRIPLES)))
    filed = prints.select("doc_id", "fingerprint", F.explode(keys).alias("key"))
    sizes = filed.groupBy("key").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    blocks = F.ceil(F.col("n") / BLOCK).cast("int")
    own = F.pmod(F.xxhash64("doc_id"), F.col("blocks")).cast("int")
    # With several blocks, an entry goes to each pair of blocks that has its own.
    partner = F.when(F.col("blocks") == 1, F.array(F.lit(0))).otherwise(
        F.array_remove(F.sequence(F.lit(0), F.col("blocks") - 1), F.col("own")))
    work = (filed.join(sizes.withColumn("blocks", blocks), "key").withColumn("own", own)
            .withColumn("other", F.explode(partner))
            .select("key", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j"),
                    "fingerprint", "doc_id"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ("key", "i", "j", "fingerprint", "doc_id")
        held = [np.zeros(0, dtype=np.int64)] * 5

        def linked(columns: list[np.ndarray]) -> pa.RecordBatch:
            new = np.any([c[1:] != c[:-1] for c in columns[:3]], axis=0)
            edges = [0, *(np.flatnonzero(new) + 1).tolist(), len(columns[0])]
            prints, ids = columns[3].view(np.uint64), columns[4]
            pairs = [(ids[x + a], ids[x + b]) for x, y in zip(edges, edges[1:]) if y - x > 1
                     for a, b in forest(prints[x:y], max_bits)]
            found = np.array(pairs, dtype=np.int64).reshape(-1, 2)
            return pa.RecordBatch.from_pydict({"a": pa.array(found[:, 0]), "b": pa.array(found[:, 1])})

        for batch in batches:
            columns = [np.concatenate((h, batch.column(n).to_numpy(zero_copy_only=False).astype(np.int64)))
                       for h, n in zip(held, names)]
            if not len(columns[0]):
                continue
            # The last piece of work may go on in the next batch.
            same = np.all([c == c[-1] for c in columns[:3]], axis=0)
            at = len(same) - int(np.argmin(same[::-1])) if not same.all() else 0
            held = [c[at:] for c in columns]
            if at:
                yield linked([c[:at] for c in columns])
        if len(held[0]):
            yield linked(held)

    return (work.repartition("key", "i", "j").sortWithinPartitions("key", "i", "j")
            .mapInArrow(run, "a long, b long").distinct())


def near_duplicates(docs: DataFrame, shingle: int = SHINGLE, max_bits: int = MAX_BITS) -> DataFrame:
    """``doc_id, fingerprint, component_id`` for each row; a component is named by its smallest ``doc_id``."""
    spark = docs.sparkSession
    path = run_dir(spark, "fingerprints")
    fingerprints(docs, shingle).write.parquet(path)
    stored = spark.read.parquet(path)
    distinct = stored.na.drop().groupBy("fingerprint").agg(F.min("doc_id").alias("doc_id"))
    groups = connected_components(near_links(distinct, max_bits), "a", "b").withColumnRenamed("node", "doc_id")
    named = (distinct.join(groups, "doc_id", "left")
             .select("fingerprint", F.coalesce("component", "doc_id").alias("component_id")))
    return stored.join(named, "fingerprint", "left").select("doc_id", "fingerprint", "component_id")


def document_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate groups of all ``documents``, with fingerprints as 16 hexadecimal digits."""
    found = near_duplicates(read(spark, tables_dir, "documents"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")
