"""Quality rules: text repetition inside a document, and lines that a host repeats across documents.

Base rules fail a document with fewer than ten words, or with over a fifth of
its words in five-word windows that the document repeats.

Then lines count across documents. A line is normalised (lower case, one zero
for each number, one space for white space) and hashed, and the distinct
documents holding it are counted for each host. A line in more than
``MAX_DOCUMENTS`` documents of its host is boilerplate and is removed from them. A
line of fewer than ``LONG_LINE`` different words can repeat by chance, so it must
also be in more than ``MAX_SHARE`` of the documents. A document is depleted, and
so rejected, if fewer than ten words or less than ``LEAST_LEFT`` of its words are left.

Null texts have no words and stay null; a null host is a host of its own.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lexoverlap.llm.common import map_texts, once, read, slices
from lexoverlap.session import run_dir

LEAST_WORDS = 10
WINDOW = 5
SYMBOLS = "#*$%&|<>"
SPACE = " \t\n\x0b\f\r"
MAX_DOCUMENTS = 20
MAX_SHARE = 0.002
LONG_LINE = 8
LEAST_LEFT = 0.3
NUMBER = re.compile(rb"[0-9]+")


def repeated_words(words: list[bytes], window: int = WINDOW) -> int:
    """How many words lie in a window of ``window`` words that occurs twice or more."""
    n = len(words) - window + 1
    if n < 2:
        return 0
    seen: dict[bytes, int] = {}
    first = np.fromiter((seen.setdefault(w, len(seen)) for w in words), np.int64, len(words))
    if len(seen) == len(words):
        return 0
    # Numbers for ever longer runs: a run's number is that of its start and its last word.
    runs = first
    for k in range(1, window):
        _, runs = np.unique(runs[:len(words) - k] * len(seen) + first[k:], return_inverse=True)
    twice = np.bincount(runs)[runs] > 1
    edge = np.zeros(len(words) + 1, dtype=np.int64)
    edge[:n] += twice
    edge[window:] -= twice
    return int(np.count_nonzero(np.cumsum(edge[:-1])))


def repeated_lines(lines: list[str]) -> int:
    """How many lines with a word equal an earlier line."""
    with_words = [x for x in lines if x.strip(SPACE)]
    return len(with_words) - len(set(with_words))


def line_hashes(lines: list[str]) -> list[dict]:
    """Each distinct normalised line with a word: its ``hash``, the ``words`` in all its copies, where they stand (``at``), and if it is ``long``."""
    out: dict[int, dict] = {}
    for at, line in enumerate(lines):
        words = line.lower().encode().split()
        if words:
            normal = NUMBER.sub(b"0", b" ".join(words))
            key = xxhash.xxh64_intdigest(normal) - (1 << 63)
            found = out.get(key)
            if found is None:
                long = len(words) >= LONG_LINE and len(set(normal.split())) >= LONG_LINE
                found = out[key] = {"hash": key, "words": 0, "at": [], "long": long}
            found["words"] += len(words)
            found["at"].append(at)
    return [*out.values()]


def measures(docs: DataFrame) -> DataFrame:
    """``key, host``, the base figures, and ``lines`` (``hash, words, at, long`` of each distinct line)."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            rows = []
            for text in part["text"]:
                text = text or ""
                words, lines = text.encode().split(), text.split("\n")
                rows.append((len(words), len(text) - sum(map(text.count, SPACE)), sum(map(text.count, SYMBOLS)),
                             repeated_lines(lines), repeated_words(words), line_hashes(lines)))
            columns = list(zip(*rows))
            lines_type = pa.list_(pa.struct([("hash", pa.int64()), ("words", pa.int64()), ("at", pa.list_(pa.int32())),
                                             ("long", pa.bool_())]))
            yield pa.RecordBatch.from_arrays(
                [pa.array(part["key"], pa.binary()), pa.array(part["host"], pa.string()),
                 *(pa.array(c, pa.int64()) for c in columns[:5]),
                 pa.array(columns[5], lines_type)],
                names=["key", "host", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "lines"])

    return map_texts(
        docs.select("key", "host", "text"), run,
        "key binary, host string, n_words long, word_chars long, n_symbols long, n_dup_lines long, "
        "n_repeat_words long, lines array<struct<hash:long,words:long,at:array<int>,long:boolean>>")


def without_lines(text: Column, removed: Column) -> Column:
    """The text without the lines at the places ``removed``."""
    def left(lines: Column) -> Column:
        places = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), removed)
        return F.array_join(F.transform(places, lambda i: F.get(lines, i)), "\n")

    return F.when(removed.isNull(), text).otherwise(once(F.split(text, "\n", -1), left))


def assess(docs: DataFrame, max_documents: int = MAX_DOCUMENTS, max_share: float = MAX_SHARE,
           least_left: float = LEAST_LEFT) -> DataFrame:
    """One row for each row of ``docs`` (``doc_id, host, text``): the figures, ``kept`` and the cleaned ``text``.

    Besides the base figures: ``n_common_words`` (words in lines that the host
    repeats), ``base_failed`` and ``kept``. ``text`` is the text without those lines.
    """
    spark = docs.sparkSession
    path = run_dir(spark, "quality-measures")
    # Equal texts of a host have equal figures and lose the same lines, so the text itself is the key.
    keyed = docs.select(F.col("doc_id").cast("long"), F.coalesce(F.concat(F.lit("="), "host"), F.lit("")).alias("host"),
                        "text", F.unhex(F.sha2(F.coalesce("text", F.lit("")), 256)).alias("key"))
    # Stored once, as both the counts and the verdicts come from it; the row number is fixed by that.
    measures(keyed).withColumn("row", F.monotonically_increasing_id()).write.option("compression", "zstd").parquet(path)
    stored = spark.read.parquet(path)
    lines = stored.select("row", "host", F.inline("lines"))
    sizes = stored.groupBy("host").agg(F.count(F.lit(1)).alias("documents"))
    common = (lines.groupBy("host", "hash").agg(F.count(F.lit(1)).alias("n"), F.max("long").alias("long")).where(F.col("n") > max_documents)
              .join(sizes, "host").where(F.col("long") | (F.col("n") > max_share * F.col("documents"))).select("host", "hash"))
    removed = (lines.join(common, ["host", "hash"]).groupBy("row")
               .agg(F.sum("words").alias("n_common_words"), F.flatten(F.collect_list("at")).alias("removed")))
    left = F.col("n_words") - F.col("n_common_words")
    base_failed = (F.col("n_words") < LEAST_WORDS) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    verdicts = (stored.drop("lines").join(removed, "row", "left").drop("row").dropDuplicates(["host", "key"])
                .fillna(0, ["n_common_words"]).withColumn("base_failed", base_failed)
                .withColumn("kept", ~F.col("base_failed") & (left >= LEAST_WORDS) & (left >= least_left * F.col("n_words"))))
    return (keyed.join(verdicts, ["host", "key"])
            .select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                    "base_failed", "kept", "n_common_words", without_lines(F.col("text"), F.col("removed")).alias("text")))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Assess all ``documents``, each source as a host."""
    docs = read(spark, tables_dir, "documents")
    return assess(docs.select("doc_id", F.col("source").alias("host"), "text"))
