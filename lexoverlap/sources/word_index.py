"""A stored index of words by their letters, for searches with wildcards.

* ``words``: ``id, word, cnt``; the id is a hash.
* ``letters``: ``part, id``, sorted by ``part``: every letter of a word and every pair of neighbouring ones. A space,
  which no word contains, stands for the start and the end of the word.

A search reads the parts that its pattern holds and checks the words that have all of them.
"""

from __future__ import annotations

import re
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def write_word_index(counts: DataFrame, path: str) -> None:
    """Store the index of ``counts`` (``word, cnt``, each word once) in the new folder ``path``."""
    (counts.select(F.xxhash64("word").alias("id"), "word", "cnt").repartitionByRange("id").sortWithinPartitions("id").write.parquet(f"{path}/words"))
    letters = F.regexp_extract_all(F.concat(F.lit(" "), "word", F.lit(" ")), F.lit("(?s)."), F.lit(0))
    words = counts.sparkSession.read.parquet(f"{path}/words").select("id", letters.alias("letters"))
    following = F.slice("letters", F.lit(2), F.size("letters") - 1)
    pairs = F.zip_with(F.slice("letters", F.lit(1), F.size("letters") - 1), following, lambda x, y: F.concat(x, y))
    parts = words.select("id", F.explode(F.array_distinct(F.concat("letters", pairs))).alias("part"))
    parts.repartitionByRange("part", "id").sortWithinPartitions("part", "id").write.parquet(f"{path}/letters")


def parts_of(pattern: str) -> set[str]:
    """The pairs of letters that every fitting word has, or the single letters if there are no pairs."""
    pieces = re.split(r"[*?]", f" {pattern} ")
    return {p[i:i + 2] for p in pieces for i in range(len(p) - 1)} or set("".join(pieces)) - {" "}


def _fits(pattern: str) -> str:
    wild = {"*": ".*", "?": "."}
    return r"(?s)\A" + "".join(wild.get(c) or re.escape(c) for c in pattern) + r"\z"


def search_words(spark: SparkSession, path: str, patterns: list[str]) -> DataFrame:
    """``pattern, word, cnt`` of all words that fit a pattern as a whole.

    ``*`` stands for any run of characters, also an empty one, and ``?`` for exactly one.
    A pattern without any letter has to read all words.
    """
    patterns = list(dict.fromkeys(patterns))
    words = spark.read.parquet(f"{path}/words")
    needed = [(p, part, len(parts_of(p))) for p in patterns for part in sorted(parts_of(p))]
    listed = spark.read.parquet(f"{path}/letters").where(F.col("part").isin([part for _, part, _ in needed]))
    # A few rows for each pattern.
    wanted = F.broadcast(spark.createDataFrame(needed, "pattern string, part string, parts int"))
    ids = listed.join(wanted, "part").groupBy("pattern", "id", "parts").agg(F.count(F.lit(1)).alias("n")).where("n >= parts")
    found = ids.select("pattern", "id").join(words, "id").select("pattern", "word", "cnt")
    for p in patterns:
        if not parts_of(p):
            found = found.unionByName(words.select(F.lit(p).alias("pattern"), "word", "cnt"))
    return found.where(reduce(lambda x, y: x | y, [(F.col("pattern") == p) & F.col("word").rlike(_fits(p)) for p in patterns], F.lit(False)))
