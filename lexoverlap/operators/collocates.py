"""Collocates: words that occur close to each other more often than their counts suggest."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lexoverlap.functions.text import tokens
from lexoverlap.operators.stopwords import remove_stopwords

NUMBERED_WORDS = 1 << 17


def followers(text: str | Column, span: int) -> Column:
    """For each token of ``text``, the struct of the ``word`` and the array ``after`` of the next ``span`` tokens."""
    def each(words: Column) -> Column:
        return F.transform(words, lambda w, i: F.struct(w.alias("word"), F.slice(words, i + 2, span).alias("after")))

    # The array of one element makes Spark split the text once, not for each token.
    return F.flatten(F.transform(F.array(tokens(text)), each))


def collocates(lines: DataFrame, stop: DataFrame, span: int = 5, k: int = 10) -> DataFrame:
    """``word, pos, collocate, together, score``: up to ``k`` words most strongly tied to each word.

    ``together`` counts the pairs of places at most ``span`` apart in a ``text`` of ``lines`` that hold
    the two words. ``score`` is twice that by the sum of both words' occurrences. Words of ``stop`` take no part
    but keep their places.

    Each pair of words is counted once, whichever comes first, and summed in every task
    before the shuffle, so a word found in a third of all lines fills no task. The most frequent words, up to
    ``NUMBERED_WORDS``, have a number that every task knows, so a pair of them travels as one number.
    """
    near = remove_stopwords(lines.select(F.inline(followers("text", span))), stop)
    occurrences = near.groupBy("word").agg(F.count(F.lit(1)).alias("n"))
    by_count = [F.desc("n"), F.col("word")]
    numbered = (occurrences.orderBy(*by_count).limit(NUMBERED_WORDS)
                .withColumn("number", F.row_number().over(Window.orderBy(*by_count)).cast("long") - 1))

    def number(rows: DataFrame, word: str, out: str) -> DataFrame:
        return rows.join(F.broadcast(numbered.select(F.col("word").alias(word), F.col("number").alias(out))), word, "left")

    pairs = number(near, "word", "x").select("word", "x", F.explode("after").alias("other")).where("word <> other")
    pairs = number(remove_stopwords(pairs, stop, "other"), "other", "y")
    pair = F.least("x", "y") * NUMBERED_WORDS + F.greatest("x", "y")
    known = F.col("x").isNotNull() & F.col("y").isNotNull()
    together = (pairs.select(F.when(known, pair).alias("pair"), F.when(~known, F.least("word", "other")).alias("a"),
                             F.when(~known, F.greatest("word", "other")).alias("b"))
                .groupBy("pair", "a", "b").agg(F.count(F.lit(1)).alias("together")))

    def of(words: DataFrame, key: str, side: str) -> DataFrame:
        return words.select(F.col(key).alias(f"key_{side}"), F.col("word").alias(f"word_{side}"), F.col("n").alias(f"n_{side}"))

    frequent = (together.where("pair is not null")
                .select("together", F.floor(F.col("pair") / NUMBERED_WORDS).alias("key_a"), (F.col("pair") % NUMBERED_WORDS).alias("key_b"))
                .join(F.broadcast(of(numbered, "number", "a")), "key_a").join(F.broadcast(of(numbered, "number", "b")), "key_b"))
    others = (together.where("pair is null").select("together", F.col("a").alias("key_a"), F.col("b").alias("key_b"))
              .join(of(occurrences, "word", "a"), "key_a").join(of(occurrences, "word", "b"), "key_b"))
    columns = ["word_a", "word_b", "together", (2 * F.col("together") / (F.col("n_a") + F.col("n_b"))).alias("score")]
    scored = frequent.select(*columns).unionByName(others.select(*columns))
    both = scored.select(F.inline(F.array(F.struct(F.col("word_a").alias("word"), F.col("word_b").alias("collocate"), "together", "score"),
                                          F.struct(F.col("word_b").alias("word"), F.col("word_a").alias("collocate"), "together", "score"))))
    order = Window.partitionBy("word").orderBy(F.desc("score"), "collocate")
    return both.withColumn("pos", F.row_number().over(order)).where(F.col("pos") <= k).select("word", "pos", "collocate", "together", "score")
