"""Passages that two texts share word for word, at full length and without comparing pairs of places.

Only places where a run of the least length begins that occurs on both sides are looked at, usually a small part of all. Runs of
2, 4, 8, ... times that length get a name, made from the names of their two halves. Again only runs that occur
on both sides are kept, so the tables shrink as the runs grow, and the number of rounds grows with the logarithm
of the longest shared passage.

Then every place of side A grows its longest shared run, by ever smaller pieces: a piece is added if the longer run is still found on
side B. The last pieces are shorter than the least length; a run of that length that ends with the piece stands for it.
A run's name depends on its words alone. Places of side B follow the same way. One that goes on while
places of side A stay behind leaves a single mark there for all that went the same way. The mark tells that what
ends here is part of something longer.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lexoverlap.operators.positions import BLOCK_WORDS
from lexoverlap.session import shared_dir


def _name(*parts: str) -> Column:
    """A 128-bit name: 64 bits are too few for the runs of a very large corpus."""
    return F.struct(*[F.xxhash64(F.lit(seed), *parts).alias(f"h{seed}") for seed in (1, 2)])


def _on_both_sides(rows: DataFrame, name: str, *more: Column) -> DataFrame:
    return rows.groupBy(name).agg(F.bool_or("in_a").alias("_a"), F.bool_or(~F.col("in_a")).alias("_b"), *more).where("_a and _b").drop("_a", "_b")


def _shared_places(blocks: DataFrame, n: int) -> DataFrame:
    """``pos, in_a, words`` of the runs of ``n`` words that both sides have; ``words`` is the array of them."""
    def runs(words: Column) -> Column:
        last = F.least(F.size(words) - n, (F.col("block") + 1) * BLOCK_WORDS - 1 - F.col("start")).cast("int")
        return F.when(last >= 0, F.transform(F.sequence(F.lit(0), last), lambda i: F.xxhash64(F.slice(words, i + 1, n))))

    def each(found: Column, words: Column) -> Column:
        inside = F.filter(found, lambda p: (p >= F.col("start")) & (p <= F.col("start") + F.size(words) - n))
        return F.transform(inside, lambda p: F.struct(p.alias("pos"), F.slice(words, (p - F.col("start") + 1).cast("int"), n).alias("words")))

    # The array of one element makes Spark split a text once, not for each run.
    split = F.array(F.split("text", " "))
    hashed = (blocks.select("start", "in_a", F.posexplode(F.transform(split, runs)[0]).alias("_i", "run"))
              .select((F.col("start") + F.col("_i")).alias("pos"), "in_a", "run"))
    both = [F.bool_or(side).over(Window.partitionBy("run")) for side in (F.col("in_a"), ~F.col("in_a"))]
    # Few places are left, so only these get their words back, which tell apart what has the same hash by chance.
    places = (hashed.select("pos", (both[0] & both[1]).alias("shared")).where("shared")
              .groupBy(F.floor(F.col("pos") / BLOCK_WORDS).alias("block")).agg(F.collect_list("pos").alias("found")))
    return blocks.join(places, "block").select("in_a", F.inline(F.transform(split, lambda words: each(F.col("found"), words))[0]))


def _shared_runs(places: DataFrame, n: int) -> list[DataFrame]:
    """For ``n``, 2 ``n``, 4 ``n``, ... words: ``pos, in_a, run`` of the runs found on both sides."""
    runs, levels = places.select("pos", "in_a", _name("words").alias("run")), []
    while True:
        runs = runs.join(_on_both_sides(runs, "run"), "run", "left_semi").select("pos", "in_a", "run").checkpoint()
        if runs.isEmpty():
            return levels
        levels.append(runs)
        rest = runs.select((F.col("pos") - (n << len(levels) - 1)).alias("pos"), F.col("run").alias("rest"))
        runs = runs.join(rest, "pos").select("pos", "in_a", _name("run", "rest").alias("run"))


def _start(levels: list[DataFrame], level: int, n: int) -> DataFrame:
    """Places whose longest run in ``levels`` is that of ``level``, with ``n`` words, and the places of B that they may follow."""
    runs = levels[level]
    if level + 1 < len(levels):
        runs = runs.join(levels[level + 1].select("pos", F.lit(True).alias("longer")), "pos", "left")
    else:
        runs = runs.withColumn("longer", F.lit(None).cast("boolean"))
    rows = runs.select("pos", "in_a", F.lit(n).cast("long").alias("words"), "run", F.col("longer").isNotNull().alias("longer"))
    return _followed(rows.where("not (in_a and longer)"))


def _followed(rows: DataFrame) -> DataFrame:
    """``rows`` without those of side B whose run no place of side A has."""
    return rows.join(rows.where("in_a").select("run").distinct(), "run", "left_semi")


def shared_passages(blocks: DataFrame, min_words: int = 4) -> DataFrame:
    """``passage, words, cnt_a, cnt_b``: each distinct passage of both sides that is not part of a longer one.

    ``blocks`` are ``text_blocks`` with ``min_words - 1`` words more and the side ``in_a`` (true: A). Occurrences may overlap.
    """
    shared_dir(blocks.sparkSession)
    places = _shared_places(blocks, min_words).checkpoint()
    levels = _shared_runs(places, min_words)
    if not levels:
        return blocks.sparkSession.createDataFrame([], "passage string, words long, cnt_a long, cnt_b long")
    top = len(levels) - 1
    rows = _start(levels, top, min_words << top)
    longer = [(level, min_words << level) for level in range(top - 1, -1, -1)]
    for level, more in longer + [(None, 1 << i) for i in range((min_words - 1).bit_length() - 1, -1, -1)]:
        # A piece of fewer than min_words words lies at the end of a run of min_words.
        back = 0 if level is not None else min_words - more
        piece = levels[level or 0].select((F.col("pos") + back).alias("next"), F.col("run").alias("piece"))
        tried = (rows.withColumn("next", F.col("pos") + F.col("words")).join(piece, "next", "left").withColumn("more", F.lit(more))
                 .withColumn("grown", F.when(F.col("piece").isNotNull(), _name("run", "piece", "more"))))
        # Of the places of B that go on together, the first leaves the mark.
        found = _on_both_sides(tried.where("grown is not null"), "grown", F.min(F.when(~F.col("in_a"), F.col("pos"))).alias("first"))
        tried = tried.join(found, "grown", "left").checkpoint()
        moved = tried.where("first is not null").select("pos", "in_a", (F.col("words") + more).alias("words"), F.col("grown").alias("run"), "longer")
        stayed = tried.where("first is null").select("pos", "in_a", "words", "run", "longer")
        marks = tried.where("not in_a and pos = first").select("pos", "in_a", "words", "run", F.lit(True).alias("longer"))
        rows = moved.unionByName(_followed(stayed.unionByName(marks.distinct())))
        if level is not None:
            rows = rows.unionByName(_start(levels, level, more))
        rows = rows.checkpoint()

    before = rows.where("in_a").select((F.col("pos") + 1).alias("pos"), F.lit(True).alias("in_a"), (F.col("words") - 1).alias("words"), F.lit(True).alias("inside"))
    found = (rows.join(before, ["pos", "in_a", "words"], "left").groupBy("run", "words")
             .agg(F.min(F.when(F.col("in_a"), F.col("pos"))).alias("start"), F.count_if("in_a").alias("cnt_a"), F.count_if(~F.col("in_a")).alias("cnt_b"),
                  F.bool_or(F.col("longer") | F.col("inside").isNotNull()).alias("part"))
             .where("not part").select("start", "words", "cnt_a", "cnt_b"))
    return _with_text(found, places, min_words)


def _with_text(found: DataFrame, places: DataFrame, n: int) -> DataFrame:
    """``found`` with the text of each passage: the first words of its runs of ``n`` words, and the rest of the last run."""
    last = F.col("start") + F.col("words") - n
    runs = found.select("*", F.explode(F.sequence("start", last)).alias("pos")).join(places.select("pos", F.col("words").alias("run")), "pos")
    part = F.when(F.col("pos") == last, F.array_join("run", " ")).otherwise(F.col("run")[0])
    text = F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("pos", part.alias("part")))), lambda p: p["part"]), " ")
    return runs.groupBy("start", "words", "cnt_a", "cnt_b").agg(text.alias("passage")).select("passage", "words", "cnt_a", "cnt_b")
