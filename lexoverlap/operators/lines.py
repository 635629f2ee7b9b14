"""Line-level cleaning: redelivered copies, corpus membership, quarantine."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lexoverlap.functions.text import has_token

LINE_COLUMNS = ["line_id", "file_id", "line_no", "text", "written_at", "ingested_at"]


def first_deliveries(lines: DataFrame, **instead: Column) -> DataFrame:
    """One row per ``line_id``: its first delivery.

    Delivery is at least once, so a line may arrive several times. The copy
    with the earliest ``ingested_at`` is kept (ties broken by file, position,
    write time and a hash of the text, so the choice is deterministic).
    Select only the columns that are needed: all of them are shuffled. This is one shuffle
    on ``line_id``, a key with at most a handful of rows, so it cannot skew.
    ``instead`` gives what to keep in place of a column, such as the length of ``text``; the
    same copy is chosen.
    """
    cols = [c for c in LINE_COLUMNS if c in lines.columns and c != "line_id"]
    order_cols = [c for c in ("ingested_at", "file_id", "line_no", "written_at") if c in cols]
    if "text" in cols:
        order_cols.append(F.xxhash64("text"))
    picked = lines.groupBy("line_id").agg(
        F.min_by(F.struct(*[instead.get(c, F.col(c)).alias(c) for c in cols]), F.struct(*order_cols)).alias("_first"),
        F.count(F.lit(1)).alias("copies"),
    )
    return picked.select("line_id", *[F.col(f"_first.{c}").alias(c) for c in cols], "copies")


def unique_lines(lines: DataFrame) -> DataFrame:
    """First deliveries without the ``copies`` column."""
    return first_deliveries(lines).drop("copies")


def file_corpus(files: DataFrame, corpora: list[int] | None = None,
                with_lang: bool = False) -> DataFrame:
    """``file_id, corpus[, lang]`` of files that belong to a corpus.

    Files with a null corpus belong to none; ``corpora`` restricts the result
    to the listed corpora.
    """
    cols = ["file_id", "corpus"] + (["lang"] if with_lang else [])
    out = files.select(*cols).where(F.col("corpus").isNotNull())
    if corpora is not None:
        out = out.where(F.col("corpus").isin(list(corpora)))
    return out


def attach_corpus(lines: DataFrame, files: DataFrame, corpora: list[int] | None = None,
                  with_lang: bool = False) -> DataFrame:
    """Inner-join lines to their file's corpus (and language).

    Lines of files missing from the manifest or with a null corpus drop out.
    Spark broadcasts the manifest side while it is below its size threshold,
    else it shuffles both sides.
    """
    lookup = file_corpus(files, corpora, with_lang)
    return lines.join(lookup, "file_id", "inner")


def counted_lines(lines: DataFrame, files: DataFrame, corpora: list[int] | None = None,
                  with_lang: bool = False) -> DataFrame:
    """Lines that take part in corpus counts: each line_id once, with its corpus."""
    return attach_corpus(unique_lines(lines), files, corpora, with_lang)


def classify_lines(lines: DataFrame, files: DataFrame) -> DataFrame:
    """First deliveries with a ``reason`` column: null when countable.

    Reasons, checked in this order: ``unknown_file`` (file missing from the
    manifest), ``no_corpus`` (file has a null corpus), ``empty_text`` (no token).
    """
    lookup = files.select("file_id", "corpus", "lang").withColumn("_known", F.lit(True))
    joined = unique_lines(lines).join(lookup, "file_id", "left")
    reason = (F.when(F.col("_known").isNull(), F.lit("unknown_file"))
              .when(F.col("corpus").isNull(), F.lit("no_corpus"))
              .when(~has_token("text"), F.lit("empty_text")))
    return joined.withColumn("reason", reason).drop("_known")
