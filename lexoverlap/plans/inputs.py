"""Loading the tables and the token stream every corpus job starts from."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lexoverlap.operators.lines import counted_lines, unique_lines
from lexoverlap.operators.stopwords import stopword_set
from lexoverlap.operators.tokens import tokenize
from lexoverlap.sources.tables import read_table


def lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "corpus_lines")


def files(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "corpus_files")


def stop_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "stopword_lines")


def stored_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "stored_counts")


def ranking_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "ranking_lines")


def stopwords(spark: SparkSession, tables_dir: str, list_name: str) -> DataFrame:
    return stopword_set(stop_lines(spark, tables_dir), list_name)


def corpus_tokens(line_rows: DataFrame, file_rows: DataFrame,
                  corpora: list[int] | None = None, keep: tuple[str, ...] = (),
                  with_lang: bool = False, with_pos: bool = False) -> DataFrame:
    """Token rows ``corpus, *keep, word`` of the lines that count for a corpus.

    Each line_id counts once (its first delivery); lines of unknown files or
    of files without a corpus are left out.
    """
    needed = ["line_id", "file_id", "text", "ingested_at"]
    needed += [c for c in keep if c not in needed]
    counted = counted_lines(line_rows.select(needed), file_rows, corpora, with_lang)
    cols = ["corpus"] + (["lang"] if with_lang else []) + list(keep)
    return tokenize(counted, keep=cols, with_pos=with_pos)


def all_line_tokens(line_rows: DataFrame, keep: tuple[str, ...] = (),
                    with_pos: bool = False) -> DataFrame:
    """Token rows of every distinct line, whatever its file."""
    return tokenize(unique_lines(line_rows), keep=list(keep), with_pos=with_pos)
