"""Readers and writers: Parquet tables, text files, stored counts and rankings."""

from lexoverlap.sources.tables import SCHEMAS, read_table
from lexoverlap.sources.files import (
    read_corpus,
    read_counts,
    read_ranking_files,
    read_stopword_file,
    write_counts,
    write_ranking,
)

__all__ = [
    "SCHEMAS",
    "read_table",
    "read_corpus",
    "read_counts",
    "read_ranking_files",
    "read_stopword_file",
    "write_counts",
    "write_ranking",
]
