"""The common-word ranking of two plain text files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lexoverlap.operators import counts as C
from lexoverlap.operators import ranking as R
from lexoverlap.operators.stopwords import remove_stopwords, stopword_set
from lexoverlap.operators.tokens import tag_corpus, tokenize, union_corpora
from lexoverlap.sources.files import read_corpus, read_ranking, read_stopword_file, write_ranking


def rank_text_files(spark: SparkSession, first: str, second: str, stopword_file: str, out_path: str,
                    k: int = 20) -> DataFrame:
    """Write the ``k`` best words common to two texts as one ``cnt<TAB>word`` file, and return its rows.

    ``first`` and ``second`` are files, folders or globs. The stopword file has
    entries separated by commas and line ends. Repeated lines count each time.
    Earlier output at ``out_path`` is emptied before the run.
    """
    R.check_k(k)
    write_ranking(spark.createDataFrame([], "pos int, cnt long, word string"), out_path, mode="overwrite")
    lines = union_corpora(tag_corpus(read_corpus(spark, first), 1), tag_corpus(read_corpus(spark, second), 2))
    stop = stopword_set(read_stopword_file(spark, stopword_file, "file"), "file")
    kept = remove_stopwords(tokenize(lines, keep=["corpus"]), stop)
    write_ranking(R.top_k(C.common_words(kept, [1, 2]), k), out_path, mode="overwrite")
    return read_ranking(spark, out_path)
