"""Helpers shared by the operators of this package."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator
from contextlib import contextmanager

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from tokenizers import Tokenizer

ROWS_AT_ONCE = 256
ROWS_SENT_AT_ONCE = 1024
BATCH_ROWS = "spark.sql.execution.arrow.maxRecordsPerBatch"


def read(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """The table ``<tables_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def free_name(df: DataFrame, name: str) -> str:
    """``name``, with underscores added until no column of ``df`` has it."""
    taken = {c.lower() for c in df.columns}
    while name in taken:
        name += "_"
    return name


def once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once, however often ``use`` names it."""
    return F.transform(F.array(value), use)[0]


def map_texts(docs: DataFrame, run: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]],
              schema: StructType | str) -> DataFrame:
    """``docs.mapInArrow`` for rows with whole texts.

    Spark's usual batches of 10,000 texts take much memory on both sides, so the
    session's limit is lowered to ``ROWS_SENT_AT_ONCE`` rows and stays there.
    """
    conf = docs.sparkSession.conf
    if not 0 < int(conf.get(BATCH_ROWS)) <= ROWS_SENT_AT_ONCE:
        conf.set(BATCH_ROWS, ROWS_SENT_AT_ONCE)
    return docs.mapInArrow(run, schema)


def slices(batches: Iterator[pa.RecordBatch]) -> Iterator[dict[str, list]]:
    """The batches as short column dictionaries, so that few texts are Python strings at once."""
    for batch in batches:
        for at in range(0, batch.num_rows, ROWS_AT_ONCE):
            part = batch.slice(at, ROWS_AT_ONCE)
            yield {n: part.column(i).to_pylist() for i, n in enumerate(part.schema.names)}


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """The content of a tokenizer file (a vocabulary, so of bounded size).

    ``folder`` defaults to the one that TOKENIZER_DIR names. The driver reads
    the file once and jobs carry its content, so executors need no copy.
    """
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as f:
        return f.read()


def tokenizer(tokenizer_json: str) -> Tokenizer:
    """The tokenizer for use in a task, without threads of its own: a task has one core."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    return Tokenizer.from_str(tokenizer_json)


@contextmanager
def tokenizer_threads() -> Iterator[None]:
    """Lets tokenizers encode a batch in threads, for the rare one that would hold up its task."""
    os.environ["TOKENIZERS_PARALLELISM"] = "true"
    try:
        yield
    finally:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"


def remove_own(spark: SparkSession, path: str) -> None:
    """Remove a folder that the calling job has written itself in this run."""
    jvm_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    jvm_path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(jvm_path, True)
