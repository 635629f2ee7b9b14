"""Corpus preparation: from raw documents to encoded, mixed training text.

``STAGES`` lists the stages in order. Each takes ``(spark, docs, tables_dir)`` and
returns a DataFrame; ``run`` writes each result as Parquet under the session's
checkpoint folder and gives it to the next stage. All stages but the last return
the columns of ``docs``.

Rows without ``doc_id`` are kept by every stage. Rows that share a ``doc_id`` are
one document for near-duplicate removal, which keeps one of them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexoverlap.llm import bpe_text, mixing, personal_data, simhash, toxicity
from lexoverlap.llm.common import free_name, read, tokenizer_file
from lexoverlap.session import run_dir


def remove_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that score 0.5 or more for toxicity."""
    model = toxicity.learn_from_tables(docs, read(spark, tables_dir, "labels"))
    score = free_name(docs, "score")
    return toxicity.score(docs, model, docs.columns, score).where(F.col(score) < 0.5).drop(score)


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep the document with the smallest ``doc_id`` of each group of near copies."""
    found = simhash.near_duplicates(docs)
    copies = found.where("doc_id <> component_id").select("doc_id").distinct()
    single = docs.join(copies, "doc_id", "left_anti").select(docs.columns)
    repeated = found.groupBy("doc_id").count().where("count > 1 and doc_id is not null").select("doc_id")
    if repeated.isEmpty():
        return single
    return (single.join(repeated, "doc_id", "left_anti")
            .unionByName(single.join(repeated, "doc_id", "left_semi").dropDuplicates(["doc_id"])).select(docs.columns))


def redact_personal_data(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Replace personal data in the texts by placeholders."""
    text = personal_data.redact(F.col("text"))
    return docs.withColumns({"text": text} | ({"n_chars": F.length(text).cast("long")} if "n_chars" in docs.columns else {}))


def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Put the documents in an order that mixes their sources by target weights."""
    return mixing.mixed(docs)


def encode(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The token ids of each text: ``doc_id, source, slot, place, ids`` (little-endian 32-bit integers), ``decoded``, ``n_tokens``.

    Parquet files are not read in the order in which they were written. ``slot`` and
    ``place`` keep the mix: sorted by them, the rows stand in its order.
    """
    placed = mixing.schedule(docs.select("doc_id", "source", "text")).select("row.*", "mix.slot", "mix.place")
    coded = bpe_text.encode_decode(placed, tokenizer_file("word_bpe_49k.json"), ["source", "slot", "place"])
    return coded.withColumn("n_tokens", (F.octet_length("ids") / 4).cast("long"))


STAGES = [
    ("toxicity", remove_toxic),
    ("near duplicates", keep_one_of_near_copies),
    ("personal data", redact_personal_data),
    ("mixing", mix_sources),
    ("encoding", encode),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the ``documents`` of ``tables_dir``; the last one's rows."""
    docs, path = read(spark, tables_dir, "documents"), run_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, tables_dir).write.parquet(f"{path}/{number}")
        docs = spark.read.parquet(f"{path}/{number}")
    return docs
