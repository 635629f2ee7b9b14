"""Topics of all files by a distributed topic model, and how much of each corpus they cover."""

from __future__ import annotations

import pyarrow as pa
from pyspark.ml.feature import CountVectorizer, StopWordsRemover
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lexoverlap.functions.text import tokens
from lexoverlap.operators import topic_model
from lexoverlap.operators.lines import unique_lines
from lexoverlap.plans import inputs
from lexoverlap.session import run_dir

PART_LINES = 500
VOCABULARY = 1 << 16


def file_parts(lines: DataFrame, files: DataFrame) -> DataFrame:
    """``file_id, corpus, words``: the tokens of up to ``PART_LINES`` neighbouring line numbers of a file.

    A file that keeps growing gives ever more parts, not an ever larger one.
    """
    own = unique_lines(lines.select("line_id", "file_id", "line_no", "text", "ingested_at")).join(files.select("file_id", "corpus"), "file_id")
    return (own.groupBy("file_id", "corpus", F.floor(F.col("line_no") / PART_LINES).alias("part"))
            .agg(F.flatten(F.collect_list(tokens("text"))).alias("words")).drop("part"))


def learn_topics(parts: DataFrame, stopwords: list[str], out_dir: str, k: int = 8, iterations: int = 30, seed: int = 5) -> DataFrame:
    """Learn ``k`` topics from all ``parts``, store the model under ``out_dir`` and return ``parts`` with ``topics``, a share for each.

    The ``VOCABULARY`` most frequent words that occur in two parts or more carry the topics.
    """
    spark = parts.sparkSession
    stop = StopWordsRemover(inputCol="words", outputCol="kept", stopWords=stopwords, caseSensitive=True)
    stop.transform(parts).select("file_id", "corpus", "kept").write.parquet(f"{out_dir}/parts")
    parts = spark.read.parquet(f"{out_dir}/parts")
    counter = CountVectorizer(inputCol="kept", outputCol="features", vocabSize=VOCABULARY, minDF=2.0).fit(parts)
    # Every pass reads the word counts again, so they are stored.
    counter.transform(parts).select("file_id", "corpus", F.size("kept").alias("n"), "features").write.parquet(f"{out_dir}/features")
    features = spark.read.parquet(f"{out_dir}/features")
    weights, prior = topic_model.learn(features, len(counter.vocabulary), k, iterations, seed)
    # One row for each word of the bounded vocabulary.
    spark.createDataFrame(pa.table({"word": counter.vocabulary, "weights": pa.array(list(weights), pa.list_(pa.float64()))})).write.parquet(f"{out_dir}/topics")
    return topic_model.with_topics(features, weights, prior)


def topic_words(spark: SparkSession, out_dir: str, n: int = 10) -> DataFrame:
    """``topic, words``: the ``n`` heaviest words of each topic of a stored model."""
    heaviest = Window.partitionBy("topic").orderBy(F.desc("weight"), "word")
    words = spark.read.parquet(f"{out_dir}/topics").select("word", F.posexplode("weights").alias("topic", "weight"))
    return (words.withColumn("at", F.row_number().over(heaviest)).where(F.col("at") <= n).groupBy("topic")
            .agg(F.array_sort(F.collect_list(F.struct("at", "word")))["word"].alias("words")))


def corpus_topics(spark: SparkSession, tables_dir: str, stoplist: str = "core", k: int = 8, out_dir: str | None = None) -> DataFrame:
    """``corpus, topic, share, words``: the share of each topic in the words of each corpus, with the topic's main words.

    All files of the manifest take part in learning, also those without a corpus. The model is stored
    under ``out_dir`` or a new folder. A corpus without any kept word has no rows.
    """
    out = out_dir or run_dir(spark, "corpus-topics")
    # A stopword list doesn't grow with the corpora.
    stop = [r.word for r in inputs.stopwords(spark, tables_dir, stoplist).collect()]
    found = learn_topics(file_parts(inputs.lines(spark, tables_dir), inputs.files(spark, tables_dir)), stop, out, k)
    shares = (found.where("corpus is not null and n > 0").select("corpus", "n", F.posexplode("topics").alias("topic", "share"))
              .groupBy("corpus", "topic").agg((F.sum(F.col("n") * F.col("share")) / F.sum("n")).alias("share")))
    return shares.join(topic_words(spark, out), "topic").select("corpus", "topic", "share", "words")
