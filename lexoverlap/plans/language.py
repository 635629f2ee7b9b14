"""Learn each file's language from its words and predict it for every file.

A nearest-centroid model written as DataFrame aggregations: every file
becomes a vector of lower-cased word counts scaled to unit length, each
declared language becomes the normalised sum of its training files' vectors,
and a file is assigned the language whose centroid has the largest cosine
similarity with it. Because every file vector has unit length, a language
with many training files does not outvote one with few (multinomial naive
Bayes does, for long files), and the model needs no smoothing constant.

Files whose id is divisible by 5 are held out of training, so their labels
measure the model. The centroids are written to the shared folder and read
back before scoring, so a later run can score new files without retraining.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexoverlap.plans import inputs
from lexoverlap.plans.similarity import manifest_tokens
from lexoverlap.session import run_dir

# The languages a file can be assigned.
LANGS = ["en", "de", "fr", "es"]
HOLD_OUT_EVERY = 5


def held_out(file_id: str = "file_id") -> "F.Column":
    return F.col(file_id) % F.lit(HOLD_OUT_EVERY) == 0


def file_vectors(file_words: DataFrame) -> DataFrame:
    """``file_id, word, v``: each file's word counts ``n`` scaled to unit length."""
    norms = file_words.groupBy("file_id").agg(F.sqrt(F.sum(F.col("n") * F.col("n"))).alias("_norm"))
    return (file_words.join(norms, "file_id")
            .select("file_id", "word", (F.col("n") / F.col("_norm")).alias("v")))


def train_language_centroids(vectors: DataFrame, labels: DataFrame) -> DataFrame:
    """``lang, word, c``: per language, the unit-length sum of its training files' vectors.

    ``labels`` holds ``file_id, lang`` of the training files. Only words that
    occur in a language's training files get a row; absent words weigh zero.
    """
    sums = (vectors.join(labels, "file_id")
            .groupBy("lang", "word").agg(F.sum("v").alias("s")))
    norms = sums.groupBy("lang").agg(F.sqrt(F.sum(F.col("s") * F.col("s"))).alias("_norm"))
    return (sums.join(F.broadcast(norms), "lang")
            .select("lang", "word", (F.col("s") / F.col("_norm")).alias("c")))


def score_languages(vectors: DataFrame, centroids: DataFrame) -> DataFrame:
    """``file_id, lang_pred``: the language whose centroid is closest in cosine similarity.

    A file sharing no word with any centroid falls back to the first language
    in ``LANGS``, so every file gets a prediction. Ties on score go to the
    alphabetically larger language so repeated runs agree.
    """
    scores = (vectors.join(centroids, "word")
              .groupBy("file_id", "lang").agg(F.sum(F.col("v") * F.col("c")).alias("score")))
    best = scores.groupBy("file_id").agg(
        F.max_by("lang", F.struct("score", "lang")).alias("lang_pred"))
    every = vectors.select("file_id").distinct()
    return (every.join(best, "file_id", "left")
            .select("file_id", F.coalesce("lang_pred", F.lit(LANGS[0])).alias("lang_pred")))


def file_language_classifier(spark: SparkSession, tables_dir: str,
                             out_dir: str | None = None) -> DataFrame:
    """Predict the language of every file with tokens; the trained model is stored for reuse.

    Columns ``file_id, lang_pred, held_out``. Training uses the declared
    languages of files that are not held out.
    """
    words = manifest_tokens(spark, tables_dir).select("file_id", F.lower("word").alias("word"))
    out = out_dir or run_dir(spark, "file_language_classifier")
    # The vectors feed both training and scoring: write them once so the
    # lines are tokenised once and both stages restart from stored files.
    (file_vectors(words.groupBy("file_id", "word").agg(F.count(F.lit(1)).alias("n")))
     .write.mode("overwrite").parquet(f"{out}/vectors"))
    vectors = spark.read.parquet(f"{out}/vectors")
    labels = (inputs.files(spark, tables_dir)
              .where(F.col("lang").isin(LANGS) & ~held_out()).select("file_id", "lang"))
    train_language_centroids(vectors, labels).write.mode("overwrite").parquet(f"{out}/centroids")
    stored = spark.read.parquet(f"{out}/centroids")
    return score_languages(vectors, stored).select("file_id", "lang_pred", held_out().alias("held_out"))
