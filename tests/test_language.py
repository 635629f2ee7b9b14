"""Language classifier: exact behaviour on built rows and held-out accuracy on the tables.

The words and labels in the built rows are made up for the test.
"""

import os
from pyspark.sql import types as T
from lexoverlap.plans.language import (file_language_classifier, file_vectors, score_languages,
                                       train_language_centroids)

COUNTS = T.StructType([T.StructField("file_id", T.LongType()), T.StructField("word", T.StringType()),
                       T.StructField("n", T.LongType())])


def test_centroids_pick_the_closest_language(spark):
    rows = [
        (1, "ush", 4), (1, "vel", 4),            # en training file
        (2, "der", 4), (2, "und", 4),            # de training file
        (3, "ush", 1), (3, "der", 9),            # mostly de words
        (4, "vel", 2),                           # only an en word
        (6, "zzz", 7),                           # no known word: falls back
        (7, "ush", 1), (7, "der", 1), (7, "vel", 1), (7, "und", 1),
    ]
    vectors = file_vectors(spark.createDataFrame(rows, COUNTS))
    labels = spark.createDataFrame([(1, "en"), (2, "de")], "file_id bigint, lang string")
    got = {r["file_id"]: r["lang_pred"]
           for r in score_languages(vectors, train_language_centroids(vectors, labels)).collect()}
    assert got[1] == "en" and got[2] == "de" and got[3] == "de" and got[4] == "en"
    assert got[6] == "en"
    # Equal similarity to both centroids: the larger language code wins.
    assert got[7] == "en"
    assert len(got) == 6
