"""Word normalisation: Unicode NFC, lower case, edge punctuation removed.

Spark SQL has no Unicode normalisation function, so this one step is an
Arrow-batched pandas UDF. Jobs apply it to distinct words after counting,
never to every token occurrence.
"""

from __future__ import annotations

import unicodedata

import sys

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Ship this module's code with the UDF, so Python workers need no installed
# copy of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def normalize_text(word: str) -> str:
    """NFC, then default lower-case mapping, then strip leading and trailing punctuation.

    Punctuation is every character of a Unicode general category starting
    with ``P``.
    """
    w = unicodedata.normalize("NFC", word).lower()
    start, end = 0, len(w)
    while start < end and unicodedata.category(w[start]).startswith("P"):
        start += 1
    while end > start and unicodedata.category(w[end - 1]).startswith("P"):
        end -= 1
    return w[start:end]


@F.pandas_udf(T.StringType())
def normalize_word(words: pd.Series) -> pd.Series:
    """Vectorised ``normalize_text`` over a batch of words (nulls stay null)."""
    return words.map(lambda w: None if w is None else normalize_text(w))
