"""Frequent-word summaries of bounded size (Misra-Gries), merged across tasks.

Each task folds its token rows into one summary per group that never holds
more than ``capacity[group]`` counters. A batch is counted, added to the
summary, and if the summary then has more than ``m`` counters the
(m+1)-th largest count is subtracted from every counter and the counters at
or below zero are dropped. Every subtraction of ``d`` removes at least
``(m + 1) * d`` tokens, so no word's count in the summary is below its true
count by more than ``tokens_of_task / (m + 1)``, and no count is above it.

The task summaries are merged with an ordinary distributed sum per word;
the error bounds add up to ``tokens_of_group / (m + 1)``. No task ever holds
more than its own batch and its summaries, however large or skewed the data.
"""

from __future__ import annotations

import math
import sys
from collections.abc import Iterator, Mapping

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Ship this module's code with each job, so Python workers need no installed
# copy of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

SUMMARY_SCHEMA = "grp BIGINT, word STRING, cnt BIGINT"


def capacity_for(tokens: int, max_error: float) -> int:
    """Counters needed so that ``tokens / (m + 1) <= max_error``."""
    if max_error <= 0:
        raise ValueError("max_error must be positive")
    return max(1, math.ceil(tokens / max_error) - 1)


def _fold(summary: pd.Series | None, batch: pd.Series, m: int) -> pd.Series:
    merged = batch if summary is None else summary.add(batch, fill_value=0)
    if len(merged) > m:
        values = merged.to_numpy()
        cut = np.partition(values, len(values) - m - 1)[len(values) - m - 1]
        merged = merged - cut
        merged = merged[merged > 0]
    return merged


def _summarise(capacity: Mapping[int, int]):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        state: dict[int, pd.Series] = {}
        for pdf in batches:
            for grp, words in pdf.groupby("grp", sort=False)["word"]:
                state[grp] = _fold(state.get(grp), words.value_counts(), capacity[int(grp)])
        for grp, s in state.items():
            yield pd.DataFrame({"grp": np.full(len(s), grp, dtype="int64"),
                                "word": s.index.to_numpy(dtype=object),
                                "cnt": s.to_numpy().astype("int64")})
    return run


def frequent_words(tokens: DataFrame, group: str, capacity: Mapping[int, int]) -> DataFrame:
    """``group, word, est``: summed task summaries of the token rows ``group, word``.

    ``est`` never exceeds the true count of the word in its group and falls
    short of it by at most ``tokens_of_group / (capacity[group] + 1)``. Words
    absent from the result have a true count within that same bound.
    """
    rows = tokens.select(F.col(group).cast("long").alias("grp"), "word")
    summaries = rows.mapInPandas(_summarise(dict(capacity)), SUMMARY_SCHEMA)
    return (summaries.groupBy("grp", "word").agg(F.sum("cnt").alias("est"))
            .withColumnRenamed("grp", group))
