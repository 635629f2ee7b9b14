"""Tie-aware checking of ranking files against golden files.

The rules, first match wins, with ``cutoff`` the smallest expected count:

* -1  an actual count is larger than the count of the actual row before it;
* -2  at some expected count above the cutoff, the actual words differ from
      the expected words;
* -3  the actual words at the cutoff are none, or not a subset of the
      expected ones (a golden file may list only part of a tie);
* -4  some actual count is not an expected count;
*  1  otherwise.

Repeated rows do not matter because words are compared as sets. Every rule
is a join or an anti join on ``ranking_id``, so any number of rankings is
checked in one pass.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lexoverlap.functions import ranking_text as RT

RID = "ranking_id"


def parse_rankings(lines: DataFrame) -> DataFrame:
    """Ranking lines with ``status``, and ``pos, cnt, word`` for well-formed ones.

    ``lines`` holds ``ranking_id, role, line_no, line``. ``pos`` numbers the
    well-formed lines of each file from 1 in line order.
    """
    parsed = lines.withColumn("status", RT.line_status("line"))
    ok = F.col("status") == RT.OK
    # One ranking file per window partition: a file holds a ranking, k lines.
    w = Window.partitionBy(RID, "role", "_ok").orderBy("line_no")
    return (parsed
            .withColumn("_ok", ok)
            .withColumn("pos", F.when(ok, F.row_number().over(w)).cast("int"))
            .withColumn("cnt", F.when(ok, RT.line_count("line")))
            .withColumn("word", F.when(ok, RT.line_word("line")))
            .drop("_ok"))


def ranking_rows(parsed: DataFrame) -> DataFrame:
    """Well-formed rows: ``ranking_id, role, pos, cnt, word``."""
    return parsed.where(F.col("status") == RT.OK).select(RID, "role", "pos", "cnt", "word")


def compare_rankings(parsed: DataFrame) -> DataFrame:
    """One ``ranking_id, verdict`` row per ranking of parsed ranking lines.

    The verdict is null when a file of the ranking has a malformed line or
    the expected file has no rows.
    """
    rows = ranking_rows(parsed)
    exp = rows.where(F.col("role") == "expected")
    act = rows.where(F.col("role") == "actual")
    cut = exp.groupBy(RID).agg(F.min("cnt").alias("cutoff"))
    e_counts = exp.select(RID, "cnt").distinct()
    e_set = exp.select(RID, "cnt", "word").distinct()
    a_set = act.select(RID, "cnt", "word").distinct()

    prev = F.lag("cnt").over(Window.partitionBy(RID).orderBy("pos"))
    rising = (act.withColumn("_prev", prev).where(F.col("cnt") > F.col("_prev"))
              .select(RID).withColumn("rule", F.lit(1)))

    missing = (e_set.join(a_set, [RID, "cnt", "word"], "left_anti").join(cut, RID)
               .where(F.col("cnt") > F.col("cutoff")).select(RID, "cnt"))
    extra = (a_set.join(e_set, [RID, "cnt", "word"], "left_anti")
             .join(e_counts, [RID, "cnt"], "left_semi").join(cut, RID))
    differ = (missing.unionByName(extra.where(F.col("cnt") > F.col("cutoff")).select(RID, "cnt"))
              .select(RID).withColumn("rule", F.lit(2)))

    at_cut = a_set.join(cut, RID).where(F.col("cnt") == F.col("cutoff")).select(RID).distinct()
    no_cut = cut.select(RID).join(at_cut, RID, "left_anti")
    not_subset = extra.where(F.col("cnt") == F.col("cutoff")).select(RID)
    cut_fail = no_cut.unionByName(not_subset).withColumn("rule", F.lit(3))

    unexpected = (a_set.join(e_counts, [RID, "cnt"], "left_anti").select(RID)
                  .withColumn("rule", F.lit(4)))

    first_rule = (rising.unionByName(differ).unionByName(cut_fail).unionByName(unexpected)
                  .groupBy(RID).agg(F.min("rule").alias("rule")))
    malformed = (parsed.where(F.col("status") == RT.MALFORMED).select(RID).distinct()
                 .withColumn("_bad", F.lit(True)))
    ids = parsed.select(RID).distinct()
    out = (ids.join(cut, RID, "left").join(malformed, RID, "left").join(first_rule, RID, "left"))
    verdict = (F.when(F.col("_bad") | F.col("cutoff").isNull(), F.lit(None))
               .when(F.col("rule").isNull(), F.lit(1))
               .otherwise(-F.col("rule")))
    return out.select(RID, verdict.cast("int").alias("verdict"))
