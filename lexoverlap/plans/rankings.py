"""Ranking-file jobs: parse, check against golden files, explain failures.

``ranking_lines`` holds, per ranking, a golden ``expected`` file and an
``actual`` output file, one row per text line.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexoverlap.functions import ranking_text as RT
from lexoverlap.functions.text import tokens
from lexoverlap.operators import counts as C
from lexoverlap.operators import ranking as R
from lexoverlap.operators.validate import compare_rankings, parse_rankings, ranking_rows
from lexoverlap.plans import inputs
from lexoverlap.plans.common import COMMON_AB, check_pair, kept_tokens
from lexoverlap.plans.sql_parts import CLINES, LINES, TOK, stop
from lexoverlap.session import run_dir
from lexoverlap.sources.files import COUNTS_SCHEMA, read_counts, read_ranking_files, write_counts, write_ranking

PARSED_SQL = r"""p AS (SELECT ranking_id, role, line_no, line,
                  regexp_extract_all(line, '[^ \t\n\r\f]+') AS t FROM ranking_lines),
st AS (SELECT *, CASE WHEN line IS NULL THEN 'null' WHEN len(t) = 0 THEN 'blank'
                      WHEN len(t) = 2 AND regexp_full_match(t[1], '[0-9]+') THEN 'ok'
                      ELSE 'malformed' END AS status FROM p),
ok AS (SELECT ranking_id, role,
              CAST(row_number() OVER (PARTITION BY ranking_id, role ORDER BY line_no) AS INTEGER) AS pos,
              CAST(t[1] AS BIGINT) AS cnt, t[2] AS word
       FROM st WHERE status = 'ok'),
bad AS (SELECT DISTINCT ranking_id FROM st WHERE status = 'malformed'),
ids AS (SELECT DISTINCT ranking_id FROM ranking_lines)"""

# Verdict rules over the CTEs ok(ranking_id, role, pos, cnt, word), bad and ids.
VERDICT_SQL = r"""e AS (SELECT * FROM ok WHERE role = 'expected'),
a AS (SELECT * FROM ok WHERE role = 'actual'),
cut AS (SELECT ranking_id, min(cnt) AS cutoff FROM e GROUP BY ranking_id),
ec AS (SELECT DISTINCT ranking_id, cnt FROM e),
r1 AS (SELECT DISTINCT ranking_id FROM (
         SELECT ranking_id, cnt, lag(cnt) OVER (PARTITION BY ranking_id ORDER BY pos) AS pc FROM a)
       WHERE cnt > pc),
r2 AS (SELECT DISTINCT ec.ranking_id FROM ec JOIN cut USING (ranking_id)
       WHERE ec.cnt > cut.cutoff AND (
         EXISTS (SELECT 1 FROM e x WHERE x.ranking_id = ec.ranking_id AND x.cnt = ec.cnt AND NOT EXISTS (
           SELECT 1 FROM a y WHERE y.ranking_id = x.ranking_id AND y.cnt = x.cnt AND y.word = x.word))
         OR EXISTS (SELECT 1 FROM a y WHERE y.ranking_id = ec.ranking_id AND y.cnt = ec.cnt AND NOT EXISTS (
           SELECT 1 FROM e x WHERE x.ranking_id = y.ranking_id AND x.cnt = y.cnt AND x.word = y.word)))),
r3 AS (SELECT c.ranking_id FROM cut c
       WHERE NOT EXISTS (SELECT 1 FROM a y WHERE y.ranking_id = c.ranking_id AND y.cnt = c.cutoff)
          OR EXISTS (SELECT 1 FROM a y WHERE y.ranking_id = c.ranking_id AND y.cnt = c.cutoff AND NOT EXISTS (
               SELECT 1 FROM e x WHERE x.ranking_id = y.ranking_id AND x.cnt = y.cnt AND x.word = y.word))),
r4 AS (SELECT DISTINCT y.ranking_id FROM a y
       WHERE NOT EXISTS (SELECT 1 FROM ec WHERE ec.ranking_id = y.ranking_id AND ec.cnt = y.cnt)),
v AS (
  SELECT i.ranking_id, CAST(CASE
    WHEN EXISTS (SELECT 1 FROM bad b WHERE b.ranking_id = i.ranking_id) OR c.cutoff IS NULL THEN NULL
    WHEN EXISTS (SELECT 1 FROM r1 WHERE r1.ranking_id = i.ranking_id) THEN -1
    WHEN EXISTS (SELECT 1 FROM r2 WHERE r2.ranking_id = i.ranking_id) THEN -2
    WHEN EXISTS (SELECT 1 FROM r3 WHERE r3.ranking_id = i.ranking_id) THEN -3
    WHEN EXISTS (SELECT 1 FROM r4 WHERE r4.ranking_id = i.ranking_id) THEN -4
    ELSE 1 END AS INTEGER) AS verdict
  FROM ids i LEFT JOIN cut c USING (ranking_id))"""


def _parsed(spark: SparkSession, tables_dir: str) -> DataFrame:
    return parse_rankings(inputs.ranking_lines(spark, tables_dir).select(
        "ranking_id", "role", "line_no", "line"))


def _quarantine(parsed: DataFrame, path: str) -> None:
    (parsed.where(F.col("status") == RT.MALFORMED)
     .select("ranking_id", "role", "line_no", "line").write.mode("overwrite").parquet(path))


# --- parse_ranking_files --------------------------------------------------------------

def parse_ranking_files(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Well-formed ranking rows with file identity and position; malformed lines quarantined."""
    parsed = _parsed(spark, tables_dir)
    _quarantine(parsed, f"{out_dir or run_dir(spark, 'parse_ranking_files')}/quarantine")
    return ranking_rows(parsed)


PARSE_RANKING_FILES_SQL = f"WITH {PARSED_SQL} SELECT ranking_id, role, pos, cnt, word FROM ok"


# --- ranking_verdicts -----------------------------------------------------------------

def ranking_verdicts(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """One checker verdict per ranking; malformed lines are quarantined."""
    parsed = _parsed(spark, tables_dir)
    _quarantine(parsed, f"{out_dir or run_dir(spark, 'ranking_verdicts')}/quarantine")
    return compare_rankings(parsed)


RANKING_VERDICTS_SQL = f"WITH {PARSED_SQL}, {VERDICT_SQL} SELECT ranking_id, verdict FROM v"


def verdict_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many rankings received each verdict (null included)."""
    return (compare_rankings(_parsed(spark, tables_dir)).groupBy("verdict")
            .agg(F.count(F.lit(1)).alias("rankings")))


VERDICT_SUMMARY_SQL = f"""WITH {PARSED_SQL}, {VERDICT_SQL}
SELECT verdict, CAST(count(*) AS BIGINT) AS rankings FROM v GROUP BY verdict"""


# --- ranking_tie_groups ---------------------------------------------------------------

def ranking_tie_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per ranking file and count: the sorted distinct words, their number, cut-off flag."""
    rows = ranking_rows(_parsed(spark, tables_dir))
    groups = R.tie_groups(rows, by=["ranking_id", "role"])
    lowest = rows.groupBy("ranking_id", "role").agg(F.min("cnt").alias("_min"))
    return (groups.join(lowest, ["ranking_id", "role"])
            .select("ranking_id", "role", "cnt", "words", "n_words",
                    (F.col("cnt") == F.col("_min")).alias("is_cutoff")))


RANKING_TIE_GROUPS_SQL = f"""WITH {PARSED_SQL}
SELECT ranking_id, role, cnt, list_sort(list_distinct(list(word))) AS words,
       CAST(count(DISTINCT word) AS INTEGER) AS n_words,
       cnt = min(cnt) OVER (PARTITION BY ranking_id, role) AS is_cutoff
FROM ok GROUP BY ranking_id, role, cnt"""


# --- ranking_format_issues -------------------------------------------------------------

NBSP = "\u00a0"


def ranking_format_issues(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every malformed or irregular ranking line with its first issue."""
    rows = inputs.ranking_lines(spark, tables_dir)
    t = tokens("line")
    one_tab = F.col("line").rlike("^[ \\t\\n\\r\\f]*[^ \\t\\n\\r\\f]+\\t[^ \\t\\n\\r\\f]+[ \\t\\n\\r\\f]*$")
    issue = (F.when(F.col("line").isNull(), "null")
             .when(F.size(t) == 0, "blank")
             .when(F.size(t) != 2, "field_count")
             .when(~t.getItem(0).rlike("^[0-9]+\\z"), "bad_count")
             .when(~one_tab, "space_separator")
             .when(F.col("line").rlike("[ \\t\\r]\\z"), "trailing_space")
             .when(F.instr(t.getItem(1), NBSP) > 0, "nbsp"))
    return (rows.select("ranking_id", "role", "line_no", issue.alias("issue"))
            .where(F.col("issue").isNotNull()))


RANKING_FORMAT_ISSUES_SQL = r"""WITH p AS (SELECT ranking_id, role, line_no, line,
                  regexp_extract_all(line, '[^ \t\n\r\f]+') AS t FROM ranking_lines),
i AS (SELECT ranking_id, role, line_no, CASE
        WHEN line IS NULL THEN 'null' WHEN len(t) = 0 THEN 'blank' WHEN len(t) <> 2 THEN 'field_count'
        WHEN NOT regexp_full_match(t[1], '[0-9]+') THEN 'bad_count'
        WHEN NOT regexp_full_match(line, '[ \t\n\r\f]*[^ \t\n\r\f]+\t[^ \t\n\r\f]+[ \t\n\r\f]*') THEN 'space_separator'
        WHEN regexp_matches(line, '[ \t\r]$') THEN 'trailing_space'
        WHEN contains(t[2], chr(160)) THEN 'nbsp' END AS issue FROM p)
SELECT * FROM i WHERE issue IS NOT NULL"""


# --- ranking_position_shifts ----------------------------------------------------------------

def ranking_position_shifts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each expected word: its expected place, where the actual file puts it, the shift."""
    rows = ranking_rows(_parsed(spark, tables_dir))

    def first(role: str, p: str, c: str) -> DataFrame:
        f = (rows.where(F.col("role") == role).groupBy("ranking_id", "word")
             .agg(F.min(F.struct("pos", "cnt")).alias("_f")))
        return f.select("ranking_id", "word", F.col("_f.pos").alias(p), F.col("_f.cnt").alias(c))

    out = first("expected", "expected_pos", "expected_cnt").join(
        first("actual", "actual_pos", "actual_cnt"), ["ranking_id", "word"], "left")
    return out.select("ranking_id", "word", "expected_pos", "expected_cnt", "actual_pos",
                      "actual_cnt",
                      (F.col("actual_pos") - F.col("expected_pos")).cast("int").alias("shift"))


RANKING_POSITION_SHIFTS_SQL = f"""WITH {PARSED_SQL},
fe AS (SELECT ranking_id, word, min(pos) AS p FROM ok WHERE role = 'expected' GROUP BY 1, 2),
fa AS (SELECT ranking_id, word, min(pos) AS p FROM ok WHERE role = 'actual' GROUP BY 1, 2)
SELECT fe.ranking_id, fe.word, fe.p AS expected_pos, oe.cnt AS expected_cnt, fa.p AS actual_pos,
       oa.cnt AS actual_cnt, CAST(fa.p - fe.p AS INTEGER) AS shift
FROM fe JOIN ok oe ON oe.ranking_id = fe.ranking_id AND oe.role = 'expected' AND oe.pos = fe.p
LEFT JOIN fa ON fa.ranking_id = fe.ranking_id AND fa.word = fe.word
LEFT JOIN ok oa ON oa.ranking_id = fa.ranking_id AND oa.role = 'actual' AND oa.pos = fa.p"""


# --- run_and_check -------------------------------------------------------------------------

DEFAULT_GOLDEN = "rk000-000000"


def run_and_check(spark: SparkSession, tables_dir: str, golden: str = DEFAULT_GOLDEN,
                  a: int = 1, b: int = 2, stoplist: str = "core", k: int = 20,
                  out_dir: str | None = None) -> DataFrame:
    """Count, rank, write the ranking file, and check it against golden ranking ``golden``.

    Word counts of the two corpora are stored as an intermediate table, the
    ranking is computed from the stored counts and written as a text file, and
    that file is read back and checked. Both outputs are emptied before the run,
    so a run that stops early leaves no old ranking beside new counts. The
    result is one row, whose verdict is null if the golden ranking is missing.
    """
    R.check_k(k)
    check_pair(a, b)
    out = out_dir or run_dir(spark, "run_and_check")
    write_ranking(spark.createDataFrame([], "pos int, cnt long, word string"), f"{out}/ranking", mode="overwrite")
    write_counts(spark.createDataFrame([], COUNTS_SCHEMA), f"{out}/counts", mode="overwrite")
    kept = kept_tokens(inputs.lines(spark, tables_dir), inputs.files(spark, tables_dir),
                       inputs.stop_lines(spark, tables_dir), stoplist, [a, b])
    write_counts(C.word_count(kept), f"{out}/counts", mode="overwrite")
    counts = read_counts(spark, f"{out}/counts")
    ranking = R.top_k(C.common_words(counts, [a, b], weight="cnt"), k)
    write_ranking(ranking, f"{out}/ranking", mode="overwrite")
    actual = read_ranking_files(spark, f"{out}/ranking", ranking_id=golden, role="actual")
    expected = (inputs.ranking_lines(spark, tables_dir)
                .where((F.col("ranking_id") == golden) & (F.col("role") == "expected"))
                .select("ranking_id", "role", "line_no", "line"))
    verdict = compare_rankings(parse_rankings(expected.unionByName(actual)))
    return spark.createDataFrame([(golden,)], "ranking_id string").join(verdict, "ranking_id", "left")


RUN_AND_CHECK_SQL = f"""WITH {LINES}, {CLINES}, {TOK}, {stop('core')}, {COMMON_AB},
p AS (SELECT ranking_id, role, line_no, line, regexp_extract_all(line, '[^ \\t\\n\\r\\f]+') AS t
      FROM ranking_lines WHERE ranking_id = '{DEFAULT_GOLDEN}' AND role = 'expected'),
st AS (SELECT *, CASE WHEN line IS NULL THEN 'null' WHEN len(t) = 0 THEN 'blank'
                      WHEN len(t) = 2 AND regexp_full_match(t[1], '[0-9]+') THEN 'ok'
                      ELSE 'malformed' END AS status FROM p),
ok AS (SELECT ranking_id, role,
              CAST(row_number() OVER (PARTITION BY ranking_id, role ORDER BY line_no) AS INTEGER) AS pos,
              CAST(t[1] AS BIGINT) AS cnt, t[2] AS word FROM st WHERE status = 'ok'
       UNION ALL
       SELECT '{DEFAULT_GOLDEN}', 'actual', CAST(row_number() OVER (ORDER BY cnt DESC, word) AS INTEGER),
              CAST(cnt AS BIGINT), word FROM common QUALIFY row_number() OVER (ORDER BY cnt DESC, word) <= 20),
bad AS (SELECT DISTINCT ranking_id FROM st WHERE status = 'malformed'),
ids AS (SELECT '{DEFAULT_GOLDEN}' AS ranking_id),
{VERDICT_SQL}
SELECT ranking_id, verdict FROM v"""
