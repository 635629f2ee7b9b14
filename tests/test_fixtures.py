"""Small hand-built cases: tokenising, stopword splitting, ties, verdicts, file output.

All texts, words and rankings here are made up for the tests.
"""

import datetime as dt
import os

import pytest
from pyspark.sql import types as T

from lexoverlap.operators.validate import compare_rankings, parse_rankings
from lexoverlap.plans.common import top_common_words_of
from lexoverlap.sources import files as io
from lexoverlap.sources.tables import CORPUS_FILES, CORPUS_LINES, STOPWORD_LINES

T0 = dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)

PIPELINE_CASES = [
    ("minimum, case, punctuation",
     ["the cat sat on the mat", "The cat ate fish. cat"], ["The dog and the cat", "cat fish fish. mat mat"],
     ["the", "on", "and"], 20, [(2, "cat"), (1, "The"), (1, "fish."), (1, "mat")]),
    ("delimiters", [" a\tb\fc\r\nd\u000be f g  "], [" a b c d e f g d\u000be f g"], [], 20,
     [(1, "a"), (1, "b"), (1, "c"), (1, "d\u000be"), (1, "f g")]),
    ("twice on one side is not common", ["x", "x"], ["y y"], [], 20, []),
    ("empty and null text", ["", None, "  "], ["x", ""], [], 20, []),
    ("tie at the boundary", ["z z c b a"], ["a b c z z"], [], 2, [(2, "z"), (1, "a")]),
    ("filter before limit", ["x x x y"], ["x x y"], ["x"], 1, [(1, "y")]),
    ("comma in a stopword line", ["x y x,y z"], ["x y x,y z"], ["x,y"], 20, [(1, "x,y"), (1, "z")]),
    ("untrimmed, blank, repeated stopwords", ["a b B c"], ["a b B c"], ["a ", "B", "", "c", "c", None],
     20, [(1, "a"), (1, "b")]),
    ("quotes, no normalisation", ["\"Hi é é"], ["\"Hi é é"], [], 20,
     [(1, "\"Hi"), (1, "é")]),
]


def _tables(spark, a_rows, b_rows, stop_rows):
    lines, n = [], 0
    for file_id, rows in ((1, a_rows), (2, b_rows)):
        for i, text in enumerate(rows):
            n += 1
            lines.append((n, file_id, i + 1, text, T0, T0))
    # A redelivered copy and a line of a file missing from the manifest never count.
    if lines:
        lines.append(lines[0][:5] + (T0 + dt.timedelta(days=1),))
    lines.append((999, 77, 1, " ".join(a_rows[:1] + b_rows[:1]) if a_rows and a_rows[0] else "q",
                  T0, T0))
    files = [(1, 1, "a.txt", "en", T0), (2, 2, "b.txt", "en", T0), (3, None, "c.txt", None, T0)]
    stops = [(i + 1, "core", i + 1, s) for i, s in enumerate(stop_rows)]
    return (spark.createDataFrame(lines, CORPUS_LINES), spark.createDataFrame(files, CORPUS_FILES),
            spark.createDataFrame(stops, STOPWORD_LINES))


@pytest.mark.parametrize("name,a,b,stop,k,want", PIPELINE_CASES, ids=[c[0] for c in PIPELINE_CASES])
def test_top_common_words_cases(spark, name, a, b, stop, k, want):
    lines, files, stops = _tables(spark, a, b, stop)
    got = top_common_words_of(lines, files, stops, k=k).orderBy("pos").collect()
    assert [(r["cnt"], r["word"]) for r in got] == want
    assert [r["pos"] for r in got] == list(range(1, len(want) + 1))


def test_ranking_file_is_byte_exact(spark, scratch):
    lines, files, stops = _tables(spark, ["\"Hi a a b"], ["\"Hi a a b b"], [])
    ranking = top_common_words_of(lines, files, stops)
    path = os.path.join(scratch, "ranking")
    io.write_ranking(ranking, path)
    parts = [p for p in os.listdir(path) if p.startswith("part-")]
    assert len(parts) == 1
    with open(os.path.join(path, parts[0]), "rb") as fh:
        assert fh.read() == "2\ta\n1\t\"Hi\n1\tb\n".encode()
    back = io.read_ranking_files(spark, path, ranking_id="r").orderBy("line_no").collect()
    assert [r["line"] for r in back] == ["2\ta", "1\t\"Hi", "1\tb"]


EXPECTED = [(5, "a"), (3, "b"), (3, "c"), (2, "d"), (2, "e")]
VERDICT_CASES = [
    ("identical", EXPECTED, 1),
    ("ties reordered", [(5, "a"), (3, "c"), (3, "b"), (2, "e"), (2, "d")], 1),
    ("subset at the cut-off", [(5, "a"), (3, "b"), (3, "c"), (2, "e")], 1),
    ("repeated row", [(5, "a"), (5, "a"), (3, "b"), (3, "c"), (2, "d")], 1),
    ("counts rise", [(3, "b"), (5, "a"), (3, "c"), (2, "d")], -1),
    ("wrong word above the cut-off", [(5, "a"), (3, "b"), (3, "x"), (2, "d")], -2),
    ("extra word above the cut-off", [(5, "a"), (3, "b"), (3, "c"), (3, "x"), (2, "d")], -2),
    ("wrong word at the cut-off", [(5, "a"), (3, "b"), (3, "c"), (2, "x")], -3),
    ("extra count below", [(5, "a"), (3, "b"), (3, "c"), (2, "d"), (1, "x")], -4),
    ("extra count between", [(5, "a"), (4, "x"), (3, "b"), (3, "c"), (2, "d")], -4),
    ("several faults", [(5, "x"), (3, "b"), (3, "c"), (2, "y"), (1, "z")], -2),
    ("count missing above the cut-off", [(5, "a"), (2, "d")], -2),
    ("cut-off count missing", [(5, "a"), (3, "b"), (3, "c")], -3),
    ("empty actual file", [], -2),
]

RANKING_LINE = T.StructType([
    T.StructField("ranking_id", T.StringType()), T.StructField("role", T.StringType()),
    T.StructField("line_no", T.IntegerType()), T.StructField("line", T.StringType())])


def test_verdicts(spark):
    rows = []
    for name, actual, _ in VERDICT_CASES:
        rows += [(name, "expected", i + 1, f"{c}\t{w}") for i, (c, w) in enumerate(EXPECTED)]
        rows += [(name, "actual", i + 1, f"{c}\t{w}") for i, (c, w) in enumerate(actual)]
    # Irregular but well-formed lines: CR ending, space separator, blank and null lines.
    rows += [("irregular", "expected", 1, "2\ta"), ("irregular", "expected", 2, "1\tb"),
             ("irregular", "actual", 1, "2 a\r"), ("irregular", "actual", 2, "   "),
             ("irregular", "actual", 3, None), ("irregular", "actual", 4, "1\tb  ")]
    rows += [("malformed", "expected", 1, "2\ta"), ("malformed", "actual", 1, "2\ta\textra")]
    rows += [("no golden", "actual", 1, "2\ta")]
    rows += [("bad count", "expected", 1, "2\ta"), ("bad count", "actual", 1, "x2\ta")]
    got = {r["ranking_id"]: r["verdict"] for r in
           compare_rankings(parse_rankings(spark.createDataFrame(rows, RANKING_LINE))).collect()}
    want = {name: v for name, _, v in VERDICT_CASES}
    want.update({"irregular": 1, "malformed": None, "no golden": None, "bad count": None})
    assert got == want


def test_stopword_file_reader_keeps_raw_lines(spark, scratch):
    path = os.path.join(scratch, "stop.txt")
    with open(path, "w", encoding="utf-8") as fh:
        fh.write("the\n a,b,\n\nThe\n")
    got = io.read_stopword_file(spark, path).orderBy("line_no").collect()
    assert [r["line"] for r in got] == ["the", " a,b,", "", "The"]


def _brute_sweep(a_rows, b_rows, ks):
    from collections import Counter
    ca = Counter(w for t in a_rows for w in t.split())
    cb = Counter(w for t in b_rows for w in t.split())
    common = sorted(((min(ca[w], cb[w]), w) for w in ca if w in cb), key=lambda x: (-x[0], x[1]))
    out = []
    for k in ks:
        if not common:
            continue
        cut = common[min(k, len(common)) - 1][0]
        out.append((k, cut, sum(c == cut for c, _ in common), sum(c >= cut for c, _ in common)))
    return out


@pytest.mark.parametrize("a,b", [
    (["a a a b b c d e"], ["a a a b b c d e f"]),          # ties at 1, fewer words than k
    (["x y z"], ["x y z"]),                                 # one tie holds every word
    (["p p q"], ["r s"]),                                   # nothing in common
])
def test_k_sweep_equals_brute_force(spark, scratch, a, b):
    from lexoverlap.plans.common import top_common_words_k_sweep
    lines, files, stops = _tables(spark, a, b, [])
    for name, df in (("corpus_lines", lines), ("corpus_files", files), ("stopword_lines", stops)):
        df.write.parquet(os.path.join(scratch, f"{name}.parquet"))
    ks = (1, 2, 3, 5, 100)
    got = [tuple(r) for r in top_common_words_k_sweep(spark, scratch, ks=ks).orderBy("k").collect()]
    assert got == _brute_sweep(a, b, ks)


def test_incremental_counts_equal_full_recount(spark, scratch):
    from lexoverlap.operators import counts as C
    from lexoverlap.operators.lines import counted_lines
    from lexoverlap.operators.tokens import tokenize
    from lexoverlap.plans.corpus_stats import count_lines_until, fold_new_lines
    from pyspark.sql import functions as F
    day = dt.timedelta(days=1)
    lines = [
        (1, 1, 1, "a b", T0, T0),                     # early
        (1, 1, 1, "a b", T0, T0 + 3 * day),           # its redelivery after the cut
        (2, 2, 1, "b c", T0, T0 + 3 * day),           # late only
        (3, 2, 2, "c c", T0, None),                   # no ingestion time
        (4, 77, 1, "x", T0, T0),                      # first copy in an unknown file
        (4, 1, 2, "x", T0, T0 + 3 * day),             # later copy in a known file
        (5, 1, 3, "early copy", T0, T0 + 2 * day),    # copies differ in text
        (5, 1, 3, "late copy", T0, T0 + 4 * day),
        (None, 1, 4, "n1", T0, T0),                   # null line_ids form one line
        (None, 1, 5, "n2", T0, T0 + 3 * day),
        (6, 2, 3, None, T0, T0 + 5 * day),            # null text
    ]
    files = [(1, 1, "a.txt", "en", T0), (2, 2, "b.txt", "en", T0)]
    ldf = spark.createDataFrame(lines, CORPUS_LINES)
    fdf = spark.createDataFrame(files, CORPUS_FILES)
    full = {tuple(r) for r in C.word_count(tokenize(counted_lines(ldf, fdf), keep=["corpus"]))
            .select("corpus", "word", "cnt").collect()}
    for cut in (T0 - day, T0 + day, T0 + 2 * day, T0 + 10 * day):
        until = F.lit(cut)
        s0, s1 = os.path.join(scratch, f"{cut:%d}", "s0"), os.path.join(scratch, f"{cut:%d}", "s1")
        count_lines_until(spark, ldf, fdf, until, s0)
        got = {tuple(r) for r in fold_new_lines(spark, ldf, fdf, until, s0, s1)
               .select("corpus", "word", "cnt").collect()}
        assert got == full, cut
