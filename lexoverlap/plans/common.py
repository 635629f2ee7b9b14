"""Common-word jobs: words that occur in two or more corpora, ranked.

The flagship is ``top_common_words``: the non-stopwords present in both of
two corpora, scored by the smaller of their two occurrence counts, best k
first. Its plan is one scan of the lines, one shuffle on ``line_id`` to keep
each line once, a broadcast join to the file manifest, tokenising and a
broadcast anti join with the stopwords inside the same stage, a partial
count per word before the second shuffle, and a bounded top-k merge.

Every job takes ``(spark, tables_dir)`` plus keyword parameters and returns
a DataFrame; the ``*_of`` variants take DataFrames instead of a folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lexoverlap.operators import counts as C
from lexoverlap.operators import ranking as R
from lexoverlap.operators.stopwords import remove_stopwords, stopword_entries, stopword_set
from lexoverlap.plans import inputs
from lexoverlap.plans.sql_parts import CLINES, LINES, TOK, stop
from lexoverlap.session import run_dir
from lexoverlap.sources.files import read_ranking, write_ranking


def check_pair(a: int, b: int) -> None:
    if a == b:
        raise ValueError(f"corpora A and B must be different, got {a} and {b}")


def kept_tokens(line_rows: DataFrame, file_rows: DataFrame, stop_rows: DataFrame,
                stoplist: str, corpora: list[int] | None = None,
                keep: tuple[str, ...] = (), with_lang: bool = False) -> DataFrame:
    """Token rows of counted lines with the stopwords of ``stoplist`` removed."""
    toks = inputs.corpus_tokens(line_rows, file_rows, corpora, keep, with_lang)
    return remove_stopwords(toks, stopword_set(stop_rows, stoplist))


# --- top_common_words -------------------------------------------------------

def top_common_words_of(line_rows: DataFrame, file_rows: DataFrame, stop_rows: DataFrame,
                        a: int = 1, b: int = 2, stoplist: str = "core",
                        k: int = 20) -> DataFrame:
    """``pos, cnt, word``: the k best words common to corpora ``a`` and ``b``."""
    R.check_k(k)
    check_pair(a, b)
    kept = kept_tokens(line_rows, file_rows, stop_rows, stoplist, [a, b])
    return R.top_k(C.common_words(kept, [a, b]), k).select("pos", "cnt", "word")


def top_common_words(spark: SparkSession, tables_dir: str, a: int = 1, b: int = 2,
                     stoplist: str = "core", k: int = 20) -> DataFrame:
    """Rank the non-stopwords found in both corpora by their smaller count; keep k."""
    return top_common_words_of(inputs.lines(spark, tables_dir), inputs.files(spark, tables_dir),
                               inputs.stop_lines(spark, tables_dir), a, b, stoplist, k)


def write_top_common_words(spark: SparkSession, tables_dir: str, out_path: str | None = None,
                           a: int = 1, b: int = 2, stoplist: str = "core", k: int = 20) -> DataFrame:
    """Write the ranking as one ``cnt<TAB>word`` text file, and return the rows of that file.

    Earlier output at ``out_path`` is replaced. Without a path the file goes to a
    new folder under ``spark.checkpoint.dir``.
    """
    path = out_path or run_dir(spark, "top_common_words")
    write_ranking(top_common_words(spark, tables_dir, a, b, stoplist, k), path, mode="overwrite")
    return read_ranking(spark, path)


COMMON_AB = r"""common AS (
  SELECT word, least(count(*) FILTER (WHERE corpus = 1), count(*) FILTER (WHERE corpus = 2)) AS cnt
  FROM tok WHERE corpus IN (1, 2) AND NOT EXISTS (SELECT 1 FROM stop s WHERE s.word = tok.word)
  GROUP BY word
  HAVING count(*) FILTER (WHERE corpus = 1) > 0 AND count(*) FILTER (WHERE corpus = 2) > 0
)"""

TOP_COMMON_WORDS_SQL = f"""WITH {LINES}, {CLINES}, {TOK}, {stop('core')}, {COMMON_AB}
SELECT CAST(row_number() OVER (ORDER BY cnt DESC, word) AS INTEGER) AS pos,
       CAST(cnt AS BIGINT) AS cnt, word
FROM common QUALIFY pos <= 20"""


# --- all_common_words ---------------------------------------------------------

def all_common_words(spark: SparkSession, tables_dir: str, a: int = 1, b: int = 2,
                     stoplist: str = "core") -> DataFrame:
    """Every common non-stopword of ``a`` and ``b`` with its score and full rank."""
    check_pair(a, b)
    kept = kept_tokens(inputs.lines(spark, tables_dir), inputs.files(spark, tables_dir),
                       inputs.stop_lines(spark, tables_dir), stoplist, [a, b])
    return R.ranked(C.common_words(kept, [a, b])).select("pos", "cnt", "word")


ALL_COMMON_WORDS_SQL = f"""WITH {LINES}, {CLINES}, {TOK}, {stop('core')}, {COMMON_AB}
SELECT CAST(row_number() OVER (ORDER BY cnt DESC, word) AS INTEGER) AS pos,
       CAST(cnt AS BIGINT) AS cnt, word
FROM common"""


# --- match_counts ----------------------------------------------------------------

def match_counts(spark: SparkSession, tables_dir: str, a: int = 1, b: int = 2,
                 stoplist: str = "core") -> DataFrame:
    """``word, cnt_a, cnt_b`` for every non-stopword present in both corpora."""
    check_pair(a, b)
    kept = kept_tokens(inputs.lines(spark, tables_dir), inputs.files(spark, tables_dir),
                       inputs.stop_lines(spark, tables_dir), stoplist, [a, b])
    return C.match_counts(kept, a, b)


MATCH_COUNTS_SQL = f"""WITH {LINES}, {CLINES}, {TOK}, {stop('core')}
SELECT word, CAST(count(*) FILTER (WHERE corpus = 1) AS BIGINT) AS cnt_a,
       CAST(count(*) FILTER (WHERE corpus = 2) AS BIGINT) AS cnt_b
FROM tok WHERE corpus IN (1, 2) AND NOT EXISTS (SELECT 1 FROM stop s WHERE s.word = tok.word)
GROUP BY word
HAVING count(*) FILTER (WHERE corpus = 1) > 0 AND count(*) FILTER (WHERE corpus = 2) > 0"""


# --- exclusive_words ---------------------------------------------------------

def exclusive_words(spark: SparkSession, tables_dir: str, a: int = 1, b: int = 2,
                    stoplist: str = "core") -> DataFrame:
    """Non-stopwords of corpus ``a`` that never occur in ``b``, with their count in ``a``."""
    check_pair(a, b)
    kept = kept_tokens(inputs.lines(spark, tables_dir), inputs.files(spark, tables_dir),
                       inputs.stop_lines(spark, tables_dir), stoplist, [a, b])
    return C.exclusive_words(kept, a, b)


EXCLUSIVE_WORDS_SQL = f"""WITH {LINES}, {CLINES}, {TOK}, {stop('core')}
SELECT word, CAST(count(*) FILTER (WHERE corpus = 1) AS BIGINT) AS cnt
FROM tok WHERE corpus IN (1, 2) AND NOT EXISTS (SELECT 1 FROM stop s WHERE s.word = tok.word)
GROUP BY word
HAVING count(*) FILTER (WHERE corpus = 1) > 0 AND count(*) FILTER (WHERE corpus = 2) = 0"""


# --- word_presence -----------------------------------------------------------

def word_presence(spark: SparkSession, tables_dir: str, stoplist: str = "core") -> DataFrame:
    """Per non-stopword: smallest per-corpus count, number of corpora, total count."""
    kept = kept_tokens(inputs.lines(spark, tables_dir), inputs.files(spark, tables_dir),
                       inputs.stop_lines(spark, tables_dir), stoplist)
    return C.word_presence(C.word_count(kept)).select("word", "min_cnt", "n_corpora",
                                                      "total_cnt")


WORD_PRESENCE_SQL = f"""WITH {LINES}, {CLINES}, {TOK}, {stop('core')},
wc AS (SELECT corpus, word, count(*) AS cnt FROM tok
       WHERE NOT EXISTS (SELECT 1 FROM stop s WHERE s.word = tok.word) GROUP BY corpus, word)
SELECT word, CAST(min(cnt) AS BIGINT) AS min_cnt, CAST(count(*) AS INTEGER) AS n_corpora,
       CAST(sum(cnt) AS BIGINT) AS total_cnt
FROM wc GROUP BY word"""


# --- top_common_words_with_ties ------------------------------------------------

def top_common_words_with_ties(spark: SparkSession, tables_dir: str, a: int = 1, b: int = 2,
                               stoplist: str = "core", k: int = 20) -> DataFrame:
    """Top common words keeping the whole tie group at the cut-off count."""
    R.check_k(k)
    check_pair(a, b)
    kept = kept_tokens(inputs.lines(spark, tables_dir), inputs.files(spark, tables_dir),
                       inputs.stop_lines(spark, tables_dir), stoplist, [a, b])
    return R.top_k_with_ties(C.common_words(kept, [a, b]), k).select("rnk", "cnt", "word")


TOP_COMMON_WORDS_WITH_TIES_SQL = f"""WITH {LINES}, {CLINES}, {TOK}, {stop('core')}, {COMMON_AB}
SELECT CAST(rank() OVER (ORDER BY cnt DESC) AS INTEGER) AS rnk, CAST(cnt AS BIGINT) AS cnt, word
FROM common QUALIFY rnk <= 20"""


# --- top_common_words_k_sweep --------------------------------------------------

K_SWEEP = (1, 5, 10, 20, 50, 100)


def top_common_words_k_sweep(spark: SparkSession, tables_dir: str, a: int = 1, b: int = 2,
                             stoplist: str = "core", ks: tuple[int, ...] = K_SWEEP) -> DataFrame:
    """``k, cutoff_cnt, tie_size, with_ties``: how the top-k cut falls for several k.

    The common words are counted once. For each k, ``cutoff_cnt`` is the
    count of the k-th word in ranking order (of the last word when fewer
    than k words are common), ``tie_size`` the number of words with exactly
    that count, and ``with_ties`` the number of words with at least that
    count, i.e. the size of the top k when the tie at the cut is kept whole.
    Only the largest ``max(ks)`` distinct counts are ever ranked, so the
    ranking step handles at most ``max(ks)`` rows however large the corpora.
    """
    for k in ks:
        R.check_k(k)
    check_pair(a, b)
    kept = kept_tokens(inputs.lines(spark, tables_dir), inputs.files(spark, tables_dir),
                       inputs.stop_lines(spark, tables_dir), stoplist, [a, b])
    per_cnt = C.common_words(kept, [a, b]).groupBy("cnt").agg(F.count(F.lit(1)).alias("tie_size"))
    top = per_cnt.orderBy(F.desc("cnt")).limit(max(ks))
    upto = Window.orderBy(F.desc("cnt")).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    last = Window.orderBy(F.desc("cnt")).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    # At most max(ks) rows: one per distinct count among the best ones.
    steps = top.select("cnt", "tie_size", F.sum("tie_size").over(upto).alias("with_ties"),
                       F.min("cnt").over(last).alias("_lowest"))
    wanted = spark.createDataFrame([(k,) for k in sorted(set(ks))], "k int")
    covers = ((F.col("with_ties") - F.col("tie_size") < F.col("k"))
              & ((F.col("k") <= F.col("with_ties")) | (F.col("cnt") == F.col("_lowest"))))
    return (F.broadcast(wanted).join(steps, covers)
            .select("k", F.col("cnt").cast("long").alias("cutoff_cnt"),
                    F.col("tie_size").cast("long"), F.col("with_ties").cast("long")))


TOP_COMMON_WORDS_K_SWEEP_SQL = f"""WITH {LINES}, {CLINES}, {TOK}, {stop('core')}, {COMMON_AB},
ks AS (SELECT unnest([1, 5, 10, 20, 50, 100]) AS k),
r AS (SELECT cnt, row_number() OVER (ORDER BY cnt DESC, word) AS pos FROM common),
n AS (SELECT count(*) AS n FROM common),
cut AS (SELECT ks.k, r.cnt AS cutoff FROM ks CROSS JOIN n JOIN r ON r.pos = least(ks.k, n.n))
SELECT CAST(k AS INTEGER) AS k, CAST(cutoff AS BIGINT) AS cutoff_cnt,
       CAST((SELECT count(*) FROM common c WHERE c.cnt = cut.cutoff) AS BIGINT) AS tie_size,
       CAST((SELECT count(*) FROM common c WHERE c.cnt >= cut.cutoff) AS BIGINT) AS with_ties
FROM cut"""


# --- top_words_per_corpus ------------------------------------------------------

def top_words_per_corpus(spark: SparkSession, tables_dir: str, stoplist: str = "core",
                         k: int = 20) -> DataFrame:
    """The k most frequent non-stopwords of each corpus."""
    R.check_k(k)
    kept = kept_tokens(inputs.lines(spark, tables_dir), inputs.files(spark, tables_dir),
                       inputs.stop_lines(spark, tables_dir), stoplist)
    return R.top_k_per_group(C.word_count(kept), ["corpus"], k).select(
        "corpus", "pos", "cnt", "word")


TOP_WORDS_PER_CORPUS_SQL = f"""WITH {LINES}, {CLINES}, {TOK}, {stop('core')},
wc AS (SELECT corpus, word, count(*) AS cnt FROM tok
       WHERE NOT EXISTS (SELECT 1 FROM stop s WHERE s.word = tok.word) GROUP BY corpus, word)
SELECT corpus, CAST(row_number() OVER (PARTITION BY corpus ORDER BY cnt DESC, word) AS INTEGER) AS pos,
       CAST(cnt AS BIGINT) AS cnt, word
FROM wc QUALIFY pos <= 20"""


# --- common_words_all_corpora ---------------------------------------------------

def common_words_all_corpora(spark: SparkSession, tables_dir: str,
                             corpora: tuple[int, ...] = (1, 2, 3, 4),
                             stoplist: str = "core", k: int = 20) -> DataFrame:
    """Non-stopwords present in every listed corpus, ranked by their smallest count."""
    R.check_k(k)
    kept = kept_tokens(inputs.lines(spark, tables_dir), inputs.files(spark, tables_dir),
                       inputs.stop_lines(spark, tables_dir), stoplist, list(corpora))
    return R.top_k(C.common_words(kept, list(corpora)), k).select("pos", "cnt", "word")


COMMON_WORDS_ALL_CORPORA_SQL = f"""WITH {LINES}, {CLINES}, {TOK}, {stop('core')},
c AS (
  SELECT word, count(*) FILTER (WHERE corpus = 1) AS c1, count(*) FILTER (WHERE corpus = 2) AS c2,
         count(*) FILTER (WHERE corpus = 3) AS c3, count(*) FILTER (WHERE corpus = 4) AS c4
  FROM tok WHERE NOT EXISTS (SELECT 1 FROM stop s WHERE s.word = tok.word) GROUP BY word),
common AS (SELECT word, least(c1, c2, c3, c4) AS cnt FROM c WHERE c1 > 0 AND c2 > 0 AND c3 > 0 AND c4 > 0)
SELECT CAST(row_number() OVER (ORDER BY cnt DESC, word) AS INTEGER) AS pos,
       CAST(cnt AS BIGINT) AS cnt, word
FROM common QUALIFY pos <= 20"""


# --- corpus_pair_overlap ------------------------------------------------------

def corpus_pair_overlap(spark: SparkSession, tables_dir: str, stoplist: str = "core") -> DataFrame:
    """Shared vocabulary of every pair of corpora: common words, min/max sums, weighted Jaccard.

    ``max_sum`` is ``tokens_a + tokens_b - min_sum``, so only words present in
    both corpora of a pair need pairing. Pairs are formed per word among the
    corpora it occurs in, a number bounded by the number of corpora.
    """
    kept = kept_tokens(inputs.lines(spark, tables_dir), inputs.files(spark, tables_dir),
                       inputs.stop_lines(spark, tables_dir), stoplist)
    wc = C.word_count(kept)
    totals = wc.groupBy("corpus").agg(F.sum("cnt").alias("tokens"))
    x, y = wc.alias("x"), wc.alias("y")
    shared = (x.join(y, (F.col("x.word") == F.col("y.word"))
                     & (F.col("x.corpus") < F.col("y.corpus")))
              .groupBy(F.col("x.corpus").alias("corpus_a"), F.col("y.corpus").alias("corpus_b"))
              .agg(F.count(F.lit(1)).alias("common_words"),
                   F.sum(F.least("x.cnt", "y.cnt")).alias("min_sum")))
    ta = totals.select(F.col("corpus").alias("corpus_a"), F.col("tokens").alias("tokens_a"))
    tb = totals.select(F.col("corpus").alias("corpus_b"), F.col("tokens").alias("tokens_b"))
    # Corpora with tokens: one small row each, so pairing them is a tiny join.
    pairs = ta.join(F.broadcast(tb), F.col("corpus_a") < F.col("corpus_b"))
    out = pairs.join(shared, ["corpus_a", "corpus_b"], "left")
    min_sum = F.coalesce(F.col("min_sum"), F.lit(0)).cast("long")
    max_sum = (F.col("tokens_a") + F.col("tokens_b") - min_sum).cast("long")
    return out.select(
        "corpus_a", "corpus_b",
        F.coalesce(F.col("common_words"), F.lit(0)).cast("long").alias("common_words"),
        min_sum.alias("min_sum"), max_sum.alias("max_sum"),
        (min_sum / max_sum).cast("double").alias("weighted_jaccard"))


CORPUS_PAIR_OVERLAP_SQL = f"""WITH {LINES}, {CLINES}, {TOK}, {stop('core')},
wc AS (SELECT corpus, word, count(*) AS cnt FROM tok
       WHERE NOT EXISTS (SELECT 1 FROM stop s WHERE s.word = tok.word) GROUP BY corpus, word),
tot AS (SELECT corpus, sum(cnt) AS tokens FROM wc GROUP BY corpus),
sh AS (
  SELECT x.corpus AS corpus_a, y.corpus AS corpus_b, count(*) AS common_words,
         sum(least(x.cnt, y.cnt)) AS min_sum
  FROM wc x JOIN wc y ON x.word = y.word AND x.corpus < y.corpus GROUP BY 1, 2),
p AS (
  SELECT a.corpus AS corpus_a, b.corpus AS corpus_b, coalesce(sh.common_words, 0) AS common_words,
         coalesce(sh.min_sum, 0) AS min_sum, a.tokens + b.tokens - coalesce(sh.min_sum, 0) AS max_sum
  FROM tot a JOIN tot b ON a.corpus < b.corpus
  LEFT JOIN sh ON sh.corpus_a = a.corpus AND sh.corpus_b = b.corpus)
SELECT corpus_a, corpus_b, CAST(common_words AS BIGINT) AS common_words,
       CAST(min_sum AS BIGINT) AS min_sum, CAST(max_sum AS BIGINT) AS max_sum,
       CAST(min_sum AS DOUBLE) / max_sum AS weighted_jaccard
FROM p"""


# --- top_common_words_per_stoplist ----------------------------------------------

def list_names(stop_rows: DataFrame) -> list[str]:
    """Names of the stopword lists: a handful of catalogue values."""
    return sorted(r[0] for r in stop_rows.select("list_name").distinct().collect())


def top_common_words_per_stoplist(spark: SparkSession, tables_dir: str, a: int = 1, b: int = 2,
                                  k: int = 20, lists: list[str] | None = None) -> DataFrame:
    """The top common words of ``a`` and ``b`` once per stopword list.

    Words are counted once; every common word is then checked against each
    list (a list without entries removes nothing) and ranked per list.
    """
    R.check_k(k)
    check_pair(a, b)
    stop_rows = inputs.stop_lines(spark, tables_dir)
    names = list_names(stop_rows) if lists is None else list(lists)
    toks = inputs.corpus_tokens(inputs.lines(spark, tables_dir),
                                inputs.files(spark, tables_dir), [a, b])
    common = C.common_words(toks, [a, b])
    per_list = common.withColumn("list_name", F.explode(F.array(*[F.lit(n) for n in names])))
    entries = stopword_entries(stop_rows.where(F.col("list_name").isin(names)))
    kept = per_list.join(entries, ["list_name", "word"], "left_anti")
    return R.top_k_per_group(kept, ["list_name"], k).select("list_name", "pos", "cnt", "word")


TOP_COMMON_WORDS_PER_STOPLIST_SQL = f"""WITH {LINES}, {CLINES}, {TOK},
entries AS (
  SELECT DISTINCT list_name, w AS word FROM (
    SELECT list_name, unnest(string_split(line, ',')) AS w FROM stopword_lines WHERE line IS NOT NULL)
  WHERE w <> ''),
lists AS (SELECT DISTINCT list_name FROM stopword_lines),
common AS (
  SELECT word, least(count(*) FILTER (WHERE corpus = 1), count(*) FILTER (WHERE corpus = 2)) AS cnt
  FROM tok WHERE corpus IN (1, 2) GROUP BY word
  HAVING count(*) FILTER (WHERE corpus = 1) > 0 AND count(*) FILTER (WHERE corpus = 2) > 0),
kept AS (
  SELECT l.list_name, c.word, c.cnt FROM lists l JOIN common c ON true
  WHERE NOT EXISTS (SELECT 1 FROM entries e WHERE e.list_name = l.list_name AND e.word = c.word))
SELECT list_name, CAST(row_number() OVER (PARTITION BY list_name ORDER BY cnt DESC, word) AS INTEGER) AS pos,
       CAST(cnt AS BIGINT) AS cnt, word
FROM kept QUALIFY pos <= 20"""


# --- top_common_words_per_language ------------------------------------------------

def top_common_words_per_language(spark: SparkSession, tables_dir: str, a: int = 1, b: int = 2,
                                  stoplist: str = "core", k: int = 20) -> DataFrame:
    """Top common words of ``a`` and ``b`` computed within each declared file language."""
    R.check_k(k)
    check_pair(a, b)
    kept = kept_tokens(inputs.lines(spark, tables_dir), inputs.files(spark, tables_dir),
                       inputs.stop_lines(spark, tables_dir), stoplist, [a, b], with_lang=True)
    common = C.common_words(kept.where(F.col("lang").isNotNull()), [a, b], by=["lang"])
    return R.top_k_per_group(common, ["lang"], k).select("lang", "pos", "cnt", "word")


TOP_COMMON_WORDS_PER_LANGUAGE_SQL = f"""WITH {LINES}, {CLINES}, {TOK}, {stop('core')},
common AS (
  SELECT lang, word, least(count(*) FILTER (WHERE corpus = 1), count(*) FILTER (WHERE corpus = 2)) AS cnt
  FROM tok WHERE corpus IN (1, 2) AND lang IS NOT NULL AND NOT EXISTS (SELECT 1 FROM stop s WHERE s.word = tok.word)
  GROUP BY lang, word
  HAVING count(*) FILTER (WHERE corpus = 1) > 0 AND count(*) FILTER (WHERE corpus = 2) > 0)
SELECT lang, CAST(row_number() OVER (PARTITION BY lang ORDER BY cnt DESC, word) AS INTEGER) AS pos,
       CAST(cnt AS BIGINT) AS cnt, word
FROM common QUALIFY pos <= 20"""
