"""Corpus statistics built on the per-corpus word counts.

All jobs start from the counted lines (each line_id once, lines of unknown
files or without corpus left out) and aggregate tokens with partial
aggregation before any shuffle.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexoverlap.functions.normalize import normalize_word
from lexoverlap.functions.text import token_count, tokens
from lexoverlap.functions.time import utc_day
from lexoverlap.operators import counts as C
from lexoverlap.operators import ranking as R
from lexoverlap.operators.heavy_hitters import capacity_for, frequent_words
from lexoverlap.operators.lines import attach_corpus, classify_lines, counted_lines, unique_lines
from lexoverlap.operators.stopwords import remove_stopwords, stopword_entries, stopword_set
from lexoverlap.operators.tokens import tokenize
from lexoverlap.plans import inputs
from lexoverlap.plans.common import check_pair, kept_tokens, list_names
from lexoverlap.plans.sql_parts import CLINES, LINES, TOK, stop, utc_day as sql_day, utc_ts
from lexoverlap.session import run_dir
from lexoverlap.sources.files import read_counts, write_counts

WC = "wc AS (SELECT corpus, word, count(*) AS cnt FROM tok GROUP BY corpus, word)"


def _counts(spark: SparkSession, tables_dir: str, corpora: list[int] | None = None) -> DataFrame:
    toks = inputs.corpus_tokens(inputs.lines(spark, tables_dir),
                                inputs.files(spark, tables_dir), corpora)
    return C.word_count(toks)


# --- corpus_word_counts ----------------------------------------------------------

def corpus_word_counts(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Count every token per corpus and word and store the count table.

    Writes ``counts`` (Parquet partitioned by corpus) and ``quarantine``
    (lines of unknown files or without corpus) under ``out_dir``, replacing
    output of the same run, and returns the stored counts.
    """
    out = out_dir or run_dir(spark, "corpus_word_counts")
    write_counts(_counts(spark, tables_dir), f"{out}/counts", mode="overwrite")
    lines = classify_lines(inputs.lines(spark, tables_dir), inputs.files(spark, tables_dir))
    (lines.where(F.col("reason").isin("unknown_file", "no_corpus"))
     .select("line_id", "file_id", "reason")
     .write.mode("overwrite").parquet(f"{out}/quarantine"))
    return read_counts(spark, f"{out}/counts")


CORPUS_WORD_COUNTS_SQL = f"""WITH {LINES}, {CLINES}, {TOK}
SELECT corpus, word, CAST(count(*) AS BIGINT) AS cnt FROM tok GROUP BY corpus, word"""


# --- corpus_word_counts_incremental -------------------------------------------------------

def count_lines_until(spark: SparkSession, lines: DataFrame, files: DataFrame, until,
                      state_dir: str) -> DataFrame:
    """Count the lines ingested up to ``until`` and store the counting state.

    The state is ``counts`` (as written by ``write_counts``) and ``seen``, the
    line_ids already counted or ruled out. Lines without an ingestion time are
    treated as ingested before ``until``; a line's earliest copy decides.
    """
    early = lines.where(F.col("ingested_at").isNull() | (F.col("ingested_at") <= F.lit(until)))
    firsts = unique_lines(early)
    firsts.select("line_id").write.mode("overwrite").parquet(f"{state_dir}/seen")
    toks = tokenize(attach_corpus(firsts, files), keep=["corpus"])
    write_counts(C.word_count(toks), f"{state_dir}/counts", mode="overwrite")
    return read_counts(spark, f"{state_dir}/counts")


def fold_new_lines(spark: SparkSession, lines: DataFrame, files: DataFrame, after,
                   state_dir: str, new_state_dir: str) -> DataFrame:
    """Add the lines ingested after ``after`` to the stored counts without recounting.

    Lines whose line_id the stored state has already seen are redeliveries
    and are skipped; the others count once, by their earliest new copy. The
    merged counts and the grown ``seen`` set are written to
    ``new_state_dir``, so the next batch folds into that state.
    """
    seen = spark.read.parquet(f"{state_dir}/seen")
    late = lines.where(F.col("ingested_at") > F.lit(after))
    fresh = unique_lines(late).alias("n").join(
        seen.alias("s"), F.col("n.line_id").eqNullSafe(F.col("s.line_id")), "left_anti")
    (seen.unionByName(fresh.select("line_id"))
     .write.mode("overwrite").parquet(f"{new_state_dir}/seen"))
    added = C.word_count(tokenize(attach_corpus(fresh, files), keep=["corpus"]))
    merged = (read_counts(spark, f"{state_dir}/counts").unionByName(added.select("corpus", "word", "cnt"))
              .groupBy("corpus", "word").agg(F.sum("cnt").alias("cnt")))
    write_counts(merged, f"{new_state_dir}/counts", mode="overwrite")
    return read_counts(spark, f"{new_state_dir}/counts")


def corpus_word_counts_incremental(spark: SparkSession, tables_dir: str,
                                   out_dir: str | None = None) -> DataFrame:
    """Per-corpus word counts built in two ingestion batches; equal to a full recount.

    The lines are split at the approximate median ingestion time: the first
    batch is counted and stored, then the second is folded into the stored
    state. The median is one small aggregate over the ingestion times.
    """
    lines = inputs.lines(spark, tables_dir)
    files = inputs.files(spark, tables_dir)
    cut = lines.agg(F.percentile_approx(F.unix_micros("ingested_at"), 0.5).alias("m")).first()["m"]
    until = F.timestamp_micros(F.lit(cut if cut is not None else 0))
    out = out_dir or run_dir(spark, "corpus_word_counts_incremental")
    count_lines_until(spark, lines, files, until, f"{out}/state0")
    return fold_new_lines(spark, lines, files, until, f"{out}/state0", f"{out}/state1")


CORPUS_WORD_COUNTS_INCREMENTAL_SQL = CORPUS_WORD_COUNTS_SQL


# --- frequency_of_frequencies ---------------------------------------------------------

def frequency_of_frequencies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of each corpus occur exactly ``cnt`` times."""
    return (_counts(spark, tables_dir).groupBy("corpus", "cnt")
            .agg(F.count(F.lit(1)).alias("words")))


FREQUENCY_OF_FREQUENCIES_SQL = f"""WITH {LINES}, {CLINES}, {TOK}, {WC}
SELECT corpus, CAST(cnt AS BIGINT) AS cnt, CAST(count(*) AS BIGINT) AS words FROM wc GROUP BY corpus, cnt"""


# --- word_length_distribution ---------------------------------------------------------

MAX_LENGTH_BUCKET = 64


def word_length_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token lengths per corpus (lengths above 64 share bucket 65): occurrences and words."""
    wc = _counts(spark, tables_dir)
    chars = F.least(F.length("word"), F.lit(MAX_LENGTH_BUCKET + 1)).cast("int")
    return (wc.groupBy("corpus", chars.alias("chars"))
            .agg(F.sum("cnt").alias("tokens"), F.count(F.lit(1)).alias("words")))


WORD_LENGTH_DISTRIBUTION_SQL = f"""WITH {LINES}, {CLINES}, {TOK}, {WC}
SELECT corpus, CAST(least(length(word), 65) AS INTEGER) AS chars, CAST(sum(cnt) AS BIGINT) AS tokens,
       CAST(count(*) AS BIGINT) AS words
FROM wc GROUP BY 1, 2"""


# --- stopword_coverage ------------------------------------------------------------------

def stopword_coverage(spark: SparkSession, tables_dir: str,
                      lists: list[str] | None = None) -> DataFrame:
    """Per corpus and stopword list: tokens, stopword tokens, their share, entries hit."""
    stop_rows = inputs.stop_lines(spark, tables_dir)
    names = list_names(stop_rows) if lists is None else list(lists)
    wc = _counts(spark, tables_dir)
    totals = wc.groupBy("corpus").agg(F.sum("cnt").alias("tokens"))
    entries = stopword_entries(stop_rows.where(F.col("list_name").isin(names)))
    hits = (wc.join(entries, "word")
            .groupBy("corpus", "list_name")
            .agg(F.sum("cnt").alias("stop_tokens"), F.count(F.lit(1)).alias("stop_words_hit")))
    grid = totals.withColumn("list_name", F.explode(F.array(*[F.lit(n) for n in names])))
    out = grid.join(hits, ["corpus", "list_name"], "left")
    stop_tokens = F.coalesce(F.col("stop_tokens"), F.lit(0)).cast("long")
    return out.select(
        "corpus", "list_name", F.col("tokens").cast("long"), stop_tokens.alias("stop_tokens"),
        (stop_tokens / F.col("tokens")).cast("double").alias("share"),
        F.coalesce(F.col("stop_words_hit"), F.lit(0)).cast("long").alias("stop_words_hit"))


STOPWORD_COVERAGE_SQL = f"""WITH {LINES}, {CLINES}, {TOK}, {WC},
entries AS (
  SELECT DISTINCT list_name, w AS word FROM (
    SELECT list_name, unnest(string_split(line, ',')) AS w FROM stopword_lines WHERE line IS NOT NULL)
  WHERE w <> ''),
lists AS (SELECT DISTINCT list_name FROM stopword_lines),
tot AS (SELECT corpus, sum(cnt) AS tokens FROM wc GROUP BY corpus),
hit AS (SELECT corpus, list_name, sum(cnt) AS st, count(*) AS sw FROM wc JOIN entries USING (word)
        GROUP BY corpus, list_name)
SELECT t.corpus, l.list_name, CAST(t.tokens AS BIGINT) AS tokens,
       CAST(coalesce(h.st, 0) AS BIGINT) AS stop_tokens,
       CAST(coalesce(h.st, 0) AS DOUBLE) / t.tokens AS share,
       CAST(coalesce(h.sw, 0) AS BIGINT) AS stop_words_hit
FROM tot t JOIN lists l ON true
LEFT JOIN hit h ON h.corpus = t.corpus AND h.list_name = l.list_name"""


# --- approx_distinct_words ---------------------------------------------------------------

# Relative standard deviation of the HyperLogLog++ sketch: 0.5%, so the 2%
# error allowance is four standard deviations.
DISTINCT_RSD = 0.005


def approx_distinct_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated vocabulary size per corpus and, with corpus null, of all corpora together.

    HyperLogLog++ sketches are merged across tasks, so no exact distinct set
    is ever built; the rollup adds the all-corpora row in the same pass.
    """
    toks = inputs.corpus_tokens(inputs.lines(spark, tables_dir), inputs.files(spark, tables_dir))
    return (toks.rollup("corpus")
            .agg(F.approx_count_distinct("word", DISTINCT_RSD).cast("long").alias("approx_words")))


# --- approx_count_quantiles ------------------------------------------------------------------

QUANTILES = (0.5, 0.9, 0.99)
# percentile_approx accuracy: the rank error is at most n / accuracy.
QUANTILE_ACCURACY = 10_000


def approx_count_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate quantiles of the per-word counts of each corpus."""
    wc = _counts(spark, tables_dir)
    qs = wc.groupBy("corpus").agg(
        F.percentile_approx("cnt", list(QUANTILES), QUANTILE_ACCURACY).alias("_v"))
    return qs.select(
        "corpus",
        F.posexplode("_v").alias("_i", "cnt")).select(
        "corpus", F.element_at(F.array(*[F.lit(q) for q in QUANTILES]), F.col("_i") + 1)
        .cast("double").alias("q"), F.col("cnt").cast("long"))


# --- approx_top_common_words -----------------------------------------------------------

def approx_top_common_words(spark: SparkSession, tables_dir: str, a: int = 1, b: int = 2,
                            stoplist: str = "core", k: int = 20, eps: float = 0.0005) -> DataFrame:
    """``pos, est_cnt, word``: top k common words estimated from bounded frequent-word summaries.

    Each corpus is summarised with Misra-Gries counters sized so that its
    estimates fall short by at most ``eps * N``, ``N`` being the number of
    kept tokens of the smaller corpus; ``est_cnt`` is the smaller of the two
    estimates and so lies within ``eps * N`` of the true common count. Every
    word whose true count beats the true k-th count by more than
    ``2 * eps * N`` is returned. A first pass counts the kept tokens of each
    corpus (two numbers reach the driver) to size the summaries.
    """
    R.check_k(k)
    check_pair(a, b)
    kept = kept_tokens(inputs.lines(spark, tables_dir), inputs.files(spark, tables_dir),
                       inputs.stop_lines(spark, tables_dir), stoplist, [a, b])
    sizes = {r["corpus"]: r["n"] for r in
             kept.groupBy("corpus").agg(F.count(F.lit(1)).alias("n")).collect()}
    n_min = min(sizes.get(a, 0), sizes.get(b, 0))
    max_error = eps * n_min if n_min else 1.0
    capacity = {c: capacity_for(sizes.get(c, 0), max_error) for c in (a, b)}
    est = frequent_words(kept, "corpus", capacity)
    common = (est.where(F.col("corpus") == a).select("word", F.col("est").alias("_ea"))
              .join(est.where(F.col("corpus") == b).select("word", F.col("est").alias("_eb")), "word")
              .select("word", F.least("_ea", "_eb").alias("est_cnt")))
    ranked = R.top_k(common, k, R.count_order("est_cnt"))
    return ranked.select("pos", F.col("est_cnt").cast("long"), "word")


# --- top_common_bigrams ------------------------------------------------------------------

def bigrams(toks: str) -> "F.Column":
    """Array of ``first second`` pairs of consecutive entries of a token array column."""
    t = F.col(toks)
    return F.transform(F.slice(t, 1, F.greatest(F.size(t) - 1, F.lit(0))),
                       lambda w, i: F.concat(w, F.lit(" "), F.element_at(t, i + 2)))


def top_common_bigrams(spark: SparkSession, tables_dir: str, a: int = 1, b: int = 2,
                       k: int = 20) -> DataFrame:
    """Adjacent word pairs in both corpora, ranked by the smaller of their two counts."""
    R.check_k(k)
    check_pair(a, b)
    lines = counted_lines(inputs.lines(spark, tables_dir), inputs.files(spark, tables_dir), [a, b])
    toks = lines.select("corpus", tokens("text").alias("toks"))
    pairs = toks.select("corpus", F.explode(bigrams("toks")).alias("bigram"))
    common = C.common_words(pairs, [a, b], word="bigram")
    return R.top_k(common, k, R.count_order("cnt", "bigram")).select("pos", "cnt", "bigram")


TOP_COMMON_BIGRAMS_SQL = rf"""WITH {LINES}, {CLINES},
t AS (SELECT corpus, regexp_extract_all(text, '[^ \t\n\r\f]+') AS t FROM clines WHERE corpus IN (1, 2)),
bg AS (SELECT corpus, t[i] || ' ' || t[i + 1] AS bigram
       FROM t, LATERAL (SELECT unnest(range(1, len(t))) AS i)),
common AS (
  SELECT bigram, least(count(*) FILTER (WHERE corpus = 1), count(*) FILTER (WHERE corpus = 2)) AS cnt
  FROM bg GROUP BY bigram
  HAVING count(*) FILTER (WHERE corpus = 1) > 0 AND count(*) FILTER (WHERE corpus = 2) > 0)
SELECT CAST(row_number() OVER (ORDER BY cnt DESC, bigram) AS INTEGER) AS pos,
       CAST(cnt AS BIGINT) AS cnt, bigram
FROM common QUALIFY pos <= 20"""


# --- top_common_words_normalized -------------------------------------------------------------

def top_common_words_normalized(spark: SparkSession, tables_dir: str, a: int = 1, b: int = 2,
                                stoplist: str = "core", k: int = 20) -> DataFrame:
    """Top common words after folding case, Unicode form and edge punctuation.

    Exact words are counted first; only the count rows (one per corpus and
    distinct word) pass through the normalising UDF, then counts of words
    that normalise alike are summed.
    """
    R.check_k(k)
    check_pair(a, b)
    wc = _counts(spark, tables_dir, [a, b])
    norm = wc.select("corpus", normalize_word("word").alias("word"), "cnt").where(
        F.col("word") != "")
    stop_rows = inputs.stop_lines(spark, tables_dir)
    stop_norm = (stopword_set(stop_rows, stoplist)
                 .select(normalize_word("word").alias("word")).distinct())
    kept = remove_stopwords(norm, stop_norm)
    common = C.common_words(kept, [a, b], weight="cnt")
    return R.top_k(common, k).select("pos", "cnt", "word")


TOP_COMMON_WORDS_NORMALIZED_SQL = rf"""WITH {LINES}, {CLINES}, {TOK},
nt AS (SELECT corpus, regexp_replace(lower(nfc_normalize(word)), '^\p{{P}}+|\p{{P}}+$', '', 'g') AS word
       FROM tok WHERE corpus IN (1, 2)),
ns AS (SELECT DISTINCT regexp_replace(lower(nfc_normalize(word)), '^\p{{P}}+|\p{{P}}+$', '', 'g') AS word
       FROM (WITH {stop('core', 'x')} SELECT word FROM x)),
common AS (
  SELECT word, least(count(*) FILTER (WHERE corpus = 1), count(*) FILTER (WHERE corpus = 2)) AS cnt
  FROM nt WHERE word <> '' AND NOT EXISTS (SELECT 1 FROM ns WHERE ns.word = nt.word)
  GROUP BY word
  HAVING count(*) FILTER (WHERE corpus = 1) > 0 AND count(*) FILTER (WHERE corpus = 2) > 0)
SELECT CAST(row_number() OVER (ORDER BY cnt DESC, word) AS INTEGER) AS pos,
       CAST(cnt AS BIGINT) AS cnt, word
FROM common QUALIFY pos <= 20"""


# --- corpus_daily_volume ---------------------------------------------------------------------

def corpus_daily_volume(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per corpus and UTC day of writing: lines, tokens and active files."""
    lines = counted_lines(inputs.lines(spark, tables_dir), inputs.files(spark, tables_dir))
    per_file = (lines.select("corpus", utc_day("written_at").alias("day"), "file_id",
                             token_count("text").alias("n_tok"))
                .groupBy("corpus", "day", "file_id")
                .agg(F.count(F.lit(1)).alias("lines"), F.sum("n_tok").alias("tokens")))
    return per_file.groupBy("corpus", "day").agg(
        F.sum("lines").cast("long").alias("lines"), F.sum("tokens").cast("long").alias("tokens"),
        F.count(F.lit(1)).alias("files"))


CORPUS_DAILY_VOLUME_SQL = rf"""WITH {LINES}, {CLINES}
SELECT corpus, {sql_day('written_at')} AS day, CAST(count(*) AS BIGINT) AS lines,
       CAST(sum(coalesce(len(regexp_extract_all(text, '[^ \t\n\r\f]+')), 0)) AS BIGINT) AS tokens,
       CAST(count(DISTINCT file_id) AS BIGINT) AS files
FROM clines GROUP BY 1, 2"""


# --- new_words_per_day ---------------------------------------------------------------------

# One more than the largest line id.
LINE_IDS = Decimal(2 ** 63)


def new_words_per_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """When each word first appeared in each corpus, and in which line."""
    toks = inputs.corpus_tokens(inputs.lines(spark, tables_dir), inputs.files(spark, tables_dir),
                                keep=("written_at", "line_id"))
    # Time and line id as one number: its minimum needs no sorted aggregation.
    packed = (F.unix_micros("written_at").cast("decimal(19,0)") * F.lit(LINE_IDS)
              + F.col("line_id").cast("decimal(19,0)")).cast("decimal(38,0)")
    first = toks.groupBy("corpus", "word").agg(F.min(packed).alias("_f"))
    return (first.withColumn("first_seen", F.timestamp_micros(F.expr(f"_f div {LINE_IDS}")))
            .select("corpus", "word", utc_day("first_seen").alias("day"), "first_seen",
                    (F.col("_f") % F.lit(LINE_IDS)).cast("long").alias("first_line_id")))


NEW_WORDS_PER_DAY_SQL = f"""WITH {LINES}, {CLINES}, {TOK},
f AS (SELECT corpus, word, min(written_at) AS fs FROM tok GROUP BY corpus, word)
SELECT f.corpus, f.word, {sql_day('f.fs')} AS day, {utc_ts('f.fs')} AS first_seen,
       min(t.line_id) AS first_line_id
FROM f JOIN tok t ON t.corpus = f.corpus AND t.word = f.word AND t.written_at = f.fs
GROUP BY f.corpus, f.word, f.fs"""
