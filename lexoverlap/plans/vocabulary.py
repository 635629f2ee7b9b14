"""Jobs on how words are used: spelling variants, collocates, dispersion over files, keywords of a corpus."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lexoverlap.operators.collocates import collocates
from lexoverlap.operators.counts import per_corpus_counts
from lexoverlap.operators.lines import unique_lines
from lexoverlap.operators.spelling import near_words
from lexoverlap.operators.tokens import tokenize
from lexoverlap.plans import inputs
from lexoverlap.plans.common import check_pair
from lexoverlap.plans.sql_parts import CLINES, LINES, TOK, stop


def _texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The text of every line, whatever its file; each line_id counts once."""
    return unique_lines(inputs.lines(spark, tables_dir).select("line_id", "text", "ingested_at")).select("text")


def spelling_variants(spark: SparkSession, tables_dir: str, factor: int = 10) -> DataFrame:
    """Rare words one character away from a word at least ``factor`` times as frequent: probable typos and stray punctuation."""
    counts = tokenize(_texts(spark, tables_dir), keep=[]).groupBy("word").agg(F.count(F.lit(1)).alias("cnt"))
    return near_words(counts, factor)


def word_collocates(spark: SparkSession, tables_dir: str, span: int = 5, k: int = 10, stoplist: str = "core") -> DataFrame:
    """The ``k`` words most strongly tied to each word by occurring within ``span`` places of it."""
    return collocates(_texts(spark, tables_dir), inputs.stopwords(spark, tables_dir, stoplist), span, k)


WORD_COLLOCATES_SQL = rf"""WITH {LINES}, {stop('core')},
t AS (SELECT line_id, unnest(regexp_extract_all(text, '[^ \t\n\r\f]+')) AS word,
             generate_subscripts(regexp_extract_all(text, '[^ \t\n\r\f]+'), 1) AS p FROM lines),
w AS MATERIALIZED (SELECT * FROM t WHERE NOT EXISTS (SELECT 1 FROM stop s WHERE s.word = t.word)),
n AS (SELECT word, count(*) AS n FROM w GROUP BY word),
near AS (SELECT x.line_id, x.p, d, x.word, x.p + d AS q FROM w x, unnest([-5, -4, -3, -2, -1, 1, 2, 3, 4, 5]) AS u(d)),
g AS (SELECT a.word, b.word AS collocate, count(*) AS together
      FROM near a JOIN w b ON a.line_id = b.line_id AND a.q = b.p AND a.word <> b.word GROUP BY 1, 2),
s AS (SELECT g.word, collocate, together, 2.0::DOUBLE * together / (x.n + y.n) AS score
      FROM g JOIN n x ON x.word = g.word JOIN n y ON y.word = g.collocate)
SELECT word, CAST(row_number() OVER (PARTITION BY word ORDER BY score DESC, collocate) AS INTEGER) AS pos,
       collocate, CAST(together AS BIGINT) AS together, score FROM s QUALIFY pos <= 10"""


def word_dispersion(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How unevenly the occurrences of each word spread over the files of its corpus, from 0 (even) to nearly 1.

    ``dispersion`` is half the sum, over all files, of the difference between a file's share of the
    word and its share of all tokens. Files without the word add just their share of the tokens, which is what the
    others leave of 1. So only files with the word are looked at.
    """
    tokens = inputs.corpus_tokens(inputs.lines(spark, tables_dir), inputs.files(spark, tables_dir), keep=("file_id",))
    counts = tokens.groupBy("corpus", "file_id", "word").agg(F.count(F.lit(1)).alias("n"))
    files = counts.groupBy("corpus", "file_id").agg(F.sum("n").alias("file_tokens"))
    totals = files.groupBy("corpus").agg(F.sum("file_tokens").alias("tokens"))
    shares = files.join(totals, "corpus").select("file_id", (F.col("file_tokens") / F.col("tokens")).alias("share"))
    words = counts.groupBy("corpus", "word").agg(F.sum("n").alias("cnt"))
    used = counts.join(words, ["corpus", "word"]).join(shares, "file_id")
    apart = F.sum(F.abs(F.col("n") / F.col("cnt") - F.col("share")) - F.col("share"))
    return (used.groupBy("corpus", "word", "cnt").agg(F.count(F.lit(1)).alias("files"), ((apart + 1) / 2).alias("dispersion"))
            .select("corpus", "word", "cnt", "files", F.greatest("dispersion", F.lit(0.0)).alias("dispersion")))


WORD_DISPERSION_SQL = rf"""WITH {LINES}, {CLINES}, {TOK},
c AS (SELECT corpus, file_id, word, count(*) AS n FROM tok GROUP BY ALL),
f AS (SELECT corpus, file_id, sum(n) AS n FROM c GROUP BY ALL),
t AS (SELECT corpus, sum(n) AS n FROM f GROUP BY ALL),
w AS (SELECT corpus, word, sum(n) AS cnt, count(*) AS files FROM c GROUP BY ALL),
d AS (SELECT w.corpus, w.word, sum(abs(coalesce(c.n, 0) / w.cnt - f.n / t.n)) / 2 AS dispersion
      FROM w JOIN f ON f.corpus = w.corpus JOIN t ON t.corpus = w.corpus
      LEFT JOIN c ON c.corpus = w.corpus AND c.word = w.word AND c.file_id = f.file_id GROUP BY ALL)
SELECT corpus, word, CAST(cnt AS BIGINT) AS cnt, files, dispersion FROM w JOIN d USING (corpus, word)"""


def corpus_keywords(spark: SparkSession, tables_dir: str, a: int = 1, b: int = 2) -> DataFrame:
    """How much more typical each word of corpus ``a`` or ``b`` is of ``a``: the ratio of its rates per million tokens, one added to each."""
    check_pair(a, b)
    tokens = inputs.corpus_tokens(inputs.lines(spark, tables_dir), inputs.files(spark, tables_dir), [a, b])
    counts = per_corpus_counts(tokens, [a, b])
    # One row, and the counts are shuffled once for both uses.
    totals = counts.agg(F.sum("c0").alias("all_a"), F.sum("c1").alias("all_b"))

    def rate(n: str, total: str) -> Column:
        return F.when(F.col(total) > 0, F.col(n) * 1e6 / F.col(total)).otherwise(0.0)

    return counts.crossJoin(F.broadcast(totals)).select(
        "word", F.col("c0").alias("cnt_a"), F.col("c1").alias("cnt_b"), ((rate("c0", "all_a") + 1) / (rate("c1", "all_b") + 1)).alias("keyness"))


CORPUS_KEYWORDS_SQL = rf"""WITH {LINES}, {CLINES}, {TOK},
c AS (SELECT word, count(*) FILTER (WHERE corpus = 1) AS a, count(*) FILTER (WHERE corpus = 2) AS b
      FROM tok WHERE corpus IN (1, 2) GROUP BY word)
SELECT word, a AS cnt_a, b AS cnt_b,
       (coalesce(a * 1e6::DOUBLE / nullif(sum(a) OVER (), 0), 0) + 1) / (coalesce(b * 1e6::DOUBLE / nullif(sum(b) OVER (), 0), 0) + 1) AS keyness
FROM c"""
