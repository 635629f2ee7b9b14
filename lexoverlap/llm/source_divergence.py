"""Source divergence audit: how far the word use of each source is from others of its language.

One ``bytes.translate`` lowers the letters A to Z of a text and turns every other
ASCII character into a blank, ``bytes.split`` gives the terms, and a ``Counter`` for
each document gives how often a term occurs and that the document holds it. Tasks
add these up for each language and source, and Spark sums the parts.

A language keeps the terms that at least ``LEAST_DOCUMENTS`` of its documents hold.
The share of a term in a source is smoothed and counted in billionths, in whole
numbers, so the order of additions changes nothing. Two sources differ by the sum
of the differences of their shares over all kept terms.

A null text, language or source counts as an empty one; an empty language or source
is a group like any other. Rows count as documents, also if a ``doc_id`` repeats.
Other columns play no part.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lexoverlap.llm.common import map_texts, read, slices
from lexoverlap.session import run_dir

LEAST_DOCUMENTS = 30
TOP_TERMS = 50
SMOOTHING = 5
HELD_TERMS = 1_000_000
CELLS_AT_ONCE = 1 << 20

# Capitals to small letters; what is neither a letter nor part of a longer character to a blank.
TERM_BYTES = bytes(c if c > 127 else ord(chr(c).lower()) if chr(c).isalpha() else 32 for c in range(256))


def term_counts(docs: DataFrame) -> DataFrame:
    """``lang, source, term, n, documents`` in parts, one from each task for a term unless it holds very many.

    Every source also has rows with a null ``term``, so that one without terms is not lost.
    """
    def rows(held: dict[tuple[str, str], tuple[Counter, Counter]]) -> Iterator[pa.RecordBatch]:
        for (lang, source), (documents, again) in held.items():
            terms = [*documents]
            found = np.fromiter(documents.values(), np.int64, len(terms))
            n = found + np.fromiter(map(again.__getitem__, terms), np.int64, len(terms))
            for at in range(0, len(terms) + 1, 50_000):
                part = [*terms[at:at + 50_000], *([None] if at == 0 else [])]
                extra = len(part) - len(n[at:at + 50_000])
                yield pa.RecordBatch.from_pydict({
                    "lang": pa.array([lang] * len(part), pa.string()), "source": pa.array([source] * len(part), pa.string()),
                    "term": pa.array(part, pa.string()),
                    "n": pa.array(np.append(n[at:at + 50_000], [0] * extra), pa.int64()),
                    "documents": pa.array(np.append(found[at:at + 50_000], [0] * extra), pa.int64())})

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict = defaultdict(lambda: (Counter(), Counter()))
        for part in slices(batches):
            for text, lang, source in zip(part["text"], part["lang"], part["source"]):
                documents, again = held[lang, source]
                counts = Counter(text.translate(TERM_BYTES).split())
                documents.update(counts.keys())
                for term, n in counts.items():
                    if n > 1:
                        again[term] += n - 1
            if sum(len(x) for x, _ in held.values()) > HELD_TERMS:
                yield from rows(held)
                held.clear()
        yield from rows(held)

    texts = docs.select(F.coalesce("lang", F.lit("")).alias("lang"), F.coalesce("source", F.lit("")).alias("source"),
                        F.coalesce("text", F.lit("")).cast("binary").alias("text"))
    return map_texts(texts, run, "lang string, source string, term string, n long, documents long")


def share(n: Column, total: Column, terms: Column) -> Column:
    """The smoothed share of a term that occurs ``n`` times among ``total``, in billionths."""
    above = F.lit(10**9).cast("decimal(10,0)") * (n + SMOOTHING).cast("decimal(20,0)")
    return F.call_function("div", above, (total + SMOOTHING * terms).cast("decimal(20,0)")) + 1


def shares(n: np.ndarray, total: np.ndarray, terms: int) -> np.ndarray:
    """``share`` for arrays, by long division in steps of a thousand, so that nothing overflows."""
    below, left, out = total + SMOOTHING * terms, n + SMOOTHING, 0
    for _ in range(3):
        digits, left = np.divmod(left * 1000, below)
        out = out * 1000 + digits
    return out + 1


def pair_sums(terms: DataFrame) -> DataFrame:
    """``lang, a, b, value``: summed differences of the sources ``a`` and ``b``, in one part for each task.

    ``terms`` has ``lang, kept, totals`` (the same for a language: its number of terms,
    and all occurrences in each source) and the ``places`` and ``ns`` of the sources with the term.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[str, np.ndarray] = {}
        for batch in batches:
            langs = np.array(batch.column("lang").to_pylist(), dtype=object)
            for lang in dict.fromkeys(langs):
                rows = np.flatnonzero(langs == lang)
                kept = batch.column("kept")[int(rows[0])].as_py()
                totals = np.array(batch.column("totals")[int(rows[0])].as_py(), dtype=np.int64)
                sums.setdefault(lang, np.zeros((len(totals), len(totals)), np.int64))
                step = max(1, CELLS_AT_ONCE // len(totals))
                for at in range(0, len(rows), step):
                    part = batch.take(pa.array(rows[at:at + step]))
                    places, ns = part.column("places"), part.column("ns")
                    columns = places.flatten().to_numpy()
                    values = np.tile(shares(np.zeros_like(totals), totals, kept), (part.num_rows, 1))
                    at_row = np.repeat(np.arange(part.num_rows), places.value_lengths().to_numpy())
                    values[at_row, columns] = shares(ns.flatten().to_numpy(), totals[columns], kept)
                    for a in range(len(totals)):
                        sums[lang][a] += np.abs(values - values[:, a:a + 1]).sum(0)
        for lang, found in sums.items():
            for a, row in enumerate(found):
                yield pa.RecordBatch.from_pydict({
                    "lang": pa.array([lang] * len(row), pa.string()), "a": pa.array([a] * len(row), pa.int32()),
                    "b": pa.array(range(len(row)), pa.int32()), "value": pa.array(row, pa.int64())})

    return terms.select("lang", "kept", "totals", "places", "ns").mapInArrow(run, "lang string, a int, b int, value long")


def divergence(docs: DataFrame, least_documents: int = LEAST_DOCUMENTS, top_terms: int = TOP_TERMS) -> DataFrame:
    """Each source (``lang, source``) of ``docs`` (``text, lang, source``) against the others of its language.

    ``part`` is ``pair``: ``item`` is another source and ``value`` the summed difference of
    all shares; every pair is listed, so the result grows with the square of the sources
    of a language. Or ``term``: ``item`` is one of the ``top_terms`` terms that the source uses most
    above the share in the whole language, and ``value`` how far above. ``rank`` counts from 1 in each part.
    """
    spark = docs.sparkSession
    path = run_dir(spark, "source-divergence")
    # Numbers of the sources of each language: as many rows as there are sources.
    sources = (docs.select(F.coalesce("lang", F.lit("")).alias("lang"), F.coalesce("source", F.lit("")).alias("source")).distinct()
               .withColumn("place", F.row_number().over(Window.partitionBy("lang").orderBy("source")) - 1))
    # Dealt out by term once; both sums below then need no other shuffle.
    counts = (term_counts(docs).where("term is not null").join(sources, ["lang", "source"]).repartition("lang", "term")
              .groupBy("lang", "term", "place").agg(F.sum("n").alias("n"), F.sum("documents").alias("documents")))
    (counts.groupBy("lang", "term").agg(F.sum("documents").alias("documents"), F.sum("n").alias("all"),
                                        F.collect_list(F.struct("place", "n")).alias("found"))
     .where(F.col("documents") >= least_documents).write.option("compression", "zstd").parquet(path))
    terms = spark.read.parquet(path)

    totals = terms.select("lang", F.inline("found")).groupBy("lang", "place").agg(F.sum("n").alias("total"))
    sizes = terms.groupBy("lang").agg(F.count(F.lit(1)).alias("kept"), F.sum("all").alias("lang_total"))
    in_order = F.sort_array(F.collect_list(F.struct("place", F.coalesce("total", F.lit(0)).alias("total"))))
    langs = (sources.join(totals, ["lang", "place"], "left").groupBy("lang").agg(in_order.alias("s"))
             .join(sizes, "lang", "left").select("lang", F.col("s.total").alias("totals"), "kept", "lang_total"))
    with_totals = terms.join(langs, "lang")

    places = F.sequence(F.lit(0), F.size("totals") - 1)
    none = (langs.select("lang", "totals", F.explode(places).alias("a")).select("lang", "a", F.explode(places).alias("b"))
            .select("lang", "a", "b", F.lit(0).cast("long").alias("value")))
    others = sources.select("lang", F.col("place").alias("b"), F.col("source").alias("item"))
    pairs = (pair_sums(with_totals.withColumns({"places": F.col("found.place"), "ns": F.col("found.n")}))
             .unionByName(none).where("a <> b").groupBy("lang", "a", "b").agg(F.sum("value").alias("value"))
             .join(others, ["lang", "b"]).select("lang", F.col("a").alias("place"), F.lit("pair").alias("part"), "item", "value"))

    more = (with_totals.select("lang", "term", "all", "totals", "kept", "lang_total", F.inline("found"))
            .withColumn("value", share(F.col("n"), F.get("totals", F.col("place")), F.col("kept"))
                        - share(F.col("all"), F.col("lang_total"), F.col("kept")))
            .where("value > 0 and n > 0").select("lang", "place", F.lit("term").alias("part"), F.col("term").alias("item"), "value"))
    best = Window.partitionBy("lang", "place").orderBy(F.desc("value"), "item")
    ranked = (pairs.withColumn("rank", F.row_number().over(best))
              .unionByName(more.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= top_terms)))
    return ranked.join(sources, ["lang", "place"]).select("lang", "source", "part", "item", "value", "rank")


def document_source_divergence(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Audit the sources of all ``documents``."""
    return divergence(read(spark, tables_dir, "documents"))
