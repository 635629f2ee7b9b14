"""Language-model scores of texts: a hashed maximum-entropy model with word classes.

The probability of a word is that of its class, given the words before it, times that of
the word within its class, given the same words. The classes follow the languages in which words are used and how
common they are. The class comes from a softmax over the weights of hashed features: the
word before, the two words before (n-grams), and the words two and three places back
(skips). Within a class, a tree of two-way choices leads to the word. Each choice starts from how frequent
the words on both sides are, with one added to each count, and has weights for the n-grams.

Training takes rounds. In each, every task goes through all its documents with
adaptive gradient steps from the shared weights. Spark sums the changes and averages them,
weighted by how often each weight was used.

Word counts grow with the corpus and stay in a stored table. Of each bucket of a hash table of
fixed size, the most frequent word is known in every task and has a leaf of the tree. All other words of a class share
one leaf, in which they are as likely as they are frequent; their counts come from a join. The weights have a fixed size, too.

Words are told apart by 64-bit hashes. A null text is an empty one, with an end and no word. A
null language is one of its own; without the column, all words are of one language. Rows are
scored one by one, so repeated rows get equal scores. Without any training document, no word is known.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexoverlap.llm.common import free_name, map_texts, read, slices
from lexoverlap.session import run_dir

LANGUAGES = 8
# Words with at least this share of all tokens are of the first band, and so on.
BANDS = (1e-4,)
CLASSES = LANGUAGES * (len(BANDS) + 1)
BUCKETS = 1 << 21
SLOT_BITS = 15
SLOTS = 1 << SLOT_BITS
BLOCK = 1 << 10
NGRAMS = 0, 3  # of the features, those that choices use
CHOICE_BITS = 19
CHOICE_SLOTS = 1 << CHOICE_BITS
CHOICE_BLOCK = 1 << 14
ROUNDS = 2
RATE = 0.15
TOKENS_AT_ONCE = 1 << 15
HELD_WORDS = 1_000_000
END, START = -1, -2  # in the place of a word
BACK = 3


class Model(NamedTuple):
    """What scoring needs: the stored counts, their sums, and the tables that each task reads."""
    counts: DataFrame
    tokens: int
    words: int
    tables: Broadcast


class Tables(NamedTuple):
    """Tables of fixed size."""
    keys: np.ndarray  # the most frequent word of each bucket
    counts: np.ndarray
    classes: np.ndarray
    class_sizes: np.ndarray  # tokens and words of each class, and one for new words
    weights: np.ndarray
    bias: np.ndarray
    up: np.ndarray  # of each leaf and choice: twice the choice above, plus its side; -1 at the top
    odds: np.ndarray  # of side 1 at each choice, by word counts
    choices: np.ndarray  # weights
    others: np.ndarray  # of each class, the part of its size that words without a leaf of their own have


BLANK = np.isin(np.arange(256), [*b" \t\n\v\f\r"])
# A random number for each byte; capitals A to Z have those of their small letters.
EACH_BYTE = np.random.default_rng(7).integers(0, 1 << 63, 256, dtype=np.uint64)
BYTE_VALUES = EACH_BYTE[np.frombuffer(bytes(range(256)).lower(), np.uint8)]


def scrambled(values: np.ndarray) -> np.ndarray:
    """Evenly spread 64-bit numbers, different for different ``values``."""
    mixed = (values ^ values >> np.uint64(32)) * np.uint64(0x9E3779B97F4A7C15)
    return mixed ^ mixed >> np.uint64(29)


def word_keys(text: np.ndarray, of_byte: np.ndarray = BYTE_VALUES) -> tuple[np.ndarray, np.ndarray]:
    """The hashes of the words in an array of bytes, and where they begin; ``of_byte`` has a number for each byte.

    A hash is the sum of its bytes' values, each times a power of an odd number for its place in the word.
    """
    inside = ~BLANK[text]
    edges = np.diff(inside.astype(np.int8), prepend=0, append=0)
    begins, ends = np.flatnonzero(edges == 1), np.flatnonzero(edges == -1)
    if not len(begins):
        return np.zeros(0, np.int64), begins
    lengths = ends - begins
    powers = np.cumprod(np.append(np.uint64(1), np.full(int(lengths.max()), 0xD6E8FEB86659FD95, np.uint64)))
    places = np.arange(int(lengths.sum())) - np.repeat(np.cumsum(lengths) - lengths, lengths)
    values = of_byte[text[inside]] * powers[places]
    return scrambled(np.add.reduceat(values, np.cumsum(lengths) - lengths)).view(np.int64), begins


def tokens_of(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The words and ends of all texts with marks before each text, the places of words and ends, and their number in each text."""
    found, begins = word_keys(np.frombuffer(b" ".join(texts), np.uint8))
    ends = np.cumsum(np.fromiter(map(len, texts), np.int64, len(texts)) + 1)
    upto = np.searchsorted(begins, ends)
    n = np.diff(upto, prepend=0) + 1
    out = np.full(len(found) + (BACK + 1) * len(texts), START, np.int64)
    places = np.arange(int(n.sum())) + np.repeat(np.arange(1, len(n) + 1) * BACK, n)
    last = np.cumsum(n) - 1
    out[places[last]] = END
    out[np.delete(places, last)] = found
    return out, places, n


def count_words(docs: DataFrame) -> DataFrame:
    """``key, n, language`` of each word and the end: its hash, its occurrences, and the language that has most of them.

    ``docs`` has ``text`` (binary) and ``language``, a number below ``LANGUAGES``.
    """
    def added(parts: list[np.ndarray]) -> np.ndarray:
        """Rows of word, language and count, with equal words of a language added up."""
        rows = np.concatenate(parts, axis=1)
        rows = rows[:, np.lexsort(rows[:2])]
        first = np.flatnonzero(np.append(True, np.any(rows[:2, 1:] != rows[:2, :-1], axis=0)))
        return np.stack([rows[0, first], rows[1, first], np.add.reduceat(rows[2], first)])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[np.ndarray] = []

        def rows() -> Iterator[pa.RecordBatch]:
            if held:
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in added(held)], names=["key", "language", "n"])
                held.clear()

        for part in slices(batches):
            words, places, n = tokens_of(part["text"])
            of, now = np.repeat(np.array(part["language"]), n), words[places]
            for language in range(LANGUAGES):
                keys, counts = np.unique(now[of == language], return_counts=True)
                if len(keys):
                    held.append(np.stack([keys, np.full(len(keys), language), counts]))
            if sum(x.shape[1] for x in held) > 2 * HELD_WORDS:
                held[:] = [added(held)]
                if held[0].shape[1] > HELD_WORDS:
                    yield from rows()
        yield from rows()

    by_language = [F.sum(F.when(F.col("language") == k, F.col("n")).otherwise(0)).alias(f"n{k}") for k in range(LANGUAGES)]
    each = F.array(*(f"n{k}" for k in range(LANGUAGES)))
    return (map_texts(docs.select("text", "language"), run, "key long, language long, n long").groupBy("key").agg(*by_language)
            .select("key", F.aggregate(each, F.lit(0).cast("long"), lambda a, x: a + x).alias("n"),
                    (F.array_position(each, F.array_max(each)) - 1).cast("int").alias("language")))


def by_class(counts: DataFrame, classes: np.ndarray) -> np.ndarray:
    """For each class, its tokens, its words, and one for new words, all added up."""
    table = counts.sparkSession.sparkContext.broadcast(classes)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(CLASSES, np.int64)
        for batch in batches:
            of = table.value[batch.column("key").to_numpy() & BUCKETS - 1]
            np.add.at(total, of, batch.column("n").to_numpy() + 1)
        yield pa.RecordBatch.from_pydict({"class": pa.array(range(CLASSES), pa.int32()), "n": pa.array(total)})

    sums = counts.select("key", "n").mapInArrow(run, "class int, n long").groupBy("class").agg(F.sum("n").alias("n")).collect()
    out = np.ones(CLASSES, np.int64)
    for r in sums:
        out[r["class"]] += r["n"]
    return out


def word_tree(sizes: np.ndarray, classes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """``up`` and ``odds`` of ``Tables`` for leaves with these sizes and classes; leaves of size 0 are in no tree.

    Each choice halves what is left of a class as evenly as it can, so frequent words are few choices away.
    """
    order = np.lexsort((-sizes, classes))
    order = order[sizes[order] > 0]
    upto = np.append(0, np.cumsum(sizes[order]))
    edges = np.flatnonzero(np.diff(classes[order].astype(np.int64), prepend=-1, append=CLASSES))
    first, last = edges[:-1], edges[1:]
    above = np.full(len(first), -1, np.int32)
    leaves, ups, odds, n = np.full(len(sizes), -1, np.int32), [], [], 0
    while len(first):
        single = last - first == 1
        leaves[order[first[single]]] = above[single]
        first, last, above = first[~single], last[~single], above[~single]
        half = np.searchsorted(upto, (upto[first] + upto[last]) // 2)
        half = np.clip(half, first + 1, last - 1)
        ups.append(above)
        odds.append(np.log((upto[last] - upto[half]) / (upto[half] - upto[first])).astype(np.float32))
        own = np.arange(n, n + len(first), dtype=np.int32) * 2
        n += len(first)
        # The choices of the next level are numbered in this order.
        first, last, above = (np.stack(x, 1).ravel() for x in ((first, half), (half, last), (own, own + 1)))
        inner = last - first > 1
        leaves[order[first[~inner]]] = above[~inner]
        first, last, above = first[inner], last[inner], above[inner]
    return np.concatenate([leaves, *ups]), np.concatenate([np.zeros(0, np.float32), *odds])


def contexts(keys: np.ndarray, at: np.ndarray) -> np.ndarray:
    """The hashes of the features for the words at the places ``at``, one row for each feature."""
    one, two, three = (keys[at - k].view(np.uint64) for k in (1, 2, 3))
    return scrambled(np.stack([one, two + np.uint64(1), three + np.uint64(2), one * np.uint64(0xC2B2AE3D27D4EB4F) ^ two]))


def class_slots(found: np.ndarray) -> np.ndarray:
    """Where the weights of ``contexts`` for classes are."""
    return (found >> np.uint64(64 - SLOT_BITS)).astype(np.int64)


def features(keys: np.ndarray, at: np.ndarray) -> np.ndarray:
    """The slots of the features for the words at the places ``at``, one row for each feature."""
    return class_slots(contexts(keys, at))


def leaves_of(t: Tables, words: np.ndarray) -> np.ndarray:
    """The leaf of each word: its bucket's if it is the most frequent word there, else that of its class."""
    bucket = words & len(t.keys) - 1
    return np.where((t.keys[bucket] == words) & (t.counts[bucket] > 0), bucket, len(t.keys) + t.classes[bucket].astype(np.int64))


def paths(t: Tables, leaves: np.ndarray, found: np.ndarray) -> tuple[np.ndarray, np.ndarray, list[np.ndarray], np.ndarray]:
    """All choices that lead to ``leaves``: the number of the leaf, the side taken, the slots of each feature, and the odds by counts."""
    # Frequent words share their paths.
    different, which = np.unique(leaves.astype(np.int32), return_inverse=True)
    above, n, steps = t.up[different], len(t.up) - len(t.odds), []
    while (above >= 0).any():
        steps.append(above)
        above = np.where(above >= 0, t.up[n + (above >> 1)], -1)
    way = np.stack(steps, 1) if steps else np.zeros((len(different), 0), np.int32)
    marks = (way >> 1).astype(np.uint32) * np.uint32(0x9E3779B1)
    odds = t.odds[way >> 1] if steps else np.zeros(0, np.float32)
    length = (way >= 0).sum(1)[which]
    of = np.repeat(np.arange(len(leaves)), length)
    at = np.arange(len(of)) + (which * way.shape[1] - np.cumsum(length) + length).take(of)
    mark = marks.ravel().take(at)
    slots = [((x.take(of) ^ mark) * np.uint32(0x85EBCA6B) >> np.uint32(32 - CHOICE_BITS)).astype(np.int64)
             for x in (found[list(NGRAMS)] & np.uint64(0xFFFFFFFF)).astype(np.uint32)]
    return of, (way & 1).astype(np.float32).ravel().take(at), slots, odds.ravel().take(at)


def chance_within(t: Tables, choices: np.ndarray, leaves: np.ndarray, found: np.ndarray) -> np.ndarray:
    """The logarithm of each leaf's probability within its class, given the ``contexts``."""
    of, side, slots, sums = paths(t, leaves, found)
    for own in slots:
        sums += choices.take(own)
    sums *= 1 - 2 * side
    return -np.bincount(of, np.maximum(sums, 0) + np.log(1 + np.exp(-np.abs(sums))), len(leaves))


def choice_step(t: Tables, choices: np.ndarray, squares: np.ndarray, leaves: np.ndarray, found: np.ndarray) -> np.ndarray:
    """One gradient step on the weights of choices, in place; returns which of them were used."""
    _, side, slots, sums = paths(t, leaves, found)
    for own in slots:
        sums += choices.take(own)
    slope, total = 1 / (1 + np.exp(-sums)) - side, np.zeros(CHOICE_SLOTS, np.float32)
    for own in slots:
        np.add.at(total, own, slope)
    squares += total * total
    choices -= RATE * total / np.sqrt(squares + np.float32(1e-6))
    return total != 0


def class_sums(weights: np.ndarray, bias: np.ndarray, slots: np.ndarray) -> np.ndarray:
    """The summed weights of each class (rows) for each word (columns), with 0 as the greatest of a word."""
    sums = np.empty((CLASSES, slots.shape[1]), np.float32)
    for k, own in enumerate(weights):
        sums[k] = own.take(slots).sum(0) + bias[k]
    return sums - sums.max(0)


def step(weights: np.ndarray, squares: np.ndarray, bias: np.ndarray, slots: np.ndarray, classes: np.ndarray) -> None:
    """One gradient step on the weights, in place."""
    slope = np.exp(class_sums(weights, bias, slots))
    slope /= slope.sum(0)
    slope[classes, np.arange(len(classes))] -= 1
    for k in range(CLASSES):
        own, total = slope[k].astype(np.float64), np.zeros(SLOTS)
        for row in slots:
            total += np.bincount(row, own, SLOTS)
        squares[k] += total * total
        weights[k] -= RATE * total / np.sqrt(squares[k] + 1e-6)


def train_round(docs: DataFrame, tables: Tables) -> tuple[np.ndarray, np.ndarray]:
    """The weights of classes and of choices after all tasks have gone through their part of ``docs`` once."""
    shared = docs.sparkSession.sparkContext.broadcast(tables)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        t = shared.value
        weights, squares, uses = t.weights.copy(), np.zeros_like(t.weights), np.zeros(SLOTS, np.int64)
        choices, choice_squares, choice_uses = t.choices.copy(), np.zeros_like(t.choices), np.zeros(CHOICE_SLOTS, np.int64)
        for part in slices(batches):
            words, places, _ = tokens_of(part["text"])
            for first in range(0, len(places), TOKENS_AT_ONCE):
                at = places[first:first + TOKENS_AT_ONCE]
                found, now = contexts(words, at), words[at]
                slots = class_slots(found)
                step(weights, squares, t.bias, slots, t.classes[now & len(t.keys) - 1])
                uses += np.bincount(slots.ravel(), minlength=SLOTS)
                choice_uses += choice_step(t, choices, choice_squares, leaves_of(t, now), found)
        for table, change, used, size in (("class", weights - t.weights, uses, BLOCK),
                                          ("choice", (choices - t.choices)[None], choice_uses, CHOICE_BLOCK)):
            change = (change * 1024).astype(np.float16)
            for first in range(0, len(used), size):
                some = slice(first, first + size)
                if used[some].any():
                    yield pa.RecordBatch.from_pydict({
                        "table": [table], "block": pa.array([first // size], pa.int32()),
                        "uses": pa.array([used[some].tobytes()], pa.binary()), "change": pa.array([change[:, some].tobytes()], pa.binary())})

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[tuple[str, int], list] = defaultdict(lambda: [0, 0])
        for part in slices(batches):
            for table, block, used, change in zip(part["table"], part["block"], part["uses"], part["change"]):
                n = np.frombuffer(used, np.int64)
                sums[table, block][0] += n
                sums[table, block][1] += np.frombuffer(change, np.float16).reshape(-1, len(n)) * (n / 1024.0)
        for (table, block), (n, total) in sums.items():
            mean = (total / np.maximum(n, 1)).astype(np.float32)
            yield pa.RecordBatch.from_pydict({"table": [table], "block": pa.array([block], pa.int32()), "change": pa.array([mean.tobytes()], pa.binary())})

    weights, choices = tables.weights.copy(), tables.choices.copy()
    parts = map_texts(docs.select("text"), run, "table string, block int, uses binary, change binary")
    # A fixed number of rows at most: the weights themselves.
    for r in parts.repartition("table", "block").mapInArrow(add, "table string, block int, change binary").collect():
        change = np.frombuffer(r.change, np.float32)
        if r.table == "class":
            weights[:, r.block * BLOCK:(r.block + 1) * BLOCK] += change.reshape(CLASSES, BLOCK)
        else:
            choices[r.block * CHOICE_BLOCK:(r.block + 1) * CHOICE_BLOCK] += change
    shared.unpersist()
    return weights, choices


def learn(docs: DataFrame, rounds: int = ROUNDS) -> Model:
    """Train on all rows of ``docs`` (``text`` and, if known, ``lang``)."""
    spark = docs.sparkSession
    lang = F.coalesce("lang", F.lit("")) if "lang" in docs.columns else F.lit("")
    texts = docs.select(F.coalesce("text", F.lit("")).cast("binary").alias("text"), lang.alias("lang"))
    common = [r.lang for r in texts.groupBy("lang").count().orderBy(F.desc("count"), "lang").limit(LANGUAGES - 1).collect()]
    numbers = F.array_position(F.array(*map(F.lit, common)), F.col("lang")) if common else F.lit(0)
    texts = texts.select("text", numbers.cast("int").alias("language"))
    path = run_dir(spark, "word-counts")
    count_words(texts).write.parquet(path)
    counts = spark.read.parquet(path)
    n = counts.agg(F.coalesce(F.sum("n"), F.lit(0)).alias("tokens"), F.count(F.lit(1)).alias("words")).first()

    # One row for each bucket at most.
    best = counts.groupBy(F.col("key").bitwiseAND(BUCKETS - 1).alias("bucket")).agg(F.max(F.struct("n", "key", "language")).alias("w"))
    found = best.select("w.key", "w.n", "w.language").toArrow()
    keys, occurrences, languages = (found.column(c).to_numpy() for c in ("key", "n", "language"))
    at = keys & BUCKETS - 1
    held, held_n, classes = np.zeros(BUCKETS, np.int64), np.zeros(BUCKETS, np.int64), np.full(BUCKETS, CLASSES - 1, np.uint8)
    held[at], held_n[at] = keys, occurrences
    band = sum((occurrences < share * n.tokens).astype(np.int64) for share in BANDS)
    classes[at] = languages * (len(BANDS) + 1) + band
    sizes = by_class(counts, classes)
    own = np.where(held_n > 0, held_n + 1, 0)
    others = sizes - np.bincount(classes, own, CLASSES).astype(np.int64)
    up, odds = word_tree(np.append(own, others), np.append(classes, np.arange(CLASSES, dtype=np.uint8)))
    tables = Tables(held, held_n, classes, sizes, np.zeros((CLASSES, SLOTS), np.float32), np.log(sizes / sizes.sum()).astype(np.float32),
                    up, odds, np.zeros(CHOICE_SLOTS, np.float32), others)
    for _ in range(rounds):
        weights, choices = train_round(texts, tables)
        tables = tables._replace(weights=weights, choices=choices)
    return Model(counts, n.tokens, n.words, spark.sparkContext.broadcast(tables))


def score(docs: DataFrame, model: Model, keep: list[str]) -> DataFrame:
    """The columns ``keep`` of ``docs`` with ``n_tokens, n_known, base_score, score`` of its ``text``.

    ``base_score`` is the logarithm (base 10) of the text's probability by word counts alone, with
    one added to each count, and ``score`` that of the model. A kept column with
    one of these names keeps it, and an underscore follows the new one.
    """
    spark = docs.sparkSession
    kept = docs.select(*keep)
    text, row = free_name(kept, "text"), free_name(kept, "row")
    own = [free_name(kept, c) for c in ("n_tokens", "n_known", "base_score", "score")]
    inner = [free_name(kept, c) for c in ("known_part", "class_part", "others")]
    tables = model.tables

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        t = tables.value
        others_size = np.log10(t.others)
        for batch in batches:
            first = 0
            for part in slices(iter([batch.select([text])])):
                words, places, n = tokens_of(part[text])
                of, now = np.repeat(np.arange(len(n)), n), words[places]
                bucket = now & BUCKETS - 1
                known = (t.keys[bucket] == now) & (t.counts[bucket] > 0)
                count = np.where(known, np.log10(t.counts[bucket] + 1.0), 0)
                classes = t.classes[bucket]
                likely = np.empty(len(now))
                for at in range(0, len(now), TOKENS_AT_ONCE):
                    some = slice(at, at + TOKENS_AT_ONCE)
                    found = contexts(words, places[some])
                    sums = class_sums(t.weights, t.bias, class_slots(found))
                    likely[some] = (sums[classes[some], np.arange(sums.shape[1])] - np.log(np.exp(sums).sum(0))
                                    + chance_within(t, t.choices, leaves_of(t, now[some]), found))
                # Counts are added later, for all words; a word with a leaf of its own needs none here.
                likely = likely / np.log(10) - np.where(known, count, others_size[classes])
                others = np.append(0, np.cumsum(np.bincount(of[~known], minlength=len(n)))).astype(np.int32)
                same = batch.slice(first, len(n))
                first += len(n)
                yield pa.RecordBatch.from_arrays(
                    [*(same.column(i) for i in range(len(keep))), pa.array(n),
                     pa.array(np.bincount(of[known], minlength=len(n))), pa.array(np.bincount(of, count, len(n))),
                     pa.array(np.bincount(of, likely, len(n))), pa.ListArray.from_arrays(pa.array(others), pa.array(now[~known]))],
                    names=[*keep, *own[:2], *inner])

    schema = kept.select("*", *(F.lit(0).cast("long").alias(c) for c in own[:2]), *(F.lit(0.0).alias(c) for c in inner[:2]),
                         F.lit(None).cast("array<long>").alias(inner[2])).schema
    path = run_dir(spark, "word-model")
    found = map_texts(docs.select(*keep, F.coalesce("text", F.lit("")).cast("binary").alias(text)), run, schema)
    # Stored once, which also fixes the row numbers.
    found.withColumn(row, F.monotonically_increasing_id()).write.option("compression", "zstd").parquet(path)
    stored = spark.read.parquet(path)
    rest = (stored.select(F.col(row).alias("r"), F.explode(inner[2]).alias("key")).join(model.counts.select("key", "n"), "key")
            .groupBy("r").agg(F.count(F.lit(1)).alias("more"), F.sum(F.log10(F.col("n") + 1.0)).alias("log")))
    joined = stored.join(rest.select(F.col("r").alias(row), F.struct("more", "log").alias(inner[2] + "_")), row, "left")
    counted = F.col(inner[0]) + F.coalesce(F.col(inner[2] + "_")["log"], F.lit(0.0))
    return joined.select(
        *keep, own[0], (F.col(own[1]) + F.coalesce(F.col(inner[2] + "_")["more"], F.lit(0))).alias(own[1]),
        (counted - F.col(own[0]) * F.log10(F.lit(float(model.tokens + model.words + 1)))).alias(own[2]),
        (counted + F.col(inner[1])).alias(own[3]))


def document_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score all ``documents``; a seventh of them, by the hash of their id, is held out from training."""
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 2, F.lit(False))
    docs = read(spark, tables_dir, "documents").withColumn("held_out", held_out)
    model = learn(docs.where("not held_out"))
    return score(docs, model, ["doc_id", "held_out"]).select(
        "doc_id", "held_out", "n_tokens", "n_known", F.lit(model.tokens).cast("long").alias("train_tokens"), "base_score", "score")
