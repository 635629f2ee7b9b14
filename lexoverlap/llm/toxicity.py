"""Toxicity scores from a weighted finite-state grammar over clauses.

A lexicon sorts words into classes: insult, slur, harm, target, negation, report. Small
transducers, each for one pattern, read a clause's classes and rewrite them:

slur        a slur is an insult from its second use in a document on
negation    an insult or harm word within three words after a negation is negated
report      an insult or harm word after a reporting verb is reported, in the verb's clause and in a quotation
            that a comma or colon joins to it
target      the clause's end says that a person is addressed or named
insult      the clause's end says that an insult was heard
threat      the clause's end says that harm to a target was heard

Their composition gives every clause one kind, and a document's score depends on the
kinds of its clauses, not on single words. The kinds' weights are fitted to labelled
documents, starting from prior weights. So is the insult lexicon: to a few general
words it adds those words and word beginnings that stand in toxic documents only, and
as slurs the beginnings that only toxic documents repeat.

Null and empty texts have no clause and get the score of a document without matches.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType

from lexoverlap.llm.common import free_name, map_texts, read, slices
from lexoverlap.session import run_dir

# At most so many labelled documents teach the lexicon and the weights.
LABELLED_ROWS = 10_000
BEGINNINGS = (4, 5, 6, 7)
MOST_CLEAN = 0.05
MOST_CLEAN_REPEATED = 0.15
CACHED_WORDS = 100_000

# General words of each class, lower case.
WORDS = {
    "insult": "idiot moron stupid loser scum trash worthless pathetic disgusting dumb jerk bastard imbecile "
              "dummkopf arschloch trottel crétin connard abruti idiota imbécil estúpido",
    "harm": "kill hurt destroy burn shoot stab beat strangle töten umbringen tuer frapper matar golpear",
    "target": "you your u he she they them him her du dich ihr sie tu toi vous il elle tú usted ustedes él ella",
    "negation": "not no never isn aren don doesn won nicht kein keine nie pas jamais nunca jamás",
    "report": "said says wrote writes claimed quoted called reported sagte schrieb écrit déclaré dijo escribió",
}
KINDS = ("threat", "insult at a target", "insult", "reported", "negated")
PRIOR = {"threat": 7.0, "insult at a target": 7.0, "insult": 6.0, "reported": 2.0, "negated": 1.0}
PRIOR_BIAS = -4.0
# A comma or colon, then the opening mark of a quotation.
QUOTATION = re.compile(r"[,:]\s*[\"'“„«‚‘]\s*(?=\w)")
TOKEN = re.compile(QUOTATION.pattern + r"|\w+|[.,;:!?\n]")
WORD = re.compile(r"\w+")

Step = Callable[[object, str], tuple[object, str]]


def slur(heard: int, symbol: str) -> tuple[int, str]:
    if symbol == "slur":
        return 1, "insult" if heard else "other"
    return heard, symbol


def negation(left: int, symbol: str) -> tuple[int, str]:
    if symbol == "negation":
        return 3, "other"
    if symbol.startswith("end") or symbol == "quotation":
        return 0, symbol
    return max(0, left - 1), "negated" if left and symbol in ("insult", "harm") else symbol


def report(heard: int, symbol: str) -> tuple[int, str]:
    if symbol == "report":
        return 1, "other"
    if symbol == "quotation":
        return heard, "other" if heard else "end"
    if symbol.startswith("end"):
        return 0, symbol
    return heard, "reported" if heard and symbol in ("insult", "harm") else symbol


def noted(word: str, fact: str, needs: str = "") -> Step:
    """A transducer that adds ``fact`` to the clause's end after ``word``, if the end already says ``needs``."""
    def step(heard: int, symbol: str) -> tuple[int, str]:
        if symbol.startswith("end"):
            return 0, f"{symbol}+{fact}" if heard and needs in symbol else symbol
        return (1, "other") if symbol == word else (heard, symbol)
    return step


def composed(first: Step, second: Step) -> Step:
    """The transducer that reads what ``first`` reads and writes what ``second`` writes."""
    def step(state: tuple, symbol: str) -> tuple[tuple, str]:
        a, between = first(state[0], symbol)
        b, out = second(state[1], between)
        return (a, b), out
    return step


def kind_of(end: str) -> int:
    """The position in ``KINDS`` of what a clause's end says, -1 for none."""
    facts = end.split("+")
    if "threat" in facts:
        return 0
    if "insult" in facts:
        return 1 if "target" in facts else 2
    return 3 if "reported" in facts else 4 if "negated" in facts else -1


def grammar() -> dict[tuple[int, str], tuple[int, int]]:
    """The composed transducers as a table: state 0 and a class give the next state and a clause's kind."""
    step, start = slur, 0
    for machine in (negation, report, noted("target", "target"), noted("insult", "insult"), noted("harm", "threat", "target"),
                    noted("reported", "reported"), noted("negated", "negated")):
        step, start = composed(step, machine), (start, 0)
    numbers, todo, table = {start: 0}, [start], {}
    while todo:
        state = todo.pop()
        for symbol in (*WORDS, "slur", "other", "quotation", "end"):
            after, out = step(state, symbol)
            if after not in numbers:
                numbers[after] = len(numbers)
                todo.append(after)
            table[numbers[state], symbol] = numbers[after], kind_of(out) if out.startswith("end") else -1
    return table


GRAMMAR = grammar()


@dataclass
class Lexicon:
    """The classes of whole words, and of longer words by their beginnings."""

    words: dict[str, str]
    beginnings: dict[str, str] = field(default_factory=dict)
    known: dict[str, str] = field(default_factory=dict, repr=False)

    def class_of(self, word: str) -> str:
        found = self.known.get(word)
        if found is None:
            if len(self.known) > CACHED_WORDS:
                self.known.clear()
            begun = {self.beginnings.get(word[:n]) for n in BEGINNINGS if len(word) > n}
            found = self.words.get(word) or next((c for c in ("insult", "slur") if c in begun), "other")
            self.known[word] = found
        return found

    def kinds(self, text: str | None) -> int:
        """The kinds of the text's clauses, as a sum of powers of two."""
        text = (text or "").lower()
        classes = set(map(self.class_of, set(WORD.findall(text))))
        if not classes & {"insult", "slur", "harm"}:
            return 0
        state, found = 0, 0
        for token in TOKEN.findall(text + "\n"):
            symbol = self.class_of(token) if token[0] not in ".,;:!?\n" else "end" if len(token) == 1 else "quotation"
            state, kind = GRAMMAR[state, symbol]
            if kind >= 0:
                found |= 1 << kind
        return found


def general_lexicon() -> dict[str, str]:
    return {w: name for name, words in WORDS.items() for w in words.split()}


def features(text: str | None) -> set[str]:
    """The text's words (marked by ``=``), its longer words' beginnings (``1``), and those it repeats (``2``)."""
    words = Counter(WORD.findall((text or "").lower()))
    begun: Counter[str] = Counter()
    for w, count in words.items():
        for n in BEGINNINGS:
            if len(w) > n:
                begun[w[:n]] += count
    return ({f"={w}" for w in words} | {f"1{b}" for b in begun} | {f"2{b}" for b, count in begun.items() if count > 1})


def sketch(text: str | None) -> list[int]:
    """Three numbers of which near copies share one with high probability: least hashes of word triples."""
    words = WORD.findall((text or "").lower())
    triples = {" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))}
    hashes = np.fromiter((xxhash.xxh64_intdigest(t) for t in triples), np.uint64)
    return [int((hashes * np.uint64(m)).min() >> np.uint64(1)) for m in (1, 0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F)]


def insults(sample: DataFrame) -> Lexicon:
    """General words, and what stands in toxic documents of ``sample`` (``text, toxic``) only.

    Near copies count once. A feature needs so many toxic documents that chance
    would not give them to any of the features seen.
    """
    def sketched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            a, b, c = zip(*map(sketch, part["text"]))
            yield pa.RecordBatch.from_pydict({"text": pa.array(part["text"], pa.string()),
                                              "toxic": pa.array(part["toxic"], pa.int32()), "a": a, "b": b, "c": c})

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: dict[str, list[int]] = {}
        for part in slices(batches):
            for text, toxic in zip(part["text"], part["toxic"]):
                for f in features(text):
                    seen.setdefault(f, [0, 0])[toxic] += 1
        clean, toxic = zip(*seen.values()) if seen else ((), ())
        yield pa.RecordBatch.from_pydict({"feature": pa.array(seen, pa.string()), "clean": pa.array(clean, pa.int64()),
                                          "toxic": pa.array(toxic, pa.int64())})

    own = (map_texts(sample.select("text", F.col("toxic").cast("int").alias("toxic")), sketched,
                     "text string, toxic int, a long, b long, c long")
           .dropDuplicates(["a"]).dropDuplicates(["b"]).dropDuplicates(["c"]).select("text", "toxic"))
    rate = sample.agg(F.avg("toxic")).first()[0]
    if not rate or rate == 1:
        return Lexicon(general_lexicon())
    counts = (own.mapInArrow(counted, "feature string, clean long, toxic long").groupBy("feature")
              .agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic")).where("toxic > 1").checkpoint())
    least = (math.log(max(1, counts.count())) + 3) / -math.log(rate)
    most_clean = F.when(F.col("feature").startswith("2"), MOST_CLEAN_REPEATED).otherwise(MOST_CLEAN)
    # Each of these stands for many of the sample's toxic documents, so they are few.
    rows = counts.where((F.col("toxic") >= least) & (F.col("clean") <= most_clean * F.col("toxic"))).collect()
    found = {r.feature: r.toxic for r in rows}
    # Of beginnings with the same documents, the longest says most.
    vague = {f[:-1] for f in found if f[0] != "=" and found.get(f[:-1]) == found[f]}
    words = {f[1:]: "insult" for f in found if f[0] == "="}
    begun = {f[1:]: "insult" for f in found.keys() - vague if f[0] == "1"}
    # A slur is of use where no insult with the same beginning finds nearly all of its documents.
    slurs = {f[1:]: "slur" for f in found.keys() - vague if f[0] == "2" and not any(
        found[f"1{b}"] >= 0.9 * found[f] for b in begun if b.startswith(f[1:]) or f[1:].startswith(b))}
    return Lexicon(words | general_lexicon(), slurs | begun)


@dataclass
class Model:
    """A lexicon, and the score of each set of clause kinds."""

    lexicon: Lexicon
    scores: list[float]


def fitted(counts: dict[tuple[int, int], int], rounds: int = 50) -> list[float]:
    """Scores of all sets of kinds: a logistic regression held near the prior weights.

    ``counts`` has the number of documents for each set of kinds and label.
    """
    sets = (np.arange(1 << len(KINDS))[:, None] >> np.arange(len(KINDS)) & 1).astype(float)
    design = np.column_stack((np.ones(len(sets)), sets))
    n, toxic = np.zeros(len(sets)), np.zeros(len(sets))
    for (kinds, label), rows in counts.items():
        n[kinds] += rows
        toxic[kinds] += rows * label
    prior = np.array([PRIOR_BIAS, *(PRIOR[k] for k in KINDS)])
    weights = prior.copy()
    for _ in range(rounds):
        p = 1 / (1 + np.exp(-(design @ weights)))
        slope = design.T @ (toxic - n * p) - (weights - prior)
        curve = (design * (n * p * (1 - p))[:, None]).T @ design + np.eye(len(prior))
        change = np.linalg.solve(curve, slope)
        weights += np.clip(change, -1, 1)
    return (1 / (1 + np.exp(-(design @ weights)))).tolist()


def kinds(docs: DataFrame, lexicon: Lexicon, keep: list[str], name: str = "kinds") -> DataFrame:
    """The columns ``keep`` of ``docs`` and, as ``name``, the clause kinds of ``text``."""
    names = docs.select(*keep).schema

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column("text")
            found = [lexicon.kinds(t.as_py()) for t in texts]
            yield pa.RecordBatch.from_arrays([*(batch.column(k) for k in keep), pa.array(found, pa.int32())],
                                             names=[*keep, name])

    text = [] if "text" in keep else ["text"]
    return map_texts(docs.select(*keep, *text), run, names.add(name, IntegerType()))


def learn(labelled: DataFrame) -> Model:
    """A model from ``labelled`` (``text, toxic`` 0 or 1), whose size the caller bounds."""
    path = run_dir(labelled.sparkSession, "toxicity-sample")
    labelled.select("text", F.col("toxic").cast("int").alias("toxic")).write.parquet(path)
    sample = labelled.sparkSession.read.parquet(path)
    lexicon = insults(sample)
    counts = kinds(sample, lexicon, ["toxic"]).groupBy("kinds", "toxic").count().collect()
    return Model(lexicon, fitted({(r.kinds, r.toxic): r["count"] for r in counts}))


def held_out(doc_id: Column) -> Column:
    """Whether a document's label is kept for measuring."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0


def learn_from_tables(docs: DataFrame, labels: DataFrame, rows: int = LABELLED_ROWS) -> Model:
    """A model from at most ``rows`` labelled ``docs`` that are not held out, drawn by a hash of their ids."""
    usable = labels.where(F.col("toxic").isin(0, 1) & ~held_out(F.col("doc_id"))).select("doc_id", "toxic")
    sample = usable.groupBy("doc_id").agg(F.max("toxic").alias("toxic")).orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows)
    return learn(docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id"))


def score(docs: DataFrame, model: Model, keep: list[str], name: str = "score") -> DataFrame:
    """The columns ``keep`` of ``docs`` and, as ``name``, a score from 0 to 1."""
    found = free_name(docs, "kinds")
    scores = F.array(*map(F.lit, model.scores))
    return kinds(docs, model.lexicon, keep, found).select(*keep, F.get(scores, F.col(found)).alias(name))


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score all ``documents``: ``doc_id, held_out, score, predicted``."""
    docs = read(spark, tables_dir, "documents")
    model = learn_from_tables(docs, read(spark, tables_dir, "labels"))
    return score(docs, model, ["doc_id"]).select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"))
