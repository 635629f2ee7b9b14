"""Personal data: patterns propose spans, checksums confirm them, nearby words adjust the score.

Kinds, in their fixed order: ``email``, ``ip``, ``card`` (Luhn), ``phone``, ``iban``
(mod 97), ``ssn``. Every span has a score from 0 to 1: what its pattern and checksum
are worth, and more if a word that names the kind stands within ``NEARBY`` characters
before or after it. Spans under ``LEAST_SCORE`` are dropped. The first four kinds are worth enough alone; an
``ssn`` needs such a word.

Everything is Spark SQL. A pattern's matches are marked in the text, the text is
split at the marks, and the lengths of the pieces give the positions. Possessive
patterns keep the time linear in the length of a text.

Null texts count as empty. Positions are code points, ends exclusive.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lexoverlap.llm.common import once, read

MARK = "\x01"
LEAST_SCORE = 0.5
NEARBY = 40
CONTEXT_WORTH = 0.3
RUN = 256
BLOCK = 1024

# The characters of an IBAN by country, without spaces.
IBAN_LENGTHS = {
    15: "NO", 16: "BE", 18: "DK FI FK FO GL NL SD", 19: "MK SI", 20: "AT BA EE KZ LT LU MN XK", 21: "CH HR LI LV",
    22: "BG BH CR DE GB GE IE ME RS VA", 23: "AE GI IL IQ OM SO TL", 24: "AD CZ ES MD PK RO SA SE SK TN VG",
    25: "LY PT ST", 26: "IS TR", 27: "BI DJ FR GR IT MC MR SM",
    28: "AL AZ BY CY DO EG GT HN HU LB NI PL SV", 29: "BR PS QA UA", 30: "JO KW MU YE", 31: "MT SC", 32: "LC", 33: "RU",
}


def iban_pattern() -> str:
    """IBANs as long as their country has them; of other countries, as long as they go on."""
    def group(length: int, countries: str) -> str:
        fours, rest = divmod(length - 4, 4)
        return (rf"(?:{countries.replace(' ', '|')})[0-9]{{2}}(?:\x20?[A-Z0-9]{{4}}){{{fours}}}"
                + (rf"\x20?[A-Z0-9]{{{rest}}}" if rest else ""))

    known = "|".join(IBAN_LENGTHS.values()).replace(" ", "|")
    other = rf"(?!{known})[A-Z]{{2}}[0-9]{{2}}(?:\x20?[A-Z0-9]{{4}}){{2,7}}(?:\x20?[A-Z0-9]{{1,3}})?"
    kinds = "|".join([*(group(n, c) for n, c in IBAN_LENGTHS.items()), other])
    return rf"(?<![A-Za-z0-9])(?=[A-Z]{{2}}[0-9]{{2}})(?:{kinds})(?![A-Za-z0-9])"


# Each pattern finds what the plain form in the comment finds, without trying a run again from its middle.
PATTERNS = {
    # [A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    # [0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    # [0-9]([\x20-]?[0-9])+
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
    "iban": iban_pattern(),
    "ssn": r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])",
}
WORTH = {"email": 0.9, "ip": 0.6, "card": 0.7, "phone": 0.6, "iban": 0.9, "ssn": 0.3}
CONTEXT = {
    "email": "mail|contact|write",
    "ip": r"\bip\b|address|host|server",
    "card": "card|visa|credit|payment",
    "phone": "phone|call|tel|mobile|fax",
    "iban": "iban|account|bank",
    "ssn": "ssn|social|security|tax",
}
KINDS = list(PATTERNS)
BASE = 4
# Characters that Unicode keeps free for use inside a program: one for each kind, and one to fill up.
HIDDEN = "".join(chr(0xFDD0 + k) for k in range(len(KINDS) + 1))


def passes_luhn(digits: Column) -> Column:
    """Whether up to 19 digits pass the Luhn check."""
    def total(d: Column) -> Column:
        even = F.translate(d, "123456789", "246813579")
        return reduce(Column.__add__, (F.substring(even if k % 2 else d, k, 1).cast("int") for k in range(1, 21)))

    return once(F.lpad(digits, 20, "0"), total) % 10 == 0


def passes_mod97(iban: Column) -> Column:
    """Whether an IBAN without spaces has a remainder of 1."""
    def step(rest: Column, c: Column) -> Column:
        return F.when(c < "A", rest * 10 + F.ascii(c) - 48).otherwise(rest * 100 + F.ascii(c) - 55) % 97

    moved = F.concat(F.substring(iban, 5, 64), F.substring(iban, 1, 4))
    return F.aggregate(F.split(moved, ""), F.lit(0), step) == 1


def confirmed(kind: str, value: Column) -> Column:
    """Whether a match of the kind's pattern has the right digits."""
    digits = F.regexp_replace(value, "[^0-9]", "")
    if kind == "ip":
        return F.forall(F.split(value, r"\."), lambda p: p.rlike("^0*(?:[0-9]{1,2}|1[0-9]{2}|2[0-4][0-9]|25[0-5])$"))
    if kind == "card":
        return once(digits, lambda d: F.when(F.length(d).between(12, 19), passes_luhn(d)).otherwise(False))
    if kind == "phone":
        return F.length(digits).between(9, 15)
    if kind == "iban":
        return passes_mod97(F.replace(value, F.lit(" "), F.lit("")))
    return F.lit(True)


def blocks_of(text: Column) -> Column:
    """The text in blocks of ``BLOCK`` characters, so that a place in a long text is reached at once."""
    return F.regexp_extract_all(text, F.lit(f"(?s).{{1,{BLOCK}}}"), F.lit(0))


def nearby(blocks: Column, start: Column, end: Column) -> Column:
    """The ``NEARBY`` characters before ``start`` and after ``end``, on a line each."""
    def part(at: Column, length: Column) -> Column:
        first = F.floor(at / BLOCK).cast("int")
        return F.substring(F.array_join(F.slice(blocks, first + 1, 2), ""), (at % BLOCK + 1).cast("int"), length.cast("int"))

    before = F.greatest(start - NEARBY, F.lit(0))
    return F.concat(part(before, start - before), F.lit("\n"), part(end, F.lit(NEARBY)))


def score(kind: str, value: Column, context: Column) -> Column:
    """What a match is worth, 0 if a check fails; ``context`` is the text around it."""
    named = F.lower(context).rlike(CONTEXT[kind])
    worth = F.lit(WORTH[kind]) + F.when(named, CONTEXT_WORTH).otherwise(0.0)
    return F.when(confirmed(kind, value), F.least(worth, F.lit(1.0))).otherwise(0.0)


def marked_pieces(text: Column, kind: str) -> Column:
    """The text cut at the kind's matches: every second piece is a match."""
    plain = F.translate(text, MARK, "\x02")
    return F.split(F.regexp_replace(plain, PATTERNS[kind], f"{MARK}$0{MARK}"), MARK, -1)


def starts(lengths: Column) -> Column:
    """Running totals before each element; runs of ``RUN`` keep long arrays cheap."""
    def running(values: Column) -> Column:
        first = F.struct(F.lit(0).cast("long").alias("at"), F.array().cast("array<bigint>").alias("out"))
        return F.aggregate(values, first, lambda s, x: F.struct(
            (s["at"] + x).alias("at"), F.concat(s["out"], F.array(s["at"])).alias("out")), lambda s: s["out"])

    def total(values: Column) -> Column:
        return F.aggregate(values, F.lit(0).cast("long"), lambda s, x: s + x)

    runs = F.transform(F.sequence(F.lit(1), F.size(lengths), F.lit(RUN)), lambda i: F.slice(lengths, i, RUN))
    return once(runs, lambda r: F.flatten(F.zip_with(
        running(F.transform(r, total)), r, lambda base, run: F.transform(running(run), lambda x: x + base))))


def places(pieces: Column) -> Column:
    """Where each piece starts in the text."""
    return starts(F.transform(pieces, lambda p: F.length(p).cast("long")))


def spans_of(text: Column, blocks: Column, kind: str) -> Column:
    """The kind's spans: an array of ``start, kind, end, score``, the kind as its position in ``KINDS``."""
    def spans(pieces: Column) -> Column:
        matches = F.transform(F.sequence(F.lit(1), F.size(pieces) - 1, F.lit(2)), lambda i: i)
        return F.filter(
            once(places(pieces), lambda a: F.transform(matches, lambda i: F.struct(
                F.get(a, i).alias("start"), F.lit(KINDS.index(kind)).alias("kind"),
                F.get(a, i + 1).alias("end"),
                score(kind, F.get(pieces, i), nearby(blocks, F.get(a, i), F.get(a, i + 1))).alias("score")))),
            lambda s: s["score"] >= LEAST_SCORE)

    none = F.array().cast("array<struct<start:bigint,kind:int,end:bigint,score:double>>")
    return once(marked_pieces(text, kind), lambda p: F.when(F.size(p) > 1, spans(p)).otherwise(none))


def find(docs: DataFrame) -> DataFrame:
    """``docs`` with ``spans``, ordered by start and kind."""
    text = F.coalesce("text", F.lit(""))
    return docs.withColumn("spans", once(
        blocks_of(text), lambda b: F.sort_array(F.concat(*(spans_of(text, b, k) for k in KINDS)))))


def redact(text: Column) -> Column:
    """The text with a placeholder such as ``[EMAIL]`` for each span; null stays null.

    Until all kinds are done, ``HIDDEN`` characters stand for a span, as many as it has,
    so that places and nearby words are always those of the text itself. In texts that
    have them, U+0001 becomes U+0002 and the ``HIDDEN`` characters become U+FFFD.
    """
    def without(text: Column, blocks: Column, kind: str) -> Column:
        first, rest = HIDDEN[KINDS.index(kind)], HIDDEN[-1]

        def hidden(pieces: Column, counts: Callable[[Column, Column], Column]) -> Column:
            return F.array_join(F.transform(pieces, lambda p, i: F.when(
                (i % 2 == 1) & counts(p, i), F.rpad(F.lit(first), F.length(p), F.lit(rest))).otherwise(p)), "")

        def replaced(pieces: Column) -> Column:
            if WORTH[kind] >= LEAST_SCORE:
                return hidden(pieces, lambda p, i: confirmed(kind, p))
            return once(places(pieces), lambda a: hidden(pieces, lambda p, i: score(
                kind, p, nearby(blocks, F.get(a, i), F.get(a, i + 1))) >= LEAST_SCORE))

        return once(marked_pieces(text, kind), lambda p: F.when(F.size(p) > 1, replaced(p)).otherwise(p[0]))

    def named(text: Column) -> Column:
        return reduce(lambda t, k: F.regexp_replace(t, f"{HIDDEN[KINDS.index(k)]}{HIDDEN[-1]}*", f"[{k.upper()}]"), KINDS, text)

    plain = F.translate(text, HIDDEN, "\ufffd" * len(HIDDEN))
    return once(blocks_of(plain), lambda b: named(reduce(lambda t, k: without(t, b, k), KINDS, plain)))


def document_personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find personal data in all ``documents``: counts, the hash of the base kinds' spans, and all spans."""
    found = find(read(spark, tables_dir, "documents").select("doc_id", "text")).select("doc_id", "spans")
    names = F.array(*map(F.lit, KINDS))

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(
            ":", F.get(names, s["kind"]), s["start"].cast("string"), s["end"].cast("string"))), ",")

    def count(kind: str) -> Column:
        # A second argument of the filter's function would be the place in the array.
        return F.size(F.filter("spans", lambda s: s["kind"] == KINDS.index(kind))).cast("long").alias(f"n_{kind}")

    counts = [count(k) for k in KINDS]
    base = F.filter("spans", lambda s: s["kind"] < BASE)
    return found.select("doc_id", *counts[:BASE], F.sha2(listed(base), 256).alias("base_sha256"),
                        listed(F.col("spans")).alias("spans"), *counts[BASE:])
