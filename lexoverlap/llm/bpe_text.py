"""BPE encoding and decoding of whole texts, long unsplit runs by tree concatenation.

The tokenizer splits a text at white space, and merges bytes only inside a
piece. Chunks between white space are encoded once and remembered. A chunk with
no split point for a long stretch is cut into parts of equal size; the parts
are encoded in parallel threads and joined pairwise as a tree. At each join a growing
window around the cut is encoded again until it gives the same token as the
left part on its left edge and as the right part on its right edge. Every pair
of neighbouring tokens then stands in some valid encoding, which makes the whole
sequence the one that merging the unsplit text gives.

Null texts count as empty.
"""

from __future__ import annotations

import json
import re
import unicodedata
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, StringType
from tokenizers import Tokenizer, pre_tokenizers

from lexoverlap.llm.common import ROWS_AT_ONCE, map_texts, read, tokenizer, tokenizer_file, tokenizer_threads

LONG = 1024
PART = 512
CACHED_CHUNKS = 300_000

# From here on, letter case and composition may differ between Unicode versions.
UNUSUAL = re.compile("[\u03a3\u0530-\U0010ffff]")
INFORMATION = re.compile("[\x1c-\x1f]")


def packed(ids: list[int]) -> bytes:
    return np.array(ids, dtype="<u4").tobytes()


class Bpe:
    """A word-level BPE tokenizer over remembered chunks and joined parts."""

    def __init__(self, tokenizer_json: str):
        self.whole, self.json = tokenizer(tokenizer_json), tokenizer_json
        special = [t.content for t in self.whole.get_added_tokens_decoder().values()]
        self.special = re.compile("(" + "|".join(map(re.escape, special)) + ")") if special else None
        self.suffix = self.whole.model.end_of_word_suffix or ""
        self.known: dict[str, bytes] = {}
        self.bare: tuple[Tokenizer, Tokenizer] | None = None

    def normalized(self, text: str) -> str:
        if text.isascii():
            return text.lower()
        if UNUSUAL.search(text):
            return self.whole.normalizer.normalize_str(text)
        return unicodedata.normalize("NFC", text).lower()

    def encode(self, text: str) -> bytes:
        """The ids of a whole text, as little-endian 32-bit integers."""
        if not self.special or not self.special.search(text):
            return self.plain(text)
        return b"".join(packed([self.whole.token_to_id(part)]) if k % 2 else self.plain(part)
                        for k, part in enumerate(self.special.split(text)))

    def plain(self, text: str) -> bytes:
        """The ids of a text without special tokens."""
        text = self.normalized(text)
        # str.split also splits at the four information separators, which the tokenizer keeps.
        chunks = re.findall("[\\S\x1c-\x1f]+", text) if INFORMATION.search(text) else text.split()
        new = list(set(chunks).difference(self.known))
        if new:
            if len(self.known) > CACHED_CHUNKS:
                self.known.clear()
                new = list(set(chunks))
            short = [c for c in new if len(c) <= LONG]
            self.known.update(zip(short, (packed(e.ids) for e in
                                         self.whole.encode_batch_fast(short, add_special_tokens=False))))
            self.known.update((c, packed(self.long_chunk(c))) for c in new if len(c) > LONG)
        return b"".join(map(self.known.__getitem__, chunks))

    def long_chunk(self, chunk: str) -> list[int]:
        """The ids of a chunk, its long pieces by tree concatenation."""
        return [i for piece, _ in self.whole.pre_tokenizer.pre_tokenize_str(chunk) for i in self.piece(piece)]

    def models(self) -> tuple[Tokenizer, Tokenizer]:
        """The merges alone, for the inside of a piece and for its end."""
        if self.bare is None:
            c = json.loads(self.json) | {"added_tokens": [], "normalizer": None, "pre_tokenizer": None}
            inner = c | {"model": c["model"] | {"end_of_word_suffix": None}}
            self.bare = Tokenizer.from_str(json.dumps(inner)), Tokenizer.from_str(json.dumps(c))
        return self.bare

    def piece(self, piece: str) -> list[int]:
        """The ids of one piece, given in the tokenizer's one-character-a-byte alphabet."""
        inner, end = self.models()
        if len(piece) <= PART:
            return end.encode(piece).ids
        cuts = list(range(0, len(piece), PART))
        with tokenizer_threads():
            parts = [e.ids for e in inner.encode_batch([piece[a:a + PART] for a in cuts[:-1]])]
        parts.append(end.encode(piece[cuts[-1]:]).ids)
        while len(parts) > 1:
            last = len(parts) - 2
            parts = [self.joined(parts[k], parts[k + 1], k == last) if k < len(parts) - 1 else parts[k]
                     for k in range(0, len(parts), 2)]
        return parts[0]

    def joined(self, left: list[int], right: list[int], at_end: bool) -> list[int]:
        """The ids of two neighbouring parts as one; ``at_end``: the right one ends the piece."""
        inner, end = self.models()
        size = 4
        while True:
            a, b = max(0, len(left) - size), min(len(right), size)
            text = "".join(self.whole.id_to_token(i) for i in [*left[a:], *right[:b]])
            closes = at_end and b == len(right)
            window = (end if closes else inner).encode(text.removesuffix(self.suffix) if closes else text).ids
            if (a == 0 or window[0] == left[a]) and (b == len(right) or window[-1] == right[b - 1]):
                return left[:a] + window + right[b:]
            size *= 2

    def decode(self, ids: bytes) -> str:
        """The text of the ids, special tokens included."""
        return self.whole.decode(np.frombuffer(ids, dtype="<u4").tolist(), skip_special_tokens=False)


def encode_decode(docs: DataFrame, tokenizer_json: str, keep: Iterable[str] = ()) -> DataFrame:
    """``doc_id``, the columns ``keep``, and each whole text as ``ids`` (little-endian 32-bit integers) and ``decoded``."""
    chosen = docs.select(F.col("doc_id").cast("long"), *keep)
    names = chosen.columns

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = Bpe(tokenizer_json)
        for batch in batches:
            for at in range(0, batch.num_rows, ROWS_AT_ONCE):
                part = batch.slice(at, ROWS_AT_ONCE)
                ids = [bpe.encode(t.as_py() or "") for t in part.column("text")]
                yield pa.RecordBatch.from_arrays(
                    [*(part.column(c) for c in names), pa.array(ids, pa.binary()),
                     pa.array(map(bpe.decode, ids), pa.string())], names=[*names, "ids", "decoded"])

    return map_texts(
        docs.select(*names, "text").withColumn("doc_id", F.col("doc_id").cast("long")), run,
        chosen.schema.add("ids", BinaryType()).add("decoded", StringType()))


def document_round_trip(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Encode and decode all ``documents``; ``doc_id, n_tokens, ids_sha256, decoded_sha256``."""
    coded = encode_decode(read(spark, tables_dir, "documents"), tokenizer_file("word_bpe_49k.json", tokenizer_dir))
    return coded.select("doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
                        F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))
