"""Token-id files: frequency-ranked ids in byte-aligned variable-length coding.

An id is stored as its rank by corpus frequency, so frequent ids take one byte.
Lengths stand apart from the values: a control byte holds the byte lengths of
four ranks (two bits each), the data bytes hold the ranks, little end first.
Decoding looks the lengths up in a 256-row table and gathers the bytes with
numpy, without a loop over ids.

The files are Parquet tables, so they can lie in any store that Spark reaches
and a lost executor's part is written again:

``blocks``: ``shard, first, doc_ids, lengths, control, data``, one row for a run of
documents; shards and their rows are in ascending ``doc_id`` order and ``first``
is the position of the row's first id in its shard.
``ranks``: ``rank, id``, one row for each id of the vocabulary.

Null texts count as empty. Null ``doc_id`` values come first; rows with equal
``doc_id`` stand side by side.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lexoverlap.llm.common import map_texts, read, remove_own, slices, tokenizer, tokenizer_file
from lexoverlap.llm.word_model import EACH_BYTE, scrambled, word_keys
from lexoverlap.session import run_dir

END_ID = 0
BLOCK_IDS = 1 << 18
CACHED_WORDS = 700_000
LENGTHS = np.array([[(c >> s & 3) + 1 for s in (0, 2, 4, 6)] for c in range(256)], dtype=np.int64)

# How byte-level vocabularies write a space.
SPACE = "\u0120"
# After a letter, each of these marks at a word's end is a piece of its own.
CLOSING = b".,;:!?"
IS_CLOSING = np.isin(np.arange(256), [*CLOSING])
IS_LETTER = np.array([bytes([c]).isalpha() for c in range(256)])


def pack(ranks: np.ndarray) -> tuple[bytes, bytes]:
    """``(control, data)`` of the given non-negative numbers below 2^32."""
    values = ranks.astype("<u4")
    extra = (values > 0xFF).astype(np.uint8) + (values > 0xFFFF) + (values > 0xFFFFFF)
    codes = np.zeros((len(values) + 3) // 4 * 4, dtype=np.uint8)
    codes[:len(values)] = extra
    control = (codes.reshape(-1, 4) << np.array([0, 2, 4, 6], dtype=np.uint8)).sum(1, dtype=np.uint8)
    used = np.arange(4) <= extra[:, None]
    return control.tobytes(), values.view(np.uint8).reshape(-1, 4)[used].tobytes()


def unpack(control: bytes, data: bytes, n: int) -> np.ndarray:
    """The ``n`` numbers that ``pack`` coded."""
    lengths = LENGTHS[np.frombuffer(control, dtype=np.uint8)].ravel()[:n]
    at = np.cumsum(lengths) - lengths
    stored = np.frombuffer(data, dtype=np.uint8)
    out = np.zeros(n, dtype=np.uint32)
    for k in range(4):
        longer = np.flatnonzero(lengths > k)
        out[longer] |= stored[at[longer] + k].astype(np.uint32) << np.uint32(8 * k)
    return out


def regular(text: str) -> bool:
    """Whether single spaces and line breaks, and no other white space, stand between words, with nothing like a special token."""
    words = text.split()
    white = len(text) - sum(map(len, words))
    return bool(words) and white == len(words) - 1 == text.count(" ") + text.count("\n") and "<|" not in text


class ChunkEncoder:
    """Encodes texts like the tokenizer, encoding each repeated word once.

    In byte-level BPE a space before a visible character always begins a new
    piece, and so does a line break between visible characters. So the ids of a word depend
    only on the white space beside it. They are remembered by a 64-bit hash, and numpy
    puts a text's ids together. Texts with other white space or with special tokens go to the
    tokenizer whole.

    ``kind`` is the type of the ids. New words are encoded in one go. The first id of a word after a space begins with that
    space, which tells such words apart; the others have a special token between them.
    """

    def __init__(self, tokenizer_json: str, kind: str):
        self.tokenizer, self.kind = tokenizer(tokenizer_json), kind
        self.between = next((i, t.content) for i, t in self.tokenizer.get_added_tokens_decoder().items() if t.special)
        tokens = self.tokenizer.get_vocab()
        self.spaced = np.zeros(max(tokens.values()) + 1, dtype=bool)
        self.spaced[[i for t, i in tokens.items() if t.startswith(SPACE)]] = True
        self.known: dict[int, bytes] = {}
        self.older: dict[int, bytes] = {}
        self.closing = {c: self.ids(chr(c)).tobytes() for c in CLOSING}

    def ids(self, text: str) -> np.ndarray:
        return np.array(self.tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids, dtype=self.kind)

    def remember(self, keys: list[int], words: list[bytes], marks: list[int]) -> None:
        """Encode words, each with the white space that belongs to it, and a closing mark (0: none) after it."""
        own = dict.fromkeys(words, b"")
        usual = [w for w in own if w[0] == 32 and w[-1] != 10]
        others = [w for w in own if w[0] != 32 or w[-1] == 10]
        number, between = self.between
        for group, mark in ((usual, ""), (others, between)):
            ids = self.ids(mark.encode().join(group).decode())
            size, data = ids.itemsize, ids.tobytes()
            if mark:
                upto = [-size, *(np.flatnonzero(ids == number) * size).tolist(), len(data)]
                found = [data[begin + size:end] for begin, end in pairwise(upto)] if group else []
            else:
                found = [data[begin:end] for begin, end in pairwise([*(np.flatnonzero(self.spaced[ids]) * size).tolist(), len(data)])]
            own.update(zip(group, found, strict=True))
        self.known.update(zip(keys, [own[w] + self.closing[m] if m else own[w] for w, m in zip(words, marks)]))

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of each text."""
        usual = [t for t in texts if regular(t)]
        found = iter(self.encode_words([t.encode() for t in usual]) if usual else ())
        plain = iter(usual)
        after = next(plain, None)
        out = []
        for t in texts:
            if t is after:
                out.append(next(found))
                after = next(plain, None)
            else:
                out.append(self.ids(t).tobytes())
        return out

    def encode_words(self, texts: list[bytes]) -> list[bytes]:
        """The ids of texts that are ``regular``."""
        joined = b"\n".join(texts) + b"\n"
        letters = np.frombuffer(joined, np.uint8)
        keys, begins = word_keys(letters, EACH_BYTE)
        ends = np.append(begins[1:] - 1, len(letters) - 1)
        first = np.searchsorted(begins, np.cumsum([0, *(len(t) + 1 for t in texts)]))
        spaced, broken = letters[begins - 1] == 32, letters[ends] == 10
        broken[first[1:] - 1] = False
        keys = scrambled(keys.view(np.uint64) + spaced.astype(np.uint64) + 2 * broken.astype(np.uint64)).view(np.int64)
        own, at, which = np.unique(keys, return_index=True, return_inverse=True)
        if len(self.known) > CACHED_WORDS:
            # Words not used for long are forgotten.
            self.known, self.older = {}, self.known
        numbers = own.tolist()
        if self.older:
            again = [key for key in numbers if key in self.older and key not in self.known]
            self.known.update(zip(again, map(self.older.__getitem__, again)))
        each = list(map(self.known.get, numbers))
        new = [i for i, ids in enumerate(each) if ids is None]
        if new:
            begin, end = (begins - spaced)[at[new]], (ends + broken)[at[new]]
            marks = letters[end - 1] * (IS_CLOSING[letters[end - 1]] & IS_LETTER[letters[end - 2]] & (end - begin > 1))
            places = zip(begin.tolist(), (end - (marks > 0)).tolist())
            self.remember([numbers[i] for i in new], [joined[a:b] for a, b in places], marks.tolist())
            for i in new:
                each[i] = self.known[numbers[i]]
        sizes = np.fromiter(map(len, each), np.int64, len(each)) // int(self.kind[-1])
        lengths, starts = sizes[which], (np.cumsum(sizes) - sizes)[which]
        upto = np.cumsum(lengths)
        ids = np.frombuffer(b"".join(each), self.kind)[np.arange(int(upto[-1])) + np.repeat(starts - upto + lengths, lengths)]
        edges = np.append(0, upto)[first].tolist()
        return [ids[a:b].tobytes() for a, b in zip(edges, edges[1:])]


@lru_cache(maxsize=1)
def word_encoder(tokenizer_json: str, kind: str) -> ChunkEncoder:
    """The encoder of this process, whose words later tasks still know."""
    return ChunkEncoder(tokenizer_json, kind)


def id_kind(tokenizer_json: str) -> str:
    """The smallest type that holds every id of the vocabulary."""
    return "<u2" if tokenizer(tokenizer_json).get_vocab_size() <= 1 << 16 else "<u4"


def encode(docs: DataFrame, tokenizer_json: str) -> DataFrame:
    """``doc_id, ids``: the ids of each whole text and the end id, as little-endian integers of ``id_kind``."""
    kind = id_kind(tokenizer_json)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = word_encoder(tokenizer_json, kind)
        end = np.array([END_ID], dtype=kind).tobytes()
        for part in slices(batches):
            ids = [x + end for x in encoder.encode([t or "" for t in part["text"]])]
            yield pa.RecordBatch.from_pydict({"doc_id": pa.array(part["doc_id"], pa.int64()),
                                              "ids": pa.array(ids, pa.binary())})

    return map_texts(docs.select(F.col("doc_id").cast("long"), "text"), run, "doc_id long, ids binary")


def id_counts(encoded: DataFrame, kind: str) -> DataFrame:
    """``id, n``: how often each id of the type ``kind`` occurs; every task sends one row for an id at most."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(1, dtype=np.int64)
        for part in slices(batches):
            found = np.bincount(np.frombuffer(b"".join(part["ids"]), dtype=kind))
            if len(found) > len(total):
                total, found = found, total
            total[:len(found)] += found
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_pydict({"id": pa.array(used, pa.int64()), "n": pa.array(total[used], pa.int64())})

    return encoded.select("ids").mapInArrow(run, "id long, n long").groupBy("id").agg(F.sum("n").alias("n"))


def write_token_files(docs: DataFrame, tokenizer_json: str, path: str) -> None:
    """Write the ids of ``docs`` (``doc_id, text``) to new files under ``path``."""
    spark, kind = docs.sparkSession, id_kind(tokenizer_json)
    plain = f"{path}/plain"
    encode(docs, tokenizer_json).write.option("compression", "zstd").parquet(plain)
    encoded = spark.read.parquet(plain)
    # One row for each id of the vocabulary at most.
    by_count = [r.id for r in id_counts(encoded, kind).orderBy(F.desc("n"), "id").collect()]
    spark.createDataFrame(list(enumerate(by_count)), "rank long, id long").coalesce(1).write.parquet(f"{path}/ranks")
    rank_of = np.zeros(max(by_count, default=0) + 1, dtype=np.uint32)
    rank_of[np.array(by_count, dtype=np.int64)] = np.arange(len(by_count))

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard, first = TaskContext.get().partitionId(), 0
        held: list[tuple[int, bytes]] = []

        def row() -> pa.RecordBatch:
            ids = np.frombuffer(b"".join(x for _, x in held), dtype=kind)
            control, data = pack(rank_of[ids])
            return pa.RecordBatch.from_pydict({
                "shard": pa.array([shard], pa.int32()), "first": pa.array([first], pa.int64()),
                "doc_ids": pa.array([[d for d, _ in held]], pa.list_(pa.int64())),
                "lengths": pa.array([[len(x) // ids.itemsize for _, x in held]], pa.list_(pa.int64())),
                "control": pa.array([control], pa.binary()), "data": pa.array([data], pa.binary())})

        size = 0
        for part in slices(batches):
            for doc in zip(part["doc_id"], part["ids"]):
                held.append(doc)
                size += len(doc[1]) // int(kind[-1])
                if size >= BLOCK_IDS:
                    yield row()
                    first, size, held = first + size, 0, []
        if held:
            yield row()

    (encoded.repartitionByRange("doc_id").sortWithinPartitions("doc_id", "ids")
     .mapInArrow(blocks, "shard int, first long, doc_ids array<long>, lengths array<long>, control binary, data binary")
     .write.option("compression", "none").parquet(f"{path}/blocks"))
    remove_own(spark, plain)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """``doc_id, start, n_tokens, ids``: each document's ids, and how many stand before them in all files."""
    ids = np.array([r.id for r in spark.read.parquet(f"{path}/ranks").orderBy("rank").collect()], dtype="<u4")
    stored = spark.read.parquet(f"{path}/blocks")
    # One row for a shard, so the running total is over as many rows as the table has files.
    before = (stored.groupBy("shard").agg(F.sum(F.aggregate("lengths", F.lit(0).cast("long"), lambda a, x: a + x)).alias("n"))
              .select("shard", F.coalesce(F.sum("n").over(
                  Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("before")))

    def decoded(batches: Iterator[pa.RecordBatch]) -> Iterable[pa.RecordBatch]:
        for batch in batches:
            for row in (r for i in range(batch.num_rows) for r in batch.slice(i, 1).to_pylist()):
                ends = np.cumsum(row["lengths"])
                values = ids[unpack(row["control"], row["data"], int(ends[-1]))]
                begin = ends - row["lengths"]
                yield pa.RecordBatch.from_pydict({
                    "doc_id": pa.array(row["doc_ids"], pa.int64()),
                    "start": pa.array(begin + row["first"] + row["before"], pa.int64()),
                    "n_tokens": pa.array(row["lengths"], pa.int64()),
                    "ids": pa.array([values[a:b].tobytes() for a, b in zip(begin, ends)], pa.binary())})

    return stored.join(before, "shard").mapInArrow(decoded, "doc_id long, start long, n_tokens long, ids binary")


def document_token_files(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Write all ``documents`` as token files, read them back, and return where each document lies.

    ``doc_id, start, n_tokens, ids_crc32`` with the end id counted in, plus
    nothing else: the ids themselves are in the files.
    """
    path = run_dir(spark, "token-files")
    write_token_files(read(spark, tables_dir, "documents"), tokenizer_file("byte_bpe_50k.json", tokenizer_dir), path)
    stored = read_token_files(spark, path)

    return stored.select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
