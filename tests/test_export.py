"""Exported texts against the lines of the tables, and checksums of parts against those of whole texts."""

import glob
import random
import zlib

import duckdb
import numpy as np

from lexoverlap.operators.checksums import followed_by
from lexoverlap.plans.export import export_text_files
from lexoverlap.plans.sql_parts import LINES


def test_checksums_of_parts():
    rnd = random.Random(1)
    parts = [rnd.randbytes(rnd.choice([0, 1, 5, 3000])) for _ in range(60)]
    after = [len(b"".join(parts[i + 1:])) for i in range(len(parts))]
    sums = followed_by(np.array([zlib.crc32(p) for p in parts]), np.array(after))
    assert np.bitwise_xor.reduce(sums) == zlib.crc32(b"".join(parts))


def test_texts_and_manifest(spark, data_root, scratch):
    tables = f"{data_root}/odd"
    con = duckdb.connect()
    con.execute(f"CREATE VIEW corpus_lines AS FROM '{tables}/corpus_lines.parquet'")
    want = {f: [b"", 0] for f, in con.execute(f"SELECT DISTINCT file_id FROM '{tables}/corpus_files.parquet' WHERE file_id IS NOT NULL").fetchall()}
    unknown = 0
    for f, text in con.execute(f"WITH {LINES} SELECT file_id, text FROM lines ORDER BY file_id, line_no NULLS FIRST, line_id NULLS FIRST").fetchall():
        if f in want:
            want[f] = [want[f][0] + (text or "").encode() + b"\n", want[f][1] + 1]
        else:
            unknown += 1
    for _ in range(2):
        manifest = export_text_files(spark, tables, f"{scratch}/out").collect()
    assert sorted(tuple(r) for r in manifest) == sorted((f, n, len(text), zlib.crc32(text)) for f, (text, n) in want.items())
    for f, (text, _) in want.items():
        assert b"".join(open(p, "rb").read() for p in sorted(glob.glob(f"{scratch}/out/texts/file_id={f}/part-*"))) == text
    assert spark.read.parquet(f"{scratch}/out/unknown_files").count() == unknown
