"""Plain single-machine versions of the operators' results, for comparison."""

import hashlib
import re
import zlib
from collections import Counter

import numpy as np
import xxhash

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def token_rows(docs, tokenizer):
    """``{doc_id: (start, n_tokens, crc32)}`` for distinct ids."""
    start, out = 0, {}
    for doc_id, text in sorted(docs):
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], dtype="<u4")
        out[doc_id] = start, len(ids), zlib.crc32(ids.tobytes())
        start += len(ids)
    return out


def quality(text):
    text = text or ""
    words = WORD.findall(text)
    windows = [tuple(words[i:i + 5]) for i in range(len(words) - 4)]
    counts = Counter(windows)
    repeated = {i + k for i, w in enumerate(windows) if counts[w] > 1 for k in range(5)}
    lines = [x for x in text.split("\n") if WORD.search(x)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)),
            len(repeated), len(words) < 10 or 100 * len(repeated) > 20 * len(words))


def luhn(digits):
    return sum(int(d) if i % 2 == 0 else sum(divmod(2 * int(d), 10)) for i, d in enumerate(reversed(digits))) % 10 == 0


def personal_data(text):
    """The spans ``start, kind, end`` of the four basic kinds."""
    kinds = [
        (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m, d: True),
        (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m, d: all(int(p) < 256 for p in m.split("."))),
        (r"[0-9]([\x20-]?[0-9])+", lambda m, d: 12 <= len(d) <= 19 and luhn(d)),
        (r"\+[0-9][\x20().0-9-]+[0-9]", lambda m, d: 9 <= len(d) <= 15)]
    return sorted((m.start(), k, m.end()) for k, (pattern, fits) in enumerate(kinds)
                  for m in re.finditer(pattern, text or "") if fits(m[0], re.sub("[^0-9]", "", m[0])))


def base_sha256(text):
    names = ("email", "ip", "card", "phone")
    return hashlib.sha256(",".join(f"{names[k]}:{a}:{b}" for a, k, b in personal_data(text)).encode()).hexdigest()


def fingerprint(text, shingle=4):
    words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    if not words:
        return 0
    hashes = [xxhash.xxh64_intdigest(" ".join(words[i:i + shingle]), 42) for i in range(max(1, len(words) - shingle + 1))]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def components(prints, bits=4):
    """``{doc_id: smallest linked doc_id}`` from ``{doc_id: fingerprint}``, over all pairs."""
    ids = sorted(prints)
    values = np.array([prints[i] for i in ids], dtype=np.uint64)
    out = {}
    for i, first in enumerate(ids):
        todo = [i] if first not in out else []
        while todo:
            k = todo.pop()
            out[ids[k]] = first
            near = np.flatnonzero(np.bitwise_count(values ^ values[k]) <= bits)
            new = [j for j in near.tolist() if ids[j] not in out]
            out |= {ids[j]: first for j in new}
            todo += new
    return out


def top_scores(queries, vectors, k, scale=64):
    """``{query: [(id, score), ...]}`` by comparing all pairs."""
    def whole(v):
        return None if v is None or any(x is None or not np.isfinite(x) for x in v) else \
            np.floor(np.array(v, dtype=float) * scale).astype(np.int64)
    stored = [(i, whole(v)) for i, v in vectors]
    stored = [(i, v) for i, v in stored if v is not None]
    ids, table = np.array([i for i, _ in stored]), np.array([v for _, v in stored])
    out = {}
    for q, v in queries:
        if (v := whole(v)) is not None:
            scores = table @ v
            order = [j for j in np.lexsort((ids, -scores)) if ids[j] != q][:k]
            out[q] = [(int(ids[j]), int(scores[j])) for j in order]
    return out
