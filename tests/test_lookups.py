"""Stored summaries and indexes against direct searches, on words and days made up for the test."""

import datetime as dt
import random
import re

from lexoverlap.sources import day_summaries, word_index


def test_spans_are_made_of_few_blocks():
    rnd, epoch = random.Random(1), dt.date(1970, 1, 1)
    for _ in range(300):
        first = dt.date(1969, 1, 1) + dt.timedelta(days=rnd.randint(0, 30_000))
        last = first + dt.timedelta(days=rnd.randint(-1, 2000))
        blocks = day_summaries.blocks_of(first, last)
        days = [d for size, b in blocks for d in range(size * b, size * b + size)]
        assert days == list(range((first - epoch).days, (last - epoch).days + 1))
        assert sum(size < 256 for size, _ in blocks) <= 24


def test_patterns_equal_a_search_of_all_words(spark, scratch):
    rnd = random.Random(2)
    words = {"".join(rnd.choices("ab.*?%_\\é𝄞\u000b ", k=rnd.randint(1, 5))) for _ in range(600)} | {"a" * 20_000, "a" * 20_000 + "b"}
    path = f"{scratch}/index"
    word_index.write_word_index(spark.createDataFrame([(w, len(w)) for w in sorted(words)], "word string, cnt long"), path)
    patterns = ["a*", "*b", "?", "??", "*", "a?b", "*a*b*", "%*", "*_", "\\*", "*𝄞?", "é", "", "*aa*aab", "a*", "*\u000b*"]
    found = [tuple(r) for r in word_index.search_words(spark, path, patterns).collect()]
    fits = {p: re.compile("".join({"*": ".*", "?": "."}.get(c) or re.escape(c) for c in p), re.S) for p in patterns}
    assert sorted(found) == sorted((p, w, len(w)) for p in fits for w in words if fits[p].fullmatch(w))
    assert word_index.search_words(spark, path, []).count() == 0
