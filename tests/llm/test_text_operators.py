"""Each operator against a plain version, on rows made up for these tests.

The rows have null, empty and very long texts, ties, copies, repeated ids and extra
columns whose names the operators use themselves.
"""

import hashlib
import itertools
import os
import random
import subprocess
import sys
import time

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from lexoverlap.llm import (
    bpe_text, chat_format, mixing, page_text, personal_data, quality_rules, simhash, token_files, top_scores, toxicity,
)
from lexoverlap.llm.common import tokenizer_file
from tests.llm import brute_force

SCHEMA = "doc_id long, text string, source string, n_chars long, score double, kinds int, mix string, spans int, key long"


def texts():
    rnd = random.Random(3)
    words = [f"w{k}" for k in range(60)] + ["Été", "ß", "x--y", "漢字", "a b", "#1"]
    some = [" ".join(rnd.choices(words, k=rnd.randint(1, 80))) + rnd.choice(["", "\n", "\t\t ", "\r\n x"]) for _ in range(40)]
    long = " ".join(rnd.choices(words, k=30_000))
    return [None, "", " \n\t", "A", "a", "<|endoftext|> x <|startoftext|>", "q" * 5000, "\x1c\x01 \x02", long, *some, some[0], some[0] + " z",
            "mail a.b@c-d.org, ip 10.0.0.255 or 10.0.0.256, card 4111 1111 1111 1111, tel +49 (30) 123-4567",
            "4111-1111-1111-1112 +1 2 x@y @z.com 1.2.3.4.5 IBAN GB82 WEST 1234 5698 7654 32", "same line\nsame line\n\n1 2 3 4 5 1 2 3 4 5 6"]


@pytest.fixture(scope="module")
def rows():
    found = texts()
    return [*enumerate(found), (3, found[3])]


def table(spark, rows):
    return spark.createDataFrame([(i, t, f"s{(i or 0) % 3}" if i != 5 else None, len(t or ""), 1.0, 2, "m", 3, 4)
                                  for i, t in rows], SCHEMA).repartition(3)


def test_words_after_a_space_are_encoded_without_separators(monkeypatch):
    """Random words, made up for the test, have the ids that the tokenizer gives the whole text."""
    encoder = token_files.ChunkEncoder(tokenizer_file("byte_bpe_50k.json"), "<u2")
    rnd, sent, ids = random.Random(6), [], encoder.ids
    letters = "abcdefghijklmnop" * 4 + "ABC0123456789.,;!?'\"-_()#é\u0301ßя日本😀\u200b"
    texts = [" ".join("".join(rnd.choices(letters, k=rnd.randint(1, 9))) for _ in range(40)) for _ in range(500)]
    monkeypatch.setattr(encoder, "ids", lambda text: sent.append(text) or ids(text))
    assert encoder.encode(texts) == [ids(t).tobytes() for t in texts]
    assert sum(t.count(encoder.between[1]) for t in sent) < len(texts)


def test_token_files_keep_order_and_ids(spark, rows, scratch):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    token_files.write_token_files(table(spark, rows), tokenizer_file("byte_bpe_50k.json"), f"{scratch}/files")
    found = token_files.read_token_files(spark, f"{scratch}/files").orderBy("start").collect()
    start = 0
    for (doc_id, text), r in zip(sorted(rows, key=lambda x: x[0]), found, strict=True):
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        assert (r.doc_id, r.start, r.n_tokens) == (doc_id, start, len(ids))
        assert np.frombuffer(r.ids, "<u4").tolist() == ids
        start += len(ids)


def test_packed_numbers_of_every_length():
    values = np.array([0, 255, 256, 65535, 65536, 2**24, 2**32 - 1], dtype=np.uint32)
    assert token_files.unpack(*token_files.pack(values), len(values)).tolist() == values.tolist()


def test_quality_figures_and_repeated_lines(spark, rows):
    found = quality_rules.assess(table(spark, rows).withColumn("host", F.col("source"))).collect()
    expected = dict(rows)
    assert len(found) == len(rows)
    for r in found:
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words, r.base_failed) == brute_force.quality(expected[r.doc_id])
    own = " ".join(f"own{k}" for k in range(12))
    shared = " ".join(f"menu{k}" for k in range(40))
    pages = [(i, "h", f"{own} {'x' * i}\n{shared} {i}") for i in range(30)] + [(99, "other", f"{shared} 1"), (100, None, own)]
    kept = quality_rules.assess(spark.createDataFrame(pages, "doc_id long, host string, text string"))
    assert {r.doc_id for r in kept.where("kept").collect()} == {99, 100}


def test_personal_data_spans_and_redaction(spark, rows):
    found = personal_data.find(table(spark, rows)).select("doc_id", "spans").collect()
    expected = dict(rows)
    for r in found:
        base = [(s.start, s.kind, s.end) for s in r.spans if s.kind < personal_data.BASE]
        assert base == brute_force.personal_data(expected[r.doc_id])
    assert any(personal_data.KINDS[s.kind] == "iban" for r in found for s in r.spans)
    one = spark.createDataFrame([("a.b@c.org, ssn 078-05-1120, 078-05-1120x",)], "text string")
    assert one.select(personal_data.redact(F.col("text"))).first()[0].startswith("[EMAIL], ssn [SSN], ")


def test_near_duplicates_link_all_close_fingerprints(spark, rows):
    once = dict(rows)
    prints = {i: brute_force.fingerprint(t) for i, t in once.items()}
    groups = brute_force.components(prints)
    found = simhash.near_duplicates(table(spark, rows)).collect()
    assert len(found) == len(rows)
    assert all((r.fingerprint % 2**64, r.component_id) == (prints[r.doc_id], groups[r.doc_id]) for r in found)


def test_index_finds_links_at_the_limit(spark, monkeypatch):
    monkeypatch.setattr(simhash, "BLOCK", 5)
    rnd = random.Random(5)
    prints = {}
    for k in range(0, 120, 3):
        value = rnd.getrandbits(64) if k % 2 else 7 << 40 | rnd.getrandbits(20)
        far = sum(1 << b for b in rnd.sample(range(64), 4))
        prints |= {k: value, k + 1: value ^ far, k + 2: value ^ far ^ 1 << rnd.randrange(64)}
    signed = [(i, p - 2**64 if p >> 63 else p) for i, p in prints.items()]
    links = simhash.near_links(spark.createDataFrame(signed, "doc_id long, fingerprint long"))
    found = simhash.connected_components(links, "a", "b").collect()
    groups = brute_force.components(prints)
    assert {r.node: r.component for r in found} == {i: g for i, g in groups.items() if list(groups.values()).count(g) > 1}


def test_bpe_round_trip(spark, rows):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    tokenizer.no_truncation()
    expected = dict(rows)
    for r in bpe_text.encode_decode(table(spark, rows), tokenizer_file("word_bpe_49k.json"), ["source"]).collect():
        ids = tokenizer.encode(expected[r.doc_id] or "", add_special_tokens=False).ids
        assert np.frombuffer(r.ids, "<u4").tolist() == ids
        assert r.decoded == tokenizer.decode(ids, skip_special_tokens=False)


@pytest.mark.parametrize("letters", ["ab", "etaoinshrdlu", "aé", "漢字かな"])
def test_joined_parts_equal_the_whole(letters):
    bpe = bpe_text.Bpe(tokenizer_file("word_bpe_49k.json"))
    rnd = random.Random(7)
    for n in (1025, 4001):
        text = "".join(rnd.choices(letters, k=n))
        assert np.frombuffer(bpe.encode(text), "<u4").tolist() == bpe.whole.encode(text, add_special_tokens=False).ids


def test_top_scores_equal_brute_force(spark, monkeypatch):
    monkeypatch.setattr(top_scores, "SHARD_ROWS", 300)
    monkeypatch.setattr(top_scores, "FIRST_ROWS", 50)
    rnd = np.random.default_rng(1)
    vectors = [(i, [float(x) for x in v]) for i, v in enumerate(rnd.normal(size=(900, 12)) * rnd.exponential(size=(900, 1)))]
    vectors += [(900 + i, vectors[7][1]) for i in range(30)] + [(990, None), (991, [float("nan")] * 12), (992, [None] * 12)]
    table = spark.createDataFrame(vectors, "id long, vector array<double>")
    found = {}
    for r in top_scores.search(table.where("id % 20 = 0"), table, 20).orderBy("query_id", "rank").collect():
        found.setdefault(r.query_id, []).append((r.id, r.score))
    assert found == brute_force.top_scores([x for x in vectors if x[0] % 20 == 0], vectors, 20)


def test_personal_data_is_counted_by_kind(spark, scratch):
    # Made-up addresses and numbers.
    found = [None, "ip 10.0.0.1 and 10.0.0.2, card 4111 1111 1111 1111", "+49 30 1234567 a@b.de", "a@b.de c@d.de e@f.de +1 (743) 555-3824"]
    spark.createDataFrame([*enumerate(found)], "doc_id long, text string").write.parquet(f"{scratch}/documents.parquet")
    for r in personal_data.document_personal_data(spark, scratch).collect():
        kinds = [k for _, k, _ in brute_force.personal_data(found[r.doc_id])]
        assert [r.n_email, r.n_ip, r.n_card, r.n_phone] == [kinds.count(k) for k in range(4)], found[r.doc_id]
        assert r.base_sha256 == brute_force.base_sha256(found[r.doc_id])


@pytest.mark.parametrize("weights", [{"a": 500, "b": 333, "c": 167}, {"a": 1 / 3, "b": 2 / 3}, {"a": 0.9999, "b": 0.0001},
                                     {k: 1 / (k + 1) ** 2 for k in range(40)}, {"one": 5.0}])
def test_mix_stays_within_a_block_of_the_weights(weights):
    n = 100_000
    slots = mixing.first_slots(weights, n)
    assert sorted(x for s in slots.values() for x in s) == list(range(n))
    for s, own in slots.items():
        taken = np.cumsum(np.isin(np.arange(n), own))
        assert np.abs(taken - np.arange(1, n + 1) * weights[s] / sum(weights.values())).max() < 1


def test_long_mix_repeats_its_slots(spark):
    docs = spark.createDataFrame([(i, "abcd", s) for i, s in enumerate(["a"] * 300 + ["b"] * 150 + ["c"] * 3)], "doc_id long, text string, source string")
    placed = mixing.schedule(docs, {"a": 2.0, "b": 1.0, "c": 0.01}, 4).select("row.source", "mix.*").collect()
    assert len(placed) == 453
    assert len({r.slot for r in placed}) == 453
    for source, share in (("a", 2 / 3.01), ("b", 1 / 3.01), ("c", 0.01 / 3.01)):
        slots = sorted(r.slot for r in placed if r.source == source)
        assert all(abs(k - share * x) < 1 and abs(k + 1 - share * (x + 1)) < 1 for k, x in enumerate(slots))


def test_mix_of_very_many_blocks_keeps_to_the_weights(spark):
    # 300,000 blocks of one character each.
    docs = spark.range(3000).selectExpr("id doc_id", "repeat('x', 100) text", "if(id % 10 < 3, 'a', 'b') source")
    slots = mixing.first_slots({"a": 3.0, "b": 7.0}, 300_100)
    for r in mixing.schedule(docs, {"a": 3.0, "b": 7.0}, 1).select("row.source", "mix.*").collect():
        assert (r.slot, r.place) == (slots[r.source][r.block], 0)


def test_mix_keeps_every_row(spark, rows):
    docs = table(spark, rows)
    mixed = mixing.mixed(docs, {"s0": 1.0, "s1": 2.0, "s2": 1.0, None: 0.5})
    assert mixed.columns == docs.columns
    assert sorted(map(str, mixed.collect())) == sorted(map(str, docs.collect()))
    with pytest.raises(ValueError):
        mixing.schedule(docs, {"s0": 1.0})


def test_page_text_leaves_out_what_surrounds_the_article():
    known = page_text.weights({})
    body = "<h1><a href=/x>A title</a></h1><ul><li>First</li><li><a href=/y>Second</a> point</li></ul><p>One &amp; two   three<br>four five six.</p><div class='ad'>Buy now</div><p>Seven <b>eig</b>ht nine ten.</p>"
    page = (f"<html><head><title>T</title><script>var a='</p>'</script></head><nav><a href=/>Home</a></nav><article>{body}</article>"
            "<div class='comments'><p>I like this page very much</p></div><footer>Imprint</footer>")
    assert page_text.main_text(page, known) == "A title\nFirst\nSecond point\nOne & two three four five six.\nSeven eight nine ten."
    assert [page_text.main_text(x, known) for x in (None, "", "<nav>a</nav>", "<p")] == ["", "", "", "<p"]


def test_pages_with_named_wrappers_and_broken_tags():
    known = page_text.weights({})
    article = f"<nav>Home News Shop</nav><article><p>{'word ' * 60}</p></article><div class=sidebar>Other pages</div>"
    for wrapper in '<body class="no-sidebar">', '<body class="post tag-social">', '<body><div id="page" class="has-sidebar">':
        assert page_text.main_text(wrapper + article, known) == ("word " * 60).strip()
    for piece in "<a ", '<a "', "<script ", "</i>", "<div>", "<div class=nav>x ":
        start = time.process_time()
        page_text.main_text(piece * (200_000 // len(piece)), known)
        assert time.process_time() - start < 5, piece


def test_table_of_pages(spark):
    page = f"<nav>menu</nav><article><p>{'word ' * 60}</p></article>"
    rows = [(1, "u", page, "x"), (1, "u", page, "x"), (2, None, None, "x"), (None, "v", "", None), (3, "w", "<p", "x"), (4, "w", "<p>" + "long " * 100_000, "x")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, text string")
    found = sorted(map(tuple, page_text.extract(pages, page_text.weights({})).collect()), key=str)
    text = ("word " * 60).strip()
    assert found == sorted([(1, "u", text), (1, "u", text), (2, None, ""), (None, "v", ""), (3, "w", "<p"), (4, "w", ("long " * 100_000).strip())], key=str)
    assert page_text.extract(pages.limit(0), page_text.learn(pages.limit(0))).count() == 0


def test_grammar_scores_clauses_not_words():
    # Made-up sentences for the clause kinds.
    lexicon = toxicity.Lexicon(toxicity.general_lexicon())
    kinds = {"You are an idiot.": 1, "Idiot!": 2, "He said: idiot.": 2, 'She said, "You are an idiot."': 3, "Look, \"you idiot\"": 1, "Er schrieb: „du Trottel“": 3,
             "She called him an idiot.": 3, "You are not an idiot.": 4,
             "I will kill you.": 0}
    for text, kind in kinds.items():
        assert lexicon.kinds(text) == 1 << kind, text
    assert [lexicon.kinds(x) for x in (None, "", "A fine day.")] == [0, 0, 0]


def test_toxicity_on_held_out_rows(spark, scratch):
    # Made-up documents: an invented insult marks the toxic ones.
    rnd = random.Random(9)
    words = [f"word{k}" for k in range(300)]
    rows = [(i, " ".join(rnd.choices(words, k=40)) + (". You grompf. " if i % 4 == 0 else "."), int(i % 4 == 0)) for i in range(600)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = toxicity.learn_from_tables(docs, docs.select("doc_id", "toxic"))
    found = toxicity.score(docs, model, ["doc_id", "toxic"]).where(toxicity.held_out(F.col("doc_id"))).collect()
    assert found and all((r.score >= 0.5) == bool(r.toxic) for r in found)


def test_chat_turns_without_markers(spark):
    # Made-up transcripts.
    lines = "System: be kind\nUser: hi?\nNote: it is late\nAssistant: hello\nUser: bye\nAssistant: bye"
    rows = [(i, lines, ["+system", "+user", "user", "+assistant", "+user", "+assistant"]) for i in range(30)] + [(99, None, None), (98, "", [])]
    made = spark.createDataFrame(rows, "conv_id long, text string, roles array<string>")
    found = {r.conv_id: r for r in chat_format.parse(made, chat_format.learn(made), ["conv_id"]).collect()}
    assert found[0].roles == ["system", "user", "assistant", "user", "assistant"]
    assert found[0].texts[:2] == ["be kind", "hi?\nNote: it is late"]
    assert found[0].chat.startswith("<|im_start|>system\nbe kind<|im_end|>\n")
    assert found[99].roles == found[98].roles == []


def test_only_speakers_are_taken_off():
    # Made-up transcripts; the model knows no more than common markers.
    model = chat_format.Model({}, {})
    said = {"Warning: the disk is full.": ["Warning: the disk is full."], "User: hi\nAssistant: hello": ["hi", "hello"]}
    for transcript, texts in said.items():
        assert [t for _, t in chat_format.turns(transcript, model)] == texts
    assert chat_format.speakers(["anna", "ben", ""]) == {"anna", "ben"}
    assert chat_format.speakers(["user", "note", "anna", "anna"]) == {"user", "anna"}


def test_likely_roles_are_the_best_of_all_paths():
    model = chat_format.Model({(-1, 0): 2, (0, 2): 3, (2, 4): 5, (4, 2): 4, (4, 5): 2}, {(2, "user|1|?"): 3, (4, "|2|"): 4})
    rnd = random.Random(5)
    for _ in range(20):
        seen = [rnd.choice(["user|1|?", "|2|", "assistant|2|", "name0|1|", "|1|?"]) for _ in range(rnd.randint(1, 4))]
        shown = [model.emission(x) for x in seen]

        def likelihood(path):
            return model.start[path[0]] + sum(model.step[a][b] for a, b in itertools.pairwise(path)) + sum(e[s] for e, s in zip(shown, path))

        best = max(map(likelihood, itertools.product(range(len(chat_format.STATES)), repeat=len(seen))))
        assert likelihood(model.states(seen)) == pytest.approx(best)


def test_empty_tables(spark, scratch):
    docs = table(spark, [(1, "x")]).where("false")
    token_files.write_token_files(docs, tokenizer_file("byte_bpe_50k.json"), f"{scratch}/files")
    vectors = spark.createDataFrame([], "id long, vector array<float>")
    model = toxicity.learn_from_tables(docs, spark.createDataFrame([], "doc_id long, toxic int"))
    for found in (token_files.read_token_files(spark, f"{scratch}/files"), quality_rules.assess(docs.withColumn("host", F.col("source"))),
                  personal_data.find(docs), simhash.near_duplicates(docs), bpe_text.encode_decode(docs, tokenizer_file("word_bpe_49k.json")),
                  top_scores.search(vectors, vectors, 5), mixing.mixed(docs), toxicity.score(docs, model, ["doc_id"])):
        assert found.count() == 0


def test_pipeline_keeps_columns_and_one_of_each_group(spark, rows, scratch):
    import corpus_pipeline

    spark.createDataFrame([(i, 0) for i in range(20)], "doc_id long, toxic int").write.parquet(f"{scratch}/labels.parquet")
    docs = start = table(spark, rows)
    for number, (_, stage) in enumerate(corpus_pipeline.STAGES[:-1]):
        stage(spark, docs, scratch).write.parquet(f"{scratch}/{number}")
        docs = spark.read.parquet(f"{scratch}/{number}")
        assert docs.columns == start.columns
    groups = brute_force.components({i: brute_force.fingerprint(t) for i, t in rows})
    assert sorted(r.doc_id for r in docs.collect()) == sorted(set(groups.values()))
    coded = corpus_pipeline.STAGES[-1][1](spark, docs, scratch)
    assert coded.count() == docs.count()
    assert hashlib.sha256(coded.where("doc_id = 3").first().ids).digest()


def test_encoded_rows_keep_the_mix(spark, scratch):
    import corpus_pipeline

    made = [(i, f"word{i} " * (500 + 400 * (i % 7)), f"s{i % 3}") for i in range(90)]
    docs = spark.createDataFrame(made, "doc_id long, text string, source string")
    mixed = [r.doc_id for r in mixing.mixed(docs).collect()]
    corpus_pipeline.encode(spark, docs.repartition(5), scratch).write.parquet(f"{scratch}/encoded")
    found = spark.read.parquet(f"{scratch}/encoded").orderBy("slot", "place").collect()
    assert [r.doc_id for r in found] == mixed
    assert len({r.slot for r in found}) > 3


def test_words_around_a_number_count_wherever_they_stand(spark):
    # Made-up numbers.
    filler = "x" * 3000
    cases = {"SSN: 078-05-1120, 219-09-9999": "SSN: [SSN], [SSN]", "078-05-1120 (SSN)": "[SSN] (SSN)",
             f"{filler} ssn 078-05-1120 {filler}": f"{filler} ssn [SSN] {filler}", "tax@b.org 078-05-1120": "[EMAIL] [SSN]",
             f"ssn {'x' * 40} 078-05-1120 {'x' * 40} ssn": None, "078-05-1120": None}
    docs = spark.createDataFrame([*enumerate(cases)], "doc_id long, text string")
    for r in personal_data.find(docs).withColumn("redacted", personal_data.redact(F.col("text"))).collect():
        assert r.redacted == (cases[r.text] or r.text)
        assert len(r.spans) == r.redacted.count("[")


def test_ibans_end_where_their_country_ends_them(spark):
    # Published example numbers; the words around them are made up.
    cases = {"BE68 5390 0754 7034 EUR 50": "[IBAN] EUR 50", "BE68 5390 0754 7034 BE68539007547034": "[IBAN] [IBAN]",
             "ES91 2100 0418 4502 0005 1332 BBVA": "[IBAN] BBVA", "NO93 8601 1117 947 NOK": "[IBAN] NOK",
             "GB82 WEST 1234 5698 7654 32": "[IBAN]", "BE68 5390 0754 7035": "BE68 5390 0754 7035"}
    docs = spark.createDataFrame([(x,) for x in cases], "text string")
    assert {r.text: r.redacted for r in docs.withColumn("redacted", personal_data.redact(F.col("text"))).collect()} == cases


def test_lines_that_a_host_repeats_are_removed(spark):
    own = " ".join(f"own{k}" for k in range(12))
    pages = [(i, "h", f"Menu {i}\n\n{own} {'x' * i}\nmenu  7\nlast{'y' * i}") for i in range(30)]
    pages += [(99, "other", f"Menu 1\n{own}"), (100, "h", None), (101, "h", "Menu 1"), (102, "h", pages[3][2])]
    found = quality_rules.assess(spark.createDataFrame(pages, "doc_id long, host string, text string")).collect()
    expected = {i: f"\n{own} {'x' * i}\nlast{'y' * i}" for i in range(30)}
    assert {r.doc_id: r.text for r in found} == expected | {99: pages[30][2], 100: None, 101: "", 102: expected[3]}
    assert {r.doc_id for r in found if not r.kept} == {100, 101}


def test_long_repeated_lines_are_removed_from_hosts_of_any_size(spark):
    notice = "all rights to this page belong to its publisher alone"
    pages = [(i, "h", f"own{'x' * i}\n{notice}\nread on\n1 2 3 4 5 6 7 8 {i}" if i < 30 else "other") for i in range(60)]
    found = quality_rules.assess(spark.createDataFrame(pages, "doc_id long, host string, text string"), max_share=0.6)
    assert {r.text for r in found.where("doc_id < 30").collect()} == {f"own{'x' * i}\nread on\n1 2 3 4 5 6 7 8 {i}" for i in range(30)}


def test_parts_of_long_text_are_encoded_in_threads():
    # A process of its own, as threads once started stay.
    code = """if True:
        import os
        from lexoverlap.llm import bpe_text
        from lexoverlap.llm.common import tokenizer_file
        bpe = bpe_text.Bpe(tokenizer_file("word_bpe_49k.json"))
        counts = []
        for text in ("some short words", "ab" * 50_000):
            bpe.encode(text)
            counts.append(len(os.listdir("/proc/self/task")))
        print(*counts)"""
    env = os.environ | {"RAYON_NUM_THREADS": "3"}
    short, long = map(int, subprocess.run([sys.executable, "-c", code], env=env, capture_output=True, check=True).stdout.split())
    assert long >= short + 2
