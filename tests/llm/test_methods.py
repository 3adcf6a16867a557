"""Operators against brute force, exact round trips and held-out rows that the tests make."""

from __future__ import annotations

import os
import random
import re
import tracemalloc
from collections import defaultdict
from zlib import crc32

import numpy as np
import pytest
from tokenizers import Tokenizer

from marketlens.llm import bpe, covertree, lines, neighbours, packing, personal, quality, simhash, toxicity, urls

SYLLABLES = "ba ce di fo gu ha le mi no pu ra se ti vo zu".split()


def prose(maker: random.Random, words: int) -> str:
    """Made-up text of the given number of words."""
    return " ".join("".join(maker.choices(SYLLABLES, k=maker.randint(1, 4))) for _ in range(words))


def tokenizer(name: str) -> Tokenizer:
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], name))


TEXTS = ["", "One two, three.", "it's  odd \n \n spacing\t\there ", "ÀÉÎ çà et là 東京 👍🏽", "a<|endoftext|>b", "1234 + 5,678.90",
         "line\nline\n\nline " * 300, prose(random.Random(1), 3000), " \n" * 500 + "end", "y" * 3000]


@pytest.mark.parametrize("text", TEXTS, ids=range(len(TEXTS)))
def test_token_ids_equal_the_tokenizer_library(text):
    words = bpe.tokenizer_file("word_bpe_49k.json")
    ids = np.frombuffer(bpe.encode_text(words, text), dtype="<u4").tolist()
    plain = tokenizer("word_bpe_49k.json")
    assert ids == plain.encode(text, add_special_tokens=False).ids
    assert bpe.decode_ids(words, np.array(ids, "<u4").tobytes()) == plain.decode(ids, skip_special_tokens=False)
    expected = tokenizer("byte_bpe_50k.json").encode(text, add_special_tokens=False).ids
    assert packing.token_ids(packing._ranks(), text).tolist() == [*expected, 0]


def test_every_letter_before_punctuation_encodes_as_the_library_does():
    words, plain = bpe.tokenizer_file("word_bpe_49k.json"), tokenizer("word_bpe_49k.json")
    letters = [chr(c) for c in (*range(0x3400), *range(0xA000, 0xD800, 37), *range(0xF900, 0x11000), *range(0x1D100, 0x1D200)) if chr(c).isalpha()]
    texts = [f"{before}{letter}{sign}b" for letter in letters for before, sign in (("", "."), ("a", ","), ("a", "\n"), (" ", ".\n"))]
    for text, found in zip(texts, plain.encode_batch(texts, add_special_tokens=False)):
        assert np.frombuffer(bpe.encode_text(words, text), dtype="<u4").tolist() == found.ids, ascii(text)


def test_random_texts_encode_as_the_library_does():
    maker, words, plain = random.Random(21), bpe.tokenizer_file("word_bpe_49k.json"), tokenizer("word_bpe_49k.json")
    signs = "aB1 .,\n'\"-_éİßǅΣςЙ\u095C\u09DF\u0A36\u05E9\u05C1\uFB2A東\u3000\u0301\u200D\U0001F44D\t\r\xA0"
    texts = ["".join(maker.choices(signs, k=maker.randint(1, 60))) for _ in range(20_000)]
    for text, found in zip(texts, plain.encode_batch(texts, add_special_tokens=False)):
        assert np.frombuffer(bpe.encode_text(words, text), dtype="<u4").tolist() == found.ids, ascii(text)


def test_many_texts_encode_as_the_library_does():
    maker, words, plain = random.Random(22), bpe.tokenizer_file("word_bpe_49k.json"), tokenizer("word_bpe_49k.json")
    signs = "aB1 .,\n'éΣςЙ\u095C東\u0301\t"
    texts = [*TEXTS, *("".join(maker.choices(signs, k=maker.randint(0, 40))) for _ in range(3000))]
    found = [np.frombuffer(ids, dtype="<u4").tolist() for ids in bpe.encode_texts(words, [None, *texts])]
    assert found == [[], *(one.ids for one in plain.encode_batch(texts, add_special_tokens=False))]
    assert list(bpe.encode_texts(words, [])) == []


def test_plain_words_are_merged_without_encoding_them_as_texts():
    class Parts:
        """The tokenizer without its own way to encode."""

        def __getattr__(self, name):
            assert name != "encode"
            return getattr(plain, name)

    plain = tokenizer("word_bpe_49k.json")
    encode = bpe.short_encoder(Parts())
    for word in ["Thing", " unmetword", "ÉTÉ", " straße", " ΛΌΓΟΣ", "Слово", *prose(random.Random(4), 300).split()]:
        assert encode(word) == plain.encode(word, add_special_tokens=False).ids


def test_packing_places_every_token_once(spark):
    maker = random.Random(3)
    docs = [(i, prose(maker, maker.choice([5, 40, 90, 90, 300]))) for i in range(400)]
    rows = packing.pack(spark.createDataFrame(docs, "doc_id bigint, text string"), packing._ranks(), size=256).collect()
    held, pieces = defaultdict(list), defaultdict(list)
    for r in rows:
        held[r.sequence_id].append((r.offset, r.length))
        pieces[r.doc_id].append(r)
    for parts in held.values():
        parts.sort()
        assert [o for o, _ in parts] == [sum(n for _, n in parts[:i]) for i in range(len(parts))]
    assert sum(sum(n for _, n in parts) != 256 for parts in held.values()) <= 1
    for i, text in docs:
        ids, at = packing.token_ids(packing._ranks(), text), 0
        for r in sorted(pieces[i], key=lambda r: r.start):
            assert (r.start, r.doc_tokens) == (at, len(ids))
            assert r.ids_crc32 == crc32(ids[at:at + r.length].tobytes())
            at += r.length
        assert at == len(ids)


def test_cutting_stock_finds_patterns_without_padding():
    counts = np.zeros(100, dtype=int)
    counts[[20, 30, 50]] = 300, 200, 400
    patterns = packing.cut_stock(counts, 100)
    used = np.zeros(100, dtype=int)
    for p in patterns:
        assert np.dot(p.lengths, p.uses) == 100
        used[p.lengths] += np.array(p.uses) * p.copies
    assert (used <= counts).all() and used @ np.arange(100) >= 0.97 * (counts @ np.arange(100))


def test_fingerprint_groups_equal_brute_force(spark):
    maker = random.Random(5)
    base = [prose(maker, 400).split() for _ in range(15)]
    texts = [" ".join(w if maker.random() > 0.004 else "new" for w in words) for words in base for _ in range(12)]
    rows = simhash.near_duplicates(spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")).collect()
    prints = np.array([simhash.fingerprint(t) for t in texts], dtype=np.uint64)
    near, group = np.bitwise_count(prints[:, None] ^ prints) <= 2, np.arange(len(texts))
    for _ in texts:
        group = np.array([group[row].min() for row in near])
    assert {r.doc_id: r.component_id for r in rows} == dict(enumerate(group.tolist()))
    assert 15 <= len(set(group)) < len(texts)


def test_vector_links_and_neighbours_equal_brute_force(spark):
    random_ = np.random.default_rng(2)
    centres = random_.normal(size=(40, 16))
    vectors = centres[random_.integers(0, 40, 900)] + random_.normal(size=(900, 16)) * 0.25
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id bigint, embedding array<double>")
    units = vectors / np.linalg.norm(vectors, axis=1)[:, None]
    cosine = np.einsum("ik,jk->ij", units, units)
    np.fill_diagonal(cosine, -2)
    found = covertree.near_vectors(table, block_rows=200).collect()
    assert {r.vec_id: r.n_links for r in found} == dict(enumerate((cosine >= 0.9).sum(axis=1).tolist()))
    near = neighbours.nearest_neighbours(table, lambda key: key % 50 == 0, range_rows=100).collect()
    hits = sum(r.vec_id in np.argsort(-cosine[r.query_id])[:5] for r in near)
    assert hits >= 0.9 * 5 * 18


def test_vector_links_are_whole_over_several_groups_of_blocks(spark, monkeypatch):
    monkeypatch.setattr(covertree, "GROUP_BYTES", 150 * 8 * 16)
    random_ = np.random.default_rng(4)
    vectors = random_.normal(size=(30, 16))[random_.integers(0, 30, 700)] + random_.normal(size=(700, 16)) * 0.3
    units = vectors / np.linalg.norm(vectors, axis=1)[:, None]
    near, group = np.einsum("ik,jk->ij", units, units) >= 0.9, np.arange(700)
    for _ in range(40):
        group = np.array([group[row].min() for row in near])
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id bigint, embedding array<double>")
    found = {r.vec_id: (r.n_links, r.component_id) for r in covertree.near_vectors(table, block_rows=50).collect()}
    assert found == dict(enumerate(zip((near.sum(axis=1) - 1).tolist(), group.tolist())))


def test_comparing_dense_vectors_takes_bounded_memory():
    vectors = np.eye(1, 64) + np.random.default_rng(0).normal(size=(3000, 64)) * 0.0375
    units = vectors / np.linalg.norm(vectors, axis=1)[:, None]
    tree = covertree.Tree(units, covertree.cover(units))
    tracemalloc.start()
    links = covertree.traverse(tree, tree, 0.9)[0]
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert links.sum() == (units @ units.T >= 0.9).sum() > 5_000_000
    assert peak < 250e6


def test_scores_separate_held_out_rows(spark):
    maker = random.Random(8)
    rude = ["gribblefink", "snorkwaffle", "drubbleknot"]  # made-up insults
    rows = []
    for i in range(600):
        words = prose(maker, 60).split()
        toxic, poor = i % 3 == 0, i % 4 == 0
        for _ in range(3 * toxic):
            words[maker.randrange(60)] = maker.choice(rude)
        rows.append((i, " ".join(w.upper() + "!!" for w in words) if poor else " ".join(words), int(toxic), int(not poor)))
    table = spark.createDataFrame(rows, "doc_id bigint, text string, toxic int, quality int")
    score = toxicity.toxicity_scorer(table.where("doc_id < 300"), table.where("doc_id between 300 and 449"))
    assert sum((score(text) >= 0.3) == toxic for i, text, toxic, _ in rows if i >= 450) >= 142
    judged = quality.score_quality(table, table.where("doc_id < 450")).where("doc_id >= 450").collect()
    assert sum(r.predicted == rows[r.doc_id][3] for r in judged) >= 147


def test_every_labelled_row_counts_for_quality(spark):
    x = [[float(i % 7 == j) + i / 1e4 for j in range(quality.FEATURES)] for i in range(25_000)]
    points = spark.createDataFrame([(i, row, int(i % 5 > 0)) for i, row in enumerate(x)], "id bigint, x array<double>, y int")
    model = quality.fit_worth(points)
    assert np.allclose(model.mean, np.mean(x, axis=0)) and np.allclose(model.spread, np.std(x, axis=0) + 1e-3)
    worths = np.sort(model.worth(np.array(x)))
    assert np.isclose(model.threshold, worths[4999:5001].mean(), atol=1e-12)


def test_recurring_lines_go_but_for_the_first(spark):
    maker = random.Random(9)
    passage, own = prose(maker, 55), [prose(maker, 30) for _ in range(6)]
    varied = passage.split()
    varied[20] = "changed"
    log = "Request {} from host {} took {} ms to answer and was logged by the server"
    texts = [f"{own[0]}\n{passage}", f"{passage}\n{own[1]}\nyes", f"{own[2]}\n{' '.join(varied)}\nyes", log.format(1, "a1", 30),
             f"{own[3]}\n{log.format(22, 'b7', 4)}", own[4], own[4]]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    found = {r.doc_id: (r.text, r.dropped_lines) for r in lines.drop_recurring(docs).collect()}
    assert found == {0: (texts[0], 0), 1: (f"{own[1]}\nyes", 1), 2: (f"{own[2]}\nyes", 1), 3: (texts[3], 0),
                     4: (own[3], 1), 5: (own[4], 0), 6: ("", 1)}


def test_short_lines_recur_from_two_documents_on(spark):
    notice = "Licensed under the Apache License, Version 2.0."
    wrapped = "so it goes on\nand is wrapped\n\nat few\nwords\nto\nthe end"
    own = "first own line", "second line here", "third is different"
    texts = [f"{own[0]}\n{wrapped}\n{notice}", f"{own[1]}\nto\n{notice}", f"{wrapped}\n{own[2]}\nto"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    found = {r.doc_id: r.text for r in lines.drop_recurring(docs).collect()}
    assert found == {0: texts[0], 1: f"{own[1]}\nto", 2: f"\n{own[2]}\nto"}


def test_blocks_reach_aliases_unless_one_is_allowed(spark):
    link = '<link href="{}" rel="canonical">'
    rows = [(1, "http://good.example.com/en/1", link.format("https://bad.net/1")), (2, "https://bad.net/1?utm_source=x", ""),
            (3, "http://far.example.com/3", '<meta http-equiv="refresh" content="0; url=http://good.example.com/en/1#top">'),
            (4, "http://free.example.com/4", link.format("http://bad.net/4") + link), (5, "http://site.org/fr/5",
             link.format("http://free.example.com/4")), (6, "http://site.org/6", "<p>canonical</p>")]
    found = urls.judge_pages(spark.createDataFrame(rows, "page_id bigint, url string, html string")).collect()
    assert {r.page_id: r.verdict for r in found} == {1: "block", 2: "block", 3: "block", 4: "allow", 5: "allow", 6: "allow"}


def test_rules_count_for_addresses_that_pages_only_link_to(spark):
    canonical, refresh = '<link rel="canonical" href="{}">', '<meta http-equiv="refresh" content="0; url={}">'
    rows = [(1, "http://a.example.com/1", canonical.format("https://gone.net/1")),
            (2, "http://a.example.com/2", refresh.format("//gone.net/2")),
            (3, "http://b.net/3", ""), (4, "http://a.example.com/4", canonical.format("http://b.net/3")),
            (5, "http://a.example.com/5", canonical.format("http://b.net/3") + refresh.format("http://free.org/fr/5")),
            (6, "http://a.example.com/x/6", refresh.format("../de/home.html")), (7, "http://a.example.com", refresh.format("de/7")),
            (8, "http://a.example.com/x/8", refresh.format("home.html?to=http://gone.net/")),
            (9, "http://a.example.com/x/home.html?to=http://gone.net/", canonical.format("http://gone.net/9")),
            (10, "http://a.example.com/10", canonical.format("mailto:someone"))]
    found = urls.judge_pages(spark.createDataFrame(rows, "page_id bigint, url string, html string")).collect()
    assert {r.page_id for r in found if r.verdict == "block"} == {1, 2, 3, 6, 7, 8, 9}


def test_personal_data_with_checksums_and_context():
    # Invented addresses and numbers; the card and the account only have right check digits.
    text = ("Mail a.b@host.example, or c@d. IP 10.0.0.255 not 10.0.0.256; card 4111 1111 1111 1111, not 4111111111111112; "
            "call +1 (555) 010-9999; IBAN GB82 WEST 1234 5698 7654 32, not GB83 WEST 1234 5698 7654 32; "
            "password=abcdef0123456789abcd")
    found = [(s.kind, text[s.start:s.end]) for s in personal.find_personal(text)]
    assert found == [("email", "a.b@host.example"), ("ip", "10.0.0.255"), ("card", "4111 1111 1111 1111"),
                     ("phone", "+1 (555) 010-9999"), ("iban", "GB82 WEST 1234 5698 7654 32"),
                     ("secret", "abcdef0123456789abcd")]
    assert personal.find_personal("value=abcdef0123456789abcd") == []
    assert re.search("<card>.*<phone>", personal.mask_personal(text))
    assert personal.mask_personal("nothing here") == "nothing here"


def test_long_and_dotted_secrets_are_masked_whole():
    # Made-up tokens.
    for token in ("a1b2c3d4e5" * 30, "eyJhbGciOiJub25lIn0." + "eyJzdWIiOiIxMjM0In0." + "c2lnbmF0dXJl", "ab12." + "Zx9_" * 50):
        assert personal.mask_personal(f"token={token}. Next") == "token=<secret>. Next"
    assert personal.mask_personal("token: see part1.of.the.manual") == "token: see part1.of.the.manual"


def test_short_passwords_bearer_tokens_keys_and_accounts_before_capitals():
    # Made-up secrets; the accounts only have right check digits.
    masked = {
        "password: hunter2": "password: <secret>", "Authorization: Bearer abc.DEF-123": "Authorization: Bearer <secret>",
        "password: see the manual": "password: see the manual",
        "a -----BEGIN RSA PRIVATE KEY-----\nMIIabc+/=\n-----END RSA PRIVATE KEY----- b": "a <private_key> b",
        "IBAN: BE68 5390 0754 7034 BIC KREDBEBB": "IBAN: <iban> BIC KREDBEBB", "AT61 1904 3002 3457 3201 EUR 5": "<iban> EUR 5",
        "ES91 2100 0418 4502 0005 1332 BIC": "<iban> BIC", "BE69 5390 0754 7034 BIC": "BE69 5390 0754 7034 BIC"}
    assert {text: personal.mask_personal(text) for text in masked} == masked


def test_copies_of_a_vector_find_the_smallest_ids(spark):
    random_ = np.random.default_rng(4)
    vectors = random_.normal(size=(900, 16))
    vectors[1::3] = vectors[1]
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id bigint, embedding array<double>")
    near = neighbours.nearest_neighbours(table, lambda key: key % 99 == 1, range_rows=20).collect()
    found = {q: [r.vec_id for r in sorted(near, key=lambda r: r["rank"]) if r.query_id == q] for q in range(1, 900, 99)}
    assert found == {q: [i for i in range(1, 20, 3) if i != q][:5] for q in found}


def test_every_known_sequence_keeps_its_own_ratio(spark):
    maker = random.Random(12)
    signs = [chr(c) for c in range(0x4E00, 0x9000)]
    texts = [("".join(maker.choices(signs, k=2000)), i % 2) for i in range(60)]
    sequences, contexts = toxicity.fit_models(spark.createDataFrame(texts, "text string, toxic int"))
    known = {codes[i:i + 5].tobytes() for t, _ in texts for codes in [toxicity._codes(t)] for i in range(len(codes) - 4)}
    assert len(sequences.keys) == len(set(sequences.keys.tolist())) == len(known)
    strange = toxicity._keys(toxicity._codes("".join(maker.choices(signs, k=50_000))), 5)
    assert np.isnan(sequences.of(strange)[5:-5]).all()


def test_groups_of_compared_vectors_hold_few_queries(spark, monkeypatch):
    compare = neighbours._nearest(5)

    def bounded(base, queries):
        if len(queries) > 60:
            raise ValueError(f"{len(queries)} queries in one group")
        return compare(base, queries)

    table = spark.createDataFrame([(i, np.random.default_rng(i).normal(size=16).tolist()) for i in range(300)],
                                  "vec_id bigint, embedding array<double>")
    whole = neighbours.nearest_neighbours(table, lambda key: key >= 0).collect()
    monkeypatch.setattr(neighbours, "_nearest", lambda found: bounded)
    assert sorted(neighbours.nearest_neighbours(table, lambda key: key >= 0, block=30).collect()) == sorted(whole)


def test_words_of_the_rows_behind_the_curve_are_learnt_too(spark):
    maker = random.Random(15)
    rows = []
    for i in range(400):  # made-up insults, another one in each half
        words, rude = prose(maker, 40).split(), "gribblefink" if i < 200 else "snorkwaffle"
        rows.append((i, " ".join([*words, *[rude] * (2 * (i % 2))]), i % 2))
    table = spark.createDataFrame(rows, "doc_id bigint, text string, toxic int")
    mixed = table.where("doc_id < 200 or doc_id % 4 in (0, 1)")
    score = toxicity.toxicity_scorer(table.where("doc_id < 200"), mixed.where("doc_id >= 200").union(table.where("doc_id < 100")))
    assert score(prose(maker, 40) + " snorkwaffle snorkwaffle") > 0.5
