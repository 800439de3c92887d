"""Secrets, tokens, packing, fingerprints, pages and URLs.  All texts, credentials and addresses
are made up for the tests."""

from __future__ import annotations

import datetime as dt
import os
import random
import re
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from linemill.llm.fingerprints import (
    add_fingerprint,
    add_likeness,
    digests,
    entropy_ranks,
    joined_bytes,
    likeness,
    window_entropies,
)
from linemill.llm.html_extraction import extract_main_text, main_text
from linemill.llm.packing import first_fit_decreasing, pack_documents, token_ids
from linemill.llm.secret_scan import RULES, mask_secrets, scan_secrets, trigram_query
from linemill.llm.sentencepiece_codec import PieceCodec, decode_pieces, encode_pieces
from linemill.llm.url_filter import filter_urls

WORD_TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
PIECES = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def secrets_by_hand(text):
    found = []
    for order, rule in enumerate(RULES):
        for m in re.finditer(rule.pattern, text or "", re.A):
            if len(m[rule.value]) >= rule.least:
                found.append((m.start(), order, rule.kind, m.end()))
    return sorted(found)


def test_secrets_are_those_of_a_full_scan(spark, odd_docs, empty_docs):
    draw = random.Random(7)
    parts = ["token=abc ", "Secret: ", "token : ", "abcdef12", "AKIA", "QWERTY0123456789", "api_key='", "é", " x ", "deadbeef" * 3, "\n", "passwd=", "-----BEGIN RSA PRIVATE KEY-----"]
    texts = ["".join(draw.choice(parts) for _ in range(draw.randrange(12))) for _ in range(400)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    for limit in (1_000, 0):
        for r in scan_secrets(docs, max_broadcast_rows=limit).collect():
            assert [tuple(s) for s in r["secrets"]] == secrets_by_hand(r["text"])
    assert scan_secrets(odd_docs).where(F.size("secrets") == 0).count() == odd_docs.count()
    assert scan_secrets(empty_docs).count() == 0


def test_secrets_are_masked(spark):
    docs = spark.createDataFrame([(1, "é token=deadbeefdeadbeefdeadbeef, ok"), (2, "fine"), (3, None)], "doc_id long, text string")
    masked = scan_secrets(docs).select("doc_id", mask_secrets(F.col("text"), F.col("secrets")))
    assert dict(masked.collect()) == {1: "é [secret], ok", 2: "fine", 3: None}


def test_private_keys_are_masked_whole(spark):
    draw = random.Random(13)  # the keys are made up for the test
    lines = ["".join(draw.choice("ABCxyz0189+/") for _ in range(64)) for _ in range(20)] + ["Qk9+/x=="]
    begin, end = "-----BEGIN RSA PRIVATE KEY-----", "-----END RSA PRIVATE KEY-----"
    fields = ["Proc-Type: 4,ENCRYPTED", "DEK-Info: AES-128-CBC,0A1B", ""]
    long = lines[:-1] * 2_000 + lines[-1:]
    texts = [
        ("\n".join(["a", begin, *lines, end, "b c"]), "a\n[secret]\nb c"),
        ("\r\n".join(["a", begin, *fields, *lines, end, "b c"]), "a\r\n[secret]\r\nb c"),
        ("\\n".join(["a '" + begin, *lines, end + "' b"]), "a '[secret]' b"),
        ("\n".join(["a", begin, *lines, "b c"]), "a\n[secret]\nb c"),
        ("\n".join(["a", begin, *fields, *lines[:-1], "Qk9"]), "a\n[secret]"),
        ("\n".join(["a", begin, *lines, begin, *lines, end, "b c"]), "a\n[secret]\n[secret]\nb c"),
        ("\n".join(["a", begin, *long, "b c"]), "a\n[secret]\nb c"),
        ("\n".join(["a", begin, *long, end, "b c"]), "a\n[secret]\nb c"),
        (f"It starts with {begin} as a rule.", "It starts with [secret] as a rule."),
    ]
    docs = spark.createDataFrame([(i, t) for i, (t, _) in enumerate(texts)], "doc_id long, text string")
    masked = dict(scan_secrets(docs).select("doc_id", mask_secrets(F.col("text"), F.col("secrets"))).collect())
    for i, (_, want) in enumerate(texts):
        assert masked[i] == want


def test_trigram_queries():
    assert trigram_query("[0-9a-f]{24,}") == []
    assert trigram_query("AKIA[A-Z]+") == [[{"aki", "kia"}]]
    assert trigram_query("(?:tok|pass)en?") == [[{"tok", "oke"}, {"pas", "ass", "sse"}]]


def test_word_tokens_are_the_tokenizers():
    from tokenizers import Tokenizer

    draw = random.Random(8)
    marks = [*" \n\t\x1c\xa0　éÉΣςaB1's,.!#İß中́", "<|endoftext|>", "don't", "Wörter, "]
    texts = ["".join(draw.choice(marks) for _ in range(25)) for _ in range(2_000)] + ["", " "]
    want = Tokenizer.from_file(WORD_TOKENIZER).encode_batch(texts, add_special_tokens=False)
    for ids, encoding in zip(token_ids(texts, WORD_TOKENIZER), want):
        assert np.frombuffer(ids, "<u4").tolist() == encoding.ids


def test_first_fit_decreasing_against_a_plain_search():
    draw = random.Random(9)
    for _ in range(50):
        sizes = [draw.randrange(1, 101) for _ in range(draw.randrange(1, 60))]
        room: list[int] = []
        want = {}
        for i in sorted(range(len(sizes)), key=lambda i: -sizes[i]):
            at = next((k for k, r in enumerate(room) if r >= sizes[i]), len(room))
            room += [100] * (at == len(room))
            want[i] = (at, 100 - room[at])
            room[at] -= sizes[i]
        assert dict(enumerate(zip(*first_fit_decreasing(sizes, 100)))) == want


def test_every_token_is_packed_once(odd_docs, empty_docs):
    packed = pack_documents(odd_docs, WORD_TOKENIZER, max_tokens=256, group_pieces=50, keep_ids=True).collect()
    ends, by_doc = {}, {}
    for p in sorted(packed, key=lambda p: (p["sequence_id"], p["offset"])):
        assert p["offset"] == ends.get(p["sequence_id"], 0)
        ends[p["sequence_id"]] = p["offset"] + p["length"]
        assert zlib.crc32(np.array(p["ids"], "<u4").tobytes()) == p["ids_crc32"]
        by_doc.setdefault(p["doc_id"], []).append((p["start"], p["length"], p["doc_tokens"]))
    assert max(ends.values()) <= 256
    assert len(by_doc) == odd_docs.count() and by_doc[0] == by_doc[1] == [(0, 1, 1)]
    for pieces in by_doc.values():
        assert sum(n for _, n, _ in pieces) == pieces[0][2]
    assert pack_documents(empty_docs, WORD_TOKENIZER).count() == 0


def test_pieces_are_those_of_the_models_encoder():
    from sentencepiece import SentencePieceProcessor

    draw = random.Random(10)
    letters = " \n\taábcehinrstßéÉ你😀.,0'\0the "
    texts = ["".join(draw.choice(letters) for _ in range(40)) for _ in range(2_000)] + ["", " ", "x" * 5_000]
    codec = PieceCodec.from_file(PIECES)
    for text, ids in zip(texts, SentencePieceProcessor(model_file=PIECES).encode(texts, num_threads=1)):
        assert codec.encode(text).tolist() == ids


def test_pieces_round_trip(spark, odd_docs, empty_docs):
    extra = spark.createDataFrame([(90, " two  spaces ▁ 😀\0\n<0x0A>")], "doc_id long, text string")
    docs = odd_docs.select("doc_id", "text").union(extra)
    back = decode_pieces(encode_pieces(docs, PIECES), PIECES)
    assert back.where("decoded <> coalesce(text, '')").count() == 0
    assert encode_pieces(empty_docs, PIECES).count() == 0


def test_window_entropies_against_counts():
    data, _ = joined_bytes(["some plain words, then aaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaa and more of them " * 3])
    for at, level in enumerate(window_entropies(data)):
        n = np.unique(data[at : at + 64], return_counts=True)[1] / 64
        assert abs(level - 1000 * -(n * np.log2(n)).sum() / 6) <= 1


def test_fingerprints_tell_edited_from_other_texts(spark, odd_docs, empty_docs):
    draw = random.Random(11)
    text = lambda: " ".join("".join(draw.choice("abcdefghiklmnoprstu") for _ in range(draw.randrange(2, 9))) for _ in range(400))
    rows = [(a, a[: len(a) * 3 // 4] + b[len(b) * 3 // 4 :], b, a) for a, b in ((text(), text()) for _ in range(20))]
    docs = spark.createDataFrame(rows, "text string, edited string, other string, same string")
    ranks = entropy_ranks(docs)
    for name in docs.columns:
        docs = add_fingerprint(docs, ranks, name, f"{name}_print")
    for name in ("edited", "other", "same"):
        docs = add_likeness(docs, "text_print", f"{name}_print", f"near_{name}")
    for r in docs.collect():
        assert r["near_same"] == 1 and r["near_edited"] > 0.4 > r["near_other"]
    got = {r["doc_id"]: r["fingerprint"] for r in add_fingerprint(odd_docs, ranks).collect()}
    assert got[0] == got[1] == "" and got[5] == got[6] != ""
    assert add_fingerprint(empty_docs, ranks).count() == 0


def test_fingerprints_of_texts_that_repeat_every_few_bytes(spark):
    draw = random.Random(12)
    plain = " ".join("".join(draw.choice("abcdefghiklmnoprstu") for _ in range(draw.randrange(2, 9))) for _ in range(3_000))
    ranks = entropy_ranks(spark.createDataFrame([(plain,)], "text string"))
    units = ["Orre ", "a", "xy", "tick tock, ", "0123456789abcdef"]
    texts = [(u * 20_000)[:16_000] for u in units]
    prints = digests(texts, ranks)
    edited = digests([t[:8_000] + plain[:8_000] for t in texts], ranks)
    other = digests([plain], ranks)[0]
    for i, own in enumerate(prints):
        assert likeness(own, edited[i]) > 0.3 and likeness(own, other) < 0.2
        assert all(likeness(own, p) < 0.2 for k, p in enumerate(prints) if k != i)


PAGE = """<html><head><title>T</title><script>var a="</p>";</script></head><body>
<header>Top</header><nav><ul><li><a href=/a>One</a></li><li>Two</li></ul></nav>
<div class="cookie-notice"><p>We use cookies, as everyone does. Do you agree?</p></div>
<div id=content><h1>Head&amp;line</h1><p>First <b>bold</b>&nbsp;words,
  on two lines.<p>Second, a longer one; it has marks.<br>After a break.<ul><li>An item, listed.</li></ul></div>
<aside>Aside</aside><form><p>Your name, please.</p></form>
<section class="comments"><p>A reader wrote this, at length, and with marks. Really!</p></section>
<footer>&copy; us</footer>"""


def test_main_text(spark):
    want = "Head&line\n\nFirst bold words, on two lines.\n\nSecond, a longer one; it has marks. After a break.\n\nAn item, listed."
    assert main_text(PAGE) == want
    pages = spark.createDataFrame([(PAGE, "old"), (None, "old"), ("", ""), ("a < b", ""), ("<p", "")], "html string, main_text string")
    assert [r["main_text"] for r in extract_main_text(pages).collect()] == [want, "", "", "a < b", "<p"]


@pytest.mark.parametrize("names", ["content-sidebar-wrap", "no-sidebar", "post has-comments"])
@pytest.mark.parametrize("tag", ["article", "main", "div"])
def test_main_text_in_wrappers_named_after_other_parts(names, tag):
    article = ["A first paragraph, of some length, with marks.", "A second one; it says more, and then it ends."]
    page = f"""<body><p>Our site</p><div class="{names}"><{tag}><p>{article[0]}</p><p>{article[1]}</p></{tag}>
<div class="sidebar"><p>Other things, which are of no interest here.</p></div>
<section id="comments"><p>A reader wrote this, at length, and with marks. Really!</p></section></div></body>"""
    assert main_text(page) == "\n\n".join(article)
    assert main_text(f'<{tag} class="{names}"><p>{article[0]}</p></{tag}>') == article[0]


def test_urls_are_held_against_the_list_of_their_day(spark):
    day = lambda n: dt.datetime(2025, 1, n)
    history = spark.createDataFrame(
        [("bad.example", day(5), True), ("bad.example", day(10), False), ("bad.example", day(5), True), ("ok.example/ads", day(1), True), ("ok.example/1/2/3/4/5/6/7/8/9/10", day(1), True), (None, day(1), True)],
        "entry string, at timestamp, active boolean",
    )
    asked = [
        ("http://www.bad.example/x", 4, None), ("http://www.bad.example/x", 5, "bad.example"), ("https://sub.bad.example:80?q", 9, "bad.example"),
        ("http://bad.example", 10, None), ("http://ok.example/ads/1", 2, "ok.example/ads"), ("http://ok.example/adsense", 2, None),
        ("http://ok.example/1/2/3/4/5/6/7/8/9/10/11", 2, "ok.example/1/2/3/4/5/6/7/8/9/10"), ("http://ok.example/1/2/3/4/5/6/7/8/9", 2, None),
        ("http://notbad.example", 6, None), ("", 6, None), (None, 6, None), ("http://www.bad.example/x", 5, "bad.example"),
    ]
    captures = spark.createDataFrame([(u, day(n), w) for u, n, w in asked], "url string, fetched_at timestamp, want string")
    got = filter_urls(captures, history).collect()
    assert len(got) == len(asked)
    assert all(r["blocked_by"] == r["want"] and r["blocked"] == (r["want"] is not None) for r in got)
    assert filter_urls(captures.limit(0), history).count() == 0


def test_entries_are_compared_as_urls_are(spark):
    # Hosts are made up for the test.
    now = dt.datetime(2026, 1, 1)
    entries = ["www.bad.example", "ok.example/ads/", "HTTPS://Odd.Example:443/Path", "", "/x"]
    urls = {
        "http://bad.example/x": "bad.example",
        "https://www.bad.example": "bad.example",
        "ok.example/ads/1": "ok.example/ads",
        "ok.example/adsense": None,
        "ok.example/ADS/1": None,
        "odd.example/Path?q": "odd.example/Path",
    }
    history = spark.createDataFrame([(e, now, True) for e in entries], "entry string, at timestamp, active boolean")
    captures = spark.createDataFrame([(u, now) for u in urls], "url string, fetched_at timestamp")
    assert {r["url"]: r["blocked_by"] for r in filter_urls(captures, history).collect()} == urls
