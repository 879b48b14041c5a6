"""Pages, embeddings and conversations: round trips, brute force and held-out accuracy."""

import hashlib
import math
import random

import numpy as np
from pyspark.sql import functions as F

from drivesense.llm import chat, main_text, vector_search, warc
from drivesense.llm.html_blocks import page_blocks
from drivesense.llm.labelled_pages import compose_pages


def test_main_text_of_held_out_pages():
    model = main_text.default_model()
    pages = compose_pages(200, seed=77)
    exact = sum(main_text.main_text(html, model) == "\n\n".join(main) for html, main in pages)
    assert exact >= 190


def test_blocks_of_broken_markup():
    html = '<title>no</title><p>a &amp; b<br>c<p>d\xa0 <b>e</b><!-- <p>x --><script>"<p>y</p>"</script><div>f</span></div>g <i "h>'
    assert [b.text for b in page_blocks(html)][:3] == ["a & b c", "d e", "f"]
    formula = "<p>so <math><mi>x</mi><mo>=</mo><mn>2</mn><annotation>x=2</annotation></math> holds</p>"
    icons = '<p>one <svg/> two</p><p>three <svg width="1" /> four</p><p>five <svg width=1/>icon</svg> six</p>'
    assert [b.text for b in page_blocks(formula + icons)] == ["so x=2 holds", "one two", "three four", "five six"]
    assert page_blocks("") == [] and page_blocks("<div>" * 5000 + "deep")[0].text == "deep"


def test_main_text_column(spark):
    page = "<nav><a href=/>Home</a></nav><article><h1>Title</h1><p>Some text.</p><div class=comments><p>I agree.</p></div></article>"
    rows = spark.createDataFrame([(1, page, "old"), (2, None, "old"), (3, "", "old")], "page_id int, html string, TEXT string")
    assert [r.text_ for r in main_text.extract_main_text(rows).orderBy("page_id").collect()] == ["Title\n\nSome text.", "", ""]


def test_archives_give_all_payloads_back(spark, scratch):
    long_page, traps = "é<p>x</p>" * 30_000, "WARC/1.1\r\nContent-Length: 5\r\n\r\n0\r\n\r\n" * 40
    pages = [(1, "u", long_page), (2, "u", long_page), (3, None, None), (4, "a b\r\nc", traps), (5, "u", "short"), (6, "u", "short"), (6, "u", "short"), (7, "u", long_page)]
    frame = spark.createDataFrame(pages, "page_id long, url string, html string")
    warc.write_archives(frame, f"{scratch}/warc")
    records = warc.read_archives(spark, f"{scratch}/warc").collect()
    assert not [r.problem for r in records if r.problem]
    whole = sorted((r.page_id, bytes(r.payload)) for r in records if r.record_type == "response")
    assert whole == sorted((k, (html or "").encode()) for k, _, html in pages if k not in (1, 2))
    assert sorted((r.page_id, r.refers_to) for r in records if r.record_type == "revisit") == [(1, 7), (2, 7)]
    report = {r.page_id: r for r in warc.archive_report(frame).collect()}
    assert report[1].payload_digest == hashlib.sha1(long_page.encode()).hexdigest() and report[1].payload_bytes == len(long_page.encode())


def test_broken_archives_say_why():
    # Deliberately corrupted records.
    assert warc.http_payload(b"HTTP/1.1 200 OK\r\nTransfer-Encoding: chunked\r\n\r\n5\r\nabc\r\n0\r\n\r\n")[0] is None
    assert warc.http_payload(b"HTTP/1.1 200 OK\r\nTransfer-Encoding: chunked\r\n\r\n3\r\nabc\r\n") == (None, "the last chunk is missing")
    assert warc.http_payload(b"HTTP/1.1 200 OK\r\n\r\nabc") == (b"abc", None)


def test_vector_search_recall_and_odd_vectors(spark):
    random_ = np.random.default_rng(6)
    vectors = random_.normal(size=(3000, 16)) + 3 * random_.normal(size=(12, 16))[random_.integers(0, 12, 3000)]
    vectors[1000:2000] = vectors[1000]
    odd = [(3000, None), (3001, []), (3002, [0.0] * 16), (3003, [math.nan] * 16), (3004, [None] + [1.0] * 15), (3005, [math.inf] * 16), (3006, [1.0]), (None, [1.0] * 16)]
    rows = [(k, v.tolist()) for k, v in enumerate(vectors)]
    frame = spark.createDataFrame([*rows, *rows[:20], *odd], "vec_id long, embedding array<double>")
    got = vector_search.nearest_vectors(frame, F.col("vec_id") % 50 == 0).collect()
    found = {}
    for r in sorted(got, key=lambda r: (r.query_id, r.rank)):
        found.setdefault(r.query_id, []).append(r.vec_id)
        assert abs(r.score - vectors[r.query_id] @ vectors[r.vec_id]) < 1e-9
    assert sorted(found) == list(range(0, 3000, 50)) and all(len(x) == 20 for x in found.values())
    hits = 0
    for query, ids in found.items():
        scores = np.round(vectors @ vectors[query], 9)
        scores[query] = -np.inf
        hits += len(set(np.lexsort([np.arange(3000), -scores])[:20].tolist()) & set(ids))
    assert hits >= 0.9 * 20 * len(found)
    assert vector_search.nearest_vectors(frame.limit(0), F.lit(True)).count() == 0


def test_conversations_read_back_unchanged(spark):
    dice = random.Random(8)
    # Made-up turns full of control strings and escapes.
    bits = [*chat.CONTROL_STRINGS, "<\\|im_end|>", "[\\\\INST]", "<", "|", "\\", "$1", "\n", "ok ", "é𝄞"]
    text = lambda: "".join(dice.choices(bits, k=dice.randint(0, 8)))
    rows = [(c, t, dice.choice(["user", "assistant", "<|im_sep|>", "system"]), text()) for c in range(60) for t in range(dice.randint(1, 6))]
    turns = spark.createDataFrame([*rows, (99, 1, None, None), (99, None, "assistant", "first")], "conv_id int, turn int, role string, text string")
    got = chat.format_conversations(turns).withColumn("turns", chat.read_conversation(F.col("formatted"))).collect()
    expected = {c: [(r, t) for k, _, r, t in sorted(rows, key=lambda x: x[:2]) if k == c] for c in range(60)}
    expected[99] = [("assistant", "first"), ("", "")]
    assert {r.conv_id: [tuple(t) for t in r.turns] for r in got} == expected
    for row in chat.conversation_digests(turns).collect():
        learned = "".join(t for r, t in expected[row.conv_id] if r == "assistant")
        assert (row.loss_chars, row.loss_sha256) == (len(learned), hashlib.sha256(learned.encode()).hexdigest())
    assert chat.format_conversations(turns.limit(0)).count() == 0
