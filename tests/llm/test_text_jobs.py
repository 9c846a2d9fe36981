"""Mixing, quality, fingerprints, URLs, packing and page text on small invented rows."""

from __future__ import annotations

import os
import random
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from evenhand.llm import jobs
from evenhand.llm.host_reputation import judge_urls
from evenhand.llm.page_difference import extract_main_text, main_text, page_lines
from evenhand.llm.quality_gam import score_quality, train_quality_model
from evenhand.llm.rare_feature_digest import WINDOW, digests, fingerprints, likeness, window_entropy
from evenhand.llm.retrieval_packing import pack_documents
from evenhand.llm.source_mix import emit_copies, mix_sources

SCHEMA = "doc_id long, text string, source string, size int"
ODD = [(1, None, "a", 1), (2, "", None, 2), (3, "x  y " * 5000, "a", 3), (3, "x  y " * 5000, "a", 3), (None, "é <|endoftext|> b", None, None),
       (5, "one two", "b", 5)]


def test_targets_share_the_excess_by_weight(spark):
    rows = [(k, "w " * n, s, 0) for k, (s, n) in enumerate([("a", 600), ("b", 10), ("c", 290), (None, 100)])]
    found = {r.row.source: (r.target, r.source_size, r.copies) for r in mix_sources(spark.createDataFrame(rows, SCHEMA)).collect()}
    # b stops at 30; the other 970 are shared 1 : 3 : 1.
    assert {s: round(t, 6) for s, (t, _, _) in found.items()} == {"a": 194, "b": 30, "c": 582, None: 194}
    assert found["b"][2] == 3 and found["c"][2] in (2, 3) and found["a"][2] in (0, 1)


def test_small_sources_come_near_their_targets(spark):
    rng = random.Random(5)
    rows = [(k, "w " * rng.randrange(1, 400), "abcdef"[k % 6], 0) for k in range(120)]
    taken, target = defaultdict(int), {}
    for r in mix_sources(spark.createDataFrame(rows, SCHEMA)).collect():
        assert r.copies in (int(r.rate), int(r.rate) + 1) and r.copies <= 3
        taken[r.row.source] += r.size * r.copies
        target[r.row.source] = r.target
    assert all(abs(taken[s] - t) < 0.05 * t for s, t in target.items())


def test_odd_rows_and_clashing_names_are_mixed(spark):
    docs = spark.createDataFrame(ODD, SCHEMA)
    assert emit_copies(mix_sources(docs)).columns == docs.columns
    assert mix_sources(docs.limit(0)).count() == 0


def test_quality_is_learned_and_held_out_rows_are_right(spark):
    rng = random.Random(2)
    rows = [(k, " ".join(rng.choice(("word", "text", "more")) + "!!!" * (k % 2) for _ in range(30)), "s", 0) for k in range(400)]
    docs = spark.createDataFrame(rows, SCHEMA)
    labels = docs.where("doc_id < 300").select("doc_id", (1 - F.col("doc_id") % 2).alias("quality"))
    scored = score_quality(docs, train_quality_model(docs, labels)).where("row.doc_id >= 300").collect()
    assert all((r.score >= 0.5) == (r.row.doc_id % 2 == 0) for r in scored)
    untrained = train_quality_model(docs, labels.limit(0))
    assert {r.score for r in score_quality(spark.createDataFrame(ODD, SCHEMA), untrained).collect()} == {0.5}


def test_entropy_and_likeness():
    data = np.frombuffer(random.Random(4).randbytes(3000), np.uint8) % 40
    found = window_entropy(data)
    for k in (0, 1, 700, len(data) - WINDOW):
        share = np.bincount(data[k:k + WINDOW]) / WINDOW
        share = share[share > 0]
        assert found[k] == pytest.approx(-WINDOW * (share * np.log2(share)).sum(), abs=0.05)
    rng = random.Random(6)
    a, b = (" ".join(str(rng.random()) for _ in range(200)).encode() for _ in range(2))
    own, again, edited, other, empty = digests([a, a, a[:3000] + b[:900], b, b""])
    assert own == again and empty == b"" and likeness(own, empty) == 0
    assert likeness(own, edited) > 0.6 > 0.3 > likeness(own, other)


def test_equal_texts_have_equal_fingerprints_anywhere():
    rng = random.Random(12)
    texts = [" ".join(f"{rng.random():.{rng.randrange(1, 9)}f}" for _ in range(rng.randrange(5, 400))).encode() for _ in range(300)]
    shuffled = rng.sample(range(300), 300)
    together = digests(texts + [texts[k] for k in shuffled])
    assert together[300:] == [together[k] for k in shuffled]
    assert digests(texts[7:9]) == together[7:9]


def test_urls_follow_rules_then_reputation(spark):
    urls = ["http://A.example.net/en/1", "https://x.net/", "http://de.example.com/de/?q", "http://bad.org/x", "http://bad.org/fr/", None, "none"]
    outcomes = spark.createDataFrame([("bad.org", 0)] * 60 + [("good.org", 1)] * 60 + [(None, 1), ("x", None)], "host string, good int")
    judged = judge_urls(spark.createDataFrame([(u,) for u in urls], "url string"), outcomes, jobs.SITE_RULES).collect()
    assert {r.row.url: (r.rule, r.verdict) for r in judged} == dict(zip(urls, [
        ("example.net/en/", "allow"), ("net/", "block"), ("example.com/de/", "block"), (None, "block"), ("org/fr/", "allow"),
        (None, "allow"), (None, "allow")], strict=True))


def test_one_bad_page_blocks_no_host(spark):
    rows = [(f"h{k}.org", int(k % 10 < 7)) for k in range(20) for _ in range(30)] + [("thin.org", 0)]
    judged = judge_urls(spark.createDataFrame([("http://thin.org/",), ("http://h8.org/",)], "url string"),
                        spark.createDataFrame(rows, "host string, good int")).collect()
    assert {r.host: r.verdict for r in judged} == {"thin.org": "allow", "h8.org": "block"}
    assert next(r.upper for r in judged if r.host == "thin.org") > 0.7


def test_pieces_restore_every_document(spark):
    folder = os.environ["TOKENIZER_DIR"]
    tokenizer = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    texts = {k: t for k, (_, t, _, _) in enumerate([*ODD, (0, "a  b\n\n c 's\t d", "", 0)])}
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    pieces, sequences = defaultdict(bytes), defaultdict(int)
    for r in sorted(pack_documents(docs, jobs.tokenizer_file()).collect(), key=lambda r: (r.doc_id, r.start)):
        assert len(pieces[r.doc_id]) == 4 * r.start
        pieces[r.doc_id] += r.ids
        sequences[r.sequence_id] += r.length
    for k, text in texts.items():
        assert np.frombuffer(pieces[k], "<u4").tolist() == [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
    assert all(n == 1024 or n & (n - 1) == 0 for n in sequences.values())


def test_pages_lose_their_frame(spark):
    page = "<nav>Home</nav><div>Site name</div><div class='x'><p>{}<p>A &amp; B  <b>c</b></div><div class='ad'>Buy {}</div><script>'</p>'</script>"
    rows = [(1, "http://h/a/1", page.format("first", 1)), (2, "http://h/a/2", page.format("second", 2).replace("A &amp;", "D")),
            (3, None, None), (4, "http://h/b", "<article><h1>T</h1>x<aside>no</aside></article>Site name")]
    found = {r.page_id: r.text for r in extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert found == {1: "first\nA & B c", 2: "second\nD B c", 3: "", 4: "T\nx"}


@pytest.mark.parametrize("name", ["content no-sidebar", "has-sidebar", "long-form", "page-widget"])
def test_names_around_the_article_are_no_frame(name):
    article = "<article>The text of the page<div class='ad-box'>Buy</div></article>"
    assert main_text(page_lines(f'<div class="{name}">{article}<div id="sidebar-left">Links</div></div>'), None) == "The text of the page"
    assert main_text(page_lines(f"<div class='{name}'><p>The text of the page</p></div><p>End"), None) == "The text of the page\nEnd"


def test_related_teasers_stay_framed():
    page = "<div><p>The long text of the page</div><div class='related-posts'><article>Teaser</article></div>"
    assert main_text(page_lines(page), None) == "The long text of the page"


def test_any_column_names_are_kept(spark):
    docs = spark.createDataFrame([(1, "some text", "a", 0.5), (1, "some text", "a", 0.5)], "doc_id long, text string, `a.b` string, score double")
    untrained = train_quality_model(docs, docs.select("doc_id", F.lit(None).cast("int").alias("quality")))
    kept = score_quality(docs, untrained).where("score >= 0.5").select("row.*")
    assert kept.columns == docs.columns and kept.collect() == docs.collect()
    pages = spark.createDataFrame([(1, "http://h/a", "<p>new", "old", "x")], "page_id long, url string, html string, text string, `a.b` string")
    found = extract_main_text(pages)
    assert found.columns == ["page_id", "url", "a.b", "text"] and found.first()["text"] == "new"


def test_empty_tables_give_empty_results(spark):
    docs = spark.createDataFrame([], SCHEMA)
    pages = spark.createDataFrame([], "page_id long, url string, html string")
    outcomes = spark.createDataFrame([], "host string, good int")
    untrained = train_quality_model(docs, spark.createDataFrame([], "doc_id long, quality int"))
    for result in (score_quality(docs, untrained), fingerprints(docs, "doc_id", ["text"]), extract_main_text(pages),
                   judge_urls(pages, outcomes, jobs.SITE_RULES), pack_documents(docs, jobs.tokenizer_file())):
        assert result.count() == 0
