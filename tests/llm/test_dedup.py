"""Exact, near and partial duplicates against brute force on small invented texts."""

from __future__ import annotations

import hashlib
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from evenhand.llm import jobs, order_minhash
from evenhand.llm.common import words_of
from evenhand.llm.exact_dedup import drop_exact_duplicates, mark_exact_duplicates
from evenhand.llm.line_dedup import drop_repeated_lines
from evenhand.llm.order_minhash import aligned_share, connected, drop_near_duplicates, near_duplicates
from evenhand.llm.substring_dedup import remove_repeated_passages
from tests.conftest import assert_same_result, data_dir

SCHEMA = "doc_id long, text string, _hash string, row int"


def words(rng: random.Random, n: int, vocabulary: int = 4000) -> list[str]:
    return [f"w{rng.randrange(vocabulary)}" for _ in range(n)]


@pytest.fixture(scope="module")
def odd_docs(spark):
    """Invented documents: nulls, blanks, repeats, ties, one periodic and one long text, clashing column names."""
    rng = random.Random(5)
    passage, long = words(rng, 80), words(rng, 30_000)
    texts = [None, "", " \t\n", "same  text", "same text", "same\ntext", " ".join(words(rng, 20) + passage + words(rng, 30)),
             " ".join(passage), " ".join(words(rng, 10) + passage[5:70]), "a b c d e " * 60, "x a b c d e " * 3 + "a b c d e " * 40,
             " ".join(long), " ".join(long[:15_000] + ["edit"] + long[15_000:]), "a b c", "one\ntwo\nthree\nfour",
             "zero\none\ntwo\nthree\nend", "one\ntwo\nthree\none\ntwo\nthree"]
    rows = [(k, t, "h", k) for k, t in enumerate(texts)] + [(3, "same  text", "h", 3), (None, "same text", None, None)]
    return spark.createDataFrame(rows, SCHEMA)


def test_exact_duplicates_match_sql(spark):
    assert_same_result(jobs.exact_duplicates(spark, data_dir("sf0.001")), data_dir("sf0.001"), jobs.EXACT_DUPLICATES_SQL)


def test_repeated_passages_match_sql(spark):
    assert_same_result(jobs.repeated_passages(spark, data_dir("sf0.001")), data_dir("sf0.001"), jobs.REPEATED_PASSAGES_SQL)


def test_repeated_lines_match_sql(spark):
    assert_same_result(jobs.repeated_lines(spark, data_dir("sf0.001")), data_dir("sf0.001"), jobs.REPEATED_LINES_SQL)


def test_colliding_hashes_do_not_join_texts(spark):
    docs = spark.createDataFrame([(1, "ab"), (2, "cd"), (3, "ab"), (4, None), (5, "")], "doc_id long, text string")
    found = mark_exact_duplicates(docs, content_hash=lambda t: F.length(t).cast("string"))
    assert {(r.doc_id, r.keep_id, r.group_size) for r in found.collect()} == {
        (1, 1, 2), (2, 2, 1), (3, 1, 2), (4, 4, 2), (5, 4, 2)}


def test_exact_duplicates_of_odd_rows(odd_docs):
    kept = drop_exact_duplicates(odd_docs)
    assert kept.columns == odd_docs.columns
    ids = sorted(r.doc_id for r in kept.collect())
    assert ids == [0, 2, 3, 3, *range(6, 17)]  # a blank text is no empty one; id 3 is stored twice


def test_repeated_passages_match_brute_force(odd_docs):
    texts = {r.doc_id: words_of(r.text) for r in odd_docs.collect() if r.doc_id is not None}
    first: dict[tuple, int] = {}
    for doc_id in sorted(texts):
        for k in range(len(texts[doc_id]) - 49):
            first.setdefault(tuple(texts[doc_id][k:k + 50]), doc_id)
    found = {r.doc_id: r for r in remove_repeated_passages(odd_docs).collect() if r.doc_id is not None}
    for doc_id, own in texts.items():
        gone = {k + j for k in range(len(own) - 49) if first[tuple(own[k:k + 50])] < doc_id for j in range(50)}
        left = b" ".join(w for k, w in enumerate(own) if k not in gone)
        row = found[doc_id]
        assert (row.n_words, row.n_removed) == (len(own), len(gone))
        digest = row.words_sha256 if row.kept_text is None else hashlib.sha256(row.kept_text.encode()).hexdigest()
        assert digest == hashlib.sha256(left).hexdigest()


def test_repeated_lines_of_odd_rows(odd_docs):
    found = {r.row.doc_id: r for r in drop_repeated_lines(odd_docs).collect()}
    assert found[14].kept_text == "one\ntwo\nthree\nfour"
    assert found[15].kept_text == "zero\nend" and found[15].n_removed == 3
    assert found[16].kept_text == "" and found[16].n_removed == 6
    assert found[0].kept_text is None and found[0].n_lines == 0


def test_one_or_two_long_repeated_lines_go(spark):
    one, left, right = " ".join(["word"] * 50), " ".join(["left"] * 30), " ".join(["right"] * 20)
    texts = [f"{one}\n{left}\n{right}", one, f"a\n{left}\n{right}\nb", f"{left}\nc", f"{right}\n{left}"]
    found = drop_repeated_lines(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert {r.row.doc_id: (r.kept_text, r.n_removed) for r in found} == {
        0: (texts[0], 0), 1: ("", 1), 2: ("a\nb", 2), 3: (texts[3], 0), 4: (texts[4], 0)}


def test_alignment_counts_matching_words():
    rng = random.Random(1)
    a = [rng.randrange(50) for _ in range(120)]
    b = a[:30] + [99] + a[30:80] + a[85:]
    table = [[0] * (len(b) + 1) for _ in range(len(a) + 1)]
    for i, x in enumerate(a):
        for j, y in enumerate(b):
            table[i + 1][j + 1] = table[i][j] + 1 if x == y else max(table[i][j + 1], table[i + 1][j])
    a, b = np.array(a), np.array(b)
    assert aligned_share(a, b) == table[-1][-1] / 120
    assert aligned_share(a, a[:50]) == 0
    assert aligned_share(a, a + 1000) == 0 and aligned_share(a[:0], a[:0]) == 1


def test_near_duplicates_find_edited_copies_and_nothing_else(spark):
    rng = random.Random(3)
    passage = words(rng, 60)
    rows, expected = [], {}
    for group in range(40):
        text = words(rng, rng.randrange(60, 300)) + passage * (group % 2)
        first = len(rows)
        for copy in range(1 + group % 4):
            edited = [w if rng.random() > 0.04 * (copy > 0) else "edit" for w in text]
            expected[len(rows)] = first
            rows.append((len(rows), " ".join(edited)))
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert {r.doc_id: r.class_id for r in near_duplicates(docs).collect()} == expected


def test_near_duplicates_are_found_up_to_the_least_similarity(spark):
    rng = random.Random(8)
    rows, shares = [], (0.1, 0.15, 0.2)
    for k in range(300):
        text = words(rng, 400)
        edited = text.copy()
        for at in rng.sample(range(400), int(400 * shares[k % 3])):
            edited[at] = f"edit{rng.randrange(10**9)}"
        rows += [(2 * k, " ".join(text)), (2 * k + 1, " ".join(edited))]
    found = near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).where("doc_id % 2 = 1").collect()
    for k, share in enumerate(shares):
        pairs = [r.class_id == r.doc_id - 1 for r in found if r.doc_id // 2 % 3 == k]
        assert len(pairs) == 100 and sum(pairs) >= 98, share


def test_rows_linked_to_a_leader_still_link_others(spark):
    rng = random.Random(9)
    rows = []
    for group in range(20):
        text = words(rng, 100)
        # Each version has 16 other words in a place of its own: 0.84 aligned with the text, 0.68 with each other.
        versions = [text[:at] + [f"edit{rng.randrange(10**9)}" for _ in range(16)] + text[at + 16:] for at in (0, 16, 32, 48, 72)]
        rows += [(6 * group + k, " ".join(t)) for k, t in enumerate([*versions[:4], text, versions[4]])]
    found = near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.doc_id: r.class_id for r in found} == {k: k // 6 * 6 for k in range(120)}


@pytest.mark.parametrize("texts", [20, 400])
def test_a_common_passage_takes_no_more_turns(spark, monkeypatch, texts):
    """Sixty of a hundred words are the same in all texts; every tenth text has a near copy."""
    rng = random.Random(11)
    passage, rows, expected = words(rng, 60), [], {}
    for k in range(texts):
        own = [f"own{rng.randrange(10**9)}" for _ in range(40)]
        expected[len(rows)] = len(rows)
        rows.append((len(rows), " ".join(passage + own)))
        if k % 10 == 0:
            expected[len(rows)] = len(rows) - 1
            rows.append((len(rows), " ".join(passage + own[:30] + ["edit"] + own[31:])))
    turns = []
    monkeypatch.setattr(order_minhash, "connected", lambda links: turns.append(1) or connected(links))
    found = near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"))
    assert {r.doc_id: r.class_id for r in found.collect()} == expected
    assert len(turns) <= 4


def test_texts_with_a_common_passage_lose_no_link(spark, monkeypatch):
    """72 of 100 words are the same in all texts. Every tenth text has a partner with ten more of them, no two side by side."""
    monkeypatch.setattr(order_minhash, "GROUP_BLOCK", 40)
    rng = random.Random(12)
    passage, rows, expected = words(rng, 72), [], {}
    for k in range(150):
        own = [f"own{rng.randrange(10**9)}" for _ in range(28)]
        expected[len(rows)] = len(rows)
        rows.append((len(rows), " ".join(passage + own)))
        if k % 10 == 5:
            expected[len(rows)] = len(rows) - 1
            rows.append((len(rows), " ".join(passage + [w if at % 3 == 0 else f"own{rng.randrange(10**9)}" for at, w in enumerate(own)])))
    found = near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.doc_id: r.class_id for r in found} == expected


def test_near_duplicates_of_odd_rows(odd_docs):
    kept = drop_near_duplicates(odd_docs)
    assert kept.columns == odd_docs.columns
    ids = [r.doc_id for r in kept.collect()]
    assert 12 not in ids and {0, 3, 6, 11, None} <= set(ids)


def test_connected_chains(spark):
    links = [(k, k + 1) for k in range(30)] + [(50, 40), (45, 50)]
    found = connected(spark.createDataFrame(links, "a long, b long")).collect()
    assert {r["id"]: r["class"] for r in found} == {**dict.fromkeys(range(31), 0), 40: 40, 45: 40, 50: 40}


@pytest.mark.parametrize("job", [mark_exact_duplicates, drop_exact_duplicates, remove_repeated_passages,
                                 drop_repeated_lines, near_duplicates, drop_near_duplicates])
def test_empty_tables(spark, job):
    assert job(spark.createDataFrame([], SCHEMA)).count() == 0
