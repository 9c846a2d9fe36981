"""Whitening, vector codes and token files against plain NumPy and the tokenizer itself, on invented rows."""

from __future__ import annotations

import os

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from evenhand.llm.jobs import tokenizer_file
from evenhand.llm.spectrum_slicing import count_above, leading_eigenpairs, tridiagonal
from evenhand.llm.token_files import read_token_files, write_token_files
from evenhand.llm.vector_codes import compress_vectors, nearest, squared_distances
from evenhand.llm.vectors import whole_vectors
from evenhand.llm.whitening import apply_whitening, distinct_vectors, fit_whitening, identity_error

SCHEMA = "vec_id long, x array<double>, row string"


def vectors(rows: int, size: int, seed: int = 5) -> np.ndarray:
    rng = np.random.default_rng(seed)
    return rng.standard_normal((rows, size)) @ np.diag(np.linspace(0.1, 2, size)) + 3


@pytest.fixture(scope="module")
def odd_vectors(spark):
    """A vector that half of all rows hold, and rows that cannot be used."""
    given = vectors(300, 8)
    given[150:] = given[0]
    rows = [(k, v.tolist(), "name of an own column") for k, v in enumerate(given)]
    rows += [(900, None, None), (901, [float("nan")] * 8, None), (902, [1.0] * 7 + [None], None), (903, [float("-inf")] * 8, None)]
    return given, spark.createDataFrame(rows, SCHEMA).repartition(7)


@pytest.mark.parametrize("matrix", [np.diag([3.0, 3, 3, 2, 0, 0]), np.ones((5, 5)), np.zeros((4, 4)), np.cov(vectors(90, 40).T),
                                    np.eye(12), np.array([[2.0]])])
def test_slices_of_the_spectrum_match(matrix):
    values, components = leading_eigenpairs(matrix, 10)
    expected = np.linalg.eigvalsh(matrix)[::-1]
    assert len(values) == min(10, (expected > 1e-9).sum())
    assert values == pytest.approx(expected[:len(values)])
    assert np.abs(components.T @ components - np.eye(len(values))).max(initial=0) < 1e-12
    assert np.abs(matrix @ components - components * values).max(initial=0) < 1e-12 * max(1, expected[0])


def test_inertia_counts():
    matrix = np.cov(vectors(50, 9).T)
    shifts = np.linspace(-1, 6, 40)
    assert count_above(*tridiagonal(matrix), shifts).tolist() == [(np.linalg.eigvalsh(matrix) > s).sum() for s in shifts]


def test_whitening_matches_numpy(odd_vectors):
    given, rows = odd_vectors
    x = np.floor(64 * given).astype(int) + 10
    once = np.unique(x, axis=0)
    whole = whole_vectors(rows, "x", 64, 10)
    distinct = distinct_vectors(whole)
    model = fit_whitening(distinct, 5)
    assert (model.n, model.sums.tolist()) == (len(once), once.sum(axis=0).tolist())
    values = np.linalg.eigvalsh(np.cov(once.T, ddof=0))[::-1]
    assert model.values == pytest.approx(values[:5], rel=1e-12) and model.explained == pytest.approx(values[:5] / values.sum())
    assert identity_error(distinct, model) < 1e-9
    found = {r.row.vec_id: r for r in apply_whitening(whole, model).collect()}
    assert sorted(found) == list(range(300))
    white = np.array([found[k].whitened for k in range(300)])
    assert white == pytest.approx((x - once.mean(axis=0)) @ model.components / np.sqrt(values[:5]), abs=1e-9)
    assert [found[k].deviation for k in range(300)] == ((len(once) * x - once.sum(axis=0)) ** 2).sum(axis=1).tolist()


@pytest.mark.parametrize("count", [0, 1, 2])
def test_few_vectors_have_few_components(spark, count):
    rows = spark.createDataFrame([(k, [float(k), 1.0], "") for k in range(count)] * 2, SCHEMA)
    whole = whole_vectors(rows, "x", 64)
    model = fit_whitening(distinct_vectors(whole))
    assert len(model.values) == max(0, count - 1)
    assert apply_whitening(whole, model).count() == 2 * count


def plain_codes(x: np.ndarray, parts: int, entries: int, rounds: int) -> tuple[np.ndarray, np.ndarray]:
    cut = x.reshape(len(x), parts, -1)
    books = cut[:entries].transpose(1, 0, 2).copy()
    for turn in range(rounds + 1):
        codes = np.stack([((cut[:, k, None] - books[k]) ** 2).sum(axis=-1).argmin(axis=1) for k in range(parts)], axis=1)
        for k in range(parts if turn < rounds else 0):
            for j in np.unique(codes[:, k]):
                books[k, j] = np.floor(cut[codes[:, k] == j, k].mean(axis=0) + 1e-9)
    return codes, books


@pytest.mark.parametrize("steps", [1, 40])  # with whole steps many distances are equal
def test_codes_match_plain_rounds(odd_vectors, steps):
    given, rows = odd_vectors
    codes, books = plain_codes(np.floor(steps * given).astype(int), 4, 20, 4)
    coded, codebooks = compress_vectors(whole_vectors(rows, "x", steps), "vec_id", entries=20)
    found = {r.row.vec_id: r for r in coded.collect()}
    assert (codebooks == books).all()
    assert [found[k].codes for k in range(300)] == codes.tolist()


def test_bounds_spare_only_points_that_stay():
    rng = np.random.default_rng(3)
    points = rng.integers(-50, 50, (500, 3))
    history, state = [rng.integers(-50, 50, (12, 3))], (np.zeros(500, int), np.full(500, -1.0), np.full(500, -1))
    for turn in range(6):
        error = nearest(points, history, *state)
        far = squared_distances(points, history[-1])
        assert (state[0] == far.argmin(axis=1)).all() and (error == far.min(axis=1)).all()
        assert not turn or (state[2] < turn).any()
        history.append(history[-1] + rng.integers(-1, 2, (12, 3)))


def test_codes_of_few_and_no_vectors(spark):
    rows = spark.createDataFrame([(None, [1.0] * 4, ""), (3, [2.0] * 4, "")], SCHEMA)
    coded, books = compress_vectors(whole_vectors(rows, "x", 1), "vec_id")
    assert {r.row.vec_id: (r.codes, r.error) for r in coded.collect()} == {3: ([0] * 4, 0), None: ([1] * 4, 0)}
    assert books.shape == (4, 2, 1)
    assert compress_vectors(whole_vectors(rows.limit(0), "x", 1), "vec_id")[0].count() == 0


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_token_files_give_back_every_id(spark, name):
    texts = ["two words", None, "", "It's 7 <|endoftext|>\tÉ\x0b", "long text " * 9000, "two words"]
    docs = spark.createDataFrame([(7 * (k % 5), t, k) for k, t in enumerate(texts)] + [(None, "last", 0)], "doc_id long, text string, ids int")
    folder = write_token_files(docs.repartition(3), tokenizer_file(name))
    found = sorted(read_token_files(spark, folder).collect(), key=lambda r: r.start)
    assert [r["id"] for r in found] == [0, 0, 7, 14, 21, 28, None]
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], name))
    at = 0
    for row, text in zip(found, [texts[0], texts[5], "", "", texts[3], texts[4], "last"], strict=True):
        ids = [*tokenizer.encode(text, add_special_tokens=False).ids, 1]
        assert (row.start, row.n_tokens, np.frombuffer(row.ids, "<u4").tolist()) == (at, len(ids), ids)
        at += len(ids)
    some = read_token_files(spark, folder, only=[21, 5]).collect()
    assert [(r["id"], r.start) for r in some] == [(21, found[4].start)]


def test_token_files_of_no_documents(spark):
    docs = spark.range(0).select(F.col("id").alias("doc_id"), F.lit("").alias("text"))
    assert read_token_files(spark, write_token_files(docs, tokenizer_file())).count() == 0
