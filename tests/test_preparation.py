"""Inferred preparations, their saved copies, and scoring with them, on invented rows."""

from __future__ import annotations

import tempfile

import pytest
from pyspark.sql import functions as F

from evenhand.operators.preparation import Preparation, fit_preparation
from evenhand.plans import scoring
from evenhand.sources.credit_lines import parse_credit_lines, valid_credit_records
from evenhand.sources.tables import read_table

from .conftest import data_dir

SCHEMA = "id long, sex string, amount double, month string, plan string, grade int, code string, gone string, note string"


@pytest.fixture(scope="module")
def fitted(spark):
    """Forty rows: amounts 0 to 39, one of them missing; notes are all different, `gone` is mostly null."""
    rows = [(k, "f" if k % 4 else "m", None if k == 5 else float(k), ("jan", "mar")[k % 2], ("a", "b", "c")[k % 3], k % 5, f"A{k % 2}",
             "x" if k == 1 else None, f"note {k}") for k in range(40)]
    rows.append((99, None, 1e9, "feb", "d", 7, "A9", None, "no group"))
    months = {"month": ("jan", "feb", "mar")}
    return fit_preparation(spark.createDataFrame(rows, SCHEMA), "id", "sex", orders=months, prefixes={"code": "A"}, max_null_pct=10)


def features(spark, preparation, *rows):
    found = {}
    for r in preparation.long(preparation.usable(spark.createDataFrame(rows, SCHEMA))).collect():
        found.setdefault(r["id"], {})[r["feature"]] = r["value"]
    return found


def test_roles_levels_fills_and_bounds(spark, fitted):
    found = features(spark, fitted, (1, "m", 78.0, "mar", "b", 3, "A1", "x", "n"), (2, "f", None, "dec", "new", None, None, None, None),
                     (3, "new", None, None, None, 2, "A7", None, None), (4, None, 1.0, "jan", "a", 1, "A1", None, None))
    women = [k for k in range(40) if k % 4 and k != 5]
    assert found == {
        1: {"sex_m": 1, "amount": 2, "amount_imp": 0, "month": 2, "plan_a": 0, "plan_b": 1, "plan_c": 0, "grade": 3, "code": 1},
        # Gaps take the women's mean and most frequent values; an unknown month is -1, an unknown plan nothing.
        2: {"sex_m": 0, "amount": pytest.approx(sum(women) / len(women) / 39), "amount_imp": 1, "month": -1, "plan_a": 0, "plan_b": 0,
            "plan_c": 0, "grade": 0, "code": 1},
        # An unknown group takes those of all rows.
        3: {"sex_m": 0, "amount": pytest.approx((780 - 5) / 39 / 39), "amount_imp": 1, "month": 0, "plan_a": 1, "plan_b": 0, "plan_c": 0,
            "grade": 2, "code": 7}}


def test_a_saved_preparation_is_the_same(spark, fitted):
    path = tempfile.mkdtemp() + "/preparation"
    fitted.save(spark, path)
    row = (2, "f", None, "feb", "c", None, "A1", None, None)
    assert features(spark, Preparation.load(spark, path), row) == features(spark, fitted, row)


def test_codes_that_are_no_numbers_stay_text_or_fail(spark):
    rows = spark.createDataFrame([(k, "f", None, None, None, None, ("A1", "B2")[k % 2], None, None) for k in range(8)], SCHEMA).select("id", "sex", "code")
    kept = fit_preparation(rows, "id", "sex", prefixes={"code": "A"})
    assert [name for name, _ in kept.features()] == ["sex_f", "code_B2"]
    with pytest.raises(ValueError, match="code"):
        fit_preparation(rows, "id", "sex", prefixes={"code": "A"}, unparsed="fail")


def test_scores_depend_on_the_attributes_alone(spark):
    base, path = data_dir("sf0.001"), tempfile.mkdtemp() + "/scorer"
    scoring.save_credit_scorer(spark, read_table(spark, base, "loan_applications"), path)
    line = "A11 6 A34 A43 1169 A65 A75 4 A93 A101 4 A121 67 A143 A152 2 A173 1 A192 A201 1"
    lines = [line, line.lower().replace(" ", " \t") + " ", line[:-1] + "2", line.replace("A43", "A48"), "# comment"]
    given = spark.createDataFrame([(k, f"batch {k % 2}", k, text) for k, text in enumerate(lines)],
                                  "line_id long, batch_name string, line_no int, line string")

    def scores(rows):
        return {r["line_id"]: r["score"] for r in scoring.score_records(spark, valid_credit_records(parse_credit_lines(rows)), path, "line_id").collect()}

    together = scores(given)
    assert sorted(together) == [0, 1, 2, 3] and together[0] == together[1] == together[2]
    assert scores(given.where(F.col("batch_name") == "batch 1")) == {k: together[k] for k in (1, 3)}
    assert all(0 <= s <= 1 for s in together.values())
