"""Rows at the edge of a rule: equal rates, missing strata, very large counts, white space, trailing newlines."""

from __future__ import annotations

from pyspark.sql import functions as F

from evenhand.functions.strings import is_decimal_string, is_int_string, norm_text
from evenhand.operators.encode import level_table
from evenhand.operators.fairness import privileged_groups
from evenhand.operators.split import stratified_split, stratum_quotas


def test_equal_rates_are_never_privileged(spark):
    rows = [("tenth", str(k), 0.1) for k in range(6)] + [("seventh", str(k), 0.7) for k in range(3)] + [
        ("mixed", "low", 0.5), ("mixed", "high", 0.5001)]
    found = privileged_groups(spark.createDataFrame(rows, "attribute string, group_value string, selection_rate double"))
    assert [(r.attribute, r.group_value) for r in found.where("privileged").collect()] == [("mixed", "high")]


def test_rows_without_a_group_reach_the_test_set(spark):
    df = spark.range(100).select("id", F.lit(1).alias("label"), F.when(F.col("id") >= 20, F.lit("a")).alias("g"))
    test = stratified_split(df, "id", "label", "g").where("split = 'test'")
    assert {r.g: r["count"] for r in test.groupBy("g").count().collect()} == {"a": 16, None: 4}


def test_quotas_of_more_rows_than_a_product_of_longs_holds(spark):
    counts = spark.createDataFrame([("a", 30_000_000_001), ("b", 9_999_999_999)], "g string, n_s long")

    class Counted:
        """Stands for a table with these row counts."""

        def groupBy(self, *_):
            return self

        def agg(self, *_):
            return counts

    assert {r.g: r.quota for r in stratum_quotas(Counted(), ["g"], 0.2).collect()} == {"a": 6_000_000_000, "b": 2_000_000_000}


def test_number_strings_end_where_the_text_ends(spark):
    row = spark.createDataFrame([("5\n", "5.5\n", "5")], "a string, b string, c string").select(
        is_int_string("a"), is_decimal_string("b"), is_int_string("c")).first()
    assert tuple(row) == (False, False, True)


def test_all_white_space_around_text_goes(spark):
    assert spark.createDataFrame([("\tYes \r\n",)], "a string").select(norm_text("a")).first()[0] == "yes"


def test_an_empty_level_can_be_kept(spark):
    df = spark.createDataFrame([("",), ("x",), (None,)], "c string")
    def levels(**how):
        table = level_table(df, ["c"], drop_binary_first=False, **how)
        return [r.level for r in table.orderBy("level").collect()]

    assert levels() == ["x"] and levels(keep_empty=True) == ["", "x"]
