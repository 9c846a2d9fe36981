"""Refits of logged searches cover every run, not only one."""

from __future__ import annotations

from pyspark.sql import functions as F

from evenhand.operators import encode as enc


def test_dummy_map_keeps_more_than_ten_thousand_levels(spark):
    df = spark.range(10_500).select("id", F.concat(F.lit("v"), "id").alias("kind"))
    levels = enc.level_table(df, ["kind"], drop_binary_first=False)
    row = enc.with_dummy_map(df.where("id = 77"), levels, ["kind"]).select(
        F.size("features").alias("n"), F.col("features")["kind_v77"].alias("own"),
        F.aggregate(F.map_values("features"), F.lit(0), lambda a, b: a + b).alias("ones")).first()
    assert tuple(row) == (10_500, 1, 1)
