"""Exact duplicates: equal 128-bit content hash, then equal bytes; the smallest id stays."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from evenhand.llm.common import normal_text


def mark_exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                          carry: Sequence[str] = (),
                          content_hash: Callable[[Column], Column] = F.md5) -> DataFrame:
    """Per row of ``docs``: the ``carry`` columns, the id, ``keep_id``, ``group_size``, ``kept``, ``text_sha256``.

    Texts are equal when they are identical after each run of white space became one blank; a null text
    counts as empty. Rows are grouped by ``content_hash`` and, inside a hash group, by the text's bytes, so
    two texts whose hashes collide stay apart. Partial aggregation folds the copies that one task reads, so
    a text held by a third of all rows is no hot key. Only groups of two or more are joined back, on narrow
    rows.

    A null id never represents a group that also has other ids; in a group of null ids alone every row
    stays. Rows that repeat both id and text are one document and share its verdict. An empty table gives
    an empty result.
    """
    text = normal_text(F.col(text_col))
    rows = docs.select(*[F.struct(*[F.col(c) for c in carry]).alias("_carry")] if carry else [],
                       F.col(id_col).alias("_id"), text.alias("_text"))
    keyed = rows.withColumns({"_hash": content_hash(F.col("_text")), "_sha": F.sha2("_text", 256)})
    copies = (keyed.groupBy("_hash", "_text")
              .agg(F.min("_id").alias("_keep"), F.count(F.lit(1)).alias("_size"))
              .where("_size > 1")
              .select("_hash", F.sha2("_text", 256).alias("_sha"), "_keep", "_size"))
    joined = keyed.drop("_text").join(copies, ["_hash", "_sha"], "left")
    alone = F.col("_size").isNull()
    keep = F.when(alone, F.col("_id")).otherwise(F.col("_keep"))
    return joined.select(
        *([F.col("_carry")[c].alias(c) for c in carry if c != id_col]),
        F.col("_id").alias(id_col), keep.alias("keep_id"), F.coalesce("_size", F.lit(1)).alias("group_size"),
        F.col("_id").eqNullSafe(keep).alias("kept"), F.col("_sha").alias("text_sha256"))


def drop_exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` that stay, with their columns as they were."""
    marked = mark_exact_duplicates(docs.select(F.struct("*").alias("row"), F.col(id_col).alias("id"),
                                               F.col(text_col).alias("text")),
                                   "id", "text", carry=["row"])
    return marked.where("kept").select("row.*")
