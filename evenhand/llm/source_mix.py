"""Mixing sources to target weights by repetition rates."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from evenhand.llm.common import stored, with_small, word_count

#: Seeds that each source can choose from.
DRAWS = 64


def source_targets(sizes: DataFrame, weight: Column, most_repeats: int = 3) -> DataFrame:
    """Adds to one row per source (``source``, ``size``) its ``weight``, ``target`` and ``rate``.

    The targets share the sum of all sizes by weight. A target stops at ``most_repeats`` times its source's
    size and the excess is shared again by weight among the others, until none is above. That ends where
    every open source has ``level * weight`` for one common level, so the level is found directly: with the
    sources in order of the level at which each fills up, it is the first one that leaves the next source
    open. The windows run over one row per source, never over documents.
    """
    cap = F.col("size") * F.lit(most_repeats)
    weighed = sizes.withColumn("weight", weight.cast("double"))
    fills = Window.orderBy(F.col("_fills"), F.col("source").asc_nulls_last())
    before = fills.rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy()
    levels = (weighed.withColumn("_fills", cap / F.col("weight"))
              .withColumn("_full", F.coalesce(F.sum(cap).over(before), F.lit(0)))
              .withColumn("_open", F.sum("weight").over(everything)
                          - F.coalesce(F.sum("weight").over(before), F.lit(0.0)))
              .withColumn("_level", (F.sum("size").over(everything) - F.col("_full")) / F.col("_open")))
    level = F.max(F.when(F.col("_level") <= F.col("_fills"), F.col("_level"))).over(everything)
    target = F.least(F.coalesce(level * F.col("weight"), cap.cast("double")), cap.cast("double"))
    return (levels.withColumn("target", target)
            .withColumn("rate", F.when(F.col("size") > 0, F.col("target") / F.col("size")).otherwise(F.lit(0.0)))
            .select("source", "size", "weight", "target", "rate"))


def repeating_weights(weights: tuple[float, ...] = (1.0, 2.0, 3.0)) -> Column:
    """The weights in turn for the sources in code-point order, a null source last."""
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last()))
    return F.element_at(F.array(*map(F.lit, weights)), ((place - 1) % len(weights) + 1).cast("int"))


def mix_sources(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
                weight: Column | None = None, most_repeats: int = 3, seed: int = 17) -> DataFrame:
    """The rows of ``docs`` as ``row``, with ``size``, ``source_size``, ``target``, ``rate`` and ``copies``.

    Size is the number of words, 0 for a null text. A source's rate is its target over its size; each of its
    documents is taken floor(rate) times, and once more when a hash of a seed, its id and its text falls
    below the fraction. Each source takes the one of ``DRAWS`` seeds that brings its words nearest to the target, so
    that small sources come near it too, and reruns agree. A null source is a source of its own; a source without any words
    has rate 0. Rows that repeat an id and a text are taken alike. An empty table gives an empty result.
    """
    rows = docs.select(F.struct("*").alias("row"), F.col(id_col).alias("_id"), F.col(source_col).alias("source"),
                       F.col(text_col).alias("_text"))
    sizes = rows.groupBy("source").agg(F.sum(word_count(F.col("_text"))).alias("size"))
    targets = stored(source_targets(sizes, repeating_weights() if weight is None else weight, most_repeats),
                     "source_targets").select(
        F.col("source").isNull().alias("_none"), F.coalesce("source", F.lit("")).alias("_source"),
        F.col("size").alias("source_size"), "target", "rate")
    keyed = rows.withColumns({"_none": F.col("source").isNull(), "_source": F.coalesce("source", F.lit("")),
                              "size": word_count(F.col("_text"))})
    known = with_small(keyed, targets, ["_none", "_source"], "inner").withColumn("_mark", F.xxhash64("_id", "_text"))
    whole = F.floor("rate")

    def copies(turn: Column) -> Column:
        draw = F.pmod(F.xxhash64(F.lit(seed), turn, "_mark"), F.lit(1 << 40)) / F.lit(float(1 << 40))
        return whole + (draw < F.col("rate") - whole).cast("long")

    off = F.array(*[F.struct(F.abs(F.sum(F.col("size") * copies(F.lit(k))) - F.first("target")).alias("off"), F.lit(k).alias("turn"))
                    for k in range(DRAWS)])
    turns = stored(known.groupBy("_none", "_source").agg(F.array_min(off)["turn"].alias("turn")), "source_draws")
    return with_small(known, turns, ["_none", "_source"], "inner").select(
        "row", "size", "source_size", "target", "rate", copies(F.col("turn")).cast("int").alias("copies"))


def emit_copies(mixed: DataFrame) -> DataFrame:
    """Each row of a mix as often as it is taken, with its own columns."""
    return mixed.select("row", F.explode(F.array_repeat(F.lit(1), F.col("copies")))).select("row.*")
