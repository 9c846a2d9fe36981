"""Line dedup: runs of lines that stand earlier in the corpus, found through winnowed line hashes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from evenhand.llm.common import stored, word_count

#: So many words make a run of any number of lines long enough to be deleted.
LEAST_WORDS = 50


def _window_starts(hashes: Column, run: int) -> Column:
    return F.when(F.size(hashes) >= run, F.sequence(F.lit(0), F.size(hashes) - run)) \
        .otherwise(F.array().cast("array<int>"))


def _wordy_windows(docs: DataFrame, id_col: str, text_col: str, run: int, least_words: int) -> DataFrame:
    """Every window of fewer than ``run`` lines that holds ``least_words`` words or more."""
    lines = F.split(F.col(text_col), "\n", -1)
    rows = docs.where(F.col(id_col).isNotNull() & F.col(text_col).isNotNull()).select(
        F.col(id_col).alias("id"), lines.alias("lines"), F.transform(lines, word_count).alias("words"))

    def of(length: int) -> Column:
        def content(at: Column) -> Column:
            return F.slice("lines", at + 1, length)

        wordy = F.filter(_window_starts(F.col("lines"), length), lambda at: F.aggregate(
            F.slice("words", at + 1, length), F.lit(0).cast("long"), lambda a, b: a + b) >= least_words)
        return F.transform(wordy, lambda at: F.struct(
            at.alias("at"), F.lit(length).alias("length"), F.xxhash64(content(at)).alias("k1"),
            F.xxhash64(F.lit(7), content(at)).alias("k2")))

    return rows.select("id", F.explode(F.concat(*map(of, range(1, run)))).alias("w")).select("id", "w.*")


def repeated_line_runs(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", run: int = 3,
                       least_words: int = LEAST_WORDS) -> DataFrame:
    """Per document with repeats: its id and ``runs``, structs of ``at`` and ``length`` in lines.

    A run repeats an earlier one and has ``run`` lines, or fewer lines with ``least_words`` words. Earlier means in a document with a smaller id, or higher up in the same document.

    1. Winnowing: in every window of ``run`` lines the smallest line hash is a fingerprint. Equal runs hold
       equal windows, so they share a fingerprint: no repeat is missed.
    2. Only documents with a fingerprint that occurs at two places go on, and in them only the windows around
       such a fingerprint, to both sides of it.
    3. A window's lines, as a 128-bit key, have one first place in the corpus; every other place repeats it.
       Neighbouring repeated windows join up to the longest matching run.
    4. Shorter windows with enough words are few for the size of their text, so all of them get a key.

    Keys are counted before they are joined, so a line or run that a third of all documents hold costs each
    of them a constant, not a pairing with all the others.
    """
    lines = F.split(F.col(text_col), "\n", -1)
    hashed = docs.where(F.col(id_col).isNotNull() & F.col(text_col).isNotNull()).select(
        F.col(id_col).alias("id"), F.transform(lines, lambda line: F.xxhash64(line)).alias("lines"))
    hashed = stored(hashed.where(F.size("lines") >= run), "line_hashes")

    def content(at: Column) -> Column:
        return F.slice(F.col("lines"), at + 1, run)

    def least(at: Column) -> Column:
        return F.array_min(content(at))

    minima = F.transform(_window_starts(F.col("lines"), run), least)
    # A fingerprint that one document holds at two places counts as two.
    places = F.size(F.filter(F.col("lines"), lambda x: x == F.col("fingerprint")))
    chosen = (hashed.select("id", "lines", F.explode(F.array_distinct(minima)).alias("fingerprint"))
              .select("id", "fingerprint", places.alias("places")))
    # Counted keys are stored before they are joined: only then can Spark split a key that many rows hold.
    shared = stored(chosen.groupBy("fingerprint").agg(F.sum("places").alias("places")).where("places > 1"), "shared_lines")
    by_document = (chosen.select("id", "fingerprint").join(shared.select("fingerprint"), "fingerprint")
                   .groupBy("id").agg(F.collect_set("fingerprint").alias("shared")))
    near = F.filter(_window_starts(F.col("lines"), run), lambda at: F.array_contains(F.col("shared"), least(at)))
    windows = stored(
        hashed.join(by_document, "id").select("id", F.explode(F.transform(near, lambda at: F.struct(
            at.alias("at"), F.lit(run).alias("length"), F.xxhash64(content(at)).alias("k1"),
            F.xxhash64(F.lit(7), content(at)).alias("k2")))).alias("w"))
        .select("id", "w.*"), "line_windows")
    if run > 1:
        windows = windows.union(stored(_wordy_windows(docs, id_col, text_col, run, least_words), "wordy_windows"))
    first = stored(windows.groupBy("length", "k1", "k2")
                   .agg(F.min(F.struct("id", "at")).alias("first"), F.count(F.lit(1)).alias("n"))
                   .where("n > 1").drop("n"), "repeated_line_windows")
    later = windows.join(first, ["length", "k1", "k2"]).where(F.struct("id", "at") > F.col("first"))
    return later.groupBy(F.col("id").alias(id_col)).agg(F.collect_set(F.struct("at", "length")).alias("runs"))


def drop_repeated_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", run: int = 3,
                        least_words: int = LEAST_WORDS) -> DataFrame:
    """The rows of ``docs`` as ``row`` with ``kept_text``, ``n_lines`` and ``n_removed``.

    A run of lines that stands earlier in the corpus is deleted if it has ``run`` lines, or ``least_words`` words
    in fewer lines; the other lines keep their order and their ``\\n``. A null text stays null with 0 lines; a row with a null id is never
    changed. Rows that repeat an id are read as the same document, and treated alike. An empty table gives
    an empty result.
    """
    runs = repeated_line_runs(docs, id_col, text_col, run, least_words).select(F.col(id_col).alias("_id"), "runs")
    rows = docs.select(F.struct("*").alias("row"), F.col(id_col).alias("_id"), F.col(text_col).alias("_text"))
    joined = rows.join(runs, "_id", "left")
    lines = F.split("_text", "\n", -1)
    covered = F.array_distinct(F.flatten(F.transform("runs", lambda r: F.sequence(r["at"], r["at"] + r["length"] - 1))))
    joined = joined.withColumns({"n_lines": F.coalesce(F.size(lines), F.lit(0)), "_covered": covered})
    kept = F.array_join(F.filter(lines, lambda line, at: ~F.array_contains(F.col("_covered"), at)), "\n")
    return joined.select(
        "row", F.when(F.col("_covered").isNull(), F.col("_text")).otherwise(kept).alias("kept_text"),
        F.when(F.col("_text").isNull(), 0).otherwise(F.col("n_lines")).alias("n_lines"),
        F.coalesce(F.when(F.col("_covered").isNotNull(), F.size("_covered")), F.lit(0)).alias("n_removed"))
