"""What the text operators share: word rules, stable word names, stored intermediate tables, small joins."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from evenhand.session import work_path

#: The six ASCII white-space characters separate words; everything else belongs to a word.
SPACE_PATTERN = r"[\x20\x09-\x0D]+"
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

#: Most words whose names one Python worker remembers.
REMEMBERED_WORDS = 200_000

_GOLDEN = np.uint64(0x9E3779B97F4A7C15)
_ODD = np.uint64(0xBF58476D1CE4E5B9)


class WordNames(dict):
    """Maps a word's bytes to a 64-bit name that is the same in every task; remembers a bounded number."""

    def __missing__(self, word: bytes) -> int:
        if len(self) >= REMEMBERED_WORDS:
            self.clear()
        name = self[word] = xxhash.xxh3_64_intdigest(word)
        return name

    def of(self, words: Sequence[bytes]) -> np.ndarray:
        return np.fromiter(map(self.__getitem__, words), np.uint64, len(words))


def words_of(text: str | None) -> list[bytes]:
    """The words of a text. ``bytes.split`` cuts at exactly the six ASCII white-space characters."""
    return [] if text is None else text.encode("utf-8", "surrogatepass").split()


def mix(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """One well-spread 64-bit name for each ordered pair of names."""
    x = (a * _GOLDEN) ^ (b + _ODD)
    x = (x ^ (x >> np.uint64(29))) * _ODD
    return x ^ (x >> np.uint64(32))


def named(column: str) -> Column:
    """The column of exactly this name, which may hold dots or backticks."""
    return F.col("`" + column.replace("`", "``") + "`")


def normal_text(text: Column) -> Column:
    """The text with each run of white space as one blank; null counts as empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), SPACE_PATTERN, " ")


def word_count(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD_PATTERN)), F.lit(0)).cast("long")


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written as a Parquet table in the shared work folder and read back.

    This cuts the lineage: a lost executor costs a re-read, not the work before. Unlike a checkpoint the
    table is compressed and later steps read only the columns they use.
    """
    spark = df.sparkSession
    path = work_path(spark, "llm", name)
    df.write.option("compression", "zstd").parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def with_small(df: DataFrame, small: DataFrame, on: Sequence[str], how: str = "left",
               broadcast_rows: int = 100_000) -> DataFrame:
    """Join a stored table that is nearly always small: broadcast it after counting its rows, else shuffle."""
    few = small.count() <= broadcast_rows
    return df.join(F.broadcast(small) if few else small, list(on), how)


def slices(batches: Iterator[pa.RecordBatch], text: str | Callable[[pa.RecordBatch], pa.Array],
           most_bytes: int = 4_000_000) -> Iterator[pa.RecordBatch]:
    """The batches cut so that each slice holds about ``most_bytes`` of text, or one longer text.

    ``text`` names the text column, or finds it in a batch.
    """
    for batch in batches:
        texts = batch.column(text) if isinstance(text, str) else text(batch)
        sizes = pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False)
        part = np.cumsum(sizes, dtype=np.int64) // most_bytes
        edges = [0, *(np.flatnonzero(np.diff(part)) + 1), batch.num_rows]
        for start, end in zip(edges, edges[1:], strict=False):
            if end > start:
                yield batch.slice(start, end - start)
