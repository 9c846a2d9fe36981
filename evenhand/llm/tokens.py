"""Token ids of a stored tokenizer, looked up word by word."""

from __future__ import annotations

import re
from array import array
from collections.abc import Iterator
from functools import cache, lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, StructType
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from evenhand.llm.common import slices

#: Words whose ids one worker remembers before the older half of them goes.
REMEMBERED_WORDS = 100_000


#: Letters of western European languages, then ASCII marks but the apostrophe, which may start a piece of letters.
_LETTERS = re.compile(r"([A-Za-zÀ-ÖØ-öø-ÿ]+)([!-&(-/:-@\[-`{-~]*)")


class WordTokens(dict):
    """Ids of a text, remembering those of each word, since most words repeat.

    Where the tokenizer drops white space, its words stand for themselves. A byte-level tokenizer keeps it: no
    piece of its split crosses from a word to a blank that starts the next one, so the ids of a text are those
    of its blank-led parts. Two blanks in a row are the exception: such a text is encoded whole.

    A new word of plain letters is one piece for either kind, and goes straight to the merges. ``fast`` says
    whether that holds for this tokenizer, by trying it.
    """

    def __init__(self, tokenizer_file: str):
        self.tokenizer = Tokenizer.from_file(tokenizer_file)
        self.drops_blanks = not self.tokenizer.encode(" ", add_special_tokens=False).ids
        self.lowers = self.plain("AÉ") == self.plain("aé")
        self.lead = "" if self.drops_blanks else " "
        self.bytes_as_letters = ByteLevel(add_prefix_space=False, use_regex=False).pre_tokenize_str
        self.older: dict[str | bytes, bytes] = {}
        self.marks = lru_cache(10_000)(self.plain)
        self.fast = all(self.letters(word) + self.plain(marks) == self.plain(self.lead + word + marks)
                        for word, marks in (("Word", ""), ("éÀß", "),"), ("tHen", "_#"), ("ofthemselves", '"')))

    def __missing__(self, word: str | bytes) -> bytes:
        ids = self.older.get(word)
        if ids is None:
            text = word.decode("utf-8") if self.drops_blanks else word
            match = _LETTERS.fullmatch(text) if self.fast else None
            ids = self.letters(match[1]) + (self.marks(match[2]) if match[2] else b"") if match else self.plain(self.lead + text)
        if len(self) >= REMEMBERED_WORDS:
            self.older = dict(self)
            self.clear()
        self[word] = ids
        return ids

    def letters(self, word: str) -> bytes:
        piece = self.lead + (word.lower() if self.lowers else word)
        named = piece.replace(" ", "Ġ") if word.isascii() else self.bytes_as_letters(piece)[0][0]
        return array("I", [t.id for t in self.tokenizer.model.tokenize(named)]).tobytes()

    def plain(self, text: str) -> bytes:
        return array("I", self.tokenizer.encode(text, add_special_tokens=False).ids).tobytes()

    def ids(self, text: str) -> bytes:
        """The ids as little-endian unsigned 32-bit numbers."""
        if self.drops_blanks:
            return b"".join(map(self.__getitem__, text.encode("utf-8").split()))
        first, *rest = text.split(" ")
        if "" in rest:
            return self.plain(text)
        return self.plain(first) + b"".join(map(self.__getitem__, rest))


@cache
def word_tokens(tokenizer_file: str) -> WordTokens:
    """The one memory of a worker process, which serves many tasks."""
    return WordTokens(tokenizer_file)


def tokenize(docs: DataFrame, id_col: str, text_col: str, tokenizer_file: str, end_id: int) -> DataFrame:
    """Each row's ``id`` and ``ids``, its text's token ids and then ``end_id``. A null text counts as empty."""
    end = np.array([end_id], "<u4").tobytes()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = word_tokens(tokenizer_file)
        for batch in slices(batches, "text"):
            ids = [tokens.ids(t or "") + end for t in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(ids, pa.binary())], names=["id", "ids"])

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    return rows.mapInArrow(run, StructType([rows.schema["id"]]).add("ids", BinaryType()))
