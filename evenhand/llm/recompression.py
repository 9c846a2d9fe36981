"""Recompression: a parse of word sequences that names equal passages alike wherever they stand.

Each round renames neighbouring symbols by the same rule everywhere. First a run of one word becomes one
symbol. Then the symbols are split into left and right ones by a bit of their name, and each left symbol
followed by a right one merges with it. A new name is a hash of the names inside, so all tasks name alike
without sharing a dictionary. Whether two symbols merge depends on nothing but these two, so inside two equal
passages the parse is the same, except near the ends, where a symbol may reach outside.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from evenhand.llm.common import mix

#: Rounds of pair naming, and the number of words from which a symbol stays as it is.
ROUNDS = 8
LONG_SYMBOL = 12

_FAR = np.int64(1) << 48


@dataclass
class Symbols:
    """``name`` of each symbol, its document ``doc``, and the words [``low``, ``high``) that decided it.

    Another occurrence of these words holds the same symbol. A symbol that a document's start or end decided
    has a bound beyond the text.
    """

    name: np.ndarray
    doc: np.ndarray
    low: np.ndarray
    high: np.ndarray


def _next(values: np.ndarray, inside: np.ndarray, otherwise: int) -> np.ndarray:
    """Each symbol's following value; ``inside`` tells which symbols have a follower in their document."""
    out = np.full(len(values), otherwise, values.dtype)
    out[:-1][inside] = values[1:][inside]
    return out


def _previous(values: np.ndarray, inside: np.ndarray, otherwise: int) -> np.ndarray:
    out = np.full(len(values), otherwise, values.dtype)
    out[1:][inside] = values[:-1][inside]
    return out


def _name_runs(name: np.ndarray, doc: np.ndarray) -> tuple[Symbols, np.ndarray]:
    """Runs of equal words as one symbol each, with their lengths. What stands beside a run decides its end."""
    head = np.ones(len(name), bool)
    head[1:] = (name[1:] != name[:-1]) | (doc[1:] != doc[:-1])
    first = np.flatnonzero(head)
    length = np.diff(np.append(first, len(name)))
    doc = doc[first]
    inside = doc[1:] == doc[:-1]
    low = np.where(_previous(np.ones(len(first), bool), inside, False), first - 1, -_FAR)
    high = np.where(_next(np.ones(len(first), bool), inside, False), first + length + 1, _FAR)
    name = np.where(length > 1, mix(name[first], length.astype(np.uint64)), name[first])
    return Symbols(name, doc, low, high), length


def parse(names: np.ndarray, doc: np.ndarray) -> Symbols:
    """The symbols of the documents whose word names stand one after the other in ``names``."""
    if not len(names):
        nothing = np.zeros(0, np.int64)
        return Symbols(names, doc, nothing, nothing)
    at, length = _name_runs(names, doc)
    for turn in range(ROUNDS):
        inside = at.doc[1:] == at.doc[:-1]
        side = (mix(at.name, np.full(1, turn, np.uint64)) & np.uint64(1)).astype(bool)
        short = length < LONG_SYMBOL
        left, right = short & ~side, short & side
        joins = left & _next(right, inside, False)
        gone = np.append(False, joins[:-1])
        alone = right & ~gone
        # A left symbol looked at its follower, whether they merged or not; a right one at its predecessor.
        low = np.where(left, np.minimum(at.low, _next(at.low, inside, _FAR)), at.low)
        high = np.where(left, np.maximum(at.high, _next(at.high, inside, _FAR)), at.high)
        low = np.where(alone, np.minimum(at.low, _previous(at.low, inside, -_FAR)), low)
        high = np.where(alone, np.maximum(at.high, _previous(at.high, inside, -_FAR)), high)
        name = np.where(joins, mix(at.name, np.append(at.name[1:], at.name[:1])), at.name)
        length = np.where(joins, length + _next(length, inside, 0), length)[~gone]
        at = Symbols(name[~gone], at.doc[~gone], low[~gone], high[~gone])
    return at


def window_names(names: np.ndarray, width: int, seed: int) -> np.ndarray:
    """A 64-bit name of the ``width`` words from each position on, by names of doubling width."""
    count = len(names) - width + 1
    if count <= 0:
        return np.zeros(0, np.uint64)
    level, span = mix(names, np.full(1, seed, np.uint64)), 1
    out, done = None, 0
    while True:
        if width & span:
            part = level[done:done + count]
            out, done = part if out is None else mix(out, part), done + span
        if done == width:
            return out
        level, span = mix(level[:-span], level[span:]), span * 2
