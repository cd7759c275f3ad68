"""Cut word passages that an earlier document holds already, by recompression.

A word goes if it lies in a window of ``WINDOW`` words that also starts in a document with
a smaller id. Recompression shortens every text in rounds: runs of one symbol become a
symbol, then certain neighbouring symbols, told by a bit of their names, become one.
Names are hashes of what they stand for, so every task gives equal passages equal
symbols, except near their ends, where neighbours have a say. How far that reaches is
kept with each symbol; inside a window, the symbols it can't reach are the same
wherever the window occurs.

Each window's key is the symbol of the highest round that is its own in this sense (a
word, if there is none), with the words that decide it. Of several such symbols it is
the one with the least name. Documents that
share a key may share a window. Whether they do is verified on the words themselves:
words are numbered, then pairs of numbers, pairs of pairs, and so on up to the window.

Words are separated by ASCII white space and compared unchanged. Null and empty texts
have no words; texts shorter than a window lose nothing. Ids are integers. Of
rows that share one, the one whose text comes first in order counts as the earlier; rows
without an id stay whole and are earlier than none.
"""

from __future__ import annotations

from itertools import compress

import numpy as np
from pyspark.sql import DataFrame
from xxhash import xxh64_intdigest

from lapsewise.llm.repeats import MIX, Segments, cut_repeats, mixed, spread
from lapsewise.llm.suffix_dedup import covered

WINDOW, ROUNDS = 13, 2


class Symbols:
    """Names in text order, the first word of each, and the words that decide it (``low`` to ``high``).

    Name 0 stands between texts and never joins another."""

    def __init__(self, names: np.ndarray, firsts: np.ndarray, low: np.ndarray, high: np.ndarray):
        self.names, self.firsts, self.low, self.high = names, firsts, low, high

    def shorter(self, salt: int) -> Symbols:
        """One round: name runs, then pairs. Both ends are gaps between texts and stay."""
        new = np.flatnonzero(np.concatenate([[True], (np.diff(self.names) != 0) | (self.names[1:] == 0)]))
        counts = np.diff(new, append=len(self.names)).astype(np.uint64)
        names = np.where(counts > 1, mixed(self.names[new] + counts * MIX) | np.uint64(1), self.names[new])
        # A run ends only where both neighbours are seen to differ.
        low = self.low[np.maximum(new - 1, 0)]
        high = self.high[np.minimum(np.append(new[1:], len(self.names) - 1), len(self.names) - 1)]
        right = (mixed(names + np.uint64(salt)) >> np.uint64(40)) & np.uint64(1) == 1
        real = names != 0
        joins = np.append(~right[:-1] & right[1:] & real[:-1] & real[1:], False)
        joined = np.concatenate([[False], joins[:-1]])
        following, before = np.append(high[1:], high[-1]), np.concatenate([low[:1], low[:-1]])
        pair = mixed(mixed(names) + np.append(names[1:], np.uint64(0))) | np.uint64(1)
        merged = Symbols(
            np.where(joins, pair, names), self.firsts[new],
            np.where(right & ~joined, before, low), np.where(~right, following, high),
        )
        return Symbols(*(x[~joined] for x in (merged.names, merged.firsts, merged.low, merged.high)))


def window_keys(names: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Key of the window at each of ``at``, and a number for the symbol it comes from.

    The key covers all words that decide the symbol, which few unrelated texts share."""
    every = np.arange(len(names))
    levels = [Symbols(names, every, every, every)]
    for salt in range(1, ROUNDS + 1):
        levels.append(levels[-1].shorter(salt))
    least, spots = np.full(len(at), ~np.uint64(0)), np.full(len(at), -1)
    low, high = np.zeros(len(at), np.int64), np.zeros(len(at), np.int64)
    open_ = np.arange(len(at))
    for level in range(ROUNDS, -1, -1):
        s = levels[level]
        left, symbol = open_, np.searchsorted(s.low, at[open_])
        while len(left):
            inside = symbol < len(s.names)
            inside[inside] = s.high[symbol[inside]] < at[left[inside]] + WINDOW
            left, symbol = left[inside], symbol[inside]
            better = s.names[symbol] < least[left]
            to, best = left[better], symbol[better]
            least[to], low[to], high[to] = s.names[best], s.low[best], s.high[best]
            spots[to] = s.firsts[best] * (ROUNDS + 1) + level
            symbol = symbol + 1
        open_ = open_[spots[open_] < 0]
    # Hash of the words from low to high: a difference of prefix sums, moved to the origin.
    powers = np.cumprod(np.full(len(names) + 1, MIX))
    back = np.cumprod(np.full(len(names) + 1, np.uint64(pow(int(MIX), -1, 1 << 64))))
    sums = np.concatenate([[np.uint64(0)], np.cumsum(names * powers[:-1])])
    return mixed((sums[high + 1] - sums[low]) * back[low]), spots


def segments_of(ids: list[int], texts: list[bytes]) -> Segments:
    """All windows of some texts, in runs that share their key symbol."""
    split = [t.split() for t in texts]
    words = [b""]
    for w in split:
        words += w
        words.append(b"")
    sizes = np.fromiter(map(len, words), np.int64, len(words)) + 1
    ends = np.cumsum(sizes)
    names = np.fromiter(map(xxh64_intdigest, words), np.uint64, len(words)) | np.uint64(1)
    counts = np.array([len(w) for w in split], np.int64)
    firsts = np.cumsum(counts + 1) - counts
    names[np.concatenate([[0], firsts + counts]).astype(np.int64)] = 0
    windows = np.maximum(counts - WINDOW + 1, 0)
    at, owner = spread(firsts, windows), np.repeat(np.arange(len(texts)), windows)
    keys, spots = window_keys(names, at)
    new = np.flatnonzero(np.diff(spots, prepend=-1) | np.diff(owner, prepend=-1))
    runs = np.diff(new, append=len(at))
    starts, owner = at[new], owner[new]
    begin = ends[starts] - sizes[starts]
    lengths = ends[starts + runs + WINDOW - 2] - begin
    data = np.frombuffer(b" ".join([*words, b""]), np.uint8)
    return Segments(data, begin, lengths, (keys[new] >> np.uint64(32)).astype(np.uint32),
                    np.array(ids, np.int64)[owner], starts - firsts[owner], runs)


def repeated(s: Segments) -> np.ndarray:
    """Which windows also start in an earlier document; every word of ``s`` ends with a space."""
    numbers: dict[bytes, int] = {}
    words = s.data.tobytes().split(b" ")[:-1]
    names = np.fromiter((numbers.setdefault(w, len(numbers)) for w in words), np.int64, len(words))
    size = 1
    while size < WINDOW:
        step = min(size, WINDOW - size)
        _, names = np.unique(names[:-step] * (int(names.max()) + 1) + names[step:], return_inverse=True)
        size += step
    per_segment = s.windows + WINDOW - 1
    names = names[spread(np.cumsum(per_segment) - per_segment, s.windows)]
    docs = np.repeat(s.docs, s.windows)
    first = np.full(int(names.max()) + 1, np.iinfo(np.int64).max)
    np.minimum.at(first, names, docs)
    return docs > first[names]


def cut_repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col``, ``n_words``, ``n_removed`` and ``kept``, the words that stay, joined by one space (UTF-8)."""

    def cut(text: bytes, starts: np.ndarray, windows: np.ndarray) -> dict:
        words = text.split()
        gone = covered(len(words), starts, windows + WINDOW - 1)
        kept = list(compress(words, (~gone).tolist()))
        return {"n_words": len(words), "n_removed": len(words) - len(kept), "kept": b" ".join(kept)}

    columns = {"n_words": "long", "n_removed": "long", "kept": "binary"}
    return cut_repeats(docs, segments_of, repeated, cut, columns, id_col, text_col)
