"""Cut byte strings that an earlier document holds already, by suffix order.

A byte goes if it lies in a string of ``length`` bytes that also starts in a document with
a smaller id. To find those, suffixes are sorted. The longest previous factor of a
suffix, the longest start it shares with any suffix of an earlier document, is shared
with one of two neighbours in that order: the closest before it, or the closest after
it, that belongs to an earlier document. So two passes over the sorted suffixes find it.

The suffixes of a large corpus don't fit one task. A suffix only has to meet those that
share its first ``length`` bytes, so suffixes are dealt out by the smallest hash among the
short strings inside those bytes, and each bucket is sorted by itself.

Matches never cross documents, and all are judged on the input texts. Null and empty
texts, and texts shorter than ``length``, stay as they are. Ids are integers. Of
rows that share one, the one whose text comes first in order counts as the earlier; rows
without an id stay whole and are earlier than none.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame

from lapsewise.llm.repeats import Segments, cut_repeats, in_several_documents, mixed, spread

LENGTH, GRAM = 50, 16


def segments_of(ids: list[int], texts: list[bytes], length: int = LENGTH, gram: int = GRAM) -> Segments:
    """All ``length``-byte windows of some texts, in runs that share their key string.

    The texts are searched end to end in parts of up to a megabyte."""
    data = np.frombuffer(b"".join([*texts, bytes(length)]), np.uint8)
    sizes = np.array([len(t) for t in texts], np.int64)
    firsts = np.cumsum(sizes) - sizes
    counts = np.maximum(sizes - length + 1, 0)
    at = spread(firsts, counts)
    spots, keys = [], []
    for low in range(0, len(data) - length, 1 << 20):
        part = data[low : low + (1 << 20) + length]
        words = np.ndarray(len(part) - 7, "<u8", part, strides=(1,))
        n = len(part) - gram + 1
        h = mixed(words[:n] + mixed(words[gram - 8 : gram - 8 + n].copy()))
        ranked = _lowest(h >> np.uint64(21) << np.uint64(21) | np.arange(n, dtype=np.uint64), length - gram + 1)
        spot = (ranked & np.uint64((1 << 21) - 1)).astype(np.int64)[: 1 << 20]
        spots.append(spot + low)
        keys.append((h[spot] >> np.uint64(32)).astype(np.uint32))
    spot = np.concatenate(spots)[at] if spots else at
    owner = np.repeat(np.arange(len(texts)), counts)
    new = np.flatnonzero(np.diff(spot, prepend=-1) | np.diff(owner, prepend=-1))
    runs = np.diff(new, append=len(at))
    starts, owner = at[new], owner[new]
    lengths = runs + length - 1
    key = np.concatenate(keys)[starts] if keys else np.zeros(0, np.uint32)
    return Segments(data, starts, lengths, key, np.array(ids, np.int64)[owner], starts - firsts[owner], runs)


def _lowest(values: np.ndarray, width: int) -> np.ndarray:
    """The least of each ``width`` consecutive values."""
    n = len(values) - width + 1
    blocks = np.full(-(-len(values) // width) * width, np.iinfo(values.dtype).max, values.dtype)
    blocks[: len(values)] = values
    blocks = blocks.reshape(-1, width)
    to_end = np.minimum.accumulate(blocks[:, ::-1], 1)[:, ::-1].ravel()
    from_start = np.minimum.accumulate(blocks, 1).ravel()
    return np.minimum(to_end[:n], from_start[width - 1 : width - 1 + n])


def longest_previous(docs: np.ndarray, shared: np.ndarray) -> np.ndarray:
    """For suffixes in order: the longest start shared with a suffix of an earlier document.

    ``shared[i]`` is what suffix ``i`` shares with the one before it.
    """
    result = np.zeros(len(docs), np.int64)
    for backwards in (False, True):
        d = docs[::-1] if backwards else docs
        common = np.concatenate([[0], shared[:0:-1]]) if backwards else shared.copy()
        to = np.arange(len(d)) - 1
        active = np.flatnonzero(to >= 0)
        while len(active):
            # Whoever isn't earlier hands on its own link: all it skipped was no earlier either.
            active = active[d[to[active]] >= d[active]]
            over = to[active]
            common[active], to[active] = np.minimum(common[active], common[over]), to[over]
            active = active[to[active] >= 0]
        common[to < 0] = 0
        result = np.maximum(result, common[::-1] if backwards else common)
    return result


def repeated(s: Segments, length: int = LENGTH) -> np.ndarray:
    """Which windows also start in an earlier document."""
    at, docs = spread(s.offsets, s.windows), np.repeat(s.docs, s.windows)
    big = np.ndarray(len(s.data) - 7, ">u8", s.data, strides=(1,))
    ends = [*range(0, length - 8, 8), length - 8]
    # Most windows differ from all others at either end: they need no sorting.
    some = np.flatnonzero(in_several_documents(docs, big[at + ends[-1]].astype(np.uint64), big[at].astype(np.uint64)))
    result = np.zeros(len(at), bool)
    if not len(some):
        return result
    words = [big[at[some] + k].astype(np.uint64) for k in ends]
    order = np.lexsort(words[::-1])
    # Bytes shared with the suffix before it: whole words, then the equal bytes of the first that differs.
    shared, open_ = np.zeros(len(order), np.int64), np.concatenate([[False], np.ones(len(order) - 1, bool)])
    for k, word in zip(ends, words, strict=True):
        differing = np.concatenate([[0], word[order][1:] ^ word[order][:-1]]).astype(np.uint64)
        equal = np.full(len(order), 8)
        for b in range(8):
            equal[differing >> np.uint64(8 * b) != 0] = 7 - b
        shared[open_] = k + equal[open_]
        open_ &= differing == 0
    hit = longest_previous(docs[some][order], shared) >= length
    result[some[order[hit]]] = True
    return result


def cut_repeated_strings(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col``, ``n_bytes``, ``n_removed``, ``n_spans`` (removed runs) and ``kept``, the bytes that stay."""

    def cut(text: bytes, starts: np.ndarray, windows: np.ndarray) -> dict:
        gone = covered(len(text), starts, windows + LENGTH - 1)
        spans = int(np.count_nonzero(np.diff(gone.astype(np.int8), prepend=0) == 1))
        kept = np.frombuffer(text, np.uint8)[~gone].tobytes() if spans else text
        return {"n_bytes": len(text), "n_removed": len(text) - len(kept), "n_spans": spans, "kept": kept}

    columns = {"n_bytes": "long", "n_removed": "long", "n_spans": "long", "kept": "binary"}
    return cut_repeats(docs, segments_of, repeated, cut, columns, id_col, text_col)


def covered(size: int, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Which of ``size`` units lie in any of the spans."""
    change = np.zeros(size + 1, np.int64)
    np.add.at(change, starts, 1)
    np.add.at(change, starts + lengths, -1)
    return np.cumsum(change)[:size] > 0
