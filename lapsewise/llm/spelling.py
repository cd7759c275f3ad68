"""Spelling variants: words one letter apart, each tied to its most frequent neighbour.

Of two words one error apart, one agrees with the other's first half or with its second half.
So a search matches either half exactly and then reads on with one error allowed. Both
directions use suffix ranks over the words laid end to end with a mark between them: one
index reads words from the front, the other, over the words turned round, from the back. A
word's letters narrow a range of ranks step by step, and a range that reaches a mark names
whole words.

Words are dealt by their first or last two letters, which the exact half always covers, into
blocks of bounded size; the words of a very common beginning fill several blocks.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lapsewise.functions.stored import written
from lapsewise.llm.blocks import paired_blocks

#: Basic letters and those of Latin-1, as one run.
LETTERS = r"[A-Za-zÀ-ÿ]+"
#: Shortest word, in letters, and least occurrences of a word that counts.
MIN_LENGTH, MIN_COUNT = 5, 3
#: A word's form must be so many times as frequent as the word.
DOMINANCE = 2
#: Words of one index.
BLOCK_ROWS = 4096


def letter_runs(text: Column) -> Column:
    """Every run of letters of a text in order, A to Z made small; a null text has none."""
    small = F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return F.coalesce(F.regexp_extract_all(small, F.lit(LETTERS), F.lit(0)), F.array().cast("array<string>"))


class SuffixRanks:
    """Suffix ranks over words, to be read letter by letter from the front.

    The words are laid out backwards, each with a mark (0) behind it, because a range of ranks
    grows to the left. ``step`` goes from the range of what was read to that with one more letter.
    """

    def __init__(self, words: list[str]):
        laid = np.frombuffer("".join(w[::-1] + "\0" for w in words).encode("utf-32-le"), np.uint32)
        self.letters, codes = np.unique(laid, return_inverse=True)
        self.size, self.words = len(laid), len(words)
        marks = np.flatnonzero(codes == 0)
        rank = codes + self.words
        rank[marks] = np.arange(self.words)
        span, order = 1, np.argsort(rank, kind="stable")
        while True:
            key = rank * (self.size + self.words + 2)
            key[:-span] += rank[span:] + 1
            order = np.argsort(key, kind="stable")
            new = np.concatenate([[0], np.cumsum(np.diff(key[order]) != 0)])
            rank = np.empty_like(rank)
            rank[order] = new
            if new[-1] == self.size - 1:
                break
            span *= 2
        before = codes[order - 1]
        self._keys = np.sort(before * self.size + np.arange(self.size))
        # Ranks in front of which a mark stands begin a whole word.
        self.word_at = np.searchsorted(marks, order[before == 0])

    def encode(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Letters as codes, a row per word with marks behind it, and the words' lengths."""
        sizes = np.array([len(w) for w in words])
        table = np.array(words, f"<U{sizes.max() + 1}").view(np.uint32).reshape(len(words), -1)
        codes = np.searchsorted(self.letters, table)
        known = self.letters[np.minimum(codes, len(self.letters) - 1)] == table
        return np.where(known, codes, len(self.letters)), sizes

    def step(self, code: np.ndarray, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        return np.searchsorted(self._keys, code * self.size + low), np.searchsorted(self._keys, code * self.size + high)

    def one_error(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Pairs (word asked for, indexed word) that agree on the first half of the word
        asked for and differ by one letter inserted, deleted or replaced behind it."""
        codes, sizes = self.encode(words)
        asked, low, high = np.arange(len(words)), np.zeros(len(words), int), np.full(len(words), self.words)
        states = []
        for at in range(sizes.max() + 1):
            late = at >= sizes[asked] // 2
            who, lo, hi = asked[late], low[late], high[late]
            inside = at < sizes[who]
            states.append((who[inside], lo[inside], hi[inside], np.full(inside.sum(), at + 1)))
            other = np.tile(np.arange(1, len(self.letters)), len(who))
            who, lo, hi = (np.repeat(a, len(self.letters) - 1) for a in (who, lo, hi))
            lo, hi = self.step(other, lo, hi)
            found = (hi > lo) & (other != codes[who, at])
            who, lo, hi = who[found], lo[found], hi[found]
            inside = at < sizes[who]
            states.append((who, lo, hi, np.full(len(who), at)))
            states.append((who[inside], lo[inside], hi[inside], np.full(inside.sum(), at + 1)))
            more = at < sizes[asked]
            asked, low, high = asked[more], low[more], high[more]
            low, high = self.step(codes[asked, at], low, high)
            asked, low, high = (a[high > low] for a in (asked, low, high))
        who, low, high, at = map(np.concatenate, zip(*states))
        pairs = []
        while len(who):
            low, high = self.step(codes[who, at], low, high)
            # The mark behind a word's last letter was read too: the ranks left are whole words.
            whole = at == sizes[who]
            count = (high - low)[whole]
            first = np.repeat(low[whole] - np.cumsum(count) + count, count)
            pairs.append(np.stack([np.repeat(who[whole], count), self.word_at[first + np.arange(count.sum())]]))
            on = ~whole & (high > low)
            who, low, high, at = who[on], low[on], high[on], at[on] + 1
        found = np.unique(np.concatenate([np.zeros((2, 0), int), *pairs], 1), axis=1)
        return found[0], found[1]


def _search(index: pa.Table, asked: pa.Table) -> pa.Table:
    """Neighbours of the words asked for among the indexed ones."""
    names = ["word", "n", "near", "near_n"]
    if not index.num_rows or not asked.num_rows:
        return pa.table([pa.array([], t) for t in (pa.string(), pa.int64(), pa.string(), pa.int64())], names=names)
    who, near = SuffixRanks(index["read"].to_pylist()).one_error(asked["read"].to_pylist())
    words, others = asked.take(pa.array(who)), index.take(pa.array(near))
    columns = [words["word"], words["n"], others["word"], others["n"]]
    return pa.table([c.combine_chunks() for c in columns], names=names)


def near_words(words: DataFrame, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """``word``, ``n``, ``near``, ``near_n``: pairs of distinct ``words`` (``word``, ``n``) one
    error apart, in both directions. A pair that differs in the middle may come twice.

    Words must have four letters or more: shorter halves don't cover the two letters they are dealt by.
    """
    buckets = max(1, words.count() // block_rows)
    read = words.select("word", "n", F.explode(F.array(
        F.struct(F.lit(0).alias("side"), F.col("word").alias("read")), F.struct(F.lit(1).alias("side"), F.reverse("word").alias("read"))
    )).alias("r"))
    dealt = read.select("word", "n", "r.read", (F.pmod(F.xxhash64(F.substring("r.read", 1, 2)), F.lit(buckets)) * 2 + F.col("r.side")).alias("bucket"))
    left, right, keys = paired_blocks(dealt, dealt, "bucket", "word", "word", block_rows)
    return left.groupBy(*keys).cogroup(right.groupBy(*keys)).applyInArrow(_search, "word string, n bigint, near string, near_n bigint")


def group_variants(occurrences: DataFrame, word_col: str = "word", min_length: int = MIN_LENGTH,
                   min_count: int = MIN_COUNT, dominance: int = DOMINANCE) -> DataFrame:
    """``word``, ``form``, ``root``, ``n``, ``n_near`` and ``form_n`` for every word of a table
    with one row per occurrence.

    ``form`` is the most frequent word one error away (ties: the first by code point) if it is
    at least ``dominance`` times as frequent, else null. ``root`` ends the chain of forms.
    Null words don't count; shorter and rarer words are left out. An empty table gives an empty result.
    """
    if min_length < 4 or dominance <= 1:
        raise ValueError("words need four letters or more, and a form must be more frequent than its word")
    counted = occurrences.where(F.length(word_col) >= min_length).groupBy(F.col(word_col).alias("word")).agg(F.count("*").alias("n"))
    words = written(counted.where(F.col("n") >= min_count), "words")
    best = near_words(words).groupBy("word").agg(
        F.count_distinct("near").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("rank"), "near")).alias("best")
    )
    frequent = -F.col("best.rank") >= dominance * F.col("n")
    formed = written(words.join(best, "word", "left").select(
        "word", F.when(frequent, F.col("best.near")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(frequent, -F.col("best.rank")).alias("form_n"),
    ), "forms")
    roots = chain_ends(formed.where("form IS NOT NULL").select("word", F.col("form").alias("root")))
    return formed.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")


def chain_ends(links: DataFrame) -> DataFrame:
    """``word`` and ``root``: where the links from each word end. Each pass doubles the steps
    taken, so a chain of a thousand takes ten. Links must not form a circle."""
    ends = links
    while True:
        onward = ends.select(F.col("word").alias("root"), F.col("root").alias("next"))
        moved = written(ends.join(onward, "root", "left").select("word", F.coalesce("next", "root").alias("root"), "next"), "chains")
        ends = moved.select("word", "root")
        if moved.where("next IS NOT NULL").isEmpty():
            return ends
