"""Training documents that hold passages of a benchmark, word substitutions included.

Each seed mask looks at five word positions out of a short span and ignores the
rest, so a replaced word hides a passage from some masks but not from all: with the
default masks, every run of 13 words of which at most two differ is hit. Documents and
benchmark items are joined on the hashes of these positions. A hit fixes how the two
line up, and carries the words around it from either side, which are then compared in
place. A document counts as contaminated if some 13 consecutive item words (the
whole item, if shorter) agree with it in at least 80 % of the places. Items of fewer
than 12 words have masks of their own, which no allowed replacement can hide them from.

Nearly all hashes of a document occur in no benchmark. A bit table of fixed size, filled
from the benchmark's hashes, holds those back from the join; what it lets through by
chance finds no partner there. Equal texts are one text in the join.

Words are runs of letters, digits and underscores in lower case; in scripts without
spaces a whole sentence may be one. Null and empty texts match nothing. Items of fewer
than five words must occur word for word, and do so wherever a text holds the phrase,
even by chance. Rows whose ids repeat are judged by their own texts.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from lapsewise.functions.stored import written
from lapsewise.llm.columns import spare_name, text_or_empty, with_fields
from lapsewise.llm.repeats import mixed, spread

#: 1: the position counts; 0: any word may stand there.
MASKS = ("11111", "1101011")
#: For items of 5 to 11 words, which may be too short for a hit by the others.
SHORT_MASKS = ("1111", "11101", "11011", "10111")
WINDOW, MIN_SHARE = 13, 0.8
#: Items of fewer words must occur word for word.
WHOLE_BELOW = 5
#: The bit table has two to this power bits, 16 MB.
TABLE_POWER = 27
WORD = re.compile(r"\w+")


def masks_for(n_words: int, masks: tuple[str, ...] = MASKS) -> tuple[str, ...]:
    """The masks that find an item of so many words."""
    return masks if n_words >= 12 else SHORT_MASKS if n_words >= WHOLE_BELOW else ("1" * n_words,)


def seeds_of(texts: list[str], masks_of: Callable[[int], tuple[str, ...]], window: int, span: int,
             known: np.ndarray | None = None) -> Iterator[tuple[str, np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """For each mask: the text of every hit, that text's number of words, the hash, and the words around it.

    ``span`` is the length of the longest mask. ``known`` is the bit table that a hash must be in.
    """
    split = [WORD.findall(t.lower()) for t in texts]
    lengths = np.array([len(s) for s in split], np.int64)
    # Gaps of zeros are longer than any mask or window, so nothing matches across them.
    gap = window - 1 + span
    at = spread(np.cumsum(lengths + gap) - lengths, lengths)
    words = np.zeros(int((lengths + gap).sum()) + gap, np.uint64)
    words[at] = np.fromiter(map(xxh64_intdigest, chain.from_iterable(split)), np.uint64, len(at)) | np.uint64(1 << 32)
    owner = np.repeat(np.arange(len(texts)), lengths)
    chosen = [masks_of(n) if n else () for n in lengths.tolist()]
    for mask in sorted(set(chain.from_iterable(chosen))):
        sought = np.array([mask in c for c in chosen], bool)
        some = np.flatnonzero(sought[owner] & (words[at + len(mask) - 1] > 0))
        key = np.full(len(some), xxh64_intdigest(mask), np.uint64)
        for k in (k for k, c in enumerate(mask) if c == "1"):
            key = mixed(key + words[at[some] + k])
        if known is not None:
            hit = (known[key >> np.uint64(70 - TABLE_POWER)] >> (key >> np.uint64(64 - TABLE_POWER) & np.uint64(63))) & np.uint64(1) == 1
            some, key = some[hit], key[hit]
        if len(mask) < WHOLE_BELOW - 1:
            # Only whole items have such masks: the hash says it all, once per text.
            _, once = np.unique(np.stack([owner[some].astype(np.uint64), key]), axis=1, return_index=True)
            some, key = some[once], key[once]
            around = np.zeros((len(some), span + 2 * window - 2), "<u4")
        else:
            # Half of each word's hash will do: next to a hit, a chance match is one in four billion.
            around = (words[at[some][:, None] + np.arange(1 - window, span + window - 1)] >> np.uint64(32)).astype("<u4")
        yield mask, owner[some], lengths[owner[some]], key, around


def _binary(rows: np.ndarray) -> pa.Array:
    width = rows.shape[1] * rows.itemsize
    return pa.FixedSizeBinaryArray.from_buffers(pa.binary(width), len(rows), [None, pa.py_buffer(rows.tobytes())]).cast(pa.binary())


def _seed_rows(rows: DataFrame, name: str, masks_of: Callable, window: int, span: int, known: np.ndarray | None = None) -> DataFrame:
    """The seeds of (``name``, text) rows: ``name``, mask, n_words, seed, around."""
    schema = with_fields(rows.select(name).schema, mask="string", n_words="int", seed="long", around="binary")

    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 500):  # bounds the arrays in memory
                part = batch.slice(start, 500)
                for mask, owner, n, key, around in seeds_of(part.column(1).to_pylist(), masks_of, window, span, known):
                    columns = [part.column(0).take(pa.array(owner)), pa.array([mask] * len(owner), pa.string()),
                               pa.array(n.astype(np.int32)), pa.array(key.view(np.int64)), _binary(around)]
                    yield pa.RecordBatch.from_arrays(columns, names=schema.names)

    return rows.mapInArrow(found, schema)


def _bit_table(seeds: DataFrame) -> np.ndarray:
    """One bit for each possible start of a hash, set where a seed has it; at most 2 ** (TABLE_POWER - 6) rows reach the driver."""
    slot = F.shiftrightunsigned("seed", 64 - TABLE_POWER)
    bit = F.call_function("shiftleft", F.lit(1).cast("long"), slot.bitwiseAND(F.lit(63)).cast("int"))
    filled = seeds.groupBy(F.shiftrightunsigned(slot, 6).alias("word")).agg(F.bit_or(bit).alias("bits")).toArrow()
    table = np.zeros(1 << (TABLE_POWER - 6), np.uint64)
    table[filled.column("word").to_numpy()] = filled.column("bits").to_numpy().view(np.uint64)
    return table


def best_windows(n_words: np.ndarray, text: np.ndarray, item: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray]:
    """Equal words in the best window of each pair of lined-up surroundings, and the window's size."""
    zero = np.zeros((len(n_words), 1), np.int64)
    inside = np.hstack([zero, np.cumsum(item > 0, axis=1)])
    equal = np.hstack([zero, np.cumsum((item == text) & (item > 0), axis=1)])
    size = np.minimum(n_words, window)
    most = np.where(n_words < WHOLE_BELOW, n_words, 0)
    for s in set(size[n_words >= WHOLE_BELOW].tolist()):
        rows = np.flatnonzero((size == s) & (n_words >= WHOLE_BELOW))
        within = inside[rows, s:] - inside[rows, :-s] == s
        most[rows] = np.where(within, equal[rows, s:] - equal[rows, :-s], 0).max(axis=1)
    return most, size


def _overlaps(docs: DataFrame, benchmark: DataFrame, text_col: str, item_col: str, item_text_col: str,
              masks: tuple[str, ...] = MASKS, window: int = WINDOW, min_share: float = MIN_SHARE) -> DataFrame:
    """(digest, item, equal_words, compared_words) of each text and item that share a passage."""
    span = max(map(len, (*masks, *SHORT_MASKS)))
    items = benchmark.select(F.col(f"`{item_col}`").alias("item"), text_or_empty(item_text_col).alias("text"))
    seeds = written(_seed_rows(items, "item", lambda n: masks_for(n, masks), window, span), "benchmark-seeds")
    used = tuple(sorted(r.mask for r in seeds.select("mask").distinct().collect()))
    texts = docs.select(F.md5(text_or_empty(text_col)).alias("digest"), text_or_empty(text_col).alias("text"))
    hits = _seed_rows(texts, "digest", lambda n: used, window, span, _bit_table(seeds)).select("digest", "seed", F.col("around").alias("text"))
    pairs = hits.join(seeds, "seed").select("digest", "item", "n_words", "text", "around")
    schema = with_fields(pairs.select("digest", "item").schema, equal_words="int", compared_words="int")

    def verified(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            text, item = (np.frombuffer(b"".join(batch.column(k).to_pylist()), "<u4").reshape(batch.num_rows, -1) if batch.num_rows
                          else np.zeros((0, 1), "<u4") for k in (3, 4))
            most, size = best_windows(batch.column(2).to_numpy().astype(np.int64), text, item, window)
            close = np.flatnonzero(most >= min_share * size)
            ids = [batch.column(k).take(pa.array(close)) for k in (0, 1)]
            scores = [pa.array(x[close].astype(np.int32)) for x in (most, size)]
            yield pa.RecordBatch.from_arrays([*ids, *scores], names=schema.names)

    best = F.max(F.struct("equal_words", "compared_words"))
    return pairs.mapInArrow(verified, schema).groupBy("digest", "item").agg(best.alias("best")).select("digest", "item", "best.*")


def find_overlaps(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", item_col: str = "item_id",
                  text_col: str = "text", **options) -> DataFrame:
    """One row for each document and benchmark item that share a passage: both ids,
    ``equal_words`` and ``compared_words`` of the best window."""
    # Stored, so that Spark knows its size before it joins the documents with it.
    found = written(_overlaps(docs, benchmark, text_col, item_col, text_col, **options), "overlaps")
    ids = docs.select(F.col(f"`{id_col}`").alias("id"), F.md5(text_or_empty(text_col)).alias("digest"))
    return ids.join(found, "digest").select(F.col("id").alias(id_col), F.col("item").alias(item_col), "equal_words", "compared_words")


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, text_col: str = "text", item_col: str = "item_id", **options) -> DataFrame:
    """The rows of ``docs`` that share no passage with any benchmark item."""
    found = _overlaps(docs, benchmark, text_col, item_col, "text", **options)
    digest = spare_name(docs, "digest")
    leaks = written(found.select(F.col("digest").alias(digest)).distinct(), "contaminated")
    marked = docs.withColumn(digest, F.md5(text_or_empty(text_col)))
    return marked.join(leaks, digest, "left_anti").select(*(f"`{c}`" for c in docs.columns))
