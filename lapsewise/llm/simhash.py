"""Near-duplicate documents by SimHash fingerprints.

A fingerprint bit is set if it is set in more than half of the hashes of the
text's word shingles, so texts that share most shingles get fingerprints that
differ in few bits. To find all pairs within ``max_bits`` of each other, the 64
bits are cut into blocks: two close fingerprints agree on at least
``blocks - max_bits`` whole blocks, so a join on every choice of that many blocks
meets each close pair, and a bit count verifies it.

Documents with one fingerprint are one node, so thousands of copies cost no more
than one; a fingerprint has at most a few thousand others within two bits.

Null and empty texts have fingerprint zero and are linked like any other. Repeated
rows are copies of each other. An empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from lapsewise.functions.stored import written
from lapsewise.llm.columns import map_batches, spare_name, text_or_empty, with_fields
from lapsewise.llm.components import connected_components

SEED = 42


def fingerprint(text: bytes, shingle_words: int) -> int:
    """The 64-bit fingerprint of one UTF-8 text; a text shorter than a shingle is one shingle."""
    words = text.lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    span = min(shingle_words, len(words)) - 1
    starts = [0, *(ends[: len(words) - span - 1] + 1).tolist()]
    hashes = np.fromiter(
        map(xxh64_intdigest, map(joined.__getitem__, map(slice, starts, ends[span:].tolist())), repeat(SEED)),
        np.uint64, len(starts),
    )
    counts = np.zeros(64, np.int64)
    for part in range(0, len(hashes), 1 << 16):
        bits = np.unpackbits(hashes[part : part + (1 << 16)].astype(">u8").view(np.uint8))
        counts += bits.reshape(-1, 64).sum(0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * counts > len(hashes)).tobytes(), "big")


def add_fingerprints(docs: DataFrame, into: str, text_col: str = "text", shingle_words: int = 3,
                     keep: list[str] | None = None) -> DataFrame:
    """The columns ``keep`` of ``docs`` (all, if not given) and a long column ``into``
    that holds the fingerprint's 64 bits."""
    keep = docs.columns if keep is None else keep
    text = spare_name(docs, "hashed_text")
    rows = docs.select(*(f"`{c}`" for c in keep), text_or_empty(text_col).cast("binary").alias(text))

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = np.array([fingerprint(t.as_py(), shingle_words) for t in batch.column(len(keep))], np.uint64)
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[: len(keep)], pa.array(prints.view(np.int64))], names=[*keep, into]
            )

    schema = with_fields(rows.drop(text).schema, **{into: "long"})
    return map_batches(rows, hashed, schema)


def close_pairs(prints: DataFrame, column: str, max_bits: int = 2, blocks: int = 6) -> DataFrame:
    """All pairs ``a < b`` of distinct values of ``column`` that differ in at most ``max_bits`` bits."""
    if not 0 <= max_bits < blocks <= 64:
        raise ValueError("max_bits must be below the number of blocks")
    value = F.col("print")
    edges = [round(64 * i / blocks) for i in range(blocks + 1)]
    masks = [sum(((1 << (hi - lo)) - 1) << lo for lo, hi in chosen)
             for chosen in combinations(list(zip(edges, edges[1:])), blocks - max_bits)]
    signed = [m - (1 << 64) if m >= 1 << 63 else m for m in masks]
    keys = prints.select(F.col(column).alias("print")).distinct().select(
        "print", F.posexplode(F.array(*(value.bitwiseAND(F.lit(m)) for m in signed))).alias("choice", "block")
    )
    left, right = keys.withColumnRenamed("print", "a"), keys.withColumnRenamed("print", "b")
    differing = F.col("a").bitwiseXOR(F.col("b"))
    # A pair that agrees on more blocks than needed meets under several choices; the first one reports it.
    first = F.coalesce(*(F.when(differing.bitwiseAND(F.lit(m)) == 0, F.lit(i)) for i, m in enumerate(signed)))
    return left.join(right, ["choice", "block"]).where(
        (F.col("a") < F.col("b")) & (F.bit_count(differing) <= max_bits) & (F.col("choice") == first)
    ).select("a", "b")


def near_duplicate_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                          shingle_words: int = 3, max_bits: int = 2) -> DataFrame:
    """``id_col``, ``fingerprint`` (long) and ``component_id``, the smallest id in the
    document's group of directly or indirectly linked documents."""
    prints = written(add_fingerprints(docs, "fingerprint", text_col, shingle_words, [id_col]), "fingerprints")
    groups = connected_components(close_pairs(prints, "fingerprint", max_bits)).withColumnRenamed("node", "fingerprint")
    # One row per distinct fingerprint: copies never meet in a join or a window.
    firsts = prints.groupBy("fingerprint").agg(F.min(id_col).alias("first")).join(groups, "fingerprint", "left")
    firsts = written(firsts.select("fingerprint", "first", F.coalesce("root", "fingerprint").alias("root")), "groups")
    lowest = firsts.groupBy("root").agg(F.min("first").alias("component_id"))
    return prints.join(firsts.join(lowest, "root").select("fingerprint", "component_id"), "fingerprint", "left").select(
        id_col, "fingerprint", "component_id"
    )


def one_per_group(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                  shingle_words: int = 3, max_bits: int = 2) -> DataFrame:
    """The rows of ``docs`` whose id is the smallest of their near-duplicate group.

    Rows that share an id but not their text are judged apart; rows without an id all stay.
    """
    row = spare_name(docs, "id_and_text")
    known = docs.where(F.col(id_col).isNotNull()).withColumn(row, F.struct(F.col(id_col).alias("id"), F.xxhash64(text_col).alias("text")))
    groups = near_duplicate_groups(known, row, text_col, shingle_words, max_bits)
    # Texts of rows that are their group's first and occur once, nearly all, never leave their task.
    special = written(groups.groupBy(row).agg(
        F.count(F.lit(1)).alias("copies"), F.first(F.col(row) != F.col("component_id")).alias("later")
    ).where("later OR copies > 1").select(row, "later"), "repeated-rows")
    again = known.join(special.where(~F.col("later")).select(row), row, "left_semi").dropDuplicates([row])
    first = known.join(special.select(row), row, "left_anti").unionByName(again).select(*(f"`{c}`" for c in docs.columns))
    return first.union(docs.where(F.col(id_col).isNull()))
