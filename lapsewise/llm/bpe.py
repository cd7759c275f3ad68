"""Byte-level BPE token ids of whole texts, and back.

Texts of up to ``CHUNK`` characters are encoded as they are. A longer one is cut into
chunks that overlap, which separate tasks split into pre-tokens. A chunk starts in
the middle of a pre-token as often as not, but where its boundaries meet those of the
chunk before it, both go on alike, since a split depends only on what follows. There
the chunks are stitched into pieces, which separate tasks encode. If two chunks don't
meet within their overlap (one word may be longer than that), the split runs on from
the last sure boundary until it meets the next chunk's. Pieces end after a character
that isn't white space, so that each splits alone as it does in the whole text.

Decoding looks up the bytes of each id and joins them; a character may be spread over
several ids, so the result is bytes, not text.

Null and empty texts have no ids. Special tokens in a text are ordinary text.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lapsewise.llm.columns import map_batches, text_or_empty, with_fields

#: How byte-level BPE vocabularies of this family split a text before merging bytes.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
CHUNK, OVERLAP = 50_000, 1_000


def read_ranks(path: str) -> dict[bytes, int]:
    """The vocabulary: a base64 byte string and its rank on each line."""
    with open(path, "rb") as lines:
        return {base64.b64decode(a): int(b) for a, b in map(bytes.split, lines)}


def boundaries(text: str, pattern: str) -> np.ndarray:
    """Where pre-tokens start."""
    return np.fromiter((m.start() for m in regex.finditer(pattern, text)), np.int64)


def pieces(chunks: list[tuple[int, str, np.ndarray]], pattern: str) -> list[str]:
    """Join overlapping chunks (start, text, boundaries within it) of one text and cut it
    where pre-tokens surely start after a character that isn't white space."""
    cut, (start, text, own) = [], chunks[0]
    for next_start, next_text, theirs in chunks[1:]:
        joined = text + next_text[start + len(text) - next_start :]
        offset = next_start - start
        common = np.intersect1d(own, theirs + offset, assume_unique=True)
        at = next((c for c in common.tolist() if c > 0 and not text[c - 1].isspace()), None)
        if at is None:  # the last pre-token runs on into the next chunk
            own = np.concatenate([own[:-1], boundaries(joined[own[-1] :], pattern) + own[-1]])
            text = joined
            continue
        cut.append(text[:at])
        text, start = joined[at:], start + at
        own = theirs[theirs + offset >= at] + offset - at
    return [*cut, text]


def _encoded(rows: DataFrame, text: str, into: str, ranks: dict[bytes, int], pattern: str) -> DataFrame:
    """``rows`` with the column ``text``, the last one, replaced by the ids as little-endian unsigned 32-bit integers."""

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = tiktoken.Encoding("ranks", pat_str=pattern, mergeable_ranks=ranks, special_tokens={})
        for batch in batches:
            ids = [np.array(bpe.encode_ordinary(t.as_py()), "<u4").tobytes() for t in batch.column(batch.num_columns - 1)]
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(ids, pa.binary())], names=names)

    schema = with_fields(rows.drop(text).schema, **{into: "binary"})
    names = schema.names
    return rows.mapInArrow(encoded, schema)


def encode(docs: DataFrame, ranks: dict[bytes, int], id_col: str = "doc_id", text_col: str = "text",
           into: str = "token_ids", pattern: str = PATTERN, chunk: int = CHUNK, overlap: int = OVERLAP) -> DataFrame:
    """``id_col`` and ``into``, the token ids of each text as little-endian unsigned 32-bit integers."""
    rows = docs.select(F.col(id_col).alias("id"), text_or_empty(text_col).alias("text"))
    short = _encoded(rows.where(F.length("text") <= chunk), "text", into, ranks, pattern)
    long = rows.where(F.length("text") > chunk).select(F.monotonically_increasing_id().alias("row"), "id", "text")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                text = batch.column(2)[i].as_py()
                for start in range(0, max(1, len(text) - overlap), chunk):
                    part = [pa.array([start], pa.int64()), pa.array([text[start : start + chunk + overlap]])]
                    yield pa.RecordBatch.from_arrays([*batch.slice(i, 1).columns[:2], *part], names=["row", "id", "start", "text"])

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [boundaries(t.as_py(), pattern).tobytes() for t in batch.column(3)]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(found, pa.binary())], names=[*batch.schema.names, "bounds"])

    def stitched(table: pa.Table) -> pa.Table:
        chunks = [(r["start"], r["text"], np.frombuffer(r["bounds"], np.int64)) for r in table.sort_by("start").select(["start", "text", "bounds"]).to_pylist()]
        texts = pieces(chunks, pattern)
        first = table.select(["row", "id"]).take(pa.array([0] * len(texts)))
        return first.append_column("start", pa.array(range(len(texts)), pa.int64())).append_column("text", pa.array(texts, pa.string()))

    def joined(table: pa.Table) -> pa.Table:
        ids = b"".join(table.sort_by("start").column(into).to_pylist())
        return table.select(["id"]).slice(0, 1).append_column(into, pa.array([ids], pa.binary()))

    parts = with_fields(long.select("row", "id").schema, start="long", text="string")
    chunks = long.mapInArrow(cut, parts).repartition("row", "start")
    bounded = chunks.mapInArrow(split, with_fields(parts, bounds="binary"))
    whole = bounded.groupBy("row").applyInArrow(stitched, parts).repartition("row", "start")
    result = _encoded(whole, "text", into, ranks, pattern).groupBy("row").applyInArrow(joined, short.schema)
    return short.union(result).withColumnRenamed("id", id_col)


def decode(encoded: DataFrame, ranks: dict[bytes, int], ids_col: str = "token_ids", into: str = "decoded") -> DataFrame:
    """``encoded`` with a binary column ``into``: the bytes of each row's ids, joined. Null ids give null."""

    def decoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces_of = [b""] * (max(ranks.values()) + 1)
        for piece, rank in ranks.items():
            pieces_of[rank] = piece
        for batch in batches:
            ids = batch.column(at).to_pylist()
            texts = [None if x is None else b"".join(map(pieces_of.__getitem__, np.frombuffer(x, "<u4").tolist())) for x in ids]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.binary())], names=names)

    at, names = encoded.columns.index(ids_col), [*encoded.columns, into]
    return map_batches(encoded, decoded, with_fields(encoded.schema, **{into: "binary"}))
