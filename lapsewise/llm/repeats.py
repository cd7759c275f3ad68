"""Find windows of fixed length that occur in several documents, and cut later copies.

Shared by the two exact de-duplications, which differ in how a window picks its key
and in how equal windows are found:

1. Every window picks a key from its own content, so equal windows pick equal keys.
   Neighbouring windows mostly pick the same spot, and such a run is one segment.
2. The keys alone are dealt to buckets, which name those that several documents have.
   Most text has none of them and goes no further.
3. The other segments are dealt to buckets by key, packed and compressed, and each
   bucket finds the windows that also start in a document with a smaller id.
4. The hits of a document are merged and cut from its text.

A bucket gets about ``BUCKET_BYTES`` of segments, so their number follows the size of the
data. Of equal segments in one batch of texts only the first document's travels: the
rest are hits already. A passage that every document holds thus reaches its bucket once
per batch, not once per document.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass, fields

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lapsewise.functions.ranking import with_positions
from lapsewise.functions.stored import written
from lapsewise.llm.columns import text_or_empty, with_fields

BUCKET_BYTES, BATCH_BYTES, PARCEL_BYTES = 10 << 20, 3 << 20, 12 << 20
CODEC = ("zstd", 3)
MIX = np.uint64(0x9E3779B97F4A7C15)


def squeezed(raw: bytes) -> bytes:
    """Compressed bytes after their original size."""
    return len(raw).to_bytes(8, "little") + pa.Codec(*CODEC).compress(raw, asbytes=True)


def restored(blob: bytes) -> bytes:
    return pa.Codec(*CODEC).decompress(blob[8:], int.from_bytes(blob[:8], "little"), asbytes=True)


@dataclass
class Segments:
    """Runs of windows: where the content of each lies in ``data``, sort key, document, first unit and number of windows.

    Fresh segments overlap in the texts they come from; ``take`` gives each its own copy, end to end."""

    data: np.ndarray
    offsets: np.ndarray
    lengths: np.ndarray
    keys: np.ndarray
    docs: np.ndarray
    starts: np.ndarray
    windows: np.ndarray

    def take(self, which: np.ndarray) -> Segments:
        data, lengths = self.data[spread(self.offsets[which], self.lengths[which])], self.lengths[which]
        return Segments(data, np.cumsum(lengths) - lengths, lengths, *(x[which] for x in (self.keys, self.docs, self.starts, self.windows)))

    def packed(self) -> bytes:
        parts = [self.lengths.astype("<u4"), self.keys.astype("<u4"), self.docs.astype("<i8"),
                 self.starts.astype("<i8"), self.windows.astype("u1"), self.data]
        # Documents and starts grow slowly, so their differences compress well.
        parts[2], parts[3] = np.diff(parts[2], prepend=0), np.diff(parts[3], prepend=0)
        raw = b"".join([len(self.lengths).to_bytes(8, "little"), *(np.ascontiguousarray(p).tobytes() for p in parts)])
        return squeezed(raw)

    @staticmethod
    def joined(parts: list[Segments]) -> Segments:
        """Segments of several ``take`` results."""
        whole = Segments(*(np.concatenate([getattr(p, f.name) for p in parts]) for f in fields(Segments)))
        whole.offsets = np.cumsum(whole.lengths) - whole.lengths
        return whole

    @staticmethod
    def unpacked(blobs: list[bytes]) -> Segments:
        columns: list[list[np.ndarray]] = [[] for _ in range(6)]
        for blob in blobs:
            raw = restored(blob)
            n, at = int.from_bytes(raw[:8], "little"), 8
            for column, kind in zip(columns, ("<u4", "<u4", "<i8", "<i8", "u1", "u1"), strict=True):
                count = n if column is not columns[5] else len(raw) - at
                column.append(np.frombuffer(raw, kind, count, at))
                at += column[-1].nbytes
            columns[2][-1], columns[3][-1] = np.cumsum(columns[2][-1]), np.cumsum(columns[3][-1])
        lengths, keys, docs, starts, windows, data = (np.concatenate(c) for c in columns)
        lengths = lengths.astype(np.int64)
        return Segments(data, np.cumsum(lengths) - lengths, lengths, keys, docs, starts, windows.astype(np.int64))


def spread(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """``starts[0], starts[0] + 1, ...``: each start and the ``counts - 1`` numbers after it."""
    before = np.cumsum(counts) - counts
    return np.repeat(starts - before, counts) + np.arange(int(counts.sum()))


def mixed(h: np.ndarray) -> np.ndarray:
    h = (h ^ (h >> np.uint64(32))) * MIX
    return h ^ (h >> np.uint64(29))


def content_hashes(s: Segments) -> tuple[np.ndarray, np.ndarray]:
    """Two independent 64-bit hashes of each segment's content."""
    padded = np.concatenate([s.data, np.zeros(8, np.uint8)])
    words = np.ndarray(len(s.data) + 1, "<u8", padded, strides=(1,))
    a, b = s.lengths.astype(np.uint64), ~s.lengths.astype(np.uint64)
    for k in range(0, int(s.lengths.max(initial=0)), 8):
        on = np.flatnonzero(s.lengths > k)
        left = np.minimum(s.lengths[on] - k, 8).astype(np.uint64) * np.uint64(8)
        word = words[s.offsets[on] + k] & (~np.uint64(0) >> (np.uint64(64) - left))
        a[on], b[on] = mixed(a[on] + word), mixed((b[on] ^ word) * np.uint64(0xD6E8FEB86659FD93))
    return a, b


def later_copies(s: Segments) -> np.ndarray:
    """True for segments that equal one of a document with a smaller id."""
    if not len(s.lengths):
        return np.zeros(0, bool)
    a, b = content_hashes(s)
    order = np.lexsort((s.docs, b, a))
    new = np.concatenate([[True], (np.diff(a[order]) != 0) | (np.diff(b[order]) != 0)])
    first = s.docs[order][np.flatnonzero(new)[np.cumsum(new) - 1]]
    later = np.zeros(len(order), bool)
    later[order] = s.docs[order] > first
    return later


def in_several_documents(docs: np.ndarray, *keys: np.ndarray) -> np.ndarray:
    """True where the same keys occur with at least two documents."""
    if not len(docs):
        return np.zeros(0, bool)
    order = np.lexsort(keys)
    new = np.concatenate([[True], np.logical_or.reduce([np.diff(k[order]) != 0 for k in keys])])
    at = np.flatnonzero(new)
    mixed_group = np.minimum.reduceat(docs[order], at) != np.maximum.reduceat(docs[order], at)
    result = np.zeros(len(docs), bool)
    result[order] = mixed_group[np.cumsum(new) - 1]
    return result


def _hits(s: Segments) -> np.ndarray:
    """(document, first unit * 256 + number of windows) of each segment."""
    return np.stack([s.docs, s.starts * 256 + s.windows], 1).astype("<i8")


PARCEL = "bucket int, segments binary, hits binary"


def _parcels(s: Segments, buckets: int, hits: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Segments packed by bucket; ``hits``, which are settled, travel along with any of them."""
    bucket = (mixed(s.keys.astype(np.uint64)) >> np.uint64(20)) % np.uint64(buckets)
    order = np.argsort(bucket, kind="stable")
    at = np.flatnonzero(np.diff(bucket[order].astype(np.int64), prepend=-1))
    rows = [{"bucket": int(bucket[part[0]]), "segments": s.take(part).packed(), "hits": None}
            for part in (np.split(order, at[1:]) if len(order) else [])]
    if len(hits):
        rows.append({"bucket": int(hits[0, 0]) % buckets, "segments": None, "hits": hits.tobytes()})
    yield pa.RecordBatch.from_pylist(rows, schema=pa.schema([("bucket", pa.int32()), ("segments", pa.binary()), ("hits", pa.binary())]))


def _pairs(docs: np.ndarray, keys: np.ndarray) -> np.ndarray:
    return mixed(docs.astype(np.uint64) * MIX + keys.astype(np.uint64))


def _squeeze_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = pa.array([squeezed(t.as_py()) for t in batch.column(1)], pa.binary())
        yield pa.RecordBatch.from_arrays([batch.column(0), texts], names=["doc", "text"])


def _in_batches(batches: Iterator[pa.RecordBatch], squeezed_texts: bool = False) -> Iterator[list[tuple]]:
    """Rows gathered until their texts, the second column, fill ``BATCH_BYTES``."""
    rows, size = [], 0
    for batch in batches:
        for i in range(batch.num_rows):
            doc, text, *more = (c[i] for c in batch.columns)
            rows.append((doc.as_py(), restored(text.as_py()) if squeezed_texts else text.as_py(), *more))
            size += len(rows[-1][1])
            if size >= BATCH_BYTES:
                yield rows
                rows, size = [], 0
    if rows:
        yield rows


def _numbers(values: pa.Scalar) -> np.ndarray:
    return values.values.to_numpy() if values.is_valid else np.zeros(0, np.int64)


def cut_repeats(
    docs: DataFrame, segments_of: Callable[[list[int], list[bytes]], Segments],
    repeated: Callable[[Segments], np.ndarray], cut: Callable[[bytes, np.ndarray, np.ndarray], dict],
    result: dict[str, str], id_col: str, text_col: str,
) -> DataFrame:
    """``id_col`` and what ``cut`` makes of each text and its hits.

    ``segments_of`` deals out the windows of some texts. ``repeated`` marks, among the
    windows of all segments of a bucket in order, those that also start in a document
    with a smaller id. ``cut`` gets a text, and the first unit and number of windows of
    each hit; it returns the columns ``result``.

    Where ids repeat, rows are told apart by their place in the order of ids and texts,
    and that place decides which of them is earlier.
    """
    ids = docs.where(F.col(id_col).isNotNull()).groupBy(id_col).count()
    if not ids.where(F.col("count") > 1).isEmpty():
        steps = segments_of, repeated, cut, result
        rows = docs.select(F.col(id_col).cast("bigint").alias("id"), text_or_empty(text_col).alias("text"))
        placed = written(with_positions(rows.where("id IS NOT NULL"), [F.col("id"), F.col("text")], name="place"), "placed")
        found = cut_repeats(placed, *steps, "place", "text").join(placed.select("place", "id"), "place")
        columns = [F.col("id").alias(id_col), *result]
        return found.select(*columns).union(cut_repeats(rows.where("id IS NULL"), *steps, "id", "text").select(*columns))
    rows = docs.select(F.col(id_col).cast("bigint").alias("doc"), text_or_empty(text_col).cast("binary").alias("text"))
    total = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    # Keys take about a quarter of the text's size, and so do the segments that share one.
    buckets = max(8, total // (2 * BUCKET_BYTES))

    def dealt_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for some in _in_batches(batches):
            s = segments_of([r[0] for r in some], [r[1] for r in some])
            _, once = np.unique(_pairs(s.docs, s.keys), return_index=True)
            once.sort()
            none = np.zeros(len(once), np.int64)
            yield from _parcels(Segments(s.data[:0], none, none, s.keys[once], s.docs[once], none, none), buckets, none[:0])

    def shared_keys(table: pa.Table) -> pa.Table:
        s = Segments.unpacked(table.column("segments").to_pylist())
        shared = in_several_documents(s.docs, s.keys)
        return pa.table({"doc": s.docs[shared], "key": s.keys[shared].view(np.int32)})

    def dealt(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def parcels() -> Iterator[pa.RecordBatch]:
            s = Segments.joined(held)
            later = later_copies(s)
            yield from _parcels(s.take(np.flatnonzero(~later)), buckets, _hits(s)[later])

        held: list[Segments] = []
        for some in _in_batches(batches, squeezed_texts=True):
            s = segments_of([r[0] for r in some], [r[1] for r in some])
            shared = [_pairs(np.full(len(k), doc), k) for doc, _, keys in some for k in [_numbers(keys).astype(np.int32).view(np.uint32)]]
            held.append(s.take(np.flatnonzero(np.isin(_pairs(s.docs, s.keys), np.concatenate(shared)))))
            # Small parcels compress badly, so a few batches share them.
            if sum(len(h.data) for h in held) >= PARCEL_BYTES:
                yield from parcels()
                held.clear()
        if held:
            yield from parcels()

    def found(table: pa.Table) -> pa.Table:
        hits = [np.frombuffer(h, "<i8").reshape(-1, 2) for h in table.column("hits").drop_null().to_pylist()]
        if packed := table.column("segments").drop_null().to_pylist():
            s = Segments.unpacked(packed)
            later = later_copies(s)
            hits.append(_hits(s)[later])
            # What is left can only match other texts around the same key.
            left = np.flatnonzero(~later)
            rest = s.take(left[in_several_documents(s.docs[left], s.keys[left])])
            if len(rest.keys):
                hit = repeated(rest)
                starts = spread(rest.starts, rest.windows)[hit]
                hits.append(np.stack([np.repeat(rest.docs, rest.windows)[hit], starts * 256 + 1], 1))
        both = np.concatenate(hits)
        return pa.table({"doc": both[:, 0], "span": both[:, 1]})

    def finished(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            made = []
            for text, spans in zip(batch.column(1), batch.column(2)):
                packed = _numbers(spans)
                made.append(cut(restored(text.as_py()), packed // 256, packed % 256))
            columns = pa.RecordBatch.from_pylist(made, schema=pa.schema([(n, types[k]) for n, k in result.items()]))
            yield pa.RecordBatch.from_arrays([batch.column(0), *columns.columns], names=[id_col, *result])

    types = {"long": pa.int64(), "binary": pa.binary(), "string": pa.string()}
    known = rows.where("doc IS NOT NULL")
    shared = known.mapInArrow(dealt_keys, PARCEL).groupBy("bucket").applyInArrow(shared_keys, "doc long, key int")
    # Texts cross the network twice, squeezed.
    small = rows.mapInArrow(_squeeze_texts, rows.schema)
    marked = small.join(shared.groupBy("doc").agg(F.collect_list("key").alias("keys")), "doc").select("doc", "text", "keys")
    hits = marked.mapInArrow(dealt, PARCEL).groupBy("bucket").applyInArrow(found, "doc long, span long")
    spans = hits.groupBy("doc").agg(F.collect_list("span").alias("spans"))
    schema = with_fields(rows.select(F.col("doc").alias(id_col)).schema, **result)
    return small.join(spans, "doc", "left").select("doc", "text", "spans").mapInArrow(finished, schema)
