"""Nearest neighbours of chosen vectors through balanced posting lists.

A bounded sample of the vectors is halved again and again, each time at the median of its
widest direction, which gives clusters of equal size. Every vector goes to the list of its
nearest centre, and near a boundary to the lists on the other side too. A small graph links
each centre to its nearest ones; searches walk it from a few entry points and keep the lists
whose centre is at most ``reach`` times as far away as the nearest one. ``reach`` is settled
on the sample: the smallest that finds the wanted share of the true neighbours there.

Equal vectors are one entry with its smallest ids, so thousands of copies cost no more than
one. Vectors that are null, zero, hold null or non-finite numbers, or are shorter than the
longest take no part. Repeated rows count once; rows that share an id but not their vector
count apart, except that none is its own neighbour. An empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lapsewise.functions.stored import written
from lapsewise.llm.blocks import paired_blocks

#: Vectors a posting list should hold, vectors sampled to place the centres, and sampled vectors behind a centre.
LIST_ROWS, SAMPLE_ROWS, CENTRE_ROWS = 128, 8192, 16
#: A vector also joins lists whose centre is so many times as far as the nearest, up to so many lists.
BOUNDARY, COPIES = 1.02, 4
#: Share of the true neighbours that the lists must hold on the sample.
WANTED_RECALL = 0.97
#: Lists that a query reads before the others.
FIRST_LISTS = 16
#: Vectors of a posting list that meet in one task.
BLOCK_ROWS = 16_384


@dataclass(frozen=True)
class Lists:
    """Centres of the posting lists, the links between them, and how far a search reaches."""

    centres: np.ndarray
    links: np.ndarray
    reach: float = 1.0

    def walk(self, points: np.ndarray, reach: float) -> np.ndarray:
        """Distance of each point to the centres that its walk meets, infinite for the others."""
        found = np.full((len(points), len(self.centres)), np.inf)
        opened = np.zeros(found.shape, bool)
        entries = np.unique(np.linspace(0, len(self.centres) - 1, 16).astype(int))
        row, to = np.repeat(np.arange(len(points)), len(entries)), np.tile(entries, len(points))
        while len(row):
            found[row, to] = np.sqrt(((points[row] - self.centres[to]) ** 2).sum(1))
            near = (found <= reach * found.min(1, keepdims=True)) & ~opened
            opened |= near
            row, at = np.nonzero(near)
            fresh = np.zeros(found.shape, bool)
            fresh[np.repeat(row, self.links.shape[1]), self.links[at].ravel()] = True
            row, to = np.nonzero(fresh & np.isinf(found))
        return found


def balanced_centres(points: np.ndarray, lists: int) -> np.ndarray:
    """Means of ``lists`` groups, made by halving the largest one until there are enough."""
    groups = [np.arange(len(points))]
    while len(groups) < min(lists, len(points)):
        group = groups.pop(max(range(len(groups)), key=lambda i: len(groups[i])))
        inside = points[group] - points[group].mean(0)
        widest = inside[(inside ** 2).sum(1).argmax()]
        for _ in range(8):
            widest = inside.T @ (inside @ widest)
            widest /= np.linalg.norm(widest) or 1.0
        order = group[np.argsort(inside @ widest, kind="stable")]
        groups += [order[: len(order) // 2], order[len(order) // 2 :]]
    return np.stack([points[g].mean(0) for g in groups])


def fit_lists(sample: np.ndarray, lists: int, k: int, wanted: float = WANTED_RECALL) -> Lists:
    """Centres for ``lists`` posting lists, and the reach that finds ``wanted`` of the
    ``k`` nearest neighbours of up to 256 sampled vectors among the sample."""
    centres = balanced_centres(sample, lists)
    apart = _squares(centres, centres)
    np.fill_diagonal(apart, np.inf)
    fitted = Lists(centres, np.argsort(apart, 1)[:, :24])
    asked = sample[:: max(1, len(sample) // 256)]
    true = np.argsort(_squares(asked, sample), 1)[:, 1 : k + 1]
    held = _memberships(fitted, sample)
    met = fitted.walk(asked, 2.0)
    for reach in np.arange(1.02, 2.0, 0.02):
        read = met <= reach * met.min(1, keepdims=True)
        if np.mean([held[t][:, r].any(1).mean() for t, r in zip(true, read)] or [1]) >= wanted:
            break
    return Lists(centres, fitted.links, float(reach))


def _squares(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.maximum((a ** 2).sum(1)[:, None] + (b ** 2).sum(1) - 2 * a @ b.T, 0)


def _memberships(lists: Lists, points: np.ndarray) -> np.ndarray:
    """Which lists hold each point: that of its nearest centre, and those just behind it."""
    member = np.zeros((len(points), len(lists.centres)), bool)
    for low in range(0, len(points), 1024):
        far = lists.walk(points[low : low + 1024], 1.1)
        order = np.argsort(far, 1, kind="stable")[:, :COPIES]
        ranked = np.take_along_axis(far, order, 1)
        np.put_along_axis(member[low : low + 1024], order, ranked <= BOUNDARY * ranked[:, :1], 1)
    return member


def _usable(vector: Column) -> Column:
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def _matrix(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    values = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return values.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(values), -1)


def nearest(vectors: DataFrame, asked: Column, k: int = 10, id_col: str = "vec_id",
            vector_col: str = "embedding", sample_rows: int = SAMPLE_ROWS) -> DataFrame:
    """``query_id``, ``rank`` from 1, ``vec_id`` and ``score``: the nearest found for each row
    that ``asked`` selects, by Euclidean distance, ties to the smaller id.

    Every usable vector is in the lists; only the centres rest on ``sample_rows`` vectors.
    """
    rows = vectors.select(F.col(id_col).alias("id"), F.col(vector_col).alias("vector"), asked.alias("asked"))
    rows = written(rows.where(F.col("id").isNotNull() & _usable(F.col("vector"))), "usable-vectors")
    width = rows.agg(F.max(F.size("vector"))).first()[0] or 0
    rows = rows.where(F.size("vector") == width)
    # More than k + 1 copies of a vector never matter: they are all equally near and the smallest ids win.
    place = F.row_number().over(Window.partitionBy("vector").orderBy("id"))
    entries = rows.select("id", "vector").distinct().withColumn("place", place).where(F.col("place") <= k + 1)
    entries = written(entries.groupBy("vector").agg(F.array_sort(F.collect_list("id")).alias("ids")), "entries")
    total = entries.count()
    sample = entries.orderBy(F.xxhash64("vector"), F.col("ids")[0]).limit(sample_rows).select("vector").toArrow()
    if not total:
        return vectors.sparkSession.createDataFrame([], "query_id bigint, rank int, vec_id bigint, score double")
    count = max(1, min(total // LIST_ROWS, sample.num_rows // CENTRE_ROWS))
    lists = fit_lists(_matrix(sample["vector"]), count, k)

    postings = written(entries.mapInArrow(_post(lists), "list int, first boolean, vector array<double>, ids array<bigint>"), "postings")
    sizes = np.zeros(count, np.int64)
    for row in postings.where("first").groupBy("list").count().collect():
        sizes[row[0]] = row[1]
    queries = written(rows.where("asked").groupBy("vector").agg(F.min("id").alias("query")), "queries")
    probes = written(queries.mapInArrow(_probe(lists, sizes, k), "list int, turn int, query bigint, vector array<double>"), "probes")

    def read(asked: DataFrame) -> DataFrame:
        left, right, keys = paired_blocks(postings, asked, "list", "vector", "query", BLOCK_ROWS)
        return left.groupBy(*keys).cogroup(right.groupBy(*keys)).applyInArrow(_compare(k), "query bigint, score double, id bigint")

    def best_of(met: DataFrame) -> DataFrame:
        return met.groupBy("query").agg(F.slice(F.array_sort(F.collect_set(F.struct("score", "id"))), 1, k + 1).alias("best"))

    # What the first lists hold bounds what the others have to report.
    ahead = written(best_of(read(probes.where(F.col("turn") < FIRST_LISTS).withColumn("within", F.lit(float("inf"))))), "nearest-lists")
    within = ahead.select("query", F.coalesce(F.get("best", F.lit(k)).score, F.lit(float("inf"))).alias("within"))
    later = read(probes.where(F.col("turn") >= FIRST_LISTS).join(within, "query"))
    best = best_of(ahead.select("query", F.inline("best")).union(later))
    answers = rows.where("asked").select("id", "vector").distinct().join(queries.join(best, "query"), "vector")
    others = F.slice(F.filter("best", lambda b: b.id != F.col("id")), 1, k)
    return answers.select(F.col("id").alias("query_id"), F.posexplode(others).alias("at", "found")).select(
        "query_id", (F.col("at") + 1).cast("int").alias("rank"), F.col("found.id").alias("vec_id"), F.col("found.score").alias("score")
    )


def _post(lists: Lists):
    """Copy each entry to its posting lists."""

    def post(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for low in range(0, batch.num_rows, 1024):
                part = batch.slice(low, 1024)
                points = _matrix(part.column("vector"))
                row, to = np.nonzero(_memberships(lists, points))
                first = np.diff(row, prepend=-1) != 0
                copied = part.take(pa.array(row))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(to, pa.int32()), pa.array(first), copied.column("vector").cast(pa.list_(pa.float64())), copied.column("ids")],
                    names=["list", "first", "vector", "ids"],
                )

    return post


def _probe(lists: Lists, sizes: np.ndarray, k: int):
    """Send each query to the lists within reach; to all of them where those hold too few vectors."""

    def probe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for low in range(0, batch.num_rows, 1024):
                part = batch.slice(low, 1024)
                far = lists.walk(_matrix(part.column("vector")), lists.reach)
                read = far <= lists.reach * far.min(1, keepdims=True)
                read |= ((read * sizes).sum(1) <= k)[:, None]
                read &= sizes > 0
                turn = np.argsort(np.argsort(np.where(read, far, np.nan), 1), 1)
                row, to = np.nonzero(read)
                sent = part.take(pa.array(row))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(to, pa.int32()), pa.array(turn[row, to], pa.int32()), sent.column("query"), sent.column("vector").cast(pa.list_(pa.float64()))],
                    names=["list", "turn", "query", "vector"],
                )

    return probe


def _compare(k: int):
    """The ``k + 1`` nearest of a block of a posting list for each query, as far as they are ``within`` its bound."""

    def compare(postings: pa.Table, probes: pa.Table) -> pa.Table:
        found = [(np.zeros(0, np.int64), np.zeros(0), np.zeros(0, np.int64))]
        if postings.num_rows and probes.num_rows:
            held, ids = _matrix(postings["vector"]), postings["ids"].combine_chunks()
            starts, flat = ids.offsets.to_numpy(), ids.values.to_numpy()
            points, asked, within = _matrix(probes["vector"]), probes["query"].to_numpy(), probes["within"].to_numpy()
            for low in range(0, len(points), 256):
                part = slice(low, low + 256)
                found.append(_nearest_of(points[part], asked[part], within[part], held, starts, flat, k + 1))
        query, score, vec = map(np.concatenate, zip(*found))
        return pa.table({"query": query, "score": score, "id": vec})

    return compare


def _nearest_of(points: np.ndarray, asked: np.ndarray, within: np.ndarray, held: np.ndarray, starts: np.ndarray, flat: np.ndarray, k: int):
    """Queries, scores and ids; the ids of vector ``i`` are ``flat[starts[i]:starts[i + 1]]``."""
    rough = _squares(points, held)
    bound = np.partition(rough, k - 1, 1)[:, k - 1] if len(held) > k else rough.max(1)
    # The matrix product is off in the last digits: what may be as near as the k-th is measured exactly.
    slack = 1e-12 * ((points ** 2).sum(1).max() + (held ** 2).sum(1).max())
    row, at = np.nonzero(rough <= np.minimum(bound, within ** 2)[:, None] + slack)
    score = np.sqrt(((points[row] - held[at]) ** 2).sum(1))
    copies = starts[at + 1] - starts[at]
    row, score = np.repeat(row, copies), np.repeat(score, copies)
    vec = flat[np.repeat(starts[at], copies) + np.arange(len(row)) - np.repeat(np.cumsum(copies) - copies, copies)]
    order = np.lexsort((vec, score, row))
    row, score, vec = row[order], score[order], vec[order]
    rank = np.arange(len(row)) - np.searchsorted(row, row)
    return asked[row[rank < k]], score[rank < k], vec[rank < k]
