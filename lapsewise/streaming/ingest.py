"""Stream sales lines into mergeable state, exactly once.

One streaming query reads the lines and, per micro-batch (``foreachBatch``):

* writes the batch's complete lines to the clean sink and its incomplete
  ones to the quarantine sink, each under ``batch=<id>``;
* adds the batch's partial aggregates to four stored state tables in the same
  way: channel line counts, channel-day sums, (client, product) pairs and
  per-order partials.

A batch never reads or rewrites what earlier ones stored, so its cost does not
grow with the state; ``read_state`` combines the partial rows of all batches.
Late lines simply add to their old order or day; no order is closed by time,
so no watermark drops anything.  The query's checkpoint records which batches
ran, and a table that a batch has filled to the end is not written again, so a
stop at any point followed by a restart neither loses nor doubles input.  All
client-level views (profile, rhythm, labels, features, ...) are computed from
the state tables with the same operators as the batch jobs.
"""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from functools import partial

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from lapsewise.functions.stored import file_system
from lapsewise.operators.cleaning import complete_lines, incomplete_lines
from lapsewise.operators.orders import merge_order_partials, order_partials
from lapsewise.operators.profile import channel_day_partials, merge_channel_day_partials
from lapsewise.schema import ORDER_LINE_COLUMNS
from lapsewise.sources.tables import bind_order_lines

LINE_SCHEMA = ", ".join(f"{name} {kind}" for name, kind in ORDER_LINE_COLUMNS)

#: Size of the files that one micro-batch takes. Every batch has a fixed cost, so small files share one.
BATCH_BYTES = 1 << 30


def line_stream(
    spark: SparkSession, source: str, files_per_trigger: int | None = None, bytes_per_trigger: int = BATCH_BYTES
) -> DataFrame:
    """Sales lines as a stream of parquet files, in file arrival order.

    A micro-batch takes files up to ``bytes_per_trigger`` in all, or ``files_per_trigger`` files if given.
    """
    stream = spark.readStream.schema(LINE_SCHEMA)
    if files_per_trigger is None:
        stream = stream.option("maxBytesPerTrigger", bytes_per_trigger)
    else:
        stream = stream.option("maxFilesPerTrigger", files_per_trigger)
    return bind_order_lines(stream.parquet(source))


def _together(spark: SparkSession, steps: list[Callable[[], object]]) -> None:
    """Run independent Spark jobs side by side; each alone would leave most of the cluster idle."""
    with ThreadPoolExecutor(len(steps)) as pool:
        for done in [pool.submit(inheritable_thread_target(spark)(step)) for step in steps]:
            done.result()


def _merge_counts(partials: DataFrame) -> DataFrame:
    return partials.groupBy("order_channel").agg(F.sum("n_lines").cast("bigint").alias("n_lines"))


def _merge_pairs(partials: DataFrame) -> DataFrame:
    return partials.groupBy("client_id", "product_id").agg(F.sum("n_lines").cast("bigint").alias("n_lines"))


#: The state tables, each with the step that combines partial rows of one key.
STATE_TABLES = {
    "channel_counts": _merge_counts,
    "channel_days": merge_channel_day_partials,
    "client_products": _merge_pairs,
    "order_partials": merge_order_partials,
}


class StateNotReadyError(RuntimeError):
    """A state table has no batch yet."""


def batch_folder(state_dir: str, name: str, batch_id) -> str:
    return f"{state_dir.rstrip('/')}/{name}/batch={batch_id}"


def _exists(spark: SparkSession, path: str) -> bool:
    store, location = file_system(spark, path)
    return bool(store.exists(location))


def read_state(spark: SparkSession, state_dir: str, name: str, where: Column | None = None) -> DataFrame:
    """A state table over all batches, one row per key; only keys that fulfil ``where``, if given."""
    path = f"{state_dir.rstrip('/')}/{name}"
    if not _exists(spark, path):
        raise StateNotReadyError(f"state table {name} has no batch yet")
    partials = spark.read.parquet(path).drop("batch")
    return STATE_TABLES[name](partials if where is None else partials.where(where))


def _store(spark: SparkSession, rows: DataFrame, folder: str) -> None:
    if not _exists(spark, f"{folder}/_SUCCESS"):
        rows.write.mode("overwrite").parquet(folder)


def apply_batch(spark: SparkSession, state_dir: str, batch: DataFrame, batch_id) -> None:
    """Add one batch of raw lines to the sinks and state tables below ``state_dir``."""
    lines = bind_order_lines(batch).persist()
    try:
        clean = complete_lines(lines)
        n_lines = F.count(F.lit(1)).cast("bigint").alias("n_lines")
        tables = {
            "clean": clean,
            "quarantine": incomplete_lines(lines),
            "channel_counts": lines.where(F.col("order_channel").isNotNull()).groupBy("order_channel").agg(n_lines),
            "channel_days": channel_day_partials(clean),
            "client_products": clean.groupBy("client_id", "product_id").agg(n_lines),
            "order_partials": order_partials(clean),
        }
        _together(spark, [partial(_store, spark, rows, batch_folder(state_dir, name, batch_id)) for name, rows in tables.items()])
    finally:
        lines.unpersist()


def start_ingest(
    spark: SparkSession,
    source: str,
    state_dir: str,
    checkpoint_dir: str,
    files_per_trigger: int | None = None,
    available_now: bool = True,
    bytes_per_trigger: int = BATCH_BYTES,
) -> StreamingQuery:
    """Start the ingest query; with ``available_now`` it stops after the files present now."""
    writer = (
        line_stream(spark, source, files_per_trigger, bytes_per_trigger)
        .writeStream.foreachBatch(lambda df, batch_id: apply_batch(spark, state_dir, df, batch_id))
        .option("checkpointLocation", checkpoint_dir)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def run_ingest(
    spark: SparkSession,
    source: str,
    state_dir: str,
    checkpoint_dir: str,
    files_per_trigger: int | None = None,
    bytes_per_trigger: int = BATCH_BYTES,
) -> None:
    """Process every file currently in ``source`` and return when done."""
    query = start_ingest(spark, source, state_dir, checkpoint_dir, files_per_trigger, bytes_per_trigger=bytes_per_trigger)
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
