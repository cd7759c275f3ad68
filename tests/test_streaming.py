"""Sales lines that stream in as files, against the same lines read at once."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from lapsewise.operators import cleaning, orders
from lapsewise.schema import ORDER_LINE_COLUMNS
from lapsewise.sources.tables import read_order_lines
from lapsewise.streaming import ingest, views


def test_small_files_share_a_batch_and_later_files_continue(spark, tmp_path):
    # Made-up lines: 20 clients, repeated dates, and lines without a client.
    n = F.col("id")
    values = {"date": F.date_add(F.lit("2019-01-01").cast("date"), (n % 17).cast("int")), "string": F.lit("online")}
    lines = spark.range(200).select(*(values.get(kind, n % 20).cast(kind).alias(name) for name, kind in ORDER_LINE_COLUMNS))
    lines = lines.withColumn("client_id", F.when(F.col("client_id") % 11 > 0, F.col("client_id")))
    source, state, checkpoint = (str(tmp_path / name) for name in ("source", "state", "checkpoint"))
    lines.repartition(12).write.parquet(source)
    ingest.run_ingest(spark, source, state, checkpoint)
    batches = lambda: [f for f in os.listdir(f"{state}/clean") if f.startswith("batch=")]
    assert len(batches()) == 1
    # A second run goes on after the files it knows; a small bound gives every file its own batch.
    lines.repartition(3).write.mode("append").parquet(source)
    ingest.run_ingest(spark, source, state, checkpoint, bytes_per_trigger=1)
    assert len(batches()) == 4
    twice = orders.order_rollup(cleaning.complete_lines(lines.union(lines)))
    streamed = views.order_rollup(spark, state).select(*twice.columns)
    assert streamed.exceptAll(twice).isEmpty() and twice.exceptAll(streamed).isEmpty()


def test_batches_add_to_the_state_without_rewriting_it(spark, odd, tmp_path):
    lines = read_order_lines(spark, f"{odd}/order_lines.parquet").where("client_id % 40 = 0")
    files = lambda: {os.path.join(d, f) for d, _, names in os.walk(tmp_path) for f in names if f.endswith(".parquet")}
    ingest.apply_batch(spark, str(tmp_path), lines, 0)
    first = files()
    ingest.apply_batch(spark, str(tmp_path), lines, 0)
    assert files() == first
    ingest.apply_batch(spark, str(tmp_path), lines, 1)
    assert first < files() and all("batch=1" in f for f in files() - first)
    pairs = ingest.read_state(spark, str(tmp_path), "client_products")
    assert pairs.agg(F.sum("n_lines")).first()[0] == 2 * cleaning.complete_lines(lines).count()
