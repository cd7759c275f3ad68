"""Small lookup tables go to the lines; the lines never gather by a column with few values."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from lapsewise.operators import cleaning, features, labels, profile
from lapsewise.sources.tables import read_order_lines


@pytest.fixture(autouse=True)
def large_tables(spark):
    """Plan as for tables too large to be sent to every task."""
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def _plan(capsys, df) -> str:
    capsys.readouterr()
    df.explain()
    return capsys.readouterr().out


def test_lines_are_not_dealt_out_by_channel(spark, odd, capsys):
    clean = cleaning.clean_sales_lines(read_order_lines(spark, f"{odd}/order_lines.parquet"))
    plan = _plan(capsys, clean)
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan


def test_clients_are_not_dealt_out_by_channel_or_segment(spark, odd, capsys):
    lines = read_order_lines(spark, f"{odd}/order_lines.parquet")
    clients = profile.client_profile(cleaning.complete_lines(lines), cleaning.channel_vocabulary(lines))
    assert "hashpartitioning(fav_channel" not in _plan(capsys, clients)
    segments = clients.select("client_id", F.lit(0).alias("segment"))
    thresholds = spark.range(1).select(F.col("id").alias("segment"), F.lit(2.0).alias("threshold"))
    labelled = labels.churn_labels(cleaning.complete_lines(lines), segments, thresholds)
    assert "hashpartitioning(segment" not in _plan(capsys, labelled)


def test_profile_works_the_facts_out_once(spark, odd, capsys):
    lines = read_order_lines(spark, f"{odd}/order_lines.parquet")
    clients = profile.client_profile(cleaning.complete_lines(lines), cleaning.channel_vocabulary(lines))
    # The facts are stored, so neither the latest date of all clients nor any reader joins them again.
    assert _plan(capsys, clients).count("SortMergeJoin") == 0


def test_trends_work_the_orders_out_once(spark, odd, capsys):
    lines = read_order_lines(spark, f"{odd}/order_lines.parquet")
    assert _plan(capsys, features.client_trend_table(cleaning.complete_lines(lines))).count("FileScan") == 1


def test_lines_of_a_large_account_are_split_over_tasks(spark):
    small = {"skewJoin.skewedPartitionThresholdInBytes": "10000", "skewJoin.skewedPartitionFactor": "2", "advisoryPartitionSizeInBytes": "10000"}
    for name, value in small.items():
        spark.conf.set(f"spark.sql.adaptive.{name}", value)
    try:
        # Made-up lines, nine in ten of one client, and labels that come from a join by client.
        client = F.when(F.col("id") % 10 == 0, F.col("id")).otherwise(1).alias("client_id")
        lines = spark.range(0, 40_000, 1, 8).select(client, F.xxhash64("id").alias("line_id"))
        clients = lines.groupBy("client_id").agg(F.lit(0).alias("segment"))
        tags = clients.join(lines.groupBy("client_id").agg(F.lit(1).alias("label")), "client_id")
        tagged = labels.label_transactions(lines, tags)
        assert len(tagged.collect()) == 40_000
        assert "skew=true" in tagged._jdf.queryExecution().executedPlan().toString()
    finally:
        for name in small:
            spark.conf.unset(f"spark.sql.adaptive.{name}")
