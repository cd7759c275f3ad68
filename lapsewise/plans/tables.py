"""Locating the stored tables inside a table folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lapsewise.sources.tables import read_centroids, read_order_lines, read_segment_map, read_thresholds


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def order_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_order_lines(spark, table_path(tables_dir, "order_lines"))


def churn_thresholds(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_thresholds(spark, table_path(tables_dir, "churn_thresholds"))


def micro_centroids(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_centroids(spark, table_path(tables_dir, "micro_centroids"))


def micro_segments(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_segment_map(spark, table_path(tables_dir, "micro_segments"))
