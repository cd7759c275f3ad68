"""Typed access to the stored tables.

Columns are always bound by name and cast to the library's types, so a file
whose columns come in another order, or with extra columns, reads the same.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lapsewise.schema import ORDER_LINE_COLUMNS


class MissingColumnError(ValueError):
    """A required column is absent from the input."""


def require_columns(df: DataFrame, required: list[str], what: str) -> None:
    present = set(df.columns)
    missing = [c for c in required if c not in present]
    if missing:
        raise MissingColumnError(f"{what} lacks required column(s): {', '.join(missing)}")


def bind_order_lines(df: DataFrame) -> DataFrame:
    """Select the nine sales-line columns by name with their library types."""
    require_columns(df, [c for c, _ in ORDER_LINE_COLUMNS], "sales lines")
    return df.select([F.col(c).cast(t).alias(c) for c, t in ORDER_LINE_COLUMNS])


def read_order_lines(spark: SparkSession, path: str) -> DataFrame:
    return bind_order_lines(spark.read.parquet(path))


def read_thresholds(spark: SparkSession, path: str) -> DataFrame:
    df = spark.read.parquet(path)
    require_columns(df, ["segment", "threshold"], "churn thresholds")
    return df.select(F.col("segment").cast("int"), F.col("threshold").cast("double"))


def read_centroids(spark: SparkSession, path: str) -> DataFrame:
    df = spark.read.parquet(path)
    require_columns(df, ["micro_cluster", "centroid"], "micro-cluster centres")
    return df.select(
        F.col("micro_cluster").cast("int"), F.col("centroid").cast("array<double>")
    )


def read_segment_map(spark: SparkSession, path: str) -> DataFrame:
    df = spark.read.parquet(path)
    require_columns(df, ["micro_cluster", "segment"], "micro-cluster segments")
    return df.select(F.col("micro_cluster").cast("int"), F.col("segment").cast("int"))


def write_table(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    df.write.mode(mode).parquet(path)
