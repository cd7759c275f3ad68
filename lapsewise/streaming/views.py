"""Current results computed from the streaming state tables.

Each view reads the state over all batches so far and applies the batch
operators, so after the whole input has streamed in a view
equals the batch job over the same lines.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lapsewise.functions.stored import written
from lapsewise.models import clustering
from lapsewise.models.scaling import MinMaxScaler, profile_vector
from lapsewise.operators import features, labels, orders, profile
from lapsewise.schema import DEFAULT_AS_OF
from lapsewise.streaming.ingest import read_state


def clean_lines(spark: SparkSession, state_dir: str) -> DataFrame:
    return spark.read.parquet(f"{state_dir.rstrip('/')}/clean").drop("batch")


def quarantined_lines(spark: SparkSession, state_dir: str) -> DataFrame:
    return spark.read.parquet(f"{state_dir.rstrip('/')}/quarantine").drop("batch")


def vocabulary(spark: SparkSession, state_dir: str) -> DataFrame:
    counts = read_state(spark, state_dir, "channel_counts")
    # One row per channel.
    code = (F.row_number().over(Window.orderBy("order_channel")) - 1).cast("int")
    return counts.select("order_channel", code.alias("channel_code"), "n_lines")


def order_totals(spark: SparkSession, state_dir: str) -> DataFrame:
    return orders.totals_from_partials(read_state(spark, state_dir, "order_partials"))


def order_rollup(spark: SparkSession, state_dir: str) -> DataFrame:
    return orders.rollup_from_totals(order_totals(spark, state_dir))


def channel_usage(spark: SparkSession, state_dir: str) -> DataFrame:
    days = profile.coded_channel_days(read_state(spark, state_dir, "channel_days"), vocabulary(spark, state_dir))
    return profile.usage_from_channel_days(days)


def client_profile(spark: SparkSession, state_dir: str) -> DataFrame:
    return profile.profile_from_facts(written(client_facts(spark, state_dir), "client-facts"), vocabulary(spark, state_dir))


def client_facts(spark: SparkSession, state_dir: str, where: Column | None = None) -> DataFrame:
    """Profile facts of all clients, or of those that fulfil ``where``."""
    days, products = (read_state(spark, state_dir, name, where) for name in ("channel_days", "client_products"))
    return profile.client_facts(days, products)


def rhythm(spark: SparkSession, state_dir: str) -> DataFrame:
    return orders.rhythm_from_order_days(read_state(spark, state_dir, "order_partials").select("client_id", "date_order"))


def overdue_clients(spark: SparkSession, state_dir: str, as_of: dt.date | str = DEFAULT_AS_OF) -> DataFrame:
    return labels.churn_factors(rhythm(spark, state_dir), as_of)


def churn_labels(
    spark: SparkSession, state_dir: str, segments: DataFrame, thresholds: DataFrame, as_of: dt.date | str = DEFAULT_AS_OF
) -> DataFrame:
    return labels.label_factors(overdue_clients(spark, state_dir, as_of), segments, thresholds)


def churn_features(spark: SparkSession, state_dir: str, churn_labels_df: DataFrame) -> DataFrame:
    trends = features.labelled_trends_from_totals(order_totals(spark, state_dir), churn_labels_df)
    return features.features_from_trends(trends)


def nearest_centres(spark: SparkSession, state_dir: str, centroids: DataFrame) -> DataFrame:
    vectors = written(profile_vector(client_profile(spark, state_dir)), "profile-vectors")
    scaled = MinMaxScaler.fit(vectors).transform(vectors)
    return clustering.nearest_centre(scaled, centroids)
