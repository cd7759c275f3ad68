"""Jobs over the sales-line table that need no fitted model.

Each job takes a session and the folder holding ``order_lines.parquet``
and returns the result as a lazy DataFrame.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from lapsewise.functions.stored import published
from lapsewise.operators import cleaning, features, labels, orders, profile, retention
from lapsewise.plans.tables import order_lines
from lapsewise.schema import DEFAULT_AS_OF
from lapsewise.session import dataset_folder


def clean_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Complete lines without channel codes, which most jobs don't need."""
    return cleaning.complete_lines(order_lines(spark, tables_dir))


def _published(spark: SparkSession, tables_dir: str, name: str, result: DataFrame) -> DataFrame:
    """Store a result in the shared folder of this table folder's results and read it back."""
    return published(result, f"{dataset_folder(spark, tables_dir, 'results')}/{name}")


def clean_sales_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Complete lines with channel code and invoice delay; the others are set aside."""
    incomplete_lines(spark, tables_dir)
    return cleaning.clean_sales_lines(order_lines(spark, tables_dir))


def incomplete_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines the cleaning step sets aside, with their null columns named."""
    return _published(spark, tables_dir, "incomplete_lines", cleaning.incomplete_lines(order_lines(spark, tables_dir)))


def channel_vocabulary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Channel values with their codes and line counts."""
    vocab = cleaning.channel_vocabulary(order_lines(spark, tables_dir))
    return published(vocab, f"{dataset_folder(spark, tables_dir, 'models')}/channel_vocabulary")


def sales_lines_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One-row validation report of the raw sales lines."""
    report = cleaning.sales_lines_quality(order_lines(spark, tables_dir))
    return _published(spark, tables_dir, "sales_lines_quality", report)


def client_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Purchasing profile per client."""
    lines = order_lines(spark, tables_dir)
    clients = profile.client_profile(cleaning.complete_lines(lines), cleaning.channel_vocabulary(lines))
    return _published(spark, tables_dir, "client_profile", clients)


def channel_usage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Order dates and lines per client and channel."""
    return profile.channel_usage(cleaning.clean_sales_lines(order_lines(spark, tables_dir)))


def approx_distinct_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sketch-based distinct product count per client."""
    return profile.approx_distinct_products(clean_lines(spark, tables_dir))


def client_order_rhythm(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Order count, span, rate, mean gap and eligibility per client."""
    return orders.client_order_rhythm(clean_lines(spark, tables_dir))


def overdue_clients(spark: SparkSession, tables_dir: str, as_of: dt.date | str = DEFAULT_AS_OF) -> DataFrame:
    """Eligible clients ranked by churn factor."""
    return labels.overdue_clients(clean_lines(spark, tables_dir), as_of)


def top_k_overdue_clients(
    spark: SparkSession, tables_dir: str, k: int = 100, as_of: dt.date | str = DEFAULT_AS_OF
) -> DataFrame:
    """Call list of the k most overdue clients."""
    return labels.top_k_overdue_clients(clean_lines(spark, tables_dir), k, as_of)


def order_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per order with per-line means, distinct counts and smallest amount."""
    return orders.order_rollup(clean_lines(spark, tables_dir))


def client_baselines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lifetime baselines per client."""
    return orders.client_baselines(clean_lines(spark, tables_dir))


def rolling_order_means(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rolling means of the order measures over 2, 3, 6 and 11 orders."""
    return orders.rolling_order_means(clean_lines(spark, tables_dir))


def rolling_min_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rolling smallest line amount over 2, 3 and 6 orders."""
    return orders.rolling_min_sales(clean_lines(spark, tables_dir))


def latest_order_window(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each client's latest order with its rolling values."""
    return orders.latest_order_window(clean_lines(spark, tables_dir))


def trend_ratios(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Twenty recent-versus-lifetime ratios per client."""
    return features.trend_ratios(clean_lines(spark, tables_dir))


def nonpositive_flags(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Non-positive amount flags over the last 2, 3 and 6 orders."""
    return features.nonpositive_flags(clean_lines(spark, tables_dir))


def cohort_retention(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of each month's new clients that order in later months, and their revenue."""
    return retention.cohort_retention(clean_lines(spark, tables_dir))
