"""Jobs that follow clients over time, with segments from the saved micro-cluster centres and their segment map."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lapsewise.functions.columns import as_date
from lapsewise.functions.stored import written
from lapsewise.models.clustering import nearest_centre
from lapsewise.models.scaling import MinMaxScaler, profile_vector
from lapsewise.operators import cleaning, drift, profile, retention
from lapsewise.plans.relational import clean_lines
from lapsewise.plans.segmentation import assign_to_given_centroids
from lapsewise.plans.tables import churn_thresholds, micro_centroids, micro_segments, order_lines
from lapsewise.schema import DEFAULT_AS_OF


def saved_segments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(client_id, segment) of every client through its nearest saved centre."""
    nearest = assign_to_given_centroids(spark, tables_dir)
    return nearest.join(micro_segments(spark, tables_dir), "micro_cluster").select("client_id", "segment")


def churn_episodes(spark: SparkSession, tables_dir: str, as_of: dt.date | str = DEFAULT_AS_OF) -> DataFrame:
    """When clients fell silent beyond their segment's threshold, and when they came back."""
    segments, thresholds = saved_segments(spark, tables_dir), churn_thresholds(spark, tables_dir)
    return retention.churn_episodes(clean_lines(spark, tables_dir), segments, thresholds, as_of)


def churn_label_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Month by month, how far the fixed thresholds are from the clients' own medians."""
    segments, thresholds = saved_segments(spark, tables_dir), churn_thresholds(spark, tables_dir)
    return retention.churn_label_drift(clean_lines(spark, tables_dir), segments, thresholds)


def segment_migration(
    spark: SparkSession, tables_dir: str, first_day: dt.date | str = "2019-06-30", second_day: dt.date | str | None = None
) -> DataFrame:
    """Moves between segments from ``first_day`` to ``second_day`` (the latest order, if not given).

    Both days are scaled by the first one's minima and maxima, so a client moves only if its profile does.
    """
    lines = order_lines(spark, tables_dir)
    vocab = written(cleaning.channel_vocabulary(lines), "vocabulary")
    clean, mapping = cleaning.clean_sales_lines(lines, vocab), micro_segments(spark, tables_dir)

    def vectors(day: dt.date | str | None) -> DataFrame:
        known = clean if day is None else clean.where(F.col("date_order") <= as_date(day))
        return profile_vector(profile.client_profile(known, vocab))

    def segments(points: DataFrame) -> DataFrame:
        return nearest_centre(scaler.transform(points), micro_centroids(spark, tables_dir)).join(mapping, "micro_cluster")

    before = written(vectors(first_day), "profile-vectors")
    scaler = MinMaxScaler.fit(before)
    after = vectors(second_day).join(before.select("client_id"), "client_id", "left_semi")
    return retention.segment_migration(segments(before), segments(after))


def silence_survival(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How often silences of a given length still end in a return, to choose churn thresholds by."""
    return retention.silence_survival(clean_lines(spark, tables_dir), saved_segments(spark, tables_dir))


def lapsed_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Products that clients dropped while they kept ordering others."""
    segments, thresholds = saved_segments(spark, tables_dir), churn_thresholds(spark, tables_dir)
    return retention.lapsed_products(clean_lines(spark, tables_dir), segments, thresholds)


def churn_feature_drift(spark: SparkSession, tables_dir: str, first_day: dt.date | str = "2019-06-30") -> DataFrame:
    """How far the churn features of today's clients are from those known on ``first_day``."""
    clean, segments = clean_lines(spark, tables_dir), saved_segments(spark, tables_dir)
    known = clean.where(F.col("date_order") <= as_date(first_day))
    return drift.feature_drift(drift.eligible_features(known, segments), drift.eligible_features(clean, segments))
