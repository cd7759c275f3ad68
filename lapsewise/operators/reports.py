"""Per-segment reports that describe segments and churners."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lapsewise.functions.columns import ratio
from lapsewise.schema import FEATURE_COLUMNS


def _segments(segments: DataFrame) -> DataFrame:
    return segments.select("client_id", F.col("segment").cast("int"))


def segment_summary(profile: DataFrame, segments: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """Size, means of key profile columns and favourite-channel shares per segment."""
    joined = profile.join(_segments(segments), "client_id")
    summary = joined.groupBy("segment").agg(
        F.count(F.lit(1)).cast("bigint").alias("n_clients"),
        F.avg("revenue_per_command").alias("mean_revenue_per_command"),
        F.avg(F.col("nb_of_unique_product").cast("double")).alias("mean_nb_of_unique_product"),
        ratio(F.sum("total_revenue"), F.count(F.lit(1))).alias("mean_total_revenue"),
        F.avg(F.col("nb_channel_used").cast("double")).alias("mean_nb_channel_used"),
    )
    fav_counts = (
        joined.groupBy("segment", "fav_channel_code")
        .agg(F.count(F.lit(1)).alias("n"))
        .groupBy("segment")
        .agg(F.map_from_entries(F.collect_list(F.struct("fav_channel_code", "n"))).alias("fav_counts"))
    )
    n_channels = vocabulary.agg(F.count(F.lit(1))).scalar()
    staged = summary.join(fav_counts, "segment").withColumn(
        "_codes", F.sequence(F.lit(0), n_channels - 1)
    )
    shares = F.transform(
        F.col("_codes"),
        lambda c: F.coalesce(F.col("fav_counts")[c], F.lit(0)).cast("double") / F.col("n_clients"),
    )
    return staged.select(
        "segment",
        "n_clients",
        "mean_revenue_per_command",
        "mean_nb_of_unique_product",
        "mean_total_revenue",
        "mean_nb_channel_used",
        shares.alias("fav_channel_shares"),
    )


def _clients_per_segment(clients: DataFrame, segments: DataFrame, name: str) -> DataFrame:
    return (
        clients.select("client_id")
        .distinct()
        .join(_segments(segments), "client_id")
        .groupBy("segment")
        .agg(F.count(F.lit(1)).cast("bigint").alias(name))
    )


def client_funnel(
    lines: DataFrame, clean: DataFrame, labels: DataFrame, features: DataFrame, segments: DataFrame
) -> DataFrame:
    """Clients per segment surviving each stage: seen, clean, eligible, featured."""
    seen = _clients_per_segment(lines.where(F.col("client_id").isNotNull()), segments, "clients_seen")
    stages = [
        _clients_per_segment(clean, segments, "clients_clean"),
        _clients_per_segment(labels, segments, "clients_eligible"),
        _clients_per_segment(features, segments, "clients_featured"),
    ]
    out = seen
    for stage in stages:
        out = out.join(stage, "segment", "left")
    return out.select(
        "segment",
        "clients_seen",
        *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in ["clients_clean", "clients_eligible", "clients_featured"]],
    )


def churn_rate_by_favourite_channel(
    labels: DataFrame, profile: DataFrame, vocabulary: DataFrame
) -> DataFrame:
    """Churn share of eligible clients per segment and favourite channel."""
    names = vocabulary.select(F.col("channel_code").alias("fav_channel_code"), F.col("order_channel").alias("fav_channel"))
    joined = (
        labels.select("client_id", "segment", "label")
        .join(profile.select("client_id", "fav_channel_code"), "client_id")
        .join(F.broadcast(names), "fav_channel_code")
    )
    return joined.groupBy("segment", "fav_channel").agg(
        F.count(F.lit(1)).cast("bigint").alias("n_clients"),
        F.sum("label").cast("bigint").alias("n_churners"),
        ratio(F.sum("label"), F.count(F.lit(1))).alias("churn_share"),
    )


def revenue_at_risk(labels: DataFrame, profile: DataFrame) -> DataFrame:
    """Lifetime revenue of churners against that of all eligible clients, per segment."""
    joined = labels.select("client_id", "segment", "label").join(
        profile.select("client_id", "total_revenue"), "client_id"
    )
    churner_revenue = F.sum(F.when(F.col("label") == 1, F.col("total_revenue")))
    out = joined.groupBy("segment").agg(
        F.count(F.lit(1)).cast("bigint").alias("n_clients"),
        F.sum("label").cast("bigint").alias("n_churners"),
        F.sum("total_revenue").cast("decimal(38,4)").alias("revenue_all"),
        F.coalesce(churner_revenue, F.lit(0)).cast("decimal(38,4)").alias("revenue_churners"),
    )
    return out.select(
        "*",
        F.when(F.col("revenue_all") != 0, ratio(F.col("revenue_churners"), F.col("revenue_all"))).alias(
            "churn_revenue_share"
        ),
    )


def churn_driver_summary(features: DataFrame) -> DataFrame:
    """Mean of each of the 23 features per segment and label."""
    return features.groupBy("segment", "label").agg(
        F.count(F.lit(1)).cast("bigint").alias("n_clients"),
        F.array(*[F.avg(F.col(c).cast("double")) for c in FEATURE_COLUMNS]).alias("feature_means"),
    )
