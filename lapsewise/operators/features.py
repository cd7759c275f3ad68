"""The churn model's features: twenty trend ratios and three non-positive flags.

A trend ratio compares a client's recent level of a measure with its
lifetime baseline: ``(baseline - recent) / baseline``, so a positive value
means the recent level fell.  Delay, quantity and amount baselines weigh
lines equally while recent values weigh orders equally, so even an
11-order window covering the whole history can give a non-zero ratio.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lapsewise.functions.columns import flag, names_where
from lapsewise.operators.orders import lifetime_means, order_totals, recent_and_lifetime
from lapsewise.schema import (
    BASELINE_OF,
    FEATURE_COLUMNS,
    FLAG_COLUMNS,
    NONPOSITIVE_WINDOWS,
    TREND_COLUMNS,
    TREND_MEASURES,
    TREND_WINDOWS,
)

BASELINE_COLUMNS = [BASELINE_OF[m] for m in TREND_MEASURES]


def _trend(measure: str, n: int):
    base = F.col(BASELINE_OF[measure])
    recent = F.col(f"{measure}_recent_{n}")
    return F.when(base != 0, F.try_divide(base - recent, base)).alias(f"{measure}_trend_{n}")


def _flags():
    return [flag(F.col(f"min_sales_{n}") <= 0).alias(f"nonpos_{n}") for n in NONPOSITIVE_WINDOWS]


def client_trend_table(clean: DataFrame) -> DataFrame:
    """Baselines, ratios and flags for every client of the clean lines."""
    return trend_table_from_totals(order_totals(clean))


def trend_table_from_totals(totals: DataFrame) -> DataFrame:
    """Baselines, ratios and flags per client from per-order totals.

    Orders are the costly part, so both sides of the ratios come from one pass over them.
    """
    levels = recent_and_lifetime(totals)
    return levels.select("*", *lifetime_means()).select(
        "client_id",
        *BASELINE_COLUMNS,
        *[_trend(m, n) for m in TREND_MEASURES for n in TREND_WINDOWS],
        *_flags(),
    )


def trend_ratios(clean: DataFrame) -> DataFrame:
    """Twenty trend ratios per client; null for a measure whose baseline is 0."""
    return client_trend_table(clean).select("client_id", *TREND_COLUMNS)


def nonpositive_flags(clean: DataFrame) -> DataFrame:
    """Whether any of the client's last 2, 3 or 6 orders has a line amount of 0 or below."""
    return client_trend_table(clean).select("client_id", *FLAG_COLUMNS)


def _all_baselines_nonzero():
    cond = F.lit(True)
    for c in BASELINE_COLUMNS:
        cond = cond & (F.col(c) != 0)
    return cond


def labelled_trends(clean: DataFrame, labels: DataFrame) -> DataFrame:
    return labelled_trends_from_totals(order_totals(clean), labels)


def labelled_trends_from_totals(totals: DataFrame, labels: DataFrame) -> DataFrame:
    tags = labels.select("client_id", "segment", "label")
    return trend_table_from_totals(totals).join(tags, "client_id", "inner")


def features_from_trends(trends: DataFrame) -> DataFrame:
    return trends.where(_all_baselines_nonzero()).select("client_id", "segment", *FEATURE_COLUMNS, "label")


def churn_features(clean: DataFrame, labels: DataFrame) -> DataFrame:
    """Training table: the 23 features, segment and label of labelled clients.

    Clients with a zero baseline have undefined ratios and are left out;
    ``dropped_non_finite_clients`` lists them.
    """
    return features_from_trends(labelled_trends(clean, labels))


def dropped_non_finite_clients(clean: DataFrame, labels: DataFrame) -> DataFrame:
    """Labelled clients left out of the features, with their zero baselines named."""
    return dropped_from_trends(labelled_trends(clean, labels))


def dropped_from_trends(trends: DataFrame) -> DataFrame:
    zero = names_where([(c, F.col(c) == 0) for c in BASELINE_COLUMNS])
    return trends.where(~_all_baselines_nonzero()).select("client_id", "segment", "label", zero.alias("zero_baselines"))


def feature_statistics(features: DataFrame, by: list[str] | None = None) -> DataFrame:
    """Mean and population deviation of each feature, per segment by default."""
    by = by or ["segment"]
    aggs = []
    for c in FEATURE_COLUMNS:
        aggs += [F.avg(c).alias(f"{c}__mean"), F.stddev_pop(c).alias(f"{c}__sd")]
    return features.groupBy(*by).agg(*aggs)


def standardize(features: DataFrame, stats: DataFrame, by: list[str] | None = None) -> DataFrame:
    """Z-score the 23 features with saved statistics into one array; a zero deviation maps to 0."""
    by = by or ["segment"]
    joined = features.join(F.broadcast(stats), by, "inner")
    scaled = [
        F.when(F.col(f"{c}__sd") > 0, (F.col(c) - F.col(f"{c}__mean")) / F.col(f"{c}__sd"))
        .otherwise(F.lit(0.0))
        for c in FEATURE_COLUMNS
    ]
    rest = [c for c in features.columns if c not in FEATURE_COLUMNS]
    return joined.select(*rest, F.array(*scaled).alias("features"))


def standardized_features(features: DataFrame) -> DataFrame:
    """Features z-scored within each segment with the population deviation."""
    return standardize(features, feature_statistics(features)).select(
        "client_id", "segment", "features", "label"
    )
