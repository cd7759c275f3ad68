"""Churn factor, labels and thresholds.

A client's churn factor is the number of days since its last order divided
by its mean gap between orders: 1 means "as late as usual", 5 means five
usual gaps of silence.  Only clients with at least two orders and a mean
gap above one day are labelled.  A client is a churner when its factor is
strictly above the threshold of its segment.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lapsewise.functions.columns import as_date, days_between, ratio
from lapsewise.functions.quantiles import approx_quantiles, exact_median
from lapsewise.functions.stored import written
from lapsewise.operators.orders import client_order_rhythm
from lapsewise.schema import DEFAULT_AS_OF


def churn_factors(rhythm: DataFrame, as_of: dt.date | str = DEFAULT_AS_OF) -> DataFrame:
    """Eligible clients with days of silence at ``as_of`` and their churn factor."""
    days = days_between(as_date(as_of), F.col("last_order"))
    return rhythm.where(F.col("eligible")).select(
        "client_id",
        "n_orders",
        "mean_gap_days",
        days.alias("days_since_last_order"),
        ratio(days, F.col("mean_gap_days")).alias("churn_factor"),
    )


def overdue_clients(clean: DataFrame, as_of: dt.date | str = DEFAULT_AS_OF) -> DataFrame:
    """Eligible clients, most overdue first (ties by client_id)."""
    return churn_factors(client_order_rhythm(clean), as_of).orderBy(
        F.col("churn_factor").desc(), F.col("client_id").asc()
    )


def top_k_overdue_clients(
    clean: DataFrame, k: int = 100, as_of: dt.date | str = DEFAULT_AS_OF
) -> DataFrame:
    """The k most overdue eligible clients with their 1-based rank.

    Spark keeps the first k rows of every task and merges those, for any k;
    only the k rows that remain are numbered.
    """
    order = [F.col("churn_factor").desc(), F.col("client_id").asc()]
    first = churn_factors(client_order_rhythm(clean), as_of).orderBy(*order).limit(k)
    return first.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"), "client_id", "churn_factor")


def attach_segment(clean: DataFrame, segments: DataFrame, segment: int | None = None) -> DataFrame:
    """Clean lines with their client's segment, optionally of one segment only."""
    chosen = segments.select("client_id", F.col("segment").cast("int"))
    if segment is not None:
        chosen = chosen.where(F.col("segment") == segment)
    return clean.join(chosen, "client_id", "inner").select(*clean.columns, "segment")


def require_threshold(threshold: Column, segment: Column) -> Column:
    """The threshold, or a job failure naming the segment when it is missing."""
    message = F.concat(F.lit("no churn threshold for segment "), segment.cast("string"))
    return F.when(threshold.isNull(), F.raise_error(message)).otherwise(threshold)


def label_factors(factors: DataFrame, segments: DataFrame, thresholds: DataFrame) -> DataFrame:
    """Label churn factors against per-segment thresholds (strictly above gives 1)."""
    with_segment = factors.join(segments.select("client_id", F.col("segment").cast("int")), "client_id")
    joined = with_segment.join(
        F.broadcast(thresholds.select("segment", "threshold")), "segment", "left"
    )
    threshold = require_threshold(F.col("threshold"), F.col("segment"))
    return joined.select(
        "client_id",
        "segment",
        "churn_factor",
        threshold.alias("threshold"),
        (F.col("churn_factor") > threshold).cast("int").alias("label"),
    )


def churn_labels(
    clean: DataFrame,
    segments: DataFrame,
    thresholds: DataFrame,
    as_of: dt.date | str = DEFAULT_AS_OF,
) -> DataFrame:
    """One row per eligible client: segment, churn factor, threshold and label.

    A segment with eligible clients but no threshold row makes the job fail
    when the rows are computed.
    """
    return label_factors(churn_factors(client_order_rhythm(clean), as_of), segments, thresholds)


def label_transactions(clean: DataFrame, labels: DataFrame) -> DataFrame:
    """Clean lines of labelled clients with their segment and label.

    The line side may be skewed towards one client; adaptive execution
    splits such a partition of the sort-merge join into several tasks. It
    can only do so if both sides are shuffled for this join alone, so the
    labels, one row per client, are stored first.
    """
    tags = written(labels.select("client_id", "segment", "label"), "labels")
    return clean.join(tags, "client_id", "inner").select(*clean.columns, "segment", "label")


def segment_thresholds(factors_by_segment: DataFrame) -> DataFrame:
    """Exact median churn factor per segment, from (client_id, segment, churn_factor)."""
    return exact_median(factors_by_segment, "segment", "churn_factor", "median_churn_factor").select(
        "segment", F.col("n").cast("bigint").alias("n_clients"), "median_churn_factor"
    )


def approx_segment_thresholds(factors_by_segment: DataFrame) -> DataFrame:
    """Approximate median churn factor per segment for very large client tables."""
    q = approx_quantiles(factors_by_segment, "segment", "churn_factor", [0.5])
    return q.select(
        "segment",
        F.col("n").cast("bigint").alias("n_clients"),
        F.col("quantiles")[0].alias("approx_median_churn_factor"),
    )


def approx_churn_factor_deciles(factors_by_segment: DataFrame) -> DataFrame:
    """Approximate deciles 1-9 of the churn factor per segment."""
    q = approx_quantiles(
        factors_by_segment, "segment", "churn_factor", [d / 10 for d in range(1, 10)]
    )
    return q.select(
        "segment",
        F.posexplode("quantiles").alias("pos", "approx_churn_factor"),
        F.col("n").cast("bigint").alias("n_clients"),
    ).select(
        "segment",
        (F.col("pos") + 1).cast("int").alias("decile"),
        "n_clients",
        "approx_churn_factor",
    )


def median_thresholds(factors_by_segment: DataFrame) -> DataFrame:
    """Threshold table whose thresholds are each segment's exact median factor."""
    return segment_thresholds(factors_by_segment).select(
        "segment", F.col("median_churn_factor").alias("threshold")
    )


def segment_label_balance(labels: DataFrame) -> DataFrame:
    """Eligible clients, churners and churn share per segment."""
    return labels.groupBy("segment").agg(
        F.count(F.lit(1)).cast("bigint").alias("n_eligible"),
        F.sum("label").cast("bigint").alias("n_churners"),
        ratio(F.sum("label"), F.count(F.lit(1))).alias("churn_share"),
        F.max("threshold").alias("threshold"),
    )


def _month_index(d: Column) -> Column:
    return F.year(d) * 12 + F.month(d) - 1


def _month_end(index: Column) -> Column:
    return F.last_day(F.make_date(F.floor(index / 12).cast("int"), (index % 12 + 1).cast("int"), F.lit(1)))


def month_end_states(clean: DataFrame) -> DataFrame:
    """Each client at every month end since its first order: ``n_orders``, ``first_order``, ``date_order`` (the latest).

    Each order date is the client's latest order for the month ends from
    its own month up to the month before the client's next order, so every
    (client, month end) state comes from exactly one order row.  The rows
    grow with clients x months, never with pairs of orders.
    """
    days = clean.select("client_id", "date_order").distinct()
    by_client = Window.partitionBy("client_id").orderBy("date_order")
    whole_client = by_client.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    period = clean.agg(F.min("date_order").alias("lo"), F.max("date_order").alias("hi"))
    last_index = _month_index(period.select(F.col("hi")).scalar())
    states = days.select(
        "client_id",
        "date_order",
        F.row_number().over(by_client).cast("bigint").alias("n_orders"),
        F.min("date_order").over(whole_client).alias("first_order"),
        F.lead("date_order").over(by_client).alias("next_order"),
    )
    upto = F.coalesce(_month_index(F.col("next_order")) - 1, last_index)
    return states.select(
        "*",
        F.explode(
            F.when(
                upto >= _month_index(F.col("date_order")),
                F.sequence(_month_index(F.col("date_order")), upto),
            ).otherwise(F.array().cast("array<int>"))
        ).alias("month"),
    ).withColumn("as_of", _month_end(F.col("month")))


def monthly_churn_backtest(clean: DataFrame, segments: DataFrame, thresholds: DataFrame) -> DataFrame:
    """Churn share per segment at every month end, from lines ordered up to that day."""
    span = days_between(F.col("date_order"), F.col("first_order"))
    gap = ratio(span, F.col("n_orders") - 1)
    eligible = month_end_states(clean).where((F.col("n_orders") >= 2) & (gap > 1)).select(
        "client_id",
        "as_of",
        ratio(days_between(F.col("as_of"), F.col("date_order")), gap).alias("churn_factor"),
    )
    with_segment = eligible.join(segments.select("client_id", F.col("segment").cast("int")), "client_id")
    joined = with_segment.join(
        F.broadcast(thresholds.select("segment", "threshold")), "segment", "left"
    )
    label = (F.col("churn_factor") > require_threshold(F.col("threshold"), F.col("segment"))).cast("int")
    return (
        joined.groupBy("as_of", "segment")
        .agg(F.count(F.lit(1)).alias("n"), F.sum(label).alias("c"))
        .select(
            "as_of",
            "segment",
            F.col("n").cast("bigint").alias("n_eligible"),
            F.col("c").cast("bigint").alias("n_churners"),
            ratio(F.col("c"), F.col("n")).alias("churn_share"),
        )
    )
