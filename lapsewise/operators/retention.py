"""How clients stay, fall silent, return and move between segments over time."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lapsewise.functions.columns import as_date, days_between, ratio
from lapsewise.functions.quantiles import exact_median
from lapsewise.functions.stored import written
from lapsewise.operators.labels import month_end_states, require_threshold
from lapsewise.schema import DEFAULT_AS_OF


def cohort_retention(clean: DataFrame) -> DataFrame:
    """Activity and revenue of each month's new clients in every month from then on.

    Months in which nobody of a cohort orders are listed with zeros.
    """
    month = F.trunc("date_order", "month")
    monthly = clean.groupBy("client_id", month.alias("month")).agg(F.sum("sales_net").alias("revenue"))
    # A client has one row per month here, so even the busiest one makes a small window.
    placed = monthly.withColumn("cohort", F.min("month").over(Window.partitionBy("client_id")))
    active = placed.groupBy("cohort", "month").agg(
        F.count(F.lit(1)).alias("n_active"), F.sum("revenue").cast("decimal(38,4)").alias("revenue")
    )
    sizes = active.where("cohort = month").select("cohort", F.col("n_active").alias("cohort_size"))
    latest = clean.agg(F.max(month)).scalar()
    grid = sizes.select("cohort", "cohort_size", F.explode(F.sequence("cohort", latest, F.expr("interval 1 month"))).alias("month"))
    n_active = F.coalesce("n_active", F.lit(0).cast("bigint"))
    return grid.join(active, ["cohort", "month"], "left").select(
        "cohort",
        F.months_between("month", "cohort").cast("int").alias("months_since"),
        "cohort_size",
        n_active.alias("n_active"),
        ratio(n_active, F.col("cohort_size")).alias("retention"),
        F.coalesce("revenue", F.lit(0).cast("decimal(38,4)")).alias("revenue"),
    )


def silences(orders: DataFrame) -> DataFrame:
    """The time after each order of a client with a usual gap above one day, from distinct (client_id, date_order) rows.

    ``span`` / ``gaps`` is that usual gap: days since the first order over the orders after it.
    """
    by_client = Window.partitionBy("client_id").orderBy("date_order")
    gaps = F.row_number().over(by_client) - 1
    span = days_between(F.col("date_order"), F.min("date_order").over(by_client))
    return orders.select(
        "client_id", F.col("date_order").alias("last_order"), F.lead("date_order").over(by_client).alias("return_day"),
        gaps.alias("gaps"), span.alias("span"),
    ).where("gaps >= 1 AND span > gaps")


def churn_episodes(
    clean: DataFrame, segments: DataFrame, thresholds: DataFrame, as_of: dt.date | str = DEFAULT_AS_OF
) -> DataFrame:
    """Spells of silence beyond the segment's threshold, up to ``as_of``, with the return if there is one.

    A spell starts on the first day on which the days since the last order exceed
    the threshold times the mean gap so far. Both sides are compared as one quotient of
    whole numbers, so a client that meets its threshold exactly isn't beyond it.
    """
    orders = clean.where(F.col("date_order") <= as_date(as_of)).select("client_id", "date_order").distinct()
    steps = silences(orders)
    limits = steps.join(segments.select("client_id", "segment"), "client_id").join(thresholds, "segment", "left").withColumn(
        "limit", require_threshold(F.col("threshold"), F.col("segment"))
    )
    # The product may be rounded across a whole number, so the days next to it are tried as well.
    near = F.floor(F.col("limit") * F.col("span") / F.col("gaps")).cast("int")
    beyond = lambda days: ratio(days * F.col("gaps"), F.col("span")) > F.col("limit")
    wait = F.when(beyond(near), near).when(beyond(near + 1), near + 1).otherwise(near + 2)
    spells = limits.withColumn("start_day", F.date_add("last_order", wait))
    begun = (F.col("start_day") <= as_date(as_of)) & (F.col("return_day").isNull() | (F.col("start_day") < F.col("return_day")))
    return spells.where(begun).select(
        "client_id", F.col("segment").cast("bigint"), "last_order", "start_day", "return_day",
        days_between(F.coalesce("return_day", as_date(as_of)), F.col("last_order")).alias("silent_days"),
    )


def churn_label_drift(clean: DataFrame, segments: DataFrame, thresholds: DataFrame) -> DataFrame:
    """Share of churners at every month end under the fixed thresholds and under that month's own medians."""
    span = days_between(F.col("date_order"), F.col("first_order"))
    gaps = F.col("n_orders") - 1
    # One division of whole numbers, so that equal fractions are equal doubles.
    factor = ratio(days_between(F.col("as_of"), F.col("date_order")) * gaps, span)
    eligible = month_end_states(clean).where((gaps >= 1) & (span > gaps)).select("client_id", "as_of", factor.alias("churn_factor"))
    factors = written(eligible.join(segments.select("client_id", "segment"), "client_id").withColumn(
        "month_segment", F.concat_ws(" ", "as_of", "segment")
    ), "month-end-factors")
    medians = exact_median(factors, "month_segment", "churn_factor", "median_threshold")
    joined = factors.join(F.broadcast(medians.drop("n")), "month_segment").join(thresholds, "segment", "left").withColumn(
        "fixed_threshold", require_threshold(F.col("threshold"), F.col("segment"))
    )
    above = lambda threshold: F.count_if(F.col("churn_factor") > F.col(threshold))
    n = F.count(F.lit(1))
    return joined.groupBy("as_of", F.col("segment").cast("bigint").alias("segment"), "fixed_threshold", "median_threshold").agg(
        n.alias("n_eligible"),
        ratio(above("fixed_threshold"), n).alias("fixed_share"),
        ratio(above("median_threshold"), n).alias("median_share"),
    ).select("as_of", "segment", "n_eligible", "fixed_threshold", "median_threshold", "fixed_share", "median_share")


def segment_migration(before: DataFrame, after: DataFrame) -> DataFrame:
    """Clients by old and new segment, from two (client_id, segment) tables."""
    old, new = (t.select("client_id", F.col("segment").cast("bigint").alias(n)) for t, n in ((before, "old_segment"), (after, "new_segment")))
    moves = old.join(new, "client_id").groupBy("old_segment", "new_segment").agg(F.count(F.lit(1)).alias("n_clients"))
    left = F.sum("n_clients").over(Window.partitionBy("old_segment"))
    return moves.withColumn("share", ratio(F.col("n_clients"), left))


#: Silences are judged at multiples of a quarter of the usual gap, up to 20 gaps.
FACTOR_STEP, FACTORS = 0.25, 80
#: Ranges of length into which each step is cut, so that no task has to order all lengths of a segment.
RANGES_PER_STEP = 64


def silence_survival(clean: DataFrame, segments: DataFrame) -> DataFrame:
    """Per segment, how many silences outlast a multiple of the client's usual gap, and how often those still end.

    This is the product-limit estimate: a silence that hasn't ended by the latest order
    date counts as long as it is known to last. Lengths are first counted per narrow range,
    so only those of one range are put in order together.
    """
    orders = clean.select("client_id", "date_order").distinct()
    latest = clean.agg(F.max("date_order")).scalar()
    days = days_between(F.coalesce("return_day", latest), F.col("last_order"))
    # One division of whole numbers, so that equal fractions are equal doubles.
    length, last = ratio(days * F.col("gaps"), F.col("span")), FACTORS * RANGES_PER_STEP
    ranged = silences(orders).join(segments.select("client_id", F.col("segment").cast("bigint")), "client_id").select(
        "segment", length.alias("length"), F.col("return_day").isNotNull().alias("ended"),
        F.least(F.ceil(length * (RANGES_PER_STEP / FACTOR_STEP)), F.lit(last + 1)).alias("range"),
    )
    counts = written(ranged.groupBy("segment", "range", F.when(F.col("range") <= last, F.col("length")).alias("length")).agg(
        F.count(F.lit(1)).alias("n"), F.count_if("ended").alias("n_ended")
    ), "silence-lengths")
    longest_first = lambda *by: Window.partitionBy("segment", *by[:-1]).orderBy(F.desc(by[-1]))
    before = lambda w: w.rowsBetween(Window.unboundedPreceding, -1)
    sizes = counts.groupBy("segment", "range").agg(F.sum("n").alias("size"))
    longer = sizes.withColumn("longer", F.coalesce(F.sum("size").over(before(longest_first("range"))), F.lit(0)))
    at_least = F.sum("n").over(longest_first("range", "length")) + F.col("longer")
    step = F.ceil(F.col("range") / RANGES_PER_STEP).cast("int")
    lasting = counts.join(longer, ["segment", "range"]).withColumn("at_least", at_least).groupBy("segment", step.alias("step")).agg(
        F.sum("n").alias("n"),
        F.product(F.when(F.col("range") <= last, 1 - ratio(F.col("n_ended"), F.col("at_least"))).otherwise(1.0)).alias("share"),
    )
    # From here on there are at most 82 rows per segment.
    grid = lasting.select("segment").distinct().select("segment", F.explode(F.sequence(F.lit(0), F.lit(FACTORS + 1))).alias("step"))
    upwards = Window.partitionBy("segment").orderBy("step")
    table = grid.join(lasting, ["segment", "step"], "left").select(
        "segment", "step",
        F.coalesce(F.sum("n").over(before(longest_first("step"))), F.lit(0)).alias("n_open"),
        F.product(F.coalesce("share", F.lit(1.0))).over(upwards).alias("still_silent"),
    )
    at_end = F.min("still_silent").over(Window.partitionBy("segment"))
    return table.withColumn("return_chance", 1 - ratio(at_end, F.col("still_silent"))).where(F.col("step").between(1, FACTORS)).select(
        "segment", (F.col("step") * FACTOR_STEP).alias("factor"), "n_open", "still_silent", "return_chance"
    )


def lapsed_products(clean: DataFrame, segments: DataFrame, thresholds: DataFrame) -> DataFrame:
    """Products that a client used to reorder and has gone without for longer than its segment's threshold allows.

    Time is measured up to the client's own latest order, so a client that left altogether
    isn't listed for that alone. ``later_buyers`` counts other clients that ordered the product since.
    """
    by_day = clean.groupBy("client_id", "product_id", "date_order").agg(F.sum("sales_net").alias("revenue"))
    habits = written(by_day.groupBy("client_id", "product_id").agg(
        F.count(F.lit(1)).alias("n_orders"), F.min("date_order").alias("first_order"), F.max("date_order").alias("last_order"),
        F.sum("revenue").cast("decimal(28,4)").alias("revenue"),
    ), "product-habits")
    # One row per product and day, however many clients buy it.
    buyers = habits.groupBy("product_id", "last_order").agg(F.count(F.lit(1)).alias("n"))
    later = Window.partitionBy("product_id").orderBy(F.desc("last_order")).rowsBetween(Window.unboundedPreceding, -1)
    buyers = buyers.select("product_id", "last_order", F.coalesce(F.sum("n").over(later), F.lit(0)).alias("later_buyers"))
    clients = habits.groupBy("client_id").agg(F.max("last_order").alias("client_last_order"))
    gaps, span = F.col("n_orders") - 1, days_between(F.col("last_order"), F.col("first_order"))
    waited = days_between(F.col("client_last_order"), F.col("last_order"))
    limits = segments.select("client_id", F.col("segment").cast("bigint")).join(thresholds, "segment", "left").select(
        "client_id", "segment", require_threshold(F.col("threshold"), F.col("segment")).alias("limit")
    )
    lapsed = habits.where((gaps >= 1) & (span > gaps)).join(clients.join(limits, "client_id"), "client_id").where(
        ratio(waited * gaps, span) > F.col("limit")
    )
    return lapsed.join(buyers, ["product_id", "last_order"]).select(
        "client_id", "product_id", "segment", "n_orders", ratio(span, gaps).alias("mean_gap_days"),
        "last_order", "client_last_order", "revenue", "later_buyers",
    )
