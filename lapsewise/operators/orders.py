"""Order-grain rollups, buying rhythm and recent-order windows.

An order is all clean lines of one client on one ``date_order``; the
export has no order id.  Every client-level result here shuffles on
``client_id`` only after the lines have been reduced to orders, so a
client holding a large share of all lines costs one row per order date
in the final aggregation, not one row per line.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lapsewise.functions.columns import days_between, mean_of_sum, ratio
from lapsewise.schema import NONPOSITIVE_WINDOWS, TREND_MEASURES, TREND_WINDOWS


def order_partials(clean: DataFrame) -> DataFrame:
    """Mergeable per-order state: counts, exact sums, branch and product sets, smallest amount.

    Sets are built partially on the map side and merged per order, so the
    plan has no ``Expand`` and a set never outgrows the branch or product
    range.  Two partial tables of the same orders merge with
    ``merge_order_partials``.
    """
    return clean.groupBy("client_id", "date_order").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.sum("delay").alias("sum_delay"),
        F.sum("sales_net").cast("decimal(28,4)").alias("sum_sales_net"),
        F.sum("quantity").alias("sum_quantity"),
        F.collect_set("branch_id").alias("branches"),
        F.collect_set("product_id").alias("products"),
        F.min("sales_net").alias("min_sales_net"),
    )


def merge_order_partials(partials: DataFrame) -> DataFrame:
    """Combine partial rows of the same order (for example from several batches)."""
    return partials.groupBy("client_id", "date_order").agg(
        F.sum("n_lines").cast("bigint").alias("n_lines"),
        F.sum("sum_delay").cast("bigint").alias("sum_delay"),
        F.sum("sum_sales_net").cast("decimal(28,4)").alias("sum_sales_net"),
        F.sum("sum_quantity").cast("bigint").alias("sum_quantity"),
        F.array_distinct(F.flatten(F.collect_list("branches"))).alias("branches"),
        F.array_distinct(F.flatten(F.collect_list("products"))).alias("products"),
        F.min("min_sales_net").alias("min_sales_net"),
    )


def totals_from_partials(partials: DataFrame) -> DataFrame:
    return partials.select(
        "client_id",
        "date_order",
        "n_lines",
        "sum_delay",
        "sum_sales_net",
        "sum_quantity",
        F.size("branches").cast("bigint").alias("n_branches"),
        F.size("products").cast("bigint").alias("n_products"),
        "min_sales_net",
    )


def order_totals(clean: DataFrame) -> DataFrame:
    """Exact per-order sums, counts, distinct branch and product counts, smallest amount."""
    return totals_from_partials(order_partials(clean))


def _order_means(totals: DataFrame) -> list[Column]:
    return [
        mean_of_sum(F.col("sum_delay"), F.col("n_lines")).alias("mean_delay"),
        mean_of_sum(F.col("sum_sales_net"), F.col("n_lines")).alias("mean_sales_net"),
        mean_of_sum(F.col("sum_quantity"), F.col("n_lines")).alias("mean_quantity"),
    ]


def order_rollup(clean: DataFrame) -> DataFrame:
    """One row per order: line count, per-line means, distinct counts, smallest amount."""
    return rollup_from_totals(order_totals(clean))


def rollup_from_totals(totals: DataFrame) -> DataFrame:
    return totals.select(
        "client_id",
        "date_order",
        F.col("n_lines").cast("bigint"),
        *_order_means(totals),
        "n_branches",
        "n_products",
        "min_sales_net",
    )


def client_order_rhythm(clean: DataFrame) -> DataFrame:
    """Order count, first and last order, span, order rate, mean gap, eligibility.

    ``order_rate`` is orders per day (0 for a one-day span) and
    ``mean_gap_days`` days per gap between orders (null for one order); they
    are not reciprocals.  A client is eligible for churn labelling with at
    least two orders and a mean gap strictly above one day.
    """
    return rhythm_from_order_days(clean.select("client_id", "date_order").distinct())


def rhythm_from_order_days(order_days: DataFrame) -> DataFrame:
    """Buying rhythm from distinct (client_id, date_order) rows."""
    per_client = order_days.groupBy("client_id").agg(
        F.count(F.lit(1)).cast("bigint").alias("n_orders"),
        F.min("date_order").alias("first_order"),
        F.max("date_order").alias("last_order"),
    )
    span = days_between(F.col("last_order"), F.col("first_order"))
    gap = ratio(span, F.col("n_orders") - 1)
    return per_client.select(
        "client_id",
        "n_orders",
        "first_order",
        "last_order",
        span.alias("span_days"),
        F.coalesce(ratio(F.col("n_orders"), span), F.lit(0.0)).alias("order_rate"),
        gap.alias("mean_gap_days"),
        ((F.col("n_orders") >= 2) & F.coalesce(gap > 1, F.lit(False))).alias("eligible"),
    )


def client_baselines(clean: DataFrame) -> DataFrame:
    """Lifetime baselines: per-line means of delay, quantity, amount; per-order breadth.

    Per-line means come from the order sums (sum over orders of line sums
    divided by total lines), which equals the mean over lines exactly.
    """
    return baselines_from_totals(order_totals(clean))


def baselines_from_totals(totals: DataFrame) -> DataFrame:
    return totals.groupBy("client_id").agg(*_lifetime_sums()).select("client_id", *lifetime_means(), "n_orders", "last_order_date")


def _lifetime_sums() -> list[Column]:
    return [
        F.sum("n_lines").alias("n_lines"),
        F.sum("sum_delay").alias("sum_delay"),
        F.sum("sum_quantity").alias("sum_quantity"),
        F.sum("sum_sales_net").alias("sum_sales_net"),
        F.sum("n_branches").alias("sum_branches"),
        F.sum("n_products").alias("sum_products"),
        F.count(F.lit(1)).cast("bigint").alias("n_orders"),
        F.max("date_order").alias("last_order_date"),
    ]


def lifetime_means() -> list[Column]:
    return [
        mean_of_sum(F.col("sum_delay"), F.col("n_lines")).alias("delay_mean"),
        mean_of_sum(F.col("sum_quantity"), F.col("n_lines")).alias("mean_quantity"),
        mean_of_sum(F.col("sum_sales_net"), F.col("n_lines")).alias("mean_sales_net"),
        mean_of_sum(F.col("sum_branches"), F.col("n_orders")).alias("mean_nb_of_branch"),
        mean_of_sum(F.col("sum_products"), F.col("n_orders")).alias("mean_nb_of_product"),
    ]


# Order measure behind each trend measure name.
_MEASURE_SOURCE = {
    "delay": "mean_delay",
    "quantity": "mean_quantity",
    "sales_net": "mean_sales_net",
    "branch_id": "n_branches",
    "product_id": "n_products",
}

def _by_client():
    return Window.partitionBy("client_id").orderBy("date_order")


def rolling_order_means(clean: DataFrame) -> DataFrame:
    """For every order, each measure averaged over the last 2, 3, 6 and 11 orders.

    Windows are partitioned by client, so a client with fewer orders uses
    the orders it has and never borrows another client's.
    """
    rollup = order_rollup(clean)
    cols = []
    for measure in TREND_MEASURES:
        source = F.col(_MEASURE_SOURCE[measure]).cast("double")
        for n in TREND_WINDOWS:
            frame = _by_client().rowsBetween(-(n - 1), Window.currentRow)
            cols.append(F.avg(source).over(frame).alias(f"{measure}_recent_{n}"))
    return rollup.select("client_id", "date_order", *cols)


def rolling_min_sales(clean: DataFrame) -> DataFrame:
    """For every order, the smallest line amount over the last 2, 3 and 6 orders."""
    rollup = order_totals(clean)
    cols = [
        F.min("min_sales_net")
        .over(_by_client().rowsBetween(-(n - 1), Window.currentRow))
        .alias(f"min_sales_{n}")
        for n in NONPOSITIVE_WINDOWS
    ]
    return rollup.select("client_id", "date_order", *cols)


def latest_order_window(clean: DataFrame) -> DataFrame:
    """Each client's latest order with its rolling means and rolling minimum amounts.

    Only the last 11 orders of a client matter, so orders are numbered from
    the newest (a per-client ``row_number`` that Spark turns into a
    group limit) and the recent values are conditional aggregates over
    those rows.  The aggregation reuses the window's partitioning on
    ``client_id``; no rolling value is computed for older orders.
    """
    return latest_window_from_totals(order_totals(clean))


def latest_window_from_totals(totals: DataFrame) -> DataFrame:
    newest_first = Window.partitionBy("client_id").orderBy(F.col("date_order").desc())
    deepest = max(max(TREND_WINDOWS), max(NONPOSITIVE_WINDOWS))
    recent = (
        totals.select(
            "client_id",
            "date_order",
            "n_lines",
            *_order_means(totals),
            "n_branches",
            "n_products",
            "min_sales_net",
            F.row_number().over(newest_first).alias("age"),
        )
        .where(F.col("age") <= deepest)
    )
    latest = [
        F.max("date_order").alias("last_order"),
        F.max_by("n_lines", F.col("age") == 1).cast("bigint").alias("n_lines"),
    ]
    return recent.groupBy("client_id").agg(*latest, *_recent_levels())


def _recent_levels() -> list[Column]:
    """Means and smallest amounts over a client's newest orders, from rows with the order's ``age``."""
    levels = []
    for measure in TREND_MEASURES:
        source = F.col(_MEASURE_SOURCE[measure]).cast("double")
        for n in TREND_WINDOWS:
            levels.append(F.avg(F.when(F.col("age") <= n, source)).alias(f"{measure}_recent_{n}"))
    for n in NONPOSITIVE_WINDOWS:
        levels.append(F.min(F.when(F.col("age") <= n, F.col("min_sales_net"))).alias(f"min_sales_{n}"))
    return levels


def recent_and_lifetime(totals: DataFrame) -> DataFrame:
    """Per client the recent levels and the sums behind ``lifetime_means``, in one pass over its orders."""
    newest_first = Window.partitionBy("client_id").orderBy(F.col("date_order").desc())
    aged = totals.select("*", *_order_means(totals), F.row_number().over(newest_first).alias("age"))
    return aged.groupBy("client_id").agg(*_lifetime_sums(), *_recent_levels())
