"""Channel coding, cleaning, quarantine and a quality report of sales lines.

A line is complete when none of its nine columns is null.  Complete lines
go on to every client job; the others are set aside with the names of
their missing columns, so the two outputs account for every input row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lapsewise.functions.columns import days_between, names_where
from lapsewise.schema import NULLABLE_LINE_COLUMNS, ORDER_LINE_NAMES

CLEAN_COLUMNS = [
    "line_id",
    "date_order",
    "product_id",
    "client_id",
    "sales_net",
    "quantity",
    "order_channel",
    "channel_code",
    "branch_id",
    "delay",
]


def channel_vocabulary(lines: DataFrame) -> DataFrame:
    """Each distinct non-null channel with its code and line count.

    Codes are 0-based ranks in code-point order over all lines, incomplete
    ones included.  The ranking window runs on the aggregated vocabulary,
    one row per channel, never on lines.
    """
    counts = (
        lines.where(F.col("order_channel").isNotNull())
        .groupBy("order_channel")
        .agg(F.count(F.lit(1)).alias("n_lines"))
    )
    return counts.select(
        "order_channel",
        (F.row_number().over(Window.orderBy("order_channel")) - 1).cast("int").alias("channel_code"),
        "n_lines",
    )


def complete_condition():
    cond = F.lit(True)
    for name in ORDER_LINE_NAMES:
        cond = cond & F.col(name).isNotNull()
    return cond


def complete_lines(lines: DataFrame) -> DataFrame:
    """Complete lines with their invoice delay in days, for jobs that need no channel code."""
    delay = days_between(F.col("date_invoice"), F.col("date_order")).alias("delay")
    kept = [c for c in CLEAN_COLUMNS if c not in ("channel_code", "delay")]
    return lines.where(complete_condition()).select(*kept, delay)


def clean_sales_lines(lines: DataFrame, vocabulary: DataFrame | None = None) -> DataFrame:
    """Complete lines with their channel code and invoice delay in days.

    Repeated lines stay repeated.  ``vocabulary`` defaults to the one of
    ``lines`` itself; pass a saved one to code channels as a fitted model did.
    """
    vocab = vocabulary if vocabulary is not None else channel_vocabulary(lines)
    # One row per channel goes to every task; a shuffle would gather all lines in as many tasks as there are channels.
    codes = F.broadcast(vocab.select("order_channel", "channel_code"))
    return complete_lines(lines).join(codes, "order_channel").select(*CLEAN_COLUMNS)


def incomplete_lines(lines: DataFrame) -> DataFrame:
    """Lines with at least one null, each with the names of its null columns."""
    missing = names_where([(c, F.col(c).isNull()) for c in NULLABLE_LINE_COLUMNS])
    return lines.where(~complete_condition()).select(
        *ORDER_LINE_NAMES, missing.alias("null_columns")
    )


def sales_lines_quality(lines: DataFrame) -> DataFrame:
    """One-row validation report of a raw sales-line table.

    Repeats are counted as rows minus distinct whole rows (nulls compare
    equal in ``distinct``).  Each distinct count is its own aggregate, run
    as a scalar subquery, so no ``Expand`` multiplies the lines; the other
    figures come from one pass with partial aggregation.
    """
    n_distinct_rows = lines.distinct().agg(F.count(F.lit(1))).scalar()
    n_line_ids = lines.select("line_id").distinct().agg(F.count(F.lit(1))).scalar()
    n_channels = (
        lines.where(F.col("order_channel").isNotNull())
        .select("order_channel")
        .distinct()
        .agg(F.count(F.lit(1)))
        .scalar()
    )
    stats = lines.agg(
        F.count(F.lit(1)).alias("n_rows"),
        *[F.count_if(F.col(c).isNull()).alias(f"_null_{c}") for c in NULLABLE_LINE_COLUMNS],
        F.count_if(complete_condition()).alias("n_complete"),
        F.count_if(F.col("sales_net") <= 0).alias("n_nonpositive_sales"),
        F.count_if(F.col("date_invoice") < F.col("date_order")).alias("n_invoice_before_order"),
        F.min("date_order").alias("min_date_order"),
        F.max("date_order").alias("max_date_order"),
    )
    null_counts = F.map_from_arrays(
        F.array(*[F.lit(c) for c in NULLABLE_LINE_COLUMNS]),
        F.array(*[F.col(f"_null_{c}").cast("bigint") for c in NULLABLE_LINE_COLUMNS]),
    )
    return stats.select(
        F.col("n_rows").cast("bigint"),
        n_line_ids.cast("bigint").alias("n_line_ids"),
        (F.col("n_rows") - n_distinct_rows).cast("bigint").alias("n_repeat_rows"),
        null_counts.alias("null_counts"),
        F.col("n_complete").cast("bigint"),
        F.col("n_nonpositive_sales").cast("bigint"),
        F.col("n_invoice_before_order").cast("bigint"),
        "min_date_order",
        "max_date_order",
        n_channels.cast("bigint").alias("n_channels"),
    )
