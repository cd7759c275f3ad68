"""Purchasing profile per client and per-channel usage.

The profile is assembled from three reductions of the clean lines, each
keyed so that partial aggregation shrinks the data before it is shuffled
on ``client_id``:

* channel-day grain ``(client, channel, date)`` - amounts, quantities and
  the dates behind channel usage, orders and recency;
* ``(client, product)`` pairs - product variety;
* client grain - the joins of the above, all hash-partitioned on
  ``client_id`` so they meet without another shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lapsewise.functions.columns import days_between, ratio
from lapsewise.functions.stored import written
from lapsewise.schema import OMITTED_CHANNEL_CODE


def channel_days(clean: DataFrame) -> DataFrame:
    return clean.groupBy("client_id", "order_channel", "channel_code", "date_order").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.sum("sales_net").alias("sales_net"),
        F.sum("quantity").alias("quantity"),
    )


def channel_usage(clean: DataFrame) -> DataFrame:
    """Per client and channel: distinct order dates and lines in that channel."""
    return (
        channel_days(clean)
        .groupBy("client_id", "order_channel", "channel_code")
        .agg(
            F.count(F.lit(1)).cast("bigint").alias("n_order_dates"),
            F.sum("n_lines").cast("bigint").alias("n_lines"),
        )
        .select("client_id", "order_channel", "channel_code", "n_order_dates", "n_lines")
    )


def channel_flag_codes(n_channels: F.Column) -> F.Column:
    """Codes that get a favourite-channel indicator: 0..K-1 without the omitted one."""
    omitted = F.when(n_channels > OMITTED_CHANNEL_CODE, F.lit(OMITTED_CHANNEL_CODE)).otherwise(
        n_channels - 1
    )
    codes = F.sequence(F.lit(0), F.greatest(n_channels - 1, F.lit(0)))
    return F.filter(codes, lambda c: c != omitted)


def channel_day_partials(clean: DataFrame) -> DataFrame:
    """Mergeable channel-day state: lines, amounts and quantities per (client, channel, date)."""
    return clean.groupBy("client_id", "order_channel", "date_order").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.sum("sales_net").cast("decimal(28,4)").alias("sales_net"),
        F.sum("quantity").alias("quantity"),
    )


def merge_channel_day_partials(partials: DataFrame) -> DataFrame:
    return partials.groupBy("client_id", "order_channel", "date_order").agg(
        F.sum("n_lines").cast("bigint").alias("n_lines"),
        F.sum("sales_net").cast("decimal(28,4)").alias("sales_net"),
        F.sum("quantity").cast("bigint").alias("quantity"),
    )


def coded_channel_days(partials: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """Channel-day state with the vocabulary's current channel codes."""
    codes = vocabulary.select("order_channel", "channel_code")
    return partials.join(F.broadcast(codes), "order_channel", "inner")


def usage_from_channel_days(days: DataFrame) -> DataFrame:
    return (
        days.groupBy("client_id", "order_channel", "channel_code")
        .agg(
            F.count(F.lit(1)).cast("bigint").alias("n_order_dates"),
            F.sum("n_lines").cast("bigint").alias("n_lines"),
        )
        .select("client_id", "order_channel", "channel_code", "n_order_dates", "n_lines")
    )


def client_profile(clean: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """Variety, recency, revenue, basket size, order rate and favourite channel per client."""
    facts = client_facts(channel_day_partials(clean), clean.select("client_id", "product_id").distinct())
    return profile_from_facts(written(facts, "client-facts"), vocabulary)


def client_facts(days: DataFrame, client_products: DataFrame) -> DataFrame:
    """What the profile says about a client by itself, whatever the others do.

    Built from channel-day sums and distinct (client, product) pairs. The sums meet by client
    once; a day with several channels counts as an order in the first of them only. The favourite
    channel is the one with most order dates, ties to the first by code point, which has the lowest code.
    """
    of_day = Window.partitionBy("client_id", "date_order").orderBy("order_channel")
    numbered = days.repartition("client_id").withColumn("place", F.row_number().over(of_day))
    usage = numbered.groupBy("client_id", "order_channel").agg(
        F.count(F.lit(1)).alias("n_order_dates"),
        F.count_if(F.col("place") == 1).alias("n_orders"),
        F.min("date_order").alias("first_order"),
        F.max("date_order").alias("last_order"),
        F.sum("sales_net").alias("sales_net"),
        F.sum("quantity").alias("quantity"),
    )
    per_client = usage.groupBy("client_id").agg(
        F.sum("n_orders").cast("bigint").alias("n_orders"),
        F.min("first_order").alias("first_order"),
        F.max("last_order").alias("last_order"),
        F.sum("sales_net").cast("decimal(28,4)").alias("total_revenue"),
        F.sum("quantity").alias("total_quantity"),
        F.count(F.lit(1)).cast("bigint").alias("nb_channel_used"),
        F.min(F.struct((-F.col("n_order_dates")).alias("dates"), "order_channel")).alias("best"),
    )
    products = client_products.groupBy("client_id").agg(F.count(F.lit(1)).cast("bigint").alias("nb_of_unique_product"))
    span = days_between(F.col("last_order"), F.col("first_order"))
    return per_client.join(products, "client_id").select(
        "client_id",
        "nb_of_unique_product",
        "last_order",
        "total_revenue",
        ratio(F.col("total_revenue"), F.col("n_orders")).alias("revenue_per_command"),
        ratio(F.col("total_quantity"), F.col("n_orders")).alias("quantity_per_command"),
        F.coalesce(ratio(F.col("n_orders"), span), F.lit(0.0)).alias("order_frequency"),
        "nb_channel_used",
        (-F.col("best.dates")).cast("bigint").alias("time_fav_channel_used"),
        F.col("best.order_channel").alias("fav_channel"),
    )


def profile_from_facts(facts: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """Add what depends on all clients: recency and channel codes.

    Recency is measured to the latest order date of all clients, and the
    indicator array follows the channel vocabulary; both are scalar
    subqueries, so no cross join attaches them to the clients. A favourite
    channel that the vocabulary lacks has no code and no indicator.

    ``facts`` are read twice and should be stored.
    """
    latest = facts.agg(F.max("last_order")).scalar()
    n_channels = vocabulary.agg(F.count(F.lit(1))).scalar()
    codes = vocabulary.select(F.col("order_channel").alias("fav_channel"), F.col("channel_code").alias("fav_channel_code"))
    staged = facts.join(F.broadcast(codes), "fav_channel", "left").withColumn("_n_channels", n_channels)
    return staged.withColumn("_flag_codes", channel_flag_codes(F.col("_n_channels"))).select(
        "client_id",
        "nb_of_unique_product",
        days_between(latest, F.col("last_order")).alias("time_since_last_order"),
        "total_revenue",
        "revenue_per_command",
        "quantity_per_command",
        "order_frequency",
        "nb_channel_used",
        "time_fav_channel_used",
        "fav_channel_code",
        F.transform(
            F.col("_flag_codes"),
            lambda c: F.when(c == F.col("fav_channel_code"), 1).otherwise(0).cast("int"),
        ).alias("fav_channel_flags"),
    )


def approx_distinct_products(clean: DataFrame, relative_sd: float = 0.02) -> DataFrame:
    """HyperLogLog++ estimate of each client's distinct products.

    Sketches are merged map-side, so a client with a huge share of lines
    costs one small sketch per task instead of one row per product.
    """
    return clean.groupBy("client_id").agg(
        F.approx_count_distinct("product_id", rsd=relative_sd).cast("bigint").alias("approx_products")
    )


def client_habits(clean: DataFrame, columns: list[str]) -> DataFrame:
    """Latest order, revenue, and of each of ``columns`` the value found on most order dates, per client.

    Ties go to the lowest number, or the first text by code point. All columns are counted in
    one aggregation, over dates that are made distinct before they are shuffled.
    """
    numbers = {c for c in columns if clean.schema[c].dataType.typeName() != "string"}
    values = [
        F.struct(F.lit(i).alias("kind"), (F.col(c) if c in numbers else F.lit(None)).cast("bigint").alias("number"),
                 (F.lit(None) if c in numbers else F.col(c)).cast("string").alias("text"))
        for i, c in enumerate(columns)
    ]
    days = clean.select("client_id", "date_order", F.inline(F.array(*values))).distinct()
    counts = days.groupBy("client_id", "kind", "number", "text").agg(F.count("*").alias("days"))
    first = lambda i: F.min(F.when(F.col("kind") == i, F.struct(-F.col("days"), "number", "text")))
    usual = counts.groupBy("client_id").agg(
        *(first(i)["number" if c in numbers else "text"].alias(c) for i, c in enumerate(columns))
    )
    totals = clean.groupBy("client_id").agg(
        F.max("date_order").alias("last_order"), F.sum("sales_net").cast("decimal(28,4)").alias("total_revenue")
    )
    return totals.join(usual, "client_id")
