"""What clients are expected to order next, one-time buyers included."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lapsewise.functions.columns import days_between, ratio
from lapsewise.functions.stored import commit, published, written
from lapsewise.models.lifetime import OrderModel
from lapsewise.plans.relational import clean_lines
from lapsewise.plans.segmentation import _model_dir


def order_histories(clean: DataFrame) -> DataFrame:
    """Per client: orders after the first (``x``), days from first to last (``t``) and to the latest day of all (``age``), revenue per order."""
    days = clean.groupBy("client_id", "date_order").agg(F.sum("sales_net").alias("revenue"))
    clients = days.groupBy("client_id").agg(
        F.count(F.lit(1)).alias("n"), F.min("date_order").alias("first"), F.max("date_order").alias("last"), F.sum("revenue").alias("revenue")
    )
    latest = clean.agg(F.max("date_order")).scalar()
    return clients.select(
        "client_id", (F.col("n") - 1).alias("x"), days_between(F.col("last"), F.col("first")).alias("t"),
        days_between(latest, F.col("first")).alias("age"), ratio(F.col("revenue"), F.col("n")).alias("revenue_per_order"),
    )


def client_value_forecast(spark: SparkSession, tables_dir: str, horizon: int = 90, model_dir: str | None = None) -> DataFrame:
    """For every client, the chance that it is still active, and its expected orders and revenue in the next ``horizon`` days."""
    folder = f"{_model_dir(spark, tables_dir, model_dir)}/value_forecast"
    clients = written(order_histories(clean_lines(spark, tables_dir)), "client-histories")
    if clients.isEmpty():
        raise ValueError("there are no complete sales lines to learn from")
    model = OrderModel.fit(clients)
    commit(spark, f"{folder}/order_model", lambda f: model.save(spark, f"{f}/model"))

    @F.pandas_udf("active_probability double, expected_orders double")
    def forecast(x: pd.Series, t: pd.Series, age: pd.Series) -> pd.DataFrame:
        history = x.to_numpy(), t.to_numpy(), age.to_numpy()
        return pd.DataFrame({
            "active_probability": model.active_probability(*history),
            "expected_orders": model.expected_orders(*history, horizon),
        })

    placed = clients.withColumn("forecast", forecast("x", "t", "age"))
    result = placed.select("client_id", "forecast.*", (F.col("forecast.expected_orders") * F.col("revenue_per_order")).alias("expected_revenue"))
    return published(result, f"{folder}/forecast")
