"""Churn classifiers trained on what clients did afterwards, and tested on a later period.

Two days split the lines. What clients bought up to a day makes their features; whether they
order in the days after it makes the outcome. The classifiers learn from the first day and
are judged on the second, next to the plain churn factor.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lapsewise.functions.columns import as_date
from lapsewise.functions.stored import published, written
from lapsewise.models.classifier import TREES
from lapsewise.models.clustering import nearest_centre
from lapsewise.models.metrics import roc_auc
from lapsewise.models.scaling import MinMaxScaler, profile_vector
from lapsewise.operators import cleaning, features, labels, orders, profile
from lapsewise.plans.churn_model import fit_and_score
from lapsewise.plans.segmentation import _model_dir
from lapsewise.plans.tables import micro_centroids, micro_segments, order_lines


def outcomes_after(clean: DataFrame, day: dt.date, horizon: int) -> DataFrame:
    """(client_id, lapsed) of the clients known on ``day``: 1 if no line was ordered in the ``horizon`` days after it."""
    ordered = F.col("date_order")
    seen = clean.where(ordered <= as_date(day + dt.timedelta(horizon))).groupBy("client_id").agg(
        F.min(ordered).alias("first"), F.max(ordered).alias("last")
    )
    return seen.where(F.col("first") <= as_date(day)).select("client_id", (F.col("last") <= as_date(day)).cast("int").alias("lapsed"))


def rows_at(clean: DataFrame, vocab: DataFrame, centres: DataFrame, mapping: DataFrame, day: dt.date, horizon: int) -> DataFrame:
    """Churn features as of ``day`` with the outcome as ``label``, the churn factor and the segment."""
    known = clean.where(F.col("date_order") <= as_date(day))
    vectors = written(profile_vector(profile.client_profile(known, vocab)), "profile-vectors")
    placed = nearest_centre(MinMaxScaler.fit(vectors).transform(vectors), centres).join(mapping, "micro_cluster")
    factors = labels.churn_factors(orders.client_order_rhythm(known), day).select("client_id", "churn_factor")
    outcome = outcomes_after(clean, day, horizon).withColumnRenamed("lapsed", "label")
    tags = placed.select("client_id", "segment").join(outcome, "client_id")
    return written(features.churn_features(known, tags).join(factors, "client_id"), "forecast-rows")


def churn_forecast_run(
    spark: SparkSession, tables_dir: str, horizon: int = 90, model_dir: str | None = None, trees: int = TREES
) -> DataFrame:
    """Per segment, how well classifiers and the plain churn factor foretell who stops ordering.

    The classifiers are saved apart from those of the training run.
    """
    lines = order_lines(spark, tables_dir)
    vocab = written(cleaning.channel_vocabulary(lines), "vocabulary")
    clean = cleaning.clean_sales_lines(lines, vocab)
    last = clean.agg(F.max("date_order")).first()[0]
    if last is None:
        raise ValueError("there are no complete sales lines to learn from")
    days = [last - dt.timedelta(2 * horizon), last - dt.timedelta(horizon)]
    centres, mapping = micro_centroids(spark, tables_dir), micro_segments(spark, tables_dir)
    train, test = (rows_at(clean, vocab, centres, mapping, day, horizon) for day in days)
    folder = f"{_model_dir(spark, tables_dir, model_dir)}/forecast"
    wanted = sorted(r[0] for r in test.select("segment").distinct().collect())
    sizes, scored = fit_and_score(train.drop("churn_factor"), test, folder, wanted, trees=trees)
    counts = scored.groupBy("segment").agg(F.count("*").alias("n_test"), F.sum("label").alias("n_lapsed"))
    result = (
        spark.createDataFrame(list(sizes.items()), "segment int, n_train bigint")
        .join(counts, "segment")
        .join(roc_auc(scored, score="churn_factor").withColumnRenamed("auc", "factor_auc"), "segment", "left")
        .join(roc_auc(scored).withColumnRenamed("auc", "model_auc"), "segment", "left")
    )
    columns = ["n_train", "n_test", "n_lapsed", "factor_auc", "model_auc"]
    return published(result.select(F.col("segment").cast("bigint"), *columns), f"{folder}/metrics")
