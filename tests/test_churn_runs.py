"""What the training, scoring, tuning, forecast and segmentation runs promise, with few trees."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from lapsewise.models import clustering
from lapsewise.operators import cleaning, profile
from lapsewise.plans import forecast, segmentation
from lapsewise.plans.tables import micro_centroids, micro_segments, order_lines
from lapsewise.schema import FEATURE_COLUMNS


def test_usual_values_by_days_with_ties(spark):
    day = lambda n: dt.date(2019, 1, n)
    # Branch 9 has more lines, but branch 3 as many days; "B" comes before "a" by code point.
    rows = [(1, day(1), 9, "a", Decimal(5)), (1, day(1), 9, "a", Decimal(5)), (1, day(2), 3, "B", Decimal(-1)), (2, day(4), 7, "a", Decimal(0))]
    clean = spark.createDataFrame(rows, "client_id long, date_order date, branch_id long, order_channel string, sales_net decimal(18,4)")
    found = {r.client_id: r for r in profile.client_habits(clean, ["branch_id", "order_channel"]).collect()}
    assert (found[1].branch_id, found[1].order_channel, found[1].last_order, found[1].total_revenue) == (3, "B", day(2), 9)
    assert (found[2].branch_id, found[2].order_channel) == (7, "a")


def test_update_places_clients_without_a_new_fit(spark, smallest, tmp_path, monkeypatch):
    day, run = "2019-03-31", segmentation.segmentation_update_run
    first = run(spark, smallest, day, micro_k=20, model_dir=str(tmp_path))
    rows = first.collect()
    monkeypatch.setattr(clustering, "fit_kmeans", lambda *a, **k: pytest.fail("fitted again"))
    assert sorted(run(spark, smallest, day, micro_k=20, model_dir=str(tmp_path)).collect()) == sorted(rows) == sorted(first.collect())
    pairs = {(r.micro_cluster, r.segment) for r in rows} | {(r.old_micro_cluster, r.old_segment) for r in rows if r.old_segment is not None}
    assert len({m for m, _ in pairs}) == len(pairs)
    starts = cleaning.clean_sales_lines(order_lines(spark, smallest)).groupBy("client_id").agg(F.min("date_order").alias("first"))
    late = {r.client_id for r in starts.where(F.col("first") > day).collect()}
    assert late == {r.client_id for r in rows if r.old_segment is None}
    assert len(rows) == starts.count()


def test_channels_unknown_to_the_vocabulary_keep_their_clients(spark, smallest):
    lines = order_lines(spark, smallest)
    saved = cleaning.channel_vocabulary(lines.where("order_channel IN ('online', 'store')"))
    rows = segmentation.profile_from_lines(lines, saved).collect()
    assert len(rows) == cleaning.complete_lines(lines).select("client_id").distinct().count()
    unknown = [r for r in rows if r.fav_channel_code is None]
    assert unknown and all(r.fav_channel_flags == [0] for r in unknown)


def test_forecast_features_ignore_later_lines(spark, smallest):
    lines = order_lines(spark, smallest)
    vocab = cleaning.channel_vocabulary(lines)
    clean = cleaning.clean_sales_lines(lines, vocab)
    day, tables = dt.date(2019, 5, 1), (micro_centroids(spark, smallest), micro_segments(spark, smallest))
    later = F.col("date_order") > day
    changed = clean.where(~later).union(clean.where(later & (F.col("client_id") % 2 == 0)).withColumn("quantity", F.lit(10**6)))
    full, cut = (forecast.rows_at(c, vocab, *tables, day, 90) for c in (clean, changed))
    same = ["client_id", "segment", "churn_factor", *FEATURE_COLUMNS]
    assert sorted(full.select(same).collect()) == sorted(cut.select(same).collect())
    assert cut.where("client_id % 2 = 1 AND label = 0").isEmpty() and not full.where("client_id % 2 = 1 AND label = 0").isEmpty()
    ordered = clean.where(later & (F.col("date_order") <= day + dt.timedelta(90))).select("client_id").distinct()
    assert full.where("label = 0").count() == full.join(ordered, "client_id", "left_semi").count()


def test_forecast_judges_model_and_factor(spark, smallest, tmp_path):
    rows = forecast.churn_forecast_run(spark, smallest, model_dir=str(tmp_path), trees=2).collect()
    assert rows and all(0 <= r.n_lapsed <= r.n_test and r.n_train > 0 for r in rows)
    assert all(a is None or 0 <= a <= 1 for r in rows for a in (r.factor_auc, r.model_auc))
