"""Jobs that follow clients over time, against plain Python on small rows made up for the test."""

from __future__ import annotations

import datetime as dt
import random
from decimal import Decimal
from fractions import Fraction
from statistics import median

import pytest
from pyspark.errors import PySparkException

from lapsewise.operators import drift, retention
from lapsewise.plans import retention as jobs
from lapsewise.schema import FEATURE_COLUMNS

DAY = dt.timedelta(1)
AS_OF = dt.date(2019, 10, 22)
THRESHOLDS = {0: Fraction(7, 2), 1: Fraction(2)}


@pytest.fixture(scope="module")
def orders() -> dict[int, list[dt.date]]:
    rng = random.Random(5)
    start = dt.date(2019, 1, 1)
    few = {c: sorted({start + DAY * rng.randrange(330) for _ in range(rng.randrange(1, 9))}) for c in range(40)}
    # Steady clients whose factor meets the threshold exactly on some day.
    return {**few, 40: [start, start + 2 * DAY], 41: [start, start + 10 * DAY, start + 20 * DAY, start + 40 * DAY, start + 41 * DAY]}


@pytest.fixture(scope="module")
def tables(spark, orders):
    clean = spark.createDataFrame([(c, d) for c, days in orders.items() for d in days * 2], "client_id long, date_order date")
    segments = spark.createDataFrame([(c, c % 2) for c in orders], "client_id long, segment int")
    thresholds = spark.createDataFrame([(s, float(t)) for s, t in THRESHOLDS.items()], "segment int, threshold double")
    return clean, segments, thresholds


def _expected_episodes(orders):
    for client, all_days in orders.items():
        days = [d for d in all_days if d <= AS_OF]
        for i in range(1, len(days)):
            span = (days[i] - days[0]).days
            if span <= i:
                continue
            start = days[i]
            while (start - days[i]).days * i <= THRESHOLDS[client % 2] * span:
                start += DAY
            back = days[i + 1] if i + 1 < len(days) else None
            if start <= AS_OF and (back is None or start < back):
                yield client, client % 2, days[i], start, back, ((back or AS_OF) - days[i]).days


def test_episodes_match_day_by_day_search(tables, orders):
    got = sorted(map(tuple, retention.churn_episodes(*tables, AS_OF).collect()), key=str)
    assert got == sorted(_expected_episodes(orders), key=str)


def test_drift_matches_plain_medians(tables, orders):
    got = {(r.as_of, r.segment): r for r in retention.churn_label_drift(*tables).collect()}
    factors, latest = {}, max(d for days in orders.values() for d in days)
    for month in range(1, latest.month + 1):
        end = dt.date(2019 + month // 12, month % 12 + 1, 1) - DAY
        for client, all_days in orders.items():
            days = [d for d in all_days if d <= end]
            if len(days) > 1 and (days[-1] - days[0]).days > len(days) - 1:
                factor = Fraction((end - days[-1]).days * (len(days) - 1), (days[-1] - days[0]).days)
                factors.setdefault((end, client % 2), []).append(factor)
    assert got.keys() == factors.keys()
    for key, values in factors.items():
        row = got[key]
        assert row.n_eligible == len(values) and row.median_threshold == pytest.approx(float(median(values)))
        assert row.median_share == pytest.approx(sum(v > median(values) for v in values) / len(values))
        assert row.fixed_share == pytest.approx(sum(v > THRESHOLDS[key[1]] for v in values) / len(values))


def test_missing_threshold_fails(tables):
    clean, segments, thresholds = tables
    for job in (retention.churn_episodes, retention.churn_label_drift):
        with pytest.raises(PySparkException, match="no churn threshold"):
            job(clean, segments, thresholds.where("segment = 0")).collect()


@pytest.mark.parametrize("folder", ["smallest", "odd"])
def test_migration_keeps_every_client(spark, request, folder):
    tables_dir = request.getfixturevalue(folder)
    same = jobs.segment_migration(spark, tables_dir, "2019-06-30", "2019-06-30").collect()
    assert same and all(r.old_segment == r.new_segment and r.share == 1 for r in same)
    moved = jobs.segment_migration(spark, tables_dir).collect()
    assert sum(r.n_clients for r in moved) == sum(r.n_clients for r in same)
    assert jobs.segment_migration(spark, tables_dir, "1990-01-01").count() == 0


def test_silences_match_the_product_limit_estimate(tables, orders):
    clean, segments, _ = tables
    latest, lengths = max(d for days in orders.values() for d in days), {0: [], 1: []}
    for client, days in orders.items():
        for i in range(1, len(days)):
            span = (days[i] - days[0]).days
            if span > i:
                back = days[i + 1] if i + 1 < len(days) else None
                lengths[client % 2].append((Fraction(((back or latest) - days[i]).days * i, span), back is not None))

    def still_silent(segment: int, factor: Fraction) -> Fraction:
        share = Fraction(1)
        for v in {v for v, ended in lengths[segment] if ended and v <= factor}:
            ended_here = sum(ended and w == v for w, ended in lengths[segment])
            share *= 1 - Fraction(ended_here, sum(w >= v for w, _ in lengths[segment]))
        return share

    got = retention.silence_survival(clean, segments).collect()
    assert {(r.segment, r.factor) for r in got} == {(s, k / 4) for s in (0, 1) for k in range(1, 81)} and len(got) == 160
    for r in got:
        share, at_end = still_silent(r.segment, Fraction(r.factor)), still_silent(r.segment, Fraction(20))
        assert r.n_open == sum(v > r.factor for v, _ in lengths[r.segment])
        assert r.still_silent == pytest.approx(float(share))
        assert r.return_chance == (pytest.approx(float(1 - at_end / share)) if share else None)


def test_lapsed_products_match_plain_search(spark, tables):
    _, segments, thresholds = tables
    rng = random.Random(8)
    start = dt.date(2019, 1, 1)
    lines = [(rng.randrange(12), rng.randrange(5), start + DAY * rng.randrange(90), Decimal(rng.randrange(-5, 99))) for _ in range(500)]
    lines += lines[:50] + [(12, 1, start + DAY * d, Decimal(1)) for d in (0, 2)] + [(12, 2, start + DAY * 9, Decimal(1))]
    clean = spark.createDataFrame(lines, "client_id long, product_id long, date_order date, sales_net decimal(18,4)")
    days, last = {}, {}
    for client, product, day, _ in lines:
        days.setdefault((client, product), set()).add(day)
        last[client] = max(last.get(client, day), day)
    expected = []
    for (client, product), own in days.items():
        n, span, end = len(own), (max(own) - min(own)).days, max(own)
        if n > 1 and span > n - 1 and (last[client] - end).days * (n - 1) > THRESHOLDS[client % 2] * span:
            revenue = sum(r[3] for r in lines if r[:2] == (client, product))
            later = len({c for c, p, d, _ in lines if p == product and d > end and c != client})
            expected.append((client, product, client % 2, n, span / (n - 1), end, last[client], revenue, later))
    got = retention.lapsed_products(clean, segments, thresholds)
    assert expected and sorted(map(tuple, got.collect())) == sorted(expected)
    with pytest.raises(PySparkException, match="no churn threshold"):
        retention.lapsed_products(clean, segments, thresholds.where("segment = 0")).collect()


def test_drift_of_features_matches_plain_distributions(spark):
    rng = random.Random(3)
    draw = lambda n, shift: [(s, *(rng.randrange(9) / 4 + shift * (i % 3) for i in range(len(FEATURE_COLUMNS)))) for s in (0, 1) for _ in range(n)]
    old, new = draw(30, 0), draw(41, 0.5) + [(7, *([0.0] * len(FEATURE_COLUMNS)))]
    schema = "segment long, " + ", ".join(f"{c} double" for c in FEATURE_COLUMNS)
    got = drift.feature_drift(spark.createDataFrame(old, schema), spark.createDataFrame(new, schema)).collect()
    assert {(r.segment, r.feature) for r in got} == {(s, c) for s in (0, 1) for c in FEATURE_COLUMNS}
    for r in got:
        a, b = ([row[1 + FEATURE_COLUMNS.index(r.feature)] for row in side if row[0] == r.segment] for side in (old, new))
        share = lambda side, v: sum(w <= v for w in side) / len(side)
        assert (r.n_old, r.n_new, r.old_median, r.new_median) == (len(a), len(b), median(a), median(b))
        assert r.distance == pytest.approx(max(abs(share(a, v) - share(b, v)) for v in a + b))


def test_features_of_the_latest_day_have_not_drifted(spark, smallest):
    rows = jobs.churn_feature_drift(spark, smallest, "2999-01-01").collect()
    assert rows and all(r.distance == 0 and r.n_old == r.n_new and r.old_median == r.new_median for r in rows)
    assert all(0 <= r.distance <= 1 for r in jobs.churn_feature_drift(spark, smallest).collect())
