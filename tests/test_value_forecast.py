"""The order model against simulation and its laws, on histories drawn for the test."""

from __future__ import annotations

import numpy as np
import pytest

from lapsewise.models.lifetime import OrderModel
from lapsewise.plans import relational, value

TRUE = OrderModel(shape=0.9, scale=25.0, leave=0.8, stay=3.0)


def _simulated(n: int, rng) -> list[tuple[int, int, int]]:
    rows = []
    for rate, leaving in zip(rng.gamma(TRUE.shape, 1 / TRUE.scale, n), rng.beta(TRUE.leave, TRUE.stay, n)):
        end, at, x = int(rng.integers(1, 700)), 0.0, 0
        while rng.random() >= leaving and (following := at + rng.exponential(1 / rate)) <= end:
            at, x = following, x + 1
        rows.append((x, at, float(end)))
    return rows


def test_fit_recovers_the_parameters(spark):
    rows = _simulated(20_000, np.random.default_rng(4))
    model = OrderModel.fit(spark.createDataFrame(rows, "x long, t double, age double"))
    x, t, age = (np.array(c) for c in zip(*rows))
    assert model.log_likelihood == pytest.approx(model.likelihood(x, t, age)[0].sum())
    assert model.log_likelihood >= TRUE.likelihood(x, t, age)[0].sum()
    assert all(abs(s.sum()) < 0.01 for s in model.likelihood(x, t, age)[1])
    assert (model.shape, model.scale) == pytest.approx((TRUE.shape, TRUE.scale), rel=0.15)
    assert model.leave / (model.leave + model.stay) == pytest.approx(TRUE.leave / (TRUE.leave + TRUE.stay), rel=0.15)


@pytest.mark.parametrize("x, t, age", [(0, 0, 50), (0, 0, 0), (3, 60, 80), (3, 60, 300), (12, 200, 230)])
def test_forecast_equals_weighted_draws(x, t, age):
    rng = np.random.default_rng(9)
    rate, leaving = rng.gamma(TRUE.shape, 1 / TRUE.scale, 2_000_000), rng.beta(TRUE.leave, TRUE.stay, 2_000_000)
    kept = (rate * (1 - leaving)) ** x
    active, gone = kept * (1 - leaving) * np.exp(-rate * age), kept * leaving * np.exp(-rate * t)
    orders = -np.expm1(-rate * leaving * 90) / leaving
    history = [np.array([v]) for v in (x, t, age)]
    assert np.exp(TRUE.likelihood(*history)[0][0]) == pytest.approx((active + gone).mean(), rel=0.03)
    assert TRUE.active_probability(*history)[0] == pytest.approx(active.sum() / (active + gone).sum(), rel=0.02)
    assert TRUE.expected_orders(*history, 90)[0] == pytest.approx((active * orders).sum() / (active + gone).sum(), rel=0.03)


@pytest.mark.parametrize("folder", ["smallest", "odd"])
def test_every_client_gets_a_forecast(spark, request, folder, tmp_path):
    tables_dir = request.getfixturevalue(folder)
    rows = value.client_value_forecast(spark, tables_dir, model_dir=str(tmp_path)).collect()
    per_order = {r.client_id: r.revenue_per_command for r in relational.client_profile(spark, tables_dir).collect()}
    assert sorted(r.client_id for r in rows) == sorted(per_order)
    for r in rows:
        assert 0 <= r.active_probability <= 1 and r.expected_orders >= 0
        assert r.expected_revenue == pytest.approx(r.expected_orders * per_order[r.client_id])
