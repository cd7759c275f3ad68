"""Whether clients are still active and how much they will order, from their order counts and dates alone.

While active, a client orders at random at a constant rate of its own; right after each
order, the first included, it leaves for good with a probability of its own. Over clients,
rates follow a gamma and leaving probabilities a beta distribution. The four parameters of
these are fitted by maximum likelihood. A history is ``x`` orders after the first, ``t`` days from the
first to the last and ``age`` days from the first to the day of observation.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import astuple, dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lapsewise.functions.stored import written

#: Logarithms of the parameters are searched for within these bounds.
LOG_BOUND = 15.0
MAX_STEPS = 60


@dataclass
class OrderModel:
    """``shape`` and ``scale`` (in days) of the order rates, ``leave`` and ``stay`` of the leaving probabilities."""

    shape: float
    scale: float
    leave: float
    stay: float
    log_likelihood: float = float("nan")

    def _log_odds_gone(self, x: np.ndarray, t: np.ndarray, age: np.ndarray) -> np.ndarray:
        return np.log(self.leave / (self.stay + x)) + (self.shape + x) * np.log((self.scale + age) / (self.scale + t))

    def likelihood(self, x: np.ndarray, t: np.ndarray, age: np.ndarray) -> tuple[np.ndarray, list[np.ndarray]]:
        """Log-likelihood of each history, and its slopes in the logarithms of the parameters."""
        r, scale, a, b = self.shape, self.scale, self.leave, self.stay
        j = np.arange(int(x.max(initial=0)) + 1)
        below = lambda terms: np.concatenate([[0.0], np.cumsum(terms)])
        upto_x = lambda terms: np.cumsum(terms)[x]
        gone = self._log_odds_gone(x, t, age)
        share_gone = np.exp(-np.logaddexp(0, -gone))
        value = (below(np.log(r + j))[x] + r * np.log(scale) + upto_x(np.log((b + j) / (a + b + j)))
                 - (r + x) * np.log(scale + age) + np.logaddexp(0, gone))
        slopes = [
            r * (below(1 / (r + j))[x] + np.log(scale / (scale + age)) + share_gone * np.log((scale + age) / (scale + t))),
            r - scale * (r + x) * ((1 - share_gone) / (scale + age) + share_gone / (scale + t)),
            share_gone - a * upto_x(1 / (a + b + j)),
            b * (upto_x(1 / (b + j) - 1 / (a + b + j)) - share_gone / (b + x)),
        ]
        return value, slopes

    def active_probability(self, x: np.ndarray, t: np.ndarray, age: np.ndarray) -> np.ndarray:
        return np.exp(-np.logaddexp(0, self._log_odds_gone(x, t, age)))

    def expected_orders(self, x: np.ndarray, t: np.ndarray, age: np.ndarray, horizon: float) -> np.ndarray:
        """Orders expected in the ``horizon`` days after ``age``.

        A client that never left would place a negative-binomial number of them. The
        i-th takes place if the client stayed after each of those before it.
        """
        s, odds = self.shape + x, horizon / (self.scale + age)
        stay = self.stay + x + 1
        log_p = -s * np.log1p(odds)
        more, stayed = -np.expm1(log_p), np.ones(len(s))
        total, open_, n = more.copy(), np.arange(len(s)), 0
        while len(open_):
            n += 1
            log_p[open_] += np.log((s[open_] + n - 1) / n * odds[open_] / (1 + odds[open_]))
            more[open_] = np.maximum(more[open_] - np.exp(log_p[open_]), 0)
            stayed[open_] *= (stay[open_] + n - 1) / (self.leave + stay[open_] + n - 1)
            total[open_] += more[open_] * stayed[open_]
            open_ = open_[(n < s[open_] * odds[open_]) | (log_p[open_] > -40)]
        return self.active_probability(x, t, age) * total

    def save(self, spark: SparkSession, path: str) -> None:
        spark.createDataFrame([astuple(self)], "shape double, scale double, leave double, stay double, log_likelihood double") \
            .coalesce(1).write.parquet(path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> OrderModel:
        return cls(**spark.read.parquet(path).first().asDict())

    @classmethod
    def fit(cls, histories: DataFrame) -> OrderModel:
        """The most likely parameters for a table with columns ``x``, ``t`` and ``age``.

        Equal histories are counted once. Each step is two passes of Spark over those counts;
        the driver sees sums only.
        """
        counts = written(histories.groupBy("x", "t", "age").agg(F.count(F.lit(1)).alias("n")), "order-histories")

        def evaluated(points: np.ndarray) -> np.ndarray:
            """Log-likelihood and slopes over all clients, one row per point."""
            models = [cls(*np.exp(p).tolist()) for p in points]

            def partial(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
                for b in batches:
                    x, t, age, n = (b[c].to_numpy() for c in ("x", "t", "age", "n"))
                    rows = []
                    for i, model in enumerate(models):
                        value, slopes = model.likelihood(x, t, age)
                        rows.append((i, float(value @ n), [float(s @ n) for s in slopes]))
                    yield pd.DataFrame(rows, columns=["point", "value", "slopes"])

            sums = counts.mapInPandas(partial, "point int, value double, slopes array<double>").groupBy("point").agg(
                F.sum("value"), *(F.sum(F.col("slopes")[k]) for k in range(4))
            )
            return np.array([row[1:] for row in sorted(sums.collect())])

        at, width = np.array([0.0, np.log(30), 0.0, 0.0]), 1e-4
        shifts = np.concatenate([np.eye(4), -np.eye(4)]) * width
        for _ in range(MAX_STEPS):
            here, *around = evaluated(np.vstack([at, at + shifts]))
            around = np.array(around)[:, 1:]
            bend = (around[:4] - around[4:]) / (2 * width)
            sizes, axes = np.linalg.eigh((bend + bend.T) / 2)
            step = axes @ ((axes.T @ here[1:]) / np.maximum(np.abs(sizes), 1e-9 * abs(here[0]) + 1e-12))
            step *= min(1.0, 3 / max(np.linalg.norm(step), 1e-300))
            tries = np.clip(at + step * 0.5 ** np.arange(10)[:, None], -LOG_BOUND, LOG_BOUND)
            values = evaluated(tries)[:, 0]
            best = int(values.argmax())
            if values[best] <= here[0] + 1e-12 * abs(here[0]):
                break
            at = tries[best]
        return cls(*np.exp(at).tolist(), float(here[0]))
