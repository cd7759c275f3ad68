"""Min-max scaling of client profiles into one feature array per client.

The fitted scaler is a short list of per-position minima and maxima, kept
on the driver like any MLlib model's coefficients and applied as literal
column expressions, so scaling runs inside whole-stage code generation.
A position that is constant over all clients maps to 0.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lapsewise.schema import PROFILE_FEATURES


def profile_vector(profile: DataFrame) -> DataFrame:
    """(client_id, vector): the eight profile values followed by the channel flags."""
    head = F.array(*[F.col(c).cast("double") for c in PROFILE_FEATURES])
    flags = F.transform(F.col("fav_channel_flags"), lambda x: x.cast("double"))
    return profile.select("client_id", F.concat(head, flags).alias("vector"))


@dataclass
class MinMaxScaler:
    minimum: list[float]
    maximum: list[float]

    @classmethod
    def fit(cls, vectors: DataFrame, column: str = "vector") -> "MinMaxScaler":
        width = vectors.agg(F.max(F.size(column))).first()[0] or 0
        row = vectors.agg(
            F.array(*[F.min(F.col(column)[i]) for i in range(width)]).alias("lo"),
            F.array(*[F.max(F.col(column)[i]) for i in range(width)]).alias("hi"),
        ).first()
        return cls([float(x) for x in row["lo"]], [float(x) for x in row["hi"]])

    @property
    def width(self) -> int:
        return len(self.minimum)

    def scale(self, vector: Column) -> Column:
        parts = []
        for i, (lo, hi) in enumerate(zip(self.minimum, self.maximum)):
            if hi > lo:
                parts.append((vector[i] - F.lit(lo)) / F.lit(hi - lo))
            else:
                parts.append(F.lit(0.0))
        return F.array(*parts).cast("array<double>")

    def transform(self, vectors: DataFrame, column: str = "vector", out: str = "scaled") -> DataFrame:
        check = F.when(
            F.size(column) != self.width,
            F.raise_error(F.lit(f"feature vector length differs from the scaler's {self.width}")),
        )
        others = [c for c in vectors.columns if c != column]
        return vectors.select(*others, F.coalesce(check, self.scale(F.col(column))).alias(out))

    def to_frame(self, spark: SparkSession) -> DataFrame:
        rows = [(i, lo, hi) for i, (lo, hi) in enumerate(zip(self.minimum, self.maximum))]
        return spark.createDataFrame(rows, "position int, minimum double, maximum double")

    def save(self, spark: SparkSession, path: str) -> None:
        self.to_frame(spark).coalesce(1).write.mode("overwrite").parquet(path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "MinMaxScaler":
        rows = sorted(spark.read.parquet(path).collect(), key=lambda r: r["position"])
        return cls([r["minimum"] for r in rows], [r["maximum"] for r in rows])
