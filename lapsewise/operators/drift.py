"""How far the churn features of two groups of clients differ, to see when a classifier needs new training."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lapsewise.functions.columns import ratio
from lapsewise.functions.ranking import running_totals
from lapsewise.functions.stored import written
from lapsewise.operators.features import churn_features
from lapsewise.operators.orders import client_order_rhythm
from lapsewise.schema import FEATURE_COLUMNS

#: Decimals kept, so that sums added up in another order don't count as a difference.
DECIMALS = 9


def eligible_features(clean: DataFrame, segments: DataFrame) -> DataFrame:
    """Segment and churn features of the clients that can be labelled, from these lines alone."""
    eligible = client_order_rhythm(clean).where("eligible").select("client_id")
    tags = eligible.join(segments.select("client_id", F.col("segment").cast("bigint")), "client_id").withColumn("label", F.lit(0))
    return churn_features(clean, tags).drop("label")


def feature_drift(old: DataFrame, new: DataFrame) -> DataFrame:
    """Per segment and feature: both medians, and the largest gap between the two distribution functions.

    Equal values are counted before they are put in order, and the running counts that
    the distributions need are taken over ranges of the sorted values, not in one task.
    Segments that only one side has are left out.
    """
    def values(table: DataFrame, is_new: int) -> DataFrame:
        # Adding zero turns -0.0 into 0.0.
        entries = (F.struct(F.lit(i).alias("position"), (F.round(c, DECIMALS) + 0.0).alias("value")) for i, c in enumerate(FEATURE_COLUMNS))
        return table.select("segment", F.inline(F.array(*entries)), F.lit(is_new).alias("is_new"))

    counts = values(old, 0).union(values(new, 1)).groupBy("segment", "position", "value").agg(
        F.count_if(F.col("is_new") == 0).alias("old"), F.count_if(F.col("is_new") == 1).alias("new")
    )
    groups = ["segment", "position"]
    upto = written(running_totals(counts, [F.col("value")], groups, {"old_upto": F.col("old"), "new_upto": F.col("new")}), "value-counts")
    sizes = upto.groupBy(*groups).agg(F.sum("old").alias("n_old"), F.sum("new").alias("n_new")).where("n_old > 0 AND n_new > 0")

    def median(side: str):
        n, reached, own = F.col(f"n_{side}"), F.col(f"{side}_upto"), F.col(side)
        at = lambda rank: F.max(F.when((reached >= rank) & (reached - own < rank), F.col("value")))
        return ((at(F.floor((n + 1) / 2)) + at(F.floor((n + 2) / 2))) / 2).alias(f"{side}_median")

    gap = F.abs(ratio(F.col("old_upto"), F.col("n_old")) - ratio(F.col("new_upto"), F.col("n_new")))
    names = F.array(*map(F.lit, FEATURE_COLUMNS))
    return upto.join(sizes, groups).groupBy(*groups, "n_old", "n_new").agg(median("old"), median("new"), F.max(gap).alias("distance")).select(
        "segment", names[F.col("position")].alias("feature"), "n_old", "n_new", "old_median", "new_median", "distance"
    )
