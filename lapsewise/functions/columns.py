"""Column expressions shared by the jobs.

Spark runs in ANSI mode, where dividing by zero raises; ratios here use
``try_divide`` so that an undefined ratio becomes null instead.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def ratio(numerator: Column, denominator: Column) -> Column:
    """numerator / denominator as a double, null when the denominator is 0."""
    return F.try_divide(numerator.cast("double"), denominator.cast("double"))


def mean_of_sum(total: Column, count: Column) -> Column:
    """A mean from an exact sum and a count: the sum is cast to double once and divided."""
    return ratio(total, count)


def days_between(later: Column, earlier: Column) -> Column:
    return F.datediff(later, earlier).cast("int")


def as_date(value) -> Column:
    return F.lit(value).cast("date")


def flag(condition: Column) -> Column:
    """1 where the condition holds, else 0 (null conditions give 0)."""
    return F.when(condition, F.lit(1)).otherwise(F.lit(0)).cast("int")


def names_where(pairs: list[tuple[str, Column]]) -> Column:
    """Array of the names whose condition holds, in the given order."""
    arr = F.array(*[F.when(cond, F.lit(name)) for name, cond in pairs])
    return F.filter(arr, lambda x: x.isNotNull())
