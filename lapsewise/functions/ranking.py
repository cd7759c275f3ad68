"""Positions and running totals over a sorted table without a single-task window.

A window such as ``row_number() OVER (PARTITION BY segment ORDER BY score)``
sends every row of a segment to one task, and a window with no partition at
all sends the whole table there.  ``running_totals`` computes the same
running sums in a distributed way:

1. range-partition the rows on (groups, order) and sort each partition;
2. in each partition compute running sums with NumPy (``mapInPandas``);
3. total each (group, partition) pair - a table of at most
   groups x partitions rows - and turn the totals into offsets;
4. add each row's offset to its partition-local running sum.

The numbered rows are written once to the shared work folder. The order must
be total (end it with a unique key) so that a retried task numbers its rows the
same way.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lapsewise.functions.stored import written

_PART = "_range_part"


def _partition_count(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def running_totals(
    df: DataFrame,
    order: Sequence[Column],
    groups: Sequence[str] = (),
    sums: dict[str, Column] | None = None,
    num_partitions: int | None = None,
) -> DataFrame:
    """Add inclusive running sums, restarting in each group, in ``order``.

    ``sums`` maps an output column to a numeric expression; nulls count as 0.
    Integral expressions give bigint sums, others double sums.
    """
    sums = dict(sums or {})
    # A hidden running count locates each partition's last row of a group.
    sums["_count"] = F.lit(1).cast("long")
    groups = list(groups)
    n_parts = num_partitions or _partition_count(df)
    value_names = list(sums)
    prepared = df.select("*", *[expr.alias(f"_v_{name}") for name, expr in sums.items()])
    integral = {
        name: isinstance(prepared.schema[f"_v_{name}"].dataType, T.IntegralType)
        for name in value_names
    }
    group_cols = [F.col(g) for g in groups]
    ranged = prepared.repartitionByRange(n_parts, *group_cols, *order).sortWithinPartitions(
        *group_cols, *order
    )
    base_fields = [f for f in ranged.schema.fields if not f.name.startswith("_v_")]
    out_fields = base_fields + [T.StructField(_PART, T.IntegerType(), False)]
    for name in value_names:
        out_fields.append(
            T.StructField(f"_local_{name}", T.LongType() if integral[name] else T.DoubleType(), False)
        )
    out_schema = T.StructType(out_fields)
    keep = [f.name for f in base_fields]

    def number(batches):
        part = TaskContext.get().partitionId()
        carry_key = None
        carry = {name: 0 for name in value_names}
        for pdf in batches:
            if pdf.empty:
                continue
            size = len(pdf)
            if groups:
                keys = pd.util.hash_pandas_object(pdf[groups], index=False).to_numpy()
            else:
                keys = np.zeros(size, dtype=np.uint64)
            starts = np.empty(size, dtype=bool)
            starts[0] = carry_key is None or keys[0] != carry_key
            starts[1:] = keys[1:] != keys[:-1]
            idx = np.arange(size)
            start_idx = np.maximum.accumulate(np.where(starts, idx, 0))
            continuing = ~np.logical_or.accumulate(starts)
            out = pdf[keep].copy()
            out[_PART] = np.int32(part)
            for name in value_names:
                dtype = np.int64 if integral[name] else np.float64
                values = pdf[f"_v_{name}"].fillna(0).to_numpy(dtype=dtype)
                cs = np.cumsum(values)
                before = np.where(start_idx > 0, cs[np.maximum(start_idx - 1, 0)], 0)
                run = cs - before
                run[continuing] += carry[name]
                carry[name] = run[-1]
                out[f"_local_{name}"] = run
            carry_key = keys[-1]
            yield out

    # Stored, so that offsets and rows come from one numbering: a second run of
    # the range partitioning would draw other boundaries.
    numbered = written(ranged.mapInPandas(number, out_schema), "numbered")
    totals = numbered.groupBy(*groups, _PART).agg(
        *[
            F.max_by(f"_local_{name}", "_local__count").alias(f"_total_{name}")
            for name in value_names
        ]
    )
    before_part = Window.partitionBy(*groups).orderBy(_PART).rowsBetween(
        Window.unboundedPreceding, -1
    )
    offsets = totals.select(
        *groups,
        _PART,
        *[
            F.coalesce(F.sum(f"_total_{name}").over(before_part), F.lit(0)).alias(f"_off_{name}")
            for name in value_names
        ],
    )
    joined = numbered.join(offsets, [*groups, _PART], "inner")
    result_cols = [F.col(c) for c in keep] + [
        (F.col(f"_off_{name}") + F.col(f"_local_{name}")).alias(name)
        for name in value_names
        if name != "_count"
    ]
    return joined.select(*result_cols)


def with_positions(
    df: DataFrame, order: Sequence[Column], groups: Sequence[str] = (), name: str = "rank"
) -> DataFrame:
    """Add the 1-based position of each row within its group in ``order``."""
    return running_totals(df, order, groups, {name: F.lit(1).cast("long")})
