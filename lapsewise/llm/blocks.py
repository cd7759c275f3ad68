"""Meetings of two tables on a key in groups of bounded size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lapsewise.llm.columns import spare_name


def paired_blocks(index: DataFrame, queries: DataFrame, key: str, index_id: str, query_id: str,
                  rows: int) -> tuple[DataFrame, DataFrame, list[str]]:
    """Both tables and the columns to group them by, for a ``cogroup``.

    Every row of ``index`` meets every row of ``queries`` with an equal ``key`` in exactly
    one group. A key with more than ``rows`` rows on a side is dealt over several groups,
    and the other side is repeated for them, so no group grows with its key.
    Rows whose key the other table lacks meet nobody and are left out.
    """
    i, q = spare_name(index, "index_block"), spare_name(index, "query_block")
    parts = lambda table, name: table.groupBy(key).agg(F.ceil(F.count("*") / rows).cast("int").alias(name))
    sizes = parts(index, "index_parts").join(parts(queries, "query_parts"), key)

    def dealt(table: DataFrame, unique: str, own: str, other: str, own_parts: str, other_parts: str) -> DataFrame:
        block = F.pmod(F.xxhash64(unique), F.col(own_parts)).cast("int")
        every = F.explode(F.sequence(F.lit(0), F.col(other_parts) - 1))
        found = table.join(sizes, key).select(*(f"`{c}`" for c in table.columns), block.alias(own), every.alias(other))
        # New columns throughout, so that a table can meet itself.
        return found.toDF(*found.columns)

    left = dealt(index, index_id, i, q, "index_parts", "query_parts")
    right = dealt(queries, query_id, q, i, "query_parts", "index_parts")
    return left, right, [key, i, q]
