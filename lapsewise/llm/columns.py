"""Column names and text that never clash with what the caller's table holds."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType, _parse_datatype_string

#: Characters that separate words: space, tab, line feed, vertical tab, form feed, carriage return.
SPACES = r"[\x20\x09-\x0D]+"


def spare_name(df: DataFrame, base: str) -> str:
    """``base``, lengthened until no column of ``df`` has that name in any letter case."""
    taken = {c.lower() for c in df.columns}
    while base.lower() in taken:
        base += "_"
    return base


def text_or_empty(name: str) -> Column:
    """A text column with nulls read as empty texts."""
    return F.coalesce(F.col(f"`{name}`").cast("string"), F.lit(""))


def words_of(text: Column) -> Column:
    """The words of a text in order, unchanged, repeats included."""
    return F.filter(F.split(text, SPACES), lambda w: w != "")


def with_fields(schema: StructType, **kinds: str) -> StructType:
    """A new schema with further columns, each given as ``name="type"``."""
    return StructType([*schema.fields, *(StructField(n, _parse_datatype_string(k)) for n, k in kinds.items())])


def map_batches(rows: DataFrame, function: Callable, schema: StructType) -> DataFrame:
    """``rows.mapInArrow(function, schema)`` for columns of any name, such as ``a.b``.

    Columns are matched by position; ``function`` need not name them."""
    inner = StructType([StructField(f"c{i}", f.dataType) for i, f in enumerate(schema.fields)])
    names = inner.names

    def renamed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in function(batches):
            yield pa.RecordBatch.from_arrays(batch.columns, names=names)

    return rows.toDF(*(f"c{i}" for i in range(len(rows.columns)))).mapInArrow(renamed, inner).toDF(*schema.names)
