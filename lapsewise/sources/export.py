"""Reading the order system's semicolon-separated export.

Every file carries a header naming its columns, in any order.  The CSV
reader binds columns by position after the first file's header, so files
are grouped by header and each group is read with its own header, then
all groups are combined by column name.  Values are read as text and cast
with ANSI semantics, so a malformed value fails the job instead of
becoming null; empty fields are nulls.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from lapsewise.sources.tables import bind_order_lines, write_table

SEPARATOR = ";"


def _data_files(spark: SparkSession, path: str) -> list[str]:
    jvm = spark.sparkContext._jvm
    root = jvm.org.apache.hadoop.fs.Path(path)
    fs = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    files = []
    iterator = fs.listFiles(root, True)
    while iterator.hasNext():
        status = iterator.next()
        name = status.getPath().getName()
        if status.isFile() and not name.startswith(("_", ".")) and status.getLen() > 0:
            files.append(status.getPath().toString())
    return sorted(files)


def _header(spark: SparkSession, file: str) -> str:
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(file)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    stream = fs.open(hadoop_path)
    try:
        reader = jvm.java.io.BufferedReader(jvm.java.io.InputStreamReader(stream, "UTF-8"))
        return reader.readLine() or ""
    finally:
        stream.close()


def read_sales_export(spark: SparkSession, path: str) -> DataFrame:
    """The nine typed sales-line columns from every export file below ``path``."""
    files = _data_files(spark, path)
    if not files:
        raise FileNotFoundError(f"no export files below {path}")
    groups: dict[str, list[str]] = {}
    for file in files:
        groups.setdefault(_header(spark, file), []).append(file)
    frames = []
    for header, members in groups.items():
        raw = spark.read.csv(
            members,
            sep=SEPARATOR,
            header=True,
            inferSchema=False,
            enforceSchema=False,
            ignoreLeadingWhiteSpace=False,
            ignoreTrailingWhiteSpace=False,
            mode="FAILFAST",
        )
        frames.append(bind_order_lines(raw))
    return reduce(lambda a, b: a.unionByName(b), frames)


def load_sales_export(spark: SparkSession, path: str, table_path: str | None = None) -> DataFrame:
    """Read the export and, when ``table_path`` is given, store it as the typed line table."""
    lines = read_sales_export(spark, path)
    if table_path is None:
        return lines
    write_table(lines, table_path)
    return spark.read.parquet(table_path)
