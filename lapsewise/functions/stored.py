"""Tables and models in the shared work folder.

Results are kept as versions: a new one is written beside the earlier ones and becomes
current in one step, when its completion mark appears. So a result that was returned stays
readable after the next run, and a run that stops half-way changes nothing.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from lapsewise.session import work_root

_MARK = "_COMPLETE"


def file_system(spark: SparkSession, path: str):
    """The Hadoop file system that holds ``path`` (local, HDFS, object store), and the path on it."""
    location = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return location.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), location


def new_folder(spark: SparkSession, label: str) -> str:
    """A path below the shared work folder that no other run uses."""
    return f"{work_root(spark)}/intermediate/{label}-{uuid.uuid4().hex}"


def written(df: DataFrame, label: str) -> DataFrame:
    """``df`` written once and read back: later reads neither recompute it nor
    depend on the executors that made it."""
    path = new_folder(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _versions(spark: SparkSession, path: str) -> list[str]:
    fs, root = file_system(spark, path)
    names = [s.getPath().getName() for s in fs.listStatus(root)] if fs.exists(root) else []
    return sorted(n for n in names if n.startswith("version-"))


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a short text file, replacing an earlier one."""
    fs, location = file_system(spark, path)
    stream = fs.create(location, True)
    stream.write(bytearray(text.encode()))
    stream.close()


def read_text(spark: SparkSession, path: str) -> str | None:
    """A short text file, or None if there is none."""
    fs, location = file_system(spark, path)
    if not fs.exists(location):
        return None
    stream = fs.open(location)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def is_complete(spark: SparkSession, folder: str) -> bool:
    """Whether the version in ``folder`` was written to its end."""
    fs, mark = file_system(spark, f"{folder}/{_MARK}")
    return bool(fs.exists(mark))


def commit(spark: SparkSession, path: str, write: Callable[[str], None]) -> str:
    """Let ``write`` fill the folder of a new version of ``path``, and make it the current one."""
    earlier = _versions(spark, path)
    number = int(earlier[-1].split("-")[1]) + 1 if earlier else 0
    folder = f"{path}/version-{number:08d}-{uuid.uuid4().hex[:8]}"
    write(folder)
    write_text(spark, f"{folder}/{_MARK}", "")
    return folder


def current(spark: SparkSession, path: str) -> str | None:
    """The folder of the newest complete version of ``path``."""
    for name in reversed(_versions(spark, path)):
        if is_complete(spark, f"{path}/{name}"):
            return f"{path}/{name}"
    return None


def published(df: DataFrame, path: str) -> DataFrame:
    """Store ``df`` as the current version of the result table at ``path`` and read that version."""
    folder = commit(df.sparkSession, path, lambda f: df.write.parquet(f"{f}/table"))
    return df.sparkSession.read.schema(df.schema).parquet(f"{folder}/table")


def latest(spark: SparkSession, path: str) -> DataFrame:
    """The current version of a result table."""
    folder = current(spark, path)
    if folder is None:
        raise FileNotFoundError(f"no result has been stored at {path}")
    return spark.read.parquet(f"{folder}/table")
