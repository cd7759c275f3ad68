"""Session settings and the shared work folder for models and checkpoints."""

from __future__ import annotations

import hashlib

from pyspark.sql import SparkSession

# Settings the jobs are designed for; callers building their own session
# should keep adaptive execution and its skew handling on.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}
LOCAL_DRIVER_MEMORY = "8g"


def build_session(
    master: str = "local[*]", app_name: str = "lapsewise", shuffle_partitions: int = 8, **conf: str
) -> SparkSession:
    builder = SparkSession.builder.master(master).appName(app_name)
    settings = {**RECOMMENDED_CONF, "spark.sql.shuffle.partitions": str(shuffle_partitions)}
    if master.startswith("local"):
        # In local mode the driver JVM also runs every task; its default
        # 1 GB heap is too small for the model-fitting jobs.
        settings["spark.driver.memory"] = LOCAL_DRIVER_MEMORY
    for key, value in {**settings, **conf}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def work_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    Models, stream checkpoints and lineage-cutting tables are written
    below it, so every executor and a restarted job see the same files.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError("spark.checkpoint.dir is not set; point it at a shared folder")
    return root.rstrip("/")


def dataset_folder(spark: SparkSession, tables_dir: str, kind: str) -> str:
    """A folder under the work root for artefacts derived from one table folder."""
    tag = hashlib.sha1(tables_dir.rstrip("/").encode()).hexdigest()[:16]
    return f"{work_root(spark)}/lapsewise/{kind}/{tag}"
