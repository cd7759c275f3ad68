"""A stored client profile that stays current as batches of sales lines arrive.

A batch is added to the same state tables that the streaming ingest keeps. Then only the
parts of the stored profile that hold the batch's clients are worked out again and replaced.
What depends on all clients, recency and channel codes, is not stored but added when the
profile is read, so a later order date does not rewrite every client.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lapsewise.operators.profile import profile_from_facts
from lapsewise.sources.store import PartedTable
from lapsewise.streaming import views
from lapsewise.streaming.ingest import apply_batch, batch_folder


def _facts(spark: SparkSession, state_dir: str) -> PartedTable:
    return PartedTable(spark, f"{state_dir.rstrip('/')}/profile")


def refresh_client_profile(spark: SparkSession, state_dir: str, batch: DataFrame, batch_id: str) -> DataFrame:
    """Merge ``batch`` and return the stored client profile after it.

    A batch that was merged before changes nothing; a stopped run is finished by repeating its batch.
    """
    facts = _facts(spark, state_dir)
    if not facts.has_merged(batch_id):
        apply_batch(spark, state_dir, batch, batch_id)
        touched = facts.touched(spark.read.parquet(batch_folder(state_dir, "client_products", batch_id)))
        fresh = views.client_facts(spark, state_dir, facts.part().isin(touched))
        facts.merge(batch_id, fresh, lambda _, rows: rows, touched)
    return stored_profile(spark, state_dir)


def stored_profile(spark: SparkSession, state_dir: str) -> DataFrame:
    """The client profile over all batches merged so far."""
    facts = _facts(spark, state_dir).read()
    if facts is None:
        raise FileNotFoundError(f"no batch has been merged into {state_dir}")
    return profile_from_facts(facts, views.vocabulary(spark, state_dir))
