"""Stored results stay readable and never half-written."""

from __future__ import annotations

import pytest

from lapsewise.functions.stored import commit, current, latest, published
from lapsewise.plans import relational


def test_second_run_leaves_the_first_result_readable(spark, tmp_path):
    path = str(tmp_path / "result")
    first = published(spark.range(3), path)
    second = published(spark.range(5), path)
    assert (first.count(), second.count(), latest(spark, path).count()) == (3, 5, 5)


def test_stopped_write_leaves_the_old_version_current(spark, tmp_path):
    path = str(tmp_path / "result")
    published(spark.range(3), path)

    def stopped(folder: str) -> None:
        spark.range(9).write.parquet(f"{folder}/table")
        raise RuntimeError("stopped for the test")

    with pytest.raises(RuntimeError):
        commit(spark, path, stopped)
    assert latest(spark, path).count() == 3
    assert published(spark.range(4), path).count() == 4
    assert current(spark, str(tmp_path / "nothing")) is None


def test_jobs_can_run_twice(spark, smallest):
    for job in (relational.client_profile, relational.incomplete_lines, relational.channel_vocabulary):
        first, second = job(spark, smallest), job(spark, smallest)
        assert first.count() == second.count()
