"""Merging batches into stored tables is exact, idempotent and local to what a batch touches."""

from __future__ import annotations

import json
import uuid

import pytest

from lapsewise.functions import stored
from lapsewise.operators import cleaning, profile
from lapsewise.plans.incremental import refresh_client_profile
from lapsewise.sources.tables import read_order_lines
from tests.compare import assert_same_rows


@pytest.mark.parametrize("order", [(0, 1, 2), (2, 0, 1)])
def test_refreshed_profile_equals_the_batch_profile(spark, odd, tmp_path, order):
    lines = read_order_lines(spark, f"{odd}/order_lines.parquet").where("client_id % 40 = 0 OR client_id IS NULL")
    batches = {i: lines.where(f"line_id % 3 = {i}") for i in order}
    for i, batch in batches.items():
        found = refresh_client_profile(spark, str(tmp_path), batch, f"b{i}")
    found = refresh_client_profile(spark, str(tmp_path), batches[0], "b0")
    want = profile.client_profile(cleaning.complete_lines(lines), cleaning.channel_vocabulary(lines))
    assert_same_rows(found.collect(), want.collect())
