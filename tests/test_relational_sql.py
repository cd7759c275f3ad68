"""Each sales-line job equals its reference SQL, on clean and on odd tables."""

from __future__ import annotations

import pytest

from lapsewise.operators.sql import REFERENCE_SQL
from lapsewise.plans import relational
from tests.compare import assert_same_rows, duckdb_rows


@pytest.mark.parametrize("name", sorted(REFERENCE_SQL))
@pytest.mark.parametrize("folder", ["smallest", "odd"])
def test_job_matches_reference_sql(spark, request, name, folder):
    tables_dir = request.getfixturevalue(folder)
    job = getattr(relational, name)
    assert_same_rows(job(spark, tables_dir).collect(), duckdb_rows(tables_dir, REFERENCE_SQL[name]))
