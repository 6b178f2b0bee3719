"""Every job that has reference SQL returns the same rows as DuckDB.

Runs on two table folders, and once more with ANSI mode off, since the jobs
must give the same answer in either mode.
"""

from __future__ import annotations

import pytest

from screenlake.jobs import batch
from screenlake.jobs.reference_sql import reference_sql
from tests.compare import assert_same, duck

NAMES = sorted(reference_sql())


@pytest.fixture(scope="module")
def connections(small, odd):
    return {"small": (small, duck(small)), "odd": (odd, duck(odd))}


@pytest.mark.parametrize("folder,ansi", [("small", "true"), ("odd", "true"), ("odd", "false")])
@pytest.mark.parametrize("name", NAMES)
def test_matches_reference_sql(spark, connections, name, folder, ansi):
    tables_dir, con = connections[folder]
    before = spark.conf.get("spark.sql.ansi.enabled")
    spark.conf.set("spark.sql.ansi.enabled", ansi)
    try:
        assert_same(getattr(batch, name)(spark, tables_dir), con, reference_sql()[name])
    finally:
        spark.conf.set("spark.sql.ansi.enabled", before)
