"""Every job with a DuckDB statement returns what the statement returns."""

import pytest

from aerolith import checking_sql, jobs
from tests.compare import diff, duckdb_frame

NAMES = sorted(checking_sql.statements())


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", NAMES)
def test_job_matches_statement(spark, data_dir, folder, name):
    d = str(data_dir / folder)
    got = getattr(jobs, name)(spark, d).toPandas()
    expected = duckdb_frame(d, checking_sql.statements()[name])
    assert diff(got, expected) is None, diff(got, expected)
