"""Every batch job with an expected-result SQL file returns the rows DuckDB computes."""

from __future__ import annotations

import pytest

from meteoflow.plans import jobs
from tests.compare import SQL_DIR, assert_same_rows, duckdb_rows, expected_sql, spark_rows

NAMES = sorted(p.stem for p in SQL_DIR.glob("*.sql")
               if getattr(getattr(jobs, p.stem, None), "__module__", None) == jobs.__name__)


@pytest.mark.parametrize("scale", ["sf0.01", "odd", pytest.param("sf0.1", marks=pytest.mark.large)])
@pytest.mark.parametrize("name", NAMES)
def test_job_matches_expected_sql(spark, roots, name, scale):
    root = roots[scale]
    actual = spark_rows(getattr(jobs, name)(spark, root))
    expected = duckdb_rows(root, expected_sql(name))
    assert_same_rows(actual, expected, f"{name} at {scale}")


def test_every_job_with_sql_is_checked():
    assert len(NAMES) >= 40
