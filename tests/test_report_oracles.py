"""Each report with reference SQL returns the same rows as that SQL run by DuckDB."""

from __future__ import annotations

import pytest

from cartwright import jobs
from cartwright.plans.oracle import report_sql, reports_with_sql
from tests.conftest import assert_same_rows, duckdb_rows, sf_dir


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", reports_with_sql())
def test_report_matches_reference_sql(spark, name, scale):
    data_dir = sf_dir(scale)
    actual = getattr(jobs, name)(spark, data_dir).collect()
    expected = duckdb_rows(data_dir, report_sql(name))
    assert_same_rows(actual, expected)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_payload_stream_matches_reference_sql(spark, scale):
    data_dir = sf_dir(scale)
    actual = jobs.stream_payload_ingest(spark, data_dir).collect()
    expected = duckdb_rows(data_dir, report_sql("ingest_payload_lines"))
    assert_same_rows(actual, expected)
