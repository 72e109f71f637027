"""Every report with reference SQL returns the same rows as that SQL run in DuckDB."""

from __future__ import annotations

import pytest

from tallyspark.plans import reference_sql, reference_sql_names, reports
from tests.compare import assert_same, duckdb_views

# Columns holding JSON text, compared after parsing.
JSON_COLUMNS = {"extra_data", "samples", "metadata"}

NAMES = [n for n in reference_sql_names() if hasattr(reports, n)]


@pytest.mark.parametrize("name", NAMES)
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_report_matches_reference_sql(spark, request, folder, name):
    table_dir = request.getfixturevalue(folder)
    expected = duckdb_views(table_dir).execute(reference_sql(name)).df()
    result = getattr(reports, name)(spark, table_dir)
    assert_same(result, expected, JSON_COLUMNS)
