"""Check each query that can be expressed in SQL against its reference SQL."""

from pathlib import Path

import pytest

from tabflow import plans
from tests.support import assert_same_rows, rows, run_sql

SQL_FILES = sorted(Path(plans.__file__).parent.glob("*/sql/*.sql"))


@pytest.mark.parametrize("tables", ["medium", "odd"])
@pytest.mark.parametrize("statement", SQL_FILES, ids=lambda path: path.stem)
def test_query_matches_reference_sql(spark, request, statement, tables):
    subject = statement.parents[1].name
    query_name = statement.stem
    input_dir = request.getfixturevalue(tables)
    expected_columns, expected_rows = run_sql(
        input_dir, plans.expected_sql(subject, query_name)
    )
    result_df = plans.find_query(subject, query_name)(spark, input_dir)
    assert result_df.columns == expected_columns
    assert expected_rows
    assert_same_rows(rows(result_df), expected_rows)
