"""Check that each job with a DuckDB reference query matches that query's rows and schema."""

import pyarrow as pa
import pytest

from tests.support import assert_same_rows
from understory import plans
from understory.plans.statements import get_sql_statements

SQL_STATEMENTS = get_sql_statements()


def kind(column_type):
    if pa.types.is_list(column_type):
        return [kind(column_type.value_type)]
    return "timestamp" if pa.types.is_timestamp(column_type) else str(column_type)


@pytest.mark.parametrize("name", SQL_STATEMENTS)
def test_job_matches_reference_sql(spark, data_dir, duck, name):
    actual = plans.get_jobs()[name](spark, data_dir).toArrow()
    expected = duck.sql(SQL_STATEMENTS[name]).to_arrow_table()
    assert actual.column_names == expected.column_names
    assert list(map(kind, actual.schema.types)) == list(
        map(kind, expected.schema.types)
    )
    assert_same_rows(actual.to_pylist(), expected.to_pylist())
