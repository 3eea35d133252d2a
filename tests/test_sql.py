"""Compare each plan with its equivalent DuckDB query, where one is defined."""

import duckdb
import pytest

from changeloom.plans.catalog import all_plans, duckdb_sql
from tests.builders import LAYOUTS
from tests.comparing import assert_same_rows


@pytest.mark.parametrize("name", [name for name in all_plans() if duckdb_sql(name)])
def test_plan_matches_duckdb_query(spark, sample_tables, name):
    data_dir = sample_tables / "sf0.01"
    result_df = all_plans()[name](spark, str(data_dir))
    with duckdb.connect() as conn:
        for table in LAYOUTS:
            conn.execute(
                f"CREATE VIEW {table} AS SELECT * FROM '{data_dir / table}.parquet'"
            )
        expected = conn.execute(duckdb_sql(name))
        assert result_df.columns == [column[0] for column in expected.description]
        assert_same_rows(result_df.collect(), expected.fetchall())
