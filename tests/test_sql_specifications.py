"""Check that each query with a SQL specification matches its rows, column names and types."""

from importlib import import_module
from pathlib import Path

import duckdb
import pytest

import decklens
from decklens.sources.landing import TABLE_SCHEMAS
from decklens.sqlspec import load_sql_specifications
from decklens.warehouse.tables import read_landed_tables
from tests.support import assert_same_rows

SPECIFICATIONS = load_sql_specifications()
SQL_TYPES = {"int": "INTEGER", "string": "VARCHAR", "array<string>": "VARCHAR[]"}
MULTI_PARTITION_QUERIES = [
    "host_win_streaks",
    "level_progression",
    "pack_level_pivot",
    "card_win_rate",
    "dedup_runs",
]


def assert_matches_sql(spark, name, data_dir):
    [sql_file] = Path(decklens.__file__).parent.glob(f"*/sql/{name}.sql")
    actual_df = getattr(
        import_module(f"decklens.{sql_file.parents[1].name}.queries"), name
    )(spark, data_dir)
    with duckdb.connect() as conn:
        for table in TABLE_SCHEMAS:
            conn.read_parquet(f"{data_dir}/{table}.parquet").create_view(table)
        expected = conn.sql(SPECIFICATIONS[name])
        actual_schema = [
            (column, SQL_TYPES.get(dtype, dtype.upper()))
            for column, dtype in actual_df.dtypes
        ]
        assert actual_schema == list(zip(expected.columns, map(str, expected.types)))
        assert_same_rows(actual_df, expected.fetchall())


@pytest.mark.parametrize("name", SPECIFICATIONS)
def test_query_matches_sql_specification(spark, name, data_dir):
    assert_matches_sql(spark, name, data_dir)


@pytest.mark.parametrize("name", MULTI_PARTITION_QUERIES)
def test_query_matches_sql_when_hot_keys_span_partitions(
    spark, name, landings, as_if_large
):
    assert read_landed_tables(spark, landings["odd"]).hot_play_ids
    assert_matches_sql(spark, name, landings["odd"])
