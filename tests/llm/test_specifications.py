import duckdb
import pytest

from decklens.llm import queries
from decklens.llm.specifications import NEAR_DUPLICATES_SQL, REPEATED_PASSAGES_SQL
from tests.support import assert_same_rows

SQL_BY_QUERY = {
    queries.near_duplicates: NEAR_DUPLICATES_SQL,
    queries.repeated_passages: REPEATED_PASSAGES_SQL,
}


@pytest.mark.parametrize("query", SQL_BY_QUERY)
def test_query_matches_reference_sql(spark, data_root, query):
    data_dir = data_root / "sf0.001"
    result_df = query(spark, str(data_dir))
    with duckdb.connect() as connection:
        connection.read_parquet(f"{data_dir}/documents.parquet").create_view(
            "documents"
        )
        expected = connection.sql(SQL_BY_QUERY[query])
        assert result_df.columns == expected.columns
        assert_same_rows(result_df, expected.fetchall())
