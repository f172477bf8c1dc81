"""Check that corpus queries expressible in SQL match their DuckDB equivalents."""

import duckdb
import pyarrow as pa
import pytest

from milkshed.llm import queries, queries_sql
from tests.comparison import assert_same_rows


@pytest.mark.parametrize(
    "query, statement, table",
    [
        (queries.warc_round_trip, queries_sql.WARC_ROUND_TRIP, "pages"),
        (queries.boilerplate_removal, queries_sql.BOILERPLATE_REMOVAL, "documents"),
    ],
    ids=["warc", "boilerplate"],
)
def test_matches_duckdb_on_shared_tables(spark, data_dir, query, statement, table):
    with duckdb.connect() as connection:
        connection.read_parquet(f"{data_dir}/{table}.parquet").create_view(table)
        assert_same_rows(query(spark, data_dir), pa.table(connection.sql(statement)))
