"""Helpers for comparing a Spark result with a DuckDB query over the same extracts."""

import duckdb

from tests.support.rows import assert_rows_equal


def connect(extracts_dir):
    """Open a DuckDB connection with each extract registered as a view of the same name."""
    connection = duckdb.connect()
    for path in extracts_dir.glob("*.parquet"):
        connection.read_parquet(
            str(path / "*.parquet" if path.is_dir() else path)
        ).create_view(path.stem)
    return connection


def fetch_rows(extracts_dir, query):
    """Run a query against the extracts and return all rows."""
    with connect(extracts_dir) as connection:
        return connection.sql(query).fetchall()


def assert_matches_sql(df, query, extracts_dir):
    """Assert that ``df`` and the query result have the same column names, types and rows, including duplicates."""
    actual = df.toArrow()
    with connect(extracts_dir) as connection:
        expected = connection.sql(query).to_arrow_table()
    assert _column_types(actual) == _column_types(expected)
    assert_rows_equal(_to_tuples(actual), _to_tuples(expected))


def _column_types(table):
    return [(field.name, field.type) for field in table.schema]


def _to_tuples(table):
    return [tuple(record.values()) for record in table.to_pylist()]
