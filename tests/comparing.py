"""Compare Spark and DuckDB results as multisets of rows."""

from collections import Counter
from collections.abc import Iterable
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

_DUCKDB_TYPES = {
    "VARCHAR": "string",
    "VARCHAR[]": "array<string>",
    "INTEGER": "int",
    "TIMESTAMP": "timestamp_ntz",
}


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        connection.sql(f"CREATE VIEW {path.stem} AS SELECT * FROM '{path}'")
    return connection


def _normalise_value(value: object) -> object:
    if isinstance(value, float):
        return float(f"{value:.11g}")
    if isinstance(value, list | tuple):
        return tuple(map(_normalise_value, value))
    return value


def to_multiset(rows: DataFrame | Iterable) -> Counter:
    return Counter(
        map(_normalise_value, rows.collect() if isinstance(rows, DataFrame) else rows)
    )


def assert_same_rows(
    actual: DataFrame | Iterable, expected: DataFrame | Iterable
) -> None:
    actual = to_multiset(actual)
    expected = to_multiset(expected)
    unexpected = list(actual - expected)
    missing = list(expected - actual)
    assert (
        not unexpected and not missing
    ), f"{len(unexpected)} surplus {unexpected[:3]}, {len(missing)} lacking {missing[:3]}"


def assert_matches_sql(
    result: DataFrame, query: str, data_dir: str, is_partial: bool = False
) -> None:
    """Assert that ``result`` matches the schema and rows of ``query``. ``is_partial`` allows extra columns."""
    with connect_duckdb(data_dir) as connection:
        expected = connection.sql(query)
        expected_types = [
            _DUCKDB_TYPES.get(str(dtype), str(dtype).lower())
            for dtype in expected.types
        ]
        result = result.select(*expected.columns) if is_partial else result
        assert result.dtypes == list(zip(expected.columns, expected_types))
        assert_same_rows(result, expected.fetchall())
