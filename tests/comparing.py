"""Helpers for comparing Spark results against DuckDB queries or inline expected rows."""

import datetime as dt
from collections import Counter

import duckdb
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tillroll import schemas


def rows(df: DataFrame, *columns: str) -> Counter:
    """Collect a DataFrame as a multiset of tuples, converting arrays and structs to tuples too."""
    selected_df = df.select(*columns) if columns else df
    return Counter(_to_hashable(row) for row in selected_df.collect())


def to_multiset(*expected: tuple) -> Counter:
    """Convert expected rows to a multiset for comparison with :func:`rows`."""
    return Counter(_to_hashable(row) for row in expected)


def _to_hashable(value):
    if isinstance(value, dt.datetime):
        return value.astimezone(dt.UTC)
    return tuple(map(_to_hashable, value)) if isinstance(value, list | tuple) else value


def connect_duckdb(tables_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each input table in ``tables_dir``."""
    connection = duckdb.connect()
    connection.sql("SET TimeZone = 'UTC'")
    for name in schemas.TABLE_SCHEMAS:
        connection.sql(
            f"CREATE VIEW {name} AS FROM read_parquet('{tables_dir}/{name}.parquet')"
        )
    return connection


def assert_matches_sql(df: DataFrame, sql: str, tables_dir: str) -> None:
    """Assert that column names, types and rows match DuckDB's, with a tolerance for doubles."""
    with connect_duckdb(tables_dir) as connection:
        connection.sql(f"CREATE TABLE expected AS {sql}")
        connection.register("actual", df.toArrow())
        actual, expected = connection.sql("FROM actual"), connection.sql(
            "FROM expected"
        )
        assert actual.columns == expected.columns
        types = list(map(str, actual.types))
        assert types == list(map(str, expected.types))

        is_double = {
            name: dtype == "DOUBLE" for name, dtype in zip(actual.columns, types)
        }
        order_by = ", ".join(
            f'"{name}"' for name in sorted(is_double, key=is_double.get)
        )
        actual, expected = (
            pa.table(relation.order(order_by)) for relation in (actual, expected)
        )

    assert len(actual) == len(expected)
    for name, use_tolerance in is_double.items():
        if use_tolerance:
            assert actual[name].is_null().equals(expected[name].is_null()), name
            np.testing.assert_allclose(
                actual[name], expected[name], 1e-11, 1e-14, err_msg=name
            )
        elif not actual[name].equals(expected[name]):
            for actual_row, expected_row in zip(
                actual.to_pylist(), expected.to_pylist()
            ):
                assert (
                    actual_row[name] == expected_row[name]
                ), f"{actual_row} instead of {expected_row}"
