"""Helpers to compare a DataFrame with the result of a DuckDB query over the same Parquet tables."""

from itertools import chain
from pathlib import Path

import duckdb
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame

SPARK_TYPES = {
    "VARCHAR": "string",
    "BIGINT": "bigint",
    "BOOLEAN": "boolean",
    "DOUBLE": "double",
    "DATE": "date",
}


def connect(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-memory DuckDB database with a view for each Parquet table in ``data_dir``."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        files = path / "*.parquet" if path.is_dir() else path
        connection.read_parquet(str(files)).create_view(path.stem)
    return connection


def fetch_sql_rows(sql: str, data_dir: str) -> list[tuple]:
    with connect(data_dir) as connection:
        return connection.sql(sql).fetchall()


def sort_rows(rows) -> list[tuple]:
    """Return the rows as sorted tuples, nulls first."""
    return sorted(
        map(tuple, rows), key=lambda row: [(value is not None, value) for value in row]
    )


def rows_of(df: DataFrame) -> list[tuple]:
    return sort_rows(df.collect())


def read_release_outputs(release_dir: Path) -> dict[str, list]:
    """Return the sorted rows or lines of every table and report in a release directory."""

    def read_part(part_file: Path) -> list[str]:
        if part_file.suffix == ".txt":
            return part_file.read_text().split("\n")[:-1]
        return [str(row) for row in pq.ParquetFile(part_file).read().to_pylist()]

    return {
        table.name: sorted(chain(*map(read_part, table.glob("part-*"))))
        for table in release_dir.iterdir()
    }


def assert_matches_sql(df: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that the schema and rows match the SQL result. Doubles use a tolerance, as summation order varies."""
    with connect(data_dir) as connection:
        result = connection.sql(sql)
        assert df.dtypes == [
            (name, SPARK_TYPES[str(dtype)])
            for name, dtype in zip(result.columns, result.types)
        ]
        expected = sort_rows(result.fetchall())
    actual = rows_of(df)
    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(actual, expected, strict=True):
        if actual_row != expected_row:
            assert actual_row == tuple(
                pytest.approx(v, rel=1e-11) if isinstance(v, float) else v
                for v in expected_row
            )
