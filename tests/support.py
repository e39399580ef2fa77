"""Shared test helpers."""

import io
import math
import re
import unicodedata
from collections.abc import Callable, Iterable
from contextlib import contextmanager, redirect_stdout
from pathlib import Path
from unittest.mock import patch

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.pandas.types import from_arrow_schema

from barrilake.schemas import TABLE_SCHEMAS
from barrilake.sources import filesystem
from barrilake.sources.scratch import materialize
from barrilake.sources.tables import create_local_dataframe


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run a DuckDB query against the Parquet tables in ``data_dir``."""
    connection = duckdb.connect()
    connection.execute("SET TimeZone = 'UTC'")
    for name in TABLE_SCHEMAS:
        path = Path(data_dir, f"{name}.parquet")
        connection.execute(
            f"CREATE VIEW {name} AS FROM '{path / '*.parquet' if path.is_dir() else path}'"
        )
    return pa.table(connection.sql(sql))


def _sort_key(row: tuple) -> tuple:
    non_float_key = repr([value for value in row if not isinstance(value, float)])
    float_values = [value for value in row if isinstance(value, float)]
    return non_float_key, [
        (math.isnan(value), 0.0 if math.isnan(value) else value)
        for value in float_values
    ]


def _values_match(actual, expected) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        both_nan = math.isnan(actual) and math.isnan(expected)
        return both_nan or math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-9)
    return actual == expected


def assert_tables_equal(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that two tables have the same schema (column names, order and types) and rows, ignoring row order."""
    assert (
        from_arrow_schema(actual.schema).simpleString()
        == from_arrow_schema(expected.schema).simpleString()
    )
    actual_rows, expected_rows = (
        sorted(zip(*table.to_pydict().values()), key=_sort_key)
        for table in (actual, expected)
    )
    for row, expected_row in zip(actual_rows, expected_rows):
        assert all(map(_values_match, row, expected_row)), f"{row} != {expected_row}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows instead of {len(expected_rows)}"


def rows(df: DataFrame) -> list[tuple]:
    """Collect a DataFrame's rows as tuples, sorted ascending with nulls first."""
    return sorted(
        map(tuple, df.collect()),
        key=lambda row: [(value is not None, value) for value in row],
    )


def get_query_plan(df: DataFrame) -> str:
    with redirect_stdout(io.StringIO()) as buffer:
        df.explain("formatted")
    return buffer.getvalue()


def apply_column_function(
    spark: SparkSession, column_fn: Callable[[str], Column], texts: Iterable[str | None]
) -> list:
    """Apply a column function to each text and return the results in input order."""
    input_df = materialize(
        create_local_dataframe(
            spark, enumerate(texts), "position int, text string"
        ).coalesce(1)
    )
    return [
        value
        for _, value in sorted(input_df.select("position", column_fn("text")).collect())
    ]


def get_file_mtimes(directory: Path) -> dict[Path, int]:
    """Return the modification time of each file under ``directory``, which must contain at least one file."""
    mtimes = {
        path: path.stat().st_mtime_ns for path in directory.rglob("*") if path.is_file()
    }
    assert mtimes
    return mtimes


@contextmanager
def stopped_before_writing(marker: str):
    """Simulate a crash of the enclosed job just before it writes a file whose path ends with ``marker``."""
    original_write_text = filesystem.write_text

    def write_or_raise(spark: SparkSession, path: str, text: str) -> None:
        if path.endswith(marker):
            raise RuntimeError("stopped by the test")
        original_write_text(spark, path, text)

    with patch.object(filesystem, "write_text", write_or_raise), pytest.raises(
        Exception, match="stopped by the test"
    ):
        yield


# Exercise large-data code paths on small inputs by disabling automatic broadcast joins and shuffle partition coalescing.
CLUSTER_LIKE_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


def plain_stripped(text: str) -> str:
    return "".join(
        c for c in unicodedata.normalize("NFD", text) if unicodedata.category(c) != "Mn"
    )


def plain_key(text: str) -> str:
    return " ".join(
        word for word in re.split("[-'’ \t-\r]", plain_stripped(text)) if word
    ).lower()
