"""Helpers for comparing a job's output with the result of its reference SQL in DuckDB."""

import math
from pathlib import Path

import duckdb
import pyarrow as pa

TOLERANCE = 1e-7

# These columns depend on the run timestamp or the file layout, so the reference SQL cannot reproduce them.
IGNORED_COLUMNS = {
    "score_stream_to_signal_topic": ["computed_at"],
    "score_stream_to_risk_signals": ["computed_at"],
    "archive_compaction": ["files_before", "files_after"],
}


def run_sql(data_dir: str | Path, sql: str) -> pa.Table:
    """Register each Parquet table in the data directory as a DuckDB view and run the query."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for table_path in Path(data_dir).glob("*.parquet"):
            file_pattern = (
                table_path / "*.parquet" if table_path.is_dir() else table_path
            )
            connection.execute(
                f"CREATE VIEW {table_path.stem} AS SELECT * FROM '{file_pattern}'"
            )
        return pa.table(connection.sql(sql))


def assert_same_table(actual: pa.Table, expected: pa.Table) -> None:
    actual = _normalize_schema(actual)
    expected = _normalize_schema(expected)
    assert actual.schema == expected.schema
    for actual_row, expected_row in zip(_sorted_rows(actual), _sorted_rows(expected)):
        assert all(
            _values_match(actual_row[name], expected_row[name]) for name in actual_row
        ), f"\n{actual_row}\n{expected_row}"
    assert actual.num_rows == expected.num_rows


def _normalize_schema(table: pa.Table) -> pa.Table:
    """Cast the table to a schema without time zones, nullability constraints or custom list element names."""

    def normalize_type(data_type: pa.DataType) -> pa.DataType:
        if pa.types.is_timestamp(data_type):
            return pa.timestamp("us")
        return (
            pa.list_(data_type.value_type) if pa.types.is_list(data_type) else data_type
        )

    return table.cast(
        pa.schema((field.name, normalize_type(field.type)) for field in table.schema)
    )


def _sorted_rows(table: pa.Table) -> list[dict]:
    non_float_columns = [
        field.name for field in table.schema if not pa.types.is_floating(field.type)
    ]
    return sorted(
        table.to_pylist(),
        key=lambda row: [(row[name] is None, row[name]) for name in non_float_columns],
    )


def _values_match(actual: object, expected: object) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        both_nan = math.isnan(actual) and math.isnan(expected)
        return both_nan or math.isclose(
            actual, expected, rel_tol=TOLERANCE, abs_tol=TOLERANCE * 1e-2
        )
    return actual == expected
