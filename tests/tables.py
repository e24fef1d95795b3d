"""Helpers for building small test tables. Rows specify only the relevant columns; the rest get default values."""

from collections.abc import Iterable
from datetime import UTC, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tapewatch.schemas import INPUT_TABLES, Field, Layout

# Midnight UTC on a day when the test session's time zone switches to daylight saving time.
START = datetime(2025, 3, 9, tzinfo=UTC)
START_MS = int(START.timestamp()) * 1000

_DEFAULTS = {
    "symbol": "BTCUSDT",
    "price": 100,
    "quantity": 1,
    "notional_value": 100,
    "is_buyer_maker": False,
    "is_binary": False,
    "trade_time_ms": START_MS,
    "topic_partition": 0,
    "severity": "HIGH",
    "alert_type": "PRICE_ANOMALY",
}


def at(seconds: float = 0, microseconds: int = 0) -> datetime:
    return START + timedelta(seconds=seconds, microseconds=microseconds)


def ms(seconds: float = 0) -> int:
    return START_MS + round(seconds * 1000)


def make_arrow_table(layout: Layout, rows: Iterable[dict]) -> pa.Table:
    schema = to_arrow_schema(StructType.fromDDL(layout.ddl))
    records = []
    for row_number, row in enumerate(rows, start=1):
        record = {}
        for field in layout.fields:
            value = (
                row[field.name]
                if field.name in row
                else _default_value(field, row_number)
            )
            record[field.name] = (
                Decimal(str(value))
                if value is not None and "decimal" in field.type
                else value
            )
        records.append(record)
    return pa.Table.from_pylist(records, schema)


def table(spark: SparkSession, layout: Layout, rows: Iterable[dict]) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(layout, rows))


def write_tables(data_dir: Path, **rows_by_table: Iterable[dict]) -> str:
    """Write each table to a Parquet file in `data_dir` and return the directory path."""
    layouts = {layout.name: layout for layout in INPUT_TABLES}
    data_dir.mkdir(exist_ok=True)
    for name, rows in rows_by_table.items():
        pq.write_table(
            make_arrow_table(layouts[name], rows), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


def values(df: DataFrame, *columns: str) -> list:
    """Collect the given columns as sorted tuples, or as scalars for a single column. Timestamps are in UTC."""
    rows = df.select(*columns).toArrow().to_pylist()
    tuples = sorted(
        (tuple(row.values()) for row in rows),
        key=lambda row: [(value is None, value) for value in row],
    )
    return tuples if len(columns) > 1 else [value for (value,) in tuples]


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as a string. After execution, this is the final adaptive (AQE) plan."""
    return df._jdf.queryExecution().executedPlan().toString()


def _default_value(field: Field, row_number: int) -> object:
    if field.name in _DEFAULTS:
        return _DEFAULTS[field.name]
    if not field.required and field.name != "trade_id":
        return None
    return {"timestamp": START, "string": f"{field.name}-{row_number}"}.get(
        field.type, row_number
    )
