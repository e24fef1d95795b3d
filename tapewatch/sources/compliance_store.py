"""The system of record: the trade archive, risk signals, alerts and the audit log, stored under one directory."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tapewatch.functions.times import utc_date_from_ms, utc_month
from tapewatch.operators.audit import EVENT_KEY, build_system_init_event
from tapewatch.operators.conform import (
    accepted,
    validate_for_archive,
    refused,
    with_reject_reason,
)
from tapewatch.operators.trades import TRADE_SORT_COLUMNS, TRADE_KEY
from tapewatch.primitives.groups import first_per_key
from tapewatch.schemas import (
    AUDIT_LOG,
    COMPLIANCE_STORES,
    RAW_TRADES,
    TRADE_EVENTS,
    Layout,
)
from tapewatch.sources.compaction import DEFAULT_FILE_BYTES, compact
from tapewatch.sources.files import Folder
from tapewatch.sources.stores import AppendTable, append_new, run_writes_concurrently

SOURCE_ID_COLUMN = "source_id"

# Alerts created by this pipeline are keyed by their source trade.
ALERT_KEY = ("symbol", SOURCE_ID_COLUMN)

# Columns the archive reads from the trade landing table. Its other columns are derived.
ARCHIVE_INPUT_SCHEMA = TRADE_EVENTS.only(
    "record_id",
    *TRADE_KEY,
    "price",
    "quantity",
    "is_buyer_maker",
    "trade_time_ms",
    "ingested_at",
)


class ComplianceStore:
    """Four append-only tables in a directory that any job can use as its data directory.

    In addition to its schema's columns, each row has `source_id`: the ID of the record, message or request it was
    derived from, or null if it was imported. The archive is partitioned by day, the smaller tables by month.
    """

    def __init__(self, folder: Folder):
        self.folder = folder

    def bootstrap(self, environment: str) -> None:
        """Create any missing tables and log a system initialization event, unless it is already logged."""
        spark = self.folder.spark
        run_writes_concurrently(
            spark, *(self.table(schema).create for schema in COMPLIANCE_STORES)
        )
        self.log(build_system_init_event(spark, environment))

    def read(
        self, schema: Layout, partition_range: tuple[str, str] | None = None
    ) -> DataFrame:
        """Read a table, optionally pruned to a range of day (`yyyy-MM-dd`) or month (`yyyy-MM`) partitions."""
        return self.table(schema).read(partition_range)

    def append(
        self, schema: Layout, df: DataFrame, keys: Sequence[str] = ("id",)
    ) -> None:
        """Append the rows whose key is not in the table yet. `df` must already have the schema's types."""
        if SOURCE_ID_COLUMN not in df.columns:
            df = df.withColumn(SOURCE_ID_COLUMN, F.lit(None).cast("bigint"))
        self.table(schema).append_new(df, keys)

    def insert(
        self, schema: Layout, df: DataFrame, keys: Sequence[str] = ("id",)
    ) -> DataFrame:
        """Validate `df`, append new valid rows and quarantine invalid ones. Returns the quarantine table."""
        validated_df = with_reject_reason(df, schema)
        self.append(schema, accepted(validated_df, schema), keys)
        return self.quarantine(schema.name, refused(validated_df), keys)

    def archive(self, trade_events_df: DataFrame) -> None:
        """Archive new trades, deduplicated to the earliest arrival, and quarantine those that fail validation."""
        validated_df = validate_for_archive(
            trade_events_df.select(*ARCHIVE_INPUT_SCHEMA.columns)
        )
        deduplicated_df = first_per_key(
            accepted(validated_df, RAW_TRADES), TRADE_KEY, ["ingested_at", "record_id"]
        )
        rejected_df = (
            refused(validated_df)
            .select(*ARCHIVE_INPUT_SCHEMA.columns, "reject_reason")
            .distinct()
        )
        run_writes_concurrently(
            trade_events_df.sparkSession,
            lambda: self.append(
                RAW_TRADES,
                deduplicated_df.withColumnRenamed("record_id", SOURCE_ID_COLUMN),
                TRADE_KEY,
            ),
            lambda: self.quarantine(TRADE_EVENTS.name, rejected_df, ["record_id"]),
        )

    def compact_archive(self, file_bytes: int = DEFAULT_FILE_BYTES) -> list[str]:
        """Compact daily partitions with new trades, sorting by symbol and time, and return their directory names."""
        return compact(
            self.table(RAW_TRADES), ["symbol", *TRADE_SORT_COLUMNS], file_bytes
        )

    def unarchived(self) -> DataFrame:
        """Return the quarantined trade events that failed archive validation, with their reject reason."""
        schema = f"{ARCHIVE_INPUT_SCHEMA.ddl}, reject_reason string"
        return AppendTable(
            self.folder / "quarantine" / TRADE_EVENTS.name, schema
        ).read()

    def quarantine(
        self, table_name: str, rejected_df: DataFrame, keys: Sequence[str]
    ) -> DataFrame:
        """Append rejected rows with new keys to the quarantine table for `table_name`, and return that whole table."""
        return append_new(self.folder / "quarantine" / table_name, rejected_df, keys)

    def log(self, events_df: DataFrame) -> None:
        """Append the audit events that are not logged yet."""
        self.append(AUDIT_LOG, events_df, EVENT_KEY)

    def log_fresh(self, events_df: DataFrame) -> None:
        """Append audit events that are guaranteed to be new, skipping the duplicate check against the log."""
        self.table(AUDIT_LOG).append(events_df)

    def table(self, schema: Layout) -> AppendTable:
        partition_expr = (
            utc_date_from_ms("trade_time_ms").cast("string")
            if schema == RAW_TRADES
            else utc_month(schema.clock)
        )
        return AppendTable(
            self.folder / f"{schema.name}.parquet",
            f"{schema.ddl}, {SOURCE_ID_COLUMN} bigint",
            partition_expr,
        )
