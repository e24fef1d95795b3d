"""Jobs that create, load, clean and replay the compliance stores."""

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tapewatch.functions.times import SECONDS_PER_HOUR, floor_div, utc_date_from_ms
from tapewatch.operators.conform import accepted, validate_for_archive, refused
from tapewatch.operators.messages import decode_trusted_messages, trade_messages
from tapewatch.operators.signal_history import flag_replayed_signals
from tapewatch.operators.trades import TRADE_SORT_COLUMNS, TRADE_KEY
from tapewatch.primitives.groups import join_group_summary
from tapewatch.schemas import (
    COMPLIANCE_STORES,
    RAW_TRADES,
    RISK_SIGNALS,
    TOTAL_AMOUNT_TYPE,
    TOTAL_MONEY_TYPE,
    TRADE_RECORD,
)
from tapewatch.settings import TRADE_TOPIC
from tapewatch.sources.compaction import DEFAULT_FILE_BYTES
from tapewatch.sources.compliance_store import (
    ARCHIVE_INPUT_SCHEMA,
    SOURCE_ID_COLUMN,
    ComplianceStore,
)
from tapewatch.sources.scratch import materialize, resolve_output_folder
from tapewatch.sources.stores import replace, run_writes_concurrently
from tapewatch.sources.tables import read_table
from tapewatch.sources.topics import FileTopic


def store_bootstrap(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    environment: str = "development",
    runs: int = 2,
) -> DataFrame:
    """Create the four stores if missing, seed the audit log once, import existing rows, and return row counts.

    Runs twice by default to demonstrate that the bootstrap is idempotent.
    """
    store = ComplianceStore(resolve_output_folder(spark, output_dir))
    import_tasks = [
        partial(store.insert, schema, read_table(spark, data_dir, schema))
        for schema in COMPLIANCE_STORES
    ]
    for _ in range(max(runs, 1)):
        store.bootstrap(environment)
        quarantine_dfs = run_writes_concurrently(spark, *import_tasks)
    store_summaries = (
        store.read(schema)
        .agg(
            F.count("*").alias("row_count"),
            F.count(SOURCE_ID_COLUMN).alias("seeded_rows"),
            F.max(F.when(F.col(SOURCE_ID_COLUMN).isNull(), F.col(schema.clock))).alias(
                "newest_imported_at"
            ),
        )
        .select(
            F.lit(schema.name).alias("store_name"),
            "row_count",
            "seeded_rows",
            quarantine_df.agg(F.count("*")).scalar().alias("refused_rows"),
            "newest_imported_at",
        )
        for schema, quarantine_df in zip(COMPLIANCE_STORES, quarantine_dfs)
    )
    return reduce(DataFrame.unionByName, store_summaries)


def schema_conform(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Validate landed trades against the archive schema; round valid rows and add a reject reason to the rest."""
    folder = resolve_output_folder(spark, output_dir)
    schema = RAW_TRADES.without("id", "trade_time_iso")
    validated = validate_for_archive(
        read_table(spark, data_dir, ARCHIVE_INPUT_SCHEMA).distinct(), schema
    )
    valid, rejected = run_writes_concurrently(
        spark,
        lambda: replace(
            folder / "valid",
            accepted(validated, schema).select("record_id", *schema.columns),
        ),
        lambda: replace(
            folder / "rejected",
            refused(validated).select(*ARCHIVE_INPUT_SCHEMA.columns, "reject_reason"),
        ),
    )
    return valid.select(
        "record_id", *TRADE_KEY, "price", "quantity", "notional_value"
    ).unionByName(
        rejected.select("record_id", *TRADE_KEY, "reject_reason"),
        allowMissingColumns=True,
    )


def archive_trades_merge(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge landed trades into a copy of the archive, deduplicating by trade key and keeping the first arrival.

    If `output_dir` is the data directory, the merge runs in place and reads only stored keys in the incoming range.
    """
    store = ComplianceStore(resolve_output_folder(spark, output_dir))
    if store.folder.path != data_dir.rstrip("/"):
        store.append(RAW_TRADES, read_table(spark, data_dir, RAW_TRADES), TRADE_KEY)
    store.archive(read_table(spark, data_dir, ARCHIVE_INPUT_SCHEMA))
    is_new = F.col(SOURCE_ID_COLUMN).isNotNull()
    return store.read(RAW_TRADES).select(
        *RAW_TRADES.without("id").columns, is_new.alias("is_new")
    )


def archive_compaction(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    file_bytes: int = DEFAULT_FILE_BYTES,
) -> DataFrame:
    """Compact the archive's small files into a few per day, and return a manifest covering every trade.

    If the output directory has no archive yet, the one in the data directory is first imported in hourly loads.
    """
    store = ComplianceStore(resolve_output_folder(spark, output_dir))
    archive = store.table(RAW_TRADES)
    load_id = floor_div(F.unix_seconds("ingested_at"), SECONDS_PER_HOUR)
    if not archive.folder.exists():
        raw_trades = read_table(spark, data_dir, RAW_TRADES).withColumn(
            SOURCE_ID_COLUMN, F.lit(None).cast("bigint")
        )
        archive.import_loads(raw_trades, load_id)
    trade_date = utc_date_from_ms("trade_time_ms").alias("trade_date")

    def count_files(count_column: str) -> DataFrame:
        trade_files = archive.read().select(
            trade_date, F.input_file_name().alias("file")
        )
        return trade_files.groupBy("trade_date").agg(
            F.count_distinct("file").alias(count_column)
        )

    files_before = materialize(count_files("files_before"))
    store.compact_archive(file_bytes)
    manifest = (
        archive.read()
        .groupBy(trade_date, "symbol")
        .agg(
            F.count("*").alias("trades"),
            F.count_distinct(load_id).alias("loads"),
            F.min("trade_id").alias("min_trade_id"),
            F.max("trade_id").alias("max_trade_id"),
            F.min("trade_time_ms").alias("first_ms"),
            F.max("trade_time_ms").alias("last_ms"),
            F.sum("quantity").cast(TOTAL_AMOUNT_TYPE).alias("total_volume"),
            F.sum("notional_value").cast(TOTAL_MONEY_TYPE).alias("notional"),
        )
    )
    return join_group_summary(
        join_group_summary(manifest, files_before, ["trade_date"]),
        count_files("files_after"),
        ["trade_date"],
    )


def archive_replay_to_topic(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the archive as keyed messages in trade order, so history can be rescored. A rerun overwrites them."""
    topic = FileTopic(resolve_output_folder(spark, output_dir) / TRADE_TOPIC)
    messages = trade_messages(read_table(spark, data_dir, RAW_TRADES), "id")
    topic.republish(messages, order=TRADE_SORT_COLUMNS, keep_nulls=True)
    output_schema = TRADE_RECORD.without("symbol", "buyer_order_id", "seller_order_id")
    return decode_trusted_messages(topic.read_in_order(0), output_schema).select(
        "message_key", "key_position", *output_schema.columns
    )


def risk_signal_dedup(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the risk signal table without duplicates from replayed batches, and save the removed rows for audit."""
    folder = resolve_output_folder(spark, output_dir)
    flagged = materialize(
        flag_replayed_signals(read_table(spark, data_dir, RISK_SIGNALS))
    )
    deduplicated, _ = run_writes_concurrently(
        spark,
        lambda: replace(
            folder / "cleaned", flagged.filter(~F.col("is_replay")).drop("is_replay")
        ),
        lambda: replace(
            folder / "removed",
            flagged.filter("is_replay").select(*RISK_SIGNALS.columns),
        ),
    )
    return deduplicated
