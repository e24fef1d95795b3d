"""Build and decode messages for the trade and signal topics."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tapewatch.functions.columns import (
    all_present,
    with_column_evaluated_once,
    first_matching_label,
)
from tapewatch.functions.strict_json import quote_lossy_numbers, parse_json_object
from tapewatch.functions.times import (
    from_epoch_ms,
    format_iso_timestamp,
    parse_iso_timestamp,
)
from tapewatch.operators.trades import has_finite_values
from tapewatch.schemas import SIGNAL_EVENTS, SIGNAL_RECORD, TRADE_RECORD, Layout

# Order ids are omitted because scoring does not use them.
DECODED_TRADE_SCHEMA = TRADE_RECORD.only(
    "event_type",
    "symbol",
    "trade_id",
    "price",
    "quantity",
    "notional_value",
    "is_buyer_maker",
    "trade_time_ms",
    "trade_time_iso",
    "ingested_at",
)


def trade_messages(trades: DataFrame, id_column: str) -> DataFrame:
    """Convert normalised trades to messages keyed by symbol, which keeps each symbol's trades in one partition."""
    record_fields = {
        field.name: (
            F.col(field.name)
            if field.name in trades.columns
            else F.lit(None).cast(field.type)
        )
        for field in TRADE_RECORD.fields
    }
    record_fields.update(
        event_type=F.lit("trade"),
        trade_time_iso=format_iso_timestamp("trade_time_iso"),
        ingested_at=format_iso_timestamp("ingested_at"),
    )
    return trades.select(
        F.col(id_column).alias("message_id"),
        F.col("ingested_at").alias("appended_at"),
        F.col("symbol").alias("message_key"),
        F.struct(*(value.alias(name) for name, value in record_fields.items())).alias(
            "record"
        ),
    )


def to_signal_messages(signals: DataFrame) -> DataFrame:
    """Convert signals to unkeyed messages, each with the id and append time of its source trade message."""
    return signals.select(
        "message_id",
        "appended_at",
        F.lit(None).cast("string").alias("message_key"),
        F.struct(*SIGNAL_RECORD.columns).alias("record"),
    )


def decode_trades(messages: DataFrame) -> DataFrame:
    """Add `is_decoded` and the trade fields parsed from `message_value`.

    If the value is not exactly one JSON object, `is_decoded` is false and all fields are null. A field of the
    wrong type becomes null without affecting the others.
    """
    return _decode(messages, DECODED_TRADE_SCHEMA)


def as_trade_events(messages: DataFrame) -> DataFrame:
    """Add the `trade_events` columns and `reject_reason`. `ingested_at` falls back to the broker's append time."""
    return _decode(messages, TRADE_RECORD).withColumns(
        {
            "record_id": F.col("message_id"),
            "ingested_at": F.coalesce(
                parse_iso_timestamp("ingested_at"), "appended_at"
            ),
            "reject_reason": F.when(~F.col("is_decoded"), "bad_json"),
        }
    )


def as_signal_events(messages: DataFrame) -> DataFrame:
    """Add the `signal_events` columns and `reject_reason`. Missing fields become null."""
    required_columns = (field.name for field in SIGNAL_EVENTS.fields if field.required)
    reason = first_matching_label(
        {
            "bad_json": ~F.col("is_decoded"),
            "missing_field": ~all_present(*required_columns),
        }
    )
    return (
        _decode(messages, SIGNAL_RECORD, non_finite=True)
        .withColumns(
            {
                "record_id": F.col("message_id"),
                "computed_at": parse_iso_timestamp("computed_at"),
            }
        )
        .withColumn("reject_reason", reason)
    )


def get_unscorable_reason() -> Column:
    """Return the reason a decoded message cannot be scored, or null if it can."""
    return first_matching_label(
        {
            "bad_json": ~F.col("is_decoded"),
            "no_symbol": F.col("symbol").isNull(),
            "bad_time": from_epoch_ms("trade_time_ms").isNull(),
            "bad_figures": ~has_finite_values(),
        }
    )


def decode_trusted_messages(messages: DataFrame, layout: Layout) -> DataFrame:
    """Add the record fields without validation. Use only for messages published by this library."""
    return messages.withColumn(
        "record", F.from_json("message_value", layout.ddl)
    ).select(*messages.columns, "record.*")


def _decode(messages: DataFrame, layout: Layout, non_finite: bool = False) -> DataFrame:
    json_text = quote_lossy_numbers(
        "message_value",
        [field.name for field in layout.fields if field.type == "string"],
    )
    parsed = messages.withColumn("json", json_text)
    parsed = with_column_evaluated_once(
        parsed, "record", parse_json_object("json", layout.ddl, non_finite)
    )
    return parsed.select(
        *messages.columns, F.col("record").isNotNull().alias("is_decoded"), "record.*"
    )
