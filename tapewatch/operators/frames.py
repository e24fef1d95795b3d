"""Parse raw exchange frames into typed trades.

A frame holds one JSON trade, bare or wrapped as `{"stream": ..., "data": trade}`. Its keys are `s` symbol,
`t` trade id, `p` price, `q` quantity, `T` trade time, `m` buyer is maker, `E` send time, and optionally `b`
and `a`, the buyer's and the seller's order id. Values may be quoted.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tapewatch.functions.columns import (
    all_present,
    any_of,
    with_column_evaluated_once,
    first_matching_label,
)
from tapewatch.functions.numbers import (
    is_finite,
    parse_boolean,
    parse_integer,
    parse_number,
)
from tapewatch.functions.strict_json import parse_json_map, parse_json_object
from tapewatch.functions.times import from_epoch_ms
from tapewatch.schemas import EXCHANGE_FRAMES, TRADE_RECORD

REQUIRED_KEYS = ("s", "t", "p", "q", "T", "m")

# The last millisecond of the year 9999. A timestamp mistakenly sent in microseconds far exceeds this bound.
LATEST_TRADE_TIME_MS = 253_402_300_799_999

_BLANK_FRAME_PATTERN = r"(?s)\A\p{IsWhite_Space}*+.?\p{IsWhite_Space}*+\z"


def is_blank() -> Column:
    """Return whether the payload is null or has at most one character after trimming whitespace."""
    return F.col("payload").isNull() | F.col("payload").rlike(_BLANK_FRAME_PATTERN)


def filter_text_frames(frames: DataFrame) -> DataFrame:
    """Filter out binary and blank frames."""
    return frames.filter(~F.col("is_binary") & ~is_blank())


def unwrap_envelope(frames: DataFrame) -> DataFrame:
    """Add `members`, a string map of the trade's keys and values; null unless the frame holds a JSON object.

    A map is used because some keys differ only by case, and Spark resolves struct fields case-insensitively. A
    well-formed frame is parsed once: as an envelope if it may contain a `data` key, otherwise as a bare trade.
    """
    text = F.when(~F.col("is_binary"), F.col("payload"))
    may_be_wrapped = text.contains('"data"') | text.contains("\\u")
    envelope_data = F.when(
        may_be_wrapped, parse_json_object(text, "data map<string, string>")["data"]
    )
    parsed = with_column_evaluated_once(frames, "wrapped", envelope_data)
    parsed = with_column_evaluated_once(
        parsed, "bare", F.when(F.col("wrapped").isNull(), parse_json_map(text))
    )
    members = F.coalesce(
        "wrapped", F.when(~F.map_contains_key("bare", "data"), F.col("bare"))
    )
    return parsed.withColumn("members", members).drop("wrapped", "bare")


def profile_payload_keys(frames: DataFrame) -> DataFrame:
    """Return the occurrence count, null count and first and last seen times for each key in the unwrapped frames."""
    return (
        unwrap_envelope(frames)
        .select("received_at", F.explode("members").alias("member", "value"))
        .groupBy("member")
        .agg(
            F.count("*").alias("occurrences"),
            F.count_if(F.col("value").isNull()).alias("nulls"),
            F.min("received_at").alias("first_seen_at"),
            F.max("received_at").alias("last_seen_at"),
        )
    )


def on_watchlist(trades: DataFrame, watchlist: DataFrame) -> DataFrame:
    """Keep the rows whose uppercased symbol is on the watchlist."""
    return trades.join(
        _select_watchlist_symbols(watchlist),
        F.upper("symbol") == F.col("listed_symbol"),
        "left_semi",
    )


def parse_frames(frames: DataFrame, watchlist: DataFrame | None = None) -> DataFrame:
    """Add the trade fields and `reject_reason`, which is null if the frame holds a valid trade.

    The reason is the first that applies of `binary`, `blank`, `bad_json`, `missing_field`, `bad_value` and, given
    a watchlist, `off_watchlist`. Malformed frames never fail the job. Only rejected frames keep their payload,
    which reduces the amount of data callers have to cache.
    """
    members = F.col("members")
    trades = _with_trade_fields(
        unwrap_envelope(frames),
        {key: members[key] for key in (*REQUIRED_KEYS, "b", "a")},
    )
    reject_conditions = {
        "binary": F.col("is_binary"),
        "blank": members.isNull() & is_blank(),
        "bad_json": members.isNull(),
        "missing_field": ~_has_valid_trade_fields()
        & any_of(~F.map_contains_key(members, key) for key in REQUIRED_KEYS),
        "bad_value": ~_has_valid_trade_fields(),
    }
    if watchlist is not None:
        trades = trades.join(
            _select_watchlist_symbols(watchlist),
            F.upper("symbol") == F.col("listed_symbol"),
            "left",
        )
        reject_conditions["off_watchlist"] = F.col("listed_symbol").isNull()
    validated = trades.withColumn(
        "reject_reason", first_matching_label(reject_conditions)
    ).drop("members", "listed_symbol")
    return validated.withColumn(
        "payload", F.when(F.col("reject_reason").isNotNull(), F.col("payload"))
    )


def select_valid_trades(parsed: DataFrame) -> DataFrame:
    """Return the valid, normalised trades with their `frame_id`. `trade_time_iso` and `ingested_at` are timestamps."""
    return parsed.filter(F.col("reject_reason").isNull()).select(
        "frame_id", *TRADE_RECORD.columns
    )


def dead_letters(parsed: DataFrame) -> DataFrame:
    """Return the rejected frames, unchanged, with their `reject_reason`."""
    return parsed.filter(F.col("reject_reason").isNotNull()).select(
        *EXCHANGE_FRAMES.columns, "reject_reason"
    )


def repair_frames(rejected_frames: DataFrame) -> DataFrame:
    """Reparse dead letters with relaxed rules, and clear the `reject_reason` of those that now pass validation.

    A missing trade time is replaced by the send time (`time_repaired`), and thousands separators are removed
    from price and quantity (`number_repaired`).
    """
    members = F.col("members")
    raw_values = {key: members[key] for key in (*REQUIRED_KEYS, "b", "a")}
    repair_flags = {
        "time_repaired": raw_values["T"].isNull(),
        "number_repaired": raw_values["p"].contains(",")
        | raw_values["q"].contains(","),
    }
    raw_values["T"] = F.coalesce(raw_values["T"], members["E"])
    raw_values["p"] = F.replace(raw_values["p"], F.lit(","))
    raw_values["q"] = F.replace(raw_values["q"], F.lit(","))
    reject_reason = F.when(~_has_valid_trade_fields(), F.col("reject_reason"))
    repaired = _with_trade_fields(unwrap_envelope(rejected_frames), raw_values)
    return repaired.withColumns({**repair_flags, "reject_reason": reject_reason}).drop(
        "members"
    )


def _with_trade_fields(frames: DataFrame, raw_values: dict[str, Column]) -> DataFrame:
    """Add the twelve trade fields. Values that fail to parse become null."""
    typed_fields = F.struct(
        raw_values["s"].alias("symbol"),
        parse_integer(raw_values["t"]).alias("trade_id"),
        parse_number(raw_values["p"]).alias("price"),
        parse_number(raw_values["q"]).alias("quantity"),
        parse_integer(raw_values["T"]).alias("trade_time_ms"),
        parse_boolean(raw_values["m"]).alias("is_buyer_maker"),
        parse_integer(raw_values["b"]).alias("buyer_order_id"),
        parse_integer(raw_values["a"]).alias("seller_order_id"),
    )
    derived_columns = {
        "event_type": F.lit("trade"),
        "notional_value": F.col("price") * F.col("quantity"),
        "trade_time_iso": from_epoch_ms("trade_time_ms"),
        "ingested_at": F.col("received_at"),
    }
    return (
        with_column_evaluated_once(frames, "typed", typed_fields)
        .select(*frames.columns, "typed.*")
        .withColumns(derived_columns)
    )


def _has_valid_trade_fields() -> Column:
    return (
        all_present(
            "symbol", "trade_id", "price", "quantity", "trade_time_ms", "is_buyer_maker"
        )
        & is_finite("price")
        & is_finite("quantity")
        & F.col("trade_time_ms").between(0, LATEST_TRADE_TIME_MS)
    )


def _select_watchlist_symbols(watchlist: DataFrame) -> DataFrame:
    return watchlist.select(F.col("symbol").alias("listed_symbol"))
