"""Trade filters, deduplication and aggregations shared across analyses."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tapewatch.functions.columns import all_present
from tapewatch.functions.numbers import change_bps, is_finite, is_positive, safe_divide
from tapewatch.functions.statistics import turnover
from tapewatch.functions.times import MS_PER_SECOND, window_start_from_ms
from tapewatch.primitives.groups import first_per_key

# Trade ids are sequential per symbol, and the fills of one order share a millisecond timestamp.
TRADE_KEY = ("symbol", "trade_id")
TRADE_SORT_COLUMNS = ("trade_time_ms", "trade_id")
WINDOW_KEY = ("symbol", "window_start")


def filter_priced_trades(archive: DataFrame) -> DataFrame:
    """Return archived trades with a positive price and quantity. Other rows carry no market information."""
    return archive.filter((F.col("price") > 0) & (F.col("quantity") > 0))


def has_finite_values() -> Column:
    """Check that a landed trade has a symbol, a timestamp and a finite price and quantity. Never null."""
    return (
        all_present("symbol", "trade_time_ms", "price", "quantity")
        & is_finite("price")
        & is_finite("quantity")
    )


def has_positive_values() -> Column:
    return (
        all_present("symbol", "trade_time_ms")
        & is_positive("price")
        & is_positive("quantity")
    )


def arrived_later_than(seconds: int) -> Column:
    """Check whether `ingested_at` is more than `seconds` after `trade_time_ms`, with microsecond precision."""
    arrival_ms = F.unix_millis("ingested_at")
    arrival_ceil_ms = arrival_ms + (
        F.timestamp_millis(arrival_ms) < F.col("ingested_at")
    ).cast("int")
    return arrival_ceil_ms - seconds * MS_PER_SECOND > F.col("trade_time_ms")


def deduplicate_records(records: DataFrame, *columns: str) -> DataFrame:
    """Select `record_id` and the given columns, dropping duplicates caused by at-least-once delivery."""
    return records.select("record_id", *columns).distinct()


def deduplicate_trades(events: DataFrame) -> DataFrame:
    """Return the first record for each non-null trade key. Redelivered duplicates may have different values."""
    return first_per_key(
        events.filter(all_present(*TRADE_KEY)), TRADE_KEY, ["record_id"]
    )


def aggressor_side() -> Column:
    """Return the side that crossed the spread: SELL if the buyer was the maker, otherwise BUY."""
    return F.when(F.col("is_buyer_maker"), "SELL").otherwise("BUY")


def sum_buy_volume() -> Column:
    """Return an aggregate expression for the total quantity of buyer-initiated trades."""
    return F.sum(F.when(~F.col("is_buyer_maker"), F.col("quantity")).otherwise(0))


def summarize_windows(archive: DataFrame, window_seconds: int) -> DataFrame:
    """Aggregate priced trades into OHLCV bars with trade counts, one per symbol and non-empty window.

    The output size is bounded by the time range, not the trade count: even the busiest symbol has at most
    2,880 30-second windows a day. That makes it safe to partition by symbol alone when sorting.
    """
    sort_key = F.struct(*TRADE_SORT_COLUMNS)
    return (
        filter_priced_trades(archive)
        .groupBy(
            window_start_from_ms("trade_time_ms", window_seconds).alias("window_start"),
            "symbol",
        )
        .agg(
            F.min_by("price", sort_key).alias("open_price"),
            F.max("price").alias("high_price"),
            F.min("price").alias("low_price"),
            F.max_by("price", sort_key).alias("close_price"),
            F.sum("quantity").alias("volume"),
            sum_buy_volume().alias("buy_volume"),
            F.sum(turnover()).alias("turnover"),
            F.count("*").alias("trade_count"),
        )
    )


def price_range_bps() -> Column:
    """Return the low-to-high price range of a window summary, in basis points."""
    return change_bps("low_price", "high_price")


def order_imbalance() -> Column:
    """Return the order imbalance of a window summary, from -1 (all seller-initiated) to 1 (all buyer-initiated)."""
    return safe_divide(2 * F.col("buy_volume") - F.col("volume"), "volume")
