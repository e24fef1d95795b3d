"""Detect large trades and order-level patterns: split orders, order book sweeps and linked order groups."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tapewatch.functions.columns import all_present
from tapewatch.functions.numbers import change_bps, safe_divide
from tapewatch.functions.statistics import turnover
from tapewatch.functions.times import utc_date_from_ms
from tapewatch.operators.trades import (
    TRADE_SORT_COLUMNS,
    TRADE_KEY,
    aggressor_side,
    deduplicate_trades,
    has_positive_values,
)
from tapewatch.primitives.components import connected_components
from tapewatch.primitives.groups import join_group_summary
from tapewatch.primitives.ordered import with_row_number
from tapewatch.sources.scratch import materialize

# Order ids are only unique within a symbol.
ORDER_KEY = ("symbol", "side", "order_id")

# 2^14 HyperLogLog registers give a standard error of 0.8 percent.
_HLL_LG_CONFIG_K = 14


def find_large_trades(archive: DataFrame, watchlist: DataFrame) -> DataFrame:
    """Find trades at or above their symbol's review threshold, with their rank and notional share per UTC day."""
    day_keys = ["symbol", "trade_date"]
    trades = archive.withColumn("trade_date", utc_date_from_ms("trade_time_ms"))
    large_trades = (
        trades.join(watchlist, "symbol")
        .filter(F.col("notional_value") >= F.col("review_threshold"))
        .select(
            *TRADE_KEY,
            "trade_date",
            "notional_value",
            "review_threshold",
            aggressor_side().alias("aggressor"),
        )
    )
    ranked = with_row_number(
        large_trades, day_keys, [F.desc("notional_value"), "trade_id"], "day_rank"
    )
    daily_totals = trades.groupBy(*day_keys).agg(
        F.sum("notional_value").alias("day_total")
    )
    share = F.when(F.col("day_total") > 0, safe_divide("notional_value", "day_total"))
    return (
        join_group_summary(ranked, daily_totals, day_keys)
        .withColumn("day_share", share)
        .drop("day_total")
    )


def detect_split_orders(events: DataFrame, watchlist: DataFrame) -> DataFrame:
    """Find orders whose total notional reaches the review threshold while every fill stays below it."""
    order_ids_by_side = F.create_map(
        F.lit("BUY"), F.col("buyer_order_id"), F.lit("SELL"), F.col("seller_order_id")
    )
    orders = (
        deduplicate_trades(events.filter(has_positive_values()))
        .select("*", F.explode(order_ids_by_side).alias("side", "order_id"))
        .filter(F.col("order_id").isNotNull())
        .groupBy(*ORDER_KEY)
        .agg(
            F.count("*").alias("fills"),
            F.sum(turnover()).alias("total_notional"),
            F.max(turnover()).alias("largest_fill"),
            F.min("trade_time_ms").alias("first_ms"),
            F.max("trade_time_ms").alias("last_ms"),
        )
    )
    threshold = F.col("review_threshold")
    return (
        orders.join(watchlist, "symbol")
        .filter(
            (F.col("total_notional") >= threshold) & (F.col("largest_fill") < threshold)
        )
        .select(*orders.columns)
    )


def detect_order_sweeps(events: DataFrame, min_levels: int = 5) -> DataFrame:
    """Find aggressor orders filled at `min_levels` or more price levels, with their price impact in basis points."""
    aggressor_order_id = F.when(
        F.col("is_buyer_maker"), F.col("seller_order_id")
    ).otherwise(F.col("buyer_order_id"))
    fill = F.struct(*TRADE_SORT_COLUMNS, "price")
    measures = {
        "fills": F.count("*"),
        "price_levels": F.count_distinct("price"),
        "quantity": F.sum("quantity"),
        "first_ms": F.min("trade_time_ms"),
        "first_price": F.min(fill)["price"],
        "last_price": F.max(fill)["price"],
    }
    return (
        deduplicate_trades(
            events.filter(has_positive_values() & F.col("is_buyer_maker").isNotNull())
        )
        .withColumns({"side": aggressor_side(), "order_id": aggressor_order_id})
        .filter(F.col("order_id").isNotNull())
        .groupBy("order_id", "symbol", "side")
        .agg(*(measure.alias(name) for name, measure in measures.items()))
        .filter(F.col("price_levels") >= min_levels)
        .select(
            *ORDER_KEY,
            *measures,
            change_bps("first_price", "last_price").alias("move_bps"),
        )
    )


def find_linked_order_groups(events: DataFrame, min_orders: int = 3) -> DataFrame:
    """Find the connected components of orders that traded with each other, directly or transitively."""
    buyer_order_id = F.col("buyer_order_id")
    seller_order_id = F.col("seller_order_id")
    edges = materialize(
        deduplicate_trades(
            events.filter(all_present(buyer_order_id, seller_order_id))
        ).select(
            F.col("symbol").alias("scope"),
            F.least(buyer_order_id, seller_order_id).alias("left"),
            F.greatest(buyer_order_id, seller_order_id).alias("right"),
            "trade_time_ms",
        )
    )
    # A trade counts for both of its orders. The group total uses only the lower order id to avoid double counting.
    orders = (
        edges.withColumn("node", F.explode(F.array_distinct(F.array("left", "right"))))
        .groupBy("node", "scope")
        .agg(
            F.count("*").alias("trades"),
            F.count_if(F.col("node") == F.col("left")).alias("trades_as_lower"),
            F.min("trade_time_ms").alias("first_ms"),
            F.max("trade_time_ms").alias("last_ms"),
        )
    )
    return (
        orders.join(
            connected_components(edges.drop("trade_time_ms")), ["node", "scope"]
        )
        .groupBy("component", F.col("scope").alias("symbol"))
        .agg(
            F.min("node").alias("group_id"),
            F.count("*").alias("order_count"),
            F.sum("trades_as_lower").alias("trade_count"),
            F.min(F.struct(-F.col("trades"), "node"))["node"].alias("busiest_order_id"),
            F.min("first_ms").alias("first_ms"),
            F.max("last_ms").alias("last_ms"),
        )
        .filter(F.col("order_count") >= min_orders)
        .drop("component")
    )


def estimate_distinct_orders(events: DataFrame) -> DataFrame:
    """Estimate each symbol's distinct buy and sell order counts per UTC day and across `ALL` days.

    The overall estimate merges the daily HyperLogLog sketches, so the trades are scanned only once.
    """
    order_id_columns = {
        "buy_orders": "buyer_order_id",
        "sell_orders": "seller_order_id",
    }
    daily_sketches = (
        events.filter(all_present("symbol", "trade_time_ms"))
        .groupBy("symbol", utc_date_from_ms("trade_time_ms").alias("day"))
        .agg(
            F.count("*").alias("row_count"),
            *(
                F.hll_sketch_agg(order_id, _HLL_LG_CONFIG_K).alias(name)
                for name, order_id in order_id_columns.items()
            ),
        )
    )
    return (
        daily_sketches.withColumn(
            "trade_day", F.explode(F.array(F.col("day").cast("string"), F.lit("ALL")))
        )
        .groupBy("symbol", "trade_day")
        .agg(
            F.sum("row_count").alias("row_count"),
            *(
                F.hll_sketch_estimate(F.hll_union_agg(name)).alias(name)
                for name in order_id_columns
            ),
        )
    )
