"""A persisted table of window statistics, updated incrementally as late trades arrive."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tapewatch.functions.numbers import as_double, safe_divide
from tapewatch.functions.statistics import turnover
from tapewatch.operators.scoring import with_window
from tapewatch.operators.trades import WINDOW_KEY
from tapewatch.schemas import TOTAL_AMOUNT_TYPE
from tapewatch.settings import WINDOW_SECONDS
from tapewatch.sources.files import Folder
from tapewatch.sources.stores import BatchTable


class WindowStatisticsTable:
    """Stores mergeable moments, so each load reads only its own trades and upserts only the affected windows."""

    def __init__(self, folder: Folder, window_seconds: int = WINDOW_SECONDS):
        self._loads = BatchTable(folder)
        self._window_seconds = window_seconds

    def apply(self, trades: DataFrame, load: int) -> None:
        """Merge a load of trades into the table. Load numbers increase from 0; already stored loads are skipped."""
        stored_loads = self._loads.numbers()
        if load in stored_loads:
            return
        if stored_loads and load < stored_loads[-1]:
            raise ValueError(f"load {load} comes after load {stored_loads[-1]}")
        moments = _compute_moments(with_window(trades, self._window_seconds), load)
        if stored_loads:
            stored_moments = self._loads.read_current(WINDOW_KEY).join(
                moments, list(WINDOW_KEY), "left_semi"
            )
            moments = _merge_moments(stored_moments.unionByName(moments))
        self._loads.write(moments, load)

    def read(self) -> DataFrame:
        """Return each window's statistics, marked as `inserted`, `revised` or `untouched` by the latest load."""
        latest_load = self._loads.next_number() - 1
        last_change = (
            F.when(F.col("first_load") == latest_load, "inserted")
            .when(F.col("last_load") == latest_load, "revised")
            .otherwise("untouched")
        )
        sum_of_squares = F.when(
            F.col("high") > F.col("low"), F.col("squares")
        ).otherwise(0.0)
        return self._loads.read_current(WINDOW_KEY).select(
            *WINDOW_KEY,
            "trade_count",
            "total_volume",
            safe_divide("turnover", "total_volume").alias("vwap"),
            "price_mean",
            F.sqrt(F.try_divide(sum_of_squares, F.col("trade_count") - 1)).alias(
                "price_stddev"
            ),
            last_change.alias("last_change"),
        )


def _compute_moments(trades: DataFrame, load: int) -> DataFrame:
    price = as_double("price")
    return trades.groupBy(*WINDOW_KEY).agg(
        F.count("*").alias("trade_count"),
        F.sum("quantity").cast(TOTAL_AMOUNT_TYPE).alias("total_volume"),
        F.sum(turnover()).alias("turnover"),
        F.avg(price).alias("price_mean"),
        (F.var_pop(price) * F.count("*")).alias("squares"),
        F.min(price).alias("low"),
        F.max(price).alias("high"),
        F.lit(load).alias("first_load"),
        F.lit(load).alias("last_load"),
    )


def _merge_moments(partial_moments: DataFrame) -> DataFrame:
    """Merge each window's stored and new moments.

    Sums of squares are centred on the combined mean to avoid catastrophic cancellation.
    """
    count = F.col("trade_count")
    mean = F.col("price_mean")
    window = Window.partitionBy(*WINDOW_KEY)
    return (
        partial_moments.withColumn(
            "joint_mean", F.sum(count * mean).over(window) / F.sum(count).over(window)
        )
        .groupBy(*WINDOW_KEY)
        .agg(
            F.sum(count).alias("trade_count"),
            F.sum("total_volume").alias("total_volume"),
            F.sum("turnover").alias("turnover"),
            F.max("joint_mean").alias("price_mean"),
            F.sum(F.col("squares") + count * (mean - F.col("joint_mean")) ** 2).alias(
                "squares"
            ),
            F.min("low").alias("low"),
            F.max("high").alias("high"),
            F.min("first_load").alias("first_load"),
            F.max("last_load").alias("last_load"),
        )
    )
