"""Event-time watermarking that is robust to future-dated trades."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tapewatch.functions.times import from_epoch_ms
from tapewatch.operators.trades import arrived_later_than, has_positive_values


def filter_on_time_trades(trades: DataFrame, lateness_seconds: int) -> DataFrame:
    """Return trades with positive values that arrived within `lateness_seconds`, watermarked on `event_time`.

    A single future-dated trade would advance an ordinary watermark and cause on-time trades to be dropped as
    late. Spark uses the minimum of multiple watermarks, so a second branch that emits no rows caps the global
    watermark based on ingestion time.
    """
    # Add one second because Spark also drops rows that are exactly on the watermark.
    delay = f"{lateness_seconds + 1} seconds"
    on_time = trades.filter(
        has_positive_values() & ~arrived_later_than(lateness_seconds)
    )
    on_time = on_time.withColumn(
        "event_time", from_epoch_ms("trade_time_ms")
    ).withWatermark("event_time", delay)
    ingestion_times = trades.select(
        F.col("ingested_at").alias("event_time")
    ).withWatermark("event_time", delay)
    return on_time.unionByName(
        ingestion_times.filter(F.col("event_time").isNull()), allowMissingColumns=True
    )
