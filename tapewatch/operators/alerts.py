"""Create compliance alerts for anomalous trades.

An alert is reportable if its trade's notional reaches the symbol's review threshold or its severity is CRITICAL.
This is an internal policy configured through the watchlist, not a statement of legal requirements.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tapewatch.functions.columns import all_present
from tapewatch.functions.numbers import exact_notional
from tapewatch.functions.text import deterministic_id, deterministic_uuid
from tapewatch.operators.trades import TRADE_KEY
from tapewatch.primitives.groups import first_per_key
from tapewatch.schemas import AML_ALERTS, AMOUNT_TYPE, ZSCORE_TYPE


def open_alerts(
    anomalies: DataFrame, watchlist: DataFrame, notional_col: str
) -> DataFrame:
    """Add IDs, the two regulatory flags and an OPEN status to anomalous trades, which must be deduplicated.

    IDs are derived from the trade key only, so a replay produces the same alerts.
    """
    thresholds = watchlist.select(
        F.col("symbol").alias("listed_symbol"), "review_threshold"
    )
    is_breached = F.coalesce(
        F.col(notional_col) >= F.col("review_threshold"), F.lit(False)
    )
    alert_columns = {
        "id": deterministic_id(*TRADE_KEY),
        "alert_id": deterministic_uuid(*TRADE_KEY),
        "regulatory_threshold_breached": is_breached,
        "fintrac_reportable": is_breached | (F.col("severity") == "CRITICAL"),
        "status": F.lit("OPEN"),
    }
    joined_df = anomalies.join(
        thresholds, F.upper("symbol") == F.col("listed_symbol"), "left"
    )
    return joined_df.withColumns(alert_columns).drop(*thresholds.columns)


def alerts_from_signals(signals: DataFrame, watchlist: DataFrame) -> DataFrame:
    """Build one alert table row per anomalous trade, using the earliest signal that flagged it.

    `source_id` is the trade ID. Values that are non-finite or overflow their column type become null, because
    the alert still needs to be reviewed.
    """
    flagged = signals.filter(F.col("is_anomalous") & all_present(*TRADE_KEY))
    price = F.col("price").try_cast(AMOUNT_TYPE)
    volume = F.col("quantity").try_cast(AMOUNT_TYPE)
    snapshot_columns = {
        "price_at_alert": price,
        "volume_at_alert": volume,
        "notional_at_alert": exact_notional(price, volume),
        "zscore_at_alert": F.col("price_zscore").try_cast(ZSCORE_TYPE),
        "created_at": F.col("computed_at"),
    }
    earliest_signals = first_per_key(flagged, TRADE_KEY, ["computed_at", "record_id"])
    alerts = open_alerts(
        earliest_signals.withColumns(snapshot_columns), watchlist, "notional_at_alert"
    )
    output_columns = (
        (F.col(field.name) if field.name in alerts.columns else F.lit(None))
        .cast(field.type)
        .alias(field.name)
        for field in AML_ALERTS.fields
    )
    return alerts.select(*output_columns, F.col("trade_id").alias("source_id"))
