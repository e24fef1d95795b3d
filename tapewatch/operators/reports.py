"""Summary reports for executives, supervisors and analysts."""

from functools import partial, reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tapewatch.functions.columns import all_present
from tapewatch.functions.numbers import is_finite, safe_divide
from tapewatch.functions.times import (
    SECONDS_PER_DAY,
    SECONDS_PER_HOUR,
    US_PER_SECOND,
    micros_between,
    add_seconds,
    floor_div,
    window_start_from_ms,
    utc_date,
    utc_date_from_ms,
    utc_month,
)
from tapewatch.operators.listings import order_newest_first
from tapewatch.operators.trades import deduplicate_records
from tapewatch.primitives.ordered import compute_exact_quantiles
from tapewatch.schemas import TOTAL_MONEY_TYPE
from tapewatch.settings import REVIEW_QUEUES, SUMMARY_ALERT_LIMIT


def get_summary_conditions() -> dict[str, Column]:
    """Return the alert filter condition for each metric in the compliance summary."""
    status = F.col("status")
    return {
        "total_alerts": F.lit(True),
        "open": status == "OPEN",
        "under_review": status == "UNDER_REVIEW",
        "fintrac_reportable": F.col("fintrac_reportable"),
        "str_filed": status == "STR_FILED",
    }


def build_compliance_summary(
    alerts: DataFrame, horizon: int | None = SUMMARY_ALERT_LIMIT
) -> DataFrame:
    """Return one row of counts by status and reportability for the latest `horizon` alerts, or all alerts if None."""
    if horizon is not None:
        alerts = alerts.orderBy(*order_newest_first("created_at")).limit(horizon)
    return alerts.agg(
        *(
            F.count_if(condition).alias(name)
            for name, condition in get_summary_conditions().items()
        )
    )


def build_compliance_rollup(alerts: DataFrame) -> DataFrame:
    """Roll up all alerts by month, symbol and severity. `depth` is the number of dimensions a row is grouped by."""
    dimensions = ("alert_month", "symbol", "severity")
    rollup = (
        alerts.withColumn("alert_month", utc_month("created_at"))
        .rollup(*dimensions)
        .agg(
            (len(dimensions) - F.bit_count(F.grouping_id())).alias("depth"),
            F.count("*").alias("total_alerts"),
            _count_status("OPEN").alias("open_alerts"),
            _count_status("UNDER_REVIEW").alias("under_review"),
            _count_status("ESCALATED").alias("escalated"),
            _count_status("STR_FILED").alias("str_filed"),
            (F.count("*") - _count_status(*REVIEW_QUEUES)).alias("other_status"),
            F.count_if("fintrac_reportable").alias("reportable"),
            _sum_money("notional_at_alert").alias("notional"),
            F.min(F.when(F.col("status") == "OPEN", F.col("created_at"))).alias(
                "oldest_open_at"
            ),
        )
    )
    return rollup.fillna("ALL", dimensions).select(
        "depth", *rollup.drop("depth").columns
    )


def compute_reviewer_turnaround(alerts: DataFrame) -> DataFrame:
    """Compute review counts, outcomes, and exact median and p90 turnaround time per reviewer and UTC week.

    Reviews timestamped before their alert was created are counted as `misdated` and excluded from the percentiles.
    """
    group_keys = ["reviewed_by", "week_start"]
    review_date = utc_date("reviewed_at")
    reviews = alerts.filter(all_present("reviewed_by", "reviewed_at")).withColumns(
        {
            "week_start": F.date_sub(review_date, F.weekday(review_date)),
            "seconds": micros_between("created_at", "reviewed_at") / US_PER_SECOND,
        }
    )
    counts = reviews.groupBy(*group_keys).agg(
        F.count("*").alias("reviews"),
        _count_status("ESCALATED").alias("escalated"),
        _count_status("STR_FILED").alias("filed"),
        F.count_if(F.col("seconds") < 0).alias("misdated"),
    )
    valid_reviews = reviews.filter(F.col("seconds") >= 0)
    percentiles = compute_exact_quantiles(
        valid_reviews,
        group_keys,
        "seconds",
        {"median_seconds": 0.5, "p90_seconds": 0.9},
    )
    return counts.join(percentiles, group_keys, "left")


def compute_current_risk_levels(
    signals: DataFrame, watchlist: DataFrame, lookback_seconds: int = 1_800
) -> DataFrame:
    """Return each watchlist symbol's highest severity in the lookback period, or NO_DATA if it has no signals there.

    The period ends at the latest signal across all symbols.
    """
    cutoff_time = signals.agg(
        add_seconds(F.max("computed_at"), -lookback_seconds)
    ).scalar()
    recent_signals = deduplicate_records(
        signals.filter(F.col("computed_at") > cutoff_time),
        *("symbol", "price_zscore", "is_anomalous", "severity", "computed_at"),
    )
    max_severity = (
        F.when(F.bool_or(F.col("severity") == "CRITICAL"), "CRITICAL")
        .when(F.bool_or(F.col("severity") == "HIGH"), "HIGH")
        .otherwise("NORMAL")
    )
    risk_levels = recent_signals.groupBy(F.upper("symbol").alias("symbol")).agg(
        F.count("*").alias("signals"),
        F.count_if("is_anomalous").alias("anomalies"),
        F.max(F.when(is_finite("price_zscore"), F.abs("price_zscore"))).alias(
            "peak_zscore"
        ),
        F.max(F.when(F.col("is_anomalous"), F.col("computed_at"))).alias(
            "last_anomaly_at"
        ),
        max_severity.alias("risk_level"),
    )
    no_data_defaults = {"signals": 0, "anomalies": 0, "risk_level": "NO_DATA"}
    return (
        watchlist.select("symbol")
        .join(risk_levels, "symbol", "left")
        .fillna(no_data_defaults)
    )


def compute_hourly_activity(archive: DataFrame, baseline_days: int = 7) -> DataFrame:
    """Compare each symbol's hourly notional with its mean for the same hour over the previous `baseline_days` days.

    Hours without trades count as 0. Days before the symbol's first trade are excluded from the baseline.
    """
    epoch_seconds = F.unix_seconds("hour_start")
    hourly_stats = (
        archive.groupBy(
            "symbol",
            window_start_from_ms("trade_time_ms", SECONDS_PER_HOUR).alias("hour_start"),
        )
        .agg(
            F.count("*").alias("trade_count"),
            _sum_money("notional_value").alias("notional"),
        )
        .withColumn("day", floor_div(epoch_seconds, SECONDS_PER_DAY))
    )
    days_since_first_trade = F.col("day") - F.min("day").over(
        Window.partitionBy("symbol")
    )
    same_hour_window = Window.partitionBy(
        "symbol", F.pmod(epoch_seconds, F.lit(SECONDS_PER_DAY))
    ).orderBy("day")
    trailing_notional = F.coalesce(
        F.sum("notional").over(same_hour_window.rangeBetween(-baseline_days, -1)),
        F.lit(0),
    )
    return (
        hourly_stats.withColumn(
            "baseline_days",
            F.least(days_since_first_trade, F.lit(baseline_days)).cast("int"),
        )
        .withColumn(
            "baseline_notional", safe_divide(trailing_notional, "baseline_days")
        )
        .withColumn(
            "activity_ratio",
            F.when(
                F.col("baseline_notional") > 0,
                safe_divide("notional", "baseline_notional"),
            ),
        )
        .drop("day")
    )


def build_daily_report(
    archive: DataFrame, signals: DataFrame, alerts: DataFrame, watchlist: DataFrame
) -> DataFrame:
    """Combine trade, stored anomaly and alert metrics for each symbol and UTC day present in any of those sources."""
    daily_aggregates = [
        archive.groupBy(
            "symbol", utc_date_from_ms("trade_time_ms").alias("report_date")
        ).agg(F.count("*").alias("trades"), F.sum("notional_value").alias("notional")),
        signals.groupBy("symbol", utc_date("window_start").alias("report_date")).agg(
            F.count_if("is_anomalous").alias("anomalies"),
            F.max(F.when(F.col("is_anomalous"), F.abs("price_zscore"))).alias(
                "peak_zscore"
            ),
        ),
        alerts.groupBy("symbol", utc_date("created_at").alias("report_date")).agg(
            F.count("*").alias("alerts"),
            F.count_if(F.col("severity") == "CRITICAL").alias("critical_alerts"),
            F.count_if("fintrac_reportable").alias("reportable_alerts"),
        ),
    ]

    def sum_or_zero(column_name: str) -> Column:
        return F.coalesce(F.sum(column_name), F.lit(0)).alias(column_name)

    return (
        reduce(
            partial(DataFrame.unionByName, allowMissingColumns=True), daily_aggregates
        )
        .join(watchlist, "symbol", "left")
        .groupBy(
            "symbol",
            "report_date",
            F.col("list_position").isNotNull().alias("on_watchlist"),
        )
        .agg(
            sum_or_zero("trades"),
            _sum_money("notional").alias("notional"),
            sum_or_zero("anomalies"),
            F.max("peak_zscore").alias("peak_zscore"),
            *map(sum_or_zero, ("alerts", "critical_alerts", "reportable_alerts")),
        )
    )


def _count_status(*statuses: str) -> Column:
    return F.count_if(F.col("status").isin(*statuses))


def _sum_money(column_name: str) -> Column:
    return F.coalesce(F.sum(column_name), F.lit(0)).cast(TOTAL_MONEY_TYPE)
