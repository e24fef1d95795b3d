"""Compute the daily size and age of the backlog of undecided alerts."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tapewatch.functions.times import utc_date

DECIDED_STATUSES = ("ESCALATED", "STR_FILED", "CLOSED")

_AGE_THRESHOLD_DAYS = {"over_7_days": 7, "over_30_days": 30}
_DAILY_FLOW_COLUMNS = ("raised", "decided")
_RUNNING_TOTAL_COLUMNS = ("backlog", "reportable", *_AGE_THRESHOLD_DAYS)


def compute_backlog_aging(alerts: DataFrame) -> DataFrame:
    """Return raised, decided and backlog counts per severity for each UTC day on which any alert was raised or decided.

    To avoid exploding alerts into one row per pending day, each alert contributes a positive delta on the day it
    starts counting towards a metric and a negative delta on its decision day. Running sums by date give the totals.
    """
    raised_on = F.col("raised_on")
    decided_on = F.col("decided_on")
    alert_count = F.col("alerts")
    decision_date = F.when(
        F.col("status").isin(*DECIDED_STATUSES),
        utc_date(F.greatest("created_at", "reviewed_at")),
    )
    cohorts = alerts.groupBy(
        "severity",
        utc_date("created_at").alias("raised_on"),
        decision_date.alias("decided_on"),
    ).agg(
        F.count("*").alias("alerts"),
        F.count_if("fintrac_reportable").alias("reportable"),
        F.min("created_at").alias("oldest"),
    )

    def build_delta(
        report_date: Column, oldest: Column | None = None, **amounts: Column
    ) -> Column:
        metrics = (
            F.lit(amounts.get(name, 0)).cast("bigint").alias(name)
            for name in (*_DAILY_FLOW_COLUMNS, *_RUNNING_TOTAL_COLUMNS)
        )
        return F.struct(
            report_date.alias("report_date"),
            F.lit(oldest).cast("timestamp").alias("oldest"),
            *metrics,
        )

    # Undecided alerts get their negative delta on a null date, which sorts after all other dates.
    deltas = [
        build_delta(
            raised_on,
            raised=alert_count,
            backlog=alert_count,
            reportable=F.col("reportable"),
        ),
        build_delta(
            decided_on,
            F.col("oldest"),
            decided=alert_count,
            backlog=-alert_count,
            reportable=-F.col("reportable"),
        ),
    ]
    for name, days in _AGE_THRESHOLD_DAYS.items():
        aged_on = F.date_add(raised_on, days + 1)
        aged_count = F.when(decided_on <= aged_on, 0).otherwise(alert_count)
        deltas += [
            build_delta(aged_on, **{name: aged_count}),
            build_delta(decided_on, **{name: -aged_count}),
        ]

    report_dates = cohorts.agg(
        F.array_union(F.collect_set(raised_on), F.collect_set(decided_on))
    ).scalar()
    date_spine = cohorts.select("severity").distinct().withColumn("days", report_dates)
    date_spine = date_spine.select(
        "severity",
        F.explode("days").alias("report_date"),
        F.lit(True).alias("is_reported"),
    )
    days = (
        cohorts.select("severity", F.inline(F.array(*deltas)))
        .unionByName(date_spine, allowMissingColumns=True)
        .groupBy("severity", "report_date")
        .agg(
            F.max("is_reported").alias("is_reported"),
            F.min("oldest").alias("oldest"),
            *(
                F.zeroifnull(F.sum(name)).alias(name)
                for name in (*_DAILY_FLOW_COLUMNS, *_RUNNING_TOTAL_COLUMNS)
            ),
        )
    )
    cumulative_window = Window.partitionBy("severity").orderBy(
        F.asc_nulls_last("report_date")
    )
    later_dates_window = cumulative_window.orderBy(
        F.desc_nulls_first("report_date")
    ).rowsBetween(Window.unboundedPreceding, -1)
    return (
        days.withColumns(
            {
                name: F.sum(name).over(cumulative_window)
                for name in _RUNNING_TOTAL_COLUMNS
            }
        )
        .withColumn(
            "oldest_created_at",
            F.when(F.col("backlog") > 0, F.min("oldest").over(later_dates_window)),
        )
        .filter("is_reported")
        .select(
            "report_date",
            "severity",
            *_DAILY_FLOW_COLUMNS,
            *_RUNNING_TOTAL_COLUMNS,
            "oldest_created_at",
        )
    )
