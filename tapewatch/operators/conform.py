"""Validate rows against a table's column constraints, as a database would on insert, without failing the job."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tapewatch.functions.columns import any_of, first_matching_label
from tapewatch.functions.numbers import (
    exact_notional,
    is_finite,
    is_near_decimal_limit,
    overflows_decimal,
)
from tapewatch.functions.statistics import turnover
from tapewatch.functions.text import deterministic_id
from tapewatch.functions.times import from_epoch_ms
from tapewatch.operators.trades import TRADE_KEY
from tapewatch.schemas import AMOUNT_TYPE, MONEY_TYPE, RAW_TRADES, Layout


def with_reject_reason(
    df: DataFrame, layout: Layout, overflow_checks: Mapping[str, Column] | None = None
) -> DataFrame:
    """Fill missing columns with their defaults and add `reject_reason`, which is null for valid rows.

    The reason is the first of `null_value`, `too_long`, `not_finite` and `overflow` that applies. Derived columns
    skip the standard checks: `overflow_checks` supplies the overflow condition for each. Input values are not
    modified, so a rejected row can be stored as received.
    """
    overflow_checks = overflow_checks or {}
    input_types = dict(df.dtypes)
    missing_fields = (field for field in layout.fields if field.name not in input_types)
    filled = df.withColumns(
        {
            field.name: F.expr(field.default or "NULL").cast(field.type)
            for field in missing_fields
        }
    )

    checks_by_reason = {
        "null_value": [],
        "too_long": [],
        "not_finite": [],
        "overflow": list(overflow_checks.values()),
    }
    for field in layout.without(*overflow_checks).fields:
        value = F.col(field.name)
        if field.required:
            checks_by_reason["null_value"].append(value.isNull())
        if field.max_length:
            checks_by_reason["too_long"].append(F.length(value) > field.max_length)
        if input_types.get(field.name) == "double" and field.type.startswith("decimal"):
            checks_by_reason["not_finite"].append(~is_finite(value))
            checks_by_reason["overflow"].append(overflows_decimal(value, field.type))
        elif input_types.get(field.name, field.type) != field.type:
            checks_by_reason["overflow"].append(
                value.isNotNull() & value.try_cast(field.type).isNull()
            )
    reason = first_matching_label(
        {name: any_of(checks) for name, checks in checks_by_reason.items()}
    )
    return filled.withColumn("reject_reason", reason)


def accepted(validated: DataFrame, layout: Layout) -> DataFrame:
    """Return the valid rows, cast to the layout's types. Decimals are rounded half away from zero."""
    cast_columns = {
        field.name: F.col(field.name).try_cast(field.type) for field in layout.fields
    }
    return (
        validated.filter(F.col("reject_reason").isNull())
        .drop("reject_reason")
        .withColumns(cast_columns)
    )


def refused(validated: DataFrame) -> DataFrame:
    return validated.filter(F.col("reject_reason").isNotNull())


def validate_for_archive(trades: DataFrame, layout: Layout = RAW_TRADES) -> DataFrame:
    """Derive the id, notional and timestamp of landed trades, and validate them against the archive's constraints.

    The notional is recomputed from the rounded price and quantity so that the stored values are consistent.
    """
    derived_columns = {
        "id": deterministic_id(*TRADE_KEY),
        "notional_value": exact_notional(
            F.col("price").try_cast(AMOUNT_TYPE),
            F.col("quantity").try_cast(AMOUNT_TYPE),
        ),
        "trade_time_iso": from_epoch_ms("trade_time_ms"),
    }
    overflow_checks = {
        "notional_value": is_near_decimal_limit(turnover(), MONEY_TYPE)
        & F.col("notional_value").isNull(),
        "trade_time_iso": F.col("trade_time_iso").isNull(),
    }
    applicable_checks = {
        name: check for name, check in overflow_checks.items() if name in layout.columns
    }
    return with_reject_reason(
        trades.withColumns(derived_columns), layout, applicable_checks
    )
