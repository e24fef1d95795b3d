"""Aggregates and anomaly scores for trades."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tapewatch.functions.columns import ColumnOrName, as_column
from tapewatch.functions.numbers import as_double
from tapewatch.settings import ScoringRule

# Prices move in ticks, so a z-score can equal a threshold exactly: one tick up and one down among 17 equal
# prices scores 3. Floating-point error depends on summation order and must not affect the classification.
_ROUNDING_TOLERANCE = 1e-9

# Squaring overflows a double from about 1e154. At that magnitude, values below 1e100 are negligible.
_HUGE = 1e140
_NEGLIGIBLE = 1e100
_SHRINK = 2.0**-600


def turnover() -> Column:
    """Return a trade's price times quantity, as a double."""
    return as_double("price") * as_double("quantity")


def vwap() -> Column:
    """Aggregate function: return the volume-weighted average price, or null if there is no volume."""
    return F.try_divide(F.sum(turnover()), F.sum(as_double("quantity")))


def has_multiple_values(value: ColumnOrName) -> Column:
    """Aggregate function: check whether the group has at least two distinct values."""
    return F.max(value) > F.min(value)


def sample_stddev(value: ColumnOrName) -> Column:
    """Aggregate function: return the sample standard deviation (null for one value, exactly 0 for equal values).

    Merging partial aggregates can give equal values a tiny nonzero deviation, and dividing by it would turn
    rounding noise into z-scores. Groups with an extreme value are scaled down first; otherwise that outlier
    would overflow the standard deviation and go undetected.
    """
    value = as_double(value)
    scaled_value = F.when(F.abs(value) < _NEGLIGIBLE, 0.0).otherwise(value * _SHRINK)
    needs_scaling = (F.max(value) > _HUGE) | (F.min(value) < -_HUGE)
    stddev = F.when(needs_scaling, F.stddev_samp(scaled_value) / _SHRINK).otherwise(
        F.stddev_samp(value)
    )
    return stddev * has_multiple_values(value).cast("double")


def zscore(value: ColumnOrName, mean: ColumnOrName, stddev: ColumnOrName) -> Column:
    """Return the z-score, or 0 if the standard deviation is 0, is null or has overflowed."""
    stddev = as_column(stddev)
    score = F.nanvl((as_double(value) - as_column(mean)) / stddev, F.lit(0.0))
    return F.when(stddev > 0, score).otherwise(0.0)


def exceeds_threshold(score: ColumnOrName, threshold: float | Column) -> Column:
    """Check whether a score's absolute value is strictly above the threshold."""
    return F.abs(score) > threshold + _ROUNDING_TOLERANCE


def severity(score: ColumnOrName, rule: ScoringRule) -> Column:
    """Classify a score as CRITICAL, HIGH or NORMAL. A null score is NORMAL."""
    return (
        F.when(exceeds_threshold(score, rule.critical_threshold), "CRITICAL")
        .when(exceeds_threshold(score, rule.alert_threshold), "HIGH")
        .otherwise("NORMAL")
    )
