"""Estimate the price impact of order imbalance per symbol, to identify markets whose prices are easy to move."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tapewatch.functions.numbers import BASIS_POINTS, safe_divide
from tapewatch.operators.trades import order_imbalance, summarize_windows
from tapewatch.settings import WINDOW_SECONDS

# Mathematically equal ratios can differ by floating-point error, and the regression must not fit that noise.
_ROUNDING_TOLERANCE = 1e-11


def fit_price_impact(
    trades: DataFrame, min_windows: int = 5, window_seconds: int = WINDOW_SECONDS
) -> DataFrame:
    """Fit a per-symbol OLS regression of each window's log return, in basis points, on its order imbalance."""
    x, y = F.col("imbalance"), F.col("move")

    def variance_or_null(column: Column) -> Column:
        return F.when(
            F.max(column) - F.min(column) > _ROUNDING_TOLERANCE, F.var_pop(column)
        )

    slope = F.covar_pop(x, y) / variance_or_null(x)
    return (
        summarize_windows(trades, window_seconds)
        .filter(F.col("trade_count") > 1)
        .withColumns(
            {
                "imbalance": order_imbalance(),
                "move": BASIS_POINTS * F.log(safe_divide("close_price", "open_price")),
            }
        )
        .groupBy("symbol")
        .agg(
            F.count("*").alias("windows"),
            slope.alias("slope"),
            (F.avg(y) - slope * F.avg(x)).alias("intercept"),
            (slope * F.covar_pop(x, y) / variance_or_null(y)).alias("r_squared"),
        )
        .filter(F.col("windows") >= min_windows)
    )
