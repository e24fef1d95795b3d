"""Pairwise correlation of one-minute returns between symbols.

A self-join on returns would emit every symbol pair for every minute. Instead, the returns matrix is partitioned
into blocks of one day by a few hundred symbols, and each task reduces two blocks to one row of moments
per pair. The daily moments are then merged.
"""

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tapewatch.functions.numbers import safe_divide
from tapewatch.functions.times import SECONDS_PER_DAY, SECONDS_PER_MINUTE, floor_div
from tapewatch.operators.trades import summarize_windows
from tapewatch.primitives.tasks import runs_in_tasks

_MOMENT_COLUMNS = (
    "mean_a",
    "mean_b",
    "squares_a",
    "squares_b",
    "products",
    "low_a",
    "high_a",
    "low_b",
    "high_b",
)
_MOMENT_SCHEMA = "symbol_a string, symbol_b string, minutes bigint, " + ", ".join(
    f"{m} double" for m in _MOMENT_COLUMNS
)


def compute_minute_returns(archive: DataFrame) -> DataFrame:
    """Compute the log return per symbol and minute, where both that minute and the previous one have a close price."""
    symbol_window = Window.partitionBy("symbol").orderBy("minute")
    is_consecutive = F.lag("minute").over(symbol_window) == F.col("minute") - 1
    log_return = F.log(
        safe_divide("close_price", F.lag("close_price").over(symbol_window))
    )
    return (
        summarize_windows(archive, SECONDS_PER_MINUTE)
        .withColumn(
            "minute", floor_div(F.unix_seconds("window_start"), SECONDS_PER_MINUTE)
        )
        .select(
            "symbol", "minute", F.when(is_consecutive, log_return).alias("log_return")
        )
        .dropna(subset="log_return")
    )


def compute_return_correlations(
    archive: DataFrame, min_shared_minutes: int = 5, block_symbols: int = 256
) -> DataFrame:
    """Compute the Pearson correlation of each symbol pair over the minutes in which both have a return.

    The correlation is null if either symbol's returns are constant over those minutes.
    """
    num_symbols = archive.agg(F.approx_count_distinct("symbol")).first()[0]
    num_bands = max(1, math.ceil(num_symbols / block_symbols))
    moments = (
        compute_minute_returns(archive)
        .withColumn("band", F.pmod(F.xxhash64("symbol"), F.lit(num_bands)))
        .withColumn("other_band", F.explode(F.sequence(F.lit(0), F.lit(num_bands - 1))))
        .groupBy(
            floor_div("minute", SECONDS_PER_DAY // SECONDS_PER_MINUTE).alias("day"),
            F.least("band", "other_band").alias("low_band"),
            F.greatest("band", "other_band").alias("high_band"),
        )
        .applyInPandas(_compute_pair_moments, _MOMENT_SCHEMA)
    )

    pair_window = Window.partitionBy("symbol_a", "symbol_b")
    minutes = F.col("minutes")
    mean_offsets = {
        f"offset_{side}": F.col(f"mean_{side}")
        - F.sum(minutes * F.col(f"mean_{side}")).over(pair_window)
        / F.sum(minutes).over(pair_window)
        for side in "ab"
    }
    sum_squares_a, sum_squares_b = (
        F.sum(F.col(f"squares_{side}") + minutes * F.col(f"offset_{side}") ** 2)
        for side in "ab"
    )
    sum_products = F.sum(
        F.col("products") + minutes * F.col("offset_a") * F.col("offset_b")
    )
    both_have_variance = (F.max("high_a") > F.min("low_a")) & (
        F.max("high_b") > F.min("low_b")
    )
    correlation = F.when(
        both_have_variance,
        F.try_divide(sum_products, F.sqrt(sum_squares_a * sum_squares_b)),
    )
    return (
        moments.withColumns(mean_offsets)
        .groupBy("symbol_a", "symbol_b")
        .agg(F.sum(minutes).alias("shared_minutes"), correlation.alias("correlation"))
        .where(F.col("shared_minutes") >= min_shared_minutes)
    )


@runs_in_tasks
def _compute_pair_moments(key: tuple, returns: pd.DataFrame) -> pd.DataFrame:
    """Compute each pair's central moments over its shared minutes, for one day and two bands (symbol hash buckets)."""
    _, low_band, high_band = key
    col_indices, symbols = pd.factorize(returns["symbol"], sort=True)
    row_indices, minutes = pd.factorize(returns["minute"])
    matrix = np.full((len(minutes), len(symbols)), np.nan)
    matrix[row_indices, col_indices] = returns["log_return"]
    symbol_bands = np.empty(len(symbols), dtype=np.int64)
    symbol_bands[col_indices] = returns["band"]

    pair_chunks = [np.empty((0, 3 + len(_MOMENT_COLUMNS)))]
    for a in range(len(symbols)):
        observed_rows = matrix[~np.isnan(matrix[:, a])]
        is_candidate = (
            symbol_bands == low_band + high_band - symbol_bands[a]
        ) & ~np.isnan(observed_rows).all(axis=0)
        b_indices = a + 1 + np.flatnonzero(is_candidate[a + 1 :])
        y = observed_rows[:, b_indices]
        shared_mask = ~np.isnan(y)
        x = np.where(shared_mask, observed_rows[:, [a]], np.nan)
        count = shared_mask.sum(axis=0)
        mean_x = np.nansum(x, axis=0) / count
        mean_y = np.nansum(y, axis=0) / count
        dx, dy = np.where(shared_mask, x - mean_x, 0), np.where(
            shared_mask, y - mean_y, 0
        )
        sums = [product.sum(axis=0) for product in (dx * dx, dy * dy, dx * dy)]
        extrema = [
            ufunc.reduce(values, axis=0)
            for values in (x, y)
            for ufunc in (np.fmin, np.fmax)
        ]
        pair_chunks.append(
            np.column_stack(
                [
                    np.full(len(b_indices), a),
                    b_indices,
                    count,
                    mean_x,
                    mean_y,
                    *sums,
                    *extrema,
                ]
            )
        )

    pair_stats = np.concatenate(pair_chunks)
    index_a, index_b, count = pair_stats[:, :3].astype(np.int64).T
    moments = pd.DataFrame(pair_stats[:, 3:], columns=_MOMENT_COLUMNS)
    return moments.assign(
        symbol_a=symbols[index_a], symbol_b=symbols[index_b], minutes=count
    )
