"""Running totals, row numbers and quantiles over ordered groups of any size.

`Window.partitionBy(key).orderBy(...)` sorts all rows of a key in one task, and one symbol can be a third of a table.
A plain window is therefore used only for groups whose row count is small. Larger groups are range-partitioned on the
key and sort columns into evenly sized slices, and each slice is seeded with the subtotals of the preceding slices.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tapewatch.functions.columns import ColumnOrName
from tapewatch.primitives.groups import transform_by_group_size, group_window
from tapewatch.primitives.measures import Measure, sum_measure
from tapewatch.sources.scratch import materialize

Measures = Mapping[str, Measure]

_SLICE_COLUMN = "_slice"
_IS_DATA_ROW_COLUMN = "_is_row"
_GLOBAL_KEY_COLUMN = "_everything"


def with_running_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[ColumnOrName],
    before: Measures,
    overall: Measures | None = None,
) -> DataFrame:
    """Add a column per measure, aggregated over the key's preceding rows (`before`) or all its rows (`overall`).

    `order_by` should be unique within a key, since tied rows have no defined order and cannot be split across slices.
    """
    overall = overall or {}
    if not keys:
        keyed_df = df.withColumn(_GLOBAL_KEY_COLUMN, F.lit(0))
        return _with_sliced_running_aggregates(
            keyed_df, [_GLOBAL_KEY_COLUMN], order_by, before, overall
        ).drop(_GLOBAL_KEY_COLUMN)

    window = group_window(keys).orderBy(*order_by)
    return transform_by_group_size(
        df,
        keys,
        small=lambda small_df: _with_measure_values(
            small_df, before, overall
        ).withColumns(_build_window_aggregates(window, before, overall)),
        large=lambda large_df: _with_sliced_running_aggregates(
            large_df, keys, order_by, before, overall
        ),
    )


def with_row_number(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[ColumnOrName],
    output_col: str,
    size: str | None = None,
) -> DataFrame:
    """Add a 1-based row number per key as `output_col`, and the key's row count as the column `size` if given."""
    row_count = sum_measure(F.lit(1))
    counted_df = with_running_aggregates(
        df, keys, order_by, {output_col: row_count}, {size: row_count} if size else None
    )
    return counted_df.withColumn(output_col, F.coalesce(output_col, F.lit(0)) + 1)


def compute_exact_quantiles(
    df: DataFrame, keys: Sequence[str], value_col: str, quantiles: Mapping[str, float]
) -> DataFrame:
    """Return one row per key with non-null values and a column per quantile, interpolated at position q * (n - 1)."""
    percentile_exprs = [
        F.percentile(value_col, fraction).alias(name)
        for name, fraction in quantiles.items()
    ]
    return transform_by_group_size(
        df.filter(F.col(value_col).isNotNull()),
        keys,
        small=lambda small_df: small_df.groupBy(*keys).agg(*percentile_exprs),
        large=lambda large_df: compute_distributed_quantiles(
            large_df, keys, value_col, quantiles
        ),
    )


def compute_distributed_quantiles(
    df: DataFrame, keys: Sequence[str], value_col: str, quantiles: Mapping[str, float]
) -> DataFrame:
    """Variant of `compute_exact_quantiles` for groups that are known to be large and to have no null values."""
    value_counts_df = df.groupBy(*keys, value_col).agg(F.count("*").alias("_copies"))
    ranked_df = _with_sliced_running_aggregates(
        value_counts_df,
        keys,
        [value_col],
        {"_below": sum_measure("_copies")},
        {"_size": sum_measure("_copies")},
    )
    last_position = F.coalesce("_below", F.lit(0)) + F.col("_copies") - 1

    def interpolate_quantile(fraction: float) -> Column:
        position = (F.col("_size") - 1) * fraction
        lower = F.min(F.when(last_position >= F.floor(position), F.col(value_col)))
        upper = F.min(F.when(last_position >= F.ceil(position), F.col(value_col)))
        return lower + (upper - lower) * F.max(position % 1)

    return ranked_df.groupBy(*keys).agg(
        *(
            interpolate_quantile(fraction).alias(name)
            for name, fraction in quantiles.items()
        )
    )


def _with_sliced_running_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[ColumnOrName],
    before: Measures,
    overall: Measures,
) -> DataFrame:
    """Prepend a seed row with the key's cross-slice aggregates to each slice, then apply a window per slice."""
    # The slices are read twice and their range bounds are sampled, so materialize them to keep the bounds stable.
    sliced_df = materialize(
        df.repartitionByRange(*keys, *order_by).withColumn(
            _SLICE_COLUMN, F.spark_partition_id()
        )
    )
    sliced_df = _with_measure_values(sliced_df, before, overall)
    seed_df = (
        sliced_df.groupBy(*keys, _SLICE_COLUMN)
        .agg(
            *(
                measure.aggregate(name).alias(name)
                for name, measure in {**before, **overall}.items()
            )
        )
        .withColumns(
            _build_window_aggregates(
                Window.partitionBy(*keys).orderBy(_SLICE_COLUMN), before, overall
            )
        )
    )
    slice_window = Window.partitionBy(_SLICE_COLUMN, *keys).orderBy(
        _IS_DATA_ROW_COLUMN, *order_by
    )
    overall_from_seed = {
        name: F.first(name).over(
            slice_window.rowsBetween(Window.unboundedPreceding, -1)
        )
        for name in overall
    }
    return (
        sliced_df.withColumn(_IS_DATA_ROW_COLUMN, F.lit(True))
        .unionByName(
            seed_df.withColumn(_IS_DATA_ROW_COLUMN, F.lit(False)),
            allowMissingColumns=True,
        )
        .withColumns(
            {**_build_window_aggregates(slice_window, before, {}), **overall_from_seed}
        )
        .filter(_IS_DATA_ROW_COLUMN)
        .drop(_SLICE_COLUMN, _IS_DATA_ROW_COLUMN)
    )


def _with_measure_values(
    df: DataFrame, before: Measures, overall: Measures
) -> DataFrame:
    return df.withColumns(
        {name: measure.value for name, measure in {**before, **overall}.items()}
    )


def _build_window_aggregates(
    window: WindowSpec, before: Measures, overall: Measures
) -> dict[str, Column]:
    preceding_frame = window.rowsBetween(Window.unboundedPreceding, -1)
    full_frame = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return {
        **{
            name: measure.aggregate(name).over(preceding_frame)
            for name, measure in before.items()
        },
        **{
            name: measure.aggregate(name).over(full_frame)
            for name, measure in overall.items()
        },
    }
