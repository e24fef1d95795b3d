"""Per-group operations: top-N selection, joins to group aggregates, and skew handling by group size."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, DecimalType, MapType, StructType

from tapewatch.functions.columns import ColumnOrName, any_of

# Session configs: the maximum rows of one group that a single task may sort, and the maximum broadcast size.
MAX_GROUP_ROWS_CONF = "spark.tapewatch.maxGroupRows"
MAX_BROADCAST_BYTES_CONF = "spark.tapewatch.maxBroadcastBytes"
_DEFAULT_LIMITS = {MAX_GROUP_ROWS_CONF: 100_000, MAX_BROADCAST_BYTES_CONF: 128 * 2**20}

_MAX_COLLECTED_GROUPS = 1_000
_MAX_FILTER_TERMS = 256

Transformation = Callable[[DataFrame], DataFrame]


def group_window(keys: Sequence[str]) -> WindowSpec:
    """Return a window partitioned by `keys`, finest key first, since sorting is only fast when leading keys differ."""
    return Window.partitionBy(*reversed(keys))


def top_n_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[ColumnOrName],
    limit: int,
    rank_col: str,
) -> DataFrame:
    """Return the first `limit` rows per key, sorted by `order_by`, with a 1-based row number in `rank_col`.

    For limits up to 1,000 Spark also applies the limit before the shuffle, so each task shuffles at most `limit`
    rows per key, regardless of group size.
    """
    row_number = F.row_number().over(group_window(keys).orderBy(*order_by))
    return df.withColumn(rank_col, row_number).filter(F.col(rank_col) <= limit)


def first_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[ColumnOrName]
) -> DataFrame:
    """Deduplicate on `keys`, keeping the first row according to `order_by`."""
    return top_n_per_key(df, keys, order_by, 1, "_rank").drop("_rank")


def join_group_summary(
    df: DataFrame, summary_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join each row to its group's row in `summary_df`, using null-safe equality on `keys`.

    Unless the summary is broadcast, adaptive query execution (AQE) splits skewed partitions. That requires the join
    to have its own shuffle on both sides. Joining on the keys alone would reuse the shuffle of the aggregation that
    produced the summary, so their hash is added as a join key to force a separate shuffle.
    """
    aliases = {key: f"_summary_{key}" for key in keys}
    join_conditions = [F.xxhash64(*keys) == F.xxhash64(*aliases.values())]
    join_conditions += [
        F.col(key).eqNullSafe(F.col(alias)) for key, alias in aliases.items()
    ]
    return df.join(summary_df.withColumnsRenamed(aliases), join_conditions, how).drop(
        *aliases.values()
    )


def broadcast_if_small(summary_df: DataFrame) -> DataFrame:
    """Eagerly estimate the size of a summary of numbers and strings, and add a broadcast hint if within the limit.

    The hint avoids shuffling the other side of the join, which Spark would otherwise start before it knows the
    summary's size. The estimate recomputes the aggregation, so use this only for summaries of a plain scan.
    """
    row_bytes = _estimate_fixed_width_bytes(summary_df.schema)
    string_bytes = (
        F.coalesce(F.octet_length(name), F.lit(0))
        for name, dtype in summary_df.dtypes
        if dtype == "string"
    )
    total_bytes = (
        summary_df.agg(F.sum(sum(string_bytes, F.lit(row_bytes)))).first()[0] or 0
    )
    return (
        F.broadcast(summary_df)
        if total_bytes <= _get_configured_limit(summary_df, MAX_BROADCAST_BYTES_CONF)
        else summary_df
    )


def build_pushdown_filter(df: DataFrame, keys: Sequence[str]) -> Column:
    """Build a pushdown predicate that matches every key in `df` that contains no nulls. Evaluates `df` eagerly.

    The predicate bounds the last key column for each distinct value of the first. If there are too many distinct
    values, it falls back to the min/max range of the first key column.
    """
    first_key = F.col(keys[0])
    last_key = F.col(keys[-1])
    key_ranges = (
        df.dropna(subset=list(keys))
        .groupBy(first_key)
        .agg(F.min(last_key), F.max(last_key))
    )
    collected_ranges = key_ranges.limit(_MAX_FILTER_TERMS + 1).toArrow()
    if len(collected_ranges) > _MAX_FILTER_TERMS:
        return first_key.between(
            *df.agg(F.min(first_key), F.max(first_key))
            .toArrow()
            .to_pylist()[0]
            .values()
        )
    key_ranges = zip(*(column.to_pylist() for column in collected_ranges.columns))
    return any_of(
        last_key.between(lower, upper) & (first_key == value)
        for value, lower, upper in key_ranges
    )


def transform_by_group_size(
    df: DataFrame, keys: Sequence[str], small: Transformation, large: Transformation
) -> DataFrame:
    """Apply `small` to groups that fit in one task and `large` to the rest, and union the results.

    Group sizes are counted eagerly. If there are too many large groups to collect, `large` is applied to all rows,
    so it must handle groups of any size.
    """
    max_rows = _get_configured_limit(df, MAX_GROUP_ROWS_CONF)
    key_hash = F.xxhash64(*keys)
    large_groups = (
        df.groupBy(key_hash)
        .count()
        .filter(F.col("count") > max_rows)
        .limit(_MAX_COLLECTED_GROUPS + 1)
        .collect()
    )
    if not large_groups:
        return small(df)
    if len(large_groups) > _MAX_COLLECTED_GROUPS:
        return large(df)
    is_large = key_hash.isin([group_hash for group_hash, _ in large_groups])
    return small(df.filter(~is_large)).unionByName(large(df.filter(is_large)))


def _get_configured_limit(df: DataFrame, conf_key: str) -> int:
    return int(df.sparkSession.conf.get(conf_key, str(_DEFAULT_LIMITS[conf_key])))


def _estimate_fixed_width_bytes(data_type: DataType) -> int:
    if isinstance(data_type, StructType):
        return 16 + sum(
            _estimate_fixed_width_bytes(field.dataType) for field in data_type
        )
    if isinstance(data_type, (ArrayType, MapType)):
        raise TypeError(f"cannot measure a column of type {data_type.simpleString()}")
    return 24 if isinstance(data_type, DecimalType) else 8
