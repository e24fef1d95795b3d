"""As-of joins, lags and trailing-window aggregates that avoid a range join.

The trailing operators split time into buckets as long as the window. Each window is then a suffix of one bucket plus
a prefix of the next, and both parts are running aggregates. The cost is linear in the number of rows.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tapewatch.functions.times import floor_div
from tapewatch.primitives.groups import broadcast_if_small
from tapewatch.primitives.measures import Measure, max_measure
from tapewatch.primitives.ordered import with_running_aggregates
from tapewatch.sources.scratch import materialize


def as_of_join(
    probes_df: DataFrame,
    events_df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    state_col: str,
) -> DataFrame:
    """Add to each probe row the `state_col` of its key's latest event at or before `time_col`, or null if none exists.

    `state_col` is a struct column of `events_df` whose leading fields are the event time and any tie-breakers.
    """
    states_df = events_df.groupBy(time_col, *keys).agg(
        F.max(state_col).alias(state_col)
    )
    timeline_df = probes_df.withColumn("_is_probe", F.lit(True)).unionByName(
        states_df, allowMissingColumns=True
    )
    # Events have a null probe flag, so they sort before probes with the same timestamp.
    order_by = [time_col, "_is_probe", *probes_df.drop(*keys, time_col).columns]
    return (
        with_running_aggregates(
            timeline_df, keys, order_by, {state_col: max_measure(state_col)}
        )
        .filter("_is_probe")
        .drop("_is_probe")
    )


def prune_events_by_probe_range(
    events_df: DataFrame,
    probes_df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    window_size: int,
) -> DataFrame:
    """Drop events in time buckets that no probe's trailing window overlaps. This saves work when probes are sparse.

    The set of probed buckets may be broadcast to every task, so it is packed into pages, each a hash plus a bitmap
    of 64 buckets. Hash collisions only retain extra events.
    """

    def hash_page(bucket: Column) -> Column:
        return F.xxhash64(*keys, F.shiftright(bucket, 6))

    def build_bitmask(bucket: Column) -> Column:
        return F.call_function(
            "shiftleft", F.lit(1).cast("long"), bucket.bitwiseAND(63).cast("int")
        )

    row_bucket = floor_div(time_col, window_size)
    probed_bucket = F.col("_slot")
    buckets_df = probes_df.select(
        *keys, F.explode(F.array(row_bucket - 1, row_bucket)).alias("_slot")
    )
    bitmaps_df = materialize(
        buckets_df.groupBy(hash_page(probed_bucket).alias("_page")).agg(
            F.bit_or(build_bitmask(probed_bucket)).alias("_slots")
        )
    )
    is_probed = (hash_page(row_bucket) == F.col("_page")) & (
        build_bitmask(row_bucket).bitwiseAND(F.col("_slots")) != 0
    )
    return events_df.join(broadcast_if_small(bitmaps_df), is_probed, "left_semi")


def with_previous_row(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], bucket_size: int
) -> DataFrame:
    """Add `previous`, a struct of the `order_by` columns from the key's preceding row, or null for its first row.

    The first `order_by` column must be an integer and is bucketed by `bucket_size`. Rows are sorted only within their
    bucket, and only the last row of each bucket is sorted across the whole key.
    """
    bucketed_df = df.withColumn("_slot", floor_div(order_by[0], bucket_size))
    sort_key = F.struct(*order_by)
    bucket_ends_df = materialize(
        bucketed_df.groupBy("_slot", *keys).agg(F.max(sort_key).alias("_edge"))
    )
    boundaries_df = with_running_aggregates(
        bucket_ends_df, keys, ["_slot"], {"_edge": max_measure("_edge")}
    )
    # Boundary rows have null sort columns, so they sort first in their bucket.
    previous_sort_key = F.lag(
        F.when(F.col(order_by[0]).isNull(), F.col("_edge")).otherwise(sort_key)
    )
    return (
        bucketed_df.unionByName(boundaries_df, allowMissingColumns=True)
        .withColumn(
            "previous",
            previous_sort_key.over(
                Window.partitionBy("_slot", *keys).orderBy(*order_by)
            ),
        )
        .filter(F.col(order_by[0]).isNotNull())
        .drop("_slot", "_edge")
    )


def with_trailing_aggregates(
    ticks_df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    window_size: int,
    measures: Mapping[str, Measure],
) -> DataFrame:
    """Add a column per measure, aggregated over the key's ticks in the trailing window (time - window_size, time].

    `ticks_df` must have one row per key and integer time, so no window partition exceeds 2 * `window_size` rows.
    """
    is_carryover = F.col("_carried")
    exploded_df = ticks_df.select(
        "*", F.explode(F.array(F.lit(False), F.lit(True))).alias("_carried")
    ).withColumns(
        {
            "_slot": floor_div(time_col, window_size) + is_carryover.cast("int"),
            "_offset": F.pmod(time_col, F.lit(window_size)),
        }
    )
    bucket_window = Window.partitionBy(*keys, "_slot")
    prefix_frame = bucket_window.orderBy("_offset").rangeBetween(
        Window.unboundedPreceding, 0
    )
    suffix_frame = bucket_window.orderBy(F.desc("_offset")).rangeBetween(
        Window.unboundedPreceding, -1
    )
    aggregates = {
        name: measure.merge(
            measure.aggregate(F.when(~is_carryover, measure.value)).over(prefix_frame),
            measure.aggregate(F.when(is_carryover, measure.value)).over(suffix_frame),
        )
        for name, measure in measures.items()
    }
    return (
        exploded_df.withColumns(aggregates)
        .filter(~is_carryover)
        .drop("_carried", "_slot", "_offset")
    )


def compute_trailing_top_n(
    probes_df: DataFrame,
    events_df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    window_size: int,
    value_col: str,
    limit: int,
) -> DataFrame:
    """For each probe, return the `limit` largest event values in (time - window_size, time] as the array `top`.

    `probes_df` must have one row per key and integer time, and `events_df` at most `limit`.
    """
    window_bounds = F.array(
        F.struct(F.col(time_col).alias(time_col), F.lit("end").alias("_marks")),
        F.struct(
            (F.col(time_col) - window_size).alias(time_col),
            F.lit("start").alias("_marks"),
        ),
    )
    markers_df = probes_df.select(
        *keys, F.col(time_col).alias("_probe"), F.inline(window_bounds)
    )
    timeline_df = events_df.select(*keys, time_col, value_col).unionByName(
        markers_df, allowMissingColumns=True
    )
    timeline_df = timeline_df.withColumn("_slot", floor_div(time_col, window_size))

    # Events have a null `_marks`, so they sort before markers with the same timestamp.
    order_by = [time_col, "_marks", value_col]
    bucket_window = Window.partitionBy(*keys, "_slot")
    timeline_df = _with_running_top_n(
        timeline_df, value_col, limit, bucket_window.orderBy(*order_by), "_until"
    )
    timeline_df = _with_running_top_n(
        timeline_df,
        value_col,
        limit,
        bucket_window.orderBy(*map(F.desc, order_by)),
        "_after",
    )
    partial_top_n = F.when(F.col("_marks") == "end", F.col("_until")).otherwise(
        F.col("_after")
    )
    candidates = F.array_compact(F.flatten(F.collect_list(partial_top_n)))
    return (
        timeline_df.filter(F.col("_marks").isNotNull())
        .groupBy(*keys, F.col("_probe").alias(time_col))
        .agg(F.slice(F.sort_array(candidates, asc=False), 1, limit).alias("top"))
    )


def _with_running_top_n(
    df: DataFrame, value_col: str, limit: int, window: WindowSpec, output_col: str
) -> DataFrame:
    """Add the `limit` largest values of the preceding rows as an array, padded with nulls.

    As in insertion sort, each value is compared with the current value at a rank, and the smaller of the two moves
    on to the next rank. Each rank is therefore the running maximum of the values passed down from the rank above.
    """
    preceding_frame = window.rowsBetween(Window.unboundedPreceding, -1)
    rank_cols = [f"_place_{rank}" for rank in range(limit)]
    df = df.withColumn("_challenger", F.col(value_col))
    for rank_col in rank_cols:
        df = df.withColumn(rank_col, F.max("_challenger").over(preceding_frame))
        df = df.withColumn(
            "_challenger", _min_nulls_first(F.col("_challenger"), F.col(rank_col))
        )
    return df.withColumn(output_col, F.array(*rank_cols)).drop(
        "_challenger", *rank_cols
    )


def _min_nulls_first(left: Column, right: Column) -> Column:
    return F.when(left < right, left).when(left.isNotNull(), right)
