"""Compare the primitives with brute-force reference results on random data skewed towards one hot key."""

from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tapewatch.primitives.chains import find_reachable_nodes
from tapewatch.primitives.components import connected_components
from tapewatch.primitives.groups import (
    MAX_BROADCAST_BYTES_CONF,
    MAX_GROUP_ROWS_CONF,
    broadcast_if_small,
    transform_by_group_size,
    join_group_summary,
    top_n_per_key,
)
from tapewatch.primitives.measures import max_measure, min_measure, sum_measure
from tapewatch.primitives.ordered import (
    with_running_aggregates,
    compute_exact_quantiles,
    with_row_number,
)
from tapewatch.primitives.timeline import (
    as_of_join,
    compute_trailing_top_n,
    with_trailing_aggregates,
    prune_events_by_probe_range,
)
from tapewatch.session import session_options
from tests.tables import get_physical_plan, values

_random = Random(7)
EVENTS = [
    (
        _random.choice(["hot"] * 6 + ["cold", None]),
        _random.randint(-40, 40),
        event_id,
        _random.choice([None, *range(9)]),
    )
    for event_id in range(240)
]


@pytest.fixture
def events(spark):
    return spark.createDataFrame(
        EVENTS, "key string, time bigint, id bigint, value bigint"
    )


@pytest.fixture(
    params=["1", "50", "1000"], ids=["all sliced", "hot key sliced", "none sliced"]
)
def any_group_limit(request, spark):
    with session_options(spark, {MAX_GROUP_ROWS_CONF: request.param}):
        yield


def test_running_aggregates(events, any_group_limit):
    expected = []
    for key, time, event_id, _ in EVENTS:
        group = [event for event in EVENTS if event[0] == key and event[3] is not None]
        preceding = [
            value
            for _, other_time, other_id, value in group
            if (-other_time, other_id) < (-time, event_id)
        ]
        expected.append(
            (
                event_id,
                sum(preceding) if preceding else None,
                min(preceding, default=None),
                sum(e[3] for e in group),
            )
        )

    result_df = with_running_aggregates(
        events,
        ["key"],
        [F.desc("time"), "id"],
        {"sum": sum_measure("value"), "min": min_measure("value")},
        {"all": sum_measure("value")},
    )
    assert values(result_df, "id", "sum", "min", "all") == expected


def test_row_number_without_partition_keys(events):
    sorted_events = sorted(EVENTS, key=lambda event: event[1:3])
    numbered_df = with_row_number(events, [], ["time", "id"], "position", size="size")
    assert values(numbered_df, "position", "id", "size") == [
        (position, event[2], len(EVENTS))
        for position, event in enumerate(sorted_events, start=1)
    ]


def test_exact_quantiles(events, any_group_limit):
    quantiles = {"lowest": 0.0, "median": 0.5, "p90": 0.9, "highest": 1.0}
    result_df = compute_exact_quantiles(
        events.withColumn("value", F.col("value") * F.col("time")),
        ["key"],
        "value",
        quantiles,
    )
    rows = values(result_df, "key", *quantiles)
    assert [key for key, *_ in rows] == ["cold", "hot", None]
    for key, *actual in rows:
        group = [
            value * time
            for event_key, time, _, value in EVENTS
            if event_key == key and value is not None
        ]
        assert actual == pytest.approx(np.quantile(group, list(quantiles.values())))


def test_as_of_join(spark, events, any_group_limit):
    probes = [
        (key, time) for key in ("hot", "cold", "unknown") for time in range(-45, 45, 3)
    ]
    states_df = events.withColumn("state", F.struct("time", "id"))
    result_df = as_of_join(
        spark.createDataFrame(probes, "key string, time bigint"),
        states_df,
        ["key"],
        "time",
        "state",
    )
    assert values(result_df, "key", "time", "state.id") == sorted(
        (
            key,
            time,
            max(
                (e[1:3] for e in EVENTS if e[0] == key and e[1] <= time),
                default=(None, None),
            )[1],
        )
        for key, time in probes
    )


def test_prune_events_keeps_probed_time_buckets_using_compact_broadcast(spark):
    def make_time_series(key, *range_args):
        return spark.range(*range_args).select(
            F.lit(key).cast("string").alias("key"), F.col("id").alias("time")
        )

    probes_df = make_time_series("hot", -3_000, 3_000, 6).union(
        make_time_series(None, 1)
    )
    events_df = (
        make_time_series("hot", -3_000, 2_998)
        .union(make_time_series("cold", 9))
        .union(make_time_series(None, 9))
    )
    with session_options(
        spark,
        {
            MAX_BROADCAST_BYTES_CONF: "2000",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        },
    ):
        pruned_df = prune_events_by_probe_range(
            events_df, probes_df, ["key"], "time", 2
        )
        assert "BroadcastHashJoin" in get_physical_plan(pruned_df)
    expected_hot_rows = [
        ("hot", time) for time in range(-3_000, 2_998) if time // 2 % 3 != 1
    ]
    assert values(pruned_df, "key", "time") == [
        *expected_hot_rows,
        (None, 0),
        (None, 1),
    ]


def get_events_in_window(key, time, window_size):
    return [
        event
        for event in EVENTS
        if event[0] == key and time - window_size < event[1] <= time
    ]


def test_trailing_aggregates(events):
    aggregated_df = events.groupBy("key", "time").agg(
        F.count("*").alias("events"), F.max("id").alias("id")
    )
    result_df = with_trailing_aggregates(
        aggregated_df,
        ["key"],
        "time",
        7,
        {"events": sum_measure("events"), "id": max_measure("id")},
    )
    rows = values(result_df, "key", "time", "events", "id")
    assert len(rows) == len({event[:2] for event in EVENTS})
    for key, time, count, max_id in rows:
        assert (count, max_id) == (
            len(get_events_in_window(key, time, 7)),
            max(e[2] for e in get_events_in_window(key, time, 7)),
        )


def test_trailing_top_n(spark, events):
    probes = [(key, time) for key in ("cold", "hot") for time in range(-45, 50)]
    result_df = compute_trailing_top_n(
        spark.createDataFrame(probes, "key string, time bigint"),
        events,
        ["key"],
        "time",
        7,
        "id",
        3,
    )
    assert values(result_df, "key", "time", "top") == [
        (
            key,
            time,
            sorted(
                (event[2] for event in get_events_in_window(key, time, 7)), reverse=True
            )[:3],
        )
        for key, time in probes
    ]


def test_find_reachable_nodes_traverses_long_chain(spark):
    nodes = [(node, node + 3 if node < 60 else None, node == 1) for node in range(63)]
    reachable_df = find_reachable_nodes(
        spark.createDataFrame(nodes, "node bigint, next bigint, is_start boolean")
    )
    assert values(reachable_df, "node") == list(range(1, 63, 3))


def test_connected_components_on_shuffled_path_star_and_self_loop(spark):
    path = Random(3).sample(range(-(2**62), 2**62, 2**40), 150)
    edges = [("a", left, right) for left, right in zip(path, path[1:])]
    edges += [("b", path[0], leaf) for leaf in range(60)] + [
        ("b", path[1], path[1]),
        ("b", path[2], path[3]),
    ] * 2
    with session_options(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "16"}):
        labels_df = connected_components(
            spark.createDataFrame(edges, "scope string, left long, right long"), 16
        )
    components_df = labels_df.groupBy("scope", "component").agg(
        F.sort_array(F.collect_list("node")).alias("nodes")
    )
    assert values(components_df, "scope", "nodes") == sorted(
        [
            ("a", sorted(path)),
            ("b", sorted([path[0], *range(60)])),
            ("b", [path[1]]),
            ("b", sorted(path[2:4])),
        ]
    )


def test_large_transform_is_applied_only_to_groups_over_row_limit(spark, events):
    with session_options(spark, {MAX_GROUP_ROWS_CONF: "50"}):
        routed_df = transform_by_group_size(
            events,
            ["key"],
            small=lambda df: df.withColumn("way", F.lit("small")),
            large=lambda df: df.withColumn("way", F.lit("large")),
        )
    assert set(values(routed_df, "key", "way")) == {
        ("hot", "large"),
        ("cold", "small"),
        (None, "small"),
    }


@pytest.mark.parametrize(
    ("limit", "join"), [("1000", "BroadcastHashJoin"), ("50", "SortMergeJoin")]
)
def test_summary_is_broadcast_only_within_size_limit(spark, events, limit, join):
    with session_options(
        spark,
        {MAX_BROADCAST_BYTES_CONF: limit, "spark.sql.autoBroadcastJoinThreshold": "-1"},
    ):
        joined_df = join_group_summary(
            events, broadcast_if_small(events.groupBy("key").count()), ["key"]
        )
        assert len(joined_df.collect()) == len(EVENTS)
    assert join in get_physical_plan(joined_df)


def test_top_n_per_key_applies_partial_limit_before_shuffle(events):
    assert "row_number(), 3, Partial" in get_physical_plan(
        top_n_per_key(events, ["key"], ["id"], 3, "rank")
    )


def test_skew_join_splits_hot_key_when_summary_is_not_broadcast(spark):
    skewed_df = spark.range(0, 60_000, numPartitions=8).select(
        "id", F.greatest("id", F.lit(50_000)).alias("key")
    )
    skew_join_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    }
    with session_options(spark, skew_join_conf):
        joined_df = join_group_summary(
            skewed_df, skewed_df.groupBy("key").count(), ["key"]
        ).agg(F.sum("count"), F.sum("id"))
        assert joined_df.collect() == [(50_001**2 + 9_999, sum(range(60_000)))]
    assert "skew=true" in get_physical_plan(joined_df)
