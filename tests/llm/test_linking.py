from collections import Counter
from random import Random

from pyspark.sql import functions as F

from tapewatch.llm.linking import connected_components, link_buckets, stray_meetings
from tests.llm.corpus import brute_force_components
from tests.tables import values


def test_connected_components_of_paths_stars_and_cycles(spark):
    path = Random(1).sample(range(1_000), 60)
    edges = [
        *zip(path, path[1:]),
        *((2_000, leaf) for leaf in range(1_900, 2_100)),
        (-1, -2),
        (-2, -3),
        (-3, -1),
    ]
    edges += [(node, node + 1) for node in range(3_000, 3_030)]
    expected = brute_force_components({node for edge in edges for node in edge}, edges)
    components_df = connected_components(
        spark.createDataFrame(edges * 2, "left long, right long")
    )
    assert values(components_df, "node", "component") == sorted(
        pair for pair in expected.items() if pair[0] != pair[1]
    )


def test_links_large_cluster_without_all_pairs_comparison(spark):
    # Node 0 is the leader of bucket 1 but matches nothing. Bucket 2 holds the whole cluster without node 0.
    nodes_df = spark.range(5_000).select(
        F.col("id").alias("node"), F.col("id").alias("unit")
    )
    entries_df = nodes_df.withColumn("bucket", F.lit(1)).union(
        nodes_df.filter("node > 0").withColumn("bucket", F.lit(2))
    )
    pair_counts = []

    def verify(pairs_df):
        pair_counts.append(pairs_df.count())
        return pairs_df.filter("left > 0 AND right > 0")

    components_df = link_buckets(
        entries_df, {"first": F.min("node")}, lambda left, right: F.lit(True), verify
    )
    assert values(components_df.groupBy("component").count(), "component", "count") == [
        (1, 4_998)
    ]
    assert sum(pair_counts) < 3 * 5_000


def test_hot_bucket_spans_partitions_and_pairs_each_unmatched_unit_with_every_unit_once(
    spark,
):
    unit_struct = F.struct(
        F.col("id").alias("unit"), (F.col("id") % 3 == 0).alias("is_stray")
    ).alias("own")
    unresolved_df = spark.range(303).select(
        (F.col("id") >= 300).cast("long").alias("bucket"), unit_struct
    )
    pairs_df = stray_meetings(unresolved_df, tile_units=16).select(
        "own.unit", "other.unit", F.spark_partition_id()
    )
    pairs = values(pairs_df.toDF("stray", "unit", "task"), "stray", "unit", "task")
    buckets = range(300), range(300, 303)
    assert [row[:2] for row in pairs] == [
        (unmatched, unit)
        for units in buckets
        for unmatched in units[::3]
        for unit in units
    ]
    assert (
        max(Counter(partition_id for *_, partition_id in pairs).values())
        < len(pairs) / 2
    )


def test_finds_edges_between_unmatched_nodes_across_tiles(spark):
    # No node matches the bucket leader, so every edge comes from comparing the unmatched nodes.
    entries_df = spark.range(41).select(
        F.col("id").alias("node"), F.lit(1).alias("bucket")
    )

    def verify(pairs_df):
        return pairs_df.filter("least(left, right) > 0 AND abs(left - right) = 20")

    components_df = link_buckets(
        entries_df,
        {"first": F.col("node")},
        lambda left, right: F.lit(True),
        verify,
        tile_units=4,
    )
    assert values(components_df, "node", "component") == [
        (node, node - 20) for node in range(21, 41)
    ]


def test_single_bucket_smaller_than_a_tile_spans_partitions(spark):
    unit_struct = F.struct(
        F.col("id").alias("unit"), (F.col("id") > 0).alias("is_stray")
    ).alias("own")
    pairs_df = stray_meetings(
        spark.range(400).select(F.lit(1).alias("bucket"), unit_struct), tile_units=2_048
    )
    partition_sizes = values(pairs_df.groupBy(F.spark_partition_id()).count(), "count")
    assert (
        sum(partition_sizes) == 399 * 400
        and max(partition_sizes) < sum(partition_sizes) / 2
    )
