"""Cluster similar items into connected components using only DataFrame operations, without an all-pairs comparison."""

import math
from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tapewatch.llm.staging import fits_broadcast, broadcast_if_small, stage

_STEPS_PER_ROUND = 3

# Tiles are sized so each task gets several, with a minimum size that justifies the cost of replicating their units.
_TILES_PER_TASK, _MIN_TILE_UNITS = 4, 32


def link_buckets(
    entries: DataFrame,
    bounds: Mapping[str, Column],
    candidate_filter: Callable[[Column, Column], Column],
    verify: Callable[[DataFrame], DataFrame],
    known_links: DataFrame | None = None,
    tile_units: int = 2**11,
) -> DataFrame:
    """Return the connected components of all verified links between nodes that share a bucket.

    The output has the same format as `connected_components`. `entries` is a staged table of `bucket`, `node` and, if
    sets of nodes are verified together, their `unit`. `bounds` are aggregates over a unit's entries in a bucket, or
    plain columns if every node is its own unit. `candidate_filter` takes the bounds of two units as structs and
    returns whether they could be linked. `verify` maps candidate unit pairs to the verified links between their
    nodes; its input and output both have the columns `left` and `right`.

    Each unit is first verified against its bucket's representative, the unit with the lowest bounds, which connects
    a cluster of any size in linear time. Then only the outliers (`is_stray`), the nodes outside the largest component
    of their bucket, are compared with the rest of the bucket, in tiles of up to `tile_units` per side. Pairs already
    in the same component are skipped because they cannot change the result.
    """
    bound_cols = [bound.alias(name) for name, bound in bounds.items()]
    own, other = F.col("own"), F.col("other")

    def verify_candidates(pairs: DataFrame) -> DataFrame:
        pairs = pairs.filter(
            (own["unit"] != other["unit"]) & candidate_filter(own, other)
        )
        return verify(
            pairs.select(
                own["unit"].alias("left"), other["unit"].alias("right")
            ).distinct()
        )

    has_units = "unit" in entries.columns
    if has_units:
        units = stage(entries.groupBy("bucket", "unit").agg(*bound_cols))
    else:
        units = entries.select("bucket", F.col("node").alias("unit"), *bound_cols)
    units = units.select("bucket", F.struct(*bounds, "unit").alias("own"))
    representatives = stage(units.groupBy("bucket").agg(F.min(own).alias("other")))
    links = verify_candidates(units.join(broadcast_if_small(representatives), "bucket"))
    components = connected_components(
        links if known_links is None else links.unionByName(known_links)
    )

    component_lookup = broadcast_if_small(components)
    unresolved = _filter_multi_component_buckets(entries, component_lookup)
    if has_units:
        unit_component = F.when(
            F.min("component") == F.max("component"), F.min("component")
        ).alias("component")
        unresolved = unresolved.groupBy("bucket", "unit", "is_stray").agg(
            *bound_cols, unit_component
        )
    else:
        unresolved = unresolved.select(
            "bucket", F.col("node").alias("unit"), "is_stray", *bound_cols, "component"
        )
    unresolved = stage(
        unresolved.select(
            "bucket", F.struct(*bounds, "unit", "is_stray", "component").alias("own")
        )
    )
    outlier_links = verify_candidates(
        stray_meetings(unresolved, tile_units)
        .filter(~other["is_stray"] | (own["unit"] < other["unit"]))
        .filter(F.coalesce(own["component"] != other["component"], F.lit(True)))
    )
    merges = connected_components(
        _relabel_nodes(outlier_links, component_lookup, "left", "right")
    )
    return stage(
        _relabel_nodes(components, broadcast_if_small(merges), "component").union(
            merges
        )
    )


def stray_meetings(unresolved: DataFrame, tile_units: int) -> DataFrame:
    """Pair each outlier in a staged table of `bucket` and `own(unit, is_stray)` with every `other` unit in its bucket.

    Each bucket is split into a grid of tiles, with outliers as rows and all units as columns, so every pair falls in
    exactly one tile. Adaptive query execution splits partitions by byte size, so it would leave a bucket that is
    small but expensive to compare in a single task.
    """
    axis_counts = {"rows": F.count_if("own.is_stray"), "columns": F.count("*")}
    counts = unresolved.groupBy("bucket").agg(
        *(count.alias(axis) for axis, count in axis_counts.items())
    )
    counts = stage(counts.filter(F.col("columns") > min(tile_units, _MIN_TILE_UNITS)))
    n_pairs = counts.agg(F.sum(F.col("rows") * F.col("columns"))).first()[0] or 0
    tile_keys = ["bucket", *axis_counts]
    n_tasks = int(unresolved.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    tile_size = min(
        tile_units,
        max(math.isqrt(n_pairs // (_TILES_PER_TASK * n_tasks)), _MIN_TILE_UNITS),
    )
    grids = counts.withColumns(
        {axis: F.ceil(F.col(axis) / tile_size) for axis in axis_counts}
    )
    large_buckets = broadcast_if_small(grids.filter(F.col("columns") > 1))
    with_grid = unresolved.join(large_buckets, "bucket", "left").fillna(
        1, list(axis_counts)
    )

    def assign_tiles(
        units: DataFrame, hash_axis: str, replicate_axis: str
    ) -> DataFrame:
        units = units.withColumn(
            hash_axis, F.pmod(F.xxhash64("own.unit"), F.col(hash_axis))
        )
        return units.withColumn(
            replicate_axis, F.explode(F.sequence(F.lit(0), F.col(replicate_axis) - 1))
        )

    outliers = assign_tiles(with_grid.filter("own.is_stray"), "rows", "columns")
    others = assign_tiles(with_grid, "columns", "rows").withColumnRenamed(
        "own", "other"
    )
    return (
        outliers.repartition(n_tasks, *tile_keys)
        .join(others.repartition(n_tasks, *tile_keys), tile_keys)
        .select("own", "other")
    )


def connected_components(links: DataFrame) -> DataFrame:
    """Return `node` and `component` for the nodes of `links(left, right)`, omitting the root of each component.

    A component is identified by its root, which is its smallest node. Nodes may be of any orderable type. In each
    iteration every node points to its smallest neighbour, pointer doubling resolves the root of the resulting tree,
    and edges between trees carry over to the next iteration. Every two iterations at least halve the number of trees
    in a component. Adjacency lists are never materialized.
    """
    edges = stage(_orient_edges(links))
    # No table below has more rows than `edges`, so a single size check covers them all.
    maybe_broadcast = F.broadcast if fits_broadcast(edges) else lambda df: df
    components = None
    while edges.count():
        roots = _compress_paths(
            stage(edges.groupBy("node").agg(F.min("component").alias("component"))),
            maybe_broadcast,
        )
        components = (
            stage(
                _relabel_nodes(components, maybe_broadcast(roots), "component").union(
                    roots
                )
            )
            if components
            else roots
        )
        edges = stage(
            _orient_edges(
                _relabel_nodes(
                    edges.toDF("left", "right"), maybe_broadcast(roots), "left", "right"
                )
            )
        )
    return components or edges


def _orient_edges(links: DataFrame) -> DataFrame:
    edges = links.select(
        F.greatest("left", "right").alias("node"),
        F.least("left", "right").alias("component"),
    )
    return edges.filter(F.col("node") != F.col("component"))


def _compress_paths(
    parents: DataFrame, maybe_broadcast: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Point every node of a forest at its root, stopping once the last step of a round changes no pointer."""
    while True:
        lookup = maybe_broadcast(parents)
        ancestors = _relabel_nodes(
            parents, lookup, *["component"] * (_STEPS_PER_ROUND - 1)
        )
        ancestors = stage(
            _relabel_nodes(
                ancestors.withColumn("before", F.col("component")), lookup, "component"
            )
        )
        parents = ancestors.drop("before")
        if not ancestors.filter(F.col("before") != F.col("component")).count():
            return parents


def _relabel_nodes(df: DataFrame, components: DataFrame, *columns: str) -> DataFrame:
    """Replace the nodes in the given columns with their component IDs."""
    for column in columns:
        joined = df.join(
            components.toDF("_node", "_component"),
            F.col(column) == F.col("_node"),
            "left",
        )
        df = joined.withColumn(column, F.coalesce("_component", column)).drop(
            "_node", "_component"
        )
    return df


def _filter_multi_component_buckets(
    entries: DataFrame, components: DataFrame
) -> DataFrame:
    """Return the entries of buckets that contain multiple components, adding `component` and `is_stray`."""
    labelled = _relabel_nodes(
        entries.withColumn("component", F.col("node")), components, "component"
    )
    largest = F.max(F.struct("count", "component"))["component"].alias("largest")
    buckets = (
        labelled.groupBy("bucket", "component")
        .count()
        .groupBy("bucket")
        .agg(largest, F.count("*").alias("parts"))
    )
    mixed_buckets = stage(buckets.filter(F.col("parts") > 1).drop("parts"))
    return labelled.join(broadcast_if_small(mixed_buckets), "bucket").withColumn(
        "is_stray", F.col("component") != F.col("largest")
    )
