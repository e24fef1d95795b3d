"""Connected components by iterative graph contraction.

Each iteration range-partitions the edges and contracts them within each task, in chunks of about `piece_edges`
edges. Only nodes that appear in multiple chunks produce edges for the next iteration. Roots are randomized in
each iteration, so that no node ID ordering causes slow convergence on long chains. A component is never
collected into a single task.
"""

from collections.abc import Iterator
from functools import partial
from itertools import count

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tapewatch.functions.statistics import has_multiple_values
from tapewatch.primitives.groups import broadcast_if_small
from tapewatch.primitives.tasks import runs_in_tasks
from tapewatch.sources.scratch import materialize

_NODE_KEY = ["node", "scope"]


def connected_components(edges: DataFrame, piece_edges: int = 1_000_000) -> DataFrame:
    """Label each node of `edges(scope string, left bigint, right bigint)` with its connected component.

    All input columns must be non-null. Node IDs are local to their scope. The result has `scope`, `node` and
    `component`, which is the ID of an arbitrary node in the same component.
    """
    labels_by_level = []
    for seed in count():
        contract = partial(_contract_edge_chunks, piece_edges=piece_edges, seed=seed)
        node_roots = materialize(
            edges.repartitionByRange("scope", "left", "right").mapInPandas(
                contract, "scope string, node bigint, root bigint"
            )
        )
        root_aggs = [
            F.min("root").alias("component"),
            has_multiple_values("root").alias("is_shared"),
        ]
        labels = materialize(node_roots.groupBy(*_NODE_KEY).agg(*root_aggs))
        labels_by_level.append(labels.drop("is_shared"))
        boundary_nodes = labels.where("is_shared")
        if boundary_nodes.isEmpty():
            break
        edges = (
            node_roots.join(broadcast_if_small(boundary_nodes), _NODE_KEY)
            .where(F.col("root") != F.col("component"))
            .select(
                "scope", F.col("component").alias("left"), F.col("root").alias("right")
            )
            .distinct()
        )

    labels = labels_by_level.pop()
    for level_labels in reversed(labels_by_level):
        component_mapping = labels.select(
            "scope",
            F.col("node").alias("component"),
            F.col("component").alias("merged"),
        )
        labels = level_labels.join(
            broadcast_if_small(component_mapping), ["component", "scope"], "left"
        ).select(*_NODE_KEY, F.coalesce("merged", "component").alias("component"))
    return labels


@runs_in_tasks
def _contract_edge_chunks(
    batches: Iterator[pd.DataFrame], piece_edges: int, seed: int
) -> Iterator[pd.DataFrame]:
    rng = np.random.default_rng(seed)
    chunk, edge_count = [], 0
    for batch in batches:
        chunk.append(batch)
        edge_count += len(batch)
        if edge_count >= piece_edges:
            yield _contract_edges(pd.concat(chunk), rng)
            chunk, edge_count = [], 0
    if edge_count:
        yield _contract_edges(pd.concat(chunk), rng)


def _contract_edges(edges: pd.DataFrame, rng: np.random.Generator) -> pd.DataFrame:
    """Map each node in a chunk to a randomly chosen root of its component within that chunk."""
    scope_codes, scopes = pd.factorize(edges["scope"])
    id_codes, unique_ids = pd.factorize(np.concatenate([edges["left"], edges["right"]]))
    endpoints, node_keys = pd.factorize(
        np.tile(scope_codes, 2) * len(unique_ids) + id_codes
    )
    permutation = rng.permutation(len(node_keys))
    node_keys = node_keys[np.argsort(permutation)]
    left, right = np.split(permutation[endpoints], 2)

    parent = np.arange(len(node_keys))
    while (roots_differ := parent[left] != parent[right]).any():
        left = parent[left[roots_differ]]
        right = parent[right[roots_differ]]
        np.minimum.at(parent, np.maximum(left, right), np.minimum(left, right))
        while ((grandparent := parent[parent]) != parent).any():
            parent = grandparent

    node_ids = unique_ids[node_keys % len(unique_ids)]
    return pd.DataFrame(
        {
            "scope": scopes[node_keys // len(unique_ids)],
            "node": node_ids,
            "root": node_ids[parent],
        }
    )
