"""Represent a group of token sets as one column of the token-group matrix: their union and a membership bitmap."""

from dataclasses import dataclass

import numpy as np

from tapewatch.llm.arrays import find_sorted_indices, value_counts


@dataclass
class TokenGroup:
    """A group of token sets.

    `union` is the sorted array of distinct tokens. `holds` is a boolean membership matrix with one row per member
    and one column per token in `union`.
    """

    union: np.ndarray
    holds: np.ndarray

    @classmethod
    def of(cls, token_sets: list[np.ndarray]) -> "TokenGroup":
        union = value_counts(np.concatenate(token_sets))[0]
        membership = np.zeros((len(token_sets), len(union)), bool)
        for row, tokens in enumerate(token_sets):
            membership[row, np.searchsorted(union, tokens)] = True
        return cls(union, membership)

    @classmethod
    def unpack(cls, union: bytes, holds: bytes) -> "TokenGroup":
        tokens = np.frombuffer(union, np.int64)
        packed_rows = np.frombuffer(holds, np.uint8).reshape(-1, (len(tokens) + 7) // 8)
        return cls(
            tokens, np.unpackbits(packed_rows, axis=1, count=len(tokens)).view(bool)
        )

    def pack(self) -> dict[str, bytes]:
        """Serialize the group. Near duplicates share most tokens, so each costs little more than one bit per token."""
        return {
            "union": self.union.tobytes(),
            "holds": np.packbits(self.holds, axis=1).tobytes(),
        }

    def matches(self, queries: "TokenGroup", min_percent: int) -> np.ndarray:
        """Return a boolean query-by-member matrix of the pairs that meet the Jaccard similarity threshold.

        A query's overlap with the union is an upper bound on its overlap with any member. Exact overlaps are computed
        only for queries that would match a best-case member: one that has this full overlap and is only as large as
        the overlap or the smallest member, whichever is greater.
        """
        union_indices = find_sorted_indices(self.union, queries.union)
        in_union = queries.holds[:, union_indices >= 0]
        query_sizes = queries.holds.sum(axis=1)
        member_sizes = self.holds.sum(axis=1)
        max_overlaps = in_union.sum(axis=1)
        is_candidate = meets_jaccard_threshold(
            max_overlaps,
            query_sizes,
            np.maximum(max_overlaps, member_sizes.min()),
            min_percent,
        )

        matches = np.zeros((len(query_sizes), len(member_sizes)), bool)
        if is_candidate.any():
            overlaps = in_union[is_candidate].astype(float) @ self.holds[
                :, union_indices[union_indices >= 0]
            ].T.astype(float)
            matches[is_candidate] = meets_jaccard_threshold(
                overlaps, query_sizes[is_candidate, None], member_sizes, min_percent
            )
        return matches


def meets_jaccard_threshold(overlap, size, other_size, min_percent: int):
    """Check whether two sets have a Jaccard similarity of at least `min_percent`. Accepts arrays or Spark columns."""
    return 100 * overlap >= min_percent * (size + other_size - overlap)


def find_spanning_links(matches: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return links that preserve the connected components of the bipartite graph `matches`.

    Each row and column contributes at most one link. Column nodes are numbered after row nodes.
    """
    n_rows, n_nodes = len(matches), sum(matches.shape)
    labels, prev_labels = np.arange(n_nodes), None
    while not np.array_equal(labels, prev_labels):
        prev_labels = labels.copy()
        labels[n_rows:] = np.where(matches, labels[:n_rows, None], labels[n_rows:]).min(
            axis=0
        )
        labels[:n_rows] = np.where(matches, labels[n_rows:], labels[:n_rows, None]).min(
            axis=1
        )
        labels = labels[labels]
    non_root_nodes = np.flatnonzero(labels != np.arange(n_nodes))
    return non_root_nodes, labels[non_root_nodes]
