"""Helpers for building small test corpora. All texts are synthetic."""

from collections.abc import Iterable
from random import Random

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

_SYLLABLES = [
    consonant + vowel for consonant in "bdfgklmnprstvz" for vowel in "aeiouéü"
]
_STOP_WORDS = ["the", "of", "and", "to", "a", "in", "is", "that"]

# Column names that the operators also use, for testing name collisions with input columns.
CONFLICTING_COLUMN_NAMES = (
    "document",
    "label",
    "count",
    "words",
    "line",
    "node",
    "component",
    "features",
    "Score",
    "matches",
)


def words(rng: Random, count: int) -> list[str]:
    """Generate prose-like words: about 30% are stop words and the rest come from a large vocabulary."""
    return [
        (
            rng.choice(_STOP_WORDS)
            if rng.random() < 0.3
            else "".join(rng.choices(_SYLLABLES, k=rng.randint(2, 3)))
        )
        for _ in range(count)
    ]


def generate_text(rng: Random, n_words: int) -> str:
    return " ".join(words(rng, n_words))


def apply_random_edits(rng: Random, text: str, n_edits: int) -> str:
    """Return the text after `n_edits` random word substitutions, insertions or deletions."""
    tokens = text.split(" ")
    for _ in range(n_edits):
        position = rng.randrange(len(tokens))
        n_removed, n_added = rng.choice([(1, 1), (0, 1), (1, 0)])
        tokens[position : position + n_removed] = words(rng, n_added)
    return " ".join(tokens)


def documents(
    spark: SparkSession,
    rows: Iterable[tuple[int | None, str | None]],
    clashing: bool = False,
) -> DataFrame:
    rows = list(rows)
    columns = {"doc_id": pa.array([row[0] for row in rows], pa.int64())}
    columns["text"] = pa.array([row[1] for row in rows], pa.string())
    columns |= {
        name: pa.array([name] * len(rows), pa.string())
        for name in CONFLICTING_COLUMN_NAMES
        if clashing
    }
    return spark.createDataFrame(pa.table(columns)).repartition(3)


def brute_force_components(nodes: Iterable, edges: Iterable[tuple]) -> dict:
    """Map each node to the smallest node in its connected component, computed by brute force."""
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}
