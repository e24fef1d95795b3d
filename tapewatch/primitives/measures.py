"""Mergeable aggregates. Their partial results can be re-aggregated, so a group can be split across partitions."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from tapewatch.functions.columns import ColumnOrName, as_column


@dataclass(frozen=True)
class Measure:
    """A per-row `value`, its `aggregate` function and a `merge` function for two partial results. Ignores nulls."""

    value: Column
    aggregate: Callable[[ColumnOrName], Column]
    merge: Callable[[Column, Column], Column]


def sum_measure(value: ColumnOrName, subtotal_type: str | None = None) -> Measure:
    """Return a sum measure. Decimals need a `subtotal_type` with precision below 38, or Spark rounds when merging."""

    def add(left: Column, right: Column) -> Column:
        if subtotal_type:
            left = left.cast(subtotal_type)
            right = right.cast(subtotal_type)
        return F.coalesce(left + right, left, right)

    return Measure(as_column(value), F.sum, add)


def min_measure(value: ColumnOrName) -> Measure:
    return Measure(as_column(value), F.min, F.least)


def max_measure(value: ColumnOrName) -> Measure:
    """Return a max measure. For a struct whose leading fields are the sort columns, it selects the latest row."""
    return Measure(as_column(value), F.max, F.greatest)
