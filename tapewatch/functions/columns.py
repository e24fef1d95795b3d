"""Small helpers for composing column expressions."""

import operator
from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ColumnOrName = Column | str


def as_column(value: ColumnOrName) -> Column:
    return F.col(value) if isinstance(value, str) else value


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine conditions with OR, using a balanced tree to avoid deeply nested expressions."""
    conditions = list(conditions)
    if len(conditions) < 2:
        return conditions[0] if conditions else F.lit(False)
    middle = len(conditions) // 2
    return any_of(conditions[:middle]) | any_of(conditions[middle:])


def all_present(*values: ColumnOrName) -> Column:
    """Return true where all values are non-null."""
    return reduce(operator.and_, (as_column(value).isNotNull() for value in values))


def first_matching_label(cases: Mapping[str, Column]) -> Column:
    """Return the label of the first matching condition, or null if none matches."""
    return F.coalesce(*(F.when(condition, label) for label, condition in cases.items()))


def all_matching_labels(cases: Mapping[str, Column]) -> Column:
    """Return an array with the labels of all matching conditions, in the given order."""
    return F.array_compact(
        F.array(*(F.when(condition, label) for label, condition in cases.items()))
    )


def with_column_evaluated_once(df: DataFrame, name: str, expr: Column) -> DataFrame:
    """Add a column that is evaluated once per row, regardless of how many filters and projections reference it.

    Predicate pushdown inlines a regular column's expression into every predicate that references it, but stops at
    a generator. The lambda keeps the expression out of the whole-stage codegen method, which would otherwise grow
    too large for the JVM to compile efficiently.
    """
    return df.select(
        "*", F.explode(F.transform(F.array(F.lit(0)), lambda _: expr)).alias(name)
    )
