"""String formatting and deterministic ID generation."""

from string import Formatter

from pyspark.sql import Column
from pyspark.sql import functions as F

from tapewatch.functions.columns import ColumnOrName, as_column
from tapewatch.functions.numbers import is_finite

_NULL_TEXT = "None"


def render_template(template: str, **values: Column) -> Column:
    """Fill each `{name}` placeholder from `values`, falling back to the column of that name.

    Nulls are rendered as `None` so that one missing value does not make the whole string null.
    """
    parts = []
    for literal, name, _, _ in Formatter().parse(template):
        parts.append(F.lit(literal))
        if name:
            value = values[name] if name in values else F.col(name)
            parts.append(F.coalesce(value.cast("string"), F.lit(_NULL_TEXT)))
    return F.concat(*parts)


def format_boolean(flag: ColumnOrName) -> Column:
    """Format a boolean as `True` or `False`."""
    flag = as_column(flag)
    return F.when(flag, "True").when(~flag, "False")


def format_decimal(value: ColumnOrName) -> Column:
    """Format a decimal at full scale. Unlike a plain cast, this avoids scientific notation even outside ANSI mode."""
    return as_column(value).try_cast("string")


def format_fixed_point(value: ColumnOrName, places: int) -> Column:
    """Format a finite double to `places` decimals, rounding half away from zero and normalizing negative zero."""
    formatted = F.format_string(f"%.{places}f", value)
    return F.when(is_finite(value), F.regexp_replace(formatted, r"^-(?=[0.]*$)", ""))


def deterministic_id(*parts: ColumnOrName) -> Column:
    """Hash `parts` to a non-negative 64-bit ID that is stable across replays."""
    return F.shiftrightunsigned(F.xxhash64(*parts), 1)


def deterministic_uuid(*parts: ColumnOrName) -> Column:
    """Hash `parts` to a deterministic string in UUID format."""
    digest = F.sha2(
        F.to_json(F.array(*(as_column(part).cast("string") for part in parts))), 256
    )
    return F.regexp_replace(
        digest, r"^(.{8})(.{4})(.{4})(.{4})(.{12}).*", "$1-$2-$3-$4-$5"
    )
