"""Strict parsing of strings that must contain exactly one JSON object.

Spark's parser stops after the first value, so it accepts `{...}{"cut off` and other trailing text. To detect this,
the input is parsed as the first element of an array whose second element is an end marker. The parser only reaches
the marker if the input is one complete value, and the input cannot spoof it because it is a hash of the input.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from tapewatch.functions.columns import ColumnOrName

_END_MARKER = "_end_of_text"

_NUMBER_PATTERN = r"-?(?:0|[1-9]\d*+)(?:\.\d++)?(?:[eE][+-]?\d++)?"

# The parser rejects numbers over 1,000 characters. The pattern finds the next one, skipping strings and shorter numbers.
_MAX_NUMBER_LENGTH = 1_000
_OVERLONG_NUMBER_PATTERN = (
    r'\G((?:[^"\d-]++|"(?:[^"\\]++|\\.)*+"|'
    rf"[\d.eE+-]{{1,{_MAX_NUMBER_LENGTH}}}+(?![\d.eE+-]))*+)({_NUMBER_PATTERN})(?!\s*:)"
)


def parse_json_object(
    text: ColumnOrName, fields_ddl: str, allow_non_finite: bool = False
) -> Column:
    """Parse JSON into a struct of `fields_ddl`. A field of the wrong type becomes null without affecting the others.

    `allow_non_finite` accepts NaN and +/-Infinity as Spark writes them, although they are not valid JSON.
    """
    parsed = _parse_strict(
        text, f"struct<{fields_ddl}, {_END_MARKER} string>", allow_non_finite
    )
    return _bind_once(parsed, lambda record: record.dropFields(_END_MARKER))


def quote_lossy_numbers(text: ColumnOrName, field_names: Sequence[str]) -> Column:
    """Quote the JSON numbers that the parser would not preserve verbatim.

    The parser would reformat numbers in `field_names`, which are read as strings, and reject any overlong number.
    """
    quoted = F.regexp_replace(
        text, rf'("(?:{"|".join(field_names)})"\s*+:\s*+)({_NUMBER_PATTERN})', '$1"$2"'
    )
    is_long = F.octet_length(text) > _MAX_NUMBER_LENGTH
    return F.when(
        is_long, F.regexp_replace(quoted, _OVERLONG_NUMBER_PATTERN, '$1"$2"')
    ).otherwise(quoted)


def parse_json_map(text: ColumnOrName) -> Column:
    """Parse a JSON object into a string map, which distinguishes missing from null and has case-sensitive keys."""
    return _parse_strict(text, "map<string, string>")


def if_text(member: Column) -> Column:
    """Return the value of a `variant` field if it is a JSON string, or null for any other type."""
    return F.when(F.schema_of_variant(member) == "STRING", member.try_cast("string"))


def get_string_field(text: ColumnOrName, name: str) -> Column:
    """Extract a field from a JSON object, returning null unless it is a string."""
    return _bind_once(parse_json_object(text, f"{name} variant")[name], if_text)


def to_json_object(record: ColumnOrName, keep_nulls: bool) -> Column:
    return F.to_json(record, {"ignoreNullFields": str(not keep_nulls).lower()})


def _parse_strict(
    text: ColumnOrName, element_type: str, allow_non_finite: bool = False
) -> Column:
    marker = F.xxhash64(text).cast("string")
    wrapped_json = F.concat(
        F.lit("["), text, F.lit(f',{{"{_END_MARKER}":"'), marker, F.lit('"}]')
    )

    def get_first_if_complete(elements: Column) -> Column:
        return F.when(
            (F.size(elements) == 2) & (F.get(elements, 1)[_END_MARKER] == marker),
            F.get(elements, 0),
        )

    options = {
        "allowSingleQuotes": "false",
        "allowNonNumericNumbers": str(allow_non_finite).lower(),
    }
    return _bind_once(
        F.from_json(wrapped_json, f"array<{element_type}>", options),
        get_first_if_complete,
    )


def _bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(value)`, evaluating `value` only once regardless of how often `func` references it."""
    return F.transform(F.array(value), func)[0]
