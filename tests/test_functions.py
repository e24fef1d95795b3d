import json
import math
from datetime import UTC, date, datetime, timedelta
from decimal import ROUND_HALF_UP, Decimal, localcontext

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tapewatch.functions import numbers, strict_json, text, times

EPOCH = datetime(1970, 1, 1, tzinfo=UTC)
AMOUNTS = st.integers(-(10**20) + 1, 10**20 - 1).map(
    lambda unscaled: Decimal(unscaled).scaleb(-8)
)

# Each Hypothesis example runs a Spark job, so use few examples with many values in each.
few_examples = settings(max_examples=5, deadline=None, database=None, derandomize=True)


def evaluate(spark, expression, inputs, arrow_type=None):
    df = spark.createDataFrame(pa.table({"value": pa.array(inputs, arrow_type)}))
    return df.select(expression.alias("result")).toArrow()["result"].to_pylist()


@few_examples
@given(
    st.lists(st.datetimes(datetime(1900, 1, 1), timezones=st.just(UTC)), min_size=40)
)
def test_iso_timestamp_matches_python_isoformat(spark, timestamps):
    timestamps += [ts.replace(microsecond=0) for ts in timestamps]
    assert evaluate(spark, times.format_iso_timestamp("value"), timestamps) == [
        ts.isoformat() for ts in timestamps
    ]


def test_window_starts_and_dates_round_down_before_and_after_epoch(spark):
    inputs = [29_999, 30_000, -1, None]
    expected_starts = [
        EPOCH,
        EPOCH + timedelta(seconds=30),
        EPOCH - timedelta(seconds=30),
        None,
    ]
    assert (
        evaluate(spark, times.window_start_from_ms("value", 30), inputs)
        == expected_starts
    )
    assert evaluate(spark, times.utc_date_from_ms("value"), [0, -1]) == [
        date(1970, 1, 1),
        date(1969, 12, 31),
    ]


def test_window_start_is_null_on_timestamp_overflow(spark):
    assert evaluate(
        spark, times.window_start_from_ms("value", 30), [2**63 - 1, -(2**63)]
    ) == [None, None]


@few_examples
@given(st.lists(st.tuples(AMOUNTS, AMOUNTS), min_size=40))
def test_notional_is_exact_product_rounded_once(spark, pairs):
    # The second product is 0.0049999999999999, which would round up if first rounded to 13 decimal places.
    pairs += [
        (Decimal("67500.5"), Decimal("0.25")),
        (Decimal("0.00000001"), Decimal("499999.99999999")),
    ]
    with localcontext(prec=50):
        products = [
            (price * quantity).quantize(Decimal("0.01"), ROUND_HALF_UP)
            for price, quantity in pairs
        ]
    notional = numbers.exact_notional(F.col("value")[0], F.col("value")[1])
    assert evaluate(spark, notional, pairs, pa.list_(pa.decimal128(20, 8))) == [
        product if abs(product) < 10**18 else None for product in products
    ]


def test_parse_number_accepts_only_decimal_and_scientific_notation(spark):
    valid = {"1": 1.0, "-1.5": -1.5, "9.23e+03": 9230.0, ".5": 0.5}
    invalid = ["", " 1", "1\n", "1d", "0x1p3", "NaN", "Infinity", "1,5", "١"]
    assert evaluate(
        spark, numbers.parse_number(F.col("value")), [*valid, *invalid]
    ) == [*valid.values(), *[None] * len(invalid)]


def test_fixed_point_format_has_no_exponent_or_negative_zero(spark):
    cases = {
        1.00005: "1.0001",
        -1.00005: "-1.0001",
        -0.00001: "0.0000",
        1e20: f"{10**20}.0000",
        math.inf: None,
    }
    assert evaluate(spark, text.format_fixed_point("value", 4), list(cases)) == list(
        cases.values()
    )


def test_render_template_inserts_values_verbatim(spark):
    assert evaluate(
        spark, text.render_template("<{value}>"), ["%s {value} $1", None]
    ) == ["<%s {value} $1>", "<None>"]


def test_parse_json_object_accepts_only_a_single_well_formed_object(spark):
    # Synthetic invalid inputs. The last ones try to break out of the wrapper that the parser adds.
    invalid = [
        None,
        "",
        "null",
        "[]",
        '[{"a":1}]',
        "{'a':1}",
        '{"a":1,}',
        '{"a":NaN}',
        '{"a":1',
        '{"a":1} x',
    ]
    invalid += [
        '{"a":1}{"a":2}',
        '{"a":1},{"a":2}',
        '{"a":1}]',
        '{"a":1},{"_end_of_text":"0"}]',
    ]
    parsed = evaluate(
        spark,
        strict_json.parse_json_object("value", "a bigint"),
        [' {"a": 1}\r\n', "{}", *invalid],
    )
    assert parsed == [{"a": 1}, {"a": None}, *[None] * len(invalid)]


def test_get_string_field_returns_null_for_non_string_values(spark):
    payloads = [
        json.dumps({"name": value})
        for value in ("é\n", "7", 7, True, None, {"name": "x"})
    ]
    assert evaluate(spark, strict_json.get_string_field("value", "name"), payloads) == [
        "é\n",
        "7",
        None,
        None,
        None,
        None,
    ]
