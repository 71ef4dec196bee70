"""Column expressions against plain Python. The malformed texts are made up for the tests."""

import random
from datetime import datetime, timedelta, timezone
from math import inf, nan

from pyspark.sql import Column

from signalstate.functions import numbers, times
from signalstate.schemas import BIGINT, DOUBLE, STRING, schema
from tests import brute_force
from tests.builders import START_MS, make_df

NUMBER_TEXTS = [
    None,
    "",
    " ",
    "+",
    "-",
    "0",
    "-0",
    "+7",
    "007",
    " 7 ",
    "7 7",
    "7\n",
    "\t7",
    "+-7",
    "٧",
    "0x1F",
    "12.5",
    "12.",
    ".5",
    ".",
    "3e1",
    "3E-2",
    "1e",
    "1e999",
    "1d",
    "1f",
    "1_0",
    "1,5",
    "NaN",
    "Infinity",
    "2147483647",
    "2147483648",
    "-2147483648",
    "-2147483649",
    "0" * 30 + "5",
    "9223372036854775807",
    "9223372036854775808",
    "-9223372036854775808",
]
TIME_TEXTS = [
    None,
    "",
    "soon",
    "1772841600000",
    "2026-03-08",
    "2026-03-08T02:30:00",
    "2026-03-08 02:30:00Z",
    "2026-03-08T02:30:00Z",
    "2026-03-08T02:30:00z",
    "2026-03-08T02:30:00Z\n",
    " 2026-03-08T02:30:00Z",
    "2026-03-08T02:30:00.5Z",
    "2026-03-08T02:30:00.999999+00:00",
    "2026-03-08T02:30:00.1234567Z",
    "2026-03-08T02:30:00.Z",
    "2026-03-08T02:30:00+05:30",
    "2026-03-08T02:30:00-00:00",
    "2026-03-08T02:30:00+0530",
    "2026-03-08T02:30:00+05:60",
    "2026-03-08T02:30:00+24:00",
    "2026-3-8T02:30:00Z",
    "2026-02-29T00:00:00Z",
    "2028-02-29T00:00:00Z",
    "2026-13-01T00:00:00Z",
    "2026-03-08T24:00:00Z",
    "2026-03-08T23:60:00Z",
    "2026-03-08T23:59:60Z",
    "1969-12-31T23:59:59.9995Z",
    "0001-01-02T00:00:00Z",
    "9999-12-30T23:59:59-07:00",
]


def evaluate_expression(spark, expression: Column, data_type, values: list) -> list:
    indexed_rows = ({"n": n, "x": x} for n, x in enumerate(values))
    df = make_df(spark, schema(n=BIGINT, x=data_type), indexed_rows)
    return [result for _, result in sorted(df.select("n", expression).collect())]


def test_parse_integer_matches_reference(spark):
    for data_type, bits in ((numbers.INT, 32), (BIGINT, 64)):
        parsed = evaluate_expression(
            spark, numbers.parse_integer("x", data_type), STRING, NUMBER_TEXTS
        )
        assert parsed == [
            brute_force.parse_integer(text, bits) for text in NUMBER_TEXTS
        ]


def test_parse_decimal_matches_reference(spark):
    parsed = evaluate_expression(
        spark, numbers.parse_decimal("x"), STRING, NUMBER_TEXTS
    )
    assert parsed == [brute_force.parse_decimal(text) for text in NUMBER_TEXTS]


def test_non_finite_values_become_null(spark):
    values = [None, nan, inf, -inf, 0.0, -1.5, 1.7e308]
    assert (
        evaluate_expression(spark, numbers.finite("x"), DOUBLE, values)
        == [None] * 4 + values[4:]
    )


def test_rounding_uses_exact_binary_value(spark):
    rng = random.Random(1)
    near_ties = [rng.randrange(-(10**9), 10**9) / 200 for _ in range(3_000)]
    mixed_magnitudes = [
        rng.uniform(-1, 1) * 10 ** rng.uniform(-4, 15) for _ in range(3_000)
    ]
    values = [
        2.675,
        0.125,
        0.375,
        0.005,
        0.015,
        1.005,
        2.0**46 - 0.125,
        *near_ties,
        *mixed_magnitudes,
    ]
    rounded = evaluate_expression(spark, numbers.round_hundredths("x"), DOUBLE, values)
    assert rounded == [round(value, 2) for value in values]


def test_timestamp_parsing_matches_reference(spark):
    parsed = evaluate_expression(spark, times.instant("x"), STRING, TIME_TEXTS)
    assert dict(zip(TIME_TEXTS, parsed)) == {
        text: brute_force.instant(text) for text in TIME_TEXTS
    }


def test_formatted_timestamps_and_dates_use_utc_across_dst_transition(spark):
    values = [
        0,
        -1,
        999,
        *range(START_MS - 1, START_MS + 2 * times.DAY_MS, 1_800_500),
        START_MS + 40,
    ]
    epoch = datetime.fromtimestamp(0, timezone.utc)
    timestamps = [epoch + timedelta(milliseconds=ms) for ms in values]

    ingestion_texts = [
        ts.isoformat(timespec="milliseconds").replace("+00:00", "Z")
        for ts in timestamps
    ]
    assert (
        evaluate_expression(spark, times.ingestion_text("x"), BIGINT, values)
        == ingestion_texts
    )
    sender_texts = [ts.isoformat() for ts in timestamps]
    assert (
        evaluate_expression(spark, times.sender_text("x"), BIGINT, values)
        == sender_texts
    )
    assert evaluate_expression(spark, times.utc_day("x"), BIGINT, values) == [
        ts.date() for ts in timestamps
    ]


def test_out_of_range_timestamps_become_null(spark):
    for function in (times.ingestion_text, times.sender_text, times.utc_day):
        assert (
            evaluate_expression(spark, function("x"), BIGINT, [None, 2**62, -(2**63)])
            == [None] * 3
        )
