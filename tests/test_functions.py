"""Tests for column expressions."""

from __future__ import annotations

import json
from datetime import UTC, date, datetime

import pytest
from pyspark.sql import functions as F

from tierhouse.functions import parsing
from tierhouse.functions.amounts import cents
from tierhouse.functions.dates import month_id, month_id_from_parts, utc_date
from tierhouse.functions.variants import (
    get_json_type,
    parse_json_strict,
    cast_variant_strict,
)


@pytest.fixture
def check(spark):
    """Return a helper that asserts a column function maps each key of `cases` to its value."""

    def assert_cases(function, cases: dict, input_type: str = "string") -> None:
        input_df = spark.range(1).select(
            F.explode(F.lit(list(cases)).cast(f"array<{input_type}>")).alias("value")
        )
        assert (
            dict(
                zip(
                    cases,
                    input_df.select(function(F.col("value"))).toArrow()[0].to_pylist(),
                )
            )
            == cases
        )

    return assert_cases


def utc_datetime(*parts: int) -> datetime:
    return datetime(*parts, tzinfo=UTC)


def test_parse_number_requires_strict_numeric_format(check):
    invalid = [
        "",
        " 1",
        "1 ",
        "1\n",
        "1.",
        ".5",
        "1,5",
        "1d",
        "NaN",
        "Infinity",
        "0x10",
        "١",
        None,
    ]
    check(
        parsing.parse_number,
        {"+1.5e2": 150.0, "-0": 0.0, "007": 7.0} | dict.fromkeys(invalid),
    )


def test_integers_must_fit_64_bits(check):
    invalid = ["+1", "1.0", str(2**63), str(-(2**63) - 1)]
    check(
        parsing.parse_integer,
        {"-" + "0" * 30 + "7": -7, str(-(2**63)): -(2**63)} | dict.fromkeys(invalid),
    )


def test_dates_must_be_valid_and_zero_padded(check):
    invalid = ["2023-02-29", "2024-2-29", "2024", "0000-01-01", "2024-02-29T00:00:00"]
    check(
        parsing.parse_date, {"2024-02-29": date(2024, 2, 29)} | dict.fromkeys(invalid)
    )


def test_parse_instant_defaults_to_utc(check):
    valid = {
        "2024-03-10": utc_datetime(2024, 3, 10),
        "2024-03-10 02:30:00": utc_datetime(2024, 3, 10, 2, 30),
        "2024-03-10T02:30:00Z": utc_datetime(2024, 3, 10, 2, 30),
        "2024-03-10T22:30:00-03:00": utc_datetime(2024, 3, 11, 1, 30),
    }
    invalid = [
        "1234",
        "31/12/2023",
        "2024-03-10Z",
        "2024-03-10T24:00:00",
        "2024-03-10T02:30",
        "2024-02-30",
    ]
    check(parsing.parse_instant, valid | dict.fromkeys(invalid))


def test_parse_iso_instant_accepts_minute_and_subsecond_precision(check):
    cases = {
        "2024-03-10T02:30": utc_datetime(2024, 3, 10, 2, 30),
        "2024-03-10T02:30+0130": utc_datetime(2024, 3, 10, 1),
        "2024-03-10T02:30:00.25-03": utc_datetime(2024, 3, 10, 5, 30, 0, 250_000),
        "2024-03-10T02": None,
    }
    check(parsing.parse_iso_instant, cases)


def test_utc_date_extracts_date_in_utc(check):
    cases = {
        "2024-03-10T00:00:00Z": date(2024, 3, 10),
        "1969-12-31T23:59:59Z": date(1969, 12, 31),
    }
    check(utc_date, cases, "timestamp")


def test_month_id_functions_use_same_unpadded_format(check):
    check(
        month_id, {"2024-03-05": "2024-3", "2023-10-31": "2023-10", None: None}, "date"
    )
    check(
        lambda month: month_id_from_parts(F.lit(2024), month),
        {3: "2024-3", 13: "2024-13", None: None},
        "bigint",
    )


def test_cents_rounds_half_away_from_zero(check):
    check(cents, {0.125: 13, -0.125: -13, 19.99: 1999, None: None}, "double")


def test_parse_json_strict_requires_exactly_one_json_value(check):
    invalid = [
        "",
        "[1",
        "[1]]",
        "[1] x",
        "[1],2]",
        '{"a":1}{"b":2}',
        "{'a':1}",
        "[NaN]",
        "[1,]",
        None,
    ]
    cases = {' {"a":1,"a":2}\n': '{"a":2}', "[]": "[]"} | dict.fromkeys(invalid)
    check(lambda text: F.to_json(parse_json_strict(text)), cases)


def test_json_type_is_inferred_from_literal_syntax(check):
    cases = {
        "1": "integer",
        str(10**20): "integer",
        "1.0": "number",
        "1e2": "number",
        '"1"': "string",
    }
    cases |= {
        "true": "boolean",
        "null": "null",
        "[]": "array",
        json.dumps({"a": 1.0}): "object",
    }
    check(lambda text: get_json_type(F.parse_json(text)), cases)


def test_cast_variant_strict_returns_null_on_type_mismatch(check):
    check(
        lambda text: cast_variant_strict(F.parse_json(text), "bigint"),
        {"7": 7, '"7"': None, "7.5": None, "true": None},
    )
    check(
        lambda text: cast_variant_strict(F.parse_json(text), "string"),
        {'"7"': "7", "7": None, "null": None},
    )
