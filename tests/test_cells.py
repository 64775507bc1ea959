import math
import re
from datetime import date
from itertools import product

import pytest

from tests.awkward_tables import (
    INVALID_DATES,
    INVALID_NUMBERS,
    INVALID_JSON_BODIES,
    EDGE_CASE_NUMBERS,
)
from wardcast.functions.cells import parse_date
from wardcast.functions.sql import number, text
from wardcast.operators.feed import cast_measures
from wardcast.operators.json_bodies import parse_bodies
from wardcast.session import create_small_dataframe


def expected_number(cell):
    if cell and re.fullmatch(
        r" *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *", cell
    ):
        return float(cell) if math.isfinite(float(cell)) else None
    return None


@pytest.mark.parametrize("typed", [["a"], ["a", "b"]])
def test_cast_measures_matches_number_grammar_for_all_short_strings(spark, typed):
    cells = [
        "".join(chars)
        for size in range(5)
        for chars in product("01.e-+ d\n", repeat=size)
    ]
    records = [
        {"cell": cell, "a": cell, "b": "1"}
        for cell in cells + INVALID_NUMBERS + EDGE_CASE_NUMBERS
    ]
    df = cast_measures(
        create_small_dataframe(spark, records, "cell string, a string, b string"), typed
    )
    assert [row for row in df.collect() if row.a != expected_number(row.cell)] == []


def test_parse_date_accepts_only_valid_dates_in_supported_formats(spark):
    leap_day = date(2024, 2, 29)
    expected = dict.fromkeys([*INVALID_DATES, "2023-02-29", "0000-01-01", "", None])
    expected |= {"2024-02-29": leap_day, "2024-02-29T00:00:00.000": leap_day}
    df = create_small_dataframe(
        spark, [{"cell": cell} for cell in expected], "cell string"
    )
    assert dict(df.selectExpr("cell", parse_date("cell")).collect()) == expected


def test_body_must_be_exactly_one_strict_json_object(spark):
    # Synthetic, intentionally malformed payloads.
    invalid = [
        *INVALID_JSON_BODIES,
        None,
        '{"a": NaN}',
        '{"a": 1,}',
        '{"a": 1}]}',
        '{"a": 1}, {"a": 2}',
    ]
    invalid += [
        '{"a":"1"}], "x": [1',
        '{}], "x": [{}',
        '{}]}, "x": {"y": [{}',
        '{}], "x": []}}',
    ]
    expected = dict.fromkeys(invalid) | {" {}\n": {}, '{"a": [1]}': {"a": "[1]"}}
    df = create_small_dataframe(
        spark, [{"body": body} for body in expected], "body string"
    )
    assert dict(parse_bodies(df, "map<string, string>", ["body"]).collect()) == expected


def test_literals_round_trip_through_sql_parser(spark):
    strings = ["it's", "a\\'b", "${env:HOME}", "x\ny", "𝔸"]
    numbers = [0.1, 1e-300, -math.inf, None]
    row = spark.range(1).selectExpr(*map(text, strings), *map(number, numbers)).first()
    assert list(row) == strings + numbers
