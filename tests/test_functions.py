"""Tests for column expressions. The malformed JSON and the payloads are synthetic test data."""

from datetime import date, datetime
from fractions import Fraction

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import col, struct, transform

from taplake.functions.dates import parse_run_date, try_parse_run_date
from taplake.functions.json_text import (
    array_length,
    parse_file_records,
    is_well_formed,
    classify_page,
)
from taplake.functions.messages import parse_extract_request
from taplake.functions.ratios import percentage
from taplake.functions.text import trigrams
from taplake.schema import TEXT, columns
from tests.odd_data import encode
from tests.support import make_df, rows


def evaluate(spark, expression, texts):
    df = make_df(spark, columns(text=TEXT), [{"text": text} for text in texts])
    return dict(
        zip(texts, (value for (value,) in rows(df.select(expression))), strict=True)
    )


INVALID_DATES = [
    "2025-02-30",
    "2025-13-01",
    "25-08-02",
    "2025/08/02",
    "2025-08-02 ",
    "2025-08-02\n",
    "0000-01-01",
    "２０２５-08-02",
    "",
]


@pytest.mark.parametrize(
    "value", [*INVALID_DATES, None, 20250802, datetime(2025, 8, 2)]
)
def test_invalid_run_dates_are_rejected(value):
    with pytest.raises(ValueError):
        parse_run_date(value)


@given(st.dates())
def test_parse_run_date_accepts_missing_leading_zeros(day):
    assert (
        parse_run_date(f"{day.year:04d}-{day.month}-{day.day}")
        == parse_run_date(day.isoformat())
        == day
    )


def test_try_parse_run_date_matches_python_parser(spark):
    expected = dict.fromkeys(INVALID_DATES) | {
        "2025-8-2": date(2025, 8, 2),
        "2024-02-29": date(2024, 2, 29),
    }
    assert evaluate(spark, try_parse_run_date(col("text")), list(expected)) == expected


def test_percentage_rounds_half_up(spark):
    pairs_df = (
        spark.range(1, 4001)
        .selectExpr("id AS part", "explode(array(3, 800, 4000)) AS whole")
        .filter("part <= whole")
    )
    for numerator, denominator, percent in pairs_df.withColumn(
        "share", percentage("part", "whole")
    ).collect():
        assert (
            percent
            == int(Fraction(10_000 * numerator, denominator) + Fraction(1, 2)) / 100
        )
    assert rows(
        spark.sql("SELECT 0 AS part, 0 AS whole").select(percentage("part", "whole"))
    ) == [(None,)]


def test_only_strict_json_is_well_formed(spark):
    valid_json = ["[]", " {} ", "5", "null", '"x"', '{"a": 1, "a": 2}']
    malformed_json = [
        None,
        "",
        " ",
        "[1,]",
        "[NaN]",
        "{'a': 1}",
        "[1] x",
        "[1]]",
        "1,2",
        "01",
        '["a\tb"]',
        "\ufeff[]",
        '{"a":',
    ]
    expected = dict.fromkeys(valid_json, True) | dict.fromkeys(malformed_json, False)
    assert evaluate(spark, is_well_formed(col("text")), list(expected)) == expected


def test_parse_file_records_handles_arrays_objects_and_malformed_json(spark):
    expected = {
        '[{"id": "a"}, {"id": 7}, {}]': ("a", "7", None),
        ' {"id": "lone"} ': ("lone",),
        "[]": (),
        " \n": (),
        '[{"id": "a"}, {"id":': (None,),
        '[{"id": "a"}, 5]': (None,),
        '[{"id": "a"}, null]': (None,),
        '[{"id": "a"}] x': (None,),
        '{"id": "a"} {"id": "b"}': (None,),
    }
    assert (
        evaluate(spark, parse_file_records(col("text"))["id"], list(expected))
        == expected
    )


def test_mistyped_coordinate_becomes_null_without_affecting_other_fields(spark):
    text = '[{"latitude": "1.5", "id": "a"}, {"latitude": "NaN", "id": "b"},'
    text += '{"latitude": {"id": 1}, "id": "c"}, {"latitude": 3}]'
    parsed_records = transform(
        parse_file_records(col("text")),
        lambda record: struct(record["id"].alias("id"), record["latitude"].alias("at")),
    )
    assert evaluate(spark, parsed_records, [text])[text] == (
        ("a", None),
        ("b", None),
        ("c", None),
        (None, 3.0),
    )


def test_classify_page(spark):
    expected = {
        "": "blank",
        " \n": "blank",
        "[1": "malformed",
        "{}": "not_array",
        "null": "not_array",
        "[ ]": "empty_array",
        "[null]": "ok",
    }
    assert (
        evaluate(
            spark, classify_page(col("text"), array_length(col("text"))), list(expected)
        )
        == expected
    )


def test_extract_requests_are_routed_by_payload(spark):
    expected = {
        None: ("no_message", None, None),
        "": ("undecodable", None, None),
        "e30": ("undecodable", None, None),
        "//4Aew==": ("undecodable", None, None),
        encode([1]): ("undecodable", None, None),
        "e3\n0=": ("invalid_type", None, None),
        encode({"type": "ALL"}): ("invalid_type", None, None),
        encode({"type": "by_state", "state": "Ölm", "extract_page": 1}): (
            "by_state",
            None,
            "Ölm",
        ),
        encode({"type": "all", "extract_page": None}): ("plan", None, None),
        encode({"type": "all", "extract_page": "007"}): ("fetch", 7, None),
        encode({"type": "all", "extract_page": 0}): ("ignored", None, None),
        encode({"type": "all", "extract_page": 2**31}): ("ignored", None, None),
    }
    assert (
        evaluate(spark, parse_extract_request(col("text")), list(expected)) == expected
    )


def test_trigrams_use_unicode_code_points(spark):
    expected = {"ab": (), "aaaa": ("aaa",), "a🍺b\n": ("a🍺b", "🍺b\n"), None: None}
    assert evaluate(spark, trigrams(col("text")), list(expected)) == expected
