import json
from datetime import date
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from erari.functions import csv_text, dates, json_values, numbers, text
from tests.comparing import records


@pytest.fixture(params=["true", "false"], ids=["ansi", "lenient"])
def check(spark, request):
    """Yield a helper that asserts a column function's output for each input string, with ANSI mode on and off."""

    def assert_results(column_func, cases: dict):
        input_df = spark.createDataFrame(
            [(cell,) for cell in cases], "cell string"
        ).coalesce(1)
        assert {
            row["cell"]: row["result"]
            for row in records(
                input_df.withColumn("result", column_func(input_df.cell))
            )
        } == cases

    spark.conf.set("spark.sql.ansi.enabled", request.param)
    yield assert_results
    spark.conf.unset("spark.sql.ansi.enabled")


def test_strip_and_is_blank(check):
    check(text.strip, {" \t\n\v\f\r\0a b\0 ": "a b", "\xa0a": "\xa0a", None: None})
    check(text.is_blank, {None: True, "": True, "\0\n": True, "\xa0": False})


def test_slug(check):
    cases = {
        "Col·lecció-7": "col-leccio-7",
        "-ÀMBIT  (2)-": "ambit-2",
        "Año_1": "ano_1",
        "línia": "linia",
        "-": "",
    }
    check(text.slug, cases)


def test_name_normalization(check):
    check(
        text.name_key,
        {" Llums , s.l. ": "LLUMS SL", "cafè": "CAFÈ", " . ": None, None: None},
    )


def test_integer_parsing(check):
    check(
        numbers.integer,
        {" 2024,0": 2024, "-07x": -7, "+3": 3, "x1": 0, "١": 0, None: 0},
    )


def test_number_parsing(check):
    cases = {
        "12,5 EUR": 12.5,
        ",5": 0.5,
        "1,5E3": 1500,
        "n/d": 0,
        "1.234,56": 1.234,
        "7,": 7,
        "2e": 2,
        "-": 0,
        None: 0,
    }
    check(numbers.number, cases)
    check(numbers.point_number, {"12,5": 12, " 99.5%": 99.5})


def test_amounts_are_rounded_as_decimals_half_away_from_zero(check):
    cases = {
        "2,675": "2.68",
        "-0,005": "-0.01",
        "1e-999999": "0",
        "9999999999999999,99": "9999999999999999.99",
    }
    check(numbers.amount, {cell: Decimal(expected) for cell, expected in cases.items()})


def test_thousands_separators_are_recognized(check):
    check(
        numbers.is_grouped_number,
        {" -1.234.567,891": True, "1.234": False, "1234.567,8": False, "12,5": False},
    )


def test_per_capita(check):
    def compute_per_capita(population):
        return numbers.per_capita(
            F.lit(Decimal("-566545.00")).cast(numbers.MONEY_TYPE),
            population.cast("int"),
        )

    check(
        compute_per_capita,
        {"1000": Decimal("-566.55"), "0": None, "-1": None, None: None},
    )


def test_invoice_date_parsing(check):
    valid_cases = {
        "12-GEN.-2024": date(2024, 1, 12),
        "5-MARÇ-2023": date(2023, 3, 5),
        " 01 - AUG - 2024 10:30": date(2024, 8, 1),
        "29-FEBR.-24": date(24, 2, 29),
        "10-OCT-1582": date(1582, 10, 10),
    }
    invalid_inputs = [
        "30-FEBR.-2024",
        "12-gen.-2024",
        "12-GEN.",
        "1-JAN-0",
        "1-JAN-10000",
        "4294967297-JAN-2024",
        "",
        None,
    ]
    check(dates.invoice_day, valid_cases | dict.fromkeys(invalid_inputs))


def test_project_and_plan_date_parsing(check):
    expected = date(2024, 1, 3)
    check(
        dates.project_day,
        {
            " 2024-01-03T10:00": expected,
            "03/01/2024": expected,
            "3/1/2024": None,
            "2024-02-30": None,
        },
    )
    check(
        dates.plan_day,
        {
            "3/1/2024": expected,
            "2024-01-03": expected,
            " 3/1/2024": None,
            "2024-1-3": None,
            "1/1/0000": None,
        },
    )


def test_to_utc_date_ignores_session_time_zone(spark, check):
    spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
    try:
        check(
            lambda cell: dates.to_utc_date(cell.cast("timestamp")),
            {"2026-01-31T23:30:00Z": date(2026, 1, 31)},
        )
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_json_parsing_requires_exactly_one_complete_value(check):
    cases = {
        ' {"a": 1}\n': True,
        "null": True,
        "": False,
        '{"a":1} x': False,
        "[1]]": False,
        "1,2": False,
        '{"a":': False,
    }
    check(lambda cell: json_values.parsed(cell).isNotNull(), cases)


def test_json_type_mismatch_returns_null(check):
    def make_json_reader(accessor):
        return lambda cell: accessor(json_values.parsed(cell))

    check(
        make_json_reader(json_values.as_string),
        {'"1"': "1", '""': "", "1": None, '["a"]': None, "null": None},
    )
    check(
        make_json_reader(json_values.as_number),
        {"1.5": 1.5, "1e3": 1000.0, '"1"': None, "true": None},
    )
    check(
        make_json_reader(json_values.as_text),
        {'"7.0"': "7.0", "7.0": "7", "1e3": "1000", "1.50": "1.5", "true": None},
    )


def test_json_serialization_preserves_special_characters(check):
    def serialize(cell):
        return json_values.build_json_array(
            F.array(
                json_values.build_json_object(
                    json_values.to_json_members(a=cell), F.lit(None)
                )
            )
        )

    cells = ['a"b\\c\n\0} 😀', "", None]
    check(
        serialize,
        {
            cell: json.dumps([{"a": cell}], separators=",:", ensure_ascii=False)
            for cell in cells
        },
    )


def test_csv_cell_and_header_parsing(check):
    check(
        csv_text.cells,
        {'a,,"", b ,"c,""d""\n",""""': ["a", None, None, " b ", 'c,"d"\n', '"']},
    )
    check(csv_text.header, {'\r\na,"b",,a\r\n1,2,3,4': ["a", "b", None, None]})
