from datetime import date
from decimal import Decimal

import pytest
from pyspark.sql.functions import col

from pharmalake.functions.dates import quarter_start, parse_date, weekday_on_or_before
from pharmalake.functions.documents import is_json_object, parse_json_object
from pharmalake.functions.ndc import (
    FORMATS,
    format_ndc11,
    gtin14,
    ndc11,
    detect_ndc_format,
    product_ndc9,
)
from pharmalake.functions.numbers import (
    parse_dollar_amount,
    parse_integer,
    parse_number,
)
from pharmalake.functions.text import strip_whitespace, words
from tests.builders import results


@pytest.fixture
def gives(spark):
    def assert_results(expression, expected: dict) -> None:
        assert results(spark, expression, expected) == expected

    return assert_results


def test_ndc11_pads_short_segment(gives):
    valid_cases = {
        "1234-5678-90": "01234567890",
        "12345-678-90": "12345067890",
        "12345-6789-0": "12345678900",
        "12345-6789-01": "12345678901",
        "12345678901": "12345678901",
    }
    invalid_inputs = [
        "1234567890",
        "12345-67890",
        "1234-567-89",
        "12345678901\n",
        " 1234-5678-90",
        "１２３４５６７８９０１",
        "",
        None,
    ]
    gives(ndc11("text"), valid_cases | dict.fromkeys(invalid_inputs))


def test_detect_ndc_format_recognizes_all_formats(gives):
    format_by_ndc = {
        "-".join("1234567890123"[:width] for width in widths): name
        for name, widths in FORMATS.items()
    }
    gives(
        detect_ndc_format("text"),
        format_by_ndc | dict.fromkeys(["123-45", "1234567890 ", "", None], "Unknown"),
    )


@pytest.mark.parametrize(
    ("target", "written"),
    [
        ("4-4-2", "1234-0567-08"),
        ("5-3-2", "01234-567-08"),
        ("5-4-1", "01234-0567-8"),
        ("5-5", None),
    ],
)
def test_format_ndc11_drops_only_leading_zero(gives, target, written):
    gives(
        format_ndc11("text", target),
        {"01234056708": written, "11234156718": None, None: None},
    )


def test_format_ndc11_rejects_unknown_format():
    with pytest.raises(ValueError, match="unknown NDC format"):
        format_ndc11("text", "6-3-2")


def test_product_ndc9_pads_or_truncates_to_nine_characters(gives):
    gives(
        product_ndc9("text"),
        {"123-45": "001230045", "1234567-89012": "123458901", "NOCODE": "NOCOD0000"},
    )


def test_gtin_check_digit(gives):
    gives(
        gtin14("text"),
        {
            "0002123401": "00300021234010",
            "0002123402": "00300021234027",
            "00021234x1": None,
        },
    )


def test_number_parsers_accept_only_plain_decimal_notation(gives):
    invalid_inputs = [
        "1e3",
        "NaN",
        "Infinity",
        "1d",
        "1,000",
        ".",
        "-",
        "\t1",
        "",
        None,
    ]
    gives(
        parse_number("text"),
        {" .5 ": 0.5, "-3.": -3.0, "+007": 7.0} | dict.fromkeys(invalid_inputs),
    )
    gives(
        parse_number("text", "decimal(4,2)"),
        {"1.005": Decimal("1.01"), "-1.005": Decimal("-1.01"), "100": None},
    )
    gives(parse_integer("text"), {" 12 ": 12, "1.0": None, "99999999999": None})
    gives(
        parse_dollar_amount("text"),
        {"$0.10": 0.1, "3": 3.0, "$1,204.50": None, "call": None},
    )


def test_parse_date_requires_valid_date_in_exact_format(gives):
    gives(
        parse_date("text", "yyyyMMdd"),
        {"20240229": date(2024, 2, 29), "20230229": None, "202402290": None},
    )
    gives(
        parse_date("text", "MMM d, yyyy"),
        {"Mar 5, 2024": date(2024, 3, 5), "March 5, 2024": None},
    )


def test_calendar_helpers(gives):
    date_col = col("text").cast("date")
    gives(
        weekday_on_or_before(date_col, "Wednesday"),
        {"2024-01-03": date(2024, 1, 3), "2024-01-02": date(2023, 12, 27)},
    )
    gives(quarter_start(date_col), {"2024-06-30": date(2024, 4, 1)})


def test_invalid_json_objects_parse_to_null(gives):
    invalid_inputs = [
        '{"a": "x", "b": {"c": 1}',
        '{"a": "x"} and more',
        '[{"a": "x"}]',
        "{'a': 'x'}",
        "",
        None,
    ]
    invalid_inputs += [
        f'{{"a": "x"}}{suffix}'
        for suffix in (
            "}",
            '{"error": "x"}',
            ",{}",
            ',"b": {}',
            "]}",
            ',{"end_of_text":0}',
        )
    ]
    invalid_inputs += ['{"a": "x", "b": NaN}', '{"a": "x", "b": "line\nbreak"}']
    gives(
        is_json_object("text"),
        {"{}": True, '{"end_of_text": 1}': True} | dict.fromkeys(invalid_inputs, False),
    )
    gives(
        parse_json_object("text", "a string")["a"],
        {' {"a": "x", "b": [1]}\n': "x"} | dict.fromkeys(invalid_inputs),
    )


def test_words_returns_distinct_ascii_tokens(gives):
    gives(words("text"), {"Café 5MG/5mg, K2": ["caf", "5mg", "2"], "--": []})


def test_strip_whitespace_trims_non_breaking_spaces(gives):
    gives(strip_whitespace("text"), {"  a  b\n ": "a  b", " ": ""})
