"""Tests for cell-level cleaning and parsing rules."""

from datetime import date, datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from ledgerspark.functions import cleaning
from tests.support.frames import create_df, jan, collect_rows

CASES = {
    "string": {
        " a  b\t": "a  b",
        "\xa0я\N{IDEOGRAPHIC SPACE}": "я",
        "  ": "",
        "none": "none",
    }
    | dict.fromkeys(["", " nan ", "N/A", "None"]),
    "date": dict.fromkeys(
        ["2018-1-9", "09.01.2018", "9-1-2018", "9/01/2018", "9.1.18 0:00"], jan(9)
    )
    | {"31.12.99": date(2099, 12, 31), " 2016-02-29 23:59:59 ": date(2016, 2, 29)}
    | dict.fromkeys(
        ["31.12.2017 99:99:99", "1.1.18 24:00", "1.1.18 0:60", "1.1.18 0:00:60"]
    )
    | dict.fromkeys(
        [
            "31.02.2018",
            "01/31/2018",
            "9.1-2018",
            "9/1/18",
            "1.1.0000",
            "2018",
            "x",
            "18-1-9",
        ]
    ),
    "bigint": {
        "35.0": 35,
        "+007": 7,
        "-.0": 0,
        "5.": 5,
        "9223372036854775807": 2**63 - 1,
    }
    | dict.fromkeys(
        [
            "35.5",
            "9223372036854775808",
            "1e3",
            "1 000",
            "\N{ARABIC-INDIC DIGIT ONE}",
            ".",
        ]
    ),
    "int": {"2147483647": 2**31 - 1, "2147483648": None},
    "decimal(18,2)": {
        "1.005": Decimal("1.01"),
        "-1.005": Decimal("-1.01"),
        ".5": Decimal("0.5"),
    }
    | dict.fromkeys(["9999999999999999.995", "1,5", "1e3", "-", "inf"]),
    "code": {
        "36": "036",
        "36.0": "036",
        "1234": "1234",
        "": "000",
        "nan": "000",
        "1.00": "1.00",
    },
}


def evaluate_on_cells(spark, cells, expression):
    return dict(
        collect_rows(
            create_df(spark, {"cell": "string"}, zip(cells)).select("cell", expression)
        )
    )


@pytest.mark.parametrize("rule", CASES)
def test_cleaning_rule_returns_expected_values(spark, rule):
    cleaned = cleaning.parse_as(cleaning.clean_text(F.col("cell")), rule)
    assert evaluate_on_cells(spark, CASES[rule], cleaned) == CASES[rule]


def test_supports_custom_date_formats(spark):
    expected = {"1/31/18": jan(31), "2018|1|9": jan(9), "31.01.2018": None}
    parsed = cleaning.parse_date(F.col("cell"), ["M/d/yy", "yyyy|M|d"])
    assert evaluate_on_cells(spark, expected, parsed) == expected


def test_supports_custom_time_formats_from_database_exports(spark):
    expected_timestamps = {
        "2018-01-09T10:00:59": datetime(2018, 1, 9, 10, 0, 59),
        "2018-03-25 02:30:00.0509999": datetime(2018, 3, 25, 2, 30, 0, 50_999),
        "9.1.18": datetime(2018, 1, 9),
    } | dict.fromkeys(
        ["2018-01-09T99:99:99", "2018-02-30T10:00:00", "2018-01-09 10:00", None]
    )
    formats = (cleaning.DATE_FORMATS, ["TH:mm:ss", " H:mm:ss.S"])
    assert (
        evaluate_on_cells(
            spark,
            expected_timestamps,
            cleaning.parse_timestamp(F.col("cell"), *formats),
        )
        == expected_timestamps
    )
    expected_dates = {
        cell: ts and ts.date() for cell, ts in expected_timestamps.items()
    }
    assert (
        evaluate_on_cells(
            spark, expected_timestamps, cleaning.parse_date(F.col("cell"), *formats)
        )
        == expected_dates
    )


def test_normalizes_numeric_strings_without_losing_precision(spark):
    tiny, huge = "0." + "0" * 60 + "1", "9" * 60
    expected = {
        "+007.50": "7.5",
        "-.5": "-0.5",
        "100": "100",
        "10.": "10",
        "-00.00": "0",
        "x": None,
    }
    expected |= {f"{tiny}00": tiny, f"{huge}.0": huge, ".010": "0.01"}
    assert (
        evaluate_on_cells(
            spark, expected, cleaning.normalize_number_text(F.col("cell"))
        )
        == expected
    )


def test_rejects_invalid_date_format(spark):
    with pytest.raises(ValueError, match="exactly one each"):
        cleaning.parse_date(F.col("cell"), ["dd.MM.yyyy"])


def test_rejects_type_without_cleaning_rule(spark):
    with pytest.raises(ValueError, match="no cleaning rule"):
        cleaning.parse_as(F.col("cell"), "boolean")


def test_parse_timestamp_uses_single_regexp_replace_for_all_formats(spark):
    expected = {
        "9.1.18 7": datetime(2018, 1, 9, 7),
        "9.1.18 7:05": datetime(2018, 1, 9, 7, 5),
        "9.1.18 23'09": datetime(2018, 1, 9, 23, 0, 9),
        "0001-1-1 0,25": datetime(1, 1, 1, microsecond=250_000),
        "29.2.18 7": None,
    }
    parsed = cleaning.parse_timestamp(
        F.col("cell"), times=[" H", " H:mm", " H'ss", " H,S"]
    )
    assert evaluate_on_cells(spark, expected, parsed) == expected
    assert str(parsed).count("regexp_replace") == 1
