"""Test table specs, strict parsing and casting to a target schema."""

from __future__ import annotations

from datetime import UTC, datetime
from decimal import Decimal

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from tests.support import day, create_df, collect_sorted_rows
from tickloom import datasets
from tickloom.functions.market import is_delisted_ticker, normalize_ticker
from tickloom.functions.parsing import parse_date, parse_number, parse_second_of_day
from tickloom.operators.conform import (
    MissingColumnsError,
    conform,
    cast_to_schema,
    cast_to_schema_or_fail,
    project_to_schema,
    find_type_violations,
)
from tickloom.spec import TableSpec, columns

NAN, INFINITY = float("nan"), float("inf")


def apply_to_text(spark, func, texts):
    df = create_df(spark, "text string", [(text,) for text in texts])
    return dict(df.select("text", func(F.col("text"))).collect())


def test_date_column_is_first_date_in_key():
    assert datasets.OPTION_QUOTES.date_column == "date"
    assert datasets.INDEX_MEMBERSHIP.date_column == "start"
    with pytest.raises(ValueError, match="no date in its key"):
        assert datasets.BOND_ISSUES.date_column


def test_invalid_table_spec_or_unknown_dataset_raises():
    schema = columns("id int, value double")
    with pytest.raises(ValueError, match="doesn't declare"):
        TableSpec("table", schema, ("other",))
    with pytest.raises(ValueError, match="key column"):
        TableSpec("table", schema, ("id",), split_by="value")
    with pytest.raises(ValueError, match="unknown dataset"):
        datasets.get_dataset("prices")


def test_dates_are_parsed_strictly(spark):
    invalid = [
        "2023-02-29",
        "2020",
        "2020-1-05",
        " 2020-01-05",
        "2020-01-05\n",
        "2020-01-05T00",
        "0000-01-01",
    ]
    invalid += [
        "2020-01-5 ",
        "2020-01-5T",
        "+020-01-05",
        "2020-13-01",
        "٢٠٢٠-٠١-٠٥",
        "",
        None,
    ]
    expected = {
        "2024-02-29": day("2024-02-29"),
        "9999-12-31": day("9999-12-31"),
        **dict.fromkeys(invalid),
    }
    assert apply_to_text(spark, parse_date, expected) == expected


def test_numbers_are_parsed_strictly(spark):
    invalid = [
        ".",
        "1,000.5",
        " 1",
        "1\n",
        "1d",
        "NaN",
        "Infinity",
        "0x10",
        ".5",
        "5.",
        "1e",
        "",
        None,
    ]
    expected = {
        "1.5": 1.5,
        "-2": -2.0,
        "+3e2": 300.0,
        "1.5E-1": 0.15,
        **dict.fromkeys(invalid),
    }
    assert apply_to_text(spark, parse_number, expected) == expected


def test_time_parsing_accepts_single_digit_hour(spark):
    invalid = ["24:00:00", "9:5:00", "09:60:00", "noon", "09:05", "", None]
    expected = {
        "9:05:07": 32707,
        "09:05:07": 32707,
        "0:00:00": 0,
        "23:59:59": 86399,
        **dict.fromkeys(invalid),
    }
    assert apply_to_text(spark, parse_second_of_day, expected) == expected


def test_delisted_ticker_requires_exact_suffix(spark):
    non_matching = ["A.US_OLD", "A_old.US", "Aold", "A.US_old ", "A.US_old\n"]
    expected = {
        "A.US_old": "A.US",
        "A.US_old_old": "A.US_old",
        **{ticker: ticker for ticker in non_matching},
    }
    assert apply_to_text(spark, normalize_ticker, expected) == expected
    assert apply_to_text(spark, is_delisted_ticker, expected) == {
        raw: raw != normalized for raw, normalized in expected.items()
    }


def test_projection_reports_missing_columns_and_drops_extra_columns(spark):
    df = create_df(spark, "extra int, b double, A int", [(0, NAN, 1)])
    with pytest.raises(MissingColumnsError, match="a, c"):
        project_to_schema(df, columns("a int, b double, c int"))
    assert collect_sorted_rows(project_to_schema(df, columns("A int, b double"))) == [
        (1, None)
    ]


@pytest.mark.parametrize(
    ("source", "target", "accepted", "refused"),
    [
        (
            "double",
            "smallint",
            {1.0: 1, -32768.0: -32768, 32767.0: 32767, NAN: None, None: None},
            {
                1.5: "fraction",
                32768.0: "range",
                32767.5: "range",
                -32768.5: "range",
                INFINITY: "range",
            },
        ),
        ("double", "bigint", {2.0**62: 2**62}, {1e19: "range", 2.0**63: "range"}),
        ("bigint", "int", {7: 7}, {2**31: "range"}),
        ("bigint", "double", {2**53: 2.0**53}, {2**53 + 1: "precision"}),
        ("double", "float", {0.5: 0.5, INFINITY: INFINITY}, {1e300: "range"}),
        ("decimal(10,2)", "int", {Decimal("3.00"): 3}, {Decimal("3.25"): "fraction"}),
        (
            "string",
            "int",
            {"01": 1, "1e2": 100},
            {"1.5": "fraction", "x": "format", "1e30": "range"},
        ),
        ("string", "bigint", {str(2**53 + 1): 2**53 + 1}, {"": "format"}),
        ("string", "double", {"1.5": 1.5}, {"1,5": "format"}),
        ("string", "date", {"2020-01-05": day("2020-01-05")}, {"2020": "format"}),
        ("string", "boolean", {"true": True}, {"perhaps": "format"}),
        (
            "timestamp",
            "date",
            {datetime(2020, 1, 5, 23, 30, tzinfo=UTC): day("2020-01-05")},
            {},
        ),
    ],
)
def test_cast_converts_valid_values_and_reports_violations(
    spark, source, target, accepted, refused
):
    df = create_df(spark, f"id int, x {source}", list(enumerate([*accepted, *refused])))
    schema = columns(f"x {target}")
    valid_rows = collect_sorted_rows(
        cast_to_schema(df, schema, ["id"]).filter("problem IS NULL").select("id", "x")
    )
    assert [value for _, value in valid_rows] == list(accepted.values())
    assert [
        row[-1] for row in collect_sorted_rows(find_type_violations(df, schema, ["id"]))
    ] == list(refused.values())


def test_strict_cast_raises_with_invalid_value_in_message(spark):
    df = create_df(spark, "code double", [(1.0,), (2.5,)])
    with pytest.raises(PySparkException, match=r"code = 2\.5 doesn't convert"):
        cast_to_schema_or_fail(df, columns("code smallint")).collect()


def test_conform_deduplicates_keys_after_casting(spark):
    df = create_df(
        spark, "id string, value double, seq int", [("1", 1.0, 2), ("01", 2.0, 1)]
    )
    spec = TableSpec("table", columns("id int, value double"), ("id",))
    assert collect_sorted_rows(conform(df, spec, ["seq"])) == [(1, 1.0)]
