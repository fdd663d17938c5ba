"""Test column functions against hand-calculated values. Malformed inputs are synthetic."""

import random
from datetime import date
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from starcask.functions import dates, measures, text
from starcask.layers.customers import AGE_BANDS
from starcask.layers.products import extract_product_attributes
from starcask.layers.sales import with_totals_by_join, with_totals_by_window
from tests.comparison import collect_sorted_rows
from tests.tables import ts, make_df


@pytest.fixture(params=["true", "false"], ids=["ansi", "lenient"])
def check(request, spark, settings):
    settings({"spark.sql.ansi.enabled": request.param})

    def assert_column_values(column_fn, expected: dict, input_type: str = "string"):
        df = make_df(spark, f"value {input_type}", [(value,) for value in expected])
        assert dict(df.select("value", column_fn(F.col("value"))).collect()) == expected

    return assert_column_values


def test_clean_date_text_removes_invalid_characters(check):
    check(dates.clean_date_text, {"1x2/0 5/1980?": "12/05/1980", "abc": "", None: None})


def test_parse_date_accepts_all_supported_formats(check):
    date_strings = (
        "04/09/1981 4/9/1981 4-9-1981 4/9/81 1981-4-09 1981/4/9 19810409".split()
    )
    check(dates.parse_date, dict.fromkeys(date_strings, date(1981, 4, 9)))


def test_parse_date_maps_two_digit_years_to_1950_through_2049(check):
    check(
        dates.parse_date, {"1/1/50": date(1950, 1, 1), "12-31-49": date(2049, 12, 31)}
    )


def test_parse_date_returns_null_for_invalid_dates(check):
    invalid = [
        "2/30/1970",
        "13/1/1970",
        "2/29/1900",
        "4/9-1981",
        "4/9/981",
        "1981",
        "1/1/0000",
    ]
    check(
        dates.parse_date,
        dict.fromkeys([*invalid, "4/9/1981\n", "4/9/1981 0:00", "", None]),
    )


def test_repair_date_falls_back_to_default(check):
    unrepairable = dict.fromkeys(
        ["02/30/1970", "abc", "x" * 100 + "1/1/1990", None], dates.UNKNOWN_DATE
    )
    check(dates.repair_date, {"12/05/1980x": date(1980, 12, 5), **unrepairable})
    check(lambda value: dates.repair_date(value, default=None), {"abc": None})


def test_timestamps_are_parsed_in_12_hour_format(check):
    check(
        dates.stamp_time,
        {
            "03/28/2019 12:05:09 a.m.": ts("2019-03-28 00:05:09"),
            "03/28/2019 12:05:09 p.m.": ts("2019-03-28 12:05:09"),
            "03/08/2020 02:30:00 a.m.": ts("2020-03-08 02:30:00"),
            "03/28/2019 00:05:09 a.m.": None,
            "02/30/2019 01:05:09 p.m.": None,
            "03/28/2019": None,
        },
    )


def test_date_is_parsed_from_timestamp_prefix_only(check):
    check(
        dates.stamp_date,
        {"03/28/2019 ??": date(2019, 3, 28), "3/28/2019": None, None: None},
    )


def test_years_between_uses_average_year_length(check):
    start = dates.date_literal(date(2001, 3, 1))
    ages = {date(2002, 3, 1): 0, date(2002, 3, 2): 1, date(2001, 2, 28): -1, None: None}
    check(lambda end: dates.years_between(start, end), ages, "date")


def test_normalize_zipcode_requires_five_digits(check):
    invalid = dict.fromkeys(
        ["4032", "12a45", "123456", "", "12345\n", "-1234"], "00000"
    )
    check(
        text.normalize_zipcode,
        {" 12345 ": "12345", "04032": "04032", None: None, **invalid},
    )


def test_normalize_text_uppercases_and_trims_only_spaces(check):
    expected = {" Lima ": "LIMA", " ": "", "Gießen\t": "GIESSEN\t", None: "?"}
    check(lambda value: text.normalize_text(value, "?"), expected)


def test_id_and_quantity_parsers_accept_only_plain_integers(check):
    check(
        text.parse_id,
        {" 07 ": 7, "9" * 18: 10**18 - 1, "1" * 19: None, "-1": None, "7\t": None},
    )
    check(
        text.parse_quantity,
        {" -12": -12, "+3": None, "1.0": None, "1" * 10: None, "": None},
    )


def test_detects_leading_trailing_and_repeated_spaces(check):
    flagged = dict.fromkeys([" a", "a ", "a  b"], True)
    check(
        text.has_stray_space,
        {**flagged, **dict.fromkeys(["a b", "a \n", "", None], False)},
    )


def test_age_band_bounds_are_inclusive(check):
    bands = {
        -1: None,
        0: 1,
        12: 1,
        13: 2,
        19: 2,
        20: 3,
        39: 3,
        40: 4,
        65: 4,
        66: 5,
        67: 6,
    }
    check(
        lambda age: measures.get_band_key(age, AGE_BANDS),
        {**bands, 120: 6, 121: None},
        "int",
    )


def test_product_attributes_use_first_matching_keyword(spark):
    rows = [
        ("1", "DIET Soda Cola", "11 Liter"),
        ("2", "Chocolate Milk", "1500 cm3"),
        ("3", "Water ", "750 cm3"),
        ("4", "Energy DrinK", "2 LITER"),
        ("5", None, None),
    ]
    products_df = make_df(
        spark, "product_id string, product_name string, package string", rows
    )
    attributes_df = extract_product_attributes(products_df).orderBy("product_id")
    assert attributes_df.select("category", "is_diet", "capacity_liters").collect() == [
        ("Cola", True, Decimal("1")),
        ("Cola", False, Decimal("0.5")),
        ("Water", False, Decimal("0")),
        ("Energy DrinK", False, Decimal("2")),
        (None, False, Decimal("0")),
    ]


def test_to_money_matches_decimal_cast(spark):
    rng = random.Random(1)
    amounts = [
        None,
        0.0,
        -0.0,
        5e-7,
        -5e-7,
        1.5e-6,
        0.1 + 0.2,
        99999999.9999995,
        1e15 + 0.125,
    ]
    amounts += [rng.uniform(-1, 1) * 10 ** rng.randint(-7, 13) for _ in range(5_000)]
    amounts += [rng.randint(1, 9999) / 100 * rng.randint(-9, 999) for _ in range(5_000)]
    df = make_df(spark, "amount double", [(amount,) for amount in amounts])
    amount = F.col("amount")
    assert df.filter(
        ~measures.to_money(amount).eqNullSafe(amount.cast(measures.MONEY_TYPE))
    ).isEmpty()


def test_window_and_join_invoice_totals_match_for_extreme_amounts(spark):
    rng = random.Random(2)
    amounts = [
        None,
        0.1,
        0.2,
        -0.3,
        1 / 3,
        5e-7,
        99999.999999,
        1e5,
        1e15 + 0.125,
        -1e15,
        3e20,
    ]
    rows = [(rng.randrange(300), rng.choice(amounts)) for _ in range(900)]
    lines_df = make_df(spark, "billing_id int, gross_amount double", rows)
    lines_df = lines_df.union(spark.range(100_003).selectExpr("NULL", "99999.999999D"))
    window_totals_df = with_totals_by_window(lines_df, ["billing_id"]).distinct()
    join_totals_df = with_totals_by_join(lines_df, ["billing_id"]).distinct()
    assert collect_sorted_rows(window_totals_df) == collect_sorted_rows(join_totals_df)
