"""Test audits and reports on small datasets against hand-calculated results."""

from datetime import date

import pytest

from starcask.operators import ordering
from starcask.quality import entries, lineage, profiles, revenue
from starcask.reports import products, star, stock
from tests.comparison import assert_same_rows, collect_sorted_rows
from tests.tables import ts, write_tables

MAY = ts("2020-05-01")
MASTERS = {
    "products": [("01", "Cola", "1 liter"), ("02", "Diet Cola", "500 ml")],
    "prices": [
        (1, ts("2019-01-01"), 2.0),
        (1, ts("2020-01-01"), 3.0),
        (2, ts("2020-01-01"), 1.0),
    ],
}


def sold(*lines):
    """Build legacy billing rows from (timestamp, product, quantity) tuples, one per invoice."""
    return [
        (billing_id, billing_id, billed_at, 1, 1, *rest, "N")
        for billing_id, (billed_at, *rest) in enumerate(lines)
    ]


def read(day: str, units: int):
    """Build a stock reading for product 1 at noon on the given day."""
    return "01", f"{day} 12:00:00 p.m.", str(units)


@pytest.fixture
def run(spark, tmp_path):
    return lambda query, **tables: collect_sorted_rows(
        query(spark, write_tables(tmp_path, **MASTERS | tables))
    )


def test_revenue_bridge_covers_only_consecutive_years_with_sales(run):
    lines = sold(
        (ts("2019-05-01"), 1, 10), (MAY, 1, 15), (MAY, 2, 4), (ts("2022-05-01"), 1, 1)
    )
    # Volume effect: 5 extra units at the old price of 2. Price effect: +1 on 15 units. New product: 4.
    assert run(products.revenue_bridge, billing_legacy=lines) == [
        (2020, "Cola", 20, 10, 15, 4, 49)
    ]


def test_late_invoice_audit_flags_consecutive_late_invoices_and_ignores_forward_dating(
    run, monkeypatch
):
    monkeypatch.setattr(ordering, "SMALL_SLICE", 4)
    days = "05-01 05-02 05-03 01-01 01-02 05-04 12-31 05-05 05-06".split()
    headers = [
        (billing_id, "N", 1, ts(f"2020-{day}"), 1, 1)
        for billing_id, day in enumerate(days)
    ]
    assert run(entries.audit_late_invoices, billing=headers) == [
        ("Sis nuevo", 3, ts("2020-01-01"), ts("2020-05-02"), 122),
        ("Sis nuevo", 4, ts("2020-01-02"), ts("2020-05-01"), 120),
    ]


def test_unpriced_sales_are_grouped_by_cause(run):
    early_date = ts("2018-01-01")
    prices = [*MASTERS["prices"], (3, ts("2020-01-01"), None)]
    lines = sold(
        (MAY, 1, 1), (early_date, 1, 2), (MAY, 3, 3), (early_date, 4, 4), (MAY, 4, 5)
    )
    assert run(revenue.audit_unpriced_sales, billing_legacy=lines, prices=prices) == [
        (1, "sold before first price", 1, 2, early_date, early_date),
        (3, "empty price", 1, 3, MAY, MAY),
        (4, "never priced", 2, 9, early_date, MAY),
    ]


def test_duplicate_header_audit_reports_overstated_revenue(run):
    headers = [(1, "N", 1, MAY, 1, 1)] * 2 + [
        (1, "S", 1, MAY, 1, 1),
        (2, "N", 1, MAY, 1, 1),
    ]
    details = [(1, 1, 10), (1, 2, 5), (2, 1, 1)]
    actual = run(
        revenue.audit_repeated_headers, billing=headers, billing_detail=details
    )
    assert actual == [(1, 3, 2, 6, 105, 70)]


def test_sales_before_hire_audit_handles_rehires(run):
    hires = [
        (1.0, "A", None, hire_date, None, None, None)
        for hire_date in ("1/1/2019", "1/1/2021")
    ]
    lines = sold(*[(ts(f"{year}-05-01"), 1, 1) for year in (2018, 2020, 2021)])
    assert run(
        lineage.audit_sales_before_hire, billing_legacy=lines, employees=hires
    ) == [(1, date(2019, 1, 1), date(2021, 1, 1), ts("2018-05-01"), 2, 1)]


def test_returns_by_product_computes_return_rate(run):
    lines = sold((MAY, 1, 10), (MAY, 1, -2), (MAY, 2, 7))
    actual = run(products.returns_by_product, billing_legacy=lines)
    assert actual == [(2020, 1, 10, 2, 6, 0.2, "Cola")]


def test_outlier_audit_flags_quantities_over_100_times_median(run):
    lines = sold(*[(MAY, 1, units) for units in (1, 2, 2, 200, 201, -300)])
    actual = run(entries.audit_quantity_outliers, billing_legacy=lines)
    assert [(row[5], *row[-2:]) for row in actual] == [(201, 2, 603), (-300, 2, -900)]


def test_regions_conform_to_most_common_reference_spelling(run):
    regions = [(name, None, None, None) for name in ("NORTH", "North ", "North")]
    lines = [
        (n, n, MAY, 1, 1, 1, 1, name)
        for n, name in enumerate([" north", " north ", "West"])
    ]
    actual = run(entries.conform_sales_regions, billing_legacy=lines, regions=regions)
    assert actual == [(" north", "North", 2), ("West", None, 1)]


def test_reports_stock_out_period_and_stock_movements(run):
    readings = [read("04/10/2020", 9), read("04/30/2020", 0), read("05/03/2020", 20)]
    tables = {
        "stock": readings,
        "billing_legacy": sold((MAY, 1, 4), (ts("2020-05-04"), 1, 1)),
    }
    assert run(stock.stock_out_spells, **tables) == [
        (1, date(2020, 4, 30), date(2020, 5, 2), 3, 4)
    ]
    assert run(stock.stock_movements, **tables) == [
        (1, ts("2020-04-30 12:00"), ts("2020-05-03 12:00"), 0, 20, 4, 24)
    ]


def test_profiles_source_columns(run):
    holidays = [(MAY, "May Day"), (None, " "), (None, None)]
    actual = run(profiles.profile_source_columns, holidays=holidays)
    assert ("holidays", "holiday", 3, 1, 1, " ", "May Day", 7) in actual


def test_star_summary_groups_by_customer_region_and_age_band(run):
    actual = run(
        star.star_sales_summary,
        billing_legacy=sold((MAY, 1, 10), (MAY, 2, 4), (None, 1, 1)),
        customers_retail=[(1, "A, B", "1/1/1990", None, None, 12345)],
        regions=[("East", "Upper", "Lima", "12345")],
        discounts=[(1, MAY, None, 30.0, 10)],
    )
    expected = [
        (2020, "East", "Adulto joven", "Cola", 2, 14, 12, 34.0, 31.0),
        (1900, "East", None, None, 1, 1, 1, 3.0, 3.0),
    ]
    assert_same_rows(actual, expected)
