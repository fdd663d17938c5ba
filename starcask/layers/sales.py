"""Transformations that add prices, ages, volumes, invoice totals and discounts to sale lines.

Each transformation preserves the row count and only appends columns. When master data is too large
to broadcast, ``heavy`` identifies the skewed products or periods to salt across tasks.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starcask.functions.dates import years_between
from starcask.functions.measures import (
    combine_amount_parts,
    get_band_key,
    discount_rate,
    sum_money,
    line_liters,
    net_amount,
    split_amount,
)
from starcask.layers.customers import AGE_BANDS
from starcask.operators.joins import join_groups, salt_join_inputs
from starcask.operators.rules import best_rule_join
from starcask.operators.skew import SkewedKeys
from starcask.operators.temporal import as_of_join

AGE_COLUMNS = ("customer_age", "employee_age", "employee_tenure", "age_band")


def with_prices(
    lines: DataFrame, ranges: DataFrame, heavy: SkewedKeys = None
) -> DataFrame:
    """Price each line with an as-of join to `price_ranges`. Undated sales use the latest price."""
    join_keys = ["product_id"]
    return (
        as_of_join(
            lines,
            ranges,
            join_keys,
            "billed_at",
            undated_takes_latest=True,
            heavy=heavy,
        )
        .withColumnsRenamed({"valid_from": "price_from", "price": "unit_price"})
        .withColumn("gross_amount", F.expr("quantity * unit_price"))
    )


def find_unpriced_lines(lines: DataFrame, ranges: DataFrame) -> DataFrame:
    """Return the lines for which `with_prices` finds no price in the given `price_ranges`."""
    periods = ranges.select("product_id", "valid_from", "valid_to")
    joined = as_of_join(
        lines, periods, ["product_id"], "billed_at", undated_takes_latest=True
    )
    return joined.filter("valid_from IS NULL").drop("valid_from")


def with_liters(
    priced: DataFrame, catalog: DataFrame, heavy: SkewedKeys = None
) -> DataFrame:
    """Add each line's volume. Lines with no matching product version get 0 liters."""
    sizes = catalog.select("product_id", "capacity_liters")
    lines, sizes, salt_cols = salt_join_inputs(
        priced, sizes, "product_id", heavy, spread_by=["billed_at"]
    )
    joined = lines.join(sizes, ["product_id", *salt_cols], "left")
    capacity = F.expr("IF(price_from IS NULL, NULL, capacity_liters)")
    return joined.select(
        *priced.columns, line_liters(F.col("quantity"), capacity).alias("liters")
    )


def with_customer_age(sales: DataFrame) -> DataFrame:
    """Replace the customer's ``birth_date`` with their age and age band at sale time."""
    return (
        sales.withColumn("customer_age", years_between("birth_date", "billed_at"))
        .withColumn("age_band", get_band_key(F.col("customer_age"), AGE_BANDS))
        .drop("birth_date")
    )


def with_employee_age(sales: DataFrame) -> DataFrame:
    """Replace the seller's ``birth_date`` and ``hire_date`` with age and tenure at sale time."""
    age_cols = {
        "employee_age": years_between("birth_date", "billed_at"),
        "employee_tenure": years_between("hire_date", "billed_at"),
    }
    return sales.withColumns(age_cols).drop("birth_date", "hire_date")


def with_totals_by_window(priced: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add ``invoice_total`` in one pass using a window. Each invoice is processed by one task."""
    parts = zip(("_millionths", "_decimals"), split_amount(F.col("gross_amount")))
    sums = {name: F.sum(part).over(Window.partitionBy(*keys)) for name, part in parts}
    total = combine_amount_parts(*map(F.col, sums)).alias("invoice_total")
    return priced.withColumns(sums).select(*priced.columns, total)


def with_totals_by_join(priced: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Aggregate and broadcast join ``invoice_total``, for a bounded number of skewed invoices."""
    total = sum_money("gross_amount").cast("double").alias("invoice_total")
    totals = priced.groupBy(*keys).agg(total)
    return join_groups(priced, F.broadcast(totals), keys)


def discount_rules(discounts: DataFrame) -> DataFrame:
    """Return the rules with an exclusive end for temporal joins, and null percentages set to 0."""
    return discounts.selectExpr(
        "discount_id",
        "valid_from",
        "valid_until + INTERVAL 1 MICROSECOND AS valid_to",
        "total_billing",
        "coalesce(percentage, 0) AS percentage",
    )


def with_discounts(
    lines: DataFrame,
    rules: DataFrame,
    heavy: SkewedKeys = None,
    **over_eligible: Column
) -> DataFrame:
    """Apply the eligible rule with the highest threshold, which may not be the largest discount.

    Ties are broken by higher percentage, then lower id. Keyword arguments define extra aggregate
    columns, computed over all of a line's eligible rules.
    """
    joined = best_rule_join(
        lines,
        rules,
        at="billed_at",
        amount="invoice_total",
        threshold="total_billing",
        prefer=["percentage", F.desc("discount_id")],
        over_eligible=over_eligible,
        heavy=heavy,
    )
    rate = discount_rate("percentage")
    discount_cols = {
        "discount_rate": rate,
        "net_amount": net_amount(F.col("gross_amount"), rate),
    }
    return joined.withColumns(discount_cols).drop("total_billing", "percentage")
