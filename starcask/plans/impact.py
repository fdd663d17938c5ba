"""Impact analysis: find the stored sales affected by a delivery.

``staged`` is the full staging layer, including the delivery. Each invoice query returns a
``billing_id`` column that may contain duplicates.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starcask.functions.measures import sum_money
from starcask.layers.billing import CURRENT_SYSTEM, LEGACY_SYSTEM
from starcask.layers.products import price_ranges
from starcask.layers.staged import BILLING_TABLES, Staged
from starcask.operators.joins import broadcast_if_small, join_groups
from starcask.operators.rows import union_all, union_with_tag
from starcask.operators.temporal import interval_join
from starcask.sources.folders import materialize


def find_affected_invoices(new_rows: Mapping[str, DataFrame]) -> DataFrame:
    """Find invoices with a new row in any billing table.

    A single new line affects the total and discount of its whole invoice.
    """
    return union_all(new_rows[name].select("billing_id") for name in BILLING_TABLES)


def invoices_with(staged: Staged, ids: DataFrame) -> DataFrame:
    """Find invoices that reference any of the given customer, employee or product IDs."""
    (join_key,), ids = ids.columns, broadcast_if_small(ids)
    tables_with_key = [
        staged[name] for name in BILLING_TABLES if join_key in staged[name].columns
    ]
    return union_all(
        df.join(ids, join_key, "left_semi").select("billing_id")
        for df in tables_with_key
    )


def find_new_price_ranges(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return the validity ranges of prices that are effective in ``after`` but not in ``before``.

    Duplicate prices and prices superseded by another with the same start time are excluded.
    """
    version_cols = ["product_id", "valid_from", "price"]
    old, new = (
        price_ranges(prices.select(*version_cols)) for prices in (before, after)
    )
    return broadcast_if_small(
        materialize(join_groups(new, old, version_cols, "left_anti"))
    )


def repriced_invoices(staged: Staged, ranges: DataFrame) -> DataFrame:
    """Find invoices with a line covered by a range from `find_new_price_ranges`."""
    # Most new prices take effect today, so this filter leaves few headers to join.
    min_valid_from = ranges.agg(F.min("valid_from")).scalar()
    date_filter = F.isnull("billed_at") | (F.col("billed_at") >= min_valid_from)
    candidates = staged.replacing(
        billing=staged["billing"].filter(date_filter),
        billing_legacy=staged["billing_legacy"]
        .filter(date_filter)
        .join(ranges, "product_id", "semi"),
        billing_detail=staged["billing_detail"].join(ranges, "product_id", "semi"),
    )
    priced_lines = candidates.with_prices(candidates.unified_lines(), ranges)
    return priced_lines.filter("price_from IS NOT NULL").select("billing_id")


def rediscounted_invoices(
    staged: Staged, rules: DataFrame, fact_sales: DataFrame
) -> DataFrame:
    """Find invoices whose best discount is one of the new ``rules``, based on stored totals."""
    invoice_keys = staged.policy.invoice_keys
    sources = {
        CURRENT_SYSTEM: staged["billing"],
        LEGACY_SYSTEM: staged["billing_legacy"],
    }
    sales = union_with_tag(sources, "source_system").select(*invoice_keys, "billed_at")
    totals = (
        fact_sales.withColumnRenamed("invoice_id", "billing_id")
        .groupBy(*invoice_keys)
        .agg(sum_money("gross_amount").cast("double").alias("invoice_total"))
        .filter(F.col("invoice_total") >= rules.agg(F.min("total_billing")).scalar())
    )
    sales_in_period = interval_join(sales, rules, [], "billed_at", "left_semi")
    candidates = join_groups(sales_in_period, totals, invoice_keys, "inner")
    discounted = staged.with_discounts(
        candidates.withColumn("gross_amount", F.col("invoice_total"))
    )
    return discounted.join(rules, "discount_id", "left_semi").select("billing_id")
