"""Incremental loads: merge new, late-arriving and corrected source rows into stored tables.

Each merge is atomic and idempotent, so an interrupted run leaves the previous tables readable and
is safe to retry. Merges into sales lines rewrite only the affected invoice ranges.
"""

from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starcask.functions.measures import to_money, zero_if_null
from starcask.layers.billing import INVOICE_RANGE, LINE_COLUMNS, with_invoice_range
from starcask.layers.customers import UNKNOWN, get_primary_birth_dates, clean_customers
from starcask.layers.products import price_ranges
from starcask.layers.sales import find_unpriced_lines, with_customer_age, with_prices
from starcask.layers.staged import BILLING_TABLES, Staged
from starcask.operators.dimensions import FIRST_KEY, upsert_dimension
from starcask.operators.joins import balanced_lookup, broadcast_if_small
from starcask.operators.ordering import number_rows
from starcask.operators.rows import union_with_tag
from starcask.plans.impact import find_affected_invoices, find_new_price_ranges
from starcask.session import run_concurrently
from starcask.sources.store import Delivery, Store

CUSTOMERS = "dim_customer_current"
PRICE_HISTORY = "price_history"
PRICED_LINES = "priced_lines"
SALES = "discounted_lines"
CUSTOMER_LINES = "customer_lines"


def merge_customers(store: Store, extract: DataFrame) -> DataFrame:
    """Upsert an extract with one row per ``customer_id`` into the stored customer dimension.

    Attributes are overwritten (SCD Type 1) and surrogate keys are preserved. Returns the stored
    members, each with the ``action`` taken and its ``previous_sk``.
    """
    if CUSTOMERS in store:
        merged = upsert_dimension(
            store.read(CUSTOMERS), extract, "customer_id", "customer_sk"
        )
    else:
        merged = number_rows(extract, "customer_sk", FIRST_KEY, ["customer_id"])
        merged = merged.withColumn("action", F.lit("inserted"))
    store.replace(CUSTOMERS, merged.drop("action"))
    actions = merged.selectExpr(
        "customer_id",
        "action",
        "IF(action = 'inserted', NULL, customer_sk) AS previous_sk",
    )
    stored = store.read(CUSTOMERS).join(actions, "customer_id")
    return stored.select(*extract.columns, "action", "previous_sk", "customer_sk")


def store_priced_lines(store: Store, lines: DataFrame, prices: DataFrame) -> None:
    """Write the price history and priced lines that `merge_prices` updates incrementally."""
    with store.transaction():
        store.replace(PRICE_HISTORY, price_ranges(prices))
        history = broadcast_if_small(store.read(PRICE_HISTORY))
        store.replace(
            PRICED_LINES, with_invoice_range(with_prices(lines, history)), INVOICE_RANGE
        )


def merge_prices(store: Store, new_prices: DataFrame) -> DataFrame:
    """Merge new and backdated prices into the stored history and reprice the affected lines.

    Returns each stored price version with the ``action`` taken and its line counts before and
    after the merge.
    """
    version_keys = ["product_id", "valid_from"]
    old_history = store.read(PRICE_HISTORY)
    old_lines = store.read(PRICED_LINES)
    with store.transaction():
        all_prices = old_history.drop("valid_to").unionByName(new_prices)
        store.replace(PRICE_HISTORY, price_ranges(all_prices))
        history = store.read(PRICE_HISTORY)
        new_ranges = find_new_price_ranges(old_history, history)
        repriced = with_prices(old_lines.select(*LINE_COLUMNS), new_ranges).dropna(
            subset="price_from"
        )
        # The new ranges identify the stale lines, which avoids joining stored and repriced lines.
        store.restate(
            PRICED_LINES,
            with_invoice_range(repriced),
            lambda stored, _: find_unpriced_lines(stored, new_ranges),
        )

    line_counts = (
        union_with_tag({False: old_lines, True: store.read(PRICED_LINES)}, "merged")
        .groupBy("product_id", F.col("price_from").alias("valid_from"))
        .agg(
            F.expr("count_if(NOT merged) AS before"),
            F.expr("count_if(merged) AS after"),
        )
    )
    old_versions = old_history.selectExpr(
        *version_keys, "true AS existed", "valid_to AS old_end"
    )
    action = """CASE WHEN existed IS NULL THEN 'inserted'
                     WHEN valid_to <=> old_end THEN 'unchanged' ELSE 'shortened' END"""
    return (
        history.join(old_versions, version_keys, "left")
        .join(line_counts, version_keys, "left")
        .select(
            *version_keys,
            "valid_to",
            "price",
            F.expr(action).alias("action"),
            zero_if_null("before").alias("lines_before"),
            zero_if_null("after").alias("lines_after"),
        )
    )


def merge_sales(
    store: Store, delivery: Delivery, new_rows: Mapping[str, DataFrame], masters: Staged
) -> None:
    """Append a delivery to the three billing tables and recompute every affected invoice.

    Raw rows are stored alongside the lines because a detail may arrive before its header, and one
    late-arriving row changes its whole invoice's total and discount. Prices, products and discounts
    come from ``masters``. Duplicate rows can be legitimate, so reruns are detected by ``delivery``.
    """
    if store.has_applied(delivery):
        return
    with store.transaction(delivery):
        appends = [
            partial(store.append, name, new_rows[name]) for name in BILLING_TABLES
        ]
        run_concurrently(store.spark, appends)
        affected = masters.replacing(
            **{name: store.read(name) for name in BILLING_TABLES}
        )
        if SALES in store:
            affected = affected.narrowed(
                BILLING_TABLES, find_affected_invoices(new_rows)
            )
        _upsert_lines(store, SALES, affected.discounted_lines(), ["billing_id"])


def compare_invoice_totals(before: DataFrame, after: DataFrame) -> DataFrame:
    """Compare each invoice's line count and net amount across two snapshots of the stored sales."""
    return (
        union_with_tag({False: before, True: after}, "merged")
        .withColumn("net", to_money(F.col("net_amount")))
        .groupBy("billing_id")
        .agg(
            F.expr("count_if(NOT merged) AS lines_before"),
            F.expr("count_if(merged) AS lines_after"),
            F.expr("double(sum(net) FILTER (WHERE NOT merged)) AS net_before"),
            F.expr("double(sum(net) FILTER (WHERE merged)) AS net_after"),
        )
    )


def store_customer_lines(
    store: Store, staged: Staged, raw_customers: DataFrame, customer_type: str
) -> None:
    """Write staged lines enriched from one customer file. Unmatched customers keep their ID."""
    customer_lookup = _build_customer_lookup(raw_customers, customer_type)
    early_step, late_step = staged.party_steps(
        customer_lookup, "customer_id", with_customer_age
    )
    enriched = staged.billing.routes(early_step).each(late_step).united()
    lines = with_invoice_range(enriched.fillna({"customer_type": UNKNOWN}))
    store.replace(
        CUSTOMER_LINES, lines.withColumn("rekeyed", F.lit(False)), INVOICE_RANGE
    )


def rekey_customers(store: Store, raw_customers: DataFrame, customer_type: str) -> None:
    """Reassign stored lines from the unknown member to matching late-arriving customers.

    A customer's lines are either all known or all unknown, so ``customer_id`` is a safe upsert key.
    """
    unknown_lines = store.read(CUSTOMER_LINES).filter(F.col("customer_type") == UNKNOWN)
    lookups = {"customer_id": _build_customer_lookup(raw_customers, customer_type)}
    joined = balanced_lookup(
        unknown_lines.select(*LINE_COLUMNS), lookups, spread_by=["billing_id"]
    )
    rekeyed = with_customer_age(joined.filter("customer_type IS NOT NULL"))
    _upsert_lines(
        store,
        CUSTOMER_LINES,
        rekeyed.withColumn("rekeyed", F.lit(True)),
        ["customer_id"],
    )


def _upsert_lines(
    store: Store, table_name: str, lines: DataFrame, keys: Sequence[str]
) -> None:
    store.upsert(table_name, with_invoice_range(lines), keys, INVOICE_RANGE)


def _build_customer_lookup(raw_customers: DataFrame, customer_type: str) -> DataFrame:
    birth_dates = get_primary_birth_dates(clean_customers(raw_customers))
    return birth_dates.withColumn("customer_type", F.lit(customer_type))
