"""Test that incremental loads are idempotent and match a full load."""

from collections import defaultdict

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from starcask.layers.staged import BILLING_TABLES, Staged
from starcask.plans import merges
from starcask.sources.store import Delivery, Store
from tests.comparison import (
    STATEMENTS,
    assert_same_rows,
    assert_same_table,
    collect_sorted_rows,
    run_sql,
)
from tests.tables import ts, make_df, make_edge_case_tables, write_tables


@pytest.fixture
def store(spark, tmp_path):
    return Store(spark, str(tmp_path / "store"))


def test_customer_merge_preserves_surrogate_keys(spark, store):
    def merge(*rows):
        source_df = make_df(spark, "customer_id bigint, full_name string", rows)
        return collect_sorted_rows(merges.merge_customers(store, source_df))

    assert merge() == []
    merge((5, "a"), (6, None), (7, "c"), (8, None))
    source_rows = [(1, "new"), (5, None), (6, None), (8, "d"), (9, None)]
    assert merge(*source_rows) == [
        (1, "new", "inserted", None, 14),
        (5, None, "updated", 10, 10),
        (6, None, "unchanged", 11, 11),
        (7, "c", "kept", 12, 12),
        (8, "d", "updated", 13, 13),
        (9, None, "inserted", None, 15),
    ]
    stored_rows = collect_sorted_rows(store.read(merges.CUSTOMERS))
    assert {row[2] for row in merge(*source_rows)} == {"unchanged", "kept"}
    assert collect_sorted_rows(store.read(merges.CUSTOMERS)) == stored_rows


@pytest.mark.parametrize(
    "late", ["price >= 2.5", "price < 2.5", "month(valid_from) = 1", "true"]
)
def test_price_merge_reprices_stored_lines(spark, odd_dir, store, late):
    staged = Staged.open(spark, odd_dir)
    initial_prices_df = staged["prices"].filter(f"({late}) IS NOT TRUE")
    merges.store_priced_lines(store, staged.unified_lines(), initial_prices_df)
    expected = run_sql(odd_dir, STATEMENTS["price_billing_lines"])
    for _ in range(2):
        report_df = merges.merge_prices(store, staged["prices"].filter(late))
        assert_same_table(store.read(merges.PRICED_LINES), expected)
    assert report_df.filter(
        "action != 'unchanged' OR lines_before != lines_after"
    ).isEmpty()


@pytest.fixture
def deliveries(spark, tmp_path):
    """Split the edge-case billing rows into three batches so invoices and duplicates span batches."""
    tables = make_edge_case_tables()

    def stage_batch(batch_id):
        rows = {name: tables[name][batch_id::3] for name in BILLING_TABLES}
        return Staged.open(
            spark, write_tables(tmp_path / str(batch_id), **{**tables, **rows})
        )

    return [stage_batch(batch_id) for batch_id in range(3)]


def test_late_arriving_rows_restate_invoices(odd_dir, store, deliveries):
    snapshots = []
    for batch_id in (2, 1, 2, 0, 1):
        batch = deliveries[batch_id]
        merges.merge_sales(store, Delivery("billing", batch_id), batch, masters=batch)
        snapshots.append(store.read(merges.SALES))
    assert_same_table(
        snapshots[-1], run_sql(odd_dir, STATEMENTS["discount_billing_lines"])
    )

    amounts_by_invoice = defaultdict(lambda: ([], []))
    for index, snapshot_df in enumerate((snapshots[0], snapshots[-1])):
        for line in snapshot_df.collect():
            amounts_by_invoice[line.billing_id][index].append(line.net_amount)

    def sum_non_null(values):
        non_null = [round(value, 6) for value in values if value is not None]
        return sum(non_null) if non_null else None

    assert_same_rows(
        collect_sorted_rows(merges.compare_invoice_totals(snapshots[0], snapshots[-1])),
        [
            (billing_id, *map(len, amounts), *map(sum_non_null, amounts))
            for billing_id, amounts in amounts_by_invoice.items()
        ],
    )


def test_failed_merge_leaves_stored_tables_unchanged(spark, store, deliveries):
    first_batch, second_batch, _ = deliveries
    merges.merge_sales(store, Delivery("billing", 1), first_batch, first_batch)
    before = {
        name: collect_sorted_rows(store.read(name))
        for name in (merges.SALES, *BILLING_TABLES)
    }
    failing_df = first_batch["prices"].withColumn(
        "price", F.raise_error("stop").cast("double")
    )
    with pytest.raises(PySparkException):
        merges.merge_sales(
            store,
            Delivery("billing", 2),
            second_batch,
            first_batch.replacing(prices=failing_df),
        )
    reopened_store = Store(spark, store.root)
    assert not reopened_store.has_applied(Delivery("billing", 2))
    assert {
        name: collect_sorted_rows(reopened_store.read(name)) for name in before
    } == before


def test_late_arriving_file_rekeys_only_unknown_customers(spark, store, tmp_path):
    billed_at = ts("2020-06-01")
    data_dir = write_tables(
        tmp_path,
        billing_legacy=[
            (n, n, billed_at, c, 1, 1, 1, "N") for n, c in enumerate([1, 2, 2, 3, None])
        ],
        customers_retail=[(1, "a", "1/1/1990", None, None, None)],
        customers_wholesale=[
            (customer_id, "b", birth_date, None, None, None)
            for customer_id, birth_date in [
                (1, "1/1/2010"),
                (2, "?"),
                (2, "1/1/1954"),
                (None, "1/1/2000"),
            ]
        ],
    )
    staged = Staged.open(spark, data_dir)
    merges.store_customer_lines(store, staged, staged["customers_retail"], "Retail")
    for _ in range(2):
        merges.rekey_customers(store, staged["customers_wholesale"], "Wholesale")
        columns = "customer_id", "customer_type", "customer_age", "age_band", "rekeyed"
        assert collect_sorted_rows(
            store.read(merges.CUSTOMER_LINES).select(*columns)
        ) == [
            (None, "Desconocido", None, None, False),
            (1, "Retail", 30, 3, False),
            (2, "Wholesale", 66, 5, True),
            (2, "Wholesale", 66, 5, True),
            (3, "Desconocido", None, None, False),
        ]
