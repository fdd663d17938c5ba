"""Tests that streaming matches batch results despite out-of-order data, restarts and replays."""

import random
from collections import Counter, defaultdict
from datetime import timedelta
from functools import partial
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from starcask.layers.staged import Staged
from starcask.operators import joins, skew
from starcask.sources.store import REJECTED_SUFFIX, Store
from starcask.streaming import billing, stock
from starcask.streaming.feeds import start_inbox_stream
from starcask.streaming.runtime import read_source_stream
from tests.comparison import (
    assert_same_rows,
    sort_rows,
    collect_sorted_rows,
    run_statement,
)
from tests.tables import make_edge_case_tables, write_rows, write_tables

TABLES = make_edge_case_tables()


@pytest.fixture
def masters(spark, odd_dir):
    return Staged.open(spark, odd_dir)


@pytest.fixture
def feed(spark, tmp_path, monkeypatch):
    """Stream randomly ordered rows in three batches, crashing and restarting after commit two."""

    def run(start_query, *sources):
        for source in sources:
            rows = random.Random(5).sample(TABLES[source], len(TABLES[source]))
            for batch_id in range(3):
                write_rows(
                    tmp_path / source / f"{batch_id}.parquet", source, rows[batch_id::3]
                )

        def process_available(store):
            streams = [
                read_source_stream(spark, name, str(tmp_path / name), 1)
                for name in sources
            ]
            start_query(*streams, store=store).awaitTermination()

        failing_store = Store(spark, str(tmp_path / "store"))
        original_commit = failing_store._commit
        should_continue = iter([True, False])

        def commit_then_crash():
            original_commit()
            if not next(should_continue):
                raise InterruptedError("power cut")

        monkeypatch.setattr(failing_store, "_commit", commit_then_crash)
        with pytest.raises(Exception, match="power cut"):
            process_available(failing_store)
        process_available(Store(spark, failing_store.root))
        return Store(spark, failing_store.root)

    return run


def test_readings_are_appended_exactly_once(feed, masters, odd_dir):
    store = feed(partial(stock.ingest_stock, masters=masters), "stock")
    stored_df = store.read(stock.READINGS)
    assert collect_sorted_rows(stored_df.drop("product_valid_from")) == sort_rows(
        tuple(row.values()) for row in run_statement(odd_dir, "accepted_readings")
    )
    assert collect_sorted_rows(stored_df.drop("product_id")) == sort_rows(
        (row["date_sk"], row["quantity"], row["product_valid_from"])
        for row in run_statement(odd_dir, "stock_fact_rows")
    )
    assert stored_df.count() + store.read(
        stock.READINGS + REJECTED_SUFFIX
    ).count() == len(TABLES["stock"])


def test_late_reading_does_not_overwrite_newer_reading(feed, odd_dir):
    readings = defaultdict(list)
    for row in run_statement(odd_dir, "timed_readings"):
        readings[row["product_id"]].append((row["read_at"], row["quantity"]))
    stored_df = feed(stock.track_current_stock, "stock").read(stock.CURRENT_STOCK)
    assert collect_sorted_rows(stored_df) == sorted(
        (key, *max(history), len(history)) for key, history in readings.items()
    )


def test_legacy_rows_merge_across_batches(feed, odd_dir):
    stored_df = feed(billing.merge_legacy_stream, "billing_legacy").read(
        billing.LEGACY_LINES
    )
    expected = run_statement(odd_dir, "merged_legacy_lines")
    assert collect_sorted_rows(stored_df) == sort_rows(
        tuple(row.values()) for row in expected
    )


def _get_current_system_lines(data_dir):
    lines = run_statement(data_dir, "price_billing_lines")
    return [line for line in lines if line["source_system"] == "Sis nuevo"]


def test_headers_and_details_join_in_any_arrival_order(feed, odd_dir):
    store = feed(billing.assemble_invoices, "billing", "billing_detail")
    stored_df = store.read(billing.CURRENT_LINES)
    columns = stored_df.columns
    expected = [
        tuple(line[name] for name in columns)
        for line in _get_current_system_lines(odd_dir)
    ]
    assert collect_sorted_rows(stored_df) == sort_rows(expected)


def test_late_lines_update_daily_totals(feed, masters, odd_dir):
    daily_lines = defaultdict(list)
    for line in _get_current_system_lines(odd_dir):
        daily_lines[
            line["billed_at"] and line["billed_at"].date(), line["region"]
        ].append(line)

    def aggregate_lines(lines):
        gross_amounts = [
            round(line["gross_amount"], 6)
            for line in lines
            if line["gross_amount"] is not None
        ]
        unpriced_count = sum(line["unit_price"] is None for line in lines)
        return len(lines), unpriced_count, sum(gross_amounts) if gross_amounts else None

    store = feed(partial(billing.track_daily_gross, masters=masters), "billing_detail")
    totals_df = store.read(billing.DAILY_GROSS)
    totals_df = totals_df.withColumn(
        "gross_amount", totals_df.gross_amount.cast("double")
    )
    assert_same_rows(
        collect_sorted_rows(totals_df),
        [(*key, *aggregate_lines(lines)) for key, lines in daily_lines.items()],
    )


def test_duplicate_headers_are_counted_once(feed, masters, odd_dir):
    customer_ids = {
        row["customer_id"] for row in run_statement(odd_dir, "primary_customer_rows")
    }
    employee_ids = {
        row["employee_id"] for row in run_statement(odd_dir, "typed_employees")
    }
    weekly_counts = defaultdict(Counter)
    for _, _, branch_id, billed_at, customer_id, employee_id in set(TABLES["billing"]):
        week_start = billed_at and billed_at.date() - timedelta(billed_at.weekday())
        counts = weekly_counts[branch_id, week_start]
        counts.update(
            all=1,
            buyers=customer_id not in customer_ids,
            sellers=employee_id not in employee_ids,
        )
    store = feed(partial(billing.monitor_orphans, masters=masters), "billing")
    assert collect_sorted_rows(store.read(billing.ORPHAN_COUNTS)) == sort_rows(
        (*key, *counts.values()) for key, counts in weekly_counts.items()
    )


@pytest.mark.parametrize(
    "table", [billing.CURRENT_LINES, billing.DAILY_GROSS, billing.LEGACY_LINES]
)
def test_late_rows_scan_only_affected_partitions(spark, tmp_path, monkeypatch, table):
    monkeypatch.setattr("starcask.layers.billing.INVOICES_PER_RANGE", 10)
    headers = [(invoice_id, "N", 1, None, 1, 1) for invoice_id in range(60)]
    staging_dir = write_tables(tmp_path / "staging", billing=headers)
    write_rows(tmp_path / "billing" / "all.parquet", "billing", headers)

    def ingest_batch(batch_id, invoice_ids):
        detail_rows = [(invoice_id, 1, 1) for invoice_id in invoice_ids]
        legacy_rows = [
            (invoice_id, invoice_id, None, 1, 1, batch_id, 1, "N")
            for invoice_id in invoice_ids
        ]
        write_rows(
            tmp_path / "billing_detail" / f"{batch_id}.parquet",
            "billing_detail",
            detail_rows,
        )
        write_rows(
            tmp_path / "billing_legacy" / f"{batch_id}.parquet",
            "billing_legacy",
            legacy_rows,
        )
        store = Store(spark, str(tmp_path / "store"))
        start_inbox_stream(table, str(tmp_path), store, staging_dir).awaitTermination()
        return store

    unaffected_files = Path(ingest_batch(1, range(60)).root).glob(
        "**/_invoice_range=[1-4]/*.parquet"
    )
    backups = {file: file.read_bytes() for file in unaffected_files}
    # Temporarily corrupt the unaffected partitions so the next batch fails if it reads them.
    for file in backups:
        file.write_bytes(b"unreadable")
    store = ingest_batch(2, [0, 59])
    for file, content in backups.items():
        file.write_bytes(content)
    count_expr = "sum(line_count)" if table == billing.DAILY_GROSS else "count(*)"
    assert len(backups) >= 4 and collect_sorted_rows(
        store.read(table).selectExpr(count_expr)
    ) == [(62,)]


def test_skewed_customer_is_spread_across_partitions_without_broadcast(
    spark, masters, tmp_path, settings, monkeypatch
):
    settings(
        {
            "spark.sql.adaptive.enabled": "false",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        }
    )
    monkeypatch.setattr(joins, "is_small", lambda *_: False)
    monkeypatch.setattr(skew, "HEAVY_ROWS", 50)
    hot_key_counts = []

    def spy_lookup(*args):
        joined_df = joins.balanced_lookup(*args)
        counts_df = joined_df.groupBy(F.spark_partition_id()).agg(
            F.expr("count_if(customer_id = 1000)")
        )
        hot_key_counts.extend(count for _, count in counts_df.collect())
        return joined_df

    monkeypatch.setattr(billing, "balanced_lookup", spy_lookup)
    headers = [
        (n, "N", 1, None, 5_000 + n if n % 3 else 1_000, n) for n in range(3_000)
    ]
    write_rows(tmp_path / "in" / "1.parquet", "billing", headers)
    store = Store(spark, str(tmp_path / "store"))
    header_stream = read_source_stream(spark, "billing", str(tmp_path / "in"))
    billing.monitor_orphans(header_stream, masters, store).awaitTermination()
    assert sum(hot_key_counts) == 1_000 and max(hot_key_counts) < 250
    assert store.read(billing.ORPHAN_COUNTS).first().unknown_customers == 3_000
