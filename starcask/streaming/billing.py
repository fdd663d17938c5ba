"""Streaming billing loads. ``every`` is the trigger interval passed to `start_feed`.

History is partitioned by invoice number range. A batch reads and rewrites only the partitions it
has rows in, so its cost does not grow with the history, even for late-arriving rows.
"""

import uuid
from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from starcask.functions.dates import week_start
from starcask.functions.measures import sum_money, sum_columns
from starcask.layers.billing import (
    INVOICE_RANGE,
    LINE_COLUMNS,
    assemble_lines,
    merge_legacy_rows,
    sample_invoice_keys,
    clean_invoice_headers,
    clean_legacy_billing,
    with_invoice_range,
)
from starcask.layers.staged import Staged
from starcask.operators.joins import (
    MAX_NARROW_BROADCAST_ROWS,
    balanced_lookup,
    broadcast_if_small,
)
from starcask.operators.rows import union_with_tag
from starcask.session import run_concurrently
from starcask.sources.folders import materialize
from starcask.sources.store import Store
from starcask.streaming.runtime import held, start_feed

LEGACY_LINES = "legacy_lines"
CURRENT_LINES = "current_lines"
SEEN_HEADERS = "seen_headers"
SEEN_DETAILS = "seen_details"
STAGED_HEADERS = "staged_headers"
DAILY_GROSS = "daily_gross"
ORPHAN_COUNTS = "orphan_counts"


def merge_legacy_stream(
    legacy: DataFrame, store: Store, every: str | None = None
) -> StreamingQuery:
    """Maintain one aggregated line per invoice and product, upserting only the changed lines."""
    lines = merge_legacy_rows(clean_legacy_billing(legacy))
    key_columns = lines.drop("quantity", "source_rows").columns
    upsert = partial(
        store.upsert, LEGACY_LINES, keys=key_columns, partition_by=INVOICE_RANGE
    )
    return start_feed(
        with_invoice_range(lines), store, LEGACY_LINES, upsert, "update", every
    )


def assemble_invoices(
    billing: DataFrame, details: DataFrame, store: Store, every: str | None = None
) -> StreamingQuery:
    """Append each sale line once, as soon as both its header and its detail have arrived.

    A matching row may arrive arbitrarily late, so all rows must be retained. They are stored in
    tables rather than join state, where one huge invoice could not be split across tasks.
    """
    headers = clean_invoice_headers(billing)
    columns = [name for name in LINE_COLUMNS if name != "source_system"]

    def process_batch(batch: DataFrame) -> None:
        new_headers = batch.filter("is_header").select(*headers.columns)
        new_details = batch.filter("NOT is_header").select(*details.columns)
        history = new_headers.limit(0), new_details.limit(0)
        if SEEN_HEADERS in store:
            history = _read_matching_invoices(store, batch, SEEN_HEADERS, SEEN_DETAILS)
        with held(history[0]) as old_headers, held(history[1]) as old_details:
            all_headers = old_headers.union(new_headers)
            key_sample = sample_invoice_keys(
                headers=all_headers, details=old_details.union(new_details)
            )
            lines = assemble_lines(all_headers, new_details, key_sample).unionByName(
                assemble_lines(new_headers, old_details, key_sample)
            )
            new_rows_by_table = {
                CURRENT_LINES: lines.select(*columns),
                SEEN_HEADERS: new_headers,
                SEEN_DETAILS: new_details,
            }
            run_concurrently(
                store.spark,
                [partial(append, *item) for item in new_rows_by_table.items()],
            )

    def append(name: str, df: DataFrame) -> None:
        store.append(name, with_invoice_range(df), INVOICE_RANGE)

    tagged_rows = union_with_tag({True: headers, False: details}, "is_header")
    keyed_rows = tagged_rows.filter("billing_id IS NOT NULL")
    return start_feed(keyed_rows, store, CURRENT_LINES, process_batch, every=every)


def track_daily_gross(
    details: DataFrame, masters: Staged, store: Store, every: str | None = None
) -> StreamingQuery:
    """Update line counts and exact gross revenue by day and sales region as details arrive.

    The staged headers are copied into the store once per staging load, partitioned by invoice
    range.
    """
    origin = masters.origin() or {"run": uuid.uuid4().hex}

    def process_batch(batch: DataFrame) -> None:
        if store.notes.get(STAGED_HEADERS) != origin:
            headers = with_invoice_range(clean_invoice_headers(masters["billing"]))
            store.replace(
                STAGED_HEADERS, headers.hint("rebalance", INVOICE_RANGE), INVOICE_RANGE
            )
            store.note(**{STAGED_HEADERS: origin})
        (matched_headers,) = _read_matching_invoices(store, batch, STAGED_HEADERS)
        lines = assemble_lines(
            matched_headers,
            batch,
            sample_invoice_keys(headers=matched_headers, details=batch),
        )
        totals = (
            masters.with_prices(lines)
            .groupBy(F.expr("date(billed_at) AS sale_date"), "region")
            .agg(
                F.count("*").alias("line_count"),
                F.count_if(F.isnull("unit_price")).alias("unpriced_lines"),
                sum_money("gross_amount").alias("gross_amount"),
            )
        )
        _add_to_totals(store, DAILY_GROSS, totals, ["sale_date", "region"])

    return start_feed(details, store, DAILY_GROSS, process_batch, every=every)


def monitor_orphans(
    billing: DataFrame, masters: Staged, store: Store, every: str | None = None
) -> StreamingQuery:
    """Count deduplicated invoice headers with unknown customers or sellers by branch and week."""
    buyers = materialize(
        masters.customer_ids.distinct().selectExpr("customer_id", "true AS buyer")
    )
    sellers = materialize(masters.sellers.selectExpr("employee_id", "true AS seller"))

    def process_batch(new_headers: DataFrame) -> None:
        party_lookups = {"employee_id": sellers, "customer_id": buyers}
        counts = (
            balanced_lookup(
                new_headers, party_lookups, ["billing_id"], MAX_NARROW_BROADCAST_ROWS
            )
            .groupBy("branch_id", week_start("billed_at").alias("week_start"))
            .agg(
                F.count("*").alias("headers"),
                F.count_if(F.isnull("buyer")).alias("unknown_customers"),
                F.count_if(F.isnull("seller")).alias("unknown_employees"),
            )
        )
        _add_to_totals(store, ORPHAN_COUNTS, counts, ["branch_id", "week_start"])

    return start_feed(
        billing.dropDuplicates(), store, ORPHAN_COUNTS, process_batch, every=every
    )


def _read_matching_invoices(
    store: Store, batch: DataFrame, *names: str
) -> list[DataFrame]:
    """Read the rows of each named table whose ``billing_id`` appears in the batch."""
    billing_ids = batch.select("billing_id").dropna()
    ranges = with_invoice_range(billing_ids).select(INVOICE_RANGE).distinct().collect()
    join_keys = broadcast_if_small(billing_ids.distinct(), MAX_NARROW_BROADCAST_ROWS)
    pruned_tables = [
        store.read(name, partitions=[range_id for (range_id,) in ranges])
        for name in names
    ]
    return [df.join(join_keys, "billing_id", "left_semi") for df in pruned_tables]


def _add_to_totals(
    store: Store, name: str, totals: DataFrame, keys: Sequence[str]
) -> None:
    """Increment totals for existing keys and insert new keys. Rewrites the table, which is small."""
    if name in store:
        measures = sum_columns(*totals.drop(*keys).columns)
        totals = store.read(name).unionByName(totals).groupBy(*keys).agg(*measures)
    store.replace(name, totals)
