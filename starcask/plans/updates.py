"""Incremental load: apply new staging deliveries to a published warehouse.

A full rebuild shuffles and rewrites every sale. An incremental update scans the history for the
invoices and stock readings affected by the deliveries, and rewrites only their year partitions. It
produces the same rows as a rebuild. Existing rows keep their surrogate keys, except for lines of
restated invoices, which have no natural key and are assigned the next keys in the sequence.
"""

import logging
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starcask.errors import LoadError
from starcask.layers.employees import validate_employees
from starcask.layers.policy import Policy
from starcask.layers.staged import BILLING_TABLES, PARTY_SOURCES, Staged
from starcask.layers.stock import validate_stock
from starcask.operators.dimensions import (
    UNKNOWN_KEY,
    upsert_dimension,
    next_surrogate_key,
)
from starcask.operators.joins import broadcast_if_small, join_groups, lookup
from starcask.operators.ordering import number_within
from starcask.operators.rows import union_all
from starcask.operators.temporal import interval_join
from starcask.plans import dimensions, facts, impact
from starcask.plans.staging import delivered_since
from starcask.plans.star import PRIMARY_KEYS, as_declared
from starcask.plans.warehouse import (
    DUPLICATE_IDS,
    SALES_LOOKUPS,
    find_duplicate_party_ids,
)
from starcask.quality.keys import audit_keys, require_sound_keys
from starcask.session import run_concurrently
from starcask.sources.folders import materialize
from starcask.sources.store import REJECTED_SUFFIX, Store

log = logging.getLogger(__name__)


def update_warehouse(spark: SparkSession, warehouse_dir: str) -> Store:
    """Apply all deliveries staged since the last build or update in a single transaction.

    Uses the staging directory and policy of the last build. A failed update commits nothing, and
    the next run picks up its deliveries.
    """
    warehouse = Store(spark, warehouse_dir)
    if "fact_sales" not in warehouse:
        raise LoadError(f"{warehouse_dir} holds no warehouse to update")
    staging = Store(spark, warehouse.notes["staging_dir"])
    applied_version = warehouse.notes["staging_version"]
    if staging.version == applied_version:
        return warehouse
    if not staging.notes.get("last_full_load", 0) <= applied_version < staging.version:
        raise LoadError(
            "staging has been loaded anew, so the warehouse has to be rebuilt"
        )

    staged = Staged(spark, staging.read, Policy(**warehouse.notes["policy"]))
    increment = Staged(spark, partial(delivered_since, staging, applied_version))
    with warehouse.transaction():
        _IncrementalUpdate(warehouse, staged, increment).run()
        warehouse.note(staging_version=staging.version)
    return warehouse


class _IncrementalUpdate:
    """A single update run. ``staged`` holds all staged rows and ``increment`` only the new ones."""

    def __init__(self, warehouse: Store, staged: Staged, increment: Staged):
        self.warehouse = warehouse
        self.staged = staged
        self.arrived = increment
        self.old_versions = warehouse.read("dim_product")
        self.new_ranges = impact.find_new_price_ranges(
            self.old_versions, staged["prices"]
        )

    def run(self) -> None:
        """Update the dimensions, then the facts, and validate the keys of all new rows."""
        spark = self.warehouse.spark
        steps = (
            self.update_findings,
            self.merge_customers,
            self.merge_sellers,
            self.merge_products,
        )
        _, *changed_ids = run_concurrently(spark, steps)
        steps = partial(self.restate_sales, changed_ids), self.restate_stock
        new_sales, new_stock = run_concurrently(spark, steps)
        self.extend_calendar(new_sales, new_stock)
        require_sound_keys(
            audit_keys(self.warehouse, fact_sales=new_sales, fact_stock=new_stock)
        )

    def update_findings(self) -> None:
        """Refresh the duplicate id table and quarantine new rows that fail type conversion."""
        warehouse = self.warehouse
        increment = self.arrived
        warehouse.replace(DUPLICATE_IDS, find_duplicate_party_ids(self.staged))
        warehouse.append(
            "dim_employee" + REJECTED_SUFFIX,
            validate_employees(increment["employees"]).rejected,
        )
        warehouse.append(
            "fact_stock" + REJECTED_SUFFIX, validate_stock(increment["stock"]).rejected
        )

    def merge_customers(self) -> DataFrame:
        """Upsert the rows for incoming customer ids and return the ids with a new primary row."""
        ids = self.arrived.customer_ids
        if ids.isEmpty():
            return ids
        cleaned = self.staged.narrowed(PARTY_SOURCES["customer_id"], ids).customers
        geography = self.warehouse.read("dim_geography")
        rebuilt = dimensions.build_customer_dimension(
            dimensions.number_customers(cleaned), geography
        )
        return self._merge_parties("dim_customer", ids, rebuilt)

    def merge_sellers(self) -> DataFrame:
        """Upsert the rows for incoming employee ids and return the ids with a new primary row."""
        ids = self.arrived.sellers.select("employee_id")
        if ids.isEmpty():
            return ids
        employees = validate_employees(self.staged["employees"]).accepted.join(
            ids, "employee_id", "semi"
        )
        return self._merge_parties(
            "dim_employee", ids, dimensions.build_employee_dimension(employees)
        )

    def _merge_parties(
        self, table: str, ids: DataFrame, rebuilt: DataFrame
    ) -> DataFrame:
        """Upsert rebuilt dimension rows and return the ids with a new primary row.

        Natural ids are not unique, so the merge key is a row's attributes plus its row number among
        identical rows.
        """
        key = PRIMARY_KEYS[table]
        existing = self.warehouse.read(table)
        attributes = existing.drop(key, "is_primary").columns

        def with_merge_key(df: DataFrame) -> DataFrame:
            order_by = [F.desc("is_primary"), key]
            numbered = number_within(
                df.filter(F.col(key) != UNKNOWN_KEY), attributes, order_by, "place"
            )
            return numbered.select(
                key, F.struct(*attributes, "place").alias("identity"), "is_primary"
            )

        inputs = join_groups(existing, ids, ids.columns, "left_semi"), as_declared(
            rebuilt, table
        )
        target, source = run_concurrently(
            existing.sparkSession, [partial(with_merge_key, df) for df in inputs]
        )
        merged = upsert_dimension(
            target, source.drop(key), "identity", key, next_surrogate_key(existing, key)
        )
        changed = merged.filter("action != 'unchanged'").select(
            key, "identity.*", "is_primary"
        )
        self.warehouse.upsert(table, changed, [key])
        return changed.filter("is_primary").select(*ids.columns)

    def merge_products(self) -> DataFrame:
        """Add a version for each new price and refresh the catalog attributes of all versions.

        Return the ids of products whose capacity changed.
        """
        existing = self.old_versions
        prices = self.arrived["prices"]
        catalog = self.staged.catalog
        refreshed = lookup(
            existing.select("product_sk", *prices.columns), catalog, "product_id"
        )
        added = dimensions.build_product_dimension(
            prices, catalog, next_surrogate_key(existing, "product_sk")
        )
        self.warehouse.replace(
            "dim_product", as_declared(refreshed.unionByName(added), "dim_product")
        )
        capacity_columns = ["product_id", "capacity_liters"]
        return (
            refreshed.select(*capacity_columns)
            .subtract(existing.select(*capacity_columns))
            .select("product_id")
        )

    def restate_sales(self, changed_ids: list[DataFrame]) -> DataFrame:
        """Replace the fact rows of affected invoices, then validate and return the written rows."""
        staged = self.staged
        existing = self.warehouse.read("fact_sales")
        impact_rules = [
            *[(impact.invoices_with, ids) for ids in changed_ids],
            (impact.repriced_invoices, self.new_ranges),
            (
                partial(impact.rediscounted_invoices, fact_sales=existing),
                self.arrived.discount_rules,
            ),
        ]
        # Each rule scans the history, so skip those with no input changes.
        invoice_ids = [
            rule(staged, changes)
            for rule, changes in impact_rules
            if not changes.isEmpty()
        ]
        invoice_ids = union_all(
            [impact.find_affected_invoices(self.arrived), *invoice_ids]
        )
        affected = staged.narrowed(BILLING_TABLES, invoice_ids)
        control_totals = facts.count_lines(affected)
        log.info("restating %d sale lines", control_totals.lines)
        if not control_totals.lines:
            return existing.limit(0)
        first_key = next_surrogate_key(existing, "sale_sk", 1)
        lookups = map(self.warehouse.read, SALES_LOOKUPS)
        rebuilt = facts.build_sales_fact(affected, *lookups, control_totals, first_key)
        self.warehouse.upsert("fact_sales", rebuilt, ["invoice_id"])
        restated = self.warehouse.read("fact_sales").filter(
            F.col("sale_sk") >= first_key
        )
        facts.require_all_lines(restated, control_totals, first_key)
        return restated

    def restate_stock(self) -> DataFrame:
        """Remap readings covered by new product versions, then append and return new readings."""
        existing = self.warehouse.read("fact_stock")
        versions = self.warehouse.read("dim_product")
        if not self.new_ranges.isEmpty():
            self.warehouse.upsert(
                "fact_stock", self._relinked(existing, versions), ["stock_sk"]
            )
        readings = validate_stock(self.arrived["stock"]).accepted
        if readings.isEmpty():
            return existing.limit(0)
        added = facts.stock_fact(
            readings, versions, next_surrogate_key(existing, "stock_sk", 1)
        )
        self.warehouse.append("fact_stock", added)
        return added

    def _relinked(self, existing: DataFrame, versions: DataFrame) -> DataFrame:
        """Return existing readings in a new price range, with that version's ``product_sk``.

        Rows keep their ``stock_sk``. A fact row without a version does not identify its product, so
        readings are looked up in staging and matched one-to-one to fact rows with the same values.
        """
        join_keys = ["old_version", "date_sk", "quantity"]
        old_version_expr = "IF(valid_from IS NULL, NULL, struct(product_id, valid_from)) AS old_version"

        def get_affected_readings(source: Staged) -> DataFrame:
            readings = validate_stock(source["stock"]).accepted
            timestamp_expr = "CAST(date_sk AS timestamp_ntz)"
            return interval_join(
                readings, self.new_ranges, ["product_id"], timestamp_expr, "left_semi"
            )

        loaded = get_affected_readings(self.staged).exceptAll(
            get_affected_readings(self.arrived)
        )
        previous = facts.with_product_version(loaded, self.old_versions).selectExpr(
            *loaded.columns, old_version_expr
        )
        key_mapping = materialize(
            facts.with_product_version(previous, versions).select(
                *join_keys, "product_sk"
            )
        )
        version_lookup = broadcast_if_small(
            self.old_versions.selectExpr("product_sk", old_version_expr)
        )
        fact_rows = lookup(existing, version_lookup, "product_sk").drop("product_sk")
        candidates = join_groups(
            fact_rows, broadcast_if_small(key_mapping), join_keys, "left_semi"
        )
        join_sides = (candidates, "stock_sk"), (key_mapping, "product_sk")
        numbered = [
            number_within(df, join_keys, [sort_key], "place")
            for df, sort_key in join_sides
        ]
        return join_groups(*numbered, [*join_keys, "place"], "inner")

    def extend_calendar(self, *new_facts: DataFrame) -> None:
        """Extend the calendar to cover the years of the new facts and refresh the holiday flags."""
        dates = union_all([self.warehouse.read("dim_calendar"), *new_facts]).select(
            "date_sk"
        )
        calendar = dimensions.build_calendar_dimension(dates, self.staged["holidays"])
        self.warehouse.replace("dim_calendar", as_declared(calendar, "dim_calendar"))
