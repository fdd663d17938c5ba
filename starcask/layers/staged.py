"""Staged source tables and the derived layers shared by all jobs."""

import threading
from collections.abc import Callable, Sequence
from functools import cache, cached_property, partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starcask.layers import customers, employees, products, sales
from starcask.layers.billing import (
    LINE_COLUMNS,
    Billing,
    Routes,
    Transform,
    as_is,
    filter_complete_lines,
    fold_region,
)
from starcask.layers.policy import STANDARD_POLICY, Policy
from starcask.operators.joins import (
    MAX_NARROW_BROADCAST_ROWS,
    broadcast_lookup,
    is_small,
    build_key_filter,
    lookup,
)
from starcask.operators.packed import build_packed_lookup
from starcask.operators.rules import find_skewed_time_buckets
from starcask.operators.skew import SkewedKeys, find_skewed_keys
from starcask.session import run_concurrently
from starcask.sources.folders import Folder, hash_file_listing, materialize
from starcask.sources.schemas import SOURCE_SCHEMAS
from starcask.sources.store import Store

BILLING_TABLES = ("billing", "billing_detail", "billing_legacy")
# Name of the optional staged table of discounted lines, and of the note recording its store version.
SALE_LINES = "sale_lines"

# Maximum row count for broadcasting each source. Temporal joins explode a price into up to 71 year
# buckets and n rules into up to n * (2n + 853) cells, so no broadcast exceeds 4M narrow rows.
BROADCAST_LIMITS = {
    "products": 200_000,
    "prices": 50_000,
    "discounts": 1_000,
    "customers_retail": MAX_NARROW_BROADCAST_ROWS,
    "customers_wholesale": MAX_NARROW_BROADCAST_ROWS,
    "employees": MAX_NARROW_BROADCAST_ROWS,
}

# Master data sources for each party to a sale, by join key.
PARTY_SOURCES = {
    "customer_id": ("customers_retail", "customers_wholesale"),
    "employee_id": ("employees",),
}


class Staged:
    """Provides the twelve staged tables by name, and the cleaned layers derived from them.

    Building a layer briefly profiles the data to find which tables are small enough to broadcast
    and which keys are skewed. This affects only the query plan, never the result.

    ``origin`` returns lineage metadata identifying the current table contents, if known. When
    precomputed discounted lines are passed as ``stored_lines``, the sales layers scan those.
    """

    def __init__(
        self,
        spark: SparkSession,
        read: Callable[[str], DataFrame],
        policy: Policy = STANDARD_POLICY,
        origin: Callable[[], dict] = dict,
        stored_lines: DataFrame | None = None,
    ):
        self.spark = spark
        self.policy = policy
        self.origin = cache(origin)
        self._stored_lines = stored_lines
        self._read = cache(read)
        self._is_small = cache(self._check_size)
        self._heavy = cache(self._sample_key)
        self._billing: Billing | None = None
        self._billing_lock = threading.Lock()

    @classmethod
    def open(
        cls, spark: SparkSession, data_dir: str, policy: Policy = STANDARD_POLICY
    ) -> "Staged":
        """Open a staging store, or a directory containing a ``<table>.parquet`` for each source."""
        return cls.of(Store(spark, data_dir), policy)

    @classmethod
    def of(cls, store: Store, policy: Policy = STANDARD_POLICY) -> "Staged":
        """Wrap an open store. Missing tables fall back to ``<table>.parquet`` in its directory."""
        spark, data_dir = store.spark, store.root

        def read_table(name: str) -> DataFrame:
            if name in store:
                return store.read(name)
            return spark.read.schema(SOURCE_SCHEMAS[name]).parquet(
                f"{data_dir}/{name}.parquet"
            )

        def get_lineage() -> dict:
            fallback_files = [
                f"{name}.parquet" for name in SOURCE_SCHEMAS if name not in store
            ]
            return {
                "staging_dir": Folder(spark, data_dir).location,
                "staging_version": store.version,
                "staging_files": hash_file_listing(spark, data_dir, fallback_files),
            }

        can_reuse = (
            policy == STANDARD_POLICY and store.notes.get(SALE_LINES) == store.version
        )
        return cls(
            spark,
            read_table,
            policy,
            get_lineage,
            store.read(SALE_LINES) if can_reuse else None,
        )

    def __getitem__(self, name: str) -> DataFrame:
        return self._read(name)

    def replacing(self, **tables: DataFrame) -> "Staged":
        """Return a copy with the given tables overridden."""

        def read_table(name: str) -> DataFrame:
            return tables[name] if name in tables else self[name]

        return Staged(self.spark, read_table, self.policy)

    def narrowed(self, names: Sequence[str], keys: DataFrame) -> "Staged":
        """Return a copy with the named tables filtered to ``keys``, using null-safe equality.

        The filtered rows are materialized so that each full table is scanned only once.
        """
        key_filter = build_key_filter(materialize(keys.distinct()), keep=True)
        filtered = [key_filter(self[name]) for name in names]
        materialized = run_concurrently(
            self.spark, [partial(materialize, rows) for rows in filtered]
        )
        return self.replacing(**dict(zip(names, materialized)))

    # Master data

    @cached_property
    def raw_customers(self) -> DataFrame:
        """The union of both customer sources, before cleaning."""
        return customers.unite_customers(
            self["customers_retail"], self["customers_wholesale"]
        )

    @cached_property
    def customers(self) -> DataFrame:
        """The cleaned customer master, which may contain duplicate ids."""
        return customers.clean_customers(self.raw_customers, self.policy)

    @cached_property
    def customer_ids(self) -> DataFrame:
        """The ids from both customer sources, including duplicates."""
        return (
            self["customers_retail"]
            .union(self["customers_wholesale"])
            .select("customer_id")
        )

    @cached_property
    def sellers(self) -> DataFrame:
        """Valid employees, deduplicated to the primary row per id."""
        return employees.deduplicate_employees(
            employees.validate_employees(self["employees"]).accepted
        )

    @cached_property
    def catalog(self) -> DataFrame:
        """One row of attributes per product id, priced or not, for joining to facts."""
        return self._for_joining(self._described_products, "products")

    @cached_property
    def _described_products(self) -> DataFrame:
        return products.extract_product_attributes(self["products"])

    @cached_property
    def price_ranges(self) -> DataFrame:
        """The price versions, for joining to facts."""
        return self._for_joining(products.price_ranges(self["prices"]), "prices")

    @cached_property
    def discount_rules(self) -> DataFrame:
        """The discount rules, for joining to facts."""
        return self._for_joining(sales.discount_rules(self["discounts"]), "discounts")

    def with_product(self, rows: DataFrame, *attributes: str) -> DataFrame:
        """Add product attributes. Unpriced products get nulls, matching the product dimension."""
        product_attrs = self._described_products.select("product_id", *attributes)
        priced = product_attrs.join(self["prices"], "product_id", "left_semi")
        lookup_fn = broadcast_lookup if self._is_small("products") else lookup
        return lookup_fn(rows, priced, "product_id")

    def with_party(
        self, sales_rows: DataFrame, party: DataFrame, key: str
    ) -> DataFrame:
        """Join a few narrow customer or seller columns onto billing rows.

        Master tables too large to broadcast use a shuffle join, with skewed keys salted.
        """
        if all(map(self._is_small, PARTY_SOURCES[key])):
            return broadcast_lookup(sales_rows, party, key)
        skewed_keys = self._heavy(key)
        return lookup(
            sales_rows, party, key, skewed_keys, spread_by=["billing_id", "billed_at"]
        )

    def party_steps(
        self, party: DataFrame, key: str, transform: Transform
    ) -> tuple[Transform, Transform]:
        """Return a (billing row, sale line) pair of steps applying `with_party`, then ``transform``.

        One of the two is always a no-op. A master table that can be broadcast, packed if necessary,
        is joined to the lines so that its columns are never shuffled. A larger one is joined to the
        billing rows, which are fewer and narrower.
        """
        if all(map(self._is_small, PARTY_SOURCES[key])):
            map_side_join = partial(self.with_party, party=party, key=key)
        else:
            map_side_join = build_packed_lookup(party, key)
        if map_side_join:
            return as_is, lambda lines: transform(map_side_join(lines))
        return lambda rows: transform(self.with_party(rows, party, key)), as_is

    def with_customer_ages(self, sales_rows: DataFrame) -> DataFrame:
        """Add the customer's age and age band at the time of sale."""
        birth_dates = customers.get_primary_birth_dates(self.customers)
        return sales.with_customer_age(
            self.with_party(sales_rows, birth_dates, "customer_id")
        )

    def with_employee_ages(self, sales_rows: DataFrame) -> DataFrame:
        """Add the seller's age and tenure at the time of sale."""
        employee_dates = self.sellers.select("employee_id", "birth_date", "hire_date")
        return sales.with_employee_age(
            self.with_party(sales_rows, employee_dates, "employee_id")
        )

    def with_ages(self, sales_rows: DataFrame) -> DataFrame:
        """Add the ages of both customer and seller."""
        return self.with_employee_ages(self.with_customer_ages(sales_rows))

    def with_prices(
        self, lines: DataFrame, ranges: DataFrame | None = None
    ) -> DataFrame:
        """Price lines using `price_ranges`, or custom ``ranges`` with additional columns."""
        versions = self.price_ranges if ranges is None else ranges
        return sales.with_prices(
            lines, versions, self._heavy_if_shuffled("prices", "product_id")
        )

    def with_liters(self, priced: DataFrame) -> DataFrame:
        """Add each priced line's volume."""
        skewed_keys = self._heavy_if_shuffled("products", "product_id")
        return sales.with_liters(priced, self.catalog, skewed_keys)

    def with_discounts(self, lines: DataFrame, **over_eligible: Column) -> DataFrame:
        """Apply the best matching discount rule to lines that already have ``invoice_total``."""
        skewed_keys = self._heavy_if_shuffled("discounts", "billed_at")
        return sales.with_discounts(
            lines, self.discount_rules, skewed_keys, **over_eligible
        )

    # Sale lines

    @property
    def billing(self) -> Billing:
        """The rows of both billing systems, sampled once and shared across threads."""
        with self._billing_lock:
            if self._billing is None:
                billing = Billing.of(*[self[name] for name in BILLING_TABLES])
                if self.policy.fold_region_spellings:
                    billing = billing.enrich(fold_region)
                self._billing = billing.inspected()
            return self._billing

    def unified_lines(self) -> DataFrame:
        """Return one row per sale line across both billing systems."""
        if self._stored_lines is not None:
            return self._stored_lines.select(*LINE_COLUMNS)
        return self.billing.routes().united()

    def complete_lines(self) -> DataFrame:
        """Return the unified lines that have both a product and a quantity."""
        return filter_complete_lines(self.unified_lines())

    def priced_lines(self) -> DataFrame:
        """Return the unified lines with the price effective at sale time and the gross amount."""
        return self.with_prices(self.unified_lines())

    def measured_lines(self) -> DataFrame:
        """Return the priced lines with their volume in liters."""
        return self.with_liters(self.priced_lines())

    def aged_lines(self) -> DataFrame:
        """Return the unified lines with customer and seller ages."""
        run_concurrently(self.spark, [self.prepare_parties, lambda: self.billing])
        lines = self.billing.routes(self.with_ages).united()
        return lines.select(*LINE_COLUMNS, *sales.AGE_COLUMNS)

    def totalled_routes(
        self, enrich: Transform = as_is, ranges: DataFrame | None = None
    ) -> Routes:
        """Return priced lines with liters and invoice totals.

        The lines include any columns that ``enrich`` adds to billing rows, and any additional
        columns of ``ranges`` when it overrides `price_ranges`.
        """
        keys = self.policy.invoice_keys

        # Add liters last to keep the column out of the sort by invoice.
        def add_liters(df: DataFrame) -> DataFrame:
            *other_cols, total_col = df.columns
            return self.with_liters(df).select(*other_cols, "liters", total_col)

        return (
            self.billing.routes(enrich)
            .each(partial(self.with_prices, ranges=ranges))
            .each(self.billing.by_invoice, as_is)
            .each(
                partial(sales.with_totals_by_window, keys=keys),
                partial(sales.with_totals_by_join, keys=keys),
            )
            .each(add_liters)
        )

    def discounted_routes(
        self, enrich: Transform = as_is, ranges: DataFrame | None = None
    ) -> Routes:
        """Return `totalled_routes` with each line's discount and net amount."""
        if self._stored_lines is not None and enrich is as_is and ranges is None:
            return Routes(self._stored_lines, None)
        self.prepare_sales()
        return self.totalled_routes(enrich, ranges).each(self.with_discounts)

    def discounted_lines(self, enrich: Transform = as_is) -> DataFrame:
        """Return the final layer, the union of both `discounted_routes`."""
        return self.discounted_routes(enrich).united()

    def final_lines(self) -> DataFrame:
        """Return `discounted_lines` with the customer and seller age columns appended."""
        lines = self.discounted_lines(self.with_ages)
        return lines.select(*lines.drop(*sales.AGE_COLUMNS).columns, *sales.AGE_COLUMNS)

    # Size checks and skew detection

    def prepare_sales(self) -> None:
        """Build the final layer's cached inputs concurrently, since each blocks on a Spark job."""
        layers = "billing", "catalog", "price_ranges", "discount_rules"
        run_concurrently(
            self.spark, [partial(getattr, self, layer) for layer in layers]
        )

    def prepare_parties(self) -> None:
        """Check the sizes of the customer and seller tables concurrently, for `with_party`."""
        sources = [name for names in PARTY_SOURCES.values() for name in names]
        run_concurrently(
            self.spark, [partial(self._is_small, name) for name in sources]
        )

    def _for_joining(self, df: DataFrame, source: str) -> DataFrame:
        """Add a broadcast hint to ``df`` if its source is within `BROADCAST_LIMITS`."""
        return F.broadcast(df) if self._is_small(source) else df

    def _check_size(self, source: str) -> bool:
        return is_small(self[source], BROADCAST_LIMITS[source])

    def _heavy_if_shuffled(self, source: str, key: str) -> SkewedKeys:
        return None if self._is_small(source) else self._heavy(key)

    def _sample_key(self, key: str) -> SkewedKeys:
        current_billing = self["billing_detail" if key == "product_id" else "billing"]
        values = current_billing.select(key).union(self["billing_legacy"].select(key))
        return (
            find_skewed_time_buckets(values)
            if key == "billed_at"
            else find_skewed_keys(values)
        )
