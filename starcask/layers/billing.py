"""Unify the current and legacy billing systems into one set of sale lines."""

from collections.abc import Callable
from dataclasses import dataclass, replace
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starcask.operators.joins import join_groups, lookup, salted_join
from starcask.operators.rows import union_all, union_with_tag
from starcask.operators.skew import (
    NO_SAMPLE,
    KeySample,
    choose_num_partitions,
    sample_keys,
)

# Source system labels as stored in the warehouse.
CURRENT_SYSTEM = "Sis nuevo"
LEGACY_SYSTEM = "Sis antiguo"

LINE_COLUMNS = (
    "billing_id",
    "billed_at",
    "customer_id",
    "employee_id",
    "product_id",
    "quantity",
    "region",
    "source_system",
)

IS_COMPLETE = "product_id IS NOT NULL AND quantity IS NOT NULL"

# Stored lines are partitioned by invoice number range to co-locate recent invoices. Range ids
# wrap around, which bounds the partition count regardless of the invoice numbers.
INVOICE_RANGE = "_invoice_range"
INVOICES_PER_RANGE = 1 << 20
_NUM_INVOICE_RANGES = 1 << 16

Transform = Callable[[DataFrame], DataFrame]


def as_is(rows: DataFrame) -> DataFrame:
    """Return the input unchanged (identity transform)."""
    return rows


def clean_invoice_headers(billing: DataFrame) -> DataFrame:
    """Select the current system's header columns that lines inherit, right-trimming the region."""
    return billing.selectExpr(
        "billing_id",
        "billed_at",
        "customer_id",
        "employee_id",
        "rtrim(region) AS region",
    )


def clean_legacy_billing(billing_legacy: DataFrame) -> DataFrame:
    """Keep legacy rows that have a product, drop the row id and right-trim the region."""
    with_product = billing_legacy.filter("product_id IS NOT NULL").drop("id")
    return with_product.withColumn("region", F.rtrim("region"))


def fold_region(rows: DataFrame) -> DataFrame:
    """Trim and uppercase the region."""
    return rows.withColumn("region", F.upper(F.trim("region")))


def with_invoice_range(rows: DataFrame) -> DataFrame:
    """Add the `INVOICE_RANGE` partition column, derived from ``billing_id``."""
    range_expr = (
        f"int(pmod(billing_id DIV {INVOICES_PER_RANGE}, {_NUM_INVOICE_RANGES}))"
    )
    return rows.withColumn(INVOICE_RANGE, F.expr(range_expr))


def sample_invoice_keys(**tables: DataFrame) -> KeySample:
    """Sample each table to find skewed invoice keys, which have too many rows for one task."""
    return sample_keys({name: df.select("billing_id") for name, df in tables.items()})


def assemble_lines(
    headers: DataFrame, details: DataFrame, sample: KeySample
) -> DataFrame:
    """Join headers to details by invoice, salting the skewed keys from `sample_invoice_keys`."""
    skewed_keys = sample.heavy.get("headers"), sample.heavy.get("details")
    salt_columns = "billed_at", "product_id", "quantity"
    lines = salted_join(headers, details, "billing_id", *skewed_keys, salt_columns)
    return lines.withColumn("quantity", F.expr("bigint(quantity)"))


def merge_legacy_rows(legacy: DataFrame) -> DataFrame:
    """Sum quantity grouped by all other columns, with the row count in ``source_rows``."""
    group_columns = [name for name in legacy.columns if name != "quantity"]
    return legacy.groupBy(*group_columns).agg(
        F.sum("quantity").alias("quantity"), F.count("*").alias("source_rows")
    )


def filter_complete_lines(lines: DataFrame) -> DataFrame:
    """Return the lines that have both a product and a quantity."""
    return lines.filter(IS_COMPLETE)


class Routes(NamedTuple):
    """Sale lines split into non-skewed and skewed branches.

    Attributes:
        ordinary: Non-skewed lines, partitioned by invoice into `Billing.partitions` partitions.
        heavy: Lines of skewed invoices, if any. They are too large for one task, so they stay
            distributed across partitions.
    """

    ordinary: DataFrame
    heavy: DataFrame | None

    def each(
        self, transform: Transform, skewed_transform: Transform | None = None
    ) -> "Routes":
        """Apply a transform to both branches, with an optional override for the skewed one."""
        transforms = transform, skewed_transform or transform
        return Routes(
            *[None if df is None else fn(df) for df, fn in zip(self, transforms)]
        )

    def per_invoice(self, transform: Transform) -> DataFrame:
        """Apply a per-invoice transform and union the results. Non-skewed lines need no shuffle."""
        return self.each(transform).united()

    def united(self) -> DataFrame:
        """Union both branches."""
        return union_all(df for df in self if df is not None)


@dataclass(frozen=True)
class Billing:
    """The tables of both billing systems, before they are combined into sale lines.

    Filtering, enrichment and partitioning are cheapest here: there are far fewer headers than
    lines, and details have only three numeric columns. After `inspected`, ``sample`` holds the
    `sample_invoice_keys` result and ``partitions`` the partition count for non-skewed invoices.
    """

    headers: DataFrame
    details: DataFrame
    legacy: DataFrame
    sample: KeySample = NO_SAMPLE
    partitions: int = 1

    @classmethod
    def of(
        cls, billing: DataFrame, details: DataFrame, billing_legacy: DataFrame
    ) -> "Billing":
        """Create an instance from the three staged tables."""
        return cls(
            clean_invoice_headers(billing),
            details,
            clean_legacy_billing(billing_legacy),
        )

    def inspected(self) -> "Billing":
        """Return a copy with the skewed keys and partition count estimated by sampling."""
        sample = sample_invoice_keys(
            headers=self.headers, details=self.details, legacy=self.legacy
        )
        num_partitions = choose_num_partitions(self.headers.sparkSession, sample.rows)
        return replace(self, sample=sample, partitions=num_partitions)

    def mark_heavy(self, rows: DataFrame) -> DataFrame:
        """Add ``is_heavy``, flagging skewed ``billing_id`` keys with too many rows for one task."""
        if not self.sample.heavy:
            return rows.withColumn("is_heavy", F.lit(False))
        skewed_keys = union_all(self.sample.heavy.values())
        flags = skewed_keys.selectExpr(
            "value AS billing_id", "true AS is_heavy"
        ).distinct()
        return join_groups(rows, F.broadcast(flags), ["billing_id"]).fillna(
            {"is_heavy": False}
        )

    def each(self, transform: Transform) -> "Billing":
        """Apply a transform to all three tables. It may reference only ``billing_id``."""
        return replace(self.enrich(transform), details=transform(self.details))

    def enrich(self, transform: Transform) -> "Billing":
        """Add columns derived from a sale's time, customer and seller. Lines inherit them."""
        return replace(
            self, headers=transform(self.headers), legacy=transform(self.legacy)
        )

    def header_values(self, column: str) -> DataFrame:
        """Union one header column across both systems."""
        return self.headers.select(column).union(self.legacy.select(column))

    def sales(self) -> DataFrame:
        """Return the header columns of all sales that have a line. Duplicates are not meaningful.

        This shows who bought when, at a fraction of the cost of building the lines.
        """
        detail_keys = (
            self.details.select("billing_id").distinct().withColumn("sold", F.lit(True))
        )
        keyed_headers = self.headers.filter("billing_id IS NOT NULL")
        current = lookup(
            keyed_headers, detail_keys, "billing_id", self.sample.heavy.get("headers")
        )
        return (
            current.filter("sold")
            .drop("sold")
            .union(self.legacy.select(*self.headers.columns))
        )

    def lines(self) -> DataFrame:
        """Return one row per sale line: `LINE_COLUMNS`, then any columns added by `enrich`."""
        lines_by_system = {
            CURRENT_SYSTEM: assemble_lines(self.headers, self.details, self.sample),
            LEGACY_SYSTEM: merge_legacy_rows(self.legacy).drop("source_rows"),
        }
        extra_columns = [
            name for name in self.headers.columns if name not in LINE_COLUMNS
        ]
        return union_with_tag(lines_by_system, "source_system").select(
            *LINE_COLUMNS, *extra_columns
        )

    def routes(self, enrich: Transform = as_is) -> Routes:
        """Return the enriched `lines`, split by skew for per-invoice processing.

        All three tables are co-partitioned, so one shuffle serves the join, the legacy merge and
        any downstream grouping by invoice. These partitions cannot be split, so skewed invoice
        keys, which may include null, are handled separately.
        """
        non_skewed, skewed = self._divided()
        skewed_lines = skewed and skewed.enrich(enrich).lines()
        return Routes(non_skewed.enrich(enrich)._lines_by_invoice(), skewed_lines)

    def legacy_lines(self) -> DataFrame:
        """Apply `merge_legacy_rows`, aggregating non-skewed invoices within their `partitions`.

        An invoice's rows are then shuffled together, so their shared values compress well.
        """
        return self.routes_of(lambda billing: billing.legacy).per_invoice(
            merge_legacy_rows
        )

    def routes_of(self, selector: Callable[["Billing"], DataFrame]) -> Routes:
        """Select rows from the three tables, split by skew for per-invoice processing."""
        non_skewed, skewed = self._divided()
        return Routes(
            self.by_invoice(selector(non_skewed)), skewed and selector(skewed)
        )

    def by_invoice(self, rows: DataFrame) -> DataFrame:
        """Repartition by invoice into `partitions`. No shuffle if already partitioned that way."""
        return rows.repartition(self.partitions, "billing_id")

    def _divided(self) -> tuple["Billing", "Billing | None"]:
        """Split into non-skewed and skewed invoices. The latter is None if there is no skew."""
        if not self.sample.heavy:
            return self, None
        flagged = self.each(self.mark_heavy)
        non_skewed = flagged.each(
            lambda rows: rows.filter("NOT is_heavy").drop("is_heavy")
        )
        return non_skewed, flagged.each(
            lambda rows: rows.filter("is_heavy").drop("is_heavy")
        )

    def _lines_by_invoice(self) -> DataFrame:
        partitioned = self.each(self.by_invoice)
        return Billing(
            partitioned.headers.hint("merge"), partitioned.details, partitioned.legacy
        ).lines()
