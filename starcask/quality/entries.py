"""Sales data entry audits: late invoices, quantity outliers and inconsistent region names."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starcask.layers.billing import CURRENT_SYSTEM, LEGACY_SYSTEM, LINE_COLUMNS
from starcask.layers.staged import Staged
from starcask.operators.joins import broadcast_if_small, lookup
from starcask.operators.ordering import fill_nearest_non_null, with_preceding
from starcask.operators.rows import first_per_key, union_all, union_with_tag
from starcask.sources.folders import materialize


def _get_invoice_timestamps(staged: Staged) -> DataFrame:
    """Return the earliest ``billed_at`` per source system and invoice, or null if undated."""
    billing_by_system = {
        CURRENT_SYSTEM: staged["billing"],
        LEGACY_SYSTEM: staged["billing_legacy"],
    }
    return (
        union_with_tag(billing_by_system, "source_system")
        .filter("billing_id IS NOT NULL")
        .groupBy("source_system", "billing_id")
        .agg(F.min("billed_at").alias("billed_at"))
    )


def estimate_missing_sale_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate missing invoice dates from the nearest dated invoices by id in the same system."""
    invoices = _get_invoice_timestamps(Staged.open(spark, data_dir))
    with_neighbours = fill_nearest_non_null(
        invoices,
        ["source_system"],
        ["billing_id"],
        "billed_at",
        "previous_at",
        "next_at",
    )
    return with_neighbours.filter("billed_at IS NULL").selectExpr(
        "source_system",
        "billing_id",
        "previous_at",
        "next_at",
        "date(coalesce(previous_at, next_at)) AS estimated_date",
    )


def audit_late_invoices(
    spark: SparkSession, data_dir: str, days: int = 30, neighbours: int = 25
) -> DataFrame:
    """Return invoices dated more than ``days`` days before their estimated entry time.

    Invoice ids are assigned in entry order, so ``expected_at`` is the median timestamp of up to
    ``neighbours`` preceding dated invoices, with at least three required. The median is robust to
    a few late or postdated invoices.
    """
    dated_invoices = _get_invoice_timestamps(Staged.open(spark, data_dir)).filter(
        "billed_at IS NOT NULL"
    )
    windowed = with_preceding(
        dated_invoices, ["source_system"], ["billing_id"], "billed_at", neighbours
    )
    return (
        windowed.filter("size(preceding) >= 3")
        .withColumn(
            "expected_at", F.expr("sort_array(preceding)[(size(preceding) - 1) DIV 2]")
        )
        .withColumn("days_late", F.datediff("expected_at", "billed_at"))
        .filter(F.col("days_late") > days)
        .drop("preceding")
    )


def audit_quantity_outliers(
    spark: SparkSession, data_dir: str, factor: int = 100
) -> DataFrame:
    """Find sale or return lines exceeding ``factor`` times their product's median quantity.

    The result includes each line's revenue. The median covers positive quantities from both systems
    and is computed from frequency counts, so a product's rows are never collected in one partition.
    """
    staged = Staged.open(spark, data_dir)
    median_quantities = materialize(
        union_all([staged["billing_detail"], staged["billing_legacy"]])
        .filter("product_id IS NOT NULL AND quantity > 0")
        .groupBy("product_id", "quantity")
        .count()
        .groupBy("product_id")
        .agg(F.percentile("quantity", 0.5, F.col("count")).alias("usual_quantity"))
    )
    return (
        staged.priced_lines()
        .join(broadcast_if_small(median_quantities), "product_id")
        .filter(F.abs("quantity") > F.col("usual_quantity") * factor)
        .select(*LINE_COLUMNS, "usual_quantity", "gross_amount")
    )


def conform_sales_regions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each region spelling on the sale lines to its canonical name in the region file, if any.

    Without this mapping, reports treat each spelling as a separate region. Matching ignores case
    and leading or trailing spaces. The canonical name is the file's most frequent spelling.
    """
    staged = Staged.open(spark, data_dir)
    join_key = F.nullif(F.lower(F.trim("region")), F.lit(""))
    spellings = staged["regions"].groupBy(
        join_key.alias("folded"), F.trim("region").alias("conformed")
    )
    canonical_names = first_per_key(
        spellings.count(), ["folded"], [F.desc("count"), "conformed"]
    )
    sales_regions = (
        staged.unified_lines().groupBy("region").agg(F.count("*").alias("line_count"))
    )
    matched = lookup(
        sales_regions.withColumn("folded", join_key), canonical_names, "folded"
    )
    return matched.select(
        "region", F.col("conformed").alias("conformed_region"), "line_count"
    )
