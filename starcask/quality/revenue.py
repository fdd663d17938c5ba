"""Audits for revenue that is understated or overstated by billing rules or bad source data."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starcask.functions.measures import discount_rate, to_money, sum_money
from starcask.layers.billing import CURRENT_SYSTEM, LEGACY_SYSTEM
from starcask.layers.staged import Staged
from starcask.operators.joins import broadcast_if_small, join_groups
from starcask.sources.folders import materialize


def audit_shared_invoice_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """For invoice ids used by both systems, compare the net amount as one invoice and as two.

    Shared ids are found from the id columns alone, and only the matching rows are priced.
    """
    staged = Staged.open(spark, data_dir)
    billing = staged.billing
    shared_ids = billing.headers.select("billing_id").intersect(
        billing.legacy.select("billing_id").distinct()
    )
    invoice_ids = broadcast_if_small(materialize(shared_ids))
    shared_billing = billing.each(
        lambda df: df.join(invoice_ids, "billing_id", "left_semi")
    )
    lines = materialize(staged.with_prices(shared_billing.lines()))

    gross = to_money(F.col("gross_amount"))
    is_current = F.col("source_system") == CURRENT_SYSTEM
    is_legacy = F.col("source_system") == LEGACY_SYSTEM
    invoices = lines.groupBy("billing_id").agg(
        F.count_if(is_current).alias("current_lines"),
        F.count_if(is_legacy).alias("legacy_lines"),
        F.sum(F.when(is_current, gross)).cast("double").alias("current_gross"),
        F.sum(F.when(is_legacy, gross)).cast("double").alias("legacy_gross"),
        F.sum(gross).cast("double").alias("invoice_total"),
    )
    lines_with_totals = join_groups(
        lines, invoices.filter("current_lines > 0"), ["billing_id"], "inner"
    )
    combined = staged.with_discounts(lines_with_totals).withColumnRenamed(
        "net_amount", "net_together"
    )
    system_total = F.when(is_current, F.col("current_gross")).otherwise(
        F.col("legacy_gross")
    )
    per_system = combined.drop("discount_id", "discount_rate").withColumn(
        "invoice_total", system_total
    )
    return (
        staged.with_discounts(per_system)
        .groupBy(*invoices.drop("invoice_total").columns)
        .agg(
            sum_money("net_together").cast("double").alias("net_together"),
            sum_money("net_amount").cast("double").alias("net_apart"),
        )
    )


def audit_discount_shortfall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find invoices where the applied discount rule has a lower rate than another eligible rule."""
    staged = Staged.open(spark, data_dir)
    max_rate = F.max(discount_rate("percentage"))

    def aggregate_shortfalls(lines_with_totals: DataFrame) -> DataFrame:
        return (
            staged.with_discounts(lines_with_totals, best_rate=max_rate)
            .filter("best_rate > discount_rate")
            .groupBy("billing_id")
            .agg(
                F.count("*").alias("short_lines"),
                F.max("discount_rate").alias("applied_rate"),
                F.max("best_rate").alias("best_rate"),
                F.expr("sum(gross_amount * (best_rate - discount_rate)) AS shortfall"),
            )
        )

    return staged.totalled_routes().per_invoice(aggregate_shortfalls)


def audit_unpriced_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize sale lines that have no revenue due to a missing price, by product and cause."""
    staged = Staged.open(spark, data_dir)
    first_prices = (
        staged["prices"].groupBy("product_id").agg(F.min("valid_from").alias("since"))
    )
    first_prices = broadcast_if_small(first_prices)
    cause = """CASE WHEN product_id IS NULL THEN 'no product'
                    WHEN price_from IS NOT NULL THEN 'empty price'
                    WHEN since IS NULL THEN 'never priced'
                    ELSE 'sold before first price' END"""
    return (
        join_groups(
            staged.priced_lines().filter("unit_price IS NULL"),
            first_prices,
            ["product_id"],
        )
        .groupBy("product_id", F.expr(cause).alias("cause"))
        .agg(
            F.count("*").alias("line_count"),
            F.sum("quantity").alias("quantity"),
            F.min("billed_at").alias("first_sold_at"),
            F.max("billed_at").alias("last_sold_at"),
        )
    )


def audit_repeated_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report current-system invoices with duplicate headers and the excess gross revenue they add.

    Each header joins to all of its invoice's details. ``variants`` is 1 when the headers are exact
    duplicates. The excess is the invoice's gross amount minus the mean gross amount per header.
    """
    staged = Staged.open(spark, data_dir)
    headers = staged["billing"].filter("billing_id IS NOT NULL")
    duplicates = materialize(
        headers.groupBy(*headers.columns)
        .count()
        .groupBy("billing_id")
        .agg(F.sum("count").alias("headers"), F.count("*").alias("variants"))
        .filter("headers > 1")
    )
    invoice_ids = broadcast_if_small(duplicates.select("billing_id"))
    affected = staged.billing.each(
        lambda df: df.join(invoice_ids, "billing_id", "left_semi")
    )
    lines = affected.lines().filter(F.col("source_system") == CURRENT_SYSTEM)
    invoice_totals = staged.with_prices(lines).groupBy("billing_id")
    invoice_totals = invoice_totals.agg(
        F.count("*").alias("line_count"),
        sum_money("gross_amount").cast("double").alias("gross_amount"),
    )
    excess = F.expr("gross_amount * (headers - 1) / headers")
    return duplicates.join(invoice_totals, "billing_id").withColumn(
        "excess_gross", excess
    )
