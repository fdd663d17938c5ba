"""Reports on discount costs and the sales impact of price changes."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starcask.functions.measures import zero_if_null, sum_columns
from starcask.layers.products import price_ranges
from starcask.layers.staged import Staged
from starcask.operators.rules import BUCKET_DAYS
from starcask.operators.temporal import interval_join


def discount_rule_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how often each discount rule is eligible and applied, and its total discount amount."""
    staged = Staged.open(spark, data_dir)

    # Lines sharing an invoice and timestamp match the same rules, so aggregate before the fan-out.
    def aggregate_discounted_sales(lines: DataFrame) -> DataFrame:
        return (
            lines.withColumnRenamed("discount_id", "winner")
            .filter("winner IS NOT NULL")
            .groupBy("billing_id", "billed_at", "invoice_total", "winner")
            .agg(
                F.count("*").alias("lines"),
                F.sum("gross_amount").alias("gross"),
                F.expr("sum(gross_amount * discount_rate) AS given"),
            )
        )

    sales = staged.discounted_routes().per_invoice(aggregate_discounted_sales)
    sales_with_rules = interval_join(
        sales, staged.discount_rules, [], "billed_at", "inner", bucket_days=BUCKET_DAYS
    )
    is_applied = F.col("discount_id") == F.col("winner")
    metrics = {
        "eligible_lines": F.sum("lines"),
        "won_lines": F.sum(F.when(is_applied, F.col("lines"))),
        "won_invoices": F.count_distinct(F.when(is_applied, F.col("billing_id"))),
        "gross_amount": F.sum(F.when(is_applied, F.col("gross"))),
        "discount_amount": F.sum(F.when(is_applied, F.col("given"))),
    }
    usage = (
        sales_with_rules.filter("invoice_total >= total_billing")
        .groupBy("discount_id")
        .agg(*[value.alias(name) for name, value in metrics.items()])
    )
    rules = staged["discounts"].join(usage, "discount_id", "left")
    return rules.select(
        "discount_id", *[zero_if_null(name).alias(name) for name in metrics]
    )


def price_change_response(
    spark: SparkSession, data_dir: str, days: int = 28
) -> DataFrame:
    """Compare a product's units sold in the ``days`` days before and after each price change."""
    staged = Staged.open(spark, data_dir)
    comparison_intervals = staged.price_ranges.selectExpr(
        "product_id",
        "valid_from",
        f"valid_from - INTERVAL {days:d} DAYS AS opens",
        f"valid_from + INTERVAL {days:d} DAYS AS closes",
    )
    matched_lines = interval_join(
        staged.unified_lines(),
        comparison_intervals,
        ["product_id"],
        "billed_at",
        "inner",
        start="opens",
        end="closes",
        bucket_days=days,
    )
    units_sold = (
        matched_lines.withColumn(
            "quantity_before", F.expr("IF(billed_at < valid_from, quantity, 0)")
        )
        .withColumn("quantity_after", F.expr("IF(billed_at < valid_from, 0, quantity)"))
        .groupBy("product_id", "valid_from")
        .agg(*sum_columns("quantity_before", "quantity_after"))
    )
    product_window = Window.partitionBy("product_id").orderBy("valid_from")
    price_changes = price_ranges(staged["prices"]).select(
        "product_id",
        "valid_from",
        F.lag("price").over(product_window).alias("old_price"),
        F.col("price").alias("new_price"),
        F.row_number().over(product_window).alias("version"),
    )
    return (
        price_changes.filter("version > 1")
        .drop("version")
        .join(units_sold, ["product_id", "valid_from"], "left")
        .fillna(0, ["quantity_before", "quantity_after"])
    )
