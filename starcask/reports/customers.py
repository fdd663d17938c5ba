"""Customer reports. Lines are pre-aggregated per customer to avoid skewed join keys."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starcask.functions.dates import month_start, calendar_months_between
from starcask.functions.measures import TOTAL_LITERS_TYPE, sum_money, sum_columns
from starcask.layers.customers import (
    AGE_BANDS,
    UNKNOWN,
    deduplicate_geography,
    deduplicate_customers,
)
from starcask.layers.staged import Staged
from starcask.operators.joins import broadcast_if_small, lookup
from starcask.operators.ordering import running_total
from starcask.operators.rollups import rollup
from starcask.operators.rows import strip_padding

# A customer gets the first class whose limit exceeds the revenue share (%) of those ranked higher.
ABC_LIMITS = {"A": 80, "B": 95}


def sales_territory_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up retail and wholesale sales by the customer's city, state and region, and overall."""
    staged = Staged.open(spark, data_dir)
    per_customer = staged.discounted_lines().groupBy("customer_id")
    per_customer = per_customer.agg(
        F.count("*").alias("line_count"), *sum_columns("liters", "net_amount")
    )
    customer_geography = lookup(
        deduplicate_customers(staged.customers).select(
            "customer_id", "customer_type", "zipcode"
        ),
        broadcast_if_small(deduplicate_geography(strip_padding(staged["regions"]))),
        "zipcode",
    )
    enriched = (
        lookup(per_customer, customer_geography, "customer_id")
        .fillna({"customer_type": UNKNOWN})
        .withColumn("customers", F.isnotnull("customer_id").cast("int"))
    )
    levels = ["region", "state", "city"]
    measures = ["line_count", "customers", "liters", "net_amount"]
    return (
        rollup(enriched, levels, measures, within=["customer_type"])
        .select("customer_type", "level", *levels, *measures)
        .withColumn("liters", F.col("liters").cast(TOTAL_LITERS_TYPE))
    )


def sales_by_age_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate sales by age band and product category, using customer age at the time of sale."""
    staged = Staged.open(spark, data_dir)
    lines = staged.discounted_lines(staged.with_customer_ages)
    label = F.coalesce(
        *[F.when(F.col("age_band") == band.key, band.label) for band in AGE_BANDS]
    )
    return (
        staged.with_product(lines, "category")
        .groupBy("age_band", "category")
        .agg(
            label.alias("label"),
            F.count("*").alias("line_count"),
            F.count_distinct("customer_id").alias("customers"),
            F.avg("customer_age").alias("mean_age"),
            *sum_columns("liters", "net_amount"),
        )
    )


def customer_abc_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank customers with positive net revenue, highest first, and classify by cumulative share."""
    revenue = (
        Staged.open(spark, data_dir)
        .discounted_lines()
        .groupBy("customer_id")
        .agg(sum_money("net_amount").alias("net"))
        .filter("customer_id IS NOT NULL AND net > 0")
    )
    class_exprs = [
        F.when(F.expr(f"(running_total - net) * 100 < grand_total * {limit}"), name)
        for name, limit in ABC_LIMITS.items()
    ]
    return running_total(revenue, [F.desc("net"), "customer_id"], "net").select(
        "customer_id",
        F.expr("double(net) AS net_amount"),
        "position",
        F.expr("double(running_total) / double(grand_total) AS cumulative_share"),
        F.coalesce(*class_exprs, F.lit("C")).alias("abc_class"),
    )


def customer_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly retention for customer cohorts defined by the month of first purchase."""
    monthly_activity = (
        Staged.open(spark, data_dir)
        .billing.sales()
        .select("customer_id", month_start("billed_at").alias("month"))
        .dropna()
        .distinct()
    )
    # Every customer is active in their first month, so the maximum count is the cohort size.
    cohort_size = F.max("active_customers").over(Window.partitionBy("cohort_month"))
    return (
        monthly_activity.withColumn(
            "cohort_month", F.min("month").over(Window.partitionBy("customer_id"))
        )
        .groupBy(
            "cohort_month",
            calendar_months_between("cohort_month", "month").alias("months_since"),
        )
        .agg(F.count("*").alias("active_customers"))
        .withColumn("cohort_size", cohort_size)
        .withColumn("retention", F.col("active_customers") / F.col("cohort_size"))
    )
