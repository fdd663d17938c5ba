"""Approximate reports based on sketches and sampling."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starcask.functions.dates import month_start
from starcask.functions.measures import sum_money
from starcask.layers.staged import Staged
from starcask.operators.joins import join_groups
from starcask.operators.rows import top_n_per_key
from starcask.operators.sketches import find_frequent_values
from starcask.sources.folders import materialize

# 2^14 registers give a standard error below 1%.
DISTINCT_PRECISION = 14
PERCENTILES = (50, 75, 90, 99)
QUANTILE_ACCURACY = 10_000
HEAVY_HITTER_MIN_SHARE = 0.01


def approx_active_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct customers per sales region by month, by year and overall.

    HyperLogLog sketches are built once at monthly grain, then merged for the longer periods.
    """
    monthly_sketches = (
        Staged.open(spark, data_dir)
        .unified_lines()
        .filter("customer_id IS NOT NULL AND billed_at IS NOT NULL")
        .groupBy("region", month_start("billed_at").alias("month"))
        .agg(
            F.count("*").alias("lines"),
            F.hll_sketch_agg("customer_id", DISTINCT_PRECISION).alias("buyers"),
        )
    )
    periods = F.expr("array(left(string(month), 7), left(string(month), 4), 'all')")
    return (
        monthly_sketches.withColumn("period", F.explode(periods))
        .groupBy("region", "period")
        .agg(
            F.sum("lines").alias("line_count"),
            F.hll_sketch_estimate(F.hll_union_agg("buyers")).alias(
                "customers_estimate"
            ),
        )
    )


def approx_invoice_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate yearly percentiles of invoice totals, as a guide for discount thresholds."""
    staged = Staged.open(spark, data_dir)

    def aggregate_invoice_totals(lines: DataFrame) -> DataFrame:
        return (
            staged.with_prices(lines)
            .groupBy("billing_id")
            .agg(
                F.year(F.min("billed_at")).alias("sale_year"),
                sum_money("gross_amount").cast("double").alias("total"),
            )
        )

    probabilities = [percentile / 100 for percentile in PERCENTILES]
    estimates = F.percentile_approx("total", probabilities, QUANTILE_ACCURACY)
    return (
        staged.billing.routes()
        .per_invoice(aggregate_invoice_totals)
        .dropna()
        .groupBy("sale_year")
        .agg(
            F.count("*").alias("invoices"),
            F.map_from_arrays(F.lit(list(PERCENTILES)), estimates).alias("estimates"),
        )
        .select("*", F.explode("estimates").alias("percentile", "total_estimate"))
        .select("sale_year", "percentile", "invoices", "total_estimate")
    )


def approx_heavy_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find customers, sellers and products that each account for about 1% or more of sale lines."""
    lines = Staged.open(spark, data_dir).unified_lines()
    heavy_hitters = find_frequent_values(
        lines, ["customer_id", "employee_id", "product_id"], HEAVY_HITTER_MIN_SHARE
    )
    return heavy_hitters.toDF("key_name", "key_value", "lines_estimate", "total_lines")


def sample_invoices_for_audit(
    spark: SparkSession, data_dir: str, size: int = 50, seed: int = 0
) -> DataFrame:
    """Return a reproducible invoice sample, stratified by system and year, for manual spot checks.

    Invoices are selected by a seeded hash of their id, independent of invoice size and row order.
    """

    def aggregate_invoices(lines: DataFrame) -> DataFrame:
        return lines.groupBy("source_system", "billing_id").agg(
            F.year(F.min("billed_at")).alias("sale_year"),
            F.count("*").alias("line_count"),
        )

    stratum_keys = ["source_system", "sale_year"]
    invoices = (
        Staged.open(spark, data_dir).billing.routes().per_invoice(aggregate_invoices)
    )
    invoices = materialize(invoices.filter("billing_id IS NOT NULL"))
    hash_order = [F.xxhash64(F.lit(seed), "source_system", "billing_id"), "billing_id"]
    sampled = top_n_per_key(invoices, stratum_keys, hash_order, size, "draw")
    stratum_sizes = invoices.groupBy(*stratum_keys).agg(
        F.count("*").alias("stratum_invoices")
    )
    return join_groups(sampled, stratum_sizes, stratum_keys).select(
        *stratum_keys, "draw", "billing_id", "line_count", "stratum_invoices"
    )
