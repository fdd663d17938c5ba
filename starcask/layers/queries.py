"""Queries that expose the cleaning layers over a staging directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starcask.layers.products import price_ranges
from starcask.layers.staged import BILLING_TABLES, Staged
from starcask.operators.joins import broadcast_if_small

SPOT_CHECK_INVOICE = 237022


def clean_customer_master(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the birth dates, zip codes, cities and states of retail and wholesale customers."""
    return Staged.open(spark, data_dir).customers


def unify_billing_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the sale lines of both billing systems, summing duplicate legacy rows."""
    return Staged.open(spark, data_dir).unified_lines()


def complete_billing_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sale lines that have both a product and a quantity."""
    return Staged.open(spark, data_dir).complete_lines()


def price_billing_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all sale lines, priced as of the time of sale."""
    return Staged.open(spark, data_dir).priced_lines()


def age_billing_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all sale lines with customer age and age band, and seller age and tenure."""
    return Staged.open(spark, data_dir).aged_lines()


def discount_billing_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all priced lines with liters, invoice total, discount and net amount."""
    return Staged.open(spark, data_dir).discounted_lines()


def price_validity_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return price history as ranges without gaps or overlaps; the current one is open-ended."""
    return price_ranges(Staged.open(spark, data_dir)["prices"]).selectExpr(
        "product_id",
        "valid_from",
        "valid_to",
        "price",
        "valid_to IS NULL AS is_current",
    )


def trace_invoice(
    spark: SparkSession, data_dir: str, invoice: int = SPOT_CHECK_INVOICE
) -> DataFrame:
    """Return one invoice's lines with prices, ages, total and discount, for a spot check.

    The invoice filter is pushed down to the scans, and only that invoice's customers are cleaned.
    """
    staged = Staged.open(spark, data_dir)
    predicate = F.col("billing_id") == invoice
    staged = staged.replacing(
        **{name: staged[name].filter(predicate) for name in BILLING_TABLES}
    )
    customer_ids = broadcast_if_small(staged.billing.header_values("customer_id"))
    filtered = staged.replacing(
        customers_retail=staged["customers_retail"].join(
            customer_ids, "customer_id", "left_semi"
        ),
        customers_wholesale=staged["customers_wholesale"].join(
            customer_ids, "customer_id", "left_semi"
        ),
    )
    return filtered.final_lines()
