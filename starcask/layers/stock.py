"""Stock readings. Each is a snapshot of units on hand, so they are not additive over time."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starcask.functions.dates import month_start, stamp_date, stamp_time
from starcask.functions.text import parse_id, parse_quantity
from starcask.operators.profiling import ValidationResult, convert_and_validate
from starcask.operators.rows import with_columns_evaluated_once


def stock_conversions() -> dict[str, Column]:
    """Return each column's parse expression (null on failure). ``read_at`` is parsed as a date."""
    return {
        "product_id": parse_id("product_id"),
        "read_at": stamp_date(F.trim("read_at")),
        "quantity": parse_quantity("quantity"),
    }


def validate_stock(stock: DataFrame) -> ValidationResult:
    """Split stock into parsed readings by date and unparseable raw rows with a ``reason``.

    Empty values become null and do not cause a row to be rejected.
    """
    accepted, rejected = convert_and_validate(stock, stock_conversions())
    return ValidationResult(accepted.withColumnRenamed("read_at", "date_sk"), rejected)


def timed_readings(stock: DataFrame) -> DataFrame:
    """Return the readings that have a product, a quantity and a full timestamp."""
    raw = stock.selectExpr(
        "product_id AS id", "trim(read_at) AS stamp", "quantity AS units"
    )
    parsed_cols = {
        "product_id": parse_id("id"),
        "read_at": stamp_time(F.col("stamp")),
        "quantity": parse_quantity("units"),
    }
    return with_columns_evaluated_once(raw, parsed_cols).select(*parsed_cols).dropna()


def get_latest_readings(readings: DataFrame, *period: Column | str) -> DataFrame:
    """Return the latest reading and a ``readings`` count per product and optional period.

    Timestamp ties are broken by highest quantity. Supports batch and streaming DataFrames.
    """
    latest = F.max(F.struct("read_at", "quantity")).alias("latest")
    grouped = readings.groupBy("product_id", *period).agg(
        latest, F.count("*").alias("readings")
    )
    return grouped.select(*grouped.columns[:-2], "latest.*", "readings")


def get_month_end_stock(stock: DataFrame) -> DataFrame:
    """Each product's last timed reading of each month."""
    return get_latest_readings(
        timed_readings(stock), month_start("read_at").alias("month")
    )
