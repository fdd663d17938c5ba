"""Shared model helper for finding the end date of the sales history."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def get_max_date(df: DataFrame, column: str) -> Column:
    """Return the maximum of a date column as a literal, or null if it has no values."""
    return F.lit(df.agg(F.max(column).cast("string")).first()[0]).cast("date")
