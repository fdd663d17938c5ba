"""Approximate frequent values per column, in a single pass and without shuffling raw values."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# A frequent-items sketch of TRACKED_VALUES items has an error below MAX_ERROR times the row count.
TRACKED_VALUES = 6_000
MAX_ERROR = 0.0005

# Per-task sketches are merged in two stages so that no single task has to merge them all.
MERGE_GROUPS = 256


def find_frequent_values(
    df: DataFrame, columns: Sequence[str], min_share: float
) -> DataFrame:
    """Find the non-null values that occur in at least ``min_share`` of the rows.

    Values just below the threshold may be included. Returns ``column_name``, ``value``, the value's
    approximate count (``estimate``) and the exact row count (``total``).
    """
    cutoff_share = min_share - MAX_ERROR
    sketches = [
        F.expr(f"approx_top_k_accumulate({c}, {TRACKED_VALUES}) AS {c}")
        for c in columns
    ]
    merged = f"approx_top_k_combine(sketch, {TRACKED_VALUES})"
    top_k = F.expr(
        f"approx_top_k_estimate({merged}, {math.ceil(1 / (cutoff_share - MAX_ERROR))})"
    )
    return (
        df.select(*columns, (F.spark_partition_id() % MERGE_GROUPS).alias("_group"))
        .groupBy("_group")
        .agg(F.count("*").alias("_rows"), *sketches)
        .unpivot("_rows", list(columns), "column_name", "sketch")
        .groupBy("column_name")
        .agg(top_k.alias("top"), F.sum("_rows").alias("total"))
        .select("column_name", F.inline("top").alias("value", "estimate"), "total")
        .filter(
            F.isnotnull("value") & (F.col("estimate") >= F.col("total") * cutoff_share)
        )
    )
