"""Market basket analysis. A basket is the set of products on one invoice in one source system."""

import math
from fractions import Fraction
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starcask.layers.staged import Staged
from starcask.operators.itemsets import (
    distinct_baskets,
    find_frequent_itemsets,
    gather_baskets,
    item_counts,
    pair_counts,
)
from starcask.sources.folders import materialize

MIN_BASKETS = 5


def _load_baskets(spark: SparkSession, data_dir: str) -> tuple[DataFrame, int]:
    """Return the distinct baskets and the total basket count before deduplication."""
    build_baskets = partial(
        gather_baskets, basket=["source_system", "billing_id"], item="product_id"
    )
    invoice_baskets = (
        Staged.open(spark, data_dir).billing.routes().per_invoice(build_baskets)
    )
    baskets = materialize(distinct_baskets(invoice_baskets))
    return baskets, baskets.agg(F.sum("baskets")).first()[0] or 0


def basket_product_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the invoice co-occurrence count and lift for each product pair."""
    baskets, total = _load_baskets(spark, data_dir)
    product_counts = item_counts(baskets)
    return (
        pair_counts(baskets)
        .toDF("product_a", "product_b", "baskets_both")
        .join(product_counts.toDF("product_a", "baskets_a"), "product_a")
        .join(product_counts.toDF("product_b", "baskets_b"), "product_b")
        .select("product_a", "product_b", "baskets_both", "baskets_a", "baskets_b")
        .withColumn(
            "lift", F.expr(f"baskets_both * {total}D / (double(baskets_a) * baskets_b)")
        )
    )


def frequent_product_sets(
    spark: SparkSession, data_dir: str, min_support: float = 0.002
) -> DataFrame:
    """Find bundle candidates: itemsets of two or more products that meet the minimum support."""
    baskets, total = _load_baskets(spark, data_dir)
    min_count = max(MIN_BASKETS, math.ceil(Fraction(str(min_support)) * total))
    return (
        find_frequent_itemsets(baskets, min_count)
        .filter("size(itemset) > 1")
        .select(
            F.array_join(F.col("itemset").cast("array<string>"), ",").alias("products"),
            F.size("itemset").alias("set_size"),
            "baskets",
            F.try_divide("baskets", F.lit(total)).alias("support"),
        )
    )
