"""Item co-occurrence counts and frequent itemset mining for market basket analysis."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starcask.operators.joins import broadcast_if_small
from starcask.operators.rows import union_all
from starcask.sources.folders import materialize

WIDE_BASKET_THRESHOLD = 256


def gather_baskets(df: DataFrame, basket: Sequence[str], item: str) -> DataFrame:
    """Collect sorted ``items`` per basket, deduplicated so item cardinality bounds the size."""
    non_null_df = df.dropna(subset=[*basket, item])
    return non_null_df.groupBy(*basket).agg(
        F.sort_array(F.collect_set(item)).alias("items")
    )


def distinct_baskets(baskets: DataFrame) -> DataFrame:
    """Return each distinct ``items`` array with its number of ``baskets``."""
    return baskets.groupBy("items").agg(F.count("*").alias("baskets"))


def item_counts(baskets: DataFrame) -> DataFrame:
    """Count the ``baskets`` that contain each ``item``."""
    items = baskets.select(F.explode("items").alias("item"), "baskets")
    return items.groupBy("item").agg(F.sum("baskets").alias("baskets"))


def pair_counts(
    baskets: DataFrame, wide_threshold: int = WIDE_BASKET_THRESHOLD
) -> DataFrame:
    """Count the ``baskets`` that contain each pair of items, where ``item_a`` < ``item_b``.

    Pairs are aggregated map-side, so only partial counts are shuffled. Baskets with more than
    ``wide_threshold`` items are first exploded and repartitioned to spread their quadratic cost
    across tasks.
    """

    def explode_items(df: DataFrame) -> DataFrame:
        return df.select("*", F.posexplode("items").alias("place", "item_a"))

    is_wide = F.size("items") > wide_threshold
    repartitioned_df = explode_items(baskets.filter(is_wide)).repartition(
        "item_a", "items"
    )
    return (
        explode_items(baskets.filter(~is_wide))
        .unionByName(repartitioned_df)
        .select("item_a", F.explode(_later_items()).alias("item_b"), "baskets")
        .groupBy("item_a", "item_b")
        .agg(F.sum("baskets").alias("baskets"))
    )


def find_frequent_itemsets(baskets: DataFrame, min_support_count: int) -> DataFrame:
    """Return every sorted ``itemset`` found in at least ``min_support_count`` ``baskets``.

    Each pass extends only the frequent itemsets by one item, with no size limit. A pass is a scan
    with partial aggregation; unlike FP-growth, it never loads all of an item's baskets into one
    task's memory.
    """
    prefixes = baskets.withColumn("itemset", F.slice("items", 1, 0))
    frequent_by_size = []
    while not frequent_by_size or not prefixes.isEmpty():
        candidates = prefixes.select(
            "*", F.posexplode("items").alias("place", "item")
        ).select(
            F.array_append("itemset", F.col("item")).alias("itemset"),
            "items",
            "place",
            "baskets",
        )
        support_counts = candidates.groupBy("itemset").agg(
            F.sum("baskets").alias("baskets")
        )
        frequent_by_size.append(
            materialize(support_counts.filter(F.col("baskets") >= min_support_count))
        )
        prefixes = materialize(
            candidates.join(
                broadcast_if_small(frequent_by_size[-1]), "itemset", "left_semi"
            )
            .select("itemset", _later_items().alias("items"), "baskets")
            .filter(F.size("items") > 0)
        )
    return union_all(frequent_by_size)


def _later_items() -> Column:
    return F.slice("items", F.col("place") + 2, F.size("items"))
