"""Detect duplicate customers recorded under different ids."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starcask.functions.dates import UNKNOWN_DATE, date_literal
from starcask.functions.text import normalize_name
from starcask.layers.customers import UNKNOWN_ZIPCODE
from starcask.layers.staged import Staged
from starcask.operators.graph import connected_components
from starcask.operators.joins import join_groups, lookup
from starcask.operators.similarity import find_similar_pairs
from starcask.sources.folders import materialize


def _extract_match_attributes(customers: DataFrame) -> DataFrame:
    """Select the attributes used for matching. Placeholders become null to avoid false matches."""
    return customers.filter("customer_id IS NOT NULL").select(
        "customer_id",
        normalize_name("full_name").alias("name"),
        F.nullif("birth_date", date_literal(UNKNOWN_DATE)).alias("birth_date"),
        F.nullif("zipcode", F.lit(UNKNOWN_ZIPCODE)).alias("zipcode"),
    )


def match_similar_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return id pairs with the same birth date and names within an edit distance of two."""
    customers = _extract_match_attributes(Staged.open(spark, data_dir).customers)
    pairs = find_similar_pairs(
        customers, key="customer_id", text="name", block="birth_date"
    )
    return pairs.toDF("customer_a", "customer_b", "distance")


def cluster_duplicate_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster probable duplicates and return each id with its cluster's minimum id and size.

    Two ids match if they share a name and either a birth date or a zip code. Clusters are the
    connected components of these matches. Each id is linked only to the minimum id per match key,
    so the edge count for a common name grows linearly rather than quadratically.
    """
    customers = materialize(
        _extract_match_attributes(Staged.open(spark, data_dir).customers)
    )
    match_keys = customers.selectExpr(
        "customer_id", "name", "explode(array(string(birth_date), zipcode)) AS clue"
    ).dropna()
    shared_keys = (
        match_keys.groupBy("name", "clue")
        .agg(
            F.min("customer_id").alias("lowest"), F.max("customer_id").alias("highest")
        )
        .filter("lowest < highest")
    )
    edges = join_groups(match_keys, shared_keys, ["name", "clue"], "inner").select(
        "customer_id", "lowest"
    )
    components = connected_components(edges).toDF("customer_id", "cluster_id")
    cluster_sizes = components.groupBy("cluster_id").agg(
        (F.count("*") + 1).alias("cluster_size")
    )
    clustered = lookup(
        customers.select("customer_id").distinct(), components, "customer_id"
    )
    clustered = clustered.withColumn(
        "cluster_id", F.coalesce("cluster_id", "customer_id")
    )
    return lookup(clustered, cluster_sizes, "cluster_id").fillna({"cluster_size": 1})
