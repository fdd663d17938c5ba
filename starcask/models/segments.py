"""Customer segmentation by recency, frequency and monetary value (RFM)."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starcask.layers.staged import Staged
from starcask.models.history import get_max_date
from starcask.sources.folders import materialize

FEATURES = ("recency_days", "purchase_days", "gross_amount")


def segment_customers(
    spark: SparkSession, data_dir: str, num_segments: int = 5
) -> DataFrame:
    """Return the RFM features and k-means segment of each paying customer."""
    customers = materialize(
        Staged.open(spark, data_dir)
        .priced_lines()
        .filter(
            "customer_id IS NOT NULL AND billed_at IS NOT NULL AND gross_amount > 0"
        )
        .groupBy("customer_id", F.expr("date(billed_at) AS day"))
        .agg(F.sum("gross_amount").alias("spent"))
        .groupBy("customer_id")
        .agg(
            F.max("day").alias("last_day"),
            F.count("*").alias("purchase_days"),
            F.sum("spent").alias("gross_amount"),
        )
    )
    recency = F.datediff(get_max_date(customers, "last_day"), "last_day")
    rfm_df = customers.withColumn("recency_days", recency).select(
        "customer_id", *FEATURES
    )
    return assign_segments(rfm_df, num_segments)


def assign_segments(customers: DataFrame, num_segments: int) -> DataFrame:
    """Run k-means on the log-transformed, standardized `FEATURES`. Segment 1 spends the most."""
    if customers.isEmpty():
        return customers.withColumn("segment", F.lit(1))
    log_features = customers.withColumn(
        "logs", array_to_vector(F.array(*map(F.log1p, FEATURES)))
    )
    scaler = StandardScaler(inputCol="logs", outputCol="features", withMean=True)
    scaled = scaler.fit(log_features).transform(log_features)
    model = KMeans(k=num_segments, seed=1, maxIter=60, tol=0.01).fit(scaled)
    spend = [
        center[FEATURES.index("gross_amount")] for center in model.clusterCenters()
    ]
    clusters_by_spend = sorted(range(len(spend)), key=spend.__getitem__, reverse=True)
    segment = F.array_position(F.lit(clusters_by_spend), F.col("prediction")).cast(
        "int"
    )
    return model.transform(scaled).select(*customers.columns, segment.alias("segment"))
