"""Product recommendations for each customer.

Customers are clustered by purchase history (the ``taste`` column is the cluster id), and the full
catalog is ranked once per cluster. Each customer then needs only the top of one ranking, so the
cost scales with the number of purchases rather than with customers times products.
"""

from pyspark.ml import Pipeline
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import IDF, CountVectorizer, Normalizer
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starcask.functions.measures import zero_if_null
from starcask.layers.staged import Staged
from starcask.models.history import get_max_date
from starcask.operators.joins import broadcast_if_small, join_groups
from starcask.operators.rows import top_n_per_key
from starcask.operators.skew import choose_num_partitions
from starcask.sources.folders import materialize

HOLDOUT_DAYS = 365
NUM_CLUSTERS = 24
# Prior weight, in customers, for smoothing a cluster's purchase rates toward the global rates.
PRIOR_CUSTOMERS = 20


def recommend_products(spark: SparkSession, data_dir: str, count: int = 5) -> DataFrame:
    """Recommend the top products each customer had not bought as of a year before the last sale.

    The final year is held out from the model and only provides ``bought_later`` for evaluation.
    """
    purchases = materialize(
        Staged.open(spark, data_dir)
        .unified_lines()
        .filter("quantity > 0")
        .selectExpr("customer_id", "product_id", "date(billed_at) AS day")
        .dropna()
        .groupBy("customer_id", "product_id")
        .agg(F.min("day").alias("first_day"), F.max("day").alias("last_day"))
    )
    is_train = F.col("first_day") <= get_max_date(purchases, "last_day") - HOLDOUT_DAYS
    recs = recommend(purchases.filter(is_train), count)
    return recs.join(
        purchases.filter(~is_train), ["customer_id", "product_id"], "left"
    ).select(
        "customer_id",
        "position",
        "product_id",
        "score",
        F.isnotnull("first_day").alias("bought_later"),
    )


def recommend(purchases: DataFrame, count: int) -> DataFrame:
    """Return the top ``count`` products that each customer has not yet bought.

    Expects one row per customer and purchased product. ``score`` is the smoothed fraction of the
    customer's cluster that bought the product.
    """
    histories = purchases.groupBy("customer_id").agg(
        F.collect_list("product_id").alias("owned")
    )
    customers = materialize(_cluster_customers(materialize(histories)))
    # Leaves enough candidates even if all of a customer's purchases are at the top of the ranking.
    max_rank = F.size("owned") + count
    # Customer rows are small on disk, so size the partitions by the row count after the explode.
    partitions = choose_num_partitions(
        customers.sparkSession, customers.agg(F.sum(max_rank)).first()[0] or 0
    )
    repartitioned = customers.repartition(partitions, "customer_id")
    customer_ranks = repartitioned.withColumn(
        "rank", F.explode(F.sequence(F.lit(1), max_rank))
    )
    rankings = broadcast_if_small(_rank_products(customers))
    candidates = join_groups(customer_ranks, rankings, ["taste", "rank"], "inner")
    unpurchased = candidates.filter(
        ~F.array_contains("owned", F.col("product_id"))
    ).drop("owned", "taste")
    return top_n_per_key(
        unpurchased, ["customer_id"], ["rank"], count, "position"
    ).drop("rank")


def _cluster_customers(customers: DataFrame) -> DataFrame:
    """Cluster customers by purchased products, using IDF to give rare products more weight."""
    num_products = customers.select(F.explode("owned")).distinct().count()
    if not num_products:
        return customers.withColumn("taste", F.lit(0))
    stages = [
        CountVectorizer(vocabSize=num_products, inputCol="terms", outputCol="counts"),
        IDF(inputCol="counts", outputCol="weights"),
        Normalizer(inputCol="weights", outputCol="features"),
        KMeans(k=NUM_CLUSTERS, seed=1, maxIter=15, tol=0.01, predictionCol="taste"),
    ]
    terms_df = customers.withColumn("terms", F.col("owned").cast("array<string>"))
    return (
        Pipeline(stages=stages)
        .fit(terms_df)
        .transform(terms_df)
        .select(*customers.columns, "taste")
    )


def _rank_products(customers: DataFrame) -> DataFrame:
    """Compute every product's ``score`` and ``rank`` within each cluster."""
    sizes = dict(customers.groupBy("taste").count().collect())
    size_array = F.lit(
        [float(sizes.get(cluster, 0)) for cluster in range(NUM_CLUSTERS)]
    )
    purchases = customers.select("taste", F.explode("owned").alias("product_id"))
    buyer_counts = purchases.groupBy("taste", "product_id").agg(
        F.count("*").alias("buyers")
    )
    global_rate = (F.sum("buyers") / max(sum(sizes.values()), 1)).alias("overall")
    score = (zero_if_null("buyers") + F.col("overall") * PRIOR_CUSTOMERS) / (
        F.col("members") + PRIOR_CUSTOMERS
    )
    rank_window = Window.partitionBy("taste").orderBy(F.desc("score"), "product_id")
    return materialize(
        buyer_counts.groupBy("product_id")
        .agg(global_rate)
        .select("*", F.posexplode(size_array).alias("taste", "members"))
        .join(buyer_counts, ["taste", "product_id"], "left")
        .select("taste", "product_id", score.alias("score"))
        .withColumn("rank", F.row_number().over(rank_window))
    )
