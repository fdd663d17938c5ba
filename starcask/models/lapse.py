"""Customer lapse (churn) prediction."""

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starcask.layers.staged import Staged
from starcask.models.history import get_max_date
from starcask.sources.folders import materialize

HORIZON_DAYS = 365


def predict_customer_lapse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each customer's probability of making no purchase in the final year of sales.

    That year is held out from the model and only provides the ``lapsed`` label for evaluation.
    """
    sales = Staged.open(spark, data_dir).billing.sales()
    sale_dates = sales.selectExpr("customer_id", "date(billed_at) AS day").dropna()
    visits = materialize(sale_dates.distinct())
    scored = score_lapse(visits, cutoff=get_max_date(visits, "day") - HORIZON_DAYS)
    return scored.select(
        "customer_id", "purchase_days", "recency_days", "lapsed", "lapse_score"
    )


def score_lapse(visits: DataFrame, cutoff: Column) -> DataFrame:
    """Score customers as of ``cutoff``, given one row per customer and purchase ``day``.

    Trains a logistic regression on features from one horizon earlier, labeled by whether the
    customer bought again by the cutoff. If the training set is empty or has only one class, every
    customer gets the Laplace-smoothed lapse rate.
    """
    history = visits.filter(F.col("day") <= cutoff)
    train_df = materialize(_summarize_purchase_history(history, cutoff - HORIZON_DAYS))
    customers = _summarize_purchase_history(visits, cutoff)
    total, num_lapsed = train_df.selectExpr("count(*)", "count_if(lapsed)").first()
    if num_lapsed in (0, total):
        return customers.withColumn(
            "lapse_score", F.lit((num_lapsed + 1) / (total + 2))
        )
    labeled_df = _with_features(train_df).withColumn(
        "label", F.col("lapsed").cast("double")
    )
    model = LogisticRegression(regParam=0.001, maxIter=30, tol=1e-4).fit(labeled_df)
    score = vector_to_array(F.col("probability"))[1].alias("lapse_score")
    return model.transform(_with_features(customers)).select(*customers.columns, score)


def _summarize_purchase_history(visits: DataFrame, cutoff: Column) -> DataFrame:
    """Compute each customer's frequency, recency and tenure as of ``cutoff``, plus the lapse label.

    Customers with no purchase by the cutoff are excluded.
    """
    observed_day = F.when(F.col("day") <= cutoff, F.col("day"))
    return (
        visits.groupBy("customer_id")
        .agg(
            F.count(observed_day).alias("purchase_days"),
            F.datediff(cutoff, F.max(observed_day)).alias("recency_days"),
            F.datediff(cutoff, F.min(observed_day)).alias("tenure_days"),
            (F.max("day") <= cutoff).alias("lapsed"),
        )
        .filter("purchase_days > 0")
    )


def _with_features(customer_stats: DataFrame) -> DataFrame:
    # Expected number of visits since the last one, at the customer's historical purchase rate.
    missed_visits = F.expr(
        "recency_days * purchase_days / (tenure_days - recency_days + 30)"
    )
    log_features = map(
        F.log1p, ("purchase_days", "recency_days", "tenure_days", missed_visits)
    )
    return customer_stats.withColumn(
        "features", array_to_vector(F.array(*log_features))
    )
