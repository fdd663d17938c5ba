"""Demand forecasting and price elasticity by product."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starcask.functions.dates import month_start, calendar_months_between
from starcask.functions.measures import zero_if_null
from starcask.layers.staged import Staged
from starcask.models.history import get_max_date
from starcask.sources.folders import materialize

HORIZON_MONTHS = 12
# Exponential decay per month, used to weight history when estimating a product's level.
MONTHLY_DECAY = 0.85
MIN_ELASTICITY_LINES = 30


def forecast_monthly_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each product's demand for the last 12 months, using only earlier sales.

    The output also includes actual units sold and a flat baseline, the prior year's monthly mean.
    """
    monthly_sales = materialize(
        Staged.open(spark, data_dir)
        .unified_lines()
        .filter("product_id IS NOT NULL AND billed_at IS NOT NULL AND quantity > 0")
        .groupBy("product_id", month_start("billed_at").alias("month"))
        .agg(F.sum("quantity").alias("units"))
    )
    start = F.add_months(get_max_date(monthly_sales, "month"), 1 - HORIZON_MONTHS)
    return (
        seasonal_forecast(monthly_sales, start)
        .join(monthly_sales, ["product_id", "month"], "left")
        .withColumn("actual_quantity", zero_if_null("units"))
        .select(
            "product_id",
            "month",
            "actual_quantity",
            "baseline_quantity",
            "forecast_quantity",
        )
    )


def seasonal_forecast(monthly_sales: DataFrame, start: Column) -> DataFrame:
    """Forecast 12 months from ``start``, using earlier ``units`` by product and month.

    Individual products are too noisy to estimate seasonality, so all share one profile: the mean
    total units for each calendar month. A product's level is its exponentially weighted share of
    those means over all months since its first sale, including months with no sales.
    """
    history = monthly_sales.filter(F.col("month") < start)
    monthly_totals = history.groupBy("month").agg(F.sum("units").alias("units"))
    means = dict(monthly_totals.groupBy(F.month("month")).avg("units").collect())
    fallback = sum(means.values()) / len(means) if means else 1.0
    seasonality = F.element_at(
        F.lit([means.get(n, fallback) for n in range(1, 13)]), F.month("month")
    )

    age_months = calendar_months_between("month", start)
    weight = F.pow(F.lit(MONTHLY_DECAY), age_months)
    levels = (
        history.groupBy("product_id")
        .agg(F.min("month").alias("first"))
        .select("product_id", _each_month(F.col("first"), F.add_months(start, -1)))
        .join(history, ["product_id", "month"], "left")
        .groupBy("product_id")
        .agg(
            (F.sum(weight * F.col("units")) / F.sum(weight * seasonality)).alias(
                "level"
            ),
            zero_if_null(F.sum(F.when(age_months <= 12, F.col("units")))).alias(
                "last_year"
            ),
        )
    )
    forecast_months = levels.select(
        "*", _each_month(start, F.add_months(start, HORIZON_MONTHS - 1))
    )
    return forecast_months.select(
        "product_id",
        "month",
        (F.col("last_year") / 12).alias("baseline_quantity"),
        (F.col("level") * seasonality).alias("forecast_quantity"),
    )


def _each_month(start: Column, end: Column) -> Column:
    return F.explode(F.sequence(start, end, F.expr("INTERVAL 1 MONTH"))).alias("month")


def fit_price_elasticity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a least-squares regression of log quantity on log price over each product's line items.

    The fit uses built-in aggregates, so a product's rows never have to be in one partition.
    """
    log_quantity = F.log("quantity")
    log_price = F.log("unit_price")
    has_variance = "min(unit_price) < max(unit_price) AND min(quantity) < max(quantity)"
    return (
        Staged.open(spark, data_dir)
        .priced_lines()
        .filter("billed_at IS NOT NULL AND quantity > 0 AND unit_price > 0")
        .groupBy("product_id")
        .agg(
            F.count("*").alias("line_count"),
            F.regr_slope(log_quantity, log_price).alias("elasticity"),
            F.regr_intercept(log_quantity, log_price).alias("intercept"),
            F.regr_r2(log_quantity, log_price).alias("r_squared"),
            F.expr(has_variance).alias("varied"),
        )
        .filter(f"varied AND line_count >= {MIN_ELASTICITY_LINES}")
        .drop("varied")
    )
