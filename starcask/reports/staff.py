"""Employee sales reports. Only sales by employees in the master data are included."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starcask.functions.measures import sum_money, zero_if_null, sum_columns
from starcask.layers.staged import Staged
from starcask.operators.ordering import rank_within

PROFILE_COLUMNS = ("gender", "category", "education_level")


def employee_sales_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank sellers by net revenue within each year, with their invoice and customer counts."""
    staged = Staged.open(spark, data_dir)

    # Pre-aggregating by invoice needs no shuffle and greatly reduces the distinct counts' input.
    def aggregate_by_invoice(lines: DataFrame) -> DataFrame:
        return (
            lines.withColumn("sale_year", F.year("billed_at"))
            .filter("sale_year IS NOT NULL")
            .groupBy("billing_id", "sale_year", "employee_id", "customer_id")
            .agg(sum_money("net_amount").alias("net"))
        )

    yearly_sales = (
        staged.discounted_routes()
        .per_invoice(aggregate_by_invoice)
        .groupBy("sale_year", "employee_id")
        .agg(
            F.count_distinct("billing_id").alias("invoices"),
            F.count_distinct("customer_id").alias("customers"),
            zero_if_null(F.sum("net")).alias("net"),
        )
        .join(
            staged.sellers.select("employee_id", "full_name", "category"), "employee_id"
        )
    )
    return rank_within(yearly_sales, ["sale_year"], "net", "revenue_rank").selectExpr(
        "sale_year",
        "employee_id",
        "full_name",
        "category",
        "invoices",
        "customers",
        "double(net) AS net_amount",
        "revenue_rank",
    )


def sales_by_staff_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate sales by seller gender, job and education, with mean age and tenure at sale."""
    staged = Staged.open(spark, data_dir)
    seller_totals = (
        staged.discounted_lines(staged.with_employee_ages)
        .groupBy("employee_id")
        .agg(
            F.count("*").alias("line_count"),
            F.count("employee_age").alias("ages"),
            F.count("employee_tenure").alias("tenures"),
            *sum_columns("employee_age", "employee_tenure", "net_amount"),
        )
    )
    return (
        seller_totals.join(
            staged.sellers.select("employee_id", *PROFILE_COLUMNS), "employee_id"
        )
        .groupBy(*PROFILE_COLUMNS)
        .agg(
            F.count("*").alias("employees"),
            F.sum("line_count").alias("line_count"),
            F.try_divide(F.sum("employee_age"), F.sum("ages")).alias("mean_age"),
            F.try_divide(F.sum("employee_tenure"), F.sum("tenures")).alias(
                "mean_tenure"
            ),
            F.sum("net_amount").alias("net_amount"),
        )
        .withColumn("net_per_employee", F.col("net_amount") / F.col("employees"))
    )
