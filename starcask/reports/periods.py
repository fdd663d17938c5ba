"""Sales reports by calendar period."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starcask.functions.dates import UNKNOWN_DATE, month_start, semester
from starcask.functions.measures import (
    TOTAL_LITERS_TYPE,
    sum_money,
    zero_if_null,
    sum_columns,
)
from starcask.layers.staged import Staged
from starcask.operators.joins import join_groups
from starcask.operators.rollups import aggregate_and_flag_leaves, rollup_with_distinct
from starcask.sources.folders import materialize


def sales_calendar_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up sales and distinct invoice counts by month, quarter, semester, year and overall.

    Lines with no date are assigned to the calendar's unknown member.
    """
    periods = {
        "year": F.coalesce(F.year("billed_at"), F.lit(UNKNOWN_DATE.year)),
        "semester": semester("billed_at"),
        "quarter": F.quarter("billed_at"),
        "month": F.coalesce(F.month("billed_at"), F.lit(UNKNOWN_DATE.month)),
    }
    levels = list(periods)
    measures = ["line_count", "liters", "net_amount"]

    def aggregate_leaf_level(lines: DataFrame) -> DataFrame:
        enriched = lines.withColumns({**periods, "line_count": F.lit(1)})
        return aggregate_and_flag_leaves(
            enriched, levels, measures, entity="billing_id"
        )

    leaf_totals = (
        Staged.open(spark, data_dir)
        .discounted_routes()
        .per_invoice(aggregate_leaf_level)
    )
    totals = rollup_with_distinct(leaf_totals, levels, measures, "invoices")
    liters = F.col("liters").cast(TOTAL_LITERS_TYPE)
    return totals.select(
        "level", *periods, "line_count", "invoices", liters, "net_amount"
    )


def holiday_weekday_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean daily sales by weekday and holiday flag, including days with no sales."""
    staged = Staged.open(spark, data_dir)
    daily_sales = materialize(
        staged.discounted_lines()
        .groupBy(F.expr("date(billed_at) AS day"))
        .agg(F.count("*").alias("line_count"), *sum_columns("liters", "net_amount"))
    )
    date_spine = daily_sales.select(_date_sequence("day", "1 DAY")).select(
        F.explode("span").alias("day")
    )
    holidays = staged["holidays"].selectExpr(
        "date(holiday_date) AS day", "true AS listed"
    )
    return (
        date_spine.join(daily_sales, "day", "left")
        .join(holidays.distinct(), "day", "left")
        .groupBy(
            (F.weekday("day") + 1).alias("weekday"),
            F.isnotnull("listed").alias("is_holiday"),
        )
        .agg(
            F.count("*").alias("days"),
            zero_if_null(F.sum("line_count")).alias("line_count"),
            zero_if_null(F.sum("liters")).cast(TOTAL_LITERS_TYPE).alias("liters"),
            zero_if_null(F.sum("net_amount")).alias("net_amount"),
        )
        .withColumn("net_per_day", F.col("net_amount") / F.col("days"))
    )


def monthly_time_intelligence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly, year-to-date, trailing-year and prior-year net revenue per sales region.

    Missing months are filled in for every region so that window row offsets equal month offsets.
    """
    monthly_sales = materialize(
        Staged.open(spark, data_dir)
        .discounted_lines()
        .filter("billed_at IS NOT NULL")
        .groupBy("region", month_start("billed_at").alias("month"))
        .agg(sum_money("net_amount").alias("net"))
    )
    months = monthly_sales.select(_date_sequence("month", "1 MONTH")).scalar()
    regions = monthly_sales.select("region").distinct().withColumn("months", months)
    month_spine = regions.select("region", F.explode("months").alias("month"))
    region_window = Window.partitionBy("region").orderBy("month")
    ytd_window = Window.partitionBy("region", F.year("month")).orderBy("month")
    net = zero_if_null("net")
    metrics = {
        "net_amount": net,
        "year_to_date": F.sum(net).over(ytd_window),
        "trailing_year": F.sum(net).over(region_window.rowsBetween(-11, 0)),
        "prior_year": F.lag(net, 12).over(region_window),
    }
    return (
        join_groups(month_spine, monthly_sales, ["region", "month"])
        .select(
            "region",
            "month",
            *[v.cast("double").alias(name) for name, v in metrics.items()],
        )
        .withColumn("prior_year_ratio", F.try_divide("net_amount", "prior_year"))
    )


def _date_sequence(column: str, step: str) -> Column:
    """Build an aggregate expression for the dates from a column's min to its max, inclusive."""
    return F.expr(f"sequence(min({column}), max({column}), INTERVAL {step}) AS span")
