"""Product reports. Lines are pre-aggregated per product before joining product attributes."""

from itertools import combinations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starcask.functions.measures import TOTAL_LITERS_TYPE, sum_money, sum_columns
from starcask.layers.staged import Staged
from starcask.operators.rows import top_n_per_key


def _aggregate_yearly_product_totals(
    lines: DataFrame, *measures: str, by: tuple[str, ...] = ()
) -> DataFrame:
    return lines.groupBy(*by, F.year("billed_at").alias("sale_year"), "product_id").agg(
        F.count("*").alias("line_count"), *sum_columns(*measures)
    )


def _cast_total_liters(totals: DataFrame) -> DataFrame:
    return totals.withColumn("liters", F.col("liters").cast(TOTAL_LITERS_TYPE))


def revenue_by_year_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate units, liters, and gross and net revenue by sale year and product category."""
    staged = Staged.open(spark, data_dir)
    measures = "quantity", "liters", "gross_amount", "net_amount"
    totals = _aggregate_yearly_product_totals(staged.discounted_lines(), *measures)
    by_category = staged.with_product(totals, "category").groupBy(
        "sale_year", "category"
    )
    return _cast_total_liters(by_category.agg(*sum_columns("line_count", *measures)))


def product_mix_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a cube of yearly sales and share of liters over category, package and diet flag."""
    staged = Staged.open(spark, data_dir)
    attributes = "category", "package", "is_diet"
    totals = _aggregate_yearly_product_totals(
        staged.discounted_lines(), "liters", "net_amount"
    )
    grouping_sets = [
        ["sale_year", *subset]
        for size in range(len(attributes) + 1)
        for subset in combinations(attributes, size)
    ]
    grouped_by = F.concat_ws(
        ",", *[F.when(F.grouping(name) == 0, name) for name in attributes]
    )
    cube = (
        staged.with_product(totals.filter("sale_year IS NOT NULL"), *attributes)
        .groupingSets(grouping_sets, "sale_year", *attributes)
        .agg(
            grouped_by.alias("grouped_by"),
            *sum_columns("line_count", "liters", "net_amount")
        )
    )
    yearly_liters = F.expr(
        "max(IF(grouped_by = '', liters, NULL)) OVER (PARTITION BY sale_year)"
    )
    share = F.try_divide(F.col("liters").cast("double"), yearly_liters).alias(
        "liter_share"
    )
    return _cast_total_liters(cube).select(
        "sale_year",
        "grouped_by",
        *attributes,
        "line_count",
        "liters",
        "net_amount",
        share
    )


def top_products_by_region(
    spark: SparkSession, data_dir: str, count: int = 5
) -> DataFrame:
    """Return the top products by liters sold for each sales region and year."""
    staged = Staged.open(spark, data_dir)
    lines = staged.measured_lines().dropna(
        subset=["billed_at", "product_id", "quantity"]
    )
    totals = _aggregate_yearly_product_totals(
        lines, "quantity", "liters", by=("region",)
    )
    order_by = [F.desc("liters"), "product_id"]
    top_products = top_n_per_key(
        totals, ["region", "sale_year"], order_by, count, "position"
    )
    attributes = "description", "package"
    return staged.with_product(top_products, *attributes).select(
        "region",
        "sale_year",
        "position",
        "product_id",
        *attributes,
        "quantity",
        "liters"
    )


def returns_by_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the units, value and rate of returns (negative quantities) by product and year."""
    staged = Staged.open(spark, data_dir)
    totals = (
        staged.priced_lines()
        .filter("product_id IS NOT NULL")
        .withColumn("refund", F.expr("IF(quantity < 0, -gross_amount, NULL)"))
        .groupBy(F.year("billed_at").alias("sale_year"), "product_id")
        .agg(
            F.expr("sum(greatest(quantity, 0)) AS units_sold"),
            F.expr("sum(greatest(-quantity, 0)) AS units_returned"),
            sum_money("refund").cast("double").alias("gross_returned"),
        )
        .filter("units_returned > 0")
        .withColumn("return_rate", F.try_divide("units_returned", "units_sold"))
    )
    return staged.with_product(totals, "category")


def revenue_bridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each category's year-over-year gross revenue change into volume, price and range effects.

    Only lines with a date, a price and a positive quantity are included. For a product sold in both
    years, the volume effect is the change in units times the prior year's mean price, and the price
    effect is the remainder. Products sold in only one of the years make up the range effect. A year
    is reported only if both it and the prior year have sales.
    """
    staged = Staged.open(spark, data_dir)
    lines = staged.priced_lines().filter(
        "billed_at IS NOT NULL AND quantity > 0 AND unit_price IS NOT NULL"
    )
    # Emit each year's totals twice: once for that year and once as the next year's baseline.
    current_and_prior_expr = """inline(array(
        struct(sale_year AS year, quantity, gross_amount, 0L AS old_quantity, 0D AS old_gross),
        struct(sale_year + 1 AS year, 0L AS quantity, 0D AS gross_amount,
               quantity AS old_quantity, gross_amount AS old_gross)))"""
    year_window = Window.partitionBy("sale_year")
    max_quantities = [
        F.max(name).over(year_window) for name in ("quantity", "old_quantity")
    ]
    yoy_totals = (
        _aggregate_yearly_product_totals(lines, "quantity", "gross_amount")
        .selectExpr("product_id", current_and_prior_expr)
        .groupBy(F.col("year").alias("sale_year"), "product_id")
        .agg(*sum_columns("quantity", "gross_amount", "old_quantity", "old_gross"))
        .withColumn("traded", F.least(*max_quantities) > 0)
        .filter("traded")
    )
    in_both_years = F.expr("quantity > 0 AND old_quantity > 0")
    change = F.expr("gross_amount - old_gross")
    volume_effect = F.expr(
        "(quantity - old_quantity) * try_divide(old_gross, old_quantity)"
    )
    return (
        staged.with_product(yoy_totals, "category")
        .groupBy("sale_year", "category")
        .agg(
            F.sum("old_gross").alias("prior_gross"),
            F.sum(F.when(in_both_years, volume_effect).otherwise(0)).alias(
                "volume_effect"
            ),
            F.sum(F.when(in_both_years, change - volume_effect).otherwise(0)).alias(
                "price_effect"
            ),
            F.sum(F.when(in_both_years, 0).otherwise(change)).alias("range_effect"),
            F.sum("gross_amount").alias("gross_amount"),
        )
    )
