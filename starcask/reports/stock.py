"""Stock reports. Readings are semi-additive: summed across products, but never across time."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starcask.functions.dates import month_start
from starcask.functions.measures import sum_money, line_liters, zero_if_null
from starcask.layers.billing import LINE_COLUMNS
from starcask.layers.staged import Staged
from starcask.layers.stock import (
    get_latest_readings,
    get_month_end_stock,
    timed_readings,
)
from starcask.operators.joins import broadcast_if_small
from starcask.operators.ordering import forward_fill
from starcask.operators.rows import union_all
from starcask.operators.temporal import as_of_join, interval_join
from starcask.sources.folders import materialize


def stock_month_end_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each product's last reading of each month."""
    return get_month_end_stock(Staged.open(spark, data_dir)["stock"])


def _compute_daily_closing_stock(stock: DataFrame) -> DataFrame:
    """Return each product's closing quantity for every day that has a reading.

    The quantity is valid from ``day`` through ``until``. For out-of-stock rows, ``out_since`` is
    the first day of the stockout. The windows run over daily rows, so their size does not grow
    with the number of readings.
    """
    reading_day = F.expr("date(read_at) AS day")
    closing_stock = materialize(get_latest_readings(timed_readings(stock), reading_day))
    last_day = closing_stock.agg(F.max("day")).scalar()
    product_window = Window.partitionBy("product_id").orderBy("day")
    is_out_of_stock = F.col("quantity") <= 0
    is_stockout_start = is_out_of_stock & (
        F.lag("quantity", default=1).over(product_window) > 0
    )
    return (
        closing_stock.withColumn("until", F.lead("day").over(product_window) - 1)
        .withColumn("ran_out", F.when(is_stockout_start, F.col("day")))
        .withColumn(
            "out_since", F.when(is_out_of_stock, F.max("ran_out").over(product_window))
        )
        .withColumn("until", F.coalesce("until", last_day))
    )


def stock_daily_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product's forward-filled daily closing stock and its days out of stock."""
    return (
        _compute_daily_closing_stock(Staged.open(spark, data_dir)["stock"])
        .withColumn("stock_date", F.explode(F.sequence("day", "until")))
        .selectExpr(
            "product_id",
            "stock_date",
            "quantity",
            "datediff(stock_date, day) AS days_since_reading",
            "coalesce(datediff(stock_date, out_since) + 1, 0) AS days_out",
        )
    )


def stock_out_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each period of consecutive days a product closed out of stock, with the units sold.

    Sales during a stockout indicate missed readings or backorders.
    """
    staged = Staged.open(spark, data_dir)
    stockout_days = (
        _compute_daily_closing_stock(staged["stock"])
        .filter("out_since IS NOT NULL")
        .select(
            "product_id",
            "out_since",
            F.explode(F.sequence("day", "until")).alias("day"),
        )
    )
    sales_by_day = staged.unified_lines().groupBy(
        "product_id", F.expr("date(billed_at) AS day")
    )
    return (
        stockout_days.join(
            sales_by_day.agg(F.sum("quantity").alias("units")),
            ["product_id", "day"],
            "left",
        )
        .groupBy("product_id", F.col("out_since").alias("first_day"))
        .agg(
            F.max("day").alias("last_day"),
            F.count("*").alias("days"),
            zero_if_null(F.sum("units")).alias("quantity_sold"),
        )
    )


def stock_valuation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum month-end stock by category in units, liters and value, priced as of each reading."""
    staged = Staged.open(spark, data_dir)
    snapshot = get_month_end_stock(staged["stock"])
    priced_stock = as_of_join(snapshot, staged.price_ranges, ["product_id"], "read_at")
    return (
        staged.with_product(priced_stock, "category", "capacity_liters")
        .withColumn("value", F.col("quantity") * F.col("price"))
        .groupBy("month", "category")
        .agg(
            F.count("*").alias("products"),
            F.count_if(F.isnull("price")).alias("unpriced_products"),
            F.sum("quantity").alias("quantity"),
            F.sum(line_liters(F.col("quantity"), F.col("capacity_liters"))).alias(
                "liters"
            ),
            sum_money("value").cast("double").alias("stock_value"),
        )
    )


def stock_days_of_cover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each product's days of cover from its monthly units sold and closing stock.

    Both facts are reduced to product-month grain before the join to avoid fan-out.
    """
    staged = Staged.open(spark, data_dir)
    monthly_sales = (
        staged.unified_lines()
        .filter("product_id IS NOT NULL AND billed_at IS NOT NULL")
        .groupBy("product_id", month_start("billed_at").alias("month"))
        .agg(F.sum("quantity").alias("sold"))
    )
    return monthly_sales.join(
        get_month_end_stock(staged["stock"]), ["product_id", "month"], "full"
    ).selectExpr(
        "product_id",
        "month",
        "coalesce(sold, 0) AS quantity_sold",
        "quantity AS closing_stock",
        "IF(sold > 0, bigint(quantity) * day(last_day(month)) / sold, NULL) AS days_of_cover",
    )


def stock_movements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute units sold and implied receipts between a product's consecutive month-end readings.

    No source records goods receipts, so they are derived as closing stock minus opening stock plus
    sales. A negative value means stock left without a sale.
    """
    staged = Staged.open(spark, data_dir)
    product_window = Window.partitionBy("product_id").orderBy("month")
    periods = materialize(
        get_month_end_stock(staged["stock"])
        .select(
            "product_id",
            F.lag("read_at").over(product_window).alias("opened_at"),
            F.col("read_at").alias("closed_at"),
            F.lag("quantity").over(product_window).alias("opening_stock"),
            F.col("quantity").alias("closing_stock"),
        )
        .filter("opened_at IS NOT NULL")
    )
    period_lines = interval_join(
        staged.unified_lines(),
        broadcast_if_small(periods),
        ["product_id"],
        "billed_at",
        "inner",
        start="opened_at",
        end="closed_at",
    )
    period_sales = period_lines.groupBy("product_id", "opened_at").agg(
        F.sum("quantity").alias("quantity_sold")
    )
    return (
        periods.join(period_sales, ["product_id", "opened_at"], "left")
        .fillna({"quantity_sold": 0})
        .withColumn(
            "implied_receipts", F.expr("quantity_sold + closing_stock - opening_stock")
        )
    )


def stock_at_time_of_sale(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the product's last known stock to each sale line and flag lines that exceed it.

    Both inputs grow and there are few products, so a join on product would be quadratic. Readings
    and lines are instead unioned and sorted by time, readings first on ties, and the readings are
    forward-filled.
    """
    staged = Staged.open(spark, data_dir)
    readings = (
        timed_readings(staged["stock"])
        .groupBy("product_id", "read_at")
        .agg(F.max("quantity").alias("units"))
        .selectExpr(
            "product_id", "read_at AS billed_at", "struct(read_at, units) AS reading"
        )
    )
    timeline = union_all([staged.unified_lines(), readings])
    sort_order = [F.asc_nulls_first("billed_at"), F.isnull("reading")]
    week_bucket = F.expr("unix_date(date(billed_at)) DIV 7")
    filled = forward_fill(
        timeline, ["product_id"], week_bucket, sort_order, "reading", "known"
    )
    return filled.filter("reading IS NULL").selectExpr(
        *LINE_COLUMNS,
        "known.read_at AS stock_read_at",
        "known.units AS stock_quantity",
        "quantity > known.units AS exceeds_stock",
    )
