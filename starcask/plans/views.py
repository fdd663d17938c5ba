"""Expose the cleaning layers as named views so that analysts can query them in SQL."""

from collections.abc import Callable, Container, Mapping
from functools import partial
from operator import itemgetter

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starcask.layers.employees import validate_employees
from starcask.layers.staged import Staged
from starcask.layers.stock import validate_stock
from starcask.operators.joins import lookup
from starcask.operators.rows import strip_padding, union_all
from starcask.plans.dimensions import age_band_dimension
from starcask.plans.star import PRIMARY_KEYS, as_declared
from starcask.session import run_concurrently
from starcask.sources.catalog import POINTER, declare_switchable_table, switch_table
from starcask.sources.folders import new_scratch_folder
from starcask.sources.schemas import SOURCE_SCHEMAS
from starcask.sources.store import Store

STAGING_DATABASE = "starcask_staging"
VIEWED_TABLES = tuple(name for name in SOURCE_SCHEMAS if name != "holidays")

Views = Mapping[str, Callable[[Staged], DataFrame]]


def _members(df: DataFrame, dimension: str) -> DataFrame:
    return as_declared(df, dimension).drop(PRIMARY_KEYS[dimension], "is_primary")


# Transformation steps from the sources to the discounted sale lines.
LAYER_VIEWS = {
    "clean_customer_master": lambda staged: staged.customers,
    "unify_billing_lines": Staged.unified_lines,
    "complete_billing_lines": Staged.complete_lines,
    "price_billing_lines": Staged.priced_lines,
    "age_billing_lines": Staged.aged_lines,
    "discount_billing_lines": Staged.discounted_lines,
}
# Inputs to the warehouse tables, before surrogate keys are assigned.
WAREHOUSE_VIEWS = {
    "geography_master": lambda staged: _members(
        strip_padding(staged["regions"]), "dim_geography"
    ),
    "employee_master": lambda staged: _members(
        validate_employees(staged["employees"]).accepted, "dim_employee"
    ),
    "product_versions": lambda staged: _members(
        lookup(staged["prices"], staged.catalog, "product_id"), "dim_product"
    ),
    "age_bands": lambda staged: age_band_dimension(staged.spark).withColumnRenamed(
        "age_band_sk", "age_band"
    ),
    "stock_readings": lambda staged: validate_stock(
        staged["stock"]
    ).accepted.withColumnRenamed("date_sk", "read_on"),
    "final_sales": Staged.final_lines,
}
VIEWS = {
    **LAYER_VIEWS,
    **WAREHOUSE_VIEWS,
    "united_customers": lambda staged: staged.raw_customers,
    "product_catalog": lambda staged: staged.catalog,
    "price_ranges": lambda staged: staged.price_ranges,
}


def register_table_views(store: Store) -> None:
    """Register the current snapshot of each table in a store as a temp view of the same name."""
    for name in store:
        store.read(name).createOrReplaceTempView(name)


def register_layer_views(
    spark: SparkSession, staging_dir: str, only: Container[str] | None = None
) -> None:
    """Register temp views for the current snapshot of the staged sources and their derived layers.

    Defining a layer inspects its data, so use ``only`` to register just the required views. For a
    session that outlives a staging load, use `define_views` instead.
    """
    staged = Staged.open(spark, staging_dir)
    sources = {name: itemgetter(name) for name in SOURCE_SCHEMAS}
    for name, build_view in (sources | VIEWS).items():
        if only is None or name in only:
            build_view(staged).createOrReplaceTempView(name)


def declare_staging_tables(staging: Store, database: str = STAGING_DATABASE) -> None:
    """Create the views' catalog tables. They are empty until `refresh_staging_tables` runs."""
    for name in VIEWED_TABLES:
        declare_switchable_table(staging, database, name, SOURCE_SCHEMAS[name])


def refresh_staging_tables(
    staging: Store, database: str = STAGING_DATABASE, views: Views = VIEWS
) -> None:
    """Point the catalog tables at newly loaded data, making it visible in all views.

    Also redefines ``views`` so that their query plans reflect the new table sizes and skewed keys.
    """
    for name in VIEWED_TABLES:
        switch_table(staging, database, name)
    define_views(staging.spark, database, views)


def define_views(
    spark: SparkSession, database: str = STAGING_DATABASE, views: Views = VIEWS
) -> None:
    """Create or replace temp views. They are not materialized and use the same plans as the jobs.

    The plans are correct for any data, but broadcast decisions depend on the current table sizes.
    Call this again after another session has loaded staging.
    """
    staged = Staged(spark, lambda name: spark.table(f"{database}.{name}").drop(POINTER))
    for name, build_view in views.items():
        build_view(staged).createOrReplaceTempView(name)


def publish_layer_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create the cleaning layer views and return the row count and total quantity of each."""

    def summarize_view(view: str) -> DataFrame:
        quantity_expr = (
            "quantity" if "quantity" in spark.table(view).columns else "bigint(NULL)"
        )
        return spark.sql(
            f"SELECT '{view}' AS view_name, count(*) AS row_count,"
            f" sum({quantity_expr}) AS total_quantity FROM {view}"
        )

    _set_up_workspace(Staged.open(spark, data_dir), "starcask_layers", LAYER_VIEWS)
    return union_all(map(summarize_view, LAYER_VIEWS))


def publish_warehouse_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create the views that feed the warehouse and return control totals for every column.

    Strings are summed by length, booleans as 1 or 0, and dates and timestamps as days since 1970.
    """

    def build_column_stats(name: str, dtype: str) -> Column:
        epoch_days = F.unix_date(F.col(name).cast("date"))
        numeric_exprs = {
            "string": F.length(name),
            "date": epoch_days,
            "timestamp_ntz": epoch_days,
        }
        return F.struct(
            F.lit(name).alias("column_name"),
            F.count("*").alias("row_count"),
            F.count_if(F.isnull(name)).alias("null_count"),
            F.sum(numeric_exprs.get(dtype, F.col(name)).cast("double")).alias("total"),
        )

    def summarize_view(view: str) -> DataFrame:
        df = spark.table(view)
        stats = df.agg(
            F.array(*[build_column_stats(*column) for column in df.dtypes]).alias(
                "columns"
            )
        )
        return stats.select(F.lit(view).alias("view_name"), F.inline("columns"))

    _set_up_workspace(Staged.open(spark, data_dir), "starcask_feeds", WAREHOUSE_VIEWS)
    return union_all(map(summarize_view, WAREHOUSE_VIEWS))


def _set_up_workspace(source: Staged, database: str, views: Views) -> None:
    """Create views for SQL users over a separate copy of staging.

    The views are defined twice while the tables are still empty, to simulate a redeployment before
    the first load.
    """
    spark = source.spark
    staging = Store(spark, new_scratch_folder(spark))
    declare_staging_tables(staging, database)
    define_views(spark, database, views)
    define_views(spark, database, views)
    load_tasks = [
        partial(staging.replace, name, source[name]) for name in VIEWED_TABLES
    ]
    with staging.transaction():
        run_concurrently(spark, load_tasks)
    refresh_staging_tables(staging, database, views)
