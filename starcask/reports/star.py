"""Aggregations of the stored sales fact table by arbitrary dimension attributes."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starcask.functions.measures import sum_columns
from starcask.operators.joins import balanced_lookup, broadcast_if_small, lookup
from starcask.plans.star import PRIMARY_KEYS
from starcask.plans.warehouse import build_warehouse
from starcask.sources.folders import new_scratch_folder
from starcask.sources.store import Store

ADDITIVE_MEASURES = ("quantity", "liters", "gross_amount", "net_amount")


def summarize_sales(
    warehouse: Store,
    group_by: Mapping[str, str],
    measures: Sequence[str] = ADDITIVE_MEASURES,
) -> DataFrame:
    """Count and sum the stored sale lines by attributes, given as ``{name: 'table.column'}``.

    Only the referenced dimensions are joined. Geography is joined through the customer dimension.
    """
    columns_by_table: dict[str, list] = {}
    for name, attribute in group_by.items():
        table, column = attribute.split(".")
        columns_by_table.setdefault(table, []).append(F.col(column).alias(f"by_{name}"))

    def read_dimension(table: str, *extra_columns: str) -> DataFrame:
        return warehouse.read(table).select(
            PRIMARY_KEYS[table], *extra_columns, *columns_by_table.pop(table, [])
        )

    sales = warehouse.read("fact_sales").select(
        "*", *columns_by_table.pop("fact_sales", [])
    )
    party_lookups = {}
    if "dim_geography" in columns_by_table:
        party_lookups["customer_sk"] = read_dimension("dim_customer", "geography_sk")
    for table in ("dim_customer", "dim_employee"):
        if table in columns_by_table:
            party_lookups[PRIMARY_KEYS[table]] = read_dimension(table)
    sales = balanced_lookup(sales, party_lookups, spread_by=["sale_sk"])
    if "dim_geography" in columns_by_table:
        geography_lookup = {"geography_sk": read_dimension("dim_geography")}
        sales = balanced_lookup(sales, geography_lookup, spread_by=["sale_sk"])
    for table in list(columns_by_table):
        sales = lookup(
            sales, broadcast_if_small(read_dimension(table)), PRIMARY_KEYS[table]
        )
    group_columns = [F.col(f"by_{name}").alias(name) for name in group_by]
    return sales.groupBy(*group_columns).agg(
        F.count("*").alias("line_count"), *sum_columns(*measures)
    )


def star_sales_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a temporary warehouse and sum its sales by year, home region, age band and category."""
    warehouse = build_warehouse(spark, data_dir, new_scratch_folder(spark))
    group_by = {
        "sale_year": "dim_calendar.year",
        "home_region": "dim_geography.region",
        "age_band": "dim_age_band.label",
        "category": "dim_product.category",
    }
    return summarize_sales(warehouse, group_by)
