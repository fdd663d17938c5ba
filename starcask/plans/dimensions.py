"""Builders for the six dimension tables.

Surrogate keys are assigned in sorted attribute order, so the same sources always get the same keys.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starcask.functions.dates import UNKNOWN_DATE, date_literal, semester
from starcask.layers.customers import (
    AGE_BANDS,
    UNKNOWN,
    customer_precedence,
    deduplicate_geography,
)
from starcask.layers.employees import employee_precedence
from starcask.operators.dimensions import (
    FIRST_KEY,
    UNKNOWN_KEY,
    mark_primary,
    add_constant_member,
)
from starcask.operators.joins import broadcast_if_small, lookup
from starcask.operators.ordering import number_rows
from starcask.operators.rows import nulls_last, strip_padding
from starcask.sources.inline import create_inline_table
from starcask.sources.schemas import INT, TEXT, struct

# Unknown members, referenced by facts with a missing customer, employee or date.
UNKNOWN_CUSTOMER = {
    "customer_sk": UNKNOWN_KEY,
    "customer_id": UNKNOWN_KEY,
    "full_name": "Cliente Desconocido",
    "customer_type": UNKNOWN,
    "is_primary": False,
}
UNKNOWN_EMPLOYEE = {
    "employee_sk": UNKNOWN_KEY,
    "employee_id": UNKNOWN_KEY,
    "full_name": "Empleado Desconocido",
    "is_primary": False,
}
UNKNOWN_DAY = {
    "date_sk": UNKNOWN_DATE,
    "day": UNKNOWN_DATE.day,
    "month": UNKNOWN_DATE.month,
    "year": UNKNOWN_DATE.year,
    "day_name": UNKNOWN,
    "month_name": UNKNOWN,
}

DAY_NAMES = "Lunes Martes Miércoles Jueves Viernes Sábado Domingo".split()
MONTH_NAMES = (
    "Enero Febrero Marzo Abril Mayo Junio Julio Agosto Septiembre Octubre Noviembre Diciembre"
).split()


def build_geography_dimension(regions: DataFrame) -> DataFrame:
    """Build the geography dimension, trimming values but keeping duplicate and malformed codes."""
    order_by = nulls_last("zipcode", "region", "state", "city")
    return number_rows(strip_padding(regions), "geography_sk", FIRST_KEY, order_by)


def number_customers(customers: DataFrame, first_key: int = FIRST_KEY) -> DataFrame:
    """Assign surrogate keys to cleaned customers. Within an ID, the primary row gets the lowest."""
    order_by = [F.asc_nulls_last("customer_id"), *customer_precedence()]
    return number_rows(
        customers.drop("city", "state"), "customer_sk", first_key, order_by
    )


def build_customer_dimension(keyed_df: DataFrame, geography: DataFrame) -> DataFrame:
    """Build the customer dimension from `number_customers`, left joining geography by zip code."""
    zip_lookup = deduplicate_geography(broadcast_if_small(geography)).select(
        "zipcode", "geography_sk"
    )
    members = lookup(
        mark_primary(keyed_df, "customer_id", "customer_sk"), zip_lookup, "zipcode"
    )
    return add_constant_member(members.drop("zipcode"), UNKNOWN_CUSTOMER)


def build_employee_dimension(
    employees: DataFrame, first_key: int = FIRST_KEY
) -> DataFrame:
    """Build the employee dimension from all typed employee rows."""
    order_by = ["employee_id", *employee_precedence()]
    keyed_df = number_rows(employees, "employee_sk", first_key, order_by)
    return add_constant_member(
        mark_primary(keyed_df, "employee_id", "employee_sk"), UNKNOWN_EMPLOYEE
    )


def build_product_dimension(
    prices: DataFrame, catalog: DataFrame, first_key: int = FIRST_KEY
) -> DataFrame:
    """Build the product dimension with one version per price. Unpriced products are excluded."""
    order_by = nulls_last("product_id", "valid_from", "price")
    return lookup(
        number_rows(prices, "product_sk", first_key, order_by), catalog, "product_id"
    )


def age_band_dimension(spark: SparkSession) -> DataFrame:
    """Build the static age band dimension."""
    schema = struct(age_band_sk=INT, age_from=INT, age_to=INT, label=TEXT)
    return create_inline_table(spark, AGE_BANDS, schema)


def build_calendar_dimension(fact_dates: DataFrame, holidays: DataFrame) -> DataFrame:
    """Build a daily calendar covering full years from the earliest to latest fact ``date_sk``."""
    is_known_date = F.col("date_sk") != date_literal(UNKNOWN_DATE)
    date_spine = (
        fact_dates.filter(is_known_date)
        .selectExpr("year(min(date_sk)) AS first", "year(max(date_sk)) AS last")
        .selectExpr("explode(sequence(first, last)) AS year")
        .selectExpr(
            "explode(sequence(make_date(year, 1, 1), make_date(year, 12, 31))) AS date_sk"
        )
        .filter(is_known_date)
    )
    holiday_dates = holidays.selectExpr(
        "date(holiday_date) AS date_sk", "true AS listed"
    ).distinct()
    calendar = date_spine.join(holiday_dates, "date_sk", "left").select(
        "date_sk",
        F.day("date_sk").alias("day"),
        F.month("date_sk").alias("month"),
        F.quarter("date_sk").alias("quarter"),
        semester("date_sk").alias("semester"),
        F.year("date_sk").alias("year"),
        F.isnotnull("listed").alias("is_holiday"),
        F.lit(DAY_NAMES)[F.weekday("date_sk")].alias("day_name"),
        F.element_at(F.lit(MONTH_NAMES), F.month("date_sk")).alias("month_name"),
    )
    return add_constant_member(calendar, UNKNOWN_DAY)
