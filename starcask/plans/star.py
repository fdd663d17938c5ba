"""Star schema definition: six dimension tables, two fact tables and their key constraints."""

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from starcask.operators.constraints import KeyConstraint
from starcask.operators.rows import conform_to_schema

TABLE_COLUMNS = {
    "dim_geography": """
        geography_sk bigint, zipcode string, city string, state string, region string""",
    "dim_customer": """
        customer_sk bigint, customer_id bigint, full_name string, customer_type string,
        birth_date date, geography_sk bigint, is_primary boolean""",
    "dim_employee": """
        employee_sk bigint, employee_id bigint, full_name string, gender string, category string,
        education_level string, birth_date date, hire_date date, is_primary boolean""",
    "dim_product": """
        product_sk bigint, product_id bigint, valid_from timestamp_ntz, price double,
        description string, package string, category string, is_diet boolean,
        capacity_liters decimal(4,3)""",
    "dim_age_band": """
        age_band_sk int, age_from int, age_to int, label string""",
    "dim_calendar": """
        date_sk date, day tinyint, month tinyint, quarter tinyint, semester tinyint, year smallint,
        is_holiday boolean, day_name string, month_name string""",
    "fact_sales": """
        sale_sk bigint, invoice_id bigint, customer_sk bigint, employee_sk bigint,
        product_sk bigint, age_band_sk int, date_sk date, region string, source_system string,
        customer_age bigint, employee_age bigint, employee_tenure bigint, quantity bigint,
        liters decimal(15,3), unit_price double, gross_amount double, discount_rate double,
        net_amount double, sale_year int""",
    "fact_stock": """
        stock_sk bigint, product_sk bigint, date_sk date, quantity int, stock_year int""",
}

PARTITION_COLUMNS = {"fact_sales": "sale_year", "fact_stock": "stock_year"}

PRIMARY_KEYS = {
    "dim_geography": "geography_sk",
    "dim_customer": "customer_sk",
    "dim_employee": "employee_sk",
    "dim_product": "product_sk",
    "dim_age_band": "age_band_sk",
    "dim_calendar": "date_sk",
    "fact_sales": "sale_sk",
    "fact_stock": "stock_sk",
}

# Each foreign key has the same name as the primary key it references.
PARENTS = {
    "dim_customer": ["dim_geography"],
    "fact_sales": [
        "dim_customer",
        "dim_employee",
        "dim_product",
        "dim_age_band",
        "dim_calendar",
    ],
    "fact_stock": ["dim_product", "dim_calendar"],
}

KEYS = [
    *[KeyConstraint(table, column) for table, column in PRIMARY_KEYS.items()],
    *[
        KeyConstraint(table, PRIMARY_KEYS[parent], parent)
        for table in PARENTS
        for parent in PARENTS[table]
    ],
]


def as_declared(df: DataFrame, table: str) -> DataFrame:
    """Conform a DataFrame to the declared schema of ``table``."""
    return conform_to_schema(df, StructType.fromDDL(TABLE_COLUMNS[table]))
