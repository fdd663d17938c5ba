"""Staging schemas and text length limits for the twelve sources."""

from collections.abc import Collection, Iterable

from pyspark.sql.types import (
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    ShortType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from starcask.errors import MalformedSourceError

BIGINT = LongType()
INT = IntegerType()
SMALLINT = ShortType()
DOUBLE = DoubleType()
TEXT = StringType()
TIME = TimestampNTZType()


def struct(**columns: DataType) -> StructType:
    """Build a schema of nullable columns."""
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


def text_columns(schema: StructType) -> list[str]:
    """Return the names of the string columns."""
    return [field.name for field in schema if isinstance(field.dataType, StringType)]


def require_columns(
    source: str, actual: Collection[str], required: Iterable[str]
) -> None:
    """Raise if a source lacks a required column, which Spark's readers would fill with nulls."""
    missing = [name for name in required if name not in actual]
    if missing:
        raise MalformedSourceError(f"{source} has no column {', '.join(missing)}")


_CUSTOMER_SCHEMA = struct(
    customer_id=BIGINT,
    full_name=TEXT,
    birth_date=TEXT,
    city=TEXT,
    state=TEXT,
    zipcode=BIGINT,
)

SOURCE_SCHEMAS = {
    "billing": struct(
        billing_id=BIGINT,
        region=TEXT,
        branch_id=BIGINT,
        billed_at=TIME,
        customer_id=BIGINT,
        employee_id=BIGINT,
    ),
    "billing_detail": struct(billing_id=BIGINT, product_id=BIGINT, quantity=SMALLINT),
    "billing_legacy": struct(
        id=BIGINT,
        billing_id=BIGINT,
        billed_at=TIME,
        customer_id=BIGINT,
        employee_id=BIGINT,
        product_id=BIGINT,
        quantity=INT,
        region=TEXT,
    ),
    "prices": struct(product_id=BIGINT, valid_from=TIME, price=DOUBLE),
    "discounts": struct(
        discount_id=BIGINT,
        valid_from=TIME,
        valid_until=TIME,
        total_billing=DOUBLE,
        percentage=SMALLINT,
    ),
    "products": struct(product_id=TEXT, product_name=TEXT, package=TEXT),
    "customers_retail": _CUSTOMER_SCHEMA,
    "customers_wholesale": _CUSTOMER_SCHEMA,
    "employees": struct(
        employee_id=DOUBLE,
        full_name=TEXT,
        category=TEXT,
        employment_date=TEXT,
        birth_date=TEXT,
        education_level=TEXT,
        gender=TEXT,
    ),
    "regions": struct(region=TEXT, state=TEXT, city=TEXT, zipcode=TEXT),
    "stock": struct(product_id=TEXT, read_at=TEXT, quantity=TEXT),
    "holidays": struct(holiday_date=TIME, holiday=TEXT),
}

# Maximum length in characters, including spaces, of any text column in each source.
TEXT_LIMITS = {
    "billing": 90,
    "billing_legacy": 45,
    "products": 50,
    "customers_retail": 255,
    "customers_wholesale": 255,
    "employees": 255,
    "regions": 50,
    "stock": 50,
    "holidays": 255,
}
