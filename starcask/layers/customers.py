"""Customer master data and age bands."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starcask.functions.dates import UNKNOWN_DATE, repair_date
from starcask.functions.measures import Band
from starcask.functions.text import normalize_text, normalize_zipcode
from starcask.layers.policy import STANDARD_POLICY, Policy
from starcask.operators.rows import (
    first_per_key,
    nulls_last,
    strip_padding,
    union_with_tag,
)

# Labels and placeholders as they are stored in the warehouse.
RETAIL = "Retail"
WHOLESALE = "Wholesale"
UNKNOWN = "Desconocido"
UNKNOWN_CITY = "SIN CIUDAD"
UNKNOWN_STATE = "SIN ESTADO"
UNKNOWN_ZIPCODE = "00000"
AGE_BANDS = (
    Band(1, 0, 12, "Niño"),
    Band(2, 13, 19, "Adolescente"),
    Band(3, 20, 39, "Adulto joven"),
    Band(4, 40, 65, "Adulto"),
    Band(5, 66, 66, "consumidores de 66"),
    Band(6, 67, 120, "Adultos mayores"),
)


def unite_customers(retail: DataFrame, wholesale: DataFrame) -> DataFrame:
    """Union both sources with a ``customer_type``, strip padding and deduplicate per source."""
    combined = union_with_tag({RETAIL: retail, WHOLESALE: wholesale}, "customer_type")
    return strip_padding(combined).distinct()


def clean_customers(
    customers: DataFrame, policy: Policy = STANDARD_POLICY
) -> DataFrame:
    """Clean birth dates, cities, states and zip codes, using placeholders to keep every row."""
    default_birth_date = None if policy.keep_unknown_births else UNKNOWN_DATE
    zipcode = F.expr("string(zipcode)")
    if policy.restore_zipcode_zeros:
        zipcode = F.coalesce(zero_pad_zipcode(), zipcode)
    return customers.withColumns(
        {
            "birth_date": repair_date("birth_date", default_birth_date),
            "city": normalize_text("city", UNKNOWN_CITY),
            "state": normalize_text("state", UNKNOWN_STATE),
            "zipcode": normalize_zipcode(zipcode, invalid=UNKNOWN_ZIPCODE),
        }
    )


def zero_pad_zipcode() -> Column:
    """Restore the leading zeros of a numeric ``zipcode``; null if none are missing."""
    return F.expr("IF(zipcode BETWEEN 1 AND 9999, lpad(zipcode, 5, '0'), NULL)")


def customer_precedence() -> list[Column]:
    """Return the sort order for an id's cleaned rows. Facts use the first (primary) row."""
    return [F.desc("birth_date"), *nulls_last("customer_type", "zipcode", "full_name")]


def deduplicate_customers(customers: DataFrame) -> DataFrame:
    """Return the primary row for each non-null id in the cleaned customers."""
    return first_per_key(customers, ["customer_id"], customer_precedence())


def get_primary_birth_dates(customers: DataFrame) -> DataFrame:
    """Return the birth date of each id's primary cleaned row. Cheaper than full deduplication."""
    return customers.groupBy("customer_id").agg(F.max("birth_date").alias("birth_date"))


def deduplicate_geography(geography: DataFrame) -> DataFrame:
    """Deduplicate by zip code, keeping the first row ordered by region, state and city."""
    order_by = nulls_last("region", "state", "city", *geography.columns)
    return first_per_key(geography, ["zipcode"], order_by)
