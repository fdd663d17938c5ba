"""The product catalog and its price history."""

from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starcask.functions.text import classify_by_keyword, has_keyword, parse_id
from starcask.operators.rows import first_per_key, nulls_last
from starcask.operators.temporal import build_validity_ranges

# Drink categories, and liters by package keyword. The first matching entry takes precedence.
CATEGORIES = ("Cola", "Beer", "Soda", "Juice", "Energy drink")
PACKAGE_LITERS = {
    "1 liter": Decimal("1"),
    "2 liter": Decimal("2"),
    "330": Decimal("0.33"),
    "500": Decimal("0.5"),
    "670": Decimal("0.67"),
}


def extract_product_attributes(products: DataFrame) -> DataFrame:
    """Return one row per valid product id, with attributes derived from its name and package."""
    cleaned = products.select(
        parse_id("product_id").alias("product_id"),
        F.rtrim("product_name").alias("description"),
        F.rtrim("package").alias("package"),
    )
    categories = {category: category for category in CATEGORIES}
    capacity = classify_by_keyword("package", PACKAGE_LITERS, F.lit(0))
    return first_per_key(
        cleaned, ["product_id"], nulls_last("description", "package")
    ).withColumns(
        {
            "category": classify_by_keyword(
                "description", categories, F.col("description")
            ),
            "is_diet": has_keyword("description", "diet"),
            "capacity_liters": capacity.cast("decimal(4,3)"),
        }
    )


def price_ranges(prices: DataFrame) -> DataFrame:
    """Add ``valid_to`` to each price version, keeping the highest price on timestamp ties."""
    return build_validity_ranges(
        prices, ["product_id"], prefer=["price", *prices.columns]
    )
