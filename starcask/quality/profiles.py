"""Profiles of the staged sources, before any cleaning."""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starcask.errors import DataQualityError
from starcask.functions import text
from starcask.functions.dates import UNKNOWN_DATE, date_literal, repair_date
from starcask.functions.measures import zero_if_null
from starcask.layers.customers import UNKNOWN_ZIPCODE
from starcask.layers.employees import employee_dates, truncate_employee_id
from starcask.layers.staged import Staged
from starcask.layers.stock import stock_conversions
from starcask.operators import profiling
from starcask.operators.constraints import find_duplicate_keys
from starcask.operators.joins import lookup
from starcask.operators.ordering import number_within
from starcask.operators.rows import union_with_tag
from starcask.sources.schemas import SOURCE_SCHEMAS, TEXT_LIMITS

ZIPCODE_LENGTH = 5
CONVERSIONS = {
    "products": lambda: {"product_id": text.parse_id("product_id")},
    "stock": stock_conversions,
    "employees": employee_dates,
}


def _build_customer_defect_checks() -> dict:
    return {
        "missing_city": text.is_blank("city"),
        "no_comma": text.lacks_separator("full_name", ","),
        "has_digit": text.has_digit("full_name"),
        "double_space": text.has_double_space("full_name"),
    }


def profile_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a one-row profile of all raw customers: ids, cities, birth dates, zip codes, names."""
    defect_checks = _build_customer_defect_checks()
    checks = {
        "customers": F.lit(True),
        "null_ids": F.isnull("customer_id"),
        "missing_cities": defect_checks["missing_city"],
        "placeholder_births": repair_date("birth_date") == date_literal(UNKNOWN_DATE),
        "bad_zipcodes": text.normalize_zipcode(F.col("zipcode")) == UNKNOWN_ZIPCODE,
        "names_without_comma": defect_checks["no_comma"],
        "names_with_digit": defect_checks["has_digit"],
        "names_double_spaced": defect_checks["double_space"],
    }
    per_id = Staged.open(spark, data_dir).raw_customers.groupBy("customer_id")
    per_id = per_id.agg(
        *[F.count_if(condition).alias(name) for name, condition in checks.items()],
        F.min("birth_date").alias("least"),
        F.max("birth_date").alias("greatest"),
    )
    customers, null_ids, missing_cities, *others = [
        zero_if_null(F.sum(n)).alias(n) for n in checks
    ]
    return per_id.agg(
        customers,
        null_ids,
        F.expr("count_if(customer_id IS NOT NULL AND customers > 1) AS repeated_ids"),
        missing_cities,
        F.min("least").alias("min_birth_text"),
        F.max("greatest").alias("max_birth_text"),
        *others,
    )


def customer_defect_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return customers with a missing city or a malformed name, for correction at the source."""
    customers = Staged.open(spark, data_dir).raw_customers
    output_columns = ["customer_id", "customer_type", "full_name", "city"]
    return profiling.filter_flagged_rows(
        customers, output_columns, _build_customer_defect_checks()
    )


def customer_value_frequencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count customers per state, city and name, numbered in value order so variants are adjacent."""
    customers = Staged.open(spark, data_dir).raw_customers
    counts = profiling.value_frequencies(
        customers, ["state", "city", "full_name"], "customers"
    )
    numbered = number_within(counts, ["column_name"], ["value"], "position")
    return numbered.select(*counts.columns, "position")


def profile_geography(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile zip code lengths in the region file and check each against the expected length."""
    regions = Staged.open(spark, data_dir)["regions"]
    return profiling.length_profile(regions, "zipcode").select(
        F.col("length").alias("zip_length"),
        "row_count",
        F.col("distinct_values").alias("distinct_zipcodes"),
        F.col("length").eqNullSafe(ZIPCODE_LENGTH).alias("conforming"),
        regions.agg(F.count("zipcode")).scalar().alias("filled_total"),
    )


def profile_employees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return employee rows with a duplicate id, extra spaces or a missing or invalid date."""
    employees = Staged.open(spark, data_dir)["employees"].filter(
        "employee_id IS NOT NULL"
    )
    employees = employees.withColumn("employee_id", truncate_employee_id())
    spacing_checks = [
        text.has_stray_space(name)
        for name in ("full_name", "category", "education_level")
    ]
    flags = {
        "repeated_id": F.isnotnull("row_count"),
        "bad_spacing": profiling.any_of(spacing_checks),
        "invalid_date": profiling.any_of(
            [date.isNull() for date in employee_dates().values()]
        ),
    }
    joined = lookup(
        employees, find_duplicate_keys(employees, ["employee_id"]), "employee_id"
    )
    return profiling.filter_flagged_rows(joined, ["employee_id", "full_name"], flags)


def distinct_domain_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """List distinct regions, states, cities and genders with their number of padding variants."""
    staged = Staged.open(spark, data_dir)
    employees = staged["employees"].filter("employee_id IS NOT NULL")
    geography_values = profiling.distinct_values(
        staged["regions"], ["region", "state", "city"]
    )
    return geography_values.unionByName(
        profiling.distinct_values(employees, ["gender"])
    )


def preview_products(spark: SparkSession, data_dir: str, rows: int = 5) -> DataFrame:
    """Return the first staged product rows in a deterministic, storage-independent order."""
    return profiling.preview(Staged.open(spark, data_dir)["products"], rows)


def profile_source_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile nulls, blanks, value range and maximum text length for every source column."""
    staged = Staged.open(spark, data_dir)
    return _union_table_reports(
        {name: profiling.column_profile(staged[name]) for name in SOURCE_SCHEMAS}
    )


def find_duplicate_master_ids(staged: Staged) -> DataFrame:
    """Return each duplicate ``natural_id`` per ``master`` table, with its ``row_count``."""
    ids = {
        "customer": staged.raw_customers.select("customer_id"),
        "employee": staged["employees"]
        .select(truncate_employee_id())
        .toDF("id")
        .dropna(),
        "product": staged["products"]
        .select(text.parse_id("product_id"))
        .toDF("id")
        .dropna(),
        "invoice": staged["billing"].select("billing_id").dropna(),
    }
    all_ids = union_with_tag(
        {name: df.toDF("natural_id") for name, df in ids.items()}, "master"
    )
    return find_duplicate_keys(all_ids, ["master", "natural_id"])


def duplicate_master_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate customer, employee, product and invoice ids that would cause join fan-out."""
    return find_duplicate_master_ids(Staged.open(spark, data_dir))


def count_limit_violations(
    staged: Staged, table_names: Iterable[str] = TEXT_LIMITS
) -> DataFrame:
    """Count values that exceed a length limit or fail type conversion, per table and column."""

    def count_table_violations(name: str) -> DataFrame:
        rules = {
            "length": profiling.build_length_checks(staged[name], TEXT_LIMITS[name]),
            "type": profiling.build_conversion_checks(CONVERSIONS.get(name, dict)()),
        }
        return profiling.count_violations(staged[name], rules)

    return _union_table_reports(
        {name: count_table_violations(name) for name in table_names}
    )


def check_load_limits(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Count the values that would overflow a column or fail conversion. Nothing is written.

    With ``strict``, any violation raises ``DataQualityError``, for use as a pre-load validation.
    """
    report = count_limit_violations(Staged.open(spark, data_dir))
    if strict:
        require_no_violations(report)
    return report


def require_no_violations(report: DataFrame) -> None:
    """Raise ``DataQualityError`` if a `count_limit_violations` report contains any violations."""
    failures = [
        f"{row.table_name}.{row.column_name} ({row.rule}, {row.violations} rows)"
        for row in report.filter("violations > 0").collect()
    ]
    if failures:
        raise DataQualityError(f"values that cannot be loaded: {', '.join(failures)}")


def _union_table_reports(reports: dict[str, DataFrame]) -> DataFrame:
    combined = union_with_tag(reports, "table_name")
    return combined.select("table_name", *combined.columns[:-1])
