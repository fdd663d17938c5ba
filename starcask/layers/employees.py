"""Employee master data."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starcask.functions.dates import parse_date
from starcask.operators.profiling import ValidationResult, convert_and_validate
from starcask.operators.rows import first_per_key, nulls_last, strip_padding


def truncate_employee_id() -> Column:
    """Cast the spreadsheet's ``employee_id`` to bigint, dropping the fractional part."""
    return F.col("employee_id").try_cast("bigint")


def employee_dates() -> dict[str, Column]:
    """Return expressions that parse the spreadsheet's two date columns; null if invalid."""
    return {
        name: parse_date(F.trim(name)) for name in ("employment_date", "birth_date")
    }


def validate_employees(raw_df: DataFrame) -> ValidationResult:
    """Split employees into typed rows and raw rows that fail conversion, with a ``reason``.

    Rows with a null id are spreadsheet filler and are excluded from both.
    """
    conversions = {"employee_id": truncate_employee_id(), **employee_dates()}
    accepted, rejected = convert_and_validate(
        raw_df.filter("employee_id IS NOT NULL"), conversions
    )
    employees = accepted.withColumnRenamed("employment_date", "hire_date")
    return ValidationResult(strip_padding(employees), rejected)


def employee_precedence() -> list[Column]:
    """Return the sort order for an id's typed rows. The first (latest hire) is the primary row."""
    return [
        F.desc_nulls_last("hire_date"),
        F.desc_nulls_last("birth_date"),
        *nulls_last("gender", "category", "education_level", "full_name"),
    ]


def deduplicate_employees(employees: DataFrame) -> DataFrame:
    """Return the primary row for each id in the validated employees."""
    return first_per_key(employees, ["employee_id"], employee_precedence())
