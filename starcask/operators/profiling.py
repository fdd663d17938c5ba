"""Data quality checks and profiles of raw tables. Each takes one scan for any number of columns."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce
from operator import or_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starcask.functions.text import is_blank
from starcask.operators.rows import with_columns_evaluated_once, nulls_last
from starcask.sources.schemas import text_columns


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine conditions with OR. The result is false if there are none."""
    return reduce(or_, conditions, F.lit(False))


def build_length_checks(df: DataFrame, max_length: int | None) -> dict[str, Column]:
    """Build a check per string column for values over ``max_length`` characters. False for null."""
    columns = text_columns(df.schema) if max_length is not None else []
    return {
        name: F.coalesce(F.length(name) > max_length, F.lit(False)) for name in columns
    }


def build_conversion_checks(conversions: Mapping[str, Column]) -> dict[str, Column]:
    """Build a check per column for non-blank values that convert to null."""
    return {
        name: ~is_blank(name) & value.isNull() for name, value in conversions.items()
    }


class ValidationResult(NamedTuple):
    """Accepted rows after conversion, and rejected rows with their raw values and a ``reason``."""

    accepted: DataFrame
    rejected: DataFrame


def convert_and_validate(
    df: DataFrame, conversions: Mapping[str, Column]
) -> ValidationResult:
    """Convert columns, rejecting rows in which a non-blank value converts to null."""
    typed_cols = {name: F.col(f"_typed_{name}") for name in conversions}
    converted_df = with_columns_evaluated_once(
        df, {f"_typed_{name}": value for name, value in conversions.items()}
    )
    failure_checks = build_conversion_checks(typed_cols)
    has_failure = any_of(failure_checks.values())
    failed_cols = F.concat_ws(
        ", ", *[F.when(check, name) for name, check in failure_checks.items()]
    )
    reason = F.concat(F.lit("unreadable "), failed_cols).alias("reason")
    return ValidationResult(
        converted_df.filter(~has_failure).withColumns(typed_cols).select(*df.columns),
        converted_df.filter(has_failure).select(*df.columns, reason),
    )


def count_violations(
    df: DataFrame, rules: Mapping[str, Mapping[str, Column]]
) -> DataFrame:
    """Count ``violations`` per ``column_name`` and ``rule``, including zero counts."""
    counts = [
        F.struct(
            F.lit(column).alias("column_name"),
            F.lit(rule).alias("rule"),
            F.count_if(check).alias("violations"),
        )
        for rule, checks in rules.items()
        for column, check in checks.items()
    ]
    return df.agg(F.array(*counts).alias("counts")).select(F.inline("counts"))


def filter_flagged_rows(
    df: DataFrame, columns: Sequence[str], flags: Mapping[str, Column]
) -> DataFrame:
    """Return ``columns`` and all flags for the rows where at least one flag is true."""
    flagged_df = df.select(
        *columns, *[check.alias(name) for name, check in flags.items()]
    )
    return flagged_df.filter(any_of([F.col(name) for name in flags]))


def value_frequencies(
    df: DataFrame, columns: Sequence[str], count_col: str
) -> DataFrame:
    """Count rows per ``column_name`` and ``value``, including nulls."""
    return (
        _cells(df, columns)
        .groupBy("column_name", "value")
        .agg(F.count("*").alias(count_col))
    )


def distinct_values(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Count the distinct raw ``spellings`` of each right-trimmed ``value`` per ``column_name``."""
    return (
        _cells(df, columns)
        .groupBy("column_name", F.rtrim("value").alias("value"))
        .agg(F.count_distinct("value").alias("spellings"))
    )


def length_profile(df: DataFrame, column: str) -> DataFrame:
    """Return ``row_count`` and ``distinct_values`` for each trimmed ``length`` of a column."""
    trimmed = F.trim(column)
    return df.groupBy(F.length(trimmed).alias("length")).agg(
        F.count("*").alias("row_count"),
        F.count_distinct(trimmed).alias("distinct_values"),
    )


def column_profile(df: DataFrame) -> DataFrame:
    """Return each column's row, null and blank counts, min and max value, and max string length."""
    string_cols = text_columns(df.schema)

    def build_stats_sql(name: str) -> str:
        string_expr = f"`{name}`" if name in string_cols else "string(NULL)"
        return f"""struct(
            '{name}' AS column_name,
            count(*) AS row_count,
            count(*) - count(`{name}`) AS nulls,
            count_if(trim({string_expr}) = '') AS blanks,
            string(min(`{name}`)) AS min_value,
            string(max(`{name}`)) AS max_value,
            max(length({string_expr})) AS max_length)"""

    profiles = F.array(*[F.expr(build_stats_sql(name)) for name in df.columns])
    return df.agg(profiles.alias("profiles")).select(F.inline("profiles"))


def reconcile_keys(left: DataFrame, right: DataFrame, key: str) -> DataFrame:
    """Return one row counting the distinct non-null keys in each side and exclusive to it."""
    tagged_keys = left.select(key, F.lit(1).alias("side")).union(
        right.select(key, F.lit(2))
    )
    return (
        tagged_keys.dropna()
        .groupBy(key)
        .agg(F.bit_or("side").alias("sides"))
        .selectExpr(
            "count_if(sides != 2) AS in_left",
            "count_if(sides != 1) AS in_right",
            "count_if(sides = 1) AS only_in_left",
            "count_if(sides = 2) AS only_in_right",
        )
    )


def preview(df: DataFrame, num_rows: int) -> DataFrame:
    """Return the first ``num_rows`` rows sorted by all columns, nulls last, with a ``position``."""
    head_df = df.orderBy(*nulls_last(*df.columns)).limit(num_rows)
    sort_fields = [
        field for name in df.columns for field in (F.isnull(name), F.col(name))
    ]
    collected_df = head_df.agg(
        F.sort_array(F.collect_list(F.struct(*sort_fields))).alias("rows")
    )
    return collected_df.select(F.posexplode("rows")).select(
        (F.col("pos") + 1).alias("position"), *[f"col.{name}" for name in df.columns]
    )


def _cells(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    return df.unpivot([], list(columns), "column_name", "value")
