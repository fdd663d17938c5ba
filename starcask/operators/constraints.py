"""Primary and foreign key constraints, validated by a job since Parquet does not enforce them."""

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starcask.functions.measures import zero_if_null
from starcask.operators.packed import key_bitmask, key_bucket
from starcask.operators.rows import union_all
from starcask.sources.inline import create_inline_table
from starcask.sources.schemas import INT, TEXT, struct


class KeyConstraint(NamedTuple):
    """A primary key on an integer or date column, or a foreign key if ``parent`` is set."""

    table: str
    column: str
    parent: str | None = None


def find_duplicate_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the keys that appear in more than one row, with their ``row_count``."""
    return (
        df.groupBy(*keys).agg(F.count("*").alias("row_count")).filter("row_count > 1")
    )


def count_key_violations(
    tables: Mapping[str, DataFrame], keys: Sequence[KeyConstraint]
) -> DataFrame:
    """Return ``table_name``, ``column_name``, ``kind`` and ``violations`` for each constraint.

    Null and duplicate values violate a primary key; non-null values missing from the parent table
    violate a foreign key. All constraints share one pre-aggregated shuffle: each primary key is
    grouped into a ``family`` as ``slot`` 0, and its foreign keys take the remaining slots.
    """
    key_groups = [
        [primary_key, *[key for key in keys if key.parent == primary_key.table]]
        for primary_key in keys
        if primary_key.parent is None
    ]
    key_positions = {
        key: (group_id, slot)
        for group_id, group_keys in enumerate(key_groups)
        for slot, key in enumerate(group_keys)
    }

    def build_key_struct(key: KeyConstraint) -> Column:
        group_id, slot = key_positions[key]
        value = _key_to_bigint(tables[key.table], key.column).alias("value")
        return F.struct(
            F.lit(group_id).alias("family"), F.lit(slot).alias("slot"), value
        )

    key_values = union_all(
        tables[table].select(
            F.inline(F.array(*[build_key_struct(k) for k in keys if k.table == table]))
        )
        for table in dict.fromkeys(key.table for key in keys)
    )
    slots = range(max(map(len, key_groups)))
    violation_exprs = [
        "IF(value IS NULL OR rows_0 > 1, rows_0, 0)",
        *[
            f"IF(value IS NOT NULL AND rows_0 = 0, rows_{slot}, 0)"
            for slot in slots[1:]
        ],
    ]
    violation_counts = (
        _find_candidate_violations(key_values)
        .groupBy("family", "value")
        .agg(
            *[F.count_if(F.col("slot") == slot).alias(f"rows_{slot}") for slot in slots]
        )
        .groupBy("family")
        .agg(
            F.array(*[F.sum(F.expr(expr)) for expr in violation_exprs]).alias("by_slot")
        )
        .select("family", F.posexplode("by_slot").alias("slot", "violations"))
    )
    constraints_df = create_inline_table(
        key_values.sparkSession,
        [
            (*key_positions[k], k.table, k.column, "foreign" if k.parent else "primary")
            for k in keys
        ],
        struct(family=INT, slot=INT, table_name=TEXT, column_name=TEXT, kind=TEXT),
    )
    report = constraints_df.join(violation_counts, ["family", "slot"], "left").drop(
        "family", "slot"
    )
    return report.withColumn("violations", zero_if_null("violations"))


def _key_to_bigint(table: DataFrame, column: str) -> Column:
    is_date = dict(table.dtypes)[column] == "date"
    return (F.unix_date(column) if is_date else F.col(column)).cast("bigint")


def _find_candidate_violations(key_values: DataFrame) -> DataFrame:
    """Return the ``key_values`` that need per-value counts, skipping groups with no violations.

    To identify those groups, each bucket of 64 consecutive values is shuffled as two bitmasks.
    """
    is_primary = F.col("slot") == 0
    invalid_groups = (
        key_values.groupBy("family", key_bucket("value").alias("run"))
        .agg(
            F.count_if(is_primary).alias("members"),
            zero_if_null(F.bit_or(F.when(is_primary, key_bitmask("value")))).alias(
                "listed"
            ),
            zero_if_null(F.bit_or(key_bitmask("value"))).alias("used"),
        )
        .filter("members > bit_count(listed) OR used != listed")
        .selectExpr("family", "run IS NULL AS by_nulls")
        .distinct()
        .collect()
    )
    has_null_violation, has_value_violation = (
        F.col("family").isin(
            [group.family for group in invalid_groups if group.by_nulls == is_null]
        )
        for is_null in (True, False)
    )
    return key_values.filter(
        has_value_violation | (has_null_violation & F.isnull("value"))
    )
