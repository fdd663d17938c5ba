"""Operators for building and updating dimension tables."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starcask.operators.joins import (
    MAX_NARROW_BROADCAST_ROWS,
    broadcast_if_small,
    lookup,
)
from starcask.operators.ordering import number_rows
from starcask.sources.folders import materialize
from starcask.sources.inline import create_inline_table

FIRST_KEY = 10
UNKNOWN_KEY = -1


def add_constant_member(
    dimension: DataFrame, values: Mapping[str, object]
) -> DataFrame:
    """Append a constant row, such as the unknown member. Columns not in ``values`` are null."""
    row = [values.get(name) for name in dimension.columns]
    member = create_inline_table(
        dimension.sparkSession, [row], dimension.schema.toNullable()
    )
    return dimension.unionByName(member)


def mark_primary(
    dimension: DataFrame, natural_key: str, surrogate_key: str
) -> DataFrame:
    """Add ``is_primary``, true for the lowest surrogate key of each non-null natural key.

    Only duplicate keys are looked up, so the join avoids a shuffle unless there are too many of
    them to broadcast.
    """
    key_stats = dimension.groupBy(natural_key).agg(
        F.min(surrogate_key).alias("_first"), F.count("*").alias("_rows")
    )
    duplicate_keys = broadcast_if_small(
        key_stats.filter("_rows > 1").drop("_rows"), MAX_NARROW_BROADCAST_ROWS
    )
    is_first = F.col(surrogate_key).eqNullSafe(F.coalesce("_first", surrogate_key))
    is_primary = F.isnotnull(natural_key) & is_first
    flagged_df = lookup(dimension, duplicate_keys, natural_key).withColumn(
        "is_primary", is_primary
    )
    return flagged_df.drop("_first")


def next_surrogate_key(
    existing_df: DataFrame, surrogate_key: str, first_key: int = FIRST_KEY
) -> int:
    """Return the next available surrogate key, no lower than ``first_key``."""
    return existing_df.agg(
        F.greatest(F.max(surrogate_key) + 1, F.lit(first_key))
    ).first()[0]


def upsert_dimension(
    existing_df: DataFrame,
    source_df: DataFrame,
    natural_key: str,
    surrogate_key: str,
    first_key: int | None = None,
) -> DataFrame:
    """Upsert source rows into a dimension (SCD Type 1). Both must have one row per natural key.

    Existing members keep their surrogate keys and are never deleted. New members continue the key
    sequence; pass ``first_key`` to set its start if ``existing_df`` is only part of the dimension.
    The ``action`` column is 'inserted', 'updated', 'unchanged' or, for members missing from the
    source, 'kept'.
    """
    attributes = F.struct(*[name for name in source_df.columns if name != natural_key])
    old, new = F.col("old"), F.col("new")
    action = (
        F.when(old.isNull(), "inserted")
        .when(new.isNull(), "kept")
        .when(old.eqNullSafe(new), "unchanged")
        .otherwise("updated")
    )
    merged_df = materialize(
        existing_df.select(natural_key, surrogate_key, attributes.alias("old"))
        .join(
            source_df.select(natural_key, attributes.alias("new")), natural_key, "full"
        )
        .withColumns({"action": action, "member": F.coalesce(new, old)})
        .select(surrogate_key, natural_key, "member.*", "action")
    )
    is_new = F.col("action") == "inserted"
    inserts_df = merged_df.filter(is_new).drop(surrogate_key)
    first_key = first_key or next_surrogate_key(existing_df, surrogate_key)
    numbered_df = number_rows(inserts_df, surrogate_key, first_key, [natural_key])
    return merged_df.filter(~is_new).unionByName(numbered_df)
