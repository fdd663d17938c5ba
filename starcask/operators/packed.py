"""Bitmap-packed broadcasts for integer-keyed tables that are too large for a regular broadcast.

Each broadcast row has about 50 bytes of overhead. Packing stores each bucket of 64 consecutive
keys in one row: a bitmask marks which keys exist, and one array per column holds their values.
Sequential keys benefit most. The packed size is estimated first, and a table that would still be
too large is not packed, so that the caller can fall back to a shuffle join.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

# Roughly the size of the largest regular broadcast of a master table.
PACKED_BYTES = 128_000_000

_BUCKET_BYTES = 56
_ARRAY_BYTES = 28
# For strings this is only the overhead; their byte length is added separately.
_VALUE_BYTES = {
    "boolean": 1,
    "int": 4,
    "date": 4,
    "bigint": 8,
    "timestamp_ntz": 8,
    "string": 15,
}


def key_bucket(key: str) -> Column:
    """Return the key's bucket ID. Each bucket covers 64 consecutive integers."""
    return F.expr(f"shiftright(bigint(`{key}`), 6)")


def key_bitmask(key: str) -> Column:
    """Return a single-bit mask for the key's position in its bucket."""
    return F.expr(f"shiftleft(1L, int(`{key}` & 63))")


def build_packed_lookup(
    table: DataFrame, key: str
) -> Callable[[DataFrame], DataFrame] | None:
    """Build a transform that left-joins rows to ``table`` without shuffling them.

    Null or unmatched keys get nulls. Returns None if the table is too large, has duplicate keys or
    has an unsupported column type.
    """
    dtypes = dict(table.drop(key).dtypes)
    if not _is_integral(table, key) or not set(dtypes.values()) <= set(_VALUE_BYTES):
        return None
    table = table.filter(F.isnotnull(key))
    packed_types = _infer_packed_types(table, key, dtypes)
    if packed_types is None:
        return None
    entry = F.struct(
        key,
        *[F.col(name).cast(dtype).alias(name) for name, dtype in packed_types.items()],
    )
    buckets = _pack_buckets(
        table, key, F.sort_array(F.collect_list(entry)).alias("_members")
    ).select(
        "_run",
        "_mask",
        *[F.col("_members")[name].alias(f"_all_{name}") for name in dtypes],
    )
    num_lower_keys = F.expr(f"bit_count(_mask & ~shiftleft(-1L, int(`{key}` & 63)))")
    array_index = F.when(_is_key_present(key), num_lower_keys)
    values = [
        F.get(f"_all_{name}", array_index).cast(dtype).alias(name)
        for name, dtype in dtypes.items()
    ]
    return (
        lambda rows: _join_buckets(rows, buckets, key)
        .select("*", *values)
        .drop(*buckets.columns)
    )


def build_packed_filter(
    keys: DataFrame, keep: bool
) -> Callable[[DataFrame], DataFrame] | None:
    """Build a null-safe filter that keeps rows matching ``keys``, or drops them if not ``keep``.

    Returns None if ``keys`` is too large or is not a single integer column.
    """
    key, *other_cols = keys.columns
    if other_cols or not _is_integral(keys, key):
        return None
    buckets = _pack_buckets(keys, key)
    num_buckets, num_null_buckets = buckets.selectExpr(
        "count(*)", "count_if(_run IS NULL)"
    ).first()
    if num_buckets * _BUCKET_BYTES > PACKED_BYTES:
        return None
    predicate = (
        F.when(F.isnull(key), num_null_buckets > 0).otherwise(_is_key_present(key))
        == keep
    )
    return (
        lambda rows: _join_buckets(rows, buckets, key)
        .filter(predicate)
        .drop(*buckets.columns)
    )


def _infer_packed_types(
    table: DataFrame, key: str, dtypes: dict[str, str]
) -> dict[str, str] | None:
    """Return each column's narrowest type, or None for duplicate keys or an oversized table."""
    bigint_cols = [name for name, dtype in dtypes.items() if dtype == "bigint"]
    string_cols = [name for name, dtype in dtypes.items() if dtype == "string"]
    overflow_checks = {
        f"_wide_{name}": ~F.col(name).between(-(2**31), 2**31 - 1)
        for name in bigint_cols
    }
    buckets = _pack_buckets(
        table,
        key,
        F.count("*").alias("members"),
        F.sum(F.octet_length(F.concat_ws("", *string_cols))).alias("text"),
        *[F.bool_or(check).alias(name) for name, check in overflow_checks.items()],
    )
    stats = buckets.select(
        F.count("*").alias("runs"),
        F.expr("coalesce(sum(members), 0) AS members"),
        F.expr("coalesce(sum(text), 0) AS text"),
        F.expr("bool_or(members > bit_count(_mask)) AS repeats"),
        *[F.bool_or(name).alias(name) for name in overflow_checks],
    ).first()
    packed_types = dtypes | {
        name: "int" for name in bigint_cols if not stats[f"_wide_{name}"]
    }
    estimated_bytes = (
        stats.runs * (_BUCKET_BYTES + _ARRAY_BYTES * len(packed_types)) + stats.text
    )
    estimated_bytes += stats.members * sum(
        _VALUE_BYTES[dtype] for dtype in packed_types.values()
    )
    return None if stats.repeats or estimated_bytes > PACKED_BYTES else packed_types


def _is_integral(table: DataFrame, key: str) -> bool:
    return isinstance(table.schema[key].dataType, IntegralType)


def _pack_buckets(table: DataFrame, key: str, *aggregates: Column) -> DataFrame:
    mask = F.bit_or(key_bitmask(key)).alias("_mask")
    return table.groupBy(key_bucket(key).alias("_run")).agg(mask, *aggregates)


def _join_buckets(rows: DataFrame, buckets: DataFrame, key: str) -> DataFrame:
    return rows.join(F.broadcast(buckets), key_bucket(key) == F.col("_run"), "left")


def _is_key_present(key: str) -> Column:
    return F.coalesce(F.col("_mask").bitwiseAND(key_bitmask(key)) != 0, F.lit(False))
