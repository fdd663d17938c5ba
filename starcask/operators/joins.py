"""Equi-joins that handle skewed join keys."""

from collections.abc import Callable, Mapping, Sequence
from functools import partial, reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starcask.operators.packed import build_packed_filter, build_packed_lookup
from starcask.operators.skew import SkewedKeys, sample_keys
from starcask.session import run_concurrently

# Broadcast row limits: for any table, and for narrow tables of a few numeric and date columns.
MAX_BROADCAST_ROWS = 50_000
MAX_NARROW_BROADCAST_ROWS = 1_000_000


def is_small(df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> bool:
    """Return whether ``df`` has at most ``max_rows`` rows. Stops scanning once it finds more."""
    return df.offset(max_rows).isEmpty()


def broadcast_if_small(df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """Add a broadcast hint if ``df`` is small enough; otherwise joins shuffle it as usual."""
    return F.broadcast(df) if is_small(df, max_rows) else df


def join_groups(
    rows: DataFrame,
    groups: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    condition: Column | None = None,
) -> DataFrame:
    """Join ``rows`` to a DataFrame with one row per group, using null-safe key equality.

    Adaptive query execution (AQE) splits a skewed partition only if both sides come directly from
    a shuffle, which an aggregate joined on its own grouping keys does not. Null-safe keys force a
    new shuffle, so this join can always be split.
    """
    aliases = {key: f"_group_{key}" for key in keys}
    predicates = [F.col(key).eqNullSafe(F.col(alias)) for key, alias in aliases.items()]
    if condition is not None:
        predicates.append(condition)
    joined_df = rows.join(
        groups.withColumnsRenamed(aliases), reduce(and_, predicates), how
    )
    return joined_df.drop(*aliases.values())


def build_key_filter(keys: DataFrame, keep: bool) -> Callable[[DataFrame], DataFrame]:
    """Build a null-safe filter that keeps rows matching ``keys``, or drops them if not ``keep``.

    Rows are shuffled only if the keys fit neither a packed nor a regular broadcast.
    """
    if packed_filter := build_packed_filter(keys, keep):
        return packed_filter
    distinct_keys = broadcast_if_small(keys.distinct())
    how = "left_semi" if keep else "left_anti"
    return partial(join_groups, groups=distinct_keys, keys=keys.columns, how=how)


def salted_join(
    left: DataFrame,
    right: DataFrame,
    key: str,
    heavy_left: SkewedKeys = None,
    heavy_right: SkewedKeys = None,
    spread_by: Sequence[str] = (),
) -> DataFrame:
    """Inner-join two DataFrames, salting each side's skewed keys to spread them across tasks.

    The salt uses the ``spread_by`` columns present on the skewed side, and only the matching rows
    of the other side are replicated. A key that is skewed on both sides is split on the more
    skewed one.
    """
    skew_dfs = [
        skewed_keys.selectExpr(
            "value", f"struct(pieces, {is_left} AS divided) AS choice"
        )
        for is_left, skewed_keys in ((True, heavy_left), (False, heavy_right))
        if skewed_keys is not None
    ]
    if not skew_dfs:
        # Spark raises the partition count of two shuffles that feed a join directly. The rename
        # adds a projection in between, so co-partitioned inputs keep the caller's partitioning.
        left = left.select(key, *left.drop(key).columns)
        right = right.withColumnRenamed(key, "_key")
        return left.join(right, F.col(key) == F.col("_key")).drop("_key")
    max_skew_df = (
        reduce(DataFrame.union, skew_dfs)
        .groupBy("value")
        .agg(F.max("choice").alias("choice"))
    )
    left_salt_plan = max_skew_df.select("value", "choice.*")
    right_salt_plan = left_salt_plan.withColumn("divided", ~F.col("divided"))
    left = _add_salt(left.filter(F.isnotnull(key)), key, left_salt_plan, spread_by)
    right = _add_salt(right.filter(F.isnotnull(key)), key, right_salt_plan, spread_by)
    return left.join(right, [key, "_salt"]).drop("_salt")


def salt_join_inputs(
    rows: DataFrame,
    table: DataFrame,
    key: str,
    heavy: SkewedKeys,
    spread_by: Sequence[str] = (),
) -> tuple[DataFrame, DataFrame, list[str]]:
    """Salt the skewed keys in ``rows`` and replicate their matches in ``table``, for any join.

    Returns both sides and the extra join key columns, which are empty if there are no skewed keys.
    """
    if heavy is None:
        return rows, table, []
    split_keys, replicated_keys = (
        heavy.withColumn("divided", F.lit(is_split)) for is_split in (True, False)
    )
    return (
        _add_salt(rows, key, split_keys, spread_by),
        _add_salt(table, key, replicated_keys, ()),
        ["_salt"],
    )


def lookup(
    rows: DataFrame,
    table: DataFrame,
    key: str,
    heavy: SkewedKeys = None,
    spread_by: Sequence[str] = (),
) -> DataFrame:
    """Left-join rows to a lookup table, usually unique by key. Null or unmatched keys get nulls.

    The skewed keys in ``heavy`` are salted as in `salted_join`.
    """
    rows, table, salt_cols = salt_join_inputs(
        rows, table.filter(F.isnotnull(key)), key, heavy, spread_by
    )
    return join_groups(rows, table, [key, *salt_cols]).drop(*salt_cols)


def broadcast_lookup(rows: DataFrame, table: DataFrame, key: str) -> DataFrame:
    """Perform a `lookup` as a broadcast join. The caller must check the table's size."""
    lookup_df = F.broadcast(table.withColumnRenamed(key, "_listed"))
    return rows.join(lookup_df, F.col(key) == F.col("_listed"), "left").drop("_listed")


def balanced_lookup(
    rows: DataFrame,
    tables: Mapping[str, DataFrame],
    spread_by: Sequence[str] = (),
    max_broadcast_rows: int = MAX_BROADCAST_ROWS,
) -> DataFrame:
    """Join each lookup table by regular or packed broadcast, or by shuffle with skewed keys salted.

    Intended for materialized input, whose key columns are cheap to sample.
    """
    size_checks = [
        partial(is_small, table, max_broadcast_rows) for table in tables.values()
    ]
    large_table_keys = [
        key
        for key, fits in zip(tables, run_concurrently(rows.sparkSession, size_checks))
        if not fits
    ]
    packed_lookups = {
        key: build_packed_lookup(tables[key], key) for key in large_table_keys
    }
    shuffle_keys = [key for key in large_table_keys if packed_lookups[key] is None]
    skewed_keys = (
        sample_keys({key: rows.select(key) for key in shuffle_keys}).heavy
        if shuffle_keys
        else {}
    )
    for key, table in tables.items():
        if key in shuffle_keys:
            rows = lookup(rows, table, key, skewed_keys.get(key), spread_by)
        elif key in packed_lookups:
            rows = packed_lookups[key](rows)
        else:
            rows = broadcast_lookup(rows, table, key)
    return rows


def _add_salt(
    df: DataFrame, key: str, heavy: DataFrame, spread_by: Sequence[str]
) -> DataFrame:
    """Add ``_salt``: one salt for ``divided`` skewed keys, all for other skewed keys, else 0."""
    salt_plan = heavy.selectExpr(
        f"value AS {key}", "pieces AS _pieces", "divided AS _divided"
    )
    # Unlike a random salt, this is stable across task retries. The partition ID also spreads
    # identical rows.
    salt_hash = F.hash(
        F.spark_partition_id(), *[name for name in spread_by if name in df.columns]
    )
    num_salts = F.coalesce("_pieces", F.lit(1))
    single_salt = F.array(F.pmod(salt_hash, num_salts))
    all_salts = F.sequence(F.lit(0), num_salts - 1)
    return (
        join_groups(df, F.broadcast(salt_plan), [key])
        .withColumn(
            "_salt",
            F.explode(F.when(F.col("_divided"), single_salt).otherwise(all_salts)),
        )
        .drop("_pieces", "_divided")
    )
