"""Join rows to the best of many overlapping rules, each with a validity period and a threshold."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starcask.operators.joins import salt_join_inputs
from starcask.operators.skew import SkewedKeys, find_skewed_keys
from starcask.operators.temporal import (
    BUCKET,
    interval_contains,
    explode_time_buckets,
    time_bucket,
)

BUCKET_DAYS = 30


def find_skewed_time_buckets(timestamps: DataFrame) -> SkewedKeys:
    """Find the skewed time buckets of a single-column DataFrame, for use in `best_rule_join`."""
    return find_skewed_keys(
        timestamps.selectExpr(time_bucket(timestamps.columns[0], BUCKET_DAYS))
    )


def best_rule_join(
    df: DataFrame,
    rules: DataFrame,
    at: str,
    amount: str,
    threshold: str,
    prefer: Sequence[Column | str] = (),
    over_eligible: Mapping[str, Column] | None = None,
    heavy: SkewedKeys = None,
) -> DataFrame:
    """Left join each row to its eligible rule with the highest threshold.

    A rule is eligible from ``valid_from`` (inclusive) to ``valid_to`` (exclusive) for amounts of at
    least ``threshold``. Ties go to the last rule when ordered by ``prefer``. ``over_eligible`` maps
    output column names to aggregates over all of a row's eligible rules. If the rules are too large
    to broadcast, pass the result of `find_skewed_time_buckets` as ``heavy`` to salt the join.

    The best rule is precomputed from the rules alone, for each cell (time range by amount range) in
    which it is constant. A row matches at most one cell, so the join does not fan out and needs no
    aggregation afterwards.
    """
    threshold_window = Window.partitionBy(BUCKET, "_from").orderBy(threshold, *prefer)
    aggregates = {
        name: agg.over(threshold_window) for name, agg in (over_eligible or {}).items()
    }
    cells = (
        _build_rule_intervals(rules.filter(F.isnotnull(threshold)))
        .withColumns(
            {"_ceiling": F.lead(threshold).over(threshold_window), **aggregates}
        )
        .filter(interval_contains(threshold, "_ceiling", threshold))
    )
    df = df.withColumn(BUCKET, F.expr(time_bucket(at, BUCKET_DAYS)))
    df, cells, salt_cols = salt_join_inputs(
        df, cells, BUCKET, heavy, spread_by=[at, amount]
    )
    aliases = {key: f"_cell{key}" for key in (BUCKET, *salt_cols)}
    conditions = [
        *[f"{key} = {alias}" for key, alias in aliases.items()],
        interval_contains("_from", "_to", at),
        interval_contains(threshold, "_ceiling", amount),
    ]
    joined = df.join(
        cells.withColumnsRenamed(aliases), F.expr(" AND ".join(conditions)), "left"
    )
    return joined.drop(*aliases, *aliases.values(), "_from", "_to", "_ceiling")


def _build_rule_intervals(rules: DataFrame) -> DataFrame:
    """Split each time bucket at rule boundaries, returning one row per interval and active rule."""
    bounds = F.array_sort(
        F.array_compact(F.array_union("_rules.valid_from", "_rules.valid_to"))
    )
    interval_end = F.get("_edges", F.col("_edge") + 1)
    first_bucket, last_bucket = (
        time_bucket(bound, BUCKET_DAYS) for bound in ("_from", "_to")
    )
    return (
        explode_time_buckets(rules, "valid_from", "valid_to", BUCKET_DAYS)
        .groupBy(BUCKET)
        .agg(F.collect_list(F.struct(*rules.columns)).alias("_rules"))
        .withColumn("_edges", bounds)
        .select("*", F.posexplode("_edges").alias("_edge", "_from"))
        .withColumn("_to", interval_end)
        .filter(f"{BUCKET} BETWEEN {first_bucket} AND {last_bucket}")
        .select(BUCKET, "_from", "_to", F.inline("_rules"))
        .filter(interval_contains("valid_from", "valid_to", "_from"))
        .drop("valid_from", "valid_to")
    )
