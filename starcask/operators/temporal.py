"""Validity ranges, interval joins and as-of joins.

Spark would run a pure range condition as a nested loop join. Exploding each interval into the time
buckets it overlaps turns that into an equi-join with a few candidates per row.
Timestamps are passed as column names or SQL expressions.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starcask.operators.joins import salt_join_inputs
from starcask.operators.skew import SkewedKeys

BUCKET = "_bucket"

# Timestamps outside this range are clamped to the first or last bucket. They still join correctly,
# and an open-ended interval has a bounded number of buckets.
_FIRST_DAY = date(1990, 1, 1)
_LAST_DAY = date(2060, 1, 1)
_END_OF_TIME = "TIMESTAMP_NTZ '9999-12-31 23:59:59.999999'"


def time_bucket(time_expr: str, days: int) -> str:
    """Return SQL for the index of a timestamp's ``days``-day bucket. Null maps to the last one."""
    day_offset = f"datediff({time_expr}, DATE '{_FIRST_DAY}')"
    return f"int(greatest(least({day_offset}, {(_LAST_DAY - _FIRST_DAY).days}), 0) DIV {days})"


def interval_contains(start: str, end: str, value: str) -> str:
    """Return a SQL predicate for ``start <= value < end``. A null ``end`` means open-ended."""
    return f"{start} <= {value} AND ({end} IS NULL OR {value} < {end})"


def explode_time_buckets(
    intervals: DataFrame, start: str, end: str, days: int
) -> DataFrame:
    """Explode each non-empty interval into one row per time bucket that it spans."""
    buckets = f"explode(sequence({time_bucket(start, days)}, {time_bucket(end, days)}))"
    return intervals.filter(interval_contains(start, end, start)).withColumn(
        BUCKET, F.expr(buckets)
    )


def build_validity_ranges(
    versions: DataFrame,
    keys: Sequence[str],
    prefer: Sequence[Column | str] = (),
    start: str = "valid_from",
    end: str = "valid_to",
) -> DataFrame:
    """Set ``end`` to the start of the key's next version, or null for the current version.

    Versions with a null key or start are dropped. Versions with the same start are deduplicated,
    keeping the last when ordered by ``prefer``. Each key's history is sorted in a single task,
    which suits master data; for histories that grow with the fact tables, use
    `starcask.operators.ordering.fill_nearest_non_null`.
    """
    version_window = Window.partitionBy(*keys).orderBy(start, *prefer)
    return (
        versions.dropna(subset=[*keys, start])
        .withColumn(end, F.lead(start).over(version_window))
        .filter(interval_contains(start, end, start))
    )


def interval_join(
    df: DataFrame,
    intervals: DataFrame,
    keys: Sequence[str],
    time_expr: str,
    how: str = "left",
    start: str = "valid_from",
    end: str = "valid_to",
    bucket_days: int = 365,
) -> DataFrame:
    """Join each row to every interval that has the same keys and contains ``time_expr``."""
    aliases = {key: f"_interval_{key}" for key in keys}
    bucketed = explode_time_buckets(
        intervals, start, end, bucket_days
    ).withColumnsRenamed(aliases)
    conditions = [f"{key} = {alias}" for key, alias in aliases.items()]
    conditions += [
        f"{time_bucket(time_expr, bucket_days)} = {BUCKET}",
        interval_contains(start, end, time_expr),
    ]
    return df.join(bucketed, F.expr(" AND ".join(conditions)), how).drop(
        BUCKET, *aliases.values()
    )


def as_of_join(
    df: DataFrame,
    ranges: DataFrame,
    keys: Sequence[str],
    time_expr: str,
    undated_takes_latest: bool = False,
    heavy: SkewedKeys = None,
) -> DataFrame:
    """Left join each row to the version from `build_validity_ranges` in effect at ``time_expr``.

    The row count is preserved. A row with a null timestamp matches no version, or the current one
    if ``undated_takes_latest`` is set. ``heavy`` lists skewed values of the first join key, which
    are salted to spread their rows across tasks.
    """
    df, ranges, salt_cols = salt_join_inputs(
        df, ranges, keys[0], heavy, spread_by=[time_expr]
    )
    as_of_time = f"CAST({time_expr} AS timestamp_ntz)"
    if undated_takes_latest:
        as_of_time = f"coalesce({as_of_time}, {_END_OF_TIME})"
    return interval_join(df, ranges, [*keys, *salt_cols], as_of_time).drop(
        "valid_to", *salt_cols
    )
