"""Scalable row numbering, ranking, running totals and null filling.

A regular window sorts an entire group in one task. These operators instead split the sorted rows
into evenly sized slices, materialize them so that task retries cannot change them, and propagate
one summary row per slice across the boundaries. Only that one row per partition is collected or
broadcast.
"""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from starcask.operators.joins import broadcast_if_small, join_groups
from starcask.operators.skew import choose_num_partitions, sample_keys
from starcask.sources.folders import COMPACT_PARQUET, materialize
from starcask.sources.inline import create_inline_table
from starcask.sources.schemas import BIGINT, INT, struct

Order = Sequence[Column | str]

SMALL_SLICE = 100_000

# monotonically_increasing_id() stores the row index within a partition in this many low bits.
_ROW_BITS = 33


def number_rows(
    df: DataFrame, name: str, start: int = 1, order: Order = ()
) -> DataFrame:
    """Assign consecutive row numbers from ``start``. Rows are shuffled only if ``order`` is set."""
    return _assign_row_numbers(_sliced(df, order), name, start).drop("_slice", "_row")


def hash_partition(key: str, partitions: int) -> Column:
    """Return the partition ID that ``repartition(partitions, key)`` assigns to a row."""
    return F.pmod(F.hash(key), F.lit(partitions))


def number_counted_rows(
    df: DataFrame, name: str, key: str, partition_sizes: Sequence[int], start: int = 1
) -> DataFrame:
    """Number rows like `number_rows` without materializing, given each `hash_partition`'s size.

    Input already partitioned this way is not shuffled again. It must come from an explicit
    ``repartition``, since AQE may coalesce the partitions of other shuffles; a row in the wrong
    partition fails the job. A retried task gets the same rows and the same number range but may
    assign them in a different order, so write the result without shuffling it again.
    """
    position_cols = _row_position_columns()
    in_expected_partition = position_cols["_slice"] == hash_partition(
        key, len(partition_sizes)
    )
    partition_error = F.raise_error(
        f"rows are not partitioned by {key} as they were counted"
    )
    position_cols["_slice"] = F.when(
        in_expected_partition, position_cols["_slice"]
    ).otherwise(partition_error)
    partitioned_df = df.repartition(len(partition_sizes), key).withColumns(
        position_cols
    )
    slice_stats = [
        (slice_id, slice_id << _ROW_BITS, size)
        for slice_id, size in enumerate(partition_sizes)
    ]
    return _apply_partition_offsets(partitioned_df, name, start, slice_stats).drop(
        "_slice", "_row"
    )


def number_within(
    df: DataFrame, keys: Sequence[str], order: Order, name: str
) -> DataFrame:
    """Number the rows of each group from 1."""
    numbered_df = number_rows(df, name, order=[*keys, *order])
    group_starts = materialize(
        numbered_df.groupBy(*keys).agg(F.min(name).alias("_first"))
    )
    group_starts = broadcast_if_small(group_starts)
    position = F.col(name) - F.col("_first") + 1
    return (
        join_groups(numbered_df, group_starts, keys)
        .withColumn(name, position)
        .drop("_first")
    )


def rank_within(df: DataFrame, keys: Sequence[str], score: str, name: str) -> DataFrame:
    """Rank the rows of each group by descending score. Ties share a rank and leave a gap."""
    numbered_df = number_within(df, keys, [F.desc(score)], "_position")
    ranks = numbered_df.groupBy(*keys, score).agg(F.min("_position").alias(name))
    return join_groups(numbered_df.drop("_position"), ranks, [*keys, score])


def running_total(df: DataFrame, order: Order, value_col: str) -> DataFrame:
    """Add a 1-based ``position`` and a column's inclusive ``running_total`` and ``grand_total``."""
    sliced_df = _sliced(df, order)
    subtotals = sliced_df.groupBy("_slice").agg(F.sum(value_col).alias("subtotal"))
    sum_type = subtotals.schema["subtotal"].dataType
    subtotal_rows = sorted(subtotals.collect())
    *prefix_sums, total = accumulate(
        (subtotal or 0 for _, subtotal in subtotal_rows), initial=0
    )
    offsets_df = create_inline_table(
        df.sparkSession,
        [
            (slice_id, offset, total)
            for (slice_id, _), offset in zip(subtotal_rows, prefix_sums)
        ],
        struct(_slice=INT, _before=sum_type, grand_total=sum_type),
    )
    slice_running_total = F.sum(value_col).over(
        _cumulative_window(["_slice"], F.asc("_row"))
    )
    return (
        _assign_row_numbers(sliced_df, "position", 1)
        .join(F.broadcast(offsets_df), "_slice")
        .withColumn(
            "running_total",
            F.col("_before") + F.coalesce(slice_running_total, F.lit(0)),
        )
        .drop("_slice", "_row", "_before")
    )


def fill_nearest_non_null(
    df: DataFrame,
    keys: Sequence[str],
    order: Order,
    value_col: str,
    previous: str | None = None,
    following: str | None = None,
) -> DataFrame:
    """Add the group's nearest non-null value at or before each row, at or after it, or both.

    ``previous`` and ``following`` name the forward-filled and backward-filled output columns.
    """
    # Many small slices spread more evenly over the window's tasks than one per task would.
    sliced_df = _sliced(df, [*keys, *order]).withColumn(
        "_slice", F.expr(f"_row DIV {SMALL_SLICE}")
    )
    partition_cols = ["_slice", *keys]
    non_null_row_id = F.when(F.col(value_col).isNotNull(), F.col("_row"))
    fill_specs = (previous, F.asc_nulls_first, F.max_by), (
        following,
        F.desc_nulls_first,
        F.min_by,
    )
    boundary_aggs, seed_cols, fill_cols = [], {}, {}
    for name, sort_fn, agg_fn in fill_specs:
        if name is None:
            continue
        seed_col = f"_{name}"
        boundary_aggs.append(agg_fn(value_col, non_null_row_id).alias(seed_col))
        prior_slices_window = _cumulative_window(keys, sort_fn("_slice"), through=-1)
        seed_cols[seed_col] = F.last(seed_col, ignorenulls=True).over(
            prior_slices_window
        )
        slice_window = _cumulative_window(partition_cols, sort_fn("_row"))
        fill_cols[name] = F.last(
            F.coalesce(value_col, seed_col), ignorenulls=True
        ).over(slice_window)
    # Values from other slices are added as a seed row, which has a null _row and so sorts first.
    seeds_df = (
        sliced_df.groupBy(*partition_cols).agg(*boundary_aggs).withColumns(seed_cols)
    )
    return (
        sliced_df.unionByName(seeds_df, allowMissingColumns=True)
        .withColumns(fill_cols)
        .filter("_row IS NOT NULL")
        .drop("_slice", "_row", *seed_cols)
    )


def forward_fill(
    df: DataFrame,
    keys: Sequence[str],
    period: Column,
    order: Order,
    value_col: str,
    name: str,
) -> DataFrame:
    """Add the ``previous`` value of `fill_nearest_non_null`, shuffling most rows only once.

    ``period`` must be non-decreasing in the sort order, nulls first. Each period of a group is
    seeded with the last value before it and then filled independently. Only periods too large for
    one task are sliced.
    """
    partition_cols = [*keys, "_period"]
    rows = materialize(df, **COMPACT_PARQUET).withColumn("_period", period)
    sample = sample_keys({"cell": rows.select(F.xxhash64(*partition_cols))})
    period_starts = (
        rows.select(*partition_cols).distinct().withColumn("_opens", F.lit(True))
    )
    order = [F.desc_nulls_last("_opens"), *order]
    seed_input_df = rows.filter(F.isnotnull(value_col)).unionByName(
        period_starts, allowMissingColumns=True
    )
    seeded_df = fill_nearest_non_null(
        seed_input_df, keys, ["_period", *order], value_col, previous=name
    )
    seeds_df = seeded_df.filter("_opens").select(
        *partition_cols, "_opens", F.col(name).alias(value_col)
    )
    rows = rows.unionByName(seeds_df, allowMissingColumns=True)

    def fill_with_window(input_df: DataFrame) -> DataFrame:
        window = (
            Window.partitionBy(*partition_cols)
            .orderBy(*order)
            .rowsBetween(Window.unboundedPreceding, 0)
        )
        partitioned_df = input_df.repartition(
            choose_num_partitions(df.sparkSession, sample.rows), *partition_cols
        )
        return partitioned_df.withColumn(
            name, F.last(value_col, ignorenulls=True).over(window)
        )

    if sample.heavy:
        skewed_keys = F.broadcast(sample.heavy["cell"].selectExpr("value AS _heavy"))
        is_skewed = F.xxhash64(*partition_cols) == F.col("_heavy")
        skewed_df = fill_nearest_non_null(
            rows.join(skewed_keys, is_skewed, "semi"),
            partition_cols,
            order,
            value_col,
            name,
        )
        filled_df = fill_with_window(
            rows.join(skewed_keys, is_skewed, "anti")
        ).unionByName(skewed_df)
    else:
        filled_df = fill_with_window(rows)
    return filled_df.filter("_opens IS NULL").drop("_period", "_opens")


def with_preceding(
    df: DataFrame, keys: Sequence[str], order: Order, value_col: str, num_rows: int
) -> DataFrame:
    """Add ``preceding``: the non-null values of the previous ``num_rows`` rows in the group."""
    numbered_df = number_rows(df, "_position", start=0, order=[*keys, *order])
    # Replicate each slice's trailing rows into the next slice so the window spans the boundary.
    slice_id = F.expr(f"_position DIV {SMALL_SLICE}")
    target_slices = F.sequence(
        slice_id, F.expr(f"(_position + {num_rows}) DIV {SMALL_SLICE}")
    )
    lookback_window = (
        Window.partitionBy("_slice", *keys)
        .orderBy("_position")
        .rowsBetween(-num_rows, -1)
    )
    return (
        numbered_df.withColumn("_slice", F.explode(target_slices))
        .withColumn("preceding", F.collect_list(value_col).over(lookback_window))
        .filter(F.col("_slice") == slice_id)
        .drop("_position", "_slice")
    )


def _cumulative_window(
    keys: Sequence[str], order: Column, through: int = Window.currentRow
) -> WindowSpec:
    return (
        Window.partitionBy(*keys)
        .orderBy(order)
        .rowsBetween(Window.unboundedPreceding, through)
    )


def _sliced(df: DataFrame, order: Order) -> DataFrame:
    """Materialize rows with a ``_slice`` ID and a ``_row`` ID that is consecutive per slice."""
    if order:
        # Break ties by source partition so that duplicate rows cannot skew one slice.
        df = df.withColumn("_origin", F.spark_partition_id())
        df = df.orderBy(*order, "_origin").drop("_origin")
    return materialize(df.withColumns(_row_position_columns()), **COMPACT_PARQUET)


def _row_position_columns() -> dict[str, Column]:
    return {"_slice": F.spark_partition_id(), "_row": F.monotonically_increasing_id()}


def _assign_row_numbers(sliced_df: DataFrame, name: str, start: int) -> DataFrame:
    slice_stats = sorted(
        sliced_df.groupBy("_slice").agg(F.min("_row"), F.count("*")).collect()
    )
    return _apply_partition_offsets(sliced_df, name, start, slice_stats)


def _apply_partition_offsets(
    sliced_df: DataFrame, name: str, start: int, slice_stats: Sequence[tuple]
) -> DataFrame:
    """Convert ``_row`` to consecutive numbers, given each slice's ID, minimum ``_row`` and size."""
    slice_starts = accumulate((size for _, _, size in slice_stats), initial=start)
    offsets_df = create_inline_table(
        sliced_df.sparkSession,
        [
            (slice_id, slice_start - min_row)
            for (slice_id, min_row, _), slice_start in zip(slice_stats, slice_starts)
        ],
        struct(_slice=INT, _shift=BIGINT),
    )
    row_number = F.col("_row") + F.col("_shift")
    return sliced_df.join(F.broadcast(offsets_df), "_slice").select(
        row_number.alias(name), *sliced_df.columns
    )
