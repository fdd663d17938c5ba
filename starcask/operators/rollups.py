"""Rollup aggregations over every level of a hierarchy."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starcask.functions.measures import sum_columns

TOTAL_LEVEL = "total"


def rollup(
    df: DataFrame,
    levels: Sequence[str],
    measures: Sequence[str],
    within: Sequence[str] = (),
) -> DataFrame:
    """Sum measures at each level and as a grand total, for each ``within`` group.

    List ``levels`` from coarsest to finest. The ``level`` column holds a row's finest level, or
    'total'. Columns of finer levels are null.
    """
    grouping_sets = [[*within, *levels[:depth]] for depth in range(len(levels) + 1)]
    level_labels = [F.when(F.grouping(name) == 0, name) for name in reversed(levels)]
    return df.groupingSets(grouping_sets, *within, *levels).agg(
        F.coalesce(*level_labels, F.lit(TOTAL_LEVEL)).alias("level"),
        *sum_columns(*measures),
    )


def aggregate_and_flag_leaves(
    df: DataFrame, levels: Sequence[str], measures: Sequence[str], entity: str
) -> DataFrame:
    """Sum measures per ``entity`` at the finest level, and flag its first leaf in each group.

    Input that is already partitioned by entity is not shuffled.
    """
    leaves = df.groupBy(entity, *levels).agg(*sum_columns(*measures))
    entity_window = Window.partitionBy(entity).orderBy(*levels)
    is_group_start = F.row_number().over(entity_window) == 1
    flags = {}
    for level in (TOTAL_LEVEL, *levels):
        if level != TOTAL_LEVEL:
            is_group_start = ~F.lag(level).over(entity_window).eqNullSafe(F.col(level))
        flags[f"_new_{level}"] = (is_group_start & F.col(entity).isNotNull()).cast(
            "int"
        )
    # A leaf that starts a group also starts one at every finer level.
    flag_cols = list(flags)
    propagated_flags = {
        name: F.greatest(*flag_cols[:depth])
        for depth, name in enumerate(flag_cols[1:], 2)
    }
    return leaves.withColumns(flags).withColumns(propagated_flags)


def rollup_with_distinct(
    leaves: DataFrame, levels: Sequence[str], measures: Sequence[str], count_col: str
) -> DataFrame:
    """Roll up `aggregate_and_flag_leaves` output with an exact count of distinct non-null entities.

    A distinct count would shuffle every entity once per level. Summing the flags avoids that.
    """
    flag_cols = {level: f"_new_{level}" for level in (TOTAL_LEVEL, *levels)}
    level_counts = [
        F.when(F.col("level") == level, F.col(flag))
        for level, flag in flag_cols.items()
    ]
    return (
        rollup(leaves, levels, [*measures, *flag_cols.values()])
        .withColumn(count_col, F.coalesce(*level_counts))
        .drop(*flag_cols.values())
    )
