"""DataFrame helpers for schema alignment, unions, deduplication and diffs."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from starcask.sources.schemas import text_columns


def conform_to_schema(
    df: DataFrame, schema: StructType, names: Mapping[str, str] | None = None
) -> DataFrame:
    """Select, reorder and cast columns to match ``schema``.

    ``names`` maps target columns to differently named source columns. Missing columns are null.
    """
    source_cols = set(df.columns)

    def resolve_source_column(target_col: str) -> Column:
        source_col = (names or {}).get(target_col, target_col)
        return F.col(source_col) if source_col in source_cols else F.lit(None)

    return df.select(
        *[resolve_source_column(f.name).cast(f.dataType).alias(f.name) for f in schema]
    )


def strip_padding(df: DataFrame) -> DataFrame:
    """Remove trailing spaces from all string columns."""
    return df.withColumns({name: F.rtrim(name) for name in text_columns(df.schema)})


def with_columns_evaluated_once(
    df: DataFrame, columns: Mapping[str, Column]
) -> DataFrame:
    """Append expensive columns so that a downstream filter does not recompute them.

    Predicate pushdown would copy their expressions into the filter and evaluate them twice. The
    optimizer does not inline expressions through a generator.
    """
    values = F.struct(*[value.alias(name) for name, value in columns.items()])
    return df.select("*", F.inline(F.array(values)))


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def union_with_tag(dfs: Mapping[object, DataFrame], tag_col: str) -> DataFrame:
    """Union DataFrames, storing each one's mapping key in ``tag_col``."""
    return union_all(df.withColumn(tag_col, F.lit(label)) for label, df in dfs.items())


def top_n_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    n: int,
    position_col: str,
) -> DataFrame:
    """Return the first ``n`` rows per key, numbered from 1 in ``position_col``.

    Spark also applies the limit before the shuffle, so a task sends at most ``n`` rows per key.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return df.withColumn(position_col, row_number).filter(F.col(position_col) <= n)


def first_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[Column | str]
) -> DataFrame:
    """Deduplicate by key, keeping the first row in ``order``. Rows with a null key are dropped."""
    return top_n_per_key(df.dropna(subset=list(keys)), keys, order, 1, "_first").drop(
        "_first"
    )


def nulls_last(*columns: str) -> list[Column]:
    """Return ascending sort expressions for ``columns``, with nulls last."""
    return [F.asc_nulls_last(column) for column in columns]


def diff_row_counts(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return distinct rows whose ``copies_before`` and ``copies_after`` differ (null-safe)."""
    return (
        union_with_tag({False: before, True: after}, "_after")
        .groupBy(*after.columns)
        .agg(
            F.count_if(~F.col("_after")).alias("copies_before"),
            F.count_if("_after").alias("copies_after"),
        )
        .filter("copies_before != copies_after")
    )
