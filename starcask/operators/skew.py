"""Sample-based row count estimation and skew detection, used to plan partitioning."""

import math
from collections.abc import Mapping
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starcask.session import get_shuffle_partitions
from starcask.sources.folders import materialize

# A key is skewed once it reaches both this row count and this share of all rows. The share is a
# fifth of the smallest partition's. At most a million keys can reach it, so they can be broadcast.
HEAVY_ROWS = 50_000
SKEWED_KEY_MIN_SHARE = 1e-6
MIN_PARTITION_ROWS = 200_000
MAX_PARTITION_ROWS = 2_000_000
MAX_PARTITIONS = 200_000

# Expected sample count of a key at the threshold, high enough not to miss more frequent keys.
_SAMPLE_HITS_AT_THRESHOLD = 50
# Keep each split of a skewed key well below the threshold so that the splits distribute evenly.
_SAMPLE_HITS_PER_SPLIT = 5

# One row per skewed key ``value`` (which may be null), with its number of splits in ``pieces``.
# None if no key is skewed.
SkewedKeys = DataFrame | None


class KeySample(NamedTuple):
    """Sampled statistics for key columns. For planning only; results must never depend on them.

    Attributes:
        heavy: The `SkewedKeys` of each column that has any.
        rows: The estimated row count, summed over all columns.
    """

    heavy: Mapping[str, DataFrame]
    rows: int


NO_SAMPLE = KeySample(heavy={}, rows=0)


def sample_keys(keys: Mapping[str, DataFrame]) -> KeySample:
    """Sample named single-column DataFrames. Runs only one Spark job if no key is skewed."""
    fraction = min(1.0, _SAMPLE_HITS_AT_THRESHOLD / HEAVY_ROWS)
    samples = [
        df.toDF("value").sample(fraction, seed=1).withColumn("name", F.lit(name))
        for name, df in keys.items()
    ]
    counts = (
        reduce(DataFrame.union, samples)
        .groupingSets([["name", "value"], []], "name", "value")
        .agg(F.count("*").alias("hits"))
    )
    total_hits, max_hits, *_ = [
        row.hits for row in counts.orderBy(F.desc("hits")).take(2)
    ] + [0, 0]
    threshold = max(HEAVY_ROWS * fraction, SKEWED_KEY_MIN_SHARE * total_hits)
    skewed_keys = {}
    if max_hits >= threshold:
        splits_sql = f"int(least(ceil(hits / {_SAMPLE_HITS_PER_SPLIT}), {MAX_PARTITIONS})) AS pieces"
        skewed_counts = materialize(
            counts.filter(f"name IS NOT NULL AND hits >= {threshold}")
        )
        for (name,) in skewed_counts.select("name").distinct().collect():
            skewed_keys[name] = skewed_counts.filter(F.col("name") == name).selectExpr(
                "value", splits_sql
            )
    return KeySample(skewed_keys, round(total_hits / fraction))


def find_skewed_keys(keys: DataFrame) -> SkewedKeys:
    """Find the skewed keys of a single-column DataFrame."""
    return sample_keys({"key": keys}).heavy.get("key")


def choose_num_partitions(spark: SparkSession, rows: int) -> int:
    """Choose a fixed partition count for a shuffle that adaptive query execution must not change.

    Starts from the session's shuffle partitions. Uses more if partitions would be too large, and
    fewer if they would be tiny, provided that leaves no core idle.
    """
    min_required = min(math.ceil(rows / MAX_PARTITION_ROWS), MAX_PARTITIONS)
    max_useful = max(rows // MIN_PARTITION_ROWS, spark.sparkContext.defaultParallelism)
    return max(min_required, min(get_shuffle_partitions(spark), max_useful))
