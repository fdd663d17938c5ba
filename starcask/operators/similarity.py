"""Exact similarity self-join within edit distance two, without an all-pairs comparison.

Each string is split into four segments. Two edits affect at most two of them, so a similar string
contains the other two at nearly the same position. Only strings that share such a signature are
compared. When too many share a signature, the edited segments are split again in the same way until
the group is small enough.
"""

from collections.abc import Iterator
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starcask.operators.rows import union_all
from starcask.sources.folders import materialize

MAX_EDITS = 2
SEGMENTS = 4
MAX_BLOCK_SIZE = 200
ID_SALTS = 16


def find_similar_pairs(
    df: DataFrame, key: str, text: str, block: str, max_block_size: int = MAX_BLOCK_SIZE
) -> DataFrame:
    """Find pairs of keys in the same block whose strings are within edit distance two.

    Returns ``key_a`` < ``key_b`` and their minimum ``distance``. Rows with a null key, text or
    block are ignored.
    """
    records = df.select(key, text, block).toDF("key", "text", "block")
    records = materialize(records.dropna().distinct())
    texts = records.groupBy("block", "text").agg(F.count("*").alias("keys"))
    fuzzy_matches = (
        union_all(_generate_candidate_pairs(texts.drop("keys"), max_block_size))
        .withColumn("distance", F.levenshtein("text", "other", MAX_EDITS))
        .filter("distance > 0")
        .distinct()
    )
    exact_matches = texts.filter("keys > 1").selectExpr(
        "block", "text", "text AS other", "0 AS distance"
    )
    # Salt by key so that the pairs produced by a frequent string are spread across tasks.
    salted_records = records.select(
        "block",
        F.col("text").alias("other"),
        F.col("key").alias("other_key"),
        F.pmod(F.hash("key"), F.lit(ID_SALTS)).alias("salt"),
    )
    return (
        fuzzy_matches.unionByName(exact_matches)
        .join(records, ["block", "text"])
        .withColumn("salt", F.explode(F.sequence(F.lit(0), F.lit(ID_SALTS - 1))))
        .join(salted_records, ["block", "other", "salt"])
        .filter("key != other_key")
        .groupBy(F.least("key", "other_key"), F.greatest("key", "other_key"))
        .agg(F.min("distance"))
        .toDF("key_a", "key_b", "distance")
    )


def _generate_candidate_pairs(
    texts: DataFrame, max_block_size: int
) -> Iterator[DataFrame]:
    """Yield the candidate pairs for each split depth; ``other`` is never shorter than ``text``."""
    shorter = longer = texts.withColumns(
        {"signature": F.xxhash64("block"), "rest": F.col("text")}
    )
    unshifted = [case for case in _enumerate_edit_cases() if case[2:] == (0, 0)]
    while True:
        shorter = _with_signatures(shorter, unshifted)
        longer = _with_signatures(longer, _enumerate_edit_cases())
        # Splitting a long remainder takes many signatures, so it only pays off for larger groups.
        hot_signatures = materialize(
            shorter.groupBy("signature")
            .agg(F.count("*").alias("texts"), F.max(F.length("rest")).alias("width"))
            .filter(
                (F.col("width") > MAX_EDITS)
                & (F.col("texts") > max_block_size + F.pow("width", 2))
            )
            .select("signature")
        )
        candidates = longer.select("block", "signature", F.col("text").alias("other"))
        yield (
            shorter.join(hot_signatures, "signature", "left_anti")
            .join(candidates.hint("merge"), ["block", "signature"])
            .filter("text != other")
            .select("block", "text", "other")
        )
        if hot_signatures.isEmpty():
            return
        shorter = shorter.join(hot_signatures, "signature", "left_semi")
        longer = longer.join(hot_signatures, "signature", "left_semi")


def _enumerate_edit_cases() -> list[tuple[int, int, int, int]]:
    """List the edit cases: two segment indices, length increase and shift of the text between."""
    return [
        (first, second, growth, shift)
        for first, second in combinations(range(SEGMENTS), 2)
        for growth in range(MAX_EDITS + 1)
        for shift in ([0] if second == first + 1 else range(growth - 1, 2))
    ]


def _with_signatures(
    texts: DataFrame, edit_cases: list[tuple[int, int, int, int]]
) -> DataFrame:
    """For each case, hash unedited parts of ``rest`` into ``signature`` and keep edited ones."""
    first, second, growth, shift = map(F.col, ("first", "second", "growth", "shift"))
    base_length = F.length("rest") - growth

    def segment_offset(segment: Column) -> Column:
        return (segment * base_length / SEGMENTS).cast("int")

    bounds = [
        F.lit(0),
        segment_offset(first),
        segment_offset(first + 1) + shift,
        segment_offset(second) + shift,
        segment_offset(second + 1) + growth,
        base_length + growth,
    ]
    parts = [
        F.col("rest").substr(start + 1, end - start)
        for start, end in zip(bounds, bounds[1:])
    ]
    cases_sql = ", ".join(f"struct{case}" for case in edit_cases)
    return (
        texts.selectExpr(
            "*", f"inline(array({cases_sql})) AS (first, second, growth, shift)"
        )
        .filter(base_length >= 0)
        .select(
            "block",
            "text",
            F.xxhash64("signature", base_length, first, second, *parts[0::2]).alias(
                "signature"
            ),
            F.concat(*parts[1::2]).alias("rest"),
        )
    )
