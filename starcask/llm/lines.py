"""Cross-document line deduplication using only built-in DataFrame functions.

Only line hashes are sorted, and the result is a compact bitmap per document.
"""

import string

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starcask.llm.documents import temp_column_name
from starcask.sources.folders import materialize

MIN_KEY_LENGTH = 10
MAX_FREQUENT_KEYS = 100_000

_WHITESPACE = " \t\n\x0b\x0c\r"
_SAMPLE_FRACTION = 0.02
_BLOCK_LINES = 64
# Use two hashes, because a single 64-bit hash would collide on a trillion lines.
_HASH_COLUMNS = ("hash_high", "hash_low")


def compute_keep_bitmaps(
    docs: DataFrame, min_length: int = MIN_KEY_LENGTH
) -> DataFrame:
    """Compute a bitmap of the lines to keep for each document that has lines to drop.

    The deduplication key is the line with whitespace trimmed and A-Z lowercased. Lines whose key has
    at least ``min_length`` code points are kept only in the smallest ``doc_id`` containing that key,
    where every occurrence is kept. Rows that share an id count as one document; null ids sort last.

    Returns:
        ``doc_id`` and ``text_hash``, which identify the row; ``n_dropped``; and ``keep``, which maps
        the index of each 64-line block to a bitmask with a bit set for each kept line. Blocks with
        no dropped lines are omitted.
    """
    lines = _with_sampled_first_occurrence(materialize(_hash_lines(docs, min_length)))
    is_known_duplicate = _is_after_sampled_occurrence()
    dropped = lines.filter(is_known_duplicate).unionByName(
        _find_later_occurrences(lines.filter(~is_known_duplicate))
    )
    bit = F.expr(f"shiftleft(1L, position % {_BLOCK_LINES})")
    block = F.expr(f"int(position DIV {_BLOCK_LINES})").alias("block")
    entry = F.struct("block", F.bitwise_not("lost"))
    return (
        dropped.groupBy("doc_id", "text_hash", block)
        .agg(F.bit_or(bit).alias("lost"))
        .groupBy("doc_id", "text_hash")
        .agg(
            F.sum(F.bit_count("lost")).alias("n_dropped"),
            F.map_from_entries(F.sort_array(F.collect_list(entry))).alias("keep"),
        )
    )


def apply_bitmaps(docs: DataFrame, bitmaps: DataFrame) -> DataFrame:
    """Filter each ``text`` by its bitmap, and add ``n_lines`` (before filtering) and ``n_dropped``.

    No rows are removed. A null or empty text counts as one empty line and is left unchanged. A text
    whose lines are all dropped becomes an empty string.
    """
    temp_name = temp_column_name()
    bitmap = F.col(temp_name)
    same_id = F.col("doc_id").eqNullSafe(bitmap["doc_id"])
    join_condition = same_id & (F.xxhash64("text") == bitmap["text_hash"])
    updates = {
        "n_lines": F.size(_split_lines()).cast("long"),
        "n_dropped": F.coalesce(bitmap["n_dropped"], F.lit(0)),
        "text": F.when(bitmap.isNull(), F.col("text")).otherwise(
            _join_kept_lines(bitmap["keep"])
        ),
    }
    joined = docs.join(
        bitmaps.select(F.struct("*").alias(temp_name)), join_condition, "left"
    )
    return joined.withColumns(updates).drop(temp_name)


def deduplicate_lines(docs: DataFrame, min_length: int = MIN_KEY_LENGTH) -> DataFrame:
    """Remove lines duplicated across documents. See `compute_keep_bitmaps` and `apply_bitmaps`."""
    return apply_bitmaps(docs, compute_keep_bitmaps(docs, min_length))


def _split_lines() -> Column:
    return F.split(F.coalesce("text", F.lit("")), "\n")


def _hash_lines(docs: DataFrame, min_length: int) -> DataFrame:
    line = F.col("line")
    # Spark's lower() is much faster than translate(), but it also lowercases non-ASCII letters.
    key = F.when(F.octet_length(line) == F.length(line), F.lower(line)).otherwise(
        F.translate(line, string.ascii_uppercase, string.ascii_lowercase)
    )
    return (
        docs.select("doc_id", "text", F.xxhash64("text").alias("text_hash"))
        .select(
            "doc_id",
            "text_hash",
            F.posexplode(_split_lines()).alias("position", "line"),
        )
        .withColumn("line", F.btrim(line, F.lit(_WHITESPACE)))
        .filter(F.length(line) >= min_length)
        .withColumn("line", key)
        .withColumns({name: F.xxhash64(F.lit(name), line) for name in _HASH_COLUMNS})
        .drop("line")
    )


def _with_sampled_first_occurrence(lines: DataFrame) -> DataFrame:
    """Add ``witness`` for frequent keys: the smallest ``doc_id`` containing the key in a sample.

    Lines in later documents are known duplicates and can skip the sort. This leaves a few dozen
    documents to sort per key, however frequent it is. Sampling never affects the result, and any
    key it misses is too rare to skew a range partition.
    """
    frequent_keys = (
        lines.sample(_SAMPLE_FRACTION, seed=1)
        .groupBy(*_HASH_COLUMNS)
        .agg(F.count("*").alias("hits"), F.min("doc_id").alias("witness"))
        .filter("hits > 1")
        .orderBy(F.desc("hits"), *_HASH_COLUMNS)
        .limit(MAX_FREQUENT_KEYS)
    )
    return lines.join(
        F.broadcast(materialize(frequent_keys.drop("hits"))),
        list(_HASH_COLUMNS),
        "left",
    )


def _is_after_sampled_occurrence() -> Column:
    """Check whether ``doc_id`` sorts after the key's sampled first occurrence, with null ids last."""
    return F.isnotnull("witness") & (
        F.isnull("doc_id") | (F.col("doc_id") > F.col("witness"))
    )


def _find_later_occurrences(lines: DataFrame) -> DataFrame:
    """Range-partition and sort by hash, then return the lines outside each key's first document."""
    order = F.asc_nulls_last("doc_id"), F.asc("position")
    key_window = (
        Window.partitionBy(*_HASH_COLUMNS)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        lines.repartitionByRange(*_HASH_COLUMNS)
        .sortWithinPartitions(*_HASH_COLUMNS, *order)
        .withColumn("holder", F.first("doc_id").over(key_window))
        .filter(~F.col("doc_id").eqNullSafe(F.col("holder")))
        .drop("holder")
    )


def _join_kept_lines(bitmap: Column) -> Column:
    blocks = F.sequence(F.lit(0), (F.size(_split_lines()) / _BLOCK_LINES).cast("int"))
    masks = F.transform(
        blocks, lambda block: F.coalesce(F.try_element_at(bitmap, block), F.lit(-1))
    )
    positions = F.sequence(F.lit(0), F.lit(_BLOCK_LINES - 1))
    bits = F.transform(
        masks, lambda mask: F.transform(positions, lambda pos: F.getbit(mask, pos))
    )
    kept_lines = F.zip_with(
        _split_lines(), F.flatten(bits), lambda line, bit: F.when(bit == 1, line)
    )
    return F.array_join(kept_lines, "\n")
