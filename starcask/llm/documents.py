"""Shared Spark helpers for reading, annotating and filtering documents."""

import uuid
from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starcask.operators.joins import MAX_NARROW_BROADCAST_ROWS, broadcast_if_small
from starcask.sources.folders import materialize

CHUNK_BYTES = 1 << 20


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a Parquet table from a corpus directory."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def chunk_slices(texts: pa.Array, chunk_bytes: int = CHUNK_BYTES) -> Iterator[slice]:
    """Slice non-null texts into chunks of about ``chunk_bytes``, never splitting a text."""
    chunk_ids = np.cumsum(pc.binary_length(texts).to_numpy() + 1) // chunk_bytes
    boundaries = np.flatnonzero(np.diff(chunk_ids)) + 1
    return (
        slice(*bounds) for bounds in pairwise([0, *boundaries.tolist(), len(texts)])
    )


def map_text_chunks(
    func: Callable[[pa.Array], pa.Array],
    return_type: str,
    chunk_bytes: int = CHUNK_BYTES,
) -> Column:
    """Apply a vectorized function to the ``text`` column, treating nulls as empty strings.

    The function runs on small chunks, so its memory use does not depend on Spark's batch size.
    """

    def map_batch(texts: pa.Array) -> pa.Array:
        texts = texts.fill_null("")
        return pa.concat_arrays(
            [func(texts[chunk]) for chunk in chunk_slices(texts, chunk_bytes)]
        )

    return F.arrow_udf(map_batch, return_type)(F.col("text").cast("string"))


def flatten_struct(docs: DataFrame, struct_col: Column) -> DataFrame:
    """Add each field of a struct as a top-level column."""
    temp_col = temp_column_name()
    docs = docs.withColumn(temp_col, struct_col)
    fields = docs.schema[temp_col].dataType.names
    return docs.withColumns({field: F.col(temp_col)[field] for field in fields}).drop(
        temp_col
    )


def temp_column_name() -> str:
    """Generate a temporary column name that does not collide with any input column."""
    return f"_{uuid.uuid4().hex}"


def deduplicate_by_id(docs: DataFrame) -> DataFrame:
    """Drop null ids and keep the row whose text sorts first (nulls last) for each ``doc_id``.

    A first pass finds the duplicate ids, and only their rows are compared. The remaining rows are
    not shuffled unless there are too many duplicate ids to broadcast.
    """
    docs = docs.filter(F.isnotnull("doc_id"))
    duplicate_ids = docs.groupBy("doc_id").count().filter("count > 1").drop("count")
    if duplicate_ids.isEmpty():
        return docs
    duplicate_ids = _for_joining(duplicate_ids)
    unique_docs, duplicates = (
        _join_by_id(docs, duplicate_ids, how) for how in ("anti", "semi")
    )
    sort_key = F.struct(F.isnull("text"), "text", F.sha2(F.to_json(F.struct("*")), 256))
    rows = duplicates.select(
        "doc_id", F.struct("*").alias("row"), sort_key.alias("order")
    )
    deduplicated = materialize(
        rows.groupBy("doc_id").agg(F.min_by("row", "order").alias("row"))
    )
    return unique_docs.union(deduplicated.select("row.*"))


def join_decisions(
    docs: DataFrame, decisions: DataFrame, how: str = "inner"
) -> DataFrame:
    """Join a narrow DataFrame on ``doc_id``, broadcasting it if its row count is small enough."""
    return _join_by_id(docs, _for_joining(decisions), how)


def replace_spans(spans: Column, replacement_fn: Callable[[Column], Column]) -> Column:
    """Replace each ``start`` to ``end`` span of ``text`` with ``replacement_fn(span)``.

    Spans may be unsorted. Overlapping spans are merged and replaced once.
    """

    def apply_edits(text: str, edits: list[dict]) -> str:
        parts, cursor = [], 0
        for edit in edits:
            if edit["start"] >= cursor:
                parts += [text[cursor : edit["start"]], edit["filler"]]
            cursor = max(cursor, edit["end"])
        return "".join(parts) + text[cursor:]

    def edit_batch(texts: pa.Array, edit_lists: pa.Array) -> pa.Array:
        rows = ((text.as_py(), edits.as_py()) for text, edits in zip(texts, edit_lists))
        return pa.array(
            (text and apply_edits(text, edits) for text, edits in rows), pa.string()
        )

    def to_edit(span: Column) -> Column:
        bounds = [span[field].alias(field) for field in ("start", "end")]
        return F.struct(*bounds, replacement_fn(span).alias("filler"))

    to_update = F.when(F.size(spans) > 0, F.col("text"))
    edited = F.arrow_udf(edit_batch, "string")(
        to_update, F.sort_array(F.transform(spans, to_edit))
    )
    return F.coalesce(edited, "text")


def _for_joining(df: DataFrame) -> DataFrame:
    return broadcast_if_small(materialize(df), MAX_NARROW_BROADCAST_ROWS)


def _join_by_id(docs: DataFrame, decisions: DataFrame, how: str) -> DataFrame:
    """Join on ``doc_id``, preserving the column order of ``docs`` (unlike a join by name)."""
    join_key = temp_column_name()
    condition = F.col("doc_id") == F.col(join_key)
    return docs.join(
        decisions.withColumnRenamed("doc_id", join_key), condition, how
    ).drop(join_key)
