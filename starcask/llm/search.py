"""Exact top-k inner product search with term-at-a-time scoring.

The corpus is partitioned into shards and the queries into blocks, both of bounded size. Each task
builds an inverted index for one shard and scores one block against it, so neither side is
broadcast or collected.
"""

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Target number of postings per corpus shard and per query block.
SHARD_POSTINGS = 1 << 19
BLOCK_POSTINGS = 1 << 20

_INT64_INFO = np.iinfo(np.int64)


def quantize(
    vectors: DataFrame,
    scale: int = 1024,
    key: str = "vec_id",
    vector_col: str = "embedding",
) -> DataFrame:
    """Quantize dense vectors into sparse rows of ``id``, ``terms`` and ``weights``.

    Each weight is floor(scale * x), clamped to the int64 range. Null vectors and vectors with a
    null or non-finite component are dropped.
    """

    def is_invalid(component: Column) -> Column:
        return component.isNull() | F.isnan(component) | (F.abs(component) == math.inf)

    weights = F.transform(
        vector_col, lambda component: F.floor(component.cast("double") * scale)
    )
    indices = F.transform(
        "weights", lambda weight, term: F.when(weight != 0, term.cast("long"))
    )
    return (
        vectors.filter(~F.exists(vector_col, is_invalid))
        .select(F.col(key).alias("id"), weights.alias("weights"))
        .select(
            "id",
            F.array_compact(indices).alias("terms"),
            F.filter("weights", lambda weight: weight != 0).alias("weights"),
        )
    )


def find_top_matches(
    queries: DataFrame, corpus: DataFrame, k: int = 10, exclude_self: bool = True
) -> DataFrame:
    """Return each query's top ``k`` corpus rows by inner product, breaking ties by smaller id.

    Both inputs have an ``id`` and equal-length integer arrays ``terms`` and ``weights``. Rows with
    nulls or mismatched lengths are ignored. Missing terms have weight 0, so a row without terms
    scores 0. Corpus rows with duplicate ids are separate candidates, while queries with duplicate
    ids share one ranking. Scores are exact, but clamped to the int64 range.

    Args:
        exclude_self: Whether to exclude corpus rows with the same id as the query.

    Returns:
        ``query_id``, the 1-based ``rank``, and the candidate's ``id`` and ``score``.
    """
    queries, num_blocks = _divided(queries, BLOCK_POSTINGS, "block")
    corpus, num_shards = _divided(corpus, SHARD_POSTINGS, "shard")
    queries = queries.withColumns(
        {"shard": _explode_range(num_shards), "is_query": F.lit(True)}
    )
    corpus = corpus.withColumns(
        {"block": _explode_range(num_blocks), "is_query": F.lit(False)}
    )
    rank_window = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    return (
        queries.unionByName(corpus)
        .groupBy("block", "shard")
        .applyInArrow(
            lambda rows: _search_shard(rows, k, exclude_self),
            "query_id long, id long, score long",
        )
        .select(
            "query_id", F.row_number().over(rank_window).alias("rank"), "id", "score"
        )
        .filter(F.col("rank") <= k)
    )


class InvertedIndex:
    """Inverted index of a shard, mapping each term to a posting list of row indices and weights."""

    def __init__(self, shard: pa.Table):
        terms = pc.list_flatten(shard["terms"]).to_numpy()
        order = np.argsort(terms, kind="stable")
        rows = pc.list_parent_indices(shard["terms"]).to_numpy()[order]
        weights = pc.list_flatten(shard["weights"]).to_numpy()[order]
        unique_terms, offsets = np.unique(terms[order], return_index=True)
        posting_lists = zip(np.split(rows, offsets[1:]), np.split(weights, offsets[1:]))
        self._lists = dict(zip(unique_terms.tolist(), posting_lists))
        self._heaviest = max(int(weights.max(initial=0)), -int(weights.min(initial=0)))
        self._rows = len(shard)

    def scores(self, terms: list[int], weights: list[int]) -> np.ndarray:
        """Compute a query's inner product with each row, using Python ints if it could overflow."""
        fits_int64 = sum(map(abs, weights)) * self._heaviest <= _INT64_INFO.max
        totals = np.zeros(self._rows, np.int64 if fits_int64 else object)
        for term, weight in zip(terms, weights):
            if term in self._lists:
                rows, row_weights = self._lists[term]
                np.add.at(
                    totals, rows, row_weights.astype(totals.dtype, copy=False) * weight
                )
        return (
            totals
            if fits_int64
            else totals.clip(_INT64_INFO.min, _INT64_INFO.max).astype(np.int64)
        )


def _divided(
    rows: DataFrame, target_postings: int, bucket_col: str
) -> tuple[DataFrame, int]:
    """Assign valid rows to hash buckets and return them with the number of buckets."""
    array_cols = [F.col(name).cast("array<long>") for name in ("terms", "weights")]
    rows = rows.select(F.col("id").cast("long"), *array_cols).filter(
        F.isnotnull("id")
        & (F.size("terms") == F.size("weights"))
        & ~F.exists(F.concat("terms", "weights"), F.isnull)
    )
    total_postings = rows.agg(F.sum(F.size("terms") + 1)).first()[0] or 1
    num_buckets = math.ceil(total_postings / target_postings)
    return (
        rows.withColumn(
            bucket_col, F.pmod(F.xxhash64("id", "weights"), F.lit(num_buckets))
        ),
        num_buckets,
    )


def _explode_range(pieces: int) -> Column:
    return F.explode(F.sequence(F.lit(0).cast("long"), F.lit(pieces - 1)))


def _search_shard(rows: pa.Table, k: int, exclude_self: bool) -> pa.Table:
    """Return the top ``k`` matches in one shard for each query in one block."""
    shard = rows.filter(pc.invert(rows["is_query"])).sort_by("id")
    queries = rows.filter(rows["is_query"])
    ids = shard["id"].to_numpy()
    index = InvertedIndex(shard)
    results = [np.zeros((3, 0), np.int64)]
    for query in zip(queries["id"], queries["terms"], queries["weights"]):
        query_id, terms, weights = (value.as_py() for value in query)
        eligible = ids != query_id if exclude_self else slice(None)
        scores = index.scores(terms, weights)[eligible]
        top_k = _top_k_indices(scores, k)
        results.append(
            np.stack(
                [np.full(len(top_k), query_id), ids[eligible][top_k], scores[top_k]]
            )
        )
    return pa.table(
        list(np.concatenate(results, axis=1)), names=["query_id", "id", "score"]
    )


def _top_k_indices(scores: np.ndarray, k: int) -> np.ndarray:
    """Return the indices of the ``k`` highest scores without sorting. Ties go to the lower index."""
    if len(scores) <= k:
        return np.arange(len(scores))
    kth_score = np.partition(scores, -k)[-k]
    return np.concatenate(
        [np.flatnonzero(scores > kth_score), np.flatnonzero(scores == kth_score)]
    )[:k]
