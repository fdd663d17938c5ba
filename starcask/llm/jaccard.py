"""Exact self-join of documents on the Jaccard similarity of their word shingles.

Similar pairs (links) are found with signature trees. A single tree over the whole corpus would have
every bit set in its upper nodes and prune nothing, so Spark first applies lossless blocking:

1. Deduplicate identical shingle sets, using the smallest document id as the representative.
2. Prune sets with too many corpus-unique shingles to reach the similarity threshold.
3. Assign the remaining sets to blocks by their rarest shingles. Similar sets always share a block.
4. In large blocks, cluster the sets close to the block's pivot, the set whose id is the block key.
   They are linked through the pivot or, by the triangle inequality, directly to each other, so
   they need no pairwise comparison.
5. Partition large blocks into tiles and build one tree per remaining candidate tile pair.

Trees return a spanning forest and a link count per set, so pairs are never materialized as rows.
Shingles are compared by their 64-bit hashes.
"""

from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starcask.llm.documents import join_decisions, deduplicate_by_id, map_text_chunks
from starcask.llm.signature_tree import Nodes, build_shared_bitmaps, find_similar_pairs
from starcask.llm.words import (
    WHITESPACE,
    Words,
    distinct_per_text,
    hash_values,
    ngram_hashes,
    to_struct_array,
)
from starcask.operators.graph import connected_components
from starcask.operators.joins import (
    MAX_NARROW_BROADCAST_ROWS,
    broadcast_if_small,
    join_groups,
)
from starcask.sources.folders import materialize

# Target limits per tile: total shingles, and sets times shingles, which bounds the bitmap size.
TILE_SHINGLES = 1 << 19
MAX_TILE_BITS = 1 << 28

# Ratio of shingles sampled for uniqueness to the maximum unique shingles a linked set can have.
_PROBE_MARGIN = 1.5


@dataclass(frozen=True)
class SimilarityConfig:
    """Shingle size (``words``) and the Jaccard threshold (``percent``) for linking two texts.

    Words are split on ASCII whitespace, with A-Z lowercased. A text shorter than the shingle size
    produces a single shingle.
    """

    words: int = 5
    percent: int = 80

    def __post_init__(self):
        if self.words < 1 or not 0 < self.percent <= 100:
            raise ValueError("a likeness needs at least one word and 1 to 100 percent")

    def shingles(self, texts: pa.Array, share: float = 1.0) -> pa.ListArray:
        """Return each text's sorted, distinct shingle hashes.

        Only hashes in the lowest ``share`` of the hash range are included.
        """
        words = Words(texts, WHITESPACE)
        distinct, codes = words.distinct()
        remaining = words.remaining()
        hashes = ngram_hashes(hash_values(distinct)[codes], remaining, self.words)
        is_full = remaining >= np.repeat(
            np.minimum(words.counts, self.words), words.counts
        )
        idx = np.flatnonzero(
            is_full & (hashes <= np.uint64(int(min(share, 1) * 2**64) - 1))
        )
        return distinct_per_text(
            hashes[idx].view(np.int64), np.searchsorted(idx, words.bounds)
        )

    def identities(self, texts: pa.Array) -> pa.StructArray:
        """Return the size and 128-bit fingerprint of each text's shingle set."""
        sets = self.shingles(texts)
        values = sets.values.to_numpy()
        offsets = sets.offsets.to_pylist()
        digests = [
            xxhash.xxh3_128_digest(values[start:stop])
            for start, stop in pairwise(offsets)
        ]
        return to_struct_array(
            n_shingles=np.diff(offsets), fingerprint=pa.array(digests, pa.binary())
        )


def find_similarity_groups(
    docs: DataFrame,
    config: SimilarityConfig = SimilarityConfig(),
    count_links: bool = True,
) -> DataFrame:
    """Group documents into the connected components of their similarity graph.

    Texts that are null or have no words match nothing. Rows with a null id are dropped, and
    duplicate ids are resolved by keeping the row whose text sorts first.

    Args:
        count_links: Whether to include ``n_links``. Disabling it doubles the cluster radius.

    Returns:
        One row per document with ``doc_id``, ``n_shingles``, ``component_id`` (the smallest id in
        its component, possibly its own) and ``n_links``, the number of directly linked documents.
    """
    docs = deduplicate_by_id(docs.select("doc_id", "text"))
    set_info = map_text_chunks(config.identities, "n_shingles long, fingerprint binary")
    hashed = materialize(
        docs.select("doc_id", set_info.alias("set")).select("doc_id", "set.*")
    )
    distinct_sets = materialize(
        hashed.filter("n_shingles > 0")
        .groupBy("fingerprint", "n_shingles")
        .agg(F.min("doc_id").alias("doc_id"), F.count("*").alias("copies"))
    )
    sets = materialize(
        join_decisions(docs, _find_candidate_sets(docs, distinct_sets, config))
        .withColumn("shingles", map_text_chunks(config.shingles, "array<long>"))
        .drop("text")
    )
    members = materialize(_assign_blocks(sets, config.percent))
    cluster_threshold_pct = (
        (100 + config.percent) / 2 if count_links else config.percent
    )
    clusters = materialize(_assign_clusters(sets, members, cluster_threshold_pct))
    forest = materialize(
        _tile_pairs(sets, members.join(clusters.drop("copies"), "doc_id", "left"))
        .groupBy("block", "low_tile", "high_tile")
        .applyInArrow(
            lambda group: _link_sets(group, config.percent),
            "doc_id long, root long, links long",
        )
        .union(_count_cluster_links(clusters))
    )
    link_counts = forest.groupBy("doc_id").agg(F.sum("links").alias("links"))
    components = (
        distinct_sets.join(link_counts, "doc_id", "left")
        .join(
            connected_components(forest.drop("links")).toDF("doc_id", "root"),
            "doc_id",
            "left",
        )
        .select(
            "fingerprint",
            F.coalesce("root", "doc_id").alias("root"),
            (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("links"),
        )
    )
    return join_groups(hashed, components, ["fingerprint"]).select(
        "doc_id",
        "n_shingles",
        F.coalesce("root", "doc_id").alias("component_id"),
        *[F.coalesce("links", F.lit(0)).alias("n_links")] if count_links else [],
    )


def drop_near_duplicates(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep the row with the smallest id in each group from `find_similarity_groups`."""
    groups = find_similarity_groups(docs, config, count_links=False)
    duplicate_ids = groups.filter("doc_id != component_id").select("doc_id")
    return join_decisions(deduplicate_by_id(docs), duplicate_ids, "anti")


def _find_candidate_sets(
    docs: DataFrame, distinct_sets: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Prune sets known to have too many corpus-unique shingles to reach the threshold.

    Only part of the hash range is sampled, but across all documents. A shingle that is unique in
    the sample is unique in the corpus, so a wider range would only prune more sets early.
    """
    share = _PROBE_MARGIN * (101 - config.percent) / 100
    sampled_shingles = map_text_chunks(
        partial(config.shingles, share=share), "array<long>"
    )
    unique_counts = (
        docs.select("doc_id", F.explode(sampled_shingles).alias("shingle"))
        .groupBy("shingle")
        .agg(F.min("doc_id").alias("doc_id"), F.count("*").alias("holders"))
        .filter("holders = 1")
        .groupBy("doc_id")
        .agg(F.count("*").alias("own"))
    )
    return (
        distinct_sets.join(unique_counts, "doc_id", "left")
        .filter(
            f"100 * (n_shingles - coalesce(own, 0)) >= {config.percent} * n_shingles"
        )
        .select("doc_id", "n_shingles", "copies")
    )


def _assign_blocks(sets: DataFrame, threshold_pct: int) -> DataFrame:
    """Return one row per set and ``block``, with the set's lower block ids in ``earlier``.

    This is prefix filtering: at least ``threshold_pct`` percent of each of two similar sets is as
    frequent as, or more frequent than, their rarest shared shingle. Only shingles that meet this
    condition are used, which excludes boilerplate. A shingle's block key is the smallest id of a
    set containing it, so the many shingles of one passage map to a single block.
    """
    postings = sets.select(
        "doc_id", "n_shingles", F.explode("shingles").alias("shingle")
    )
    shared_shingles = (
        postings.groupBy("shingle")
        .agg(F.count("*").alias("holders"), F.min("doc_id").alias("block"))
        .filter("holders > 1")
    )
    frequency_window = Window.partitionBy("doc_id").orderBy(
        F.desc("holders"), F.desc("block")
    )
    return (
        join_groups(postings, shared_shingles, ["shingle"], "inner")
        .groupBy("doc_id", "n_shingles", "holders", "block")
        .count()
        .withColumn("reach", F.sum("count").over(frequency_window))
        .filter(f"100 * reach >= {threshold_pct} * n_shingles")
        .groupBy("doc_id", "n_shingles")
        .agg(F.collect_set("block").alias("blocks"))
        .withColumn("block", F.explode("blocks"))
        .withColumn(
            "earlier", F.filter("blocks", lambda block_id: block_id < F.col("block"))
        )
        .drop("blocks")
    )


def _count_tiles(condition: Column) -> Column:
    """Build an aggregate for the number of tiles needed by a block's sets that match a filter."""
    num_shingles = F.sum(F.when(condition, F.col("n_shingles")).otherwise(0)).cast(
        "double"
    )
    num_bits = F.count_if(condition) * num_shingles
    return F.ceil(
        F.greatest(num_shingles / TILE_SHINGLES, F.sqrt(num_bits / MAX_TILE_BITS))
    )


def _assign_clusters(sets: DataFrame, members: DataFrame, min_pct: float) -> DataFrame:
    """Cluster sets that are at least ``min_pct`` percent similar to their largest block's pivot.

    The pivot's id becomes the ``cluster`` id. Blocks that fit in one tile are skipped because the
    check is not worth its cost.
    """
    sizes = members.groupBy("block").agg(_count_tiles(F.lit(True)).alias("tiles"))
    large = broadcast_if_small(
        materialize(sizes.filter("tiles > 1")), MAX_NARROW_BROADCAST_ROWS
    )
    largest = F.max_by("block", F.struct("tiles", -F.col("block"))).alias("cluster")
    candidates = join_decisions(
        sets, members.join(large, "block").groupBy("doc_id").agg(largest)
    )
    pivots = sets.selectExpr("doc_id AS cluster", "shingles AS centre")
    pivots = pivots.join(large, F.col("cluster") == F.col("block"), "semi")
    overlap = F.size(F.array_intersect("shingles", "centre")).cast("long")
    return (
        join_groups(candidates, pivots, ["cluster"], "inner")
        .filter(
            (100 + min_pct) * overlap
            >= min_pct * (F.col("n_shingles") + F.size("centre"))
        )
        .select("doc_id", "copies", "cluster")
    )


def _count_cluster_links(clusters: DataFrame) -> DataFrame:
    totals = clusters.groupBy("cluster").agg(F.sum("copies").alias("documents"))
    with_totals = join_groups(clusters, totals, ["cluster"])
    return with_totals.selectExpr(
        "doc_id", "cluster AS root", "documents - copies AS links"
    )


def _tile_pairs(sets: DataFrame, members: DataFrame) -> DataFrame:
    """Replicate each set once for every tile pair it belongs to.

    A block's most common cluster gets dedicated tiles with negative ids, which are only paired with
    tiles outside that cluster.
    """
    mode = F.mode("cluster", deterministic=True).alias("main")
    block_stats = (
        members.groupBy("block")
        .agg(mode, F.count("*").alias("sets"))
        .filter("sets > 1")
    )
    members = materialize(
        join_groups(members, block_stats, ["block"], "inner")
        .withColumn("inside", F.expr("(cluster = main) IS TRUE"))
        .select(*members.columns, "inside")
    )
    in_main = F.col("inside")
    salt = F.xxhash64("doc_id")
    tile_counts = members.groupBy("block").agg(
        _count_tiles(in_main).alias("inner"), _count_tiles(~in_main).alias("outer")
    )
    inner, outer = F.col("inner"), F.col("outer")
    assignments = join_groups(
        members, tile_counts.filter(outer > 0), ["block"], "inner"
    ).select(
        "doc_id",
        "block",
        "earlier",
        "cluster",
        F.when(in_main, F.pmod(salt, inner) - inner)
        .otherwise(F.pmod(salt, outer))
        .alias("tile"),
        F.when(in_main, 0).otherwise(-inner).alias("first_partner"),
        (outer - 1).alias("last_partner"),
    )
    return (
        sets.join(assignments, "doc_id")
        .withColumn("partner", F.explode(F.sequence("first_partner", "last_partner")))
        .withColumn("low_tile", F.least("tile", "partner"))
        .withColumn("high_tile", F.greatest("tile", "partner"))
        .withColumn("cluster", F.array_compact(F.array("cluster")))
        .drop("partner", "first_partner", "last_partner")
    )


def _link_sets(members: pa.Table, threshold_pct: int) -> pa.Table:
    """Return the local component ``root`` and ``links`` count of each linked set in a tile pair.

    Each pair is counted once: in its cluster, or else in one tile pair of its first shared block.
    """
    # Similar sets usually share their minimum hash, so sorting by it puts them in the same subtree.
    members = members.take(pc.sort_indices(pc.list_element(members["shingles"], 0)))
    ids, sizes, copies, tile, low_tile, high_tile = (
        members[name].to_numpy().astype(np.int64)
        for name in ("doc_id", "n_shingles", "copies", "tile", "low_tile", "high_tile")
    )
    side_mask = ((tile != low_tile) + 2 * (tile != high_tile)).astype(np.uint64)
    shingle_bitmaps, *exclusion_masks = (
        build_shared_bitmaps(members[name].combine_chunks())
        for name in ("shingles", "earlier", "cluster")
    )
    leaves = Nodes(
        shingle_bitmaps, sizes, sizes, np.column_stack([*exclusion_masks, side_mask])
    )
    roots = np.arange(len(ids))
    links = np.zeros(len(ids), np.int64)
    for left, right in find_similar_pairs(leaves, threshold_pct):
        np.add.at(links, left, copies[right])
        np.add.at(links, right, copies[left])
        roots = _union_components(roots, left, right)
    min_ids = ids.copy()
    np.minimum.at(min_ids, roots, ids)
    linked = links > 0
    return pa.table(
        {"doc_id": ids[linked], "root": min_ids[roots][linked], "links": links[linked]}
    )


def _union_components(
    roots: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Merge the components of the given pairs (union-find) and return each set's root."""
    while (roots[left] != roots[right]).any():
        pair_roots = roots[left], roots[right]
        np.minimum.at(roots, np.maximum(*pair_roots), np.minimum(*pair_roots))
        while (roots[roots] != roots).any():
            roots = roots[roots]
    return roots
