"""Tests for the Jaccard similarity join, checked against brute-force pairwise comparison."""

import itertools
import random
import re

import numpy as np
import pyarrow as pa
import pytest

from starcask.llm import jaccard, signature_tree
from starcask.llm.jaccard import (
    SimilarityConfig,
    drop_near_duplicates,
    find_similarity_groups,
)
from starcask.llm.queries import similar_document_groups
from starcask.llm.signature_tree import Nodes, build_shared_bitmaps, find_similar_pairs
from tests.comparison import collect_sorted_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_matches_sql,
    assert_passed_through,
    generate_random_text,
    collect_by_doc_id,
    documents,
    ascii_lower,
    with_colliding_columns,
)
from tests.tables import make_df


def brute_force_pairs(sets, percent):
    return [
        (i, j)
        for (i, a), (j, b) in itertools.combinations(enumerate(sets), 2)
        if a and 100 * len(a & b) >= percent * len(a | b)
    ]


def brute_force_groups(texts, config):
    def extract_shingles(text):
        words = re.findall(r"[^\x20\x09-\x0D]+", ascii_lower(text))
        starts = range(max(len(words) - config.words + 1, bool(words)))
        return {tuple(words[start : start + config.words]) for start in starts}

    sets = [extract_shingles(text) for text in texts]
    roots, link_counts = list(range(len(sets))), [0] * len(sets)
    for pair in brute_force_pairs(sets, config.percent):
        low, high = sorted(roots[doc_id] for doc_id in pair)
        roots = [low if root == high else root for root in roots]
        for doc_id in pair:
            link_counts[doc_id] += 1
    return list(zip(range(len(sets)), map(len, sets), roots, link_counts))


def make_near_duplicate_texts() -> list:
    """Generate edge cases and clusters of repeatedly edited texts, some with a shared header."""
    rng = random.Random(4)
    header = generate_random_text(rng, 60)
    texts = [generate_random_text(rng, size) for size in (2, 5, 9, 30, 60, 120, 200)]
    texts += [
        f"{header} {generate_random_text(rng, rng.randrange(12))}" for _ in range(30)
    ]
    for _ in range(260):
        words = rng.choice(texts[-25:] + texts[:7]).split()
        pos = rng.randrange(len(words) + 1)
        words[pos : pos + rng.randrange(2)] = generate_random_text(
            rng, rng.randrange(2)
        ).split()
        texts.append(rng.choice([" ", "\n\t"]).join(words))
    texts += [*EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS, "X", "é", texts[5].upper()]
    rng.shuffle(texts)
    return texts


def make_leaf_nodes(sets):
    sizes = np.array([len(members) for members in sets])
    bitmaps = build_shared_bitmaps(pa.array([sorted(members) for members in sets]))
    return Nodes(bitmaps, sizes, sizes, np.zeros((len(sets), 1), np.uint64))


@pytest.mark.parametrize("percent", [1, 50, 85, 100])
def test_signature_tree_pairs_match_brute_force(percent, monkeypatch):
    monkeypatch.setattr(signature_tree, "_BATCH_WORDS", 64)
    rng = random.Random(percent)
    sizes = rng.choices(range(1, 99), k=150)
    sets = [set(rng.sample(range(size + 2), size)) for size in sizes]
    pairs = [
        pair
        for batch in find_similar_pairs(make_leaf_nodes(sets), percent)
        for pair in zip(*batch)
    ]
    assert sorted(pairs) == brute_force_pairs(sets, percent)


def test_signature_tree_prunes_unrelated_clusters(monkeypatch):
    comparison_counts = []
    original_promising = Nodes.promising

    def promising_spy(nodes, left, right, percent):
        comparison_counts.append(len(left))
        return original_promising(nodes, left, right, percent)

    monkeypatch.setattr(Nodes, "promising", promising_spy)
    sets = [set(range(i // 2 * 20, i // 2 * 20 + 20)) for i in range(1_000)]
    assert (
        sum(len(left) for left, _ in find_similar_pairs(make_leaf_nodes(sets), 80))
        == 500
    )
    assert sum(comparison_counts) < 5_000


@pytest.mark.parametrize(
    ("likeness", "tile"),
    [
        (SimilarityConfig(4, 85), 1 << 19),
        (SimilarityConfig(), 400),
        (SimilarityConfig(2, 50), 900),
    ],
)
def test_groups_and_link_counts_match_brute_force(spark, monkeypatch, likeness, tile):
    monkeypatch.setattr(jaccard, "TILE_SHINGLES", tile)
    texts = make_near_duplicate_texts()
    groups_df = find_similarity_groups(documents(spark, texts), likeness)
    assert collect_sorted_rows(groups_df) == brute_force_groups(texts, likeness)


@pytest.mark.parametrize(("count_links", "own_words"), [(True, 2), (False, 9)])
def test_large_near_duplicate_cluster_avoids_pairwise_comparison(
    spark, monkeypatch, count_links, own_words
):
    monkeypatch.setattr(jaccard, "TILE_SHINGLES", 1_000)
    rng = random.Random(5)
    row_counts = []
    original_tile_pairs = jaccard._tile_pairs
    base_text = generate_random_text(rng, 100)
    texts = [
        f"{base_text} {generate_random_text(rng, size)}"
        for size in [own_words] * 300 + [14, 20, 23, 40]
    ]
    texts += texts[-6:]

    def tile_pairs_spy(*args):
        tiled_df = original_tile_pairs(*args)
        row_counts.append(tiled_df.count())
        return tiled_df

    monkeypatch.setattr(jaccard, "_tile_pairs", tile_pairs_spy)
    groups_df = find_similarity_groups(documents(spark, texts), count_links=count_links)
    assert collect_sorted_rows(groups_df) == [
        row[: len(groups_df.columns)]
        for row in brute_force_groups(texts, SimilarityConfig())
    ]
    assert sum(row_counts) < 2 * len(texts)


def test_threshold_is_exact_and_long_texts_are_not_truncated(spark, monkeypatch):
    monkeypatch.setattr("starcask.operators.joins.is_small", lambda *_: False)

    def make_text(prefix, num_words):
        return " ".join(f"{prefix}{i}" for i in range(num_words))

    texts = [
        make_text("a", 20),
        make_text("a", 17),
        make_text("b", 20),
        make_text("b", 16),
    ]
    texts += [
        make_text("c", 200_000),
        make_text("c", 170_000),
        make_text("d", 200_000),
        make_text("d", 169_999),
    ]
    groups_df = find_similarity_groups(documents(spark, texts), SimilarityConfig(1, 85))
    assert collect_by_doc_id(groups_df, "component_id") == [0, 0, 2, 3, 4, 4, 6, 7]


def test_keeps_one_row_per_similarity_group(spark):
    rows = [
        (5, "a b"),
        (3, "A  b"),
        (3, "A  b"),
        (None, "c"),
        (7, None),
        (8, None),
        (9, "z"),
    ]
    docs_df = with_colliding_columns(
        make_df(spark, "doc_id long, text string", [*rows, (9, "y")]), "component_id"
    )
    deduped_df = drop_near_duplicates(docs_df)
    assert collect_sorted_rows(deduped_df.select("doc_id", "text")) == [
        (3, "A  b"),
        (7, None),
        (8, None),
        (9, "y"),
    ]
    assert deduped_df.columns == docs_df.columns
    assert_passed_through(deduped_df)
    assert drop_near_duplicates(docs_df.limit(0)).collect() == []


def test_query_matches_reference_sql(spark, sample_dir):
    assert_matches_sql(spark, similar_document_groups, sample_dir)
