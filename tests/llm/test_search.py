"""Test top-k search against brute-force pairwise scoring."""

import math
import random

import pyarrow as pa

from starcask.llm import search
from starcask.llm.queries import nearest_vectors
from tests.comparison import collect_sorted_rows
from tests.llm.corpus import assert_matches_sql, with_colliding_columns, write_corpus
from tests.tables import make_df

SPARSE_VECTOR_SCHEMA = "id long, terms array<long>, weights array<long>"


def test_sharded_block_search_matches_brute_force_ranking(spark, monkeypatch):
    monkeypatch.setattr(search, "SHARD_POSTINGS", 150)
    monkeypatch.setattr(search, "BLOCK_POSTINGS", 40)
    rng = random.Random(1)
    vectors = {
        key: {term: rng.randint(-2, 2) for term in rng.sample(range(9), key % 5)}
        for key in range(-20, 280)
    }
    corpus = make_df(
        spark,
        SPARSE_VECTOR_SCHEMA,
        [(key, list(v), list(v.values())) for key, v in vectors.items()],
    )
    expected = []
    for query_id in range(-14, 280, 7):
        scores = {
            key: sum(
                weight * vector.get(term, 0)
                for term, weight in vectors[query_id].items()
            )
            for key, vector in vectors.items()
            if key != query_id
        }
        top_ids = sorted(scores, key=lambda key: (-scores[key], key))[:10]
        expected += [
            (query_id, rank, key, scores[key]) for rank, key in enumerate(top_ids, 1)
        ]
    assert (
        collect_sorted_rows(
            search.find_top_matches(corpus.filter("id % 7 = 0"), corpus)
        )
        == expected
    )


def test_handles_edge_case_rows_and_score_overflow(spark):
    rows = [
        (1, [0, 1], [2**62, 2**62]),
        (2, [0, 1], [3, -3]),
        (3, [0], [4]),
        (3, [0], [4]),
    ]
    rows += [
        (None, [0], [1]),
        (4, None, None),
        (5, [0], [None]),
        (6, [0, 1], [1]),
        (7, [], []),
    ]
    corpus = with_colliding_columns(
        make_df(spark, SPARSE_VECTOR_SCHEMA, rows), "shard", "score", "is_query"
    )
    assert collect_sorted_rows(
        search.find_top_matches(corpus.filter("id = 1"), corpus)
    ) == [
        (1, 1, 3, 2**63 - 1),
        (1, 2, 3, 2**63 - 1),
        (1, 3, 2, 0),
        (1, 4, 7, 0),
    ]
    assert search.find_top_matches(corpus, corpus.limit(0)).collect() == []
    assert search.find_top_matches(corpus.limit(0), corpus).collect() == []


def test_nearest_vectors_matches_reference_sql(spark, sample_dir, tmp_path):
    assert_matches_sql(spark, nearest_vectors, sample_dir)
    vectors = [
        [0.5, -0.0001],
        None,
        [math.nan, 1],
        [1, math.inf],
        [None, 1],
        [],
        [0.3],
        [0, 0, 2],
    ]
    embeddings = pa.table(
        {
            "vec_id": range(0, 800, 50),
            "embedding": pa.array(vectors * 2, pa.list_(pa.float32())),
        }
    )
    assert_matches_sql(
        spark, nearest_vectors, write_corpus(tmp_path, embeddings=embeddings)
    )
