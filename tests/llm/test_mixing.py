"""Test source mixing against hand-calculated targets and a reference Pareto ranking."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from starcask.llm.documents import read_table
from starcask.llm.mixing import MixConfig, mix_sources, plan_mix, assign_cyclic_weights
from starcask.llm.queries import source_mix
from tests.comparison import collect_sorted_rows
from tests.llm.corpus import (
    assert_passed_through,
    collect_by_doc_id,
    get_physical_plan,
    with_colliding_columns,
)
from tests.tables import make_df

DOCUMENT_SCHEMA = "doc_id long, source string, text string"


def make_sized_documents(spark, *sources):
    rows = [(source, "w " * size) for source, sizes in sources for size in sizes]
    return make_df(
        spark, DOCUMENT_SCHEMA, [(doc_id, *row) for doc_id, row in enumerate(rows)]
    )


def test_redistributes_excess_budget_from_capped_sources(spark):
    docs = make_sized_documents(
        spark, ("a", [5, 5]), ("B", [10] * 70), (None, [10] * 14), ("é", [10] * 15)
    )
    assert collect_sorted_rows(assign_cyclic_weights(docs)) == [
        (None, 1),
        ("B", 1),
        ("a", 2),
        ("é", 3),
    ]
    plan = plan_mix(docs, assign_cyclic_weights(docs))
    # Of 1000 words, 'a' is capped at 30. That raises 'é' to 582, capped at 450, leaving the others 260 each.
    totals = plan.groupBy("source", "source_size", "target").agg(
        F.sum("taken"), F.max("copies")
    )
    assert collect_sorted_rows(totals) == [
        (None, 140, 260.0, 260, 2),
        ("B", 700, 260.0, 260, 1),
        ("a", 10, 30.0, 30, 3),
        ("é", 150, 450.0, 450, 3),
    ]


def test_sample_matches_top_of_pareto_ranking(spark):
    sizes = np.array(random.Random(1).choices(range(1, 40), k=3_000))
    docs = make_sized_documents(spark, ("hot", sizes.tolist())).repartition(5)
    config = MixConfig(share=1.3, preference=F.col("doc_id") % 2, tolerance=1.0, seed=9)
    copies = np.array(
        collect_by_doc_id(plan_mix(docs, assign_cyclic_weights(docs), config), "copies")
    )

    hashes = collect_by_doc_id(
        docs.withColumn("hash", F.xxhash64("doc_id", F.lit(9))), "hash"
    )
    uniform = np.array(hashes).view(np.uint64) / 2**64
    preference = np.arange(3_000) % 2
    inclusion_probs = 0.3 + 0.3 * 0.7 * (
        preference - np.average(preference, weights=sizes)
    )
    ranking = np.argsort(
        uniform / (1 - uniform) / (inclusion_probs / (1 - inclusion_probs))
    )
    assert set(copies) == {1, 2}
    assert set(np.flatnonzero(copies == 2)) == set(
        ranking[: round(inclusion_probs.sum())]
    )
    for parity in (0, 1):
        assert copies[parity::2].mean() - 1 == pytest.approx(
            inclusion_probs[parity], abs=0.03
        )


def test_mix_is_within_tolerance_and_deterministic(
    spark, data_root, settings, monkeypatch
):
    data_dir = str(data_root / "sf0.01")
    plan = source_mix(spark, data_dir)
    assert "Python" not in get_physical_plan(plan) and "Arrow" not in get_physical_plan(
        plan
    )
    docs = read_table(spark, data_dir, "documents")
    by_source = plan.join(docs, "doc_id").groupBy("source", "target")
    for _, target, sampled_size, max_doc_size in by_source.agg(
        F.sum("taken"), F.max("size")
    ).collect():
        assert abs(sampled_size - target) <= 0.01 * target + max_doc_size / 2
    first_run = collect_sorted_rows(plan)
    assert all(
        sampled_size == size * copies <= 3 * size
        for _, size, _, _, sampled_size, copies in first_run
    )
    settings({"spark.sql.shuffle.partitions": "3"})
    monkeypatch.setattr("starcask.operators.joins.is_small", lambda *_: False)
    assert collect_sorted_rows(source_mix(spark, data_dir)) == first_run


def test_short_documents_compensate_for_long_document_at_cutoff(spark):
    docs = make_sized_documents(
        spark, *[(f"s{i}", [1_000] + [10] * 200) for i in range(12)]
    )
    plan = plan_mix(docs, assign_cyclic_weights(docs, [1]), MixConfig(share=0.5))
    for _, sampled_size in plan.groupBy("source").sum("taken").collect():
        assert abs(sampled_size - 1_500) <= 0.01 * 1_500 + 10 / 2
    assert set(collect_by_doc_id(plan.filter("size = 1000"), "copies")) == {0, 1}


@pytest.mark.parametrize("few_sources", [True, False])
def test_mix_matches_plan_with_broadcast_or_salted_join(
    spark, settings, monkeypatch, few_sources
):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    max_broadcast_rows = 20 if few_sources else 0
    monkeypatch.setattr(
        "starcask.operators.joins.is_small",
        lambda df, _: df.count() <= max_broadcast_rows,
    )
    monkeypatch.setattr("starcask.operators.skew.HEAVY_ROWS", 500)
    rng = random.Random(2)
    skewed_sources = [
        (f"s{i}", [1_000, *rng.choices(range(20), k=100)]) for i in range(12)
    ]
    docs = make_sized_documents(
        spark, *skewed_sources, (None, rng.choices(range(9), k=2_000)), ("silent", [0])
    )
    weights = assign_cyclic_weights(docs)
    config = MixConfig(share=0.8)
    mixed = mix_sources(docs, weights, config)
    assert ("Exchange hashpartitioning" in get_physical_plan(mixed)) != few_sources
    assert ("_salt" in get_physical_plan(mixed)) != few_sources
    planned = (
        plan_mix(docs, weights, config).filter("copies > 0").select("doc_id", "copies")
    )
    assert collect_sorted_rows(mixed.groupBy("doc_id").count()) == collect_sorted_rows(
        planned
    )


def test_handles_edge_case_rows_and_weights(spark):
    long_text = "w " * 300_000
    rows = [
        (1, "a", long_text),
        (1, "a", long_text),
        (2, "a", None),
        (3, "a", " \n"),
        (4, "b", ""),
    ]
    rows += [(None, "a", "x"), (5, "unlisted", long_text), (6, "negative", long_text)]
    docs = with_colliding_columns(
        make_df(spark, DOCUMENT_SCHEMA, rows), "copies", "weight", "preference", "copy"
    )
    weights = [
        ("a", 0.5),
        ("a", 0.5),
        ("a", None),
        ("b", 1.0),
        ("negative", -1.0),
        ("other", 1.0),
    ]
    mixed = mix_sources(docs, make_df(spark, "source string, weight double", weights))
    actual = collect_sorted_rows(mixed.select("doc_id", "copy", "copies"))
    assert actual == [(1, copy, "theirs") for copy in (1, 2, 3)]
    assert_passed_through(mixed)
    assert (
        mix_sources(docs.limit(0), assign_cyclic_weights(docs.limit(0))).collect() == []
    )
