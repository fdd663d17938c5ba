"""Tests for line deduplication, checked against hand-written cases and reference SQL."""

import random
from itertools import pairwise

from starcask.llm import lines
from starcask.llm.queries import repeated_lines
from tests.comparison import collect_sorted_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_matches_sql,
    assert_passed_through,
    collect_by_doc_id,
    documents,
    make_text_table,
    get_physical_plan,
    with_colliding_columns,
    write_corpus,
)
from tests.tables import make_df


def test_keeps_duplicate_line_only_in_first_document(spark):
    cases = [
        ((1, "ten points\nshort one\nten points"), "ten points\nshort one\nten points"),
        ((2, "\x0b TEN Points\r\nshort one\n"), "short one\n"),
        ((3, "ten points"), ""),
        ((3, "ten points"), ""),
        ((3, "Élan and vigour\nten points"), "Élan and vigour"),
        ((4, "élan and vigour\nÉLAN AND VIGOUR"), "élan and vigour"),
        ((5, None), None),
        ((None, "ten points\nwithout any id"), "without any id"),
    ]
    docs_df = make_df(
        spark,
        "doc_id long, text string, wanted string",
        [(*doc, expected) for doc, expected in cases],
    )
    deduped_df = lines.deduplicate_lines(
        with_colliding_columns(docs_df, "n_lines", "n_dropped")
    )
    assert [row.text == row.wanted for row in deduped_df.collect()] == [True] * len(
        cases
    )
    assert collect_sorted_rows(
        deduped_df.selectExpr("sum(n_lines)", "sum(n_dropped)")
    ) == [(15, 6)]
    assert_passed_through(deduped_df)
    assert lines.deduplicate_lines(docs_df.limit(0)).collect() == []


def test_bitmap_contains_only_blocks_with_dropped_lines(spark):
    doc_lines = [f"line number {i}" for i in range(100_000)]
    docs_df = documents(
        spark,
        [
            "\n".join([doc_lines[63], doc_lines[64], doc_lines[99_999]]),
            "\n".join(doc_lines),
        ],
    )
    bitmaps_df = lines.compute_keep_bitmaps(docs_df)
    assert collect_by_doc_id(bitmaps_df, "n_dropped", "keep") == [
        (3, {0: 2**63 - 1, 1: ~1, 1_562: ~(1 << 31)})
    ]
    assert collect_by_doc_id(lines.apply_bitmaps(docs_df, bitmaps_df), "text")[
        1
    ] == "\n".join(doc_lines[:63] + doc_lines[65:-1])
    plan = get_physical_plan(lines.apply_bitmaps(docs_df, bitmaps_df))
    assert (
        "rangepartitioning(hash_high" in plan
        and "hashpartitioning(hash_high" not in plan
    )
    assert "Python" not in plan and "Arrow" not in plan


def test_most_hot_key_lines_are_filtered_before_sort(spark):
    docs_df = spark.range(0, 30_000, 1, 4).selectExpr(
        "id AS doc_id", "'the same footer' AS text"
    )
    annotated_df = lines._with_sampled_first_occurrence(lines._hash_lines(docs_df, 10))
    assert annotated_df.filter("(doc_id > witness) IS NOT TRUE").count() < 500
    assert collect_sorted_rows(
        lines.deduplicate_lines(docs_df).filter("text != ''").select("doc_id")
    ) == [(0,)]


def test_null_doc_ids_do_not_inflate_sort_input(spark):
    docs_df = spark.range(0, 30_000, 1, 4).selectExpr(
        "IF(id % 3 = 0, NULL, id) AS doc_id", "'the same footer' AS text"
    )
    annotated_df = lines._with_sampled_first_occurrence(lines._hash_lines(docs_df, 10))
    assert annotated_df.filter(~lines._is_after_sampled_occurrence()).count() < 500
    assert collect_sorted_rows(
        lines.deduplicate_lines(docs_df).filter("text != ''").select("doc_id")
    ) == [(1,)]


def test_bitmaps_are_partially_aggregated_before_shuffle(spark):
    plan_nodes = get_physical_plan(
        lines.compute_keep_bitmaps(documents(spark, ["the same footer"] * 2))
    ).splitlines()
    shuffle_inputs = [
        child
        for node, child in pairwise(plan_nodes)
        if "hashpartitioning(doc_id" in node
    ]
    assert shuffle_inputs and all("partial_" in node for node in shuffle_inputs)


def test_query_matches_reference_sql(spark, sample_dir, tmp_path):
    assert_matches_sql(spark, repeated_lines, sample_dir)
    rng = random.Random(1)
    line_pool = [
        f"{prefix}line {n:{n % 7}}"
        for n in range(400)
        for prefix in ("", " ", "É", "😀", "X")
    ]
    texts = [
        "\n".join(rng.choices(line_pool + line_pool[:40] * 30, k=size))
        for size in range(0, 200, 4)
    ]
    corpus_dir = write_corpus(
        tmp_path, documents=make_text_table([*EDGE_CASE_TEXTS, *texts, *texts[:9]])
    )
    assert_matches_sql(spark, repeated_lines, corpus_dir)
