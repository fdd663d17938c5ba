"""Test the corpus pipeline stage by stage and end to end."""

import random

import pyarrow as pa
import pytest

import corpus_pipeline
from starcask.llm.documents import read_table
from starcask.sources.folders import materialize
from tests.comparison import collect_sorted_rows
from tests.llm.corpus import (
    assert_passed_through,
    generate_random_text,
    make_text_table,
    with_colliding_columns,
    write_corpus,
)
from tests.tables import make_df

JUNK, FOOTED, NEAR_COPY, LEAK = 60, 61, 62, 63


@pytest.fixture(scope="module")
def planted(tmp_path_factory):
    """Write a corpus of 60 labelled texts (every third corrupted) plus one case per cleaning stage."""
    rng = random.Random(1)
    texts = [
        generate_random_text(rng, 100).replace(" ", " " if i % 3 else "!! ")
        for i in range(JUNK + 1)
    ]
    benchmark_item = generate_random_text(rng, 15)
    body = generate_random_text(rng, 100)
    texts[1] += "\nw1 w2 w3 w4 w5"
    texts += [
        body + "\nw1 w2 w3 w4 w5",
        texts[2] + " w9",
        f"{generate_random_text(rng, 90)} {benchmark_item}",
    ]
    labels = {
        "doc_id": range(JUNK),
        "quality": [int(doc_id % 3 > 0) for doc_id in range(JUNK)],
    }
    data_dir = write_corpus(
        tmp_path_factory.mktemp("planted"),
        documents=make_text_table(texts).append_column(
            "source", pa.array(["a", "b"] * 32)
        ),
        labels=pa.table(labels),
        benchmark=make_text_table([benchmark_item], "item_id"),
    )
    return data_dir, body


def test_each_stage_changes_only_its_target_documents(spark, planted):
    data_dir, body = planted
    docs = with_colliding_columns(
        read_table(spark, data_dir, "documents"), "score", "n_lines", "spans"
    )
    changed_ids = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        cleaned = materialize(stage(spark, docs, data_dir))
        assert cleaned.dtypes == docs.dtypes
        changed_ids.append(
            sorted(row.doc_id for row in set(docs.collect()) - set(cleaned.collect()))
        )
        docs = cleaned
    assert changed_ids == [list(range(0, JUNK + 1, 3)), [FOOTED], [NEAR_COPY], [LEAK]]
    assert docs.filter(docs.doc_id == FOOTED).first().text == body
    assert_passed_through(docs)

    mixed = corpus_pipeline.run(spark, data_dir)
    assert collect_sorted_rows(mixed.groupBy("source").count()) == [
        ("a", 14),
        ("b", 27),
    ]
    assert set(mixed.select("doc_id", "text").collect()) < set(
        docs["doc_id", "text"].collect()
    )


def test_removing_repeated_lines_updates_n_chars(spark):
    rows = [
        (1, "the same footer", 15),
        (2, "é😀\nthe same footer", 18),
        (3, None, None),
    ]
    docs = make_df(spark, "doc_id long, text string, n_chars long", rows)
    cleaned = corpus_pipeline.remove_repeated_lines(spark, docs, "")
    assert collect_sorted_rows(cleaned) == [rows[0], (2, "é😀", 2), rows[2]]
    assert cleaned.dtypes == docs.dtypes


@pytest.mark.parametrize(
    "rows",
    [[], [(None, None, None), (1, "", None), (2, "w1 w2", None), (2, "w1 w2", None)]],
)
def test_all_stages_handle_edge_case_rows_and_empty_tables(spark, tmp_path, rows):
    labels = make_df(spark, "doc_id long, quality int", []).toArrow()
    data_dir = write_corpus(
        tmp_path, labels=labels, benchmark=make_text_table([], "item_id")
    )
    docs = make_df(spark, "doc_id long, text string, source string", rows)
    counts = [
        len(stage(spark, docs, data_dir).collect())
        for _, stage in corpus_pipeline.STAGES
    ]
    assert counts == ([4, 4, 2, 4, 1] if rows else [0] * 5)
