"""Tests for benchmark decontamination, checked against a brute-force n-gram search."""

import random

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from starcask.llm.decontamination import (
    ItemIndex,
    OverlapThresholds,
    find_overlaps,
    remove_overlaps,
)
from starcask.llm.queries import benchmark_overlaps
from starcask.llm.suffix_automaton import SuffixAutomaton
from tests.comparison import collect_sorted_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_matches_sql,
    assert_passed_through,
    generate_random_text,
    collect_by_doc_id,
    documents,
    make_text_table,
    plain_words,
    get_physical_plan,
    with_colliding_columns,
    write_corpus,
)
from tests.tables import make_df

ITEM_SCHEMA = "item_id long, text string"
RESULT_COLUMNS = "n_words", "n_hit", "longest_match", "item_ids", "spans"


def phrases_strategy(alphabet: str):
    return st.lists(st.text(alphabet, max_size=14).map(" ".join), max_size=5)


@settings(deadline=None, database=None, max_examples=300)
@given(st.lists(st.text("abc", max_size=10), max_size=4), st.text("abcd", max_size=20))
def test_automaton_tracks_longest_matching_suffix(items, text):
    automaton = SuffixAutomaton(item.encode() for item in items)
    expected = [
        max(
            size for size in range(end + 1) if text[end - size : end] in "|".join(items)
        )
        for end in range(1, len(text) + 1)
    ]
    assert [length for _, length in automaton.follow(text.encode())] == expected
    assert len(automaton.links) <= 1 + 2 * sum(map(len, items))


@settings(deadline=None, database=None, max_examples=400)
@given(
    phrases_strategy("abC"),
    phrases_strategy("Aabbcd"),
    st.integers(1, 5),
    st.sampled_from([1.0, 0.5]),
)
def test_spans_and_item_ids_match_brute_force(items, texts, length, coverage):
    thresholds = OverlapThresholds(length, coverage)
    item_ids = [str(i) for i in range(len(items))]
    index = ItemIndex(item_ids, pa.array(items, pa.string()), thresholds)
    for text, result in zip(
        texts, index.scan(pa.array(texts, pa.string())).to_pylist()
    ):
        words = plain_words(text)
        expected_positions = set()
        expected_ids = set()
        for item_id, item in zip(item_ids, map(plain_words, items)):
            width = thresholds.window(len(item))
            ngrams = [
                item[start : start + width] for start in range(len(item) - width + 1)
            ]
            for start in range(len(words)):
                if item and words[start : start + width] in ngrams:
                    expected_positions |= set(range(start, start + width))
                    expected_ids.add(item_id)
        positions = [
            pos
            for s in result["spans"]
            for pos in range(s["first_word"], s["end_word"])
        ]
        assert (positions, result["item_ids"]) == (
            sorted(expected_positions),
            sorted(expected_ids),
        )


def test_sharded_index_matches_single_index(spark):
    rng = random.Random(2)
    items_df = make_df(
        spark,
        ITEM_SCHEMA,
        [(n % 11, generate_random_text(rng, 3 + n, 4)) for n in range(12)],
    )
    docs_df = documents(
        spark,
        [*EDGE_CASE_TEXTS, *[generate_random_text(rng, 80, 4) for _ in range(20)] * 2],
    )
    expected = collect_by_doc_id(
        find_overlaps(docs_df, items_df, OverlapThresholds(4)), *RESULT_COLUMNS
    )
    assert sum(n_hit for _, n_hit, *_ in expected) > 500
    sharded_df = find_overlaps(
        with_colliding_columns(docs_df, *RESULT_COLUMNS),
        items_df,
        OverlapThresholds(4),
        max_index_bytes=110,
    )
    assert collect_by_doc_id(sharded_df, *RESULT_COLUMNS) == expected
    assert_passed_through(sharded_df)


def test_removes_overlaps_and_drops_heavily_contaminated_documents(spark):
    items_df = make_df(
        spark, ITEM_SCHEMA, [(None, "one two three"), (2, None), (3, "?")]
    )
    filler = "é word " * 100_000
    rows = [
        (1, filler + "One, two THREE! end"),
        (2, "one two three four"),
        (3, None),
        (4, ""),
    ]
    docs_df = make_df(spark, "doc_id long, text string", rows + [(None, "one two")] * 2)
    cleaned_df = remove_overlaps(with_colliding_columns(docs_df, "n_hit"), items_df)
    expected = [(None, "one two"), (None, "one two"), (1, filler + "! end"), *rows[2:]]
    assert collect_sorted_rows(cleaned_df.select("doc_id", "text")) == expected
    assert_passed_through(cleaned_df.filter("n_hit = 'theirs'"))
    strict_df = remove_overlaps(docs_df, items_df, max_share=0)
    assert collect_sorted_rows(strict_df.select("doc_id")) == [
        (None,),
        (None,),
        (3,),
        (4,),
    ]
    assert "Exchange" not in get_physical_plan(strict_df)
    assert remove_overlaps(docs_df, items_df.limit(0)).count() == 6
    assert remove_overlaps(docs_df.limit(0), items_df).collect() == []


def test_query_matches_reference_sql(spark, sample_dir, tmp_path):
    assert_matches_sql(spark, benchmark_overlaps, sample_dir)
    rng = random.Random(3)
    items = [
        *EDGE_CASE_TEXTS,
        *(generate_random_text(rng, size, 2) for size in (6, 9, 10, 11, 40)),
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *items,
        *(generate_random_text(rng, 200, 2) for _ in range(9)),
    ]
    corpus_dir = write_corpus(
        tmp_path,
        documents=make_text_table(texts),
        benchmark=make_text_table(items, "item_id"),
    )
    assert_matches_sql(spark, benchmark_overlaps, corpus_dir)
