"""Test vectorized tokenization against a regex reference, along with related text helpers."""

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from starcask.llm.documents import chunk_slices, deduplicate_by_id, replace_spans
from starcask.llm.words import NON_ALPHANUMERIC, Words, to_word_shapes
from tests.comparison import collect_sorted_rows
from tests.llm.corpus import ascii_lower, plain_words
from tests.tables import make_df


@settings(deadline=None, database=None)
@given(st.lists(st.text("aZ9 \n.é😀É\x00", max_size=12), max_size=6))
def test_words_and_offsets_match_regex_tokenizer(texts):
    words = Words(pa.array(texts, pa.string()), NON_ALPHANUMERIC)
    expected = [plain_words(text) for text in texts]
    assert [word.decode() for word in words.values.to_pylist()] == sum(expected, [])
    indices = np.arange(len(words))
    spans_by_text = words.spans(indices, indices + 1).to_pylist()
    actual = [
        [ascii_lower(text[s["start"] : s["end"]]) for s in spans]
        for text, spans in zip(texts, spans_by_text)
    ]
    assert actual == expected


def test_word_shapes_preserve_digit_count_and_collapse_letter_runs():
    words = pa.array(
        [b"McDonald", b"ab", b"cd", b"555-01", "ñé@x.Y".encode()], pa.large_binary()
    )
    assert to_word_shapes(words).to_pylist() == [
        b"XxXx",
        b"x",
        b"x",
        b"ddd-dd",
        b"x@x.X",
    ]


def test_chunks_cover_all_texts_without_splitting_them():
    texts = pa.array(["a" * size for size in (3, 0, 50, 2, 2, 2, 0)])
    chunks = [texts[chunk_slice].to_pylist() for chunk_slice in chunk_slices(texts, 8)]
    assert len(chunks) > 2 and sum(chunks, []) == texts.to_pylist()


def test_deduplicate_by_id_keeps_lexicographically_smallest_text(spark):
    rows = [
        (1, "b", 1),
        (1, None, 2),
        (1, "a", 3),
        (1, "a", 3),
        (None, "c", 4),
        (2, None, 5),
    ]
    docs = make_df(spark, "doc_id long, text string, row int", rows)
    assert collect_sorted_rows(deduplicate_by_id(docs)) == [(1, "a", 3), (2, None, 5)]


def test_replace_spans_merges_overlapping_spans(spark):
    rows = [
        ("é1234567", [(5, 7), (1, 3), (2, 4)]),
        ("same", []),
        (None, []),
        ("all", [(0, 3)]),
    ]
    docs = make_df(
        spark, "text string, spans array<struct<start: long, end: long>>", rows
    )
    replaced = docs.select(replace_spans(F.col("spans"), lambda _: F.lit("_")))
    assert collect_sorted_rows(replaced) == [(None,), ("_",), ("same",), ("é_4_7",)]
