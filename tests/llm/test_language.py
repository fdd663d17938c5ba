"""Tests for language identification, using held-out accuracy and brute-force segmentation."""

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from starcask.llm import language
from starcask.llm.documents import read_table
from starcask.llm.language import fit_language_model, identify_languages
from starcask.llm.lattice import Lattice, Vocabulary
from starcask.llm.queries import document_languages
from tests.llm.corpus import (
    assert_passed_through,
    collect_by_doc_id,
    documents,
    with_colliding_columns,
    write_corpus,
)
from tests.tables import make_df

VOCABULARY = Vocabulary([b" a", b"ab", b"aba", b"ba", b" abab", "é".encode(), b"xyz"])


def spellings(word: bytes) -> list[list[int]]:
    if not word:
        return [[]]
    return [
        [piece_id, *rest]
        for piece_id, piece in enumerate(VOCABULARY.pieces)
        if word.startswith(piece)
        for rest in spellings(word[len(piece) :])
    ]


@pytest.mark.parametrize("shared_bytes", [0, 1, 3, 32])
def test_lattice_sums_over_all_segmentations(monkeypatch, shared_bytes):
    monkeypatch.setattr("starcask.llm.lattice._SHARED_BYTES", shared_bytes)
    words = [b"ababa", b"a", "baéab".encode(), b"xy"]
    weights = -np.random.default_rng(1).uniform(1, 4, (len(VOCABULARY), 2))
    lattice = Lattice(pa.array(words), VOCABULARY)
    likelihoods = []
    expected_counts = np.zeros(len(VOCABULARY))
    for frequency, word in enumerate(words, 1):
        segmentations = spellings(b" " + word)
        probs = np.exp(
            [weights[segmentation].sum(axis=0) for segmentation in segmentations]
        )
        likelihoods.append(probs.sum(axis=0))
        for segmentation, posterior in zip(
            segmentations, probs[:, 0] / likelihoods[-1][0]
        ):
            np.add.at(expected_counts, segmentation, frequency * posterior)
    assert np.allclose(lattice.log_likelihoods(weights), np.log(likelihoods))
    assert np.allclose(
        lattice.expected_uses(weights[:, 0], np.arange(1, 5)), expected_counts
    )


def test_classifies_held_out_documents_without_label_leakage(
    spark, data_root, tmp_path
):
    docs_df = read_table(spark, str(data_root / "sf0.01"), "documents")
    masked_df = docs_df.withColumn(
        "lang", F.expr("IF(crc32(string(doc_id)) % 4 = 2, 'hidden', lang)")
    )
    predictions_df = document_languages(
        spark, write_corpus(tmp_path, documents=masked_df.toArrow())
    )
    rows = predictions_df.filter("held_out").join(docs_df, "doc_id").collect()
    assert (
        len(rows) > 200 and np.mean([row.lang_pred == row.lang for row in rows]) > 0.98
    )
    assert all(row.lang_pred != "hidden" and 0 <= row.score <= 1 for row in rows)


def test_handles_edge_cases_ties_and_long_texts(spark, monkeypatch):
    rows = [
        ("one", "abab aba"),
        ("two", "xyz é"),
        ("twin", "abab aba"),
        (None, "q"),
        ("no", "1"),
    ]
    train_df = make_df(spark, "lang string, text string", [*rows, *rows, ("no", None)])
    model = fit_language_model(with_colliding_columns(train_df), VOCABULARY)
    assert model.languages == ["one", "twin", "two"]
    cases = {
        **dict.fromkeys([None, "", "12 ?", "😀 ½"], "und"),
        **dict.fromkeys(["ABAB", "ab" * 20_000], "one"),
        **dict.fromkeys(["É", "aba " * 50_000 + "xyz " * 200_000], "two"),
    }
    predictions_df = identify_languages(
        with_colliding_columns(documents(spark, cases), "score"), model
    )
    assert collect_by_doc_id(predictions_df, "lang_pred") == list(cases.values())
    assert collect_by_doc_id(predictions_df, "score")[:6] == pytest.approx(
        [0, 0, 0, 0, 0.5, 0.5], abs=0.02
    )
    assert_passed_through(predictions_df)
    assert identify_languages(train_df, model).count() == 11
    assert identify_languages(train_df.limit(0), model).collect() == []

    empty_model = fit_language_model(train_df.limit(0), VOCABULARY)
    assert {row[2:] for row in identify_languages(train_df, empty_model).collect()} == {
        ("und", 0.0)
    }
    monkeypatch.setattr(language, "MAX_LANGUAGES", 2)
    with pytest.raises(ValueError, match="more than 2"):
        fit_language_model(train_df, VOCABULARY)
