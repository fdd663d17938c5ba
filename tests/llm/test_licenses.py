"""Tests for license template matching, checked against regexes. Copyright holders are fictional."""

import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from starcask.llm.documents import read_table
from starcask.llm.license_texts import LICENSE_TEMPLATES
from starcask.llm.licenses import TemplateAutomaton, scan_licenses
from starcask.llm.queries import LICENSE_PHRASES, license_findings
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_passed_through,
    collect_by_doc_id,
    documents,
    make_text_table,
    plain_words,
    with_colliding_columns,
    write_corpus,
)
from tests.tables import make_df

REGIONS = st.recursive(
    st.sampled_from(["a", "b", "{x:0-2}", "{x:1-1}", ""]),
    lambda inner: st.lists(inner, max_size=3).map(" ".join) | inner.map("[{}]".format),
    max_leaves=5,
)


@settings(deadline=None, database=None, max_examples=400)
@given(REGIONS, REGIONS, st.text("abcz", min_size=1, max_size=9))
def test_automaton_matches_equivalent_regex(prefix, suffix, text):
    markup, vocabulary = f"{prefix} c {suffix}", {}
    automaton = TemplateAutomaton(markup, vocabulary)
    pattern = re.sub(r"\{x:(.)-(.)\}", r".{\1,\2}", markup)
    pattern = pattern.replace(" ", "").replace("[", "(").replace("]", ")?")
    tokens = np.array([vocabulary.get(letter.encode(), -1) for letter in text])
    matches = automaton.matches(tokens, np.full(len(text), len(text)))
    assert bool(len(matches)) == bool(re.search(pattern, text))
    assert all(re.fullmatch(pattern, text[start:end]) for start, end, _ in matches)


def test_each_template_requires_only_its_mandatory_words(spark):
    cases = []
    for label, templates in LICENSE_TEMPLATES.items():
        for template_index, markup in enumerate(templates):
            full_text = re.sub(r"\{.*?\}", "Acme", markup)
            required_words = plain_words(
                re.sub(r"\[.*?\]", " ", full_text, flags=re.DOTALL)
            )
            altered_words = [*required_words[:1], "not", *required_words[2:]]
            texts = (
                re.sub(r"\s+", "\n * ", full_text.upper()),
                " ".join(required_words),
                " ".join(altered_words),
            )
            cases += [(label, template_index, text) for text in texts]
    licenses_by_doc = collect_by_doc_id(
        scan_licenses(documents(spark, [text for *_, text in cases])), "licenses"
    )
    scores = [
        max((match.score for match in licenses if match[:2] == case[:2]), default=None)
        for case, licenses in zip(cases, licenses_by_doc)
    ]
    assert set(scores[0::3]) == {1.0} and all(scores[1::3]) and not any(scores[2::3])


def test_no_matches_across_documents_or_in_edge_case_texts(spark):
    filler = "é " * 300_000
    texts = [filler + "CC BY-NC.", "under the", "MIT license", *EDGE_CASE_TEXTS]
    docs_df = make_df(spark, "doc_id long, text string", enumerate(texts)).coalesce(1)
    scanned_df = scan_licenses(with_colliding_columns(docs_df, "licenses"))
    (match,), *other_matches = collect_by_doc_id(scanned_df, "licenses")
    assert match[3:] == (300_000, 300_003, len(filler), len(filler) + 8) and not any(
        other_matches
    )
    assert collect_by_doc_id(scanned_df, "n_words") == [
        len(plain_words(text)) for text in texts
    ]
    assert_passed_through(scanned_df)
    assert scan_licenses(docs_df.limit(0)).collect() == []
    null_id_df = make_df(spark, "doc_id long, text string", [(None, "cc by nc")] * 2)
    assert [len(row.licenses) for row in scan_licenses(null_id_df).collect()] == [1, 1]


@pytest.mark.parametrize("markup", ["a [b", "a b]", "a {b", "[a] {b}", ""])
def test_rejects_malformed_template(markup):
    with pytest.raises(ValueError, match="template"):
        TemplateAutomaton(markup, {})


def test_reports_every_license_phrase_occurrence(spark, sample_dir, tmp_path):
    mixed_text = (
        "Under the MIT-license; cc by cc BY nc cc by nc. Apache License Version 20. "
    )
    texts = [mixed_text + "All rights reserved", None]
    texts += collect_by_doc_id(read_table(spark, sample_dir, "documents"), "text")
    rows = license_findings(
        spark, write_corpus(tmp_path, documents=make_text_table(texts))
    ).collect()
    for row in rows:
        words = plain_words(texts[row.doc_id])
        matches = {
            start: label
            for label, phrase in LICENSE_PHRASES.items()
            for start in range(len(words))
            if words[start : start + len(phrase.split())] == phrase.split()
        }
        offset_bounds = min(matches, default=None), max(matches, default=None)
        assert row[1:6] == (
            len(words),
            len(matches),
            *offset_bounds,
            ",".join(sorted({*matches.values()})),
        )
        assert (0 < row.score <= 1) if row.labels else row.score == 0
    assert min(rows).labels == "all-rights-reserved,cc-by-nc,mit"
