"""Test PII detection and masking. All names, addresses, numbers and keys are synthetic."""

import hashlib
import itertools
import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from starcask.llm import crf
from starcask.llm.documents import read_table
from starcask.llm.pii import find_personal_data, fit_tagger, mask_personal_data
from starcask.llm.pii_examples import EXAMPLE_SCHEMA, generate_synthetic_examples
from starcask.llm.pii_rules import find_rule_spans
from starcask.llm.queries import personal_data_spans
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_passed_through,
    collect_by_doc_id,
    documents,
    make_text_table,
    with_colliding_columns,
    write_corpus,
)
from tests.tables import make_df

TEXT_FRAGMENTS = (
    "a@b.c @ a . _ - + +1 ( 1.2.3. 256 007 4111111111111111 1234 é".split() + [" "]
)


@pytest.fixture(scope="module")
def tagger(spark):
    return fit_tagger(generate_synthetic_examples(spark))


def find_reference_spans(text):
    def get_digits(match):
        return [int(digit) for digit in re.findall("[0-9]", match)]

    def passes_luhn(match):
        doubled = [
            digit * (1 + i % 2) for i, digit in enumerate(get_digits(match)[::-1])
        ]
        return sum(value - 9 * (value > 9) for value in doubled) % 10 == 0

    rules = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        "ip": (
            r"[0-9]+(\.[0-9]+){3}",
            lambda match: max(map(int, match.split("."))) <= 255,
        ),
        "card": (
            r"[0-9]([ -]?[0-9])+",
            lambda match: 12 < len(get_digits(match)) < 20 and passes_luhn(match),
        ),
        "phone": (
            r"\+[0-9][ ().0-9-]+[0-9]",
            lambda match: 9 <= len(get_digits(match)) <= 15,
        ),
    }
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in rules.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]


@settings(deadline=None, database=None, max_examples=1_000)
@given(st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=12).map("".join))
def test_rule_spans_match_reference_regexes(text):
    assert list(find_rule_spans(text)) == find_reference_spans(text)


def test_crf_matches_brute_force_path_enumeration(monkeypatch):
    monkeypatch.setattr(crf, "_BATCH_SEQUENCES", 2)
    rng = np.random.default_rng(1)
    lengths = np.array([3, 1, 5, 2, 5])
    emissions = rng.normal(size=(lengths.sum(), 3))
    transitions = rng.normal(size=(3, 3))
    expected_tags = []
    expected_marginals = []
    expected_transition_counts = np.zeros((3, 3))
    for scores in np.split(emissions, np.cumsum(lengths)[:-1]):
        paths = np.array(list(itertools.product(range(3), repeat=len(scores))))
        tag_pairs = paths[:, :-1], paths[:, 1:]
        path_scores = scores[np.arange(len(scores)), paths].sum(axis=1) + transitions[
            tag_pairs
        ].sum(axis=1)
        path_probs = np.exp(path_scores) / np.exp(path_scores).sum()
        expected_tags += list(paths[path_scores.argmax()])
        expected_marginals.append(np.tensordot(path_probs, np.eye(3)[paths], 1))
        np.add.at(expected_transition_counts, tag_pairs, path_probs[:, None])
    assert list(crf.viterbi(emissions, transitions, lengths)) == expected_tags
    marginals, transition_counts = crf.forward_backward(emissions, transitions, lengths)
    assert np.allclose(marginals, np.vstack(expected_marginals)) and np.allclose(
        transition_counts, expected_transition_counts
    )


def test_tagger_precision_and_recall_on_held_out_examples(spark, tagger):
    rows = find_personal_data(
        generate_synthetic_examples(spark, 900, seed=5), tagger, "found"
    ).collect()
    expected, predicted = (
        {(i, *span[:3]) for i, row in enumerate(rows) for span in row[column]}
        for column in ("spans", "found")
    )
    assert len(expected & predicted) > 0.9 * max(len(expected), len(predicted))


def test_tagger_masks_pii_missed_by_rules_and_preserves_clean_text(spark, tagger):
    cases = {
        "Écrivez à jo@example.org ou à Dr. Helen Marsh.": "Écrivez à <EMAIL> ou à Dr. <NAME>.",
        "call (415) 555-0134 now\nSSN 078-05-1120": "call <PHONE> now\nSSN <NATIONAL_ID>",
        f'token = "{"9f3a61c0" * 5}" is set': 'token = "<SECRET>" is set',
        "The United States Senate met in 2019, see page 120 of version 2.1.": None,
        **{f"A{'b' * size} " * 400: None for size in range(8)},
    }
    masked = mask_personal_data(
        with_colliding_columns(documents(spark, cases), "spans"), tagger
    )
    assert collect_by_doc_id(masked, "text") == [
        after or before for before, after in cases.items()
    ]
    assert set(collect_by_doc_id(masked, "spans")) == {"theirs"}


def test_query_matches_reference_spans_with_few_false_positives(spark, data_root):
    data_dir = str(data_root / "sf0.01")
    docs = read_table(spark, data_dir, "documents")
    rows = personal_data_spans(spark, data_dir).join(docs, "doc_id").collect()
    for row in rows:
        rule_spans = [
            ":".join(map(str, span)) for span in find_reference_spans(row.text)
        ]
        assert (
            row.base_sha256 == hashlib.sha256(",".join(rule_spans).encode()).hexdigest()
        )
        assert row.n_email + row.n_ip + row.n_card + row.n_phone == len(rule_spans)
        assert [
            span for span in row.spans.split(",") if span in rule_spans
        ] == rule_spans
    clean_rows = [row for row in rows if not re.search("[0-9@]", row.text)]
    assert sum(bool(row.spans) for row in clean_rows) <= len(clean_rows) / 200


def test_spans_are_ordered_by_kind_with_code_point_offsets(spark, tmp_path):
    texts = ["😀 +1 234 567 890 or 10.0.0.1 or a@b.c or 415-555-0134", None]
    result = personal_data_spans(
        spark, write_corpus(tmp_path, documents=make_text_table(texts))
    )
    expected = [(1, "email:32:37,ip:20:28,phone:2:16,phone:41:53"), (0, "")]
    assert collect_by_doc_id(result, "n_phone", "spans") == expected


def test_handles_edge_case_and_very_long_texts(spark, tagger):
    adversarial_texts = [
        "a" * 300_000,
        "1" * 300_000,
        "1 " * 40_000,
        "@" * 100_000,
        "a." * 100_000,
    ]
    docs = documents(
        spark, [*EDGE_CASE_TEXTS, *(text + "; x@y.z" for text in adversarial_texts)]
    )
    result = find_personal_data(with_colliding_columns(docs, "spans"), tagger)
    counts = [
        sum(span.by_rule for span in spans)
        for spans in collect_by_doc_id(result, "spans")
    ]
    assert counts == [0] * len(EDGE_CASE_TEXTS) + [1] * len(adversarial_texts)
    assert_passed_through(result)
    assert find_personal_data(docs.limit(0), tagger).collect() == []
    null_id_docs = make_df(spark, "doc_id long, text string", [(None, "x@y.z")] * 2)
    assert [row.text for row in mask_personal_data(null_id_docs, tagger).collect()] == [
        "<EMAIL>"
    ] * 2


@pytest.mark.parametrize(
    "rows", [[], [(None, None), ("a b", None), ("a b", [(None, 0, 1), None])]]
)
def test_falls_back_to_rules_without_labelled_spans(spark, rows):
    untrained_tagger = fit_tagger(make_df(spark, EXAMPLE_SCHEMA, rows))
    masked = mask_personal_data(
        documents(spark, ["x@y.z 415-555-0134"]), untrained_tagger
    )
    assert collect_by_doc_id(masked, "text") == ["<EMAIL> 415-555-0134"]


def test_rejects_training_data_over_max_bytes(spark):
    with pytest.raises(ValueError, match="exceed"):
        fit_tagger(generate_synthetic_examples(spark, 30), max_bytes=100)
