"""Detect and mask personal data (PII) with a conditional random field (CRF) over word shapes.

Regex rules detect PII with a fixed format. The CRF adds PII identifiable only by shape and context,
such as national phone numbers, mistyped card numbers, keys after "token =" and names after a title.
Each line is one sequence, and every word of every line is decoded in a single pass without a shuffle.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starcask.llm.crf import fit_crf, viterbi
from starcask.llm.documents import map_text_chunks, replace_spans, temp_column_name
from starcask.llm.pii_rules import RULE_KINDS, find_rule_spans
from starcask.llm.words import (
    Words,
    bytes_matching,
    lengths_to_offsets,
    lookup_indices,
    to_word_shapes,
)

MAX_EXAMPLE_BYTES = 2_000_000

_SEPARATORS = bytes_matching(rb"[^0-9A-Za-z\x80-\xff.@+()/_-]")
# Context window: relative positions of the words whose attributes make up a word's features.
_CONTEXT_OFFSETS = (-2, -1, 0, 1, 2)
_LENGTH_BUCKETS = (2, 3, 4, 5, 7, 9, 12, 16, 24, 32)
_MIN_FEATURE_COUNT = 3
_OUTSIDE_LABEL = ("", False)
_SPANS_TYPE = "array<struct<kind: string, start: long, end: long, by_rule: boolean>>"
_ARROW_SPAN_TYPE = pa.struct(
    {"kind": pa.string(), "start": "int64", "end": "int64", "by_rule": pa.bool_()}
)


class Tagger:
    """A trained CRF tagger. Each BIO label pairs a PII kind with whether the word begins a span."""

    def __init__(self, texts: pa.Array, spans: list[list[dict]], span_penalty: float):
        words = Words(texts, _SEPARATORS, fold_case=False)
        vocab, codes = words.distinct()
        self._known = [
            _get_frequent_values(values.take(codes))
            for values in _extract_word_features(vocab)
        ]
        # Each attribute reserves a feature for unknown values, and feature 0 marks line boundaries.
        *self._firsts, self._width = 1 + lengths_to_offsets(
            [len(known) + 1 for known in self._known]
        )
        true_labels = list(_spans_to_labels(words, spans))
        self._labels = sorted({_OUTSIDE_LABEL, *true_labels})
        lengths = _line_lengths(words)
        features = self._features(vocab)
        contexts = _iter_context_codes(codes, lengths)
        weights, transitions = fit_crf(
            np.hstack(
                [
                    features[context] + i * self._width
                    for i, context in enumerate(contexts)
                ]
            ),
            np.array([self._labels.index(label) for label in true_labels], int),
            lengths,
            (len(_CONTEXT_OFFSETS) * self._width, len(self._labels)),
        )
        self._weights = np.float32(weights).reshape(
            len(_CONTEXT_OFFSETS), self._width, -1
        )
        self._transitions = np.float32(transitions)
        # An inside label must follow a label of the same kind, so it can never start a line.
        kinds, is_begin = map(np.array, zip(*self._labels))
        is_inside = (kinds != "") & ~is_begin
        self._transitions[(kinds[:, None] != kinds) & is_inside] = -np.inf
        self._weights[_CONTEXT_OFFSETS.index(-1), 0, is_inside] = -np.inf
        self._bias = np.float32(-span_penalty * is_begin)

    def spans(self, texts: pa.Array) -> pa.ListArray:
        """Return the predicted spans for each text, with their ``kind``."""
        words = Words(texts, _SEPARATORS, fold_case=False)
        vocab, codes = words.distinct()
        lengths = _line_lengths(words)
        # Many words share the same features, so sum the weights once per unique feature row.
        features = self._features(vocab)
        packed = np.ravel_multi_index(features.T, [self._width] * features.shape[1])
        _, unique_indices, inverse = np.unique(
            packed, return_index=True, return_inverse=True
        )
        emissions = np.tile(self._bias, (len(words), 1))
        for weights, context in zip(self._weights, _iter_context_codes(codes, lengths)):
            emissions += (
                weights[features[unique_indices]]
                .sum(axis=1)
                .take(inverse[context], axis=0)
            )
        labels = viterbi(emissions, self._transitions, lengths)
        tagged = np.flatnonzero(labels)
        kinds, is_begin = (
            np.array(part)[labels[tagged]] for part in zip(*self._labels)
        )
        kind = pa.array(kinds[is_begin], pa.string())
        return words.spans(
            tagged[is_begin], tagged[np.roll(is_begin, -1)] + 1, kind=kind
        )

    def _features(self, vocab: pa.Array) -> np.ndarray:
        """Return one row of feature indices per word, plus a final padding row for line boundaries."""
        attributes = zip(_extract_word_features(vocab), self._known, self._firsts)
        columns = [
            offset + 1 + lookup_indices(values, known)
            for values, known, offset in attributes
        ]
        return np.pad(np.column_stack(columns), [(0, 1), (0, 0)])


def fit_tagger(
    examples: DataFrame, span_penalty: float = 1.5, max_bytes: int = MAX_EXAMPLE_BYTES
) -> Tagger:
    """Train on a small table of ``text`` and ``spans`` (structs of ``kind``, ``start`` and ``end``).

    Null texts and incomplete spans are ignored. A tagger trained without any spans detects nothing.

    Args:
        span_penalty: Log-odds penalty for beginning a span. It compensates for PII being rarer in a
            corpus than in the training examples.

    Raises:
        ValueError: The texts exceed ``max_bytes``, the limit on training data held in memory.
    """
    valid_spans = F.filter(
        "spans", lambda span: (span["kind"] != "") & (span["start"] < span["end"])
    ).alias("spans")
    examples = examples.select("text", valid_spans).filter(F.length("text") > 0)
    if (examples.agg(F.sum(F.octet_length("text"))).first()[0] or 0) > max_bytes:
        raise ValueError(
            f"the examples exceed {max_bytes} bytes; sample them or raise max_bytes"
        )
    table = examples.toArrow().sort_by("text")
    spans = [row_spans or [] for row_spans in table["spans"].to_pylist()]
    return Tagger(table["text"].combine_chunks(), spans, span_penalty)


def find_personal_data(
    docs: DataFrame, tagger: Tagger, column: str = "spans"
) -> DataFrame:
    """Add an array of the PII spans in each row's full text. Null or empty text gives an empty array.

    Each span has a ``kind``, a ``start`` and an exclusive ``end`` in code points, and ``by_rule``,
    which is true for rule matches and false for tagger predictions. All rule matches are kept, and
    predictions that overlap one are dropped. Spans are sorted by kind (rule kinds first), then start.
    """

    def detect_spans(texts: pa.Array) -> pa.Array:
        predicted_spans = tagger.spans(texts).to_pylist()
        may_match = pc.match_substring_regex(texts, "[0-9@]").to_pylist()
        merged_spans = [
            (
                _merge_with_rule_spans(texts[row].as_py(), spans)
                if spans or may_match[row]
                else []
            )
            for row, spans in enumerate(predicted_spans)
        ]
        return pa.array(merged_spans, pa.list_(_ARROW_SPAN_TYPE))

    return docs.withColumn(column, map_text_chunks(detect_spans, _SPANS_TYPE))


def mask_personal_data(docs: DataFrame, tagger: Tagger) -> DataFrame:
    """Replace each span from `find_personal_data` with its kind, e.g. ``<EMAIL>``. Nulls are preserved."""
    temp_name = temp_column_name()
    masked = replace_spans(
        F.col(temp_name), lambda span: F.format_string("<%s>", F.upper(span["kind"]))
    )
    return (
        find_personal_data(docs, tagger, temp_name)
        .withColumn("text", masked)
        .drop(temp_name)
    )


def _merge_with_rule_spans(text: str, predicted_spans: list[dict]) -> list[tuple]:
    spans = [(*span, True) for span in find_rule_spans(text)]
    covered_by_rule = np.zeros(len(text), bool)
    for _, start, end, _ in spans:
        covered_by_rule[start:end] = True
    for span in predicted_spans:
        start = span["start"]
        end = start + len(text[start : span["end"]].rstrip("."))
        if end > start and not covered_by_rule[start:end].any():
            spans.append((span["kind"], start, end, False))
    kind_order = {kind: i for i, kind in enumerate(RULE_KINDS)}
    return sorted(
        spans, key=lambda span: (kind_order.get(span[0], len(kind_order)), span)
    )


def _extract_word_features(words: pa.Array) -> list[pa.Array]:
    """Return each word's shape, lowercase form and a packed integer, after stripping trailing periods.

    The integer encodes the length bucket, whether the word has digits, and whether it ended in a period.
    """
    words = words.cast(pa.large_string())
    stripped = pc.ascii_rtrim(words, ".")
    shapes = to_word_shapes(stripped.cast(pa.large_binary()))
    length_bucket = np.digitize(pc.binary_length(stripped).to_numpy(), _LENGTH_BUCKETS)
    flags = pc.match_substring(shapes, "d"), pc.ends_with(words, ".")
    has_digit, ends_with_period = (
        flag.to_numpy(zero_copy_only=False) for flag in flags
    )
    return [
        shapes,
        pc.ascii_lower(stripped),
        pa.array(4 * length_bucket + 2 * has_digit + ends_with_period),
    ]


def _get_frequent_values(values: pa.Array) -> pa.Array:
    distinct, counts = pc.value_counts(values).flatten()
    return distinct.filter(pc.greater_equal(counts, _MIN_FEATURE_COUNT))


def _line_lengths(words: Words) -> np.ndarray:
    """Return the word count of each line, skipping lines with no words."""
    lengths = np.diff(
        np.searchsorted(words.starts, np.flatnonzero(words.data == ord("\n")))
    )
    return lengths[lengths > 0]


def _iter_context_codes(codes: np.ndarray, lengths: np.ndarray) -> Iterator[np.ndarray]:
    """Yield the word codes shifted by each of `_CONTEXT_OFFSETS`, with -1 past line boundaries."""
    line_ids = np.repeat(np.arange(len(lengths)), lengths)
    padding = max(map(abs, _CONTEXT_OFFSETS))
    positions = np.arange(len(codes)) + padding * (line_ids + 1)
    padded = np.full(len(codes) + padding * (len(lengths) + 1), -1)
    padded[positions] = codes
    return (padded[positions + offset] for offset in _CONTEXT_OFFSETS)


def _spans_to_labels(
    words: Words, spans: list[list[dict]]
) -> Iterator[tuple[str, bool]]:
    indices = np.arange(len(words))
    for word_spans, labelled_spans in zip(
        words.spans(indices, indices + 1).to_pylist(), spans
    ):
        for word in word_spans:
            matching_labels = (
                (span["kind"], word["start"] <= span["start"])
                for span in labelled_spans
                if span["start"] < word["end"] and word["start"] < span["end"]
            )
            yield next(matching_labels, _OUTSIDE_LABEL)
