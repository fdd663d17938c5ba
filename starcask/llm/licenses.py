"""License detection by template matching.

In a template, ``[...]`` marks an optional group and may be nested, ``{name}`` matches any 1 to 12
words, and ``{name:0-3}`` sets an explicit range. All other words are required and must match
exactly. Words are sequences of digits, letters and non-ASCII characters, with A-Z lowercased, so
punctuation, comment markers and line breaks are ignored. Scanning takes one pass with no shuffle.
"""

import re
from collections import defaultdict
from collections.abc import Iterable, Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from starcask.llm.documents import map_text_chunks, flatten_struct
from starcask.llm.license_texts import LICENSE_TEMPLATES
from starcask.llm.words import (
    NON_ALPHANUMERIC,
    SPAN_FIELDS,
    Words,
    lookup_indices,
    to_struct_array,
)

_TEMPLATE_TOKEN_PATTERN = re.compile(
    rb"\{\w+(?::(\d+)-(\d+))?\}|[\[\]{}]|[0-9a-z\x80-\xff]+"
)
_PLACEHOLDER_WORD_RANGE = (1, 12)
# Sentinel labels for wildcard and epsilon transitions.
_ANY_WORD, _NO_WORD = -2, -3
_LICENSE_SCAN_SCHEMA = f"""
    n_words long,
    licenses array<struct<label: string, template: long, score: double, {SPAN_FIELDS}>>
"""


class TemplateAutomaton:
    """A template compiled to a word-level nondeterministic automaton with only forward edges."""

    def __init__(self, markup: str, vocabulary: dict[bytes, int]):
        """Compile a template, adding its words to the shared vocabulary."""
        self._edges: list[list[tuple[int, int]]] = [[]]
        open_groups, has_required_word = [], False
        for token in _TEMPLATE_TOKEN_PATTERN.finditer(markup.encode().lower()):
            if token[0] == b"[":
                open_groups.append(len(self._edges) - 1)
            elif token[0] == b"]" and open_groups:
                self._skip_from([open_groups.pop()])
            elif token[0] in (b"]", b"{", b"}"):
                raise ValueError(
                    f"stray {token[0].decode()} in the template {markup!r}"
                )
            elif token[0].startswith(b"{"):
                min_len, max_len = (
                    map(int, token.groups()) if token[1] else _PLACEHOLDER_WORD_RANGE
                )
                self._skip_from(
                    [self._read(_ANY_WORD) for _ in range(max_len)][min_len:]
                )
            else:
                self._read(vocabulary.setdefault(token[0], len(vocabulary)))
                has_required_word |= not open_groups
        if open_groups or not has_required_word:
            raise ValueError(
                f"an unclosed region or no mandatory word in the template {markup!r}"
            )
        self.fixed_words = sum(
            word_id >= 0 for edges in self._edges for word_id, _ in edges
        )

    def matches(self, tokens: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Return a (start, end, literal word count) row for each best-scoring match.

        All partial matches in a chunk of texts advance together, one automaton state at a time.

        Args:
            tokens: The vocabulary index of each word, or -1 if it is out of vocabulary.
            ends: For each word, the end offset of the text that contains it.
        """
        starts = np.flatnonzero(self._may_open(tokens))
        candidates = defaultdict(
            list, {0: [np.column_stack([starts, starts, 0 * starts])]}
        )
        accept_state = len(self._edges) - 1
        while candidates and (state := min(candidates)) < accept_state:
            best = _select_best_matches(
                np.concatenate(candidates.pop(state)), by=[0, 1]
            )
            for word_id, target in self._edges[state]:
                advanced = best
                if word_id != _NO_WORD:
                    advanced = best[best[:, 1] < ends[best[:, 0]]] + [
                        0,
                        1,
                        word_id != _ANY_WORD,
                    ]
                if word_id >= 0:
                    advanced = advanced[tokens[advanced[:, 1] - 1] == word_id]
                if len(advanced):
                    candidates[target].append(advanced)
        accepted = np.concatenate([np.zeros((0, 3), int), *candidates[accept_state]])
        return _select_best_matches(_select_best_matches(accepted, by=[0]), by=[1])

    def _read(self, word_id: int) -> int:
        """Append a state reached on ``word_id`` and return the index of the previous state."""
        self._edges[-1].append((word_id, len(self._edges)))
        self._edges.append([])
        return len(self._edges) - 2

    def _skip_from(self, states: Iterable[int]) -> None:
        """Close a group by adding epsilon transitions from ``states`` to a new state.

        The new state keeps the group separate from any group that follows.
        """
        for state in states:
            self._edges[state].append((_NO_WORD, len(self._edges)))
        self._read(_NO_WORD)

    def _may_open(self, tokens: np.ndarray) -> np.ndarray:
        can_start = np.zeros(len(tokens), bool)
        frontier = {0}
        while frontier:
            frontier.remove(state := min(frontier))
            for word_id, target in self._edges[state]:
                if word_id == _NO_WORD:
                    frontier.add(target)
                else:
                    can_start |= word_id == _ANY_WORD or tokens == word_id
        return can_start


def scan_licenses(
    docs: DataFrame, templates: Mapping[str, Sequence[str]] = LICENSE_TEMPLATES
) -> DataFrame:
    """Find all matches of the license ``templates`` in each row's full text.

    A null or empty text has no words and no licenses. Matches of different templates may overlap.

    Returns:
        The documents with ``n_words`` and a ``licenses`` array ordered by position in the text.
        Each match has a ``label``; the index of its ``template`` within that label; a ``score``,
        the fraction of the template's literal words that matched, including optional ones; and its
        span in words and in code points.

    Raises:
        ValueError: A template is malformed or has no required word.
    """
    vocabulary: dict[bytes, int] = {}
    entries = [
        (label, *entry) for label in templates for entry in enumerate(templates[label])
    ]
    automata = [TemplateAutomaton(markup, vocabulary) for _, _, markup in entries]
    labels = pa.array([label for label, _, _ in entries], pa.string())
    template_indices = np.array([index for _, index, _ in entries], int)
    template_sizes = np.array([automaton.fixed_words for automaton in automata])
    terms = pa.array(list(vocabulary), pa.large_binary())

    def scan_chunk(texts: pa.Array) -> pa.StructArray:
        words = Words(texts, NON_ALPHANUMERIC)
        tokens = lookup_indices(words.values, terms)
        ends = np.repeat(words.bounds[1:], words.counts)
        matches = [automaton.matches(tokens, ends) for automaton in automata]
        entry_ids = np.repeat(np.arange(len(automata)), [len(rows) for rows in matches])
        combined = np.column_stack(
            [np.concatenate([np.zeros((0, 3), int), *matches]), entry_ids]
        )
        starts, stops, n_matched, entry_ids = combined[
            np.argsort(combined[:, 0], kind="stable")
        ].T
        fields = {
            "label": labels.take(entry_ids),
            "template": template_indices[entry_ids],
        }
        spans = words.spans(
            starts, stops, **fields, score=n_matched / template_sizes[entry_ids]
        )
        return to_struct_array(n_words=words.counts, licenses=spans)

    return flatten_struct(docs, map_text_chunks(scan_chunk, _LICENSE_SCAN_SCHEMA))


def _select_best_matches(matches: np.ndarray, by: list[int]) -> np.ndarray:
    """Deduplicate matches on the ``by`` columns, keeping the one with the most literal words."""
    matches = matches[np.lexsort([-matches[:, 2], *matches.T[by]])]
    is_first = np.ones(len(matches), bool)
    is_first[1:] = (matches[1:, by] != matches[:-1, by]).any(axis=1)
    return matches[is_first]
