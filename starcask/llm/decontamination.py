"""Detect and remove passages of benchmark items from training documents.

The items' words are indexed in a suffix automaton, and documents are streamed through it in one
pass without a shuffle. Words are runs of digits, letters and non-ASCII characters, with A-Z
lowercased.
"""

import math
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starcask.llm.documents import (
    map_text_chunks,
    replace_spans,
    temp_column_name,
    flatten_struct,
)
from starcask.llm.suffix_automaton import SuffixAutomaton
from starcask.llm.window_filter import WindowFilter
from starcask.llm.words import (
    NON_ALPHANUMERIC,
    SPAN_FIELDS,
    Words,
    lookup_indices,
    to_struct_array,
)
from starcask.operators.ordering import running_total
from starcask.operators.rows import union_all
from starcask.sources.folders import materialize

# Maximum bytes of item text per automaton. The automaton uses about 80 times as much memory.
MAX_INDEX_BYTES = 2_000_000

_SPANS_TYPE = f"array<struct<{SPAN_FIELDS}>>"
_OVERLAP_SCHEMA = (
    f"n_words long, longest_match long, item_ids array<string>, spans {_SPANS_TYPE}"
)


@dataclass(frozen=True)
class OverlapThresholds:
    """A match is an overlap once it reaches ``length`` words or a ``coverage`` share of the item."""

    length: int = 10
    coverage: float = 1.0

    def __post_init__(self):
        if self.length < 1 or not 0 < self.coverage <= 1:
            raise ValueError(
                "limits need a length of 1 or more and a coverage above 0, up to 1"
            )

    def window(self, n_words: int) -> int:
        """Return the minimum overlap, in consecutive words, for an item of ``n_words`` words."""
        return min(self.length, math.ceil(self.coverage * n_words))


def find_overlaps(
    docs: DataFrame,
    items: DataFrame,
    thresholds: OverlapThresholds = OverlapThresholds(),
    max_index_bytes: int = MAX_INDEX_BYTES,
) -> DataFrame:
    """Find each document's overlaps with ``items``, which have an ``item_id`` and a ``text``.

    Each row is evaluated independently, and a null text has no words. Items without words match
    nothing. Rows sharing an item id count as one item; items with a null id still match but are
    omitted from ``item_ids``. Items totaling more than ``max_index_bytes`` are sharded. Regardless
    of the shard count, this adds one pass over the corpus to select the candidate texts for the
    remaining shards.

    Returns:
        The documents with ``n_words``; ``spans``, the matched ranges as word and code point
        offsets; ``n_hit``, the number of words in them; ``item_ids``, as sorted strings; and
        ``longest_match``, the length of the longest match in words.
    """
    shards = _shard_items(items, max_index_bytes)
    overlaps = flatten_struct(docs, _scan_for_overlaps(shards[0], thresholds))
    if shards[1:]:
        overlaps = _scan_remaining_shards(overlaps, docs, shards[1:], thresholds)
    lengths = F.transform("spans", lambda span: span["end_word"] - span["first_word"])
    n_hit = F.aggregate(
        lengths, F.lit(0).cast("long"), lambda acc, length: acc + length
    )
    return overlaps.withColumn("n_hit", n_hit)


def remove_overlaps(
    docs: DataFrame,
    items: DataFrame,
    thresholds: OverlapThresholds = OverlapThresholds(),
    max_share: float = 0.5,
) -> DataFrame:
    """Remove the spans found by `find_overlaps` from each text, leaving other columns unchanged.

    Documents with more than ``max_share`` of their words matched are dropped. Texts without
    overlaps, including null and empty ones, are unchanged.
    """
    overlaps = find_overlaps(
        docs.select("text", F.struct("*").alias("row")), items, thresholds
    )
    # Filter with explode: a predicate would be pushed below the text scan and evaluate it twice.
    keep_flag = (F.col("n_hit") <= max_share * F.col("n_words")).cast("int")
    filtered = overlaps.withColumn(
        "stays", F.explode(F.array_repeat(F.lit(True), keep_flag))
    )
    text = (
        replace_spans(F.col("spans"), lambda _: F.lit(""))
        if max_share
        else F.col("text")
    )
    return filtered.select(F.col("row").withField("text", text).alias("row")).select(
        "row.*"
    )


class ItemIndex:
    """A suffix automaton over benchmark items, with the states that complete a window (n-gram)."""

    def __init__(
        self, item_ids: list[str | None], texts: pa.Array, thresholds: OverlapThresholds
    ):
        words = Words(texts, NON_ALPHANUMERIC)
        self._vocabulary, token_ids = words.distinct()
        sequences = [
            tokens.tolist() for tokens in np.split(token_ids, words.bounds[1:-1])
        ]
        self._automaton = automaton = SuffixAutomaton(sequences)
        self._shortest = min(
            (thresholds.window(len(item)) for item in sequences if item), default=1
        )
        self._windows: dict[int, dict[int, set]] = {}
        for item_id, sequence in zip(item_ids, sequences):
            length = thresholds.window(len(sequence))
            for state in automaton.windows(sequence, length):
                self._windows.setdefault(state, {}).setdefault(length, set()).add(
                    item_id
                )
        # For each state, the nearest state with windows (itself or via suffix links), or 0 if none.
        self._nearest = [0] * len(automaton.links)
        for state in np.argsort(automaton.longest)[1:].tolist():
            inherited = self._nearest[automaton.links[state]]
            self._nearest[state] = state if state in self._windows else inherited

    def scan(self, texts: pa.Array) -> pa.StructArray:
        """Return the word count, longest match, matched item ids and spans for each text."""
        words = Words(texts, NON_ALPHANUMERIC)
        matches = np.fromiter(self._hits(words), np.dtype((np.int64, 4)))
        ends, states, lengths, match_lengths = matches.T
        doc_indices = words.owners(ends - 1)
        longest = np.zeros(len(texts), np.int64)
        np.maximum.at(longest, doc_indices, match_lengths)
        items_by_doc = defaultdict(set)
        for doc_idx, state, length in set(
            zip(doc_indices.tolist(), states.tolist(), lengths.tolist())
        ):
            items_by_doc[doc_idx] |= self._windows[state][length]
        item_ids = [
            sorted(items_by_doc[doc_idx] - {None}) for doc_idx in range(len(texts))
        ]
        # A span ends when no later window overlaps or adjoins it, or at a document boundary.
        min_starts = np.minimum.accumulate((ends - lengths)[::-1])[::-1]
        is_boundary = np.ones(len(matches) + 1, bool)
        is_boundary[1:-1] = (min_starts[1:] > ends[:-1]) | (
            doc_indices[1:] != doc_indices[:-1]
        )
        return to_struct_array(
            n_words=words.counts,
            longest_match=longest,
            item_ids=pa.array(item_ids, pa.list_(pa.string())),
            spans=words.spans(min_starts[is_boundary[:-1]], ends[is_boundary[1:]]),
        )

    def _hits(self, words: Words) -> Iterator[tuple[int, int, int, int]]:
        """Yield the end, state and length of each matching window, and the current match length."""
        positions, tokens = self._stream(words)
        nearest = self._nearest
        links = self._automaton.links
        for position, (state, match_length) in zip(
            positions, self._automaton.follow(tokens)
        ):
            state = nearest[state]
            while state:
                for length in self._windows[state]:
                    if length <= match_length:
                        yield position + 1, state, length, match_length
                state = nearest[links[state]]

    def _stream(self, words: Words) -> tuple[list[int], list[int]]:
        """Return the positions and tokens of candidate words, with -1 separating their runs.

        An out-of-vocabulary word ends any match, so runs below the shortest window are skipped.
        """
        tokens = lookup_indices(words.values, self._vocabulary)
        is_run_start = np.append(True, tokens < 0)
        is_run_start[words.bounds] = True
        in_vocab_positions = np.flatnonzero(tokens >= 0)
        run_ids = np.cumsum(is_run_start)[in_vocab_positions]
        positions = in_vocab_positions[np.bincount(run_ids)[run_ids] >= self._shortest]
        starts = np.flatnonzero(is_run_start[positions])
        return (
            np.insert(positions, starts, -1).tolist(),
            np.insert(tokens[positions], starts, -1).tolist(),
        )


def _shard_items(items: DataFrame, max_bytes: int) -> list[DataFrame]:
    """Split the items into shards that exceed ``max_bytes`` by at most one item."""
    items = (
        items.select(F.col("item_id").cast("string"), F.col("text").cast("string"))
        .withColumn("bytes", F.octet_length("text"))
        .filter("bytes > 0")
    )
    total_bytes = items.agg(F.sum("bytes")).first()[0] or 0
    if total_bytes <= max_bytes:
        return [items]
    items = materialize(running_total(items, ["item_id", "text"], "bytes"))
    shard_id = F.expr(f"(running_total - 1) DIV {max_bytes}")
    return [
        items.filter(shard_id == i) for i in range(math.ceil(total_bytes / max_bytes))
    ]


def _scan_for_overlaps(items: DataFrame, thresholds: OverlapThresholds) -> Column:
    table = items.select("item_id", "text").toArrow()
    index = ItemIndex(
        table["item_id"].to_pylist(), table["text"].combine_chunks(), thresholds
    )
    return map_text_chunks(index.scan, _OVERLAP_SCHEMA)


def _scan_remaining_shards(
    overlaps: DataFrame,
    docs: DataFrame,
    shards: list[DataFrame],
    thresholds: OverlapThresholds,
) -> DataFrame:
    """Scan one shard at a time, materialize only the matches, and merge them into ``overlaps``.

    Matches are keyed by a hash of the text, so document ids and duplicates do not affect the result.
    """
    digest = F.unhex(F.sha2(F.coalesce("text", F.lit("")), 256))
    candidates = materialize(_find_candidate_texts(docs, shards, thresholds))

    def scan_shard(shard: DataFrame) -> DataFrame:
        matches = F.filter(
            F.array(_scan_for_overlaps(shard, thresholds)),
            lambda row: row["longest_match"] > 0,
        )
        return materialize(candidates.select(digest.alias("digest"), F.inline(matches)))

    merged = (
        union_all(map(scan_shard, shards))
        .groupBy("digest")
        .agg(
            F.max("longest_match").alias("longest_match"),
            *(
                F.flatten(F.collect_list(column)).alias(column)
                for column in ("item_ids", "spans")
            ),
        )
    )
    temp_name = temp_column_name()
    shard_result = F.col(temp_name)

    def merge_arrays(column: str) -> Column:
        return F.sort_array(F.coalesce(F.concat(column, shard_result[column]), column))

    updates = {
        "longest_match": F.greatest("longest_match", shard_result["longest_match"]),
        "item_ids": F.array_distinct(merge_arrays("item_ids")),
        "spans": F.aggregate(
            merge_arrays("spans"), F.array().cast(_SPANS_TYPE), _append_or_merge_span
        ),
    }
    matches = materialize(merged).select(F.struct("*").alias(temp_name))
    return (
        overlaps.join(matches, digest == shard_result["digest"], "left")
        .withColumns(updates)
        .drop(temp_name)
    )


def _find_candidate_texts(
    docs: DataFrame, shards: list[DataFrame], thresholds: OverlapThresholds
) -> DataFrame:
    """Return the distinct texts that may contain an item's window, with no false negatives."""
    window_filter = WindowFilter(union_all(shards).agg(F.sum("bytes")).first()[0] or 0)
    for shard in shards:
        window_filter.add(
            shard.select("text").toArrow()["text"].combine_chunks(), thresholds.window
        )
    return (
        docs.select("text")
        .filter(map_text_chunks(window_filter.may_hold, "boolean"))
        .distinct()
    )


def _append_or_merge_span(spans: Column, span: Column) -> Column:
    """Append the next span in start order, merging it with the last if they overlap or adjoin."""
    last = F.try_element_at(spans, F.lit(-1))
    extended = last
    for field in ("end_word", "end"):
        extended = extended.withField(field, F.greatest(last[field], span[field]))
    merged = F.array_append(F.slice(spans, 1, F.size(spans) - 1), extended)
    should_merge = span["first_word"] <= last["end_word"]
    return F.when(should_merge, merged).otherwise(F.array_append(spans, span))
