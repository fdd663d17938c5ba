"""A Bloom filter of word n-grams that rules out most texts with no matching n-gram."""

from collections.abc import Callable

import numpy as np
import pyarrow as pa

from starcask.llm.words import NON_ALPHANUMERIC, Words, hash_values, ngram_hashes

MAX_FILTER_BYTES = 1 << 26

_NUM_PROBES = 12


class WindowFilter:
    """N-gram Bloom filter with no false negatives and a false positive rate that grows as it fills.

    Allocates one byte per byte of expected input (``item_bytes``), up to `MAX_FILTER_BYTES`. Below
    that limit, the false positive rate on ordinary prose is under one per million n-grams.
    """

    def __init__(self, item_bytes: int):
        self._bits = np.zeros(min(max(item_bytes, 1), MAX_FILTER_BYTES), np.uint8)
        self._lengths: set[int] = set()

    def add(self, items: pa.Array, window_size_fn: Callable[[int], int]) -> None:
        """Add each item's n-grams. ``window_size_fn`` maps an item's word count to its n."""
        words = Words(items, NON_ALPHANUMERIC)
        hashes = _hash_words(words)
        remaining = words.remaining()
        lengths = np.repeat(
            [window_size_fn(count) for count in words.counts.tolist()], words.counts
        )
        for length in np.unique(lengths).tolist():
            self._lengths.add(length)
            is_full_window = (lengths == length) & (remaining >= length)
            ngrams = ngram_hashes(hashes, remaining, length)[is_full_window]
            for probe in range(_NUM_PROBES):
                np.bitwise_or.at(self._bits, *self._cells(ngrams, probe))

    def may_hold(self, texts: pa.Array) -> pa.BooleanArray:
        """Return whether each text might contain an added n-gram. False means it definitely doesn't."""
        words = Words(texts, NON_ALPHANUMERIC)
        hashes = _hash_words(words)
        remaining = words.remaining()
        is_candidate = np.zeros(len(texts), bool)
        for length in self._lengths:
            ngrams = ngram_hashes(hashes, remaining, length)
            positions = np.flatnonzero(remaining >= length)
            for probe in range(_NUM_PROBES):
                byte_indices, masks = self._cells(ngrams[positions], probe)
                positions = positions[self._bits[byte_indices] & masks > 0]
            is_candidate[words.owners(positions)] = True
        return pa.array(is_candidate)

    def _cells(self, hashes: np.ndarray, probe: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the byte indices and bit masks for one probe, using double hashing."""
        combined = hashes + np.uint64(probe) * (hashes >> 32 | 1)
        return (combined >> 3) % len(self._bits), (1 << (combined & 7)).astype(np.uint8)


def _hash_words(words: Words) -> np.ndarray:
    vocabulary, codes = words.distinct()
    return hash_values(vocabulary)[codes]
