"""Vectorized tokenization of text batches into flat arrays, avoiding per-word Python loops."""

import re
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash


def bytes_matching(pattern: bytes) -> bytes:
    """Return all bytes that match a regex character class."""
    return b"".join(re.findall(pattern, bytes(range(256))))


WHITESPACE = bytes_matching(rb"[\x20\x09-\x0d]")
NON_ALPHANUMERIC = bytes_matching(rb"[^0-9A-Za-z\x80-\xff]")

_SHAPE_CLASSES = {b"X": rb"[A-Z]", b"x": rb"[a-z\x80-\xff]", b"d": rb"[0-9]"}
_SHAPE_TABLE = bytes(
    next(
        (
            symbol
            for symbol, pattern in _SHAPE_CLASSES.items()
            if re.match(pattern, byte)
        ),
        byte,
    )[0]
    for byte in (bytes([value]) for value in range(256))
)


class Words:
    """A batch of texts split into words on ``separators``, which must be ASCII and include newline.

    Attributes:
        values: The words of all texts in order, as bytes. A-Z is lowercased if ``fold_case``.
        bounds: Word offsets. The words of text ``t`` are ``values[bounds[t] : bounds[t + 1]]``.
        counts: The word count of each text.
        data: The concatenated UTF-8 texts, separated and surrounded by newlines.
        starts, ends: The byte offsets of each word in ``data``.
    """

    def __init__(self, texts: pa.Array, separators: bytes, fold_case: bool = True):
        encoded = texts.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
        joined = b"\n".join([b"", *encoded, b""])
        in_word = np.frombuffer(
            joined.translate(bytes(byte not in separators for byte in range(256))), bool
        )
        boundaries = np.flatnonzero(in_word[1:] != in_word[:-1]) + 1
        content = joined.translate(None, separators)
        self._origins = np.cumsum([1, *(len(text) + 1 for text in encoded)])
        self.data = np.frombuffer(joined, np.uint8)
        self.starts = boundaries[::2]
        self.ends = boundaries[1::2]
        self.values = _binary_array(
            content.lower() if fold_case else content,
            lengths_to_offsets(self.ends - self.starts),
        )
        self.bounds = np.searchsorted(boundaries, self._origins) // 2
        self.counts = np.diff(self.bounds)

    def __len__(self) -> int:
        return len(self.starts)

    def distinct(self) -> tuple[pa.Array, np.ndarray]:
        """Dictionary-encode the words, returning the vocabulary and each word's index in it."""
        encoded = self.values.dictionary_encode()
        return encoded.dictionary, encoded.indices.to_numpy()

    def owners(self, word_indices: np.ndarray) -> np.ndarray:
        """Return the index of the text that contains each given word."""
        return np.searchsorted(self.bounds, word_indices, side="right") - 1

    def remaining(self) -> np.ndarray:
        """Return the number of words from each word to the end of its text, inclusive."""
        return np.repeat(self.bounds[1:], self.counts) - np.arange(len(self))

    def spans(
        self, first_words: np.ndarray, end_words: np.ndarray, **extra_fields
    ) -> pa.ListArray:
        """Convert word ranges, which must be ordered by text, to one list of span structs per text.

        Each struct has the ``extra_fields``, then ``first_word`` and ``end_word``, then ``start``
        and ``end`` in code points. Offsets are 0-based within the text, and ends are exclusive.
        """
        text_indices = self.owners(first_words)
        continuation_offsets = np.flatnonzero(self.data & 0xC0 == 0x80)
        text_start, start, end = (
            offsets - np.searchsorted(continuation_offsets, offsets)
            for offsets in (
                self._origins[text_indices],
                self.starts[first_words],
                self.ends[end_words - 1],
            )
        )
        structs = to_struct_array(
            **extra_fields,
            first_word=first_words - self.bounds[text_indices],
            end_word=end_words - self.bounds[text_indices],
            start=start - text_start,
            end=end - text_start,
        )
        spans_per_text = np.bincount(text_indices, minlength=len(self.counts))
        return pa.ListArray.from_arrays(lengths_to_offsets(spans_per_text), structs)


SPAN_FIELDS = "first_word: long, end_word: long, start: long, end: long"


def to_struct_array(**fields) -> pa.StructArray:
    """Combine equal-length arrays into a struct array."""
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert lengths to cumulative start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def lookup_indices(values: pa.Array, vocabulary: pa.Array) -> np.ndarray:
    """Return each value's index in the vocabulary, or -1 if it is missing."""
    return pc.index_in(values, vocabulary).fill_null(-1).to_numpy()


def hash_values(values: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of each byte string."""
    strings = values.to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxhash.xxh3_64_intdigest, strings), np.uint64, len(values))


def to_word_shapes(values: pa.Array) -> pa.Array:
    """Convert words to shapes: d per digit, X per run of A-Z and x per run of other letters."""
    offsets = lengths_to_offsets(pc.binary_length(values).to_numpy())
    joined = b"".join(values.to_numpy(zero_copy_only=False))
    symbols = np.frombuffer(joined.translate(_SHAPE_TABLE), np.uint8)
    keep_mask = np.ones(len(symbols) + 1, bool)
    keep_mask[1:-1] = (symbols[1:] != symbols[:-1]) | (symbols[1:] | 0x20 != ord("x"))
    keep_mask[offsets] = True
    indices = np.flatnonzero(keep_mask[:-1])
    return _binary_array(symbols[indices], np.searchsorted(indices, offsets))


def ngram_hashes(hashes: np.ndarray, remaining: np.ndarray, n: int) -> np.ndarray:
    """Hash the n-gram starting at each word, truncating it at the end of its text."""
    ngrams = np.full(len(hashes), n, np.uint64)
    for offset in range(n):
        in_bounds = slice(max(len(hashes) - offset, 0))
        ngrams[in_bounds] += hashes[offset:] * (remaining[in_bounds] > offset)
        ngrams ^= ngrams >> np.uint64(29)
        ngrams *= np.uint64(0x9E3779B97F4A7C15)
    return ngrams


def distinct_per_text(values: np.ndarray, bounds: np.ndarray) -> pa.ListArray:
    """Return the sorted distinct values between consecutive bounds. Sorts ``values`` in place."""
    for start, stop in pairwise(bounds.tolist()):
        values[start:stop].sort()
    keep_mask = np.ones(len(values) + 1, bool)
    keep_mask[1:-1] = values[1:] != values[:-1]
    keep_mask[bounds] = True
    indices = np.flatnonzero(keep_mask[:-1])
    return pa.ListArray.from_arrays(np.searchsorted(indices, bounds), values[indices])


def _binary_array(content, offsets: np.ndarray) -> pa.Array:
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(content)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)
