"""Subword segmentation lattices over a fixed vocabulary, with forward-backward inference."""

from collections.abc import Iterable
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from starcask.llm.words import lengths_to_offsets

# A trie edge key packs the parent node id above a label, which is a byte or the _NO_BYTE sentinel.
_NO_BYTE, _LABEL_BITS = 256, 9
# Maximum shared prefix length in bytes. Few words have a longer common prefix.
_SHARED_BYTES = 32


class Vocabulary:
    """Byte-level subword pieces, stored reversed in a trie.

    All single bytes are included so that any word can be segmented.
    """

    def __init__(self, pieces: Iterable[bytes]):
        self.pieces = sorted({*pieces, *(bytes([byte]) for byte in range(256))} - {b""})
        piece_ids = {
            piece[::-1]: piece_id for piece_id, piece in enumerate(self.pieces)
        }
        paths = {piece[:end] for piece in piece_ids for end in range(len(piece) + 1)}
        # Breadth-first order keeps the edge keys sorted, and edge n leads to state n + 1.
        ordered = sorted(paths, key=lambda path: (len(path), path))
        states = {path: state for state, path in enumerate(ordered)}
        self._keys = np.array(
            [states[path[:-1]] << _LABEL_BITS | path[-1] for path in ordered[1:]]
        )
        self._complete = np.array(
            [piece_ids.get(path, -1) for path in ordered], np.int32
        )

    def __len__(self) -> int:
        return len(self.pieces)

    def occurrences(self, parents: np.ndarray, labels: np.ndarray) -> list[np.ndarray]:
        """Return the start node, end node and id of every piece found in a byte prefix tree."""
        ends = np.flatnonzero(labels != _NO_BYTE)
        starts = parents[ends]
        states = labels[ends] + 1
        matches = []
        while len(ends):
            piece_ids = self._complete[states]
            terminal = np.flatnonzero(piece_ids >= 0)
            matches.append((starts[terminal], ends[terminal], piece_ids[terminal]))
            # Many nodes follow the same edge, so look up each distinct key only once.
            keys, codes = _dictionary_encode(states << _LABEL_BITS | labels[starts])
            edges = np.searchsorted(self._keys, keys).clip(max=len(self._keys) - 1)
            states = np.where(self._keys[edges] == keys, edges + 1, 0)[codes]
            active = np.flatnonzero(states)
            starts = parents[starts[active]]
            ends = ends[active]
            states = states[active]
        return [np.concatenate(column) for column in zip(*matches)]


class Lattice:
    """Lattice of space-prefixed words, with a node per prefix and an edge per piece occurrence.

    Words share the nodes of their common prefixes. Nodes are ordered by prefix length, and the
    edges into nodes of the same length form a layer, which is computed in one vectorized step.
    """

    def __init__(self, words: pa.Array, vocabulary: Vocabulary):
        keys, bounds, self._words = _build_prefix_tree(words)
        edges = vocabulary.occurrences(*np.divmod(keys, 1 << _LABEL_BITS))
        order = np.argsort(edges[1], kind="stable")
        self._starts, self._ends, self._pieces = (column[order] for column in edges)
        self._first_edges = lengths_to_offsets(np.bincount(self._ends))
        self._layers = [
            (
                slice(start, stop),
                slice(self._first_edges[start], self._first_edges[stop]),
            )
            for start, stop in pairwise(bounds)
        ]

    def log_likelihoods(self, log_probs: np.ndarray) -> np.ndarray:
        """Return each word's log likelihood over all segmentations, per ``log_probs`` column."""
        return self._forward(log_probs)[self._words]

    def expected_uses(
        self, log_probs: np.ndarray, word_counts: np.ndarray
    ) -> np.ndarray:
        """Return the expected count of each piece, given the word counts.

        Each word's count propagates backward from its node, split across edges by their posteriors.
        """
        alpha = self._forward(log_probs[:, None])[:, 0]
        edge_weights = np.exp(
            alpha[self._starts] + log_probs[self._pieces] - alpha[self._ends]
        )
        node_counts = np.bincount(self._words, word_counts, len(alpha))
        for _, edges in reversed(self._layers):
            edge_weights[edges] *= node_counts[self._ends[edges]]
            np.add.at(node_counts, self._starts[edges], edge_weights[edges])
        return np.bincount(self._pieces, edge_weights, len(log_probs))

    def _forward(self, log_probs: np.ndarray) -> np.ndarray:
        """Compute the log of the total probability of all paths to each node."""
        # Calling take() on a strided array would copy the whole array for every layer.
        log_probs = np.ascontiguousarray(log_probs)
        alpha = np.zeros((len(self._first_edges) - 1, log_probs.shape[1]))
        for nodes, edges in self._layers:
            scores = alpha.take(self._starts[edges], 0) + log_probs.take(
                self._pieces[edges], 0
            )
            alpha[nodes] = np.logaddexp.reduceat(
                scores, self._first_edges[nodes] - edges.start
            )
        return alpha


def _build_prefix_tree(words: pa.Array) -> tuple[np.ndarray, list[int], np.ndarray]:
    """Return each node's incoming edge key, the layer boundaries and each word's terminal node.

    Beyond `_SHARED_BYTES`, each word gets its own chain of nodes. All chains are built in one step.
    """
    lengths = pc.binary_length(words).to_numpy()
    offsets = lengths_to_offsets(lengths)
    data = np.frombuffer(b"".join(words.to_numpy(zero_copy_only=False)), np.uint8)
    keys, bounds = [[_NO_BYTE, ord(" ")]], [1, 2]
    leaves = np.ones(len(words), np.int64)
    active = np.flatnonzero(lengths)
    for depth in range(min(lengths.max(initial=0), _SHARED_BYTES)):
        labels = data[offsets[active] + depth]
        layer_keys, codes = _dictionary_encode(leaves[active] << _LABEL_BITS | labels)
        leaves[active] = bounds[-1] + codes
        keys.append(layer_keys)
        bounds.append(bounds[-1] + len(layer_keys))
        active = active[lengths[active] > depth + 1]

    suffix_lengths = lengths[active] - _SHARED_BYTES
    suffix_offsets = lengths_to_offsets(suffix_lengths)
    positions = np.arange(suffix_offsets[-1]) - np.repeat(
        suffix_offsets[:-1], suffix_lengths
    )
    labels = data[
        np.repeat(offsets[active] + _SHARED_BYTES, suffix_lengths) + positions
    ]
    layer_order = np.argsort(positions, kind="stable")
    nodes = bounds[-1] + np.argsort(layer_order)
    parents = np.roll(nodes, 1)
    parents[suffix_offsets[:-1]] = leaves[active]
    leaves[active] = nodes[suffix_offsets[1:] - 1]
    keys.append((parents << _LABEL_BITS | labels)[layer_order])
    bounds += (bounds[-1] + np.bincount(positions).cumsum()).tolist()
    return np.concatenate(keys), bounds, leaves


def _dictionary_encode(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    encoded = pa.array(keys).dictionary_encode()
    return encoded.dictionary.to_numpy(), encoded.indices.to_numpy()
