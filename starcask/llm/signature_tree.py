"""All-pairs set similarity search within one task, using dual traversal of a signature tree."""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

FAN_OUT = 4

# Maximum number of 64-bit bitmap words to compare per batch.
_BATCH_WORDS = 1 << 17

Pairs = tuple[np.ndarray, np.ndarray]


class Nodes(NamedTuple):
    """One level of the tree, with one row per node. The leaf level has one node per set.

    Attributes:
        tokens: Bitmap of the union of the tokens of all sets in the subtree.
        smallest, largest: Minimum and maximum set size in the subtree.
        marks: Bitmap of the marks common to all sets in the subtree. Sets that share a mark are
            never paired.
    """

    tokens: np.ndarray
    smallest: np.ndarray
    largest: np.ndarray
    marks: np.ndarray

    def parents(self) -> "Nodes":
        """Build the parent level by merging each group of `FAN_OUT` nodes."""
        offsets = np.arange(0, len(self.tokens), FAN_OUT)
        reducers = np.bitwise_or, np.minimum, np.maximum, np.bitwise_and
        return Nodes(
            *(
                reducer.reduceat(field, offsets)
                for reducer, field in zip(reducers, self)
            )
        )

    def promising(
        self, left: np.ndarray, right: np.ndarray, threshold_pct: int
    ) -> Pairs:
        """Return the node pairs with no shared mark whose Jaccard upper bound meets the threshold."""
        no_shared_mark = ~(self.marks[left] & self.marks[right]).any(axis=1)
        left = left[no_shared_mark]
        right = right[no_shared_mark]
        num_shared = np.bitwise_count(self.tokens[left] & self.tokens[right]).sum(
            axis=1, dtype=int
        )
        overlap = np.minimum(
            num_shared, np.minimum(self.largest[left], self.largest[right])
        )
        sizes = np.maximum(self.smallest[left], overlap) + np.maximum(
            self.smallest[right], overlap
        )
        meets_threshold = 100 * overlap >= threshold_pct * (sizes - overlap)
        return left[meets_threshold], right[meets_threshold]


def build_shared_bitmaps(sets: pa.ListArray) -> np.ndarray:
    """Build a bitmap per set, with one bit for each value that occurs in at least two sets.

    There are no bit collisions, so the number of bits two sets share is their exact overlap.
    """
    codes = sets.flatten().dictionary_encode().indices.to_numpy()
    is_shared = np.bincount(codes) > 1
    width = is_shared.sum() // 64 + 1
    keep_mask = is_shared[codes]
    set_indices = np.repeat(np.arange(len(sets)), sets.value_lengths().to_numpy())[
        keep_mask
    ]
    bits = (np.cumsum(is_shared) - 1)[codes[keep_mask]]
    bitmaps = np.zeros(len(sets) * width, np.uint64)
    np.add.at(
        bitmaps, set_indices * width + bits // 64, (1 << bits % 64).view(np.uint64)
    )
    return bitmaps.reshape(len(sets), width)


def find_similar_pairs(leaves: Nodes, threshold_pct: int) -> Iterator[Pairs]:
    """Yield batches of all leaf pairs with Jaccard similarity of at least ``threshold_pct`` percent.

    Each pair has the lower index first. The tree is traversed against itself, depth first from the
    root. Pruning works best when similar sets are adjacent. At the leaf level, the upper bound is
    the exact similarity.
    """
    levels = [leaves]
    while len(levels[-1].tokens) > 1:
        levels.append(levels[-1].parents())
    batch_size = max(
        _BATCH_WORDS // (leaves.tokens.shape[1] + leaves.marks.shape[1]), 1
    )
    left_child, right_child = np.divmod(np.arange(FAN_OUT**2), FAN_OUT)
    stack = [(len(levels) - 1, np.zeros(1, int), np.zeros(1, int))]
    while stack:
        level, left, right = stack.pop()
        left, right = levels[level].promising(left, right, threshold_pct)
        if level == 0:
            yield left[left < right], right[left < right]
            continue
        left = (left[:, None] * FAN_OUT + left_child).ravel()
        right = (right[:, None] * FAN_OUT + right_child).ravel()
        is_valid = (left <= right) & (right < len(levels[level - 1].tokens))
        left, right = left[is_valid], right[is_valid]
        for i in range(0, len(left), batch_size):
            stack.append(
                (level - 1, left[i : i + batch_size], right[i : i + batch_size])
            )
