"""NBSVM quality classifier: a linear SVM over binary n-gram features scaled by Naive Bayes ratios.

The model is from Wang and Manning, "Baselines and Bigrams" (2012), and the solver from Hsieh et
al., "A Dual Coordinate Descent Method for Large-scale Linear SVM" (2008). It is fitted on a bounded
sample of the labelled documents. Scoring is one pass over the corpus without a shuffle.
"""

from collections.abc import Sequence
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starcask.llm.documents import deduplicate_by_id, map_text_chunks
from starcask.llm.words import (
    WHITESPACE,
    Words,
    distinct_per_text,
    hash_values,
    ngram_hashes,
    to_word_shapes,
)
from starcask.sources.folders import materialize

MAX_SAMPLE_ROWS = 8_000
MAX_SAMPLE_NONZEROS = 8_000_000

# Word n-grams and word-shape n-grams each get a separate hash space of this many bits.
_FEATURE_HASH_BITS = 18
_NUM_FEATURES = 2 << _FEATURE_HASH_BITS
_CALIBRATION_FOLDS = 3
_MAX_EPOCHS = 30
_TOLERANCE = 0.05

# Sparse feature vector for one text, as (indices, values).
Vector = tuple[np.ndarray, np.ndarray]


class QualityModel(NamedTuple):
    """A linear model over n-gram features, with the log-count ratios folded into the weights."""

    weights: np.ndarray
    bias: float

    def margins(self, vectors: Sequence[Vector]) -> np.ndarray:
        """Evaluate the decision function for each vector."""
        dot_products = [self.weights[indices] @ values for indices, values in vectors]
        return np.array(dot_products, float) + self.bias


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    label: str = "quality",
    cost: float = 1.0,
    max_rows: int = MAX_SAMPLE_ROWS,
    max_nonzeros: int = MAX_SAMPLE_NONZEROS,
) -> QualityModel:
    """Train a binary classifier on the ``label`` column, with margins calibrated to log odds.

    Labels other than 0 and 1, null ids and labels without a document are ignored. An id with both
    labels counts as 0, and duplicate ids give one example, using the text that sorts first. If
    either class is missing, the model predicts the smoothed positive rate for every text, which is
    0.5 when there are no examples.

    Args:
        cost: Hinge loss penalty (the SVM's C parameter).
        max_rows: Maximum number of labelled documents to train on, selected in order of id hash.
        max_nonzeros: Maximum total of nonzero features in the sample. Texts are never truncated.
    """
    vectors, is_positive = _sample_training_data(
        docs, labels, label, max_rows, max_nonzeros
    )
    if is_positive.all() or not is_positive.any():
        return QualityModel(
            np.zeros(_NUM_FEATURES),
            np.log((is_positive.sum() + 1) / ((~is_positive).sum() + 1)),
        )
    # Margins on training data are overconfident, so calibrate on out-of-fold margins.
    folds = np.argsort(np.argsort(is_positive, kind="stable")) % _CALIBRATION_FOLDS
    oof_margins = np.zeros(len(is_positive))
    for fold in range(_CALIBRATION_FOLDS):
        train_rows, test_rows = np.flatnonzero(folds != fold), np.flatnonzero(
            folds == fold
        )
        fold_model = _fit_nbsvm(
            [vectors[row] for row in train_rows], is_positive[train_rows], cost
        )
        oof_margins[test_rows] = fold_model.margins([vectors[row] for row in test_rows])
    slope, intercept = _fit_platt_scaling(oof_margins, is_positive)
    model = _fit_nbsvm(vectors, is_positive, cost)
    return QualityModel(slope * model.weights, slope * model.bias + intercept)


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Add ``score``, the probability of label 1, computed solely from the full text.

    A null or empty text has no features, so its score depends only on the bias.
    """

    def score_texts(texts: pa.Array) -> pa.Array:
        return pa.array(
            _sigmoid(model.margins(_to_normalized_vectors(_extract_features(texts))))
        )

    return docs.withColumn("score", map_text_chunks(score_texts, "double"))


def _extract_features(texts: pa.Array) -> pa.ListArray:
    """Return each text's distinct hashed word n-grams (n = 1, 2) and word-shape n-grams (n = 1 to 3).

    A shape also encodes whether its word repeats the previous one. Shapes generalize to unseen words.
    """
    words = Words(texts, WHITESPACE, fold_case=False)
    vocab, codes = words.distinct()
    remaining = words.remaining()
    shapes = hash_values(to_word_shapes(vocab))[codes]
    shapes[1:] += (codes[1:] == codes[:-1]) & (remaining[:-1] > 1)
    feature_groups = (hash_values(vocab)[codes], (1, 2)), (shapes, (1, 2, 3))
    features = [
        (
            ngram_hashes(hashes, remaining, n) >> np.uint64(64 - _FEATURE_HASH_BITS)
        ).astype(np.int32)
        + (group_index << _FEATURE_HASH_BITS)
        for group_index, (hashes, orders) in enumerate(feature_groups)
        for n in orders
    ]
    return distinct_per_text(
        np.column_stack(features).ravel(), words.bounds * len(features)
    )


def _to_normalized_vectors(features: pa.ListArray) -> list[Vector]:
    """L2-normalize each text's word and shape features separately, so long texts do not dominate."""
    flat_indices = features.values.to_numpy()
    vectors = []
    for start, stop in pairwise(features.offsets.to_pylist()):
        indices = flat_indices[start:stop]
        num_word_features = indices.searchsorted(1 << _FEATURE_HASH_BITS)
        sizes = np.array([num_word_features, len(indices) - num_word_features])
        vectors.append((indices, np.repeat(np.float32(sizes.clip(1) ** -0.5), sizes)))
    return vectors


def _sample_training_data(
    docs: DataFrame, labels: DataFrame, label: str, max_rows: int, max_nonzeros: int
) -> tuple[list[Vector], np.ndarray]:
    """Sample by id first, so that features are extracted only for the sampled documents."""
    sampled_labels = (
        labels.filter(F.col(label).isin(0, 1))
        .groupBy("doc_id")
        .agg((F.min(label) == 1).alias("good"))
        .join(docs.select("doc_id"), "doc_id", "semi")
        .withColumn("draw", F.xxhash64("doc_id"))
        .orderBy("draw")
        .limit(max_rows)
    )
    texts = docs.select("doc_id", "text").join(
        F.broadcast(materialize(sampled_labels)), "doc_id"
    )
    features = map_text_chunks(_extract_features, "array<int>").alias("features")
    examples = materialize(deduplicate_by_id(texts).select("draw", "good", features))
    feature_counts = examples.select("draw", F.size("features")).collect()
    id_hashes, sizes = np.array(sorted(feature_counts), np.int64).reshape(-1, 2).T
    selected_hashes = id_hashes[sizes.cumsum() <= max_nonzeros]
    if not len(selected_hashes):
        return [], np.zeros(0, bool)
    table = examples.filter(F.col("draw") <= int(selected_hashes[-1])).toArrow()
    vectors = [
        vector
        for chunk in table["features"].chunks
        for vector in _to_normalized_vectors(chunk)
    ]
    order = np.argsort(table["draw"].to_numpy())
    return [vectors[row] for row in order], table["good"].to_numpy()[order]


def log_count_ratios(vectors: Sequence[Vector], is_positive: np.ndarray) -> np.ndarray:
    """Return each feature's smoothed positive-to-negative log-count ratio, or 0 if it is unseen."""
    counts = np.zeros((2, _NUM_FEATURES))
    for (indices, _), label in zip(vectors, is_positive.astype(int)):
        counts[label, indices] += 1
    seen = counts.any(axis=0)
    frequencies = (counts[:, seen] + 1) / (counts[:, seen] + 1).sum(
        axis=1, keepdims=True
    )
    ratios = np.zeros(_NUM_FEATURES, np.float32)
    ratios[seen] = np.log(frequencies[1] / frequencies[0])
    return ratios


def minimize_hinge_loss(
    vectors: Sequence[Vector], is_positive: np.ndarray, cost: float
) -> tuple[np.ndarray, float]:
    """Fit a linear SVM by dual coordinate descent and return its weights and bias."""
    signs = np.where(is_positive, 1.0, -1.0).tolist()
    hessian_diag = [float(values @ values) + 1 for _, values in vectors]
    duals = [0.0] * len(vectors)
    weights = np.zeros(_NUM_FEATURES)
    bias = 0.0
    rng = np.random.default_rng(0)
    for _ in range(_MAX_EPOCHS):
        max_update = 0.0
        for row in rng.permutation(len(vectors)).tolist():
            indices, values = vectors[row]
            gradient = signs[row] * (float(weights.take(indices) @ values) + bias) - 1
            step = (
                min(max(duals[row] - gradient / hessian_diag[row], 0.0), cost)
                - duals[row]
            )
            if step:
                duals[row] += step
                weights[indices] += step * signs[row] * values
                bias += step * signs[row]
                max_update = max(max_update, abs(step) * hessian_diag[row])
        if max_update < _TOLERANCE:
            break
    return weights, bias


def _fit_nbsvm(
    vectors: Sequence[Vector], is_positive: np.ndarray, cost: float
) -> QualityModel:
    ratios = log_count_ratios(vectors, is_positive)
    scaled = [(indices, values * ratios[indices]) for indices, values in vectors]
    weights, bias = minimize_hinge_loss(scaled, is_positive, cost)
    return QualityModel(weights * ratios, bias)


def _fit_platt_scaling(margins: np.ndarray, is_positive: np.ndarray) -> np.ndarray:
    """Fit the slope and intercept that map margins to log odds, using damped Newton steps.

    Weak L2 regularization towards the identity mapping keeps the fit stable on small samples.
    """
    targets = np.where(
        is_positive, 1 - 1 / (is_positive.sum() + 2), 1 / ((~is_positive).sum() + 2)
    )
    inputs = np.column_stack([margins, np.ones(len(margins))])
    params = prior = np.array([1.0, 0.0])
    for _ in range(100):
        predicted = _sigmoid(inputs @ params)
        gradient = inputs.T @ (predicted - targets) + (params - prior)
        hessian = (inputs.T * predicted * (1 - predicted)) @ inputs + np.eye(2)
        params = params - 0.5 * np.linalg.solve(hessian, gradient)
    return params


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))
