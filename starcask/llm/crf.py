"""A linear-chain conditional random field (CRF) over batches of sequences.

Sequences are concatenated into flat arrays with one row per token. Each time step is vectorized
over a batch sorted by descending length, so no padding or truncation is needed.
"""

from collections.abc import Iterator

import numpy as np

_BATCH_SEQUENCES = 1024
_LEARNING_RATE = 0.3


def viterbi(
    emissions: np.ndarray, transitions: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Return the labels of the highest-scoring path through each sequence.

    Args:
        emissions: Emission scores of shape ``(n_tokens, n_labels)``.
        transitions: Transition scores, indexed by ``[from_label, to_label]``.
        lengths: The number of tokens in each sequence.
    """
    labels = np.zeros(len(emissions), np.int64)
    for steps in _iter_batches(lengths):
        trellis = []
        for indices in steps:
            scores = emissions.take(indices, axis=0).T.copy()
            if trellis:
                scores += (
                    trellis[-1][:, None, : len(indices)] + transitions[:, :, None]
                ).max(axis=0)
            trellis.append(scores)
        next_labels = labels[:0]
        for indices, scores in zip(reversed(steps), reversed(trellis)):
            scores[:, : len(next_labels)] += transitions.take(next_labels, axis=1)
            labels[indices] = next_labels = scores.argmax(axis=0)
    return labels


def forward_backward(
    emissions: np.ndarray, transitions: np.ndarray, lengths: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each token's marginal label probabilities and the expected transition counts."""
    potentials = np.exp(emissions - emissions.max(axis=1, keepdims=True))
    exp_trans = np.exp(transitions)
    alpha = potentials.copy()
    beta = np.ones_like(potentials)
    counts = np.zeros_like(exp_trans)
    for steps in _iter_batches(lengths):
        for indices in steps[1:]:
            alpha[indices] = _normalize_rows(
                alpha[indices - 1] @ exp_trans * potentials[indices]
            )
        for indices in reversed(steps[1:]):
            weighted_beta = potentials[indices] * beta[indices]
            prev_beta = weighted_beta @ exp_trans.T
            normalizers = (alpha[indices - 1] * prev_beta).sum(axis=1, keepdims=True)
            counts += exp_trans * ((alpha[indices - 1] / normalizers).T @ weighted_beta)
            beta[indices - 1] = _normalize_rows(prev_beta)
    return _normalize_rows(alpha * beta), counts


def fit_crf(
    features: np.ndarray,
    labels: np.ndarray,
    lengths: np.ndarray,
    shape: tuple[int, int],
    l2_penalty: float = 0.05,
    n_epochs: int = 60,
) -> tuple[np.ndarray, np.ndarray]:
    """Fit emission and transition weights by maximizing the L2-regularized likelihood with Adam.

    Args:
        features: Feature indices, with one row per token.
        shape: ``(n_features, n_labels)``.
    """
    n_features, n_labels = shape
    one_hot = np.eye(n_labels)[labels]
    non_start_indices = np.setdiff1d(
        np.arange(len(labels)), np.cumsum(lengths) - lengths
    )
    observed = one_hot[non_start_indices - 1].T @ one_hot[non_start_indices]
    weights, first_moment, second_moment = np.zeros(
        (3, n_features + n_labels, n_labels)
    )
    flat_features = features.ravel()
    for epoch in range(1, n_epochs + 1):
        emissions = sum(weights.take(column, axis=0) for column in features.T)
        marginals, expected = forward_backward(emissions, weights[n_features:], lengths)
        emission_grads = [
            np.bincount(flat_features, np.repeat(error, features.shape[1]), n_features)
            for error in (marginals - one_hot).T
        ]
        gradient = (
            np.vstack([np.column_stack(emission_grads), expected - observed])
            + l2_penalty * weights
        )
        first_moment += 0.1 * (gradient - first_moment)
        second_moment += 0.1 * (gradient**2 - second_moment)
        weights -= (
            _LEARNING_RATE
            * first_moment
            / (np.sqrt(second_moment * (1 - 0.9**epoch)) + 1e-3)
        )
    return weights[:n_features], weights[n_features:]


def _iter_batches(lengths: np.ndarray) -> Iterator[list[np.ndarray]]:
    """Yield, for each batch of sequences, the token row indices at each time step."""
    offsets = np.cumsum(lengths) - lengths
    order = np.argsort(-lengths, kind="stable")
    for start in range(0, len(order), _BATCH_SEQUENCES):
        batch = order[start : start + _BATCH_SEQUENCES]
        batch_offsets = offsets[batch]
        active_counts = np.searchsorted(-lengths[batch], -np.arange(lengths[batch[0]]))
        yield [
            batch_offsets[:count] + step
            for step, count in enumerate(active_counts.tolist())
        ]


def _normalize_rows(rows: np.ndarray) -> np.ndarray:
    return rows / rows.sum(axis=1, keepdims=True)
