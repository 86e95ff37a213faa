"""A binary linear-chain conditional random field (CRF), vectorised over batches of sequences."""

from collections import deque
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np

from cartcast.llm.words import positions_within_groups

LBFGS_HISTORY_SIZE = 20
MAX_STEPS = 1000
GRADIENT_TOLERANCE = 1e-5


@dataclass(frozen=True)
class LinearChainCRF:
    """Binary CRF. `features @ weights` is label 1's emission score relative to 0; `transitions[a, b]` scores a -> b."""

    weights: np.ndarray
    transitions: np.ndarray

    def marginals(self, features: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Return P(label = 1) for each row of `features`, which concatenates sequences of the given `lengths`."""
        scores = features @ self.weights
        forward, backward = _forward_backward(scores, lengths, self.transitions)
        return _sigmoid(forward + scores + backward)


def fit_chain(
    features: np.ndarray, labels: np.ndarray, lengths: np.ndarray, l2_reg: float
) -> LinearChainCRF:
    """Fit a CRF by maximising the L2-regularised conditional likelihood. Empty input gives all-zero parameters."""

    def loss_fn(params: np.ndarray) -> tuple[float, np.ndarray]:
        nll, gradient = negative_log_likelihood(
            _unpack_parameters(params), features, labels, lengths
        )
        n_rows = max(len(labels), 1)
        return (nll + l2_reg * params @ params / 2) / n_rows, (
            gradient + l2_reg * params
        ) / n_rows

    return _unpack_parameters(_minimise_lbfgs(loss_fn, np.zeros(features.shape[1] + 4)))


def negative_log_likelihood(
    model: LinearChainCRF, features: np.ndarray, labels: np.ndarray, lengths: np.ndarray
) -> tuple[float, np.ndarray]:
    """Return the negative log-likelihood and its gradient with respect to the weights, then the transitions."""
    scores = features @ model.weights
    transitions = model.transitions
    forward, backward = _forward_backward(scores, lengths, transitions)
    successor_idx = np.flatnonzero(positions_within_groups(lengths) > 0)
    left = (forward + scores)[successor_idx - 1]
    right = (scores + backward)[successor_idx]
    log_partition = np.logaddexp(transitions[0, 0], left + transitions[1, 0]).sum()
    log_partition += np.logaddexp(
        0, (forward + scores)[np.cumsum(lengths[lengths > 0]) - 1]
    ).sum()
    pair_potentials = np.stack(
        [np.zeros_like(left), right, left, left + right]
    ) + transitions.reshape(4, 1)
    pair_potentials = np.exp(pair_potentials - pair_potentials.max(axis=0))
    observed_counts = np.bincount(
        2 * labels[successor_idx - 1] + labels[successor_idx], minlength=4
    )
    weight_gradient = (_sigmoid(forward + scores + backward) - labels) @ features
    transition_gradient = (pair_potentials / pair_potentials.sum(axis=0)).sum(
        axis=1
    ) - observed_counts
    nll = log_partition - scores @ labels - observed_counts @ transitions.ravel()
    return nll, np.concatenate([weight_gradient, transition_gradient])


def _unpack_parameters(params: np.ndarray) -> LinearChainCRF:
    return LinearChainCRF(params[:-4], params[-4:].reshape(2, 2))


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(log_odds / 2)) / 2


def _forward_backward(
    scores: np.ndarray, lengths: np.ndarray, transitions: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the forward and backward messages for each row as log odds."""
    return (
        _compute_messages(scores, lengths, transitions),
        _compute_messages(scores[::-1], lengths[::-1], transitions.T)[::-1],
    )


def _compute_messages(
    scores: np.ndarray, lengths: np.ndarray, transitions: np.ndarray
) -> np.ndarray:
    (trans_00, trans_01), (trans_10, trans_11) = transitions
    messages = np.zeros(len(scores))
    ends = np.cumsum(lengths)
    row_idx = ends - lengths + 1
    while (is_active := row_idx < ends).any():
        row_idx = row_idx[is_active]
        ends = ends[is_active]
        log_odds = messages[row_idx - 1] + scores[row_idx - 1]
        messages[row_idx] = np.logaddexp(trans_01, log_odds + trans_11) - np.logaddexp(
            trans_00, log_odds + trans_10
        )
        row_idx += 1
    return messages


def _minimise_lbfgs(
    loss_fn: Callable[[np.ndarray], tuple[float, np.ndarray]], params: np.ndarray
) -> np.ndarray:
    """Minimise a strictly convex loss using L-BFGS with a backtracking line search."""
    history: deque[tuple[np.ndarray, np.ndarray]] = deque(maxlen=LBFGS_HISTORY_SIZE)
    loss, gradient = loss_fn(params)
    for _ in range(MAX_STEPS):
        if np.abs(gradient).max() < GRADIENT_TOLERANCE:
            return params
        step = -_apply_inverse_hessian(gradient, list(history))
        while (trial := loss_fn(params + step))[0] > loss + 1e-4 * gradient @ step:
            step /= 2
        history.append((step, trial[1] - gradient))
        params, (loss, gradient) = params + step, trial
    raise ArithmeticError(f"the chain model did not converge in {MAX_STEPS} steps")


def _apply_inverse_hessian(
    vector: np.ndarray, history: list[tuple[np.ndarray, np.ndarray]]
) -> np.ndarray:
    alphas = []
    for step, gradient_delta in reversed(history):
        alphas.append(step @ vector / (step @ gradient_delta))
        vector = vector - alphas[-1] * gradient_delta
    for step, gradient_delta in history[-1:]:
        vector = vector * (step @ gradient_delta) / (gradient_delta @ gradient_delta)
    for (step, gradient_delta), alpha in zip(history, reversed(alphas)):
        vector = (
            vector + (alpha - gradient_delta @ vector / (step @ gradient_delta)) * step
        )
    return vector
