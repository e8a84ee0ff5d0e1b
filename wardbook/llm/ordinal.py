"""Cumulative-link (proportional odds) regression on sparse features.

P(grade >= k) = sigmoid(score - threshold[k]), where the score is a linear combination of the
features and the thresholds are increasing. An L1 penalty performs feature selection.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Callable
from dataclasses import dataclass, replace

import numpy as np

Objective = Callable[[np.ndarray], tuple[float, np.ndarray]]

_STEPS, _MEMORY, _TOLERANCE = 400, 10, 1e-5
# A small L2 penalty keeps the thresholds finite when the grades are perfectly separable.
_RIDGE_PENALTY = 1e-3
# Smoothing pseudocount added to each feature when comparing rates, distributed like the totals.
_PRIOR_COUNT = 4.0


@dataclass(frozen=True)
class SparseExamples:
    """A sparse matrix in COO format (`rows`, `features`, `values`) with an ordinal level per row."""

    rows: np.ndarray
    features: np.ndarray
    values: np.ndarray
    levels: np.ndarray


def fit_on_counts(
    examples: SparseExamples, penalty: float
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Run `fit_cumulative_link` on count features, penalising discriminative features less.

    Each feature is scaled by the largest log ratio between its rate at one level and at the levels
    above (Wang and Manning, "Baselines and bigrams", 2012). A rare word specific to one grade can
    thus be learned from a few examples, while a word equally common in all grades is unlikely to
    get a weight by chance. The returned weights apply to the unscaled values.
    """
    feature_ids, columns = np.unique(examples.features, return_inverse=True)
    flat_indices = examples.levels[examples.rows] * len(feature_ids) + columns
    shape = (int(examples.levels.max()) + 1, len(feature_ids))
    counts = np.bincount(flat_indices, examples.values, shape[0] * shape[1]).reshape(
        shape
    )
    scales = np.zeros(len(feature_ids))
    for level in range(1, len(counts)):
        split_counts = np.stack([counts[level - 1], counts[level:].sum(axis=0)])
        totals = split_counts.sum(axis=1, keepdims=True) + 1
        log_lower, log_upper = np.log(
            split_counts * (totals.sum() / totals) + _PRIOR_COUNT
        )
        scales = np.maximum(scales, np.abs(log_lower - log_upper))
    scaled = replace(
        examples, features=columns, values=examples.values * scales[columns]
    )
    selected, weights, thresholds = fit_cumulative_link(scaled, penalty)
    return feature_ids[selected], weights * scales[selected], thresholds


def fit_cumulative_link(
    examples: SparseExamples, penalty: float
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Fit the model; return sorted features with nonzero weight, their weights and the thresholds."""
    feature_ids, columns = np.unique(examples.features, return_inverse=True)
    # A feature's L1 norm bounds its gradient, so its weight stays zero unless that exceeds the penalty.
    feature_mask = (
        np.bincount(columns, np.abs(examples.values), len(feature_ids)) > penalty
    )
    entry_mask = feature_mask[columns]
    rows, values, feature_ids = (
        examples.rows[entry_mask],
        examples.values[entry_mask],
        feature_ids[feature_mask],
    )
    columns = (np.cumsum(feature_mask) - 1)[columns[entry_mask]]
    levels = examples.levels
    num_thresholds = int(examples.levels.max())

    def compute_thresholds(params: np.ndarray) -> np.ndarray:
        return np.cumsum(
            np.append(params[:1], np.logaddexp(0, params[1:num_thresholds]))
        )

    def objective(params: np.ndarray) -> tuple[float, np.ndarray]:
        scores = np.bincount(
            rows, params[num_thresholds:][columns] * values, len(levels)
        )
        cutpoints = np.concatenate([[-np.inf], compute_thresholds(params), [np.inf]])
        lower_margin = scores - cutpoints[levels]
        upper_margin = cutpoints[levels + 1] - scores
        # sigmoid(lower_margin) - sigmoid(-upper_margin), factored to avoid catastrophic cancellation.
        gap_factor = np.maximum(-np.expm1(-lower_margin - upper_margin), 1e-300)
        loss = (
            np.logaddexp(0, -lower_margin)
            + np.logaddexp(0, -upper_margin)
            - np.log(gap_factor)
        )
        p_below = _sigmoid(-lower_margin)
        p_above = _sigmoid(-upper_margin)
        gap_term = (1 - gap_factor) / gap_factor
        cutpoint_grad = (
            np.bincount(levels, p_below + gap_term)[1:]
            - np.bincount(levels, p_above + gap_term)[:-1]
        )
        gap_grad = np.cumsum(cutpoint_grad[::-1])[::-1] * np.append(
            1, _sigmoid(params[1:num_thresholds])
        )
        weight_grad = np.bincount(
            columns, (p_above - p_below)[rows] * values, len(feature_ids)
        )
        ridge_grad = _RIDGE_PENALTY * params
        return (
            loss.sum() + ridge_grad @ params / 2,
            np.append(gap_grad, weight_grad) + ridge_grad,
        )

    params = _minimise(
        objective,
        np.append(np.zeros(num_thresholds), np.full(len(feature_ids), penalty)),
    )
    weights = params[num_thresholds:]
    return feature_ids[weights != 0], weights[weights != 0], compute_thresholds(params)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -x))


def _minimise(objective: Objective, penalties: np.ndarray) -> np.ndarray:
    """Minimise `objective` plus an L1 term by orthant-wise L-BFGS (Andrew and Gao, 2007)."""
    params = np.zeros(len(penalties))
    unpenalised = penalties == 0
    loss, grad = objective(params)
    history = deque(maxlen=_MEMORY)
    recent_losses = deque([np.inf], maxlen=_MEMORY)
    for _ in range(_STEPS):
        grad_at_zero = np.sign(grad) * np.maximum(np.abs(grad) - penalties, 0)
        pseudo_grad = np.where(
            params == 0, grad_at_zero, grad + penalties * np.sign(params)
        )
        direction = -_apply_inverse_hessian(pseudo_grad, history)
        direction[~unpenalised & (direction * pseudo_grad >= 0)] = 0
        orthant = np.where(params == 0, -np.sign(pseudo_grad), np.sign(params))
        for step_size in 0.5 ** np.arange(40):
            trial_params = params + step_size * direction
            trial_params[~unpenalised & (np.sign(trial_params) != orthant)] = 0
            trial_loss, trial_grad = objective(trial_params)
            trial_loss += penalties @ np.abs(trial_params)
            if trial_loss <= loss + 1e-4 * pseudo_grad @ (trial_params - params):
                break
        if (trial_params - params) @ (trial_grad - grad) > 0:
            history.append((trial_params - params, trial_grad - grad))
        params = trial_params
        loss = trial_loss
        grad = trial_grad
        if recent_losses[0] - loss <= _MEMORY * _TOLERANCE * loss:
            break
        recent_losses.append(loss)
    return params


def _apply_inverse_hessian(grad: np.ndarray, history: deque) -> np.ndarray:
    """Multiply `grad` by the inverse Hessian estimated from `history` (L-BFGS two-loop recursion)."""
    if not history:
        return grad / max(np.linalg.norm(grad), 1)
    alphas = []
    for param_delta, grad_delta in reversed(history):
        alphas.append(param_delta @ grad / (param_delta @ grad_delta))
        grad = grad - alphas[-1] * grad_delta
    param_delta, grad_delta = history[-1]
    grad = grad * (param_delta @ grad_delta) / (grad_delta @ grad_delta)
    for (param_delta, grad_delta), alpha in zip(history, reversed(alphas)):
        grad = (
            grad
            + (alpha - grad_delta @ grad / (param_delta @ grad_delta)) * param_delta
        )
    return grad
