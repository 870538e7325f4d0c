"""A two-layer neural network for binary classification, calibrated with temperature scaling.

A network fitted to its training data is overconfident on unseen data, so a validation set is held out. It
selects the best epoch, and then the temperature by which all logits are divided (Guo et al. 2017).
"""

from __future__ import annotations

from dataclasses import dataclass, replace

import numpy as np

_BATCH_SIZE = 64
_LEARNING_RATE = 0.003
_WEIGHT_DECAY = 0.05
_MIN_EPOCHS = 12
_MIN_STEPS = 2000
_MAX_EPOCHS = 300
_TEMPERATURES = np.geomspace(0.05, 20, 241)


@dataclass(frozen=True)
class Network:
    """A binary classifier with standardised inputs, one ReLU hidden layer and a single output logit."""

    centre: np.ndarray
    scale: np.ndarray
    weights: tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]
    temperature: float = 1.0

    def logits(self, features: np.ndarray) -> np.ndarray:
        return _forward(self.weights, (features - self.centre) / self.scale)[1]

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        return _sigmoid(self.logits(features) / self.temperature)


def fit_network(
    features: np.ndarray,
    labels: np.ndarray,
    val_mask: np.ndarray,
    hidden_size: int = 32,
) -> Network:
    """Train on binary ``labels`` with Adam, holding out the rows in ``val_mask`` for validation and calibration.

    If either split is missing a class, all rows are used for training and the temperature stays 1. If the
    whole dataset is missing a class, training is skipped and the network predicts the smoothed positive rate.
    """
    rng = np.random.default_rng(0)
    num_features = features.shape[1]
    prior_log_odds = np.log([(labels.sum() + 1) / (len(labels) - labels.sum() + 1)])
    weights = (
        rng.normal(0, num_features**-0.5, (num_features, hidden_size)),
        np.zeros(hidden_size),
        np.zeros(hidden_size),
        prior_log_odds,
    )
    if len(np.unique(labels)) < 2:
        return Network(np.zeros(num_features), np.ones(num_features), weights)
    can_calibrate = all(
        len(np.unique(labels[mask])) == 2 for mask in (val_mask, ~val_mask)
    )
    train_rows, val_rows = (
        (~val_mask, val_mask) if can_calibrate else (slice(None), slice(None))
    )

    best_model = Network(
        features[train_rows].mean(axis=0),
        features[train_rows].std(axis=0) + 1e-3,
        weights,
    )
    inputs = (features[train_rows] - best_model.centre) / best_model.scale
    targets = labels[train_rows]
    num_batches = -(-len(targets) // _BATCH_SIZE)
    optimiser, best_loss = _Adam(weights), np.inf
    for _ in range(min(_MAX_EPOCHS, max(_MIN_EPOCHS, _MIN_STEPS // num_batches))):
        for batch_rows in np.array_split(rng.permutation(len(targets)), num_batches):
            weights = optimiser.step(
                weights,
                compute_gradients(weights, inputs[batch_rows], targets[batch_rows]),
            )
        current_model = replace(best_model, weights=weights)
        if (
            loss := log_loss(current_model.logits(features[val_rows]), labels[val_rows])
        ) < best_loss:
            best_model, best_loss = current_model, loss
    if not can_calibrate:
        return best_model
    return replace(
        best_model,
        temperature=fit_temperature(
            best_model.logits(features[val_rows]), labels[val_rows]
        ),
    )


def fit_temperature(logits: np.ndarray, labels: np.ndarray) -> float:
    """Find the temperature with the lowest log loss. Platt's label smoothing avoids overconfidence on separable data."""
    num_positive = labels.sum()
    num_negative = len(labels) - labels.sum()
    smoothed_labels = np.where(
        labels > 0, (num_positive + 1) / (num_positive + 2), 1 / (num_negative + 2)
    )
    return float(
        min(
            _TEMPERATURES,
            key=lambda temperature: log_loss(logits / temperature, smoothed_labels),
        )
    )


def log_loss(logits: np.ndarray, labels: np.ndarray) -> float:
    return float(np.mean(np.logaddexp(0, logits) - labels * logits))


def compute_gradients(
    weights: tuple[np.ndarray, ...], inputs: np.ndarray, labels: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return the gradient of a batch's ``log_loss`` with respect to each weight array."""
    activations, logits = _forward(weights, inputs)
    logit_grads = (_sigmoid(logits) - labels) / len(labels)
    hidden_grads = np.outer(logit_grads, weights[2]) * (activations > 0)
    return (
        inputs.T @ hidden_grads,
        hidden_grads.sum(axis=0),
        activations.T @ logit_grads,
        logit_grads.sum(keepdims=True),
    )


def _forward(
    weights: tuple[np.ndarray, ...], inputs: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    hidden_weights, hidden_bias, output_weights, output_bias = weights
    activations = np.maximum(0, inputs @ hidden_weights + hidden_bias)
    return activations, activations @ output_weights + output_bias


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * logits)


class _Adam:
    def __init__(self, weights: tuple[np.ndarray, ...]):
        self._moments = [np.zeros((2, *param.shape)) for param in weights]
        self._steps = 0

    def step(
        self, weights: tuple[np.ndarray, ...], grads: tuple[np.ndarray, ...]
    ) -> tuple[np.ndarray, ...]:
        self._steps += 1
        updated_weights = []
        for param, grad, (first_moment, second_moment) in zip(
            weights, grads, self._moments
        ):
            first_moment += 0.1 * (grad - first_moment)
            second_moment += 0.001 * (grad * grad - second_moment)
            update = (
                first_moment
                / (1 - 0.9**self._steps)
                / (np.sqrt(second_moment / (1 - 0.999**self._steps)) + 1e-8)
            )
            updated_weights.append(
                param - _LEARNING_RATE * (update + _WEIGHT_DECAY * param)
            )
        return tuple(updated_weights)
