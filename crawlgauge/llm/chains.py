"""A classifier chain of sparse logistic models, each using earlier models' probabilities as features.

Each model must learn how reliable its predecessors are on unseen text. It is therefore trained on their
out-of-fold predictions, never on their true labels or in-sample predictions (Read et al. 2011;
Senge, del Coz and Huellermeier 2013). The same predictions are used to tune each decision threshold.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

import numpy as np

_MAX_SWEEPS = 30
_TOLERANCE = 0.02

# Pseudo-count that smooths each term's prior towards the base rate, and L2 penalty on deviating from that prior.
_SMOOTHING_ROWS = 4
_RIDGE = 0.3

# Cost of missing an offensive text, relative to rejecting a harmless one.
_FALSE_NEGATIVE_COST = 2


@dataclass(frozen=True)
class Features:
    """Sparse term occurrences as (row, term) pairs, plus a few dense numeric features per row."""

    rows: np.ndarray
    terms: np.ndarray
    term_count: int
    numbers: np.ndarray

    def with_number(self, values: np.ndarray) -> Features:
        return Features(
            self.rows,
            self.terms,
            self.term_count,
            np.column_stack([self.numbers, values]),
        )

    def where(self, row_mask: np.ndarray) -> Features:
        entry_mask = row_mask[self.rows]
        new_row_ids = np.cumsum(row_mask) - 1
        return Features(
            new_row_ids[self.rows[entry_mask]],
            self.terms[entry_mask],
            self.term_count,
            self.numbers[row_mask],
        )


@dataclass(frozen=True)
class LogisticModel:
    """A logistic regression model and its decision threshold."""

    term_weights: np.ndarray
    number_weights: np.ndarray
    bias: float
    threshold: float = 0.5

    def predict(self, features: Features) -> np.ndarray:
        term_scores = np.bincount(
            features.rows, self.term_weights[features.terms], len(features.numbers)
        )
        return _logistic(
            term_scores + features.numbers @ self.number_weights + self.bias
        )


def predict_chain(chain: list[LogisticModel], features: Features) -> list[np.ndarray]:
    """Return the predicted probabilities for each category, in chain order."""
    probabilities = []
    for model in chain:
        probabilities.append(model.predict(features))
        features = features.with_number(probabilities[-1])
    return probabilities


def fit_chain(
    features: Features, labels: np.ndarray, folds: np.ndarray, penalty: float
) -> list[LogisticModel]:
    """Fit one model per column of ``labels``, whose values are 0, 1, or NaN for unlabelled rows."""
    chain = []
    for category_labels in labels.T:
        oof_probabilities = predict_out_of_fold(
            features, category_labels, folds, penalty
        )
        model = _fit_elastic_net(
            features, category_labels, ~np.isnan(category_labels), penalty
        )
        chain.append(
            replace(model, threshold=best_threshold(oof_probabilities, category_labels))
        )
        features = features.with_number(oof_probabilities)
    return chain


def best_threshold(probabilities: np.ndarray, labels: np.ndarray) -> float:
    """Return the highest threshold that minimizes error cost, capped at 0.5 because false negatives cost more."""

    def cost(threshold: float) -> float:
        flagged = probabilities > threshold
        return _FALSE_NEGATIVE_COST * np.sum(labels[~flagged] == 1) + np.sum(
            labels[flagged] == 0
        )

    return min((step / 20 for step in range(10, 0, -1)), key=cost)


def predict_out_of_fold(
    features: Features, labels: np.ndarray, folds: np.ndarray, penalty: float
) -> np.ndarray:
    """Predict each row's probability with a model trained only on the other folds."""
    probabilities = np.zeros(len(labels))
    for fold in np.unique(folds):
        holdout_mask = folds == fold
        model = _fit_elastic_net(
            features, labels, ~holdout_mask & ~np.isnan(labels), penalty
        )
        probabilities[holdout_mask] = model.predict(features.where(holdout_mask))
    return probabilities


def _fit_elastic_net(
    features: Features, labels: np.ndarray, train_mask: np.ndarray, penalty: float
) -> LogisticModel:
    """Fit an elastic net by coordinate descent, strongest term first, with a Newton step for dense features.

    Term weights are non-negative, so harmless text can never cancel out an offensive term. The L2 penalty
    shrinks each weight towards the term's own prior, so terms that usually co-occur still score individually.
    """
    features = features.where(train_mask)
    labels = labels[train_mask]
    sorted_rows = features.rows[np.argsort(features.terms, kind="stable")]
    totals = np.bincount(features.terms, minlength=features.term_count)
    rows_by_term = np.split(sorted_rows, np.cumsum(totals)[:-1])
    positives = np.bincount(features.terms, labels[features.rows], features.term_count)
    l1_penalties = penalty * np.sqrt(1 + totals - positives)
    base_rate = (labels.sum() + 0.5) / (len(labels) + 1.5)
    rates = (positives + _SMOOTHING_ROWS * base_rate) / (totals + _SMOOTHING_ROWS)
    term_prior = np.where(
        rates > max(0.5, base_rate), _log_odds(rates) - _log_odds(base_rate), 0
    )

    dense = np.column_stack([features.numbers, np.ones(len(labels))])
    term_weights = np.zeros(features.term_count)
    dense_weights = np.zeros(dense.shape[1])
    dense_weights[-1] = _log_odds(base_rate)
    dense_prior = dense_weights.copy()
    ridge = np.append(np.full(features.numbers.shape[1], 1.0), 0.1)
    margins = dense @ dense_weights
    for _ in range(_MAX_SWEEPS):
        prev_predicted = _logistic(margins)
        gradient = np.bincount(
            features.terms,
            (labels - prev_predicted)[features.rows],
            features.term_count,
        )
        gradient = gradient + _RIDGE * (term_prior - term_weights)
        active = np.flatnonzero((gradient > l1_penalties) | (term_weights > 0))
        for term in active[
            np.argsort(-gradient[active] / l1_penalties[active], kind="stable")
        ]:
            rows = rows_by_term[term]
            predicted = _logistic(margins[rows])
            slope = (
                (labels[rows] - predicted).sum()
                + _RIDGE * (term_prior[term] - term_weights[term])
                - l1_penalties[term]
            )
            step = max(
                min(slope / (predicted @ (1 - predicted) + _RIDGE), 3.0),
                -1.0,
                -term_weights[term],
            )
            term_weights[term] += step
            margins[rows] += step

        predicted = _logistic(margins)
        hessian = (dense.T * (predicted * (1 - predicted))) @ dense + np.diag(ridge)
        steps = np.linalg.solve(
            hessian,
            dense.T @ (labels - predicted) - ridge * (dense_weights - dense_prior),
        )
        steps /= max(1.0, np.abs(steps).max())
        dense_weights += steps
        margins += dense @ steps
        if np.abs(_logistic(margins) - prev_predicted).max(initial=0) < _TOLERANCE:
            break
    return LogisticModel(term_weights, dense_weights[:-1], dense_weights[-1])


def _logistic(margins: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * margins)


def _log_odds(rates: np.ndarray) -> np.ndarray:
    return np.log(rates / (1 - rates))
