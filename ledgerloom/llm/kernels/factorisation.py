"""A second-order factorisation machine (Rendle, 2010) for binary classification."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from ledgerloom.llm.kernels.ragged import segment_sums
from ledgerloom.llm.kernels.sparse import CsrMatrix


@dataclass(frozen=True)
class Training:
    """Hyperparameters for mini-batch gradient descent on the log loss.

    The learning rates decay linearly to zero. ``decay`` is the weight decay, applied only to features in the batch.
    """

    rank: int = 8
    steps: int = 600
    batch_rows: int = 64
    rate: float = 0.5
    factor_rate: float = 0.05
    decay: float = 1e-4
    seed: int = 0


@dataclass
class FactorisationMachine:
    """Scores x as bias + sum of w[i] x[i] + sum over pairs i < j of <v[i], v[j]> x[i] x[j]."""

    bias: float
    weights: np.ndarray
    factors: np.ndarray

    @classmethod
    def fit(
        cls,
        features: CsrMatrix,
        labels: np.ndarray,
        num_features: int,
        config: Training,
    ) -> FactorisationMachine:
        rng = np.random.default_rng(config.seed)
        factors = rng.normal(0, 0.02, (num_features, config.rank)).astype(np.float32)
        prior_log_odds = float(
            np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1))
        )
        model = cls(prior_log_odds, np.zeros(num_features, np.float32), factors)
        for step in range(config.steps):
            batch_indices = rng.integers(len(features), size=config.batch_rows)
            model._descend(
                features.take(batch_indices),
                labels[batch_indices],
                1 - step / config.steps,
                config,
            )
        return model

    def logits(self, features: CsrMatrix) -> np.ndarray:
        return self._forward(features)[0]

    def probabilities(self, features: CsrMatrix) -> np.ndarray:
        return _sigmoid(self.logits(features).astype(np.float64))

    def _forward(self, features: CsrMatrix) -> tuple[np.ndarray, np.ndarray]:
        """Return logits and per-row factor sums.

        The pairwise term is computed in linear time as (square of the sum - sum of the squares) / 2.
        """
        terms = self.factors.take(features.columns, axis=0).T * features.values
        factor_sums = np.column_stack(
            [segment_sums(factor, features.offsets) for factor in terms]
        )
        sum_of_squares = segment_sums(
            np.einsum("fe,fe->e", terms, terms), features.offsets
        )
        linear = segment_sums(
            self.weights[features.columns] * features.values, features.offsets
        )
        return (
            self.bias
            + linear
            + (np.square(factor_sums).sum(axis=1) - sum_of_squares) / 2,
            factor_sums,
        )

    def _descend(
        self, batch: CsrMatrix, labels: np.ndarray, lr_scale: float, config: Training
    ) -> None:
        logits, factor_sums = self._forward(batch)
        errors = (_sigmoid(logits) - labels) / len(labels)
        active_cols, inverse = np.unique(batch.columns, return_inverse=True)
        entry_grads = np.repeat(errors, batch.counts) * batch.values
        weights = self.weights[active_cols]
        factors = self.factors[active_cols]
        sum_grads = np.column_stack(
            [
                np.bincount(inverse, entry_grads * np.repeat(total, batch.counts))
                for total in factor_sums.T
            ]
        )
        factor_grads = (
            sum_grads
            - factors * np.bincount(inverse, entry_grads * batch.values)[:, None]
        )
        self.bias -= lr_scale * config.rate * float(errors.sum())
        self.weights[active_cols] -= (
            lr_scale
            * config.rate
            * (np.bincount(inverse, entry_grads) + config.decay * weights)
        )
        self.factors[active_cols] -= (
            lr_scale * config.factor_rate * (factor_grads + config.decay * factors)
        )


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(logits / 2)) / 2
