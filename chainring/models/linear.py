"""Ridge, lasso and elastic net, solved exactly from the moments of the features and label.

This follows Spark ML's normal-equation solver, except that a single pass over the data is shared by
all hyperparameters and folds, and the penalties apply with the label in its original units.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np

from chainring.operators.moments import Moments

# Hyperparameter grid: regularisation strengths and elastic net L1 ratios.
ALPHAS = (0.1, 1.0, 10.0)
L1_RATIOS = (0.1, 0.5, 0.9)

# The band shares sum to 1, so the features are collinear. A small ridge term keeps every system non-singular.
_JITTER = 1e-12


@dataclass(frozen=True)
class Penalty:
    """A linear model type and its regularisation parameters.

    ``Ridge`` minimises ``RSS + alpha * L2``. The others minimise
    ``RSS / 2n + alpha * l1_ratio * L1 + alpha * (1 - l1_ratio) * L2 / 2``.
    """

    model: str
    alpha: float
    l1_ratio: float

    def per_row(self, n: int) -> tuple[float, float]:
        """Return the coefficients of ``L1`` and ``L2 / 2`` when the loss is ``RSS / 2n``."""
        if self.model == "Ridge":
            return 0.0, self.alpha / n
        return self.alpha * self.l1_ratio, self.alpha * (1 - self.l1_ratio)

    @property
    def params(self) -> dict[str, float]:
        """The hyperparameters that apply to this model type."""
        return {"alpha": self.alpha} | (
            {"l1_ratio": self.l1_ratio} if self.model == "ElasticNet" else {}
        )


def ridge(alpha: float) -> Penalty:
    """Create a ridge penalty."""
    return Penalty("Ridge", alpha, 0.0)


def lasso(alpha: float) -> Penalty:
    """Create a lasso penalty."""
    return Penalty("Lasso", alpha, 1.0)


def elastic_net(alpha: float, l1_ratio: float) -> Penalty:
    """Create an elastic net penalty."""
    return Penalty("ElasticNet", alpha, l1_ratio)


LINEAR_GRIDS = (
    [lasso(alpha) for alpha in ALPHAS],
    [ridge(alpha) for alpha in ALPHAS],
    [elastic_net(alpha, l1_ratio) for alpha in ALPHAS for l1_ratio in L1_RATIOS],
)


@dataclass(frozen=True)
class LinearModel:
    """A fitted model that predicts ``intercept + dot(weights, (features - means) / scales)``."""

    name: str
    means: np.ndarray
    scales: np.ndarray
    intercept: float
    weights: np.ndarray

    def predict(self, features: np.ndarray) -> np.ndarray:
        """Return one prediction per row of unscaled features."""
        return self.intercept + (
            (features - self.means) / self.scales * self.weights
        ).sum(axis=1)

    def mse(self, moments: Moments) -> float:
        """Compute the mean squared error on a dataset from its moments."""
        residual_coefs = np.append(self.weights / self.scales, -1.0)
        bias = self.predict(moments.mean[None, :-1])[0] - moments.mean[-1]
        return float(
            max(residual_coefs @ moments.scatter @ residual_coefs, 0.0) / moments.n
            + bias**2
        )


def get_scaler_params(
    moments: Moments, min_std: float = 0.0
) -> tuple[np.ndarray, np.ndarray]:
    """Return the means and scales of the features (all columns but the last). Constant features get scale 1."""
    std = moments.deviation[:-1]
    return moments.mean[:-1], np.where(std > min_std, std, 1.0)


def fit_linear(moments: Moments, penalty: Penalty, min_std: float = 0.0) -> LinearModel:
    """Fit on standardised features. Features with a standard deviation of at most ``min_std`` get weight 0."""
    means, scales = get_scaler_params(moments, min_std)
    selected = np.flatnonzero(moments.deviation[:-1] > min_std)
    l1, l2 = penalty.per_row(moments.n)
    gram = (
        moments.scatter[np.ix_(selected, selected)]
        / moments.n
        / np.outer(scales[selected], scales[selected])
    )
    label_cov = moments.scatter[selected, -1] / moments.n / scales[selected]
    weights = np.zeros(len(means))
    weights[selected] = _minimize(
        gram + (l2 or _JITTER) * np.eye(len(selected)), label_cov, l1
    )
    return LinearModel(penalty.model, means, scales, float(moments.mean[-1]), weights)


def objective(model: LinearModel, moments: Moments, penalty: Penalty) -> float:
    """Evaluate the regularised objective defined by ``penalty``."""
    l1, l2 = penalty.per_row(moments.n)
    loss = (
        model.mse(moments) / 2
        + l1 * np.abs(model.weights).sum()
        + l2 * (model.weights**2).sum() / 2
    )
    return float(loss * 2 * moments.n if penalty.model == "Ridge" else loss)


def get_training_moments(folds: Mapping[int, Moments]) -> dict[int, Moments]:
    """Return the training moments for each fold by merging those of all other folds."""
    return {
        held_out: Moments.merge(
            moments for fold, moments in folds.items() if fold != held_out
        )
        for held_out in folds
    }


def cross_validate_linear(
    folds: Mapping[int, Moments], grid: Sequence[Penalty], min_std: float = 0.0
) -> dict[Penalty, list[float]]:
    """Return per-fold MSEs for each penalty. The scaler and model are fitted on the training folds only."""
    train_moments = get_training_moments(folds)
    return {
        penalty: [
            fit_linear(train_moments[fold], penalty, min_std).mse(moments)
            for fold, moments in folds.items()
        ]
        for penalty in grid
    }


def summarize_fold_scores(
    folds: Mapping[int, Moments], mses: Sequence[float]
) -> dict[str, float | None]:
    """Return the mean and population standard deviation of R squared, MSE and RMSE across folds.

    R squared is undefined for folds with a constant label, so it excludes them.
    """
    variances = [moments.deviation[-1] ** 2 for moments in folds.values()]
    r2_scores = [
        1 - mse / variance for mse, variance in zip(mses, variances) if variance > 0
    ]
    return {
        f"{metric}_{stat}": float(agg_func(values)) if len(values) else None
        for metric, values in (
            ("r2_score", r2_scores),
            ("mse", mses),
            ("rmse", np.sqrt(mses)),
        )
        for stat, agg_func in (("mean", np.mean), ("std", np.std))
    }


def _minimize(hessian: np.ndarray, label_cov: np.ndarray, l1: float) -> np.ndarray:
    """Find the ``w`` that minimises ``w @ hessian @ w / 2 - label_cov @ w + l1 * |w|`` with an active-set method.

    With the signs of the weights fixed, the problem reduces to a linear system. Each iteration activates the
    weight with the steepest gradient, then steps toward the system's solution until a weight would change sign.
    """
    if l1 == 0 or not len(label_cov):
        return np.linalg.solve(hessian, label_cov)
    weights = np.zeros(len(label_cov))
    signs = np.zeros(len(label_cov))
    tolerance = 1e-9 * l1 + 1e-12 * np.abs(label_cov).max()
    seen_signs = set()
    while signs.tobytes() not in seen_signs:
        seen_signs.add(signs.tobytes())
        neg_gradient = np.where(signs == 0, label_cov - hessian @ weights, 0.0)
        entering = np.abs(neg_gradient).argmax()
        if abs(neg_gradient[entering]) <= l1 + tolerance:
            break
        signs[entering] = np.sign(neg_gradient[entering])
        while True:
            active = np.flatnonzero(signs)
            candidate = np.zeros(len(label_cov))
            candidate[active] = np.linalg.solve(
                hessian[np.ix_(active, active)], label_cov[active] - l1 * signs[active]
            )
            sign_flips = np.flatnonzero(candidate * signs < 0)
            if not len(sign_flips):
                weights = candidate
                break
            step_sizes = weights[sign_flips] / (
                weights[sign_flips] - candidate[sign_flips]
            )
            weights += step_sizes.min() * (candidate - weights)
            leaving = sign_flips[step_sizes.argmin()]
            weights[leaving] = signs[leaving] = 0.0
    return weights
