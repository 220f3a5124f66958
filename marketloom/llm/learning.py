"""Train linear models on a bounded sample."""

from collections import deque
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np

Objective = Callable[[np.ndarray], tuple[float, np.ndarray]]
Loss = Callable[[np.ndarray], tuple[np.ndarray, np.ndarray]]

LBFGS_HISTORY_SIZE = 10


@dataclass(frozen=True)
class Hyperplane:
    """A linear decision function whose positive values predict the positive class."""

    weights: np.ndarray
    bias: float

    def margins(self, features: np.ndarray) -> np.ndarray:
        """Evaluate the decision function for each row of ``features``."""
        return features @ self.weights + self.bias


def sigmoid(values: np.ndarray) -> np.ndarray:
    """Compute the logistic function without overflow."""
    return 0.5 * (1 + np.tanh(values / 2))


def fit_svm(features: np.ndarray, is_positive: np.ndarray, cost: float) -> Hyperplane:
    """Fit a linear SVM with squared hinge loss. ``cost`` is the inverse regularisation strength (C)."""

    def squared_hinge(margins: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        slack = np.maximum(1 - margins, 0)
        return slack**2, -2 * slack

    return _fit_linear_model(features, is_positive, cost, squared_hinge)


def fit_logistic(
    features: np.ndarray, is_positive: np.ndarray, cost: float
) -> Hyperplane:
    """Fit a logistic regression model, whose margins are log odds."""
    return _fit_linear_model(
        features,
        is_positive,
        cost,
        lambda margins: (np.logaddexp(0, -margins), -sigmoid(-margins)),
    )


def minimise_lbfgs(
    objective: Objective,
    initial_params: np.ndarray,
    max_steps: int = 200,
    tolerance: float = 1e-6,
) -> np.ndarray:
    """Find the minimiser of a smooth convex ``objective`` with L-BFGS. ``objective`` returns its value and gradient."""
    params, (value, gradient) = initial_params, objective(initial_params)
    history: deque[tuple[np.ndarray, np.ndarray]] = deque(maxlen=LBFGS_HISTORY_SIZE)
    for _ in range(max_steps):
        step = -_apply_inverse_hessian(gradient, history)
        new_value, new_gradient = objective(params + step)
        while (
            new_value > value + 1e-4 * (gradient @ step) and np.abs(step).max() > 1e-10
        ):
            step /= 2
            new_value, new_gradient = objective(params + step)
        if step @ (new_gradient - gradient) > 0:
            history.append((step, new_gradient - gradient))
        improvement = value - new_value
        params = params + step
        value = new_value
        gradient = new_gradient
        if improvement <= tolerance * max(abs(value), 1):
            break
    return params


def _apply_inverse_hessian(
    gradient: np.ndarray, history: deque[tuple[np.ndarray, np.ndarray]]
) -> np.ndarray:
    """Multiply the gradient by the inverse Hessian approximated from ``history`` (L-BFGS two-loop recursion)."""
    if not history:
        return gradient / max(float(np.linalg.norm(gradient)), 1.0)
    alphas = []
    for step, grad_delta in reversed(history):
        alphas.append((step @ gradient) / (step @ grad_delta))
        gradient = gradient - alphas[-1] * grad_delta
    step, grad_delta = history[-1]
    gradient = gradient * (step @ grad_delta) / (grad_delta @ grad_delta)
    for step, grad_delta in history:
        gradient = (
            gradient
            + (alphas.pop() - (grad_delta @ gradient) / (step @ grad_delta)) * step
        )
    return gradient


def _fit_linear_model(
    features: np.ndarray, is_positive: np.ndarray, cost: float, loss: Loss
) -> Hyperplane:
    signs = np.where(is_positive, 1.0, -1.0)

    def to_hyperplane(params: np.ndarray) -> Hyperplane:
        return Hyperplane(params[:-1].astype(features.dtype), float(params[-1]))

    def objective(params: np.ndarray) -> tuple[float, np.ndarray]:
        losses, derivatives = loss(signs * to_hyperplane(params).margins(features))
        margin_grads = cost * derivatives * signs
        gradient = params + np.append(
            margin_grads.astype(features.dtype) @ features, margin_grads.sum()
        )
        return params @ params / 2 + cost * losses.sum(), gradient

    return to_hyperplane(minimise_lbfgs(objective, np.zeros(features.shape[1] + 1)))
