"""Optimizers for this package's small models, whose loss functions are not available in MLlib."""

from collections import deque
from collections.abc import Callable

import numpy as np

# Low betas suffice because full-batch gradients have no sampling noise to smooth out.
_ADAM_BETA1 = 0.8
_ADAM_BETA2 = 0.9

_LBFGS_HISTORY_SIZE = 10
_MAX_STEP_SIZE = 2.0
_MAX_BACKTRACKS = 30
_TOLERANCE = 1e-4


def minimize_adam(
    gradient_fn: Callable[[np.ndarray], np.ndarray],
    x0: np.ndarray,
    n_steps: int,
    lr: float,
) -> np.ndarray:
    """Run Adam from ``x0``, decaying the learning rate linearly from ``lr`` to zero."""
    params, (mean, mean_square) = x0.copy(), np.zeros((2, len(x0)))
    for step in range(1, n_steps + 1):
        gradient = gradient_fn(params)
        mean += (1 - _ADAM_BETA1) * (gradient - mean)
        mean_square += (1 - _ADAM_BETA2) * (gradient**2 - mean_square)
        scale = np.sqrt(mean_square / (1 - _ADAM_BETA2**step)) + 1e-8
        params -= (
            lr * (1 - (step - 1) / n_steps) * mean / (1 - _ADAM_BETA1**step) / scale
        )
    return params


def minimize_lbfgs(
    objective: Callable[[np.ndarray], tuple[float, np.ndarray]],
    scales: np.ndarray,
    max_steps: int,
) -> np.ndarray:
    """Minimize a smooth, strictly convex function with L-BFGS, starting from the origin.

    ``objective`` returns the loss and gradient. ``scales`` estimates the inverse Hessian diagonal.
    """
    params = np.zeros(len(scales))
    history = deque(maxlen=_LBFGS_HISTORY_SIZE)
    loss, gradient = objective(params)
    for _ in range(max_steps):
        step = -_apply_inverse_hessian(gradient, history, scales)
        step *= _MAX_STEP_SIZE / max(np.abs(step).max(), _MAX_STEP_SIZE)
        for _ in range(_MAX_BACKTRACKS):
            new_loss, new_gradient = objective(params + step)
            if new_loss <= loss + 1e-4 * _dot(gradient, step):
                break
            step /= 2
        if not loss - new_loss > _TOLERANCE * abs(loss):
            break
        history.append((step, new_gradient - gradient))
        params = params + step
        loss = new_loss
        gradient = new_gradient
    return params


def _apply_inverse_hessian(
    gradient: np.ndarray, history: deque, scales: np.ndarray
) -> np.ndarray:
    """Run the L-BFGS two-loop recursion over the history of steps and gradient differences."""
    product, alphas = gradient.copy(), []
    for step, grad_diff in reversed(history):
        alphas.append(_dot(step, product) / _dot(step, grad_diff))
        product -= alphas[-1] * grad_diff
    product *= scales
    if history:
        step, grad_diff = history[-1]
        product *= _dot(step, grad_diff) / _dot(grad_diff, scales * grad_diff)
    for (step, grad_diff), alpha in zip(history, reversed(alphas), strict=True):
        product += (alpha - _dot(grad_diff, product) / _dot(step, grad_diff)) * step
    return product


def _dot(a: np.ndarray, b: np.ndarray) -> float:
    """Compute a single-threaded dot product; the rounding of ``a @ b`` varies with thread count."""
    return (a * b).sum()
