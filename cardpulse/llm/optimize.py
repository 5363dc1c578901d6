"""L-BFGS optimiser for the smooth loss functions of the linear models."""

import warnings
from collections import deque
from collections.abc import Callable

import numpy as np

Objective = Callable[[np.ndarray], tuple[float, np.ndarray]]


class NotConverged(UserWarning):
    """The optimiser stopped before converging, so the model is the best found so far."""


def sigmoid(values: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -values))


def minimize(
    objective: Objective, x0: np.ndarray, max_steps: int, tolerance: float = 1e-6
) -> np.ndarray:
    """Run L-BFGS with a backtracking line search. ``objective`` returns the loss and its gradient.

    Converges when a step's relative loss reduction is at most ``tolerance``. Warns with :class:`NotConverged` if
    ``max_steps`` is reached or the line search fails before then.
    """
    x = x0
    history = deque(maxlen=10)
    failure_reason = f"{max_steps} steps were not enough"
    loss, gradient = objective(x)
    for _ in range(max_steps):
        if np.abs(gradient).max(initial=0) < 1e-9:
            return x
        step = -_lbfgs_direction(gradient, history)
        for _ in range(30):
            new_loss, new_gradient = objective(x + step)
            if new_loss <= loss + 1e-4 * (gradient @ step):
                break
            step /= 2
        else:
            failure_reason = "no step lowered the loss"
            break
        if step @ (new_gradient - gradient) > 0:
            history.append((step, new_gradient - gradient))
        improvement = loss - new_loss
        x = x + step
        loss = new_loss
        gradient = new_gradient
        if improvement <= tolerance * abs(loss):
            return x
    warnings.warn(
        f"{failure_reason}; the loss is {loss:.6g}, its slope {np.abs(gradient).max():.3g}",
        NotConverged,
        2,
    )
    return x


def _lbfgs_direction(gradient: np.ndarray, history: deque) -> np.ndarray:
    """Multiply the gradient by the inverse Hessian approximated from ``history``, using the two-loop recursion."""
    if not history:
        return gradient / np.linalg.norm(gradient)
    direction, alphas = gradient.copy(), []
    for step, grad_diff in reversed(history):
        alphas.append(step @ direction / (step @ grad_diff))
        direction -= alphas[-1] * grad_diff
    step, grad_diff = history[-1]
    direction *= step @ grad_diff / (grad_diff @ grad_diff)
    for step, grad_diff in history:
        direction += step * (alphas.pop() - grad_diff @ direction / (step @ grad_diff))
    return direction
