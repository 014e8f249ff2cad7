"""Limited-memory BFGS (Liu and Nocedal, 1989), for losses that take a Spark job to evaluate."""

from collections import deque
from collections.abc import Callable, Sequence

import numpy as np

_HISTORY_SIZE = 10
_SUFFICIENT_DECREASE = 1e-4
_TOLERANCE = 1e-4


def minimise(
    objective: Callable[[np.ndarray], tuple[float, np.ndarray]],
    x0: np.ndarray,
    max_evals: int,
) -> np.ndarray:
    """Return the best point found within ``max_evals`` evaluations of the loss and its gradient."""
    x, (loss, gradient) = x0, objective(x0)
    history: deque[tuple[np.ndarray, np.ndarray]] = deque(maxlen=_HISTORY_SIZE)
    step = -gradient / max(np.linalg.norm(gradient), 1)
    for _ in range(max_evals - 1):
        new_loss, new_gradient = objective(x + step)
        if not new_loss <= loss + _SUFFICIENT_DECREASE * (gradient @ step):
            step = step / 3
            continue
        x = x + step
        if loss - new_loss <= _TOLERANCE * loss:
            break
        if step @ (grad_diff := new_gradient - gradient) > 0:
            history.append((step, grad_diff))
        loss, gradient = new_loss, new_gradient
        step = -_apply_inverse_hessian(gradient, history)
    return x


def _apply_inverse_hessian(
    gradient: np.ndarray, history: Sequence[tuple[np.ndarray, np.ndarray]]
) -> np.ndarray:
    if not history:
        return gradient / max(np.linalg.norm(gradient), 1)
    result, alphas = gradient.copy(), []
    for step, grad_diff in reversed(history):
        alphas.append(step @ result / (step @ grad_diff))
        result -= alphas[-1] * grad_diff
    step, grad_diff = history[-1]
    result *= step @ grad_diff / (grad_diff @ grad_diff)
    for (step, grad_diff), alpha in zip(history, reversed(alphas)):
        result += (alpha - grad_diff @ result / (step @ grad_diff)) * step
    return result
