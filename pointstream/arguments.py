"""Job argument validation, run before any data is read. Every check rejects NaN."""

import math

# Squared distances underflow to zero for distances much smaller than this.
MIN_DISTANCE = 1e-150


def require_distance(value: float, name: str = "d") -> None:
    if not MIN_DISTANCE <= value < math.inf:
        raise ValueError(f"{name} must be a positive, finite distance, got {value}")


def require_at_least(minimum: int, **values: int) -> None:
    for name, value in values.items():
        if not value >= minimum:
            raise ValueError(f"{name} must be at least {minimum}, got {value}")


def require_phi(phi: float) -> None:
    if not 0 < phi <= 1:
        raise ValueError(f"phi must be above 0 and at most 1, got {phi}")


def require_epsilon(phi: float, epsilon: float) -> None:
    require_phi(phi)
    if not 0 < epsilon < phi:
        raise ValueError(f"epsilon must be above 0 and below phi={phi}, got {epsilon}")


def require_delta(delta: float) -> None:
    if not 0 < delta < 1:
        raise ValueError(f"delta must be above 0 and below 1, got {delta}")
