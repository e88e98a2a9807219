"""Gradient descent for small models fitted on a bounded sample."""

from collections.abc import Callable

import numpy as np

_MOMENTUM, _SMOOTHING = 0.8, 0.9


def optimize_adam[M: tuple](
    model: M, gradient_fn: Callable[[M], M], num_steps: int, rate: float
) -> M:
    """Run Adam with linear learning rate decay, updating a named tuple of arrays in place."""
    first_moments, second_moments = (
        [np.zeros_like(params) for params in model] for _ in range(2)
    )
    for step in range(1, num_steps + 1):
        step_size = rate * (1 - (step - 1) / num_steps)
        step_size *= (1 - _SMOOTHING**step) ** 0.5 / (1 - _MOMENTUM**step)
        for params, gradient, first_moment, second_moment in zip(
            model, gradient_fn(model), first_moments, second_moments
        ):
            first_moment += (1 - _MOMENTUM) * (gradient - first_moment)
            second_moment += (1 - _SMOOTHING) * (gradient**2 - second_moment)
            params -= step_size * first_moment / (np.sqrt(second_moment) + 1e-8)
    return model
