"""Convergence warnings for solvers that reach their iteration limit."""

import warnings


class ConvergenceWarning(RuntimeWarning):
    """The model is usable, but the solver stopped before converging."""


def warn_if_not_converged(model_name: str, n_iter: int, max_iter: int) -> None:
    """Warn if the solver hit its iteration limit. Warning filters can turn this into an error."""
    if n_iter >= max_iter:
        warnings.warn(
            f"{model_name} did not converge in {max_iter} steps",
            ConvergenceWarning,
            stacklevel=2,
        )
