"""Loan approval odds ratios for each applicant feature, controlling for the other features."""

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardledger.models.convergence import warn_if_not_converged
from cardledger.models.eligibility import is_decided
from cardledger.plans.loans import has_outcome

_MAX_ITERATIONS = 200
_TOLERANCE = 1e-10


def _build_feature_columns() -> dict[str, Column]:
    return {
        "intercept": F.lit(True),
        "male": F.col("gender") == "Male",
        "married": F.col("married") == "Yes",
        "dependents": F.col("dependents").isin("1", "2", "3+"),
        "degree": F.col("education") == "Degree",
        "self_employed": F.col("self_employed") == "Yes",
        "credit_history": F.col("credit_history") == 1,
    }


def _fit_ridge_logistic(
    design: np.ndarray, trials: np.ndarray, successes: np.ndarray
) -> np.ndarray:
    """Fit binomial counts by Newton's method, with a unit L2 penalty on all but the first column."""
    penalty = np.diag([0.0] + [1.0] * (design.shape[1] - 1))
    coefficients = np.zeros(design.shape[1])
    for _ in range(_MAX_ITERATIONS):
        probs = 1 / (1 + np.exp(-design @ coefficients))
        gradient = design.T @ (successes - trials * probs) - penalty @ coefficients
        neg_hessian = (design.T * (trials * probs * (1 - probs))) @ design + penalty
        step = np.linalg.solve(neg_hessian, gradient)
        step_norm = np.abs(step).max()
        coefficients += step / max(step_norm, 1.0)
        if step_norm < _TOLERANCE:
            return coefficients
    warn_if_not_converged("the odds of approval", _MAX_ITERATIONS, _MAX_ITERATIONS)
    return coefficients


def compute_odds_ratios(applications: DataFrame) -> DataFrame:
    """Return each term's count of decided applications and its logistic regression odds ratio.

    The six features are binary, so Spark aggregates any input to at most 64 groups in one pass,
    whose counts are sufficient statistics for the fit. Ratios are null unless both outcomes occur.
    """
    terms = _build_feature_columns()
    flags = [
        F.when(condition, 1).otherwise(0).alias(term)
        for term, condition in terms.items()
    ]
    counts = (
        applications.filter(is_decided())
        .select(*flags, has_outcome("approved").alias("approved"))
        .groupBy(*terms)
        .agg(F.count("*"), F.count_if("approved"))
    )
    cells = np.array(counts.collect(), dtype=np.int64).reshape(-1, len(terms) + 2)
    design = cells[:, :-2]
    trials = cells[:, -2]
    successes = cells[:, -1]
    ratios = [None] * len(terms)
    if 0 < successes.sum() < trials.sum():
        ratios = np.exp(_fit_ridge_logistic(design, trials, successes)).tolist()
    rows = (
        F.struct(
            F.lit(term).alias("term"),
            F.lit(n_applications).cast("bigint").alias("n_applications"),
            F.lit(ratio).cast("double").alias("odds_ratio"),
        )
        for term, n_applications, ratio in zip(
            terms, (trials @ design).tolist(), ratios
        )
    )
    return applications.sparkSession.tvf.inline(F.array(*rows))
