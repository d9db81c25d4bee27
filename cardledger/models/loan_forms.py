"""Feature engineering for loan applications.

Features are SQL expressions, so they are saved with the model and run in the JVM in both batch and
streaming jobs. Each evaluates to a finite, non-null double for any input.
"""


def _indicator_expr(condition: str) -> str:
    return f"IF({condition}, 1D, 0D)"


def _matches_answer_expr(field: str, *answers: str) -> str:
    """Build an indicator for whether the field matches any answer, ignoring case and padding."""
    return _indicator_expr(f"lower(trim({field})) IN ({', '.join(map(repr, answers))})")


def _piecewise_log_features(name: str, value: str, *knots: float) -> dict[str, str]:
    """Build piecewise-linear features of the log value, one per band, including both outer bands.

    Each feature measures how far the value extends into its band. All are 0 unless it is positive.
    """
    log_value = f"ln(IF({value} > 0, {value}, {knots[0]}D))"
    bands = [f"least({log_value} - ln({knots[0]}D), 0D)"]
    for low, high in zip(knots, [*knots[1:], None]):
        hinge = f"greatest({log_value} - ln({low}D), 0D)"
        bands.append(f"least({hinge}, ln({high / low}D))" if high else hinge)
    return {f"{name}_band_{i}": band for i, band in enumerate(bands)}


APPLICANT_FEATURES = {
    "is_male": _matches_answer_expr("gender", "male", "m"),
    "is_married": _matches_answer_expr("married", "yes", "y"),
    "has_one_dependent": _matches_answer_expr("dependents", "1"),
    "has_two_dependents": _matches_answer_expr("dependents", "2"),
    "has_more_dependents": _matches_answer_expr("dependents", "3+"),
    "has_degree": _matches_answer_expr("education", "degree"),
    "is_self_employed": _matches_answer_expr("self_employed", "yes", "y"),
    "has_good_credit": _indicator_expr("credit_history = 1"),
    "has_bad_credit": _indicator_expr("credit_history = 0"),
}

_LOAN_TO_INCOME_EXPR = "try_divide(double(loan_amount), IF(income > 0, income, 0))"

# A loan outside 0.2 to 50 times annual income suggests a data entry error. These ratios get their
# own slopes and intercepts so they do not distort the fit for typical applications.
LOAN_TO_INCOME_FEATURES = {
    "has_burden": _indicator_expr(f"{_LOAN_TO_INCOME_EXPR} > 0"),
    "has_tiny_burden": _indicator_expr(
        f"{_LOAN_TO_INCOME_EXPR} > 0 AND {_LOAN_TO_INCOME_EXPR} < 0.2"
    ),
    "has_huge_burden": _indicator_expr(f"{_LOAN_TO_INCOME_EXPR} > 50"),
    **_piecewise_log_features("burden", _LOAN_TO_INCOME_EXPR, 0.2, 50.0),
}

# Likewise, incomes entered in cents fall into the top bands.
INCOME_FEATURES = {
    "has_income": _indicator_expr("income > 0"),
    **_piecewise_log_features("income", "double(income)", 3e4, 1e5, 7e5, 2e6),
}
