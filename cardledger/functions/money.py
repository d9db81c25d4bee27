"""Expressions for monetary sums and percentages that are independent of row order.

Amounts arrive as doubles in dollars and are summed as doubles in cents. Whole cents are integers,
which doubles add exactly up to 2**53 cents (90 trillion dollars). This is as deterministic as a
decimal sum, is cheaper, and cannot fail a job by overflowing on a single extreme outlier.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F


def to_cents(dollars: Column) -> Column:
    """Convert dollars to cents, rounding to four decimal places to remove floating-point error."""
    return F.rint(dollars * 1e6) / 1e4


def to_dollars(cents: Column | str) -> Column:
    """Convert cents to dollars, rounding half up to a whole cent."""
    return F.round(cents) / 100


def value_cents() -> Column:
    """Return the transaction value in cents."""
    return to_cents(F.col("transaction_value"))


def dollars_or_zero(cents: Column | str) -> Column:
    """Apply ``to_dollars`` and replace null with 0, for reports that show empty sums as zero."""
    return F.coalesce(to_dollars(cents), F.lit(0.0))


def percentage(part: Column, whole: Column) -> Column:
    """Return one count as a percentage of another, rounded half up to two decimal places.

    The result is null if ``whole`` is zero.
    """
    unrounded = F.try_divide(part.cast("decimal(20, 0)") * 100, whole)
    return F.round(unrounded, 2).cast("double")
