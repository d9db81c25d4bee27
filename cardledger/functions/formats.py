"""Format validation rules for identifiers, dates and transaction types."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from cardledger.schemas import TRANSACTION_TYPES

# Each regex must match the entire untrimmed value. They behave the same in Java and Python.
PATTERNS = {
    "zip": "[0-9]{5}",
    "month": "0[1-9]|1[0-2]",
    "year": "[0-9]{4}",
    "date": "(19|20)[0-9]{2}-[0-9]{2}-[0-9]{2}",
    "ssn": "[0-9]{9}",
    "type": f"(?i:{'|'.join(TRANSACTION_TYPES)})",
    "card": "[0-9]{16}",
    "state": "[A-Za-z]{2}",
}


def matches_format(rule: str, value: Column) -> Column:
    """Check whether a value, cast to string, matches a rule. Nulls and invalid dates fail."""
    text = value.cast("string")
    # Anchor with ``\z`` because ``$`` would accept a trailing newline.
    is_valid = text.rlike(rf"\A(?:{PATTERNS[rule]})\z")
    if rule == "date":
        is_valid &= text.try_cast("date").isNotNull()
    return F.coalesce(is_valid, F.lit(False))


def failed_checks(checks: Mapping[str, Column]) -> Column:
    """Return the comma-separated names of failed checks in order; empty if none failed."""
    return F.concat_ws(
        ",", *(F.when(~passed, F.lit(name)) for name, passed in checks.items())
    )
