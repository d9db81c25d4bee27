"""Parse and validate user-supplied report parameters before any data is read."""

import datetime as dt
import re

from cardledger.functions.formats import PATTERNS


class ParameterError(ValueError):
    """Raised when a report parameter is malformed."""


def _validate(rule: str, text: str) -> str:
    if not isinstance(text, str) or not re.fullmatch(PATTERNS[rule], text, re.ASCII):
        # Omit the value from the error message: it may be an SSN or a card number.
        raise ParameterError(f"the {rule} must be text of the form {PATTERNS[rule]}")
    return text


def zip_code(text: str) -> str:
    """Validate a five-digit ZIP code, preserving leading zeros."""
    return _validate("zip", text)


def card_number(text: str) -> str:
    """Validate a sixteen-digit card number."""
    return _validate("card", text)


def ssn(text: str) -> int:
    """Parse a nine-digit SSN into its stored integer form."""
    return int(_validate("ssn", text))


def state(text: str) -> str:
    """Validate a two-letter state code and convert it to upper case."""
    return _validate("state", text).upper()


def transaction_type(text: str) -> str:
    """Validate a known transaction type and normalise it to the stored casing."""
    return _validate("type", text).capitalize()


def parse_year_month(year: str, month: str) -> tuple[int, int]:
    """Parse ``YYYY`` and ``MM`` strings into a ``(year, month)`` tuple."""
    return int(_validate("year", year)), int(_validate("month", month))


def date(text: str) -> dt.date:
    """Parse a ``YYYY-MM-DD`` string into a valid date from 1900 to 2099."""
    _validate("date", text)
    try:
        return dt.date.fromisoformat(text)
    except ValueError as error:
        raise ParameterError(f"{text} is not a real date") from error


def month(text: str) -> dt.date:
    """Parse a ``YYYY-MM`` string (1900 to 2099) into the first day of that month."""
    try:
        return date(f"{text}-01")
    except ParameterError:
        raise ParameterError(
            "a month must be written YYYY-MM, from 1900 to 2099"
        ) from None


def validate_row_count(count: int) -> int:
    """Validate that the row count for a top-N report is a non-negative integer."""
    if not isinstance(count, int) or isinstance(count, bool) or count < 0:
        raise ParameterError(
            f"the number of rows must be a whole number from 0 up, not {count!r}"
        )
    return count
