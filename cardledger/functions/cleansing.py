"""Cleansing rules that map raw customer and branch fields to warehouse fields."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Sentinel value for a missing ZIP code in the branch table.
UNKNOWN_ZIP = 99999


def to_title_case(name: Column) -> Column:
    """Uppercase the first character of each space-separated word and lowercase the rest."""

    def capitalize_word(word: Column) -> Column:
        return F.concat(F.upper(F.left(word, F.lit(1))), F.substr(word, F.lit(2)))

    # ``initcap`` is faster, but its title case differs from uppercase for e.g. U+00DF and U+01C6.
    capitalized = F.array_join(
        F.transform(F.split(F.lower(name), " "), capitalize_word), " "
    )
    return F.when(F.octet_length(name) == F.length(name), F.initcap(name)).otherwise(
        capitalized
    )


def street_address(apartment: Column, street: Column) -> Column:
    """Build ``apartment,street``, skipping nulls. Return an empty string if both are null."""
    return F.concat_ws(",", apartment, street)


def zip_or_default(zip_code: Column) -> Column:
    """Return the ZIP code, or ``UNKNOWN_ZIP`` if it is null."""
    return F.coalesce(zip_code, F.lit(UNKNOWN_ZIP))


def format_phone(phone: Column) -> Column:
    """Format the first ten characters as ``(AAA)BBB-CCCC``. Shorter values are not padded."""
    return F.regexp_replace(
        phone.cast("string"), r"(?s)\A(.{0,3})(.{0,3})(.{0,4}).*", "($1)$2-$3"
    )


def unformat_phone(phone: Column) -> Column:
    """Strip the punctuation added by ``format_phone``."""
    pattern = r"(?s)\A\((?:(.{3})\)(?:(.{3})-(.*)|(.{0,2})-)|(.{0,2})\)-)\z"
    return F.regexp_replace(phone, pattern, "$1$2$3$4$5")


def splice_phone(customer_phone: Column, branch_phone: Column) -> Column:
    """Extend a seven-digit phone number to ten using characters 3-5 of the branch phone.

    Customer phones arrive without an area code. The bank's mapping inserts the branch digits after
    the second digit, so the result has the right length but cannot be dialled. Return null if
    either input is null.
    """
    customer_digits = F.left(customer_phone.cast("string"), F.lit(9))
    return F.overlay(customer_digits, F.substring(branch_phone, 3, 3), pos=3, len=0)


def replace_where(column: Column, condition: Column, value: object) -> Column:
    """Return ``value`` where ``condition`` is true, otherwise the original column value."""
    return F.when(condition, F.lit(value)).otherwise(column)
