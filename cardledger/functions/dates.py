"""Date and timestamp expressions that are independent of the session time zone and ANSI mode."""

from pyspark.sql import Column
from pyspark.sql import functions as F

_ISO_INSTANT_PATTERN = (
    r"\A\d{4}-\d\d-\d\dT\d\d:\d\d(:\d\d(\.\d+)?)?(Z|[+-]\d\d(:?\d\d)?)\z"
)


def date_from_parts(year: str, month: str, day: str) -> Column:
    """Build a date from the named columns; null unless it is valid and has a four-digit year.

    ``make_date`` raises on invalid dates in ANSI mode, so the parts are validated first.
    """
    return F.expr(f"""
        CASE WHEN {year} BETWEEN 1000 AND 9999 AND {month} BETWEEN 1 AND 12 AND {day} >= 1 THEN
            CASE WHEN {day} <= 28 OR {day} <= day(last_day(make_date(int({year}), int({month}), 1)))
                 THEN make_date(int({year}), int({month}), int({day}))
            END
        END
    """)


def transaction_date() -> Column:
    """Build the date of a raw transaction from its year, month and day columns."""
    return date_from_parts("txn_year", "txn_month", "txn_day")


def in_month(year: int, month: int) -> Column:
    """Build a month filter for cleansed transactions that can be pushed down to the scan."""
    return (
        (F.col("txn_year") == year)
        & (F.col("txn_month") == month)
        & F.col("timeid").isNotNull()
    )


def month_start(date: Column | str) -> Column:
    """Truncate a date to the first day of its month."""
    return F.trunc(date, "month")


def parse_instant(text: Column) -> Column:
    """Parse an ISO 8601 timestamp with a UTC offset. Return null for any other input."""
    with_seconds = F.regexp_replace(text, r"(T\d\d:\d\d)(?=[Z+-])", "$1:00")
    return F.when(text.rlike(_ISO_INSTANT_PATTERN), with_seconds.try_cast("timestamp"))


def to_utc_timestamp_ntz(timestamp: Column) -> Column:
    """Convert a timestamp to ``timestamp_ntz`` in UTC."""
    epoch = F.lit("1970-01-01").cast("timestamp_ntz")
    return F.timestamp_add("MICROSECOND", F.unix_micros(timestamp), epoch)
