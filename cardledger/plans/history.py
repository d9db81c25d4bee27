"""Customer record history (SCD Type 2) and point-in-time lookups."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardledger.functions.dates import parse_instant, to_utc_timestamp_ntz
from cardledger.operators.dedupe import deduplicate_by_key, ascending_nulls_last
from cardledger.operators.joins import as_of_join
from cardledger.operators.windows import next_value, row_number, sliced_window
from cardledger.schemas import CUSTOMER_RECORD

_DETAIL_COLUMNS = [
    name for name in CUSTOMER_RECORD if name not in ("ssn", "last_updated")
]


def _with_valid_from(records: DataFrame) -> DataFrame:
    """Parse ``last_updated`` into ``valid_from`` in UTC, dropping records that fail to parse."""
    valid_from = to_utc_timestamp_ntz(parse_instant(F.col("last_updated"))).alias(
        "valid_from"
    )
    return records.select("ssn", valid_from, *_DETAIL_COLUMNS).filter(
        F.isnotnull("valid_from")
    )


def build_validity_periods(records: DataFrame) -> DataFrame:
    """Build each customer's versions, numbered oldest first and valid until the next begins."""
    versions = deduplicate_by_key(
        _with_valid_from(records),
        ["ssn", "valid_from"],
        ascending_nulls_last(_DETAIL_COLUMNS),
    )
    periods = sliced_window(
        versions,
        ["ssn"],
        [F.asc("valid_from")],
        version_no=row_number(),
        valid_to=next_value(F.col("valid_from")),
    )
    version_no = F.col("version_no").cast("int")
    return periods.select("ssn", version_no, "valid_from", "valid_to", *_DETAIL_COLUMNS)


def with_point_in_time_address(
    transactions: DataFrame, records: DataFrame
) -> DataFrame:
    """Add the customer's state and ZIP code as of the end of each transaction's UTC day.

    Transactions that predate a customer's earliest version use that version.
    """
    versions = _with_valid_from(records).withColumn(
        "timeid", F.col("valid_from").cast("date")
    )
    tiebreakers = ascending_nulls_last(_DETAIL_COLUMNS)
    daily_latest = deduplicate_by_key(
        versions, ["ssn", "timeid"], [F.desc("valid_from"), *tiebreakers]
    )
    earliest = deduplicate_by_key(
        versions, ["ssn"], [F.asc("valid_from"), *tiebreakers]
    )
    backdated = earliest.withColumn("timeid", F.lit("0001-01-01").cast("date"))
    addresses = daily_latest.unionByName(backdated).select(
        F.col("ssn").alias("cust_ssn"), "timeid", "cust_state", "cust_zip"
    )
    purchases = transactions.select(
        "transaction_id", "timeid", "cust_ssn", "transaction_value"
    )
    return as_of_join(purchases, addresses, "cust_ssn", "timeid")
