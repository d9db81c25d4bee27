"""Cleanse raw customers, branches and transactions into warehouse tables."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardledger.functions.cleansing import (
    to_title_case,
    format_phone,
    replace_where,
    splice_phone,
    street_address,
    zip_or_default,
)
from cardledger.functions.dates import parse_instant, transaction_date
from cardledger.operators.dedupe import deduplicate_by_key, ascending_nulls_last
from cardledger.operators.joins import lookup_join
from cardledger.schemas import CUSTOMER_COLUMNS, MONTH_COLUMNS, TRANSACTION_COLUMNS


def get_latest_records(records: DataFrame) -> DataFrame:
    """Return the latest raw record per customer. Unparseable timestamps rank as oldest."""
    latest_first = parse_instant(F.col("last_updated")).desc_nulls_last()
    return deduplicate_by_key(
        records, ["ssn"], [latest_first, *ascending_nulls_last(records.columns)]
    )


def with_state_phone(records: DataFrame, raw_branches: DataFrame) -> DataFrame:
    """Add the ``branch_phone`` of the lowest-numbered branch in each customer's state.

    Selecting one branch per state before the join prevents fan-out of customer rows.
    """
    state_phones = raw_branches.groupBy(F.col("branch_state").alias("cust_state")).agg(
        F.min_by("branch_phone", "branch_code").alias("branch_phone")
    )
    joined = lookup_join(records, state_phones, ["cust_state"], "left")
    return joined.select(*records.columns, "branch_phone")


def customer_cleansing_rules() -> dict[str, Column]:
    """Return cleansing expressions by column name, for the output of ``with_state_phone``."""
    return {
        "first_name": to_title_case(F.col("first_name")),
        "middle_name": F.lower("middle_name"),
        "last_name": to_title_case(F.col("last_name")),
        "full_street_address": street_address(F.col("apt_no"), F.col("street_name")),
        "cust_phone": format_phone(
            splice_phone(F.col("cust_phone"), F.col("branch_phone"))
        ),
    }


def cleanse_customers(records: DataFrame, raw_branches: DataFrame) -> DataFrame:
    """Deduplicate by SSN and standardise name casing, street address and ten-digit phone."""
    return cleanse_records(get_latest_records(records), raw_branches)


def cleanse_records(
    records: DataFrame, raw_branches: DataFrame, *extra_cols: str
) -> DataFrame:
    """Cleanse every customer record, passing through the input columns in ``extra_cols``."""
    cleansed = with_state_phone(records, raw_branches).withColumns(
        customer_cleansing_rules()
    )
    return cleansed.select(*CUSTOMER_COLUMNS, *extra_cols)


def cleanse_branches(raw_branches: DataFrame) -> DataFrame:
    """Fill missing branch ZIP codes with a default and format phone numbers."""
    return raw_branches.withColumns(
        {
            "branch_zip": zip_or_default(F.col("branch_zip")),
            "branch_phone": format_phone(F.col("branch_phone")),
        }
    )


def cleanse_transactions(raw: DataFrame, *extra_cols: str) -> DataFrame:
    """Add the transaction date ``timeid``, which is null if the date parts are invalid.

    ``extra_cols`` lists additional input columns to pass through.
    """
    dated = raw.withColumn("timeid", transaction_date())
    return dated.select(*TRANSACTION_COLUMNS, *MONTH_COLUMNS, *extra_cols)


def with_storage_month(transactions: DataFrame) -> DataFrame:
    """Set the year and month partition columns of cleansed transactions, using 0 if undated."""
    is_dated = F.isnotnull("timeid")
    return transactions.withColumns(
        {name: F.when(is_dated, F.col(name)).otherwise(0) for name in MONTH_COLUMNS}
    )


def replace_value(df: DataFrame, column: str, old: str, new: str) -> DataFrame:
    """Replace exact matches of ``old`` with ``new`` in ``column``."""
    return df.withColumn(
        column, replace_where(F.col(column), F.col(column) == old, new)
    )
