"""Before-and-after previews of each mapping rule, for signing off the rules on new source data."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardledger.functions import cleansing
from cardledger.functions.dates import transaction_date
from cardledger.functions.money import to_dollars, value_cents
from cardledger.operators.tallies import aggregate_transactions
from cardledger.plans import curate
from cardledger.sources.inputs import read_input


def preview_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show every raw customer record with a ``new_`` column for each cleansed field."""
    customers_df = curate.with_state_phone(
        read_input(spark, data_dir, "card_customers"),
        read_input(spark, data_dir, "bank_branches"),
    )
    return customers_df.withColumns(
        {
            f"new_{name}": rule
            for name, rule in curate.customer_cleansing_rules().items()
        }
    )


def preview_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show first and last names before and after title casing."""
    columns = ("first_name", "new_first_name", "last_name", "new_last_name")
    return preview_customers(spark, data_dir).select("ssn", *columns)


def preview_middle_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show middle names before and after lowercasing."""
    return preview_customers(spark, data_dir).select(
        "ssn", "middle_name", "new_middle_name"
    )


def preview_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show apartment numbers and street names alongside the concatenated address."""
    columns = ("apt_no", "street_name", "new_full_street_address")
    return preview_customers(spark, data_dir).select("ssn", *columns)


def preview_spliced_phones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show customer and branch phone numbers alongside the ten-digit number derived from them."""
    digits = cleansing.splice_phone(F.col("cust_phone"), F.col("branch_phone")).alias(
        "digits"
    )
    return preview_customers(spark, data_dir).select(
        "ssn", "cust_phone", "branch_phone", digits
    )


def preview_formatted_phones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show each customer's ten-digit phone number before and after formatting."""
    formatted = cleansing.format_phone(F.col("digits")).alias("new_cust_phone")
    return preview_spliced_phones(spark, data_dir).select("ssn", "digits", formatted)


def preview_spelling_correction(
    spark: SparkSession,
    data_dir: str,
    column: str = "cust_country",
    old: str = "USA",
    new: str = "United States",
) -> DataFrame:
    """Show a customer column before and after replacing the value ``old`` with ``new``."""
    value = F.col(column)
    corrected = cleansing.replace_where(value, value == old, new).alias(f"new_{column}")
    return read_input(spark, data_dir, "card_customers").select("ssn", value, corrected)


def preview_branch_zips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show each branch's ZIP code before and after defaulting, with its transaction count."""
    totals = aggregate_transactions(
        read_input(spark, data_dir, "card_transactions"), "branch_code"
    )
    branches_df = read_input(spark, data_dir, "bank_branches").join(
        totals, "branch_code", "left"
    )
    return branches_df.select(
        "branch_code",
        "branch_zip",
        cleansing.zip_or_default(F.col("branch_zip")).alias("new_branch_zip"),
        F.coalesce("n_transactions", F.lit(0)).alias("n_transactions"),
    )


def preview_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show each transaction's year, month and day alongside the derived date."""
    return read_input(spark, data_dir, "card_transactions").select(
        "transaction_id",
        "txn_year",
        "txn_month",
        "txn_day",
        transaction_date().alias("timeid"),
    )


def preview_billing_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show each transaction's date alongside its billing year and month."""
    return preview_dates(spark, data_dir).select(
        "transaction_id",
        "timeid",
        F.year("timeid").alias("year_no"),
        F.month("timeid").alias("month_no"),
    )


def preview_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show each transaction's value before and after rounding to whole cents."""
    return read_input(spark, data_dir, "card_transactions").select(
        "transaction_id",
        "transaction_value",
        to_dollars(value_cents()).alias("rounded_value"),
    )
