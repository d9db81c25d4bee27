"""Transaction-level reports. Parameters are validated before any data is read."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardledger import parameters
from cardledger.bank import Bank, Store
from cardledger.functions.dates import in_month
from cardledger.plans import history, listings, requests
from cardledger.schemas import TRANSACTION_COLUMNS


def txns_by_zip_month(
    spark: SparkSession,
    data_dir: str,
    warehouse: Store = None,
    zip_code: str = "00420",
    year: str = "2024",
    month: str = "03",
) -> DataFrame:
    """List a month's transactions for customers in the given ZIP code, newest first."""
    zip_code = parameters.zip_code(zip_code)
    period = parameters.parse_year_month(year, month)
    bank = Bank(spark, data_dir, warehouse)
    return listings.list_by_zip_and_month(
        bank.transactions(), bank.customers(), zip_code, *period
    )


def txns_by_type(
    spark: SparkSession,
    data_dir: str,
    warehouse: Store = None,
    transaction_type: str = "Healthcare",
    n: int = 100,
) -> DataFrame:
    """List the first n transactions of the given type."""
    transaction_type = parameters.transaction_type(transaction_type)
    n = parameters.validate_row_count(n)
    transactions_df = Bank(spark, data_dir, warehouse).transactions()
    return listings.list_first_n_of_type(transactions_df, transaction_type, n)


def list_transactions_in_month(
    spark: SparkSession,
    data_dir: str,
    warehouse: Store = None,
    year: str = "2024",
    month: str = "12",
) -> DataFrame:
    """List all transactions in the given month."""
    month_filter = in_month(*parameters.parse_year_month(year, month))
    transactions_df = Bank(spark, data_dir, warehouse).transactions()
    return transactions_df.filter(month_filter).select(*TRANSACTION_COLUMNS)


def txns_between(
    spark: SparkSession,
    data_dir: str,
    warehouse: Store = None,
    start: str = "2023-01-31",
    end: str = "2024-10-31",
    ssn: str | None = None,
) -> DataFrame:
    """List transactions in a date range, newest first, optionally filtered by customer SSN."""
    start_date = parameters.date(start)
    end_date = parameters.date(end)
    ssn_filter = (
        F.lit(True) if ssn is None else F.col("cust_ssn") == parameters.ssn(ssn)
    )
    transactions_df = Bank(spark, data_dir, warehouse).transactions().filter(ssn_filter)
    in_range_df = listings.filter_by_date_range(transactions_df, start_date, end_date)
    return listings.list_transactions(in_range_df, selective=ssn is not None)


def txn_journal(
    spark: SparkSession, data_dir: str, warehouse: Store = None
) -> DataFrame:
    """List all transactions, newest first, with null dates last."""
    return listings.list_transactions(Bank(spark, data_dir, warehouse).transactions())


def customer_txns_between(
    spark: SparkSession, data_dir: str, warehouse: Store = None
) -> DataFrame:
    """List the transactions for every valid date-range request in the queue."""
    bank = Bank(spark, data_dir, warehouse)
    return requests.requested_transactions(
        bank.raw("report_requests"), bank.transactions()
    )


def join_customer_txn(
    spark: SparkSession, data_dir: str, warehouse: Store = None
) -> DataFrame:
    """Join customers to their transactions, keeping customers with no transactions."""
    bank = Bank(spark, data_dir, warehouse)
    return listings.customers_with_transactions(
        bank.current_customers(), bank.transactions()
    )


def join_branch_transactions(
    spark: SparkSession, data_dir: str, warehouse: Store = None
) -> DataFrame:
    """Join branches to their transactions, keeping branches with no transactions."""
    bank = Bank(spark, data_dir, warehouse)
    return listings.branches_with_transactions(bank.branches(), bank.transactions())


def txns_with_address_at_time(
    spark: SparkSession, data_dir: str, warehouse: Store = None
) -> DataFrame:
    """Enrich each transaction with the customer's state and ZIP code as of the transaction date."""
    bank = Bank(spark, data_dir, warehouse)
    return history.with_point_in_time_address(
        bank.transactions(), bank.raw("card_customers")
    )
