"""Row-level transaction listings and joins between warehouse tables."""

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardledger.functions.dates import in_month
from cardledger.operators.dedupe import ascending_nulls_last
from cardledger.operators.joins import left_join_dimension, lookup_join
from cardledger.operators.ranking import sort_skew_safe, top_k
from cardledger.schemas import CUSTOMER_DETAILS, TRANSACTION_COLUMNS


def newest_first() -> list[Column]:
    """Return the sort order for listings: date descending, then transaction ID."""
    return [F.desc_nulls_last("timeid"), F.asc_nulls_last("transaction_id")]


def transaction_columns_except(*excluded: str) -> list[str]:
    """Return the cleansed transaction columns in order, omitting ``excluded``."""
    return [name for name in TRANSACTION_COLUMNS if name not in excluded]


def list_by_zip_and_month(
    transactions: DataFrame, customers: DataFrame, zip_code: str, year: int, month: int
) -> DataFrame:
    """List a month's transactions for customers in a ZIP code, with customer details.

    The card number in the output is the customer's primary card.
    """
    columns = transaction_columns_except("credit_card_no")
    zip_customers = customers.filter(F.col("cust_zip") == zip_code).select(
        F.col("ssn").alias("cust_ssn"), *CUSTOMER_DETAILS
    )
    month_transactions = transactions.filter(in_month(year, month)).select(*columns)
    joined = lookup_join(month_transactions, zip_customers, ["cust_ssn"])
    return sort_skew_safe(joined.select(*CUSTOMER_DETAILS, *columns), newest_first())


def list_first_n_of_type(
    transactions: DataFrame, transaction_type: str, n: int
) -> DataFrame:
    """List the ``n`` transactions of a type with the lowest IDs, numbered in ``row_no``."""
    filtered = transactions.filter(F.col("transaction_type") == transaction_type)
    first_n = top_k(filtered, ascending_nulls_last(TRANSACTION_COLUMNS), n)
    return first_n.select(F.col("rank_no").alias("row_no"), *TRANSACTION_COLUMNS)


def list_transactions(transactions: DataFrame, selective: bool = False) -> DataFrame:
    """List transactions newest first, with null dates last."""
    return sort_skew_safe(
        transactions.select(*TRANSACTION_COLUMNS), newest_first(), selective
    )


def filter_by_date_range(
    transactions: DataFrame, start: dt.date, end: dt.date
) -> DataFrame:
    """Filter to dates from ``start`` to ``end`` inclusive, pruning other month partitions."""
    year = F.col("txn_year")
    month = F.col("txn_month")
    from_start_month = (year > start.year) | (
        (year == start.year) & (month >= start.month)
    )
    to_end_month = (year < end.year) | ((year == end.year) & (month <= end.month))
    in_range = from_start_month & to_end_month & F.col("timeid").between(start, end)
    return transactions.filter(in_range)


def customers_with_state_branches(records: DataFrame, branches: DataFrame) -> DataFrame:
    """Left join each customer row to every branch in the same state.

    The two tables must not share column names.
    """
    state_branches = branches.withColumn("cust_state", F.col("branch_state"))
    joined = lookup_join(records, state_branches, ["cust_state"], "left")
    return joined.select(*records.columns, *branches.columns)


def customers_with_transactions(
    customers: DataFrame, transactions: DataFrame
) -> DataFrame:
    """Left join customers to their transactions on SSN."""
    customer_dim = customers.select("ssn", "cust_state", "cust_zip")
    purchases = transactions.select(*TRANSACTION_COLUMNS).withColumnRenamed(
        "cust_ssn", "ssn"
    )
    joined = left_join_dimension(customer_dim, purchases, "ssn")
    return joined.select(*customer_dim.columns, *transaction_columns_except("cust_ssn"))


def branches_with_transactions(
    branches: DataFrame, transactions: DataFrame
) -> DataFrame:
    """Left join branches to their transactions on branch code."""
    branch_dim = branches.select("branch_code", "branch_city", "branch_state")
    joined = left_join_dimension(
        branch_dim, transactions.select(*TRANSACTION_COLUMNS), "branch_code"
    )
    return joined.select(
        *branch_dim.columns, *transaction_columns_except("branch_code")
    )
