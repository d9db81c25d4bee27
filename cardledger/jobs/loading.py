"""Load the warehouse from raw tables, JSON Lines files and the loan endpoint."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardledger import tables
from cardledger.bank import Bank
from cardledger.operators.concurrency import run_concurrently
from cardledger.operators.lineage import materialized
from cardledger.operators.rejections import accepted, union_rejections
from cardledger.plans import curate, loan_pages
from cardledger.plans.quality import summarise_table
from cardledger.schemas import (
    BRANCH_RECORD,
    CUSTOMER_RECORD,
    RAW_TABLES,
    REJECTION_COLUMN,
    TRANSACTION_COLUMNS,
    TRANSACTION_RECORD,
    to_ddl,
)
from cardledger.sources.http import Transport, fetch_urls, http_get
from cardledger.sources.json_lines import read_records
from cardledger.sources.warehouse import Warehouse


def _store_transactions(store: Warehouse, cleansed_df: DataFrame) -> DataFrame:
    df = curate.with_storage_month(cleansed_df)
    return store.replace(tables.CREDIT_CARD, df, tables.CREDIT_CARD_LAYOUT)


def _summarise_load(store: Warehouse) -> DataFrame:
    columns_by_table = {
        tables.CUSTOMER: ("ssn", "cust_phone"),
        tables.BRANCH: ("branch_code", "branch_phone"),
        tables.CREDIT_CARD: ("transaction_id", "timeid", "transaction_value"),
        tables.LOAN_APPLICATION: ("application_id", "application_status"),
    }
    dfs = (
        summarise_table(name, store.read(name), *cols)
        for name, cols in columns_by_table.items()
    )
    return reduce(DataFrame.unionByName, dfs)


def load_warehouse(
    spark: SparkSession,
    customer_files: str,
    branch_files: str,
    credit_files: str,
    loan_responses: str,
    warehouse: str | None = None,
) -> DataFrame:
    """Overwrite the four main tables and return a summary of the loaded data.

    Customers, branches and transactions are read from JSON Lines files or directories, and loans
    from a Parquet log of endpoint responses. Unparseable lines and pages are quarantined per
    table. Each table is replaced atomically, so an interrupted load is safe to rerun.
    """
    store = Warehouse(spark, warehouse)
    branches_df = read_records(spark, branch_files, BRANCH_RECORD)

    def load_transactions() -> None:
        transactions_df = read_records(spark, credit_files, TRANSACTION_RECORD)
        _store_transactions(
            store, curate.cleanse_transactions(transactions_df, REJECTION_COLUMN)
        )

    def load_customers() -> None:
        with materialized(
            read_records(spark, customer_files, CUSTOMER_RECORD)
        ) as records_df:
            customers_df = curate.cleanse_customers(
                accepted(records_df), accepted(branches_df)
            )
            store.replace(tables.CUSTOMER, union_rejections(customers_df, records_df))

    def load_branches() -> None:
        store.replace(tables.BRANCH, curate.cleanse_branches(branches_df))

    def load_loans() -> None:
        raw_df = spark.read.schema(to_ddl(RAW_TABLES["loan_responses"])).parquet(
            loan_responses
        )
        store.replace(tables.LOAN_APPLICATION, loan_pages.loan_applications(raw_df))

    run_concurrently(
        spark, load_transactions, load_customers, load_branches, load_loans
    )
    return _summarise_load(store)


def curate_customers(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Rebuild the customer table by cleansing the latest record for each SSN.

    This discards any applied edits. Use ``refresh_warehouse`` to preserve them.
    """
    bank = Bank(spark, data_dir, warehouse)
    cleansed_df = curate.cleanse_customers(
        bank.customer_records(), bank.raw("bank_branches")
    )
    return bank.warehouse.replace(tables.CUSTOMER, cleansed_df)


def curate_branches(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Rebuild the branch table, defaulting missing ZIP codes and formatting phone numbers."""
    bank = Bank(spark, data_dir, warehouse)
    return bank.warehouse.replace(
        tables.BRANCH, curate.cleanse_branches(bank.raw("bank_branches"))
    )


def curate_transactions(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Rebuild the transaction table with a date column, partitioned by month."""
    bank = Bank(spark, data_dir, warehouse)
    cleansed_df = curate.cleanse_transactions(bank.raw("card_transactions"))
    return _store_transactions(bank.warehouse, cleansed_df).select(*TRANSACTION_COLUMNS)


def load_loan_applications(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Rebuild the loan table from logged endpoint responses, quarantining invalid pages."""
    bank = Bank(spark, data_dir, warehouse)
    applications_df = loan_pages.loan_applications(bank.raw("loan_responses"))
    return bank.warehouse.replace(tables.LOAN_APPLICATION, applications_df).drop(
        "extra_fields"
    )


def load_loans_from_endpoint(
    spark: SparkSession,
    urls: str | DataFrame,
    warehouse: str | None = None,
    timeout: float = 30.0,
    transport: Transport = http_get,
) -> DataFrame:
    """Overwrite the loan table with data fetched from the URLs in a text file or ``url`` column.

    Every response is stored in ``loan_response``. Failed requests and malformed bodies go to the
    loan table's quarantine, with their status and rejection reason.
    """
    store = Warehouse(spark, warehouse)
    if isinstance(urls, str):
        urls = (
            spark.read.text(urls)
            .select(F.trim("value").alias("url"))
            .filter(F.col("url") != "")
        )
    responses_df = store.replace(
        tables.LOAN_RESPONSE, fetch_urls(urls, transport, timeout)
    )
    applications_df = loan_pages.parse_applications(responses_df, "url")
    return store.replace(tables.LOAN_APPLICATION, applications_df).drop("extra_fields")


def ingest_credit_json(
    spark: SparkSession, files: str, warehouse: str | None = None
) -> DataFrame:
    """Ingest JSON Lines transaction files as typed rows, quarantining invalid lines."""
    records_df = read_records(spark, files, TRANSACTION_RECORD)
    return Warehouse(spark, warehouse).replace(tables.CREDIT_DELIVERY, records_df)


def ingest_customer_json(
    spark: SparkSession, files: str, warehouse: str | None = None
) -> DataFrame:
    """Ingest JSON Lines customer files as typed rows, quarantining invalid lines."""
    records_df = read_records(spark, files, CUSTOMER_RECORD)
    return Warehouse(spark, warehouse).replace(tables.CUSTOMER_DELIVERY, records_df)
