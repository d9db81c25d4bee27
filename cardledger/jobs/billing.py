"""Jobs for bills, statements and billing checks."""

from pyspark.sql import DataFrame, SparkSession

from cardledger import parameters, tables
from cardledger.bank import Bank, Store
from cardledger.operators.concurrency import run_concurrently
from cardledger.plans import billing, curate


def monthly_bill_lines(
    spark: SparkSession,
    data_dir: str,
    warehouse: Store = None,
    year: str = "2024",
    month: str = "03",
    card: str | None = None,
) -> DataFrame:
    """List a month's bill line items and total for one card or all cards, newest first."""
    period = parameters.parse_year_month(year, month)
    card = None if card is None else parameters.card_number(card)
    return billing.build_bill_lines(
        Bank(spark, data_dir, warehouse).transactions(), *period, card
    )


def compute_monthly_bill_totals(
    spark: SparkSession, data_dir: str, warehouse: Store = None
) -> DataFrame:
    """Compute bill totals by card and month."""
    return billing.compute_bill_totals(Bank(spark, data_dir, warehouse).transactions())


def rebuild_monthly_statements(
    spark: SparkSession, data_dir: str, warehouse: Store = None
) -> DataFrame:
    """Rebuild all statements, partitioned by month, and write the unbilled transactions."""
    bank = Bank(spark, data_dir, warehouse)
    store = bank.warehouse
    transactions_df = bank.transactions()

    def write_statements() -> DataFrame:
        statements_df = billing.build_statements(transactions_df, bank.customers())
        return store.replace(tables.STATEMENT, statements_df, tables.STATEMENT_LAYOUT)

    def write_unbilled() -> None:
        store.replace(
            tables.UNBILLED_TRANSACTION,
            billing.find_unbilled_transactions(transactions_df, bank.ssns()),
        )

    return run_concurrently(spark, write_statements, write_unbilled)[0]


def find_restated_bills(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find bills changed by late-arriving transactions after the month closed."""
    raw_df = Bank(spark, data_dir).raw("card_transactions")
    return billing.find_restatements(curate.cleanse_transactions(raw_df, "received_at"))


def suspected_double_charges(
    spark: SparkSession, data_dir: str, warehouse: Store = None
) -> DataFrame:
    """Find suspected duplicate charges with different transaction IDs."""
    return billing.find_double_charges(Bank(spark, data_dir, warehouse).transactions())


def rolling_card_spend(
    spark: SparkSession, data_dir: str, warehouse: Store = None, days: int = 30
) -> DataFrame:
    """Compute each card's spend over a rolling window of days, for every day it was used."""
    if days < 1:
        raise parameters.ParameterError("the window must be at least one day")
    return billing.compute_rolling_spend(
        Bank(spark, data_dir, warehouse).transactions(), days
    )
