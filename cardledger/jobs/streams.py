"""Streaming jobs.

Each job processes the files added since its last run on the same warehouse, then returns the
stored result. If ``every`` is set to a trigger interval such as ``"1 minute"``, it keeps running
instead. Results are independent of micro-batch boundaries, arrival order and restarts.
"""

from pyspark.sql import DataFrame, SparkSession

from cardledger import tables
from cardledger.bank import Bank
from cardledger.models import eligibility
from cardledger.models.linear import LinearModel
from cardledger.plans.edits import with_edit_marks
from cardledger.schemas import CUSTOMER_COLUMNS
from cardledger.sources.json_lines import stream_lines
from cardledger.sources.warehouse import Warehouse
from cardledger.streaming import bills, decisions, edits, ingest, totals
from cardledger.streaming.runner import run


def stream_credit_files(
    spark: SparkSession,
    folder: str,
    warehouse: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Ingest JSON Lines transaction files as they land in a directory, and summarise each file."""
    store = Warehouse(spark, warehouse)
    run(store, ingest.credit_lines(store, stream_lines(spark, folder)), every)
    return ingest.summarise_ingested_files(store)


def stream_credit_ingest(
    spark: SparkSession,
    data_dir: str,
    warehouse: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Ingest each incoming line of the credit feed exactly once, and summarise each file."""
    bank = Bank(spark, data_dir, warehouse)
    store = bank.warehouse
    run(store, ingest.credit_lines(store, bank.stream("credit_feed")), every)
    return ingest.summarise_ingested_files(store)


def stream_dedupe_transactions(
    spark: SparkSession,
    data_dir: str,
    warehouse: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Deduplicate the transaction stream, regardless of how often or how late duplicates arrive."""
    bank = Bank(spark, data_dir, warehouse)
    store = bank.warehouse
    run(
        store,
        ingest.build_deduplication_flows(store, bank.stream("card_transactions")),
        every,
    )
    return store.read(tables.DISTINCT_TRANSACTION)


def stream_daily_type_totals(
    spark: SparkSession,
    data_dir: str,
    warehouse: str | None = None,
    every: str | None = None,
    allowed_days: int = 7,
) -> DataFrame:
    """Maintain daily totals by type, quarantining transactions that are undated or too late."""
    bank = Bank(spark, data_dir, warehouse)
    store = bank.warehouse
    stream_df = bank.stream("card_transactions")
    run(
        store,
        totals.build_daily_type_total_flows(store, stream_df, allowed_days),
        every,
    )
    return store.read(tables.DAILY_TYPE_TOTAL)


def stream_state_totals(
    spark: SparkSession,
    data_dir: str,
    warehouse: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Maintain the running transaction count and value by branch state and type."""
    bank = Bank(spark, data_dir, warehouse)
    store = bank.warehouse
    stream_df = bank.stream("card_transactions")
    run(
        store,
        totals.build_state_type_total_flows(store, stream_df, bank.branches()),
        every,
    )
    return store.read(tables.STATE_TYPE_TOTAL)


def stream_monthly_bills(
    spark: SparkSession,
    data_dir: str,
    warehouse: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Update each card's monthly bills as transactions, duplicates and corrections arrive."""
    bank = Bank(spark, data_dir, warehouse)
    store = bank.warehouse
    run(
        store,
        bills.build_running_bill_flows(store, bank.stream("card_transactions")),
        every,
    )
    return bills.read_current_bills(store)


def stream_customer_edits(
    spark: SparkSession,
    data_dir: str,
    warehouse: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Apply incoming manual edits to the customer table, excluding SSN changes."""
    bank = Bank(spark, data_dir, warehouse)
    store = bank.warehouse
    store.read_or_create(tables.CUSTOMER, lambda: with_edit_marks(bank.customers()))
    run(store, edits.customer_edits(store, bank.stream("customer_edits")), every)
    return store.read(tables.CUSTOMER).select(*CUSTOMER_COLUMNS, "last_edit_id")


def stream_loan_approval(
    spark: SparkSession,
    data_dir: str,
    warehouse: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Track the self-employed approval rate and the married male rejection rate by month."""
    bank = Bank(spark, data_dir, warehouse)
    store = bank.warehouse
    run(
        store,
        totals.build_cohort_rate_flows(store, bank.stream("loan_applications")),
        every,
    )
    return store.read(tables.COHORT_RATE)


def stream_loan_decisions(
    spark: SparkSession,
    data_dir: str,
    warehouse: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Score incoming applications from the endpoint with the saved eligibility model.

    If the warehouse has no model yet, one is first trained on all historical decisions and saved.
    """
    bank = Bank(spark, data_dir, warehouse)
    store = bank.warehouse
    model_df = store.read_or_create(
        tables.ELIGIBILITY_MODEL,
        lambda: eligibility.train(bank.raw("loan_applications")).to_table(spark),
    )
    model = LinearModel.from_table(model_df)
    run(
        store,
        decisions.build_loan_decision_flows(
            store, bank.stream("loan_responses"), model
        ),
        every,
    )
    return store.read(tables.LOAN_DECISION)
