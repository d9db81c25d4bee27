"""Data quality jobs: validation, audits, profiling, deduplication and referential integrity."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardledger import tables
from cardledger.bank import Bank
from cardledger.operators.lineage import materialize, materialized
from cardledger.operators.rejections import rejection
from cardledger.operators.tallies import (
    convert_cents_to_dollars,
    aggregate_transactions,
)
from cardledger.plans import deliveries, edits, quality, reconciliation, validation
from cardledger.schemas import REJECTION_COLUMN

_CARD_INPUTS = ("card_customers", "bank_branches", "card_transactions")


def _store_and_quarantine(
    bank: Bank, table: str, df: DataFrame, failures_col: str
) -> DataFrame:
    """Write valid rows and quarantine invalid rows in one pass, then read both back."""
    bank.warehouse.replace(table, validation.with_rejection(df, failures_col))
    return bank.warehouse.with_quarantine(table).drop(REJECTION_COLUMN)


def validate_customers(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Validate each raw customer's SSN, card, state and ZIP code, quarantining invalid rows."""
    bank = Bank(spark, data_dir, warehouse)
    checked_df = validation.check_customers(bank.raw("card_customers"))
    return _store_and_quarantine(
        bank, tables.VALID_CUSTOMER, checked_df, "failed_rules"
    )


def validate_branches(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Validate each raw branch's state and ZIP code, quarantining invalid rows."""
    bank = Bank(spark, data_dir, warehouse)
    checked_df = validation.check_branches(bank.raw("bank_branches"))
    return _store_and_quarantine(bank, tables.VALID_BRANCH, checked_df, "failed_rules")


def validate_transactions(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Validate each raw transaction's SSN, card, date and type, quarantining invalid rows."""
    bank = Bank(spark, data_dir, warehouse)
    checked_df = validation.check_transactions(bank.raw("card_transactions"))
    return _store_and_quarantine(
        bank, tables.VALID_TRANSACTION, checked_df, "failed_rules"
    )


def validate_report_requests(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Validate each report request's input parameters, quarantining invalid requests."""
    bank = Bank(spark, data_dir, warehouse)
    checked_df = validation.check_requests(bank.raw("report_requests"))
    stored_df = _store_and_quarantine(
        bank, tables.VALID_REQUEST, checked_df, "failed_fields"
    )
    return stored_df.select("request_id", "is_valid", "failed_fields")


def count_format_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count failing rows per raw input and format rule, without writing anything."""
    bank = Bank(spark, data_dir)
    checks = {
        "card_customers": validation.check_customers,
        "bank_branches": validation.check_branches,
        "card_transactions": validation.check_transactions,
        "report_requests": validation.check_requests,
    }
    checked_dfs = {table: check(bank.raw(table)) for table, check in checks.items()}
    return validation.failure_counts(checked_dfs)


def check_customer_edits(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Dry-run the customer edits, reporting whether each would be applied and, if not, why."""
    bank = Bank(spark, data_dir, warehouse)
    edits_df = bank.raw("customer_edits")
    updated_df = edits.apply_edits(bank.customers(), edits_df)
    metadata_df = materialize(
        updated_df.select("original_ssn", "cell_edit_ids", "ssn_collides")
    )
    outcomes_df = edits.with_outcomes(edits_df, metadata_df)
    return outcomes_df.select("edit_id", "outcome")


def audit_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report row counts, distinct row counts and column types at each stage of a load."""
    return quality.audit_stages(*map(Bank(spark, data_dir).raw, _CARD_INPUTS))


def check_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find orphaned customer, branch and card foreign keys in the transactions."""
    return quality.find_orphan_keys(*map(Bank(spark, data_dir).raw, _CARD_INPUTS))


def profile_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report row, null and approximate distinct counts for each raw input column."""
    bank = Bank(spark, data_dir)
    table_names = (*_CARD_INPUTS, "loan_applications")
    return quality.column_profiles({name: bank.raw(name) for name in table_names})


def infer_feed_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the keys and types found in the JSON feeds to detect schema drift."""
    read = Bank(spark, data_dir).raw
    return quality.infer_fields(
        {"credit": read("credit_feed"), "customer": read("customer_feed")}
    )


def collapse_duplicate_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate transactions that were redelivered unchanged, and count the copies."""
    return deliveries.deduplicate_deliveries(
        Bank(spark, data_dir).raw("card_transactions")
    )


def dedupe_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep the latest record for each transaction ID so that corrections take effect."""
    return deliveries.get_latest_deliveries(
        Bank(spark, data_dir).raw("card_transactions")
    )


def reconcile_transactions(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Write billable transactions and reconcile accepted and rejected rows against the input.

    Rejected rows go to the ``accepted_transaction`` quarantine, and the count and value per
    outcome to ``reconciliation``. Nothing is published unless these totals match the input.
    """
    bank = Bank(spark, data_dir, warehouse)
    customers_df, branches_df, raw_df = map(bank.raw, _CARD_INPUTS)
    with materialized(
        reconciliation.with_outcomes(raw_df, customers_df, branches_df)
    ) as result_df:
        totals_df = aggregate_transactions(result_df, "outcome")
        reconciliation.check_balance(totals_df, raw_df)
        rejection_col = rejection(
            F.nullif(F.col("outcome"), F.lit(reconciliation.ACCEPTED))
        )
        bank.warehouse.replace(
            tables.ACCEPTED_TRANSACTION, result_df.select("*", rejection_col)
        )
        bank.warehouse.replace(
            tables.RECONCILIATION, convert_cents_to_dollars(totals_df)
        )
    return bank.warehouse.with_quarantine(tables.ACCEPTED_TRANSACTION).drop(
        REJECTION_COLUMN
    )
