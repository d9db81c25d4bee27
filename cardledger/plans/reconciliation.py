"""Classify raw transactions for billing and reconcile row counts and amounts with the input."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardledger.functions.dates import transaction_date
from cardledger.functions.money import value_cents
from cardledger.operators.dedupe import ascending_nulls_last
from cardledger.operators.joins import lookup_join
from cardledger.operators.lineage import materialize
from cardledger.operators.windows import row_number, sliced_window
from cardledger.plans.billing import PURCHASE_COLUMNS
from cardledger.plans.validation import check_transactions
from cardledger.schemas import TRANSACTION_COLUMNS, TRANSACTION_RECORD

ACCEPTED = "accepted"


class ReconciliationError(RuntimeError):
    """The outcome totals do not match the input, e.g. because it changed while being read."""


def with_outcomes(
    raw: DataFrame, customers: DataFrame, branches: DataFrame
) -> DataFrame:
    """Cleanse every raw transaction and label it with the first matching ``outcome``.

    In order of precedence: ``superseded`` (by a later record with the same id, or an exact
    duplicate), ``invalid`` (fails format validation), ``unknown_customer``, ``unknown_branch``,
    ``double_charge`` (duplicates an accepted purchase with a lower id), otherwise ``accepted``.
    """
    latest_first = [
        F.desc("received_at"),
        *ascending_nulls_last(list(TRANSACTION_RECORD)[1:]),
    ]
    ranked = sliced_window(
        raw, ["transaction_id"], latest_first, delivery_no=row_number()
    )
    customer_keys = customers.select(
        F.col("ssn").alias("cust_ssn"), F.lit(True).alias("has_customer")
    )
    branch_keys = branches.select("branch_code", F.lit(True).alias("has_branch"))
    validated = materialize(check_transactions(ranked, "delivery_no"))
    with_customer = lookup_join(
        validated, customer_keys.distinct(), ["cust_ssn"], "left"
    )
    rejection_reason = (
        F.when(F.col("delivery_no") > 1, "superseded")
        .when(~F.col("is_valid"), "invalid")
        .when(F.isnull("has_customer"), "unknown_customer")
        .when(F.isnull("has_branch"), "unknown_branch")
    )
    classified = materialize(
        lookup_join(with_customer, branch_keys.distinct(), ["branch_code"], "left")
        .withColumn("timeid", transaction_date())
        .select(*TRANSACTION_COLUMNS, rejection_reason.alias("fault"))
    )

    # Duplicate purchases are rare, so this lookup can usually be broadcast to avoid a shuffle.
    duplicate_purchases = materialize(
        classified.filter(F.isnull("fault") & (F.col("transaction_value") > 0))
        .groupBy(*PURCHASE_COLUMNS)
        .agg(F.min("transaction_id").alias("first_id"), F.count("*").alias("n_ids"))
        .filter(F.col("n_ids") > 1)
    )
    double_charge = F.when(F.col("transaction_id") > F.col("first_id"), "double_charge")
    return lookup_join(
        classified, duplicate_purchases, PURCHASE_COLUMNS, "left"
    ).select(
        *TRANSACTION_COLUMNS,
        F.coalesce("fault", double_charge, F.lit(ACCEPTED)).alias("outcome"),
    )


def check_balance(totals: DataFrame, raw: DataFrame) -> None:
    """Raise ``ReconciliationError`` unless ``totals`` matches ``raw`` in row count and cents."""
    negated_input = raw.select(F.lit(-1), -value_cents())
    combined = totals.select("n_transactions", "cents").union(negated_input)
    row_diff, cents_diff, gross_cents = combined.agg(
        *map(F.sum, ("n_transactions", "cents", F.abs("cents")))
    ).first()
    # Sums are exact unless an extreme amount exceeds double precision, hence the tolerance.
    if row_diff or cents_diff and abs(cents_diff) > 0.5 + gross_cents * 1e-15:
        raise ReconciliationError(
            f"the outcomes differ from the input by {row_diff} rows and {cents_diff} cents"
        )
