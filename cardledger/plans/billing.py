"""Monthly bills, customer statements and billing checks."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cardledger.functions.dates import in_month, month_start
from cardledger.functions.money import dollars_or_zero, to_dollars, value_cents
from cardledger.operators.dedupe import ascending_nulls_last
from cardledger.operators.joins import lookup_join
from cardledger.operators.lineage import materialize
from cardledger.operators.tallies import (
    convert_cents_to_dollars,
    aggregate_transactions,
)
from cardledger.operators.windows import group_sum, row_number, sliced_window
from cardledger.plans.listings import transaction_columns_except
from cardledger.plans.spending import key_by_cust_ssn
from cardledger.schemas import TRANSACTION_COLUMNS

# Customer columns printed on a statement.
ADDRESS_COLUMNS = (
    "first_name",
    "last_name",
    "full_street_address",
    "cust_zip",
    "cust_phone",
)
# Transactions that match on all of these columns are likely the same purchase.
PURCHASE_COLUMNS = (
    "credit_card_no",
    "timeid",
    "branch_code",
    "transaction_type",
    "transaction_value",
)


def is_billable() -> Column:
    """Return a predicate for billable transactions: those with a card number and a date."""
    return F.isnotnull("credit_card_no") & F.isnotnull("timeid")


def bill_month() -> Column:
    """Return the first day of a transaction's billing month."""
    return month_start("timeid").alias("bill_month")


def build_bill_lines(
    transactions: DataFrame, year: int, month: int, card: str | None = None
) -> DataFrame:
    """Build a month's bill lines for one or all cards, numbered newest first, with bill totals.

    The data may be heavily skewed towards one card, so lines are numbered with a sliced window.
    """
    lines = transactions.filter(in_month(year, month) & F.isnotnull("credit_card_no"))
    if card is not None:
        lines = lines.filter(F.col("credit_card_no") == card)
    detail_cols = transaction_columns_except("credit_card_no")
    numbered = sliced_window(
        lines.select("credit_card_no", *detail_cols),
        ["credit_card_no"],
        [
            F.desc("timeid"),
            *ascending_nulls_last(name for name in detail_cols if name != "timeid"),
        ],
        line_no=row_number(),
        cents=group_sum(value_cents()),
    )
    return convert_cents_to_dollars(
        numbered.select("credit_card_no", "line_no", *detail_cols, "cents"),
        "total_monthly_bill",
    )


def compute_bill_totals(transactions: DataFrame) -> DataFrame:
    """Compute the transaction count and bill total per card and month."""
    bills = aggregate_transactions(
        transactions.filter(is_billable()), "credit_card_no", bill_month()
    )
    return convert_cents_to_dollars(bills, "total_monthly_bill")


def find_restatements(transactions: DataFrame) -> DataFrame:
    """Find bills with late-arriving transactions, whose ``received_at`` is after month end."""
    is_late = F.col("received_at").cast("date") > F.last_day("timeid")
    bills = (
        transactions.filter(is_billable())
        .select(
            "credit_card_no",
            bill_month(),
            is_late.alias("late"),
            value_cents().alias("cents"),
        )
        .groupBy("credit_card_no", "bill_month")
        .agg(
            F.count_if("late").alias("n_late"),
            F.sum(F.when(~F.col("late"), F.col("cents"))).alias("closed_total"),
            F.sum(F.when(F.col("late"), F.col("cents"))).alias("late_total"),
            F.sum("cents").alias("restated_total"),
        )
    )
    return bills.filter(F.col("n_late") > 0).withColumns(
        {
            name: dollars_or_zero(name)
            for name in ("closed_total", "late_total", "restated_total")
        }
    )


def find_double_charges(transactions: DataFrame) -> DataFrame:
    """Find charges with the same card, date, branch, type and value but different IDs."""
    charges = transactions.filter(F.col("transaction_value") > 0).dropna(
        subset=PURCHASE_COLUMNS
    )
    duplicates = (
        charges.select(*PURCHASE_COLUMNS, "transaction_id")
        .distinct()
        .groupBy(*PURCHASE_COLUMNS)
        .agg(
            F.count("transaction_id").alias("n_charges"),
            F.min("transaction_id").alias("first_transaction_id"),
            F.max("transaction_id").alias("last_transaction_id"),
        )
        .filter(F.col("n_charges") > 1)
    )
    return duplicates.withColumn(
        "excess_value", to_dollars(value_cents() * (F.col("n_charges") - 1))
    )


def build_statements(transactions: DataFrame, customers: DataFrame) -> DataFrame:
    """Build a statement per customer, card and month, with the address and year-to-date total."""
    monthly = aggregate_transactions(
        transactions.filter(is_billable()), "cust_ssn", "credit_card_no", bill_month()
    )
    year_window = Window.partitionBy("cust_ssn", "credit_card_no", F.year("bill_month"))
    ytd_cents = F.sum(F.round("cents")).over(year_window.orderBy("bill_month"))
    totals = convert_cents_to_dollars(
        monthly.withColumn("year_to_date", to_dollars(ytd_cents))
    )
    return lookup_join(
        totals, key_by_cust_ssn(customers, *ADDRESS_COLUMNS), ["cust_ssn"]
    ).select(
        "cust_ssn",
        "credit_card_no",
        "bill_month",
        *ADDRESS_COLUMNS,
        "n_transactions",
        "total_value",
        "year_to_date",
    )


def find_unbilled_transactions(
    transactions: DataFrame, customers: DataFrame
) -> DataFrame:
    """Find transactions excluded from statements, with the first applicable ``reason``.

    Unmatched SSNs are computed first. That set is far smaller than the customer table, and
    usually small enough to broadcast, which avoids shuffling the transactions.
    """
    txn_ssns = transactions.select("cust_ssn").distinct()
    joined_ssns = txn_ssns.join(
        customers.select("ssn"), F.col("cust_ssn") == F.col("ssn"), "left"
    )
    unmatched = joined_ssns.filter(F.isnull("ssn")).select(
        "cust_ssn", F.lit(True).alias("is_stranger")
    )
    reason = (
        F.when(F.isnull("timeid"), "undated")
        .when(F.isnull("credit_card_no"), "no_card")
        .when(F.isnull("cust_ssn") | F.col("is_stranger"), "unknown_customer")
    )
    joined = lookup_join(transactions, materialize(unmatched), ["cust_ssn"], "left")
    return joined.select(*TRANSACTION_COLUMNS, reason.alias("reason")).filter(
        F.isnotnull("reason")
    )


def compute_rolling_spend(transactions: DataFrame, days: int) -> DataFrame:
    """Compute each card's spend per active day and over a trailing window of ``days`` days.

    The window runs over daily aggregates, so it has at most one row per day even for busy cards.
    """
    daily = aggregate_transactions(
        transactions.filter(is_billable()), "credit_card_no", "timeid"
    )
    rolling_window = (
        Window.partitionBy("credit_card_no")
        .orderBy(F.unix_date("timeid"))
        .rangeBetween(1 - days, Window.currentRow)
    )
    return daily.select(
        "credit_card_no",
        "timeid",
        to_dollars("cents").alias("day_value"),
        F.sum("n_transactions").over(rolling_window).alias(f"n_{days}_days"),
        to_dollars(F.sum("cents").over(rolling_window)).alias(f"value_{days}_days"),
    )
