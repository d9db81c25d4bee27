"""Card spending aggregates by type, location, period and customer.

Every report pre-aggregates transactions before joining to customers to avoid skew: even a customer
with a third of all transactions contributes only a few rows to the join.
"""

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cardledger.functions.dates import month_start
from cardledger.functions.money import dollars_or_zero, to_dollars, value_cents
from cardledger.operators.joins import lookup_join
from cardledger.operators.ranking import ranking_order
from cardledger.operators.tallies import (
    tally_merge_aggregates,
    convert_cents_to_dollars,
    reaggregate_tallies,
    aggregate_transactions,
)
from cardledger.schemas import TRANSACTION_TYPES


def filter_dated(transactions: DataFrame) -> DataFrame:
    """Return the transactions that have a valid date."""
    return transactions.filter(F.isnotnull("timeid"))


def with_branch_state(
    df: DataFrame, branches: DataFrame, how: str = "inner"
) -> DataFrame:
    """Add ``branch_state`` by joining to branches on ``branch_code``."""
    return lookup_join(
        df, branches.select("branch_code", "branch_state"), ["branch_code"], how
    )


def key_by_cust_ssn(customers: DataFrame, *columns: str) -> DataFrame:
    """Select the given customer columns, with ``ssn`` aliased to the join key ``cust_ssn``."""
    return customers.select(F.col("ssn").alias("cust_ssn"), *columns)


def _empty_tally(spark: SparkSession) -> DataFrame:
    """Return a zero-count row, so that a rollup produces a grand total even on empty input."""
    return spark.sql("SELECT 0L AS n_transactions")


def type_total(transactions: DataFrame, transaction_type: str) -> DataFrame:
    """Return one row with the count and total value for a transaction type."""
    total = aggregate_transactions(
        transactions.filter(F.col("transaction_type") == transaction_type)
    )
    return convert_cents_to_dollars(total).select(
        F.lit(transaction_type).alias("transaction_type"), "*"
    )


def compute_state_totals(
    transactions: DataFrame, branches: DataFrame, state: str
) -> DataFrame:
    """Return totals per type for one state's branches, plus a grand total flagged ``is_total``.

    Known types always have a row; other spellings and null appear only if present in the data.
    """
    state_branches = branches.filter(F.col("branch_state") == state)
    by_branch = with_branch_state(
        aggregate_transactions(transactions, "branch_code", "transaction_type"),
        state_branches,
    )
    known_types = _empty_tally(transactions.sparkSession).withColumn(
        "transaction_type", F.explode(F.lit(list(TRANSACTION_TYPES)))
    )
    totals = (
        by_branch.unionByName(known_types, allowMissingColumns=True)
        .rollup("transaction_type")
        .agg(
            (F.grouping("transaction_type") == 1).alias("is_total"),
            *tally_merge_aggregates(),
        )
    )
    return convert_cents_to_dollars(
        totals.select("is_total", "transaction_type", "n_transactions", "cents")
    )


def roll_up_by_state_and_type(
    transactions: DataFrame, branches: DataFrame
) -> DataFrame:
    """Roll up totals by branch state and type, with the aggregation level in ``row_kind``."""
    by_branch = with_branch_state(
        aggregate_transactions(transactions, "branch_code", "transaction_type"),
        branches,
    )
    row_kind = (
        F.when(F.grouping("branch_state") == 1, "all")
        .when(F.grouping("transaction_type") == 1, "state")
        .otherwise("type")
    )
    totals = (
        by_branch.unionByName(
            _empty_tally(transactions.sparkSession), allowMissingColumns=True
        )
        .rollup("branch_state", "transaction_type")
        .agg(row_kind.alias("row_kind"), *tally_merge_aggregates())
        .filter((F.col("n_transactions") > 0) | (F.col("row_kind") == "all"))
    )
    return convert_cents_to_dollars(
        totals.select(
            "row_kind", "branch_state", "transaction_type", "n_transactions", "cents"
        )
    )


def aggregate_by_zip_and_month(
    transactions: DataFrame, customers: DataFrame
) -> DataFrame:
    """Return customer count, transaction count and total value per customer ZIP code and month."""
    customer_zips = key_by_cust_ssn(customers, "cust_zip").filter(
        F.isnotnull("cust_zip")
    )
    monthly = aggregate_transactions(
        filter_dated(transactions),
        "cust_ssn",
        month_start("timeid").alias("month_start"),
    )
    return convert_cents_to_dollars(
        monthly.join(customer_zips, "cust_ssn")
        .groupBy("cust_zip", "month_start")
        .agg(F.count("*").alias("n_customers"), *tally_merge_aggregates())
    )


def aggregate_by_state_pair(
    transactions: DataFrame, customers: DataFrame, branches: DataFrame
) -> DataFrame:
    """Aggregate spending by customer state and branch state; an unknown state is null."""
    enriched = with_branch_state(transactions, branches, "left")
    return convert_cents_to_dollars(
        aggregate_transactions(enriched, "cust_ssn", "branch_state")
        .join(key_by_cust_ssn(customers, "cust_state"), "cust_ssn", "left")
        .groupBy("cust_state", "branch_state")
        .agg(F.count("cust_ssn").alias("n_customers"), *tally_merge_aggregates())
    )


def build_customer_profiles(transactions: DataFrame, customers: DataFrame) -> DataFrame:
    """Return one row per customer SSN: activity counts, first and last date, and value by type."""
    txn_type = F.col("transaction_type")
    type_conditions = {
        f"{name.lower()}_value": txn_type == name for name in TRANSACTION_TYPES
    }
    type_conditions["other_value"] = txn_type.isNull() | ~txn_type.isin(
        *TRANSACTION_TYPES
    )
    activity = transactions.groupBy(F.col("cust_ssn").alias("ssn")).agg(
        F.count("*").alias("n_transactions"),
        F.count_distinct("branch_code").alias("n_branches"),
        F.min("timeid").alias("first_date"),
        F.max("timeid").alias("last_date"),
        *(
            F.sum(F.when(condition, value_cents())).alias(name)
            for name, condition in type_conditions.items()
        ),
    )
    profiles = customers.select("ssn").join(activity, "ssn", "left")
    return profiles.fillna(0, ["n_transactions", "n_branches"]).withColumns(
        {name: dollars_or_zero(name) for name in type_conditions}
    )


def compute_branch_trend(
    transactions: DataFrame,
    branches: DataFrame,
    first_month: dt.date,
    last_month: dt.date,
) -> DataFrame:
    """Return each branch's monthly totals, month-over-month change and rank over a period.

    Months without transactions are zero-filled. Both bounds must be the first day of a month.
    Window partitions hold only one row per branch or per month.
    """
    months = F.sequence(
        F.lit(first_month), F.lit(last_month), F.expr("INTERVAL 1 MONTH")
    )
    date_spine = branches.select("branch_code", F.explode(months).alias("month_start"))
    in_year_range = transactions.filter(
        F.col("txn_year").between(first_month.year, last_month.year)
    )
    monthly = aggregate_transactions(
        in_year_range, "branch_code", month_start("timeid").alias("month_start")
    )
    zero_filled = (
        date_spine.join(monthly, ["branch_code", "month_start"], "left")
        .withColumn("n_transactions", F.coalesce("n_transactions", F.lit(0)))
        .withColumn("cents", F.coalesce(F.round("cents"), F.lit(0.0)))
    )
    previous_cents = F.lag("cents").over(
        Window.partitionBy("branch_code").orderBy("month_start")
    )
    rank_window = Window.partitionBy("month_start").orderBy(
        *ranking_order("cents", "branch_code")
    )
    return convert_cents_to_dollars(
        zero_filled.select(
            "*",
            to_dollars(F.col("cents") - previous_cents).alias("change_value"),
            F.row_number().over(rank_window).alias("rank_no"),
        )
    )


def compute_totals_by(transactions: DataFrame, *keys: str) -> DataFrame:
    """Return ``n_transactions`` and ``total_value`` for each combination of non-null ``keys``."""
    return convert_cents_to_dollars(
        aggregate_transactions(transactions.dropna(subset=list(keys)), *keys)
    )


def roll_up_totals(aggregates: DataFrame, key: str) -> DataFrame:
    """Like ``compute_totals_by``, but from finer-grained aggregates instead of transactions."""
    return convert_cents_to_dollars(
        reaggregate_tallies(aggregates.filter(F.isnotnull(key)), key)
    )


def compute_customer_totals(transactions: DataFrame, customers: DataFrame) -> DataFrame:
    """Join customers to their totals on ``original_ssn``; add a row for unmatched transactions."""
    totals = aggregate_transactions(
        transactions, F.col("cust_ssn").alias("original_ssn")
    )
    customer_totals = customers.join(totals, "original_ssn", "left")
    customer_keys = customers.select("original_ssn", F.lit(True).alias("is_known"))
    unmatched_totals = reaggregate_tallies(
        totals.join(customer_keys, "original_ssn", "left").filter(F.isnull("is_known"))
    )
    all_totals = customer_totals.unionByName(unmatched_totals, allowMissingColumns=True)
    return convert_cents_to_dollars(all_totals.fillna(0, "n_transactions"))
