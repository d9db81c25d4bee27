"""Card spending totals and rankings. Invalid parameters are rejected before any data is read."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardledger import parameters, tables
from cardledger.bank import Bank, Store
from cardledger.plans import (
    dashboard,
    estimates,
    leaders,
    requests,
    spending,
    validation,
)


def totals_for_type(
    spark: SparkSession,
    data_dir: str,
    warehouse: Store = None,
    transaction_type: str = "Bills",
) -> DataFrame:
    """Report the transaction count and total value for one transaction type."""
    transaction_type = parameters.transaction_type(transaction_type)
    return spending.type_total(
        Bank(spark, data_dir, warehouse).transactions(), transaction_type
    )


def totals_by_branch_state(
    spark: SparkSession, data_dir: str, warehouse: Store = None, state: str = "NY"
) -> DataFrame:
    """Report transaction count and value by type for one state's branches, with a grand total."""
    state = parameters.state(state)
    bank = Bank(spark, data_dir, warehouse)
    return spending.compute_state_totals(bank.transactions(), bank.branches(), state)


def state_type_rollup(
    spark: SparkSession, data_dir: str, warehouse: Store = None
) -> DataFrame:
    """Roll up transactions by branch state and type, with state subtotals and a grand total."""
    bank = Bank(spark, data_dir, warehouse)
    return spending.roll_up_by_state_and_type(bank.transactions(), bank.branches())


def zip_month_totals(
    spark: SparkSession, data_dir: str, warehouse: Store = None
) -> DataFrame:
    """Aggregate spending by customer ZIP code and month."""
    bank = Bank(spark, data_dir, warehouse)
    return spending.aggregate_by_zip_and_month(
        bank.transactions(), bank.current_customers()
    )


def cross_state_spending(
    spark: SparkSession, data_dir: str, warehouse: Store = None
) -> DataFrame:
    """Aggregate spending by customer state and branch state."""
    bank = Bank(spark, data_dir, warehouse)
    return spending.aggregate_by_state_pair(
        bank.transactions(), bank.current_customers(), bank.branches()
    )


def customer_spend_profile(
    spark: SparkSession, data_dir: str, warehouse: Store = None
) -> DataFrame:
    """Return one row per customer with activity metrics and spending by transaction type."""
    bank = Bank(spark, data_dir, warehouse)
    return spending.build_customer_profiles(bank.transactions(), bank.ssns())


def branch_monthly_trend(
    spark: SparkSession,
    data_dir: str,
    warehouse: Store = None,
    first_month: str = "2023-01",
    last_month: str = "2024-12",
) -> DataFrame:
    """Report each branch's month-over-month trend, including months with no transactions."""
    start = parameters.month(first_month)
    end = parameters.month(last_month)
    if start > end:
        raise parameters.ParameterError("the period ends before it starts")
    bank = Bank(spark, data_dir, warehouse)
    return spending.compute_branch_trend(
        bank.transactions(), bank.branches(), start, end
    )


def txn_type_ranking(
    spark: SparkSession, data_dir: str, warehouse: Store = None
) -> DataFrame:
    """Aggregate transactions by type and flag the top types by count and by value."""
    return leaders.type_ranking(Bank(spark, data_dir, warehouse).transactions())


def customers_by_state(
    spark: SparkSession, data_dir: str, warehouse: Store = None
) -> DataFrame:
    """Count customers per state, in descending order of count."""
    return leaders.state_ranking(Bank(spark, data_dir, warehouse).current_customers())


def top_customers(
    spark: SparkSession, data_dir: str, warehouse: Store = None, k: int = 10
) -> DataFrame:
    """Find the k customers with the highest total transaction value."""
    k = parameters.validate_row_count(k)
    return leaders.biggest_spenders(Bank(spark, data_dir, warehouse).transactions(), k)


def top_customers_by_state(
    spark: SparkSession, data_dir: str, warehouse: Store = None, k: int = 10
) -> DataFrame:
    """Find the k highest-spending customers in each state."""
    k = parameters.validate_row_count(k)
    bank = Bank(spark, data_dir, warehouse)
    return leaders.biggest_spenders_by_state(
        bank.transactions(), bank.current_customers(), k
    )


def top_months(
    spark: SparkSession,
    data_dir: str,
    warehouse: Store = None,
    k: int = 3,
    by_value: bool = False,
) -> DataFrame:
    """Find the top k months of the year by transaction count or total value."""
    k = parameters.validate_row_count(k)
    measure = "total_value" if by_value else "n_transactions"
    return leaders.busiest_months(
        Bank(spark, data_dir, warehouse).transactions(), k, measure
    )


def top_healthcare_branches(
    spark: SparkSession, data_dir: str, warehouse: Store = None
) -> DataFrame:
    """Report healthcare spending per branch, ordered by branch code, and flag the top ten."""
    df = leaders.branch_ranking(
        Bank(spark, data_dir, warehouse).transactions(), "Healthcare"
    )
    return df.withColumn("is_top_ten", F.col("rank_no") <= 10).orderBy("branch_code")


def top_type_per_branch(
    spark: SparkSession, data_dir: str, warehouse: Store = None
) -> DataFrame:
    """Find the transaction type with the highest total value for each branch."""
    return leaders.best_type_per_branch(Bank(spark, data_dir, warehouse).transactions())


def approx_branch_customers(
    spark: SparkSession, data_dir: str, warehouse: Store = None
) -> DataFrame:
    """Estimate each branch's distinct customer count, per month and overall."""
    return estimates.estimate_branch_reach(
        Bank(spark, data_dir, warehouse).transactions()
    )


def approx_value_quantiles(
    spark: SparkSession, data_dir: str, warehouse: Store = None
) -> DataFrame:
    """Estimate transaction value quantiles for each transaction type."""
    return estimates.estimate_value_quantiles(
        Bank(spark, data_dir, warehouse).transactions()
    )


def approx_frequent_cards(
    spark: SparkSession, data_dir: str, warehouse: Store = None, share: float = 0.001
) -> DataFrame:
    """Find heavy hitters: cards that each account for more than ``share`` of all transactions."""
    return estimates.find_frequent_cards(
        Bank(spark, data_dir, warehouse).transactions(), share
    )


def answer_report_requests(
    spark: SparkSession, data_dir: str, warehouse: Store = None
) -> DataFrame:
    """Compute the count and total for each valid queued request, quarantining invalid requests."""
    bank = Bank(spark, data_dir, warehouse)
    checked_df = validation.check_requests(bank.raw("report_requests"))
    flagged_df = validation.with_rejection(checked_df, "failed_fields")
    valid_df = bank.warehouse.replace(tables.VALID_REQUEST, flagged_df)
    return requests.answer_requests(
        valid_df, bank.transactions(), bank.current_customers(), bank.branches()
    )


def refresh_dashboard(
    spark: SparkSession, data_dir: str, warehouse: Store = None, source: str = "history"
) -> DataFrame:
    """Compute the data for all seven charts and publish it atomically.

    ``source`` selects the loans to chart: ``history``, ``endpoint`` or ``both``.
    """
    bank = Bank(spark, data_dir, warehouse)
    loan_charts_df = dashboard.loan_charts(bank.loans(source))
    card_charts_df = dashboard.card_charts(
        bank.transactions(), bank.current_customers()
    )
    return bank.warehouse.replace(
        tables.DASHBOARD, card_charts_df.unionByName(loan_charts_df)
    )
