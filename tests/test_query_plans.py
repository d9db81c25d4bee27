"""Test the physical plan properties that affect performance on a large cluster."""

import re

import pytest

from cardledger.jobs import billing, customers, listings, loans, quality, reports
from tests.support import NO_BROADCAST, get_executed_plan, settings


def find_transaction_scans(plan):
    return re.findall(r"FileScan .*/card_transactions\.parquet.*", plan)


def test_totals_for_type_prunes_columns_and_pushes_down_filter(spark, small_bank):
    (scan,) = find_transaction_scans(
        get_executed_plan(reports.totals_for_type(spark, small_bank))
    )
    assert "EqualTo(transaction_type,Bills)" in scan
    assert (
        "ReadSchema: struct<transaction_type:string,transaction_value:double>" in scan
    )


def test_month_filter_is_pushed_down_to_raw_scan(spark, small_bank):
    (scan,) = find_transaction_scans(
        get_executed_plan(listings.txns_by_zip_month(spark, small_bank))
    )
    assert "EqualTo(txn_year,2024)" in scan and "EqualTo(txn_month,3)" in scan


@pytest.mark.parametrize(
    "job",
    [
        reports.totals_by_branch_state,
        reports.state_type_rollup,
        reports.zip_month_totals,
        reports.cross_state_spending,
        reports.customer_spend_profile,
        reports.top_customers_by_state,
        billing.rolling_card_spend,
        billing.suspected_double_charges,
    ],
)
def test_transactions_are_scanned_once_and_aggregated_before_shuffle(
    spark, small_bank, job
):
    plan = get_executed_plan(job(spark, small_bank))
    (scan,) = find_transaction_scans(plan)
    pre_shuffle_plan = plan[: plan.index(scan)].rsplit("Exchange hashpartitioning", 1)[
        1
    ]
    assert "HashAggregate" in pre_shuffle_plan


def test_top_k_limit_is_applied_per_partition(spark, small_bank):
    assert "TakeOrderedAndProject" in get_executed_plan(
        reports.top_customers(spark, small_bank)
    )
    by_state_plan = get_executed_plan(reports.top_customers_by_state(spark, small_bank))
    assert re.search(r"WindowGroupLimit \[cust_state.*10, Partial", by_state_plan)
    assert re.search(r"WindowGroupLimit \[ssn.*1, Partial", by_state_plan)


@pytest.mark.parametrize(
    "job", [loans.applications_ever_sent, quality.infer_feed_schema]
)
def test_json_is_parsed_once_per_row(spark, small_bank, job):
    assert get_executed_plan(job(spark, small_bank)).count("from_json(") == 1


@pytest.mark.parametrize(
    "job",
    [
        customers.join_customer_branch,
        listings.customer_txns_between,
        listings.txns_with_address_at_time,
        reports.answer_report_requests,
        reports.branch_monthly_trend,
        reports.txn_type_ranking,
    ],
)
def test_plan_has_no_cartesian_product_nested_loop_join_or_python_udf(
    spark, small_bank, job
):
    with settings(spark, NO_BROADCAST):
        plan = get_executed_plan(job(spark, small_bank))
    assert not re.search(
        "CartesianProduct|NestedLoopJoin|EvalPython|InPandas|InArrow", plan
    )


@pytest.mark.parametrize("job", [listings.txn_journal, listings.txns_between])
def test_large_listing_is_shuffled_once(spark, small_bank, job):
    assert get_executed_plan(job(spark, small_bank)).count("Exchange ") == 1


def test_customers_and_transactions_are_scanned_once_after_initial_count(
    spark, small_bank
):
    with settings(spark, NO_BROADCAST):
        plan = get_executed_plan(listings.join_customer_txn(spark, small_bank))
    assert (
        len(find_transaction_scans(plan)) == plan.count("/card_customers.parquet") == 1
    )
