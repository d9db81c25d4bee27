"""Test sort order, parameters and side outputs, which the SQL comparison tests do not cover."""

import datetime as dt
from collections import Counter

import pytest

from cardledger import tables
from cardledger.jobs import (
    billing,
    customers,
    explore,
    listings,
    loans,
    quality,
    reports,
)
from cardledger.jobs.sql import get_job_sql
from cardledger.parameters import ParameterError
from tests.support import (
    CARD,
    SSN,
    collect_multiset,
    branch,
    connect_duckdb,
    make_transaction,
    collect_tuples,
    write_bank_inputs,
)


@pytest.mark.parametrize(
    ("job", "arguments"),
    [
        (listings.txns_by_zip_month, {"zip_code": "420"}),
        (listings.txns_by_zip_month, {"month": "3"}),
        (listings.txns_by_type, {"transaction_type": "Travel"}),
        (listings.txns_by_type, {"n": -1}),
        (listings.txns_between, {"end": "2023-02-29"}),
        (listings.txns_between, {"ssn": "900-00-0001"}),
        (reports.totals_for_type, {"transaction_type": "Bills "}),
        (reports.totals_by_branch_state, {"state": "N.Y."}),
        (reports.branch_monthly_trend, {"first_month": "2024"}),
        (reports.branch_monthly_trend, {"last_month": "2022-12"}),
        (loans.cohort_outcome_share, {"outcome": "Y"}),
        (billing.monthly_bill_lines, {"year": "24"}),
        (billing.monthly_bill_lines, {"card": ""}),
        (customers.find_customer, {"ssn": "7"}),
    ],
)
def test_invalid_parameters_are_rejected_before_using_spark_session(job, arguments):
    with pytest.raises(ParameterError):
        job(None, "/no/data", **arguments)


def test_parameters_are_case_insensitive(spark, odd_bank):
    by_type = reports.totals_for_type
    by_state = reports.totals_by_branch_state
    assert collect_multiset(
        by_type(spark, odd_bank, transaction_type="bILLS")
    ) == collect_multiset(by_type(spark, odd_bank))
    assert collect_multiset(by_state(spark, odd_bank, state="ny")) == collect_multiset(
        by_state(spark, odd_bank)
    )


def test_listings_are_sorted_newest_first(spark, odd_bank):
    def is_newest_first(rows):
        return len(rows) > 5 and rows == sorted(
            rows, key=lambda r: (r[0], -r[1].toordinal(), r[2])
        )

    by_zip = listings.txns_by_zip_month(spark, odd_bank)
    assert is_newest_first(
        collect_tuples(by_zip, "cust_zip", "timeid", "transaction_id")
    )
    by_request = listings.customer_txns_between(spark, odd_bank)
    assert is_newest_first(
        collect_tuples(by_request, "request_id", "timeid", "transaction_id")
    )


def test_healthcare_branches_are_sorted_by_code(spark, small_bank):
    codes = collect_tuples(
        reports.top_healthcare_branches(spark, small_bank), "branch_code"
    )
    assert len(codes) > 10 and codes == sorted(codes)


def test_single_card_bill_matches_full_billing_run(spark, odd_bank):
    expected_df = billing.monthly_bill_lines(spark, odd_bank).filter(
        f"credit_card_no = '{CARD}'"
    )
    assert (
        collect_multiset(billing.monthly_bill_lines(spark, odd_bank, card=CARD))
        == collect_multiset(expected_df)
        != Counter()
    )


def test_date_range_bounds_are_inclusive(spark, tmp_path):
    days = ["2023-12-30", "2023-12-31", "2024-01-31", "2024-02-01"]
    rows = [
        *(make_transaction(1, day) for day in days),
        make_transaction(2, "2024-01-15", cust_ssn=7),
    ]
    bank = write_bank_inputs(tmp_path, card_transactions=rows)
    result = listings.txns_between(
        spark, bank, start=days[1], end=days[2], ssn=str(SSN)
    )
    assert collect_tuples(result, "timeid") == [
        (dt.date(2024, 1, 31),),
        (dt.date(2023, 12, 31),),
    ]
    assert listings.txns_between(spark, bank, start=days[2], end=days[1]).isEmpty()


def test_rankings_by_count_and_by_value_can_differ(spark, tmp_path):
    rows = [*[make_transaction(1, "2023-01-01")] * 2, make_transaction(2, "2024-01-01")]
    rows.append(make_transaction(3, "2024-02-01", 50.0, transaction_type="Travel"))
    bank = write_bank_inputs(
        tmp_path, card_transactions=rows, bank_branches=[branch(1), branch(2)]
    )
    assert sorted(collect_tuples(reports.txn_type_ranking(spark, bank))) == [
        ("Gas", 3, 3.0, True, False),
        ("Travel", 1, 50.0, False, True),
    ]
    assert collect_tuples(reports.top_months(spark, bank, k=1)) == [(1, 3, 1)]
    assert collect_tuples(reports.top_months(spark, bank, k=1, by_value=True)) == [
        (2, 50.0, 1)
    ]
    totals = collect_tuples(reports.totals_by_branch_state(spark, bank))
    assert len(totals) == 9 and {
        (True, None, 4, 53.0),
        (False, "Bills", 0, None),
    } <= set(totals)


def test_undecided_applications_count_as_other_outcomes(spark, tmp_path):
    applications = [
        {"self_employed": "Yes", "application_status": status}
        for status in ("Y", "N", None)
    ]
    bank = write_bank_inputs(tmp_path, loan_applications=applications)
    assert collect_tuples(loans.self_employed_approval(spark, bank)) == [
        (3, 1, 2, 33.33, 66.67)
    ]
    assert collect_tuples(loans.married_male_rejection(spark, bank)) == [
        (0, 0, 0, None, None)
    ]


def test_every_transaction_is_billed_once_or_recorded_as_unbilled(
    spark, odd_bank, store, location
):
    billing.rebuild_monthly_statements(spark, odd_bank, location)
    statements = billing.rebuild_monthly_statements(spark, odd_bank, location)
    unbilled = collect_multiset(store.read(tables.UNBILLED_TRANSACTION), "reason")
    assert (
        sum(n for (n,) in collect_tuples(statements, "n_transactions"))
        + unbilled.total()
        == 770
    )
    assert set(unbilled) == {("undated",), ("no_card",), ("unknown_customer",)}
    assert all("/bill_month=" in file for file in statements.inputFiles())


def test_invalid_requests_are_quarantined_with_failed_fields(
    spark, odd_bank, store, location
):
    reports.answer_report_requests(spark, odd_bank, location)
    validated_df = quality.validate_report_requests(spark, odd_bank)
    columns = ("request_id", "failed_fields")
    rejected = collect_multiset(validated_df.filter("NOT is_valid"), *columns)
    assert (
        collect_multiset(store.quarantine(tables.VALID_REQUEST), *columns)
        == rejected
        != Counter()
    )
    assert set(collect_tuples(store.read(tables.VALID_REQUEST), "is_valid")) == {
        (True,)
    }


def test_audit_row_counts_match_reference_sql_for_each_stage(spark, odd_bank):
    stage_queries = {
        "raw_customer": "FROM card_customers",
        "raw_branch": "FROM bank_branches",
        "raw_credit": "FROM card_transactions",
        "customer_branch_join": "FROM card_customers LEFT JOIN bank_branches"
        " ON cust_state = branch_state",
        "curated_customer": "SELECT DISTINCT ssn FROM card_customers",
        "curated_credit": get_job_sql(listings.txn_journal),
    }
    connection = connect_duckdb(odd_bank)
    audit = {row.stage: row for row in quality.audit_load(spark, odd_bank).collect()}
    assert audit.keys() == stage_queries.keys()
    for stage, query in stage_queries.items():
        rows = connection.sql(query).fetchall()
        assert (audit[stage].n_rows, audit[stage].n_distinct_rows) == (
            len(rows),
            len(set(rows)),
        )
    assert "timeid date" in audit["curated_credit"].column_types


def test_drop_columns_rejects_unknown_column(spark, odd_bank):
    with pytest.raises(ParameterError):
        explore.drop_columns(spark, odd_bank, columns=["cust_snn"])
