"""Tests on small bank datasets with hand-calculated expected results."""

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from cardledger import tables
from cardledger.functions.cleansing import to_title_case, format_phone, unformat_phone
from cardledger.jobs import billing, explore, listings, loading, loans, quality, reports
from cardledger.operators.dedupe import count_duplicates, expand_duplicates
from cardledger.plans import reconciliation
from tests.support import (
    CARD,
    SSN,
    collect_multiset,
    branch,
    customer,
    make_transaction,
    collect_tuples,
    write_bank_inputs,
)


def test_sorted_results_have_expected_order(spark, tmp_path):
    rows = [
        make_transaction(1, "2024-02-30", branch_code=3, transaction_type="Test"),
        make_transaction(4, "2024-01-05", branch_code=20, transaction_type="Bills"),
        make_transaction(3, "2024-06-01", branch_code=1),
        make_transaction(2, "2024-01-05", branch_code=100),
    ]
    input_dir = write_bank_inputs(tmp_path, files=3, card_transactions=rows)
    assert collect_tuples(listings.txn_journal(spark, input_dir), "transaction_id") == [
        (3,),
        (2,),
        (4,),
        (1,),
    ]
    branch_totals_df = explore.compute_totals_sorted_by_key(
        spark, input_dir, key="branch_code"
    )
    assert [row[0] for row in collect_tuples(branch_totals_df)] == [1, 3, 20, 100]
    counts_df = explore.value_counts(
        spark, input_dir, table="card_transactions", column="transaction_type"
    )
    assert collect_tuples(counts_df) == [("Gas", 2), ("Bills", 1), ("Test", 1)]


def test_valid_and_quarantined_rows_are_stored_separately(
    spark, tmp_path, store, location
):
    valid_fields = {"credit_card_no": CARD, "cust_state": "NY", "cust_zip": "00420"}
    input_dir = write_bank_inputs(
        tmp_path,
        card_customers=[
            customer(**valid_fields),
            customer(7, **valid_fields | {"cust_zip": "420"}),
        ],
        card_transactions=[
            make_transaction(1),
            make_transaction(2, "2024-02-30", transaction_type="Fuel"),
        ],
    )
    quality.validate_customers(spark, input_dir, location)
    quality.validate_transactions(spark, input_dir, location)
    expected = [
        (tables.VALID_CUSTOMER, "ssn", SSN, (7, "ssn,zip")),
        (tables.VALID_TRANSACTION, "transaction_id", 1, (2, "date,type")),
    ]
    for table, key_col, valid_key, rejected_row in expected:
        assert collect_tuples(store.read(table), key_col) == [(valid_key,)]
        assert collect_tuples(store.quarantine(table), key_col, "rejection.reason") == [
            rejected_row
        ]


def test_restatements_rolling_spend_and_charts(spark, tmp_path):
    rows = [
        make_transaction(1, "2024-03-01", 10.0),
        make_transaction(
            2, "2024-03-30", 2.5, received_at=dt.datetime(2024, 3, 31, 23, 59)
        ),
        make_transaction(
            3,
            "2024-03-31",
            4.0,
            received_at=dt.datetime(2024, 4, 1),
            transaction_type="Healthcare",
        ),
    ]
    base_application = {"self_employed": "Yes", "married": "Yes", "gender": "Male"}
    input_dir = write_bank_inputs(
        tmp_path,
        card_transactions=rows,
        card_customers=[customer(cust_state="NY")],
        loan_applications=[
            base_application | {"application_status": status}
            for status in ("Y", "Y", "N", None)
        ],
    )
    assert collect_tuples(billing.find_restated_bills(spark, input_dir)) == [
        (CARD, dt.date(2024, 3, 1), 1, 12.5, 4.0, 16.5)
    ]
    rolling_spend = [
        row[2:]
        for row in sorted(collect_tuples(billing.rolling_card_spend(spark, input_dir)))
    ]
    assert rolling_spend == [(10.0, 1, 10.0), (2.5, 2, 12.5), (4.0, 2, 6.5)]
    assert sorted(collect_tuples(reports.refresh_dashboard(spark, input_dir))) == [
        ("customers_by_state", "NY", 1),
        ("married_male_rejection", "other", 75),
        ("married_male_rejection", "rejected", 25),
        ("self_employed_approval", "approved", 50),
        ("self_employed_approval", "other", 50),
        ("top_customers", str(SSN), 16.5),
        ("top_healthcare_branches", "1", 4),
        ("top_months", "3", 3),
        ("txn_type_ranking", "Gas", 2),
        ("txn_type_ranking", "Healthcare", 1),
    ]


def test_loan_reports_include_endpoint_data_only_when_requested(
    spark, tmp_path, location
):
    response_body = json.dumps(
        [{"Application_ID": 2, "Self_Employed": "Yes", "Application_Status": "Y"}]
    )
    input_dir = write_bank_inputs(
        tmp_path,
        loan_applications=[
            {"application_id": 1, "self_employed": "Yes", "application_status": "Y"}
        ],
        loan_responses=[
            {"response_id": 1, "url": "u", "status_code": 200, "body": response_body}
        ],
    )
    before_df = loans.list_approved_self_employed_loans(spark, input_dir, location)
    loading.load_loan_applications(spark, input_dir, location)
    assert collect_tuples(
        loans.list_approved_self_employed_loans(spark, input_dir, location)
    ) == collect_tuples(before_df)
    for source, expected_ids in (("endpoint", [(2,)]), ("both", [(1,), (2,)])):
        approved_df = loans.list_approved_self_employed_loans(
            spark, input_dir, location, source
        )
        assert (
            approved_df.dtypes == before_df.dtypes
            and sorted(collect_tuples(approved_df, "application_id")) == expected_ids
        )


def test_reconciliation_classifies_every_record_and_detects_data_loss(
    spark, tmp_path, store, location, monkeypatch
):
    later = dt.datetime(2024, 4, 1)
    rows = [
        *[make_transaction(1, value=5.0)] * 2,
        make_transaction(2, value=5.0),
        make_transaction(3, value=7.0),
        make_transaction(3, value=7.0, received_at=later, credit_card_no="1"),
        make_transaction(4, value=7.0),
        make_transaction(5, cust_ssn=SSN + 1, branch_code=None),
        make_transaction(6, branch_code=None),
        *(make_transaction(transaction_id, value=-2.0) for transaction_id in (7, 8)),
    ]
    input_dir = write_bank_inputs(
        tmp_path,
        card_transactions=rows,
        card_customers=[customer()] * 2,
        bank_branches=[branch(1)],
    )
    quality.reconcile_transactions(spark, input_dir, location)
    accepted = sorted(
        collect_tuples(store.read(tables.ACCEPTED_TRANSACTION), "transaction_id")
    )
    assert accepted == [(1,), (4,), (7,), (8,)]
    assert sorted(collect_tuples(store.read(tables.RECONCILIATION))) == [
        ("accepted", 4, 8.0),
        ("double_charge", 1, 5.0),
        ("invalid", 1, 7.0),
        ("superseded", 2, 12.0),
        ("unknown_branch", 1, 1.0),
        ("unknown_customer", 1, 1.0),
    ]

    incomplete_df = store.with_quarantine(tables.ACCEPTED_TRANSACTION).filter(
        "transaction_id > 1"
    )
    monkeypatch.setattr(reconciliation, "with_outcomes", lambda *_: incomplete_df)
    with pytest.raises(reconciliation.ReconciliationError):
        quality.reconcile_transactions(spark, input_dir, location)
    assert (
        store.version(tables.ACCEPTED_TRANSACTION)
        == store.version(tables.RECONCILIATION)
        == 1
    )


def test_names_are_title_cased_and_phone_formatting_round_trips(spark):
    assert (
        spark.range(1).select(to_title_case(F.lit("ßa ǆB  é-Ö"))).first()[0]
        == "SSa Ǆb  É-ö"
    )
    phones = [
        text[:n]
        for text in ("5550100000", "(55) 01-00", "-)-)-)-)-)")
        for n in range(11)
    ]
    df = spark.createDataFrame([(phone,) for phone in phones], "phone string")
    assert collect_tuples(
        df, unformat_phone(format_phone(F.col("phone")))
    ) == collect_tuples(df)


def test_count_and_expand_duplicates_round_trip(spark):
    df = spark.range(40).select(F.least("id", F.lit(9)).alias("value"))
    assert collect_multiset(
        expand_duplicates(count_duplicates(df), per_task=7)
    ) == collect_multiset(df)
