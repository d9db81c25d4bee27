import datetime as dt

import pytest
from pyspark.sql import functions as F

from cardledger import tables
from cardledger.bank import Bank
from cardledger.jobs import listings, loading, reports
from cardledger.schemas import (
    BRANCH_RECORD,
    CUSTOMER_RECORD,
    TRANSACTION_COLUMNS,
    TRANSACTION_RECORD,
)
from cardledger.sources.json_lines import json_key
from tests.support import (
    SSN,
    assert_matches_sql,
    branch,
    customer,
    get_executed_plan,
    stopped_before_publishing,
    collect_tuples,
    write_bank_inputs,
)


@pytest.fixture(scope="module")
def delivered(spark, odd_bank, tmp_path_factory):
    """Return input paths for a full load, with one intentionally malformed line per JSON source."""
    schemas = {
        "card_customers": CUSTOMER_RECORD,
        "bank_branches": BRANCH_RECORD,
        "card_transactions": TRANSACTION_RECORD,
    }
    root = tmp_path_factory.mktemp("delivered")
    for table, schema in schemas.items():
        df = (
            Bank(spark, odd_bank)
            .raw(table)
            .select(*schema)
            .toDF(*map(json_key, schema))
        )
        df.write.json(str(root / table))
        (root / table / "broken.json").write_text("-- cut --\n")
    return [
        *(str(root / table) for table in schemas),
        f"{odd_bank}/loan_responses.parquet",
    ]


def test_rerun_completes_interrupted_load(spark, odd_bank, delivered, store, location):
    with stopped_before_publishing(location, tables.CREDIT_CARD):
        loading.load_warehouse(spark, *delivered, location)
    assert not store.has(tables.CREDIT_CARD)

    summary = loading.load_warehouse(spark, *delivered, location)
    outputs_by_job = {
        loading.curate_customers: store.read(tables.CUSTOMER),
        loading.curate_branches: store.read(tables.BRANCH),
        loading.curate_transactions: store.read(tables.CREDIT_CARD).select(
            *TRANSACTION_COLUMNS
        ),
        loading.load_loan_applications: store.read(tables.LOAN_APPLICATION).drop(
            "extra_fields"
        ),
    }
    for job, df in outputs_by_job.items():
        assert_matches_sql(df, job, odd_bank)
    assert (
        dict(collect_tuples(summary, "table_name", "n_rows"))[tables.CREDIT_CARD] == 770
    )
    for table in (tables.CUSTOMER, tables.BRANCH, tables.CREDIT_CARD):
        assert collect_tuples(store.quarantine(table), "rejection.json_text") == [
            ("-- cut --",)
        ]

    for job in (
        reports.totals_by_branch_state,
        listings.txns_by_zip_month,
        listings.txns_between,
    ):
        assert_matches_sql(job(spark, "/no/raw/inputs", location), job, odd_bank)


def test_month_filter_prunes_partitions(spark, small_bank, location):
    loading.curate_transactions(spark, small_bank, location)
    february_df = listings.list_transactions_in_month(
        spark, small_bank, location, "2024", "02"
    )
    partition_filters = (
        get_executed_plan(february_df).split("PartitionFilters: ")[1].split("]")[0]
    )
    assert "= 2024)" in partition_filters and "= 2)" in partition_filters
    assert set(collect_tuples(february_df, F.trunc("timeid", "month"))) == {
        (dt.date(2024, 2, 1),)
    }


def test_latest_customer_record_is_selected_and_cleansed(spark, tmp_path):
    latest = customer(
        first_name="éLO",
        middle_name="QUINN",
        last_name="van o'BEL-DOR",
        apt_no="12",
        street_name="Elm Row",
        cust_state="NY",
        cust_phone=7654321,
        last_updated="2024-01-01T20:00:00.000-08:00",
    )
    lexicographically_later = customer(
        first_name="old", last_updated="2024-01-02T01:00:00.000+00:00"
    )
    bank = write_bank_inputs(
        tmp_path,
        card_customers=[
            lexicographically_later,
            latest,
            customer(last_updated="unknown"),
        ],
        bank_branches=[
            branch(2, branch_phone="5559900000"),
            branch(1, branch_phone="5550100000"),
        ],
    )
    (row,) = loading.curate_customers(spark, bank).collect()
    assert row[:4] == (SSN, "Élo", "quinn", "Van O'bel-dor")
    assert (row.full_street_address, row.cust_phone) == ("12,Elm Row", "(765)015-4321")
    assert row.last_updated == latest["last_updated"]
