"""Streaming jobs produce the same tables regardless of batching, arrival order and restarts."""

import datetime as dt
import itertools
import os
import random
from collections import Counter
from concurrent.futures import ThreadPoolExecutor
from functools import partial
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from cardledger import tables
from cardledger.bank import Bank
from cardledger.jobs import loading, loans, reports, streams
from cardledger.sources.inputs import stream_input
from cardledger.sources.warehouse import Warehouse
from cardledger.streaming import runner
from tests.odd_rows import generate_edge_case_tables
from tests.support import (
    CARD,
    SSN,
    add_file,
    assert_matches_sql,
    collect_multiset,
    customer,
    edit,
    make_transaction,
    settings,
    stopped_before_publishing,
    collect_tuples,
    write_bank_inputs,
)

# Each job, its streaming input, and the table it writes last.
STREAMS = [
    (streams.stream_credit_ingest, "credit_feed", tables.BLANK_CREDIT_LINES),
    (
        streams.stream_dedupe_transactions,
        "card_transactions",
        tables.DISTINCT_TRANSACTION,
    ),
    (streams.stream_daily_type_totals, "card_transactions", tables.DAILY_TYPE_TOTAL),
    (streams.stream_state_totals, "card_transactions", tables.STATE_TYPE_TOTAL),
    (streams.stream_monthly_bills, "card_transactions", tables.STANDING_TRANSACTION),
    (streams.stream_customer_edits, "customer_edits", tables.CUSTOMER),
    (streams.stream_loan_approval, "loan_applications", tables.COHORT_RATE),
]


@pytest.fixture(autouse=True)
def few_state_stores(spark):
    with settings(spark, {"spark.sql.shuffle.partitions": "3"}):
        yield


def delete_last_commit(location):
    """Simulate a crash after the last batch was written but before its checkpoint commit."""
    for commits_dir in Path(location).glob("checkpoints/*/commits"):
        last_batch_id = max(int(file.name) for file in commits_dir.glob("[0-9]*"))
        for name in (f"{last_batch_id}", f".{last_batch_id}.crc"):
            (commits_dir / name).unlink(missing_ok=True)


def run_with_stops(spark, job, streamed, last_table, folder, location):
    """Stream shuffled edge-case rows in three files, simulating publish and commit failures."""
    inputs = generate_edge_case_tables()
    rows = inputs.pop(streamed)
    random.Random(5).shuffle(rows)
    input_dir = write_bank_inputs(folder, **inputs, **{streamed: rows[0::3]})
    job(spark, input_dir, location)
    add_file(input_dir, streamed, rows[1::3])
    with stopped_before_publishing(location, last_table):
        job(spark, input_dir, location)
    job(spark, input_dir, location)
    delete_last_commit(location)
    add_file(input_dir, streamed, rows[2::3])
    return job(spark, input_dir, location)


@pytest.fixture(scope="module")
def after_stops(spark, tmp_path_factory):
    """Run ``run_with_stops`` concurrently for all jobs; map each to its warehouse and future."""
    decisions_stream = (
        streams.stream_loan_decisions,
        "loan_responses",
        tables.LOAN_DECISION,
    )
    runs = {}
    with ThreadPoolExecutor(len(STREAMS) + 1) as pool:
        for job, *args in [*STREAMS, decisions_stream]:
            folder = tmp_path_factory.mktemp("stops")
            location = str(folder / "warehouse")
            future = pool.submit(
                run_with_stops, spark.newSession(), job, *args, folder, location
            )
            runs[job] = Warehouse(spark, location), future
    return runs


@pytest.mark.parametrize("job", [job for job, _, _ in STREAMS])
def test_results_match_sql_across_batches_and_restarts(after_stops, odd_bank, job):
    _, future = after_stops[job]
    assert_matches_sql(future.result(), job, odd_bank)


def test_saved_model_scores_each_application_exactly_once(spark, after_stops, odd_bank):
    job = streams.stream_loan_decisions
    store, future = after_stops[job]
    decisions_df = future.result()
    key_cols = ("response_id", "record_no", "application_id")
    assert collect_multiset(decisions_df, *key_cols) == collect_multiset(
        loans.applications_ever_sent(spark, odd_bank), *key_cols
    )
    outcome_cols = (*key_cols, F.round("approval_probability", 6), "predicted_status")
    assert collect_multiset(decisions_df, *outcome_cols) == collect_multiset(
        job(spark, odd_bank), *outcome_cols
    )
    assert store.version(tables.ELIGIBILITY_MODEL) == 1
    assert ("malformed",) in collect_multiset(
        store.quarantine(tables.LOAN_DECISION), "rejection.reason"
    )


@pytest.mark.parametrize(
    "job", [streams.stream_monthly_bills, streams.stream_customer_edits]
)
def test_stream_reading_its_own_sink_handles_compaction(
    spark, odd_bank, monkeypatch, job
):
    monkeypatch.setattr("cardledger.sources.warehouse.MAX_PENDING_UPSERTS", 1)
    monkeypatch.setattr(
        "cardledger.bank.stream_input", partial(stream_input, files_per_batch=1)
    )
    assert_matches_sql(job(spark, odd_bank), job, odd_bank)


def test_correction_moves_transaction_to_another_bill(spark, tmp_path, location):
    def ingest(transaction_id, date, value, hour):
        row = make_transaction(
            transaction_id, date, value, received_at=dt.datetime(2024, 6, 1, hour)
        )
        add_file(tmp_path, "card_transactions", [row])
        return sorted(
            collect_tuples(streams.stream_monthly_bills(spark, str(tmp_path), location))
        )

    january = dt.date(2024, 1, 1)
    february = dt.date(2024, 2, 1)
    assert ingest(1, "2024-01-05", 1e20, hour=1) == [(CARD, january, 1, 1e20)]
    assert ingest(1, "2024-02-05", None, hour=3) == [(CARD, february, 1, None)]
    assert ingest(1, "2024-01-05", 9.0, hour=2) == [(CARD, february, 1, None)]
    assert ingest(1, "2024-01-05", 0.01, hour=4) == [(CARD, january, 1, 0.01)]


def test_bills_recover_after_compaction_between_table_writes(
    spark, tmp_path, store, location
):
    input_dir = write_bank_inputs(tmp_path, card_transactions=[make_transaction(1)])
    streams.stream_monthly_bills(spark, input_dir, location)
    add_file(input_dir, "card_transactions", [make_transaction(2)])
    with stopped_before_publishing(location, tables.RUNNING_BILL):
        streams.stream_monthly_bills(spark, input_dir, location)
    store.compact(tables.STANDING_TRANSACTION)
    assert collect_tuples(
        streams.stream_monthly_bills(spark, input_dir, location), "n_transactions"
    ) == [(2,)]


def test_stale_edit_is_ignored_and_rejected_edits_are_quarantined(
    spark, tmp_path, store, location
):
    initial_edits = [edit(5, SSN, "CUST_CITY", None), edit(6, SSN, "SSN", "900000002")]
    input_dir = write_bank_inputs(
        tmp_path,
        card_customers=[customer(cust_city="Ashby")],
        customer_edits=initial_edits,
    )
    streams.stream_customer_edits(spark, input_dir, location)
    add_file(
        input_dir,
        "customer_edits",
        [edit(4, SSN, "CUST_CITY", "Brill"), edit(7, 1, "SSN", "")],
    )
    customers_df = streams.stream_customer_edits(spark, input_dir, location)
    assert collect_tuples(customers_df, "ssn", "cust_city", "last_edit_id") == [
        (SSN, None, 5)
    ]
    rejected = collect_tuples(
        store.quarantine(tables.STREAMED_CUSTOMER_EDIT), "edit_id", "rejection.reason"
    )
    assert sorted(rejected) == [(6, "unknown_column"), (7, "unknown_customer")]


def test_late_and_undated_rows_are_stored_separately(spark, tmp_path, store, location):
    rows = [
        make_transaction(1, "2024-03-01", received_at=dt.datetime(2024, 3, 8, 23, 59)),
        make_transaction(2, "2024-03-01", received_at=dt.datetime(2024, 3, 9)),
        make_transaction(3, "2024-02-30"),
    ]
    input_dir = write_bank_inputs(tmp_path, card_transactions=rows)
    totals_df = streams.stream_daily_type_totals(spark, input_dir, location)
    assert collect_tuples(totals_df) == [(dt.date(2024, 3, 1), "Gas", 1, 1.0, 1)]
    excluded = collect_multiset(
        store.read(tables.UNTIMELY_TRANSACTION), "transaction_id", "reason"
    )
    assert excluded == Counter([(2, "late"), (3, "undated")])


def test_landed_files_are_appended_to_loaded_table_and_appear_in_reports(
    spark, tmp_path, location
):
    input_dir = write_bank_inputs(
        tmp_path, card_transactions=[make_transaction(1, value=1.0)]
    )
    loading.curate_transactions(spark, input_dir, location)
    inbox = tmp_path / "inbox"
    inbox.mkdir()
    assert streams.stream_credit_files(spark, str(inbox), location).isEmpty()
    # The second file simulates a copy that preserves a much older modification time.
    for name, mtime in (("a.json", 1_700_000_000), ("b.json", 1_000_000_000)):
        # The last line is deliberately truncated.
        (inbox / name).write_text(
            '{"TRANSACTION_TYPE": "Gas", "TRANSACTION_VALUE": 2.5}\n\n{"DA\n'
        )
        os.utime(inbox / name, (mtime, mtime))
        file_stats_df = streams.stream_credit_files(spark, str(inbox), location)
    assert sorted(
        (Path(file).name, *counts) for file, *counts in collect_tuples(file_stats_df)
    ) == [
        ("a.json", 1, 1, 1, 2.5),
        ("b.json", 1, 1, 1, 2.5),
    ]
    assert collect_tuples(
        reports.totals_for_type(spark, input_dir, location, "gas")
    ) == [("Gas", 3, 6.0)]


def test_stream_preserves_session_config(spark, empty_bank):
    original_conf = spark.conf.getAll
    streams.stream_dedupe_transactions(spark, empty_bank)
    streams.stream_loan_approval(spark, empty_bank)
    assert spark.conf.getAll == original_conf


def test_running_stream_picks_up_new_files(spark, tmp_path, store):
    input_dir = write_bank_inputs(
        tmp_path, files=2, card_transactions=[make_transaction(1), make_transaction(2)]
    )
    stream_df = stream_input(spark, input_dir, "card_transactions", files_per_batch=1)
    query = runner.start(
        store, runner.build_append_flow(store, "t", stream_df), every="100 milliseconds"
    )
    try:
        query.processAllAvailable()
        add_file(input_dir, "card_transactions", [make_transaction(3)])
        query.processAllAvailable()
    finally:
        query.stop()
    assert collect_multiset(store.read("t")) == collect_multiset(
        Bank(spark, input_dir).raw("card_transactions")
    )


@pytest.mark.parametrize(
    ("job", "streamed"), [(job, streamed) for job, streamed, _ in STREAMS]
)
def test_stream_starts_with_empty_source_directory(spark, tmp_path, job, streamed):
    (tmp_path / f"{streamed}.parquet").mkdir()
    for table in ("bank_branches", "card_customers"):
        add_file(tmp_path, table, [])
    assert job(spark, str(tmp_path)).isEmpty()


def test_extreme_values_are_billed_and_can_be_retracted(spark, tmp_path, location):
    def ingest(hour, **values):
        received_at = dt.datetime(2024, 6, 1, hour)
        rows = [
            make_transaction(ord(key), value=value, received_at=received_at)
            for key, value in values.items()
        ]
        add_file(tmp_path, "card_transactions", rows)
        return streams.stream_monthly_bills(spark, str(tmp_path), location).first()[-1]

    assert ingest(1, a=1e31, b=5.0) == pytest.approx(1e31, rel=1e-15)
    assert ingest(2, c=float("inf"), d=-1e200) == float("inf")
    assert ingest(3, a=0.25, c=None, d=0.0) == 5.25


def measure_row_io(spark, action):
    """Return the total input, shuffle write and output record counts of an action's stages."""
    sc = spark.sparkContext._jsc.sc()

    def iter_stages():
        sc.listenerBus().waitUntilEmpty()
        no_quantiles = spark.sparkContext._gateway.new_array(spark._jvm.double, 0)
        stages_newest_first = sc.statusStore().stageList(
            None, False, False, no_quantiles, None
        )
        iterator = stages_newest_first.iterator()
        while iterator.hasNext():
            yield iterator.next()

    last_stage_id = next(iter_stages()).stageId()
    action()
    new_stages = itertools.takewhile(
        lambda stage: stage.stageId() > last_stage_id, iter_stages()
    )
    counts = [
        (s.inputRecords(), s.shuffleWriteRecords(), s.outputRecords())
        for s in new_stages
    ]
    return [sum(column) for column in zip(*counts)]


def test_single_row_billing_batch_touches_only_affected_partitions(
    spark, tmp_path, location, monkeypatch
):
    monkeypatch.setattr("cardledger.sources.warehouse.MAX_PENDING_UPSERTS", 1)
    existing_rows = [make_transaction(i, credit_card_no=str(i)) for i in range(30_000)]
    input_dir = write_bank_inputs(tmp_path, card_transactions=existing_rows)
    streams.stream_monthly_bills(spark, input_dir, location)
    add_file(input_dir, "card_transactions", [make_transaction(1 << 30, "2024-04-01")])
    assert (
        max(
            measure_row_io(
                spark, lambda: streams.stream_monthly_bills(spark, input_dir, location)
            )
        )
        < 100
    )


def test_single_row_edit_batch_avoids_full_table_shuffle_and_rewrite(
    spark, tmp_path, location, monkeypatch
):
    monkeypatch.setattr("cardledger.sources.warehouse.MAX_PENDING_UPSERTS", 1)
    input_dir = write_bank_inputs(
        tmp_path, card_customers=[customer(SSN + n) for n in range(30_000)]
    )
    streams.stream_customer_edits(spark, input_dir, location)
    add_file(input_dir, "customer_edits", [edit(1, SSN, "CUST_CITY", "Brill")])
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "20k"}):
        _, *write_counts = measure_row_io(
            spark, lambda: streams.stream_customer_edits(spark, input_dir, location)
        )
    assert max(write_counts) < 100
