"""Helpers for building small bank datasets and comparing results. All test data is synthetic."""

import contextlib
import datetime as dt
import uuid
from collections import Counter
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from cardledger.jobs.sql import get_job_sql
from cardledger.schemas import RAW_TABLES

ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "timestamp_ntz": pa.timestamp("us"),
}

SSN = 900000001
CARD = "9999000000000001"

NO_BROADCAST = {"spark.sql.autoBroadcastJoinThreshold": "-1"}
NO_COALESCING = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


def customer(ssn=SSN, **fields):
    return {"ssn": ssn, "last_updated": "2024-01-01T00:00:00.000+00:00"} | fields


def branch(code, state="NY", **fields):
    return {"branch_code": code, "branch_state": state} | fields


def make_transaction(transaction_id, date="2024-03-05", value=1.0, **fields):
    year, month, day = map(int, date.split("-"))
    return {
        "transaction_id": transaction_id,
        "txn_year": year,
        "txn_month": month,
        "txn_day": day,
        "credit_card_no": CARD,
        "cust_ssn": SSN,
        "branch_code": 1,
        "transaction_type": "Gas",
        "transaction_value": value,
        "received_at": dt.datetime(2024, 3, 5),
    } | fields


def edit(edit_id, ssn, column, value):
    return {
        "edit_id": edit_id,
        "ssn": ssn,
        "column_name": column,
        "new_value": value,
        "edited_at": dt.datetime(2025, 1, 1),
    }


def feed(lines, first_id=1, file_name="delivery.json"):
    return [
        {"line_id": line_id, "file_name": file_name, "json_text": text}
        for line_id, text in enumerate(lines, first_id)
    ]


def add_file(data_dir, table, rows):
    """Append rows to an input table as a new Parquet file."""
    schema = pa.schema(
        {name: ARROW_TYPES[dtype] for name, dtype in RAW_TABLES[table].items()}
    )
    table_dir = Path(data_dir) / f"{table}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(rows, schema), table_dir / f"{uuid.uuid4().hex}.parquet"
    )


def write_bank_inputs(data_dir, files=1, **tables):
    """Write all input tables. Tables that are not provided are written empty."""
    for table in RAW_TABLES:
        for index in range(files):
            add_file(data_dir, table, tables.get(table, [])[index::files])
    return str(data_dir)


def connect_duckdb(data_dir):
    """Return a DuckDB connection with a view for each input table."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        files = path / "*.parquet" if path.is_dir() else path
        connection.read_parquet(str(files)).create_view(path.stem)
    return connection


def collect_tuples(df, *columns):
    """Collect rows as a list of tuples, preserving their order."""
    return [tuple(row) for row in (df.select(*columns) if columns else df).collect()]


def collect_multiset(df, *columns):
    """Collect rows into a Counter for order-independent comparison."""
    return Counter(collect_tuples(df, *columns))


def assert_matches_sql(result_df, job, data_dir):
    """Assert that the result has the same schema and rows as the job's SQL query."""
    assert_table_matches_sql(result_df.toArrow(), job, data_dir)


def assert_table_matches_sql(table, job, data_dir):
    connection = connect_duckdb(data_dir)
    connection.execute(f"CREATE TABLE expected AS {get_job_sql(job)}")
    connection.register("actual", table)
    actual = connection.table("actual")
    expected = connection.table("expected")
    assert list(zip(actual.columns, actual.types)) == list(
        zip(expected.columns, expected.types)
    )
    missing = connection.sql(
        "FROM expected EXCEPT ALL FROM actual ORDER BY ALL LIMIT 3"
    ).fetchall()
    extra = connection.sql(
        "FROM actual EXCEPT ALL FROM expected ORDER BY ALL LIMIT 3"
    ).fetchall()
    assert not missing and not extra, f"missing {missing}, extra {extra}"


@contextlib.contextmanager
def settings(spark, values):
    original_conf = {name: spark.conf.get(name) for name in values}
    try:
        for name, value in values.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in original_conf.items():
            spark.conf.set(name, value)


_TABLES_TO_FAIL = set()


def with_failure_injection(create_text):
    """Wrap ``Folder.create_text`` so that ``stopped_before_publishing`` can make it fail."""

    def create_or_fail(folder, relative, text):
        if folder.path(relative.split("/")[0]) in _TABLES_TO_FAIL:
            raise RuntimeError("stopped on purpose")
        create_text(folder, relative, text)

    return create_or_fail


@contextlib.contextmanager
def stopped_before_publishing(location, table):
    """Inject and expect a failure after a table's files are written but before they are committed."""
    table_path = f"file:{location}/{table}"
    _TABLES_TO_FAIL.add(table_path)
    try:
        with pytest.raises(Exception, match="stopped on purpose"):
            yield
    finally:
        _TABLES_TO_FAIL.remove(table_path)


def get_executed_plan(df):
    """Execute the DataFrame and return its final physical plan as a string."""
    df.collect()
    plan = df._jdf.queryExecution().executedPlan().toString()
    return plan.split("\n+- == Initial Plan ==")[0]
