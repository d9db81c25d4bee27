"""Test JDBC against Derby embedded in Spark. No server is started, and the password is a dummy."""

import dataclasses
import datetime as dt
import uuid
from unittest import mock

import pytest
from pyspark.sql import DataFrameReader, DataFrameWriter
from pyspark.sql import functions as F
from cardledger.sources.jdbc import Database, overwrite_table, scan_table
from tests.support import collect_multiset, collect_tuples


@pytest.fixture
def database():
    url = f"jdbc:derby:memory:test_{uuid.uuid4().hex};create=true"
    return Database(url, "clerk", "made-up-password", max_connections=3)


def list_table_names(spark, database):
    catalog_df = spark.read.jdbc(
        database.url, "SYS.SYSTABLES", properties=database.properties()
    )
    return [
        name
        for (name,) in collect_tuples(catalog_df.filter("TABLETYPE = 'T'"), "TABLENAME")
    ]


def test_table_can_be_overwritten_from_itself(spark, database):
    overwrite_table(spark.range(50), database, "t")
    overwrite_table(
        scan_table(spark, database, "t", "id").filter("id < 20"), database, "t"
    )
    assert scan_table(spark, database, "t", "id").count() == 20


def test_duplicate_rows_from_task_retries_are_not_published(
    spark, database, monkeypatch
):
    original_write = DataFrameWriter.jdbc
    inject_duplicate_flags = iter([True, False, True, True, True])

    def write_with_simulated_retry(writer, url, table, mode, properties):
        original_write(writer, url, table, mode, properties)
        if next(inject_duplicate_flags):
            original_write(spark.range(1).write, url, table, "append", properties)

    monkeypatch.setattr(DataFrameWriter, "jdbc", write_with_simulated_retry)
    overwrite_table(spark.range(5), database, "t")
    with pytest.raises(RuntimeError, match="did not match"):
        overwrite_table(spark.range(9), database, "t")
    assert scan_table(spark, database, "t", "id").count() == 5
    assert list_table_names(spark, database) == ["T"]


def test_rejects_sql_injection_in_table_name_and_hides_password(spark, database):
    with pytest.raises(ValueError):
        overwrite_table(spark.range(1), database, "t; DROP TABLE u")
    assert database.password not in repr(database)


def test_partition_ranges_follow_distribution_and_salt_only_hot_keys(spark, database):
    code = (
        F.when(F.col("id") == 0, 10**15)
        .when(F.col("id") % 3 > 0, 500)
        .otherwise(F.col("id"))
    )
    df = spark.range(900).select("id", code.alias("code"))
    overwrite_table(df, database, "t")
    with mock.patch.object(
        DataFrameReader, "jdbc", autospec=True, side_effect=DataFrameReader.jdbc
    ) as read_spy:
        scans = [
            scan_table(spark, database, "t", column, "id") for column in ("id", "code")
        ]
    uniform_salt_predicates, skewed_salt_predicates = (
        [p for p in call.kwargs["predicates"] if "MOD" in p]
        for call in read_spy.call_args_list
    )
    assert (
        not uniform_salt_predicates
        and len(skewed_salt_predicates) == 2
        and all('"code" >= ' in predicate for predicate in skewed_salt_predicates)
    )
    assert (
        collect_multiset(scans[0]) == collect_multiset(scans[1]) == collect_multiset(df)
    )
