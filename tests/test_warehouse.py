from collections import Counter
from pathlib import Path
from unittest import mock

import pytest
from pyspark.sql import functions as F
from cardledger.operators.rejections import rejection
from cardledger.sources import warehouse
from cardledger.sources.warehouse import Batch, Layout, Warehouse
from tests.support import collect_multiset, stopped_before_publishing, collect_tuples

PARTITIONED_BY_K = Layout(partition_by=("k",), sort_by=("v",))


def ids(df):
    return sorted(row.id for row in df.collect())


def make_pairs_df(spark, *rows):
    return spark.createDataFrame(rows, "k int, v int").coalesce(1)


def test_table_can_be_overwritten_from_itself(spark, store, location):
    stored_df = store.replace("t", spark.range(3))
    assert ids(store.replace("t", stored_df.withColumn("id", F.col("id") + 10))) == [
        10,
        11,
        12,
    ]
    assert len(list(Path(location, "t").glob("write=*"))) == 1


def test_missing_table_raises_and_empty_table_is_readable(spark, store):
    with pytest.raises(LookupError):
        store.read("t")
    empty_df = store.replace("t", make_pairs_df(spark), PARTITIONED_BY_K)
    assert empty_df.columns == ["k", "v"] and empty_df.isEmpty()


def test_failed_write_preserves_table_and_leaves_no_orphan_files(spark, store):
    store.replace("t", spark.range(3))
    failing_df = spark.range(9).filter(F.assert_true(F.col("id") < 8).isNull())
    with pytest.raises(Exception, match="is not true"):
        store.replace("t", failing_df)
    assert ids(store.read("t")) == [0, 1, 2]
    assert store.unused_folders("t") == []


def test_rerun_completes_interrupted_write_and_preserves_files_from_other_runs(
    spark, store, location
):
    original_df = store.replace("t", spark.range(3))
    with stopped_before_publishing(location, "t"):
        Warehouse(spark, location).replace("t", spark.range(5))
    rerun_store = Warehouse(spark, location)
    assert ids(rerun_store.read("t")) == [0, 1, 2]
    assert ids(rerun_store.replace("t", spark.range(5))) == [0, 1, 2, 3, 4]
    assert ids(original_df) == [0, 1, 2]
    assert len(rerun_store.unused_folders("t")) == 2


def test_concurrent_write_is_detected(spark, store, location):
    original_write = store._write

    def write_with_conflict(*args):
        original_write(*args)
        Warehouse(spark, location).replace("t", spark.range(1))

    with mock.patch.object(store, "_write", write_with_conflict):
        with pytest.raises(RuntimeError, match="another job"):
            store.replace("t", spark.range(3))
    assert ids(store.read("t")) == [0]


def test_rejected_rows_are_quarantined(spark, store):
    validated_df = spark.range(4).select(
        "id", rejection(F.when(F.col("id") == 2, "bad"))
    )
    assert collect_tuples(store.replace("t", validated_df).orderBy("id")) == [
        (0,),
        (1,),
        (3,),
    ]
    assert collect_tuples(store.quarantine("t"), "id", "rejection.reason") == [
        (2, "bad")
    ]
    store.replace("t", validated_df.filter("id < 2"))
    assert store.quarantine("t").isEmpty()


def test_replace_partitions_preserves_files_in_other_partitions(spark, store):
    before_df = store.replace(
        "t", make_pairs_df(spark, (1, 1), (2, 2), (11, 11)), PARTITIONED_BY_K
    )
    untouched_files = {file for file in before_df.inputFiles() if "/k=11/" in file}
    after_df = store.replace_partitions(
        "t", make_pairs_df(spark, (2, 20), (3, 30)), [(1,), (2,), (3,)]
    )
    assert sorted(collect_tuples(after_df)) == [(2, 20), (3, 30), (11, 11)]
    assert untouched_files and untouched_files <= set(after_df.inputFiles())


def test_files_follow_layout_sort_order(spark, store):
    df = make_pairs_df(spark, (1, 3), (1, 1), (1, 0), (1, 2))
    validated_df = df.select("*", rejection(F.when(F.col("v") == 0, "bad")))
    assert collect_tuples(store.replace("t", validated_df, PARTITIONED_BY_K)) == [
        (1, 1),
        (1, 2),
        (1, 3),
    ]


def test_batch_append_is_idempotent(spark, store):
    for source, batch_id in [("a", 0), ("a", 1), ("a", 1), ("b", 0), ("a", 0)]:
        store.append("t", spark.range(batch_id, batch_id + 1), Batch(source, batch_id))
    assert ids(store.read("t")) == [0, 0, 1]
    assert ids(store.last_written("t")) == [0]


def test_upserts_replace_by_key_before_and_after_compaction(spark, store, monkeypatch):
    monkeypatch.setattr(warehouse, "MAX_PENDING_UPSERTS", 2)
    expected = {}
    for batch_id, keys in enumerate(
        [[], [1, None], [1, 2], [None], [3], [], [2, None]]
    ):
        store.upsert(
            "t",
            make_pairs_df(spark, *((key, batch_id) for key in keys)),
            Batch("s", batch_id),
            ["k"],
        )
        expected |= dict.fromkeys(keys, batch_id)
        assert collect_multiset(store.read("t")) == Counter(expected.items())
    lookup_keys_df = make_pairs_df(spark, (1, 0), (2, 0), (9, 0)).select("k")
    assert sorted(collect_tuples(store.find("t", lookup_keys_df))) == [(1, 2), (2, 6)]
    assert (
        len([name for name in store.folder.names("t") if name.startswith("write=")])
        <= 3
    )
