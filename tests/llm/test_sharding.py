import math
from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from cardledger.llm import sharding
from tests.llm.texts import EDGE_CASE_TEXTS, documents, with_conflicting_columns
from tests.support import (
    NO_BROADCAST,
    collect_multiset,
    get_executed_plan,
    settings,
    collect_tuples,
)
from tests.test_lost_executors import lose_half_of_the_executor_data


def assert_exact_shards(assignments, n_shards):
    sizes = Counter(shard for shard, _ in assignments)
    assert set(sizes) <= set(range(n_shards))
    assert max(sizes.values()) - min(sizes[shard] for shard in range(n_shards)) <= 1
    assert sorted(assignments) == [
        (shard, slot) for shard in sorted(sizes) for slot in range(sizes[shard])
    ]


@pytest.mark.parametrize(
    "population, marked, drawn", [(10, 7, 6), (5, 5, 2), (2000, 300, 900)]
)
def test_samples_follow_hypergeometric_distribution(spark, population, marked, drawn):
    sizes = (F.lit(size).cast("long") for size in (population, marked, drawn))
    observed = collect_multiset(
        spark.range(4000).select(sharding.sample_hypergeometric(*sizes, F.col("id")))
    )
    for k in range(min(marked, drawn) + 1):
        n_combinations = math.comb(marked, k) * math.comb(
            population - marked, drawn - k
        )
        expected = 4000 * n_combinations / math.comb(population, drawn)
        assert abs(observed.pop((k,), 0) - expected) <= 5 * math.sqrt(expected) + bool(
            n_combinations
        )
    assert not observed


def test_communication_matrix_has_exact_marginals_for_billions_of_rows(spark):
    sizes = {0: 3_000_000_000, 2: 1, 5: 700_000_001}
    total = sum(sizes.values())
    sizes_df = spark.createDataFrame(sizes.items(), "part int, count long")
    sent, received = Counter(), Counter()
    for cell in sharding.sample_communication_matrix(
        sizes_df, total, 3, seed=0
    ).collect():
        sent[cell.part] += cell["count"]
        received[cell.segment] += cell["count"]
    assert sent == sizes and set(received.values()) <= {total // 3, total // 3 + 1}


def test_shuffle_is_balanced_well_mixed_and_deterministic(spark):
    df = spark.range(6001, numPartitions=6)
    sharded_df = sharding.shuffle_into_shards(df, 3)
    result = sorted(collect_tuples(sharded_df))
    assert [row[0] for row in result] == list(range(6001))
    assert_exact_shards([row[1:] for row in result], 3)
    ids, shards, slots = np.array(result).T
    assert np.abs(np.corrcoef([ids, ids % 1000, shards, slots])[:2, 2:]).max() < 0.05
    assert np.mean(shards[1:] == shards[:-1]) == pytest.approx(1 / 3, abs=0.03)
    plan = get_executed_plan(sharded_df)
    assert plan.count(" Exchange ") == 1 and "Python" not in plan
    assert (
        lose_half_of_the_executor_data(spark)
        and sorted(collect_tuples(sharded_df)) == result
    )
    with settings(spark, NO_BROADCAST):
        assert sorted(collect_tuples(sharding.shuffle_into_shards(df, 3))) == result
    assert sorted(collect_tuples(sharding.shuffle_into_shards(df, 3, seed=1))) != result


def test_handles_edge_cases_with_fewer_rows_than_shards(spark):
    base_df = documents(spark, [(None, text) for text in EDGE_CASE_TEXTS] * 2)
    docs = with_conflicting_columns(
        base_df, "shard", "part", "count", "segment", "stride"
    )
    sharded_df = sharding.shuffle_into_shards(docs, 40)
    assert collect_multiset(sharded_df.drop("shard", "slot")) == collect_multiset(
        docs.drop("shard")
    )
    assert_exact_shards(collect_tuples(sharded_df, "shard", "slot"), 40)


def test_shard_files_are_sorted_by_slot(spark, tmp_path):
    written_df = sharding.write_shards(spark.range(100), str(tmp_path / "shards"), 2)
    assert_exact_shards(collect_tuples(written_df, "shard", "slot"), 2)
    files = list(tmp_path.glob("shards/shard=*/*.parquet"))
    slots = [pq.read_table(file)["slot"].to_pylist() for file in files]
    assert len(files) >= 2 and slots == list(map(sorted, slots))


def test_handles_empty_input(spark, tmp_path):
    assert sharding.write_shards(
        documents(spark, []), str(tmp_path / "shards"), 4
    ).isEmpty()
