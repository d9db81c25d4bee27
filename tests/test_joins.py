import datetime as dt
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from cardledger.operators import joins
from cardledger.sources.inputs import read_input
from tests.support import (
    NO_BROADCAST,
    NO_COALESCING,
    collect_multiset,
    get_executed_plan,
    settings,
)

N_FACTS = 24_000


def make_skewed_facts(spark, hot_key=0):
    """Build a fact DataFrame where a third of the rows are exact duplicates on one hot key."""
    is_hot = F.col("id") % 3 == 0
    return spark.range(0, N_FACTS, 1, 16).select(
        F.when(is_hot, F.lit(hot_key).cast("long"))
        .otherwise(F.col("id") % 500 + 1)
        .alias("key"),
        F.when(is_hot, 0).otherwise(F.col("id")).alias("fact"),
    )


def max_partition_size(df):
    return df.groupBy(F.spark_partition_id()).count().agg(F.max("count")).first()[0]


def day(number):
    return None if number is None else dt.date(2023, 1, 1) + dt.timedelta(number)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
@pytest.mark.parametrize("hot_key", [0, 9999, None])
def test_salted_join_equals_plain_join(spark, how, hot_key):
    facts = make_skewed_facts(spark, hot_key)
    lookup = spark.range(400).select(
        (F.col("id") % 300).alias("key"), F.col("id").alias("detail")
    )
    expected = collect_multiset(facts.join(lookup, "key", how))
    with settings(spark, NO_BROADCAST):
        assert (
            collect_multiset(joins.lookup_join(facts, lookup, ["key"], how)) == expected
        )


@pytest.mark.parametrize("hot_key", [0, None])
def test_hot_key_is_distributed_across_partitions(spark, hot_key):
    facts = make_skewed_facts(spark, hot_key)
    lookup = spark.range(400).toDF("key")
    with settings(
        spark, NO_BROADCAST | NO_COALESCING | {"spark.sql.shuffle.partitions": "48"}
    ):
        assert max_partition_size(facts.join(lookup, "key", "left")) >= N_FACTS / 3
        assert (
            max_partition_size(joins.lookup_join(facts, lookup, ["key"], "left"))
            < N_FACTS / 9
        )
        versions = lookup.withColumns({"fact": F.lit(0), "detail": F.lit(1)})
        as_of = joins.as_of_join(facts, versions, "key", "fact")
        assert (
            max_partition_size(as_of.filter(F.coalesce("detail", F.lit(1)) > 0))
            < N_FACTS / 9
        )


def test_lookup_is_broadcast_only_below_size_threshold(spark, small_bank):
    facts = read_input(spark, small_bank, "card_transactions")
    branches = read_input(spark, small_bank, "bank_branches")
    assert "Exchange hash" not in get_executed_plan(
        joins.lookup_join(facts, branches, ["branch_code"])
    )
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "100"}):
        assert "SortMergeJoin" in get_executed_plan(
            joins.lookup_join(facts, branches, ["branch_code"])
        )


def test_rejects_join_type_that_would_duplicate_salted_lookup_rows(spark):
    with pytest.raises(ValueError):
        joins.lookup_join(spark.range(1), spark.range(1), ["id"], "full")


def test_date_range_join_matches_brute_force(spark):
    rng = random.Random(1)
    days = [*range(0, 900, 10), -40_000, 20_000, None]
    facts = [(rng.choice([1, 1, 2, None]), day(rng.choice(days))) for _ in range(300)]
    ranges = [
        (rng.choice([1, 2, 3, None]), *map(day, rng.choices(days, k=2)))
        for _ in range(80)
    ]
    joined = joins.date_range_join(
        spark.createDataFrame(facts, "key int, date date"),
        spark.createDataFrame(ranges, "key int, first date, last date"),
        *("key", "date", "first", "last"),
    )
    assert collect_multiset(joined, "key", "date", "first", "last") == Counter(
        (key, date, first, last)
        for key, date in facts
        for range_key, first, last in ranges
        if None not in (key, date, first, last)
        and key == range_key
        and first <= date <= last
    )


def test_as_of_join_matches_brute_force(spark):
    rng = random.Random(2)
    times = [*range(30), None]
    facts = [(rng.choice([1, 1, 1, 2, 3, None]), rng.choice(times)) for _ in range(300)]
    versions = {
        (rng.choice([1, 2, None]), rng.choice(times)): rng.choice(times)
        for _ in range(40)
    }

    def get_value_as_of(key, time):
        if key is None or time is None:
            return None
        version_times = [
            t for k, t in versions if k == key and t is not None and t <= time
        ]
        return versions[key, max(version_times)] if version_times else None

    joined = joins.as_of_join(
        spark.createDataFrame(facts, "key int, time int"),
        spark.createDataFrame(
            [(*key_time, v) for key_time, v in versions.items()],
            "key int, time int, v int",
        ),
        *("key", "time"),
    )
    assert collect_multiset(joined) == Counter(
        (*fact, get_value_as_of(*fact)) for fact in facts
    )


def test_skewed_join_distributes_hot_key_on_either_side(spark):
    skewed_df = make_skewed_facts(spark)
    uniform_df = spark.range(400).select(F.col("id").cast("int").alias("key"))
    expected = collect_multiset(skewed_df.join(uniform_df, "key"))
    with settings(
        spark, NO_BROADCAST | NO_COALESCING | {"spark.sql.shuffle.partitions": "48"}
    ):
        for sides in ((skewed_df, uniform_df), (uniform_df, skewed_df)):
            joined = joins.skewed_join(*sides, ["key"])
            assert (
                collect_multiset(joined) == expected
                and max_partition_size(joined) < N_FACTS / 9
            )


def test_hot_key_detection_does_not_aggregate_by_join_key(spark):
    with settings(spark, NO_BROADCAST):
        plan = get_executed_plan(
            joins.lookup_join(
                make_skewed_facts(spark), spark.range(9).toDF("key"), ["key"]
            )
        )
    assert (
        "HashAggregate(keys=[_counter" in plan and "HashAggregate(keys=[key" not in plan
    )


def test_hot_key_with_unused_salts_is_not_treated_as_unmatched(spark):
    facts = make_skewed_facts(spark).coalesce(2)
    dimension = spark.range(-5, 400).toDF("key")
    with settings(spark, NO_BROADCAST):
        joined = joins.left_join_dimension(dimension, facts, "key")
        assert collect_multiset(joined) == collect_multiset(
            dimension.join(facts, "key", "left")
        )
