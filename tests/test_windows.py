from pyspark.sql import Window
from pyspark.sql import functions as F

from cardledger.operators import ranking, windows
from tests.support import (
    NO_BROADCAST,
    NO_COALESCING,
    collect_multiset,
    get_executed_plan,
    settings,
    collect_tuples,
)


def make_grouped_rows(spark):
    """Build a skewed DataFrame with half the rows in one group and some null keys and values."""
    group = F.when(F.col("id") % 2 == 0, -1).otherwise(
        F.nullif(F.col("id") % 41, F.lit(3))
    )
    value = F.nullif(F.col("id") % 7, F.lit(0))
    return spark.range(0, 3000, 1, 5).select(group.alias("g"), "id", value.alias("v"))


def test_sliced_window_matches_native_window_functions(spark):
    df, value = make_grouped_rows(spark), F.col("v")
    window = Window.partitionBy("g").orderBy("id")
    expected_df = df.select(
        "*",
        F.row_number().over(window),
        F.coalesce(
            F.sum(value).over(window.rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0),
        ),
        F.sum(value).over(Window.partitionBy("g")),
        F.lead("id").over(window),
    )
    with settings(spark, NO_COALESCING):
        actual_df = windows.sliced_window(
            df,
            ["g"],
            [F.asc("id")],
            place=windows.row_number(),
            before=windows.sum_before(value),
            total=windows.group_sum(value),
            following=windows.next_value(F.col("id")),
        )
        assert collect_multiset(actual_df) == collect_multiset(expected_df)


def test_duplicate_rows_are_numbered_across_multiple_partitions(spark):
    duplicates_df = spark.range(0, 8000, 1, 16).select(
        F.lit("card").alias("g"), F.lit(1).alias("v")
    )
    with settings(spark, NO_COALESCING | NO_BROADCAST):
        numbered_df = windows.sliced_window(
            duplicates_df, ["g"], [F.asc("v")], place=windows.row_number()
        )
        row_numbers, partition_ids = zip(
            *collect_tuples(numbered_df, "place", F.spark_partition_id())
        )
    assert sorted(row_numbers) == list(range(1, 8001))
    assert len(set(partition_ids)) >= 4


def test_top_k_per_group_is_unchanged_above_window_group_limit_threshold(spark):
    df = make_grouped_rows(spark)
    order = ranking.ranking_order("v", "id")
    expected = collect_multiset(ranking.top_k_per_group(df, ["g"], order, 5))
    with settings(
        spark, NO_BROADCAST | {"spark.sql.optimizer.windowGroupLimitThreshold": "2"}
    ):
        assert (
            collect_multiset(ranking.top_k_per_group(df, ["g"], order, 5)) == expected
        )


def test_small_aggregate_of_large_table_is_ranked_without_join(spark):
    totals_df = (
        spark.range(100_000)
        .groupBy((F.col("id") % 3).alias("k"))
        .agg(F.max("id").alias("v"))
    )
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "64KB"}):
        ranked_df = ranking.rank_all(totals_df, ranking.ranking_order("v", "k"))
        assert "Join" not in get_executed_plan(ranked_df)
    assert sorted(collect_tuples(ranked_df, "rank_no", "k")) == [(1, 0), (2, 2), (3, 1)]


def test_ranking_breaks_ties_by_smallest_key_and_sorts_nulls_last(spark):
    totals_df = spark.createDataFrame(
        [("b", 5), ("a", 5), ("c", 1), ("A", None)], "k string, v int"
    )
    assert collect_tuples(totals_df.agg(ranking.top_key_by("v", "k"))) == [("a",)]
    top_df = ranking.top_k(totals_df, ranking.ranking_order("v", "k"), 4)
    assert collect_tuples(top_df, "k", "rank_no") == [
        ("a", 1),
        ("b", 2),
        ("c", 3),
        ("A", 4),
    ]
