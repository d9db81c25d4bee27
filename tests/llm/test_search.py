import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from cardledger.llm.search import ColumnBlock, quantize, top_k_by_inner_product
from tests.llm.texts import with_conflicting_columns
from tests.support import get_executed_plan, collect_tuples


def table(spark, rows):
    return spark.createDataFrame(rows, "vec_id long, vector array<long>")


def reference_top_k(queries, candidates, k):
    results = []
    for query_id, query in queries:
        scores = [
            (-math.sumprod(*zip(*zip([0, *query], [0, *v]))), vec_id)
            for vec_id, v in candidates
        ]
        top_k = sorted(score for score in scores if score[1] != query_id)[:k]
        results += [
            (query_id, rank, vec_id, -score)
            for rank, (score, vec_id) in enumerate(top_k, 1)
        ]
    return sorted(results)


@pytest.mark.parametrize("components_per_block", [1 << 19, 500])
def test_results_match_brute_force_with_ties_and_edge_cases(
    spark, components_per_block
):
    rng = random.Random(0)
    lengths = [0, 3, 21, 21, 21]
    rows = [
        (n - 20, [rng.randint(-3, 3) for _ in range(rng.choice(lengths))])
        for n in range(200)
    ]
    rows += [(n, [3] * 21) for n in range(200, 220)] + [
        (300, [2**55 + 1, 1]),
        (301, [2**55, 1]),
    ]
    invalid_rows = [(None, [9] * 21), (400, None), (401, [9, None])]
    queries = rows[:220:4]
    candidates = rows + rows[:5]
    result = top_k_by_inner_product(
        with_conflicting_columns(
            table(spark, queries + invalid_rows + queries[:1]), "score", "row"
        ),
        with_conflicting_columns(
            table(spark, candidates + invalid_rows), "rank", "column"
        ),
        k=5,
        dimensions_per_step=4,
        components_per_block=components_per_block,
    )
    assert sorted(collect_tuples(result)) == reference_top_k(queries, candidates, 5)
    assert "Join" not in get_executed_plan(result)


def test_bound_pruning_keeps_only_top_k():
    vectors = np.random.default_rng(0).integers(-100, 100, (2000, 64))
    candidates = ColumnBlock(np.arange(2000), vectors, 16).survivors(0, vectors[0], 5)
    assert set(candidates) == set(np.argsort(-(vectors @ vectors[0]))[1:6])


def test_handles_fewer_than_k_rows_and_empty_input(spark):
    two_row_df = table(spark, [(1, [2**40]), (2, [-(2**40)])])
    empty_df = table(spark, [])
    min_score = -(2**63 - 1)
    assert sorted(
        collect_tuples(top_k_by_inner_product(two_row_df, two_row_df, 5))
    ) == [
        (1, 1, 2, min_score),
        (2, 1, 1, min_score),
    ]
    assert top_k_by_inner_product(two_row_df, empty_df, 5).isEmpty()
    assert top_k_by_inner_product(empty_df, two_row_df, 5).isEmpty()


def test_quantize_floors_values_and_returns_null_for_invalid_vectors(spark):
    vectors = [[0.5, -0.001], [], None, [1.0, None], [math.nan], [-math.inf]]
    df = spark.createDataFrame([(vector,) for vector in vectors], "v array<float>")
    assert [row[0] for row in df.select(quantize(F.col("v"), 256)).collect()] == [
        [128, -1],
        [],
        *[None] * 4,
    ]
