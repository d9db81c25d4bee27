import math
from collections import Counter

import pytest

from cardledger.llm.mixing import assign_round_robin_weights, mix_sources, plan_mix
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    documents,
    with_conflicting_columns,
    split_words,
)
from tests.support import (
    NO_BROADCAST,
    collect_multiset,
    get_executed_plan,
    settings,
    collect_tuples,
)

SOURCES = ["hot"] * 12 + ["Zed"] + ["é"] * 4 + [None] * 2 + ["b"] * 5
ROWS = [(n, "w " * (n % 7 + 1), None, SOURCES[n % 24]) for n in range(4800)]


def reference_targets(sizes, weights, total, max_repeats):
    targets, uncapped = {}, set(sizes)
    while True:
        remaining, total_weight = total - sum(targets.values()), sum(
            weights[s] for s in uncapped
        )
        allocations = {
            source: remaining * weights[source] / total_weight for source in uncapped
        }
        capped = {
            s: max_repeats * sizes[s]
            for s in uncapped
            if allocations[s] > max_repeats * sizes[s]
        }
        if not capped:
            return targets | allocations
        targets, uncapped = targets | capped, uncapped - set(capped)


@pytest.fixture(scope="module")
def docs(spark):
    return with_conflicting_columns(
        documents(spark, ROWS), "rate", "weight", "target", "source_size"
    )


@pytest.fixture(scope="module")
def plan(docs):
    return plan_mix(
        docs, assign_round_robin_weights(docs, (3, 1, 2)), budget=1.5, max_repeats=2
    )


def test_targets_match_iterative_reallocation(plan):
    weights = {"Zed": 3, "b": 1, "hot": 2, "é": 3, None: 1}
    sizes = Counter()
    for _, text, _, source in ROWS:
        sizes[source] += len(split_words(text))
    assert dict(collect_tuples(plan, "source", "weight")) == weights
    assert dict(collect_tuples(plan, "source", "source_size")) == sizes
    expected = reference_targets(sizes, weights, 1.5 * sizes.total(), 2)
    assert dict(collect_tuples(plan, "source", "target")) == pytest.approx(expected)


def test_copy_count_is_floor_or_ceiling_of_sampling_rate(docs, plan):
    mixed_df = mix_sources(docs, plan)
    copy_counts = collect_multiset(mixed_df)
    sampled_sizes = Counter()
    rates = dict(collect_tuples(plan, "source", "rate"))
    for row in docs.collect():
        assert copy_counts[tuple(row)] in (
            math.floor(rates[row.source]),
            math.ceil(rates[row.source]),
        )
        sampled_sizes[row.source] += copy_counts[tuple(row)] * len(
            split_words(row.text)
        )
    assert sampled_sizes == pytest.approx(
        dict(collect_tuples(plan, "source", "target")), rel=0.04
    )
    assert not any(
        node in get_executed_plan(mixed_df)
        for node in ("hashpartitioning", "Python", "Arrow")
    )


def test_sampling_depends_only_on_seed(spark, docs, plan):
    expected = collect_multiset(mix_sources(docs, plan))
    with settings(spark, NO_BROADCAST):
        assert collect_multiset(mix_sources(docs.repartition(5), plan)) == expected
    assert collect_multiset(mix_sources(docs, plan, seed=1)) != expected


def test_handles_edge_case_rows_and_weights(spark):
    rows = [(None, text, None, "odd") for text in EDGE_CASE_TEXTS] * 2
    docs = documents(
        spark, [*rows, (1, None, None, "wordless"), (2, "word", None, "unweighted")]
    )
    weights = spark.sql(
        "VALUES ('odd', 1), ('odd', 2), ('wordless', 5), ('absent', 1), (null, null)"
    )
    plan = plan_mix(docs, weights.toDF("source", "weight"), budget=10, max_repeats=3)
    assert collect_tuples(plan.filter("rate > 0"), "source", "weight", "rate") == [
        ("odd", 3, 3)
    ]
    assert collect_multiset(mix_sources(docs, plan)) == Counter(rows * 3)


def test_handles_empty_input(spark):
    empty_df = documents(spark, [])
    assert mix_sources(
        empty_df, plan_mix(empty_df, assign_round_robin_weights(empty_df, (1,)))
    ).isEmpty()
