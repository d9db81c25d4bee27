import itertools
import random

import numpy as np
import pytest

from cardledger.llm.linking import find_component_roots
from cardledger.llm.near_duplicates import (
    SimilarityConfig,
    drop_near_duplicates,
    group_near_duplicates,
)
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    with_conflicting_columns,
    split_words,
)
from tests.support import NO_BROADCAST, collect_multiset, settings, collect_tuples


def reference_groups(texts, threshold_pct):
    shingles = []
    for words in (split_words(text, lower=True) for text in texts):
        shingles.append(
            {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, bool(words)))}
        )
    component = list(range(len(texts)))
    for a, b in itertools.combinations(range(len(texts)), 2):
        overlap = len(shingles[a] & shingles[b])
        if overlap and 100 * overlap >= threshold_pct * (
            len(shingles[a]) + len(shingles[b]) - overlap
        ):
            low, high = sorted((component[a], component[b]))
            component = [low if label == high else label for label in component]
    return [
        (doc_id, len(shingles[doc_id]), label, doc_id == label)
        for doc_id, label in enumerate(component)
    ]


def make_numbered_text(start, stop):
    return " ".join(f"n{number}" for number in range(start, stop))


def make_corpus():
    rng = random.Random(0)

    def apply_random_edits(text, n_edits):
        words = text.split()
        for _ in range(n_edits):
            words[rng.randrange(len(words))] = f"edit{rng.randrange(3)}"
        return " ".join(words)

    cluster = [
        apply_random_edits(generate_text(1, 110), rng.randrange(4)) for _ in range(70)
    ]
    outliers = [apply_random_edits(text, 1) for text in cluster[:30]]
    chain = [make_numbered_text(6 * step, 6 * step + 100) for step in range(9)]
    # These two pairs share exactly 85 and 84 of 100 shingles, respectively.
    borderline = [
        make_numbered_text(1000, 1104),
        make_numbered_text(1000, 1089),
        make_numbered_text(2000, 2104),
        make_numbered_text(2000, 2088),
    ]
    boilerplate = [
        f"{generate_text(2, 60)} {generate_text(100 + n, 40)}" for n in range(30)
    ]
    texts = (
        cluster
        + outliers
        + chain
        + borderline
        + boilerplate
        + EDGE_CASE_TEXTS * 2
        + ["two words"]
    )
    rng.shuffle(texts)
    return texts


@pytest.mark.parametrize(
    "blocks", [{}, {"signatures_per_block": 4, "shingles_per_block": 500}]
)
def test_groups_match_brute_force_regardless_of_block_size(spark, blocks):
    texts = make_corpus()
    docs = with_conflicting_columns(
        documents(spark, enumerate(texts)), "group", "kept", "digest", "tile"
    )
    with settings(spark, NO_BROADCAST if not blocks else {}):
        result = group_near_duplicates(docs, SimilarityConfig(percent=85), **blocks)
        assert sorted(collect_tuples(result)) == reference_groups(texts, 85)


def test_exact_duplicates_need_one_comparison_each():
    comparison_counts = []

    def match_all_pairs(left, right):
        comparison_counts.append(len(left))
        return np.ones(len(left), bool)

    roots = find_component_roots(np.repeat([7, 8], 5000), match_all_pairs)
    assert (
        roots.tolist() == [0] * 5000 + [5000] * 5000 and sum(comparison_counts) == 9998
    )


def test_deduplication_keeps_one_unchanged_row_per_group(spark):
    text = generate_text(1, 200)
    retained_rows = [
        (1, text),
        (3, None),
        (4, None),
        (5, "same id, longer"),
        (None, text),
        (None, text),
    ]
    dropped_rows = [
        (1, text),
        (2, text.upper() + " more"),
        (5, "same id"),
        (6, "same id, longer"),
    ]
    docs, expected = (
        with_conflicting_columns(documents(spark, rows), "row", "place", "kept")
        for rows in (
            dropped_rows + retained_rows,
            retained_rows,
        )
    )
    assert collect_multiset(drop_near_duplicates(docs)) == collect_multiset(expected)


def test_handles_empty_input(spark):
    assert drop_near_duplicates(documents(spark, [])).isEmpty()


def test_min_collisions_scales_with_similarity_threshold():
    assert [
        SimilarityConfig(percent).min_collisions() for percent in (80, 85, 100)
    ] == [77, 85, 128]
    with pytest.raises(ValueError):
        SimilarityConfig(percent=5)
