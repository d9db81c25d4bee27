import math
import random
from collections import Counter

import pytest

from cardledger.llm import quality
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    with_conflicting_columns,
    split_words,
)
from tests.support import collect_multiset, get_executed_plan, collect_tuples

GOOD_TEXTS = [generate_text(n, 120) for n in range(90)]
# Deliberately corrupted synthetic text.
JUNK_TEXTS = [
    generate_text(n, 120).replace(" ", " | " if n % 2 else "$$$ ") for n in range(20)
]


@pytest.fixture(scope="module")
def model(spark):
    docs = with_conflicting_columns(
        documents(spark, enumerate([*GOOD_TEXTS, *JUNK_TEXTS, None, ""])),
        "gram",
        "trusted",
    )
    return quality.fit_quality_model(
        quality.mark_trusted(docs, docs.filter("doc_id < 45"))
    )


def plain_measures(text):
    words = split_words(text)
    ngrams = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        i + n
        for i, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for n in range(5)
    }
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    n_symbols = sum(character in "#*$%&|<>" for character in text or "")
    base_failed = len(words) < 10 or 100 * len(repeated_positions) > 20 * len(words)
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
        base_failed,
    )


def test_metrics_match_brute_force(spark, model):
    rng = random.Random(0)
    fragments = ["a ", "b ", "A ", "a\n", "#\r\n", "\n", "🙂 "]
    texts = [
        "".join(rng.choices(fragments, k=n % 90)) for n in range(300)
    ] + EDGE_CASE_TEXTS * 2
    docs = with_conflicting_columns(
        documents(spark, [(None, text) for text in texts]), "kept", "n_words"
    )
    metric_columns = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
    ]
    result = collect_tuples(quality.score_quality(docs, model), *metric_columns, "kept")
    assert [row[:-1] for row in result] == list(map(plain_measures, texts))
    assert not any(base_failed and kept for *_, base_failed, kept in result)


def test_score_is_mean_log_ratio_of_unigrams_and_bigrams(spark, model):
    def extract_ngrams(text):
        words = split_words(text)
        return [*words, *zip(words, words[1:])]

    target_counts, raw_counts = (
        Counter(g for t in texts for g in extract_ngrams(t))
        for texts in (GOOD_TEXTS[:45], GOOD_TEXTS + JUNK_TEXTS)
    )
    target_fraction = target_counts.total() / raw_counts.total()
    for row in quality.score_quality(
        documents(spark, enumerate(GOOD_TEXTS + JUNK_TEXTS)), model
    ).collect():
        log_ratios = [
            math.log((target_counts[g] + 4) / (raw_counts[g] * target_fraction + 4))
            for g in extract_ngrams(row.text)
        ]
        # The only deviation comes from the few n-grams with hash bucket collisions.
        assert row.log_ratio == pytest.approx(
            sum(log_ratios) / len(log_ratios), abs=0.03
        )


def test_keeps_untrusted_good_text_and_rejects_junk(spark, model):
    scored_df = quality.score_quality(
        documents(spark, enumerate(GOOD_TEXTS + JUNK_TEXTS)), model
    )
    assert (
        collect_tuples(scored_df, "base_failed", "kept")
        == [(False, True)] * 90 + [(False, False)] * 20
    )
    assert not any(
        node in get_executed_plan(scored_df) for node in ("Exchange", "Python", "Arrow")
    )


def test_threshold_is_inclusive_and_score_is_zero_without_trusted_documents(spark):
    empty_df = documents(spark, [])
    model = quality.fit_quality_model(
        quality.mark_trusted(empty_df, empty_df), buckets=8
    )
    scored_df = quality.score_quality(
        documents(spark, [(1, JUNK_TEXTS[0])]), model, min_log_ratio=0
    )
    assert collect_tuples(scored_df, "log_ratio", "kept") == [(0, True)]
    assert quality.score_quality(empty_df, model).isEmpty()


def test_marks_trusted_ids_above_broadcast_limit(spark, monkeypatch):
    monkeypatch.setattr(quality, "MAX_BROADCAST_IDS", 1)
    docs = documents(spark, [(1,), (2,), (None,)])
    trusted_ids = documents(spark, [(1,), (1,), (None,)])
    marked = collect_multiset(
        quality.mark_trusted(docs, trusted_ids), "doc_id", "trusted"
    )
    assert marked == Counter([(1, True), (2, False), (None, False)])
