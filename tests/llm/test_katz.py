import math
import random
from collections import Counter, defaultdict
from unittest import mock

import pytest

from cardledger.llm import katz, lm_scoring, parcels
from cardledger.llm.lm_scoring import score_documents
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    documents,
    with_conflicting_columns,
    split_words,
)
from tests.support import collect_multiset, collect_tuples

START = "< start"
END = "< end"
UNKNOWN = "< unknown"


def zipf_text(seed):
    rng = random.Random(seed)
    return " ".join(
        f"W{int(rng.paretovariate(0.35))}" for _ in range(rng.randrange(60))
    )


# Skewed data: a single bigram accounts for a third of the tokens.
TRAINING_TEXTS = [zipf_text(n) for n in range(150)] + [
    "hot pair " * 550,
    None,
    "",
    zipf_text(3),
]
SCORING_TEXTS = (
    TRAINING_TEXTS
    + [zipf_text(n) for n in range(500, 540)]
    + EDGE_CASE_TEXTS
    + ["hot pair hot w1 new"]
)


def grams(text, order):
    tokens = [START] * (order - 1) + split_words(text, lower=True) + [END]
    return [tuple(tokens[i : i + order]) for i in range(len(tokens) - order + 1)]


class ReferenceKatz:
    """Dictionary-based reference implementation of the textbook Katz backoff recursion."""

    def __init__(self, texts, order, k=5):
        self.after, self.discounts = defaultdict(dict), {}
        for n in range(1, order + 1):
            counts = Counter(ngram for text in texts for ngram in grams(text, n))
            for ngram, count in counts.items():
                self.after[ngram[:-1]][ngram[-1]] = count
            count_of_counts = Counter(counts.values())
            correction = (k + 1) * count_of_counts[k + 1] / count_of_counts[1]
            for r in (r for r in range(1, k + 1) if count_of_counts[r]):
                d = (
                    (r + 1) * count_of_counts[r + 1] / count_of_counts[r] / r
                    - correction
                ) / (1 - correction)
                self.discounts[n, r] = d if 0 < d < 1 else 1
        self.seen = {history: self.discounted(history) for history in self.after}
        self.backoff = {history: self.weight(history) for history in self.after}

    def discounted(self, history):
        counts = self.after[history]
        discounted_counts = {
            w: c * self.discounts.get((len(history) + 1, c), 1)
            for w, c in counts.items()
        }
        total = sum(counts.values()) + (discounted_counts == counts)
        return {word: count / total for word, count in discounted_counts.items()}

    def weight(self, history):
        seen_probs = self.seen[history]
        lower_order_mass = (
            sum(self.seen[history[1:]][word] for word in seen_probs) if history else 0
        )
        return (1 - sum(seen_probs.values())) / (1 - lower_order_mass)

    def probability(self, history, word):
        if word in self.seen.get(history, ()):
            return self.seen[history][word]
        return self.backoff.get(history, 1) * (
            self.probability(history[1:], word) if history else 1
        )


def test_reference_probabilities_sum_to_one():
    reference = ReferenceKatz(TRAINING_TEXTS, 3)
    assert 0 < reference.discounts[2, 1] < 1
    for history in [
        *list(reference.after)[::40],
        ("hot", "pair"),
        ("never", "w1"),
        ("w1", "never"),
    ]:
        total = sum(
            reference.probability(history, word)
            for word in [*reference.after[()], UNKNOWN]
        )
        assert total == pytest.approx(1, abs=1e-12)


@pytest.mark.parametrize(
    "order, tokens_per_shard", [(1, 1 << 20), (2, 3000), (3, 1000)]
)
def test_scores_match_reference(spark, monkeypatch, order, tokens_per_shard):
    monkeypatch.setattr(katz, "MAX_COMMON_WORDS", 50)
    monkeypatch.setattr(parcels, "FAN_OUT", 2)
    train_df = with_conflicting_columns(
        documents(spark, [(None, text) for text in TRAINING_TEXTS]), "word", "count"
    )
    model = katz.fit_katz_model(
        train_df.coalesce(2), order, tokens_per_shard=tokens_per_shard
    )
    docs = with_conflicting_columns(
        documents(spark, enumerate(SCORING_TEXTS)), "score", "shard", "kind"
    ).coalesce(2)
    result = sorted(score_documents(docs, model).collect())

    reference = ReferenceKatz(TRAINING_TEXTS, order)
    counts = Counter(reference.after[()])
    assert model.n_tokens == counts.total()
    for row, text in zip(result, SCORING_TEXTS, strict=True):
        ngrams = grams(text, order)
        score = sum(
            math.log10(reference.probability(ngram[:-1], ngram[-1])) for ngram in ngrams
        )
        base_score = sum(
            math.log10((counts[g[-1]] + 1) / (model.n_tokens + len(counts) + 1))
            for g in ngrams
        )
        assert (row.n_tokens, row.n_known) == (
            len(ngrams),
            sum(g[-1] in counts for g in ngrams),
        )
        assert (row.score, row.base_score) == pytest.approx(
            (score, base_score), rel=1e-8
        )
        assert row.perplexity == pytest.approx(10 ** (-score / len(ngrams)))
    if model.n_shards > 1:
        assert model.levels[-1].layout.spans.max() > 1 and len(
            model.levels[-1].frequent
        )


@pytest.fixture
def relaying(spark, monkeypatch):
    """Force relay routing and many small bundles, as for a large corpus, on the driver and executors."""
    dataframe_cls = type(spark.range(0))
    original_map_in_arrow = dataframe_cls.mapInArrow

    def patched_map_in_arrow(df, func, schema):
        def run_with_patched_fan_out(batches):
            with mock.patch.object(parcels, "FAN_OUT", 2):
                yield from func(batches)

        return original_map_in_arrow(df, run_with_patched_fan_out, schema)

    monkeypatch.setattr(dataframe_cls, "mapInArrow", patched_map_in_arrow)
    monkeypatch.setattr(parcels, "FAN_OUT", 2)
    monkeypatch.setattr(lm_scoring, "_BUNDLE", 1)


def test_scores_match_reference_with_relay_routing(spark, relaying):
    train_df = documents(spark, enumerate(TRAINING_TEXTS)).coalesce(2)
    model = katz.fit_katz_model(train_df, 2, tokens_per_shard=1200)
    assert model.n_shards > parcels.FAN_OUT**2
    result = score_documents(
        documents(spark, enumerate(SCORING_TEXTS)).coalesce(2), model
    )

    reference = ReferenceKatz(TRAINING_TEXTS, 2)
    expected = {
        doc_id: sum(
            math.log10(reference.probability(ngram[:-1], ngram[-1]))
            for ngram in grams(text, 2)
        )
        for doc_id, text in enumerate(SCORING_TEXTS)
    }
    assert dict(collect_tuples(result, "doc_id", "score")) == pytest.approx(
        expected, rel=1e-8
    )


def test_reloaded_model_matches_and_scores_aggregate_by_doc_id(spark, tmp_path):
    location = str(tmp_path / "model")
    rows = [(1, "a b"), (2, "a b"), (2, "a b"), (None, "c"), (-3, "a c")]
    docs = documents(spark, rows).coalesce(1)
    scores = score_documents(docs, katz.fit_katz_model(docs, 2, location=location))
    assert collect_multiset(scores) == collect_multiset(
        score_documents(docs, katz.load_katz_model(spark, location))
    )
    scores_by_id = dict(collect_tuples(scores, "doc_id", "score"))
    assert set(scores_by_id) == {1, 2, -3} and scores_by_id[2] == 2 * scores_by_id[1]


def test_handles_empty_input(spark):
    empty_df = documents(spark, [])
    model = katz.fit_katz_model(empty_df, 2)
    assert score_documents(empty_df, model).isEmpty()
    assert collect_tuples(score_documents(documents(spark, [(1, "a")]), model)) == [
        (1, 2, 0, 0, 0, 1)
    ]
