import math
from collections import Counter, defaultdict

import pyarrow as pa
import pytest

from cardledger.llm.queries import URL_RULES
from cardledger.llm.urls import apply_rules, fit_url_model, judge_urls
from tests.llm.texts import EDGE_CASE_TEXTS, generate_text, with_conflicting_columns
from tests.support import collect_tuples


def pages(spark, rows):
    return spark.createDataFrame(rows, "url string, verdict string").coalesce(2)


def make_labelled_urls(seeds):
    """Generate synthetic (url, verdict) pairs where the path's language determines the verdict."""
    lang_verdicts = [("en", "allow"), ("es", "block")]
    return [
        (f"https://site.test/{generate_text(seed, 3, lang).replace(' ', '-')}", verdict)
        for seed in seeds
        for lang, verdict in [lang_verdicts[seed % 3 == 0]]
    ]


@pytest.fixture(scope="module")
def model(spark):
    rows = make_labelled_urls(range(600)) + [(None, "block"), ("https://a.test", None)]
    return fit_url_model(with_conflicting_columns(pages(spark, rows), "label", "gram"))


def test_parses_host_and_path_and_applies_longest_matching_rule(spark):
    cases = {
        "http://Blog.EXAMPLE.org/en/12?x=/y": (
            "blog.example.org",
            "/en/12",
            "example.org/en/1",
            "block",
        ),
        "http://example.org/en/2#top": ("example.org", "/en/2", "org/", "allow"),
        "http://notexample.org/es/": ("notexample.org", "/es/", "org/", "allow"),
        "x://com/de/a://b": ("com", "/de/a://b", "com/de/", "block"),
        "http://a.com/DE/": ("a.com", "/DE/", None, None),
        "http://example.org?/es/": ("example.org", "", None, None),
        "http://É.org:80/a\nb": ("É.org:80", "/a\nb", None, None),
        "example.org/es/": ("", "", None, None),
        None: ("", "", None, None),
    }
    result_df = apply_rules(
        with_conflicting_columns(pages(spark, [(url, "old") for url in cases]), "host"),
        URL_RULES,
    )
    assert collect_tuples(result_df, "host", "path", "rule", "verdict") == list(
        cases.values()
    )


def test_log_likelihoods_match_reference_interpolation(spark):
    def iter_symbol_contexts(url):
        symbols = ["edge"] * 3 + list(url.encode()) + ["edge"]
        for pos in range(3, len(symbols)):
            yield symbols[pos], [tuple(symbols[pos - n : pos]) for n in range(4)]

    rows = make_labelled_urls(range(60))
    ngram_counts = defaultdict(Counter)
    for url, verdict in rows:
        for symbol, contexts in iter_symbol_contexts(url):
            for context in contexts:
                ngram_counts[verdict, context][symbol] += 1

    def reference_log_likelihood(url, verdict):
        log_probs = []
        for symbol, contexts in iter_symbol_contexts(url):
            prob = 1 / 257
            for context in contexts:
                counts = ngram_counts[verdict, context]
                if (
                    counts
                    and (
                        ngram_counts["allow", context] + ngram_counts["block", context]
                    ).total()
                    >= 4
                ):
                    prob = (counts[symbol] + len(counts) * prob) / (
                        counts.total() + len(counts)
                    )
            log_probs.append(math.log(prob))
        return sum(log_probs) / len(log_probs)

    model = fit_url_model(pages(spark, rows), order=3, calibration_share=0)
    urls = [url for url, _ in make_labelled_urls(range(55, 70))] + ["", "🙂"]
    for url, actual in zip(urls, model.log_likelihoods(pa.array(urls))):
        assert actual.tolist() == pytest.approx(
            [
                reference_log_likelihood(url, "allow"),
                reference_log_likelihood(url, "block"),
            ]
        )


def test_unseen_urls_get_calibrated_verdicts(spark, model):
    rows = make_labelled_urls(range(1000, 1300))
    result = collect_tuples(
        judge_urls(pages(spark, rows), [], model), "verdict", "block_probability"
    )
    assert sum(prediction[0] == row[1] for prediction, row in zip(result, rows)) >= 297
    assert sum(prob for _, prob in result) == pytest.approx(100, abs=10)


def test_rule_overrides_model(spark, model):
    url = f"https://site.org/{generate_text(1, 20, 'es').replace(' ', '-')}"
    (row,) = judge_urls(pages(spark, [(url, None)]), URL_RULES, model).collect()
    assert row.block_probability > 0.5 and row.verdict == "allow"


def test_handles_edge_cases_duplicates_and_conflicting_columns(spark, model):
    pages_df = with_conflicting_columns(
        pages(spark, [(url, None) for url in EDGE_CASE_TEXTS] * 2), "log_ratio", "rule"
    )
    result = judge_urls(pages_df, URL_RULES, model).collect()
    assert (
        result[: len(EDGE_CASE_TEXTS)] == result[len(EDGE_CASE_TEXTS) :]
        and result[0][1:] == result[1][1:]
    )
    assert all(row.verdict in ("allow", "block") and row.rule is None for row in result)


def test_max_grams_limits_in_memory_model_size(spark):
    model = fit_url_model(
        pages(spark, make_labelled_urls(range(200))), max_grams=300, calibration_share=0
    )
    assert 30 < len(model.grams) <= 300


@pytest.mark.parametrize("max_grams", [0, 300])
def test_scores_are_unchanged_when_ngrams_exceed_memory_limit(spark, model, max_grams):
    small_model = fit_url_model(
        pages(spark, make_labelled_urls(range(600))), max_grams=max_grams
    )
    assert len(small_model.grams) <= max_grams < len(model.grams)
    urls = [url for url, _ in make_labelled_urls(range(590, 630))] + EDGE_CASE_TEXTS * 2
    urls_df = spark.createDataFrame(
        list(enumerate(urls)), "id long, url string"
    ).coalesce(2)
    urls_df = with_conflicting_columns(urls_df, "log_ratio", "shift", "grams")
    actual, expected = (
        judge_urls(urls_df, [], m).toArrow().sort_by("id") for m in (small_model, model)
    )
    score_columns = ["log_ratio", "block_probability"]
    assert (
        actual.drop_columns(score_columns).to_pylist()
        == expected.drop_columns(score_columns).to_pylist()
    )
    for name in score_columns:
        assert actual[name].to_pylist() == pytest.approx(
            expected[name].to_pylist(), rel=1e-9
        )


@pytest.mark.parametrize("rows", [[], make_labelled_urls([1, 2] * 9)])
def test_defaults_to_allow_when_training_data_lacks_a_class(spark, rows):
    model = fit_url_model(pages(spark, rows))
    result_df = judge_urls(pages(spark, make_labelled_urls([3])), [], model)
    assert collect_tuples(result_df, "verdict", "block_probability") == [("allow", 0.5)]
    assert judge_urls(pages(spark, []), [], model).isEmpty()
