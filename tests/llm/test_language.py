import numpy as np
import pytest

from cardledger.llm.language import (
    fit_language_model,
    identify_language,
    filter_by_language,
)
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    SYLLABLES,
    documents,
    generate_text,
    with_conflicting_columns,
)
from tests.support import collect_multiset, collect_tuples

LANGUAGES = list(SYLLABLES)
TRAINING_DOCS = [
    (n, generate_text(n, 5 + n % 40, LANGUAGES[n % 4]), LANGUAGES[n % 4])
    for n in range(240)
]


@pytest.fixture(scope="module")
def model(spark):
    ignored_rows = [
        (None, None, "xx"),
        (1, generate_text(1, 9), None),
        (2, generate_text(2, 9), "und"),
        TRAINING_DOCS[0],
    ]
    docs = with_conflicting_columns(
        documents(spark, TRAINING_DOCS + ignored_rows), "place", "cells", "sign"
    )
    return fit_language_model(docs, max_rows_per_side=40)


def test_fits_one_classifier_between_families_and_one_per_family(model):
    assert model.families == (("de", "en"), ("es", "fr"))
    assert len(model.weights) == 3


def test_identifies_language_of_unseen_texts(spark, model):
    rows = [
        (n, generate_text(n, 12, LANGUAGES[n % 4]), LANGUAGES[n % 4])
        for n in range(1000, 1200)
    ]
    result = identify_language(documents(spark, rows), model).collect()
    assert all(row.lang_pred == row.lang and 0.5 < row.score <= 1 for row in result)


def test_prediction_uses_full_text(spark, model):
    text = generate_text(1, 3000, "de") + " " + generate_text(2, 30_000, "es")
    assert (
        identify_language(documents(spark, [(1, text)]), model).first().lang_pred
        == "es"
    )


def test_handles_edge_cases_duplicates_and_conflicting_columns(spark, model):
    rows = [(None, text) for text in EDGE_CASE_TEXTS] * 2
    result = identify_language(
        with_conflicting_columns(documents(spark, rows), "score", "row"), model
    ).collect()
    assert (
        len(result) == len(rows)
        and result[: len(EDGE_CASE_TEXTS)] == result[len(EDGE_CASE_TEXTS) :]
    )
    for row in result:
        has_letter = any(map(str.isalpha, row.text or ""))
        assert row.lang_pred in (LANGUAGES if has_letter else ["und"])
        assert 0 <= row.score <= has_letter and row.row == row["dotted.name"] == "extra"


def test_filtering_keeps_rows_unchanged(spark, model):
    rows = [
        (1, generate_text(1, 30, "fr")),
        (2, generate_text(2, 30, "de")),
        (3, "123"),
        (4, None),
    ]
    docs = with_conflicting_columns(documents(spark, rows), "score", "lang_pred", "row")
    assert collect_multiset(filter_by_language(docs, model)) == collect_multiset(
        docs.filter("doc_id < 3")
    )
    assert collect_tuples(
        filter_by_language(docs, model, languages=["de"]), "doc_id"
    ) == [(2,)]


def test_model_is_independent_of_row_order_and_partitioning(spark, model):
    refitted_model = fit_language_model(
        documents(spark, TRAINING_DOCS[::-1]).repartition(3), max_rows_per_side=40
    )
    assert np.array_equal(refitted_model.weights, model.weights)


def test_handles_single_language_or_empty_training_set(spark):
    docs = documents(spark, [(1, "word", "xx")])
    empty_df = documents(spark, [])
    for train_df, expected in ((docs, ("xx", 1.0)), (empty_df, ("und", 0.0))):
        model = fit_language_model(train_df)
        assert collect_tuples(identify_language(docs, model), "lang_pred", "score") == [
            expected
        ]
        assert identify_language(empty_df, model).isEmpty()


def test_rejects_too_many_languages(spark):
    with pytest.raises(ValueError, match="too many languages"):
        fit_language_model(documents(spark, [(n, "word", f"l{n}") for n in range(200)]))
