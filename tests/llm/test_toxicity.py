import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from cardledger.llm import toxicity
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    with_conflicting_columns,
)
from tests.support import collect_multiset, collect_tuples

# These abusive words and the sentences below are synthetic test data.
SLURS = ["grobnik", "grobnika", "vexlor", "zut"]


def make_text(seed):
    return (
        generate_text(seed, 20 + seed % 30)
        + (f" {SLURS[seed // 5 % 4]}, " if seed % 5 == 0 else " ")
        + generate_text(-seed, 9)
    )


def features(text):
    (values,) = (
        toxicity.Lexicon(toxicity.INSULTS)
        .features(pa.array([text], pa.string()))
        .to_pylist()
    )
    return dict(zip(toxicity.FEATURES, values, strict=True))


@pytest.fixture(scope="module")
def model(spark):
    near_duplicates = [
        (n, f"{make_text(0)} bystander v{n}") for n in range(1000, 1040, 5)
    ]
    rows = (
        [(n, make_text(n)) for n in range(500)]
        + near_duplicates
        + [
            (None, "x"),
            (501, None),
            (1, make_text(1)),
        ]
    )
    docs = with_conflicting_columns(
        documents(spark, rows), "label", "features", "toxic"
    )
    toxic = F.when(F.col("doc_id") != 7, (F.col("doc_id") % 5 == 0).cast("int"))
    return toxicity.fit_toxicity_model(
        docs, docs.select("doc_id", toxic.alias("toxic")), n_trees=4
    )


def test_extracts_sentence_features():
    actual = features("YOU are an 1d10t!! Stuuuupid, really")
    assert actual == pytest.approx(
        dict.fromkeys(toxicity.FEATURES, 0)
        | {
            "insults": 2,
            "insult_density": 2 / 6,
            "second_person_density": 1 / 6,
            "second_person_proximity": 1 / 3,
            "capital_rate": 4 / 36,
            "exclamation_rate": 2 / 36,
            "punctuation_rate": 3 / 36,
            "obfuscation_rate": 2 / 6,
        }
    )
    assert not any(features(None).values()) and not any(features("").values())


def test_lexicon_includes_slurs_and_excludes_cooccurring_words(model):
    assert sorted(model.lexicon.words) == SLURS
    assert sorted(model.lexicon.stems) == ["grobni", "grobnik", "vexlo"]


def test_unseen_word_sharing_prefix_with_slur_is_not_flagged(spark, model):
    texts = [
        f"{generate_text(n, 25)} {word}, {generate_text(-n, 9)}"
        for n, word in enumerate(["group", "vexed"])
    ]
    stems_index = toxicity.FEATURES.index("learned_stems")
    assert [
        row[stems_index] for row in model.lexicon.features(pa.array(texts)).to_pylist()
    ] == [0, 0]
    assert (
        toxicity.drop_toxic(documents(spark, list(enumerate(texts))), model).count()
        == 2
    )


def test_model_does_not_fit_style_features_to_label_noise(spark):
    texts = [
        generate_text(n, 20 + n % 37) + "!" * (n % 11) + " idiot" * (n % 8 == 0)
        for n in range(400)
    ]
    docs = documents(spark, list(enumerate(texts)))
    toxic = (
        ((F.col("doc_id") % 8 == 0) | (F.col("doc_id") % 19 == 0))
        .cast("int")
        .alias("toxic")
    )
    model = toxicity.fit_toxicity_model(docs, docs.select("doc_id", toxic), n_trees=4)
    used_features = {
        toxicity.FEATURES[i] for i in model.trees.featureImportances.indices
    }
    assert used_features <= {"insults", "insult_density"}


def test_counts_only_strongest_stem_per_word():
    lexicon = toxicity.Lexicon([], stems={"gro": 8.0, "grobn": 20.0, "grob": 9.0})
    (values,) = lexicon.features(pa.array(["grobnik grobnika grow gro"])).to_pylist()
    actual = dict(zip(toxicity.FEATURES, values))
    assert (
        actual["learned_stems"],
        actual["stem_evidence"],
        actual["strongest_stem"],
    ) == (3, 28, 20)


def test_learns_toxic_stem_from_rare_variants_sharing_prefix_with_benign_word(spark):
    def build_text(n):
        term = {0: f"marketz{chr(97 + n // 20)}", 1: "bystander", 2: "bystander"}.get(
            n % 20, ""
        )
        insult = "idiot" if term == "bystander" else ""
        return f"{generate_text(n, 15)} {term} {generate_text(n + 5000, 15)} marketing {insult}"

    docs = documents(spark, [(n, build_text(n)) for n in range(500)])
    toxic = (F.col("doc_id") % 20 < 3).cast("int").alias("toxic")
    labels = docs.filter("doc_id < 400").select("doc_id", toxic)
    model = toxicity.fit_toxicity_model(docs, labels, n_trees=2)
    assert (list(model.lexicon.words), list(model.lexicon.stems)) == ([], ["marketz"])
    assert collect_multiset(toxicity.drop_toxic(docs, model)) == collect_multiset(
        docs.filter("doc_id % 20 >= 3")
    )


def test_classifies_unseen_texts(spark, model):
    docs = documents(spark, [(n, make_text(n)) for n in range(2000, 2200)])
    for row in toxicity.score_toxicity(docs, model).collect():
        assert row.score > 0.9 if row.doc_id % 5 == 0 else row.score < 0.1


def test_detects_obfuscated_slur_at_end_of_long_text(spark, model):
    rows = [(1, generate_text(1, 30_000) + " GR0BNIK!"), (2, generate_text(1, 30_000))]
    docs = with_conflicting_columns(
        documents(spark, rows), "score", "row", "features", "probability"
    )
    assert collect_multiset(toxicity.drop_toxic(docs, model)) == collect_multiset(
        docs.filter("doc_id = 2")
    )


def test_handles_edge_cases_duplicates_and_conflicting_columns(spark, model):
    docs = with_conflicting_columns(
        documents(spark, [(None, t) for t in EDGE_CASE_TEXTS] * 2), "score", "vote"
    )
    result = toxicity.score_toxicity(docs, model).collect()
    assert result[: len(EDGE_CASE_TEXTS)] == result[len(EDGE_CASE_TEXTS) :]
    assert all(0 <= row.score < 0.5 and row.vote == "extra" for row in result)
    assert toxicity.score_toxicity(documents(spark, []), model).isEmpty()


@pytest.mark.parametrize("labels, expected", [([], 0), ([1, 1], 1), ([0, 1], 0.5)])
def test_predicts_class_prior_with_too_few_labels(spark, labels, expected):
    docs = documents(spark, [(0, "one"), (1, "other")])
    labels = spark.createDataFrame(enumerate(labels), "doc_id long, toxic int")
    model = toxicity.fit_toxicity_model(docs, labels, n_trees=1)
    assert (
        collect_tuples(toxicity.score_toxicity(docs, model), "score")
        == [(expected,)] * 2
    )
