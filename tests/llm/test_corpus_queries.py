"""Test the operators with production parameters, and the pipeline, on the sample corpus."""

import zlib
from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from cardledger.llm import queries, toxicity
from cardledger.llm.corpus import read_table
from cardledger.operators.lineage import materialize
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    with_conflicting_columns,
    split_words,
)
from tests.support import assert_matches_sql, collect_multiset


def read_docs_by_id(data_dir, table):
    return {
        row["doc_id"]: row
        for row in pq.read_table(f"{data_dir}/{table}.parquet").to_pylist()
    }


def share(flags):
    flags = list(flags)
    return sum(flags) / len(flags)


@pytest.mark.parametrize(
    "query", [queries.near_duplicate_groups, queries.nearest_vectors]
)
def test_matches_sql(spark, medium_bank, query):
    assert_matches_sql(query(spark, medium_bank), query, medium_bank)


def test_language_accuracy_on_held_out_documents(spark, medium_bank):
    docs = read_docs_by_id(medium_bank, "documents")
    result = queries.predict_document_languages(spark, medium_bank)
    held_out = result.filter("held_out").collect()
    assert {row.doc_id for row in held_out} == {
        doc_id for doc_id in docs if zlib.crc32(b"%d" % doc_id) % 4 == 2
    }
    assert share(row.lang_pred == docs[row.doc_id]["lang"] for row in held_out) > 0.98


def test_toxicity_recall_and_false_positive_rate_on_held_out_documents(
    spark, large_bank
):
    labels = read_docs_by_id(large_bank, "labels")
    result = queries.compute_toxicity_scores(spark, large_bank)
    labeled_rows = [
        row for row in result.filter("held_out").collect() if row.doc_id in labels
    ]
    assert (
        share(row.predicted for row in labeled_rows if labels[row.doc_id]["toxic"])
        > 0.9
    )
    assert (
        share(row.predicted for row in labeled_rows if not labels[row.doc_id]["toxic"])
        < 0.01
    )


def test_toxicity_model_generalizes_beyond_seed_insults_with_few_labels(
    spark, medium_bank, large_bank
):
    tables = ("documents", "labels")
    model = toxicity.fit_toxicity_model(
        *(read_table(spark, medium_bank, t) for t in tables)
    )
    docs, labels = (read_table(spark, large_bank, table) for table in tables)
    scored = (
        toxicity.score_toxicity(docs.join(labels, "doc_id"), model)
        .drop("text")
        .collect()
    )
    assert (
        share(row.score >= 0.5 for row in scored if row.toxic and row.lang != "en")
        > 0.2
    )
    assert share(row.score >= 0.5 for row in scored if not row.toxic) < 0.002


def test_quality_predictions_match_labels(spark, medium_bank):
    labels = read_docs_by_id(medium_bank, "labels")
    result = queries.classify_document_quality(spark, medium_bank)
    labeled_rows = [
        row
        for row in result.filter("NOT base_failed").collect()
        if row.doc_id in labels
    ]
    assert (
        share(row.kept == labels[row.doc_id]["quality"] for row in labeled_rows) > 0.99
    )


def test_source_mix_accounts_for_every_document(spark, small_bank):
    docs = read_docs_by_id(small_bank, "documents")
    result = queries.compute_source_mix(spark, small_bank).collect()
    sizes = {doc_id: len(split_words(doc["text"])) for doc_id, doc in docs.items()}
    assert sorted((row.doc_id, row.size) for row in result) == sorted(sizes.items())
    assert all(row.taken in (0, row.size, 2 * row.size) for row in result)
    targets = {row.source: row.target for row in result}
    assert sum(targets.values()) == pytest.approx(1.5 * sum(sizes.values()))


def test_sharding_and_tokenization_preserve_text_checksums(spark, small_bank):
    docs = read_docs_by_id(small_bank, "documents")
    checksums = Counter(
        (doc_id, zlib.crc32(doc["text"].encode())) for doc_id, doc in docs.items()
    )
    assert (
        collect_multiset(
            queries.write_shards_with_manifest(spark, small_bank),
            "doc_id",
            "text_crc32",
        )
        == checksums
    )
    tokens = queries.tokenize_documents(spark, small_bank).filter("round_trip")
    assert collect_multiset(tokens, "doc_id", "decoded_crc32") == checksums


def write_corpus(output_dir, docs, toxic_ids, clean_ids):
    docs.write.parquet(str(output_dir / "documents.parquet"))
    labels = [
        {"doc_id": doc_id, "toxic": int(doc_id in toxic_ids)}
        for doc_id in (*toxic_ids, *clean_ids)
    ]
    schema = pa.schema({"doc_id": pa.int64(), "toxic": pa.int32()})
    pq.write_table(pa.Table.from_pylist(labels, schema), output_dir / "labels.parquet")
    return str(output_dir)


def test_each_stage_takes_effect_and_keeps_clean_documents(spark, tmp_path):
    clean = [
        (n, generate_text(n, 150, lang), lang, f"s{n % 3}")
        for n, lang in enumerate(["en", "fr"] * 40)
    ]
    # The insults are synthetic test data.
    toxic = [
        (n, generate_text(n, 150) + " you idiot", "en", "s0") for n in range(100, 130)
    ]
    duplicates = [
        (200, *clean[0][1:]),
        (201, clean[1][1] + " eau", "fr", None),
        clean[2],
    ]
    edge_cases = [(300 + n, text, None, None) for n, text in enumerate(EDGE_CASE_TEXTS)]
    null_id_rows = [(None, generate_text(-1, 20_000), None, None)]
    docs = with_conflicting_columns(
        documents(spark, clean + toxic + duplicates + edge_cases + null_id_rows),
        "score",
        "row",
    )
    data_dir = write_corpus(tmp_path, docs, range(100, 125), range(60))

    id_counts, columns = {}, docs.columns
    for name, stage in corpus_pipeline.STAGES:
        assert docs.columns == columns
        docs = materialize(stage(spark, docs, data_dir))
        id_counts[name] = Counter(row.doc_id for row in docs.select("doc_id").collect())
    assert id_counts["toxicity"] == Counter(
        row[0] for row in clean + duplicates + edge_cases + null_id_rows
    )
    assert (
        not {300, 301, 302, 305} & set(id_counts["language_id"])
        and id_counts["language_id"][201] == 1
    )
    assert [
        id_counts["near_dedup"][doc_id] for doc_id in (*range(80), None, 200, 201)
    ] == [1] * 81 + [0, 0]
    assert set(id_counts["source_mixing"].values()) == {1, 2}
    assert (
        id_counts["sentencepiece"] == id_counts["source_mixing"]
        and docs.filter("NOT round_trip").isEmpty()
    )


def test_pipeline_handles_empty_corpus(spark, small_bank, tmp_path):
    data_dir = write_corpus(
        tmp_path, read_table(spark, small_bank, "documents").limit(0), [], []
    )
    assert corpus_pipeline.run(spark, data_dir).isEmpty()
