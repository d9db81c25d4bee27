"""Convert raw documents to training tokens: filter, deduplicate, mix and tokenize.

    python corpus_pipeline.py DATA_DIR OUTPUT

Each stage consumes the full output of the previous one, and its result is materialized to shared
storage before the next begins. All stages but the last preserve their input columns, including any
extra ones. Every stage returns an empty result for empty input.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from cardledger.llm import language, mixing, near_duplicates, queries, toxicity
from cardledger.llm.corpus import read_table, releasing_shuffles
from cardledger.operators.lineage import materialize
from cardledger.session import build_session


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with a toxicity probability above 0.5. Null text is scored as empty text."""
    model = toxicity.fit_toxicity_model(docs, read_table(spark, sf_dir, "labels"))
    return toxicity.drop_toxic(docs, model)


def remove_unidentified(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with null text, no letters, or no confident match to a known language.

    The model is trained on the documents' ``lang`` labels; if none is labelled, all are dropped.
    """
    return language.filter_by_language(docs, language.fit_language_model(docs))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest ID in each connected component of near-duplicate documents.

    The similarity threshold is 80% on five-word shingles. Documents with no words or a null ID are
    all retained. Repeated rows are deduplicated.
    """
    return near_duplicates.drop_near_duplicates(
        docs, near_duplicates.SimilarityConfig(percent=80)
    )


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample each source to its target weight. Copies keep their ``doc_id``.

    A null source is treated as its own source, and null text counts as zero words.
    """
    return mixing.mix_sources(docs, queries.plan_source_mix(docs))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each row and verify that its IDs decode to its text. Null text yields null IDs."""
    return queries.build_token_table(docs)


STAGES = [
    ("toxicity", remove_toxic),
    ("language_id", remove_unidentified),
    ("near_dedup", remove_near_duplicates),
    ("source_mixing", mix_to_weights),
    ("sentencepiece", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``sf_dir``."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        result = stage(spark, docs, sf_dir)
        with releasing_shuffles(spark):
            docs = materialize(result)
    return docs


def main() -> None:
    """Run the pipeline from the command line."""
    parser = argparse.ArgumentParser(
        description="Turn raw documents into training tokens."
    )
    parser.add_argument(
        "data_dir", help="the folder with documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="a new Parquet folder for the tokens")
    args = parser.parse_args()
    run(build_session(), args.data_dir).write.parquet(args.output)


if __name__ == "__main__":
    main()
