"""Queries that run each operator on a corpus directory's full tables with production parameters."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardledger.llm import (
    katz,
    language,
    lm_scoring,
    mixing,
    near_duplicates,
    pieces,
    quality,
    search,
    sharding,
    toxicity,
    urls,
)
from cardledger.llm.corpus import assign_fold, read_table
from cardledger.operators.lineage import materialize, new_scratch_path

# Weights are assigned round-robin to the sources, sorted by name.
SOURCE_WEIGHTS = (3, 1, 2)
N_SHARDS = 24
VOCABULARY_FILE = "piece_bpe_32k.model"
URL_RULES = (
    urls.Rule(urls.ALLOW, "org", "/"),
    urls.Rule(urls.BLOCK, "example.org", "/es/"),
    urls.Rule(urls.BLOCK, "example.org", "/en/1"),
    urls.Rule(urls.ALLOW, "com", "/fr/"),
    urls.Rule(urls.BLOCK, "com", "/de/"),
)


def predict_document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out a quarter of them to measure accuracy."""
    docs = read_table(spark, data_dir, "documents")
    held_out = assign_fold("doc_id", 4) == 2
    model = language.fit_language_model(docs.filter(~held_out))
    predictions = language.identify_language(docs, model)
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def compute_language_model_scores(
    spark: SparkSession, data_dir: str, order: int = 3
) -> DataFrame:
    """Compute each document's log probability under a Katz model, with a seventh held out."""
    docs = read_table(spark, data_dir, "documents")
    held_out = assign_fold("doc_id", 7) == 2
    model = katz.fit_katz_model(docs.filter(~held_out), order)
    return lm_scoring.score_documents(docs, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(model.n_tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
        "perplexity",
    )


def classify_document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute quality metrics and flags per document, using those labelled good as trusted text."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    trusted_ids = read_table(spark, data_dir, "labels").filter(F.col("quality") == 1)
    model = quality.fit_quality_model(quality.mark_trusted(docs, trusted_ids))
    scored = quality.score_quality(docs, model)
    return scored.select(*scored.drop("text", "log_ratio").columns, "log_ratio")


def plan_source_mix(docs: DataFrame, **options) -> DataFrame:
    """Plan the production mix: 1.5 times the total word count, using each source at most twice."""
    weights = mixing.assign_round_robin_weights(docs, SOURCE_WEIGHTS)
    return mixing.plan_mix(docs, weights, budget=1.5, max_repeats=2, **options)


def compute_source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's sampled word count in the production mix, with its source's target."""
    docs = read_table(spark, data_dir, "documents")
    doc_sizes = materialize(
        docs.select("doc_id", "source", mixing.word_count().alias("size"))
    )
    plan = plan_source_mix(doc_sizes, size=F.col("size"))
    sampled_sizes = (
        mixing.mix_sources(doc_sizes, plan)
        .groupBy("doc_id")
        .agg(F.sum("size").alias("taken"))
    )
    joined = mixing.with_plan(doc_sizes, plan, "plan").join(
        sampled_sizes, "doc_id", "left"
    )
    output_columns = (
        "doc_id",
        "size",
        "plan.source_size",
        "plan.target",
        "taken",
        "source",
    )
    return joined.select(*output_columns).fillna(0, "taken")


def compute_toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's toxicity probability, holding out the labels of a fifth of them."""
    docs = read_table(spark, data_dir, "documents")
    held_out = assign_fold("doc_id", 5) == 0
    model = toxicity.fit_toxicity_model(
        docs, read_table(spark, data_dir, "labels").filter(~held_out)
    )
    predicted = (F.col("score") >= 0.5).cast("int").alias("predicted")
    scored = toxicity.score_toxicity(docs, model)
    return scored.select("doc_id", held_out.alias("held_out"), "score", predicted)


def write_shards_with_manifest(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the documents as shuffled shards and return a manifest for verifying their contents."""
    docs = read_table(spark, data_dir, "documents")
    sharded = sharding.write_shards(
        docs, output or new_scratch_path(spark, "shards"), N_SHARDS
    )
    text_bytes = F.coalesce("text", F.lit("")).cast("binary")
    return sharded.select(
        "doc_id",
        (F.length(text_bytes).cast("long") + 8).alias("size"),
        F.crc32(text_bytes).alias("text_crc32"),
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate group, using an 85% shingle similarity threshold."""
    docs = read_table(spark, data_dir, "documents")
    return near_duplicates.group_near_duplicates(
        docs, near_duplicates.SimilarityConfig(percent=85)
    )


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every 50th embedding, find the top five other embeddings by fixed-point inner product."""
    embeddings = spark.read.parquet(f"{data_dir}/embeddings.parquet")
    vectors = embeddings.select(
        "vec_id", search.quantize(F.col("embedding"), 256).alias("vector")
    )
    return search.top_k_by_inner_product(
        vectors.filter(F.col("vec_id") % 50 == 0), vectors, k=5
    )


def classify_page_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page's URL. Models trained on rule-matched URLs classify the rest."""
    pages = read_table(spark, data_dir, "pages").select("page_id", "url")
    model = urls.fit_url_model(urls.apply_rules(pages, URL_RULES))
    return urls.judge_urls(pages, URL_RULES, model).drop("url")


def build_token_table(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Return each row's token ids, the decoded text's checksum, and whether it round-trips."""
    model = pieces.load_piece_model(VOCABULARY_FILE, tokenizer_dir)
    return pieces.encode_documents(docs, model, verify=True).select(
        "doc_id",
        F.coalesce(F.array_size("token_ids"), F.lit(0)).cast("long").alias("n_tokens"),
        "token_ids",
        F.crc32(F.col("decoded").cast("binary")).alias("decoded_crc32"),
        F.col("decoded").eqNullSafe(F.col("text")).alias("round_trip"),
    )


def tokenize_documents(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Tokenize all documents with ``build_token_table``."""
    return build_token_table(read_table(spark, data_dir, "documents"), tokenizer_dir)
