"""Jobs for model training and scoring."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardledger import parameters, tables
from cardledger.bank import Bank
from cardledger.models import (
    approval_odds,
    eligibility,
    forecast,
    habits,
    loan_amount,
    segments,
)
from cardledger.operators.concurrency import run_concurrently


def _filter_test_rows(df: DataFrame) -> DataFrame:
    return df.filter(F.col("data_role") == "test")


def loan_eligibility_model(
    spark: SparkSession,
    data_dir: str,
    warehouse: str | None = None,
    cutoff: str = "2024-07-01",
) -> DataFrame:
    """Train an approval model on decisions before the cutoff date and score every application.

    The model is saved to ``eligibility_model`` for use by ``stream_loan_decisions``. Its evaluation
    metrics on the later, held-out decisions are saved to ``eligibility_quality``.
    """
    test_start_date = parameters.date(cutoff)
    bank = Bank(spark, data_dir, warehouse)
    applications_df = eligibility.with_train_test_split(
        bank.raw("loan_applications"), test_start_date
    )
    model = eligibility.train(applications_df.filter(F.col("data_role") == "train"))
    store = bank.warehouse
    scored_df = eligibility.with_predictions(applications_df, model)
    run_concurrently(
        spark,
        lambda: store.replace(tables.ELIGIBILITY_MODEL, model.to_table(spark)),
        lambda: store.replace(
            tables.ELIGIBILITY_QUALITY,
            eligibility.quality(_filter_test_rows(scored_df)),
        ),
    )
    return scored_df.select(
        "application_id", "data_role", "approval_probability", "predicted_status"
    )


def compute_loan_approval_odds(
    spark: SparkSession,
    data_dir: str,
    warehouse: str | None = None,
    source: str = "history",
) -> DataFrame:
    """Compute each feature's odds ratio for loan approval, controlling for the other features."""
    return approval_odds.compute_odds_ratios(
        Bank(spark, data_dir, warehouse).loans(source)
    )


def estimate_loan_amount(
    spark: SparkSession,
    data_dir: str,
    warehouse: str | None = None,
    cutoff: str = "2024-07-01",
) -> DataFrame:
    """Estimate every loan amount from the other application fields, to impute missing values.

    Error metrics for applications submitted on or after the cutoff are saved to
    ``loan_amount_quality``.
    """
    test_start_date = parameters.date(cutoff)
    bank = Bank(spark, data_dir, warehouse)
    estimates_df = loan_amount.estimate_loan_amounts(
        bank.raw("loan_applications"), test_start_date
    )
    bank.warehouse.replace(
        tables.LOAN_AMOUNT_QUALITY, loan_amount.quality(_filter_test_rows(estimates_df))
    )
    return estimates_df.drop("median_amount")


def segment_customers(
    spark: SparkSession, data_dir: str, warehouse: str | None = None, k: int = 5
) -> DataFrame:
    """Cluster customers into k segments by their purchases, and save each centroid and size."""
    bank = Bank(spark, data_dir, warehouse)
    assignments_df = segments.assign_segments(bank.transactions(), k)
    bank.warehouse.replace(tables.SEGMENT, segments.compute_centroids(assignments_df))
    return assignments_df


def forecast_daily_volume(
    spark: SparkSession,
    data_dir: str,
    warehouse: str | None = None,
    month: str = "2024-12",
) -> DataFrame:
    """Forecast a month's daily transaction counts by type from the preceding months."""
    start_date = parameters.month(month)
    return forecast.forecast_month(
        Bank(spark, data_dir, warehouse).transactions(), start_date
    )


def score_unusual_transactions(
    spark: SparkSession,
    data_dir: str,
    warehouse: str | None = None,
    threshold: float = 7.0,
) -> DataFrame:
    """Score each transaction for anomalies against the customer's baseline, before billing."""
    bank = Bank(spark, data_dir, warehouse)
    return habits.score_anomalies(
        bank.transactions(), bank.current_customers(), bank.branches(), threshold
    )
