"""Predict the probability of loan approval from historical decisions."""

import datetime as dt

from pyspark.ml.classification import LogisticRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardledger.models.linear import LinearModel
from cardledger.models.loan_forms import APPLICANT_FEATURES, LOAN_TO_INCOME_FEATURES
from cardledger.operators.windows import sliced_window, sum_before
from cardledger.plans.loans import STATUS_CODES, has_outcome
from cardledger.schemas import LOAN_FORM


def is_decided() -> Column:
    """Return whether an application's status is approved or rejected."""
    return F.col("application_status").isin(*STATUS_CODES.values())


def with_train_test_split(applications: DataFrame, cutoff: dt.date) -> DataFrame:
    """Add ``data_role``: decided rows are ``train`` before the cutoff and ``test`` otherwise."""
    role = F.when(F.col("submitted_at").cast("date") < cutoff, "train").otherwise(
        "test"
    )
    return applications.withColumn(
        "data_role", F.when(is_decided(), role).otherwise("unlabelled")
    )


def train(applications: DataFrame) -> LinearModel:
    """Fit a logistic regression on the form fields of the decided applications.

    One row with null form fields is added per class as a prior, so that fitting succeeds even when
    the training data is empty or has only one class.
    """
    label = has_outcome("approved").cast("double").alias("label")
    examples = applications.filter(is_decided()).select(*LOAN_FORM, label)
    prior = applications.sparkSession.sql("SELECT explode(array(0D, 1D)) AS label")
    return LinearModel.fit(
        LogisticRegression(family="binomial", regParam=1e-3, maxIter=200, tol=1e-4),
        examples.unionByName(prior, allowMissingColumns=True),
        APPLICANT_FEATURES | LOAN_TO_INCOME_FEATURES,
    )


def with_predictions(forms: DataFrame, model: LinearModel) -> DataFrame:
    """Add ``approval_probability`` and ``predicted_status`` to rows that have the form fields."""
    scored = forms.withColumn("approval_probability", 1 / (1 + F.exp(-model.output())))
    meets_threshold = F.col("approval_probability") >= 0.5
    status = F.when(meets_threshold, STATUS_CODES["approved"]).otherwise(
        STATUS_CODES["rejected"]
    )
    return scored.withColumn("predicted_status", status)


def quality(scored: DataFrame) -> DataFrame:
    """Return one row of metrics on the decided applications: ROC AUC, accuracy and calibration."""
    counts_by_score = (
        scored.filter(is_decided())
        .groupBy(F.col("approval_probability").alias("level"))
        .agg(
            F.count_if(has_outcome("approved")).alias("approved"),
            F.count_if(has_outcome("rejected")).alias("rejected"),
            F.count_if(F.col("predicted_status") == F.col("application_status")).alias(
                "right"
            ),
            F.sum("approval_probability").alias("expected"),
        )
    )
    ranked = sliced_window(
        counts_by_score, [], [F.asc("level")], below=sum_before(F.col("rejected"))
    )
    rejected_below = F.col("below") + F.col("rejected") / 2
    n_approved = F.sum("approved")
    n_rejected = F.sum("rejected")
    n_rows = n_approved + n_rejected
    return ranked.withColumn("pairs_in_order", F.col("approved") * rejected_below).agg(
        F.coalesce(n_rows, F.lit(0)).alias("n_rows"),
        F.try_divide(
            F.sum("pairs_in_order"), n_approved.cast("double") * n_rejected
        ).alias("auc"),
        F.try_divide(F.sum("right"), n_rows).alias("accuracy"),
        F.try_divide(F.sum("expected"), n_rows).alias("mean_probability"),
        F.try_divide(n_approved, n_rows).alias("approved_share"),
    )
