"""Regression model that predicts the requested loan amount from other application fields."""

import datetime as dt

from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardledger.models.linear import LinearModel
from cardledger.models.loan_forms import APPLICANT_FEATURES, INCOME_FEATURES


def estimate_loan_amounts(applications: DataFrame, cutoff: dt.date) -> DataFrame:
    """Return each application's ``data_role``, ``estimated_amount`` and ``median_amount``.

    Training uses only amounts submitted before the cutoff, log-transformed to limit the influence
    of outliers. Estimates are clamped between 0 and the amount column's largest representable
    value, and default to 0 when there is no training data.
    """
    data_role = (
        F.when(F.isnull("loan_amount"), "missing")
        .when(F.col("submitted_at").cast("date") < cutoff, "train")
        .otherwise("test")
    )
    df = applications.withColumn("data_role", data_role)
    amount = F.greatest(F.col("loan_amount").cast("double"), F.lit(0.0))
    train_df = df.filter(F.col("data_role") == "train").withColumn(
        "label", F.log1p(amount)
    )
    min_amount, median, max_amount = (
        train_df.agg(F.min(amount), F.percentile_approx(amount, 0.5), F.max(amount))
        .toDF("lowest", "median", "highest")
        .fillna(0.0)
        .first()
    )
    prediction = F.lit(median)
    if min_amount < max_amount:
        regression = LinearRegression(solver="normal", regParam=1e-4)
        model = LinearModel.fit(
            regression, train_df, APPLICANT_FEATURES | INCOME_FEATURES
        )
        prediction = F.least(
            F.greatest(F.expm1(model.output()), F.lit(0.0)), F.lit(2.0**63)
        )
    return df.select(
        "application_id",
        "data_role",
        "loan_amount",
        prediction.alias("estimated_amount"),
        F.lit(median).alias("median_amount"),
    )


def quality(estimates: DataFrame) -> DataFrame:
    """Return one row with the mean absolute error of the model and of the median baseline."""
    actual = F.col("loan_amount")
    return estimates.agg(
        F.count(actual).alias("n_rows"),
        F.avg(F.abs(F.col("estimated_amount") - actual)).alias("mean_absolute_error"),
        F.avg(F.abs(F.col("median_amount") - actual)).alias("error_of_median"),
    )
