"""Test model quality on held-out data and the handling of edge-case and empty inputs."""

import datetime as dt
import random

import numpy as np
import pandas as pd
import pytest
from pyspark.ml.classification import LogisticRegression

from cardledger import tables
from cardledger.jobs import learning, loans, streams
from cardledger.models.convergence import ConvergenceWarning
from cardledger.models.linear import LinearModel
from cardledger.models.segments import SHARE_COLUMNS
from cardledger.schemas import LOAN_FORM
from tests.support import (
    branch,
    customer,
    connect_duckdb,
    make_transaction,
    write_bank_inputs,
)

CUTOFF = dt.datetime(2024, 7, 1)


def read_pandas_table(bank, table):
    return connect_duckdb(bank).execute(f"FROM {table}").df()


def auc(scores, is_approved):
    ranks = pd.Series(scores).rank()
    n_positive = is_approved.sum()
    concordant_pairs = ranks[is_approved].sum() - n_positive * (n_positive + 1) / 2
    return concordant_pairs / n_positive / (~is_approved).sum()


def auc_gain_over_credit_history(scored):
    is_approved = scored.application_status == "Y"
    baseline = auc(scored.credit_history.astype(float).fillna(0.5), is_approved)
    return auc(scored.approval_probability, is_approved) - baseline


def write_modified_test_rows(bank, output_dir, **changes):
    rows = (
        connect_duckdb(bank)
        .execute("SELECT form FROM loan_applications AS form")
        .fetchall()
    )
    modified_rows = [
        row | changes if row["submitted_at"] >= CUTOFF else row for (row,) in rows
    ]
    return write_bank_inputs(output_dir, loan_applications=modified_rows)


def collect_sorted_by_id(df, column):
    return df.toPandas().sort_values("application_id")[column].to_numpy()


def test_eligibility_model_beats_credit_history_baseline_on_test_set(
    spark, medium_bank, store, location
):
    scores = learning.loan_eligibility_model(spark, medium_bank, location).toPandas()
    scored = scores.merge(
        read_pandas_table(medium_bank, "loan_applications"), validate="one_to_one"
    )
    test = scored[scored.data_role == "test"]
    is_approved = test.application_status == "Y"
    assert len(test) > 1000 and (test.submitted_at >= CUTOFF).all()
    assert auc_gain_over_credit_history(test) >= 0.04
    assert abs(test.approval_probability.mean() - is_approved.mean()) <= 0.05
    assert (
        (scored.predicted_status == "Y") == (scored.approval_probability >= 0.5)
    ).all()
    assert (
        scored.groupby(list(LOAN_FORM), dropna=False)
        .approval_probability.nunique()
        .max()
        == 1
    )
    metrics = store.read(tables.ELIGIBILITY_QUALITY).first()
    assert metrics.n_rows == len(test)
    assert metrics.auc == pytest.approx(
        auc(test.approval_probability, is_approved), abs=1e-12
    )


def test_streaming_decisions_beat_credit_history_baseline(spark, medium_bank):
    decisions = streams.stream_loan_decisions(spark, medium_bank).toPandas()
    scored = decisions.merge(
        loans.applications_ever_sent(spark, medium_bank).toPandas()
    )
    labeled = scored[scored.application_status.isin(["Y", "N"])]
    assert len(labeled) > 1000 and auc_gain_over_credit_history(labeled) >= 0.04


def test_loan_amount_model_beats_median_baseline_on_test_set(
    spark, medium_bank, store, location
):
    estimates = learning.estimate_loan_amount(spark, medium_bank, location).toPandas()
    train = estimates[estimates.data_role == "train"]
    test = estimates[estimates.data_role == "test"]
    mae = (test.estimated_amount - test.loan_amount).abs().mean()
    assert mae <= 0.8 * (train.loan_amount.median() - test.loan_amount).abs().mean()
    assert (estimates.loan_amount.isna() == (estimates.data_role == "missing")).all()
    metrics = store.read(tables.LOAN_AMOUNT_QUALITY).first()
    assert metrics.mean_absolute_error == pytest.approx(mae)


@pytest.mark.parametrize(
    ("job", "output", "changes"),
    [
        (
            learning.loan_eligibility_model,
            "approval_probability",
            {"application_status": "N"},
        ),
        (learning.estimate_loan_amount, "estimated_amount", {"loan_amount": 10**9}),
    ],
)
def test_held_out_labels_do_not_leak_into_predictions(
    spark, small_bank, tmp_path, job, output, changes
):
    modified_bank = write_modified_test_rows(small_bank, tmp_path, **changes)
    expected = collect_sorted_by_id(job(spark, small_bank), output)
    assert collect_sorted_by_id(job(spark, modified_bank), output) == pytest.approx(
        expected, rel=1e-9
    )


@pytest.mark.parametrize("cutoff", ["2024-07-01", "1999-01-01"])
def test_edge_case_applications_get_valid_predictions_even_without_training_data(
    spark, odd_bank, cutoff
):
    scores = learning.loan_eligibility_model(spark, odd_bank, cutoff=cutoff).toPandas()
    amounts = learning.estimate_loan_amount(spark, odd_bank, cutoff=cutoff).toPandas()
    assert len(scores) == len(amounts) == 200
    assert scores.approval_probability.between(0, 1).all()
    assert amounts.estimated_amount.between(0, 1e19).all()


def test_odds_ratios_maximise_the_penalised_likelihood(spark, medium_bank, odd_bank):
    for bank in (medium_bank, odd_bank):
        labeled = read_pandas_table(bank, "loan_applications").query(
            "application_status in ['Y', 'N']"
        )
        terms = {
            "intercept": labeled.application_id > 0,
            "male": labeled.gender == "Male",
            "married": labeled.married == "Yes",
            "dependents": labeled.dependents.isin(["1", "2", "3+"]),
            "degree": labeled.education == "Degree",
            "self_employed": labeled.self_employed == "Yes",
            "credit_history": labeled.credit_history.fillna(0) == 1,
        }
        design_matrix = pd.DataFrame(terms).to_numpy(float)
        fit = (
            learning.compute_loan_approval_odds(spark, bank)
            .toPandas()
            .set_index("term")
            .loc[list(terms)]
        )
        weights = np.log(fit.odds_ratio.to_numpy())
        probabilities = 1 / (1 + np.exp(-design_matrix @ weights))
        residuals = (labeled.application_status == "Y").to_numpy(float) - probabilities
        assert design_matrix.T @ residuals == pytest.approx([0, *weights[1:]], abs=1e-7)
        assert fit.n_applications.tolist() == design_matrix.sum(axis=0).tolist()


def test_odds_ratios_are_null_without_both_classes(spark, tmp_path, empty_bank):
    only_approved = write_bank_inputs(
        tmp_path, loan_applications=[{"application_status": "Y"}]
    )
    for bank in (only_approved, empty_bank):
        terms = learning.compute_loan_approval_odds(spark, bank).collect()
        assert [term.odds_ratio for term in terms] == [None] * 7


def test_segments_are_compact_and_assigned_by_nearest_centroid(
    spark, small_bank, medium_bank, store, location
):
    for bank in (small_bank, medium_bank):
        assignments = learning.segment_customers(spark, bank, location).toPandas()
        points = assignments[list(SHARE_COLUMNS)].to_numpy()
        centroids = assignments.groupby("segment")[list(SHARE_COLUMNS)].mean()
        assert centroids.index.tolist() == [0, 1, 2, 3, 4] and np.allclose(
            points.sum(axis=1), 1
        )
        sq_distances = ((points[:, None] - centroids.to_numpy()) ** 2).sum(axis=2)
        assigned_sq_distances = sq_distances[
            np.arange(len(assignments)), assignments.segment
        ]
        assert (assigned_sq_distances <= sq_distances.min(axis=1)).mean() >= 0.97
        assert (
            assigned_sq_distances.sum()
            <= 0.6 * ((points - points.mean(axis=0)) ** 2).sum()
        )
        stored_segments = store.read(tables.SEGMENT).toPandas().sort_values("segment")
        assert np.allclose(stored_segments[list(SHARE_COLUMNS)], centroids)
        assert stored_segments.n_customers.sum() == len(assignments)


def test_segmentation_handles_few_or_no_customers(spark, tmp_path, empty_bank):
    identical_spend_bank = write_bank_inputs(
        tmp_path,
        card_transactions=[make_transaction(1, cust_ssn=ssn) for ssn in (1, 2)],
    )
    assert [
        row.segment
        for row in learning.segment_customers(spark, identical_spend_bank).collect()
    ] == [0, 0]
    assert learning.segment_customers(spark, empty_bank).isEmpty()


def test_forecast_beats_previous_month_baseline(spark, large_bank):
    forecast = learning.forecast_daily_volume(spark, large_bank).toPandas()
    november = read_pandas_table(large_bank, "card_transactions").query(
        "txn_year == 2024 and txn_month == 11 and 1 <= txn_day <= 30"
    )
    baseline = forecast.transaction_type.map(
        november.transaction_type.value_counts() / 30
    )
    assert len(forecast) == 7 * 31
    mae = (forecast.n_forecast - forecast.n_actual).abs().mean()
    assert mae <= 0.75 * (baseline - forecast.n_actual).abs().mean()


def test_forecast_ignores_target_month_outlier_dates_and_spikes(
    spark, tmp_path, empty_bank
):
    days = pd.date_range("2024-06-01", "2024-11-30").strftime("%Y-%m-%d").tolist()
    dates = (
        days * 20
        + ["2024-09-09"] * 2000
        + ["2023-12-24", "1024-01-01"]
        + ["2024-12-05"] * 500
    )
    bank = write_bank_inputs(
        tmp_path, card_transactions=[make_transaction(1, date) for date in dates]
    )
    forecast = learning.forecast_daily_volume(spark, bank).toPandas()
    is_gas = forecast.transaction_type == "Gas"
    assert (
        forecast.n_forecast[is_gas].between(19, 23).all()
        and (forecast.n_forecast[~is_gas] == 0).all()
    )
    assert forecast.n_actual.sum() == 500
    cold_start_forecast = learning.forecast_daily_volume(spark, empty_bank).toPandas()
    assert cold_start_forecast.n_forecast.tolist() == [0] * 217


def test_injected_anomalies_score_highest_per_customer(spark, tmp_path):
    rng = random.Random(6)
    spend_profiles = {
        ssn: (rng.choice(["Gas", "Bills"]), ssn % 5, 10 ** rng.uniform(1, 3))
        for ssn in range(40)
    }

    def make_customer_txn(transaction_id, ssn, factor=1.0, **overrides):
        txn_type, branch_code, amount = spend_profiles[ssn]
        defaults = {
            "cust_ssn": ssn,
            "transaction_type": txn_type,
            "branch_code": branch_code,
        }
        return make_transaction(
            transaction_id, value=amount * factor, **defaults | overrides
        )

    normal_txns = [
        make_customer_txn(0, ssn, rng.uniform(0.7, 1.4))
        for ssn in spend_profiles
        for _ in range(100)
    ]
    anomalies = [
        make_customer_txn(1, 1, 50.0),
        make_customer_txn(2, 2, transaction_type="Test"),
        make_customer_txn(3, 3, branch_code=0),
    ]
    bank = write_bank_inputs(
        tmp_path,
        card_transactions=normal_txns + anomalies * 9,
        card_customers=[customer(ssn, cust_state="NY") for ssn in spend_profiles],
        bank_branches=[branch(code) for code in range(5)],
    )
    scores = learning.score_unusual_transactions(spark, bank).toPandas()
    flagged = scores[scores.is_unusual].sort_values("transaction_id")
    assert flagged.transaction_id.tolist() == sorted([1, 2, 3] * 9)
    assert flagged.main_reason.tolist()[::9] == ["value", "type", "branch"]
    assert flagged.usual_value.iloc[0] == pytest.approx(spend_profiles[1][2], rel=0.2)


def test_each_anomaly_feature_has_nonzero_bounded_flag_rate(spark, medium_bank):
    scores = learning.score_unusual_transactions(
        spark, medium_bank, threshold=5.0
    ).toPandas()
    scores = scores.drop_duplicates()
    assert set(scores[scores.is_unusual].main_reason) == {"value", "type", "branch"}
    for feature in ("value", "type", "branch"):
        assert (scores[f"{feature}_surprise"] >= 5).mean() <= np.exp(-5)


def test_edge_case_transactions_get_finite_scores(spark, odd_bank):
    scores = learning.score_unusual_transactions(spark, odd_bank).toPandas()
    assert len(scores) == 770
    assert np.isfinite(scores.unusual_score).all() and scores.main_reason.notna().all()


def test_forecast_learns_seasonality_across_multi_year_gap(spark, tmp_path):
    days = [
        *pd.date_range("2020-01-01", "2020-12-31"),
        *pd.date_range("2024-06-01", "2024-11-30"),
    ]
    dates = [
        f"{day:%Y-%m-%d}" for day in days for _ in range(30 if day.month == 12 else 10)
    ]
    bank = write_bank_inputs(
        tmp_path, card_transactions=[make_transaction(1, date) for date in dates]
    )
    forecast = learning.forecast_daily_volume(spark, bank).toPandas()
    assert forecast.n_forecast[forecast.transaction_type == "Gas"].between(27, 31).all()


def test_loan_estimates_scale_with_income_outside_training_range(spark, tmp_path):
    def make_application(income, amount):
        fields = {"application_id": income, "income": income, "loan_amount": amount}
        return fields | {"submitted_at": dt.datetime(2024, 1, 1)}

    train_rows = [
        make_application(income, 3 * income) for income in range(5000, 25_000, 100)
    ]
    bank = write_bank_inputs(
        tmp_path,
        loan_applications=[
            make_application(500, None),
            make_application(501, None),
            *train_rows,
        ],
    )
    extrapolated = collect_sorted_by_id(
        learning.estimate_loan_amount(spark, bank), "estimated_amount"
    )[:2]
    assert extrapolated[0] < extrapolated[1] and extrapolated == pytest.approx(
        [1500, 1503], rel=0.01
    )


def test_fit_warns_when_max_iterations_reached(spark):
    train_df = spark.range(50).selectExpr("id", "double(id % 7 < id / 10) AS label")
    with pytest.warns(ConvergenceWarning):
        LinearModel.fit(LogisticRegression(maxIter=1), train_df, {"x": "double(id)"})
