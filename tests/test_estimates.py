"""Compare sketch estimates with exact values, and fitted models with reference solutions."""

from __future__ import annotations

import math
import random
from collections import Counter
from datetime import date
from pathlib import Path

import numpy as np
import pandas as pd
import pytest

from marketloom.operators.reshaping import create_literal_df
from marketloom.plans.exploration.distributions import PERCENTILES
from marketloom.plans.exploration.queries import approx_metric_percentiles
from marketloom.plans.models.loans import stage_loans
from marketloom.plans.reports.lending import estimate_distinct_counts
from marketloom.plans.studies import learning, queries
from marketloom.plans.studies.targets import DIRECTION_LABEL, GROWTH_LABEL, PREDICTORS
from tests.comparing import get_expected_rows
from tests.samples import create_df, loan_row


@pytest.fixture(scope="module")
def larger_dir(sample_dir) -> str:
    return str(Path(sample_dir).with_name("sf0.01"))


@pytest.fixture(scope="module")
def predictors(larger_dir) -> pd.DataFrame:
    return pd.DataFrame(get_expected_rows("growth_predictors", larger_dir))


def build_design_matrix(train_df: pd.DataFrame, df: pd.DataFrame) -> np.ndarray:
    train_features = train_df[list(PREDICTORS)].astype(float)
    imputed = train_features.fillna(train_features.median())
    scaled = (
        df[list(PREDICTORS)].astype(float).fillna(train_features.median())
        - imputed.mean()
    ) / imputed.std(ddof=0)
    return np.column_stack([np.ones(len(df)), scaled])


def predict_reference_growth(train_df: pd.DataFrame, df: pd.DataFrame) -> np.ndarray:
    return (
        build_design_matrix(train_df, df)
        @ np.linalg.lstsq(
            build_design_matrix(train_df, train_df),
            train_df[GROWTH_LABEL].to_numpy(float),
        )[0]
    )


def predict_reference_probability(
    train_df: pd.DataFrame, df: pd.DataFrame
) -> np.ndarray:
    """Predict growth probabilities with L2-regularized logistic regression fitted by Newton's method.

    The objective is the summed log loss plus half the squared weights, excluding the intercept.
    """
    x = build_design_matrix(train_df, train_df)
    y = train_df[DIRECTION_LABEL].to_numpy(float)
    penalty = np.diag([0.0] + [1.0] * len(PREDICTORS))
    weights = np.zeros(x.shape[1])
    for _ in range(50):
        p = 1 / (1 + np.exp(-x @ weights))
        weights -= np.linalg.solve(
            (x.T * p * (1 - p)) @ x + penalty, x.T @ (p - y) + penalty @ weights
        )
    return 1 / (1 + np.exp(-build_design_matrix(train_df, df) @ weights))


def test_regression_matches_reference_on_held_out_quarters(
    spark, larger_dir, predictors
):
    train_df, test_df = (
        predictors[predictors.split_name == split] for split in ("train", "test")
    )
    mse = np.mean(
        (predict_reference_growth(train_df, test_df) - test_df[GROWTH_LABEL]) ** 2
    )
    report = queries.next_quarter_growth_regression(spark, larger_dir).first()
    assert report[:3] == (test_df.period_id.min(), len(train_df), len(test_df))
    assert report.rmse == pytest.approx(math.sqrt(mse), rel=1e-8)
    assert report.r2 == pytest.approx(
        1 - mse / test_df[GROWTH_LABEL].var(ddof=0), abs=1e-8
    )


def test_classifier_matches_reference_on_held_out_quarters(
    spark, larger_dir, predictors
):
    train_df, test_df = (
        predictors[predictors.split_name == split] for split in ("train", "test")
    )
    probability = predict_reference_probability(train_df, test_df)
    is_positive = test_df[DIRECTION_LABEL].to_numpy() == 1
    report = queries.next_quarter_growth_classifier(spark, larger_dir).first()
    assert report.baseline_positive_rate_test == pytest.approx(is_positive.mean())
    assert report.accuracy == pytest.approx(
        np.mean((probability > 0.5) == is_positive), abs=1.5 / len(test_df)
    )
    pairwise_signs = np.sign(
        np.subtract.outer(probability[is_positive], probability[~is_positive])
    )
    assert report.roc_auc == pytest.approx((pairwise_signs.mean() + 1) / 2, abs=1e-3)


def test_forecast_covers_the_latest_quarter(spark, larger_dir, predictors):
    keys = ["county_fips", "qcew_industry_code"]
    labelled_df = predictors[predictors.split_name.notna()]
    latest_df = predictors[
        predictors.period_id == predictors.period_id.max()
    ].sort_values(keys)
    forecast = sorted(queries.next_quarter_growth_forecast(spark, larger_dir).collect())
    assert [row[:2] for row in forecast] == list(
        latest_df[keys].itertuples(index=False)
    )
    assert [row.predicted_growth_pct for row in forecast] == pytest.approx(
        predict_reference_growth(labelled_df, latest_df), abs=1e-6
    )
    assert [row.growth_probability for row in forecast] == pytest.approx(
        predict_reference_probability(labelled_df, latest_df), abs=1e-3
    )


def create_uninformative_features_df(spark, *rows: tuple[int, float]):
    """Create a labelled DataFrame whose features are all null or constant."""
    features = (
        f"double({'NULL' if i % 2 else 3}) AS {name}"
        for i, name in enumerate(PREDICTORS)
    )
    labelled_df = create_literal_df(
        spark, rows, f"period_id int, {GROWTH_LABEL} double"
    )
    return labelled_df.selectExpr(
        "*", f"int({GROWTH_LABEL} > 0) AS {DIRECTION_LABEL}", *features
    )


def test_uninformative_features_predict_training_mean(spark):
    labelled_df = create_uninformative_features_df(
        spark, (1, 1.0), (1, 3.0), (2, 5.0), (2, 5.0)
    )
    assert learning.evaluate_growth_model(labelled_df).first() == (
        2,
        2,
        2,
        pytest.approx(3.0),
        None,
    )
    assert learning.evaluate_direction_model(labelled_df).first() == (
        2,
        2,
        2,
        1.0,
        None,
        None,
    )
    assert learning.forecast_growth(labelled_df, labelled_df).first()[-2:] == (
        pytest.approx(3.5),
        None,
    )
    two_class_df = create_uninformative_features_df(
        spark, (1, -1.0), (1, 3.0), (1, 3.0), (1, 3.0)
    )
    assert learning.forecast_growth(
        two_class_df, two_class_df
    ).first().growth_probability == pytest.approx(0.75, abs=1e-4)


def test_empty_training_set_returns_null_metrics_and_predictions(spark):
    one_quarter_df = create_uninformative_features_df(spark, (1, 1.0), (1, -3.0))
    assert learning.evaluate_growth_model(one_quarter_df).first() == (
        1,
        0,
        2,
        None,
        None,
    )
    assert learning.evaluate_direction_model(
        create_uninformative_features_df(spark)
    ).first() == (None, 0, 0, None, None, None)
    assert learning.forecast_growth(
        create_uninformative_features_df(spark), one_quarter_df
    ).first()[-2:] == (None, None)


def test_approx_percentile_rank_error_is_within_half_a_percent(spark, larger_dir):
    staged_df = pd.DataFrame(get_expected_rows("qcew_staged", larger_dir)).dropna(
        subset="qcew_industry_code"
    )
    actual = approx_metric_percentiles(spark, larger_dir).collect()
    assert len(actual) == 6 * (staged_df.qcew_industry_code.nunique() + 1)
    for row in actual:
        group_df = (
            staged_df
            if row.is_total
            else staged_df[staged_df.qcew_industry_code == row.qcew_industry_code]
        )
        values = np.sort(group_df[row.metric].dropna().to_numpy(float))
        assert row.value_count == len(values)
        for percentile, estimate in zip(PERCENTILES, row[4:], strict=True):
            ranks = [
                round((percentile + tolerance) / 100 * len(values))
                for tolerance in (-0.5, 0.5)
            ]
            min_rank, max_rank = np.clip(ranks, 1, len(values))
            assert (
                values[min_rank - 1]
                <= estimate
                <= values[min(max_rank, len(values) - 1)]
            )


def test_distinct_count_estimates_are_within_tolerance_and_ignore_duplicates_and_order(
    spark, dimensions
):
    loans = [
        loan_row(
            f"Lender {i % 3000}" if i % 2 else None,
            borrower_name=f"firm {i % 9000}",
            county_fips=f"07{i % 7 + 1:03d}",
            qcew_industry_code=("23", "72")[i % 2],
            approval_date=date(2024, 1 + 3 * (i % 3), 1),
        )
        for i in range(30_000)
    ]

    def collect_estimates(rows) -> set:
        return set(
            estimate_distinct_counts(
                stage_loans(create_df(spark, "loans_raw", rows), dimensions)
            ).collect()
        )

    actual = collect_estimates(loans)
    assert Counter(row.rollup_level for row in actual) == {
        "sector_period": 6,
        "sector": 2,
        "period": 3,
        "total": 1,
    }
    for row in actual:
        group = [
            loan
            for loan in loans
            if row.qcew_industry_code in (None, loan["qcew_industry_code"])
            and row.period_id in (None, 8097 + loan["approval_date"].month // 3)
        ]
        lenders = {loan["lender_name"] for loan in group} - {None}
        borrowers = {(loan["county_fips"], loan["borrower_name"]) for loan in group}
        assert row.loans == len(group)
        assert row[4:] == pytest.approx((len(lenders), len(borrowers), 7), rel=0.04)
    loans_with_duplicates = loans + [
        {**loan, "borrower_name": loan["borrower_name"].upper()}
        for loan in loans[:5000]
    ]
    random.Random(1).shuffle(loans_with_duplicates)
    assert {row[:3] + row[4:] for row in collect_estimates(loans_with_duplicates)} == {
        row[:3] + row[4:] for row in actual
    }
