"""ML growth models used as a benchmark for the manually weighted scores.

These functions scan their input several times, so callers should materialize it first.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from marketloom.functions.expressions import aliased_exprs, aliased_columns
from marketloom.operators.quantiles import exact_percentiles
from marketloom.plans.studies.targets import (
    DIRECTION_LABEL,
    GROWTH_LABEL,
    PREDICTORS,
    find_split_period,
    with_split,
)

_IS_TRAINING = "split_name = 'train'"
_IS_TEST = "split_name = 'test'"


@dataclass(frozen=True)
class FeatureScaler:
    """Imputes nulls with the training median and standardizes, using one SQL expression per usable feature."""

    terms: tuple[str, ...]

    @classmethod
    def fit(
        cls, train_df: DataFrame, features: Sequence[str] = PREDICTORS
    ) -> FeatureScaler:
        """Fit the scaler, dropping features that are constant or entirely null in the training set.

        Spark's ``Imputer`` approximates the median and ``StandardScaler`` uses the sample standard deviation,
        so both steps are implemented here with the exact median and the population standard deviation.
        """
        medians = dict(
            exact_percentiles(train_df, features, [50])
            .select("metric", "p50")
            .collect()
        )
        imputed_exprs = [
            f"coalesce(double({feature}), {medians[feature]!r}D)"
            for feature in features
            if feature in medians
        ]
        if not imputed_exprs:
            return cls(())
        moments = train_df.selectExpr(
            *(
                f"struct(avg({expr}), stddev_pop({expr}), min({expr}) < max({expr}))"
                for expr in imputed_exprs
            )
        ).first()
        return cls(
            tuple(
                f"({expr} - ({mean!r}D)) / {stddev!r}D"
                for expr, (mean, stddev, has_variance) in zip(
                    imputed_exprs, moments, strict=True
                )
                if has_variance
            )
        )

    def apply(self, df: DataFrame) -> DataFrame:
        """Add the ``features`` vector. With no usable features it is a single zero, giving an intercept-only model."""
        return df.withColumn(
            "features",
            array_to_vector(F.expr(f"array({', '.join(self.terms) or '0D'})")),
        )


def fit_growth_model(train_df: DataFrame) -> LinearRegressionModel:
    """Fit ordinary least squares for next-quarter growth with the single-pass normal equation solver."""
    regression = LinearRegression(
        labelCol=GROWTH_LABEL,
        predictionCol="predicted_growth_pct",
        solver="normal",
        tol=1e-12,
    )
    return regression.fit(train_df)


def fit_direction_model(
    train_df: DataFrame, train_count: int
) -> LogisticRegressionModel:
    """Fit an L2-regularized logistic regression that predicts whether a market grows.

    The objective is the summed log loss plus half the squared weights. Spark averages the loss,
    so the penalty is also divided by the row count.
    """
    return LogisticRegression(
        labelCol=DIRECTION_LABEL,
        regParam=1 / train_count,
        standardization=False,
        maxIter=1000,
        tol=1e-9,
    ).fit(train_df)


def evaluate_growth_model(labelled_df: DataFrame) -> DataFrame:
    """Return one row with the split summary and test RMSE and R2. Metrics are null if the training set is empty."""
    first_test_period = find_split_period(labelled_df)
    df = with_split(labelled_df, first_test_period)
    if df.where(_IS_TRAINING).isEmpty():
        df = df.selectExpr("*", *aliased_exprs(predicted_growth_pct="double(NULL)"))
    else:
        df = FeatureScaler.fit(df.where(_IS_TRAINING)).apply(df)
        df = fit_growth_model(df.where(_IS_TRAINING)).transform(df)
    actual = f"IF({_IS_TEST}, {GROWTH_LABEL}, NULL)"
    mse = f"avg(pow({actual} - predicted_growth_pct, 2))"
    return _build_split_report(
        df,
        first_test_period,
        rmse=f"sqrt({mse})",
        r2=f"IF(min({actual}) < max({actual}), 1 - {mse} / var_pop({actual}), NULL)",
    )


def evaluate_direction_model(labelled_df: DataFrame) -> DataFrame:
    """Return one row with the split summary and the test set's positive rate, accuracy and ROC AUC."""
    first_test_period = find_split_period(labelled_df)
    df = with_split(labelled_df, first_test_period)
    counts_df = df.selectExpr(
        f"count_if({_IS_TRAINING})", f"count(DISTINCT split_name, {DIRECTION_LABEL})"
    )
    train_count, split_class_count = counts_df.first()
    roc_auc = None
    if split_class_count < 4:
        df = df.selectExpr("*", *aliased_exprs(prediction="double(NULL)"))
    else:
        df = FeatureScaler.fit(df.where(_IS_TRAINING)).apply(df)
        df = fit_direction_model(df.where(_IS_TRAINING), train_count).transform(df)
        roc_auc = BinaryClassificationEvaluator(
            labelCol=DIRECTION_LABEL, numBins=0
        ).evaluate(df.where(_IS_TEST))
    return _build_split_report(
        df,
        first_test_period,
        baseline_positive_rate_test=f"avg({DIRECTION_LABEL}) FILTER (WHERE {_IS_TEST})",
        accuracy=f"avg(int(prediction = {DIRECTION_LABEL})) FILTER (WHERE {_IS_TEST})",
    ).withColumn("roc_auc", lit(roc_auc).cast("double"))


def forecast_growth(labelled_df: DataFrame, markets_df: DataFrame) -> DataFrame:
    """Add ``predicted_growth_pct`` and ``growth_probability`` from models fitted on all labelled rows."""
    train_count, class_count = labelled_df.selectExpr(
        "count(*)", f"count(DISTINCT {DIRECTION_LABEL})"
    ).first()
    growth = probability = lit(None).cast("double")
    predictions_df = markets_df
    if train_count:
        scaler = FeatureScaler.fit(labelled_df)
        train_df = scaler.apply(labelled_df)
        predictions_df = fit_growth_model(train_df).transform(scaler.apply(markets_df))
        growth = col("predicted_growth_pct")
        if class_count == 2:
            predictions_df = fit_direction_model(train_df, train_count).transform(
                predictions_df
            )
            probability = vector_to_array(col("probability"))[1]
    return predictions_df.select(
        *markets_df.columns,
        growth.alias("predicted_growth_pct"),
        probability.alias("growth_probability"),
    )


def _build_split_report(
    df: DataFrame, first_test_period: int | None, **metric_exprs: str
) -> DataFrame:
    return df.agg(
        lit(first_test_period).cast("int").alias("split_period_id"),
        *aliased_columns(
            train_rows=f"count_if({_IS_TRAINING})",
            test_rows=f"count_if({_IS_TEST})",
            **metric_exprs,
        ),
    )
