"""Linear models trained with MLlib and returned as plain column expressions for scoring."""

from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from edgeloom.runtime.snapshots import materialize

# Minimal L2 regularization, so the fit stays solvable with constant or collinear features.
RIDGE_PENALTY = 1e-4


def fit_regression(
    train_df: DataFrame, features: Sequence[Column], label: Column, default: float = 0.0
) -> Column:
    """Fit a least-squares regression and return the prediction of ``label`` as a column.

    Null features are treated as 0. Predicts ``default`` if ``train_df`` is empty.
    """
    return _fit_linear_model(
        LinearRegression(regParam=RIDGE_PENALTY, solver="normal"),
        train_df,
        features,
        label,
        default,
    )


def fit_classifier(
    train_df: DataFrame,
    features: Sequence[Column],
    label: Column,
    default: float = 0.5,
    weight: Column | float = 1.0,
) -> Column:
    """Fit a logistic regression and return the probability that ``label`` is true as a column.

    Each row counts as ``weight`` identical examples. Predicts ``default`` if ``train_df`` is empty.
    """
    return _fit_linear_model(
        LogisticRegression(regParam=RIDGE_PENALTY, tol=1e-4),
        train_df,
        features,
        label,
        default,
        weight,
    )


def build_hinge_features(value: Column, knots: Sequence[float]) -> list[Column]:
    """Build a piecewise linear basis with breakpoints at ``knots``, constant outside their range."""
    return [
        F.least(F.greatest(value - low, F.lit(0.0)), F.lit(high - low))
        for low, high in zip(knots, knots[1:])
    ]


def _fit_linear_model(
    estimator: LinearRegression | LogisticRegression,
    train_df: DataFrame,
    features: Sequence[Column],
    label: Column,
    default: float,
    weight: Column | float = 1.0,
) -> Column:
    feature_exprs = [
        F.coalesce(feature.cast("double"), F.lit(0.0)) for feature in features
    ]
    assembled_df = train_df.select(
        F.array(*feature_exprs), label.cast("double"), F.lit(weight).cast("double")
    )
    snapshot = materialize(
        assembled_df.toDF("features", "label", "weight"),
        F.min("label").alias("lowest"),
        F.max("label").alias("highest"),
    )
    try:
        if snapshot.metrics["lowest"] == snapshot.metrics["highest"]:
            return F.lit(snapshot.metrics["lowest"] if snapshot.rows else default)
        model = estimator.setWeightCol("weight").fit(
            snapshot.frame.withColumn("features", array_to_vector("features"))
        )
    finally:
        snapshot.discard()
    score = sum(
        (
            float(coef) * feature
            for coef, feature in zip(model.coefficients, feature_exprs)
        ),
        F.lit(model.intercept),
    )
    return (
        1 / (1 + F.exp(-score)) if isinstance(estimator, LogisticRegression) else score
    )
