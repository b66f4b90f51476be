"""Helpers for training models on a time-based split and scoring all races.

The models are linear in hand-engineered features. They train in a few passes, give the same result regardless
of partitioning, and are scored with plain column expressions.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import UTC, datetime
from itertools import pairwise
from math import log

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitwall.session import materialize

# Races starting at or after this timestamp form the default test set.
TEST_SPLIT_START = datetime(2025, 5, 1, tzinfo=UTC)

# Minimal regularization to keep coefficients finite under collinearity or perfect separation.
LOGISTIC_PENALTY = 1e-3
LINEAR_PENALTY = 1e-6

IRLS_ITERATIONS = 4


@dataclass(frozen=True)
class LinearFit:
    """A fitted linear model with one weight per feature column and an intercept."""

    weights: dict[str, float]
    intercept: float

    def score(self) -> Column:
        """Return the weighted sum of the feature columns plus the intercept."""
        return sum(
            (weight * F.col(name) for name, weight in self.weights.items()),
            F.lit(self.intercept),
        )


def is_test(test_from: datetime) -> Column:
    """Return whether a row's race belongs to the test set."""
    return (F.col("utc_start_time") >= test_from).alias("is_test")


def to_feature_columns(features: Mapping[str, Column]) -> list[Column]:
    """Cast features to named double columns, filling nulls with 0. Define each feature so that 0 is neutral."""
    return [
        F.coalesce(value.cast("double"), F.lit(0.0)).alias(name)
        for name, value in features.items()
    ]


def clamp(value: Column, low: float, high: float) -> Column:
    """Clamp ``value`` between ``low`` and ``high``; nulls become ``low``."""
    return F.least(F.greatest(value, F.lit(low)), F.lit(high))


def piecewise_linear_features(
    name: str, value: Column, knots: Sequence[float]
) -> dict[str, Column]:
    """Build a 0-to-1 ramp feature per pair of adjacent knots, so a linear model can change slope at each knot."""
    segments = enumerate(pairwise(knots))
    return {
        f"{name}_{i}": clamp((value - start) / (end - start), 0.0, 1.0)
        for i, (start, end) in segments
    }


def cauchy_weight(residual: Column, scale: float) -> Column:
    """Return the Cauchy weight: 1 at zero residual, 0.5 at ``scale``, and approaching but never reaching 0."""
    return 1 / (1 + (residual / scale) ** 2)


def fit_robust(
    train_df: DataFrame,
    features: Sequence[str],
    label: str,
    scale: float,
    sample_weight: Column | float = 1.0,
) -> LinearFit:
    """Fit a robust linear regression on all rows, down-weighting residuals much larger than ``scale``.

    Uses iteratively reweighted least squares (IRLS) with Cauchy loss. If the label is constant, all coefficients are 0.
    """
    min_label, max_label = train_df.agg(F.min(label), F.max(label)).first()
    if min_label == max_label:
        return LinearFit(dict.fromkeys(features, 0.0), min_label or 0.0)
    fit = LinearFit(dict.fromkeys(features, 0.0), 0.0)
    regression = LinearRegression(
        solver="normal", regParam=LINEAR_PENALTY, weightCol="weight"
    )
    for _ in range(IRLS_ITERATIONS):
        weight = (
            sample_weight * cauchy_weight(F.col(label) - fit.score(), scale)
        ).alias("weight")
        model = regression.fit(
            _assemble_training_data(train_df, features, label, weight)
        )
        fit = LinearFit(
            dict(zip(features, map(float, model.coefficients))), model.intercept
        )
    return fit


def fit_logistic(train_df: DataFrame, features: Sequence[str], label: str) -> LinearFit:
    """Fit a logistic regression on a boolean label, falling back to smoothed prior log-odds if a class is missing."""
    positives, negatives = train_df.agg(
        F.count_if(label), F.count_if(~F.col(label))
    ).first()
    if not positives or not negatives:
        return LinearFit(
            dict.fromkeys(features, 0.0), log((positives + 1) / (negatives + 1))
        )
    model = LogisticRegression(regParam=LOGISTIC_PENALTY).fit(
        _assemble_training_data(train_df, features, label)
    )
    return LinearFit(
        dict(zip(features, map(float, model.coefficients))), model.intercept
    )


def _assemble_training_data(
    df: DataFrame, features: Sequence[str], label: str, *extra_cols: Column
) -> DataFrame:
    assembled_df = VectorAssembler(
        inputCols=list(features), outputCol="features"
    ).transform(df)
    return assembled_df.select(
        "features", F.col(label).cast("double").alias("label"), *extra_cols
    )


def predict_probability(
    df: DataFrame,
    keys: Sequence[str],
    features: Mapping[str, Column],
    label: str,
    output_col: str,
    test_from: datetime,
) -> DataFrame:
    """Train on races before ``test_from`` and return each row's keys, ``is_test``, label and predicted probability."""
    features_df = materialize(
        df.select(*keys, is_test(test_from), label, *to_feature_columns(features)),
        f"{label}-features",
    )
    fit = fit_logistic(features_df.filter(~F.col("is_test")), list(features), label)
    return features_df.select(
        *keys, "is_test", label, (1 / (1 + F.exp(-fit.score()))).alias(output_col)
    )
