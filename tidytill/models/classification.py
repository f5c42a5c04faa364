"""Train and evaluate binary classifiers."""

import math
from collections.abc import Mapping

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidytill.sources.tables import checkpoint

_COEFFICIENT_DECIMALS = 5


def fit_logistic(
    train_df: DataFrame,
    features: Mapping[str, Column],
    label: str,
    weight: str = "1",
    fallback: Column | None = None,
) -> Column:
    """Fit a logistic regression, and return the probability of `label` as an expression over `features`.

    Identical examples are aggregated into one weighted row. Coefficients are rounded to mask floating-point
    differences caused by task completion order. If either class is missing, return `fallback`, or the smoothed
    positive rate if no fallback is given.
    """
    weighted_df = checkpoint(
        train_df.groupBy(
            F.col(label).cast("double").alias("label"),
            *(value.alias(name) for name, value in features.items()),
        ).agg(F.expr(f"double(sum({weight})) AS weight"))
    )
    positives, total = weighted_df.selectExpr(
        "coalesce(sum(label * weight), 0)", "coalesce(sum(weight), 0)"
    ).first()
    if positives in (0, total):
        return F.lit((positives + 1) / (total + 2)) if fallback is None else fallback

    estimator = LogisticRegression(
        weightCol="weight", regParam=1 / total, maxIter=30, tol=1e-5
    )
    model = estimator.fit(
        weighted_df.withColumn("features", array_to_vector(F.array(*features)))
    )
    fitted_params = (model.intercept, *model.coefficients)
    intercept, *coefficients = (
        round(float(value), _COEFFICIENT_DECIMALS) for value in fitted_params
    )
    log_odds = sum(
        (value * coef for value, coef in zip(features.values(), coefficients)),
        F.lit(intercept),
    )
    return 1 / (1 + F.exp(-log_odds))


def area_under_roc(df: DataFrame, score: str, label: str) -> float:
    """Compute the ROC AUC, counting ties as half. Return NaN if either class is missing.

    `label` is a SQL predicate. Scores are rounded to four decimals, which is enough for probabilities and
    day counts and leaves only a small histogram to sort.
    """
    score_histogram = df.groupBy(F.round(score, 4).alias("level")).agg(
        F.expr(f"double(count_if({label})) AS positives"),
        F.expr(f"double(count_if(NOT ({label}))) AS negatives"),
    )
    negatives_below = (
        F.sum("negatives").over(Window.orderBy("level")) - F.col("negatives") / 2
    )
    auc_expr = "try_divide(sum(positives * beaten), sum(positives) * sum(negatives))"
    (auc,) = (
        score_histogram.withColumn("beaten", negatives_below)
        .selectExpr(auc_expr)
        .first()
    )
    return math.nan if auc is None else auc
