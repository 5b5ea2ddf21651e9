"""Shared logistic regression: fit on the train split, persist, score all rows and evaluate on the test split."""

import logging
import math
from collections.abc import Mapping

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vouchline.plans.store import ProgramStore
from vouchline.sources.literals import create_local_df
from vouchline.sources.schemas import DOUBLE, STRING, schema
from vouchline.sources.scratch import materialize_with_metrics

log = logging.getLogger(__name__)

COEFFICIENTS_SCHEMA = schema(feature=STRING, coefficient=DOUBLE)
INTERCEPT = "intercept"
# L2 regularization has the weight of this many examples, with PENALTY_FLOOR as its minimum strength.
PRIOR_EXAMPLES = 3
PENALTY_FLOOR = 1e-4
DECIMALS = 5

Features = Mapping[str, str]


def fit(examples: DataFrame, features: Features) -> dict[str, float]:
    """Fit coefficients for the boolean ``label``. Features must be SQL expressions that never evaluate to null.

    Duplicate examples are first aggregated into weighted rows. If either class is missing, only the intercept is fit.
    """
    feature_cols = [
        F.expr(f"double({expr})").alias(name) for name, expr in features.items()
    ]
    weighted_examples, class_counts = materialize_with_metrics(
        examples.groupBy(
            *feature_cols, F.col("label").cast("double").alias("label")
        ).count(),
        positives=F.expr("coalesce(sum(label * count), 0)"),
        negatives=F.expr("coalesce(sum((1 - label) * count), 0)"),
    )
    if not (class_counts["positives"] and class_counts["negatives"]):
        base_odds = (class_counts["positives"] + 1) / (class_counts["negatives"] + 1)
        return {INTERCEPT: math.log(base_odds), **dict.fromkeys(features, 0.0)}
    vectors = VectorAssembler(inputCols=list(features), outputCol="features").transform(
        weighted_examples
    )
    reg_param = max(PRIOR_EXAMPLES / sum(class_counts.values()), PENALTY_FLOOR)
    model = LogisticRegression(weightCol="count", regParam=reg_param).fit(vectors)
    coefficients = {
        INTERCEPT: model.intercept,
        **dict(zip(features, model.coefficients, strict=True)),
    }
    return {name: round(float(value), DECIMALS) for name, value in coefficients.items()}


def probability(coefficients: Mapping[str, float], features: Features) -> Column:
    terms = (
        F.expr(f"double({expr})") * coefficients[name]
        for name, expr in features.items()
    )
    return 1 / (1 + F.exp(-sum(terms, F.lit(coefficients[INTERCEPT]))))


def quality(scored: DataFrame) -> DataFrame:
    """Return a single row with the class counts, ROC AUC and Brier score.

    Probabilities are bucketed into ten thousand bins, which bounds the global window regardless of row count.
    """
    bins = scored.groupBy(F.round("probability", 4).alias("bin")).agg(
        F.expr("count_if(label) AS positives"),
        F.expr("count_if(NOT label) AS negatives"),
        F.expr("sum(pow(probability - int(label), 2)) AS squared_error"),
    )
    return bins.selectExpr(
        "*", "sum(negatives) OVER (ORDER BY bin) - negatives / 2 AS outranked"
    ).selectExpr(
        "coalesce(sum(positives), 0) AS positives",
        "coalesce(sum(negatives), 0) AS negatives",
        "try_divide(sum(positives * outranked), double(sum(positives)) * sum(negatives)) AS area_under_roc",
        "sum(squared_error) / sum(positives + negatives) AS brier_score",
    )


def train_and_score(
    examples: DataFrame, features: Features, store: ProgramStore, model_name: str
) -> DataFrame:
    """Fit a model on the "train" ``split``, persist it and add ``probability`` using the stored coefficients.

    Coefficients are written to the table ``model_name``, and "test" split metrics to ``<model_name>_quality``.
    """
    fitted = fit(examples.where("split = 'train'"), features)
    stored = dict(
        store.publish(
            model_name,
            create_local_df(store.spark, fitted.items(), COEFFICIENTS_SCHEMA),
        ).collect()
    )
    scored = examples.withColumn("probability", probability(stored, features))
    metrics = store.publish(
        f"{model_name}_quality", quality(scored.where("split = 'test'"))
    )
    log.info("%s on the test rows: %s", model_name, metrics.first().asDict())
    return scored
