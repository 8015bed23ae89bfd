"""Malicious package classifier trained on analyst verdicts."""

import logging
from datetime import datetime

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedwarden.functions.times import as_timestamp_column
from feedwarden.models.features import feature_names
from feedwarden.session import materialize
from feedwarden.sources.warehouse import Warehouse
from feedwarden.tables.reviews import VERDICTS, get_latest_decisions

log = logging.getLogger(__name__)

MODEL_NAME = "malicious_package_model"
UNINFORMED_PROBABILITY = 0.5


def build_labels(reviews: DataFrame, test_start: datetime) -> DataFrame:
    """Derive ``label`` (1 for blocked, 0 for cleared) and ``data_split`` from each package's latest dated verdict.

    The train/test split is time-based, so the test set measures how well past verdicts predict later ones.
    """
    return get_latest_decisions(reviews.dropna(subset="reviewed_at"), VERDICTS).select(
        "package_id",
        F.when(F.col("reviewed_at") < as_timestamp_column(test_start), "train")
        .otherwise("test")
        .alias("data_split"),
        (F.col("review_status") == "BLOCKED").cast("int").alias("label"),
    )


def train(
    examples: DataFrame, feature_cols: list[str], regularization: float = 0.01
) -> PipelineModel | None:
    """Fit a logistic regression on ``label``, or return ``None`` if a class is missing or all features are constant.

    Uses iteratively reweighted least squares (IRLS), which converges in a few passes with so few features.
    """
    varies = examples.agg(
        *((F.min(name) < F.max(name)).alias(name) for name in ["label", *feature_cols])
    ).first()
    # Drop constant features: they carry no information and would make the system of equations singular.
    feature_cols = [name for name in feature_cols if varies[name]]
    if not (varies["label"] and feature_cols):
        return None
    regression = GeneralizedLinearRegression(
        family="binomial", regParam=regularization, predictionCol="probability"
    )
    return Pipeline(
        stages=[
            VectorAssembler(inputCols=feature_cols, outputCol="features"),
            regression,
        ]
    ).fit(examples)


def load_model(warehouse: Warehouse) -> PipelineModel:
    """Load the latest saved model, which can be used to ``score`` later snapshots."""
    return PipelineModel.load(warehouse.location(MODEL_NAME))


def score(features: DataFrame, model: PipelineModel | None) -> DataFrame:
    """Add the ``probability`` that an analyst would block the package."""
    if model is None:
        return features.withColumn("probability", F.lit(UNINFORMED_PROBABILITY))
    # Round for reproducibility: the last digits depend on the order in which the training tasks finished.
    return (
        model.transform(features)
        .withColumn("probability", F.round("probability", 9))
        .drop("features")
    )


def train_and_score(
    features: DataFrame, reviews: DataFrame, test_start: datetime, warehouse: Warehouse
) -> DataFrame:
    """Train on the verdicts before ``test_start``, save the model, and predict a ``probability`` for every package."""
    examples = features.join(
        build_labels(reviews, test_start), "package_id", "left"
    ).fillna({"data_split": "unlabelled"})
    examples = materialize(examples, "examples")
    model = train(
        examples.filter(F.col("data_split") == "train"), feature_names(features)
    )
    if model is None:
        log.warning(
            "No model was trained: the verdicts before %s do not set blocked apart from cleared",
            test_start,
        )
    else:
        warehouse.add_version(MODEL_NAME, model.save)
    return score(examples, model).select(
        "package_id", "data_split", "label", "probability"
    )
