"""Unsupervised anomaly detection for ranking packages.

The model learns the mean and the principal components of the standardised features. A package's score is its
Mahalanobis distance from that mean, so it is high for an extreme value and also for a rare combination of
ordinary values, such as many downloads with no stars.
"""

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import PCA, StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedwarden.models.features import ID_COLUMNS, feature_names
from feedwarden.operators.ordering import with_rank
from feedwarden.session import materialize
from feedwarden.sources.warehouse import Warehouse

MODEL_NAME = "package_anomaly_model"
# Added to every component's variance so that noise in a near-constant component cannot dominate the score.
RIDGE = 0.05
# Minimum absolute z-score for a feature to be reported as an anomaly reason.
NOTABLE_DEVIATION = 2.5


def fit(features: DataFrame) -> PipelineModel | None:
    """Fit the anomaly model, or return ``None`` if there are fewer than two packages."""
    if features.limit(2).count() < 2:
        return None
    feature_cols = feature_names(features)
    stages = [
        VectorAssembler(inputCols=feature_cols, outputCol="features"),
        StandardScaler(withMean=True, inputCol="features", outputCol="deviations"),
        PCA(k=len(feature_cols), inputCol="deviations", outputCol="components"),
    ]
    return Pipeline(stages=stages).fit(features)


def load_model(warehouse: Warehouse) -> PipelineModel:
    """Load the latest saved model, so ``score`` can compare later snapshots against its training baseline."""
    return PipelineModel.load(warehouse.location(MODEL_NAME))


def _distance(model: PipelineModel) -> Column:
    _, scaler, pca = model.stages
    total_variance = int(scaler.std.numNonzeros())
    variances = [
        RIDGE + (float(ratio) * total_variance if total_variance else 0)
        for ratio in pca.explainedVariance
    ]
    terms = F.zip_with(
        vector_to_array(F.col("components")),
        F.lit(variances),
        lambda x, variance: x * x / variance,
    )
    return F.sqrt(F.aggregate(terms, F.lit(0.0), lambda acc, term: acc + term))


def _anomaly_reasons(model: PipelineModel) -> Column:
    z_scores = F.zip_with(
        vector_to_array(F.col("deviations")),
        F.lit(model.stages[0].getInputCols()),
        lambda z_score, name: F.struct(
            F.abs(z_score).alias("size"), name.alias("name")
        ),
    )
    return F.sort_array(
        F.filter(z_scores, lambda feature: feature["size"] >= NOTABLE_DEVIATION),
        asc=False,
    )["name"]


def score(features: DataFrame, model: PipelineModel | None) -> DataFrame:
    """Return each package's ``anomaly_score`` and its ``unusual_features``, sorted by descending absolute z-score."""
    if model is None:
        distance = F.lit(0.0)
        reasons = F.array().cast("array<string>")
    else:
        features = model.transform(features)
        distance = _distance(model)
        reasons = _anomaly_reasons(model)
    return features.select(
        *ID_COLUMNS,
        F.round(distance, 6).alias("anomaly_score"),
        reasons.alias("unusual_features")
    )


def fit_and_rank(features: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Fit the model on all packages, save it, and rank the packages; ``anomaly_rank`` 1 is the most anomalous."""
    features = materialize(features, "features")
    model = fit(features)
    if model is not None:
        warehouse.add_version(MODEL_NAME, model.save)
    return with_rank(
        score(features, model),
        [],
        [F.desc("anomaly_score"), "package_id"],
        "anomaly_rank",
    )
