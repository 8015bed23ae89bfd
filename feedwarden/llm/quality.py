"""A text quality classifier: gradient-boosted trees over document-level text statistics."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedwarden.llm.boosting import BoostingConfig, Forest, fit_forest
from feedwarden.llm.frames import limit_batches, utf8
from feedwarden.llm.text_statistics import statistics_matrix, text_statistics

MIN_SCORE = 0.7


def fit_quality_model(
    documents: DataFrame,
    labels: DataFrame,
    max_examples: int = 50_000,
    how: BoostingConfig = BoostingConfig(),
) -> Forest:
    """Train a model to predict ``labels.quality`` from document ``text`` alone, joining on ``doc_id``.

    At most ``max_examples`` labelled documents are sampled by id hash. Only their ids and labels are broadcast, and
    their statistics, not their texts, are collected to the driver.

    Null ids, labels other than 0 and 1, and labels without a matching document are ignored. Duplicate ids produce one
    example with the lowest label. With no training examples, the model scores every text 0.5.
    """
    limit_batches(documents.sparkSession)
    sampled_labels = (
        labels.select("doc_id", F.col("quality").cast("double"))
        .filter(F.col("quality").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.min("quality").alias("quality"))
        .join(documents.select("doc_id"), "doc_id", "left_semi")
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(max_examples)
    )
    examples = (
        documents.select("doc_id", "text")
        .join(F.broadcast(sampled_labels), "doc_id")
        .select("doc_id", "quality", text_statistics("text").alias("statistics"))
        .groupBy("doc_id", "quality")
        .agg(F.max("statistics").alias("statistics"))
        .toArrow()
        .sort_by("doc_id")
    )
    features = np.array(list(examples["statistics"].to_numpy()))
    return fit_forest(features, examples["quality"].to_numpy(), how)


def quality_score(model: Forest, text: Column | str = "text") -> Column:
    """Return the probability that a text of any length is high quality. Null is scored as an empty string."""

    def score(texts: pa.Array) -> pa.Array:
        return pa.array(model.probabilities(statistics_matrix(texts)))

    return F.arrow_udf(score, "double")(utf8(text))


def keep_good_documents(
    documents: DataFrame, model: Forest, min_score: float = MIN_SCORE
) -> DataFrame:
    """Filter to rows whose ``text`` scores at least ``min_score``, preserving all columns and duplicate rows."""
    limit_batches(documents.sparkSession)
    return documents.filter(quality_score(model) >= min_score)
