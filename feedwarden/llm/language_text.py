"""Per-language text likelihoods, estimated from hashed byte trigram counts over all labelled documents."""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedwarden.llm.batches import list_array, segment_ids, text_slices

MAX_LANGUAGES = 256

_BUCKET_BITS = 16
# Lowercase ASCII letters, keep non-ASCII bytes, and map everything else to a space.
_BYTE_NORMALISATION_TABLE = bytes(
    byte if byte >= 128 or chr(byte).isalpha() else ord(" ") for byte in range(256)
).lower()
# Interpolation weight of the pooled distribution over all languages, so no single trigram can rule a language out.
_SMOOTHING_WEIGHT = 0.05
# Each byte appears in three trigrams, so the trigrams are not independent evidence.
_TRIGRAM_OVERLAP = 3


@dataclass(frozen=True)
class TextModel:
    """Sorted ``languages``, their ``shares`` of the training documents, and their per-trigram log likelihoods."""

    languages: list[str]
    shares: list[float]
    log_likelihoods: np.ndarray


def _pad_text(text: Column | str) -> Column:
    """Pad the text with spaces and cast it to bytes, so no counted trigram spans two texts."""
    return F.concat(F.lit(" "), F.coalesce(text, F.lit("")), F.lit(" ")).cast("binary")


def _trigrams(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash bucket of every trigram centred on a letter, and each text's bounds in that array."""
    normalised = np.frombuffer(
        data.tobytes().translate(_BYTE_NORMALISATION_TABLE), np.uint8
    ).astype(np.uint32)
    positions = np.flatnonzero(normalised[1:-1] != ord(" "))
    codes = (normalised[:-2] << 16 | normalised[1:-1] << 8 | normalised[2:])[positions]
    return (codes * np.uint32(0x9E3779B1) >> 32 - _BUCKET_BITS).astype(
        np.intp
    ), np.searchsorted(positions, bounds)


def fit_text_model(documents: DataFrame) -> TextModel:
    """Fit a model by counting trigrams in the full ``text`` per ``lang``. Rows with a null ``lang`` are ignored.

    The model has a fixed size per language. Raises ``ValueError`` if there are more than ``MAX_LANGUAGES`` languages.
    """
    labelled = documents.select("lang", _pad_text("text").alias("bytes")).filter(
        "lang IS NOT NULL"
    )
    doc_counts = dict(
        labelled.groupBy("lang").count().orderBy("lang").take(MAX_LANGUAGES + 1)
    )
    if len(doc_counts) > MAX_LANGUAGES:
        raise ValueError(f"The labels name more than {MAX_LANGUAGES} languages")
    n_cells = len(doc_counts) << _BUCKET_BITS

    def count_trigrams(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(n_cells, np.int64)
        for batch in batches:
            for rows, data, bounds in text_slices(batch["bytes"]):
                buckets, trigram_bounds = _trigrams(data, bounds)
                language_offsets = batch["language"][rows].to_numpy() << _BUCKET_BITS
                np.add.at(
                    totals,
                    np.repeat(language_offsets, np.diff(trigram_bounds)) + buckets,
                    1,
                )
        yield pa.record_batch(
            {"cell": np.flatnonzero(totals), "trigrams": totals[totals > 0]}
        )

    language_index = (
        F.array_position(F.lit(list(doc_counts)).cast("array<string>"), F.col("lang"))
        - 1
    )
    partial_counts = labelled.select(
        language_index.alias("language"), "bytes"
    ).mapInArrow(count_trigrams, "cell long, trigrams long")
    total_counts = (
        partial_counts.groupBy("cell")
        .agg(F.sum("trigrams").alias("trigrams"))
        .toArrow()
    )
    counts = np.bincount(
        total_counts["cell"].to_numpy(), total_counts["trigrams"].to_numpy(), n_cells
    ).reshape(-1, 1 << _BUCKET_BITS)
    trigram_probs = counts / np.maximum(counts.sum(axis=1, keepdims=True), 1)
    background = (
        trigram_probs.sum(axis=0) / max(len(doc_counts), 1) + 2.0**-_BUCKET_BITS
    )
    log_likelihoods = (
        np.log(
            (1 - _SMOOTHING_WEIGHT) * trigram_probs + _SMOOTHING_WEIGHT * background / 2
        )
        / _TRIGRAM_OVERLAP
    )
    shares = [doc_count / sum(doc_counts.values()) for doc_count in doc_counts.values()]
    return TextModel(list(doc_counts), shares, log_likelihoods.astype(np.float32))


def text_log_likelihoods(spark: SparkSession, model: TextModel, text: Column) -> Column:
    """Return an array of the text's log likelihood for each model language, or all zeros if it has no letters."""
    broadcast_tables = spark.sparkContext.broadcast(model.log_likelihoods)

    def score(texts: pa.Array) -> pa.Array:
        scores = np.zeros((len(texts), len(broadcast_tables.value)))
        for rows, data, bounds in text_slices(texts):
            buckets, trigram_bounds = _trigrams(data, bounds)
            text_indices = segment_ids(trigram_bounds)
            for language_index, table in enumerate(broadcast_tables.value):
                scores[rows, language_index] = np.bincount(
                    text_indices, table[buckets], len(bounds) - 1
                )
        return list_array(
            scores.ravel(), np.arange(len(texts) + 1) * len(broadcast_tables.value)
        )

    return F.arrow_udf(score, "array<double>")(_pad_text(text))
