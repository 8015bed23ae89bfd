"""Language-agnostic, document-level statistics for character composition, layout and repetition."""

import string

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from feedwarden.llm.batches import (
    Words,
    list_array,
    segment_ids,
    run_bounds,
    split_words,
    text_slices,
)
from feedwarden.llm.frames import utf8


def _byte_mask(characters: str) -> np.ndarray:
    return np.isin(np.arange(256), list(characters.encode()))


_LETTER = _byte_mask(string.ascii_letters) | (np.arange(256) >= 128)
_CAPITAL = _byte_mask(string.ascii_uppercase)
_DIGIT = _byte_mask(string.digits)
_SENTENCE_END = _byte_mask('.?!"')
_PAUSE = _byte_mask(".,;:")
_SYMBOL = _byte_mask(string.punctuation) & ~_PAUSE
_IN_LINE = ~_byte_mask("\r\n")


def _mean_per_text(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Return the mean of each text's values, or 0 if it has none."""
    prefix_sums = np.concatenate([[0], np.cumsum(values)])
    return np.diff(prefix_sums[bounds]) / np.maximum(np.diff(bounds), 1)


def _factorize(values: pa.Array | np.ndarray) -> np.ndarray:
    """Dictionary-encode ``values`` and return their integer codes."""
    return pa.array(values).dictionary_encode().indices.to_numpy().astype(np.int64)


def _repetition_ratios(
    codes: np.ndarray, text_ids: np.ndarray, n_texts: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return, per text, the fraction of items that are duplicates and the fraction that duplicate the most frequent item."""
    keys = np.sort(text_ids << 32 | codes)
    group_bounds = run_bounds(keys)
    group_text_ids = keys[group_bounds[:-1]] >> 32
    duplicate_counts = np.diff(group_bounds) - 1
    max_duplicates = np.zeros(n_texts, np.int64)
    np.maximum.at(max_duplicates, group_text_ids, duplicate_counts)
    item_counts = np.maximum(np.bincount(text_ids, minlength=n_texts), 1)
    return (
        np.bincount(group_text_ids, duplicate_counts, n_texts) / item_counts,
        max_duplicates / item_counts,
    )


def _byte_statistics(data: np.ndarray, bounds: np.ndarray) -> dict[str, np.ndarray]:
    sizes = np.diff(bounds)
    counts = np.bincount(
        segment_ids(bounds) << 8 | data, minlength=256 * len(sizes)
    ).reshape(-1, 256)
    divisors = np.maximum(sizes, 1)
    frequencies = counts / divisors[:, None]
    class_masks = {
        "letters": _LETTER,
        "capitals": _CAPITAL,
        "digits": _DIGIT,
        "pauses": _PAUSE,
        "symbols": _SYMBOL,
    }
    return {
        "bytes": sizes,
        "entropy": -(frequencies * np.log2(np.where(counts > 0, frequencies, 1))).sum(
            axis=1
        ),
        **{
            name: counts[:, mask].sum(axis=1) / divisors
            for name, mask in class_masks.items()
        },
    }


def _word_statistics(data: np.ndarray, words: Words) -> dict[str, np.ndarray]:
    lengths = words.ends - words.starts
    codes = _factorize(words.values)
    text_ids = segment_ids(words.bounds)
    n_texts = len(words.bounds) - 1
    bigram_ends = np.flatnonzero(text_ids[1:] == text_ids[:-1]) + 1
    repeats_previous = np.zeros(len(codes), bool)
    repeats_previous[bigram_ends] = codes[bigram_ends] == codes[bigram_ends - 1]
    duplicate_word_ratio, top_word_ratio = _repetition_ratios(codes, text_ids, n_texts)
    bigram_codes = _factorize(codes[bigram_ends - 1] << 32 | codes[bigram_ends])
    duplicate_bigram_ratio, top_bigram_ratio = _repetition_ratios(
        bigram_codes, text_ids[bigram_ends], n_texts
    )
    return {
        "words": np.diff(words.bounds),
        "word_length": _mean_per_text(lengths, words.bounds),
        "short_words": _mean_per_text(lengths <= 3, words.bounds),
        "long_words": _mean_per_text(lengths >= 20, words.bounds),
        "words_opening_with_a_letter": _mean_per_text(
            _LETTER[data[words.starts]], words.bounds
        ),
        "words_closing_with_a_symbol": _mean_per_text(
            _SYMBOL[data[words.ends - 1]], words.bounds
        ),
        "stutters": _mean_per_text(repeats_previous, words.bounds),
        "repeated_words": duplicate_word_ratio,
        "commonest_word": top_word_ratio,
        "repeated_pairs": duplicate_bigram_ratio,
        "commonest_pair": top_bigram_ratio,
    }


def _line_statistics(data: np.ndarray, lines: Words) -> dict[str, np.ndarray]:
    lengths = lines.ends - lines.starts
    duplicate_line_ratio, _ = _repetition_ratios(
        _factorize(lines.values), segment_ids(lines.bounds), len(lines.bounds) - 1
    )
    return {
        "line_length": _mean_per_text(lengths, lines.bounds),
        "short_lines": _mean_per_text(lengths < 30, lines.bounds),
        "finished_lines": _mean_per_text(
            _SENTENCE_END[data[lines.ends - 1]], lines.bounds
        ),
        "repeated_lines": duplicate_line_ratio,
    }


def compute_statistics(data: np.ndarray, bounds: np.ndarray) -> dict[str, np.ndarray]:
    """Return a mapping from statistic name to per-text values. All statistics are 0 for an empty text."""
    words = split_words(data, bounds)
    lines = split_words(data, bounds, _IN_LINE)
    return (
        _byte_statistics(data, bounds)
        | _word_statistics(data, words)
        | _line_statistics(data, lines)
    )


def statistics_matrix(texts: pa.Array) -> np.ndarray:
    """Return a matrix with one row per text and one column per statistic."""
    chunks = [
        np.column_stack(list(compute_statistics(data, bounds).values()))
        for _, data, bounds in text_slices(texts)
    ]
    return np.concatenate(chunks).astype(np.float32)


def text_statistics(text: Column | str) -> Column:
    """Return each text's row of ``statistics_matrix`` as an array column."""

    def compute_feature_arrays(texts: pa.Array) -> pa.Array:
        matrix = statistics_matrix(texts)
        return list_array(matrix.ravel(), np.arange(len(matrix) + 1) * matrix.shape[1])

    return F.arrow_udf(compute_feature_arrays, "array<float>")(utf8(text))
