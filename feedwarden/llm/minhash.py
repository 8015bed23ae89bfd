"""Task-local operations on word shingles: MinHash signatures, Bayesian candidate pruning and exact Jaccard similarity.

The pruning is BayesLSH-Lite, from Satuluri and Parthasarathy, "Bayesian Locality Sensitive Hashing for Fast
Similarity Search" (2012).
"""

import math
from dataclasses import dataclass
from itertools import accumulate

import numpy as np
import xxhash

from feedwarden.llm.batches import (
    binary_array,
    sizes_to_bounds,
    segment_ids,
    concat_ranges,
    run_bounds,
    scramble,
    split_words,
)

_SHINGLE_BATCH_SIZE = 4096


@dataclass(frozen=True)
class SimilarityConfig:
    """Jaccard threshold for linking two texts, and the LSH parameters used to find candidate pairs.

    With the defaults, the false negative rate is about 1 in 100,000 at the threshold and negligible at a similarity
    of 0.9. Pairs below the threshold are never linked.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    bands: int = 32
    band_hashes: int = 5
    tolerance: float = 1e-6
    """A pair is pruned once its posterior probability of reaching the threshold falls below this value."""
    hashes_per_step: int = 32

    @property
    def hashes(self) -> int:
        return self.bands * self.band_hashes

    def fewest_matches(self, n_compared: int) -> int:
        """Return the minimum number of matches in ``n_compared`` MinHash values for a pair to remain a candidate.

        After m matches out of n, a uniform prior on the similarity becomes Beta(m + 1, n - m + 1). Its mass above the
        threshold t equals the probability that Binomial(n + 1, t) is at most m.
        """
        trials, t = n_compared + 1, self.threshold
        posteriors = accumulate(
            math.comb(trials, m) * t**m * (1 - t) ** (trials - m)
            for m in range(n_compared)
        )
        return sum(posterior < self.tolerance for posterior in posteriors)

    def pruning_steps(self) -> list[tuple[slice, int]]:
        """Return the signature slice to compare and the minimum cumulative match count for each pruning step."""
        ends = [
            *range(self.hashes_per_step, self.hashes, self.hashes_per_step),
            self.hashes,
        ]
        return [
            (slice(start, end), self.fewest_matches(end))
            for start, end in zip([0, *ends], ends)
        ]


def _odd_multipliers(count: int) -> np.ndarray:
    return scramble(scramble(np.arange(1, count + 1, dtype=np.uint64))) | 1


def _shingles(
    words: np.ndarray, word_bounds: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return one row per shingle and each text's row bounds.

    ``words`` must be non-zero, because a non-empty text shorter than ``width`` becomes one zero-padded shingle.
    """
    sizes = np.diff(word_bounds)
    padded = np.zeros(len(words) + width * len(sizes), words.dtype)
    starts = word_bounds[:-1] + width * np.arange(len(sizes))
    padded[concat_ranges(starts, sizes)] = words
    counts = np.maximum(sizes - width + 1, sizes > 0)
    return np.lib.stride_tricks.sliding_window_view(padded, width)[
        concat_ranges(starts, counts)
    ], sizes_to_bounds(counts)


def compute_signatures(
    data: np.ndarray, bounds: np.ndarray, how: SimilarityConfig
) -> tuple[np.ndarray, np.ndarray]:
    """Return a mask of the texts that contain words, and their MinHash signatures (the low 16 bits of each value)."""
    words = split_words(data, bounds)
    encoded = words.values.dictionary_encode()
    hashes = np.fromiter(
        map(
            xxhash.xxh3_64_intdigest, encoded.dictionary.to_numpy(zero_copy_only=False)
        ),
        np.uint64,
    )
    rows, shingle_bounds = _shingles(
        hashes[encoded.indices.to_numpy()], words.bounds, how.shingle_words
    )
    shingles = scramble(rows @ _odd_multipliers(how.shingle_words)).astype(np.uint32)
    has_words = np.diff(shingle_bounds) > 0
    starts = shingle_bounds[:-1][has_words]
    permutations = _odd_multipliers(how.hashes).astype(np.uint32)
    min_hashes = [
        np.minimum.reduceat(shingles * permutation, starts)
        for permutation in permutations
    ]
    return has_words, np.column_stack(min_hashes).astype("<u2")


def band_keys(signatures: np.ndarray, how: SimilarityConfig) -> np.ndarray:
    """Hash each band of each signature to an LSH bucket key. Identical bands get the same key."""
    return signatures.reshape(
        len(signatures), how.bands, how.band_hashes
    ) @ _odd_multipliers(how.band_hashes)


def prune_pairs(
    signatures: np.ndarray,
    left: np.ndarray,
    right: np.ndarray,
    steps: list[tuple[slice, int]],
) -> tuple[np.ndarray, np.ndarray]:
    """Return the candidate row pairs that pass every step of ``SimilarityConfig.pruning_steps``."""
    matches = np.zeros(len(left), np.int64)
    for hash_slice, min_matches in steps:
        matches += np.count_nonzero(
            signatures[left, hash_slice] == signatures[right, hash_slice], axis=1
        )
        is_candidate = matches >= min_matches
        left = left[is_candidate]
        right = right[is_candidate]
        matches = matches[is_candidate]
    return left, right


def _shingle_sets(
    data: np.ndarray, bounds: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct (shingle id, text index) pairs as two arrays, sorted by shingle id.

    Ids come from dictionary-encoding the words, so there are no hash collisions.
    """
    words = split_words(data, bounds)
    n_texts = len(bounds) - 1
    rows, shingle_bounds = _shingles(
        words.values.dictionary_encode().indices.to_numpy() + 1, words.bounds, width
    )
    codes = (
        binary_array(rows, np.arange(len(rows) + 1) * rows.strides[0])
        .dictionary_encode()
        .indices.to_numpy()
    )
    pair_keys = np.sort(codes.astype(np.int64) * n_texts + segment_ids(shingle_bounds))
    return np.divmod(pair_keys[run_bounds(pair_keys)[:-1]], n_texts)


def centroid_similarities(
    data: np.ndarray, bounds: np.ndarray, is_seed: np.ndarray, width: int
) -> np.ndarray:
    """Return each text's exact Jaccard similarity to the centroid. All texts must contain words.

    The centroid is the set of shingles that occur in a majority of the seed texts.
    """
    shingle_ids, text_ids = _shingle_sets(data, bounds, width)
    in_centroid = 2 * np.bincount(shingle_ids, is_seed[text_ids]) > is_seed.sum()
    intersection = np.bincount(text_ids, in_centroid[shingle_ids])
    return intersection / (np.bincount(text_ids) + in_centroid.sum() - intersection)


def exact_similarities(
    data: np.ndarray,
    bounds: np.ndarray,
    left: np.ndarray,
    right: np.ndarray,
    width: int,
) -> np.ndarray:
    """Return the exact Jaccard similarity of each pair. Intended for batches of a few hundred texts."""
    (shingle_ids, text_ids), n_texts = (
        _shingle_sets(data, bounds, width),
        len(bounds) - 1,
    )
    sizes = np.bincount(text_ids, minlength=n_texts)

    doc_freqs = np.diff(run_bounds(shingle_ids))
    text_ids = text_ids[np.repeat(doc_freqs > 1, doc_freqs)]
    shared_bounds = sizes_to_bounds(doc_freqs[doc_freqs > 1])
    intersection = np.zeros(len(left))
    for start in range(0, len(shared_bounds) - 1, _SHINGLE_BATCH_SIZE):
        batch_bounds = shared_bounds[start : start + _SHINGLE_BATCH_SIZE + 1]
        incidence = np.zeros((n_texts, len(batch_bounds) - 1), np.float32)
        incidence[
            text_ids[batch_bounds[0] : batch_bounds[-1]], segment_ids(batch_bounds)
        ] = 1
        intersection += (incidence @ incidence.T)[left, right]
    return intersection / (sizes[left] + sizes[right] - intersection)
