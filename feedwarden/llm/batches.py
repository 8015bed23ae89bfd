"""Shared helpers for vectorized text processing on Arrow batches."""

from collections.abc import Iterable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa

# Bytes of text a task processes at a time, chosen so its working arrays fit in the CPU cache.
SLICE_BYTES = 1 << 20

NOT_WHITE_SPACE = np.arange(256) > ord(" ")


class Words(NamedTuple):
    """Word tokens for a batch of texts, in input order."""

    values: pa.Array
    """Bytes of each word, with A-Z lowercased."""
    starts: np.ndarray
    """Start offset of each word in the concatenated text buffer."""
    ends: np.ndarray
    bounds: np.ndarray
    """Text ``i`` contains the words from ``bounds[i]`` to ``bounds[i + 1]`` (exclusive)."""


def sizes_to_bounds(sizes: np.ndarray) -> np.ndarray:
    """Convert segment sizes to cumulative start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def segment_ids(bounds: np.ndarray) -> np.ndarray:
    """Return the segment index of every position before the last bound."""
    return np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate ``arange(start, start + size)`` for each start and size pair."""
    bounds = sizes_to_bounds(sizes)
    return np.repeat(starts - bounds[:-1], sizes) + np.arange(bounds[-1])


def run_bounds(values: np.ndarray) -> np.ndarray:
    """Return the bounds of the maximal runs of equal values."""
    is_boundary = np.ones(len(values) + 1, bool)
    is_boundary[1:-1] = values[1:] != values[:-1]
    return np.flatnonzero(is_boundary)


def true_runs(mask: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and end offsets of the maximal runs of true values in ``mask``, split at ``bounds``."""
    continues_run = np.zeros(len(mask) + 1, bool)
    continues_run[1:-1] = mask[1:] & mask[:-1]
    continues_run[bounds] = False
    return (
        np.flatnonzero(mask & ~continues_run[:-1]),
        np.flatnonzero(mask & ~continues_run[1:]) + 1,
    )


def interval_mask(starts: np.ndarray, ends: np.ndarray, size: int) -> np.ndarray:
    """Return a boolean mask of length ``size`` marking positions covered by any interval. Intervals may overlap."""
    deltas = np.bincount(starts, minlength=size + 1) - np.bincount(
        ends, minlength=size + 1
    )
    return np.cumsum(deltas[:size]) > 0


def slices_by_size(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Group consecutive items into slices whose total size, excluding the last item, is less than ``limit``."""
    return (
        slice(start, end)
        for start, end in pairwise(
            run_bounds(sizes_to_bounds(sizes)[:-1] // limit).tolist()
        )
    )


def scramble(values: np.ndarray) -> np.ndarray:
    """Apply a bijective bit mixer to unsigned 64-bit integers for an avalanche effect."""
    values = (values ^ (values >> 32)) * np.uint64(0x9E3779B97F4A7C15)
    return values ^ (values >> 29)


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated text bytes and each text's offsets into them. Null text is treated as empty."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets, values = texts.buffers()
    bounds = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(values or b"", np.uint8)[bounds[0] : bounds[-1]],
        bounds - bounds[0],
    )


def binary_array(data: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from a data buffer and offsets. Inverse of ``text_bytes``."""
    buffers = [
        None,
        pa.py_buffer(bounds.astype(np.int32)),
        pa.py_buffer(np.ascontiguousarray(data)),
    ]
    return pa.Array.from_buffers(pa.binary(), len(bounds) - 1, buffers)


def list_array(values: pa.Array | np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Build an Arrow list array from ``values``, using ``bounds`` as the list offsets."""
    return pa.ListArray.from_arrays(bounds.astype(np.int32), values)


def struct_array(**fields: pa.Array | np.ndarray) -> pa.Array:
    """Combine equal-length columns into an Arrow struct array."""
    return pa.record_batch(fields).to_struct_array()


def split_words(
    data: np.ndarray, bounds: np.ndarray, word_bytes: np.ndarray = NOT_WHITE_SPACE
) -> Words:
    """Tokenize texts into maximal runs of the bytes allowed by ``word_bytes``, a 256-entry boolean lookup table."""
    raw = data.tobytes()
    word_mask = np.frombuffer(raw.translate(word_bytes.tobytes()), bool)
    starts, ends = true_runs(word_mask, bounds)
    word_data = np.frombuffer(raw.lower(), np.uint8)[word_mask]
    return Words(
        binary_array(word_data, sizes_to_bounds(ends - starts)),
        starts,
        ends,
        np.searchsorted(starts, bounds),
    )


def text_slices(
    texts: pa.Array, limit: int = SLICE_BYTES
) -> Iterator[tuple[slice, np.ndarray, np.ndarray]]:
    """Yield the row slice, bytes and bounds for chunks of about ``limit`` bytes, without splitting any text."""
    data, bounds = text_bytes(texts)
    for rows in slices_by_size(np.diff(bounds), limit):
        slice_bounds = bounds[rows.start : rows.stop + 1]
        yield rows, data[
            slice_bounds[0] : slice_bounds[-1]
        ], slice_bounds - slice_bounds[0]


def rebatch_by_key(
    batches: Iterable[pa.RecordBatch], key: str
) -> Iterator[pa.RecordBatch]:
    """Rebatch rows so that no key spans multiple batches. The input must be sorted by a non-null ``key``."""
    pending: list[pa.RecordBatch] = []
    for batch in filter(len, batches):
        keys = batch[key].to_numpy()
        last_group_start = run_bounds(keys)[-2]
        if last_group_start or (pending and pending[-1][key][0].as_py() != keys[0]):
            yield pa.concat_batches([*pending, batch[:last_group_start]])
            pending = []
        pending.append(batch[last_group_start:])
    if pending:
        yield pa.concat_batches(pending)
