"""Deduplicate exact substrings across documents using a depth-limited radix sort of all suffixes.

Suffixes are sorted only by their first ``depth`` bytes, called a *window*. Suffixes that are still equal at that depth
are exact duplicate windows, so hash collisions cannot cause false matches.

Sorting in parallel requires equal windows to be in the same partition. The first radix digit of a window is therefore
its *anchor* (a minimizer): the minimum hash over its substrings of ``anchor_bytes`` bytes. Adjacent windows usually
share an anchor and are shuffled as one *run*. Anchors are counted first, because a run with a unique anchor needs no
sorting and can skip the shuffle. The remaining runs are buffered and packed into one row per target partition. Skewed
anchors with too many runs for one task are salted, and a final aggregation compares the earliest windows from each
salt bucket.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedwarden.llm.batches import (
    binary_array,
    sizes_to_bounds,
    interval_mask,
    list_array,
    segment_ids,
    concat_ranges,
    run_bounds,
    scramble,
    slices_by_size,
    struct_array,
    text_bytes,
    text_slices,
    true_runs,
)
from feedwarden.llm.frames import settle, utf8
from feedwarden.operators.joins import skew_safe_join, union_all

_DIGIT_BYTES = 4
_HASH_BATCH_SIZE = 1 << 15
_SORT_BATCH_SIZE = 1 << 16
# Approximate limits on what a task buffers, on either side of a shuffle.
_ANCHORS_PER_TASK = 1 << 20
_RUNS_PER_TASK = 1 << 18
# Anchors with fewer runs than this are not salted just to balance partitions.
_MIN_RUNS_TO_SALT = 1 << 12
# The Bloom filter of shared anchors is capped at 64 MB. A fuller filter shuffles more unique runs but misses no matches.
_ANCHORS_PER_WORD, _MOST_WORDS = 4, 1 << 23
_HASH_MULTIPLIER = np.uint64(0xD6E8FEB86659FD93)

_RUN_HEADER_DTYPE = np.dtype(
    [
        ("key", "<u4"),
        ("salted", "?"),
        ("doc_id", "<i8"),
        ("variant", "<i4"),
        ("start", "<i4"),
        ("size", "<i4"),
    ]
)
_PACKED_ANCHORS_SCHEMA = "task int, keys binary, counts binary"
_PACKED_RUNS_SCHEMA = "task int, heads binary, bytes binary"
_ANCHOR_STATS_SCHEMA = "task int, runs long, travelling long, bitmap binary, crowded array<struct<key: long, groups: long>>"
_MATCH_RESULT_SCHEMA = "doc_id long, variant int, start int, end int, undecided binary"
_SPAN_REMOVAL_SCHEMA = (
    "struct<kept: binary, spans: array<struct<start: long, end: long>>>"
)


@dataclass(frozen=True)
class SuffixSortConfig:
    """Suffix sort settings. Only ``depth`` affects the result; the rest tune performance."""

    depth: int = 50
    anchor_bytes: int = 20
    """Anchor length, from 8 to ``depth``. Longer anchors reduce skew; shorter ones reduce shuffle size."""
    waves: int = 4
    """Sort passes if every run is shuffled. Each pass rereads the texts; only one pass's shuffle is on disk at a time."""
    group_runs: int = 1 << 15
    """Approximate maximum number of runs sorted as one group."""

    def __post_init__(self) -> None:
        if not 8 <= self.anchor_bytes <= self.depth:
            raise ValueError("anchor_bytes must be from 8 to depth")


def _sliding_integer_view(data: np.ndarray, kind: str) -> np.ndarray:
    """Return a view whose element ``i`` is the integer starting at byte ``i``."""
    return np.ndarray(len(data) - np.dtype(kind).itemsize + 1, kind, data, strides=1)


def _offsets(length: int, step: int) -> list[int]:
    """Return the start offsets of ``step``-byte chunks covering ``length`` bytes. The last two may overlap."""
    return [*range(0, length - step, step), length - step]


def _window_anchors(data: np.ndarray, sort: SuffixSortConfig) -> np.ndarray:
    """Return the minimum hash of each complete window in ``data``."""
    word_hashes = _sliding_integer_view(data, "<u8").copy()
    word_hashes *= _HASH_MULTIPLIER
    word_hashes ^= word_hashes >> 32
    hashes = word_hashes[: len(data) - sort.anchor_bytes + 1] * _HASH_MULTIPLIER
    for offset in _offsets(sort.anchor_bytes, 8)[1:]:
        hashes += word_hashes[offset : offset + len(hashes)]
        hashes *= _HASH_MULTIPLIER
    width = sort.depth - sort.anchor_bytes + 1
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        hashes = np.minimum(hashes[:-step], hashes[step:])
        covered += step
    return hashes


def _find_anchor_runs(
    data: np.ndarray, bounds: np.ndarray, sort: SuffixSortConfig
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each run's anchor, start offset and window count. Every window in a text belongs to exactly one run."""
    n_windows = len(data) - sort.depth + 1
    if n_windows <= 0:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64)
    anchor_starts, anchors = [], []
    for offset in range(0, n_windows, _HASH_BATCH_SIZE):
        batch_anchors = _window_anchors(
            data[offset : offset + _HASH_BATCH_SIZE + sort.depth - 1], sort
        )
        local_starts = run_bounds(batch_anchors)[:-1]
        anchor_starts.append(local_starts + offset)
        anchors.append(batch_anchors[local_starts])
    anchor_starts = np.concatenate(anchor_starts)
    anchors = scramble(np.concatenate(anchors))

    window_ends = np.maximum(bounds[1:] - sort.depth + 1, bounds[:-1])
    # Periodic text has the same anchor throughout, so split long runs every ``depth`` windows.
    n_splits = (np.diff(anchor_starts, append=n_windows) - 1) // sort.depth
    periodic_splits = np.repeat(anchor_starts, n_splits) + sort.depth * concat_ranges(
        np.ones_like(n_splits), n_splits
    )
    split_points = np.sort(
        np.concatenate([anchor_starts, periodic_splits, bounds, window_ends]),
        kind="stable",
    )
    starts = split_points[:-1]
    window_counts = np.diff(split_points)
    starts = starts[window_counts > 0]
    window_counts = window_counts[window_counts > 0]
    in_bounds = starts < window_ends[segment_ids(np.searchsorted(starts, bounds))]
    starts = starts[in_bounds]
    window_counts = window_counts[in_bounds]
    return (
        anchors[np.searchsorted(anchor_starts, starts, "right") - 1],
        starts,
        window_counts,
    )


def _anchor_partition_ids(anchors: np.ndarray, tasks: int) -> np.ndarray:
    """Range-partition anchors by their high 32 bits. The low 32 bits are the *key* within a partition."""
    return ((anchors >> 32) * np.uint64(tasks) >> 32).astype(np.int32)


def _tasks_for(texts: DataFrame, items: float, items_per_task: int) -> int:
    return max(
        math.ceil(items / items_per_task),
        int(texts.sparkSession.conf.get("spark.sql.shuffle.partitions")),
    )


def _coalesce_batches(
    batches: Iterable[pa.RecordBatch], target_rows: float = math.inf
) -> Iterator[pa.RecordBatch]:
    """Concatenate batches until they reach ``target_rows`` (by default, all rows). Never yields an empty batch."""
    pending, n_rows = [], 0
    for batch in batches:
        pending.append(batch)
        n_rows += len(batch)
        if n_rows >= target_rows:
            combined = pa.concat_batches(pending)
            pending = []
            n_rows = 0
            yield combined
    if n_rows:
        combined, pending = pa.concat_batches(pending), []
        yield combined


def _pack_binary(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Pack the ``values`` between each pair of adjacent bounds into one binary value that is opaque to Spark."""
    return binary_array(values.view(np.uint8), bounds * values.itemsize)


def _unpack_binary(packed: pa.Array, kind: np.dtype | str) -> np.ndarray:
    return text_bytes(packed)[0].view(kind)


def _bloom_filter_bits(
    keys: np.ndarray, words: np.ndarray | int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each key's word index and two-bit mask in a Bloom filter of ``words`` 64-bit words."""
    hashes = keys * _HASH_MULTIPLIER
    one = np.uint64(1)
    return keys.astype(np.int64) * words >> 32, one << (hashes >> 58) | one << (
        hashes >> 52 & 63
    )


@dataclass(frozen=True)
class _AnchorStats:
    """Lookups for anchors shared by multiple runs and for skewed anchors. Both allow false positives, never negatives."""

    bitmaps: np.ndarray
    """The per-partition Bloom filters, concatenated."""
    bounds: np.ndarray
    crowded_keys: np.ndarray
    crowded_groups: np.ndarray

    def is_shared(self, anchors: np.ndarray) -> np.ndarray:
        partition_ids = _anchor_partition_ids(anchors, len(self.bounds) - 1)
        word_indices, masks = _bloom_filter_bits(
            anchors.astype(np.uint32), np.diff(self.bounds)[partition_ids]
        )
        return self.bitmaps[self.bounds[partition_ids] + word_indices] & masks == masks

    def groups(self, anchors: np.ndarray) -> np.ndarray:
        """Return the number of salt buckets for each anchor."""
        keys = anchors.astype(np.uint32)
        indices = np.searchsorted(self.crowded_keys, keys)
        return np.where(
            self.crowded_keys[indices] == keys, self.crowded_groups[indices], 1
        ).astype(np.uint64)


def _partition_anchors(
    batches: Iterable[pa.RecordBatch], sort: SuffixSortConfig, tasks: int
) -> Iterator[pa.RecordBatch]:
    """Pack anchor counts by target partition. Map-side aggregation keeps skewed anchors from overloading a task."""
    anchor_batches = (
        pa.record_batch({"anchor": _find_anchor_runs(data, bounds, sort)[0]})
        for batch in batches
        for _, data, bounds in text_slices(batch["bytes"])
    )
    for buffered in _coalesce_batches(anchor_batches, _ANCHORS_PER_TASK):
        anchors, counts = np.unique(buffered["anchor"].to_numpy(), return_counts=True)
        partition_ids = _anchor_partition_ids(anchors, tasks)
        partition_bounds = run_bounds(partition_ids)
        keys, counts = (
            _pack_binary(values.astype("<u4"), partition_bounds)
            for values in (anchors, counts)
        )
        yield pa.record_batch(
            {
                "task": partition_ids[partition_bounds[:-1]],
                "keys": keys,
                "counts": counts,
            }
        )


def _count_anchors(
    batches: Iterable[pa.RecordBatch], most_words: int, group_runs: int
) -> Iterator[pa.RecordBatch]:
    """Compute one partition's anchor statistics: run counts, Bloom filter and skewed keys."""
    for packed in _coalesce_batches(batches):
        keys, counts = (
            _unpack_binary(packed[name], "<u4") for name in ("keys", "counts")
        )
        entries = np.sort(keys.astype(np.uint64) << 32 | counts)
        key_starts = run_bounds(entries >> 32)[:-1]
        keys = (entries[key_starts] >> 32).astype(np.uint32)
        run_counts = np.add.reduceat((entries & 0xFFFFFFFF).view(np.int64), key_starts)

        is_shared = run_counts > 1
        is_skewed = run_counts > group_runs
        bitmap = np.zeros(
            max(min(is_shared.sum() // _ANCHORS_PER_WORD, most_words), 1), "<u8"
        )
        word_indices, masks = _bloom_filter_bits(keys, len(bitmap))
        np.bitwise_or.at(bitmap, word_indices[is_shared], masks[is_shared])
        skewed_keys = struct_array(
            key=keys[is_skewed].astype(np.int64),
            groups=(run_counts[is_skewed] - 1) // group_runs + 1,
        )
        yield pa.record_batch(
            {
                "task": packed["task"][:1],
                "runs": [run_counts.sum()],
                "travelling": [run_counts[bitmap[word_indices] & masks == masks].sum()],
                "bitmap": [bitmap.tobytes()],
                "crowded": list_array(skewed_keys, np.array([0, len(skewed_keys)])),
            }
        )


def _collect_anchor_stats(
    texts: DataFrame, sort: SuffixSortConfig
) -> tuple[_AnchorStats, int, int]:
    """Return the global anchor statistics, the total number of runs and the number of runs to shuffle."""
    n_windows = F.octet_length("bytes") - sort.depth + 1
    runs_per_text = F.when(
        n_windows > 0, 1 + n_windows / ((sort.depth - sort.anchor_bytes + 2) / 2)
    )
    estimated_runs = texts.agg(F.sum(runs_per_text)).first()[0] or 0
    tasks = _tasks_for(texts, estimated_runs, _ANCHORS_PER_TASK)
    skew_threshold = max(int(estimated_runs) // (sort.waves * tasks), _MIN_RUNS_TO_SALT)

    packed = texts.select("bytes").mapInArrow(
        partial(_partition_anchors, sort=sort, tasks=tasks), _PACKED_ANCHORS_SCHEMA
    )
    count_anchors = partial(
        _count_anchors,
        most_words=_MOST_WORDS // tasks,
        group_runs=min(skew_threshold, sort.group_runs),
    )
    counts = (
        packed.repartitionById(tasks, "task")
        .mapInArrow(count_anchors, _ANCHOR_STATS_SCHEMA)
        .toArrow()
        .sort_by("task")
    )
    bitmaps, bounds = text_bytes(counts["bitmap"].combine_chunks())
    # Empty partitions return no row but still need an entry in the bounds.
    bounds = bounds[np.searchsorted(counts["task"].to_numpy(), np.arange(tasks + 1))]
    keys, bucket_counts = (
        counts["crowded"].combine_chunks().flatten().sort(by="key").flatten()
    )
    # Append a sentinel larger than any key so that binary searches stay in bounds.
    anchor_stats = _AnchorStats(
        bitmaps.view("<u8"),
        bounds // 8,
        np.append(keys, 1 << 32),
        np.append(bucket_counts, 1),
    )
    return (
        anchor_stats,
        sum(counts["runs"].to_pylist()),
        sum(counts["travelling"].to_pylist()),
    )


def _select_wave_runs(
    batches: Iterable[pa.RecordBatch],
    sort: SuffixSortConfig,
    census: _AnchorStats,
    wave: int,
    waves: int,
    tasks: int,
) -> Iterator[pa.RecordBatch]:
    """Yield the runs to shuffle in one wave with their target partitions, salting skewed anchors."""
    for batch in batches:
        for rows, data, bounds in text_slices(batch["bytes"]):
            anchors, starts, window_counts = _find_anchor_runs(data, bounds, sort)
            is_shared = census.is_shared(anchors)
            anchors = anchors[is_shared]
            starts = starts[is_shared]
            sizes = window_counts[is_shared] + sort.depth - 1
            text_ids = segment_ids(np.searchsorted(starts, bounds))
            doc_ids, variants = (
                batch[name][rows].to_numpy()[text_ids] for name in ("doc_id", "variant")
            )
            offsets = starts - bounds[text_ids]
            bucket_counts = census.groups(anchors)

            salts = (
                scramble(scramble(doc_ids.view(np.uint64)) + offsets.view(np.uint64))
                % bucket_counts
            )
            partition_ids = (
                _anchor_partition_ids(anchors, waves * tasks) + salts.astype(np.int32)
            ) % (waves * tasks)
            selected = np.flatnonzero(partition_ids % waves == wave)
            fields = anchors, bucket_counts > 1, doc_ids, variants, offsets, sizes
            headers = np.rec.fromarrays(
                [field[selected] for field in fields], _RUN_HEADER_DTYPE
            )
            yield pa.record_batch(
                {
                    "task": partition_ids[selected] // waves,
                    "head": _pack_binary(
                        np.asarray(headers), np.arange(len(selected) + 1)
                    ),
                    "bytes": binary_array(
                        data[concat_ranges(starts[selected], sizes[selected])],
                        sizes_to_bounds(sizes[selected]),
                    ),
                }
            )


def _partition_runs(
    batches: Iterable[pa.RecordBatch],
    sort: SuffixSortConfig,
    census: Broadcast,
    wave: int,
    waves: int,
    tasks: int,
) -> Iterator[pa.RecordBatch]:
    """Pack one wave's runs by target partition."""
    for buffered in _coalesce_batches(
        _select_wave_runs(batches, sort, census.value, wave, waves, tasks),
        _RUNS_PER_TASK,
    ):
        runs = buffered.sort_by("task")
        partition_bounds = run_bounds(runs["task"].to_numpy())
        headers, payloads = (
            binary_array(data, bounds[partition_bounds])
            for data, bounds in map(text_bytes, runs.columns[1:])
        )
        yield pa.record_batch(
            {
                "task": runs["task"].take(partition_bounds[:-1]),
                "heads": headers,
                "bytes": payloads,
            }
        )


def find_equal_windows(
    data: np.ndarray, suffixes: np.ndarray, groups: np.ndarray, depth: int
) -> tuple[np.ndarray, np.ndarray]:
    """Radix sort ``suffixes`` (offsets into ``data``) by their first ``depth`` bytes, within ascending ``groups``.

    Each pass splits the groups by the next digit, most significant first, and drops singleton groups. Returns the
    remaining suffixes in sorted order and the bounds of each group of equal windows.
    """
    digits = _sliding_integer_view(data, f">u{_DIGIT_BYTES}")
    for offset in _offsets(depth, _DIGIT_BYTES):
        keys = groups << 8 * _DIGIT_BYTES | digits[offset:][suffixes]
        order = np.argsort(keys, kind="stable")
        keys = keys[order]
        is_boundary = np.ones(len(keys) + 1, bool)
        is_boundary[1:-1] = keys[1:] != keys[:-1]
        is_shared = ~(is_boundary[:-1] & is_boundary[1:])
        suffixes = suffixes[order[is_shared]]
        groups = np.cumsum(is_boundary[:-1][is_shared])
    return suffixes, run_bounds(groups)


def _find_duplicate_windows(
    runs: pa.RecordBatch, depth: int
) -> Iterator[pa.RecordBatch]:
    """Yield spans duplicated from an earlier document, then salted windows that need comparing across buckets."""
    data, bounds = text_bytes(runs["bytes"])
    window_counts = np.diff(bounds) - depth + 1
    byte_to_run = segment_ids(bounds)
    suffixes = concat_ranges(bounds[:-1], window_counts)
    groups = np.repeat(segment_ids(run_bounds(runs["key"].to_numpy())), window_counts)
    matches, group_bounds = find_equal_windows(data, suffixes, groups, depth)
    doc_ids = runs["doc_id"].to_numpy()[byte_to_run[matches]]
    is_duplicate = np.zeros(len(data), bool)
    is_duplicate[matches] = doc_ids > np.repeat(
        np.minimum.reduceat(doc_ids, group_bounds[:-1]), np.diff(group_bounds)
    )

    def build_result_batch(
        positions: np.ndarray, sizes: np.ndarray, undecided: pa.Array
    ) -> pa.RecordBatch:
        run_ids = byte_to_run[positions]
        starts = runs["start"].to_numpy()[run_ids] + positions - bounds[run_ids]
        spans = {
            "start": starts.astype(np.int32),
            "end": (starts + sizes).astype(np.int32),
            "undecided": undecided,
        }
        return pa.record_batch(
            {name: runs[name].take(run_ids) for name in ("doc_id", "variant")} | spans
        )

    positions, ends = true_runs(is_duplicate, bounds)
    yield build_result_batch(
        positions, ends - positions + depth - 1, pa.nulls(len(positions), pa.binary())
    )

    salted = suffixes[
        np.repeat(runs["salted"].to_numpy(zero_copy_only=False), window_counts)
    ]
    candidates = salted[~is_duplicate[salted]]
    for offset in range(0, len(candidates), _SORT_BATCH_SIZE):
        positions = candidates[offset : offset + _SORT_BATCH_SIZE]
        sizes = np.full(len(positions), depth)
        yield build_result_batch(
            positions,
            sizes,
            binary_array(data[concat_ranges(positions, sizes)], sizes_to_bounds(sizes)),
        )


def _duplicate_run_mask(runs: pa.RecordBatch) -> np.ndarray:
    """Return a mask of the runs that are byte-identical to a run in an earlier document."""
    codes = runs["bytes"].dictionary_encode().indices.to_numpy()
    doc_ids = runs["doc_id"].to_numpy()
    min_doc_ids = np.full(len(runs), np.iinfo(np.int64).max)
    np.minimum.at(min_doc_ids, codes, doc_ids)
    return doc_ids > min_doc_ids[codes]


def _find_partition_duplicates(
    batches: Iterable[pa.RecordBatch], depth: int
) -> Iterator[pa.RecordBatch]:
    """Find duplicate spans in one partition.

    Identical runs are deduplicated before sorting, and unsalted anchors that occur in only one document are skipped.
    """
    for packed in _coalesce_batches(batches):
        headers = _unpack_binary(packed["heads"], _RUN_HEADER_DTYPE)
        payloads = binary_array(
            _unpack_binary(packed["bytes"], "u1"), sizes_to_bounds(headers["size"])
        )
        runs = pa.record_batch(
            {name: headers[name].copy() for name in _RUN_HEADER_DTYPE.names}
            | {"bytes": payloads}
        )

        is_duplicate = _duplicate_run_mask(runs)
        duplicates = runs.select(["doc_id", "variant", "start"]).filter(is_duplicate)
        ends = pa.array(headers["start"][is_duplicate] + headers["size"][is_duplicate])
        yield duplicates.append_column("end", ends).append_column(
            "undecided", pa.nulls(len(duplicates), pa.binary())
        )

        remaining = np.flatnonzero(~is_duplicate)
        runs = runs.take(remaining[np.argsort(headers["key"][remaining])])
        bounds = run_bounds(runs["key"].to_numpy())
        key_starts = bounds[:-1]
        doc_ids = runs["doc_id"].to_numpy()
        needs_sort = np.minimum.reduceat(doc_ids, key_starts) < np.maximum.reduceat(
            doc_ids, key_starts
        )
        needs_sort |= np.logical_or.reduceat(
            runs["salted"].to_numpy(zero_copy_only=False), key_starts
        )
        key_starts = key_starts[needs_sort]
        sizes = np.diff(bounds)[needs_sort]
        for chunk in slices_by_size(sizes * depth, _SORT_BATCH_SIZE):
            yield from _find_duplicate_windows(
                runs.take(concat_ranges(key_starts[chunk], sizes[chunk])), depth
            )


def _find_repeated_spans(texts: DataFrame, sort: SuffixSortConfig) -> DataFrame:
    """Return possibly overlapping byte spans covering every window that also occurs in a document with a smaller id."""
    anchor_stats, total_runs, shuffled_runs = _collect_anchor_stats(texts, sort)
    waves = math.ceil(sort.waves * shuffled_runs / total_runs) if shuffled_runs else 1
    tasks = _tasks_for(texts, shuffled_runs / waves, _RUNS_PER_TASK)
    broadcast_stats = texts.sparkSession.sparkContext.broadcast(anchor_stats)

    def process_wave(wave: int) -> DataFrame:
        pack_runs = partial(
            _partition_runs,
            sort=sort,
            census=broadcast_stats,
            wave=wave,
            waves=waves,
            tasks=tasks,
        )
        packed = texts.mapInArrow(pack_runs, _PACKED_RUNS_SCHEMA).repartitionById(
            tasks, "task"
        )
        return settle(
            packed.mapInArrow(
                partial(_find_partition_duplicates, depth=sort.depth),
                _MATCH_RESULT_SCHEMA,
            ),
            "repeats",
        )

    results = union_all(map(process_wave, range(waves)))
    candidates = results.filter(F.col("undecided").isNotNull())
    min_doc_ids = candidates.groupBy("undecided").agg(F.min("doc_id").alias("earliest"))
    duplicates = skew_safe_join(
        candidates,
        min_doc_ids,
        ["undecided"],
        "left_semi",
        where=F.col("doc_id") > F.col("earliest"),
    )
    return (
        results.filter(F.col("undecided").isNull())
        .unionByName(duplicates)
        .drop("undecided")
    )


def _remove_spans(texts: pa.Array, packed_spans: pa.Array) -> pa.Array:
    """Remove the spans from each text, returning the remaining bytes and the merged spans."""
    chunks = []
    for rows, data, bounds in text_slices(texts):
        packed = packed_spans[rows].flatten().to_numpy()
        text_offsets = np.repeat(
            bounds[:-1], packed_spans[rows].value_lengths().fill_null(0).to_numpy()
        )
        is_removed = interval_mask(
            text_offsets + (packed >> 32),
            text_offsets + (packed & 0xFFFFFFFF),
            len(data),
        )
        starts, ends = true_runs(is_removed, bounds)
        span_bounds = np.searchsorted(starts, bounds)
        deduplicated = binary_array(
            data[~is_removed], bounds - sizes_to_bounds(ends - starts)[span_bounds]
        )
        text_offsets = bounds[segment_ids(span_bounds)]
        spans = list_array(
            struct_array(start=starts - text_offsets, end=ends - text_offsets),
            span_bounds,
        )
        chunks.append(struct_array(kept=deduplicated, spans=spans))
    return pa.concat_arrays(chunks)


def remove_repeated_substrings(
    documents: DataFrame, sort: SuffixSortConfig = SuffixSortConfig()
) -> DataFrame:
    """Remove from each ``text`` every window of ``sort.depth`` UTF-8 bytes that also occurs under a smaller ``doc_id``.

    Returns one row per input row: ``doc_id``, ``n_bytes``, ``spans`` (the merged removed ranges, as end-exclusive byte
    offsets) and ``kept`` (the remaining bytes; binary, because a span can split a multibyte character). Windows are
    compared on the original input and never cross document boundaries.

    Null texts are treated as empty, and texts shorter than a window are unchanged. Duplicates within a text or between
    rows with the same id are retained. Rows with a null id are unchanged and excluded from matching. Other columns are
    ignored. Task memory scales only with the longest text.
    """
    texts = documents.select(
        F.col("doc_id").cast("long"),
        F.hash("text").alias("variant"),
        utf8("text").alias("bytes"),
    )
    spans = _find_repeated_spans(texts.dropna(subset="doc_id"), sort)
    packed = F.shiftleft(F.col("start").cast("long"), 32) + F.col("end")
    spans_by_text = spans.groupBy("doc_id", "variant").agg(
        F.collect_set(packed).alias("packed")
    )
    # Use a shuffle hash join to stream the texts instead of sorting them.
    joined = texts.join(
        spans_by_text.hint("shuffle_hash"), ["doc_id", "variant"], "left"
    )
    result = F.arrow_udf(_remove_spans, _SPAN_REMOVAL_SCHEMA)("bytes", "packed")
    return joined.select(
        "doc_id",
        F.octet_length("bytes").cast("long").alias("n_bytes"),
        result.alias("cut"),
    ).select("doc_id", "n_bytes", "cut.spans", "cut.kept")
