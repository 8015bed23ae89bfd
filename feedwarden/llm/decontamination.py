"""Detect and remove benchmark contamination in training documents.

The benchmark's word n-grams (windows) are hashed into a broadcast index. Each task looks up every n-gram in its
documents and verifies candidate matches word by word, so hash collisions cannot cause false positives. The documents
are never shuffled. A benchmark too large for one broadcast is split into shards that are scanned sequentially.
"""

import math
import string
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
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
    split_words,
    struct_array,
    text_bytes,
    text_slices,
    true_runs,
)
from feedwarden.llm.frames import limit_batches, settle, utf8

WINDOW_WORDS = 13
SHARD_BYTES = 4 << 20

# Words are runs of ASCII letters, digits and non-ASCII characters.
_WORD_BYTES = np.isin(
    np.arange(256), list((string.ascii_letters + string.digits).encode())
) | (np.arange(256) >= 128)
_FILTER_BITS = 22
_SCAN_BYTES = 4 << 20
_OVERLAP = "struct<n_words: long, n_hit: long, spans: array<struct<start: long, end: long>>, item_ids: array<string>>"


def _ngram_hashes(
    codes: np.ndarray, max_length: int
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each n-gram length up to ``max_length``, with the n-gram hash at every start position."""
    word_hashes = scramble(codes.astype(np.uint64))
    hashes = np.zeros(len(word_hashes) + 1, np.uint64)
    for length in range(1, min(max_length, len(word_hashes)) + 1):
        hashes = (hashes[:-1] + word_hashes[length - 1 :]) * np.uint64(
            0xD6E8FEB86659FD93
        )
        yield length, hashes


def _build_benchmark_index(items: pa.Table, window_words: int) -> dict:
    """Build an n-gram index of the benchmark items, using plain arrays that any executor can deserialize.

    ``codes`` encodes the items' words as 1-based indices into ``words``. ``by_length`` holds the distinct n-grams:
    their sorted ``hashes``, their ``starts`` in ``codes``, and the ``bounds`` of each one's posting list in ``items``.
    ``present`` is a prefilter on the leading hash bits that quickly rejects nearly all non-matching n-grams.
    """
    words = split_words(*text_bytes(items["bytes"].combine_chunks()), _WORD_BYTES)
    vocabulary = words.values.dictionary_encode()
    codes = vocabulary.indices.to_numpy() + 1
    word_to_item = segment_ids(words.bounds)
    word_counts = np.diff(words.bounds)
    prefilter = np.zeros(1 << _FILTER_BITS, bool)
    by_length = {}
    for length, hashes in _ngram_hashes(codes, window_words):
        item_mask = np.minimum(word_counts, window_words) == length
        starts = concat_ranges(
            words.bounds[:-1][item_mask], word_counts[item_mask] - length + 1
        )
        if not len(starts):
            continue
        ngrams = np.lib.stride_tricks.sliding_window_view(codes, length)[starts]
        encoded_ngrams = binary_array(
            ngrams, np.arange(len(starts) + 1) * ngrams.strides[0]
        ).dictionary_encode()
        ngram_ids = encoded_ngrams.indices.to_numpy()
        order = np.lexsort((ngram_ids, hashes[starts]))
        starts = starts[order]
        bounds = run_bounds(ngram_ids[order])
        first_starts = starts[bounds[:-1]]
        prefilter[hashes[first_starts] >> 64 - _FILTER_BITS] = True
        by_length[length] = {
            "hashes": hashes[first_starts],
            "starts": first_starts,
            "bounds": bounds,
            "items": word_to_item[starts],
        }
    ids = items["item_id"].combine_chunks()
    return {
        "words": vocabulary.dictionary,
        "codes": codes,
        "present": prefilter,
        "by_length": by_length,
        "item_ids": ids,
    }


def _find_window_matches(
    codes: np.ndarray, word_to_text: np.ndarray, index: dict
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield each n-gram length with the starting word positions of its matches and their benchmark n-gram ids."""
    for length, hashes in _ngram_hashes(codes, max(index["by_length"], default=0)):
        if length not in index["by_length"]:
            continue
        table = index["by_length"][length]
        starts = np.flatnonzero(
            index["present"][(hashes >> 64 - _FILTER_BITS).view(np.int64)]
        )
        starts = starts[word_to_text[starts] == word_to_text[starts + length - 1]]
        low, high = (
            np.searchsorted(table["hashes"], hashes[starts], side)
            for side in ("left", "right")
        )
        starts, ngram_ids = np.repeat(starts, high - low), concat_ranges(
            low, high - low
        )
        for offset in range(length):
            is_match = (
                codes[starts + offset]
                == index["codes"][table["starts"][ngram_ids] + offset]
            )
            starts, ngram_ids = starts[is_match], ngram_ids[is_match]
        yield length, starts, ngram_ids


def _scan_shard(
    data: np.ndarray, bounds: np.ndarray, prior_overlap: pa.StructArray, index: dict
) -> pa.Array:
    """Match the texts against one benchmark shard and merge the result with ``prior_overlap`` from earlier shards."""
    words = split_words(data, bounds, _WORD_BYTES)
    codes = pc.index_in(words.values, index["words"]).fill_null(-1).to_numpy() + 1
    word_to_text = segment_ids(words.bounds)

    spans = prior_overlap.field("spans")
    ids = prior_overlap.field("item_ids")
    text_offsets = np.repeat(bounds[:-1], spans.value_lengths().to_numpy())
    span_starts = [
        np.searchsorted(
            words.starts, text_offsets + spans.flatten().field("start").to_numpy()
        )
    ]
    span_ends = [
        np.searchsorted(
            words.starts, text_offsets + spans.flatten().field("end").to_numpy()
        )
    ]
    matches = [
        pa.table(
            {
                "text": segment_ids(sizes_to_bounds(ids.value_lengths().to_numpy())),
                "item_id": ids.flatten(),
            }
        )
    ]
    for length, starts, ngram_ids in _find_window_matches(codes, word_to_text, index):
        span_starts.append(starts)
        span_ends.append(starts + length)
        table = index["by_length"][length]
        text_indices, ngram_ids = np.divmod(
            np.unique(word_to_text[starts] << 32 | ngram_ids), 1 << 32
        )
        counts = table["bounds"][ngram_ids + 1] - table["bounds"][ngram_ids]
        items = table["items"][concat_ranges(table["bounds"][ngram_ids], counts)]
        matches.append(
            pa.table(
                {
                    "text": np.repeat(text_indices, counts),
                    "item_id": index["item_ids"].take(items),
                }
            )
        )

    span_starts, span_ends = true_runs(
        interval_mask(
            np.concatenate(span_starts), np.concatenate(span_ends), len(codes)
        ),
        words.bounds,
    )
    span_bounds = np.searchsorted(span_starts, words.bounds)
    text_offsets = bounds[word_to_text[span_starts]]
    spans = struct_array(
        start=words.starts[span_starts] - text_offsets,
        end=words.ends[span_ends - 1] - text_offsets,
    )
    distinct_matches = (
        pa.concat_tables(matches)
        .drop_null()
        .group_by(["text", "item_id"], use_threads=False)
        .aggregate([])
    )
    distinct_matches = distinct_matches.sort_by(
        [("text", "ascending"), ("item_id", "ascending")]
    )
    id_bounds = np.searchsorted(
        distinct_matches["text"].to_numpy(), np.arange(len(bounds))
    )
    return struct_array(
        n_words=np.diff(words.bounds),
        n_hit=np.diff(sizes_to_bounds(span_ends - span_starts)[span_bounds]),
        spans=list_array(spans, span_bounds),
        item_ids=list_array(distinct_matches["item_id"].combine_chunks(), id_bounds),
    )


def _shard_overlap_column(index: Broadcast, prior_overlap: Column) -> Column:
    def scan(texts: pa.Array, overlaps: pa.Array) -> pa.Array:
        chunks = text_slices(texts, _SCAN_BYTES)
        return pa.concat_arrays(
            [
                _scan_shard(data, bounds, overlaps[rows], index.value)
                for rows, data, bounds in chunks
            ]
        )

    # Marked non-deterministic only to prevent filter pushdown, which would evaluate the UDF twice.
    return F.arrow_udf(scan, _OVERLAP).asNondeterministic()(utf8("text"), prior_overlap)


def find_benchmark_overlap(
    documents: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    shard_bytes: int = SHARD_BYTES,
) -> DataFrame:
    """Add an ``overlap`` column describing n-gram matches between each ``text`` and any benchmark item's ``text``.

    Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased. An n-gram is
    ``window_words`` consecutive words of an item, or the whole item if shorter. Every word in a matching n-gram is
    a hit. ``overlap`` contains ``n_words``, ``n_hit``, ``spans`` (the maximal runs of hits, as UTF-8 byte offsets with
    exclusive ends) and ``item_ids`` (the matched items' ids, as sorted strings).

    All rows, including duplicates, and all columns are preserved, except that an existing ``overlap`` is replaced.
    Null text has no words, and items without words match nothing. ``item_ids`` is deduplicated; items with a null id
    still match but are not listed. Texts are never truncated. The benchmark's size is computed eagerly, and it is
    broadcast in shards of about ``shard_bytes`` of text.
    """
    limit_batches(documents.sparkSession)
    items_df = benchmark.select(
        F.col("item_id").cast("string"), utf8("text").alias("bytes")
    ).distinct()
    n_shards = max(
        math.ceil(
            (items_df.agg(F.sum(F.octet_length("bytes"))).first()[0] or 0) / shard_bytes
        ),
        1,
    )
    overlap = F.struct(F.lit(0), F.lit(0), F.array(), F.array()).cast(_OVERLAP)
    for shard in range(n_shards):
        shard_df = items_df.filter(
            F.pmod(F.xxhash64("item_id", "bytes"), n_shards) == shard
        )
        index = documents.sparkSession.sparkContext.broadcast(
            _build_benchmark_index(shard_df.toArrow(), window_words)
        )
        documents = documents.withColumn(
            "overlap", _shard_overlap_column(index, overlap)
        )
        if shard + 1 < n_shards:
            documents = settle(documents, "overlap")
            overlap = F.col("overlap")
            index.unpersist()
    return documents


def is_contaminated(one_in: int = 20) -> Column:
    """Check whether ``overlap`` covers at least one word and at least ``1 / one_in`` of all words."""
    return (F.col("overlap.n_hit") > 0) & (
        one_in * F.col("overlap.n_hit") >= F.col("overlap.n_words")
    )


def _nest_with_overlap(
    documents: DataFrame, benchmark: DataFrame, window_words: int
) -> DataFrame:
    """Compute ``overlap`` with the original columns nested in a ``row`` struct to avoid name collisions."""
    return find_benchmark_overlap(
        documents.select(F.struct("*").alias("row"), "text"), benchmark, window_words
    )


def remove_contaminated_documents(
    documents: DataFrame,
    benchmark: DataFrame,
    one_in: int = 20,
    window_words: int = WINDOW_WORDS,
) -> DataFrame:
    """Keep rows with no benchmark overlap or with less than ``1 / one_in`` of their words matched, unchanged."""
    return (
        _nest_with_overlap(documents, benchmark, window_words)
        .filter(~is_contaminated(one_in))
        .select("row.*")
    )


def _remove_spans(texts: pa.Array, spans: pa.Array) -> pa.Array:
    chunks = []
    for rows, data, bounds in text_slices(texts):
        counts, flat_spans = (
            spans[rows].value_lengths().to_numpy(),
            spans[rows].flatten(),
        )
        starts, ends = (
            np.repeat(bounds[:-1], counts) + flat_spans.field(name).to_numpy()
            for name in ("start", "end")
        )
        cumulative_removed = sizes_to_bounds(ends - starts)[sizes_to_bounds(counts)]
        chunks.append(
            binary_array(
                data[~interval_mask(starts, ends, len(data))],
                bounds - cumulative_removed,
            )
        )
    return pa.concat_arrays(chunks)


def remove_contaminated_spans(
    documents: DataFrame, benchmark: DataFrame, window_words: int = WINDOW_WORDS
) -> DataFrame:
    """Remove the spans found by ``find_benchmark_overlap`` from ``text``, keeping all rows. Null text stays null."""
    cleaned_text = F.arrow_udf(_remove_spans, "binary")(
        utf8("text"), "overlap.spans"
    ).cast("string")
    cleaned_row = F.col("row").withField(
        "text", F.when(F.col("text").isNotNull(), F.col("cut"))
    )
    overlap_df = _nest_with_overlap(documents, benchmark, window_words)
    return (
        overlap_df.withColumn("cut", cleaned_text)
        .select(cleaned_row.alias("row"))
        .select("row.*")
    )
