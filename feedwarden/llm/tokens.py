"""Tokenize documents and split the token ids into pieces that each fit in one training sequence."""

import json
import os
from collections.abc import Iterable, Iterator
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from feedwarden.llm.batches import (
    binary_array,
    sizes_to_bounds,
    list_array,
    segment_ids,
    concat_ranges,
    text_bytes,
    text_slices,
)
from feedwarden.llm.frames import limit_batches

CACHE_BYTES = 24 << 20
_SLICE_BYTES = 4 << 20
_CALL_BYTES = 4096
_PIECE_SCHEMA = "doc_id long, piece int, start long, length long, ids binary"


class Encoder:
    """Encodes text with a ``tokenizers`` definition, without adding special tokens or truncating.

    Standard byte-level BPE never merges a visible ASCII character with a following space. For such tokenizers, texts
    are split at those boundaries and each distinct word is encoded once, giving the same ids about four times as fast.
    The first words seen, which include the frequent ones, are cached across calls, up to ``cache_bytes``.
    """

    def __init__(self, definition: str, cache_bytes: int = CACHE_BYTES) -> None:
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._token_bytes = _token_bytes(json.loads(definition))
        self._remembered_bytes = cache_bytes
        self._remembered = pa.schema(
            {"word": pa.binary(), "ids": pa.list_(pa.uint32())}
        ).empty_table()

    def encode(
        self, data: np.ndarray, bounds: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and each text's bounds in that array."""
        if self._token_bytes is None:
            return self._encode_whole(data, bounds)
        is_boundary = _word_breaks(data)
        is_boundary[bounds] = True
        word_bounds = np.flatnonzero(is_boundary)
        words = binary_array(data, word_bounds).dictionary_encode()
        ids_per_word = self._ids_of(words.dictionary).take(words.indices)
        return (
            ids_per_word.values.to_numpy(),
            ids_per_word.offsets.to_numpy()[np.searchsorted(word_bounds, bounds)],
        )

    def _ids_of(self, words: pa.Array) -> pa.Array:
        """Return the token ids for each of ``words``, which must be distinct. Only cache misses are tokenized."""
        indices = pc.index_in(self._remembered["word"], words)
        hit_indices = indices.drop_null().to_numpy()
        cached_ids = self._remembered["ids"].filter(indices.is_valid())
        miss_indices = np.delete(np.arange(len(words)), hit_indices)
        new_words = words.take(miss_indices)
        new_entries = pa.table(
            {"word": new_words, "ids": self._encode_words(*text_bytes(new_words))}
        )
        if (
            len(new_entries)
            and self._remembered.nbytes + new_entries.nbytes <= self._remembered_bytes
        ):
            self._remembered = pa.concat_tables([self._remembered, new_entries])
        ids = pa.concat_arrays([*cached_ids.chunks, *new_entries["ids"].chunks])
        return ids.take(np.argsort(np.concatenate([hit_indices, miss_indices])))

    def _encode_whole(
        self, data: np.ndarray, bounds: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        texts = (data[start:end].tobytes().decode() for start, end in pairwise(bounds))
        encodings = (
            self._tokenizer.encode_batch_fast([text], add_special_tokens=False)[0]
            for text in texts
        )
        ids_per_text = [np.array(encoding.ids, "<u4") for encoding in encodings]
        return np.concatenate([np.zeros(0, "<u4"), *ids_per_text]), sizes_to_bounds(
            [len(ids) for ids in ids_per_text]
        )

    def _encode_words(self, data: np.ndarray, bounds: np.ndarray) -> pa.Array:
        """Return each word's token ids. Words separated by a word break are encoded together, then split by byte offset."""
        is_call_boundary = ~_word_breaks(data)[bounds]
        is_call_boundary[1:] |= np.diff(bounds // _CALL_BYTES) > 0
        ids, _ = self._encode_whole(data, bounds[is_call_boundary])
        return list_array(
            ids, np.searchsorted(sizes_to_bounds(self._token_bytes[ids]), bounds)
        )


def _word_breaks(data: np.ndarray) -> np.ndarray:
    """Return a mask of length ``len(data) + 1`` marking each space that follows a visible ASCII character."""
    breaks = np.zeros(len(data) + 1, bool)
    breaks[1:-1] = (
        (data[1:] == ord(" ")) & (data[:-1] > ord(" ")) & (data[:-1] <= ord("~"))
    )
    return breaks


def _token_bytes(definition: dict) -> np.ndarray | None:
    """Return the byte length of each token by id, or None unless words are guaranteed to be tokenized independently."""
    model = definition["model"]
    pre_tokenizer = definition["pre_tokenizer"] or {}
    added_tokens = definition["added_tokens"]
    can_encode_per_word = (
        model.get("type") == "BPE"
        and not any(
            model.get(option)
            for option in ("dropout", "continuing_subword_prefix", "end_of_word_suffix")
        )
        and sum(len(token) == 1 for token in model["vocab"]) == 256
        and definition["normalizer"] is None
        and pre_tokenizer.items()
        >= {"type": "ByteLevel", "add_prefix_space": False, "use_regex": True}.items()
        and not any(
            " " in token["content"] or token["lstrip"] or token["rstrip"]
            for token in added_tokens
        )
    )
    if not can_encode_per_word:
        return None
    sizes = {token_id: len(token) for token, token_id in model["vocab"].items()}
    sizes |= {token["id"]: len(token["content"].encode()) for token in added_tokens}
    return np.bincount(list(sizes), list(sizes.values())).astype(np.int32)


def _split_into_pieces(
    doc_ids: pa.Array, ids: np.ndarray, bounds: np.ndarray, capacity: int, eos_id: int
) -> pa.RecordBatch:
    token_counts = np.diff(bounds).astype(np.int64) + 1
    n_pieces = -(-token_counts // capacity)
    doc_indices = segment_ids(sizes_to_bounds(n_pieces))
    piece_indices = concat_ranges(np.zeros_like(n_pieces), n_pieces)
    ends = (
        token_counts[doc_indices]
        - (n_pieces[doc_indices] - 1 - piece_indices) * capacity
    )
    lengths = np.minimum(ends, capacity)
    return pa.record_batch(
        {
            "doc_id": doc_ids.take(doc_indices),
            "piece": piece_indices.astype(np.int32),
            "start": ends - lengths,
            "length": lengths,
            "ids": binary_array(
                np.insert(ids, bounds[1:], eos_id), sizes_to_bounds(4 * lengths)
            ),
        }
    )


def token_pieces(
    documents: DataFrame, tokenizer_file: str, capacity: int, eos_id: int
) -> DataFrame:
    """Tokenize each full ``text``, append ``eos_id`` and split the result into pieces of at most ``capacity`` tokens.

    Returns ``doc_id``, ``piece`` (zero-based index), ``start`` (token offset in the document), ``length`` and ``ids``
    (little-endian unsigned 32-bit integers). Only a document's first piece can be shorter than ``capacity``.

    A null or empty text produces only the EOS token. Every row is encoded, including duplicates and rows with null ids,
    and other columns are ignored. ``tokenizer_file`` is read on the driver and broadcast.
    """
    limit_batches(documents.sparkSession)
    definition = documents.sparkSession.sparkContext.broadcast(
        Path(tokenizer_file).read_text(encoding="utf-8")
    )

    def tokenize_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        encoder = None
        for batch in batches:
            encoder = encoder or Encoder(definition.value)
            for rows, data, bounds in text_slices(batch["text"], _SLICE_BYTES):
                yield _split_into_pieces(
                    batch["doc_id"][rows],
                    *encoder.encode(data, bounds),
                    capacity,
                    eos_id
                )

    texts = documents.select(
        F.col("doc_id").cast("long"), F.make_valid_utf8("text").alias("text")
    )
    return texts.mapInArrow(tokenize_partition, _PIECE_SCHEMA)
