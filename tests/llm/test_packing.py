import os
import zlib
from collections import Counter, defaultdict
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from feedwarden.llm import queries
from feedwarden.llm.batches import text_bytes
from feedwarden.llm.packing import assemble_sequences, pack_pieces
from feedwarden.llm.packing_plan import best_fit, linear_groups, plan_packing
from feedwarden.llm.tokens import Encoder
from tests.llm.support import (
    make_documents_df,
    sort_rows,
    generate_text,
    table,
    with_conflicting_columns,
)

FRAGMENTS = [
    " ",
    "  ",
    "\n",
    "\t",
    "\u00a0",
    "\u3000",
    "a",
    "The",
    "'s",
    "'",
    "é",
    "語",
    "12",
    "!",
    "<|endoftext|>",
]


def read_tokenizer_definition(filename=queries.TOKENIZER_NAME):
    return Path(os.environ["TOKENIZER_DIR"], filename).read_text(encoding="utf-8")


@pytest.fixture(scope="module", params=[queries.TOKENIZER_NAME, "word_bpe_49k.json"])
def encoders(request):
    return Encoder(read_tokenizer_definition(request.param)), Tokenizer.from_str(
        read_tokenizer_definition(request.param)
    )


def expected_pieces(rows):
    tokenizer = Tokenizer.from_str(read_tokenizer_definition())
    for doc_id, text in rows:
        token_ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        end_offsets = list(range(len(token_ids), 0, -1024))[::-1]
        for piece_index, (start, end) in enumerate(zip([0, *end_offsets], end_offsets)):
            yield doc_id, piece_index, start, end - start, np.array(
                token_ids[start:end], "<u4"
            ).tobytes()


def validate_and_group_pieces(packed_rows, capacity):
    """Group pieces by sequence ID, asserting that they are contiguous and fit within capacity."""
    sequences = defaultdict(list)
    for row in sorted(packed_rows, key=lambda row: row.offset):
        assert (
            row.offset
            == sum(previous.length for previous in sequences[row.sequence_id])
            <= capacity - row.length
        )
        sequences[row.sequence_id].append(row)
    return sequences


@settings(deadline=None, max_examples=300)
@given(
    st.lists(
        st.lists(st.sampled_from(FRAGMENTS), max_size=12).map("".join),
        min_size=1,
        max_size=4,
    )
)
def test_encoder_matches_reference_tokenizer(encoders, texts):
    encoder, tokenizer = encoders
    token_ids, offsets = encoder.encode(*text_bytes(pa.array(texts)))
    actual = [token_ids[start:end].tolist() for start, end in zip(offsets, offsets[1:])]
    assert actual == [
        tokenizer.encode(text, add_special_tokens=False).ids for text in texts
    ]


@pytest.mark.parametrize("remembered_bytes", [0, 4000, 1 << 20])
def test_token_ids_are_independent_of_cache_size(remembered_bytes):
    encoder = Encoder(read_tokenizer_definition(), remembered_bytes)
    tokenizer = Tokenizer.from_str(read_tokenizer_definition())
    for text in (
        generate_text(0, 150),
        "",
        generate_text(1, 400),
        generate_text(0, 150),
        generate_text(2, 20),
        generate_text(1, 400),
    ):
        token_ids, _ = encoder.encode(*text_bytes(pa.array([text])))
        assert (
            token_ids.tolist() == tokenizer.encode(text, add_special_tokens=False).ids
        )


def test_linear_groups_have_equal_cardinality_and_round_lengths_up():
    grouped = linear_groups({9: 1, 8: 3, 5: 2}, groups=3)
    assert {size: list(group) for size, group in grouped.items()} == {
        9: [[9, 1], [8, 1]],
        8: [[8, 2]],
        5: [[5, 2]],
    }


@settings(deadline=None)
@given(
    st.dictionaries(
        st.integers(1, 60), st.integers(1, 30) | st.integers(1, 10**12), max_size=25
    ),
    st.integers(1, 20),
)
def test_packing_plan_assigns_each_piece_exactly_once(counts, num_groups):
    planned_counts = Counter()
    for pattern in plan_packing(counts, 60, num_groups):
        assert 0 < pattern.tokens <= 60 and pattern.sequences > 0
        for length, count_per_sequence in pattern.contents:
            planned_counts[length] += count_per_sequence * pattern.sequences
    assert planned_counts == counts


def test_packing_plan_finds_optimum_that_best_fit_misses():
    counts = {51: 600, 27: 600, 26: 600, 23: 1200}
    assert sum(pattern.sequences for pattern in best_fit([], counts, 100)) == 1100
    assert (
        sum(
            pattern.sequences
            for pattern in plan_packing(counts, 100, groups=5, small_share=0.1)
        )
        == 900
    )


def test_packing_plan_converges_when_many_pricing_iterations_are_needed():
    counts = dict.fromkeys(range(257, 400), 1000)
    lower_bound = sum(counts.values()) / 3
    assert (
        sum(pattern.sequences for pattern in plan_packing(counts, 1024))
        <= 1.0001 * lower_bound
    )


def test_packing_round_trips_edge_case_rows(spark):
    rows = [
        (1, None),
        (2, ""),
        (3, " a" * 1023),
        (4, " a" * 1024),
        (5, generate_text(0, 50_000)),
    ]
    rows += [(6, "x"), (6, "x"), (None, "é")]
    packed_df = queries.pack_documents(make_documents_df(spark, rows))
    packed_rows = packed_df.collect()
    assert sort_rows((*row[:4], bytes(row.ids)) for row in packed_rows) == sort_rows(
        expected_pieces(rows)
    )
    expected = {
        sequence_id: b"".join(row.ids for row in pieces)
        for sequence_id, pieces in validate_and_group_pieces(packed_rows, 1024).items()
    }
    assert {
        row.sequence_id: bytes(row.ids)
        for row in assemble_sequences(packed_df).collect()
    } == expected


def test_packs_skewed_lengths_optimally_and_preserves_columns(spark):
    rows = [(doc_id, 7 if doc_id % 2 else 3) for doc_id in range(2000)]
    packed_rows = pack_pieces(
        with_conflicting_columns(
            table(spark, rows, doc_id=pa.int64(), length=pa.int64())
        ),
        10,
    ).collect()
    assert len(validate_and_group_pieces(packed_rows, 10)) == 1000 and {
        row.row for row in packed_rows
    } == {"own row"}


def test_invalid_lengths_raise_and_empty_input_returns_no_rows(spark):
    with pytest.raises(ValueError, match="2 pieces"):
        pack_pieces(
            table(
                spark,
                [(1, 11), (2, None), (3, 4)],
                doc_id=pa.int64(),
                length=pa.int64(),
            ),
            10,
        )
    assert queries.pack_documents(make_documents_df(spark, [])).count() == 0


def test_query_sequence_count_is_near_lower_bound(spark, samples):
    rows = (
        queries.read_table(spark, samples / "sf0.01", "documents")
        .select("doc_id", "text")
        .collect()
    )
    actual = queries.packed_pieces(spark, samples / "sf0.01").collect()
    expected = [
        (*piece, zlib.crc32(token_bytes))
        for *piece, token_bytes in expected_pieces(rows)
    ]
    assert sort_rows(row[:5] for row in actual) == sort_rows(expected)
    assert (
        len(validate_and_group_pieces(actual, 1024))
        <= 1.005 * sum(row.length for row in actual) / 1024
    )


def test_query_checksums_and_offsets_match_packed_token_ids(spark, tmp_path):
    docs_df = make_documents_df(
        spark,
        [(0, None), (1, ""), *((i, generate_text(i, 60 * i)) for i in range(2, 20))],
    )
    docs_df.write.parquet(str(tmp_path / "documents.parquet"))
    query_rows = queries.packed_pieces(spark, str(tmp_path)).collect()
    packed_rows = queries.pack_documents(docs_df).collect()
    assert sort_rows((*row[:5], row.offset) for row in query_rows) == sort_rows(
        (*row[:4], zlib.crc32(row.ids), row.offset) for row in packed_rows
    )
    assert len(validate_and_group_pieces(query_rows, 1024)) == len(
        validate_and_group_pieces(packed_rows, 1024)
    )
