import hashlib
import random
from itertools import groupby

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from feedwarden.llm import queries, substrings
from feedwarden.llm.frames import settle
from feedwarden.llm.substrings import (
    SuffixSortConfig,
    find_equal_windows,
    remove_repeated_substrings,
)
from tests.llm.support import make_documents_df, sort_rows, generate_text
from tests.support import measure_shuffle


def brute_force_substring_dedup(rows, depth=50):
    texts = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    min_doc_id_by_window = {}
    for doc_id, text in sorted(row for row in texts if row[0] is not None):
        for start in range(len(text) - depth + 1):
            min_doc_id_by_window.setdefault(text[start : start + depth], doc_id)
    for doc_id, text in texts:
        duplicate_mask = [False] * len(text)
        for start in range(len(text) - depth + 1 if doc_id is not None else 0):
            if min_doc_id_by_window[text[start : start + depth]] < doc_id:
                duplicate_mask[start : start + depth] = [True] * depth
        runs = [
            list(run)
            for is_duplicate, run in groupby(
                range(len(text)), duplicate_mask.__getitem__
            )
            if is_duplicate
        ]
        deduped_bytes = bytes(
            byte for byte, is_duplicate in zip(text, duplicate_mask) if not is_duplicate
        )
        yield doc_id, len(text), [(run[0], run[-1] + 1) for run in runs], deduped_bytes


def result(spark, rows, sort):
    deduped_rows = remove_repeated_substrings(
        make_documents_df(spark, rows), sort
    ).collect()
    return sort_rows(
        (row.doc_id, row.n_bytes, list(map(tuple, row.spans)), bytes(row.kept))
        for row in deduped_rows
    )


@settings(deadline=None)
@given(st.text("ab", min_size=9, max_size=200), st.integers(4, 9))
def test_radix_sort_returns_exactly_the_repeated_windows_in_order(text, depth):
    data = np.frombuffer(text.encode(), np.uint8)
    starts = np.arange(len(text) - depth + 1)
    suffixes, offsets = find_equal_windows(data, starts, np.zeros_like(starts), depth)

    def get_window(start):
        return text[start : start + depth]

    groups = [
        list(group) for _, group in groupby(sorted(starts, key=get_window), get_window)
    ]
    assert [list(suffixes[start:end]) for start, end in zip(offsets, offsets[1:])] == [
        g for g in groups if len(g) > 1
    ]


def test_dedup_matches_brute_force_on_edge_cases(spark):
    passage = generate_text(0, 40)
    digits = "0123456789" * 5
    rows = [
        (-3, passage),
        (
            1,
            f"{generate_text(1, 20)}<{passage[:49]}>{generate_text(2, 9)}<{passage[60:110]}>",
        ),
        (2, passage),
        (2, passage),
        (2, generate_text(3, 40)),
        (None, passage),
        (3, None),
        (4, ""),
        (5, digits[:30]),
        (6, digits[30:]),
        (7, digits),
        (8, "é" * 40 + "è"),
        (9, "é" * 41),
        (10, "x" * 200_000),
        (11, "x" * 70),
        (12, generate_text(4, 30) * 3),
        (2**62, generate_text(5, 30_000) + passage),
    ]
    assert result(spark, rows, SuffixSortConfig(waves=2)) == sort_rows(
        brute_force_substring_dedup(rows)
    )


def test_salting_skewed_anchors_preserves_results(spark):
    rng = random.Random(0)
    rows = [
        (i, "".join(rng.choices("ab", k=40)) + "a common line" + generate_text(i, 3))
        for i in range(300)
    ]
    config = SuffixSortConfig(depth=14, anchor_bytes=8, waves=1, group_runs=16)
    assert result(spark, rows, config) == sort_rows(
        brute_force_substring_dedup(rows, 14)
    )


def test_shuffles_only_runs_with_shared_anchors_in_few_records(spark, monkeypatch):
    rows = [
        (i, generate_text(i, 300, "abcdefghijklmnopqrstuvwxyz")) for i in range(200)
    ]
    rows += [(200 + doc_id, text) for doc_id, text in rows[:5]]
    shuffle_metrics = []

    def materialize_with_metrics(df, purpose):
        shuffle_metrics.append(measure_shuffle(df))
        return settle(df, purpose)

    monkeypatch.setattr(substrings, "settle", materialize_with_metrics)
    assert result(spark, rows, SuffixSortConfig()) == sort_rows(
        brute_force_substring_dedup(rows)
    )
    shuffled_rows, shuffled_bytes = map(sum, zip(*shuffle_metrics))
    assert 0 < shuffled_bytes < sum(len(text) for _, text in rows)
    assert shuffled_rows < len(rows) and len(shuffle_metrics) == 1


def test_saturated_bitmap_and_small_tasks_preserve_results(spark, monkeypatch):
    for name, value in {
        "_MOST_WORDS": 1,
        "_ANCHORS_PER_TASK": 500,
        "_RUNS_PER_TASK": 200,
    }.items():
        monkeypatch.setattr(substrings, name, value)
    passage = generate_text(0, 200)
    rows = [(i, generate_text(i + 1, 40) + passage[i : 3 * i]) for i in range(150)]
    assert result(spark, rows, SuffixSortConfig(waves=3)) == sort_rows(
        brute_force_substring_dedup(rows)
    )


def test_tasks_without_anchors_do_not_drop_matches(spark, monkeypatch):
    monkeypatch.setattr(substrings, "_tasks_for", lambda *_: 16)
    rows = [(i, generate_text(i % 6, 30)[:50]) for i in range(12)]
    assert result(spark, rows, SuffixSortConfig(waves=1)) == sort_rows(
        brute_force_substring_dedup(rows)
    )


def test_empty_input_returns_no_rows(spark):
    assert result(spark, [], SuffixSortConfig(waves=1)) == []


def test_config_rejects_anchor_longer_than_window():
    with pytest.raises(ValueError):
        SuffixSortConfig(depth=10)


def test_query_matches_brute_force_on_sample_data(spark, samples):
    rows = (
        queries.read_table(spark, samples / "sf0.001", "documents")
        .select("doc_id", "text")
        .collect()
    )
    expected = [
        (
            doc_id,
            num_bytes,
            num_bytes - len(deduped_bytes),
            len(spans),
            hashlib.sha256(deduped_bytes).hexdigest(),
        )
        for doc_id, num_bytes, spans, deduped_bytes in brute_force_substring_dedup(rows)
    ]
    assert sort_rows(
        queries.repeated_substrings(spark, samples / "sf0.001").collect()
    ) == sort_rows(expected)
