import random
import re

import numpy as np
import pyarrow as pa
import pytest

from feedwarden.llm import decontamination
from feedwarden.llm.decontamination import (
    find_benchmark_overlap,
    remove_contaminated_documents,
    remove_contaminated_spans,
)
from tests.llm.support import make_documents_df, sort_rows, generate_text, table


def make_benchmark_df(spark, rows):
    return table(spark, rows, item_id=pa.int64(), text=pa.string())


def tokenize(text):
    return tuple(
        re.findall(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower())
    )


def brute_force_overlaps(rows, items):
    ngram_index = {}
    for item_id, text in items:
        words = tokenize(text)
        for start in range(max(len(words) - 12, bool(words))):
            ngram_index.setdefault(words[start : start + 13], set()).add(item_id)
    ngram_lengths = set(map(len, ngram_index))
    for doc_id, text in rows:
        words, matched_positions, matched_ids = tokenize(text), set(), set()
        for length in ngram_lengths:
            for start in range(len(words) - length + 1):
                if words[start : start + length] in ngram_index:
                    matched_positions |= set(range(start, start + length))
                    matched_ids |= ngram_index[words[start : start + length]]
        yield doc_id, len(words), len(matched_positions), sorted(
            str(item_id) for item_id in matched_ids - {None}
        )


def collect_overlaps(spark, rows, items, **kwargs):
    overlaps = find_benchmark_overlap(
        make_documents_df(spark, rows), make_benchmark_df(spark, items), **kwargs
    )
    return sort_rows(
        overlaps.select(
            "doc_id", "overlap.n_words", "overlap.n_hit", "overlap.item_ids"
        ).collect()
    )


def generate_two_word_vocab_text(seed, num_words):
    return " ".join(random.Random(seed).choices(["a", "B"], k=num_words))


QUESTION = generate_text(0, 30).split()
ITEMS = [(9, " ".join(QUESTION)), (10, " ".join(QUESTION[:13])), (10, "Élan_vital 7")]
ITEMS += [(3, "?!"), (4, None), (None, "no id")]
ITEMS += [(20 + i, generate_two_word_vocab_text(i, 9 + i)) for i in range(12)] + ITEMS[
    :1
]
ROWS = [
    (1, ", ".join(QUESTION).upper()),
    (2, " ".join(QUESTION[:12])),
    (3, " ".join(QUESTION[12:])),
]
ROWS += [(4, None), (5, ""), (8, generate_two_word_vocab_text(99, 30_000))]
ROWS += [(6, "Élan vital-7"), (6, "Élan vital-7"), (7, "élan vital 7"), (None, "NO ID")]


@pytest.mark.parametrize("shard_bytes", [10**6, 300])
def test_edge_cases_match_brute_force_across_shard_sizes(spark, shard_bytes):
    assert collect_overlaps(spark, ROWS, ITEMS, shard_bytes=shard_bytes) == sort_rows(
        brute_force_overlaps(ROWS, ITEMS)
    )


def test_hash_collisions_do_not_affect_overlaps(spark, monkeypatch):
    monkeypatch.setattr(decontamination, "scramble", np.zeros_like)
    assert collect_overlaps(spark, ROWS, ITEMS) == sort_rows(
        brute_force_overlaps(ROWS, ITEMS)
    )


def test_empty_inputs_have_no_overlap(spark):
    assert collect_overlaps(spark, [], ITEMS) == []
    assert collect_overlaps(spark, [(1, "two words")], []) == [(1, 2, 0, [])]


def test_removes_documents_with_at_least_five_percent_overlap(spark):
    documents = make_documents_df(
        spark, [(1, "leak" + " w" * 19), (2, "leak" + " w" * 20), (3, None)]
    )
    cleaned = remove_contaminated_documents(
        documents, make_benchmark_df(spark, [(1, "Leak")])
    )
    assert cleaned.collect() == documents.filter("doc_id > 1").collect()


def test_removes_contaminated_spans_from_original_text(spark):
    documents = make_documents_df(
        spark, [(1, "Été: The, answer! Été the answer"), (2, None), (3, "clean")]
    )
    cleaned = remove_contaminated_spans(
        documents, make_benchmark_df(spark, [(1, "the answer")])
    )
    assert cleaned.columns == documents.columns
    assert [row.text for row in cleaned.collect()] == ["Été: ! Été ", None, "clean"]
