import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from feedwarden.llm.batches import split_words, text_bytes, rebatch_by_key


@settings(deadline=None)
@given(st.lists(st.none() | st.text("aBé \n", max_size=8), min_size=2, max_size=6))
def test_split_words_respects_text_boundaries(texts):
    words = split_words(*text_bytes(pa.array(texts, pa.string())[1:]))
    actual = [
        words.values[start:end].to_pylist()
        for start, end in zip(words.bounds, words.bounds[1:])
    ]
    assert actual == [(text or "").encode().lower().split() for text in texts[1:]]


@settings(deadline=None)
@given(st.lists(st.integers(0, 4), max_size=20), st.integers(1, 5))
def test_rebatch_by_key_keeps_each_key_in_one_batch(keys, batch_size):
    keys.sort()
    batches = pa.table({"key": pa.array(keys, pa.int64())}).to_batches(batch_size)
    rebatched_keys = [
        batch["key"].to_pylist() for batch in rebatch_by_key(batches, "key")
    ]
    assert sum(rebatched_keys, []) == keys
    assert all(
        prev_keys[-1] != next_keys[0]
        for prev_keys, next_keys in zip(rebatched_keys, rebatched_keys[1:])
    )
