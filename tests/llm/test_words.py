"""Tests for word hashing, shingling and the ragged-array helpers, using plain Python as the reference."""

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from tillcast.llm.arrays import lengths_to_offsets, batched_segment_sums
from tillcast.llm.words import Words, build_shingle_sets

TEXTS_STRATEGY = st.lists(st.text("ab é\x00\n\t\x0b\xa0", max_size=60), max_size=6)


@settings(deadline=None)
@given(TEXTS_STRATEGY)
def test_hashes_are_equal_if_and_only_if_words_are_equal(texts):
    words = Words.of(pa.array(["skipped", *texts])[1:])
    expected = [word for text in texts for word in text.encode().split()]
    assert words.counts.tolist() == [len(text.encode().split()) for text in texts]
    hashes = words.hashes().tolist()
    assert (
        len(set(zip(expected, hashes, strict=True)))
        == len(set(expected))
        == len(set(hashes))
    )


def test_long_word_hash_depends_on_block_order():
    first, second = "a" * 8, "b" * 8
    assert (
        len(set(Words.of(pa.array([f"{first}{second} {second}{first}"])).hashes())) == 2
    )


@settings(deadline=None)
@given(TEXTS_STRATEGY, st.integers(1, 5))
def test_shingle_set_sizes_match_reference(texts, size):
    _, offsets = build_shingle_sets(Words.of(pa.array(texts, pa.string())), size)
    word_lists = [text.encode().split() for text in texts]
    shingle_sets = [
        {tuple(words[i : i + size]) for i in range(len(words) - size + 1)} or words[:1]
        for words in word_lists
    ]
    assert np.diff(offsets).tolist() == list(map(len, shingle_sets))


@settings(deadline=None)
@given(st.lists(st.integers(0, 9), max_size=8), st.integers(1, 12))
def test_segment_sums_are_independent_of_batch_size(lengths, batch_size):
    offsets = lengths_to_offsets(lengths)
    values = np.arange(2.0 * offsets[-1]).reshape(-1, 2)
    sums = batched_segment_sums(
        lambda start, end: values[start:end], offsets, 2, batch_size
    )
    assert sums.tolist() == [
        values[start:end].sum(axis=0).tolist()
        for start, end in zip(offsets, offsets[1:])
    ]
