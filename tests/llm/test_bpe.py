"""Tests comparing the token automaton with a reference BPE implementation and the tokenizers library."""

import itertools
import pickle
import tracemalloc

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.support import EDGE_CASE_ROWS, make_empty_docs, make_edge_case_docs
from tillcast.llm import chunks
from tillcast.llm.bpe import ByteBpe, TokenAutomaton
from tillcast.llm.queries import BYTE_TOKENIZER, WORD_TOKENIZER, load_compiled_bpe
from tillcast.sources.storage import local_table

TEXT_FRAGMENTS = [
    " ",
    " ",
    "\n",
    "\r",
    "\t",
    "\xa0",
    "\x85",
    "\N{EM SPACE}",
    "\N{IDEOGRAPHIC SPACE}",
    "\x1c",
]
TEXT_FRAGMENTS += [
    ".",
    ",",
    "a",
    "The",
    "ing",
    "é",
    "e\N{COMBINING ACUTE ACCENT}",
    "12",
    "²",
    "漢",
    "🙂",
    chr(0x88F),
    "Я",
]
TEXT_FRAGMENTS += ["<|endoftext|>", "<|", "--", "'s", "'ll", "'"]
SHARED_MEMO = chunks.new_memo(50)
TEXTS_STRATEGY = st.lists(
    st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=14).map("".join)
    | st.text(max_size=30),
    max_size=5,
)


@pytest.fixture(scope="module")
def bpe():
    return load_compiled_bpe(chunks.get_tokenizer_path(BYTE_TOKENIZER))


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(chunks.get_tokenizer_path(BYTE_TOKENIZER))


def reference_bpe_merge(word, merges):
    tokens = list(word)
    for left, right, merged in merges:
        i = 0
        while i < len(tokens) - 1:
            if tokens[i : i + 2] == [left, right]:
                tokens[i : i + 2] = [merged]
            i += 1
    return tokens


@settings(deadline=None, max_examples=60)
@given(st.lists(st.tuples(st.integers(0, 99), st.integers(0, 99)), max_size=14))
def test_automaton_path_matches_reference_bpe(index_pairs):
    labels = [bytes([byte]) for byte in range(256)]
    token_ids = list(b"ab")
    merges = []
    for left_index, right_index in index_pairs:
        left = token_ids[left_index % len(token_ids)]
        right = token_ids[right_index % len(token_ids)]
        if labels[left] + labels[right] not in labels:
            merges.append((left, right, len(labels)))
            token_ids.append(len(labels))
            labels.append(labels[left] + labels[right])
    automaton = TokenAutomaton.compile(labels, merges)
    for size in range(9):
        for word in map(bytes, itertools.product(b"ab", repeat=size)):
            assert automaton.path_of(word) == reference_bpe_merge(word, merges)


@settings(deadline=None, max_examples=400)
@given(texts=TEXTS_STRATEGY)
def test_token_ids_match_tokenizers_library(bpe, library, texts):
    actual = chunks.encode_texts(
        pa.array(texts, pa.string()), bpe.encode_chunks, SHARED_MEMO
    )
    assert actual.to_pylist() == [
        library.encode(text, add_special_tokens=False).ids for text in texts
    ]


@pytest.mark.parametrize("slots", [1, 3, 1000])
def test_memo_handles_slot_collisions(bpe, library, slots):
    texts = [
        "one two three four five, four three two one.",
        "!",
        "!\x00",
        "zqxjzqxjzqxjzqxjzqxj",
    ]
    texts += ["a" * size + suffix for size in (22, 23, 24) for suffix in "bc"]
    memo = chunks.new_memo(slots)
    for text in texts + texts[::-1]:
        assert chunks.encode_texts(
            pa.array([text]), bpe.encode_chunks, memo
        ).to_pylist() == [library.encode(text).ids]


def test_trailing_whitespace_is_encoded_independently_of_next_text(bpe, library):
    texts = ["", "one\n\n", "two.", "\n\n", "", "three"]
    actual = chunks.encode_texts(
        pa.array(texts), bpe.encode_chunks, chunks.new_memo(50)
    )
    assert actual.to_pylist() == [library.encode(text).ids for text in texts]


def test_memoized_chunk_is_not_reencoded(bpe):
    memo, cache_misses = chunks.new_memo(1000), []
    for text in (" one two one", " two three"):
        chunks.encode_texts(
            pa.array([text]),
            lambda batch: cache_misses.extend(batch) or bpe.encode_chunks(batch),
            memo,
        )
    assert cache_misses == [b" one", b" two", b" three"]


@pytest.mark.parametrize("slots", [1, 3, 1000])
def test_narrow_memo_handles_slot_collisions(bpe, library, slots):
    texts = [
        "one two three two one.",
        "!",
        "!\x00",
        "<|endoftext|>",
        *("\x01" * size for size in (6, 7, 8)),
    ]
    texts += ["a" * size + suffix for size in (14, 15, 16) for suffix in "bc"]
    memo = np.zeros(slots, chunks.NARROW_SLOT_DTYPE)
    for text in texts + texts[::-1]:
        assert chunks.encode_texts(
            pa.array([text]), bpe.encode_chunks, memo
        ).to_pylist() == [library.encode(text).ids]


@pytest.mark.parametrize("last_id", [65_535, 65_536])
def test_compact_memo_preserves_max_token_id(last_id):
    memo = chunks.new_compact_memo(last_id + 1)
    texts = pa.array(["word"])
    chunks.encode_texts(texts, lambda _: [np.int32(last_id).tobytes()], memo)
    assert chunks.encode_texts(texts, lambda _: [], memo).to_pylist() == [[last_id]]


def test_tokenizer_and_memo_use_under_64_mib_per_worker(spark, bpe, monkeypatch):
    monkeypatch.setattr(
        "tillcast.llm.bpe.with_computed",
        lambda docs, source, compute, *_, **__: compute,
    )
    round_trip = bpe.round_trip(make_empty_docs(spark))
    tracemalloc.start()
    try:
        serialized = pickle.dumps(bpe)
        deserialized = pickle.loads(serialized)
        _, decoded = round_trip(pa.array(["one two"]))
        allocated_bytes, _ = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert deserialized.automaton == bpe.automaton
    assert decoded.to_pylist() == ["one two"]
    assert allocated_bytes < 64 << 20


def test_round_trip_handles_edge_case_rows(spark, bpe, library):
    rows = bpe.round_trip(make_edge_case_docs(spark, "ids", "_source")).collect()
    assert [(row.doc_id, row.decoded) for row in rows] == [
        (doc_id, text or "") for doc_id, text in EDGE_CASE_ROWS
    ]
    assert {row["_source"] for row in rows} == {"mine"}
    assert [row.ids for row in rows] == [
        library.encode(text or "").ids for _, text in EDGE_CASE_ROWS
    ]
    assert bpe.decode(bpe.encode(make_empty_docs(spark))).collect() == []


def test_decode_matches_library_on_truncated_utf8_and_unknown_ids(spark, bpe, library):
    truncated_emoji_ids = library.encode("a🙂").ids[:-1]
    id_lists = [truncated_emoji_ids, [50256, 64, 99_999], [None, -5, 64], [], None]
    decoded = bpe.decode(
        local_table(spark, [[ids] for ids in id_lists], "ids array<int>").coalesce(1)
    ).collect()
    expected = [library.decode(ids, skip_special_tokens=False) for ids in id_lists[:2]]
    assert [row.decoded for row in decoded] == [*expected, "a", "", ""]


def test_rejects_unsupported_tokenizer():
    with pytest.raises(ValueError, match="a normalizer"):
        ByteBpe.from_file(chunks.get_tokenizer_path(WORD_TOKENIZER))
