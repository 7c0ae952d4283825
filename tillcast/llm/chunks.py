"""Memoized tokenization that encodes each distinct word once instead of at every occurrence."""

import os
from collections.abc import Callable, Iterable, Sequence
from functools import reduce

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame, SparkSession

from tillcast.llm.arrays import (
    to_binary_array,
    lengths_to_offsets,
    flatten_bytes,
    to_list_array,
    splitmix64,
)
from tillcast.llm.frames import sanitize_text, with_computed
from tillcast.llm.words import WHITESPACE, bytes_isin
from tillcast.sources.storage import join_path

ID_BYTES = 4
# Each cache slot holds a key (the padded chunk, with its length in the last byte) followed by its token ids.
MEMO_SLOTS, KEY_BYTES, SLOT_IDS = 1_500_000, 24, 9
SLOT_DTYPE = np.dtype(
    [
        ("key", np.uint64, KEY_BYTES // 8),
        ("n_ids", np.int32),
        ("ids", np.int32, SLOT_IDS),
    ]
)
# With 16-bit token ids, a slot of half the size fits nearly every word.
NARROW_SLOT_DTYPE = np.dtype(
    [("key", np.uint64, 2), ("n_ids", np.uint16), ("ids", np.uint16, 7)]
)
COMPACT_MEMO_BYTES = 20 << 20
ASCII_LETTERS = bytes([*range(ord("A"), ord("Z") + 1), *range(ord("a"), ord("z") + 1)])
# The UTF-8 lead bytes of all whitespace characters.
WHITESPACE_LEAD_BYTES = WHITESPACE + b"\xc2\xe1\xe2\xe3"

ChunkEncoder = Callable[[list[bytes]], Iterable[bytes]]


def get_tokenizer_path(filename: str, directory: str | None = None) -> str:
    """Return the path of a tokenizer file in ``directory``, which defaults to the local ``$TOKENIZER_DIR``."""
    return join_path(directory or os.environ["TOKENIZER_DIR"], filename)


def split_into_chunks(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts at boundaries common to word-splitting tokenizers. Return the chunks and per-text offsets.

    Boundaries fall before the last whitespace character of a run, and between a letter and a full stop or comma.
    """
    data, text_offsets = flatten_bytes(texts)
    raw = data.tobytes()
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[:-2] = (
        bytes_isin(raw, WHITESPACE)[:-1] & ~bytes_isin(raw, WHITESPACE_LEAD_BYTES)[1:]
    )
    # Do not split trailing whitespace, regardless of how the next text starts.
    is_boundary[text_offsets[1:] - 1] = False
    is_boundary[1:-1] |= (
        bytes_isin(raw, b".,")[1:] & bytes_isin(raw, ASCII_LETTERS)[:-1]
    )
    is_boundary[text_offsets] = True
    chunk_offsets = np.flatnonzero(is_boundary)
    return to_binary_array(data, chunk_offsets), np.searchsorted(
        chunk_offsets, text_offsets
    )


def are_chunk_safe(special_tokens: Sequence[str]) -> bool:
    """Return True if no chunk boundary can fall inside any of these tokens."""
    return all(
        len(split_into_chunks(pa.array([f"{token}x"]))[0]) == 1
        for token in special_tokens
    )


def new_memo(slots: int = MEMO_SLOTS) -> np.ndarray:
    """Create an empty fixed-size cache. A new chunk overwrites its secondary slot if its primary slot is occupied."""
    return np.zeros(slots, SLOT_DTYPE)


def new_compact_memo(vocab_size: int) -> np.ndarray:
    """Create an empty cache of ``COMPACT_MEMO_BYTES`` with the narrowest slot dtype that supports ``vocab_size``."""
    slot_dtype = NARROW_SLOT_DTYPE if vocab_size <= 1 << 16 else SLOT_DTYPE
    return np.zeros(COMPACT_MEMO_BYTES // slot_dtype.itemsize, slot_dtype)


def _pad_or_truncate(values: np.ndarray, offsets: np.ndarray, width: int) -> np.ndarray:
    """Zero-pad or truncate each segment to ``width`` values."""
    windows = sliding_window_view(
        np.append(values, np.zeros(width, values.dtype)), width
    )
    return windows[offsets[:-1]] * (np.arange(width) < np.diff(offsets)[:, None])


def encode_texts(
    texts: pa.Array, encode: ChunkEncoder, cache: np.ndarray
) -> pa.ListArray:
    """Return the token ids of each text, calling ``encode`` to get packed 32-bit ids for cache misses.

    Chunks too long for a slot are never cached, so they are re-encoded on every call.
    """
    key_bytes = cache.dtype["key"].itemsize
    ids_per_slot = cache.dtype["ids"].shape[0]
    chunks, text_offsets = split_into_chunks(texts)
    chunks = chunks.dictionary_encode()
    data, offsets = flatten_bytes(chunks.dictionary)
    keys = _pad_or_truncate(data, offsets, key_bytes)
    lengths = np.diff(offsets)
    keys[:, -1] = np.minimum(lengths, key_bytes)
    keys = keys.view(np.uint64)
    hashes = reduce(lambda acc, part: splitmix64(acc + part), keys.T, 0)
    slots, secondary_slots = (
        np.stack([hashes, hashes >> np.uint64(32)]) % np.uint64(len(cache))
    ).astype(np.intp)
    cached_keys = cache.take(slots)["key"]
    slots = np.where(
        (cached_keys != keys).any(axis=1) & (cached_keys[:, -1] > 0),
        secondary_slots,
        slots,
    )
    entries = cache.take(slots)
    misses = np.flatnonzero((entries["key"] != keys).any(axis=1))

    uncached_chunks = (
        chunks.dictionary.take(misses).to_numpy(zero_copy_only=False).tolist()
    )
    encoded = pa.array(list(encode(uncached_chunks)), pa.large_binary())
    data, offsets = flatten_bytes(encoded)
    new_entries = np.zeros(len(misses), cache.dtype)
    n_ids = np.diff(offsets) // ID_BYTES
    new_entries["key"], new_entries["n_ids"] = keys[misses], n_ids
    new_entries["ids"] = _pad_or_truncate(
        data.view(np.int32), offsets // ID_BYTES, ids_per_slot
    )
    is_cacheable = (lengths[misses] < key_bytes) & (n_ids <= ids_per_slot)
    cache[slots[misses[is_cacheable]]] = new_entries[is_cacheable]

    cached_ids = entries["ids"][
        np.arange(ids_per_slot) < entries["n_ids"][:, None]
    ].astype(np.int32, copy=False)
    packed_ids = pa.concat_arrays(
        [
            to_binary_array(
                cached_ids.view(np.uint8),
                ID_BYTES * lengths_to_offsets(entries["n_ids"]),
            ),
            encoded,
        ]
    )
    packed_indices = np.arange(len(entries))
    packed_indices[misses] = len(entries) + np.arange(len(misses))
    data, offsets = flatten_bytes(
        packed_ids.take(packed_indices[chunks.indices.to_numpy()])
    )
    return to_list_array(data.view(np.int32), offsets[text_offsets] // ID_BYTES)


def make_memoized_encoder(
    spark: SparkSession,
    encode: ChunkEncoder,
    cache_factory: Callable[[], np.ndarray] = new_memo,
) -> Callable[[pa.Array], pa.ListArray]:
    """Wrap ``encode_texts`` with one cache per Python worker, held in a broadcast variable to persist across tasks."""
    cache_broadcast = spark.sparkContext.broadcast([])

    def tokenize(texts: pa.Array) -> pa.ListArray:
        if not cache_broadcast.value:
            cache_broadcast.value.append(cache_factory())
        return encode_texts(texts, encode, cache_broadcast.value[0])

    return tokenize


def with_token_ids(
    docs: DataFrame,
    encode: ChunkEncoder,
    text_col: str,
    cache_factory: Callable[[], np.ndarray] = new_memo,
) -> DataFrame:
    """Replace the text column of ``docs`` with token ``ids``."""
    tokenize = make_memoized_encoder(docs.sparkSession, encode, cache_factory)
    return with_computed(
        docs,
        sanitize_text(text_col),
        lambda texts: [tokenize(texts)],
        "ids array<int>",
        drop=[text_col],
    )
