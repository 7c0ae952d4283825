"""Vectorized word tokenization and hashing for batches of texts, without creating a Python object per word."""

from collections.abc import Iterable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from tillcast.llm.arrays import (
    lengths_to_offsets,
    flatten_bytes,
    splitmix64,
    concat_ranges,
    segment_sums,
)

WHITESPACE = b" \t\n\x0b\x0c\r"
BLOCK_BYTES = 8
LOW_BYTE_MASKS = np.array(
    [(1 << 8 * count) - 1 for count in range(BLOCK_BYTES + 1)], np.uint64
)
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)


def bytes_isin(data: bytes, byte_values: Iterable[int]) -> np.ndarray:
    """Return a boolean mask of the bytes in ``data`` that are in ``byte_values``."""
    table = np.zeros(256, np.uint8)
    table[list(byte_values)] = 1
    return np.frombuffer(data.translate(table.tobytes()), bool)


def join_texts(texts: pa.Array) -> tuple[bytes, np.ndarray]:
    """Concatenate ``texts`` into one UTF-8 buffer and return it with the per-text offsets.

    Each text is prefixed with a space, and the buffer is padded with trailing spaces.
    """
    data, offsets = flatten_bytes(texts)
    parts = [data[start:end].data for start, end in zip(offsets[:-1], offsets[1:])]
    return b" ".join([b"", *parts, b" " * BLOCK_BYTES]), offsets + np.arange(
        len(offsets)
    )


@dataclass(frozen=True)
class Words:
    """Word spans in concatenated texts: each word's start and byte length, and per-text word offsets (``bounds``)."""

    data: bytes
    starts: np.ndarray
    lengths: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Words":
        """Split ``texts`` into words on ASCII whitespace."""
        data, offsets = join_texts(texts)
        return cls.where(data, offsets, ~bytes_isin(data, WHITESPACE))

    @classmethod
    def where(
        cls, data: bytes, text_offsets: np.ndarray, word_mask: np.ndarray
    ) -> "Words":
        """Extract words as contiguous runs of the bytes selected by ``word_mask``, which must exclude spaces."""
        boundaries = np.flatnonzero(word_mask[1:] != word_mask[:-1]) + 1
        starts = boundaries[::2].copy()
        return cls(
            data,
            starts,
            boundaries[1::2] - starts,
            np.searchsorted(starts, text_offsets),
        )

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.bounds)

    def hashes(self, prefix_bytes: int | None = None) -> np.ndarray:
        """Return a 64-bit hash of each word, or of its first ``prefix_bytes`` bytes.

        The hash is a sum over the word's eight-byte blocks, each mixed with its position.
        """
        lengths = (
            self.lengths
            if prefix_bytes is None
            else np.minimum(self.lengths, prefix_bytes)
        )
        blocks = np.ndarray(
            len(self.data) - BLOCK_BYTES + 1, "<u8", self.data, strides=(1,)
        )

        def hash_blocks(positions: np.ndarray, remaining: np.ndarray) -> np.ndarray:
            return splitmix64(
                (blocks[positions] & LOW_BYTE_MASKS[np.minimum(remaining, BLOCK_BYTES)])
                + remaining.view(np.uint64) * GOLDEN_RATIO_64
            )

        hashes = hash_blocks(self.starts, lengths)
        long_indices = np.flatnonzero(lengths > BLOCK_BYTES)
        n_extra_blocks = (lengths[long_indices] - 1) // BLOCK_BYTES
        word_indices = np.repeat(long_indices, n_extra_blocks)
        block_offsets = (
            concat_ranges(np.ones_like(n_extra_blocks), n_extra_blocks) * BLOCK_BYTES
        )
        hashes[long_indices] += segment_sums(
            hash_blocks(
                self.starts[word_indices] + block_offsets,
                lengths[word_indices] - block_offsets,
            ),
            lengths_to_offsets(n_extra_blocks),
        )
        return hashes


def distinct_per_segment(
    values: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Sort and deduplicate the values within each segment, and return them with the new offsets."""
    values = values.copy()
    for start, end in zip(offsets[:-1].tolist(), offsets[1:].tolist()):
        values[start:end].sort()
    is_first = np.ones(len(values) + 1, bool)
    is_first[1:-1] = values[1:] != values[:-1]
    is_first[offsets] = True
    return values[is_first[:-1]], lengths_to_offsets(
        segment_sums(is_first[:-1], offsets)
    )


def build_shingle_sets(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted, distinct hashes of each text's ``size``-word shingles, and the per-text offsets.

    A text with fewer than ``size`` words yields a single shingle of all its words. A text with no words yields none.
    """
    counts = words.counts
    padded_offsets = lengths_to_offsets(counts + size - 1)
    padded = np.zeros(padded_offsets[-1] + size, np.uint64)
    padded[concat_ranges(padded_offsets[:-1], counts)] = words.hashes()
    weights = splitmix64(np.arange(1, size + 1, dtype=np.uint64)) | np.uint64(1)
    window_sums = sum(
        padded[shift : shift + padded_offsets[-1]] * weights[shift]
        for shift in range(size)
    )
    n_shingles = np.maximum(counts - size + 1, counts > 0)
    return distinct_per_segment(
        splitmix64(window_sums[concat_ranges(padded_offsets[:-1], n_shingles)]),
        lengths_to_offsets(n_shingles),
    )
