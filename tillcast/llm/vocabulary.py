"""A fixed-size vocabulary fitted on a full corpus: the most frequent words, plus word-shape buckets for the rest."""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, desc, lit, pmod

from tillcast.llm.arrays import splitmix64, concat_ranges
from tillcast.llm.frames import limit_arrow_batches, slices, sanitize_text
from tillcast.llm.words import Words
from tillcast.sources.storage import materialize, scratch_scope

N_SHAPES = 1024
SLICES_PER_COUNT = 16
INITIAL_CHAR_CLASS = np.array(
    [
        1 if 0x41 <= byte <= 0x5A else 2 if 0x30 <= byte <= 0x39 else 0
        for byte in range(256)
    ]
)
SHAPE_LOOKUP = (
    splitmix64(np.arange(3 << 16, dtype=np.uint64)) % np.uint64(N_SHAPES)
).astype(np.int16)


def compute_word_keys(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a hash key for each word, and the per-text offsets.

    The low bits of a key encode the word's shape: a hash of its initial character class and last two bytes.
    """
    words = Words.of(texts)
    data = np.frombuffer(words.data, np.uint8)
    ends = words.starts + words.lengths
    shapes = SHAPE_LOOKUP[
        (INITIAL_CHAR_CLASS[data[words.starts]] << 8 | data[ends - 2]) << 8
        | data[ends - 1]
    ]
    return words.hashes().view(np.int64) & -N_SHAPES | shapes, words.bounds


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    key_arrays = (compute_word_keys(batch["text"])[0] for batch in slices(batches))
    while chunk := list(islice(key_arrays, SLICES_PER_COUNT)):
        yield pa.record_batch(
            list(np.unique(np.concatenate(chunk), return_counts=True)), ["word", "n"]
        )


def count_words(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Return the key (``word``) and corpus frequency (``amount``) of each distinct word."""
    limit_arrow_batches(docs.sparkSession)
    partial_counts = docs.select(sanitize_text(text_col).alias("text")).mapInArrow(
        _count_words, "word long, n long"
    )
    return partial_counts.groupBy("word").agg(F.sum("n").alias("amount"))


@dataclass(frozen=True)
class Vocabulary:
    """A word-to-token mapping. Token IDs below ``N_SHAPES`` are shape buckets; the rest correspond to ``words``.

    ``counts`` holds each token's frequency, and ``variety`` the number of distinct words that map to it.
    """

    words: np.ndarray
    counts: np.ndarray
    variety: np.ndarray

    @classmethod
    def fit(cls, docs: DataFrame, size: int, text_col: str = "text") -> "Vocabulary":
        """Fit on word counts from all rows. Words seen at least twice fill the IDs not reserved for shapes."""
        with scratch_scope(docs.sparkSession):
            return cls.from_counts(
                materialize(count_words(docs, text_col), "word-counts"), size
            )

    @classmethod
    def from_counts(cls, word_counts: DataFrame, size: int) -> "Vocabulary":
        """Build a vocabulary from the materialized output of ``count_words``."""
        if not N_SHAPES < size < 1 << 16:
            raise ValueError(
                f"A vocabulary has over {N_SHAPES} and under {1 << 16} tokens."
            )
        top_words = (
            word_counts.where("amount > 1")
            .orderBy(desc("amount"), "word")
            .limit(size - N_SHAPES)
            .toArrow()
        )
        shape_stats = (
            word_counts.groupBy(pmod("word", lit(N_SHAPES)))
            .agg(F.sum("amount"), count("*"))
            .collect()
        )
        words = top_words["word"].to_numpy()
        frequencies = top_words["amount"].to_numpy()
        counts = np.zeros(size)
        distinct_counts = np.zeros(size)
        for shape, occurrences, n_words in shape_stats:
            counts[shape], distinct_counts[shape] = occurrences, n_words
        np.subtract.at(counts, words % N_SHAPES, frequencies)
        np.subtract.at(distinct_counts, words % N_SHAPES, 1)
        counts[N_SHAPES : N_SHAPES + len(words)] = frequencies
        return cls(words, counts, distinct_counts.clip(1))

    def __len__(self) -> int:
        return len(self.counts)

    def tokens(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the token ID of each word, and the per-text offsets."""
        keys, offsets = compute_word_keys(texts)
        return self.tokens_of(keys), offsets

    def tokens_of(self, keys: np.ndarray) -> np.ndarray:
        """Map word keys to token IDs, falling back to the shape bucket for out-of-vocabulary words."""
        indices = pc.index_in(keys, pa.array(self.words)).fill_null(-1).to_numpy()
        return np.where(indices < 0, keys & (N_SHAPES - 1), indices + N_SHAPES).astype(
            np.uint16
        )

    def padded(
        self, tokens: np.ndarray, offsets: np.ndarray, reach: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Surround each text with ``reach`` padding tokens, whose ID is ``len(self)``.

        Return the padded sequence and the positions of the original tokens in it.
        """
        positions = concat_ranges(
            offsets[:-1] + reach * np.arange(1, len(offsets)), np.diff(offsets)
        )
        padded_tokens = np.full(
            len(tokens) + reach * len(offsets), len(self), np.uint16
        )
        padded_tokens[positions] = tokens
        return padded_tokens, positions
