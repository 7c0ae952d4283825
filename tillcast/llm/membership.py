"""Filter rows by key membership without shuffling them, since they contain full document text.

The id bitmap and the Bloom filter are both tables of 64-bit words, probed by joins that use only built-in functions.
"""

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    lit,
    shiftright,
    shiftrightunsigned,
)

from tillcast.llm.frames import get_unique_column_name
from tillcast.sources.storage import materialize

# Broadcast threshold for an id bitmap, in 64-bit words.
MAX_BITMAP_ROWS = 1 << 21
# Maximum Bloom filter size in 64-bit words, regardless of the number of keys.
FILTER_ROWS = 1 << 22


def _bit_mask(value: Column) -> Column:
    return call_function(
        "shiftleft", lit(1).cast("long"), value.bitwiseAND(63).cast("int")
    )


def _words(df: DataFrame, word_index: Column, mask: Column) -> DataFrame:
    return df.groupBy(word_index.alias("row")).agg(bit_or(mask).alias("bits"))


def _join_bitmap(
    df: DataFrame, words: DataFrame, word_index: Column, mask: Column, how: str
) -> DataFrame:
    index_col = get_unique_column_name(df, "_row")
    bits_col = get_unique_column_name(df, "_bits")
    return df.join(
        words.toDF(index_col, bits_col),
        (word_index == col(index_col)) & (col(bits_col).bitwiseAND(mask) == mask),
        how,
    )


@dataclass(frozen=True)
class IdSet:
    """An exact set of integer ids, stored as a bitmap. Null is never a member.

    Bitmaps larger than ``MAX_BITMAP_ROWS`` are joined without a broadcast hint.
    """

    words: DataFrame
    is_empty: bool

    @classmethod
    def of(cls, df: DataFrame, key: str) -> "IdSet":
        """Build a set from the non-null ids in the ``key`` column."""
        words = materialize(
            _words(df.dropna(subset=key), *cls._place(key)), "id-bitmap"
        )
        n_words = words.count()
        return cls(
            broadcast(words) if n_words <= MAX_BITMAP_ROWS else words, not n_words
        )

    def inside(self, df: DataFrame, key: str) -> DataFrame:
        """Return the rows whose id is in the set."""
        return _join_bitmap(df, self.words, *self._place(key), "left_semi")

    def outside(self, df: DataFrame, key: str) -> DataFrame:
        """Return the rows whose id is null or not in the set."""
        return _join_bitmap(df, self.words, *self._place(key), "left_anti")

    @staticmethod
    def _place(key: str) -> tuple[Column, Column]:
        id_value = col(key).cast("long")
        return shiftright(id_value, 6), _bit_mask(id_value)


@dataclass(frozen=True)
class BloomFilter:
    """A blocked Bloom filter of 64-bit hashes, used to pre-filter rows before an exact join.

    The false positive rate grows with the number of hashes added.
    """

    words: DataFrame

    @classmethod
    def of(cls, df: DataFrame, key_hash: Column) -> "BloomFilter":
        """Build a filter from the ``key_hash`` of each row."""
        return cls(broadcast(_words(df, *cls._place(key_hash))))

    def maybe_inside(self, df: DataFrame, key_hash: Column) -> DataFrame:
        """Return the rows whose hash was added to the filter, plus any false positives."""
        return _join_bitmap(df, self.words, *self._place(key_hash), "left_semi")

    def surely_outside(self, df: DataFrame, key_hash: Column) -> DataFrame:
        """Return the rows whose hash is definitely not in the filter."""
        return _join_bitmap(df, self.words, *self._place(key_hash), "left_anti")

    @staticmethod
    def _place(key_hash: Column) -> tuple[Column, Column]:
        masks = [
            _bit_mask(shiftrightunsigned(key_hash, shift)) for shift in (40, 48, 56)
        ]
        return key_hash.bitwiseAND(FILTER_ROWS - 1), reduce(
            lambda acc, mask: acc.bitwiseOR(mask), masks
        )
