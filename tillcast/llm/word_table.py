"""A word-to-value lookup table that scales to any vocabulary size.

The most frequent words are broadcast. Words that do not fit stay in a DataFrame and are joined to the texts that
contain them, so the broadcast size affects performance but never the result.
"""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_set,
    explode,
    length,
    struct,
    xxhash64,
)

from tillcast.llm.arrays import (
    lengths_to_offsets,
    flatten_bytes,
    to_list_array,
    segment_sums,
)
from tillcast.llm.frames import (
    limit_arrow_batches,
    release_freed_memory,
    sanitize_text,
    get_unique_column_name,
    with_computed,
)
from tillcast.llm.vocabulary import compute_word_keys
from tillcast.llm.words import distinct_per_segment

MAX_BROADCAST_BYTES = 160 << 20
# Per-word overhead on top of the value: the key and its share of the index.
INDEX_BYTES = 32
PIECE_WORDS = 100_000
PIECES = "piece binary, n_words long, n_bytes long"
ENTRIES_SCHEMA = "array<struct<word: long, value: binary>>"


@dataclass(frozen=True)
class WordLookupResult:
    """The lookup result for a batch of texts.

    ``keys`` holds the distinct word keys, ``listed`` flags those found in the table, and ``values`` has one row per
    key (zeros if not found). ``places`` maps each word occurrence to an index into these arrays, and ``bounds`` holds
    the per-text offsets into ``places``.
    """

    keys: np.ndarray
    listed: np.ndarray
    values: np.ndarray
    places: np.ndarray
    bounds: np.ndarray


def _to_matrix(values: pa.Array, dtype: str, width: int) -> np.ndarray:
    return flatten_bytes(values)[0].view(dtype).reshape(-1, width)


def _find_count_cutoff(entries: DataFrame, budget_bytes: int) -> int:
    """Return the highest frequency at which the cumulative size exceeds ``budget_bytes``, or 0 if all words fit."""
    sizes_by_frequency = entries.groupBy("amount").agg(
        F.sum(length("value") + INDEX_BYTES)
    )
    for frequency, n_bytes in sorted(sizes_by_frequency.collect(), reverse=True):
        budget_bytes -= n_bytes
        if budget_bytes < 0:
            return frequency
    return 0


def _pack_broadcast_chunk(batches: Sequence[pa.RecordBatch]) -> pa.RecordBatch:
    """Serialize and compress ``batches`` into one row with the ``PIECES`` schema.

    Every node stores a broadcast in a file, which Spark does not compress.
    """
    table = pa.Table.from_batches(batches).combine_chunks()
    sink = pa.BufferOutputStream()
    options = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)
    with pa.ipc.new_stream(sink, table.schema, options=options) as writer:
        writer.write_table(table)
    n_bytes = len(flatten_bytes(table["value"].combine_chunks())[0])
    return pa.record_batch(
        {
            "piece": [sink.getvalue().to_pybytes()],
            "n_words": [len(table)],
            "n_bytes": [n_bytes],
        }
    )


def _split_into_broadcast_chunks(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    buffered, remaining = [], PIECE_WORDS
    for batch in batches:
        while len(batch) >= remaining:
            yield _pack_broadcast_chunk([*buffered, batch[:remaining]])
            buffered, remaining, batch = [], PIECE_WORDS, batch[remaining:]
        buffered.append(batch)
        remaining -= len(batch)
    if remaining < PIECE_WORDS:
        yield _pack_broadcast_chunk(buffered)


@dataclass(frozen=True)
class _SortedWordIndex:
    """A binary search index over sorted ``words``, where ``places`` holds each word's index into ``values``.

    A hash table would use several times as much memory.
    """

    words: np.ndarray
    places: np.ndarray
    values: pa.Array

    def look_up(self, keys: np.ndarray) -> tuple[np.ndarray, pa.Array]:
        """Return the indices of the matching ``keys`` and their values. Fastest when ``keys`` is sorted ascending."""
        positions = self.words.searchsorted(keys)
        hits = np.flatnonzero(positions < len(self.words))
        hits = hits[self.words[positions[hits]] == keys[hits]]
        return hits, self.values.take(self.places[positions[hits]])


@dataclass(frozen=True)
class _BroadcastWords:
    """Entries broadcast as compressed chunks (``pieces``), with the total word count and value size in bytes."""

    pieces: Sequence[Broadcast]
    n_words: int
    n_bytes: int

    @classmethod
    def of(cls, entries: DataFrame) -> "_BroadcastWords":
        """Compress entries on the executors and broadcast each chunk as it arrives. Only executors decompress it."""
        sc = entries.sparkSession.sparkContext
        chunks = []
        n_words = 0
        n_bytes = 0
        for row in entries.mapInArrow(
            _split_into_broadcast_chunks, PIECES
        ).toLocalIterator(prefetchPartitions=True):
            chunks.append(sc.broadcast([bytes(row.piece)]))
            n_words = n_words + row.n_words
            n_bytes = n_bytes + row.n_bytes
        return cls(chunks, n_words, n_bytes)

    def unpacked(self) -> _SortedWordIndex:
        """Return the cached index. Python workers reuse broadcast values across tasks, so each builds it only once."""
        cached = self.pieces[0].value if self.pieces else []
        if not cached or isinstance(cached[0], bytes):
            cached.append(self._unpack())
            release_freed_memory()
        return cached[0]

    def _unpack(self) -> _SortedWordIndex:
        """Decompress one chunk at a time into preallocated buffers to avoid holding two copies of the table."""
        words = np.empty(self.n_words, np.int64)
        data = np.empty(self.n_bytes, np.uint8)
        offsets = np.zeros(self.n_words + 1, np.int32)
        start = 0
        for chunk in self.pieces:
            for batch in pa.ipc.open_stream(
                chunk.value.pop(), options=pa.ipc.IpcReadOptions(use_threads=False)
            ):
                (batch_data, batch_offsets), end = flatten_bytes(
                    batch["value"]
                ), start + len(batch)
                words[start:end], offsets[start : end + 1] = (
                    batch["word"].to_numpy(),
                    offsets[start] + batch_offsets,
                )
                data[offsets[start] : offsets[end]] = batch_data
                start = end
            release_freed_memory()
        sort_order = words.argsort().astype(np.int32)
        words.sort()
        values = pa.Array.from_buffers(
            pa.binary(), self.n_words, [None, pa.py_buffer(offsets), pa.py_buffer(data)]
        )
        return _SortedWordIndex(words, sort_order, values)


@dataclass(frozen=True)
class WordTable:
    """A broadcast lookup table with a join fallback.

    ``find`` runs on the executors against the column added by ``attach``. ``rest`` holds the non-broadcast words.
    """

    find: Callable[[pa.StructArray], WordLookupResult]
    rest: DataFrame | None

    @classmethod
    def of(cls, entries: DataFrame, dtype: str, width: int) -> "WordTable":
        """Build a table of fixed-width values from materialized ``entries``.

        Expects the columns ``word``, ``amount`` (corpus frequency) and ``value`` (``width`` packed numbers).
        """
        return cls.unpacked_by(entries, lambda values: _to_matrix(values, dtype, width))

    @classmethod
    def unpacked_by(
        cls, entries: DataFrame, unpack: Callable[[pa.Array], np.ndarray]
    ) -> "WordTable":
        """Like ``of``, but for variable-length values, which ``unpack`` decodes into matrix rows."""
        cutoff = _find_count_cutoff(entries, MAX_BROADCAST_BYTES)
        broadcast_words = _BroadcastWords.of(
            entries.where(col("amount") > cutoff).select("word", "value")
        )

        def look_up_words(sources: pa.StructArray) -> WordLookupResult:
            keys, offsets = compute_word_keys(sources.field("text"))
            key_indices, keys = pd.factorize(keys)
            joined = sources.field("entries").flatten()
            words, first_indices = np.unique(
                joined.field("word").to_numpy(), return_index=True
            )
            joined_index = _SortedWordIndex(words, first_indices, joined.field("value"))
            empty_matrix = unpack(pa.array([], pa.binary()))
            is_found = np.zeros(len(keys), bool)
            values = np.zeros((len(keys), empty_matrix.shape[1]), empty_matrix.dtype)
            sort_order = keys.argsort()
            for index in (broadcast_words.unpacked(), joined_index):
                hits, packed = index.look_up(keys[sort_order])
                is_found[sort_order[hits]], values[sort_order[hits]] = True, unpack(
                    packed
                )
            return WordLookupResult(
                keys, is_found, values, key_indices.astype(np.int32), offsets
            )

        return cls(
            look_up_words,
            (
                entries.where(col("amount") <= cutoff).select("word", "value")
                if cutoff
                else None
            ),
        )

    def attach(self, docs: DataFrame, text_col: str, name: str) -> DataFrame:
        """Add a struct column ``name`` containing the text and the entries in ``rest`` that match its words."""
        limit_arrow_batches(docs.sparkSession)
        look_up_words = self.find
        sanitized_text = sanitize_text(text_col).alias("text")
        text_only_struct = struct(
            sanitized_text, array().cast(ENTRIES_SCHEMA).alias("entries")
        )
        if self.rest is None:
            return docs.withColumn(name, text_only_struct)

        def find_missing_words(sources: pa.StructArray) -> list[pa.Array]:
            result = look_up_words(sources)
            is_missing = ~result.listed[result.places]
            offsets = lengths_to_offsets(segment_sums(is_missing, result.bounds))
            return [
                to_list_array(
                    *distinct_per_segment(
                        result.keys[result.places[is_missing]], offsets
                    )
                )
            ]

        # Hash collisions on the join key are harmless: colliding texts just receive extra, unused entries.
        join_key = get_unique_column_name(docs, f"{name}key")
        text_hash = xxhash64(sanitize_text(text_col))
        sources = docs.select(
            text_hash.alias(join_key), text_only_struct.alias("source")
        )
        missing_words = with_computed(
            sources,
            col("source"),
            find_missing_words,
            "words array<long>",
            drop=["source"],
        )
        entries = missing_words.select(join_key, explode("words").alias("word")).join(
            self.rest, "word"
        )
        entries = entries.groupBy(join_key).agg(
            collect_set(struct("word", "value")).alias(name)
        )
        joined = docs.join(entries, text_hash == col(join_key), "left").drop(join_key)
        return joined.withColumn(
            name, struct(sanitized_text, col(name).alias("entries"))
        )

    def with_computed(
        self,
        docs: DataFrame,
        text_col: str,
        compute: Callable[[WordLookupResult], list],
        schema: str,
        drop: Sequence[str] = (),
    ) -> DataFrame:
        """Add the columns in ``schema`` by applying ``compute`` to the lookup result for each batch of texts."""
        look_up_words = self.find
        name = get_unique_column_name(docs, "_words")
        docs_with_entries = self.attach(docs, text_col, name)
        return with_computed(
            docs_with_entries,
            col(name),
            lambda sources: compute(look_up_words(sources)),
            schema,
            [name, *drop],
        )
