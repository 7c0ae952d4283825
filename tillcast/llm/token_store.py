"""Parquet storage for a tokenized corpus, optimized for point lookups and metadata-only reads.

``tokens/`` holds one file per range of document ids, in ascending order, with the token ids as a list column.
``shards/`` is written last and records each file's start offset in the corpus's token stream.
"""

from array import array
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    greatest,
    least,
    lit,
    spark_partition_id,
    xxhash64,
)
from tokenizers import Tokenizer

from tillcast.llm.arrays import flatten_lists, to_list_array
from tillcast.llm.chunks import (
    ID_BYTES,
    ChunkEncoder,
    split_into_chunks,
    encode_texts,
    new_memo,
    make_memoized_encoder,
    are_chunk_safe,
)
from tillcast.llm.frames import slices, sanitize_text
from tillcast.sources.storage import is_complete, join_path, write_table

TOKENS_SCHEMA = "doc_id long, shard int, offset long, n_tokens long, ids array<int>"
SHARDS_SCHEMA = "shard int, first_token long, shard_tokens long"
WORDS_PER_CALL = 256
# Synthetic text for checking that chunking does not change how words, whitespace and punctuation are tokenized.
CHUNKING_PROBE_TEXT = (
    "One word, then  two.\n\nIt's 1,234.5 (of the)\tend...\r\n e.g. Ünï. \n"
)


@dataclass(frozen=True)
class StorageLayout:
    """Parquet encoding, row group and page settings. Reading one document decodes one page of one row group."""

    encoding: str = "dictionary"
    row_group_bytes: int = 32 << 20
    row_group_docs: int = 8192
    page_bytes: int = 256 << 10
    page_docs: int = 128

    def options(self) -> dict[str, str]:
        """Return the Parquet writer options. Integers without a dictionary are delta encoded in format version 2."""
        if self.encoding not in ("dictionary", "delta"):
            raise ValueError(
                f"The encoding must be 'dictionary' or 'delta', not {self.encoding!r}."
            )
        return {
            "compression": "zstd",
            "parquet.writer.version": "v2",
            "parquet.enable.dictionary": "false",
            "parquet.enable.dictionary#ids.list.element": str(
                self.encoding == "dictionary"
            ).lower(),
            "parquet.block.size": str(self.row_group_bytes),
            "parquet.block.row.count.limit": str(self.row_group_docs),
            "parquet.page.size": str(self.page_bytes),
            "parquet.page.row.count.limit": str(self.page_docs),
            "parquet.page.size.row.check.min": "1",
        }


def _make_chunk_encoder(tokenizer: Tokenizer) -> ChunkEncoder:
    """Build a per-chunk encoder that batches alphabetic words when the token ids mark word boundaries."""
    vocabulary = tokenizer.get_vocab()
    suffix = getattr(tokenizer.model, "end_of_word_suffix", None)
    is_word_end = np.zeros(max(vocabulary.values()) + 1, bool)
    is_word_end[
        [
            token_id
            for token, token_id in vocabulary.items()
            if suffix and token.endswith(suffix)
        ]
    ] = True

    def encode_packed(text: bytes) -> bytes:
        return array(
            "i",
            tokenizer.encode_batch_fast([text.decode()], add_special_tokens=False)[
                0
            ].ids,
        ).tobytes()

    def encode_chunks(chunks: list[bytes]) -> list[bytes]:
        words = [
            chunk for chunk in chunks if suffix and chunk.lstrip().decode().isalpha()
        ]
        ids_by_word = {}
        for batch_start in range(0, len(words), WORDS_PER_CALL):
            batch = words[batch_start : batch_start + WORDS_PER_CALL]
            packed = encode_packed(b" ".join(batch))
            ends = (
                ID_BYTES
                * (np.flatnonzero(is_word_end[np.frombuffer(packed, np.int32)]) + 1)
            ).tolist()
            if len(ends) == len(batch):
                ids_by_word.update(
                    zip(
                        batch,
                        [packed[begin:end] for begin, end in zip([0, *ends], ends)],
                    )
                )
        return [ids_by_word.get(chunk) or encode_packed(chunk) for chunk in chunks]

    return encode_chunks


def make_text_encoder(
    spark: SparkSession, tokenizer_file: str
) -> Callable[[pa.Array], pa.ListArray]:
    """Build a token id encoder that memoizes per word if the tokenizer allows it, and otherwise encodes whole texts."""
    tokenizer = Tokenizer.from_file(tokenizer_file)
    tokenizer.no_truncation()
    tokenizer.no_padding()

    def encode_unchunked(texts: pa.Array) -> pa.ListArray:
        encodings = tokenizer.encode_batch_fast(
            texts.to_pylist(), add_special_tokens=False
        )
        return pa.array([encoding.ids for encoding in encodings], pa.list_(pa.int32()))

    encode_chunks = _make_chunk_encoder(tokenizer)
    added_tokens = tokenizer.get_added_tokens_decoder().values()
    probe = pa.array([CHUNKING_PROBE_TEXT])
    supports_chunking = (
        tokenizer.pre_tokenizer is not None
        and are_chunk_safe([token.content for token in added_tokens])
        and not any(
            token.lstrip or token.rstrip or token.single_word for token in added_tokens
        )
        and _chunking_preserves_words(tokenizer, probe)
        and encode_texts(probe, encode_chunks, new_memo(1)).equals(
            encode_unchunked(probe)
        )
    )
    return (
        make_memoized_encoder(spark, encode_chunks)
        if supports_chunking
        else encode_unchunked
    )


def _chunking_preserves_words(tokenizer: Tokenizer, texts: pa.Array) -> bool:
    def pre_tokenize(parts: pa.Array) -> list[str]:
        split = tokenizer.pre_tokenizer.pre_tokenize_str
        return [
            word
            for part in parts.cast(pa.string()).to_pylist()
            for word, _ in split(part)
        ]

    return pre_tokenize(texts) == pre_tokenize(split_into_chunks(texts)[0])


@dataclass(frozen=True)
class TokenStore:
    """Reader and writer for the tokenized corpus at ``path``."""

    spark: SparkSession
    path: str

    def write(
        self,
        docs: DataFrame,
        tokenizer_file: str,
        eos_id: int,
        layout: StorageLayout = StorageLayout(),
        key: str = "doc_id",
        text: str = "text",
    ) -> "TokenStore":
        """Tokenize each row, append ``eos_id`` and write in ascending document id order. The directory must be new.

        A null or empty text is stored as ``eos_id`` alone. Null document ids sort first, and rows with duplicate ids
        are all kept, ordered by text hash. Texts are sorted before tokenization, so token ids are never shuffled.
        """
        encode = make_text_encoder(self.spark, tokenizer_file)

        def encode_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            offset = 0
            for batch in slices(batches):
                ids, bounds = flatten_lists(encode(batch["text"]))
                ids = np.insert(ids, bounds[1:], eos_id)
                bounds = bounds + np.arange(len(bounds))
                columns = {
                    "offset": offset + bounds[:-1],
                    "n_tokens": np.diff(bounds),
                    "ids": to_list_array(ids, bounds),
                }
                yield pa.record_batch(
                    {"doc_id": batch["doc_id"], "shard": batch["shard"], **columns}
                )
                offset += len(ids)

        # The text hash acts as a salt, so the rows of a skewed id can spread over several files.
        sort_keys = [col("doc_id"), xxhash64("text")]
        df = docs.select(
            col(key).cast("long").alias("doc_id"), sanitize_text(text).alias("text")
        )
        df = df.repartitionByRange(*sort_keys).sortWithinPartitions(*sort_keys)
        encoded = df.select(
            "doc_id", spark_partition_id().alias("shard"), "text"
        ).mapInArrow(encode_shard, TOKENS_SCHEMA)
        encoded.write.options(**layout.options()).parquet(
            join_path(self.path, "tokens")
        )

        shard_sizes = (
            self._tokens().groupBy("shard").agg(F.sum("n_tokens").alias("shard_tokens"))
        )
        first_token = F.sum("shard_tokens").over(Window.orderBy("shard")) - col(
            "shard_tokens"
        )
        shards = shard_sizes.select(
            "shard", first_token.alias("first_token"), "shard_tokens"
        )
        write_table(shards, join_path(self.path, "shards"))
        return self

    def read(self) -> DataFrame:
        """Return ``doc_id``, ``start`` (the global token offset), ``n_tokens`` and ``ids`` for every document.

        Filters on ``doc_id`` skip row groups and pages using their statistics. Omit ``ids`` to read only metadata.
        """
        return self._placed(self._shards(), self._tokens())

    def read_span(self, begin: int, end: int) -> DataFrame:
        """Return the tokens at global offsets ``[begin, end)``, with one row per overlapping document."""
        shard_end = col("first_token") + col("shard_tokens")
        shards = self._shards()
        overlapping = shards.where((col("first_token") < end) & (shard_end > begin))
        low, high, high_start = (
            overlapping.agg(F.min("shard"), F.max("shard"), F.max("first_token"))
            .fillna(0)
            .first()
        )
        shard = col("shard")
        span_filter = (shard >= low) & (
            (shard < high) | (shard == high) & (col("offset") < end - high_start)
        )
        slice_start = greatest("start", lit(begin))
        slice_length = least(col("start") + col("n_tokens"), lit(end)) - slice_start
        ids = F.slice(
            "ids",
            (slice_start - col("start") + 1).cast("int"),
            slice_length.cast("int"),
        )
        df = self._placed(shards, self._tokens().where(span_filter)).where(
            slice_length > 0
        )
        return df.select(
            "doc_id",
            slice_start.alias("start"),
            slice_length.alias("n_tokens"),
            ids.alias("ids"),
        )

    @staticmethod
    def _placed(shards: DataFrame, tokens: DataFrame) -> DataFrame:
        start = col("first_token") + col("offset")
        # Safe to broadcast: the shard index has one short row per file, so it is smaller than Spark's own file listing.
        joined = tokens.join(broadcast(shards), "shard")
        return joined.select("doc_id", start.alias("start"), "n_tokens", "ids")

    def _tokens(self) -> DataFrame:
        return self.spark.read.schema(TOKENS_SCHEMA).parquet(
            join_path(self.path, "tokens")
        )

    def _shards(self) -> DataFrame:
        if not is_complete(self.spark, join_path(self.path, "shards")):
            raise FileNotFoundError(f"No complete token store lies at {self.path}.")
        return self.spark.read.schema(SHARDS_SCHEMA).parquet(
            join_path(self.path, "shards")
        )
