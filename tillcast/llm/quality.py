"""A quality classifier that pools random-indexing word vectors per document and feeds them to a two-layer network.

Every word has its own sparse, random index vector. Its word vector is the sum of the index vectors of all its
neighbours in the corpus, so words with similar contexts get similar vectors (Sahlgren, "An Introduction to Random
Indexing", 2005). The vectors are learned unsupervised from all documents; the network is trained on a labelled sample.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import islice

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, unhex

from tillcast.llm.arrays import (
    to_binary_array,
    lengths_to_offsets,
    flatten_bytes,
    flatten_lists,
    matrix_to_list_array,
    splitmix64,
    batched_segment_sums,
)
from tillcast.llm.frames import sample_labelled_docs, slices
from tillcast.llm.vocabulary import N_SHAPES, Vocabulary, count_words
from tillcast.llm.word_table import WordLookupResult, WordTable
from tillcast.session import eager_shuffle_cleanup
from tillcast.sources.storage import materialize, scratch_scope

BATCH_ROWS = 4096
CALIBRATION_FOLDS = 5
SLICES_PER_SUM, SHARD_WORDS = 48, 40_000
PARTIAL_SUMS_SCHEMA = "shard long, words array<long>, sums binary, total array<long>"
VECTORS = "word long, amount long, value binary"
STORED_AS = "<f2"
# A packed vector's header holds its bits per dimension and, if it stores integer sums, the word count.
HEADER_BYTES = 2


@dataclass(frozen=True)
class QualitySettings:
    """Hyperparameters for the word vectors and the network, which is fitted on at most ``max_examples`` labelled ids.

    ``vocabulary`` sets how many index vectors are sampled rather than hashed. It does not limit the number of words.
    """

    vocabulary: int = 8192
    dimensions: int = 64
    nonzeros: int = 4
    reach: int = 2
    hidden: int = 32
    steps: int = 1500
    batch: int = 256
    learning_rate: float = 0.01
    weight_decay: float = 0.1
    max_examples: int = 20_000
    seed: int = 0


def get_index_slots(
    keys: np.ndarray, vocabulary: Vocabulary, settings: QualitySettings
) -> np.ndarray:
    """Return the non-zero slots of each word's index vector: sampled for words in ``vocabulary``, hashed otherwise.

    Slot ``d`` is +1 in dimension ``d``, and ``dimensions + d`` is -1.
    """
    rng = np.random.default_rng(settings.seed)
    n_slots = 2 * settings.dimensions
    sampled_slots = rng.integers(n_slots, size=(len(vocabulary), settings.nonzeros))
    tokens = vocabulary.tokens_of(keys)
    salts = rng.integers(1 << 63, size=settings.nonzeros, dtype=np.uint64)
    hashed_slots = (
        splitmix64(keys.view(np.uint64)[:, None] + salts) % np.uint64(n_slots)
    ).view(np.int64)
    return np.where(
        tokens[:, None] < N_SHAPES, hashed_slots, sampled_slots[tokens]
    ).astype(np.int32)


def _compute_partial_sums(
    lookups: list[WordLookupResult], vocabulary: Vocabulary, settings: QualitySettings
) -> tuple[np.ndarray, Callable[[np.ndarray], np.ndarray], np.ndarray]:
    """Return the word keys (shape ids for unknown words), a function to get their rows by index, and column totals.

    Each row holds the summed index vectors of a word's neighbours, followed by its count. Most words are too rare for
    their sums to overflow a byte, so they are accumulated in an int8 matrix.
    """
    word_codes, words = pd.factorize(
        np.concatenate([np.where(x.listed, x.keys, x.keys % N_SHAPES) for x in lookups])
    )
    word_codes = np.split(
        word_codes.astype(np.int32),
        lengths_to_offsets([len(lookup.keys) for lookup in lookups])[1:-1],
    )
    counts = np.zeros(len(words), np.int32)
    dimensions = settings.dimensions
    for lookup, codes in zip(lookups, word_codes):
        np.add.at(counts, codes[lookup.places], np.int32(1))
    is_rare = counts <= np.iinfo(np.int8).max // max(
        2 * settings.reach * settings.nonzeros, 1
    )
    tier_rows = np.where(is_rare, is_rare.cumsum(), (~is_rare).cumsum()) - 1
    tiers = [(is_rare, np.zeros((is_rare.sum(), dimensions), np.int8))]
    tiers.append(
        (~is_rare, np.zeros((len(words) - is_rare.sum(), dimensions), np.int32))
    )
    for lookup, codes in zip(lookups, word_codes):
        is_negative, axes = np.divmod(
            get_index_slots(lookup.keys, vocabulary, settings), dimensions
        )
        row_offsets = tier_rows[codes][lookup.places] * dimensions
        doc_indices = np.repeat(
            np.arange(len(lookup.bounds) - 1), np.diff(lookup.bounds)
        )
        for tier_mask, sums in tiers:
            signs = (1 - 2 * is_negative).astype(sums.dtype)
            in_tier = tier_mask[codes][lookup.places]
            for gap in range(1, settings.reach + 1):
                same_doc = doc_indices[:-gap] == doc_indices[gap:]
                left = np.flatnonzero(same_doc & in_tier[:-gap])
                right = np.flatnonzero(same_doc & in_tier[gap:]) + gap
                for positions, neighbours in (
                    (left, lookup.places[left + gap]),
                    (right, lookup.places[right - gap]),
                ):
                    flat_indices = (
                        axes.take(neighbours, axis=0) + row_offsets[positions][:, None]
                    )
                    np.add.at(
                        sums.ravel(),
                        flat_indices.ravel(),
                        signs.take(neighbours, axis=0).ravel(),
                    )

    def get_rows(indices: np.ndarray) -> np.ndarray:
        rows = np.empty((len(indices), dimensions + 1), np.int32)
        for tier_mask, sums in tiers:
            rows[tier_mask[indices], :-1] = sums[tier_rows[indices[tier_mask[indices]]]]
        rows[:, -1] = counts[indices]
        return rows

    total = sum(sums.sum(axis=0, dtype=np.int64) for _, sums in tiers)
    return words, get_rows, np.append(total, counts.sum(dtype=np.int64))


def _compress_sums(sums: np.ndarray) -> bytes:
    """Zigzag-encode, byte-shuffle and compress the sums. Most are small, so their high bytes form runs of zeros."""
    zigzag = (sums << 1) ^ (sums >> 31)
    return pa.compress(
        zigzag.ravel().view(np.uint8).reshape(-1, 4).T.tobytes(), "zstd", asbytes=True
    )


def _decompress_sums(compressed: bytes, size: int) -> np.ndarray:
    byte_planes = np.frombuffer(
        pa.decompress(compressed, 4 * size, "zstd"), np.uint8
    ).reshape(4, size)
    zigzag = np.column_stack(list(byte_planes)).ravel().view(np.uint32)
    return (zigzag >> 1).view(np.int32) ^ -(zigzag & 1).view(np.int32)


def _centre_and_normalize(
    sums: np.ndarray, counts: np.ndarray, total: np.ndarray
) -> np.ndarray:
    """Subtract each word's frequency-weighted share of the corpus ``total`` from its sums, then L2-normalize."""
    sums = sums - np.outer(counts / max(total[-1], 1), total[:-1])
    sums /= np.linalg.norm(sums, axis=1, keepdims=True).clip(1e-9)
    return sums.astype(STORED_AS)


def _rows_to_binary(matrix: np.ndarray) -> pa.Array:
    return to_binary_array(
        matrix.ravel(), np.arange(len(matrix) + 1) * matrix.shape[1]
    ).cast(pa.binary())


def pack_vectors(sums: np.ndarray, counts: np.ndarray, total: np.ndarray) -> pa.Array:
    """Encode each vector in its smallest lossless form. Most words are rare and need only 4 or 8 bits per dimension."""
    max_abs = np.where(counts < 256, np.abs(sums).max(axis=1), np.inf)
    tiers = [
        np.flatnonzero(np.digitize(max_abs, [8, 128]) == tier) for tier in range(3)
    ]
    nibbles = np.pad(
        (sums[tiers[0]] + 8).astype(np.uint8), ((0, 0), (0, sums.shape[1] % 2))
    )
    payloads = [
        nibbles[:, ::2] << 4 | nibbles[:, 1::2],
        sums[tiers[1]].astype(np.int8).view(np.uint8),
        _centre_and_normalize(sums[tiers[2]], counts[tiers[2]], total).view(np.uint8),
    ]
    packed = [
        _rows_to_binary(
            np.column_stack(
                [
                    np.full(len(indices), bits, np.uint8),
                    counts[indices].astype(np.uint8),
                    payload,
                ]
            )
        )
        for bits, indices, payload in zip((4, 8, 16), tiers, payloads)
    ]
    return pa.concat_arrays(packed).take(np.argsort(np.concatenate(tiers)))


def unpack_vectors(packed: pa.Array, total: np.ndarray) -> np.ndarray:
    """Decode the output of ``pack_vectors`` into unit vectors."""
    (data, offsets), dimensions = flatten_bytes(packed), len(total) - 1
    vectors = np.empty((len(packed), dimensions), STORED_AS)
    for bits in (4, 8, 16):
        tier_indices = np.flatnonzero(data[offsets[:-1]] == bits)
        for indices in (
            tier_indices[start : start + BATCH_ROWS]
            for start in range(0, len(tier_indices), BATCH_ROWS)
        ):
            rows = flatten_bytes(packed.take(indices))[0].reshape(len(indices), -1)
            payload = rows[:, HEADER_BYTES:]
            if bits == 4:
                payload = np.stack([payload >> 4, payload & 15], axis=2).reshape(
                    len(indices), -1
                )[:, :dimensions] - np.uint8(8)
            vectors[indices] = (
                payload.view(STORED_AS)
                if bits == 16
                else _centre_and_normalize(payload.view(np.int8), rows[:, 1], total)
            )
    return vectors


def build_context_vectors(
    docs: DataFrame,
    word_counts: DataFrame,
    vocabulary: Vocabulary,
    settings: QualitySettings,
    text_col: str = "text",
) -> DataFrame:
    """Build ``VECTORS`` rows for the words in the materialized ``word_counts`` and the shapes of all other words.

    Each vector sums the index vectors of all context words within ``reach``, subtracts the expected sum for a word of
    that frequency, and is normalized. The row with a null word holds the ``total`` that ``unpack_vectors`` needs.
    """
    table = WordTable.of(word_counts.withColumn("value", unhex(lit("01"))), "u1", 1)
    lookup_words = table.find
    width = settings.dimensions + 1
    n_shards = word_counts.count() // SHARD_WORDS + 1

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        lookups = (lookup_words(batch["source"]) for batch in slices(batches))
        while chunk := list(islice(lookups, SLICES_PER_SUM)):
            words, get_rows, total = _compute_partial_sums(chunk, vocabulary, settings)
            chunk.clear()
            shards = words // N_SHAPES % n_shards
            split_points = np.cumsum(np.bincount(shards, minlength=n_shards))[:-1]
            # Send the partial total to every shard, even empty ones, so that each can compute the corpus total.
            for shard, indices in enumerate(np.split(np.argsort(shards), split_points)):
                compressed = _compress_sums(get_rows(indices))
                yield pa.record_batch(
                    {
                        "shard": [shard],
                        "words": [words[indices]],
                        "sums": [compressed],
                        "total": [total],
                    }
                )

    def merge_partial_sums(
        shard_key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        words = pd.Index([], np.int64)
        sums = np.zeros((0, width))
        total = np.zeros(width)
        for batch in batches:
            for word_keys, compressed, partial_total in zip(
                batch["words"], batch["sums"], batch["total"]
            ):
                word_keys = word_keys.values.to_numpy()
                words = words.append(
                    pd.Index(word_keys[words.get_indexer(word_keys) < 0])
                )
                if len(words) > len(sums):
                    sums = np.pad(sums, ((0, len(words)), (0, 0)))
                sums[words.get_indexer(word_keys)] += _decompress_sums(
                    compressed.as_py(), len(word_keys) * width
                ).reshape(-1, width)
                total += partial_total.values.to_numpy()
        sums, counts = sums[: len(words), :-1], sums[: len(words), -1].astype(np.int64)
        yield pa.record_batch(
            {
                "word": words.to_numpy(),
                "amount": counts,
                "value": pack_vectors(sums, counts, total),
            }
        )
        if shard_key[0].as_py() == 0:
            yield pa.record_batch(
                {
                    "word": pa.nulls(1, pa.int64()),
                    "amount": [0],
                    "value": [total.tobytes()],
                }
            )

    sources = table.attach(
        docs.select(col(text_col).alias("text")), "text", "source"
    ).select("source")
    return (
        sources.mapInArrow(aggregate_partition, PARTIAL_SUMS_SCHEMA)
        .groupBy("shard")
        .applyInArrow(merge_partial_sums, VECTORS)
    )


@dataclass(frozen=True)
class WordVectors:
    """Unit vectors for words that occur at least twice, with fallback vectors for the ``shapes`` of all others."""

    table: WordTable
    shapes: np.ndarray

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        settings: QualitySettings = QualitySettings(),
        text_col: str = "text",
    ) -> "WordVectors":
        """Fit word vectors on the full corpus. Word shapes missing from the corpus get a zero vector."""
        with scratch_scope(docs.sparkSession) as persist_result, eager_shuffle_cleanup(
            docs.sparkSession
        ):
            word_counts = materialize(count_words(docs, text_col), "word-counts")
            repeated_words = word_counts.where("amount > 1")
            vocabulary = Vocabulary.from_counts(word_counts, settings.vocabulary)
            vectors = persist_result(
                build_context_vectors(
                    docs, repeated_words, vocabulary, settings, text_col
                ),
                "word-vectors",
            )
        is_shape = col("word").between(0, N_SHAPES - 1)
        shape_vectors = np.zeros((N_SHAPES, settings.dimensions), np.float32)
        reserved_rows = (
            vectors.where(is_shape | col("word").isNull()).toArrow().sort_by("word")
        )
        total = (
            np.frombuffer(reserved_rows["value"][-1].as_py())
            if len(reserved_rows)
            else np.zeros(settings.dimensions + 1)
        )
        shape_vectors[reserved_rows["word"].drop_null().to_numpy()] = unpack_vectors(
            reserved_rows["value"].combine_chunks()[:-1], total
        )
        table = WordTable.unpacked_by(
            vectors.where(~is_shape), lambda packed: unpack_vectors(packed, total)
        )
        return cls(table, shape_vectors)


def pool_word_vectors(words: WordLookupResult, shape_vectors: np.ndarray) -> np.ndarray:
    """Return per-document features: mean vector direction and norm, adjacent-word similarity and log word count."""
    embeddings = words.values.astype(np.float32)
    offsets = words.bounds
    embeddings[~words.listed] = shape_vectors[words.keys[~words.listed] % N_SHAPES]
    prev_indices = np.roll(words.places, 1)
    has_prev = np.ones(len(words.places) + 1, np.float32)
    has_prev[offsets] = 0

    def get_word_features(start: int, end: int) -> np.ndarray:
        vectors, prev_vectors = (
            embeddings.take(indices[start:end], axis=0)
            for indices in (words.places, prev_indices)
        )
        return np.column_stack(
            [
                vectors,
                np.einsum("ij,ij->i", vectors, prev_vectors) * has_prev[start:end],
            ]
        )

    counts = np.diff(offsets)
    means = (
        batched_segment_sums(
            get_word_features, offsets, embeddings.shape[1] + 1, BATCH_ROWS
        )
        / np.maximum(counts, 1)[:, None]
    )
    norms = np.linalg.norm(means[:, :-1], axis=1, keepdims=True)
    return np.column_stack(
        [means[:, :-1] / norms.clip(1e-9), norms, means[:, -1], np.log1p(counts)]
    )


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * logits)


def _forward(
    layers: list[np.ndarray], inputs: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    hidden_weights, hidden_bias, output_weights, output_bias = layers
    hidden = np.maximum(inputs @ hidden_weights + hidden_bias, 0)
    return hidden, hidden @ output_weights + output_bias


def _train(
    inputs: np.ndarray, labels: np.ndarray, settings: QualitySettings
) -> list[np.ndarray]:
    """Train the weights and biases of both layers with AdamW on the log loss. With no examples, every logit is 0."""
    rng = np.random.default_rng(settings.seed)
    n_features = inputs.shape[1]
    hidden_weights = rng.normal(
        0, 0.3 * n_features**-0.5, (n_features, settings.hidden)
    )
    layers = [
        hidden_weights,
        np.zeros(settings.hidden),
        np.zeros(settings.hidden),
        np.zeros(1),
    ]
    first_moments, second_moments = (
        [np.zeros_like(param) for param in layers] for _ in range(2)
    )
    for step in range(1, settings.steps + 1 if len(labels) else 0):
        batch_indices = rng.integers(len(labels), size=settings.batch)
        hidden, logits = _forward(layers, inputs[batch_indices])
        logit_grad = (_sigmoid(logits) - labels[batch_indices]) / len(batch_indices)
        hidden_grad = np.outer(logit_grad, layers[2]) * (hidden > 0)
        grads = [
            inputs[batch_indices].T @ hidden_grad,
            hidden_grad.sum(axis=0),
            logit_grad @ hidden,
            logit_grad.sum(keepdims=True),
        ]
        learning_rate = settings.learning_rate * (1 - step / (settings.steps + 1))
        for param, grad, first_moment, second_moment in zip(
            layers, grads, first_moments, second_moments
        ):
            first_moment += 0.1 * (grad - first_moment)
            second_moment += 0.001 * (grad * grad - second_moment)
            update = (
                first_moment
                / (1 - 0.9**step)
                / (np.sqrt(second_moment / (1 - 0.999**step)) + 1e-8)
            )
            param -= learning_rate * (update + settings.weight_decay * param)
    return layers


def fit_temperature(logits: np.ndarray, labels: np.ndarray) -> float:
    """Return the temperature (logit divisor) that minimizes log loss. Platt's target smoothing keeps it finite."""
    n_positives = labels.sum()
    targets = np.where(
        labels == 1,
        (n_positives + 1) / (n_positives + 2),
        1 / (len(labels) - n_positives + 2),
    )

    def log_loss(temperature: float) -> float:
        return np.sum(
            np.logaddexp(0, logits / temperature) - targets * logits / temperature
        )

    return float(min([1.0, *np.geomspace(0.1, 10, 81)], key=log_loss))


@dataclass(frozen=True)
class QualityClassifier:
    """A fitted model: word vectors, feature standardization parameters, network weights and calibration temperature."""

    words: WordVectors
    centre: np.ndarray
    spread: np.ndarray
    layers: list[np.ndarray]
    temperature: float

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        settings: QualitySettings = QualitySettings(),
        label_col: str = "quality",
        key: str = "doc_id",
        text_col: str = "text",
    ) -> "QualityClassifier":
        """Fit on 0/1 ``labels``, skipping null labels and ids. A fifth are held out to calibrate the temperature."""
        word_vectors = WordVectors.fit(docs, settings, text_col)
        shape_vectors = word_vectors.shapes
        with scratch_scope(docs.sparkSession), eager_shuffle_cleanup(docs.sparkSession):
            sample = materialize(
                sample_labelled_docs(
                    docs, labels, label_col, settings.max_examples, key, text_col
                ),
                "examples",
            )
            pooled = word_vectors.table.with_computed(
                sample,
                "text",
                lambda lookup: [
                    matrix_to_list_array(pool_word_vectors(lookup, shape_vectors))
                ],
                "pooled array<double>",
                ["text"],
            )
            examples = pooled.toArrow().sort_by("example")
        inputs = flatten_lists(examples["pooled"])[0]
        targets = examples["label"].to_numpy()
        inputs = inputs.reshape(len(targets), settings.dimensions + 3)
        mean = inputs.sum(axis=0) / max(len(targets), 1)
        std = np.sqrt(np.square(inputs - mean).sum(axis=0) / max(len(targets), 1)).clip(
            1e-3
        )
        inputs = (inputs - mean) / std
        is_held_out = examples["example"].to_numpy() % CALIBRATION_FOLDS == 0
        layers = _train(inputs[~is_held_out], targets[~is_held_out], settings)
        temperature = fit_temperature(
            _forward(layers, inputs[is_held_out])[1], targets[is_held_out]
        )
        return cls(word_vectors, mean, std, layers, temperature)

    def score(self, docs: DataFrame, text_col: str = "text") -> DataFrame:
        """Add ``score`` (the probability of label 1) and ``predicted`` (1 if the score is at least 0.5) to ``docs``.

        Null or empty text is scored as a document with no words. A model fitted without labels always scores 0.5.
        """
        shape_vectors = self.words.shapes
        mean = self.centre
        std = self.spread
        layers = self.layers
        temperature = self.temperature

        def score_batch(lookup: WordLookupResult) -> list[np.ndarray]:
            _, logits = _forward(
                layers, (pool_word_vectors(lookup, shape_vectors) - mean) / std
            )
            probabilities = _sigmoid(logits / temperature)
            return [probabilities, (probabilities >= 0.5).astype(np.int32)]

        return self.words.table.with_computed(
            docs, text_col, score_batch, "score double, predicted int"
        )
