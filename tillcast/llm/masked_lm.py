"""Document scoring by masked pseudo-likelihood.

A small network predicts each token from its left and right context. The log-probabilities of a document's tokens sum
to its pseudo-log-likelihood (Salazar et al., "Masked Language Model Scoring", 2020). The network is trained on every
token in the corpus: in each phase, one replica per shard is trained in parallel and the weight updates are averaged.

The vocabulary consists of the most frequent words, plus word shapes for the rest. A final level distinguishes any
number of words with the same shape by their corpus counts, as in a class-based model (Brown et al., 1992).
"""

import math
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, lpad, pmod, unhex, xxhash64

from tillcast.llm.arrays import (
    to_binary_array,
    flatten_bytes,
    find_run_offsets,
    batched_segment_sums,
)
from tillcast.llm.frames import (
    CELLS_SCHEMA,
    to_sparse_cells,
    sum_cells,
    sanitize_text,
    with_computed,
)
from tillcast.llm.vocabulary import Vocabulary, count_words
from tillcast.llm.word_table import WordLookupResult, WordTable
from tillcast.sources.storage import materialize, scratch_scope

SCORES_SCHEMA = "n_tokens long, log_likelihood double, perplexity double"
SCORING_BATCH_SIZE = 4096
# Weights are clipped so that no logit exceeds this value, which keeps exp() finite in single precision.
MAX_LOGIT = 80.0


@dataclass(frozen=True)
class NetworkSettings:
    """Hyperparameters for a two-level softmax over ``branching ** 2`` tokens, given ``reach`` tokens on each side.

    The corpus is partitioned into ``phases``, and each phase into shards of about ``shard_tokens`` tokens. Each shard
    is trained for up to ``shard_steps`` steps with a batch size of at least ``min_batch``. Training is deterministic
    given the data and these settings.
    """

    reach: int = 2
    hidden: int = 16
    branching: int = 64
    phases: int = 4
    shard_tokens: int = 2_000_000
    shard_steps: int = 400
    min_batch: int = 128
    learning_rate: float = 0.15
    seed: int = 0


class WindowNetwork:
    """A network that sums one embedding per context position into a tanh layer, followed by a hierarchical softmax.

    The softmax predicts a group and then a token within it. The last hidden unit is fixed at 1 to supply the biases.
    """

    def __init__(self, settings: NetworkSettings, weights: np.ndarray | None = None):
        branching = settings.branching
        hidden_size = settings.hidden
        radius = settings.reach
        self.settings = settings
        n_inputs = branching**2 + 1
        self.offsets = np.array([*range(-radius, 0), *range(1, radius + 1)])[:, None]
        self.table_starts = n_inputs * np.arange(2 * radius)[:, None]
        n_embedding_params = 2 * radius * n_inputs * hidden_size
        n_params = n_embedding_params + (branching + 1) * hidden_size * branching
        self.weights = np.zeros(n_params, np.float32) if weights is None else weights
        self.embeddings = self.weights[:n_embedding_params].reshape(-1, hidden_size)
        self.outputs = self.weights[n_embedding_params:].reshape(
            branching + 1, hidden_size, branching
        )

    @classmethod
    def from_counts(
        cls, settings: NetworkSettings, counts: np.ndarray
    ) -> "WindowNetwork":
        """Initialize a network with small random weights and biases that match the token frequencies."""
        network = cls(settings)
        network.weights[:] = np.random.default_rng(settings.seed).normal(
            0, 0.05, len(network.weights)
        )
        counts_by_group = counts.reshape(settings.branching, -1) + 0.1
        biases = np.log(np.vstack([counts_by_group, counts_by_group.sum(axis=1)]))
        network.outputs[:, -1] = (
            biases
            - biases.max(axis=1, keepdims=True)
            + 0.8 * MAX_LOGIT / settings.hidden
        )
        network.clip()
        return network

    def clip(self) -> None:
        """Clip the output weights so that no logit exceeds ``MAX_LOGIT`` in magnitude."""
        limit = MAX_LOGIT / self.settings.hidden
        np.clip(self.outputs, -limit, limit, out=self.outputs)

    def _forward(self, stream: np.ndarray, positions: np.ndarray):
        """Run the forward pass. ``positions`` must be sorted by token so that each group's rows are contiguous."""
        groups, members = np.divmod(stream[positions], self.settings.branching)
        inputs = stream[positions + self.offsets] + self.table_starts
        hidden = np.tanh(self.embeddings.take(inputs, axis=0).sum(axis=0))
        hidden[:, -1] = 1
        run_offsets = find_run_offsets(groups).tolist()
        layers = [
            (0, -1, slice(None)),
            *(
                (1, groups[start], slice(start, end))
                for start, end in zip(run_offsets, run_offsets[1:])
            ),
        ]
        exp_logits = np.empty(
            (2, len(positions), self.settings.branching), hidden.dtype
        )
        for level, layer, rows in layers:
            np.dot(hidden[rows], self.outputs[layer], out=exp_logits[level, rows])
        np.exp(exp_logits, out=exp_logits)
        target_idx = (
            [[0], [1]],
            np.arange(len(positions)),
            np.stack([groups, members]),
        )
        return (
            inputs,
            hidden,
            layers,
            exp_logits,
            exp_logits @ np.ones(exp_logits.shape[2], exp_logits.dtype),
            target_idx,
        )

    def log_probabilities(
        self, stream: np.ndarray, positions: np.ndarray
    ) -> np.ndarray:
        """Return the log-probability of the masked token at each position, given its context."""
        order = np.argsort(stream[positions], kind="stable")
        log_probs = np.empty(len(positions))
        *_, exp_logits, normalizers, target_idx = self._forward(
            stream, positions[order]
        )
        log_probs[order] = (np.log(exp_logits[target_idx]) - np.log(normalizers)).sum(
            axis=0
        )
        return log_probs

    def gradient(self, stream: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Compute the gradient of the summed negative log-probabilities."""
        positions = positions[np.argsort(stream[positions], kind="stable")]
        inputs, hidden, layers, logit_grads, normalizers, target_idx = self._forward(
            stream, positions
        )
        logit_grads /= normalizers[:, :, None]
        logit_grads[target_idx] -= 1
        grads = WindowNetwork(self.settings, np.zeros_like(self.weights))
        hidden_grads = np.zeros_like(hidden)
        for level, layer, rows in layers:
            np.dot(hidden[rows].T, logit_grads[level, rows], out=grads.outputs[layer])
            hidden_grads[rows] += logit_grads[level, rows] @ self.outputs[layer].T
        hidden_grads *= 1 - hidden * hidden
        for rows in inputs * hidden.shape[1]:
            np.add.at(
                grads.weights,
                (rows[:, None] + np.arange(hidden.shape[1])).ravel(),
                hidden_grads.ravel(),
            )
        return grads.weights

    def train(
        self, stream: np.ndarray, positions: np.ndarray, learning_rate: float
    ) -> None:
        """Train for one epoch with AdaGrad, processing the positions in random order."""
        positions = np.random.default_rng(self.settings.seed).permutation(positions)
        batch_size = max(
            self.settings.min_batch,
            math.ceil(len(positions) / self.settings.shard_steps),
        )
        squared_grad_sums = np.ones_like(self.weights)
        for start in range(0, len(positions), batch_size):
            grads = self.gradient(stream, positions[start : start + batch_size])
            squared_grad_sums += grads * grads
            self.weights -= learning_rate * grads / np.sqrt(squared_grad_sums)
            self.clip()


def _build_vocabulary_and_counts(
    docs: DataFrame, vocab_size: int, text: str
) -> tuple[Vocabulary, WordTable]:
    """Build the vocabulary and a word count lookup table. Counts default to 1, so words seen once are not stored."""
    with scratch_scope(docs.sparkSession) as materialize_output:
        word_counts = materialize(count_words(docs, text), "word-counts")
        repeated_words = word_counts.where("amount > 1").withColumn(
            "value", unhex(lpad(F.hex("amount"), 16, "0"))
        )
        return Vocabulary.from_counts(word_counts, vocab_size), WordTable.of(
            materialize_output(repeated_words, "repeated-words"), ">i8", 1
        )


@dataclass(frozen=True)
class MaskedLanguageModel:
    """A masked language model consisting of a vocabulary, corpus word counts and ``WindowNetwork`` weights."""

    settings: NetworkSettings
    vocabulary: Vocabulary
    word_counts: WordTable
    weights: np.ndarray

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        settings: NetworkSettings = NetworkSettings(),
        text: str = "text",
    ) -> "MaskedLanguageModel":
        """Train on every token of the deduplicated texts. An empty corpus leaves the initial weights unchanged."""
        vocabulary, word_counts = _build_vocabulary_and_counts(
            docs, settings.branching**2, text
        )
        model = cls(
            settings,
            vocabulary,
            word_counts,
            WindowNetwork.from_counts(settings, vocabulary.counts).weights,
        )

        def pack_tokens(texts: pa.Array) -> list[pa.Array]:
            tokens, offsets = vocabulary.tokens(texts)
            return [
                to_binary_array(tokens.view(np.uint8), tokens.itemsize * offsets).cast(
                    pa.binary()
                )
            ]

        packed = with_computed(
            docs.select(text),
            sanitize_text(text),
            pack_tokens,
            "tokens binary",
            drop=[text],
        ).distinct()
        packed = packed.withColumn(
            "phase", pmod(xxhash64("tokens"), lit(settings.phases))
        )
        n_shards = max(
            1,
            math.ceil(
                vocabulary.counts.sum() / settings.phases / settings.shard_tokens
            ),
        )
        with scratch_scope(docs.sparkSession):
            packed = materialize(packed, "packed-tokens", partition_by=["phase"])
            for phase in range(settings.phases):
                learning_rate = settings.learning_rate / math.sqrt(phase + 1)
                model = model._trained(
                    packed.where(col("phase") == phase), n_shards, learning_rate
                )
        return model

    def _trained(
        self, packed: DataFrame, n_shards: int, learning_rate: float
    ) -> "MaskedLanguageModel":
        settings = self.settings
        vocabulary = self.vocabulary
        weights = self.weights

        def train_shard(shard: pa.Table) -> pa.Table:
            data, offsets = flatten_bytes(shard["tokens"].combine_chunks().sort())
            stream, positions = vocabulary.padded(
                data.view(np.uint16), offsets // 2, settings.reach
            )
            network = WindowNetwork(settings, weights.copy())
            network.train(stream, positions, learning_rate)
            # The appended element sums to the total token count, the denominator for averaging the weight updates.
            return pa.table(
                to_sparse_cells(
                    np.append(network.weights - weights, np.float32(1)) * len(positions)
                )
            )

        shards = packed.select(
            pmod(F.hash("tokens"), lit(n_shards)).alias("shard"), "tokens"
        ).groupBy("shard")
        update_sums = sum_cells(
            shards.applyInArrow(train_shard, CELLS_SCHEMA), (len(weights) + 1,)
        )
        return replace(
            self,
            weights=weights
            + (update_sums[:-1] / max(update_sums[-1], 1)).astype(np.float32),
        )

    def score(self, docs: DataFrame, text: str = "text") -> DataFrame:
        """Add ``n_tokens``, the total ``log_likelihood`` and the per-token pseudo-``perplexity`` to ``docs``.

        A rare word's probability is that of its shape, scaled by the word's share of the shape's occurrences. Unseen
        words are given a count of 1. Texts that are null or contain no words get 0, 0 and null, respectively.
        """
        settings = self.settings
        vocabulary = self.vocabulary
        weights = self.weights

        def score_batch(words: WordLookupResult) -> list:
            network = WindowNetwork(settings, weights)
            tokens = vocabulary.tokens_of(words.keys)
            offsets = words.bounds
            emission_log_probs = np.log(
                words.values[:, 0].clip(1) / vocabulary.counts[tokens].clip(1)
            )[words.places]
            stream, positions = vocabulary.padded(
                tokens[words.places], offsets, settings.reach
            )

            def compute_log_probs(start: int, end: int) -> np.ndarray:
                return (
                    network.log_probabilities(stream, positions[start:end])
                    + emission_log_probs[start:end]
                )[:, None]

            log_likelihoods = batched_segment_sums(
                compute_log_probs, offsets, 1, SCORING_BATCH_SIZE
            )[:, 0]
            n_tokens = np.diff(offsets)
            return [
                n_tokens,
                log_likelihoods,
                pa.array(
                    np.exp(-log_likelihoods / np.maximum(n_tokens, 1)),
                    mask=n_tokens == 0,
                ),
            ]

        return self.word_counts.with_computed(docs, text, score_batch, SCORES_SCHEMA)
