"""Language identification using error-correcting output codes (ECOC).

Each language has a codeword, and each bit of the code has a binary naive Bayes classifier over hashed byte n-grams.
A text is assigned the language whose codeword has the lowest loss against the classifiers' margins, with each bit
weighted by its accuracy for that language.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import array_position, col, lit, xxhash64

from tillcast.llm.arrays import (
    flatten_lists,
    matrix_to_list_array,
    batched_segment_sums,
)
from tillcast.llm.frames import (
    CELLS_SCHEMA,
    to_sparse_cells,
    filter_texts,
    slices,
    sum_cells,
    sanitize_text,
    uniform,
    with_computed,
)
from tillcast.llm.words import join_texts

UNDETERMINED = "und"
MAX_LANGUAGES = 256
NGRAM_SIZES = (2, 3, 4)
BUCKET_BITS = 16
BATCH_BYTES = 1 << 15
SMOOTHING = 0.1
# ASCII digits, punctuation and whitespace say little about the language, so each is mapped to a space.
LETTERS_ONLY_TABLE = bytes(
    byte if byte >= 0x80 or chr(byte).isalpha() else 0x20 for byte in range(256)
)
PACKED_SPACES = np.uint32(0x20202020)
PREDICTION_SCHEMA = "lang_pred string, score double, ambiguous boolean"


def build_codewords(n_languages: int) -> np.ndarray:
    """Build one +1/-1 codeword per language: an exhaustive code for up to five languages, otherwise a Hadamard code.

    Any two codewords differ in at least half of their bits.
    """
    if n_languages <= 5:
        bits = (
            np.arange(1, 1 << max(n_languages - 1, 0))[None, :]
            >> np.arange(n_languages)[:, None]
        )
    else:
        common_bits = (
            np.arange(1, 1 << (n_languages - 1).bit_length())[None, :]
            & np.arange(n_languages)[:, None]
        )
        bits = sum(common_bits >> shift for shift in range(n_languages.bit_length()))
    return 1.0 - 2.0 * (bits & 1)


class _HashedNgrams:
    """Hashed n-grams starting at each byte of a batch of texts. All-space n-grams map to bucket 0."""

    def __init__(self, texts: pa.Array):
        padded = pc.binary_join_element_wise(
            pc.utf8_lower(texts).cast(pa.string()), " " * (max(NGRAM_SIZES) - 2), ""
        )
        data, self.bounds = join_texts(padded)
        self._windows = np.ndarray(
            self.bounds[-1], "<u4", data.translate(LETTERS_ONLY_TABLE), strides=(1,)
        )
        self._padding = np.subtract.outer(
            self.bounds[1:], np.arange(1, max(NGRAM_SIZES) - 1)
        ).ravel()

    def buckets(self, start: int, end: int) -> Iterator[np.ndarray]:
        windows = self._windows[start:end] ^ PACKED_SPACES
        # Mask n-grams that start in a text's padding, as they would cross into the next text.
        windows[
            self._padding[(self._padding >= start) & (self._padding < end)] - start
        ] = 0
        for size in NGRAM_SIZES:
            hashes = (windows & np.uint32((1 << 8 * size) - 1)) * np.uint32(
                0x9E3779B1 + 0x0632BE5A * size
            )
            yield (hashes >> np.uint32(32 - BUCKET_BITS)).astype(np.intp)

    def counts(self) -> np.ndarray:
        counts = np.zeros(1 << BUCKET_BITS, np.int64)
        for start in range(0, self.bounds[-1], 8 * BATCH_BYTES):
            for buckets in self.buckets(start, start + 8 * BATCH_BYTES):
                counts += np.bincount(buckets, minlength=len(counts))
        return counts

    def margins(self, weights: np.ndarray) -> np.ndarray:
        """Return each classifier's log-odds divided by sqrt(text length), so confidence grows slowly with length."""

        def compute_log_odds(start: int, end: int) -> np.ndarray:
            return sum(
                weights.take(buckets, axis=0) for buckets in self.buckets(start, end)
            )

        return (
            batched_segment_sums(
                compute_log_odds, self.bounds, weights.shape[1], BATCH_BYTES
            )
            / np.sqrt(np.diff(self.bounds))[:, None]
        )


def _compute_bit_weights(counts: np.ndarray, code: np.ndarray) -> np.ndarray:
    """Compute each n-gram's log-odds per bit, modeling each binary class as a uniform mixture of its languages."""
    counts[:, 0] = 0
    frequencies = counts / np.maximum(counts.sum(axis=1, keepdims=True), 1)
    pos_probs, neg_probs = (
        frequencies.T @ (mask / mask.sum(axis=0)) + SMOOTHING / counts.shape[1]
        for mask in (code > 0, code < 0)
    )
    return np.ascontiguousarray(np.log(pos_probs / neg_probs), np.float32)


def _compute_codeword_losses(
    margins: np.ndarray, code: np.ndarray, decoder_weights: np.ndarray
) -> np.ndarray:
    """Compute the weighted logistic loss of each codeword as an (n_texts, n_languages) matrix."""
    return (
        np.logaddexp(0, -margins) @ (decoder_weights * (code > 0)).T
        + np.logaddexp(0, margins) @ (decoder_weights * (code < 0)).T
    )


def _losses_to_probabilities(
    losses: np.ndarray, inverse_temperature: float
) -> np.ndarray:
    exp_logits = np.exp(
        inverse_temperature * (losses.min(axis=1, keepdims=True) - losses)
    )
    return exp_logits / exp_logits.sum(axis=1, keepdims=True)


@dataclass(frozen=True)
class LanguageIdentifier:
    """An ECOC language classifier.

    ``code`` holds the codewords, ``weights`` the per-bit classifiers, ``trust`` the decoder weight of each bit per
    language, and ``sharpness`` the inverse temperature used for calibration.
    """

    languages: list[str]
    code: np.ndarray
    weights: np.ndarray
    trust: np.ndarray
    sharpness: float = 1.0

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        calibration_docs: int = 10_000,
        text: str = "text",
        label: str = "lang",
    ) -> "LanguageIdentifier":
        """Fit the model on the n-gram counts of all labeled rows.

        The decoder weights and calibration use at most ``calibration_docs`` of those rows, sampled evenly across
        languages. A model fitted on one language predicts it for every text; with no languages it predicts ``und``.
        """
        labeled_docs = docs.select(
            col(label).cast("string").alias("language"),
            sanitize_text(text).alias("text"),
        ).dropna()
        doc_counts = dict(
            labeled_docs.groupBy("language")
            .count()
            .orderBy("language")
            .limit(MAX_LANGUAGES + 1)
            .collect()
        )
        if len(doc_counts) > MAX_LANGUAGES:
            raise ValueError(
                f"Column {label} holds more than {MAX_LANGUAGES} languages."
            )
        languages = list(doc_counts)
        code = build_codewords(len(doc_counts))
        shape = (len(languages), 1 << BUCKET_BITS)
        if len(languages) < 2:
            return cls(languages, code, np.zeros((shape[1], 0), np.float32), code)
        labeled_docs = labeled_docs.withColumn(
            "language", array_position(lit(languages), col("language")).cast("int") - 1
        )

        def count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            counts = np.zeros(shape, np.int64)
            for batch in slices(batches):
                labels = batch["language"].to_numpy()
                for language in np.unique(labels):
                    counts[language] += _HashedNgrams(
                        batch["text"].filter(labels == language)
                    ).counts()
            yield to_sparse_cells(counts)

        weights = _compute_bit_weights(
            sum_cells(labeled_docs.mapInArrow(count_ngrams, CELLS_SCHEMA), shape), code
        )
        fractions = lit(
            [
                calibration_docs / len(doc_counts) / n_docs
                for n_docs in doc_counts.values()
            ]
        )
        sample = labeled_docs.where(uniform("text") < fractions[col("language")])
        return cls(
            languages,
            code,
            weights,
            *_fit_decoder(sample, calibration_docs, code, weights),
        )

    def predict(
        self, docs: DataFrame, min_prob_gap: float = 0.1, text: str = "text"
    ) -> DataFrame:
        """Add ``lang_pred``, its probability ``score`` and an ``ambiguous`` flag to ``docs``.

        A prediction is ambiguous if the top two probabilities differ by less than ``min_prob_gap``. Ties go to the
        first language in sort order. Null texts and texts without letters get ``und`` with score 0 and are ambiguous.
        """
        return with_computed(
            docs,
            sanitize_text(text),
            lambda texts: self._decode(texts, min_prob_gap),
            PREDICTION_SCHEMA,
        )

    def keep_identified(
        self,
        docs: DataFrame,
        languages: Sequence[str] | None = None,
        min_prob_gap: float = 0.1,
        text: str = "text",
    ) -> DataFrame:
        """Filter to rows with an unambiguous prediction, restricted to ``languages`` if given. Adds no columns."""
        allowed_languages = list(self.languages if languages is None else languages)

        def is_identified(texts: pa.Array) -> np.ndarray:
            predictions, _, ambiguous = self._decode(texts, min_prob_gap)
            return np.isin(predictions, allowed_languages) & ~ambiguous

        return filter_texts(docs, text, is_identified)

    def _decode(self, texts: pa.Array, min_prob_gap: float) -> list[np.ndarray]:
        probs = np.zeros((len(texts), len(self.languages) + 2))
        if self.languages:
            has_letters = pc.match_substring_regex(texts, r"\p{L}").to_numpy(
                zero_copy_only=False
            )
            losses = _compute_codeword_losses(
                _HashedNgrams(texts).margins(self.weights), self.code, self.trust
            )
            probs[:, 2:] = (
                _losses_to_probabilities(losses, self.sharpness) * has_letters[:, None]
            )
        second_prob, top_prob = np.sort(probs, axis=1)[:, -2:].T
        predictions = np.array([UNDETERMINED, UNDETERMINED, *self.languages], object)[
            probs.argmax(axis=1)
        ]
        return [
            predictions,
            top_prob,
            (top_prob - second_prob < min_prob_gap) | (top_prob == 0),
        ]


def _fit_decoder(
    sample: DataFrame, limit: int, code: np.ndarray, weights: np.ndarray
) -> tuple[np.ndarray, float]:
    """Fit the decoder weights (bit accuracy, normalized per language) and the softmax inverse temperature."""

    def compute_margins(texts: pa.Array) -> list[pa.Array]:
        return [matrix_to_list_array(_HashedNgrams(texts).margins(weights))]

    scored = with_computed(
        sample, col("text"), compute_margins, "margins array<double>", drop=["text"]
    )
    scored = scored.distinct().orderBy(xxhash64("margins")).limit(limit).toArrow()
    labels = scored["language"].to_numpy()
    margins = flatten_lists(scored["margins"])[0].reshape(len(labels), code.shape[1])
    correct_counts = np.ones_like(code)
    np.add.at(correct_counts, labels, margins * code[labels] > 0)
    decoder_weights = correct_counts / correct_counts.sum(axis=1, keepdims=True)
    losses = _compute_codeword_losses(margins, code, decoder_weights)
    one_hot_labels = np.eye(len(code))[labels]
    # Use squared error because, unlike log loss, it is not dominated by a few mislabeled texts.
    candidates = np.geomspace(0.25, 16, 25)
    return decoder_weights, min(
        candidates,
        key=lambda scale: np.square(
            _losses_to_probabilities(losses, scale) - one_hot_labels
        ).sum(),
    )
