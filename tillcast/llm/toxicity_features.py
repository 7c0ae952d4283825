"""Dense toxicity features: lexicon densities, second-person pronouns, capitalization, punctuation and obfuscation."""

import string
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tillcast.llm.arrays import lengths_to_offsets, segment_sums
from tillcast.llm.words import Words, bytes_isin, join_texts

# Common English insults and profanity, which seed the lexicon so that the model has a signal even with few labels.
COMMON_INSULTS = (
    "asshole bastard bitch crap creep cretin dumb dumbass fool freak fuck fucking idiot idiots imbecile jerk loser "
    "losers moron morons pathetic prick scum scumbag shit slut stupid ugly whore worthless"
).split()
# Second-person pronouns of English, German, French and Spanish.
SECOND_PERSON = (
    "you your yours yourself yourselves u ur du dich dir dein deine euch tu toi ton vous votre "
    "tú usted ustedes vosotros"
).split()
# Leetspeak digits and symbols, and the letters they map to.
LOOK_ALIKES = b"013457@$!*"
LOOKS_LIKE = b"oieastasiu"

LETTERS = string.ascii_letters.encode() + bytes(range(0x80, 0x100))
# Non-ASCII quotation marks, dashes, inverted marks and spaces, which would otherwise count as letters.
UNICODE_PUNCTUATION_PATTERN = r"[\x{A0}-\x{BF}\x{2010}-\x{206F}\x{3000}-\x{303F}]"
TERM_BYTES = (None, 6, 4)
WEAK, STRONG = 1, 2
CONTEXT_WINDOW_WORDS = 3
FEATURES = (
    "words",
    "insults",
    "insult_density",
    "seed_density",
    *(
        f"{tier}_{term}_density"
        for term in ("word", "long_stem", "short_stem")
        for tier in ("strong", "weak")
    ),
    "second_person_density",
    "addressed_insult_density",
    "obfuscation_rate",
    "obfuscated_insult_density",
    "capital_rate",
    "punctuation_rate",
    "exclamation_rate",
)
N_LEVELS = 64


def normalize_words(texts: pa.Array) -> tuple[Words, np.ndarray]:
    """Return lowercased words with leetspeak decoded, and a mask of words that had leetspeak between two letters."""
    data, bounds = join_texts(
        pc.utf8_lower(
            pc.replace_substring_regex(texts, UNICODE_PUNCTUATION_PATTERN, " ")
        )
    )
    is_letter = bytes_isin(data, LETTERS)
    is_leet = bytes_isin(data, LOOK_ALIKES).copy()
    is_leet[1:-1] &= is_letter[:-2] & is_letter[2:]
    is_word_byte = is_letter | is_leet | bytes_isin(data, string.digits.encode())
    words = Words.where(
        data.translate(bytes.maketrans(LOOK_ALIKES, LOOKS_LIKE)), bounds, is_word_byte
    )
    is_obfuscated = np.zeros(len(words.starts), bool)
    is_obfuscated[words.starts.searchsorted(np.flatnonzero(is_leet)) - 1] = True
    return words, is_obfuscated


def hash_terms(words: Words) -> np.ndarray:
    """Hash each word, its long stem and its short stem, returning one row per term type."""
    return np.stack(
        [
            words.hashes(n_bytes).view(np.int64) + term_type
            for term_type, n_bytes in enumerate(TERM_BYTES)
        ]
    )


def hash_whole_words(words: Sequence[str]) -> np.ndarray:
    """Normalize ``words`` and return their whole-word hashes."""
    return hash_terms(normalize_words(pa.array([" ".join(words)]))[0])[0]


def _is_in(terms: np.ndarray, value_set: np.ndarray) -> np.ndarray:
    return pc.is_in(terms, pa.array(value_set)).to_numpy(zero_copy_only=False)


def _filter_near_marked(
    mask: np.ndarray, words: Words, indices: np.ndarray
) -> np.ndarray:
    """Return the ``indices`` within ``CONTEXT_WINDOW_WORDS`` of a word flagged by ``mask`` in the same text."""
    text_ids = words.bounds.searchsorted(indices, "right") - 1
    cum_counts = lengths_to_offsets(mask)
    starts = np.maximum(indices - CONTEXT_WINDOW_WORDS, words.bounds[text_ids])
    return indices[
        cum_counts[
            np.minimum(indices + CONTEXT_WINDOW_WORDS + 1, words.bounds[text_ids + 1])
        ]
        > cum_counts[starts]
    ]


@dataclass(frozen=True)
class Lexicon:
    """Hashed seed words and learned ``terms``, with an evidence tier for each learned term."""

    seeds: np.ndarray
    terms: np.ndarray
    tiers: np.ndarray

    def features(self, texts: pa.Array) -> np.ndarray:
        """Compute one row of ``FEATURES`` per text: two counts, followed by rates per word, letter or byte."""
        words, is_obfuscated = normalize_words(texts)
        terms = hash_terms(words)
        term_indices = (
            pc.index_in(terms.ravel(), pa.array(self.terms)).fill_null(-1).to_numpy()
        )
        tiers = (
            np.append(self.tiers, 0).astype(np.int8)[term_indices].reshape(terms.shape)
        )
        is_seed = _is_in(terms[0], self.seeds)
        is_second_person = _is_in(terms[0], hash_whole_words(SECOND_PERSON))
        is_insult = is_seed | (tiers == STRONG).any(axis=0)
        is_targeted = np.zeros_like(is_insult)
        is_targeted[
            _filter_near_marked(is_second_person, words, np.flatnonzero(is_insult))
        ] = True
        tier_masks = [
            term_tiers >= min_tier
            for term_tiers in tiers
            for min_tier in (STRONG, WEAK)
        ]
        masks = [
            is_insult,
            is_seed,
            *tier_masks,
            is_second_person,
            is_targeted,
            is_obfuscated,
            is_obfuscated & is_insult,
        ]
        hits = np.stack(
            [np.diff(np.flatnonzero(mask).searchsorted(words.bounds)) for mask in masks]
        )

        data, bounds = join_texts(texts)
        charsets = (
            string.ascii_uppercase,
            string.ascii_letters,
            string.punctuation,
            "!?",
        )
        n_upper, n_letters, n_punct, n_exclamations = (
            segment_sums(bytes_isin(data, chars.encode()), bounds) for chars in charsets
        )
        style_rates = [
            n_upper / np.maximum(n_letters, 1),
            n_punct / np.diff(bounds),
            n_exclamations / np.diff(bounds),
        ]
        return np.column_stack(
            [words.counts, hits[0], *hits / np.maximum(words.counts, 1), *style_rates]
        )


def levels(features: np.ndarray) -> np.ndarray:
    """Quantize the features into ``N_LEVELS`` log-scale bins.

    Most features are 0 for most texts, so quantile bins would leave the trees no useful split thresholds.
    """
    scale = np.where(np.arange(features.shape[1]) < 2, 1, 4096)
    return np.round(4 * np.log2(1 + scale * features)).clip(max=N_LEVELS - 1)
