"""Tests for the masked language model: vocabulary, likelihoods, gradients and training on a synthetic grammar."""

import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from numpy.testing import assert_allclose

from tests.llm.support import (
    EDGE_CASE_ROWS,
    make_docs,
    make_empty_docs,
    make_edge_case_docs,
    generate_words,
)
from tillcast.llm import word_table
from tillcast.llm.masked_lm import MaskedLanguageModel, NetworkSettings, WindowNetwork
from tillcast.llm.vocabulary import N_SHAPES, Vocabulary

SMALL_SETTINGS = NetworkSettings(
    branching=33, phases=2, shard_tokens=8_000, min_batch=32
)
WORDS = sorted(set(generate_words(30, 0)))


def fluent(seed, n_words=40):
    """Generate a sequence in the synthetic grammar, advancing one or two positions through ``WORDS`` per word."""
    rng = random.Random(seed)
    positions = np.cumsum([rng.randrange(30), *rng.choices([1, 2], k=n_words - 1)])
    return [WORDS[position % len(WORDS)] for position in positions]


@pytest.fixture(scope="module")
def corpus(spark):
    return make_docs(spark, [*map(fluent, range(800)), None, ""])


@pytest.fixture(scope="module")
def model(corpus):
    return MaskedLanguageModel.fit(corpus.coalesce(2), SMALL_SETTINGS)


def reference_log_likelihood(model, text):
    network, (tokens, _) = WindowNetwork(
        model.settings, model.weights
    ), model.vocabulary.tokens(pa.array([text]))
    pad_id = len(model.vocabulary)
    padded = [pad_id, pad_id, *tokens, pad_id, pad_id]
    tables = network.embeddings.reshape(4, pad_id + 1, -1)
    total = 0.0
    for i, token in enumerate(tokens):
        hidden = np.tanh(
            sum(
                table[padded[i + offset]] for table, offset in zip(tables, (0, 1, 3, 4))
            )
        )
        hidden[-1] = 1
        group, member = divmod(int(token), model.settings.branching)
        for layer, target in ((-1, group), (group, member)):
            logits = hidden @ network.outputs[layer]
            total += float(logits[target] - np.logaddexp.reduce(logits))
        total -= np.log(model.vocabulary.variety[token])
    return total


def test_vocabulary_counts_all_words(spark):
    texts = [generate_words(300, seed, "abc") for seed in range(20)]
    vocabulary = Vocabulary.fit(make_docs(spark, texts), N_SHAPES + 10)
    counts = Counter(sum(texts, []))
    assert vocabulary.counts[N_SHAPES:].tolist() == [
        count for _, count in counts.most_common(10)
    ]
    tokens, _ = vocabulary.tokens(pa.array(list(counts)))
    assert (
        np.bincount(tokens, list(counts.values())).tolist()
        == vocabulary.counts.tolist()
    )
    assert np.bincount(tokens).clip(1).tolist() == vocabulary.variety.tolist()


def test_target_token_is_masked_and_gradient_matches_finite_differences():
    settings = NetworkSettings(hidden=4, branching=3)
    rng = np.random.default_rng(0)
    weights = rng.normal(size=len(WindowNetwork(settings).weights))
    network = WindowNetwork(settings, weights)
    stream = rng.integers(9, size=30)
    positions = np.arange(2, 28)
    log_probs = [
        network.log_probabilities(np.array([1, 9, token, 4, 2]), np.array([2]))
        for token in range(9)
    ]
    assert np.exp(log_probs).sum() == pytest.approx(1)

    def loss(delta):
        return (
            -WindowNetwork(settings, weights + delta)
            .log_probabilities(stream, positions)
            .sum()
        )

    numerical_gradient = [
        (loss(step) - loss(-step)) / 2e-6 for step in 1e-6 * np.eye(len(weights))
    ]
    assert_allclose(network.gradient(stream, positions), numerical_gradient, atol=1e-5)


def test_held_out_fluent_texts_have_lower_perplexity_than_shuffled_reversed_and_oov_texts(
    spark, model
):
    good = [fluent(seed) for seed in range(1000, 1020)]
    bad = [
        *(random.Random(0).sample(text, len(text)) for text in good),
        good[0][::-1],
        generate_words(40, 7, "xyz"),
    ]
    perplexities = [
        row.perplexity
        for row in model.score(make_docs(spark, good + bad).coalesce(1)).collect()
    ]
    assert max(perplexities[:20]) < 4
    assert min(perplexities[20:]) > len(WORDS)


def test_log_likelihood_sums_over_all_tokens(spark, model):
    texts = [
        " ".join(words)
        for words in (fluent(1, 1), fluent(2, 5_000), generate_words(9, 3))
    ]
    actual = [
        row.log_likelihood
        for row in model.score(make_docs(spark, texts).coalesce(1)).collect()
    ]
    assert_allclose(
        actual, [reference_log_likelihood(model, text) for text in texts], rtol=1e-4
    )


@pytest.mark.parametrize(
    "room",
    [word_table.MAX_BROADCAST_BYTES, 2_900, 0],
    ids=["broadcast", "both", "joined"],
)
def test_rare_word_probability_is_proportional_to_frequency_within_shape(
    spark, monkeypatch, room
):
    monkeypatch.setattr(word_table, "MAX_BROADCAST_BYTES", room)
    rare_counts = {"walking": 9, "talking": 3, "singing": 2, "ringing": 1}
    common_words = [f"{i}x" for i in range(70)] * 10
    model = MaskedLanguageModel.fit(
        make_docs(spark, [common_words, list(Counter(rare_counts).elements())]),
        SMALL_SETTINGS,
    )
    texts = [*rare_counts, "unknowing", "talking", None]
    actual = [
        row.log_likelihood
        for row in sorted(model.score(make_docs(spark, texts).coalesce(2)).collect())
    ]
    padded_input = model.vocabulary.padded(
        *model.vocabulary.tokens(pa.array(["walking"])), SMALL_SETTINGS.reach
    )
    shape_log_prob = WindowNetwork(SMALL_SETTINGS, model.weights).log_probabilities(
        *padded_input
    )
    assert_allclose(
        np.exp(actual[:-1] - shape_log_prob),
        np.array([9, 3, 2, 1, 1, 3]) / 15,
        rtol=1e-4,
    )
    assert actual[-1] == 0


def test_fit_is_independent_of_partitioning(corpus, model, configure):
    configure("spark.sql.shuffle.partitions", 3)
    assert_allclose(
        MaskedLanguageModel.fit(corpus.repartition(3), SMALL_SETTINGS).weights,
        model.weights,
        atol=1e-4,
    )


def test_handles_edge_case_rows_and_empty_corpus(spark):
    untrained = MaskedLanguageModel.fit(make_empty_docs(spark), SMALL_SETTINGS)
    rows = untrained.score(make_edge_case_docs(spark, "perplexity", "tokens")).collect()
    assert [(row.doc_id, row.n_tokens) for row in rows] == [
        (doc_id, len((text or "").split())) for doc_id, text in EDGE_CASE_ROWS
    ]
    assert {row[-3:] for row in rows[:3]} == {(0, 0, None)}
    assert all(
        row.log_likelihood < 0 and row.perplexity > 1 and row.tokens == "mine"
        for row in rows[3:]
    )
    assert untrained.score(make_empty_docs(spark)).collect() == []
