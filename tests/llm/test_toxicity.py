"""Tests for toxicity features against hand-computed values, and for the classifier on synthetic insults."""

import random

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.support import (
    EDGE_CASE_ROWS,
    make_docs,
    make_empty_docs,
    make_edge_case_docs,
    generate_words,
)
from tillcast.llm.toxicity import ToxicityClassifier, ToxicitySettings
from tillcast.llm.toxicity_features import (
    FEATURES,
    N_LEVELS,
    STRONG,
    WEAK,
    Lexicon,
    levels,
    hash_whole_words,
)
from tillcast.sources.storage import local_table

LABELS_SCHEMA = "doc_id long, toxic int"
INSULTS = ["zorkhead", "quibbit", "snurlop"]


def remark(seed):
    """Generate a random word list that contains insults when ``seed`` is a multiple of four."""
    rng = random.Random(seed)
    words = rng.choices(generate_words(300, 0), k=rng.randint(20, 80)) + rng.choices(
        INSULTS, k=0 if seed % 4 else 2
    )
    return rng.sample(words, len(words))


@pytest.fixture(scope="module")
def model(spark):
    # Near-duplicates of one toxic text must not cause its benign words to be learned as toxic.
    spam = [
        [*generate_words(60, 5, "lmnop"), "zorkhead", "quibbit", str(i)]
        for i in range(150)
    ]
    labels = [
        *((doc_id, int(doc_id % 4 == 0 or doc_id >= 400)) for doc_id in range(550)),
        (0, 1),
        (1, None),
        (None, 1),
        (550, 0),
    ]
    docs = make_docs(spark, [*map(remark, range(400)), *spam, None]).coalesce(2)
    return ToxicityClassifier.fit(
        docs, local_table(spark, labels, LABELS_SCHEMA), ToxicitySettings(trees=5)
    )


def test_features_match_hand_computed_values():
    lexicon = Lexicon(
        hash_whole_words(["zorkhead"]),
        hash_whole_words(["quibbit", "meh"]),
        np.array([STRONG, WEAK]),
    )
    texts = ["YOU «z0rkhead»!! meh, a b c quibbit$$$ 10", "you", "quibbit", ""]
    first, _, third, empty = (
        dict(zip(FEATURES, row, strict=True))
        for row in lexicon.features(pa.array(texts))
    )
    assert {name: value for name, value in first.items() if value} == pytest.approx(
        {
            "words": 8,
            "insults": 2,
            "insult_density": 2 / 8,
            "seed_density": 1 / 8,
            "strong_word_density": 1 / 8,
            "weak_word_density": 2 / 8,
            "second_person_density": 1 / 8,
            "addressed_insult_density": 1 / 8,
            "obfuscation_rate": 1 / 8,
            "obfuscated_insult_density": 1 / 8,
            "capital_rate": 3 / 23,
            "punctuation_rate": 6 / 44,
            "exclamation_rate": 2 / 44,
        }
    )
    assert third["addressed_insult_density"] == 0
    assert not any(empty.values())
    assert levels(np.array([[10**9, 0, 1]])).tolist() == [[N_LEVELS - 1, 0, 48]]


def test_classifies_held_out_texts_using_insults_learned_from_labels(spark, model):
    rows = model.score(
        make_docs(spark, map(remark, range(1000, 1200))).coalesce(1)
    ).collect()
    assert [row.predicted for row in rows] == [1, 0, 0, 0] * 50
    assert np.mean([row.score for row in rows]) == pytest.approx(0.25, abs=0.03)


def test_drops_docs_with_obfuscated_insults_and_keeps_docs_with_benign_spam_words(
    spark, model
):
    docs = make_docs(
        spark,
        [[*remark(1), "Z0RKH3AD!", "qu1bb!t"], generate_words(60, 5, "lmnop"), None],
    )
    assert [row.doc_id for row in model.drop_toxic(docs).collect()] == [1, 2]


def test_handles_edge_case_rows(spark, model):
    colliding_columns = (
        "features",
        "prediction",
        "probability",
        "rawPrediction",
        "label",
        "_raw",
        "_probability",
        "_score",
    )
    docs = make_edge_case_docs(spark, "score", *colliding_columns)
    rows = model.score(docs).collect()
    assert [row[:-2] for row in rows] == [
        (*row, *["mine"] * len(colliding_columns)) for row in EDGE_CASE_ROWS
    ]
    assert all(0 <= row.score < 0.5 and row.predicted == 0 for row in rows)
    assert model.drop_toxic(docs).collect() == docs.collect()
    assert model.score(make_empty_docs(spark)).collect() == []


def test_predicts_non_toxic_without_toxic_training_examples(spark):
    model = ToxicityClassifier.fit(
        make_empty_docs(spark), local_table(spark, [], LABELS_SCHEMA)
    )
    assert model.score(make_docs(spark, ["zorkhead"])).first()[-2:] == (0, 0)
