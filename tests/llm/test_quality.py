"""Tests for random indexing against a naive reference, and for the quality classifier on synthetic texts."""

import random
import tracemalloc
from collections import Counter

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
from tillcast.llm import quality, word_table
from tillcast.llm.arrays import to_list_array
from tillcast.llm.frames import sample_labelled_docs
from tillcast.llm.quality import QualityClassifier, QualitySettings, WordVectors
from tillcast.llm.vocabulary import N_SHAPES, Vocabulary, compute_word_keys
from tillcast.sources.storage import local_table

LABELS_SCHEMA = "doc_id long, quality int"


def text_of_kind(seed):
    """Generate prose for even seeds, and either spam with a separate vocabulary or repetitive text for odd seeds."""
    rng = random.Random(seed)
    words = rng.choices(
        generate_words(80, 1 if seed % 4 == 1 else 0), k=rng.randint(30, 90)
    )
    return [word for word in words[:10] for _ in range(6)] if seed % 4 == 3 else words


@pytest.fixture(scope="module")
def corpus(spark):
    return make_docs(spark, map(text_of_kind, range(500))).coalesce(2)


@pytest.fixture(scope="module")
def model(spark, corpus):
    labels = [
        *((doc_id, 1 - doc_id % 2) for doc_id in range(300)),
        (0, 1),
        (400, None),
        (None, 1),
        (9_999, 0),
    ]
    return QualityClassifier.fit(corpus, local_table(spark, labels, LABELS_SCHEMA))


def test_partial_sums_use_under_200_bytes_per_rare_word():
    in_table = np.ones(5_000, bool)
    indices = np.arange(5_000, dtype=np.int32)
    keys = (N_SHAPES + np.arange(200_000)).reshape(-1, 5_000)
    batches = [
        word_table.WordLookupResult(
            batch_keys, in_table, in_table[:, None], indices, np.array([0, 5_000])
        )
        for batch_keys in keys
    ]
    vocabulary = Vocabulary(np.zeros(0, np.int64), np.ones(N_SHAPES), np.ones(N_SHAPES))
    tracemalloc.start()
    try:
        words, *_ = quality._compute_partial_sums(
            batches, vocabulary, QualitySettings()
        )
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert len(words) == keys.size
    assert peak_bytes < 200 * keys.size


@pytest.mark.parametrize(
    "room", [word_table.MAX_BROADCAST_BYTES, 3_000], ids=["broadcast", "mostly joined"]
)
def test_repeated_words_accumulate_index_vectors_of_all_context_words(
    spark, monkeypatch, room
):
    monkeypatch.setattr(word_table, "MAX_BROADCAST_BYTES", room)
    monkeypatch.setattr(quality, "SHARD_WORDS", 2_000)
    rare_words = [f"w{number}ing" for number in range(9_000)]
    texts = [
        *(generate_words(size, size, "ab") for size in (0, 1, 2, 50, 400)),
        rare_words,
        random.Random(0).sample(rare_words, len(rare_words)),
    ]
    docs = make_docs(spark, texts).repartition(3)
    counts = Counter(sum(texts, []))
    settings = QualitySettings()
    keys, _ = compute_word_keys(pa.array(list(counts)))
    slots = dict(
        zip(
            counts,
            quality.get_index_slots(
                keys, Vocabulary.fit(docs, settings.vocabulary), settings
            ),
        )
    )
    row_indices = np.where(
        [count > 1 for count in counts.values()],
        N_SHAPES + np.arange(len(keys)),
        keys % N_SHAPES,
    )
    word_to_row = dict(zip(counts, row_indices))
    sums = np.zeros((row_indices.max() + 1, 64))
    for words in texts:
        for i, word in enumerate(words):
            for neighbour in [*words[max(i - 2, 0) : i], *words[i + 1 : i + 3]]:
                for slot in slots[neighbour]:
                    sums[word_to_row[word], slot % 64] += 1 if slot < 64 else -1
    sums -= np.outer(
        np.bincount(row_indices, list(counts.values())) / counts.total(),
        sums.sum(axis=0),
    )
    expected = (sums / np.linalg.norm(sums, axis=1, keepdims=True).clip(1e-9)).astype(
        np.float16
    )

    word_vectors = WordVectors.fit(docs)
    shape_vectors = word_vectors.shapes
    assert (shape_vectors == expected[:N_SHAPES]).all()

    def gather_vectors(lookup):
        return [
            to_list_array(
                lookup.values[lookup.places].astype(float).ravel(), 64 * lookup.bounds
            )
        ]

    rows = sorted(
        word_vectors.table.with_computed(
            docs, "text", gather_vectors, "vectors array<double>"
        ).collect()
    )
    for row, words in zip(rows, texts, strict=True):
        assert np.array_equal(
            row.vectors,
            np.ravel(
                [expected[word_to_row[word]] * (counts[word] > 1) for word in words]
            ),
        )
    assert len(np.unique(np.reshape(rows[-1].vectors, (-1, 64)), axis=0)) == len(
        rare_words
    )


@pytest.mark.parametrize("dimensions", [64, 5])
def test_rare_word_vector_packing_is_compact_and_lossless(dimensions):
    rng = np.random.default_rng(0)
    counts = np.array([300, 2, 9, 255, 2, 40, 256])
    sums = np.array(
        [
            rng.choice([-magnitude, 0, magnitude], dimensions)
            for magnitude in (900, 7, 8, 127, 1, 128, 3)
        ],
        float,
    )
    total = np.append(sums.sum(axis=0), counts.sum())
    packed = quality.pack_vectors(sums, counts, total)
    expected_sizes = [
        quality.HEADER_BYTES + (dimensions * bits + 7) // 8
        for bits in (16, 4, 8, 8, 4, 16, 16)
    ]
    assert list(map(len, packed.to_pylist())) == expected_sizes
    centred = sums - np.outer(counts / counts.sum(), total[:-1])
    expected = (centred / np.linalg.norm(centred, axis=1, keepdims=True)).astype(
        np.float16
    )
    assert np.array_equal(quality.unpack_vectors(packed, total), expected)


def test_classifies_held_out_texts_accurately(corpus, model):
    rows = model.score(corpus.where("doc_id >= 300")).collect()
    assert np.mean([row.predicted == 1 - row.doc_id % 2 for row in rows]) >= 0.97


def test_temperature_scaling_corrects_overconfidence():
    rng = np.random.default_rng(0)
    logits = rng.normal(0, 2, 5_000)
    labels = rng.random(5_000) < 1 / (1 + np.exp(-logits))
    assert quality.fit_temperature(3 * logits, labels) == pytest.approx(3, rel=0.1)


def test_labelled_sample_is_bounded_and_independent_of_partitioning(spark, corpus):
    labels = local_table(
        spark, [(doc_id, doc_id % 2) for doc_id in range(500)] * 2, LABELS_SCHEMA
    )
    docs = corpus.union(corpus)
    first, second = (
        sorted(
            sample_labelled_docs(
                docs, labels.repartition(n_partitions), "quality", 40, "doc_id", "text"
            ).collect()
        )
        for n_partitions in (1, 5)
    )
    assert len(first) == 40 and first == second


def test_handles_edge_case_rows(spark, model):
    rows = model.score(make_edge_case_docs(spark, "score", "label")).collect()
    assert [(row.doc_id, row.text, row.label) for row in rows] == [
        (*row, "mine") for row in EDGE_CASE_ROWS
    ]
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.5) for row in rows
    )
    assert rows[0].score == pytest.approx(rows[2].score)
    assert model.score(make_empty_docs(spark)).collect() == []


def test_scores_default_to_one_half_without_training_data(spark):
    model = QualityClassifier.fit(
        make_empty_docs(spark), local_table(spark, [], LABELS_SCHEMA)
    )
    assert [
        row.score
        for row in model.score(make_docs(spark, ["some words", None])).collect()
    ] == [0.5, 0.5]
