"""Tests for the Jaccard similarity join and its helpers, validated against a brute-force all-pairs comparison."""

import random
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import avg

from tests.llm.support import (
    DOCS_SCHEMA,
    make_docs,
    make_empty_docs,
    make_edge_case_docs,
    generate_words,
)
from tests.support import get_physical_plan
from tillcast.llm import jaccard, membership
from tillcast.llm.arrays import lengths_to_offsets
from tillcast.llm.components import connected_components
from tillcast.llm.jaccard import JoinSettings, drop_near_duplicates, jaccard_classes
from tillcast.llm.set_index import SetIndex
from tillcast.sources.storage import local_table

INDEX_PAIRS = list(combinations(range(200), 2))


def reference_connected_components(nodes, edges):
    roots = {node: node for node in nodes}
    while unmerged_edges := [(a, b) for a, b in edges if roots[a] != roots[b]]:
        for a, b in unmerged_edges:
            roots[a] = roots[b] = min(roots[a], roots[b])
    return roots


def brute_force_jaccard_classes(texts, shingle_size, threshold_pct):
    sets = [
        {
            tuple(words[i : i + shingle_size])
            for i in range(max(len(words) - shingle_size + 1, bool(words)))
        }
        for words in texts
    ]
    doc_ids = range(len(sets))
    pairs = combinations(enumerate(sets), 2)
    edges = [
        (a, b)
        for (a, set_a), (b, set_b) in pairs
        if 100 * len(set_a & set_b) >= threshold_pct * len(set_a | set_b) > 0
    ]
    roots = reference_connected_components(doc_ids, edges)
    degrees = np.bincount(np.ravel(edges), minlength=len(sets))
    return [
        (doc_id, len(sets[doc_id]), roots[doc_id], degrees[doc_id])
        for doc_id in doc_ids
    ]


def make_near_duplicate_corpus():
    """Build edited copies, a transitive chain, templated texts, threshold pairs, short texts and a shared passage."""
    rng = random.Random(0)
    base_words = generate_words(120, 1)
    chain_words = generate_words(400, 2)
    passage = generate_words(60, 3)
    texts = []
    for _ in range(70):
        edited = list(base_words)
        for _ in range(rng.randint(0, 4)):
            edited[rng.randrange(len(edited))] = rng.choice(
                ["this", "that", str(rng.random())]
            )
        texts.append(edited[: rng.randint(110, 120)])
    texts += [chain_words[start : start + 100] for start in range(0, 300, 9)]
    texts += [generate_words(50, 4) + [f"serial{i}"] for i in range(12)]
    texts += [
        generate_words(44, 5),
        *(generate_words(44, 5) + generate_words(8, 100 + i) for i in range(5)),
    ]
    texts += [generate_words(44, 6) + generate_words(8, 200 + i) for i in range(5)]
    texts += [
        generate_words(54, 7),
        generate_words(44, 7),
        generate_words(55, 8),
        generate_words(44, 8),
    ]
    texts += [
        passage + generate_words(n_words, 300 + n_words) for n_words in range(0, 60, 3)
    ]
    texts += [
        ["a"],
        ["a"],
        ["a", "b"],
        ["a"] * 4,
        ["a"] * 5,
        ["a"] * 9,
        [],
        [],
        generate_words(200, 9),
    ]
    texts += rng.choices(texts, k=25)
    rng.shuffle(texts)
    return texts


def make_set_index(sets, unshared_counts, threshold_pct):
    sizes = np.array([len(tokens) for tokens in sets])
    return SetIndex(
        sizes + unshared_counts,
        np.concatenate([sorted(tokens) for tokens in sets]),
        lengths_to_offsets(sizes),
        threshold_pct,
    )


@settings(deadline=None, max_examples=300)
@given(
    st.lists(st.sets(st.integers(0, 11), min_size=4), min_size=2, max_size=12),
    st.sampled_from([30, 60, 80]),
)
def test_each_similar_pair_is_found_in_exactly_one_token_partition(sets, threshold_pct):
    unshared_counts = np.arange(len(sets)) % 2
    index = make_set_index(sets, unshared_counts, threshold_pct)
    partitions = [index.vocabulary[::2], index.vocabulary[1::2]]
    actual = [
        (probe, match)
        for tokens in partitions
        for probe, matches in index.join(tokens)
        for match in matches
    ]
    assert sorted(actual) == [
        (a, b)
        for a, b in combinations(range(len(sets)), 2)
        if 100 * len(sets[a] & sets[b])
        >= threshold_pct
        * (len(sets[a] | sets[b]) + unshared_counts[a] + unshared_counts[b])
    ]


def test_size_and_position_filters_prune_blocks():
    sets = [range(100), range(100), range(200), *[range(81)] * 50]
    index = make_set_index(sets, np.array([0, 0, 0, *[19] * 50]), 80)
    assert set(index.entry_sets[index.visit(0)]) == {0, 1}


def test_overlaps_are_computed_incrementally_from_similar_set(monkeypatch):
    index = make_set_index([set(range(200)) - {100 + i} for i in range(20)], 0, 80)
    token_counts = []
    original_overlaps = index.overlaps
    monkeypatch.setattr(
        index,
        "overlaps",
        lambda tokens: token_counts.append(len(tokens)) or original_overlaps(tokens),
    )
    assert sum(len(matches) for _, matches in index.join(index.vocabulary)) == 190
    assert token_counts == [199, *[1] * 36]


@pytest.mark.parametrize(
    ("chosen", "bitmap_rows"),
    [(JoinSettings(block_sets=9), 100), (JoinSettings(2, 50, block_shingles=3_000), 0)],
)
def test_classes_and_link_counts_match_brute_force(
    spark, monkeypatch, chosen, bitmap_rows
):
    monkeypatch.setattr(membership, "MAX_BITMAP_ROWS", bitmap_rows)
    texts = make_near_duplicate_corpus()
    actual = sorted(
        map(tuple, jaccard_classes(make_docs(spark, texts), chosen).collect())
    )
    assert actual == brute_force_jaccard_classes(
        texts, chosen.shingle_words, chosen.percent
    )


def test_skipping_link_counts_preserves_classes_and_avoids_dense_cluster_self_join(
    spark, monkeypatch
):
    rng = random.Random(2)
    base_words = generate_words(200, 50)
    replication_factors = []
    original_join_tiles = jaccard._join_tiles
    dense_cluster = [
        [word for i, word in enumerate(base_words) if i not in dropped]
        for dropped in rng.sample(INDEX_PAIRS, 400)
    ]
    texts = make_near_duplicate_corpus() + dense_cluster

    def spy_join_tiles(tiles, percent):
        replication_factors.append(
            tiles.groupBy("anchor", "class_id").count().agg(avg("count")).first()[0]
            or 0
        )
        return original_join_tiles(tiles, percent)

    monkeypatch.setattr(jaccard, "_join_tiles", spy_join_tiles)
    classes_df = jaccard_classes(
        make_docs(spark, texts), JoinSettings(block_sets=9), count_links=False
    )
    assert sorted(map(tuple, classes_df.collect())) == [
        row[:3] for row in brute_force_jaccard_classes(texts, 5, 80)
    ]
    assert len(replication_factors) == 2 and max(replication_factors) < 5


def test_connected_components_handles_long_path_star_and_loops(spark):
    path = random.Random(1).sample(range(100), 40)
    edges = [
        *zip(path, path[1:]),
        *((500, leaf) for leaf in range(200, 260)),
        (700, 700),
        (200, 500),
    ]
    actual = connected_components(
        local_table(spark, edges, "a long, b long"), "a", "b"
    ).collect()
    roots = reference_connected_components(set(np.ravel(edges)), edges)
    assert sorted(map(tuple, actual)) == sorted(
        (node, root) for node, root in roots.items() if node != root
    )


def test_deduplication_keeps_one_row_per_cluster_for_edge_case_rows(spark):
    extra_rows = [
        (10, "REPEATED\trow,  WORD for word."),
        (11, "short"),
        (11, "same id, longer text"),
        (12, "short"),
    ]
    docs = make_edge_case_docs(spark, "component_id", "_rank", "id").unionByName(
        local_table(spark, extra_rows, DOCS_SCHEMA), True
    )
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    rows = deduplicated_df.collect()
    assert sorted(row.doc_id or 0 for row in rows) == [
        0,
        1,
        2,
        3,
        4,
        5,
        7,
        8,
        9,
        11,
        12,
    ]
    assert [row.text for row in rows if row.doc_id == 11] == [extra_rows[2][1]]


def test_deduplication_does_not_shuffle_texts(spark, configure, monkeypatch):
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    classes_df = local_table(
        spark, [(0, 0), (1, 0), (2, 2)], "doc_id long, component_id long"
    )
    monkeypatch.setattr(jaccard, "jaccard_classes", lambda *_, **__: classes_df)
    deduplicated_df = drop_near_duplicates(make_docs(spark, ["twice", "twice", "once"]))
    assert "hashpartitioning" not in get_physical_plan(deduplicated_df)
    assert sorted(map(tuple, deduplicated_df.collect())) == [(0, "twice"), (2, "once")]


def test_empty_input_has_no_classes(spark):
    assert jaccard_classes(make_empty_docs(spark)).collect() == []
