"""Tests that spaced seeds find exactly the same overlaps as a brute-force search of all alignments."""

import random
from itertools import combinations

import pytest

from tests.llm.support import (
    DOCS_SCHEMA,
    LONG_TEXT,
    make_docs,
    make_empty_docs,
    make_edge_case_docs,
    generate_words,
)
from tillcast.llm import membership
from tillcast.llm.decontamination import (
    SeedSettings,
    drop_contaminated,
    find_overlaps,
    flag_contaminated,
)
from tillcast.sources.storage import local_table

BENCHMARK_ITEMS = [
    generate_words(40, 1),
    generate_words(13, 2),
    generate_words(9, 3),
    generate_words(5, 4),
]


def make_benchmark(spark, items):
    return make_docs(spark, items).withColumnRenamed("doc_id", "item_id")


def brute_force_overlaps(docs, items):
    for doc_id, words in enumerate(docs):
        words_by_pos = dict(enumerate(words))
        for item_id, item in enumerate(items):
            min_matches = 11 if len(item) >= 13 else max(len(item), 8)
            for offset in range(-len(item), len(words)):
                matches = [
                    pos
                    for pos, word in enumerate(item, offset)
                    if words_by_pos.get(pos) == word
                ]
                starts = [
                    i
                    for i in range(len(matches) - min_matches + 1)
                    if matches[i + min_matches - 1] - matches[i] < 13
                ]
                if starts:
                    span = matches[starts[0] : starts[-1] + min_matches]
                    yield doc_id, item_id, span[0], span[-1], len(span), len(item)


def substitute_words(words, positions):
    return ["other" if pos in positions else word for pos, word in enumerate(words)]


@pytest.mark.parametrize(
    "filter_rows", [1, membership.FILTER_ROWS], ids=["saturated filter", "usual filter"]
)
def test_overlaps_match_brute_force(spark, monkeypatch, filter_rows):
    monkeypatch.setattr(membership, "FILTER_ROWS", filter_rows)
    rng = random.Random(0)
    docs = [
        substitute_words(BENCHMARK_ITEMS[1], positions)
        for positions in combinations(range(13), 2)
    ]
    for seed in range(60):
        excerpt = substitute_words(
            BENCHMARK_ITEMS[0], rng.sample(range(40), seed // 4)
        )[rng.randrange(20) : rng.randrange(25, 41)]
        docs.append(
            generate_words(seed % 3 * 7, 100 + seed)
            + excerpt
            + generate_words(seed % 2 * 9, 200 + seed)
        )
    docs += [
        BENCHMARK_ITEMS[2],
        BENCHMARK_ITEMS[2][1:],
        substitute_words(BENCHMARK_ITEMS[2], [8]),
        BENCHMARK_ITEMS[3] * 3,
        BENCHMARK_ITEMS[0] + BENCHMARK_ITEMS[1] + BENCHMARK_ITEMS[0],
        generate_words(99, 5),
    ]
    actual = sorted(
        map(
            tuple,
            find_overlaps(
                make_docs(spark, docs), make_benchmark(spark, BENCHMARK_ITEMS)
            ).collect(),
        )
    )
    assert actual == sorted(brute_force_overlaps(docs, BENCHMARK_ITEMS))
    assert set(range(78)) < {row[0] for row in actual}


def test_allows_one_substitution_in_10_to_12_word_items_and_warns_on_skipped_items(
    spark,
):
    items = [generate_words(size, size) for size in (10, 11, 12, 7)]
    docs = []
    expected = []
    for item_id, item in enumerate(items[:3]):
        for pos in range(len(item)):
            expected.append((len(docs), item_id, len(item) - 1))
            docs += [
                ["some", *substitute_words(item, positions), "more"]
                for positions in ([pos], [pos, (pos + 1) % len(item)])
            ]
    with pytest.warns(UserWarning, match="^1 benchmark item.* under 8 words"):
        overlaps_df = find_overlaps(
            make_docs(spark, docs), make_benchmark(spark, items)
        )
    assert (
        sorted(
            map(
                tuple,
                overlaps_df.select("doc_id", "item_id", "matched_words").collect(),
            )
        )
        == expected
    )
    with pytest.raises(ValueError, match="miss an overlap of 10 words"):
        SeedSettings(short_masks=())


def test_rejects_masks_that_could_miss_an_overlap():
    with pytest.raises(ValueError, match="miss an overlap"):
        SeedSettings(masks=("111111",))


def test_handles_edge_case_rows_and_ignores_case_and_punctuation(spark):
    uppercase_text = ",\n".join(BENCHMARK_ITEMS[0]).upper()
    contaminated_df = local_table(
        spark,
        [
            (20, f"{LONG_TEXT} ({uppercase_text})"),
            (21, uppercase_text),
            (21, uppercase_text),
        ],
        DOCS_SCHEMA,
    )
    docs = make_edge_case_docs(spark, "item_id", "seed", "words").unionByName(
        contaminated_df, allowMissingColumns=True
    )
    benchmark_df = make_benchmark(
        spark, [None, "", BENCHMARK_ITEMS[0], BENCHMARK_ITEMS[0]]
    )
    overlaps_df = find_overlaps(docs, benchmark_df.union(benchmark_df))
    flagged_df = flag_contaminated(docs, overlaps_df).select(
        "doc_id", "contaminated", "n_items", "item_id", "matched_words"
    )
    rows = flagged_df.collect()
    assert sorted(tuple(row) for row in rows if row.contaminated) == [
        (doc_id, True, 2, 2, 40) for doc_id in (20, 21, 21)
    ]
    assert [row[1:] for row in rows if not row.contaminated] == [
        (False, 0, None, 0)
    ] * 11
    assert [row.item_id for row in drop_contaminated(docs, overlaps_df).collect()] == [
        "mine"
    ] * 11


@pytest.mark.parametrize(
    "filter_rows", [1, membership.FILTER_ROWS], ids=["saturated filter", "usual filter"]
)
def test_drops_only_contaminated_ids(spark, monkeypatch, filter_rows):
    monkeypatch.setattr(membership, "FILTER_ROWS", filter_rows)
    docs = local_table(
        spark, [(doc_id, "text") for doc_id in [*range(600), None]], DOCS_SCHEMA
    )
    overlaps_df = local_table(
        spark, [[doc_id] for doc_id in [*range(0, 600, 2), None]], "doc_id int"
    )
    assert sorted(
        row.doc_id for row in drop_contaminated(docs, overlaps_df).collect()
    ) == list(range(1, 600, 2))


def test_empty_inputs_have_no_overlaps(spark):
    assert (
        find_overlaps(
            make_empty_docs(spark), make_benchmark(spark, BENCHMARK_ITEMS)
        ).collect()
        == []
    )
    assert (
        find_overlaps(
            make_docs(spark, BENCHMARK_ITEMS), make_benchmark(spark, [])
        ).collect()
        == []
    )
