"""Tests for language identification, using synthetic languages that each have their own alphabet."""

from dataclasses import replace
from itertools import combinations

import numpy as np
import pytest

from tests.llm.support import (
    EDGE_CASE_ROWS,
    make_docs,
    make_empty_docs,
    make_edge_case_docs,
    generate_words,
)
from tillcast.llm.language import LanguageIdentifier, build_codewords
from tillcast.sources.storage import local_table

ALPHABETS = {
    "aa": "abcde",
    "bb": "defgh",
    "cc": "hijkl",
    "dd": "lmnoé",
    "ee": "абвгд",
    "ff": "αβγδε",
}
ALPHABETS |= {"gg": "一二三四五", "hh": "stuvw"}
LABELLED_SCHEMA = "lang string, text string"


def sample(language, seed, n_words=25):
    return " ".join(generate_words(n_words, seed, ALPHABETS[language]))


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (lang, sample(lang, seed))
        for lang in ALPHABETS
        for seed in range(200 if lang == "aa" else 12)
    ]
    return LanguageIdentifier.fit(
        local_table(
            spark, [*rows, (None, "abc"), ("aa", None)], LABELLED_SCHEMA
        ).coalesce(2)
    )


@pytest.mark.parametrize("count", [2, 3, 4, 5, 6, 8, 9, 40])
def test_codewords_differ_in_at_least_half_their_bits_and_no_bit_is_constant(count):
    codewords = build_codewords(count)
    assert min((a != b).mean() for a, b in combinations(codewords, 2)) >= 0.5
    assert (np.abs(codewords.sum(axis=0)) < count).all()


def test_identifies_unseen_texts_despite_one_flipped_bit(spark, model):
    docs = make_docs(
        spark,
        [
            sample(language, 1000 + seed).upper()
            for seed in range(5)
            for language in ALPHABETS
        ],
    )
    corrupted_weights = model.weights.copy()
    corrupted_weights[:, 3] *= -1
    for weights in (model.weights, corrupted_weights):
        rows = replace(model, weights=weights).predict(docs.coalesce(1)).collect()
        assert [row.lang_pred for row in rows] == list(ALPHABETS) * 5
        assert all(0.5 < row.score <= 1 and not row.ambiguous for row in rows)


def test_tied_predictions_are_flagged_ambiguous_and_dropped(spark):
    rows = [
        (label, sample(lang, seed))
        for label, lang in zip("xyz", ["aa", "aa", "hh"])
        for seed in range(9)
    ]
    tied_model = LanguageIdentifier.fit(
        local_table(spark, rows, LABELLED_SCHEMA).coalesce(1)
    )
    docs = make_docs(spark, [sample("aa", 50), sample("hh", 50), "123"])
    assert [row.ambiguous for row in tied_model.predict(docs).collect()] == [
        True,
        False,
        True,
    ]
    assert [row.doc_id for row in tied_model.keep_identified(docs).collect()] == [1]
    assert tied_model.keep_identified(docs, ["x"]).collect() == []


def test_long_text_is_not_truncated(spark, model):
    text = f"{sample('aa', 1, 10_000)} {sample('hh', 1, 30_000)}"
    assert model.predict(make_docs(spark, [text])).first().lang_pred == "hh"


def test_handles_edge_case_rows(spark, model):
    rows = model.predict(make_edge_case_docs(spark, "SCORE", "_source")).collect()
    assert [(row.doc_id, row.text, row["_source"]) for row in rows] == [
        (*row, "mine") for row in EDGE_CASE_ROWS
    ]
    assert {row[-3:] for row in rows[:4]} == {("und", 0, True)}
    assert all(row.lang_pred in ALPHABETS for row in rows[4:])
    assert rows[4].score == pytest.approx(rows[6].score)
    identified_df = model.keep_identified(
        make_edge_case_docs(spark, "score", "_accepted")
    )
    assert {row[2:] for row in identified_df.collect()} == {("mine", "mine")}
    assert model.predict(make_empty_docs(spark)).collect() == []


@pytest.mark.parametrize(
    ("rows", "answer"), [([], ("und", 0, True)), ([("aa", "abc")], ("aa", 1, False))]
)
def test_handles_fewer_than_two_languages(spark, rows, answer):
    model = LanguageIdentifier.fit(local_table(spark, rows, LABELLED_SCHEMA))
    assert model.predict(make_docs(spark, ["word"])).first()[-3:] == answer
