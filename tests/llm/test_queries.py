"""Tests for the predefined corpus queries and the pipeline, run on generated tables."""

import hashlib
import zlib
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow.compute as pc
import pytest
from pyspark.sql.functions import col, lit, when
from tokenizers import Tokenizer

import corpus_pipeline
from tests.llm.support import DOCS_SCHEMA, make_empty_docs, make_edge_case_docs, run_sql
from tests.support import assert_same_rows
from tillcast.llm import queries, queries_sql
from tillcast.llm.chunks import get_tokenizer_path
from tillcast.sources.storage import local_table, materialize


def read_sorted_table(data_dir, name):
    pdf = pd.read_parquet(Path(data_dir, f"{name}.parquet"))
    return pdf.sort_values(pdf.columns[0], ignore_index=True)


def reference_token_ids(tokenizer_name, texts):
    return [
        encoding.ids
        for encoding in Tokenizer.from_file(
            get_tokenizer_path(tokenizer_name)
        ).encode_batch(list(texts))
    ]


def sha256_hex(text):
    return hashlib.sha256(text.encode()).hexdigest()


def get_fold_mask(doc_ids, n_folds, fold):
    return [zlib.crc32(str(doc_id).encode()) % n_folds == fold for doc_id in doc_ids]


def test_bpe_round_trip(spark, small_chain):
    docs = read_sorted_table(small_chain, "documents")
    assert sorted(map(tuple, queries.bpe_round_trip(spark, small_chain).collect())) == [
        (doc_id, len(ids), sha256_hex(",".join(map(str, ids))), sha256_hex(text))
        for doc_id, text, ids in zip(
            docs.doc_id,
            docs.text,
            reference_token_ids(queries.BYTE_TOKENIZER, docs.text),
        )
    ]


def test_stored_tokens(spark, small_chain):
    docs = read_sorted_table(small_chain, "documents")
    token_arrays = [
        np.array([*ids, 1], "<u4")
        for ids in reference_token_ids(queries.WORD_TOKENIZER, docs.text)
    ]
    offsets = np.cumsum([0, *map(len, token_arrays)])
    expected = [
        (doc_id, start, len(ids), zlib.crc32(ids))
        for doc_id, start, ids in zip(docs.doc_id, offsets, token_arrays)
    ]
    assert (
        sorted(map(tuple, queries.stored_tokens(spark, small_chain).collect()))
        == expected
    )


def test_near_duplicate_classes(spark, medium_chain):
    expected = run_sql(queries_sql.NEAR_DUPLICATE_CLASSES, medium_chain, "documents")
    assert_same_rows(queries.near_duplicate_classes(spark, medium_chain), expected)


def test_url_verdicts(spark, medium_chain):
    actual = (
        queries.url_verdicts(spark, medium_chain)
        .drop("mined_rule", "confidence")
        .toArrow()
    )
    assert set(actual["verdict"].to_pylist()) == {"allow", "block"}
    site_rule_verdicts = actual.set_column(
        4, "verdict", pc.if_else(actual["rule"].is_valid(), actual["verdict"], None)
    )
    assert_same_rows(
        site_rule_verdicts,
        run_sql(queries_sql.SITE_RULE_VERDICTS, medium_chain, "pages"),
    )


def test_document_languages(spark, medium_chain):
    actual = (
        queries.document_languages(spark, medium_chain)
        .toPandas()
        .merge(read_sorted_table(medium_chain, "documents"))
    )
    assert list(actual.held_out) == get_fold_mask(actual.doc_id, 3, 1)
    assert (actual.lang == actual.lang_pred)[actual.held_out].mean() >= 0.98


@pytest.mark.parametrize(
    ("query", "label", "fold"),
    [
        (queries.toxicity_scores, "toxic", (5, 0)),
        (queries.quality_scores, "quality", (3, 1)),
    ],
)
def test_classifiers_halve_majority_baseline_error_on_held_out_data(
    spark, medium_chain, query, label, fold
):
    actual = query(spark, medium_chain).toPandas()
    assert list(actual.held_out) == get_fold_mask(actual.doc_id, *fold)
    assert (
        len(actual) == len(read_sorted_table(medium_chain, "documents"))
        and actual.score.between(0, 1).all()
    )
    held_out = actual[actual.held_out].merge(read_sorted_table(medium_chain, "labels"))
    assert (held_out[label] != held_out.predicted).mean() <= held_out[
        label
    ].value_counts(normalize=True).min() / 2


def test_nearest_embeddings(spark, medium_chain):
    embeddings = read_sorted_table(medium_chain, "embeddings")
    vectors = np.stack(embeddings.embedding).astype(float)
    ids = embeddings.vec_id.to_numpy()
    dot_products = vectors @ vectors.T - 1e9 * np.eye(len(ids))
    expected = {
        (query_id, vec_id)
        for query_id, row in zip(ids, dot_products)
        if query_id % 20 == 0
        for vec_id in ids[np.argsort(-row)[:20]]
    }
    actual = {
        (row.query_id, row.vec_id)
        for row in queries.nearest_embeddings(spark, medium_chain).collect()
    }
    assert len(actual) == len(expected) and len(actual & expected) >= 0.9 * len(
        expected
    )


def test_pipeline_filters_documents_and_cleans_up_intermediate_checkpoints(
    spark, medium_chain
):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    existing_paths = set(checkpoint_dir.iterdir())
    result = (
        corpus_pipeline.run_pipeline(spark, medium_chain).toPandas().set_index("doc_id")
    )
    assert len(set(checkpoint_dir.iterdir()) - existing_paths) == 1

    docs = read_sorted_table(medium_chain, "documents").merge(
        read_sorted_table(medium_chain, "labels"), how="left"
    )
    docs = docs.merge(
        run_sql(
            queries_sql.NEAR_DUPLICATE_CLASSES, medium_chain, "documents"
        ).to_pandas()
    )
    docs = docs.set_index("doc_id")
    passages = [
        text[:120] for text in read_sorted_table(medium_chain, "benchmark").text
    ]
    is_contaminated = docs.text.map(
        lambda text: any(passage in text for passage in passages)
    )
    is_retained = docs.index.isin(result.index)
    assert list(result.text) == list(docs.text[result.index])
    assert list(map(list, result.ids)) == reference_token_ids(
        queries.BYTE_TOKENIZER, result.text
    )
    assert is_contaminated.any() and not is_retained[is_contaminated].any()
    assert docs.component_id[is_retained].is_unique
    assert (
        is_retained[
            (docs.toxic == 1) & (docs.quality == 1) & (docs.lang == "en")
        ].mean()
        < 0.1
    )
    assert (
        is_retained[(docs.toxic == 0) & (docs.n_links == 0) & ~is_contaminated].mean()
        > 0.97
    )


def run_all_stages(spark, docs, data_dir):
    for name, stage in corpus_pipeline.STAGES[:-1]:
        filtered_docs = materialize(stage(spark, docs, data_dir), name)
        assert filtered_docs.dtypes == docs.dtypes
        docs = filtered_docs
    return corpus_pipeline.STAGES[-1][1](spark, docs, data_dir).collect()


def test_all_stages_handle_edge_case_rows_and_column_name_collisions(
    spark, small_chain
):
    colliding_columns = (
        "score",
        "label",
        "features",
        "id",
        "component_id",
        "item_id",
        "words",
    )
    toxic_id = int(
        read_sorted_table(small_chain, "labels")
        .query("toxic == 1 and doc_id > 9")
        .doc_id.iloc[0]
    )
    docs = make_edge_case_docs(spark).union(
        local_table(
            spark, [(toxic_id, "One toxic example, made up for the test.")], DOCS_SCHEMA
        )
    )
    docs = docs.withColumns(
        {
            "lang": when(col("doc_id") > 4, "en"),
            **dict.fromkeys(colliding_columns, lit("mine")),
        }
    )
    rows = run_all_stages(spark, docs, small_chain)
    assert sorted(row.doc_id or 0 for row in rows if row.doc_id != toxic_id) == [
        0,
        5,
        7,
        8,
        9,
    ]
    assert {row[name] for row in rows for name in colliding_columns} == {"mine"}


def test_all_stages_handle_empty_input(spark, small_chain):
    assert (
        run_all_stages(
            spark, make_empty_docs(spark).withColumn("lang", lit("en")), small_chain
        )
        == []
    )
