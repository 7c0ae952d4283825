"""Tests for the token store: file contents, row order and Parquet layout."""

from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from pyspark.errors import AnalysisException
from tokenizers import Tokenizer, models

from tests.llm.support import (
    EDGE_CASE_ROWS,
    make_docs,
    make_empty_docs,
    make_edge_case_docs,
    generate_words,
)
from tests.llm.test_bpe import TEXTS_STRATEGY
from tests.support import get_physical_plan
from tillcast.llm.chunks import get_tokenizer_path
from tillcast.llm.queries import WORD_TOKENIZER
from tillcast.llm.token_store import StorageLayout, TokenStore, make_text_encoder

EOS_TOKEN_ID = 1
CORPUS = [" ".join(generate_words(index % 40, index)) for index in range(600)]


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(get_tokenizer_path(WORD_TOKENIZER))


@pytest.fixture(scope="module")
def encoder(spark):
    return make_text_encoder(spark, get_tokenizer_path(WORD_TOKENIZER))


def write_token_store(docs, output_dir, layout=StorageLayout()):
    return TokenStore(docs.sparkSession, str(output_dir)).write(
        docs, get_tokenizer_path(WORD_TOKENIZER), EOS_TOKEN_ID, layout
    )


@settings(deadline=None, max_examples=300)
@given(texts=TEXTS_STRATEGY)
def test_per_word_encoding_matches_full_text_encoding(encoder, library, texts):
    assert encoder(pa.array(texts, pa.string())).to_pylist() == [
        library.encode(text).ids for text in texts
    ]


def test_falls_back_to_full_text_encoding_when_tokenizer_merges_across_spaces(
    spark, tmp_path
):
    Tokenizer(models.BPE({"q": 0, " ": 1, "q ": 2}, [("q", " ")])).save(
        str(tmp_path / "tokenizer.json")
    )
    assert make_text_encoder(spark, str(tmp_path / "tokenizer.json"))(
        pa.array(["q q"])
    ).to_pylist() == [[2, 0]]


@pytest.mark.parametrize(
    ("encoding", "name"),
    [("dictionary", "RLE_DICTIONARY"), ("delta", "DELTA_BINARY_PACKED")],
)
def test_files_preserve_token_order_and_support_partial_reads(
    spark, configure, tmp_path, library, encoding, name
):
    configure("spark.sql.adaptive.coalescePartitions.enabled", False)
    store = write_token_store(
        make_docs(spark, CORPUS).repartition(3),
        tmp_path,
        StorageLayout(encoding, row_group_docs=50),
    )
    expected = [[*library.encode(text).ids, EOS_TOKEN_ID] for text in CORPUS]
    files = [
        pq.ParquetFile(path)
        for path in sorted(Path(tmp_path, "tokens").glob("*.parquet"))
    ]
    assert len(files) > 1
    assert [ids for file in files for ids in file.read()["ids"].to_pylist()] == expected
    row_groups = [
        file.metadata.row_group(index)
        for file in files
        for index in range(file.num_row_groups)
    ]
    assert max(group.num_rows for group in row_groups) == 50
    assert all(
        group.column(0).has_column_index and group.column(4).has_offset_index
        for group in row_groups
    )
    assert name in row_groups[0].column(4).encodings

    single_doc_df = store.read().where("doc_id = 431")
    assert single_doc_df.collect() == [
        (431, sum(map(len, expected[:431])), len(expected[431]), expected[431])
    ]
    assert "EqualTo(doc_id,431)" in get_physical_plan(single_doc_df)
    assert "ids" not in get_physical_plan(store.read().drop("ids")).replace(
        str(tmp_path), ""
    )
    stream = [token for ids in expected for token in ids]
    for start, end in [
        (5_003, 19_000),
        (len(stream) - 2, len(stream) + 9),
        (10**9, 10**9 + 1),
    ]:
        rows = sorted(store.read_span(start, end).collect())
        assert [token for row in rows for token in row.ids] == stream[start:end]


def test_stores_all_edge_case_rows(spark, tmp_path, library):
    rows = (
        write_token_store(make_edge_case_docs(spark, "ids", "shard"), tmp_path)
        .read()
        .orderBy("start")
        .collect()
    )
    expected = [
        (doc_id, [*library.encode(text or "").ids, EOS_TOKEN_ID])
        for doc_id, text in EDGE_CASE_ROWS
    ]
    assert [(row.doc_id, row.ids) for row in rows] == sorted(
        expected, key=lambda row: row[0] or 0
    )
    assert [row.start for row in rows] == [
        0,
        *(row.start + row.n_tokens for row in rows[:-1]),
    ]


def test_empty_store_is_readable_and_overwrite_is_rejected(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        TokenStore(spark, str(tmp_path)).read()
    assert write_token_store(make_empty_docs(spark), tmp_path).read().collect() == []
    with pytest.raises(AnalysisException, match="already exists"):
        write_token_store(make_empty_docs(spark), tmp_path)
