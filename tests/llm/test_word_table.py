"""Tests that a synthetic word table is broadcast to the executors in chunks of bounded size."""

import pyarrow as pa
import pytest

from tests.llm.support import make_docs
from tillcast.llm import word_table
from tillcast.llm.arrays import to_list_array
from tillcast.llm.vocabulary import compute_word_keys
from tillcast.sources.storage import local_table


@pytest.mark.parametrize("batch_rows", [30, 100, 250])
def test_broadcast_chunks_are_bounded_and_lookup_finds_all_words(
    spark, monkeypatch, configure, batch_rows
):
    chunks = []
    original_broadcast = spark.sparkContext.broadcast
    monkeypatch.setattr(
        spark.sparkContext,
        "broadcast",
        lambda value: chunks.extend(value) or original_broadcast(value),
    )
    monkeypatch.setattr(word_table, "PIECE_WORDS", 100)
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", batch_rows)
    words = [f"w{i}" for i in range(1_050)]
    keys = compute_word_keys(pa.array(words))[0].tolist()
    entries = [(key, 2, i.to_bytes(8, "little")) for i, key in enumerate(keys, 1)]
    entries_df = local_table(
        spark, entries, "word long, amount long, value binary"
    ).repartition(3)
    table = word_table.WordTable.of(entries_df, "<i8", 1)
    chunk_sizes = [len(pa.ipc.open_stream(chunk).read_all()) for chunk in chunks]
    assert (max(chunk_sizes), sum(chunk_sizes)) == (100, len(words))

    def gather_values(lookup):
        return [to_list_array(lookup.values[lookup.places].ravel(), lookup.bounds)]

    docs = make_docs(spark, [[*words, "unlisted"]] * 20).repartition(20)
    rows = table.with_computed(
        docs, "text", gather_values, "numbers array<long>"
    ).collect()
    assert [row.numbers for row in rows] == [[*range(1, len(words) + 1), 0]] * 20
