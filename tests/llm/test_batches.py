"""Tests for the size limit on Arrow batches sent to Python workers."""

import pyarrow as pa
import pytest

from tillcast.llm import frames, vocabulary
from tillcast.llm.word_table import WordTable
from tillcast.sources.storage import local_table


def test_limits_arrow_batch_size_unless_already_configured(spark, configure):
    configure(frames.BATCH_BYTES_SETTING, "1g")
    frames.limit_arrow_batches(spark)
    assert spark.conf.get(frames.BATCH_BYTES_SETTING) == "1g"

    spark.conf.unset(frames.BATCH_BYTES_SETTING)
    frames.limit_arrow_batches(spark)
    texts_df = spark.range(0, 2_000, numPartitions=1).selectExpr(
        "repeat('word ', 2000) AS text"
    )
    sizes_df = texts_df.mapInArrow(
        lambda batches: (pa.record_batch({"n": [len(batch)]}) for batch in batches),
        "n long",
    )
    assert sizes_df.selectExpr("sum(n)", "max(n) < 500").first() == (2_000, True)


@pytest.fixture
def long_texts(spark, configure, monkeypatch):
    """Provide 20 MB of text with the batch size limit unset. Tasks fail on any batch larger than 5 MiB."""
    configure(frames.BATCH_BYTES_SETTING, "1g")
    spark.conf.unset(frames.BATCH_BYTES_SETTING)

    def check_batch_sizes(batches):
        for batch in batches:
            if batch.nbytes > 5 << 20:
                raise ValueError(f"A batch took {batch.nbytes} bytes.")
            yield batch

    monkeypatch.setattr(frames, "slices", check_batch_sizes)
    monkeypatch.setattr(vocabulary, "slices", check_batch_sizes)
    return spark.range(0, 2_000, numPartitions=1).selectExpr(
        "repeat('word ', 2000) AS text"
    )


def test_count_words_limits_batch_size(long_texts):
    assert [row.amount for row in vocabulary.count_words(long_texts).collect()] == [
        4_000_000
    ]


def test_word_lookup_limits_batch_size(spark, long_texts):
    table = WordTable.of(
        local_table(spark, [(7, 2, b"\x01")], "word long, amount long, value binary"),
        "u1",
        1,
    )
    counts_df = table.with_computed(
        long_texts,
        "text",
        lambda lookup: [lookup.bounds[1:] - lookup.bounds[:-1]],
        "n long",
    )
    assert counts_df.selectExpr("count(*)", "sum(n)").first() == (2_000, 4_000_000)
