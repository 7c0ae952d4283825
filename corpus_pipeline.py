"""Corpus preprocessing: language and toxicity filtering, near-deduplication, decontamination and BPE tokenization.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` contains the tables described in ``tillcast.llm.queries``.
Each stage's output is materialized as Parquet before the next reads it, so losing an executor reruns only its tasks.

All stages except the last only filter rows and preserve every column, regardless of name. The first stage drops texts
that are null or contain no letters, and the third drops duplicate rows. Rows with a null id are never deduplicated.
Empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import size

from tillcast.llm.chunks import get_tokenizer_path
from tillcast.llm.decontamination import drop_contaminated, find_overlaps
from tillcast.llm.frames import limit_arrow_batches
from tillcast.llm.jaccard import drop_near_duplicates
from tillcast.llm.language import LanguageIdentifier
from tillcast.llm.queries import BYTE_TOKENIZER, load_compiled_bpe, read_corpus_table
from tillcast.llm.toxicity import ToxicityClassifier
from tillcast.sources.storage import scratch_scope


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain no letters or whose language is ambiguous."""
    limit_arrow_batches(spark)
    return LanguageIdentifier.fit(docs).keep_identified(docs)


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Fit a classifier on the ``labels`` table and drop documents with a toxicity probability above 0.5."""
    limit_arrow_batches(spark)
    return ToxicityClassifier.fit(
        docs, read_corpus_table(spark, sf_dir, "labels")
    ).drop_toxic(docs)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the smallest id in each near-duplicate cluster (Jaccard similarity >= 0.8 on five-word shingles)."""
    limit_arrow_batches(spark)
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a passage from the ``benchmark`` table."""
    return drop_contaminated(
        docs, find_overlaps(docs, read_corpus_table(spark, sf_dir, "benchmark"))
    )


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add token ``ids`` and ``n_tokens`` to each document, and replace ``text`` with the decoded tokens."""
    limit_arrow_batches(spark)
    encoded_df = load_compiled_bpe(get_tokenizer_path(BYTE_TOKENIZER)).round_trip(docs)
    return encoded_df.withColumnRenamed("decoded", "text").withColumn(
        "n_tokens", size("ids").cast("long")
    )


STAGES = [
    ("language", identify_language),
    ("toxicity", remove_toxic),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", decontaminate),
    ("tokens", tokenize),
]


def _materialize_stages(spark: SparkSession, sf_dir: str, stages: list) -> DataFrame:
    """Run ``stages`` and return the final output. Each stage's input is released once its output is materialized."""
    if not stages:
        return read_corpus_table(spark, sf_dir, "documents")
    *upstream_stages, (name, stage) = stages
    with scratch_scope(spark) as materialize:
        return materialize(
            stage(spark, _materialize_stages(spark, sf_dir, upstream_stages), sf_dir),
            name,
        )


def run_pipeline(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table."""
    return _materialize_stages(spark, sf_dir, STAGES)
