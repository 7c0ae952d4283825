"""Predefined corpus jobs with the signature ``(spark, data_dir) -> DataFrame``, each run over a full table.

``data_dir`` holds the Parquet tables ``documents`` (doc_id, text, lang), ``labels`` (doc_id, quality, toxic),
``benchmark`` (item_id, text), ``pages`` (page_id, url) and ``embeddings`` (vec_id, embedding).
"""

import zlib
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import btrim, col, crc32, lit, sha2, size, to_json

from tillcast.llm.arrays import flatten_lists
from tillcast.llm.bpe import ByteBpe
from tillcast.llm.chunks import get_tokenizer_path
from tillcast.llm.decontamination import find_overlaps, flag_contaminated
from tillcast.llm.frames import with_computed
from tillcast.llm.jaccard import jaccard_classes
from tillcast.llm.language import LanguageIdentifier
from tillcast.llm.masked_lm import MaskedLanguageModel
from tillcast.llm.neighbours import NeighbourIndex
from tillcast.llm.quality import QualityClassifier
from tillcast.llm.token_store import TokenStore
from tillcast.llm.toxicity import ToxicityClassifier
from tillcast.llm.urls import (
    ALLOW,
    BLOCK,
    SiteRule,
    apply_site_rules,
    classify_urls,
    mine_rules,
)
from tillcast.sources.storage import join_path, scratch_path, scratch_scope

BYTE_TOKENIZER = "byte_bpe_50k.json"
WORD_TOKENIZER = "word_bpe_49k.json"
EOS_TOKEN_ID = 1
NEIGHBOURS, QUERY_EVERY = 20, 20
SITE_RULES = (
    SiteRule(ALLOW, "org"),
    SiteRule(BLOCK, "example.org", "/es/"),
    SiteRule(BLOCK, "example.org", "/en/1"),
    SiteRule(ALLOW, "com", "/fr/"),
    SiteRule(BLOCK, "com", "/de/"),
)

load_compiled_bpe = lru_cache(maxsize=1)(ByteBpe.from_file)


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the table at ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(join_path(data_dir, f"{name}.parquet"))


def _read_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")


def _in_fold(n_folds: int, fold: int) -> Column:
    return (
        (crc32(col("doc_id").cast("string")) % n_folds)
        .eqNullSafe(fold)
        .alias("held_out")
    )


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's byte-level BPE token count and SHA-256 digests of its token ids and decoded text."""
    return (
        load_compiled_bpe(get_tokenizer_path(BYTE_TOKENIZER))
        .round_trip(_read_texts(spark, data_dir))
        .select(
            "doc_id",
            size("ids").cast("long").alias("n_tokens"),
            sha2(btrim(to_json("ids"), lit("[]")), 256).alias("ids_sha256"),
            sha2("decoded", 256).alias("decoded_sha256"),
        )
    )


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and link count (Jaccard >= 0.8 on five-word shingles)."""
    return jaccard_classes(_read_texts(spark, data_dir))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language. A third of the documents are held out for evaluation."""
    docs = read_corpus_table(spark, data_dir, "documents")
    held_out = _in_fold(3, 1)
    predictions = LanguageIdentifier.fit(docs.where(~held_out)).predict(
        docs.select("doc_id", "text")
    )
    return predictions.select("doc_id", held_out, "lang_pred", "score", "ambiguous")


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page as allowed or blocked. Pages that match a site rule provide training labels for the rest."""
    pages = read_corpus_table(spark, data_dir, "pages").select("page_id", "url")
    classified = classify_urls(
        pages, SITE_RULES, mine_rules(apply_site_rules(pages, SITE_RULES))
    )
    return classified.select(
        "page_id", "host", "path", "rule", "verdict", "mined_rule", "confidence"
    )


def _compute_checksums(lists: pa.Array) -> list[np.ndarray]:
    ids, offsets = flatten_lists(lists)
    return [
        np.array(
            [
                zlib.crc32(doc_tokens)
                for doc_tokens in np.split(ids.astype("<u4"), offsets[1:-1])
            ],
            np.int64,
        )
    ]


def stored_tokens(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the token files, then read back each document's location, length and checksum."""
    store = TokenStore(spark, output_dir or scratch_path(spark, "token-store"))
    store.write(
        _read_texts(spark, data_dir), get_tokenizer_path(WORD_TOKENIZER), EOS_TOKEN_ID
    )
    return with_computed(
        store.read(), col("ids"), _compute_checksums, "ids_crc32 long", drop=["ids"]
    )


def pseudo_likelihoods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's pseudo-likelihood under a masked language model fitted on the full corpus."""
    docs = _read_texts(spark, data_dir)
    return MaskedLanguageModel.fit(docs).score(docs).drop("text")


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain a passage from a benchmark item, and report the longest overlap for each."""
    docs = _read_texts(spark, data_dir)
    overlaps = find_overlaps(docs, read_corpus_table(spark, data_dir, "benchmark"))
    return flag_contaminated(docs.select("doc_id"), overlaps)


def _fit_and_score(
    spark: SparkSession, data_dir: str, classifier: type, held_out: Column
) -> DataFrame:
    docs = _read_texts(spark, data_dir)
    labels = read_corpus_table(spark, data_dir, "labels")
    return (
        classifier.fit(docs, labels.where(~held_out))
        .score(docs)
        .select("doc_id", held_out, "score", "predicted")
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that each document is toxic. A fifth of the labels are held out for evaluation."""
    return _fit_and_score(spark, data_dir, ToxicityClassifier, _in_fold(5, 0))


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the 20 approximate nearest neighbours, by inner product, of every 20th embedding."""
    vectors = read_corpus_table(spark, data_dir, "embeddings")
    with scratch_scope(spark) as persist_result:
        index = NeighbourIndex.build(vectors, NEIGHBOURS)
        return persist_result(
            index.search(vectors.where(col("vec_id") % QUERY_EVERY == 0)), "nearest"
        )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that each document is high quality. A third of the labels are held out for evaluation."""
    return _fit_and_score(spark, data_dir, QualityClassifier, _in_fold(3, 1))
