"""A toxicity classifier: gradient-boosted trees over dense features, with isotonic calibration.

The lexicon is mined from the labels, so it works in any language. Features are computed out of fold to prevent target
leakage; otherwise the trees would overfit to incidental words that occur only in the training examples.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    explode,
    lit,
    pmod,
    row_number,
    when,
)

from tillcast.llm.arrays import to_list_array, matrix_to_list_array
from tillcast.llm.frames import (
    sample_labelled_docs,
    slices,
    sanitize_text,
    get_unique_column_name,
    with_computed,
)
from tillcast.llm.toxicity_features import (
    COMMON_INSULTS,
    N_LEVELS,
    STRONG,
    WEAK,
    Lexicon,
    levels,
    normalize_words,
    hash_terms,
    hash_whole_words,
)
from tillcast.llm.words import Words, distinct_per_segment, build_shingle_sets
from tillcast.sources.storage import local_table, materialize, scratch_scope

FOLDS = 5
CALIBRATION_FOLD = 0
SHINGLE_WORDS = 5
# Weight of the raw GBT score, blended in to preserve the ranking where the isotonic fit is flat.
TIE_BREAK = 0.01


@dataclass(frozen=True)
class ToxicitySettings:
    """Training settings. ``max_examples`` caps the labelled ids used for fitting, and ``max_terms`` the lexicon size.

    A term's evidence is the log-likelihood ratio that clean documents are ten times rarer among those containing it.
    """

    max_examples: int = 20_000
    max_terms: int = 100_000
    seed_words: Sequence[str] = tuple(COMMON_INSULTS)
    weak_evidence: float = 4.0
    strong_evidence: float = 10.0
    trees: int = 20
    depth: int = 3
    learning_rate: float = 0.2
    min_leaf_share: float = 0.01


def _min_shingle_hashes(texts: pa.Array) -> list[np.ndarray]:
    hashes, bounds = build_shingle_sets(Words.of(texts), SHINGLE_WORDS)
    return [
        np.append(hashes.view(np.int64), 0)[
            np.where(np.diff(bounds) > 0, bounds[:-1], -1)
        ]
    ]


def _deduplicate_examples(sample: DataFrame) -> DataFrame:
    """Deduplicate by label and minimum shingle hash, so copies do not inflate the evidence, and assign a ``fold``."""
    hashed = with_computed(sample, col("text"), _min_shingle_hashes, "least long")
    rank = row_number().over(Window.partitionBy("least", "label").orderBy("example"))
    fold = pmod("least", lit(FOLDS)).alias("fold")
    return (
        hashed.withColumn("rank", rank)
        .where("rank = 1")
        .select("example", "label", fold, "text")
    )


def _extract_distinct_terms(texts: pa.Array) -> list[pa.Array]:
    words, _ = normalize_words(texts)
    terms = hash_terms(words)
    return [
        to_list_array(*distinct_per_segment(terms.T.ravel(), words.bounds * len(terms)))
    ]


def _mine_lexicons(
    examples: DataFrame, toxic_rate: float, settings: ToxicitySettings
) -> list[Lexicon]:
    """Return one lexicon per held-out fold, followed by one mined from all folds."""
    toxic_log_ratio = math.log((1 - 0.1 * (1 - toxic_rate)) / toxic_rate)

    def assign_tier(holdout_fold: int) -> Column:
        n_toxic, n_clean = (
            count_if((col("fold") != holdout_fold) & (col("label") == label))
            for label in (1, 0)
        )
        evidence = n_toxic * toxic_log_ratio + n_clean * math.log(0.1)
        tier = when(evidence >= settings.strong_evidence, STRONG).when(
            evidence >= settings.weak_evidence, WEAK
        )
        return tier.otherwise(0).alias(f"tier_{holdout_fold}")

    doc_terms = with_computed(
        examples,
        col("text"),
        _extract_distinct_terms,
        "terms array<long>",
        drop=["text", "example"],
    )
    term_tiers = (
        doc_terms.withColumn("term", explode("terms"))
        .groupBy("term")
        .agg(*map(assign_tier, range(FOLDS + 1)))
    )
    tier_sum = sum(map(col, term_tiers.columns[1:]))
    top_terms = (
        term_tiers.where(tier_sum > 0)
        .orderBy(tier_sum.desc(), "term")
        .limit(settings.max_terms)
        .toArrow()
    )
    terms, *fold_tiers = (column.to_numpy() for column in top_terms.columns)
    return [
        Lexicon(
            hash_whole_words(settings.seed_words), terms[tiers > 0], tiers[tiers > 0]
        )
        for tiers in fold_tiers
    ]


def _compute_out_of_fold_features(
    examples: DataFrame, lexicons: list[Lexicon]
) -> DataFrame:
    def extract_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            folds = batch["fold"].to_numpy()
            for fold in np.unique(folds):
                fold_batch = batch.filter(folds == fold)
                features = matrix_to_list_array(
                    levels(lexicons[fold].features(fold_batch["text"]))
                )
                yield fold_batch.drop_columns(["text"]).append_column(
                    "features", features
                )

    return examples.mapInArrow(
        extract_features, "example long, label int, fold long, features array<double>"
    )


def _with_tree_score(
    df: DataFrame, model: GBTClassificationModel, features_col: str
) -> DataFrame:
    """Replace the feature array in ``features_col`` with the GBT model's positive-class probability."""
    probability_col = get_unique_column_name(df, "_probability")
    disabled_outputs = dict.fromkeys([model.rawPredictionCol, model.predictionCol], "")
    params = {
        model.featuresCol: features_col,
        model.probabilityCol: probability_col,
        **disabled_outputs,
    }
    scored = model.transform(
        df.withColumn(features_col, array_to_vector(col(features_col))), params
    )
    return scored.withColumn(
        features_col, vector_to_array(col(probability_col))[1]
    ).drop(probability_col)


@dataclass(frozen=True)
class ToxicityClassifier:
    """A fitted lexicon, GBT model and calibration model. All three are None if no training example was toxic."""

    lexicon: Lexicon | None = None
    trees: GBTClassificationModel | None = None
    calibration: IsotonicRegressionModel | None = None

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        settings: ToxicitySettings = ToxicitySettings(),
        label: str = "toxic",
        key: str = "doc_id",
        text: str = "text",
    ) -> "ToxicityClassifier":
        """Fit on ``labels`` of 0 or 1, skipping null labels and ids. One fifth is held out for calibration."""
        spark = docs.sparkSession
        is_holdout = col("fold") == CALIBRATION_FOLD
        sample = sample_labelled_docs(
            docs, labels, label, settings.max_examples, key, text
        )
        with scratch_scope(spark):
            examples = materialize(_deduplicate_examples(sample), "examples")
            n_examples, n_toxic = (
                examples.where(~is_holdout).agg(count("*"), F.sum("label")).first()
            )
            if not n_toxic:
                return cls()
            lexicons = _mine_lexicons(examples, n_toxic / (n_examples + 1), settings)
            # The sampled feature table is small. Fix its row order so that training is reproducible on any cluster.
            features = (
                _compute_out_of_fold_features(examples, lexicons)
                .orderBy("example")
                .limit(settings.max_examples)
            )
            features = materialize(features, "features")
            gbt = GBTClassifier(
                maxIter=settings.trees,
                maxDepth=settings.depth,
                stepSize=settings.learning_rate,
                maxBins=N_LEVELS,
                minInstancesPerNode=3,
                minWeightFractionPerNode=settings.min_leaf_share,
                seed=0,
            )
            model = gbt.fit(
                features.where(~is_holdout).withColumn(
                    "features", array_to_vector(col("features"))
                )
            )
            holdout = _with_tree_score(
                features.where(is_holdout), model, "features"
            ).select("features", "label")
            endpoints = local_table(
                spark, [(0.0, 0), (1.0, 1)], "features double, label int"
            )
            return cls(
                lexicons[-1], model, IsotonicRegression().fit(holdout.union(endpoints))
            )

    def score(self, docs: DataFrame, text: str = "text") -> DataFrame:
        """Add ``score``, the toxicity probability, and ``predicted``, which is 1 if the score is at least 0.5.

        A null or empty text is scored with all-zero features. A model fitted without toxic examples always scores 0.
        """
        return self._scored(docs, text, "score").withColumn(
            "predicted", (col("score") >= 0.5).cast("int")
        )

    def drop_toxic(
        self, docs: DataFrame, threshold: float = 0.5, text: str = "text"
    ) -> DataFrame:
        """Return the rows that score below ``threshold``, with their columns unchanged."""
        score_col = get_unique_column_name(docs, "_score")
        return (
            self._scored(docs, text, score_col)
            .where(col(score_col) < threshold)
            .drop(score_col)
        )

    def _scored(self, docs: DataFrame, text: str, score_col: str) -> DataFrame:
        lexicon = self.lexicon
        calibration = self.calibration
        if lexicon is None:
            return docs.withColumn(score_col, lit(0.0))

        def extract_features(texts: pa.Array) -> list[pa.Array]:
            return [matrix_to_list_array(levels(lexicon.features(texts)))]

        raw_col = get_unique_column_name(docs, "_raw")
        featurized = with_computed(
            docs,
            sanitize_text(text),
            extract_features,
            f"{raw_col} array<double>",
            drop=[score_col],
        )
        params = {
            calibration.featuresCol: raw_col,
            calibration.predictionCol: score_col,
        }
        scored = calibration.transform(
            _with_tree_score(featurized, self.trees, raw_col), params
        )
        return scored.withColumn(
            score_col, col(score_col) + TIE_BREAK * (col(raw_col) - col(score_col))
        ).drop(raw_col)
