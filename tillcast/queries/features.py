"""Feature engineering queries and model input tables for forecasting."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tillcast.columns import (
    CALENDAR_FEATURES,
    CATEGORICAL_COLUMNS,
    SALE_COLUMNS,
    TARGET,
)
from tillcast.models import moments
from tillcast.models.base import with_known_sales
from tillcast.models.comparison import split_model_inputs
from tillcast.operators import encoding, features, history
from tillcast.operators.holdout import Holdout
from tillcast.queries.preparation import cleaned_sales, sales_by_segment
from tillcast.sources.inputs import read_side_tables


def _build_feature_table(
    spark: SparkSession, data_dir: str, categories: Sequence[str] = ("family",)
) -> DataFrame:
    side_tables = read_side_tables(spark, data_dir)
    return features.build_features_from_sales(
        cleaned_sales(spark, data_dir), side_tables, categories
    )


def _select_history_features(
    spark: SparkSession, data_dir: str, *names: str
) -> DataFrame:
    return history.add_history_features(cleaned_sales(spark, data_dir)).select(
        *SALE_COLUMNS, *names
    )


def split_features(spark: SparkSession, data_dir: str) -> Holdout:
    """Return a lazy train/validation split of the model inputs, for single-pass queries."""
    cutoff = Holdout.last_weeks(cleaned_sales(spark, data_dir)).cutoff
    return Holdout(features.model_inputs(_build_feature_table(spark, data_dir)), cutoff)


def materialize_model_inputs(spark: SparkSession, data_dir: str) -> Holdout:
    """Materialize and split the model inputs so that multi-pass queries do not recompute them."""
    return split_model_inputs(_build_feature_table(spark, data_dir))


def calendar_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sales with calendar features derived from the date."""
    return features.add_calendar_features(cleaned_sales(spark, data_dir)).select(
        *SALE_COLUMNS, *CALENDAR_FEATURES
    )


def lag_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sales with unit sales lagged by 1, 7, 14 and 28 rows within each series."""
    return _select_history_features(
        spark, data_dir, "lag_1", "lag_7", "lag_14", "lag_28"
    )


def rolling_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sales with rolling means over the previous 7 and 28 rows of each series."""
    return _select_history_features(
        spark, data_dir, "rolling_mean_7", "rolling_mean_28"
    )


def rolling_deviation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sales with the rolling standard deviation over the previous 7 rows of each series."""
    return _select_history_features(spark, data_dir, "rolling_std_7")


def recent_promotion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sales with a flag for any promotion in the previous 7 rows of the series."""
    return _select_history_features(spark, data_dir, "onpromotion", "promo_lag_7")


def calendar_day_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily totals with lags and rolling statistics over calendar days rather than rows."""
    return history.calendar_day_features(cleaned_sales(spark, data_dir))


def encoded_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each sale's label-encoded family, city, state and store type, along with its cluster."""
    return encoding.encode_categories(
        sales_by_segment(spark, data_dir).select("id", *CATEGORICAL_COLUMNS)
    )


def category_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the label-to-code mappings, with the sales row count for each label."""
    return encoding.category_codes(sales_by_segment(spark, data_dir))


def feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return enriched sales with calendar, lag, rolling and label-encoded categorical features."""
    return _build_feature_table(spark, data_dir, CATEGORICAL_COLUMNS)


def active_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each sale's id and available features in model order, preserving nulls."""
    features_df = _build_feature_table(spark, data_dir)
    return features_df.select("id", *features.active_features(features_df))


def feature_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the active features and target, dropping rows where any of them is null."""
    return features.complete_cases(_build_feature_table(spark, data_dir))


def temporal_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label sales in the last eight weeks as validation and earlier sales as training."""
    return Holdout.last_weeks(cleaned_sales(spark, data_dir)).labelled()


def split_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the date range and row count of the training and validation splits."""
    return Holdout.last_weeks(cleaned_sales(spark, data_dir)).profile()


def model_inputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each sale's split, features (as doubles, with nulls filled with 0) and target."""
    df = split_features(spark, data_dir).labelled()
    return df.select(
        "id",
        "split",
        *(col(name).cast("double") for name in features.active_features(df)),
        TARGET
    )


def standardized_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardize features to z-scores using statistics from the training set only."""
    inputs = materialize_model_inputs(spark, data_dir)
    feature_cols = features.active_features(inputs.rows)
    return moments.standardize(
        inputs.labelled(), feature_cols, with_known_sales(inputs.train)
    ).select("id", "split", *feature_cols)


def feature_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise correlations among the features and target on the training set."""
    inputs = split_features(spark, data_dir)
    return moments.correlations(
        with_known_sales(inputs.train), [*features.active_features(inputs.rows), TARGET]
    )
