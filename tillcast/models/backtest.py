"""Backtesting and penalty tuning. The number of data scans does not grow with the number of folds or penalties."""

import datetime
from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    datediff,
    floor,
    least,
    lit,
    row_number,
    when,
)

from tillcast.columns import SERIES_KEY, TARGET
from tillcast.functions.dates import date_literal
from tillcast.functions.errors import reported_errors
from tillcast.functions.sales import clip_at_zero
from tillcast.models.base import PREDICTION, with_known_sales
from tillcast.models.evaluation import BASELINE, RIDGE, score_models
from tillcast.models.moments import Moments, collect_grouped_moments, table_moments
from tillcast.models.ridge import Ridge
from tillcast.operators.enrich import look_up
from tillcast.operators.holdout import VALIDATION_WEEKS, Holdout
from tillcast.sources.storage import local_table, materialize

FOLDS = 4
ALPHAS = (1, 10, 100, 1_000, 10_000, 100_000)


def _with_fold(holdout: Holdout, n_folds: int, weeks: int) -> DataFrame:
    """Assign each row with known sales to a validation ``fold``. It is training data for all lower-numbered folds."""
    windows_back = floor(datediff(date_literal(holdout.cutoff), "date") / (7 * weeks))
    fold = when(holdout.is_train, least(windows_back + 2, lit(n_folds + 1))).otherwise(
        1
    )
    return with_known_sales(holdout.rows).withColumn("fold", fold.cast("int"))


def _compute_training_moments(
    df: DataFrame, features: Sequence[str]
) -> dict[int, Moments]:
    """Compute each fold's training moments by merging all earlier windows. Skip folds with no training rows."""
    window_moments = collect_grouped_moments(df, [*features, TARGET], col("fold"))
    return {
        fold: reduce(
            Moments.__add__,
            (
                window_moments[window]
                for window in sorted(window_moments)
                if window > fold
            ),
        )
        for fold in range(1, max(window_moments, default=0))
    }


def _select_fold_forecast(forecasts: Mapping[int, Column]) -> Column:
    """Select the forecast for each row's fold, or null if there is none."""
    cases = (
        when(col("fold") == fold, forecast) for fold, forecast in forecasts.items()
    )
    return coalesce(*cases, lit(None).cast("double"))


def walk_forward_backtest(
    holdout: Holdout,
    features: Sequence[str],
    n_folds: int = FOLDS,
    weeks: int = VALIDATION_WEEKS,
) -> DataFrame:
    """Refit and score the baseline and ridge on successive windows to check that results are stable across splits.

    Fold 1 is the ``holdout`` split. Each subsequent fold moves the cutoff back by ``weeks`` and validates on the
    weeks after it. Folds with no training rows or no validation rows are omitted.
    """
    df = _with_fold(holdout, n_folds, weeks)
    training_moments = _compute_training_moments(df, features)
    series_means = df.groupBy(*SERIES_KEY).agg(
        *(
            avg(when(col("fold") > fold, col(TARGET))).alias(f"_mean_{fold}")
            for fold in range(1, n_folds + 1)
        )
    )

    baseline_forecasts = {}
    ridge_forecasts = {}
    fold_metadata = []
    for fold, moments in training_moments.items():
        ridge = Ridge.solve(moments, features)
        # The ridge intercept equals the global training mean, which is the baseline's fallback.
        baseline_forecasts[fold] = coalesce(f"_mean_{fold}", lit(ridge.intercept))
        ridge_forecasts[fold] = ridge.linear_part()
        fold_metadata.append(
            (
                fold,
                holdout.cutoff - datetime.timedelta(weeks=weeks * (fold - 1)),
                moments.n,
            )
        )

    # Compute ridge forecasts before the join so it shuffles one value per row instead of all features.
    validation_df = df.where(col("fold") <= n_folds).select(
        *SERIES_KEY, "fold", TARGET, _select_fold_forecast(ridge_forecasts).alias(RIDGE)
    )
    return (
        look_up(validation_df, materialize(series_means, "fold-means"), SERIES_KEY)
        .select(
            "fold",
            TARGET,
            _select_fold_forecast(baseline_forecasts).alias(BASELINE),
            RIDGE,
        )
        .unpivot(["fold", TARGET], [BASELINE, RIDGE], "model", PREDICTION)
        .withColumn(PREDICTION, clip_at_zero(col(PREDICTION)))
        .groupBy("fold", "model")
        .agg(count("*").alias("n_validation"), *reported_errors(PREDICTION))
        .join(
            local_table(
                df.sparkSession, fold_metadata, "fold int, cutoff date, n_train bigint"
            ),
            "fold",
        )
        .select("fold", "model", "cutoff", "n_train", "n_validation", "mae", "rmse")
    )


def search_ridge_penalty(
    holdout: Holdout, features: Sequence[str], alphas: Sequence[float] = ALPHAS
) -> DataFrame:
    """Evaluate each penalty on the last weeks of the training set, leaving the validation set untouched.

    ``is_best`` flags the lowest reported MAE, with ties broken by the smallest penalty. The result is empty if
    there are no rows to fit or score.
    """
    tuning_split = holdout.nested()
    moments = table_moments(with_known_sales(tuning_split.train), [*features, TARGET])
    scores = score_models(
        tuning_split.validation,
        {str(alpha): Ridge.solve(moments, features, alpha) for alpha in alphas},
    )
    return (
        scores.where(col("mae").isNotNull())
        .select(
            col("model").cast("double").alias("alpha"),
            lit(moments.n if moments else 0).cast("bigint").alias("n_fit"),
            col("n_obs").alias("n_scored"),
            "mae",
            "rmse",
        )
        .withColumn("is_best", row_number().over(Window.orderBy("mae", "alpha")) == 1)
    )
