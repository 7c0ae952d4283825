"""Queries that train forecasting models and evaluate them on a holdout of the last eight weeks."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tillcast.columns import SALE_COLUMNS, SERIES_KEY, TARGET
from tillcast.models import backtest, evaluation, recursive
from tillcast.models.base import PREDICTION, Forecaster
from tillcast.models.baseline import MeanBaseline
from tillcast.models.evaluation import BASELINE, RIDGE
from tillcast.models.hierarchy import fit_hierarchy
from tillcast.models.intervals import IntervalModel
from tillcast.models.ridge import Ridge
from tillcast.models.store_ridge import StoreModels
from tillcast.models.trees import BoostedTrees, RandomForest
from tillcast.operators.enrich import enrich_sales
from tillcast.operators.features import active_features
from tillcast.operators.holdout import Holdout
from tillcast.plans.forecasting import run_model_comparison
from tillcast.plans.next_day import forecast_next_day, train_next_day_model
from tillcast.queries.features import split_features, materialize_model_inputs
from tillcast.queries.preparation import cleaned_sales, with_segment
from tillcast.sources.inputs import read_raw, read_side_tables
from tillcast.sources.storage import releasing_scratch, scratch_path, scratch_scope


def _fit_ridge(inputs: Holdout) -> Ridge:
    return Ridge.fit(inputs.train, active_features(inputs.rows))


def _fit_baseline_and_ridge(inputs: Holdout) -> dict[str, Forecaster]:
    return {BASELINE: MeanBaseline.fit(inputs.train), RIDGE: _fit_ridge(inputs)}


def baseline_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the baseline and return mean training sales per store and item, with the global mean as a fallback."""
    return MeanBaseline.fit(
        Holdout.last_weeks(cleaned_sales(spark, data_dir)).train
    ).describe()


def baseline_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast sales using the historical mean for each store and item."""
    sales = Holdout.last_weeks(cleaned_sales(spark, data_dir))
    return MeanBaseline.fit(sales.train).explain(sales.validation.select(*SALE_COLUMNS))


def baseline_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the baseline's validation MAE and RMSE, the benchmark for the other models."""
    sales = Holdout.last_weeks(cleaned_sales(spark, data_dir))
    return evaluation.score_models(
        sales.validation, {BASELINE: MeanBaseline.fit(sales.train)}
    )


def ridge_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the ridge model and return its coefficients."""
    return _fit_ridge(split_features(spark, data_dir)).describe(spark)


@releasing_scratch
def ridge_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast sales one step ahead with ridge regression."""
    inputs = materialize_model_inputs(spark, data_dir)
    return (
        _fit_ridge(inputs).predict(inputs.validation).select(*SALE_COLUMNS, PREDICTION)
    )


@releasing_scratch
def recursive_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast the eight-week holdout recursively with ridge regression, without using its actual sales."""
    inputs = materialize_model_inputs(spark, data_dir)
    return recursive.recursive_forecast(inputs, _fit_ridge(inputs))


@releasing_scratch
def per_store_ridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast sales with a separate ridge model for each store."""
    inputs = materialize_model_inputs(spark, data_dir)
    models = StoreModels.fit(inputs.train, active_features(inputs.rows))
    return models.predict(inputs.validation).select(*SALE_COLUMNS, "model", PREDICTION)


@releasing_scratch
def hierarchical_store_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast sales with per-store models, partially pooled at the cluster and chain levels."""
    inputs = materialize_model_inputs(spark, data_dir)
    models = fit_hierarchy(
        inputs.train, active_features(inputs.rows), read_raw(spark, data_dir, "stores")
    )
    return models.predict(inputs.validation).select(*SALE_COLUMNS, "model", PREDICTION)


@releasing_scratch
def forest_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast sales with a random forest."""
    inputs = materialize_model_inputs(spark, data_dir)
    model = RandomForest.fit(inputs.train, active_features(inputs.rows))
    return model.predict(inputs.validation).select(*SALE_COLUMNS, PREDICTION)


@releasing_scratch
def feature_importances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank features by random forest importance."""
    inputs = materialize_model_inputs(spark, data_dir)
    model = RandomForest.fit(inputs.train, active_features(inputs.rows))
    return evaluation.importance_table(spark, model.importances())


@releasing_scratch
def boosted_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast sales with gradient-boosted trees."""
    inputs = materialize_model_inputs(spark, data_dir)
    model = BoostedTrees.fit(inputs.train, active_features(inputs.rows))
    return model.predict(inputs.validation).select(*SALE_COLUMNS, PREDICTION)


@releasing_scratch
def forecast_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return an 80% prediction interval for each validation row."""
    inputs = materialize_model_inputs(spark, data_dir)
    model = IntervalModel.fit(inputs.train, active_features(inputs.rows))
    return model.predict(inputs.validation).select(*SALE_COLUMNS, "low", "high")


@releasing_scratch
def gain_over_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute baseline and ridge error metrics and the change relative to the baseline."""
    inputs = materialize_model_inputs(spark, data_dir)
    scores = evaluation.score_models(inputs.validation, _fit_baseline_and_ridge(inputs))
    return evaluation.add_gain_over_baseline(scores.drop("n_obs"))


@releasing_scratch
def perishable_weighted_error(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute baseline and ridge error metrics, weighting perishable items by 1.25."""
    inputs = materialize_model_inputs(spark, data_dir)
    return evaluation.score_perishables(
        inputs.validation, _fit_baseline_and_ridge(inputs)
    )


@releasing_scratch
def forecast_error_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare ridge and baseline errors and report ridge bias by product family and store cluster."""
    inputs = materialize_model_inputs(spark, data_dir)
    models = _fit_baseline_and_ridge(inputs)
    forecasts = evaluation.add_forecasts(
        inputs.validation, {"baseline": models[BASELINE], "ridge": models[RIDGE]}
    )
    return evaluation.errors_by_segment(
        with_segment(
            forecasts.select(*SERIES_KEY, TARGET, "baseline", "ridge"), data_dir
        )
    )


@releasing_scratch
def walk_forward_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refit and evaluate the baseline and ridge models over four consecutive eight-week windows."""
    inputs = materialize_model_inputs(spark, data_dir)
    return backtest.walk_forward_backtest(inputs, active_features(inputs.rows))


@releasing_scratch
def ridge_penalty_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate six ridge penalties on a window before the holdout and flag the best one."""
    inputs = materialize_model_inputs(spark, data_dir)
    scores = backtest.search_ridge_penalty(inputs, active_features(inputs.rows))
    return scores.withColumn("alpha", col("alpha").cast("bigint"))


def model_comparison(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Evaluate the baseline, ridge and random forest, and write the scores and the forest's feature importances."""
    output_dir = output_dir or scratch_path(spark, "models")
    with scratch_scope(spark):
        return run_model_comparison(
            materialize_model_inputs(spark, data_dir), output_dir
        ).results


def next_day_forecast(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Forecast next-day demand per store and item, with and without promotion.

    The model is trained on the full history and saved before forecasting.
    """
    sales = cleaned_sales(spark, data_dir)
    side_tables = read_side_tables(spark, data_dir)
    enriched_df = enrich_sales(sales, replace(side_tables, traffic=None, oil=None))
    output_dir = output_dir or scratch_path(spark, "next-day")
    train_next_day_model(enriched_df, output_dir)
    return forecast_next_day(enriched_df, side_tables.holidays, output_dir)
