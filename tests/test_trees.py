"""Tests for the tree ensembles: output shape and accuracy on held-out sales."""

from dataclasses import replace

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col

from tests import brute_force
from tillcast.columns import CALENDAR_FEATURES, FEATURES, TARGET
from tillcast.models.comparison import Experiment
from tillcast.queries import forecasting
from tillcast.queries.features import materialize_model_inputs


@pytest.fixture(scope="module")
def medium_inputs(spark, medium_chain):
    return materialize_model_inputs(spark, medium_chain)


@pytest.fixture(scope="module")
def awkward_inputs(spark, awkward_chain):
    return materialize_model_inputs(spark, awkward_chain)


@pytest.fixture(scope="module")
def simple_errors(medium_chain):
    inputs = brute_force.build_model_inputs(medium_chain)
    train = inputs[inputs.split == "train"]
    validation = inputs[inputs.split == "validation"]
    forecasts = brute_force.baseline(train, validation), brute_force.Ridge(
        train
    ).predict(validation)
    return [
        brute_force.compute_error_metrics(forecast, validation)[0]
        for forecast in forecasts
    ]


def compute_mae(forecast):
    return forecast.agg(avg(F.abs(col("prediction") - col(TARGET)))).first()[0]


def test_boosted_trees_outperform_baseline_and_ridge(
    spark, medium_chain, simple_errors
):
    forecast = forecasting.boosted_forecast(spark, medium_chain)
    assert forecast.where("prediction IS NULL OR prediction < 0").isEmpty()
    assert compute_mae(forecast) < min(simple_errors)


def test_forest_predicts_all_edge_case_rows_within_training_range(
    spark, awkward_chain, awkward_inputs
):
    forecast = forecasting.forest_forecast(spark, awkward_chain).toArrow().to_pandas()
    assert sorted(forecast.id) == sorted(
        row.id for row in awkward_inputs.validation.collect()
    )
    assert forecast.prediction.between(
        *awkward_inputs.train.agg(F.min(TARGET), F.max(TARGET)).first()
    ).all()


def test_importances_are_ranked_and_zero_for_constant_feature(spark, awkward_chain):
    ranking = (
        forecasting.feature_importances(spark, awkward_chain)
        .orderBy("position")
        .collect()
    )
    assert sorted(row.feature for row in ranking) == sorted(FEATURES)
    assert ranking == sorted(ranking, key=lambda row: (-row.importance, row.feature))
    assert [row.is_top for row in ranking] == [True] * 10 + [False] * 14
    assert {row.feature: row.importance for row in ranking}["year"] == 0


def test_rejects_unknown_model_names():
    with pytest.raises(ValueError, match="No model is called crystal_ball"):
        Experiment(models=["ridge", "crystal_ball"])
