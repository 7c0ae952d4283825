"""Test the baseline, ridge and everything built on them against NumPy reference implementations."""

import datetime
import functools

import numpy as np
import pyarrow as pa
import pytest
from numpy.testing import assert_allclose
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, lit, sin, when

from tests import brute_force
from tests.awkward_chain import NEW_STORE, SMALL_STORE, UNLISTED_STORE
from tests.support import assert_same_rows, column, day, make_skewed_sales, make_sales
from tillcast.columns import FEATURES, TARGET
from tillcast.models import moments, recursive
from tillcast.models.hierarchy import LOCAL_FEATURES, fit_hierarchy
from tillcast.models.recursive import recursive_forecast
from tillcast.models.ridge import Ridge, Term
from tillcast.operators.holdout import Holdout
from tillcast.queries import forecasting
from tillcast.queries.features import materialize_model_inputs
from tillcast.sources.inputs import read_raw
from tillcast.sources.storage import read_table


def to_pandas_sorted_by_id(df):
    return df.toArrow().to_pandas().sort_values("id", ignore_index=True)


@pytest.fixture(scope="module")
def rows(awkward_chain):
    return brute_force.build_model_inputs(awkward_chain)


@pytest.fixture(scope="module")
def train(rows):
    return rows[rows.split == "train"]


@pytest.fixture(scope="module")
def validation(rows):
    return rows[rows.split == "validation"]


@pytest.fixture(scope="module")
def inputs(spark, awkward_chain):
    return materialize_model_inputs(spark, awkward_chain)


def test_moments_are_independent_of_partitioning_and_open_group_limit(
    spark, configure, monkeypatch
):
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", 7)
    monkeypatch.setattr(moments, "MAX_OPEN_GROUPS", 2)
    df = spark.range(0, 500, numPartitions=6).select(
        "id", (1e9 + sin("id")).alias("x"), lit(0.1).alias("flat")
    )
    actual = moments.grouped_moments(df, ["x", "flat"], col("id") % 5).collect()
    assert sorted(row.group for row in actual) == [0, 1, 2, 3, 4]
    for row in actual:
        summary = moments.Moments.from_row(row)
        x = 1e9 + np.sin(np.arange(row.group, 500, 5))
        assert summary.n == 100
        assert_allclose(summary.scale, [x.std(), 1], rtol=1e-6)
        assert (summary.mean[1], summary.scatter[1, 1]) == (0.1, 0)


def test_ridge_weights(spark, awkward_chain, train):
    expected = brute_force.Ridge(train)
    actual = forecasting.ridge_fit(spark, awkward_chain).toPandas().set_index("term")
    assert list(actual.index) == [*FEATURES, "intercept"]
    assert_allclose(actual["mean"], [*expected.mean, np.nan], atol=1e-9)
    assert_allclose(actual["scale"], [*expected.scale, np.nan], atol=1e-9)
    assert_allclose(
        actual["weight"], [*expected.weights, expected.intercept], atol=1e-8
    )
    assert tuple(actual.loc["year", ["scale", "weight"]]) == (1, 0)


def test_ridge_matches_mllib_with_equivalent_penalty(inputs, train):
    target = brute_force.filter_known_sales(train)[TARGET]
    alpha = 50.0
    assembled_df = VectorAssembler(inputCols=FEATURES, outputCol="features").transform(
        inputs.train.dropna()
    )
    mllib = LinearRegression(
        labelCol=TARGET,
        solver="normal",
        regParam=alpha * target.std(ddof=0) / len(target),
    )
    slopes = [term.slope for term in Ridge.fit(inputs.train, FEATURES, alpha).terms]
    assert_allclose(slopes, mllib.fit(assembled_df).coefficients, atol=1e-6)


def test_ridge_requires_positive_penalty_and_has_no_importances():
    with pytest.raises(ValueError, match="positive"):
        Ridge.solve(None, FEATURES, alpha=0)
    assert Ridge.solve(None, FEATURES).importances() is None


def test_ridge_forecast(spark, awkward_chain, train, validation):
    actual = to_pandas_sorted_by_id(forecasting.ridge_forecast(spark, awkward_chain))
    assert list(actual.id) == list(validation.id)
    assert_allclose(actual[TARGET], validation[TARGET])
    assert_allclose(
        actual.prediction, brute_force.Ridge(train).predict(validation), atol=1e-8
    )
    assert actual.prediction.min() == 0


def test_recursive_forecast(spark, awkward_chain, rows):
    actual = to_pandas_sorted_by_id(
        forecasting.recursive_forecast(spark, awkward_chain)
    )
    expected = brute_force.recursive_forecast(rows)
    assert list(zip(actual.id, actual.step, strict=True)) == list(expected.step.items())
    assert_allclose(actual.prediction, expected.prediction, atol=1e-8)


def test_recursive_forecast_is_independent_of_validation_sales_and_batch_boundaries(
    inputs, rows, configure
):
    ridge = Ridge.fit(inputs.train, FEATURES)
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", 13)
    masked_df = inputs.rows.withColumn(
        TARGET, when(inputs.is_train, col(TARGET)).otherwise(1e6)
    )
    actual = to_pandas_sorted_by_id(
        recursive_forecast(Holdout(masked_df, inputs.cutoff), ridge)
    )
    expected = brute_force.recursive_forecast(rows)
    assert list(actual.step) == list(expected.step)
    assert_allclose(actual.prediction, expected.prediction, atol=1e-8)


@pytest.mark.parametrize(
    ("count", "chunk_rows", "weights"),
    [
        pytest.param(
            30_000,
            2_000,
            {"lag_1": 0.2, "lag_28": 0.1, "rolling_std_7": -0.3},
            id="fading memory",
        ),
        pytest.param(
            900, 80, {"lag_28": 0.5, "rolling_mean_7": 0.5}, id="lasting memory"
        ),
    ],
)
def test_chunked_forecast_of_long_series_matches_sequential_forecast(
    spark, count, chunk_rows, weights
):
    sales = Holdout(make_skewed_sales(spark, count), day(-1))
    terms = [
        Term(feature, 1.0, 1.0, weight)
        for feature, weight in {**weights, "onpromotion": 6.0}.items()
    ]
    ridge = Ridge(7.0, tuple(terms))
    chunked_df, sequential_df = (
        recursive_forecast(sales, ridge, rows) for rows in (chunk_rows, 100 * count)
    )
    assert chunked_df.inputFiles() and not sequential_df.inputFiles()
    assert_same_rows(chunked_df, sequential_df)


def test_short_series_are_forecast_once_and_converged_chunks_are_not_rerun(
    spark, monkeypatch
):
    sales = Holdout(make_sales(spark, [1] * 121, [1] * 9), day(0))
    pass_counts = []
    forecast_runs = recursive._forecast_runs

    def record_pass(pending, known, slopes):
        pass_counts.append(dict(pending.groupBy("item_nbr").count().collect()))
        return forecast_runs(pending, known, slopes)

    monkeypatch.setattr(recursive, "_forecast_runs", record_pass)
    increment_model = Ridge(1.0, (Term("lag_1", 0.0, 1.0, 1.0),))
    assert column(recursive_forecast(sales, increment_model, 32), "prediction") == [
        *range(2, 122),
        *range(2, 10),
    ]
    assert pass_counts == [{1: 120}, {1: 89}, {1: 57}, {1: 25}, {1: 120, 2: 8}]


def test_per_store_ridge(spark, awkward_chain, train, validation):
    actual = to_pandas_sorted_by_id(forecasting.per_store_ridge(spark, awkward_chain))
    assert list(actual.id) == list(validation.id)
    assert set(actual.store_nbr[actual.model == "chain"]) == {NEW_STORE, SMALL_STORE}
    for store, forecasts in actual.groupby("store_nbr"):
        train_rows = (
            train if store in (NEW_STORE, SMALL_STORE) else train[train.store == store]
        )
        expected = brute_force.Ridge(train_rows).predict(
            validation[validation.store == store]
        )
        assert_allclose(forecasts.prediction, expected, atol=1e-7)


def test_hierarchy_is_penalised_least_squares_at_each_level(
    spark, awkward_chain, inputs, train, validation
):
    chain_model = brute_force.Ridge(train)
    prior_rows = 200.0

    def build_design_matrix(pdf):
        return np.column_stack(
            [(pdf[FEATURES] - chain_model.mean) / chain_model.scale, np.ones(len(pdf))]
        )

    def fit_with_prior(pdf, prior):
        pdf = brute_force.filter_known_sales(pdf)
        free_idx = [*map(FEATURES.index, LOCAL_FEATURES), len(FEATURES)]
        augmented = np.vstack(
            [
                build_design_matrix(pdf)[:, free_idx],
                np.sqrt(prior_rows) * np.eye(len(free_idx)),
            ]
        )
        weights = prior.copy()
        weights[free_idx] += np.linalg.lstsq(
            augmented,
            np.r_[
                pdf[TARGET] - build_design_matrix(pdf) @ prior, np.zeros(len(free_idx))
            ],
        )[0]
        return weights

    models = fit_hierarchy(
        inputs.train, FEATURES, read_raw(spark, awkward_chain, "stores"), prior_rows
    )
    actual = to_pandas_sorted_by_id(models.predict(inputs.validation))
    assert set(actual.store_nbr[actual.model == "cluster"]) == {NEW_STORE}
    assert UNLISTED_STORE in set(actual.store_nbr[actual.model == "store"])
    for store, pdf in validation.groupby("store"):
        cluster_train = train[train.store_cluster == pdf.store_cluster.iloc[0]]
        cluster_weights = fit_with_prior(
            cluster_train, np.r_[chain_model.weights, chain_model.intercept]
        )
        expected = np.maximum(
            build_design_matrix(pdf)
            @ fit_with_prior(train[train.store == store], cluster_weights),
            0,
        )
        assert_allclose(
            actual.prediction[actual.store_nbr == store], expected, atol=1e-7
        )


@pytest.fixture(scope="module")
def held_out_error(spark, medium_chain):
    @functools.cache
    def compute_mae(query):
        return (
            query(spark, medium_chain)
            .agg(avg(F.abs(col("prediction") - col(TARGET))))
            .first()[0]
        )

    return compute_mae


def test_hierarchy_outperforms_per_store_models_on_holdout(held_out_error):
    assert held_out_error(forecasting.hierarchical_store_forecast) < held_out_error(
        forecasting.per_store_ridge
    )


def test_intervals_cover_holdout_sales_and_outperform_global_interval(
    spark, medium_chain
):
    actual = to_pandas_sorted_by_id(forecasting.forecast_intervals(spark, medium_chain))
    assert ((0 <= actual.low) & (actual.low <= actual.high)).all()
    eval_rows = brute_force.filter_known_sales(actual)
    sales = brute_force.filter_known_sales(actual)[TARGET]

    def compute_interval_score(low, high):
        return (
            high - low + 10 * (np.maximum(low - sales, 0) + np.maximum(sales - high, 0))
        ).mean()

    global_interval = (
        brute_force.build_model_inputs(medium_chain)
        .query("split == 'train'")[TARGET]
        .quantile([0.1, 0.9])
    )
    assert 0.76 < sales.between(eval_rows.low, eval_rows.high).mean() < 0.84
    assert compute_interval_score(
        eval_rows.low, eval_rows.high
    ) < 0.7 * compute_interval_score(*global_interval)


def test_intervals_are_zero_without_training_data(spark, young_chain):
    assert forecasting.forecast_intervals(spark, young_chain).select(
        "low", "high"
    ).distinct().collect() == [(0, 0)]


def test_gain_over_baseline(spark, awkward_chain, train, validation):
    baseline_metrics = brute_force.compute_error_metrics(
        brute_force.baseline(train, validation), validation
    )
    ridge_metrics = brute_force.compute_error_metrics(
        brute_force.Ridge(train).predict(validation), validation
    )
    actual = {
        row.model: row[1:]
        for row in forecasting.gain_over_baseline(spark, awkward_chain).collect()
    }
    assert actual == {
        "MeanBaseline": pytest.approx((*baseline_metrics, 0)),
        "ridge": pytest.approx(
            (
                *ridge_metrics,
                100 * (ridge_metrics[0] - baseline_metrics[0]) / baseline_metrics[0],
            )
        ),
    }


def test_perishable_weighted_error(spark, awkward_chain, train, validation):
    eval_rows = brute_force.filter_known_sales(validation)
    weights = np.where(eval_rows.perishable == 1, 1.25, 1)
    forecasts = {
        "MeanBaseline": brute_force.baseline(train, eval_rows),
        "ridge": brute_force.Ridge(train).predict(eval_rows),
    }
    actual = {
        row.model: row[1:]
        for row in forecasting.perishable_weighted_error(spark, awkward_chain).collect()
    }
    for model, forecast in forecasts.items():
        weighted_mae = np.average(np.abs(forecast - eval_rows[TARGET]), weights=weights)
        weighted_rmsle = np.sqrt(
            np.average(
                (np.log1p(forecast) - np.log1p(eval_rows[TARGET])) ** 2, weights=weights
            )
        )
        assert actual[model] == pytest.approx(
            (len(eval_rows), weighted_mae, weighted_rmsle)
        )


def test_forecast_error_by_segment(spark, awkward_chain, train, validation):
    eval_rows = brute_force.filter_known_sales(validation)
    errors = eval_rows.assign(
        baseline=brute_force.baseline(train, eval_rows) - eval_rows[TARGET],
        ridge=brute_force.Ridge(train).predict(eval_rows) - eval_rows[TARGET],
    )
    actual = {
        row[:2]: row[2:]
        for row in forecasting.forecast_error_by_segment(spark, awkward_chain).collect()
    }
    assert actual == {
        segment: pytest.approx(
            (
                len(e),
                e.baseline.abs().mean(),
                e.ridge.abs().mean(),
                np.sqrt((e.ridge**2).mean()),
                e.ridge.mean(),
            )
        )
        for segment, e in errors.groupby(["family_name", "store_cluster"])
    }


def test_walk_forward_backtest(spark, awkward_chain, rows):
    expected = {}
    for fold in range(1, 5):
        train_rows = brute_force.filter_known_sales(rows[rows.age >= 56 * fold])
        eval_rows = brute_force.filter_known_sales(
            rows[rows.age.between(56 * (fold - 1), 56 * fold - 1)]
        )
        fold_info = (
            rows.date.max() - datetime.timedelta(days=56 * fold),
            len(train_rows),
            len(eval_rows),
        )
        expected[fold, "MeanBaseline"] = (
            *fold_info,
            *brute_force.compute_error_metrics(
                brute_force.baseline(train_rows, eval_rows), eval_rows
            ),
        )
        expected[fold, "ridge"] = (
            *fold_info,
            *brute_force.compute_error_metrics(
                brute_force.Ridge(train_rows).predict(eval_rows), eval_rows
            ),
        )
    assert {
        row[:2]: row[2:]
        for row in forecasting.walk_forward_backtest(spark, awkward_chain).collect()
    } == expected


def test_ridge_penalty_search(spark, awkward_chain, train):
    train_rows = brute_force.filter_known_sales(train[train.age >= 112])
    eval_rows = brute_force.filter_known_sales(train[train.age < 112])
    errors = {
        10
        ** k: brute_force.compute_error_metrics(
            brute_force.Ridge(train_rows, 10**k).predict(eval_rows), eval_rows
        )
        for k in range(6)
    }
    best_alpha = min(errors, key=lambda alpha: (errors[alpha][0], alpha))
    actual = sorted(
        map(tuple, forecasting.ridge_penalty_search(spark, awkward_chain).collect())
    )
    assert actual == [
        (alpha, len(train_rows), len(eval_rows), *errors[alpha], alpha == best_alpha)
        for alpha in errors
    ]


@pytest.mark.parametrize(
    ("query", "result"),
    [
        (forecasting.baseline_forecast, "prediction"),
        (forecasting.ridge_forecast, "prediction"),
        (forecasting.recursive_forecast, "prediction"),
        (forecasting.per_store_ridge, "prediction"),
        (forecasting.hierarchical_store_forecast, "prediction"),
        (forecasting.gain_over_baseline, "mae_change_pct"),
        (forecasting.perishable_weighted_error, "weighted_mae"),
        (forecasting.forecast_error_by_segment, "ridge_mae"),
    ],
)
def test_results_are_null_without_training_data(spark, young_chain, query, result):
    values = query(spark, young_chain).toArrow()[result]
    assert 0 < len(values) == values.null_count
    assert values.type == pa.float64()


@pytest.mark.parametrize("chain", ["young_chain", "empty_chain"])
@pytest.mark.parametrize(
    "query",
    [
        forecasting.ridge_fit,
        forecasting.walk_forward_backtest,
        forecasting.ridge_penalty_search,
    ],
)
def test_fit_results_are_empty_without_training_data(spark, request, query, chain):
    assert query(spark, request.getfixturevalue(chain)).collect() == []
