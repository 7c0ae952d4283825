"""Test forecasting from a user-supplied table and features, and from a saved model."""

import datetime

import numpy as np
import pandas as pd
import pytest
from numpy.testing import assert_allclose
from pyspark.sql.functions import col

from tests import brute_force
from tests.support import make_raw_table
from tillcast.columns import (
    CALENDAR_FEATURES,
    SALE_KEY,
    SALES_FEATURES,
    SEGMENT_KEY,
    SERIES_KEY,
    TARGET,
)
from tillcast.models.comparison import Experiment
from tillcast.operators.features import build_features
from tillcast.plans.next_day import (
    KNOWN_IN_ADVANCE,
    forecast_next_day,
    train_next_day_model,
)
from tillcast.queries.forecasting import next_day_forecast
from tillcast.queries.preparation import enriched_sales, sales_by_segment


@pytest.fixture(scope="module")
def own_features(spark, awkward_chain):
    df = sales_by_segment(spark, awkward_chain).select(
        *SALE_KEY, TARGET, "onpromotion", *SEGMENT_KEY
    )
    return (
        build_features(df)
        .drop("id")
        .withColumn("promo_level", col("onpromotion") * col("rolling_mean_28"))
    )


def test_same_day_duplicates_without_ids_are_ordered_by_value(
    spark, awkward_chain, own_features
):
    rows = own_features.toPandas().sort_values(
        ["date", TARGET, "onpromotion"], na_position="first"
    )
    assert len(rows) == sales_by_segment(spark, awkward_chain).count()
    for _, series in rows.groupby(SERIES_KEY):
        unit_sales = series[TARGET].tolist()
        expected = [
            brute_force.compute_sales_features(unit_sales[:i])
            for i in range(len(unit_sales))
        ]
        assert_allclose(
            np.sort(series[SALES_FEATURES], axis=0),
            np.sort(expected, axis=0),
            atol=1e-8,
        )


def test_rejects_target_as_feature():
    with pytest.raises(ValueError, match="cannot be a feature"):
        Experiment(features=["lag_1", TARGET])


def test_next_day_forecast_uses_saved_model(spark, awkward_chain, tmp_path):
    rows = brute_force.build_model_inputs(awkward_chain)
    enriched = enriched_sales(spark, awkward_chain)
    day = pd.Timestamp(rows.date.max() + datetime.timedelta(days=1))
    holidays = make_raw_table(
        spark,
        "holiday_events",
        [(day.date(), "Holiday", "National", None, None, False)],
    )
    with pytest.raises(FileNotFoundError, match="Train one first"):
        forecast_next_day(enriched, holidays, str(tmp_path))
    train_next_day_model(enriched, str(tmp_path))
    actual = {
        row[:5]: row.prediction
        for row in forecast_next_day(enriched, holidays, str(tmp_path)).collect()
    }

    ridge = brute_force.Ridge(rows, features=KNOWN_IN_ADVANCE)
    expected = {}
    calendar = [
        day.weekday(),
        day.month,
        day.year,
        day.week,
        day.weekday() >= 5,
        day.day,
        day.quarter,
    ]
    for (store, item), series in rows.sort_values(["date", "id"]).groupby(
        ["store", "item"]
    ):
        features = series.iloc[-1].to_dict() | {
            "is_national_holiday": 1,
            "is_local_holiday": 0,
        }
        features |= zip(
            CALENDAR_FEATURES + SALES_FEATURES,
            calendar + brute_force.compute_sales_features(list(series[TARGET])),
        )
        for promoted in (0, 1):
            features |= {
                "onpromotion": promoted,
                "promo_lag_7": series.onpromotion.tail(7).max(),
            }
            key = store, item, promoted, day.date(), series.date.max()
            expected[key] = ridge.forecast(
                np.array([features[name] for name in KNOWN_IN_ADVANCE], float)
            )
    assert actual == pytest.approx(expected, abs=1e-7)


def test_next_day_forecast_is_empty_without_sales(spark, empty_chain):
    assert next_day_forecast(spark, empty_chain).collect() == []
