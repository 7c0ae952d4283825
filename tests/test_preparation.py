"""Test cleaning, enrichment, features and sampling against known expected values."""

import datetime
import math

import pytest
from pyspark.sql.functions import col, lit, when

from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    column,
    day,
    make_raw_table,
    run_sql,
    make_sales,
)
from tillcast.columns import CALENDAR_FEATURES, FEATURES
from tillcast.operators import enrich, features, history
from tillcast.operators.encoding import CategoryEncoder
from tillcast.operators.holdout import Holdout
from tillcast.queries import features_sql, preparation, preparation_sql
from tillcast.sources.storage import local_table


def test_negative_sales_become_zero_and_missing_sales_are_null(spark):
    assert column(make_sales(spark, [-3, None, 2.5, math.nan]), "unit_sales") == [
        0,
        None,
        2.5,
        None,
    ]


def test_interpolation_counts_rows_not_days(spark):
    prices = zip(
        map(day, [0, 1, 2, 9, 30, 31]), [None, 10, None, None, 16, None], strict=True
    )
    filled_df = enrich.fill_oil_prices(make_raw_table(spark, "oil_prices", prices))
    assert column(filled_df, "oil_price", by="date") == [10, 10, 12, 14, 16, 16]


def test_oil_price_is_filled_across_sales_dates_or_joined_as_of_sale_date(spark):
    wednesday, thursday, friday, saturday = map(day, range(2, 6))
    oil = make_raw_table(spark, "oil_prices", [(thursday, 50), (friday, 60)])
    sales = local_table(spark, [(wednesday,), (thursday,), (saturday,)], "date date")
    assert column(enrich.join_oil(sales, oil), "oil_price", by="date") == [50, 50, 50]
    assert column(enrich.join_oil_as_of(sales, oil), "oil_price", by="date") == [
        50,
        50,
        60,
    ]


@pytest.mark.parametrize("join", [enrich.join_oil, enrich.join_oil_as_of])
@pytest.mark.parametrize("prices", [[], [(day(0), None)]])
def test_oil_price_is_null_when_all_prices_are_missing(spark, join, prices):
    assert column(
        join(make_sales(spark, [1, 2]), make_raw_table(spark, "oil_prices", prices)),
        "oil_price",
    ) == [None, None]


def test_holiday_flags(spark):
    events = [
        (day(0), "Bridge", "National", None, None, False),
        (day(0), "Holiday", "Local", None, None, False),
        (day(1), "Holiday", "National", None, None, True),
        (day(2), "Holiday", "national", None, None, False),
    ]
    flags = enrich.holiday_flags(make_raw_table(spark, "holiday_events", events))
    assert sorted(map(tuple, flags.collect())) == [
        (day(0), 1, 1, 0, 1),
        (day(1), 0, 0, 1, 0),
    ]


def test_new_years_day_can_fall_in_last_iso_week_of_previous_year(spark):
    calendar_df = features.add_calendar_features(
        local_table(spark, [(datetime.date(2017, 1, 1),)], "date date")
    )
    assert tuple(calendar_df.select(CALENDAR_FEATURES).first()) == (
        6,
        1,
        2017,
        52,
        1,
        1,
        1,
    )


def test_rolling_features_do_not_leak_across_series(spark):
    df = history.add_history_features(make_sales(spark, [10, 20, 30], [100, 200]))
    assert column(df, "rolling_mean_7") == [0, 10, 15, 0, 100]
    assert column(df, "rolling_std_7") == pytest.approx([0, 0, math.sqrt(50), 0, 0])


def test_lags_count_rows_or_calendar_days(spark):
    sales = make_sales(spark, [5, 0, 0, 0, 0, 0, 0, 7]).where("unit_sales > 0")
    by_rows = history.add_history_features(sales)
    by_days = history.calendar_day_features(sales)
    assert (column(by_rows, "lag_1"), column(by_rows, "lag_7")) == ([0, 5], [0, 0])
    assert (
        column(by_days, "lag_1", by="date"),
        column(by_days, "lag_7", by="date"),
    ) == ([0, 0], [0, 5])


@pytest.mark.parametrize(
    "add_features", [history.add_history_features, history.calendar_day_features]
)
def test_rolling_std_of_constant_sales_is_exactly_zero(spark, add_features):
    assert (
        column(add_features(make_sales(spark, [0.1] * 12)), "rolling_std_7", by="date")[
            7:
        ]
        == [0] * 5
    )


@pytest.mark.parametrize("max_inline", [100, 2])
def test_category_codes_follow_code_point_order_and_are_fitted_once(spark, max_inline):
    def make_df(*families):
        return local_table(
            spark,
            [(*entry, 7) for entry in enumerate(families)],
            "id int, family string, cluster int",
        )

    encoder = CategoryEncoder.fit(make_df("b", "a", "B", None), max_inline=max_inline)
    encoded_df = encoder.encode(make_df("b", "a", "B", None, "A"))
    assert column(encoded_df, "family") == [2, 1, 0, -1, -1]
    assert column(encoded_df, "cluster") == [7] * 5


def test_model_inputs_keep_available_features_and_encode_remaining_string_columns(
    spark,
):
    df = make_sales(spark, [1], [None]).withColumns(
        {
            "family": when(col("item_nbr") == 1, "BREAD"),
            "oil_price": lit(None).cast("double"),
        }
    )
    inputs = features.model_inputs(df)
    assert features.active_features(inputs, FEATURES) == [
        "onpromotion",
        "store_nbr",
        "family",
        "oil_price",
    ]
    assert [column(inputs, name) for name in ("family", "oil_price", "unit_sales")] == [
        [0, -1],
        [0, 0],
        [1, None],
    ]


def test_builds_features_from_already_enriched_sales(spark, awkward_chain):
    features_df = features.build_features(
        preparation.enriched_sales(spark, awkward_chain)
    )
    assert_matches_sql(features_df, features_sql.FEATURE_TABLE, awkward_chain)


def test_training_split_includes_cutoff_date(spark):
    split = Holdout.last_weeks(make_sales(spark, range(58)))
    assert column(split.train, "date") == [day(0), day(1)]
    assert column(split.validation, "date") == [day(offset) for offset in range(2, 58)]


def test_trial_sample_is_ten_percent_of_sales(spark, awkward_chain):
    sales = preparation.cleaned_sales(spark, awkward_chain)
    sample = preparation.trial_sample(spark, awkward_chain)
    assert sample.exceptAll(sales).isEmpty()
    assert sample.count() == pytest.approx(sales.count() / 10, rel=0.1)


def test_training_sample_of_small_chain_includes_all_training_rows(
    spark, awkward_chain
):
    training_sql = f"SELECT * FROM ({preparation_sql.CLEANED_SALES}) WHERE date <= {preparation_sql.CUTOFF}"
    assert_same_rows(
        preparation.training_sample(spark, awkward_chain),
        run_sql(training_sql, awkward_chain),
    )
