"""Tests for elasticity and other promotion response estimates, using cases with known results."""

import math

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from numpy.testing import assert_allclose

from tests import brute_force
from tests.support import day, run_sql
from tillcast.operators import fixed_effects
from tillcast.operators.elasticity import (
    daily_demand,
    elasticity_intervals,
    segment_regressions,
)
from tillcast.operators.response_curves import isotonic_fit
from tillcast.queries import preparation, preparation_sql, promotions, promotions_sql
from tillcast.sources.inputs import read_raw
from tillcast.sources.storage import local_table


def make_daily_demand(spark, **sales_by_family):
    """Build daily demand from one (units, promotion flag) pair per family and day."""
    rows = [
        (day(i), family, 1, *sale)
        for family, sales in sales_by_family.items()
        for i, sale in enumerate(sales)
    ]
    schema = "date date, family string, cluster int, unit_sales double, onpromotion int"
    return daily_demand(local_table(spark, rows, schema))


def collect_estimates(daily_df):
    return {
        row.family: (row.elasticity, row.r_squared)
        for row in segment_regressions(daily_df).collect()
    }


def make_noiseless_days(n_days, n_promo_days):
    return [
        (math.exp(3 + 0.4 * (i < n_promo_days)), int(i < n_promo_days))
        for i in range(n_days)
    ]


def test_segment_requires_thirty_demand_days_and_five_promo_days(spark):
    daily_df = make_daily_demand(
        spark,
        enough=make_noiseless_days(30, 5),
        short=make_noiseless_days(29, 5),
        seldom=make_noiseless_days(30, 4),
        padded=[*make_noiseless_days(29, 5), (0.0, 1), (None, 1)],
    )
    null_estimates = dict.fromkeys(["short", "seldom", "padded"], (None, None))
    assert collect_estimates(daily_df) == {"enough": (0.4, 1.0), **null_estimates}


def test_constant_demand_or_promo_rate_gives_zero_elasticity(spark):
    daily_df = make_daily_demand(
        spark,
        always_promoted=[(1.0 + i, 1) for i in range(30)],
        steady=[(0.3 if i % 3 else 0.1 + 0.2, i % 2) for i in range(30)],
        both=[(5.0, 1)] * 30,
    )
    assert collect_estimates(daily_df) == {
        "always_promoted": (0, 0),
        "steady": (0, 1),
        "both": (0, 1),
    }
    undefined_df = elasticity_intervals(daily_df).where(
        "std_error IS NULL AND NOT clearly_positive"
    )
    assert {row.family for row in undefined_df.collect()} == {"always_promoted", "both"}


@pytest.fixture(scope="module")
def expected_effects(awkward_chain):
    sales = run_sql(
        f"SELECT * FROM ({preparation_sql.SALES_WITH_PRODUCTS}) WHERE unit_sales > 0",
        awkward_chain,
    )
    return {
        family: (
            len(rows),
            rows.groupby(["store_nbr", "item_nbr"]).ngroups,
            rows.date.nunique(),
            pytest.approx(brute_force.estimate_fixed_effect(rows), abs=1e-9),
        )
        for family, rows in sales.to_pandas().groupby("family")
    }


def test_fixed_effects_match_dummy_variable_regression(
    spark, awkward_chain, expected_effects
):
    actual = {
        row.family: row[1:]
        for row in promotions.fixed_effects_elasticity(spark, awkward_chain).collect()
    }
    assert actual == expected_effects
    assert {family for family, row in actual.items() if row[-1] is None} == {
        "BARGAIN\nBIN",
        "",
    }


def test_fixed_effects_are_independent_of_block_size(
    spark, awkward_chain, expected_effects, monkeypatch
):
    monkeypatch.setattr(fixed_effects, "FAN_IN", 2)
    monkeypatch.setattr(fixed_effects, "SERIES_PER_MATRIX", 2)
    sales = preparation.cleaned_sales(spark, awkward_chain)
    products = read_raw(spark, awkward_chain, "products")
    actual_df = fixed_effects.fixed_effects_elasticity(sales, products, block_rows=400)
    assert {row.family: row[1:] for row in actual_df.collect()} == expected_effects


def test_fixed_effects_handle_series_with_disjoint_dates(spark):
    def make_series(family, item, days, promo_days):
        return [
            (
                family,
                1,
                item,
                day(i),
                math.exp(item + i / 10 + 0.3 * (i in promo_days)),
                int(i in promo_days),
            )
            for i in days
        ]

    rows = [
        *make_series("islands", 1, range(5), [1]),
        *make_series("islands", 2, range(5), []),
        *make_series("islands", 3, range(10, 15), [12]),
        *make_series("islands", 4, range(10, 15), [13]),
        *make_series("islands", 5, [20], [20]),
        *make_series("in step", 6, range(5), [1, 2]),
        *make_series("in step", 7, range(5), [1, 2]),
        *make_series("one row", 8, [0], [0]),
    ]
    schema = "family string, store_nbr bigint, item_nbr bigint, date date, unit_sales double, onpromotion int"
    df = local_table(spark, rows, schema)
    actual_df = fixed_effects.fixed_effects_elasticity(
        df.drop("family"), df.select("item_nbr", "family").distinct()
    )
    expected = {"islands": pytest.approx(0.3), "in step": None, "one row": None}
    assert {row.family: row.effect for row in actual_df.collect()} == expected


@settings(database=None, deadline=None)
@given(
    st.lists(st.tuples(st.floats(-10, 10), st.integers(1, 50)), min_size=1, max_size=20)
)
def test_isotonic_fit_matches_brute_force(points):
    values, weights = zip(*points, strict=True)
    assert_allclose(
        isotonic_fit(values, weights),
        brute_force.fit_isotonic(values, weights),
        atol=1e-9,
    )


@pytest.mark.parametrize("chain", ["awkward_chain", "small_chain", "empty_chain"])
def test_response_curves_match_brute_force(spark, request, chain):
    data_dir = request.getfixturevalue(chain)
    sql = f"""
    SELECT family, cluster, promo_rate, count(*) AS n_days, avg(log_demand) AS log_demand
    FROM ({promotions_sql.DAILY_SEGMENT_DEMAND}) JOIN ({promotions_sql.SEGMENT_ELASTICITY}) USING (family, cluster)
    GROUP BY ALL ORDER BY promo_rate
    """
    points = run_sql(sql, data_dir).to_pandas()
    actual = (
        promotions.isotonic_promo_response(spark, data_dir)
        .orderBy("position")
        .toArrow()
        .to_pandas()
    )
    assert len(actual) == len(points)
    for segment, expected in points.groupby(["family", "cluster"]):
        curve = actual.groupby(["family", "cluster"]).get_group(segment)
        fitted = brute_force.fit_isotonic(
            expected.log_demand.to_numpy(), expected.n_days.to_numpy()
        )
        assert list(curve.position) == list(range(1, len(expected) + 1))
        assert_allclose(
            curve[["promo_rate", "n_days"]], expected[["promo_rate", "n_days"]]
        )
        assert_allclose(curve.fitted_log_demand, fitted, atol=1e-9)
        assert_allclose(curve.lift_x, np.exp(fitted - fitted[0]))


def test_sampled_pricing_is_unbiased_and_within_reported_error(spark, medium_chain):
    sampled = promotions.sampled_pricing(spark, medium_chain).toPandas()
    full = run_sql(promotions_sql.BEST_DISCOUNT, medium_chain).to_pandas()
    joined = sampled.dropna(subset="elasticity").merge(
        full, on=["family", "cluster"], suffixes=("", "_full")
    )
    assert len(joined) > 0.8 * len(full)
    error = joined.elasticity - joined.elasticity_full
    assert abs(error.median()) < 0.05
    assert (error.abs() <= 2 * joined.std_error.fillna(0)).mean() > 0.9
    assert (joined.promote == joined.promote_full).mean() > 0.85


def test_sampled_pricing_covers_most_segments(spark, medium_chain):
    n_segments = len(run_sql(promotions_sql.BEST_DISCOUNT, medium_chain))
    assert (
        promotions.sampled_pricing(spark, medium_chain)
        .dropna(subset="elasticity")
        .count()
        > n_segments / 2
    )
