"""Test descriptive statistics against known expected values, and sketch estimates against exact counts."""

import numpy as np
import pytest
from pyspark.sql.functions import col, floor, lit, make_date

from tests.support import assert_same_rows, run_sql, make_sales
from tillcast.operators import profile
from tillcast.queries import exploration, preparation_sql


@pytest.mark.parametrize(
    ("values", "expected"),
    [([1, 2, 3, 10], pytest.approx(1.763633)), ([0.1] * 9, 0), ([1, 5, None], None)],
)
def test_skewness_is_bias_corrected(spark, values, expected):
    assert (
        profile.sales_skewness(make_sales(spark, values)).first().skewness == expected
    )


@pytest.mark.parametrize(
    ("values", "expected"),
    [
        ([1, 2, 3, 10, None], [(1, 1, 4, 3), (2, 4, 7, 0), (3, 7, 10, 1)]),
        ([0, 50, 250], [(1, 0, 50, 1), (2, 50, 100, 2)]),
        ([4, 4], [(1, 3.5, 4, 0), (2, 4, 4.5, 2)]),
    ],
)
def test_histogram_keeps_empty_bins_includes_upper_bound_and_expands_zero_range(
    spark, values, expected
):
    assert (
        profile.sales_histogram(make_sales(spark, values), bins=len(expected)).collect()
        == expected
    )


@pytest.mark.parametrize(
    ("values", "expected"), [([1, 2, 3, 10], (4, 2.5, 4)), ([None], (None, None, 0))]
)
def test_median_interpolates_between_middle_values(spark, values, expected):
    assert profile.promo_effect(make_sales(spark, values)).collect() == [
        ("Not Promoted", *expected)
    ]


@pytest.mark.parametrize("chain", ["awkward_chain", "empty_chain"])
def test_low_cardinality_distinct_counts_are_exact(spark, request, chain):
    data_dir = request.getfixturevalue(chain)
    exact_counts_sql = """
    SELECT coalesce(month, 'all') AS period, count(*) AS n_rows, count(DISTINCT store_nbr) AS approx_stores,
           count(DISTINCT item_nbr) AS approx_items, count(DISTINCT (store_nbr, item_nbr)) AS approx_series
    FROM (SELECT *, strftime(date, '%Y-%m') AS month FROM daily_sales) GROUP BY ROLLUP (month)
    """
    assert_same_rows(
        exploration.approximate_profile(spark, data_dir),
        run_sql(exact_counts_sql, data_dir),
    )


def test_high_cardinality_estimates_are_within_tolerance_and_ignore_duplicates(spark):
    sales = spark.range(400_000).select(
        make_date(lit(2020), (1 + col("id") % 2).cast("int"), lit(1)).alias("date"),
        floor(col("id") / 100_000).alias("store_nbr"),
        (col("id") % 100_000).alias("item_nbr"),
    )
    estimates = profile.approximate_profile(sales).drop("n_rows")
    monthly = pytest.approx((4, 50_000, 200_000), rel=0.03)
    overall = pytest.approx((4, 100_000, 400_000), rel=0.03)
    actual = {row.period: row[1:] for row in estimates.collect()}
    assert actual == {"2020-01": monthly, "2020-02": monthly, "all": overall}
    assert_same_rows(
        profile.approximate_profile(sales.union(sales).repartition(3)).drop("n_rows"),
        estimates,
    )


@pytest.mark.parametrize("chain", ["awkward_chain", "medium_chain"])
def test_approximate_quantiles_are_within_rank_error_bound(spark, request, chain):
    data_dir = request.getfixturevalue(chain)
    sales = (
        run_sql(preparation_sql.SALES_WITH_PRODUCTS, data_dir)
        .to_pandas()
        .dropna(subset=["unit_sales"])
    )
    groups = {
        key: np.sort(rows.unit_sales)
        for key, rows in sales.groupby(["family", "onpromotion"])
    }
    actual = {
        row[:2]: row[2:]
        for row in exploration.approximate_promo_quantiles(spark, data_dir).collect()
    }
    assert actual.keys() == groups.keys()
    for key, (n, *estimates) in actual.items():
        assert n == len(groups[key])
        for probability, estimate in zip(
            [0.25, 0.5, 0.75, 0.99], estimates, strict=True
        ):
            ranks = np.flatnonzero(groups[key] == estimate) + 1
            assert np.abs(ranks - probability * n).min() <= 0.001 * n + 1
