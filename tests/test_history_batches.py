"""History features of large tables are computed in Arrow batches and match window function results exactly."""

import pytest
from pyspark.sql import Window
from pyspark.sql.functions import expr, lit, nanvl

from tests.support import assert_same_rows, make_skewed_sales, get_physical_plan
from tillcast.columns import SERIES_KEY, SERIES_ORDER
from tillcast.operators import partitions
from tillcast.operators.history import DEFAULT_LOOKBACK, Lookback, add_history_features
from tillcast.operators.ordered import with_trailing_columns


@pytest.fixture
def sales(spark, monkeypatch):
    """Return long and short series with null keys, flags and sales, plus NaN and infinite sales."""
    monkeypatch.setattr(partitions, "TASK_ROWS", 100)
    sales_sql = "CASE pmod(hash(id), 199) WHEN 0 THEN double('NaN') WHEN 1 THEN double('inf') ELSE unit_sales / 3 END"
    overrides = {
        "unit_sales": sales_sql,
        "item_nbr": "nullif(item_nbr, 7)",
        "onpromotion": "nullif(hash(id) % 3, 2)",
    }
    return make_skewed_sales(spark, 3_000).withColumns(
        {name: expr(sql) for name, sql in overrides.items()}
    )


def apply_window_lookback(sales, lookback=DEFAULT_LOOKBACK):
    return sales.withColumns(
        lookback.by_rows(Window.partitionBy(*SERIES_KEY).orderBy(*SERIES_ORDER))
    )


def assert_identical(actual, expected):
    double_cols = [name for name, dtype in expected.dtypes if dtype == "double"]
    nan_filled = (
        df.withColumns({name: nanvl(name, lit(-1.0)) for name in double_cols})
        for df in (actual, expected)
    )
    assert_same_rows(*nan_filled, tolerance=0)


@pytest.mark.parametrize("batch_rows", [11, 10_000])
def test_large_table_matches_window_results_without_window_operator(
    sales, configure, batch_rows
):
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", batch_rows)
    actual = add_history_features(
        sales, sizes=partitions.estimate_key_sizes(sales, SERIES_KEY, 1.0)
    )
    assert "Window" not in get_physical_plan(actual)
    assert_identical(actual, apply_window_lookback(sales))


@pytest.mark.parametrize(
    "lookback", [DEFAULT_LOOKBACK, Lookback((2,), (1, 3), (1, 40), ())]
)
def test_chunked_series_are_computed_in_arrow_batches(sales, lookback):
    actual = with_trailing_columns(
        sales,
        SERIES_KEY,
        SERIES_ORDER,
        lookback.reach,
        lookback.by_rows,
        chunk_rows=100,
        arrays=lookback.by_arrays,
    )
    assert "MapInArrow" in get_physical_plan(actual) and "Union" in get_physical_plan(
        actual
    )
    assert_identical(actual, apply_window_lookback(sales, lookback))


def test_preserves_columns_unsupported_by_arrow(sales):
    sales = sales.withColumn("shelf.life", expr("make_interval(0, 1)"))
    actual = add_history_features(
        sales, sizes=partitions.estimate_key_sizes(sales, SERIES_KEY, 1.0)
    )
    assert actual.columns == apply_window_lookback(sales).columns
    assert_identical(
        actual.drop("shelf.life"), apply_window_lookback(sales).drop("shelf.life")
    )
