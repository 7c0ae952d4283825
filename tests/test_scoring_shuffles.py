"""Check that scoring joins baseline means to the other forecasts without shuffling feature columns."""

import re

import pytest

from tests.support import make_sales
from tillcast.columns import SERIES_KEY, TARGET
from tillcast.models.ridge import Ridge
from tillcast.queries import forecasting
from tillcast.sources.storage import materialize


@pytest.fixture(autouse=True)
def no_broadcasts(configure):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)


@pytest.fixture
def rows(spark):
    """Build two series with means 2 and 8. The first is perishable, and ``lag_1`` is the target plus 0.5."""
    sales = make_sales(spark, [1.0, 3.0, None], [5.0, 11.0])
    return materialize(
        sales.selectExpr(
            "*", "unit_sales + 0.5 AS lag_1", "int(item_nbr = 1) AS perishable"
        ),
        "rows",
    )


def get_shuffled_sales_columns(df, capsys):
    """For each shuffle that includes the target, return its columns other than the target and series key."""
    df.explain("formatted")
    exchange_inputs = re.findall(
        r"\) Exchange\nInput \[\d+]: \[(.*)]", capsys.readouterr().out
    )
    shuffles = [set(re.findall(r"(\w+)#", columns)) for columns in exchange_inputs]
    return [names - {*SERIES_KEY, TARGET} for names in shuffles if TARGET in names]


def test_error_by_segment_shuffles_ridge_forecast_without_features(
    spark, awkward_chain, capsys
):
    errors_df = forecasting.forecast_error_by_segment.__wrapped__(spark, awkward_chain)
    assert get_shuffled_sales_columns(errors_df, capsys)[0] == {"ridge"}
