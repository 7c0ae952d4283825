"""Helpers for building small tables and comparing results."""

import datetime
from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, date_add, lit, when, xxhash64

from tillcast.operators.enrich import clean_sales
from tillcast.sources.inputs import SCHEMAS
from tillcast.sources.storage import local_table

MONDAY = datetime.date(2020, 1, 6)


def day(offset: int) -> datetime.date:
    """Return the date ``offset`` days after a fixed Monday."""
    return MONDAY + datetime.timedelta(days=int(offset))


def make_raw_table(
    spark: SparkSession, name: str, rows: Iterable[Sequence]
) -> DataFrame:
    """Build a DataFrame from tuples, using the schema of the named raw table."""
    return local_table(spark, rows, SCHEMAS[name])


def make_sales(spark: SparkSession, *series: Sequence[float | None]) -> DataFrame:
    """Build cleaned, unpromoted daily sales for items 1, 2, ... in store 1, with IDs ordered by item and date."""
    rows = [
        (day(offset), 1, item, units, False)
        for item, daily_units in enumerate(series, 1)
        for offset, units in enumerate(daily_units)
    ]
    return clean_sales(
        make_raw_table(
            spark, "daily_sales", [(row_id, *row) for row_id, row in enumerate(rows)]
        )
    )


def make_skewed_sales(spark: SparkSession, n_rows: int) -> DataFrame:
    """Build skewed sales: a third of rows share one series and date, a third form one long series, the rest short series."""
    skew_group = col("id") % 3
    noise = F.abs(xxhash64("id"))
    return spark.range(0, n_rows, numPartitions=5).select(
        (col("id") * col("id")).alias("id"),
        date_add(
            lit(MONDAY),
            when(skew_group == 0, 0).otherwise(noise % 400 - 50).cast("int"),
        ).alias("date"),
        lit(1).cast("bigint").alias("store_nbr"),
        when(skew_group < 2, skew_group).otherwise(2 + noise % 301).alias("item_nbr"),
        when(noise % 11 > 0, noise % 1000 / 8).alias("unit_sales"),
        (noise % 13 == 0).cast("int").alias("onpromotion"),
    )


def column(df: DataFrame, name: str, by: str = "id") -> list:
    """Collect the values of column ``name``, ordered by column ``by``."""
    return [row[name] for row in df.orderBy(by).collect()]


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan of ``df`` as a string."""
    return df._jdf.queryExecution().executedPlan().toString()


def run_sql(query: str, data_dir: str) -> pa.Table:
    """Run a DuckDB query against the raw tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            path = Path(data_dir, f"{name}.parquet")
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(name)
        return connection.sql(query).to_arrow_table()


def _sort_rows(table: pa.Table) -> pa.Table:
    exact_columns = [
        values for values in table.columns if not pa.types.is_floating(values.type)
    ]
    rounded_columns = [
        pc.round(values, 6)
        for values in table.columns
        if pa.types.is_floating(values.type)
    ]
    sort_keys = pa.table(
        {
            str(index): values
            for index, values in enumerate(exact_columns + rounded_columns)
        }
    )
    return table.take(
        pc.sort_indices(
            sort_keys, [(name, "ascending") for name in sort_keys.column_names]
        )
    )


def assert_same_rows(
    actual: DataFrame | pa.Table,
    expected: DataFrame | pa.Table,
    tolerance: float = 1e-8,
) -> None:
    """Assert that columns, types and rows match, ignoring row order and comparing floats within ``tolerance``."""
    actual, expected = (
        table.toArrow() if isinstance(table, DataFrame) else table
        for table in (actual, expected)
    )
    assert (
        actual.column_names == expected.column_names
    ), f"{actual.column_names} != {expected.column_names}"
    assert (
        actual.schema.types == expected.schema.types
    ), f"{actual.schema.types} != {expected.schema.types}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    actual, expected = _sort_rows(actual), _sort_rows(expected)
    for name in actual.column_names:
        actual_col = actual[name]
        expected_col = expected[name]
        if pa.types.is_floating(actual_col.type):
            assert actual_col.is_null().equals(
                expected_col.is_null()
            ), f"the nulls of {name} differ"
            actual_col = actual_col.drop_null().to_numpy()
            expected_col = expected_col.drop_null().to_numpy()
            np.testing.assert_allclose(
                actual_col,
                expected_col,
                tolerance,
                tolerance,
                equal_nan=False,
                err_msg=name,
            )
        else:
            assert actual_col.equals(expected_col), f"the values of {name} differ"


def assert_matches_sql(actual: DataFrame, query: str, data_dir: str) -> None:
    """Assert that ``actual`` matches the result of running ``query`` against the raw tables in ``data_dir``."""
    assert_same_rows(actual, run_sql(query, data_dir))
