"""Streaming jobs that maintain features for the next forecast and monitor the error of past forecasts."""

import datetime
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    count,
    flatten,
    get,
    lit,
    sort_array,
    sqrt,
    struct,
)

from tillcast.columns import (
    HISTORY_SCHEMA,
    SERIES_KEY,
    SERIES_ORDER,
    STORE_DAY_KEY,
    TARGET,
)
from tillcast.models.base import PREDICTION, with_known_sales
from tillcast.models.baseline import MeanBaseline
from tillcast.operators.enrich import clean_sales
from tillcast.operators.history import DEFAULT_LOOKBACK, latest_rows
from tillcast.operators.holdout import Holdout
from tillcast.sources.upsert_table import (
    SERIES_BUCKETS,
    UpsertTable,
    partition_by_series,
)
from tillcast.streaming.job import UpsertJob

LOOKBACK_ROWS = DEFAULT_LOOKBACK.reach


class SeriesStateStream(UpsertJob):
    """Maintains the lag and rolling features for the next row of each store-item series.

    The table also stores each series' latest rows by date, enough to fill the lookback window. Older rows can no
    longer affect the features, so late-arriving rows are simply sorted into that window. Each batch upserts only
    the series it contains and reads only the hash buckets that hold them.
    """

    def __init__(
        self, spark: SparkSession, output_dir: str, n_buckets: int = SERIES_BUCKETS
    ) -> None:
        super().__init__(spark, output_dir)
        schema = (
            f"store_nbr bigint, item_nbr bigint, n_rows bigint, last_date date, {HISTORY_SCHEMA}, "
            "recent array<struct<date: date, id: bigint, unit_sales: double, onpromotion: int>>"
        )
        self.table = UpsertTable(
            spark,
            self.path("series_state"),
            schema,
            keys=SERIES_KEY,
            partition=partition_by_series(n_buckets),
        )

    def read(self) -> DataFrame:
        return self.table.read().drop("recent")

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        sales_df = clean_sales(batch_df)
        counts_df = sales_df.groupBy(*SERIES_KEY).agg(count("*").alias("n_rows"))
        sale_struct = struct(*SERIES_ORDER, TARGET, "onpromotion")
        latest_df = latest_rows(sales_df, LOOKBACK_ROWS).select(
            *SERIES_KEY, array(sale_struct).alias("recent")
        )
        previous_state_df = self.table.merge(
            self.table.versions(before=batch_id, near=sales_df).join(
                counts_df, SERIES_KEY, "left_semi"
            )
        )

        state_df = (
            previous_state_df.select(*SERIES_KEY, "n_rows", "recent")
            .unionByName(counts_df, allowMissingColumns=True)
            .unionByName(latest_df, allowMissingColumns=True)
            .groupBy(*SERIES_KEY)
            .agg(
                F.sum("n_rows").alias("n_rows"),
                F.slice(
                    sort_array(flatten(collect_list("recent")), asc=False),
                    1,
                    LOOKBACK_ROWS,
                ).alias("recent"),
            )
        )
        features = DEFAULT_LOOKBACK.for_next_row(col("recent"))
        self.table.upsert(
            state_df.withColumns({"last_date": get("recent", 0)["date"], **features}),
            batch_id,
        )


class ForecastMonitorStream(UpsertJob):
    """Tracks the forecast error of a pre-fitted baseline per store and day, for sales dated after ``cutoff``."""

    def __init__(
        self,
        spark: SparkSession,
        output_dir: str,
        baseline: MeanBaseline,
        cutoff: datetime.date | None,
    ) -> None:
        super().__init__(spark, output_dir)
        self.baseline = baseline
        self.cutoff = cutoff
        self.table = UpsertTable(
            spark,
            self.path("forecast_errors"),
            schema="date date, store_nbr bigint, n_obs bigint, absolute double, squared double, signed double",
            keys=STORE_DAY_KEY,
            combined=dict.fromkeys(["n_obs", "absolute", "squared", "signed"], F.sum),
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        validation_df = with_known_sales(
            Holdout(clean_sales(batch_df), self.cutoff).validation
        )
        # Shuffle only the means for series in this batch. The shuffle lets Spark split skewed series in the join.
        means_df = self.baseline.means.join(
            validation_df.select(*SERIES_KEY).distinct(), SERIES_KEY, "left_semi"
        ).hint("rebalance")
        error = col(PREDICTION) - col(TARGET)
        error_cols = {
            "n_obs": lit(1),
            "absolute": F.abs(error),
            "squared": error * error,
            "signed": error,
        }
        scored_df = (
            replace(self.baseline, means=means_df)
            .predict(validation_df)
            .withColumns(error_cols)
        )
        self.table.upsert(self.table.merge(scored_df), batch_id)

    def read(self) -> DataFrame:
        mae, mse, bias = (
            col(name) / col("n_obs") for name in ("absolute", "squared", "signed")
        )
        metrics = [mae.alias("mae"), sqrt(mse).alias("rmse"), bias.alias("bias")]
        return self.table.read().select(*STORE_DAY_KEY, "n_obs", *metrics)
