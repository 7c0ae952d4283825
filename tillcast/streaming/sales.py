"""Streaming jobs that maintain row-level sales tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit
from pyspark.sql.streaming import DataStreamWriter

from tillcast.columns import SALE_KEY
from tillcast.operators.enrich import clean_sales, enrich_sales
from tillcast.operators.partitions import repartition_for_grouping
from tillcast.sources.inputs import SCHEMAS, SideTables
from tillcast.sources.storage import exists, local_table
from tillcast.sources.upsert_table import PARTITION_BY_MONTH, UpsertTable
from tillcast.streaming.job import StreamJob, UpsertJob


class EnrichedSalesStream(StreamJob):
    """Cleans and enriches sales as they arrive and appends them to a Parquet table.

    The oil price is that of the latest quote on or before the sale, so it does not depend on which other sales
    have arrived. The file sink's metadata log hides files from uncommitted micro-batches.
    """

    def __init__(
        self, spark: SparkSession, output_dir: str, side_tables: SideTables
    ) -> None:
        super().__init__(spark, output_dir)
        self.sides = side_tables

    def writer(self, stream_df: DataFrame) -> DataStreamWriter:
        return (
            self._enrich(stream_df)
            .writeStream.format("parquet")
            .option("path", self.path("enriched"))
        )

    def read(self) -> DataFrame:
        empty_df = self._enrich(local_table(self.spark, [], SCHEMAS["daily_sales"]))
        if not exists(self.spark, self.path("enriched")):
            return empty_df
        return self.spark.read.schema(empty_df.schema).parquet(self.path("enriched"))

    def _enrich(self, sales_df: DataFrame) -> DataFrame:
        return enrich_sales(clean_sales(sales_df), self.sides, oil_as_of=True)


class LatestSalesStream(UpsertJob):
    """Deduplicates sales by date, store and item, keeping the row with the highest id and counting ``n_versions``."""

    def __init__(self, spark: SparkSession, output_dir: str) -> None:
        super().__init__(spark, output_dir)
        self.table = UpsertTable(
            spark,
            self.path("latest_sales"),
            schema=(
                "date date, store_nbr bigint, item_nbr bigint, id bigint, unit_sales double, onpromotion int, "
                "n_versions bigint"
            ),
            keys=SALE_KEY,
            precedence=["id"],
            combined={"n_versions": F.sum},
            partition=PARTITION_BY_MONTH,
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        sales_df = repartition_for_grouping(clean_sales(batch_df), SALE_KEY)
        self.table.upsert(
            self.table.merge(sales_df.withColumn("n_versions", lit(1))), batch_id
        )

    def read(self) -> DataFrame:
        return self.table.read()
