"""Schemas and Parquet readers for the raw retail tables."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from tillcast.columns import SALE_SCHEMA
from tillcast.sources.storage import exists, join_path

SCHEMAS = {
    "daily_sales": f"{SALE_SCHEMA}, onpromotion boolean",
    "stores": "store_nbr bigint, city string, state string, type string, cluster int",
    "products": "item_nbr bigint, family string, class int, perishable int",
    "holiday_events": (
        "date date, type string, locale string, locale_name string, description string, transferred boolean"
    ),
    "store_traffic": "date date, store_nbr bigint, transactions int",
    "oil_prices": "date date, dcoilwtico double",
    "sales_files": "file_id bigint, file_name string, received_at timestamp, content string",
}


@dataclass(frozen=True)
class SideTables:
    """Store, product and date lookup tables used to enrich sales. Traffic and oil are optional."""

    stores: DataFrame
    products: DataFrame
    holidays: DataFrame
    traffic: DataFrame | None = None
    oil: DataFrame | None = None


def read_raw(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read the raw table ``<data_dir>/<table_name>.parquet`` with its declared schema."""
    return spark.read.schema(SCHEMAS[table_name]).parquet(
        _parquet_path(data_dir, table_name)
    )


def read_side_tables(spark: SparkSession, data_dir: str) -> SideTables:
    """Read the lookup tables from a Parquet directory. Missing optional tables are set to None."""

    def read_optional(name: str) -> DataFrame | None:
        return (
            read_raw(spark, data_dir, name)
            if exists(spark, _parquet_path(data_dir, name))
            else None
        )

    return SideTables(
        stores=read_raw(spark, data_dir, "stores"),
        products=read_raw(spark, data_dir, "products"),
        holidays=read_raw(spark, data_dir, "holiday_events"),
        traffic=read_optional("store_traffic"),
        oil=read_optional("oil_prices"),
    )


def _parquet_path(data_dir: str, table_name: str) -> str:
    return join_path(data_dir, f"{table_name}.parquet")
