"""Sales cleaning and enrichment with lookup tables.

Every join is a left join to a table that is unique on the join key, so no sales row is dropped or duplicated.
Tables keyed only by date are broadcast, since the date range bounds their size. Stores, products and traffic
have no broadcast hint: Spark broadcasts them below its size threshold, and otherwise uses a shuffle join and
splits skewed partitions.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    date_sub,
    explode,
    greatest,
    lead,
    least,
    lit,
    nanvl,
    sequence,
)

from tillcast.columns import HOLIDAY_FLAGS, STORE_DAY_KEY, TARGET
from tillcast.functions.dates import date_literal
from tillcast.functions.sales import as_flag, units_sold
from tillcast.operators.gaps import forward_backward_fill, interpolate_gaps
from tillcast.sources.inputs import SideTables


def clean_sales(sales: DataFrame) -> DataFrame:
    """Treat net returns as zero demand and convert the promotion flag to 0 or 1, with null as 0."""
    return sales.withColumns(
        {TARGET: units_sold(col(TARGET)), "onpromotion": as_flag(col("onpromotion"))}
    )


def look_up(df: DataFrame, lookup_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Left-join ``lookup_df`` and append its non-key columns, preserving the column order of ``df``."""
    value_columns = [name for name in lookup_df.columns if name not in keys]
    return df.join(lookup_df, list(keys), "left").select(*df.columns, *value_columns)


def holiday_flags(events: DataFrame) -> DataFrame:
    """Return one row of four 0/1 holiday flags for each date with at least one flag set.

    Flags are keyed only by date, so a local holiday applies to all stores. A transferred holiday is an
    ordinary working day, so it sets neither the national nor the local flag.
    """
    is_observed = ~col("transferred")
    conditions = {
        "is_national_holiday": (col("locale") == "National") & is_observed,
        "is_local_holiday": col("locale").isin("Local", "Regional") & is_observed,
        "is_transferred": col("transferred"),
        "is_bridge": col("type") == "Bridge",
    }
    flags = events.groupBy("date").agg(
        *(F.max(as_flag(cond)).alias(name) for name, cond in conditions.items())
    )
    return flags.where(greatest(*HOLIDAY_FLAGS) == 1)


def fill_oil_prices(oil: DataFrame) -> DataFrame:
    """Interpolate missing oil prices and return ``date, oil_price, was_missing``."""
    price = nanvl(col("dcoilwtico"), lit(None))
    return interpolate_gaps(oil.select("date", price.alias("oil_price")), "oil_price")


def daily_traffic(traffic: DataFrame) -> DataFrame:
    """Deduplicate traffic by store and date, keeping the highest transaction count."""
    return traffic.groupBy(*STORE_DAY_KEY).agg(
        F.max("transactions").alias("transactions")
    )


def fill_traffic(sales: DataFrame, traffic: DataFrame) -> DataFrame:
    """Return traffic per store and trading day, interpolating days that have sales but no traffic record."""
    trading_days = traffic.unionByName(
        sales.select(*STORE_DAY_KEY), allowMissingColumns=True
    )
    filled = interpolate_gaps(
        daily_traffic(trading_days), "transactions", keys=["store_nbr"]
    )
    return filled.select("store_nbr", "date", "transactions", "was_missing")


def join_stores(sales: DataFrame, stores: DataFrame) -> DataFrame:
    """Add store attributes, null for unmatched stores."""
    return look_up(sales, stores, ["store_nbr"])


def join_products(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Add product attributes except ``class``, null for unmatched items."""
    return look_up(sales, products.drop("class"), ["item_nbr"])


def join_holidays(sales: DataFrame, events: DataFrame) -> DataFrame:
    """Add the four holiday flags, defaulting to 0 on ordinary days."""
    return look_up(sales, broadcast(holiday_flags(events)), ["date"]).fillna(
        0, HOLIDAY_FLAGS
    )


def join_traffic(sales: DataFrame, traffic: DataFrame) -> DataFrame:
    """Add the store's daily transaction count, defaulting to 0 if none was reported."""
    # AQE splits skewed partitions only if both join inputs come directly from a shuffle, not from an aggregate.
    counts = daily_traffic(traffic).hint("rebalance")
    return look_up(sales, counts, STORE_DAY_KEY).fillna(0, ["transactions"])


def oil_by_sales_date(sales: DataFrame, oil: DataFrame) -> DataFrame:
    """Return the oil price for each sales date, forward- and back-filling across sales dates with no quote."""
    quotes = fill_oil_prices(oil).select("date", "oil_price")
    return forward_backward_fill(
        look_up(sales.select("date").distinct(), broadcast(quotes), ["date"]),
        "oil_price",
    )


def join_oil(
    sales: DataFrame, oil: DataFrame, dates: DataFrame | None = None
) -> DataFrame:
    """Add the oil price, filling gaps over the distinct dates rather than the full sales table.

    Quotes on days without sales are ignored; use ``join_oil_as_of`` for a result that is independent of which
    days have sales. Pass ``dates`` to avoid a scan if the sales dates are already known.
    """
    return look_up(
        sales,
        broadcast(oil_by_sales_date(sales if dates is None else dates, oil)),
        ["date"],
    )


def join_oil_as_of(sales: DataFrame, oil: DataFrame) -> DataFrame:
    """Add the latest oil price on or before each sale, or the first price for sales that predate the series.

    Each quote is exploded to one row per day of its validity range, which turns the as-of join into an equi-join
    that also works on streaming DataFrames.
    """
    start, end = oil.agg(F.min("date"), F.max("date")).first()
    valid_until = coalesce(
        date_sub(lead("date").over(Window.orderBy("date")), 1), col("date")
    )
    prices = (
        fill_oil_prices(oil)
        .withColumn("valid_until", valid_until)
        .select(
            explode(sequence("date", "valid_until")).alias("_quoted_on"), "oil_price"
        )
    )
    keyed_sales = sales.withColumn(
        "_quoted_on", least(greatest("date", date_literal(start)), date_literal(end))
    )
    return look_up(keyed_sales, broadcast(prices), ["_quoted_on"]).drop("_quoted_on")


def enrich_sales(
    sales: DataFrame, lookups: SideTables, oil_as_of: bool = False
) -> DataFrame:
    """Join cleaned sales to all lookup tables. If an optional table is missing, its column is omitted."""
    enriched = join_holidays(
        join_products(join_stores(sales, lookups.stores), lookups.products),
        lookups.holidays,
    )
    if lookups.traffic is not None:
        enriched = join_traffic(enriched, lookups.traffic)
    if lookups.oil is not None:
        enriched = (join_oil_as_of if oil_as_of else join_oil)(enriched, lookups.oil)
    return enriched
