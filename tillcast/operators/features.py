"""Feature engineering: build the numeric feature table used to train the forecasting models."""

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    count,
    lit,
    octet_length,
    pmod,
    when,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.types import NumericType, StringType

from tillcast.columns import (
    CATEGORICAL_COLUMNS,
    FEATURES,
    HISTORY_FEATURES,
    SALE_COLUMNS,
    SERIES_KEY,
    SERIES_ORDER,
    TARGET,
)
from tillcast.functions.dates import extract_calendar_features
from tillcast.operators.encoding import (
    UNKNOWN_CODE,
    CategoryEncoder,
    encode_categories,
    string_category_columns,
)
from tillcast.operators.enrich import enrich_sales, join_oil
from tillcast.operators.history import add_history_features
from tillcast.operators.ordered import CHUNK_ROWS, MIN_SAMPLES_PER_CHUNK
from tillcast.operators.partitions import estimate_key_sizes
from tillcast.operators.row_ids import with_row_ids
from tillcast.sources.inputs import SideTables
from tillcast.sources.storage import materialize

ROWS_PER_SAMPLE = CHUNK_ROWS // MIN_SAMPLES_PER_CHUNK
# Measured as rows times columns, at 8 bytes per value. A string counts as one extra value per 8 bytes of length.
MAX_BROADCAST_VALUES = 8_000_000


def add_calendar_features(df: DataFrame) -> DataFrame:
    """Add weekday, month, year, ISO week, weekend flag, day of month and quarter."""
    return df.withColumns(extract_calendar_features(col("date")))


def _with_calendar_before_history(df: DataFrame) -> DataFrame:
    """Add calendar features after the history shuffle, but place them before the history columns in the schema."""
    features = add_calendar_features(df)
    return features.select(
        *(name for name in features.columns if name not in HISTORY_FEATURES),
        *HISTORY_FEATURES,
    )


def _series_order(sales: DataFrame) -> list[str]:
    return (
        SERIES_ORDER if "id" in sales.columns else ["date", TARGET, "onpromotion", "id"]
    )


def build_features(
    enriched_sales: DataFrame, categories: Sequence[str] = CATEGORICAL_COLUMNS
) -> DataFrame:
    """Add calendar, lag and rolling features to enriched sales and encode the ``categories`` columns.

    If ``id`` is missing, it is generated and rows with the same date are ordered by sales and promotion flag.
    """
    df = with_row_ids(encode_categories(enriched_sales, categories))
    sizes = estimate_key_sizes(enriched_sales, SERIES_KEY, 1 / ROWS_PER_SAMPLE)
    return _with_calendar_before_history(
        add_history_features(df, order=_series_order(enriched_sales), sizes=sizes)
    )


def _summarise_sales_keys(sales: DataFrame) -> DataFrame:
    """Compute the distinct dates, stores and items, and estimate ``n_rows`` for the larger series, in one scan."""
    is_sampled = pmod(xxhash64("id"), lit(ROWS_PER_SAMPLE)) == 0
    tagged_df = sales.withColumn("sampled_store", when(is_sampled, col("store_nbr")))
    grouping_sets = [["date"], ["store_nbr"], ["item_nbr", "sampled_store"]]
    n_rows = (count("*") * ROWS_PER_SAMPLE).alias("n_rows")
    return materialize(
        tagged_df.groupingSets(grouping_sets, "date", *SERIES_KEY, "sampled_store").agg(
            n_rows
        ),
        "outline",
    )


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint if all columns are numeric or string and the size is within ``MAX_BROADCAST_VALUES``."""
    if not all(
        isinstance(field.dataType, NumericType | StringType) for field in df.schema
    ):
        return df
    string_cols = [
        field.name for field in df.schema if isinstance(field.dataType, StringType)
    ]
    row_size = sum(
        (ceil(zeroifnull(octet_length(name)) / 8) for name in string_cols),
        lit(len(df.columns)),
    )
    total_size = df.agg(F.sum(row_size)).first()[0] or 0
    return broadcast(df) if total_size <= MAX_BROADCAST_VALUES else df


def build_features_from_sales(
    sales: DataFrame,
    side_tables: SideTables,
    categories: Sequence[str] = CATEGORICAL_COLUMNS,
) -> DataFrame:
    """Build the same table as ``build_features`` from cleaned sales that have not been enriched yet.

    The windows run before the joins, so the shuffle moves the six sales columns instead of eighteen, and labels
    are encoded once per store and product instead of once per sale. The sales are scanned twice in total.

    The encoded products table is small even when its source file exceeds Spark's broadcast threshold. It is broadcast
    based on its value count, since a shuffle join would shuffle and sort all sales again, now with their features.
    """
    order = _series_order(sales)
    sales = with_row_ids(sales)
    key_summary = _summarise_sales_keys(sales)

    def encode(dim_df: DataFrame, join_key: str) -> DataFrame:
        return CategoryEncoder.fit(
            dim_df.join(key_summary, join_key, "left_semi"), categories
        ).encode(dim_df)

    stores = encode(side_tables.stores, "store_nbr")
    products = broadcast_if_small(encode(side_tables.products, "item_nbr"))
    df = add_history_features(
        sales, order=order, sizes=key_summary.dropna(subset="sampled_store")
    )
    df = enrich_sales(
        df, replace(side_tables, stores=stores, products=products, oil=None)
    )
    if side_tables.oil is not None:
        df = join_oil(df, side_tables.oil, dates=key_summary.dropna(subset="date"))
    cat_cols = string_category_columns(
        side_tables.stores, categories
    ) + string_category_columns(side_tables.products, categories)
    return _with_calendar_before_history(df.fillna(UNKNOWN_CODE, cat_cols))


def active_features(
    features: DataFrame, requested_cols: Sequence[str] = FEATURES
) -> list[str]:
    """Return the requested feature columns that exist in the DataFrame, in model order."""
    available_cols = set(features.columns)
    return [name for name in requested_cols if name in available_cols]


def model_inputs(
    features: DataFrame, requested_cols: Sequence[str] = FEATURES
) -> DataFrame:
    """Select the sales columns and active features, encoding remaining string features and filling null ones with 0."""
    feature_cols = active_features(features, requested_cols)
    df = features.select(
        *active_features(features, SALE_COLUMNS),
        *(name for name in feature_cols if name not in SALE_COLUMNS),
    )
    return encode_categories(df, feature_cols).fillna(0, feature_cols)


def complete_cases(features: DataFrame) -> DataFrame:
    """Cast the active features and target to double and drop rows where any is null. Keep ``id`` if present."""
    required_cols = [*active_features(features), TARGET]
    double_cols = (col(name).cast("double") for name in required_cols)
    return features.select(*active_features(features, ["id"]), *double_cols).dropna(
        subset=required_cols
    )
