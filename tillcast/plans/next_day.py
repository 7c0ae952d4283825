"""Next-day demand forecasting: one job trains on the full history and saves the model, another runs inference."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    date_add,
    explode,
    lit,
    sort_array,
    struct,
)

from tillcast.columns import FEATURES, SERIES_KEY, SERIES_ORDER, TARGET
from tillcast.functions.dates import date_literal
from tillcast.models.base import PREDICTION
from tillcast.models.ridge import Ridge
from tillcast.operators.encoding import CategoryEncoder, category_codes
from tillcast.operators.enrich import join_holidays
from tillcast.operators.features import (
    active_features,
    add_calendar_features,
    build_features,
)
from tillcast.operators.history import DEFAULT_LOOKBACK, latest_rows
from tillcast.operators.partitions import repartition_for_grouping
from tillcast.plans.outputs import (
    NEXT_DAY_FAMILIES,
    NEXT_DAY_FORECAST,
    NEXT_DAY_WEIGHTS,
    output_path,
)
from tillcast.sources.storage import materialize, read_table, scratch_scope, write_table

# Next-day traffic and oil price are not available at prediction time.
KNOWN_IN_ADVANCE = [
    name for name in FEATURES if name not in ("transactions", "oil_price")
]
SERIES_ATTRIBUTES = ["cluster", "family", "perishable"]


def _build_encoder(family_codes: DataFrame) -> CategoryEncoder:
    return CategoryEncoder({"family": family_codes.withColumnRenamed("code", "_code")})


def train_next_day_model(enriched: DataFrame, output_dir: str) -> DataFrame:
    """Fit a ridge model on all enriched sales, save its weights and family codes, and return the weights."""
    spark = enriched.sparkSession
    with scratch_scope(spark):
        codes = (
            category_codes(enriched, ["family"])
            .dropna()
            .select(col("label").alias("family"), "code")
        )
        family_codes = materialize(codes, "families")
        features = build_features(
            _build_encoder(family_codes).encode(enriched), categories=[]
        )
        model = Ridge.fit(features, active_features(features, KNOWN_IN_ADVANCE))
        write_table(family_codes, output_path(output_dir, NEXT_DAY_FAMILIES))
        return write_table(
            model.describe(spark).coalesce(1), output_path(output_dir, NEXT_DAY_WEIGHTS)
        )


def load_next_day_model(
    spark: SparkSession, output_dir: str
) -> tuple[Ridge, CategoryEncoder]:
    """Load the model and encoder saved by ``train_next_day_model``. Raise FileNotFoundError if missing or incomplete."""
    weights = read_table(spark, output_path(output_dir, NEXT_DAY_WEIGHTS))
    family_codes = read_table(spark, output_path(output_dir, NEXT_DAY_FAMILIES))
    if weights is None or family_codes is None:
        raise FileNotFoundError(
            f"There is no complete next-day model in {output_dir}. Train one first."
        )
    return Ridge.from_description(weights), _build_encoder(family_codes)


def forecast_next_day(
    enriched: DataFrame, holidays: DataFrame, output_dir: str
) -> DataFrame:
    """Forecast the day after the latest sale with the saved model, overwriting any previous forecast.

    Each series gets two rows, with and without promotion, scored as its next observation regardless of the gap since
    its last sale. The model is not refitted, so the sales may be newer than it; unseen families are encoded as unknown.
    """
    model, encoder = load_next_day_model(enriched.sparkSession, output_dir)
    forecast_date = enriched.agg(date_add(F.max("date"), 1)).first()[0]
    attributes = active_features(enriched, SERIES_ATTRIBUTES)
    recent_sales = col("recent")
    sale_struct = struct(*SERIES_ORDER, TARGET, "onpromotion", *attributes)
    sales = repartition_for_grouping(
        enriched.select(*SERIES_KEY, *SERIES_ORDER, TARGET, "onpromotion", *attributes),
        SERIES_KEY,
    )
    series_features = (
        latest_rows(sales, DEFAULT_LOOKBACK.reach)
        .groupBy(*SERIES_KEY)
        .agg(
            F.max("date").alias("last_date"),
            sort_array(collect_list(sale_struct), asc=False).alias("recent"),
        )
        .withColumns(
            {name: recent_sales[0][name] for name in attributes}
            | DEFAULT_LOOKBACK.for_next_row(recent_sales)
        )
        .withColumn("date", date_literal(forecast_date))
    )
    features = join_holidays(
        add_calendar_features(encoder.encode(series_features)), holidays
    )
    forecasts = model.predict(features.withColumn("onpromotion", explode(lit([0, 1]))))
    output_cols = [*SERIES_KEY, "onpromotion", "date", "last_date", PREDICTION]
    return write_table(
        forecasts.select(*output_cols), output_path(output_dir, NEXT_DAY_FORECAST)
    )
