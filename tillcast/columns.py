"""Column names and schemas shared across pipeline stages."""

TARGET = "unit_sales"

SERIES_KEY = ["store_nbr", "item_nbr"]
SERIES_ORDER = ["date", "id"]
SEGMENT_KEY = ["family", "cluster"]
STORE_DAY_KEY = ["date", "store_nbr"]
SALE_KEY = ["date", "store_nbr", "item_nbr"]
SALE_COLUMNS = ["id", *SALE_KEY, TARGET]

HOLIDAY_FLAGS = [
    "is_national_holiday",
    "is_local_holiday",
    "is_transferred",
    "is_bridge",
]
CATEGORICAL_COLUMNS = ["family", "city", "state", "type", "cluster"]

# Forecasting features in model input order. Optional features are used when present.
CALENDAR_FEATURES = [
    "day_of_week",
    "month",
    "year",
    "week_of_year",
    "is_weekend",
    "day_of_month",
    "quarter",
]
SALES_FEATURES = [
    "lag_1",
    "lag_7",
    "lag_14",
    "lag_28",
    "rolling_mean_7",
    "rolling_mean_28",
    "rolling_std_7",
]
EVENT_FEATURES = [
    "onpromotion",
    "promo_lag_7",
    "is_national_holiday",
    "is_local_holiday",
]
IDENTITY_FEATURES = ["store_nbr", "cluster", "family"]
OPTIONAL_FEATURES = ["transactions", "oil_price", "perishable"]
FEATURES = [
    *CALENDAR_FEATURES,
    *SALES_FEATURES,
    *EVENT_FEATURES,
    *IDENTITY_FEATURES,
    *OPTIONAL_FEATURES,
]

HISTORY_FEATURES = [*SALES_FEATURES, "promo_lag_7"]

SALE_SCHEMA = (
    "id bigint, date date, store_nbr bigint, item_nbr bigint, unit_sales double"
)
HISTORY_SCHEMA = ", ".join(
    [*(f"{name} double" for name in SALES_FEATURES), "promo_lag_7 int"]
)
