"""Write small profiling tables of the enriched sales for use in any charting tool."""

from pyspark.sql import DataFrame

from tillcast.operators import profile
from tillcast.plans.outputs import EXPLORATION_FOLDER, output_path
from tillcast.sources.storage import join_path, write_table

PROFILE_FUNCTIONS = (
    profile.dataset_profile,
    profile.sales_histogram,
    profile.log_sales_histogram,
    profile.sales_skewness,
    profile.daily_trend,
    profile.weekday_seasonality,
    profile.month_seasonality,
    profile.promo_effect,
    profile.promo_lift,
    profile.holiday_effect,
)


def run_exploration(enriched: DataFrame, output_dir: str) -> dict[str, DataFrame]:
    """Write one table per profiling function to a subfolder of ``output_dir`` and return them by function name."""
    exploration_dir = join_path(output_dir, EXPLORATION_FOLDER)
    return {
        profile_fn.__name__: write_table(
            profile_fn(enriched), output_path(exploration_dir, profile_fn.__name__)
        )
        for profile_fn in PROFILE_FUNCTIONS
    }
