"""Column expressions for sales data."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit, nanvl, when

from tillcast.columns import TARGET


def clip_at_zero(value: Column) -> Column:
    """Clip negative values to 0. Unlike ``greatest``, this preserves nulls."""
    return when(value <= 0, 0.0).otherwise(value)


def units_sold(units: Column) -> Column:
    """Convert unit sales to demand. Negative values (net returns) become 0, and NaN or null gives null."""
    return clip_at_zero(nanvl(units.cast("double"), lit(None)))


def as_flag(condition: Column) -> Column:
    """Return 1 where ``condition`` is true and 0 where it is false or null."""
    return coalesce(condition.cast("int"), lit(0))


def total_units() -> Column:
    """Sum the units in a group of cleaned sales, returning 0 if there are no non-null values."""
    return coalesce(F.sum(TARGET), lit(0.0))
