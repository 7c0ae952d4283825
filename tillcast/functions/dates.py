"""Date and calendar column expressions."""

import datetime

from pyspark.sql import Column
from pyspark.sql.functions import (
    dayofmonth,
    lit,
    month,
    quarter,
    weekday,
    weekofyear,
    year,
)

SATURDAY = 5


def date_literal(day: datetime.date | None) -> Column:
    """Return a date literal, or a date-typed null if ``day`` is None (e.g. for an empty table)."""
    return lit(day.isoformat() if day else None).cast("date")


def extract_calendar_features(date: Column) -> dict[str, Column]:
    """Extract calendar features from a date, using Monday as day 0, the ISO week and the calendar year."""
    return {
        "day_of_week": weekday(date),
        "month": month(date),
        "year": year(date),
        "week_of_year": weekofyear(date),
        "is_weekend": (weekday(date) >= SATURDAY).cast("int"),
        "day_of_month": dayofmonth(date),
        "quarter": quarter(date),
    }
