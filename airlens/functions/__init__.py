"""Column expressions: everything here returns a ``Column`` evaluated on the JVM."""

from airlens.functions.calendar import (
    date_only,
    day_name,
    is_leap_year,
    month_day,
    quarter_group,
    season_band,
)
from airlens.functions.cleaning import nan_to_null, tidy_place

__all__ = [
    "date_only",
    "day_name",
    "is_leap_year",
    "month_day",
    "quarter_group",
    "season_band",
    "nan_to_null",
    "tidy_place",
]
