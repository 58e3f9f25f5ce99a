"""Calendar expressions over the observation date and the supplied month."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Season bands of the target by month: winter months run high, mid-year to
# autumn medium, spring low (anything else, null included, is low).
HIGH_MONTHS = (12, 1, 2)
MEDIUM_MONTHS = (6, 7, 8, 9, 10, 11)


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def date_only(text: Column | str) -> Column:
    """Local calendar date of an ISO text: cut before the first space, colon or 'T'.

    ``'2023-03-21T00:24:20+03:00'`` gives 2023-03-21 in any session time zone,
    because no time or offset is ever parsed.
    """
    return F.to_date(F.regexp_extract(_c(text), r"^[^ :T]*", 0), "yyyy-MM-dd")


def day_name(date: Column | str) -> Column:
    """Full English weekday name, such as 'Monday'."""
    return F.date_format(_c(date), "EEEE")


def is_leap_year(date: Column | str) -> Column:
    """Gregorian leap-year flag of the date's year."""
    return F.dayofyear(F.make_date(F.year(_c(date)), F.lit(12), F.lit(31))) == 366


def quarter_group(quarter: Column | str) -> Column:
    """Quarters 1 and 4 give 'first_fourth'; anything else 'second_third'."""
    q = _c(quarter)
    return F.when(q.isin(1, 4), F.lit("first_fourth")).otherwise(F.lit("second_third"))


def season_band(month: Column | str) -> Column:
    """'high' for months 12, 1, 2; 'medium' for 6 to 11; 'low' otherwise, null included."""
    m = _c(month)
    return (
        F.when(m.isin(*HIGH_MONTHS), F.lit("high"))
        .when(m.isin(*MEDIUM_MONTHS), F.lit("medium"))
        .otherwise(F.lit("low"))
    )


def month_day(month: Column | str, weekday: Column | str) -> Column:
    """Month-weekday key such as '1_Monday', from the integer month and the weekday name."""
    return F.concat(_c(month).cast("int").cast("string"), F.lit("_"), _c(weekday))
