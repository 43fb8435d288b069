"""Date parsing, integer date keys and calendar labels."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from platestar.functions.labels import WHITESPACE

# A registration date: yyyy-MM-dd, optionally followed by a space or 'T' and an
# existing time of day.  Other spellings (dd/MM/yyyy, yyyyMMdd, words) are rejected.
_DAY = r"\d{4}-\d{2}-\d{2}"
_TIME = r"([ T]([01]?\d|2[0-3]):[0-5]\d(:[0-5]\d(\.\d+)?)?)?"
ISO_DAY_PATTERN = f"^{_DAY}{_TIME}$"

# The same, allowing surrounding white space and capturing the day.
_PADDED_ISO_DAY = f"^{WHITESPACE}*({_DAY}){_TIME}{WHITESPACE}*$"

# How a timestamp is rendered when a typed layout is conformed to text.
TIMESTAMP_TEXT_FORMAT = "yyyy-MM-dd HH:mm:ss"


def _as_column(col: str | Column) -> Column:
    return F.col(col) if isinstance(col, str) else col


def parse_registration_date(col: str | Column) -> Column:
    """Day named by a raw date text, or null when the text is not a real day.

    White space around the value is ignored.  One regular expression checks the
    shape and captures the day; ``try_cast`` then rejects impossible days such as
    2023-02-29 without failing the query in ANSI mode (a value that does not
    match captures the empty string, which also casts to null).
    """
    day = F.regexp_extract(_as_column(col).cast("string"), _PADDED_ISO_DAY, 1)
    return day.try_cast("date")


_DAY_NANOS = 86_400_000_000_000


def day_from_nanos(col: str | Column) -> Column:
    """Calendar day of a count of nanoseconds since 1970-01-01 00:00 (wall clock, no time zone)."""
    nanos = _as_column(col).cast("long")
    days = F.call_function("div", nanos - F.pmod(nanos, F.lit(_DAY_NANOS)), F.lit(_DAY_NANOS))
    return F.date_add(F.lit("1970-01-01").cast("date"), days.cast("int"))


def timestamp_from_nanos(col: str | Column) -> Column:
    """TIMESTAMP_NTZ of a count of nanoseconds since 1970-01-01 00:00, to the microsecond.

    Built from calendar parts, so the session time zone plays no part.
    """
    nanos = _as_column(col).cast("long")
    day = day_from_nanos(nanos)
    micros = F.call_function("div", F.pmod(nanos, F.lit(_DAY_NANOS)), F.lit(1000))
    seconds = F.call_function("div", micros, F.lit(1_000_000))
    fraction = (F.pmod(micros, F.lit(1_000_000)).cast("decimal(16,6)") / F.lit(1_000_000)).cast("decimal(16,6)")
    return F.make_timestamp_ntz(
        F.year(day), F.month(day), F.dayofmonth(day),
        F.call_function("div", seconds, F.lit(3600)), F.pmod(F.call_function("div", seconds, F.lit(60)), F.lit(60)),
        (F.pmod(seconds, F.lit(60)).cast("decimal(16,6)") + fraction),
    )


def date_key(col: str | Column) -> Column:
    """Integer yyyyMMdd of a date."""
    d = _as_column(col)
    return (F.year(d) * 10000 + F.month(d) * 100 + F.dayofmonth(d)).cast("int")


def month_key(col: str | Column) -> Column:
    """Integer yyyyMM of a date, which sorts months in time order."""
    d = _as_column(col)
    return (F.year(d) * 100 + F.month(d)).cast("int")


def date_from_key(col: str | Column) -> Column:
    """Date named by an integer yyyyMMdd key (null for a key that is not a day)."""
    return F.try_to_date(_as_column(col).cast("string"), "yyyyMMdd")


def same_period_last_year(day: str | Column, is_period_end: bool | Column = False) -> Column:
    """Move a day back twelve months.

    A day that does not exist a year earlier (29 February) becomes the last day of
    that month.  When ``is_period_end`` holds and the day ends its month, the
    result is the end of the same month a year earlier, so a February ending on
    the 28th is compared with a February ending on the 29th.
    """
    d = _as_column(day)
    moved = F.add_months(d, -12)
    end = is_period_end if isinstance(is_period_end, Column) else F.lit(is_period_end)
    return F.when(end & (d == F.last_day(d)), F.last_day(moved)).otherwise(moved)


def calendar_columns(col: str | Column) -> list[Column]:
    """The twelve columns of the date dimension, derived from one date column."""
    d = _as_column(col)
    quarter = F.quarter(d)
    return [
        date_key(d).alias("date_key"),
        d.alias("full_date"),
        F.year(d).alias("year"),
        quarter.alias("quarter"),
        F.concat(F.lit("Q"), quarter.cast("string")).alias("quarter_name"),
        F.month(d).alias("month_number"),
        F.date_format(d, "MMM").alias("month_name"),
        F.date_format(d, "MMM yyyy").alias("month_year"),
        month_key(d).alias("month_year_sort"),
        F.dayofmonth(d).alias("day_of_month"),
        F.date_format(d, "EEE").alias("day_name"),
        (F.weekday(d) >= 5).alias("is_weekend"),
    ]
