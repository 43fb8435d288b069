"""Column expressions shared by every operator: labels, dates and ratios."""

from platestar.functions.arithmetic import percent, ratio
from platestar.functions.dates import (
    calendar_columns,
    date_from_key,
    date_key,
    month_key,
    parse_registration_date,
    same_period_last_year,
)
from platestar.functions.labels import LABEL_COLUMNS, UNKNOWN, normalise_label, strip_whitespace, title_case

__all__ = [
    "LABEL_COLUMNS",
    "UNKNOWN",
    "calendar_columns",
    "date_from_key",
    "date_key",
    "month_key",
    "normalise_label",
    "parse_registration_date",
    "percent",
    "ratio",
    "same_period_last_year",
    "strip_whitespace",
    "title_case",
]
