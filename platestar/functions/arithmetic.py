"""Ratios and exactly rounded percentages."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _as_column(col: str | Column) -> Column:
    return F.col(col) if isinstance(col, str) else col


def ratio(numerator: str | Column, denominator: str | Column) -> Column:
    """numerator / denominator as DOUBLE; null when the denominator is null or 0."""
    num = _as_column(numerator).cast("double")
    den = _as_column(denominator).cast("double")
    return F.when(den != 0, num / den)


def percent(numerator: str | Column, denominator: str | Column) -> Column:
    """100 * numerator / denominator rounded to 2 places, halves away from zero.

    Both inputs are integer counts.  The rounding is done in integer arithmetic,
    ``floor((20000 * |a| + |b|) / (2 * |b|))`` hundredths with the sign of a / b,
    so no binary fraction can push a half the wrong way.  Counts up to about
    4.6e14 fit a LONG; ANSI mode raises rather than wrapping beyond that.
    The result is DOUBLE; null when the denominator is null or 0.
    """
    a = _as_column(numerator).cast("long")
    b = _as_column(denominator).cast("long")
    hundredths = F.call_function("div", F.abs(a) * 20000 + F.abs(b), F.abs(b) * 2)
    signed = F.when((a < 0) != (b < 0), -hundredths).otherwise(hundredths)
    return F.when(b != 0, signed / F.lit(100.0))
