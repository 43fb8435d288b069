"""Acceptance log: the yearly dashboard measures against the flat view that reviewers query.

The second opinion shares no plan with ``measures``: it adds up the flat view per day, keeps
running totals over the calendar, and takes every period as the difference of two days.
A mismatch therefore points to fact rows that the view leaves out, or to a fault in one
of the two.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from platestar.functions.arithmetic import ratio
from platestar.functions.dates import same_period_last_year
from platestar.plans import measures
from platestar.plans.views import registrations_flat
from platestar.sources.warehouse import Star

KPIS = ("total", "focus", "focus_share", "ytd", "prior_year", "yoy_growth")
TOLERANCE = 1e-9


def running_totals(flat: DataFrame, days: DataFrame, focus: str) -> DataFrame:
    """Per day from a year before the calendar to its end: rows and registrations up to that day.

    ``rows`` tells a period without rows, whose sum is null, from one that adds up to 0.
    """
    bounds = days.agg(F.add_months(F.trunc(F.min("full_date"), "year"), -12).alias("lo"), F.max("full_date").alias("hi"))
    every = bounds.select(F.explode(F.sequence(F.date_sub("lo", 1), "hi")).alias("day"))
    own = F.col("maker") == focus
    daily = flat.groupBy(F.col("full_date").alias("day")).agg(
        F.count("registration_count").alias("rows"),
        F.sum("registration_count").alias("total"),
        F.count(F.when(own, F.col("registration_count"))).alias("focus_rows"),
        F.sum(F.when(own, F.col("registration_count"))).alias("focus"),
    )
    order = Window.orderBy("day")  # the calendar's days only
    names = ["rows", "total", "focus_rows", "focus"]
    return every.join(daily, "day", "left").select("day", *[F.sum(F.coalesce(name, F.lit(0))).over(order).alias(name) for name in names])


def measures_from_view(flat: DataFrame, days: DataFrame, focus: str) -> DataFrame:
    """The yearly measures from the flat view's rows; the days of each year come from the calendar."""
    totals = running_totals(flat, days, focus)
    years = days.groupBy("year").agg(F.min("full_date").alias("lo"), F.max("full_date").alias("hi"))
    periods = {
        "now": (F.col("lo"), F.col("hi")),
        "ytd": (F.trunc("hi", "year"), F.col("hi")),
        "prior": (same_period_last_year("lo"), same_period_last_year("hi", is_period_end=True)),
    }
    for name, (first, last) in periods.items():
        for edge, day in (("from", F.date_sub(first, 1)), ("to", last)):
            at = totals.select(F.col("day").alias(f"_{name}_{edge}"), F.struct("rows", "total", "focus_rows", "focus").alias(f"{name}_{edge}"))
            years = years.withColumn(f"_{name}_{edge}", day).join(at, f"_{name}_{edge}", "left")

    def between(name: str, rows: str, value: str):
        there = F.col(f"{name}_to.{rows}") > F.col(f"{name}_from.{rows}")
        return F.when(there, F.col(f"{name}_to.{value}") - F.col(f"{name}_from.{value}"))

    sums = years.select(
        "year",
        between("now", "rows", "total").alias("total"),
        between("now", "focus_rows", "focus").alias("focus"),
        between("ytd", "rows", "total").alias("ytd"),
        between("prior", "rows", "total").alias("prior_year"),
    )
    growth = ratio(F.coalesce("total", F.lit(0)) - F.col("prior_year"), F.col("prior_year"))
    return sums.withColumns({"focus_share": ratio("focus", "total"), "yoy_growth": growth})


def _long(values: DataFrame, name: str) -> DataFrame:
    return values.select("year", *[F.col(k).cast("double").alias(k) for k in KPIS]).unpivot("year", list(KPIS), "kpi", name)


def kpi_check(star: Star, focus: str) -> DataFrame:
    """One row per calendar year and measure: the report's value, the view's, and whether they match."""
    days = star.dim("dim_date")
    report = _long(measures.evaluate(star, KPIS, by=["year"], focus=focus), "report_value")
    view = _long(measures_from_view(registrations_flat(star), days, focus), "view_value")
    both = view.join(report, ["year", "kpi"], "left")
    near = F.abs(F.col("report_value") - F.col("view_value")) <= TOLERANCE * F.greatest(F.abs("report_value"), F.abs("view_value"))
    matched = F.when(F.col("report_value").isNull() & F.col("view_value").isNull(), True).otherwise(F.coalesce(near, F.lit(False)))
    return both.select("year", "kpi", "report_value", "view_value", matched.alias("matched"))


def log_kpi_check(spark: SparkSession, star: Star, focus: str, folder: str) -> DataFrame:
    """Add the check to the log under ``folder`` and return its rows; every run has a folder of its own."""
    stamp = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%d%H%M%S%f")
    run = f"{folder}/run={stamp}-{uuid.uuid4().hex[:8]}"
    kpi_check(star, focus).coalesce(1).write.parquet(run)
    return spark.read.parquet(run)


def _check_sql() -> str:
    kpis = ", ".join(KPIS)
    casts = ", ".join(f"CAST({k} AS DOUBLE) AS {k}" for k in KPIS)
    resolved = """SELECT * FROM fact_registration WHERE date_key IN (SELECT date_key FROM dim_date)
  AND model_key IN (SELECT model_key FROM dim_model) AND state_key IN (SELECT state_key FROM dim_state)
  AND colour_key IN (SELECT colour_key FROM dim_colour) AND fuel_key IN (SELECT fuel_key FROM dim_fuel)"""

    def values(name: str, sql: str) -> str:
        return f"SELECT year, kpi, {name} FROM (SELECT year, {casts} FROM ({sql})) UNPIVOT INCLUDE NULLS ({name} FOR kpi IN ({kpis}))"

    view = measures.YEARLY_MEASURES_SQL.replace("fact_registration", "resolved_rows")
    return f"""
WITH resolved_rows AS ({resolved}),
grid AS (SELECT year, UNNEST([{", ".join(f"'{k}'" for k in KPIS)}]) AS kpi FROM (SELECT DISTINCT year FROM dim_date)),
r AS ({values("report_value", measures.YEARLY_MEASURES_SQL)}), v AS ({values("view_value", view)})
SELECT grid.year, grid.kpi, report_value, view_value,
       COALESCE(report_value IS NULL AND view_value IS NULL
                OR abs(report_value - view_value) <= 1e-9 * greatest(abs(report_value), abs(view_value)), FALSE) AS matched
FROM grid LEFT JOIN r ON grid.year = r.year AND grid.kpi = r.kpi LEFT JOIN v ON grid.year = v.year AND grid.kpi = v.kpi
"""


UAT_KPI_CHECK_SQL = _check_sql()
