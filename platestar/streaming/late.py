"""Late publication per registration month.

A weekly refresh publishes each registration; most appear within two weeks,
some months later.  For every month of registration dates this counts the
rows, the rows published after the month's last day plus a grace period, and
the latest publication time, so already-reported months can be revised.  One
aggregation over the date and publication columns.  ``month_completeness`` follows
each month from refresh to refresh, and ``findings_by_refresh`` the report's shares.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from platestar.functions.arithmetic import ratio
from platestar.functions.dates import month_key
from platestar.functions.labels import normalise_label


def late_by_month(rows: DataFrame, start: int, end: int, grace_days: int = 28) -> DataFrame:
    """Per month of ``date_reg`` in [start, end]: rows, late rows and the last publication."""
    day = F.to_date("date_reg")
    dated = rows.select(day.alias("day"), "published_at").where(
        F.col("day").isNotNull() & F.year("day").between(start, end)
    )
    deadline = F.date_add(F.last_day("day"), grace_days)
    return dated.groupBy(month_key("day").alias("month_year_sort")).agg(
        F.count(F.lit(1)).alias("registrations"),
        F.count_if(F.to_date("published_at") > deadline).alias("late_registrations"),
        F.max("published_at").alias("last_published_at"),
    )


def month_completeness(rows: DataFrame, start: int, end: int) -> DataFrame:
    """How much of each month was known after every refresh that brought it rows.

    Rows are counted per month and publication time; the running totals go over those counts.
    """
    day = F.to_date("date_reg")
    counted = rows.where(F.year(day).between(start, end)).groupBy(month_key(day).alias("month_year_sort"), "published_at").agg(
        F.count(F.lit(1)).alias("new_registrations")
    )
    month = Window.partitionBy("month_year_sort")
    known = F.sum("new_registrations").over(month.orderBy("published_at"))
    return counted.withColumn("known_registrations", known).withColumn(
        "completeness", F.col("known_registrations") / F.sum("new_registrations").over(month)
    )


def findings_by_refresh(
    rows: DataFrame, focus: str, start: int, end: int, electric: Sequence[str] = ("Electric",), hybrid: Sequence[str] = ("Hybrid Petrol", "Hybrid Diesel")
) -> DataFrame:
    """The headline shares as each refresh of the feed would have given them.

    One row per publication time: the clean rows known by then, the focus maker's share of
    them, and the electric and hybrid shares among those dated in the refresh's own year.
    Rows are counted per refresh, year, maker and fuel first, before labels are normalised;
    the running sums go over one row per refresh and year.
    """
    year = F.year(F.to_date("date_reg"))
    clean = F.coalesce(year.between(start, end), F.lit(False))
    counted = rows.groupBy("published_at", F.when(clean, year).alias("year"), "maker", "fuel").agg(F.count(F.lit(1)).alias("n"))
    maker, fuel, n = normalise_label("maker"), normalise_label("fuel"), F.when(F.col("year").isNotNull(), F.col("n")).otherwise(0)
    chosen = {"known": F.lit(True), "focus": maker == focus, "electric": fuel.isin(list(electric)), "hybrid": fuel.isin(list(hybrid))}
    sums = counted.groupBy("published_at", "year").agg(*[F.sum(F.when(c, n).otherwise(0)).alias(name) for name, c in chosen.items()])
    # Every refresh gets a row for its own year, also when it brought that year nothing.
    own = sums.select("published_at", F.year("published_at").alias("year"), *[F.lit(0).alias(name) for name in chosen]).distinct()
    sums = sums.union(own).groupBy("published_at", "year").agg(*[F.sum(name).alias(name) for name in chosen])
    so_far = Window.partitionBy("year").orderBy("published_at")
    yearly = sums.withColumns({f"{name}_year": F.sum(name).over(so_far) for name in ("known", "electric", "hybrid")})
    of_year = [F.max(F.when(F.col("year") == F.year("published_at"), F.col(f"{name}_year"))).alias(f"{name}_year") for name in ("known", "electric", "hybrid")]
    refreshes = yearly.groupBy("published_at").agg(F.sum("known").alias("known"), F.sum("focus").alias("focus"), *of_year)
    # One row per refresh is left, so one task can add them up.
    order = Window.orderBy("published_at")
    return refreshes.withColumns({name: F.sum(name).over(order) for name in ("known", "focus")}).select(
        "published_at",
        F.col("known").cast("long").alias("known_registrations"),
        ratio("focus", "known").alias("focus_share"),
        ratio("electric_year", "known_year").alias("electric_share"),
        ratio("hybrid_year", "known_year").alias("hybrid_share"),
    )


MONTH_COMPLETENESS_SQL = """
WITH g AS (
  SELECT CAST(strftime(date_reg, '%Y%m') AS INTEGER) AS month_year_sort, published_at, COUNT(*) AS new_registrations
  FROM registrations WHERE year(date_reg) BETWEEN 2019 AND 2026 GROUP BY 1, 2
)
SELECT *, CAST(SUM(new_registrations) OVER w AS BIGINT) AS known_registrations,
       SUM(new_registrations) OVER w / SUM(new_registrations) OVER (PARTITION BY month_year_sort) AS completeness
FROM g WINDOW w AS (PARTITION BY month_year_sort ORDER BY published_at)
"""


def _findings_sql() -> str:
    from platestar.operators.cleaning import normalise_sql

    return f"""
WITH clean AS (
  SELECT published_at, year(date_reg) AS y, {normalise_sql("maker")} AS maker, {normalise_sql("fuel")} AS fuel
  FROM registrations WHERE year(date_reg) BETWEEN 2019 AND 2026
),
known AS (SELECT published_at, y, maker, fuel, COUNT(*) AS n FROM clean GROUP BY ALL),
times AS (SELECT DISTINCT published_at AS p FROM registrations),
sums AS (
  SELECT p, COALESCE(SUM(n), 0) AS known, SUM(n) FILTER (maker = 'Merbok') AS focus, SUM(n) FILTER (y = year(p)) AS own,
         SUM(n) FILTER (y = year(p) AND fuel = 'Electric') AS electric,
         SUM(n) FILTER (y = year(p) AND fuel IN ('Hybrid Petrol', 'Hybrid Diesel')) AS hybrid
  FROM times LEFT JOIN known ON published_at <= p GROUP BY p
)
SELECT p AS published_at, CAST(known AS BIGINT) AS known_registrations,
       CASE WHEN known > 0 THEN COALESCE(focus, 0) / known END AS focus_share,
       CASE WHEN own > 0 THEN COALESCE(electric, 0) / own END AS electric_share,
       CASE WHEN own > 0 THEN COALESCE(hybrid, 0) / own END AS hybrid_share
FROM sums
"""


FINDINGS_BY_REFRESH_SQL = _findings_sql()

# DuckDB statement of the monthly late counts over the typed source table.
LATE_REGISTRATIONS_BY_MONTH_SQL = """
SELECT CAST(strftime(date_reg, '%Y%m') AS INTEGER) AS month_year_sort, COUNT(*) AS registrations,
       COUNT(*) FILTER (WHERE CAST(published_at AS DATE) > last_day(CAST(date_reg AS DATE)) + INTERVAL 28 DAY)
         AS late_registrations,
       MAX(published_at) AS last_published_at
FROM registrations
WHERE date_reg IS NOT NULL AND year(date_reg) BETWEEN 2019 AND 2026
GROUP BY 1
"""
