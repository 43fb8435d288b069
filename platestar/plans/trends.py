"""Trends by colour, state, maker and body type, and the market overview under a selection.

Each dataset sums the fact (or the raw feed) once; shares are taken over the
grouped rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from platestar.functions.arithmetic import percent, ratio
from platestar.functions.labels import normalise_label
from platestar.operators.cleaning import CLEAN_REGISTRATIONS_SQL, PARSED, with_parsed_date
from platestar.plans import reports
from platestar.sources.warehouse import Star


def colour_trend(star: Star, focus: str) -> DataFrame:
    """Each colour's registrations and percentage per year, overall and for the focus maker."""
    joined = reports.focus_flag(star, star.join_dims(star.fact, ["dim_date", "dim_colour"]), focus)
    grouped = joined.groupBy("year", "colour").agg(
        F.sum("registration_count").cast("long").alias("registrations"),
        F.sum(F.when(F.col("_focus"), F.col("registration_count")).otherwise(0)).cast("long").alias("focus_registrations"),
    )
    in_year = Window.partitionBy("year")
    return grouped.select(
        "year", "colour", "registrations",
        percent("registrations", F.sum("registrations").over(in_year)).alias("pct_of_year"),
        "focus_registrations",
        percent("focus_registrations", F.sum("focus_registrations").over(in_year)).alias("focus_pct_of_year"),
    )


def state_monthly_trend(star: Star, exclude: Sequence[str] = ()) -> DataFrame:
    """Registrations per month and geographic state, leaving out channel labels in ``exclude``."""
    joined = star.join_dims(star.fact, ["dim_date", "dim_state"]).where(~F.col("state").isin(list(exclude)))
    return joined.groupBy("month_year_sort", "month_year", "state").agg(
        F.sum("registration_count").cast("long").alias("registrations")
    )


def makers_against_focus(star: Star, focus: str) -> DataFrame:
    """Every maker's registrations and market share per year beside the focus maker's.

    The market includes fact rows whose model is unknown to the warehouse; they
    have no maker and so no row of their own.  Selected makers have the rows, but share and
    focus figures stay those of the whole market.
    """
    market = star.market
    makers = market.dim_for_join("dim_model").select("model_key", "maker", "model", F.lit(True).alias("_known"))
    joined = market.join_dims(market.fact, ["dim_date"]).join(makers, "model_key", "left")
    picked = F.lit(True)
    for attribute, values in star.picked.items():
        picked &= F.coalesce(F.col(attribute).isin(list(values)), F.lit(False))
    chosen_model = F.col("model").isin(list(star.picked["model"])) if "model" in star.picked else F.lit(True)
    count = F.col("registration_count")
    grouped = joined.groupBy("year", "maker", "_known").agg(
        F.sum(F.when(picked, count)).cast("long").alias("registrations"),
        F.sum(count).alias("_all"),
        F.sum(F.when((F.col("maker") == focus) & chosen_model, count)).cast("long").alias("_focus"),
    )
    in_year = Window.partitionBy("year")
    whole = grouped.withColumns({"_market": F.sum("_all").over(in_year), "focus_registrations": F.sum("_focus").over(in_year)})
    return whole.where("_known AND registrations IS NOT NULL").select(
        "year", "maker", "registrations", ratio("registrations", "_market").alias("share"),
        "focus_registrations", ratio("focus_registrations", "_market").alias("focus_share"),
    )


def body_type_trend(raw: DataFrame, start: int, end: int) -> DataFrame:
    """Each body type's clean registrations and percentage per year, from conformed raw rows.

    Only the date and the type are read, and types are normalised once they are counted.
    """
    counted = with_parsed_date(raw.drop("maker", "model", "colour", "fuel", "state")).groupBy(
        F.year(PARSED).alias("year"), "type"
    ).count()
    merged = counted.where(F.col("year").between(start, end)).groupBy("year", normalise_label("type").alias("type")).agg(
        F.sum("count").alias("registrations")
    )
    in_year = F.sum("registrations").over(Window.partitionBy("year"))
    return merged.select("year", "type", "registrations", percent("registrations", in_year).alias("pct_of_year"))


def filtered_overview(
    star: Star, year: int, states: Sequence[str], fuels: Sequence[str], exclude: Sequence[str] = (), n: int = 10
) -> DataFrame:
    """The overview page's datasets under one selection, as (section, item, value) rows.

    The cards compare with the same days a year earlier under the same states and
    fuels.  The other sections are summed in one pass over the selected fact rows.
    """
    market = star.where({"state": states, "fuel": fuels})
    cards = reports.kpi_summary(market, year).select(*[F.col(c).cast("double").alias(c) for c in ("total", "ytd", "yoy_growth")])
    cards = cards.unpivot([], cards.columns, "item", "value").select(F.lit("kpi").alias("section"), "item", "value")

    chosen = market.where({"year": [year]})
    makers = star.dim_for_join("dim_model").select("model_key", "maker")
    rows = chosen.join_dims(chosen.fact, ["dim_date", "dim_state", "dim_fuel"]).join(makers, "model_key", "left")
    place = F.when(~F.col("state").isin(list(exclude)), F.col("state"))
    labels = {"monthly_trend": F.col("month_year"), "top_makers": F.col("maker"), "fuel_mix": F.col("fuel"), "registrations_by_state": place}
    items = F.array(*[F.struct(F.lit(name).alias("section"), label.alias("item")) for name, label in labels.items()])
    sums = rows.select("registration_count", F.inline(items)).where("item IS NOT NULL").groupBy("section", "item").agg(
        F.sum("registration_count").cast("double").alias("value")
    )
    rank = F.row_number().over(Window.partitionBy("section").orderBy(F.desc("value"), F.asc("item")))
    shown = sums.withColumn("_rank", rank).where((F.col("section") != "top_makers") | (F.col("_rank") <= n))
    return cards.unionByName(shown.drop("_rank"))


def filtered_focus_page(star: Star, focus: str, exclude: Sequence[str] = ()) -> DataFrame:
    """The focus maker's page for a star under a selection, as (section, item, registrations, share) rows.

    ``share_trend`` and ``share_by_state`` take the share of the month's or state's market,
    ``model_mix`` that of the whole market, and ``colour_preference`` that of the section.
    Selected models narrow the registrations, never a market.  Items without any of
    the focus maker's rows are left out.  One pass over the selected market.
    """
    market = star.market
    rows = market.join_dims(market.fact, ["dim_date"])
    for name, label in (("dim_state", "state"), ("dim_colour", "colour")):
        key = f"{label}_key"
        rows = rows.join(market.dim_for_join(name).select(key, label), key, "left")
    rows = rows.join(reports.focus_models(star, focus).select("model_key", "model"), "model_key", "left")
    place = F.when(~F.col("state").isin(list(exclude)), F.col("state"))
    labels = {"share_trend": F.col("month_year"), "share_by_state": place, "model_mix": F.col("model"), "colour_preference": F.col("colour")}
    items = F.array(*[F.struct(F.lit(name).alias("section"), label.alias("item")) for name, label in labels.items()])
    own = F.when(F.col("model").isNotNull(), F.col("registration_count")).alias("_own")
    sums = rows.select("registration_count", own, F.inline(items)).groupBy("section", "item").agg(
        F.sum("registration_count").alias("_market"), F.sum("_own").cast("long").alias("registrations")
    )
    section = Window.partitionBy("section")
    whole = (
        F.when(F.col("section") == "model_mix", F.sum("_market").over(section))
        .when(F.col("section") == "colour_preference", F.sum(F.when(F.col("item").isNotNull(), F.col("registrations"))).over(section))
        .otherwise(F.col("_market"))
    )
    shares = sums.select("section", "item", "registrations", ratio("registrations", whole).alias("share"))
    return shares.where("item IS NOT NULL AND registrations IS NOT NULL")


# DuckDB statements of the datasets as the ready-made jobs parameterise them.

FILTERED_FOCUS_PAGE_SQL = """
WITH market AS (
  SELECT f.*, d.month_year FROM fact_registration f
  JOIN dim_date d ON f.date_key = d.date_key JOIN dim_fuel u ON f.fuel_key = u.fuel_key
  WHERE d.year = 2025 AND u.fuel = 'Petrol'
),
chosen AS (
  SELECT k.*, m.model FROM market k JOIN dim_model m ON k.model_key = m.model_key
  WHERE m.maker = 'Merbok' AND m.model IN ('Seri Angsa', 'Bakawali')
),
months AS (SELECT month_year AS item, SUM(registration_count) AS n FROM market GROUP BY 1),
states AS (
  SELECT s.state AS item, SUM(registration_count) AS n FROM market k JOIN dim_state s ON k.state_key = s.state_key GROUP BY 1
),
own AS (
  SELECT 'share_trend' AS section, c.month_year AS item, SUM(c.registration_count) AS r, ANY_VALUE(m.n) AS n
  FROM chosen c JOIN months m ON c.month_year = m.item GROUP BY 2
  UNION ALL
  SELECT 'share_by_state', s.state, SUM(c.registration_count), ANY_VALUE(t.n)
  FROM chosen c JOIN dim_state s ON c.state_key = s.state_key JOIN states t ON s.state = t.item
  WHERE s.state <> 'Dealer Online' GROUP BY 2
  UNION ALL
  SELECT 'model_mix', model, SUM(registration_count), (SELECT SUM(registration_count) FROM market) FROM chosen GROUP BY 2
  UNION ALL
  SELECT 'colour_preference', o.colour, SUM(registration_count), SUM(SUM(registration_count)) OVER ()
  FROM chosen c JOIN dim_colour o ON c.colour_key = o.colour_key GROUP BY 2
)
SELECT section, item, CAST(r AS BIGINT) AS registrations, CASE WHEN n <> 0 THEN r / n END AS share FROM own
"""

COLOUR_TREND_SQL = f"""
WITH g AS (
  SELECT d.year, c.colour, CAST(SUM(f.registration_count) AS BIGINT) AS a,
         CAST(SUM(CASE WHEN m.maker = 'Merbok' THEN f.registration_count ELSE 0 END) AS BIGINT) AS b
  FROM fact_registration f JOIN dim_date d USING (date_key) JOIN dim_colour c USING (colour_key)
  LEFT JOIN dim_model m USING (model_key)
  GROUP BY ALL
), t AS (SELECT *, CAST(SUM(a) OVER w AS BIGINT) AS ta, CAST(SUM(b) OVER w AS BIGINT) AS tb FROM g WINDOW w AS (PARTITION BY year))
SELECT year, colour, a AS registrations, {reports.pct_sql("a", "ta")} AS pct_of_year,
       b AS focus_registrations, {reports.pct_sql("b", "tb")} AS focus_pct_of_year
FROM t
"""

STATE_MONTHLY_TREND_SQL = """
SELECT month_year_sort, month_year, state, CAST(SUM(registration_count) AS BIGINT) AS registrations
FROM fact_registration JOIN dim_date USING (date_key) JOIN dim_state USING (state_key)
WHERE state <> 'Dealer Online'
GROUP BY ALL
"""

MAKERS_AGAINST_FOCUS_SQL = """
WITH market AS (
  SELECT year, SUM(registration_count) AS n FROM fact_registration JOIN dim_date USING (date_key) GROUP BY year
), g AS (
  SELECT year, maker, SUM(registration_count) AS n
  FROM fact_registration JOIN dim_date USING (date_key) JOIN dim_model USING (model_key) GROUP BY ALL
)
SELECT g.year, g.maker, CAST(g.n AS BIGINT) AS registrations, g.n / NULLIF(market.n, 0) AS share,
       CAST(f.n AS BIGINT) AS focus_registrations, f.n / NULLIF(market.n, 0) AS focus_share
FROM g JOIN market USING (year) LEFT JOIN g f ON f.year = g.year AND f.maker = 'Merbok'
"""

BODY_TYPE_TREND_SQL = f"""
WITH g AS (SELECT CAST(year(date_reg) AS INTEGER) AS year, type, COUNT(*) AS n FROM ({CLEAN_REGISTRATIONS_SQL}) GROUP BY ALL),
t AS (SELECT *, CAST(SUM(n) OVER (PARTITION BY year) AS BIGINT) AS whole FROM g)
SELECT year, type, n AS registrations, {reports.pct_sql("n", "whole")} AS pct_of_year FROM t
"""

FILTERED_OVERVIEW_SQL = f"""
WITH market AS (
  SELECT f.*, state, fuel FROM fact_registration f JOIN dim_state USING (state_key) JOIN dim_fuel USING (fuel_key)
  WHERE state IN ('Valdora', 'Dealer Online') AND fuel IN ('Electric', 'Hybrid Petrol')
), cards AS ({reports.KPI_SUMMARY_SQL.replace("fact_registration", "market")}),
chosen AS (SELECT * FROM market JOIN dim_date USING (date_key) WHERE year = 2026)
SELECT 'kpi' AS section, 'total' AS item, CAST(total AS DOUBLE) AS value FROM cards
UNION ALL SELECT 'kpi', 'ytd', ytd FROM cards
UNION ALL SELECT 'kpi', 'yoy_growth', yoy_growth FROM cards
UNION ALL SELECT 'monthly_trend', month_year, SUM(registration_count) FROM chosen GROUP BY ALL
UNION ALL SELECT 'fuel_mix', fuel, SUM(registration_count) FROM chosen GROUP BY ALL
UNION ALL SELECT 'registrations_by_state', state, SUM(registration_count) FROM chosen WHERE state <> 'Dealer Online' GROUP BY ALL
UNION ALL SELECT * FROM (
  SELECT 'top_makers', maker, SUM(registration_count) AS n FROM chosen JOIN dim_model USING (model_key)
  GROUP BY ALL ORDER BY n DESC, maker LIMIT 10
)
"""
