"""Datasets behind the report pages: market overview, focus maker, model drill-through.

Each function is one plan over the star: the fact joined to the dimensions it
needs (small ones broadcast), filtered, and aggregated once.  Where a dataset
needs both a part and its whole (a share), both sums come from the same pass,
either as conditional sums or as a window over the few grouped rows.  Top-k
results use ``orderBy(...).limit(k)``, which Spark runs as a per-partition
top-k followed by a merge, not a full sort.

The focus maker's datasets keep to it whichever makers are selected, and its shares
are always taken of the whole market (``Star.market``).
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from platestar.functions.arithmetic import percent, ratio
from platestar.plans import measures
from platestar.sources.warehouse import Star

DEFAULT_FUEL_GROUPS = {"Electric": ["Electric"], "Hybrid": ["Hybrid Petrol", "Hybrid Diesel"]}
OTHER_SERIES = "Other"


def focus_models(star: Star, focus: str) -> DataFrame:
    """The focus maker's selected models, whichever makers are selected."""
    models = star.market.dim("dim_model").where(F.col("maker") == focus)
    if "model" in star.picked:
        models = models.where(F.col("model").isin(list(star.picked["model"])))
    return F.broadcast(models) if "dim_model" in star.small else models


def focus_flag(star: Star, fact: DataFrame, focus: str) -> DataFrame:
    """Fact rows with ``_focus`` true when the model key resolves to the focus maker."""
    keys = focus_models(star, focus).select("model_key", F.lit(True).alias("_focus"))
    return fact.join(keys, "model_key", "left").withColumn("_focus", F.coalesce(F.col("_focus"), F.lit(False)))


def _top(df: DataFrame, value: str, label: str, n: int) -> DataFrame:
    """The n rows with the largest ``value``, ties by ``label`` ascending, ranked 1..n."""
    top = df.orderBy(F.desc(value), F.asc(label)).limit(n)
    rank = F.row_number().over(Window.orderBy(F.desc(value), F.asc(label)))
    return top.select(rank.cast("int").alias("rank"), label, value)


def kpi_summary(star: Star, year: int | None = None) -> DataFrame:
    """Total, growth against the same days a year earlier, and year to date for one year."""
    if year is None:
        year = star.dim("dim_date").agg(F.max("year")).first()[0]
    cards = measures.evaluate(star, ["total", "yoy_growth", "ytd"], by=[], filters={"year": [year]})
    return cards.select(F.lit(year).cast("int").alias("year"), "total", "yoy_growth", "ytd")


def monthly_trend(star: Star) -> DataFrame:
    """Registrations per calendar month, in time order."""
    joined = star.join_dims(star.fact, ["dim_date"])
    return (
        joined.groupBy("month_year_sort", "month_year")
        .agg(F.sum("registration_count").cast("long").alias("registrations"))
        .orderBy("month_year_sort")
    )


def top_makers(star: Star, n: int = 10) -> DataFrame:
    """The n makers with the most registrations (fact rows whose model resolves)."""
    joined = star.join_dims(star.fact, ["dim_model"])
    per_maker = joined.groupBy("maker").agg(F.sum("registration_count").cast("long").alias("registrations"))
    return _top(per_maker, "registrations", "maker", n)


def fuel_series(groups: Mapping[str, Sequence[str]], column: str = "fuel"):
    """Series name of a fuel: the first group listing it, else ``Other``."""
    expr = None
    for name, fuels in groups.items():
        cond = F.col(column).isin(list(fuels))
        expr = F.when(cond, F.lit(name)) if expr is None else expr.when(cond, F.lit(name))
    return F.lit(OTHER_SERIES) if expr is None else expr.otherwise(F.lit(OTHER_SERIES))


def fuel_trend(star: Star, groups: Mapping[str, Sequence[str]] | None = None, grain: str = "year") -> DataFrame:
    """Fuel series' registrations and percentage of each period (year or month)."""
    groups = DEFAULT_FUEL_GROUPS if groups is None else groups
    period = {"year": "year", "month": "month_year_sort"}[grain]
    joined = star.join_dims(star.fact, ["dim_date", "dim_fuel"])
    grouped = joined.groupBy(period, fuel_series(groups).alias("series")).agg(
        F.sum("registration_count").cast("long").alias("registrations")
    )
    whole = grouped.withColumn("_whole", F.sum("registrations").over(Window.partitionBy(period)))
    return whole.select(period, "series", "registrations", percent("registrations", "_whole").alias("pct_of_year"))


def registrations_by_state(star: Star, exclude: Sequence[str] = ()) -> DataFrame:
    """Registrations per geographic state, leaving out channel labels in ``exclude``."""
    joined = star.join_dims(star.fact, ["dim_state"]).where(~F.col("state").isin(list(exclude)))
    return joined.groupBy("state").agg(F.sum("registration_count").cast("long").alias("registrations"))


def focus_share_trend(star: Star, focus: str) -> DataFrame:
    """The focus maker's share of the whole market in each month (orphan models in the total)."""
    flagged = focus_flag(star, star.market.join_dims(star.market.fact, ["dim_date"]), focus)
    grouped = flagged.groupBy("month_year_sort", "month_year").agg(
        F.sum("registration_count").cast("long").alias("total"),
        F.sum(F.when(F.col("_focus"), F.col("registration_count"))).cast("long").alias("focus_registrations"),
    )
    return grouped.select(
        "month_year_sort", "month_year", "total", "focus_registrations",
        ratio("focus_registrations", "total").alias("focus_share"),
    )


def focus_model_mix(star: Star, focus: str) -> DataFrame:
    """Each focus model's volume, share of the maker and share of the whole market.

    One pass: the fact is grouped by focus model with every other row in one
    null group, so the market total (orphans included) and the maker total are
    window sums over a few grouped rows.
    """
    models = focus_models(star, focus).select("model_key", "model")
    grouped = (
        star.market.fact.join(models, "model_key", "left")
        .groupBy("model")
        .agg(F.sum("registration_count").cast("long").alias("registrations"))
    )
    everything = Window.partitionBy(F.lit(1))
    maker_total = F.sum(F.when(F.col("model").isNotNull(), F.col("registrations"))).over(everything)
    market_total = F.sum("registrations").over(everything)
    return grouped.select(
        "model", "registrations",
        ratio("registrations", maker_total).alias("share_of_maker"),
        ratio("registrations", market_total).alias("share_of_market"),
    ).where(F.col("model").isNotNull())


def focus_share_by_state(star: Star, focus: str, exclude: Sequence[str] = ()) -> DataFrame:
    """The focus maker's share of each geographic state's registrations."""
    states = star.market.join_dims(star.market.fact, ["dim_state"]).where(~F.col("state").isin(list(exclude)))
    grouped = focus_flag(star, states, focus).groupBy("state").agg(
        F.sum("registration_count").cast("long").alias("total"),
        F.sum(F.when(F.col("_focus"), F.col("registration_count")).otherwise(0)).cast("long").alias(
            "focus_registrations"
        ),
    )
    return grouped.select("state", "total", "focus_registrations", ratio("focus_registrations", "total").alias("focus_share"))


def focus_colour_preference(star: Star, focus: str) -> DataFrame:
    """How the focus maker's registrations split across colours."""
    focus_rows = star.market.fact.join(focus_models(star, focus).select("model_key"), "model_key")
    grouped = star.join_dims(focus_rows, ["dim_colour"]).groupBy("colour").agg(
        F.sum("registration_count").cast("long").alias("registrations")
    )
    whole = F.sum("registrations").over(Window.partitionBy(F.lit(1)))
    return grouped.select("colour", "registrations", ratio("registrations", whole).alias("share"))


def _one_model(star: Star, maker: str, model: str) -> DataFrame:
    chosen = star.dim("dim_model").where((F.col("maker") == maker) & (F.col("model") == model)).select("model_key")
    return star.fact.join(F.broadcast(chosen) if "dim_model" in star.small else chosen, "model_key")


def model_monthly_trend(star: Star, maker: str, model: str) -> DataFrame:
    """Drill-through: one model's registrations per month, in time order."""
    rows = star.join_dims(_one_model(star, maker, model), ["dim_date"])
    return (
        rows.groupBy("month_year_sort", "month_year")
        .agg(F.sum("registration_count").cast("long").alias("registrations"))
        .orderBy("month_year_sort")
    )


def model_top_states(star: Star, maker: str, model: str, n: int = 5, exclude: Sequence[str] = ()) -> DataFrame:
    """Drill-through: the n geographic states where one model registers most."""
    rows = star.join_dims(_one_model(star, maker, model), ["dim_state"]).where(~F.col("state").isin(list(exclude)))
    per_state = rows.groupBy("state").agg(F.sum("registration_count").cast("long").alias("registrations"))
    return _top(per_state, "registrations", "state", n)


def focus_share_as_of(star: Star, focus: str, as_of: dt.date) -> DataFrame:
    """The focus maker's share up to ``as_of``: since the start of the data and year to date."""
    days = star.market.join_dims(star.market.fact, ["dim_date"]).where(F.col("full_date") <= F.lit(as_of))
    flagged = focus_flag(star, days, focus)
    in_year = F.col("full_date") >= F.trunc(F.lit(as_of), "year")
    count = F.col("registration_count")
    sums = flagged.agg(
        F.sum(F.when(F.col("_focus"), count).otherwise(0)).alias("focus_all"),
        F.sum(count).alias("total_all"),
        F.sum(F.when(F.col("_focus") & in_year, count).otherwise(0)).alias("focus_ytd"),
        F.sum(F.when(in_year, count).otherwise(0)).alias("total_ytd"),
    )
    return sums.select(
        F.lit(as_of).alias("as_of"),
        ratio("focus_all", "total_all").alias("cumulative_share"),
        ratio("focus_ytd", "total_ytd").alias("ytd_share"),
    )


def focus_model_standing(star: Star, focus: str) -> DataFrame:
    """Per year, each focus model's rank and share of the focus maker's registrations."""
    rows = star.join_dims(star.market.fact.join(focus_models(star, focus).select("model_key", "model"), "model_key"), ["dim_date"])
    yearly = rows.groupBy("year", "model").agg(F.sum("registration_count").cast("long").alias("registrations"))
    in_year = Window.partitionBy("year")
    rank = F.rank().over(in_year.orderBy(F.desc("registrations")))
    return yearly.select(
        "year", "model", "registrations", rank.cast("int").alias("rank_in_year"),
        ratio("registrations", F.sum("registrations").over(in_year)).alias("share_of_maker"),
    )


def headline_findings(star: Star, focus: str, groups: Mapping[str, Sequence[str]] | None = None) -> DataFrame:
    """The report's headline figures as (finding, value) rows.

    The calendar's first and last year and last day are read from the date
    dimension (one small aggregate); every figure is then a plan over the fact.  All
    seven findings have a row; those without anything to measure are null or 0.
    """
    bounds = star.dim("dim_date").agg(F.min("year"), F.max("year"), F.max("full_date")).first()
    first, last, last_day = bounds[0], bounds[1], bounds[2]
    share = focus_share_as_of(star, focus, last_day).select(
        F.lit("focus_share_cumulative").alias("finding"), F.col("cumulative_share").alias("value")
    )
    trend = fuel_trend(star, groups)
    fuel_rows = trend.agg(
        *[
            F.coalesce(
                F.max(F.when((F.col("series") == series) & (F.col("year") == year), F.col("pct_of_year"))), F.lit(0.0)
            ).alias(f"{name}_share_{which}")
            for series, name in (("Electric", "electric"), ("Hybrid", "hybrid"))
            for which, year in (("first", first), ("last", last))
        ]
    )
    fuel_findings = fuel_rows.select(
        F.explode(
            F.array(
                *[
                    F.struct(F.lit(c).alias("finding"), F.col(c).cast("double").alias("value"))
                    for c in fuel_rows.columns
                ]
            )
        ).alias("f")
    ).select("f.finding", "f.value")
    standing = focus_model_standing(star, focus)
    leader = (
        standing.where((F.col("year") == first) & (F.col("rank_in_year") == 1))
        .orderBy("model")
        .limit(1)
        .agg(F.max("model").alias("model"), (F.max("share_of_maker") * 100).alias("share_first"))
    )
    later = standing.where(F.col("year") == last).select("model", "rank_in_year")
    leader_rows = leader.join(later, "model", "left").select(
        F.explode(
            F.array(
                F.struct(F.lit("top_model_share_first").alias("finding"), F.col("share_first").alias("value")),
                F.struct(
                    F.lit("top_model_rank_last").alias("finding"), F.col("rank_in_year").cast("double").alias("value")
                ),
            )
        ).alias("f")
    ).select("f.finding", "f.value")
    return share.unionByName(fuel_findings).unionByName(leader_rows)


# DuckDB statements of the datasets as the ready-made jobs parameterise them,
# over tables of the warehouse's names.
def pct_sql(a: str, b: str) -> str:
    return (
        f"CAST(CASE WHEN ({b}) <> 0 THEN sign({a}) * sign({b}) * "
        f"((20000 * abs({a}) + abs({b})) // (2 * abs({b}))) / 100.0 END AS DOUBLE)"
    )


KPI_SUMMARY_SQL = """
WITH y AS (SELECT MAX(year) AS year FROM dim_date),
p AS (SELECT MIN(full_date) AS lo, MAX(full_date) AS hi FROM dim_date WHERE year = (SELECT year FROM y)),
daily AS (
  SELECT d.full_date, SUM(f.registration_count) AS c
  FROM fact_registration f JOIN dim_date d ON f.date_key = d.date_key GROUP BY d.full_date
),
t AS (SELECT SUM(c) AS total FROM daily, p WHERE full_date BETWEEN p.lo AND p.hi),
ytd AS (SELECT SUM(c) AS ytd FROM daily, p WHERE full_date BETWEEN date_trunc('year', p.hi)::DATE AND p.hi),
pr AS (
  SELECT SUM(c) AS prior_year FROM daily, p
  WHERE full_date BETWEEN (p.lo - INTERVAL 1 YEAR)::DATE
    AND CASE WHEN p.hi = last_day(p.hi) THEN last_day((p.hi - INTERVAL 1 YEAR)::DATE)
             ELSE (p.hi - INTERVAL 1 YEAR)::DATE END
)
SELECT CAST((SELECT year FROM y) AS INTEGER) AS year, CAST(t.total AS BIGINT) AS total,
       CAST(CASE WHEN pr.prior_year <> 0 THEN (COALESCE(t.total, 0) - pr.prior_year) / pr.prior_year END AS DOUBLE)
         AS yoy_growth,
       CAST(ytd.ytd AS BIGINT) AS ytd
FROM t, ytd, pr
"""

MONTHLY_TREND_SQL = """
SELECT d.month_year_sort, d.month_year, CAST(SUM(f.registration_count) AS BIGINT) AS registrations
FROM fact_registration f JOIN dim_date d ON f.date_key = d.date_key
GROUP BY d.month_year_sort, d.month_year
"""

TOP_MAKERS_SQL = """
WITH t AS (
  SELECT m.maker, CAST(SUM(f.registration_count) AS BIGINT) AS registrations
  FROM fact_registration f JOIN dim_model m ON f.model_key = m.model_key GROUP BY m.maker
)
SELECT CAST(rank AS INTEGER) AS rank, maker, registrations FROM (
  SELECT ROW_NUMBER() OVER (ORDER BY registrations DESC, maker) AS rank, maker, registrations FROM t
) WHERE rank <= 10
"""

FUEL_TREND_SQL = f"""
WITH g AS (
  SELECT d.year,
         CASE WHEN fu.fuel IN ('Electric') THEN 'Electric'
              WHEN fu.fuel IN ('Hybrid Petrol', 'Hybrid Diesel') THEN 'Hybrid' ELSE 'Other' END AS series,
         CAST(SUM(f.registration_count) AS BIGINT) AS registrations
  FROM fact_registration f
  JOIN dim_date d ON f.date_key = d.date_key
  JOIN dim_fuel fu ON f.fuel_key = fu.fuel_key
  GROUP BY 1, 2
)
SELECT year, series, registrations,
       {pct_sql("registrations", "CAST(SUM(registrations) OVER (PARTITION BY year) AS BIGINT)")} AS pct_of_year
FROM g
"""

REGISTRATIONS_BY_STATE_SQL = """
SELECT s.state, CAST(SUM(f.registration_count) AS BIGINT) AS registrations
FROM fact_registration f JOIN dim_state s ON f.state_key = s.state_key
WHERE s.state NOT IN ('Dealer Online')
GROUP BY s.state
"""

FOCUS_SHARE_TREND_SQL = """
WITH g AS (
  SELECT d.month_year_sort, d.month_year, SUM(f.registration_count) AS total,
         SUM(CASE WHEN m.maker = 'Merbok' THEN f.registration_count END) AS focus_registrations
  FROM fact_registration f
  JOIN dim_date d ON f.date_key = d.date_key
  LEFT JOIN dim_model m ON f.model_key = m.model_key
  GROUP BY d.month_year_sort, d.month_year
)
SELECT month_year_sort, month_year, CAST(total AS BIGINT) AS total,
       CAST(focus_registrations AS BIGINT) AS focus_registrations,
       CAST(CASE WHEN total <> 0 THEN focus_registrations / total END AS DOUBLE) AS focus_share
FROM g
"""

FOCUS_MODEL_MIX_SQL = """
WITH g AS (
  SELECT m.model, SUM(f.registration_count) AS registrations
  FROM fact_registration f JOIN dim_model m ON f.model_key = m.model_key
  WHERE m.maker = 'Merbok' GROUP BY m.model
)
SELECT model, CAST(registrations AS BIGINT) AS registrations,
       CAST(registrations / SUM(registrations) OVER () AS DOUBLE) AS share_of_maker,
       CAST(registrations / (SELECT SUM(registration_count) FROM fact_registration) AS DOUBLE) AS share_of_market
FROM g
"""

FOCUS_SHARE_BY_STATE_SQL = """
WITH g AS (
  SELECT s.state, SUM(f.registration_count) AS total,
         SUM(CASE WHEN m.maker = 'Merbok' THEN f.registration_count ELSE 0 END) AS focus_registrations
  FROM fact_registration f
  JOIN dim_state s ON f.state_key = s.state_key
  LEFT JOIN dim_model m ON f.model_key = m.model_key
  WHERE s.state NOT IN ('Dealer Online')
  GROUP BY s.state
)
SELECT state, CAST(total AS BIGINT) AS total, CAST(focus_registrations AS BIGINT) AS focus_registrations,
       CAST(CASE WHEN total <> 0 THEN focus_registrations / total END AS DOUBLE) AS focus_share
FROM g
"""

FOCUS_COLOUR_PREFERENCE_SQL = """
WITH g AS (
  SELECT c.colour, SUM(f.registration_count) AS registrations
  FROM fact_registration f
  JOIN dim_model m ON f.model_key = m.model_key
  JOIN dim_colour c ON f.colour_key = c.colour_key
  WHERE m.maker = 'Merbok' GROUP BY c.colour
)
SELECT colour, CAST(registrations AS BIGINT) AS registrations,
       CAST(registrations / SUM(registrations) OVER () AS DOUBLE) AS share
FROM g
"""

MODEL_MONTHLY_TREND_SQL = """
SELECT d.month_year_sort, d.month_year, CAST(SUM(f.registration_count) AS BIGINT) AS registrations
FROM fact_registration f
JOIN dim_date d ON f.date_key = d.date_key
JOIN dim_model m ON f.model_key = m.model_key
WHERE m.maker = 'Merbok' AND m.model = 'Seri Angsa'
GROUP BY d.month_year_sort, d.month_year
"""

MODEL_TOP_STATES_SQL = """
WITH t AS (
  SELECT s.state, CAST(SUM(f.registration_count) AS BIGINT) AS registrations
  FROM fact_registration f
  JOIN dim_model m ON f.model_key = m.model_key
  JOIN dim_state s ON f.state_key = s.state_key
  WHERE m.maker = 'Merbok' AND m.model = 'Seri Angsa' AND s.state NOT IN ('Dealer Online')
  GROUP BY s.state
)
SELECT CAST(rank AS INTEGER) AS rank, state, registrations FROM (
  SELECT ROW_NUMBER() OVER (ORDER BY registrations DESC, state) AS rank, state, registrations FROM t
) WHERE rank <= 5
"""

FOCUS_SHARE_AS_OF_SQL = """
WITH r AS (
  SELECT d.full_date, f.registration_count AS c, COALESCE(m.maker = 'Merbok', FALSE) AS is_focus
  FROM fact_registration f
  JOIN dim_date d ON f.date_key = d.date_key
  LEFT JOIN dim_model m ON f.model_key = m.model_key
  WHERE d.full_date <= DATE '2026-07-31'
), s AS (
  SELECT SUM(CASE WHEN is_focus THEN c ELSE 0 END) AS fa, SUM(c) AS ta,
         SUM(CASE WHEN is_focus AND full_date >= DATE '2026-01-01' THEN c ELSE 0 END) AS fy,
         SUM(CASE WHEN full_date >= DATE '2026-01-01' THEN c ELSE 0 END) AS ty
  FROM r
)
SELECT DATE '2026-07-31' AS as_of,
       CAST(CASE WHEN ta <> 0 THEN fa / ta END AS DOUBLE) AS cumulative_share,
       CAST(CASE WHEN ty <> 0 THEN fy / ty END AS DOUBLE) AS ytd_share
FROM s
"""

FOCUS_MODEL_STANDING_SQL = """
WITH y AS (
  SELECT d.year, m.model, SUM(f.registration_count) AS registrations
  FROM fact_registration f
  JOIN dim_date d ON f.date_key = d.date_key
  JOIN dim_model m ON f.model_key = m.model_key
  WHERE m.maker = 'Merbok' GROUP BY d.year, m.model
)
SELECT year, model, CAST(registrations AS BIGINT) AS registrations,
       CAST(RANK() OVER (PARTITION BY year ORDER BY registrations DESC) AS INTEGER) AS rank_in_year,
       CAST(registrations / SUM(registrations) OVER (PARTITION BY year) AS DOUBLE) AS share_of_maker
FROM y
"""

HEADLINE_FINDINGS_SQL = f"""
WITH b AS (SELECT MIN(year) AS fy, MAX(year) AS ly, MAX(full_date) AS ld FROM dim_date),
share AS (
  SELECT SUM(CASE WHEN m.maker = 'Merbok' THEN f.registration_count ELSE 0 END) AS fa, SUM(f.registration_count) AS ta
  FROM fact_registration f
  JOIN dim_date d ON f.date_key = d.date_key
  LEFT JOIN dim_model m ON f.model_key = m.model_key
  WHERE d.full_date <= (SELECT ld FROM b)
),
g AS (
  SELECT d.year,
         CASE WHEN fu.fuel IN ('Electric') THEN 'Electric'
              WHEN fu.fuel IN ('Hybrid Petrol', 'Hybrid Diesel') THEN 'Hybrid' ELSE 'Other' END AS series,
         CAST(SUM(f.registration_count) AS BIGINT) AS registrations
  FROM fact_registration f
  JOIN dim_date d ON f.date_key = d.date_key
  JOIN dim_fuel fu ON f.fuel_key = fu.fuel_key
  GROUP BY 1, 2
),
ft AS (
  SELECT year, series,
         {pct_sql("registrations", "CAST(SUM(registrations) OVER (PARTITION BY year) AS BIGINT)")} AS pct
  FROM g
),
st AS (
  SELECT d.year, m.model, SUM(f.registration_count) AS registrations
  FROM fact_registration f
  JOIN dim_date d ON f.date_key = d.date_key
  JOIN dim_model m ON f.model_key = m.model_key
  WHERE m.maker = 'Merbok' GROUP BY d.year, m.model
),
ranked AS (
  SELECT year, model, RANK() OVER (PARTITION BY year ORDER BY registrations DESC) AS rk,
         registrations / SUM(registrations) OVER (PARTITION BY year) AS share
  FROM st
),
leader AS (
  SELECT model, share FROM ranked WHERE year = (SELECT fy FROM b) AND rk = 1 ORDER BY model LIMIT 1
)
SELECT 'focus_share_cumulative' AS finding, CAST(CASE WHEN ta <> 0 THEN fa / ta END AS DOUBLE) AS value FROM share
UNION ALL SELECT 'electric_share_first',
  COALESCE((SELECT pct FROM ft WHERE series = 'Electric' AND year = (SELECT fy FROM b)), 0)::DOUBLE
UNION ALL SELECT 'electric_share_last',
  COALESCE((SELECT pct FROM ft WHERE series = 'Electric' AND year = (SELECT ly FROM b)), 0)::DOUBLE
UNION ALL SELECT 'hybrid_share_first',
  COALESCE((SELECT pct FROM ft WHERE series = 'Hybrid' AND year = (SELECT fy FROM b)), 0)::DOUBLE
UNION ALL SELECT 'hybrid_share_last',
  COALESCE((SELECT pct FROM ft WHERE series = 'Hybrid' AND year = (SELECT ly FROM b)), 0)::DOUBLE
UNION ALL SELECT 'top_model_share_first', CAST(100 * share AS DOUBLE) FROM leader
UNION ALL SELECT 'top_model_rank_last',
  CAST((SELECT rk FROM ranked r WHERE r.year = (SELECT ly FROM b) AND r.model = leader.model) AS DOUBLE) FROM leader
"""


def maker_monthly_yoy(star: Star) -> DataFrame:
    """Each maker's registrations per month against the same days a year earlier.

    Calendar-exact: a month's period is its calendar days, moved back twelve
    months (a month ending on its last day compares with the whole month a year
    earlier).  Growth is -1 for a maker that registered a year earlier but not
    now, and null without a prior value.
    """
    return measures.evaluate(star, ["total", "prior_year", "yoy_growth"], by=["month_year_sort", "maker"])


MAKER_MONTHLY_YOY_SQL = """
WITH p AS (SELECT month_year_sort, MIN(full_date) AS lo, MAX(full_date) AS hi FROM dim_date GROUP BY month_year_sort),
s AS (
  SELECT month_year_sort, (lo - INTERVAL 1 YEAR)::DATE AS plo,
         CASE WHEN hi = last_day(hi) THEN last_day((hi - INTERVAL 1 YEAR)::DATE) ELSE (hi - INTERVAL 1 YEAR)::DATE END AS phi
  FROM p
),
md AS (
  SELECT d.full_date, d.month_year_sort, m.maker, SUM(f.registration_count) AS c
  FROM fact_registration f
  JOIN dim_date d ON f.date_key = d.date_key
  JOIN dim_model m ON f.model_key = m.model_key
  GROUP BY d.full_date, d.month_year_sort, m.maker
),
cur AS (SELECT month_year_sort, maker, SUM(c) AS total FROM md GROUP BY month_year_sort, maker),
prior AS (
  SELECT s.month_year_sort, md.maker, SUM(md.c) AS prior_year
  FROM s JOIN md ON md.full_date BETWEEN s.plo AND s.phi
  GROUP BY s.month_year_sort, md.maker
)
SELECT COALESCE(cur.month_year_sort, prior.month_year_sort) AS month_year_sort,
       COALESCE(cur.maker, prior.maker) AS maker,
       CAST(cur.total AS BIGINT) AS total, CAST(prior.prior_year AS BIGINT) AS prior_year,
       CAST(CASE WHEN prior.prior_year <> 0 THEN (COALESCE(cur.total, 0) - prior.prior_year) / prior.prior_year END
            AS DOUBLE) AS yoy_growth
FROM cur FULL JOIN prior ON cur.month_year_sort = prior.month_year_sort AND cur.maker = prior.maker
"""


def state_fuel_mix(
    star: Star, groups: Mapping[str, Sequence[str]] | None = None, exclude: Sequence[str] = ()
) -> DataFrame:
    """Per year and geographic state: each fuel series' registrations and percentage of the state's year.

    The regional view of the electric and hybrid trends; channels in ``exclude``
    are left out.  Percentages are rounded to 2 places, halves away from zero.
    """
    groups = DEFAULT_FUEL_GROUPS if groups is None else groups
    joined = star.join_dims(star.fact, ["dim_date", "dim_state", "dim_fuel"]).where(~F.col("state").isin(list(exclude)))
    grouped = joined.groupBy("year", "state", fuel_series(groups).alias("series")).agg(
        F.sum("registration_count").cast("long").alias("registrations")
    )
    whole = grouped.withColumn("_whole", F.sum("registrations").over(Window.partitionBy("year", "state")))
    return whole.select(
        "year", "state", "series", "registrations", percent("registrations", "_whole").alias("pct_of_state_year")
    )


STATE_FUEL_MIX_SQL = f"""
WITH g AS (
  SELECT d.year, s.state,
         CASE WHEN fu.fuel IN ('Electric') THEN 'Electric'
              WHEN fu.fuel IN ('Hybrid Petrol', 'Hybrid Diesel') THEN 'Hybrid' ELSE 'Other' END AS series,
         CAST(SUM(f.registration_count) AS BIGINT) AS registrations
  FROM fact_registration f
  JOIN dim_date d ON f.date_key = d.date_key
  JOIN dim_state s ON f.state_key = s.state_key
  JOIN dim_fuel fu ON f.fuel_key = fu.fuel_key
  WHERE s.state NOT IN ('Dealer Online')
  GROUP BY 1, 2, 3
)
SELECT year, state, series, registrations,
       {pct_sql("registrations", "CAST(SUM(registrations) OVER (PARTITION BY year, state) AS BIGINT)")}
         AS pct_of_state_year
FROM g
"""


def model_lifecycle(star: Star, focus: str) -> DataFrame:
    """For each focus model: its first and last month with registrations, and its peak month.

    The peak is the month with the most registrations, the earliest on a tie.
    Months are grouped per model first, so each window spans one model's months.
    """
    rows = star.join_dims(star.market.fact.join(focus_models(star, focus).select("model_key", "model"), "model_key"), ["dim_date"])
    monthly = rows.groupBy("model", "month_year_sort").agg(F.sum("registration_count").cast("long").alias("n"))
    per_model = Window.partitionBy("model")
    best = F.row_number().over(per_model.orderBy(F.desc("n"), F.asc("month_year_sort")))
    ranked = monthly.select(
        "model", "month_year_sort", "n", best.alias("_best"),
        F.min("month_year_sort").over(per_model).alias("first_month"),
        F.max("month_year_sort").over(per_model).alias("last_month"),
        F.sum("n").over(per_model).alias("registrations"),
    )
    return ranked.where(F.col("_best") == 1).select(
        "model", "first_month", "last_month", F.col("month_year_sort").alias("peak_month"),
        F.col("n").alias("peak_registrations"), F.col("registrations").cast("long"),
    )


MODEL_LIFECYCLE_SQL = """
WITH m AS (
  SELECT dm.model, d.month_year_sort, SUM(f.registration_count) AS n
  FROM fact_registration f
  JOIN dim_model dm ON f.model_key = dm.model_key
  JOIN dim_date d ON f.date_key = d.date_key
  WHERE dm.maker = 'Merbok'
  GROUP BY dm.model, d.month_year_sort
), r AS (
  SELECT model, month_year_sort, n,
         ROW_NUMBER() OVER (PARTITION BY model ORDER BY n DESC, month_year_sort) AS best,
         MIN(month_year_sort) OVER (PARTITION BY model) AS first_month,
         MAX(month_year_sort) OVER (PARTITION BY model) AS last_month,
         SUM(n) OVER (PARTITION BY model) AS registrations
  FROM m
)
SELECT model, first_month, last_month, month_year_sort AS peak_month, CAST(n AS BIGINT) AS peak_registrations,
       CAST(registrations AS BIGINT) AS registrations
FROM r WHERE best = 1
"""
