"""Merging the newest file of a still-growing year into an existing warehouse.

The year's file is cleaned and counted on its own.  Existing dimension members
keep their keys; labels not yet known get keys after the largest key in use,
in the dimension or in the fact (orphan keys included), in code-point order.  The calendar is extended so it has no gap and covers the
new dates.  Every fact row dated in the year is replaced by the new counts,
whether or not the new file still has it; other years' rows are carried over
unchanged, orphans included.  New fact rows are numbered after the largest key
carried over, so running the merge again over its own output yields the same
tables.  The merged star is committed as a new version.  If the warehouse's own newest
version is refreshed, only the year's fact rows and the dimensions are written, and the
new version keeps the files of all other years.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from platestar.functions.dates import date_key
from platestar.operators.cleaning import clean_label_counts
from platestar.operators.keys import number_rows, number_small
from platestar.operators.quality import require_no_null_keys, require_unique_keys, table_key_report
from platestar.operators.star import (
    ATTRIBUTE_DIMENSIONS,
    CALENDAR_COLUMNS,
    FACT_COLUMNS,
    FACT_KEYS,
    Dimension,
    calendar_between,
)
from platestar.session import BROADCAST_ROWS
from platestar.sources.raw import extract_years, select_sources
from platestar.sources.warehouse import Star, current_location, fact_year, fact_years, write_star


class RefreshError(RuntimeError):
    """The year's new counts do not reconcile with its clean rows."""


@dataclass(frozen=True)
class Refreshed:
    version: str
    tables: dict[str, DataFrame]


def _extend_dimension(
    existing: DataFrame, new_values: DataFrame, key: str, columns: list[str], used: int
) -> Dimension:
    """Existing members with their keys, plus unseen values numbered after every key in use.

    ``used`` is the largest key the fact refers to; orphan fact keys above the
    dimension's own largest key must not be handed to new members, or old
    orphan rows would suddenly resolve to them.
    """
    unseen = new_values.select(*columns).distinct().join(existing.select(*columns), columns, "left_anti")
    unseen = unseen.checkpoint(eager=True)
    n_unseen = unseen.count()
    top = max(existing.agg(F.coalesce(F.max(key), F.lit(0))).first()[0], used)
    numbered = number_small(unseen, columns, "_n") if n_unseen <= BROADCAST_ROWS else number_rows(unseen, columns, "_n")
    added = numbered.select((F.col("_n") + F.lit(top)).cast("long").alias(key), *columns)
    merged = existing.select(F.col(key).cast("long").alias(key), *columns).unionByName(added).checkpoint(eager=True)
    return Dimension(merged, merged.count())


def _lookup(dim: Dimension, key: str, columns: list[str]) -> DataFrame:
    """One key per label (the smallest, should a label repeat), broadcast when small."""
    keyed = dim.frame.groupBy(*columns).agg(F.min(key).alias(key))
    return F.broadcast(keyed) if dim.small else keyed


def refresh_year(spark: SparkSession, root: str, star: Star, year: int, warehouse: str) -> Refreshed:
    """Replace ``year`` in ``star`` with the year's newest file under ``root``; write a new version."""
    choice = select_sources(spark, root, year, year)
    rows = extract_years(spark, root, year, year, choice, with_day=True)
    grouped, counts = clean_label_counts(rows, year, year, choice.rows)

    used = star.fact.agg(
        *[F.coalesce(F.max(k), F.lit(0)).alias(k) for k in ("model_key", "state_key", "colour_key", "fuel_key")]
    ).first()
    dims = {
        "dim_model": _extend_dimension(star.dim("dim_model"), grouped, "model_key", ["maker", "model"], used["model_key"])
    }
    for table, key, label in ATTRIBUTE_DIMENSIONS:
        dims[table] = _extend_dimension(star.dim(table), grouped, key, [label], used[key])

    old_days = star.dim("dim_date")
    bounds = old_days.agg(F.min("full_date"), F.max("full_date")).first()
    new_bounds = grouped.agg(F.min("date_reg"), F.max("date_reg")).first()
    first = min(d for d in (bounds[0], new_bounds[0]) if d is not None)
    last = max(d for d in (bounds[1], new_bounds[1]) if d is not None)
    missing_days = calendar_between(spark, first, last).join(old_days.select("date_key"), "date_key", "left_anti")
    dim_date = old_days.select(*CALENDAR_COLUMNS).unionByName(missing_days.select(*CALENDAR_COLUMNS))

    keyed = grouped.select(date_key("date_reg").alias("date_key"), "maker", "model", "state", "colour", "fuel",
                           "registration_count")
    keyed = keyed.join(_lookup(dims["dim_model"], "model_key", ["maker", "model"]), ["maker", "model"], "left")
    for table, key, label in ATTRIBUTE_DIMENSIONS:
        keyed = keyed.join(_lookup(dims[table], key, [label]), [label], "left")
    keyed = keyed.select(*FACT_KEYS, "registration_count")
    require_no_null_keys(keyed, FACT_KEYS)
    total = keyed.agg(F.sum("registration_count")).first()[0] or 0
    if total != counts.after:
        raise RefreshError(f"year {year}: {counts.after} clean rows but the new fact rows total {total}")

    kept = star.fact.where(~fact_year().eqNullSafe(F.lit(year))).select(*FACT_COLUMNS)
    top = kept.agg(F.coalesce(F.max("registration_key"), F.lit(0))).first()[0]
    fresh = number_rows(keyed, list(FACT_KEYS), "_n").select(
        (F.col("_n") + F.lit(top)).alias("registration_key"), *FACT_KEYS, "registration_count"
    )
    fresh = fresh.select(*[F.col(c).cast(kept.schema[c].dataType) for c in FACT_COLUMNS])
    tables = {"dim_date": dim_date, **{name: dim.frame for name, dim in dims.items()}}
    own = star.location is not None and star.location == current_location(spark, warehouse)
    years = fact_years(spark, star.location) if own else None
    if years:
        # The new keys follow on the largest one kept, so they are unique as the old ones are.
        require_unique_keys(table_key_report(tables))
        others = [folder for name, folder in years.items() if name != f"year={year}"]
        written = {**tables, "fact_registration": fresh}
        version = write_star(spark, warehouse, written, fact_in_key_order=True, kept={"fact_registration": others})
    else:
        written = {**tables, "fact_registration": kept.unionByName(fresh)}
        require_unique_keys(table_key_report(written))
        version = write_star(spark, warehouse, written)
    return Refreshed(version, {**tables, "fact_registration": kept.unionByName(fresh)})


def flattened_counts(star: Star) -> DataFrame:
    """The warehouse as labels: registrations per (day, maker, model, state, colour, fuel).

    Fact rows whose five keys all resolve are counted.
    """
    joined = star.join_dims(star.fact, ["dim_date", "dim_model", "dim_state", "dim_colour", "dim_fuel"])
    return joined.groupBy("full_date", "maker", "model", "state", "colour", "fuel").agg(
        F.sum("registration_count").cast("long").alias("registration_count")
    )


def unknown_labels(spark: SparkSession, root: str, star: Star, year: int) -> DataFrame:
    """Labels of ``year``'s newest file that the warehouse's dimensions do not know yet.

    Run before ``refresh_year`` to see which members the merge will add.  One
    row per unknown member: the dimension, the maker (model dimension only), the
    label and the number of the year's clean rows that carry it.  The year's
    rows are counted once per (day, labels) and only those groups are compared,
    with small dimensions broadcast.
    """
    choice = select_sources(spark, root, year, year)
    rows = extract_years(spark, root, year, year, choice, with_day=True)
    grouped, _ = clean_label_counts(rows, year, year, choice.rows)

    def missing(table: str, columns: list[str]) -> DataFrame:
        known = star.dim(table).select(*columns).distinct()
        known = F.broadcast(known) if table in star.small else known
        counts = grouped.groupBy(*columns).agg(F.sum("registration_count").cast("long").alias("rows"))
        return counts.join(known, columns, "left_anti")

    models = missing("dim_model", ["maker", "model"]).select(
        F.lit("dim_model").alias("dimension"), "maker", F.col("model").alias("value"), "rows"
    )
    out = models
    for table, _, label in ATTRIBUTE_DIMENSIONS:
        out = out.unionByName(
            missing(table, [label]).select(
                F.lit(table).alias("dimension"), F.lit(None).cast("string").alias("maker"),
                F.col(label).alias("value"), "rows",
            )
        )
    return out


def _clean_year_sql(year: int) -> str:
    from platestar.operators.cleaning import clean_rows_sql

    return clean_rows_sql(year, year)


UNKNOWN_LABELS_IN_FILE_SQL = f"""
WITH c AS ({_clean_year_sql(2026)})
SELECT 'dim_model' AS dimension, maker, model AS value, COUNT(*) AS rows FROM c
WHERE NOT EXISTS (SELECT 1 FROM dim_model m WHERE m.maker = c.maker AND m.model = c.model)
GROUP BY maker, model
UNION ALL
SELECT 'dim_state', CAST(NULL AS VARCHAR), state, COUNT(*) FROM c
WHERE state NOT IN (SELECT state FROM dim_state) GROUP BY state
UNION ALL
SELECT 'dim_colour', CAST(NULL AS VARCHAR), colour, COUNT(*) FROM c
WHERE colour NOT IN (SELECT colour FROM dim_colour) GROUP BY colour
UNION ALL
SELECT 'dim_fuel', CAST(NULL AS VARCHAR), fuel, COUNT(*) FROM c
WHERE fuel NOT IN (SELECT fuel FROM dim_fuel) GROUP BY fuel
"""


REFRESH_CURRENT_YEAR_SQL = f"""
WITH c AS ({_clean_year_sql(2026)}),
fresh AS (
  SELECT date_reg AS full_date, maker, model, state, colour, fuel, COUNT(*) AS n FROM c GROUP BY ALL
),
kept AS (
  SELECT d.full_date, m.maker, m.model, s.state, co.colour, fu.fuel, SUM(f.registration_count) AS n
  FROM fact_registration f
  JOIN dim_date d ON f.date_key = d.date_key
  JOIN dim_model m ON f.model_key = m.model_key
  JOIN dim_state s ON f.state_key = s.state_key
  JOIN dim_colour co ON f.colour_key = co.colour_key
  JOIN dim_fuel fu ON f.fuel_key = fu.fuel_key
  WHERE f.date_key // 10000 <> 2026
  GROUP BY ALL
)
SELECT full_date, maker, model, state, colour, fuel, CAST(SUM(n) AS BIGINT) AS registration_count
FROM (SELECT * FROM fresh UNION ALL SELECT * FROM kept)
GROUP BY ALL
"""
