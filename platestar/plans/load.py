"""The whole load: extract, clean, build the star, run the gates, write the warehouse.

``stage`` does everything except writing, so dry runs, load profiles and the
reconciliation report share it.  ``load_warehouse`` writes the six tables as one
committed version (see ``sources.warehouse``): all gates run before the first
write, and a rerun after a stop simply writes and commits a fresh version.

Gates, in order:

1. cleaning must leave rows (counted over the date and year columns only);
2. every label must find its dimension member (null keys are counted);
3. the fact's total must equal the clean row count, taken before any lookup;
4. every table key must be non-null and unique.

Gates 2 and 3 are one aggregate over the built fact; the fact's keys are proven
unique while they are numbered.
"""

from __future__ import annotations

import logging
from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from platestar.operators.cleaning import (
    CleanCounts,
    clean_label_counts,
    clean_registrations,
    require_rows,
    survey,
)
from platestar.operators.quality import check_fact, require_unique_keys, table_key_report
from platestar.operators.star import FACT_KEYS, StarBuild, build_star
from platestar.sources import landing
from platestar.sources.raw import SourceChoice, extract_years, select_sources
from platestar.sources.warehouse import TABLES, Star, read_star, write_star

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Staged:
    """A fully built and checked star that has not been written."""

    choice: SourceChoice
    counts: CleanCounts
    build: StarBuild
    reconciliation: DataFrame
    grouped: DataFrame

    @property
    def tables(self) -> dict[str, DataFrame]:
        return self.build.tables()

    def as_star(self) -> Star:
        small = {"dim_date"} | {name for name, dim in self._dimensions().items() if dim.small}
        return Star(self.tables, frozenset(small))

    def _dimensions(self):
        return {"dim_model": self.build.dim_model, **self.build.attributes}


def clean_input(spark: SparkSession, root: str, start: int, end: int) -> tuple[SourceChoice, CleanCounts, DataFrame]:
    """Source choice, checked row counts and the (lazy) clean rows of [start, end]."""
    choice = select_sources(spark, root, start, end)
    raw = extract_years(spark, root, start, end, choice, with_day=True)
    dictionary, counts = survey(raw, start, end)
    return choice, require_rows(counts, start, end), clean_registrations(raw, start, end, dictionary)


def stage(
    spark: SparkSession, root: str, start: int, end: int, aggregate: bool = True, files: bool = False
) -> Staged:
    """Build the star from the raw sources and run every gate; write no warehouse table.

    The raw rows are scanned once: cleaned, counted per day and label, and
    staged in the shared folder together with the row counts per file year.
    With ``files`` the sources are yearly files (``sources.files``) rather than
    layout tables.
    """
    if files:
        from platestar.sources.files import read_year_files

        raw, found = read_year_files(spark, root, start, end, with_day=True)
        grouped, counts = clean_label_counts(raw, start, end)
        choice = SourceChoice(start, end, {y: f"cars_{y}.{ext}" for y, ext in found.chosen.items()},
                              counts.before_by_year, found.skipped)
        return _built(spark, choice, grouped, counts, aggregate)
    choice = select_sources(spark, root, start, end)
    return stage_rows(spark, choice, extract_years(spark, root, start, end, choice, with_day=True), aggregate)


def stage_rows(spark: SparkSession, choice: SourceChoice, raw: DataFrame, aggregate: bool = True) -> Staged:
    """As ``stage``, from conformed raw rows with their parsed day."""
    grouped, counts = clean_label_counts(raw, choice.start, choice.end, choice.rows)
    return _built(spark, choice, grouped, counts, aggregate)


def _built(spark: SparkSession, choice: SourceChoice, grouped: DataFrame, counts: CleanCounts, aggregate: bool) -> Staged:
    build = build_star(grouped, aggregate=aggregate)
    reconciliation = check_fact(spark, counts.after, build.fact, FACT_KEYS)
    # The fact's keys were proven unique and dense while they were numbered
    # (operators.keys), at either grain, so only the dimensions are grouped here.
    checked = {name: table for name, table in build.tables().items() if name != "fact_registration"}
    require_unique_keys(table_key_report(checked))
    return Staged(choice, counts, build, reconciliation, grouped)


def load_warehouse(
    spark: SparkSession,
    root: str,
    warehouse: str,
    start: int,
    end: int,
    aggregate: bool = True,
    files: bool = False,
) -> tuple[str, Staged]:
    """Build, check and write the six tables as a new committed version.

    Returns the version folder and the staged build.  Every table is replaced,
    so a narrower year range leaves nothing from other years.
    """
    staged = stage(spark, root, start, end, aggregate, files)
    version = write_star(spark, warehouse, staged.tables, fact_in_key_order=True)
    return version, staged


def refresh_warehouse(
    spark: SparkSession, root: str, landed: str, warehouse: str, start: int, end: int, refresh: Iterable[int] = ()
) -> tuple[str, Staged]:
    """The recurring load: land what is missing or due, then rebuild the warehouse from the copies.

    Years in ``refresh`` are landed again; all others come from their copies under
    ``landed``, even when their sources are gone.  Otherwise as ``load_warehouse``.
    """
    done = landing.land_yearly_sources(spark, root, landed, start, end, refresh, strict=True)
    overdue = sorted(set(refresh) & set(done.skipped))
    if overdue:
        log.warning("years to refresh without a source, left out: %s", overdue)
    choice, rows = landing.copied_rows(spark, landed, done, start, end)
    staged = stage_rows(spark, choice, rows)
    return write_star(spark, warehouse, staged.tables, fact_in_key_order=True), staged


def written_fact(spark: SparkSession, version: str) -> DataFrame:
    """The fact as written, with its own seven columns."""
    star = read_star(spark, version)
    return star.fact


def fact_preview(staged: Staged, n: int = 10) -> DataFrame:
    """The first ``n`` fact rows by registration key."""
    return staged.build.fact.where(F.col("registration_key") <= n)


def top_clean_makers(counts: DataFrame, k: int = 10) -> DataFrame:
    """The k makers with the most clean rows, from any counts of those; ties by maker in code-point order."""
    per_maker = counts.groupBy("maker").agg(F.sum("registration_count").cast("long").alias("registrations"))
    return per_maker.orderBy(F.desc("registrations"), F.asc("maker")).limit(k)


def load_profile(spark: SparkSession, staged: Staged) -> DataFrame:
    """Row counts through the load: raw and clean per file year, and per written table."""
    rows = []
    for year in sorted(staged.choice.chosen):
        rows.append(("raw", str(year), staged.choice.rows[year], None))
        rows.append(("clean", str(year), staged.counts.after_by_year.get(year, 0), None))
    table_rows = {name: df.count() for name, df in staged.tables.items()}
    for name in TABLES:
        pct = 100.0 * table_rows[name] / staged.counts.after if name == "fact_registration" else None
        rows.append(("table", name, table_rows[name], pct))
    return spark.createDataFrame(rows, "stage STRING, name STRING, rows BIGINT, pct DOUBLE")




# DuckDB statements of the load's results over the source tables by name.
def _load_sql(start: int, end: int) -> dict[str, str]:
    from platestar.operators.star import warehouse_sql

    return warehouse_sql(start, end)


LOAD_WAREHOUSE_SQL = _load_sql(2019, 2026)["fact_registration"]
SCHEDULED_REFRESH_SQL = f"""
WITH {", ".join(f"{name} AS ({query})" for name, query in _load_sql(2019, 2026).items() if name in TABLES)}
SELECT registration_key, full_date, year, quarter_name, month_name, month_year, month_year_sort,
       maker, model, state, colour, fuel, registration_count
FROM fact_registration JOIN dim_date USING (date_key) JOIN dim_model USING (model_key) JOIN dim_state USING (state_key)
JOIN dim_colour USING (colour_key) JOIN dim_fuel USING (fuel_key)
"""
LOAD_WAREHOUSE_TRANSACTION_GRAIN_SQL = _load_sql(2019, 2026)["fact_transactions"]
RELOAD_YEAR_RANGE_SQL = _load_sql(2023, 2026)["fact_registration"]
DRY_RUN_FACT_PREVIEW_SQL = f"SELECT * FROM ({LOAD_WAREHOUSE_SQL}) WHERE registration_key <= 10"


def _clean_sql() -> str:
    from platestar.operators.cleaning import CLEAN_REGISTRATIONS_SQL

    return CLEAN_REGISTRATIONS_SQL


def _raw_sql() -> str:
    from platestar.sources.raw import EXTRACT_YEARS_SQL

    return EXTRACT_YEARS_SQL


DRY_RUN_TOP_MAKERS_SQL = f"""
SELECT maker, COUNT(*) AS registrations FROM ({_clean_sql()})
GROUP BY maker ORDER BY registrations DESC, maker LIMIT 10
"""

RECONCILE_COUNTS_SQL = f"""
SELECT (SELECT COUNT(*) FROM ({_clean_sql()})) AS source_rows,
       COUNT(*) AS fact_rows, CAST(SUM(registration_count) AS BIGINT) AS fact_total,
       CAST(SUM(registration_count) AS BIGINT) = (SELECT COUNT(*) FROM ({_clean_sql()})) AS matched
FROM ({LOAD_WAREHOUSE_SQL})
"""

LOAD_PROFILE_SQL = f"""
WITH raw AS (SELECT file_year, COUNT(*) AS n FROM ({_raw_sql()}) GROUP BY file_year),
clean AS (SELECT file_year, COUNT(*) AS n FROM ({_clean_sql()}) GROUP BY file_year),
total AS (SELECT COUNT(*) AS n FROM ({_clean_sql()}))
SELECT 'raw' AS stage, CAST(file_year AS VARCHAR) AS name, n AS rows, CAST(NULL AS DOUBLE) AS pct FROM raw
UNION ALL
SELECT 'clean', CAST(raw.file_year AS VARCHAR), COALESCE(clean.n, 0), CAST(NULL AS DOUBLE)
FROM raw LEFT JOIN clean ON raw.file_year = clean.file_year
UNION ALL
""" + "\nUNION ALL\n".join(
    f"SELECT 'table', '{t}', (SELECT COUNT(*) FROM ({q})), "
    + (
        f"CAST(100.0 * (SELECT COUNT(*) FROM ({q})) / (SELECT n FROM total) AS DOUBLE)"
        if t == "fact_registration"
        else "CAST(NULL AS DOUBLE)"
    )
    for t, q in _load_sql(2019, 2026).items()
    if t in TABLES
)


def _raw_maker_monthly_sql() -> str:
    from platestar.plans.views import MAKER_MONTHLY_SQL

    tables = _load_sql(2019, 2026)
    ctes = ",\n".join(f"{t} AS ({tables[t]})" for t in ("dim_date", "dim_model", "fact_registration"))
    body = MAKER_MONTHLY_SQL.strip()
    assert body.startswith("WITH ")
    return f"WITH {ctes},\n{body[len('WITH '):]}"


RAW_MAKER_MONTHLY_SHARE_SQL = _raw_maker_monthly_sql()


def partitioned_fact_summary(spark: SparkSession, path: str) -> DataFrame:
    """Per year of a year-partitioned fact: its rows and registrations (read back from storage)."""
    fact = spark.read.parquet(path)
    return fact.groupBy(F.col("year").cast("int").alias("year")).agg(
        F.count(F.lit(1)).alias("fact_rows"), F.sum("registration_count").cast("long").alias("registrations")
    )


def read_fact_year(spark: SparkSession, path: str, year: int) -> DataFrame:
    """One year of a year-partitioned fact; only that year's folder is listed and read."""
    return spark.read.parquet(path).where(F.col("year") == year).drop("year")
