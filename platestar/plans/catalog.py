"""Publishing a written warehouse to SQL clients through the Spark catalog.

``register_report_views`` creates the database if it is absent, points one
external table at each of the six written tables, and creates or replaces the
six report views.  The views are Spark SQL over those tables and return the
same rows as the DataFrame plans in ``plans.views``; clients connected to the
catalog query them by name.  The tables are external, so dropping and
recreating them to follow a new warehouse version never touches the data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from platestar.operators.quality import FACT_REFERENCES
from platestar.plans.views import FLAT_COLUMNS
from platestar.sources.warehouse import ATTRIBUTE_TABLE, TABLES, fact_years, table_folders

VIEW_NAMES = (
    "vw_registrations",
    "vw_maker_monthly",
    "vw_focus_model_yoy",
    "vw_state_penetration",
    "vw_fuel_mix",
    "vw_dq_checks",
)


def _pct(a: str, b: str) -> str:
    """100 * a / b rounded to 2 places, halves away from zero, in integer arithmetic."""
    return (
        f"CAST(CASE WHEN ({b}) <> 0 THEN sign({a}) * sign({b}) * "
        f"((abs({a}) * 20000 + abs({b})) div (abs({b}) * 2)) / 100.0 END AS DOUBLE)"
    )


def _flat_select(db: str) -> str:
    """Every fact row with the labels that ``views.FLAT_COLUMNS`` names, joined over the known references."""
    columns = ", ".join(f"{ATTRIBUTE_TABLE.get(name, 'fact_registration')}.{name}" for name in FLAT_COLUMNS)
    joins = " ".join(
        f"JOIN {db}.{dim} ON fact_registration.{key} = {dim}.{dim_key}" for key, dim, dim_key in FACT_REFERENCES
    )
    return f"SELECT {columns} FROM {db}.fact_registration {joins}"


def view_statements(db: str, focus: str) -> dict[str, str]:
    """The SELECT of every report view over the tables of database ``db``."""
    q = focus.replace("'", "''")
    f, d, m = f"{db}.fact_registration", f"{db}.dim_date", f"{db}.dim_model"
    s, fu = f"{db}.dim_state", f"{db}.dim_fuel"
    return {
        "vw_registrations": _flat_select(db),
        "vw_maker_monthly": f"""
SELECT year, month_number, month_year, month_year_sort, maker, registrations,
       {_pct("registrations", "SUM(registrations) OVER (PARTITION BY month_year_sort)")} AS market_share_pct
FROM (SELECT d.year, d.month_number, d.month_year, d.month_year_sort, m.maker,
             CAST(SUM(f.registration_count) AS BIGINT) AS registrations
      FROM {f} f JOIN {d} d ON f.date_key = d.date_key JOIN {m} m ON f.model_key = m.model_key
      GROUP BY d.year, d.month_number, d.month_year, d.month_year_sort, m.maker)""",
        "vw_focus_model_yoy": f"""
SELECT year, model, registrations, prior_year,
       {_pct("registrations - prior_year", "prior_year")} AS yoy_growth_pct, rank_in_year
FROM (SELECT year, model, registrations,
             LAG(registrations) OVER (PARTITION BY model ORDER BY year) AS prior_year,
             CAST(RANK() OVER (PARTITION BY year ORDER BY registrations DESC) AS INT) AS rank_in_year
      FROM (SELECT d.year, m.model, CAST(SUM(f.registration_count) AS BIGINT) AS registrations
            FROM {f} f JOIN {d} d ON f.date_key = d.date_key JOIN {m} m ON f.model_key = m.model_key
            WHERE m.maker = '{q}' GROUP BY d.year, m.model))""",
        "vw_state_penetration": f"""
SELECT year, state, total_registrations, focus_registrations,
       {_pct("focus_registrations", "total_registrations")} AS focus_share_pct
FROM (SELECT d.year, s.state, CAST(SUM(f.registration_count) AS BIGINT) AS total_registrations,
             CAST(SUM(CASE WHEN m.maker = '{q}' THEN f.registration_count ELSE 0 END) AS BIGINT) AS focus_registrations
      FROM {f} f JOIN {d} d ON f.date_key = d.date_key JOIN {m} m ON f.model_key = m.model_key
      JOIN {s} s ON f.state_key = s.state_key GROUP BY d.year, s.state)""",
        "vw_fuel_mix": f"""
SELECT year, fuel, registrations,
       {_pct("registrations", "SUM(registrations) OVER (PARTITION BY year)")} AS pct_of_year
FROM (SELECT d.year, fu.fuel, CAST(SUM(f.registration_count) AS BIGINT) AS registrations
      FROM {f} f JOIN {d} d ON f.date_key = d.date_key JOIN {fu} fu ON f.fuel_key = fu.fuel_key
      GROUP BY d.year, fu.fuel)""",
        "vw_dq_checks": f"""
SELECT 'Fact row count' AS check_name, CASE WHEN COUNT(*) > 0 THEN CAST(COUNT(*) AS STRING) END AS result FROM {f}
UNION ALL
SELECT 'Total registrations', CAST(SUM(registration_count) AS STRING) FROM {f}
UNION ALL
SELECT 'Orphaned model keys', CASE WHEN COUNT(*) > 0 THEN CAST(COUNT_IF(m.model_key IS NULL) AS STRING) END
FROM {f} f LEFT JOIN (SELECT DISTINCT model_key FROM {m}) m ON f.model_key = m.model_key
UNION ALL
SELECT 'Date range', CONCAT(CAST(MIN(full_date) AS STRING), ' 00:00:00 to ', CAST(MAX(full_date) AS STRING), ' 00:00:00')
FROM {d}
UNION ALL
SELECT 'Distinct makers', CASE WHEN COUNT(*) > 0 THEN CAST(COUNT(DISTINCT maker) AS STRING) END FROM {m}""",
    }


def register_tables(spark: SparkSession, location: str, db: str, db_location: str | None = None) -> None:
    """Create ``db`` if absent and point its six tables at the warehouse folder ``location``."""
    where = f" LOCATION '{db_location}'" if db_location else ""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {db}{where}")
    folders = table_folders(spark, location)
    for name in TABLES:
        spark.sql(f"DROP TABLE IF EXISTS {db}.{name}")
        first = folders[name][0]
        if len(folders[name]) == 1 and not first.rsplit("/", 1)[1].startswith("year="):
            spark.sql(f"CREATE TABLE {db}.{name} USING parquet LOCATION '{first}'")
            if any(col.isPartition for col in spark.catalog.listColumns(f"{db}.{name}")):
                spark.sql(f"MSCK REPAIR TABLE {db}.{name}")
            continue
        # Years of the fact that lie in several versions.
        columns = ", ".join(f"{field.name} {field.dataType.simpleString()}" for field in spark.read.parquet(first).schema)
        spark.sql(f"CREATE TABLE {db}.{name} ({columns}, year INT) USING parquet PARTITIONED BY (year) LOCATION '{first.rsplit('/', 1)[0]}'")
        for year, folder in fact_years(spark, location).items():
            value = year.removeprefix("year=")
            spark.sql(f"ALTER TABLE {db}.{name} ADD PARTITION (year={value if value.isdigit() else 'NULL'}) LOCATION '{folder}'")


def register_report_views(
    spark: SparkSession, location: str, db: str, focus: str, db_location: str | None = None
) -> DataFrame:
    """Create or replace the six report views over the warehouse at ``location``.

    Returns one row per view: its name and its column names in order.
    """
    register_tables(spark, location, db, db_location)
    rows = []
    for name, select in view_statements(db, focus).items():
        spark.sql(f"CREATE OR REPLACE VIEW {db}.{name} AS {select}")
        rows.append((name, spark.table(f"{db}.{name}").columns))
    return spark.createDataFrame(rows, "view_name STRING, columns ARRAY<STRING>")
