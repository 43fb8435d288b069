"""The cleaned feed as a stored table, and what a reload would change in a warehouse.

``store_clean_feed`` writes every row of the feed once: clean rows for later
jobs, and rejected rows as they came with the reason.  Both are parts of one version,
which counts only once its marker exists, so they always come from the same run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from platestar.functions.dates import month_key
from platestar.functions.labels import LABEL_COLUMNS
from platestar.operators.cleaning import (
    CLEAN_COLUMNS,
    CLEAN_REGISTRATIONS_SQL,
    NOT_A_DATE,
    OUTSIDE_YEARS,
    PARSED,
    clean_registrations,
    parse_date_sql,
    rejection,
    require_rows,
    survey,
    with_parsed_date,
)
from platestar.operators.quality import GateError
from platestar.sources.raw import EXTRACT_YEARS_SQL
from platestar.sources.warehouse import Star, commit, current_location, new_version

FEED = "feed"
CLEAN, REJECTED = "clean", "rejected"
# Only rejected rows have the last two columns before the part.
STORED_SCHEMA = (
    f"date_reg DATE, {', '.join(f'{c} STRING' for c in LABEL_COLUMNS)}, file_year INT, date_text STRING, reason STRING, part STRING"
)


def store_clean_feed(spark: SparkSession, raw: DataFrame, folder: str, start: int, end: int) -> str:
    """Write clean and rejected rows of ``raw`` apart, as a new version under ``folder``; returns the version.

    Nothing is replaced unless both parts together have as many rows as the feed.
    """
    dictionary, counts = survey(raw, start, end)
    require_rows(counts, start, end)
    version = new_version(folder)
    clean = clean_registrations(raw, start, end, dictionary)
    clean.write.parquet(f"{version}/{FEED}/part={CLEAN}")
    rows = with_parsed_date(raw).withColumn("reason", rejection(start, end)).where("reason IS NOT NULL")
    text = F.col("date_reg").alias("date_text")
    rows = rows.select(F.col(PARSED).alias("date_reg"), text, *LABEL_COLUMNS, "file_year", "reason")
    rows.write.parquet(f"{version}/{FEED}/part={REJECTED}")
    written = {r["part"]: r["count"] for r in _parts(spark, version).groupBy("part").count().collect()}
    if sum(written.values()) != counts.before or written.get(CLEAN, 0) != counts.after:
        raise GateError(f"nothing replaced: {written} rows written, but {counts.after} clean ones of {counts.before} expected")
    commit(spark, version, {FEED: [f"{version}/{FEED}"]})
    return version


def _parts(spark: SparkSession, version: str) -> DataFrame:
    return spark.read.schema(STORED_SCHEMA).parquet(f"{version}/{FEED}")


def _stored(spark: SparkSession, folder: str) -> DataFrame:
    return _parts(spark, current_location(spark, folder))


def read_clean_feed(spark: SparkSession, folder: str) -> DataFrame:
    """The stored clean rows; rejected ones are not read."""
    return _stored(spark, folder).where(F.col("part") == CLEAN).select(*CLEAN_COLUMNS)


def read_rejected(spark: SparkSession, folder: str) -> DataFrame:
    """The stored rejected rows as the feed had them, each with its reason."""
    return _stored(spark, folder).where(F.col("part") == REJECTED).select(F.col("date_text").alias("date_reg"), *LABEL_COLUMNS, "file_year", "reason")


def warehouse_differences(counts: DataFrame, star: Star) -> DataFrame:
    """Months and models whose registrations differ between the feed and a warehouse.

    ``counts`` holds clean rows counted per ``date_reg``, ``maker`` and ``model``.  Fact rows
    whose keys lead nowhere count under null labels.  Both sides are stacked and summed
    once per month and model, where nulls are equal; neither side is joined to the other.
    """
    days = star.dim_for_join("dim_date").select("date_key", "month_year_sort")
    models = star.dim_for_join("dim_model").select("model_key", "maker", "model")
    fact = star.fact.groupBy("date_key", "model_key").agg(F.sum("registration_count").alias("n"))
    fact = fact.join(days, "date_key", "left").join(models, "model_key", "left")
    names = ["month_year_sort", "maker", "model"]
    known = fact.select(*names, F.lit(0).cast("long").alias("feed"), F.col("n").alias("warehouse"))
    fresh = counts.select(
        month_key("date_reg").alias("month_year_sort"), "maker", "model", F.col("registration_count").alias("feed"), F.lit(0).alias("warehouse")
    )
    sums = fresh.union(known).groupBy(*names).agg(
        F.sum("feed").cast("long").alias("feed_registrations"), F.sum("warehouse").cast("long").alias("warehouse_registrations")
    )
    difference = F.col("feed_registrations") - F.col("warehouse_registrations")
    return sums.withColumn("difference", difference).where("difference != 0")


STORE_CLEAN_FEED_SQL = f"""
SELECT date_reg, type, maker, model, colour, fuel, state, file_year,
       CASE WHEN day IS NULL THEN '{NOT_A_DATE}' ELSE '{OUTSIDE_YEARS}' END AS reason
FROM (SELECT *, {parse_date_sql("date_reg")} AS day FROM ({EXTRACT_YEARS_SQL}))
WHERE day IS NULL OR year(day) NOT BETWEEN 2019 AND 2026
"""

FEED_WAREHOUSE_DIFFERENCES_SQL = f"""
WITH sides AS (
  SELECT CAST(strftime(date_reg, '%Y%m') AS INTEGER) AS month_year_sort, maker, model, 1 AS feed, 0 AS warehouse
  FROM ({CLEAN_REGISTRATIONS_SQL})
  UNION ALL
  SELECT d.month_year_sort, m.maker, m.model, 0, f.registration_count
  FROM fact_registration f LEFT JOIN dim_date d ON f.date_key = d.date_key LEFT JOIN dim_model m ON f.model_key = m.model_key
)
SELECT month_year_sort, maker, model, CAST(SUM(feed) AS BIGINT) AS feed_registrations,
       CAST(SUM(warehouse) AS BIGINT) AS warehouse_registrations, CAST(SUM(feed) - SUM(warehouse) AS BIGINT) AS difference
FROM sides GROUP BY ALL HAVING SUM(feed) <> SUM(warehouse)
"""
