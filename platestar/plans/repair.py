"""Repair of a warehouse whose fact was left damaged, without reading the raw feed.

An interrupted reload can leave fact rows whose keys lead to no dimension row, and the
same combination of keys several times.  ``repair_fact`` sets the former aside, adds up
the latter and numbers the rest anew.  The dimensions stay as they are: the new
version refers to their files.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from platestar.operators.keys import number_rows
from platestar.operators.quality import FACT_REFERENCES, GateError
from platestar.operators.star import FACT_KEYS
from platestar.sources.warehouse import DIMENSION_TABLES, FACT_COLUMNS, Star, new_version, table_folders, table_path, write_star

QUARANTINE = "fact_quarantine"


@dataclass(frozen=True)
class Repaired:
    """The new version, its fact, and all rows in its quarantine."""

    version: str
    fact: DataFrame
    quarantine: DataFrame


def split_resolved(star: Star) -> tuple[DataFrame, DataFrame]:
    """Fact rows whose five keys all lead to a dimension row, and all others, both unchanged."""
    fact = star.fact.select(*FACT_COLUMNS)
    resolved = F.lit(True)
    for key, table, dim_key in FACT_REFERENCES:
        members = star.dim(table).select(F.col(dim_key).alias(key), F.lit(True).alias(f"_has_{key}")).distinct()
        fact = fact.join(F.broadcast(members) if table in star.small else members, key, "left")
        resolved &= F.col(f"_has_{key}").isNotNull()
    return fact.where(resolved).select(*FACT_COLUMNS), fact.where(~resolved).select(*FACT_COLUMNS)


def _total(fact: DataFrame) -> int:
    return fact.agg(F.sum("registration_count")).first()[0] or 0


def repair_fact(spark: SparkSession, star: Star, warehouse: str) -> Repaired:
    """Write the repaired fact and its quarantine as a new version of ``warehouse``.

    One row per combination of keys, numbered from 1 in the order of the keys.  Nothing is
    committed unless repaired and quarantined registrations add up to the old total.  A
    quarantine that the old version has already is kept and added to.  Repairing a sound
    fact changes nothing but the version.
    """
    if star.location is None:
        raise ValueError("only a whole warehouse can be repaired, not a selection from it")
    kept, lost = split_resolved(star)
    merged = kept.groupBy(*FACT_KEYS).agg(F.sum("registration_count").cast("long").alias("registration_count"))
    fact = number_rows(merged, list(FACT_KEYS), "registration_key").select(*[F.col(c).cast("long").alias(c) for c in FACT_COLUMNS])
    version = new_version(warehouse)
    lost.write.parquet(table_path(version, QUARANTINE))
    lost = spark.read.parquet(table_path(version, QUARANTINE))
    old, repaired, aside = _total(star.fact), _total(fact), _total(lost)
    if repaired + aside != old:
        raise GateError(f"nothing replaced: {repaired} repaired and {aside} quarantined registrations, but {old} before")
    folders = table_folders(spark, star.location)
    aside_folders = [*folders.get(QUARANTINE, []), table_path(version, QUARANTINE)]
    reused = {**{name: folders[name] for name in DIMENSION_TABLES}, QUARANTINE: aside_folders}
    write_star(spark, warehouse, {"fact_registration": fact}, fact_in_key_order=True, kept=reused, version=version)
    return Repaired(version, fact, spark.read.parquet(*aside_folders))


REPAIR_WAREHOUSE_SQL = """
SELECT ROW_NUMBER() OVER (ORDER BY date_key, model_key, state_key, colour_key, fuel_key) AS registration_key,
       date_key, model_key, state_key, colour_key, fuel_key, CAST(SUM(registration_count) AS BIGINT) AS registration_count
FROM fact_registration
WHERE date_key IN (SELECT date_key FROM dim_date) AND model_key IN (SELECT model_key FROM dim_model)
  AND state_key IN (SELECT state_key FROM dim_state) AND colour_key IN (SELECT colour_key FROM dim_colour)
  AND fuel_key IN (SELECT fuel_key FROM dim_fuel)
GROUP BY date_key, model_key, state_key, colour_key, fuel_key
"""
