"""Names that cleaning leaves apart although they differ only in accents, punctuation or spacing.

Cleaning settles case, hyphens and white space.  ``Lumière`` and ``Lumiere`` or ``540 I`` and
``540I`` stay apart, and a maker split in two loses market share.  The report names such
values and the spelling that most registrations have, for someone to decide on.
"""

from __future__ import annotations

import unicodedata

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from platestar.functions.labels import LABEL_COLUMNS
from platestar.operators.cleaning import CLEAN_REGISTRATIONS_SQL, PARSED, label_map, rejection, with_parsed_date
from platestar.session import stage


def bare_name(text: str) -> str:
    """The letters and decimal digits of a name in lower case, without accents."""
    plain = "".join(c for c in unicodedata.normalize("NFD", text) if unicodedata.category(c)[0] != "M")
    return "".join(c for c in plain.lower() if unicodedata.category(c)[0] == "L" or unicodedata.category(c) == "Nd")


def _bare_names(names: pa.Array) -> pa.Array:
    return pa.array([bare_name(n) for n in names.to_pylist()], pa.string())


def missed_merges(raw: DataFrame, start: int, end: int) -> DataFrame:
    """Clean values of a column that share their bare name with another one, and the most frequent of them.

    Rows are counted per distinct raw label before anything is normalised or compared.  The
    counts are staged: else Spark would move the test for an empty bare name below them, and
    Python would see every label of every row instead of each clean value once.
    Only spellings of one name meet in a task.
    Values without a letter or digit are never compared.
    """
    kept = with_parsed_date(raw).where(rejection(start, end).isNull())
    values = label_map(kept).groupBy("column_name", "clean_value").agg(F.sum("rows").alias("registrations"))
    values = stage(values, "clean-values")
    keyed = values.withColumn("match_key", F.arrow_udf(_bare_names, "string")("clean_value")).where("match_key != ''")
    alike = Window.partitionBy("column_name", "match_key")
    ranked = alike.orderBy(F.desc("registrations"), "clean_value")
    found = keyed.withColumns({"suggested": F.first("clean_value").over(ranked), "n": F.count("*").over(alike)})
    return found.where("n > 1").select("column_name", "clean_value", "match_key", "registrations", "suggested")


def _values_sql() -> str:
    return " UNION ALL ".join(
        f"SELECT '{c}' AS column_name, {c} AS clean_value, COUNT(*) AS registrations FROM clean GROUP BY ALL" for c in LABEL_COLUMNS
    )


# DuckDB statement of the report.
MISSED_LABEL_MERGES_SQL = rf"""
WITH clean AS MATERIALIZED ({CLEAN_REGISTRATIONS_SQL}),
keyed AS (
  SELECT *, regexp_replace(lower(strip_accents(clean_value)), '[^\p{{L}}\p{{Nd}}]', '', 'g') AS match_key
  FROM ({_values_sql()})
)
SELECT column_name, clean_value, match_key, registrations,
       first_value(clean_value) OVER (PARTITION BY column_name, match_key ORDER BY registrations DESC, clean_value) AS suggested
FROM keyed WHERE match_key <> ''
QUALIFY COUNT(*) OVER (PARTITION BY column_name, match_key) > 1
"""
