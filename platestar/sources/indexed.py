"""The fact stored for lookups by date, model or state.

A sort by one key leaves the other keys scattered over the whole table.  Here each of the
three keys is cut into ranges that hold about equally many rows, the bits of the three range
numbers are interleaved, and rows are written in that order.  Rows that stand together are
then close in all three keys, so the smallest and largest values that Parquet keeps for every
page and row group rule most of them out, whichever key is asked for.  One stored copy serves
all three lookups.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from platestar.sources.warehouse import FACT_COLUMNS, Star

# Most selective first: its bits weigh most in the order of rows.
LOOKUP_KEYS = ("model_key", "state_key", "date_key")
# Each key is cut into 2 ** RANGE_BITS ranges.
RANGE_BITS = 4
# Rows whose smallest and largest keys are kept together.
PAGE_ROWS = 1024
# Most keys that a lookup hands to the scan; more are joined instead.
PUSHED_KEYS = 10


def _range_number(key: str, limits: list[float]) -> Column:
    """How many of the limits lie below the key."""
    number = F.lit(0)
    for limit in limits:
        number += F.coalesce((F.col(key) > F.lit(int(limit))).cast("int"), F.lit(0))
    return number


def interleaved(fact: DataFrame) -> Column:
    """Place of a fact row in the stored order, from the ranges that its three keys fall into.

    The limits of the ranges are approximate quantiles, from one pass over the three columns.
    A key that holds many rows has a range of its own.
    """
    parts = 1 << RANGE_BITS
    found = fact.approxQuantile(list(LOOKUP_KEYS), [i / parts for i in range(1, parts)], 0.01)
    numbers = [_range_number(key, sorted(set(limits))) for key, limits in zip(LOOKUP_KEYS, found)]
    place = F.lit(0)
    for bit in reversed(range(RANGE_BITS)):
        for number in numbers:
            place = place * 2 + F.shiftright(number, bit).bitwiseAND(F.lit(1))
    return place


def write_indexed_fact(fact: DataFrame, path: str) -> None:
    """Write every row of a fact once, unchanged, in the order that serves lookups by ``LOOKUP_KEYS``.

    Tasks take ranges of that order down to the single row's key, so neither a model nor a
    day with a large share of all rows ends in one task.
    """
    order = ["_place", *LOOKUP_KEYS, "registration_key"]
    placed = fact.select(*FACT_COLUMNS, interleaved(fact).alias("_place"))
    rows = placed.repartitionByRange(*order).sortWithinPartitions(*order).drop("_place")
    rows.write.option("parquet.page.row.count.limit", PAGE_ROWS).parquet(path)


def read_model(spark: SparkSession, path: str, star: Star, maker: str, model: str) -> DataFrame:
    """The stored fact rows of one model, named as in ``star``'s model dimension.

    The model's keys are looked up first and go to the scan as a filter, which skips the
    pages and row groups that can't hold them.  An unknown model has no rows.
    """
    fact = spark.read.parquet(path)
    wanted = star.dim("dim_model").where((F.col("maker") == maker) & (F.col("model") == model))
    wanted = wanted.where("model_key IS NOT NULL").select("model_key").distinct()
    keys = [r["model_key"] for r in wanted.limit(PUSHED_KEYS + 1).collect()]
    if len(keys) > PUSHED_KEYS:
        return fact.join(wanted, "model_key", "left_semi").select(*FACT_COLUMNS)
    return fact.where(F.col("model_key").isin(keys)).select(*FACT_COLUMNS)


# DuckDB statement of the lookup on the fact as given.
MODEL_LOOKUP_SQL = """
SELECT registration_key, date_key, model_key, state_key, colour_key, fuel_key, registration_count
FROM fact_registration
WHERE model_key IN (SELECT model_key FROM dim_model WHERE maker = 'Merbok' AND model = 'Layang X')
"""
