"""Cheap estimates over clean rows: distinct models per maker and over time, heavy-hitter models.

The first two are single aggregations with partial aggregation on the executors, so a
maker or model holding a third of all rows costs no more than any other.

* ``distinct_models_by_maker`` keeps one HyperLogLog++ sketch per maker
  (``approx_count_distinct``) with a 1% relative standard deviation, which keeps
  every maker's estimate well inside 5% of the exact distinct count while
  shuffling a fixed-size sketch per maker and partition instead of the models.
* ``heavy_hitter_models`` counts every (maker, model) pair exactly: partial
  aggregation leaves at most one row per pair and partition, so the shuffle is
  bounded by the number of distinct pairs, and the reported share is exact,
  which is within any stated error.
* ``monthly_model_sketches`` keeps one theta sketch of the (maker, model) pairs of every
  month.  Sketches merge, so the stored months answer for any period of whole months
  without another look at the feed.  A sketch is exact up to 16,384 pairs; above that
  its standard error is below 1%.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from platestar.functions.dates import month_key

# Relative standard deviation of the distinct-count sketches.
DISTINCT_RSD = 0.01

# A theta sketch keeps up to 2 ** THETA_SIZE distinct pairs.
THETA_SIZE = 14


def distinct_models_by_maker(clean: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Estimated number of distinct clean model labels of every maker."""
    return clean.groupBy("maker").agg(F.approx_count_distinct("model", rsd).cast("long").alias("est_models"))


def heavy_hitter_models(pairs: DataFrame, threshold: float) -> DataFrame:
    """(maker, model) pairs whose share of all clean rows is at least ``threshold``.

    ``pairs`` holds the staged count of every pair.  Their total is read as one
    number and the pairs are filtered against it; no task ever holds all pairs.
    """
    total = pairs.agg(F.sum("registration_count")).first()[0] or 0
    share = F.col("registration_count") / F.lit(float(total)) if total else F.lit(None).cast("double")
    return pairs.select("maker", "model", share.alias("est_share")).where(F.col("est_share") >= threshold)


def monthly_model_sketches(counts: DataFrame) -> DataFrame:
    """One row per month: ``month_year_sort`` and a sketch of its distinct (maker, model) pairs (``models``).

    ``counts`` holds one row or more per ``date_reg``, ``maker`` and ``model``.
    """
    pair = F.xxhash64("maker", "model")
    return counts.groupBy(month_key("date_reg").alias("month_year_sort")).agg(F.theta_sketch_agg(pair, THETA_SIZE).alias("models"))


def models_between(months: DataFrame, first: int, last: int) -> DataFrame:
    """Estimated number of distinct models from month ``first`` to ``last`` (yyyyMM), as one row ``models``."""
    merged = months.where(F.col("month_year_sort").between(first, last)).agg(F.theta_union_agg("models", THETA_SIZE).alias("models"))
    return merged.select(F.coalesce(F.theta_sketch_estimate("models"), F.lit(0)).alias("models"))


def models_on_market(months: DataFrame, span: int = 12) -> DataFrame:
    """Distinct models of each stored month, and of the ``span`` months that end with it.

    Every month's sketch is handed to the months whose span it lies in and merged there.
    """
    number = F.expr("month_year_sort div 100 * 12 + month_year_sort % 100 - 1")
    handed = months.select("models", F.posexplode(F.sequence(number, number + span - 1)).alias("ahead", "month"))
    own = F.max(F.when(F.col("ahead") == 0, F.theta_sketch_estimate("models")))
    merged = handed.groupBy("month").agg(own.alias("month_models"), F.theta_union_agg("models", THETA_SIZE).alias("year"))
    return merged.where("month_models IS NOT NULL").select(
        F.expr("CAST(month div 12 * 100 + month % 12 + 1 AS INT)").alias("month_year_sort"),
        "month_models",
        F.theta_sketch_estimate("year").alias("year_models"),
    )
