"""Refreshing every dataset behind the three report pages in one run.

Most datasets need months, not days.  The fact is therefore summed once into a
monthly cube (month x model x state x colour x fuel), staged in the shared
folder, and the month-level datasets all read the cube instead of the fact.
In the cube a month is represented by its first calendar day's key, so the
cube joins the same date dimension and the report plans run on it unchanged;
fact rows whose date key has no calendar day keep their own key and stay
unresolved, exactly as in the fact.  The KPI cards compare partial periods day
by day and read the day-level star.

The model-detail page is refreshed for every model of the focus maker (the
drill-through targets): trend per month and leading states, ranked per model.
Each dataset is written to ``<out>/<version>/<page>/<dataset>.parquet``.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from platestar.plans import reports
from platestar.session import staging_dir, touch
from platestar.sources.warehouse import FACT_COLUMNS, Star


def monthly_cube(star: Star) -> Star:
    """The star with its fact summed per month, model, state, colour and fuel (staged)."""
    spark = star.spark()
    month_day = star.dim("dim_date").groupBy("month_year_sort").agg(F.min("date_key").alias("_month_key"))
    days = star.dim("dim_date").select("date_key", "month_year_sort").join(F.broadcast(month_day), "month_year_sort")
    fact = star.fact.join(F.broadcast(days) if "dim_date" in star.small else days, "date_key", "left")
    cube = fact.groupBy(
        F.coalesce(F.col("_month_key"), F.col("date_key")).alias("date_key"),
        "model_key", "state_key", "colour_key", "fuel_key",
    ).agg(F.sum("registration_count").cast("long").alias("registration_count"))
    path = staging_dir(spark, "monthly-cube")
    cube.select(F.lit(0).cast("long").alias("registration_key"), *FACT_COLUMNS[1:]).write.parquet(path)
    tables = dict(star.tables)
    tables["fact_registration"] = spark.read.parquet(path)
    return Star(tables, star.small)


def model_detail(star: Star, focus: str, n: int, exclude: Sequence[str]) -> dict[str, DataFrame]:
    """Drill-through datasets for every focus model: monthly trend and top states."""
    models = star.dim("dim_model").where(F.col("maker") == focus).select("model_key", "maker", "model")
    rows = star.fact.join(F.broadcast(models) if "dim_model" in star.small else models, "model_key")
    trend = (
        star.join_dims(rows, ["dim_date"])
        .groupBy("maker", "model", "month_year_sort", "month_year")
        .agg(F.sum("registration_count").cast("long").alias("registrations"))
    )
    per_state = (
        star.join_dims(rows, ["dim_state"])
        .where(~F.col("state").isin(list(exclude)))
        .groupBy("maker", "model", "state")
        .agg(F.sum("registration_count").cast("long").alias("registrations"))
    )
    rank = F.row_number().over(Window.partitionBy("maker", "model").orderBy(F.desc("registrations"), F.asc("state")))
    top = per_state.select("*", rank.cast("int").alias("rank")).where(F.col("rank") <= n)
    return {"model_monthly_trend": trend, "model_top_states": top.select("maker", "model", "rank", "state", "registrations")}


def refresh_dashboard(
    spark: SparkSession,
    star: Star,
    out: str,
    focus: str,
    exclude: Sequence[str] = (),
    top_states: int = 5,
) -> DataFrame:
    """Write every page's datasets as one new version under ``out``; return (page, dataset, rows)."""
    cube = monthly_cube(star)
    pages = {
        "overview": {
            "kpi_summary": reports.kpi_summary(star),
            "monthly_trend": reports.monthly_trend(cube),
            "top_makers": reports.top_makers(cube, 10),
            "fuel_trend": reports.fuel_trend(cube),
            "registrations_by_state": reports.registrations_by_state(cube, exclude),
        },
        "focus": {
            "focus_share_trend": reports.focus_share_trend(cube, focus),
            "focus_model_mix": reports.focus_model_mix(cube, focus),
            "focus_share_by_state": reports.focus_share_by_state(cube, focus, exclude),
            "focus_colour_preference": reports.focus_colour_preference(cube, focus),
        },
        "model_detail": model_detail(cube, focus, top_states, exclude),
    }
    stamp = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%d%H%M%S%f")
    version = f"{out.rstrip('/')}/v-{stamp}-{uuid.uuid4().hex[:8]}"
    written = []
    for page, datasets in pages.items():
        for name, df in datasets.items():
            path = f"{version}/{page}/{name}.parquet"
            df.write.parquet(path)
            written.append((page, name, spark.read.parquet(path).count()))
    touch(spark, f"{version}/_COMMITTED")
    return spark.createDataFrame(written, "page STRING, dataset STRING, rows BIGINT")
