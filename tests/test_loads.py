"""Loads, sources and measures when something is missing, unreadable or empty."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F
from platestar.functions.dates import parse_registration_date
from platestar.operators import quality
from platestar.plans import load, reports
from platestar.sources import landing, raw
from platestar.sources.warehouse import Star, current_location, read_star


@pytest.fixture()
def feed(spark, data_dir, tmp_root):
    """A small copy of the three source tables that a test may damage."""
    for table in raw.SOURCE_TABLES:
        rows = spark.read.parquet(f"{data_dir}/sf0.001/{table}.parquet")
        rows.limit(400).write.parquet(f"{tmp_root}/feed/{table}.parquet")
    return f"{tmp_root}/feed"


def damage(spark, folder: str) -> None:
    """Replace a table by text that no Parquet reader understands; made up for the test."""
    spark.createDataFrame([("not parquet",)], "v string").coalesce(1).write.mode("overwrite").text(folder)


def test_an_unreadable_source_stops_the_load_and_keeps_the_old_warehouse(spark, feed, tmp_root):
    load.load_warehouse(spark, feed, f"{tmp_root}/warehouse", 2018, 2026)
    before = current_location(spark, f"{tmp_root}/warehouse")
    damage(spark, f"{feed}/registrations.parquet")
    with pytest.raises(Exception):
        load.load_warehouse(spark, feed, f"{tmp_root}/warehouse", 2018, 2026)
    assert current_location(spark, f"{tmp_root}/warehouse") == before


def test_a_failed_gate_writes_nothing(spark, feed, tmp_root, monkeypatch):
    def fail(*_):
        raise quality.GateError("made to fail")

    monkeypatch.setattr(load, "require_unique_keys", fail)
    with pytest.raises(quality.GateError):
        load.load_warehouse(spark, feed, f"{tmp_root}/none", 2018, 2026)
    from platestar.session import path_exists

    assert not path_exists(spark, f"{tmp_root}/none")


def test_landed_years_need_no_source(spark, feed, tmp_root):
    years = sorted(raw.select_sources(spark, feed, 2018, 2026).chosen)
    first = landing.land_yearly_sources(spark, feed, f"{tmp_root}/landed", years[0], years[0])
    again = landing.land_yearly_sources(spark, f"{tmp_root}/gone", f"{tmp_root}/landed", years[0], years[0])
    assert again.landed == first.landed and again.reused == [years[0]]


def test_times_of_day_must_exist(spark):
    texts = ["2023-01-01 23:59", "2023-01-01 24:00", "2023-01-01 99:99", "2023-01-01 7:05:09.5", "2023-01-01T10:60"]
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select(parse_registration_date("t").alias("d")).collect()
    assert [r["d"] is not None for r in rows] == [True, False, False, True, False]


def test_timestamps_keep_their_text_in_any_time_zone(spark):
    day = dt.datetime(2024, 3, 10, 2, 30)  # skipped by the clocks of New York
    rows = spark.createDataFrame([(day, "m", "n", "s", 2024)], "date_reg timestamp_ntz, maker string, model string, state string, file_year int")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        assert raw.conform(rows, "registrations").first()["date_reg"] == "2024-03-10 02:30:00"
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


@pytest.fixture(scope="module")
def star(spark, data_dir):
    return read_star(spark, f"{data_dir}/sf0.001")


def test_kpi_summary_has_one_row_on_an_empty_fact(star):
    tables = {**star.tables, "fact_registration": star.fact.limit(0)}
    rows = reports.kpi_summary(Star(tables, star.small)).collect()
    assert len(rows) == 1 and rows[0]["total"] is None


def test_strict_gates_fail_on_repeated_keys_and_orphans(spark, data_dir, star):
    fact = star.fact.limit(5)
    twice = {**star.tables, "fact_registration": fact.union(fact)}
    with pytest.raises(quality.GateError):
        quality.require_unique_keys(quality.table_key_report(twice))
    lost = {**star.tables, "fact_registration": fact.withColumn("model_key", F.lit(-1).cast("bigint"))}
    with pytest.raises(quality.GateError, match="model_key"):
        quality.require_no_orphans(quality.orphan_report(lost))
