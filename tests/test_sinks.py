"""Writing and publishing: landing, JDBC export, catalog views, partitioned fact, year refresh."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from platestar.plans import catalog, load, refresh
from platestar.sources import landing
from platestar.sources.warehouse import read_star, write_fact_layout
from tests import fixtures


def multiset(df):
    return sorted((tuple(r) for r in df.collect()), key=lambda r: tuple((v is not None, str(v)) for v in r))


@pytest.fixture(scope="module")
def small_root(data_dir):
    return f"{data_dir}/sf0.001"


def test_landing_reuses_copies_unless_refreshed(spark, small_root, tmp_path):
    target = str(tmp_path / "landing")
    first = landing.land_yearly_sources(spark, small_root, target, 2019, 2026)
    assert first.reused == [] and first.skipped == []
    source_rows = {
        y: spark.read.parquet(f"{small_root}/{t}.parquet").where(F.col("file_year") == y).count()
        for y, t, _ in first.landed
    }
    assert {y: n for y, _, n in first.landed} == source_rows
    assert {y: t for y, t, _ in first.landed}[2019] == "registrations_legacy"
    second = landing.land_yearly_sources(spark, small_root, target, 2019, 2026, refresh=[2026])
    assert sorted(second.reused) == [y for y in range(2019, 2026)]
    assert second.landed == first.landed
    copy = landing.read_landed(spark, target, 2023)
    original = spark.read.parquet(f"{small_root}/registrations_csv.parquet").where(F.col("file_year") == 2023)
    assert copy.columns == original.columns
    assert multiset(copy) == multiset(original)


def test_unfinished_copy_is_not_trusted(spark, small_root, tmp_path):
    target = str(tmp_path / "landing")
    # A copy without its marker, as a stopped run would leave it.
    spark.range(3).write.parquet(f"{target}/2020/v-00000000000000000000-deadbeef")
    out = landing.land_yearly_sources(spark, small_root, target, 2020, 2020)
    assert out.reused == [] and out.landed[0][2] > 3


def test_partitioned_fact_layout(spark, small_root, tmp_path):
    star = read_star(spark, small_root)
    path = str(tmp_path / "fact")
    write_fact_layout(star.fact, path)
    years = sorted(n for n in os.listdir(path) if n.startswith("year="))
    expected_years = sorted(
        {f"year={r['y']}" for r in star.fact.select((F.col("date_key") / 10000).cast("int").alias("y")).collect()}
    )
    assert years == expected_years
    summary = {r["year"]: (r["fact_rows"], r["registrations"]) for r in load.partitioned_fact_summary(spark, path).collect()}
    assert sum(v[0] for v in summary.values()) == star.fact.count()
    one_year = load.read_fact_year(spark, path, 2024)
    plan = one_year._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(year" in plan and "(year#" in plan
    assert multiset(one_year.select(*star.fact.columns)) == multiset(
        star.fact.where((F.col("date_key") >= 20240101) & (F.col("date_key") <= 20241231))
    )


def test_year_refresh_replaces_only_that_year(spark, tmp_path):
    root = fixtures.write_feed(spark, str(tmp_path / "feed"))
    version, staged = load.load_warehouse(spark, root, str(tmp_path / "wh"), fixtures.START, fixtures.END)
    star = read_star(spark, str(tmp_path / "wh"))
    merged = refresh.refresh_year(spark, root, star, 2024, str(tmp_path / "merged"))
    after = refresh.flattened_counts(read_star(spark, merged.version))
    before = refresh.flattened_counts(star)
    # The year's file is unchanged, so the merge reproduces the same labelled counts.
    assert multiset(after) == multiset(before)
    again = refresh.refresh_year(spark, root, read_star(spark, merged.version), 2024, str(tmp_path / "merged"))
    assert multiset(read_star(spark, again.version).fact) == multiset(read_star(spark, merged.version).fact)
    kept = read_star(spark, merged.version).fact.where((F.col("date_key") < 20240101) | (F.col("date_key") > 20241231))
    assert multiset(kept) == multiset(star.fact.where((F.col("date_key") < 20240101) | (F.col("date_key") > 20241231)))
    for name in ("dim_model", "dim_state", "dim_colour", "dim_fuel"):
        assert multiset(read_star(spark, merged.version).dim(name)) == multiset(star.dim(name))


def test_refresh_never_reuses_orphan_keys_for_new_members(spark, tmp_path):
    root = fixtures.write_feed(spark, str(tmp_path / "feed"))
    load.load_warehouse(spark, root, str(tmp_path / "wh"), fixtures.START, fixtures.END)
    star = read_star(spark, str(tmp_path / "wh"))
    # Drop the member 'Bmw 320I' (key 3) and point one 2023 fact row at key 9,
    # which no dimension row has: the merge of 2024 must add 'Bmw 320I' back
    # under a key above 9, and the orphan row must stay an orphan.
    tables = dict(star.tables)
    tables["dim_model"] = star.dim("dim_model").where(F.col("model_key") != 3)
    first_2023 = star.fact.where(F.col("date_key") < 20240101).agg(F.min("registration_key")).first()[0]
    tables["fact_registration"] = star.fact.withColumn(
        "model_key", F.when(F.col("registration_key") == first_2023, F.lit(9)).otherwise(F.col("model_key"))
    )
    damaged = type(star)(tables, star.small)
    merged = refresh.refresh_year(spark, root, damaged, 2024, str(tmp_path / "merged"))
    models = {(r["maker"], r["model"]): r["model_key"] for r in read_star(spark, merged.version).dim("dim_model").collect()}
    assert models[("Bmw", "320I")] > 9
    fact = read_star(spark, merged.version).fact
    assert fact.where(F.col("model_key") == 9).count() == 1
