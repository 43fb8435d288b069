"""Versions that keep files of earlier ones: refreshing one year, and repairing the fact."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from platestar.operators.quality import GateError
from platestar.plans import catalog, load, refresh, repair
from platestar.sources.warehouse import Star, committed_versions, fact_years, read_star, write_star
from tests import fixtures
from tests.test_sinks import multiset


@pytest.fixture()
def loaded(spark, tmp_path):
    root = fixtures.write_feed(spark, str(tmp_path / "feed"))
    load.load_warehouse(spark, root, str(tmp_path / "wh"), fixtures.START, fixtures.END)
    return root, str(tmp_path / "wh")


def test_refresh_writes_only_its_year(spark, loaded):
    root, warehouse = loaded
    star = read_star(spark, warehouse)
    done = refresh.refresh_year(spark, root, star, 2024, warehouse)
    before, after = fact_years(spark, star.location), fact_years(spark, done.version)
    assert before.keys() == after.keys() and {y for y in after if after[y] != before[y]} == {"year=2024"}
    merged = read_star(spark, warehouse)
    assert merged.location == done.version
    assert multiset(refresh.flattened_counts(merged)) == multiset(refresh.flattened_counts(star))
    assert merged.fact.count() == merged.fact.select("registration_key").distinct().count() == star.fact.count()
    catalog.register_report_views(spark, done.version, "platestar_test_years", "Acme", db_location=f"{warehouse}-db")
    flat = spark.table("platestar_test_years.vw_registrations")
    assert flat.agg(F.sum("registration_count")).first()[0] == 14
    assert flat.where("year = 2024").count() == star.fact.where("date_key div 10000 = 2024").count()


def damaged(star: Star) -> Star:
    """A made-up half-done reload: some rows twice, one key without a model, one null."""
    fact = star.fact
    first = fact.where("registration_key <= 3")
    lost = fact.where("registration_key = 4").withColumn("model_key", F.lit(99).cast("long"))
    nothing = fact.where("registration_key = 5").withColumn("fuel_key", F.lit(None).cast("long"))
    return Star({**star.tables, "fact_registration": fact.union(first).union(lost).union(nothing)}, star.small)


def test_repair_restores_the_fact_and_keeps_what_it_sets_aside(spark, loaded, tmp_path):
    _, warehouse = loaded
    star = read_star(spark, warehouse)
    broken = str(tmp_path / "broken")
    write_star(spark, broken, damaged(star).tables)
    done = repair.repair_fact(spark, read_star(spark, broken), broken)
    doubled = star.fact.withColumn("registration_count", F.expr("if(registration_key <= 3, 2, 1) * registration_count"))
    fixed = read_star(spark, broken)
    assert fixed.location == done.version and multiset(fixed.fact) == multiset(doubled)
    assert {(r["model_key"] == 99, r["fuel_key"] is None) for r in done.quarantine.collect()} == {(True, False), (False, True)}
    assert multiset(fixed.dim("dim_model")) == multiset(star.dim("dim_model"))
    again = repair.repair_fact(spark, fixed, broken)
    assert multiset(read_star(spark, broken).fact) == multiset(doubled)
    assert multiset(again.quarantine) == multiset(done.quarantine)


def test_nothing_is_committed_when_totals_differ(spark, loaded, monkeypatch):
    _, warehouse = loaded
    monkeypatch.setattr(repair, "split_resolved", lambda star: (star.fact.limit(3), star.fact.limit(0)))
    versions = committed_versions(spark, warehouse)
    with pytest.raises(GateError, match="nothing replaced"):
        repair.repair_fact(spark, read_star(spark, warehouse), warehouse)
    assert committed_versions(spark, warehouse) == versions
