"""Recurring loads, the stored feed, and checks of a warehouse against its feed and its view."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from platestar import jobs
from platestar.operators import cleaning, merges
from platestar.operators.quality import GateError
from platestar.plans import acceptance, feed, load
from platestar.sources import landing, raw
from platestar.sources.warehouse import committed_versions, read_star
from tests import fixtures
from tests.test_sinks import multiset


@pytest.fixture(scope="module")
def root(spark, tmp_path_factory) -> str:
    return fixtures.write_feed(spark, str(tmp_path_factory.mktemp("feed")))


@pytest.fixture(scope="module")
def star(spark, root, tmp_path_factory):
    warehouse = str(tmp_path_factory.mktemp("loaded"))
    load.load_warehouse(spark, root, warehouse, fixtures.START, fixtures.END)
    return read_star(spark, warehouse)


def test_a_recurring_load_needs_only_the_sources_of_its_years(spark, root, star, tmp_path):
    landed, warehouse = str(tmp_path / "landed"), str(tmp_path / "wh")
    load.refresh_warehouse(spark, root, landed, warehouse, 2022, 2025, refresh=[2025])
    assert multiset(read_star(spark, warehouse).fact) == multiset(star.fact)
    # The year 2023 is gone from the sources; 2025 has one registration more.
    text = spark.createDataFrame(fixtures.TEXT_ROWS + [("2025-03-01", "jip", "BMW", "320I", "black", "diesel", "Johor", 2025)], spark.read.parquet(f"{root}/registrations_csv.parquet").schema)
    text.where("file_year = 2025").write.parquet(str(tmp_path / "now/registrations_csv.parquet"))
    _, staged = load.refresh_warehouse(spark, str(tmp_path / "now"), landed, warehouse, 2022, 2025, refresh=[2025])
    assert staged.choice.skipped == (2022,) and staged.counts.after == 15
    assert read_star(spark, warehouse).fact.agg(F.sum("registration_count")).first()[0] == 15


def test_unreadable_sources_are_not_landed_but_stop_a_load(spark, root, tmp_path):
    broken = tmp_path / "broken"
    (broken / "registrations.parquet").mkdir(parents=True)
    (broken / "registrations.parquet" / "part-0.parquet").write_text("made up for the test")
    fixtures.write_feed(spark, str(broken))
    done = landing.land_yearly_sources(spark, str(broken), str(tmp_path / "landed"), 2023, 2025)
    assert [year for year, _, _ in done.landed] == [2023, 2024, 2025]
    with pytest.raises(Exception, match="not a Parquet file"):
        load.refresh_warehouse(spark, str(broken), str(tmp_path / "other"), str(tmp_path / "wh"), 2023, 2025)


def test_every_row_is_stored_once(spark, root, tmp_path, monkeypatch):
    rows = raw.extract_years(spark, root, fixtures.START, fixtures.END, with_day=True)
    folder = str(tmp_path / "stored")
    feed.store_clean_feed(spark, rows, folder, fixtures.START, fixtures.END)
    assert multiset(feed.read_clean_feed(spark, folder)) == multiset(cleaning.clean_registrations(rows, fixtures.START, fixtures.END))
    label = ("Unknown", "ACME", "ZIP", "Unknown", "Unknown", "Johor", 2023)
    assert multiset(feed.read_rejected(spark, folder)) == [("2018-12-31", *label, "outside years"), ("not-a-date", *label, "not a date")]
    monkeypatch.setattr(feed, "rejection", lambda start, end: F.lit("not a date"))
    with pytest.raises(GateError, match="nothing replaced"):
        feed.store_clean_feed(spark, rows, folder, fixtures.START, fixtures.END)
    assert len(committed_versions(spark, folder)) == 1


def test_a_fresh_warehouse_does_not_differ_from_its_feed(spark, root, star):
    rows = raw.extract_years(spark, root, fixtures.START, fixtures.END, with_day=True)
    counts = cleaning.clean_row_counts(rows, fixtures.START, fixtures.END, ["date_reg", "maker", "model"])
    assert feed.warehouse_differences(counts, star).isEmpty()
    fewer = counts.where(F.col("date_reg") != dt.date(2025, 1, 10))
    assert multiset(feed.warehouse_differences(fewer, star)) == [(202501, "Acme", "Zip", 0, 1, -1)]


def test_measures_match_the_view_when_all_keys_resolve(star):
    checked = acceptance.kpi_check(star, "Acme").collect()
    assert len(checked) == 6 * 3 and all(r["matched"] for r in checked)
    lost = type(star)({**star.tables, "dim_colour": star.dim("dim_colour").where("colour != 'White'")}, star.small)
    assert not all(r["matched"] for r in acceptance.kpi_check(lost, "Acme").collect())


def test_names_are_compared_after_counting(spark, root):
    rows = raw.extract_years(spark, root, fixtures.START, fixtures.END, with_day=True)
    plan = merges.missed_merges(rows, fixtures.START, fixtures.END)._jdf.queryExecution().optimizedPlan().toString()
    # Python must see the counted values, not the labels of every row.
    assert "ArrowEvalPython" in plan and "Generate" not in plan


def test_only_rejected_rows_carry_their_date_text_and_reason(spark, root, tmp_path):
    rows = raw.extract_years(spark, root, fixtures.START, fixtures.END, with_day=True)
    version = feed.store_clean_feed(spark, rows, str(tmp_path / "stored"), fixtures.START, fixtures.END)
    # Each part is written as it comes, without sorting all rows by their part first.
    assert tuple(spark.read.parquet(f"{version}/feed/part=clean").columns) == cleaning.CLEAN_COLUMNS


def test_labels_are_numbers_while_rows_are_counted(spark):
    # Made-up rows: a missing maker and one spelled "unknown" are the same clean maker.
    day, rest = dt.date(2024, 1, 3), ("ZIP", "Johor", "red", "petrol")
    rows = [("2024-01-03", maker, *rest, 2024, day) for maker in (None, "unknown", "ACME", "acme")]
    made = spark.createDataFrame(rows, "date_reg STRING, maker STRING, model STRING, state STRING, colour STRING, fuel STRING, file_year INT, _day DATE")
    counted, _ = cleaning.clean_label_counts(made, 2024, 2024)
    assert {r["maker"]: r["registration_count"] for r in counted.collect()} == {"Unknown": 2, "Acme": 2}
    assert "_n_maker:int" in counted._jdf.queryExecution().executedPlan().toString()


def test_keys_are_attached_without_moving_rows(spark, root):
    keyed = jobs.attach_dimension_keys(spark, root)
    assert keyed.count() == 14
    assert "RoundRobin" not in keyed._jdf.queryExecution().executedPlan().toString()
