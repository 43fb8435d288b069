"""Quality gates fail on bad input, naming what is wrong."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from platestar.operators import quality
from platestar.operators.cleaning import EmptyCleanError
from platestar.operators.star import FACT_KEYS, Dimension, attach_keys, build_dimensions
from platestar.plans import load
from platestar.sources import raw
from platestar.sources.warehouse import Star
from tests import fixtures


@pytest.fixture(scope="module")
def feed(spark, tmp_path_factory):
    return fixtures.write_feed(spark, str(tmp_path_factory.mktemp("feed")))


def grouped_rows(spark, feed):
    from platestar.operators.cleaning import clean_label_counts

    rows = raw.extract_years(spark, feed, fixtures.START, fixtures.END, with_day=True)
    grouped, _ = clean_label_counts(rows, fixtures.START, fixtures.END)
    return grouped


def test_missing_dimension_member_fails_the_lookup_gate(spark, feed):
    grouped = grouped_rows(spark, feed)
    model, attributes = build_dimensions(grouped)
    trimmed = Dimension(model.frame.where(F.col("model") != "Zip"), model.rows - 1)
    keyed = attach_keys(grouped, trimmed, attributes)
    with pytest.raises(quality.GateError, match="model_key"):
        quality.require_no_null_keys(keyed, FACT_KEYS)


def test_repeated_dimension_member_fails_reconciliation_and_keys(spark, feed):
    grouped = grouped_rows(spark, feed)
    model, attributes = build_dimensions(grouped)
    state = attributes["dim_state"]
    doubled = Dimension(state.frame.unionByName(state.frame.where(F.col("state") == "Johor")), state.rows + 1)
    keyed = attach_keys(grouped, model, {**attributes, "dim_state": doubled})
    fact = keyed.select(*FACT_KEYS, "registration_count").withColumn("registration_key", F.lit(1).cast("long"))
    with pytest.raises(quality.GateError, match="reconciliation failed"):
        quality.require_reconciled(quality.reconcile(spark, 14, fact))
    tables = {
        "dim_date": spark.range(1).select(F.lit(1).alias("date_key")),
        "dim_model": model.frame, "dim_state": doubled.frame,
        "dim_colour": attributes["dim_colour"].frame, "dim_fuel": attributes["dim_fuel"].frame,
        "fact_registration": fact,
    }
    with pytest.raises(quality.GateError, match="dim_state.state_key: 0 null, 1 repeated"):
        quality.require_unique_keys(quality.table_key_report(tables))


def test_orphans_are_counted_and_listed(spark, feed):
    staged = load.stage(spark, feed, fixtures.START, fixtures.END)
    tables = dict(staged.tables)
    tables["dim_model"] = tables["dim_model"].where(F.col("model_key") != 2)
    report = {r["key_column"]: (r["orphan_rows"], r["orphan_registrations"]) for r in quality.orphan_report(tables).collect()}
    zip_rows = staged.build.fact.where(F.col("model_key") == 2)
    expected = (zip_rows.count(), zip_rows.agg(F.sum("registration_count")).first()[0])
    assert report["model_key"] == expected
    assert report["date_key"] == (0, 0)
    with pytest.raises(quality.GateError, match="model_key"):
        quality.require_no_orphans(quality.orphan_report(tables))
    listed = quality.orphan_fact_rows(tables["fact_registration"], tables["dim_model"])
    assert sorted(r["registration_key"] for r in listed.collect()) == sorted(
        r["registration_key"] for r in zip_rows.collect()
    )
    star = Star(tables)
    assert star.fact.count() == 12


def test_no_clean_rows_fails_before_anything_is_built(spark, tmp_path):
    root = str(tmp_path)
    spark.createDataFrame(
        [("2018-05-01", "ACME", "ZIP", "Johor", 2024), ("bad", "ACME", "ZIP", "Johor", 2024)],
        "date_reg STRING, maker STRING, model STRING, state STRING, file_year INT",
    ).write.parquet(f"{root}/registrations_csv.parquet")
    with pytest.raises(EmptyCleanError, match="2 raw rows"):
        load.stage(spark, root, 2024, 2024)


def test_year_range_without_sources_fails(spark, feed):
    with pytest.raises(raw.NoSourceError):
        raw.select_sources(spark, feed, 2000, 2001)


def test_missing_required_column_lists_missing_and_present(spark, tmp_path):
    root = str(tmp_path)
    spark.createDataFrame([("2024-01-01", "ACME", "ZIP", 2024)], "date_reg STRING, maker STRING, model STRING, file_year INT") \
        .write.parquet(f"{root}/registrations_csv.parquet")
    with pytest.raises(raw.MissingColumnsError, match=r"\['state'\].*\['date_reg', 'maker', 'model'\]"):
        raw.validate_source_columns(spark, root, 2024, 2024)


def test_date_column_alias_only_when_date_reg_is_absent():
    assert raw.conformed_names([" Date ", "MAKER"]) == ["date_reg", "maker"]
    assert raw.conformed_names(["date", "date_reg", "maker"]) == ["date", "date_reg", "maker"]
    report = raw.check_columns(["Date", "MAKER", "Model", "State"])
    assert report.missing == () and report.defaulted == ("colour", "fuel", "type")


def test_fact_gate_names_null_keys_and_checks_the_total(spark):
    fact = spark.createDataFrame(
        [(1, 20240101, 1, None, 1, 1, 3), (2, 20240101, 2, 1, 1, 1, 2)],
        "registration_key LONG, date_key INT, model_key LONG, state_key LONG, colour_key LONG, fuel_key LONG, "
        "registration_count LONG",
    )
    keys = ("date_key", "model_key", "state_key", "colour_key", "fuel_key")
    with pytest.raises(quality.GateError, match="state_key: 1 rows"):
        quality.check_fact(spark, 5, fact, keys)
    complete = fact.where(F.col("state_key").isNotNull())
    assert quality.check_fact(spark, 2, complete, keys).first()["matched"]
    with pytest.raises(quality.GateError, match="3 clean source rows but the fact totals 2"):
        quality.check_fact(spark, 3, complete, keys)
