"""The whole load and the report views on a small hand-checked feed."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from platestar.plans import load
from platestar.sources.warehouse import read_star
from tests import fixtures


@pytest.fixture(scope="module")
def staged(spark, tmp_path_factory):
    root = fixtures.write_feed(spark, str(tmp_path_factory.mktemp("feed")))
    return load.stage(spark, root, fixtures.START, fixtures.END)


def rows(df, *cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def test_counts_and_dimension_sizes(staged):
    assert staged.counts.before == 16
    assert staged.counts.after == 14
    assert staged.choice.skipped == (2022,)
    sizes = {name: df.count() for name, df in staged.tables.items()}
    assert sizes == {
        "dim_date": 776, "dim_model": 4, "dim_state": 4, "dim_colour": 4, "dim_fuel": 5, "fact_registration": 12,
    }
    assert staged.build.fact.agg(F.sum("registration_count")).first()[0] == 14


def test_model_dimension(staged):
    assert rows(staged.tables["dim_model"], "model_key", "maker", "model") == [
        (1, "Acme", "Cx 5"), (2, "Acme", "Zip"), (3, "Bmw", "320I"), (4, "Rolls Royce", "Ghost"),
    ]


def test_registration_keys_follow_key_order(staged):
    fact = staged.build.fact.orderBy("registration_key").collect()
    assert [r["registration_key"] for r in fact] == list(range(1, 13))
    keys = [(r["date_key"], r["model_key"], r["state_key"], r["colour_key"], r["fuel_key"]) for r in fact]
    assert keys == sorted(keys)


def test_written_warehouse_reads_back(spark, staged, tmp_path):
    from platestar.sources.warehouse import write_star

    version = write_star(spark, str(tmp_path / "wh"), staged.tables)
    star = read_star(spark, str(tmp_path / "wh"))
    assert star.fact.count() == 12
    assert sorted(star.fact.columns) == sorted(staged.build.fact.columns)
    assert rows(star.fact, "registration_key", "registration_count") == rows(
        staged.build.fact, "registration_key", "registration_count"
    )
    assert version.startswith(str(tmp_path / "wh"))


def test_transaction_grain_matches_aggregate(spark, staged, tmp_path):
    root = fixtures.write_feed(spark, str(tmp_path / "feed"))
    transactions = load.stage(spark, root, fixtures.START, fixtures.END, aggregate=False).build.fact
    assert transactions.count() == 14
    assert sorted(r["registration_key"] for r in transactions.collect()) == list(range(1, 15))
    regrouped = transactions.groupBy("date_key", "model_key", "state_key", "colour_key", "fuel_key").agg(
        F.sum("registration_count").alias("n")
    )
    assert rows(regrouped, "date_key", "model_key", "state_key", "colour_key", "fuel_key", "n") == rows(
        staged.build.fact.withColumnRenamed("registration_count", "n"),
        "date_key", "model_key", "state_key", "colour_key", "fuel_key", "n",
    )
