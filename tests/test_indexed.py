"""Lookups in the stored fact give the same rows as the given fact, and read few of them."""

from __future__ import annotations

import pytest

from platestar.operators.merges import bare_name
from platestar.sources import indexed
from platestar.sources.warehouse import read_star


def rows_read(df) -> int:
    """Rows that the scan hands on, before the filter sees each of them."""
    df._jdf.queryExecution().executedPlan().executeCollect()
    scan = df._jdf.queryExecution().executedPlan().collectLeaves().head()
    return scan.metrics().apply("numOutputRows").value()


@pytest.fixture(scope="module")
def stored(spark, data_dir, tmp_path_factory):
    star = read_star(spark, f"{data_dir}/sf0.01")
    path = str(tmp_path_factory.mktemp("indexed") / "fact")
    indexed.write_indexed_fact(star.fact, path)
    return star, path


def test_every_row_is_stored_once(spark, stored):
    star, path = stored
    written = spark.read.parquet(path)
    assert written.columns == star.fact.columns
    assert written.count() == star.fact.count()
    assert written.exceptAll(star.fact).isEmpty()


@pytest.mark.parametrize("key", indexed.LOOKUP_KEYS)
def test_lookups_skip_most_rows(spark, stored, key):
    star, path = stored
    total = star.fact.count()
    values = [r[0] for r in star.fact.select(key).distinct().orderBy(key).collect()]
    shares = [rows_read(spark.read.parquet(path).where(f"{key} = {v}")) / total for v in values[:: max(1, len(values) // 8)]]
    assert sum(shares) / len(shares) < 0.5, shares


def test_unknown_models_have_no_rows_and_empty_facts_can_be_stored(spark, stored, tmp_root):
    star, path = stored
    assert indexed.read_model(spark, path, star, "Merbok", "no such model").isEmpty()
    indexed.write_indexed_fact(star.fact.limit(0), f"{tmp_root}/empty")
    assert indexed.read_model(spark, f"{tmp_root}/empty", star, "Merbok", "Layang X").isEmpty()


def test_bare_names():
    assert bare_name("Lumière") == bare_name("LUMIERE") == "lumiere"
    assert bare_name("540 I") == bare_name("540I") == "540i"
    assert bare_name("...") == ""
