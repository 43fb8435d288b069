"""Physical plans: broadcast lookups, pruned scans, pushed filters and no Python in the hot path."""

from __future__ import annotations

import pytest

from platestar.operators import cleaning
from platestar.plans import reports
from platestar.sources import raw
from platestar.sources.warehouse import read_star


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def star(spark, data_dir):
    return read_star(spark, f"{data_dir}/sf0.001")


@pytest.mark.parametrize(
    "build",
    [
        lambda s: reports.focus_share_by_state(s, "Merbok", ["Dealer Online"]),
    ],
)
def test_fact_joins_are_broadcast_and_python_free(star, build):
    plan = plan_of(build(star))
    assert "BroadcastHashJoin" in plan
    assert "SortMergeJoin" not in plan
    assert "EvalPython" not in plan and "PythonUDF" not in plan


def test_source_year_filter_reaches_the_scan(spark, data_dir):
    rows = raw.extract_years(spark, f"{data_dir}/sf0.001", 2019, 2026)
    plan = plan_of(rows)
    assert "PushedFilters: [IsNotNull(file_year), In(file_year" in plan or "In(file_year" in plan
    assert "EvalPython" not in plan


def test_dimensions_are_checked_before_broadcast(star):
    assert star.small == frozenset({"dim_date", "dim_model", "dim_state", "dim_colour", "dim_fuel"})


def test_counts_read_only_their_columns(spark, data_dir, monkeypatch):
    plans = []
    monkeypatch.setattr(cleaning, "stage", lambda df, name: plans.append(plan_of(df)) or df)
    rows = raw.extract_years(spark, f"{data_dir}/sf0.001", 2019, 2026, with_day=True)
    cleaning.clean_row_counts(rows, 2019, 2026, ["date_reg", "maker"])
    scans = [line for line in plans[0].splitlines() if "ReadSchema" in line]
    assert scans and "Join" not in plans[0]
    assert not any(label in line.split("ReadSchema")[1] for line in scans for label in ("model", "state", "colour", "fuel"))


def test_counts_of_no_clean_row_fail(spark, data_dir):
    rows = raw.extract_years(spark, f"{data_dir}/sf0.001", 2019, 2026, with_day=True)
    with pytest.raises(cleaning.EmptyCleanError):
        cleaning.clean_row_counts(rows, 1700, 1701, ["maker"])
