"""Report datasets under a selection, over a small star made up for the test; results worked out by hand."""

from __future__ import annotations

import datetime as dt

import pytest

from platestar.plans import reports, trends
from platestar.sources.warehouse import Star


@pytest.fixture(scope="module", params=[True, False], ids=["broadcast", "shuffled"])
def star(spark, request) -> Star:
    days = [dt.date(2023, 1, 5), dt.date(2024, 1, 5), dt.date(2024, 2, 9)]
    tables = {
        "dim_date": spark.createDataFrame(
            [(int(d.strftime("%Y%m%d")), d, d.year, d.year * 100 + d.month, d.strftime("%b %Y")) for d in days],
            "date_key long, full_date date, year int, month_year_sort int, month_year string",
        ),
        "dim_model": spark.createDataFrame([(1, "Acme", "Zip"), (2, "Bolt", "Arc")], "model_key long, maker string, model string"),
        "dim_state": spark.createDataFrame([(1, "North"), (2, "South")], "state_key long, state string"),
        "dim_colour": spark.createDataFrame([(1, "Red"), (2, "Blue")], "colour_key long, colour string"),
        "dim_fuel": spark.createDataFrame([(1, "Petrol"), (2, "Electric")], "fuel_key long, fuel string"),
        # Model 9 and state 9 are in no dimension.
        "fact_registration": spark.createDataFrame(
            [
                (1, 20230105, 1, 1, 1, 1, 10), (2, 20240105, 1, 1, 1, 1, 4), (3, 20240105, 2, 2, 2, 2, 3),
                (4, 20240209, 2, 1, 2, 2, 5), (5, 20240209, 9, 1, 1, 1, 2), (6, 20240209, 1, 9, 1, 1, 7),
            ],
            "registration_key long, date_key long, model_key long, state_key long, colour_key long, fuel_key long, registration_count long",
        ),
    }
    return Star(tables, frozenset(name for name in tables if name != "fact_registration") if request.param else frozenset())


def rows(df) -> list[tuple]:
    return sorted(map(tuple, df.collect()))


def test_datasets_under_a_selection(star):
    north = star.where({"state": ["North"], "year": [2024]})
    assert rows(reports.monthly_trend(north)) == [(202401, "Jan 2024", 4), (202402, "Feb 2024", 7)]
    assert rows(reports.top_makers(north)) == [(1, "Bolt", 5), (2, "Acme", 4)]
    assert rows(reports.registrations_by_state(north)) == [("North", 11)]
    assert rows(reports.focus_share_by_state(north, "Acme")) == [("North", 11, 4, 4 / 11)]
    assert rows(reports.focus_colour_preference(north, "Bolt")) == [("Blue", 5, 1.0)]
    assert rows(reports.fuel_trend(north)) == [(2024, "Electric", 5, 45.45), (2024, "Other", 6, 54.55)]
    assert rows(reports.monthly_trend(star.where({"state": ["East"]}))) == []


def test_makers_beside_the_focus_maker(star):
    assert rows(trends.makers_against_focus(star, "Acme")) == [
        (2023, "Acme", 10, 1.0, 10, 1.0), (2024, "Acme", 11, 11 / 21, 11, 11 / 21), (2024, "Bolt", 8, 8 / 21, 11, 11 / 21),
    ]


def test_colours(star):
    assert rows(trends.colour_trend(star, "Acme")) == [
        (2023, "Red", 10, 100.0, 10, 100.0), (2024, "Blue", 8, 38.1, 0, 0.0), (2024, "Red", 13, 61.9, 11, 100.0),
    ]


def test_focus_page_under_a_selection(star):
    chosen = star.where({"year": [2024], "maker": ["Bolt"], "model": ["Zip"]})
    assert rows(trends.filtered_focus_page(chosen, "Acme", ["South"])) == [
        ("colour_preference", "Red", 11, 1.0), ("model_mix", "Zip", 11, 11 / 21),
        ("share_by_state", "North", 4, 4 / 11), ("share_trend", "Feb 2024", 7, 0.5), ("share_trend", "Jan 2024", 4, 4 / 7),
    ]


def test_findings_without_registrations(star):
    found = reports.headline_findings(star.where({"state": ["East"]}), "Acme").collect()
    assert len(found) == 7 and not any(r["value"] for r in found)
