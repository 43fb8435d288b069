"""Column expressions: label normalisation, date parsing, exact percentages."""

from __future__ import annotations

import re

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from platestar.functions import date_key, normalise_label, parse_registration_date, percent, same_period_last_year

PY_WHITESPACE = re.compile(r"\s+")


def python_normalise(value):
    """The normalisation rule written with Python's own string methods."""
    if value is None:
        return "Unknown"
    text = value.strip().replace("_", " ").replace("-", " ")
    return PY_WHITESPACE.sub(" ", text).title()


def normalised(spark, values):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i INT, v STRING")
    rows = df.select("i", normalise_label("v").alias("n")).orderBy("i").collect()
    return [r["n"] for r in rows]


def test_label_examples(spark):
    cases = {
        "ROLLS-ROYCE": "Rolls Royce",
        "hybrid_petrol": "Hybrid Petrol",
        "CX-5": "Cx 5",
        "W.P. KUALA LUMPUR": "W.P. Kuala Lumpur",
        "W.P. TELUK INDAH": "W.P. Teluk Indah",
        "320I": "320I",
        "540I": "540I",
        "4X4": "4X4",
        "4X4 DESA": "4X4 Desa",
        "D'MAX": "D'Max",
        "D'ARCY MOTORS": "D'Arcy Motors",
        "K'TARA": "K'Tara",
        "   ": "",
        "-X-": " X ",
        " MYVI ": "Myvi",
        "\tORLEN_VASS ": "Orlen Vass",
        "ORLEN  VASS": "Orlen Vass",
        "LUMIÈRE": "Lumière",
        "LUMIERE": "Lumiere",
        "CITROËN": "Citroën",
        "N/A": "N/A",
        "none": "None",
        "": "",
        None: "Unknown",
    }
    assert normalised(spark, list(cases)) == list(cases.values())


# Letters, digits, separators and white space, including a no-break space and a tab.
ALPHABET = "aBé1 .'-_ \tÈz"


@settings(max_examples=60, deadline=None)
@given(st.lists(st.one_of(st.none(), st.text(alphabet=ALPHABET, max_size=12)), min_size=1, max_size=40))
def test_label_rule_matches_python_and_is_idempotent(spark, values):
    once = normalised(spark, values)
    assert once == [python_normalise(v) for v in values]
    # A separator at either end becomes a space that trimming ran too early to
    # remove ('-X-' gives ' X '), so only values without edge spaces are fixed points.
    settled = [v for v in once if v == v.strip()]
    assert normalised(spark, settled) == settled


def test_date_parsing(spark):
    cases = {
        "2024-02-29": "2024-02-29",
        " 2022-12-29 ": "2022-12-29",
        "2022-12-10 00:00:00": "2022-12-10",
        "2022-12-10T08:30:00": "2022-12-10",
        "1900-01-01": "1900-01-01",
        "2023-02-29": None,
        "2026-06-31": None,
        "2023-13-01": None,
        "0000-00-00": None,
        "01/01/2023": None,
        "20230115": None,
        "not-a-date": None,
        "2024-01-05 junk": None,
        "2024": None,
        "": None,
        None: None,
    }
    df = spark.createDataFrame([(i, v) for i, v in enumerate(cases)], "i INT, v STRING")
    rows = df.select("i", parse_registration_date("v").cast("string").alias("d")).orderBy("i").collect()
    assert [r["d"] for r in rows] == list(cases.values())


def test_percent_rounds_halves_away_from_zero(spark):
    pairs = [(1, 32), (-1, 32), (23, 160), (201, 20000), (1, 0), (2, 3), (1, 3), (0, 5), (None, 4)]
    df = spark.createDataFrame([(i, a, b) for i, (a, b) in enumerate(pairs)], "i INT, a LONG, b LONG")
    rows = df.select("i", percent("a", "b").alias("p")).orderBy("i").collect()
    assert [r["p"] for r in rows] == [3.13, -3.13, 14.38, 1.01, None, 66.67, 33.33, 0.0, None]


def test_date_key_and_year_shift(spark):
    df = spark.createDataFrame(
        [("2024-02-29", True), ("2025-02-28", True), ("2025-02-28", False), ("2024-03-15", True)], "d STRING, end BOOLEAN"
    ).select(F.to_date("d").alias("d"), "end")
    rows = df.select(date_key("d").alias("k"), same_period_last_year(F.col("d"), F.col("end")).cast("string").alias("s")).collect()
    assert [(r["k"], r["s"]) for r in rows] == [
        (20240229, "2023-02-28"),
        (20250228, "2024-02-29"),
        (20250228, "2024-02-28"),
        (20240315, "2023-03-15"),
    ]
