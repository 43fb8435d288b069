"""A small registration feed in the three source layouts, built by the tests.

Invented rows: a legacy-header year with a repeated row, a bad date and a date
out of range; a year with a leap day, an empty colour and a second spelling of
a maker; and a partial year whose rows merge although their type differs.
"""

from __future__ import annotations

LEGACY_2023 = [
    ("2023-01-15", "ACME", "ZIP", "Johor"),
    ("2023-01-15", "ACME", "ZIP", "Johor"),
    ("2023-02-28", "ACME", "CX-5", "Selangor"),
    ("2023-11-05", "ROLLS-ROYCE", "GHOST", "Selangor"),
    ("not-a-date", "ACME", "ZIP", "Johor"),
    ("2018-12-31", "ACME", "ZIP", "Johor"),
]

# date_reg, type, maker, model, colour, fuel, state, file_year
TEXT_ROWS = [
    ("2024-01-10", "motokar", "ACME", "ZIP", "white", "petrol", "Johor", 2024),
    ("2024-02-29", "motokar", "ACME", "ZIP", "white", "petrol", "Rakan Niaga", 2024),
    ("2024-02-29", "motokar", "ROLLS ROYCE", "GHOST", "black", "hybrid_petrol", "W.P. KUALA LUMPUR", 2024),
    ("2024-12-31", "motokar", "ACME", "ZIP", "", "petrol", "Johor", 2024),
    ("2024-12-31", "jip", "BMW", "320I", "black", "diesel", "Selangor", 2024),
    ("2025-01-10", "motokar", "ACME", "ZIP", "white", "petrol", "Johor", 2025),
    ("2025-02-28", "motokar", "ACME", "CX-5", "red", "electric", "Selangor", 2025),
    ("2025-02-28", "jip", "ACME", "CX_5", "red", "electric", "Selangor", 2025),
    ("2025-02-28", "jip", "acme", "ZIP", "white", "petrol", "Rakan Niaga", 2025),
    ("2025-02-28", "jip", "BMW", "320I", "black", "electric", "Selangor", 2025),
]

FOCUS = "Acme"
START, END = 2022, 2025


def write_feed(spark, root: str) -> str:
    """Write the legacy and text layouts as source tables under ``root``."""
    legacy = spark.createDataFrame(
        [(*row, 2023) for row in LEGACY_2023], "`Date` STRING, MAKER STRING, Model STRING, State STRING, file_year INT"
    )
    legacy.write.parquet(f"{root}/registrations_legacy.parquet")
    text = spark.createDataFrame(
        TEXT_ROWS,
        "date_reg STRING, type STRING, maker STRING, model STRING, colour STRING, fuel STRING, state STRING, file_year INT",
    )
    text.write.parquet(f"{root}/registrations_csv.parquet")
    return root
