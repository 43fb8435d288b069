"""Names for columns that an operator adds for its own use."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import DataFrame


def unused(df: DataFrame, name: str) -> str:
    """``name``, with more underscores before it if the table has such a column already."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name = f"_{name}"
    return name


def others(df: DataFrame, replaced: Collection[str]) -> list[str]:
    """The table's columns but for the replaced ones; case doesn't count, as in Spark."""
    gone = {name.lower() for name in replaced}
    return [c for c in df.columns if c.lower() not in gone]
