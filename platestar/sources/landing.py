"""Landing yearly sources once as columnar copies, and reusing them.

Each selected year's chosen source is copied, with its own columns and every
row, into ``<landing>/<year>/v-<time>-<id>``.  The copy becomes visible only when
its ``_LANDED`` marker is written after the data, so a run stopped half way
leaves nothing a later run would trust; that run simply lands the year again
into a new folder.  Later runs take a landed year from its newest marked copy and
don't look at the source, which may be gone, unless the year is listed in
``refresh``.  A year without a readable source is skipped and reported; a copy that
cannot be written stops the run.  ``copied_rows`` gives the landed years to a load.
"""

from __future__ import annotations

import datetime as dt
import json
import logging
import uuid
from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from platestar.session import list_names, path_exists, read_text, touch
from platestar.sources.raw import (
    SOURCE_TABLES,
    YEAR_COLUMN,
    NoSourceError,
    SourceChoice,
    choose_sources,
    conform,
    read_source,
    year_counts,
)

LANDED = "_LANDED"

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Landing:
    """Outcome of landing: one (file_year, source, rows) per landed year, and skipped years."""

    landed: list[tuple[int, str, int]]
    reused: list[int]
    skipped: list[int]


def _latest_copy(spark: SparkSession, landing: str, year: int) -> str | None:
    folder = f"{landing.rstrip('/')}/{year}"
    versions = [n for n in list_names(spark, folder) if n.startswith("v-")]
    marked = [v for v in sorted(versions) if path_exists(spark, f"{folder}/{v}/{LANDED}")]
    return f"{folder}/{marked[-1]}" if marked else None


def _readable_years(spark: SparkSession, root: str, strict: bool) -> dict[str, dict[int, int]]:
    """Rows per year of every source table; one that cannot be read has no years unless ``strict``."""
    counts = {}
    for table in SOURCE_TABLES:
        try:
            counts.update(year_counts(spark, root, [table]))
        except Exception as error:
            if strict:
                raise
            log.warning("%s cannot be read, its years are not landed: %s", table, str(error).splitlines()[0])
    return counts


def land_yearly_sources(
    spark: SparkSession,
    root: str,
    landing: str,
    start: int,
    end: int,
    refresh: Iterable[int] = (),
    strict: bool = False,
) -> Landing:
    """Land every selected year that has a source, reusing earlier copies.

    ``strict`` stops at a source that exists but cannot be read, as a load that follows
    would otherwise lose its years.
    """
    refresh = set(refresh)
    landed, reused, skipped = [], [], []
    for year in range(start, end + 1):
        copy = None if year in refresh else _latest_copy(spark, landing, year)
        if copy is not None:
            info = json.loads(read_text(spark, f"{copy}/{LANDED}"))
            landed.append((year, info["source"], int(info["rows"])))
            reused.append(year)
    if len(reused) == end - start + 1:
        return Landing(landed, reused, skipped)
    choice = choose_sources(_readable_years(spark, root, strict), start, end)
    if not choice.chosen and not reused:
        raise NoSourceError(f"no source found for any year in {start}-{end} under {root}")
    skipped = [year for year in choice.skipped if year not in reused]
    if skipped:
        log.warning("years not landed, as they have no source: %s", skipped)
    for year, table in sorted(choice.chosen.items()):
        if year in reused:
            continue
        stamp = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%d%H%M%S%f")
        target = f"{landing.rstrip('/')}/{year}/v-{stamp}-{uuid.uuid4().hex[:8]}"
        read_source(spark, root, table).where(F.col(YEAR_COLUMN) == year).write.parquet(target)
        count = spark.read.parquet(target).count()
        touch(spark, f"{target}/{LANDED}", json.dumps({"source": table, "rows": count}))
        landed.append((year, table, count))
    return Landing(sorted(landed), reused, skipped)


def landing_report(spark: SparkSession, landing: Landing) -> DataFrame:
    return spark.createDataFrame(landing.landed, "file_year INT, source STRING, rows BIGINT")


def read_landed(spark: SparkSession, landing: str, year: int) -> DataFrame | None:
    """The newest landed copy of a year, or None when the year has not been landed."""
    copy = _latest_copy(spark, landing, year)
    return spark.read.parquet(copy) if copy else None


def copied_rows(spark: SparkSession, landing: str, done: Landing, start: int, end: int) -> tuple[SourceChoice, DataFrame]:
    """Conformed rows of the landed years from their copies, and where each year came from.

    Copies of one layout are read together.  The sources are not looked at.
    """
    chosen = {year: table for year, table, _ in done.landed}
    pieces = []
    for table in SOURCE_TABLES:
        copies = [_latest_copy(spark, landing, year) for year, source in chosen.items() if source == table]
        if copies:
            pieces.append(conform(spark.read.parquet(*copies), table, with_day=True))
    rows = pieces[0]
    for piece in pieces[1:]:
        rows = rows.unionByName(piece)
    counts = {year: n for year, _, n in done.landed}
    return SourceChoice(start, end, chosen, counts, tuple(done.skipped)), rows


# DuckDB statement of the landing report: every selected year with a source, its rows.
def _landing_sql() -> str:
    from platestar.sources.raw import _choice_sql

    counts = " UNION ALL ".join(
        f"SELECT '{t}' AS src, file_year, COUNT(*) AS n FROM {t} GROUP BY file_year"
        for t in ("registrations", "registrations_csv", "registrations_legacy")
    )
    return f"""
WITH {_choice_sql(2019, 2026)}, counts AS ({counts})
SELECT choice.y AS file_year, choice.src AS source, counts.n AS rows
FROM choice JOIN counts ON counts.src = choice.src AND counts.file_year = choice.y
"""


LAND_YEARLY_SOURCES_SQL = _landing_sql()
