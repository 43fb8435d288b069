"""Raw yearly registration feeds: source choice, schema checks and conforming.

A registration authority publishes one file per year, and the layout has drifted
over time: a typed columnar layout, a text layout with the current header and
an older text layout whose header is ``Date, MAKER, Model, State``.  Here each
layout is a table with a ``file_year`` column naming the file a row came from.

For every selected year the typed layout is preferred; otherwise a text layout
supplies the year; otherwise the year is skipped and reported.  Each source is
conformed on its own (column names trimmed and lower-cased, ``date`` renamed,
absent optional columns defaulted, null tokens of the text layouts turned into
nulls, dates rendered as text) and the pieces are unioned by name.  A union of
differently ordered text files is never read in one pass, because a positional
read would silently swap columns.
"""

from __future__ import annotations

import logging
from collections.abc import Iterable, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from platestar.functions.dates import (
    TIMESTAMP_TEXT_FORMAT,
    day_from_nanos,
    parse_registration_date,
    timestamp_from_nanos,
)
from platestar.session import path_exists

# Source tables in order of preference; the first one that has a year supplies it.
SOURCE_TABLES = ("registrations", "registrations_csv", "registrations_legacy")

# Layouts whose every column is text, as read from CSV.
TEXT_SOURCES = frozenset({"registrations_csv", "registrations_legacy"})

# Exact cell values that CSV readers treat as missing; they become null in text layouts.
NULL_TOKENS = ("", "NA", "N/A", "n/a", "NULL", "null", "None", "NaN", "nan")

REQUIRED_COLUMNS = ("date_reg", "maker", "model", "state")
OPTIONAL_COLUMNS = ("type", "colour", "fuel")
DEFAULT_LABEL = "Unknown"

# The legacy header names the registration date "date".
DATE_ALIASES = {"date": "date_reg"}

# Column order of a conformed raw row.
RAW_COLUMNS = ("date_reg", "type", "maker", "model", "colour", "fuel", "state", "file_year")

YEAR_COLUMN = "file_year"

log = logging.getLogger("platestar.sources")

# Internal column: the registration day, read directly from a typed layout or
# parsed once from a text layout.  Cleaning uses it; ``extract_years`` drops it.
DAY_COLUMN = "_day"


class MissingColumnsError(ValueError):
    """A source lacks a required column."""


class NoSourceError(RuntimeError):
    """No selected year has a readable source."""


@dataclass(frozen=True)
class ColumnReport:
    """Schema check of one source: conformed names and what is missing or defaulted."""

    present: tuple[str, ...]
    missing: tuple[str, ...]
    defaulted: tuple[str, ...]


@dataclass(frozen=True)
class SourceChoice:
    """Which table supplies each selected year, with that year's raw row count."""

    start: int
    end: int
    chosen: dict[int, str]
    rows: dict[int, int]
    skipped: tuple[int, ...] = field(default=())

    def years_of(self, table: str) -> list[int]:
        return sorted(y for y, t in self.chosen.items() if t == table)


def source_path(root: str, table: str) -> str:
    return f"{root.rstrip('/')}/{table}.parquet"


def read_source(spark: SparkSession, root: str, table: str) -> DataFrame:
    """Scan one source table.  Parquet keeps the scan column-pruned and filter-pushed."""
    return spark.read.parquet(source_path(root, table))


def conformed_names(columns: Iterable[str]) -> list[str]:
    """Source column names trimmed and lower-cased, with ``date`` renamed when needed."""
    names = [c.strip().lower() for c in columns]
    for alias, target in DATE_ALIASES.items():
        if alias in names and target not in names:
            names = [target if n == alias else n for n in names]
    return names


def check_columns(columns: Iterable[str]) -> ColumnReport:
    """Compare a source's columns with the required and optional ones."""
    names = [n for n in conformed_names(columns) if n != YEAR_COLUMN]
    present = tuple(sorted(names))
    missing = tuple(sorted(c for c in REQUIRED_COLUMNS if c not in names))
    defaulted = tuple(sorted(c for c in OPTIONAL_COLUMNS if c not in names))
    return ColumnReport(present, missing, defaulted)


def require_columns(table: str, columns: Sequence[str]) -> ColumnReport:
    """Fail with the missing and present columns when a required one is absent."""
    report = check_columns(columns)
    if report.missing:
        raise MissingColumnsError(
            f"source {table} is missing required column(s) {list(report.missing)}; "
            f"columns present: {list(report.present)}"
        )
    return report


def _blank_tokens(col: Column) -> Column:
    return F.when(~col.isin(*NULL_TOKENS), col)


def conform(df: DataFrame, table: str, with_day: bool = False, text: bool | None = None) -> DataFrame:
    """One source in the common raw schema: all labels and the date as text.

    Nothing is dropped or merged; only names, missing columns, null tokens (text
    layouts) and the date's type change.  With ``with_day`` the row also carries
    its parsed registration day in ``DAY_COLUMN``: a typed layout's timestamp is
    truncated to its day, which gives the same day as rendering it as text and
    parsing it back, without the text round trip.
    """
    source_cols = [c for c in df.columns if c.strip().lower() != YEAR_COLUMN]
    names = conformed_names(source_cols)
    report = require_columns(table, source_cols)
    for name in report.defaulted:
        log.info("%s: column %r absent, filled with %r", table, name, DEFAULT_LABEL)
    by_name = {}
    for original, name in zip(source_cols, names):
        by_name.setdefault(name, F.col(f"`{original}`"))
    is_text = table in TEXT_SOURCES if text is None else text
    out = []
    day = None
    for name in RAW_COLUMNS[:-1]:
        if name in report.defaulted:
            out.append(F.lit(DEFAULT_LABEL).alias(name))
            continue
        col = by_name[name]
        date_type = dict(df.dtypes).get(_original(source_cols, names, name))
        if name == "date_reg" and date_type in ("bigint", "long"):
            # Nanosecond timestamps, read as their integer count (see sources.files.read_parquet).
            day = day_from_nanos(col)
            col = F.date_format(timestamp_from_nanos(col), TIMESTAMP_TEXT_FORMAT)
        elif name == "date_reg" and date_type == "timestamp_ntz":
            # Formatted without a time zone, in which some wall-clock times don't exist.
            day = F.to_date(col)
            col = F.substring(col.cast("string"), 1, 19)
        elif name == "date_reg" and date_type not in ("string", None):
            day = F.to_date(col)
            col = F.date_format(col, TIMESTAMP_TEXT_FORMAT)
        else:
            col = col.cast("string")
        if is_text:
            col = _blank_tokens(col)
        if name == "date_reg" and day is None:
            day = parse_registration_date(col)
        out.append(col.alias(name))
    out.append(F.col(YEAR_COLUMN).cast("int").alias(YEAR_COLUMN))
    if with_day:
        out.append(day.alias(DAY_COLUMN))
    return df.select(*out)


def _original(source_cols: Sequence[str], names: Sequence[str], name: str) -> str | None:
    for original, conformed in zip(source_cols, names):
        if conformed == name:
            return original
    return None


def year_counts(spark: SparkSession, root: str, tables: Sequence[str] = SOURCE_TABLES) -> dict[str, dict[int, int]]:
    """Rows per file year of each source table.

    One aggregate over the year column of all tables, partially aggregated on
    the executors; only one row per (table, file year) reaches the driver.  A
    table whose path doesn't exist has no years.  Any other failure to read one is
    raised: taking it for "no years" would let a load replace the warehouse with fewer.
    """
    counts: dict[str, dict[int, int]] = {table: {} for table in tables}
    per_table = []
    for table in tables:
        if not path_exists(spark, source_path(root, table)):
            log.info("%s: no such source under %s", table, root)
            continue
        scan = read_source(spark, root, table)
        per_table.append(scan.select(F.lit(table).alias("source"), F.col(YEAR_COLUMN)))
    if not per_table:
        return counts
    union = per_table[0]
    for piece in per_table[1:]:
        union = union.unionByName(piece)
    for r in union.groupBy("source", YEAR_COLUMN).count().collect():
        if r[YEAR_COLUMN] is not None:
            counts[r["source"]][int(r[YEAR_COLUMN])] = int(r["count"])
    return counts


def choose_sources(counts: dict[str, dict[int, int]], start: int, end: int) -> SourceChoice:
    """Pick, for each year in [start, end], the first table in preference order that has it."""
    chosen: dict[int, str] = {}
    rows: dict[int, int] = {}
    skipped = []
    for year in range(start, end + 1):
        for table in SOURCE_TABLES:
            n = counts.get(table, {}).get(year, 0)
            if n > 0:
                chosen[year] = table
                rows[year] = n
                break
        else:
            skipped.append(year)
    return SourceChoice(start, end, chosen, rows, tuple(skipped))


def select_sources(spark: SparkSession, root: str, start: int, end: int) -> SourceChoice:
    """Source choice for the years [start, end]; fails when no year has a source."""
    choice = choose_sources(year_counts(spark, root), start, end)
    if not choice.chosen:
        raise NoSourceError(f"no source found for any year in {start}-{end} under {root}")
    for year, table in sorted(choice.chosen.items()):
        log.info("%s: %s rows from %s", year, choice.rows[year], table)
    if choice.skipped:
        log.warning("skipped years without a source: %s", list(choice.skipped))
    return choice


def extract_years(
    spark: SparkSession,
    root: str,
    start: int,
    end: int,
    choice: SourceChoice | None = None,
    with_day: bool = False,
) -> DataFrame:
    """Conformed raw rows of the selected years, one row per source row.

    Each table is scanned once with ``file_year IN (...)`` pushed into the scan,
    conformed, and the pieces are unioned by name.  ``with_day`` adds the parsed
    registration day for cleaning (see ``conform``).
    """
    choice = choice or select_sources(spark, root, start, end)
    pieces = []
    for table in SOURCE_TABLES:
        years = choice.years_of(table)
        if not years:
            continue
        df = read_source(spark, root, table).where(F.col(YEAR_COLUMN).isin(years))
        pieces.append(conform(df, table, with_day))
    result = pieces[0]
    for piece in pieces[1:]:
        result = result.unionByName(piece)
    return result


def validate_source_columns(spark: SparkSession, root: str, start: int, end: int) -> DataFrame:
    """Schema check of each selected year's source, before any row is read.

    One row per selected year: the chosen table, its conformed column names,
    the required ones missing and the optional ones that will be defaulted.
    Fails, naming the missing and present columns, when a required one is absent.
    """
    choice = select_sources(spark, root, start, end)
    reports = {}
    rows = []
    for year, table in sorted(choice.chosen.items()):
        if table not in reports:
            columns = read_source(spark, root, table).columns
            reports[table] = check_columns([c for c in columns if c.strip().lower() != YEAR_COLUMN])
        report = reports[table]
        for name in report.defaulted:
            log.info("%s (%s): column %r absent, will be filled with %r", year, table, name, DEFAULT_LABEL)
        rows.append((year, table, list(report.present), list(report.missing), list(report.defaulted)))
    failing = [(year, table) for year, table, _, missing, _ in rows if missing]
    if failing:
        year, table = failing[0]
        require_columns(table, reports[table].present)
    schema = "file_year INT, source STRING, present ARRAY<STRING>, missing ARRAY<STRING>, defaulted ARRAY<STRING>"
    return spark.createDataFrame(rows, schema)


# DuckDB statement of the conformed raw rows, over the source tables by name.
def _null_token_sql(col: str) -> str:
    tokens = ", ".join("'" + t + "'" for t in NULL_TOKENS)
    return f"CASE WHEN {col} IN ({tokens}) THEN NULL ELSE {col} END"


def raw_rows_sql(start: int, end: int) -> str:
    """Conformed raw rows of file years [start, end] with the source choice of ``choose_sources``."""
    t = _null_token_sql
    return f"""
WITH years AS (SELECT CAST(range AS INTEGER) AS y FROM range({start}, {end + 1})),
choice AS (
  SELECT y, CASE WHEN y IN (SELECT file_year FROM registrations) THEN 'registrations'
                 WHEN y IN (SELECT file_year FROM registrations_csv) THEN 'registrations_csv'
                 WHEN y IN (SELECT file_year FROM registrations_legacy) THEN 'registrations_legacy' END AS src
  FROM years
)
SELECT strftime(date_reg, '%Y-%m-%d %H:%M:%S') AS date_reg, type, maker, model, colour, fuel, state,
       CAST(file_year AS INTEGER) AS file_year
FROM registrations WHERE file_year IN (SELECT y FROM choice WHERE src = 'registrations')
UNION ALL
SELECT {t('date_reg')}, {t('type')}, {t('maker')}, {t('model')}, {t('colour')}, {t('fuel')}, {t('state')},
       CAST(file_year AS INTEGER)
FROM registrations_csv WHERE file_year IN (SELECT y FROM choice WHERE src = 'registrations_csv')
UNION ALL
SELECT {t('"Date"')}, 'Unknown', {t('"MAKER"')}, {t('"Model"')}, 'Unknown', 'Unknown', {t('"State"')},
       CAST(file_year AS INTEGER)
FROM registrations_legacy WHERE file_year IN (SELECT y FROM choice WHERE src = 'registrations_legacy')
"""


EXTRACT_YEARS_SQL = raw_rows_sql(2019, 2026)


def _choice_sql(start: int, end: int) -> str:
    return f"""years AS (SELECT CAST(range AS INTEGER) AS y FROM range({start}, {end + 1})),
choice AS (
  SELECT y, CASE WHEN y IN (SELECT file_year FROM registrations) THEN 'registrations'
                 WHEN y IN (SELECT file_year FROM registrations_csv) THEN 'registrations_csv'
                 WHEN y IN (SELECT file_year FROM registrations_legacy) THEN 'registrations_legacy' END AS src
  FROM years
)"""


# DuckDB statement of the schema check, from the catalog's column lists.
VALIDATE_SOURCE_COLUMNS_SQL = f"""
WITH {_choice_sql(2019, 2026)},
cols AS (
  SELECT table_name, lower(trim(column_name)) AS c FROM information_schema.columns
  WHERE table_name IN ('registrations', 'registrations_csv', 'registrations_legacy')
),
named AS (
  SELECT table_name,
         CASE WHEN c = 'date' AND NOT EXISTS (
                SELECT 1 FROM cols c2 WHERE c2.table_name = cols.table_name AND c2.c = 'date_reg')
              THEN 'date_reg' ELSE c END AS c
  FROM cols WHERE c <> 'file_year'
),
per AS (SELECT table_name, list_sort(list(c)) AS present FROM named GROUP BY table_name)
SELECT choice.y AS file_year, choice.src AS source, per.present,
       list_sort(list_filter(['date_reg', 'maker', 'model', 'state'], lambda x: NOT list_contains(per.present, x)))
         AS missing,
       list_sort(list_filter(['type', 'colour', 'fuel'], lambda x: NOT list_contains(per.present, x))) AS defaulted
FROM choice JOIN per ON per.table_name = choice.src
"""
