"""Yearly source files: ``cars_<year>.parquet``, or ``cars_<year>.csv`` as a fallback.

A folder of yearly files is the layout a registration authority publishes.  Each
may be one file or a folder of part files.  For each selected year Parquet is
preferred; when it is missing or any part of it is damaged, the CSV is read
instead (header row, every column as text, no type inference); when neither works
the year is skipped and reported.  A storage that fails is no damage: it stops the
load, which would otherwise go on with older or fewer rows.  Each file is conformed on its own, exactly like the layout tables,
so differently ordered CSV headers never swap columns, and the years are
unioned by name.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from platestar.session import path_exists
from platestar.sources.raw import YEAR_COLUMN, NoSourceError, conform

log = logging.getLogger(__name__)

FILE_PATTERN = "cars_{year}.{ext}"


@dataclass(frozen=True)
class FileChoice:
    """Which format supplies each selected year, the years skipped, and those with damaged Parquet."""

    chosen: dict[int, str]
    skipped: tuple[int, ...]
    damaged: tuple[int, ...] = ()


def read_csv(spark: SparkSession, path: str) -> DataFrame:
    """A CSV file with a header, every column kept as text."""
    return (
        spark.read.option("header", True)
        .option("inferSchema", False)
        .option("multiLine", False)
        .option("escape", '"')
        .csv(path)
    )


# Session setting that lets Spark read nanosecond timestamps as their integer count.
NANOS_AS_LONG = "spark.sql.legacy.parquet.nanosAsLong"


def read_parquet(spark: SparkSession, path: str) -> DataFrame:
    """A Parquet file; nanosecond timestamps (as pandas writes them) are read as integers.

    Spark rejects TIMESTAMP(NANOS) columns.  When a file has them, the session is
    switched to read them as their nanosecond count, and ``raw.conform`` turns a
    date column of that kind back into a timestamp, so the year is not lost.
    """
    try:
        df = spark.read.parquet(path)
        df.schema
        return df
    except Exception as exc:  # only the nanosecond case is handled; anything else propagates
        if "PARQUET_TYPE_ILLEGAL" not in str(exc) or "NANOS" not in str(exc):
            raise
    spark.conf.set(NANOS_AS_LONG, "true")
    return spark.read.parquet(path)


# Spark's words for a file that ends before its footer or never had one.  Where a file was
# cut off, any bytes may stand in the place of the footer's length.
NOT_PARQUET = ("is not a Parquet file", "footer is too large", "corrupted file: the footer index")


def undamaged(spark: SparkSession, path: str) -> bool:
    """Whether every Parquet file at ``path`` has its footer.

    Executors read the footers alone.  A file that was cut off lacks it, wherever the
    cut is.  Any other failure is raised.
    """
    try:
        spark.read.option("mergeSchema", True).parquet(path)
    except Exception as error:
        if any(words in str(error) for words in NOT_PARQUET):
            return False
        if "PARQUET_TYPE_ILLEGAL" not in str(error):  # such columns are dealt with by read_parquet
            raise
    return True


def _year_frame(spark: SparkSession, folder: str, year: int) -> tuple[str | None, DataFrame | None, bool]:
    """Format and rows of one year, and whether its Parquet is damaged."""
    damaged = False
    for ext, reader in (("parquet", read_parquet), ("csv", read_csv)):
        path = f"{folder.rstrip('/')}/{FILE_PATTERN.format(year=year, ext=ext)}"
        if not path_exists(spark, path):
            continue
        if ext == "parquet" and not undamaged(spark, path):
            log.warning("%s is damaged, trying the next format", path)
            damaged = True
            continue
        try:
            return ext, reader(spark, path), damaged
        except AnalysisException as error:  # such as a folder without files
            log.warning("%s has no readable schema, trying the next format: %s", path, error)
    return None, None, damaged


def read_year_files(
    spark: SparkSession, folder: str, start: int, end: int, with_day: bool = False
) -> tuple[DataFrame, FileChoice]:
    """Conformed raw rows of the yearly files for [start, end], and which files were used."""
    pieces, chosen, skipped, damaged = [], {}, [], []
    for year in range(start, end + 1):
        ext, df, broken = _year_frame(spark, folder, year)
        if broken:
            damaged.append(year)
        if df is None:
            skipped.append(year)
            log.warning("%s: skipped, no readable file", year)
            continue
        log.info("%s: read from %s", year, ext)
        df = df.drop(*[c for c in df.columns if c.strip().lower() == YEAR_COLUMN]).withColumn(
            YEAR_COLUMN, F.lit(year).cast("int")
        )
        text = ext == "csv" or dict(df.dtypes).get(_date_column(df.columns)) == "string"
        pieces.append(conform(df, f"cars_{year}.{ext}", with_day, text=text))
        chosen[year] = ext
    if not pieces:
        raise NoSourceError(f"no readable yearly file for any year in {start}-{end} under {folder}")
    result = pieces[0]
    for piece in pieces[1:]:
        result = result.unionByName(piece)
    return result, FileChoice(chosen, tuple(skipped), tuple(damaged))


def file_report(spark: SparkSession, found: FileChoice) -> DataFrame:
    """One row per selected year: the format read (null if skipped) and whether its Parquet is damaged."""
    years = sorted({*found.chosen, *found.skipped})
    rows = [(year, found.chosen.get(year), year in found.damaged) for year in years]
    return spark.createDataFrame(rows, "file_year INT, format STRING, damaged BOOLEAN")


def _date_column(columns: list[str]) -> str | None:
    names = {c.strip().lower(): c for c in columns}
    return names.get("date_reg", names.get("date"))
