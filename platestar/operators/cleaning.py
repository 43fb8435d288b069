"""Cleaning of conformed raw rows: date parsing, year range and label normalisation.

Labels repeat heavily: millions of rows carry a few thousand distinct raw
spellings.  ``clean_registrations`` therefore normalises each distinct
(column, raw value) once, checkpoints that small dictionary, and maps the rows
through it with broadcast hash joins, which run in the same pipelined stage as
the scan and the date filter.  The dictionary is counted first; when it would
exceed ``BROADCAST_ROWS`` entries the rows are normalised in place instead, so
correctness never depends on the labels being few.

The dictionary and the row counts before and after come from one pass over the raw
rows (``survey``), the clean rows from a second one.  The audit operators (quarantine, label map, spelling audit,
cross-year rows) aggregate first and work on the small grouped result, so a
label or date that holds a large share of all rows is pre-aggregated on the
executors before any shuffle.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from platestar.functions.dates import parse_registration_date
from platestar.functions.labels import LABEL_COLUMNS, UNKNOWN, normalise_label
from platestar.session import BROADCAST_ROWS, ensure_checkpoint_dir, stage

CLEAN_COLUMNS = ("date_reg", "type", "maker", "model", "colour", "fuel", "state", "file_year")

PARSED = "_parsed_date"

log = logging.getLogger("platestar.cleaning")


class EmptyCleanError(RuntimeError):
    """Cleaning left no rows, so no calendar or fact can be built."""


@dataclass(frozen=True)
class CleanCounts:
    """Rows before and after cleaning, overall and per file year."""

    before: int
    after: int
    before_by_year: dict[int, int]
    after_by_year: dict[int, int]


# Internal column of conformed rows that already carries the parsed day.
DAY_COLUMN = "_day"


def with_parsed_date(raw: DataFrame) -> DataFrame:
    """Rows with their registration day in ``PARSED``, parsed from text unless already known."""
    if DAY_COLUMN in raw.columns:
        return raw.withColumnRenamed(DAY_COLUMN, PARSED)
    return raw.withColumn(PARSED, parse_registration_date("date_reg"))


def _in_range(start: int, end: int):
    # One membership test evaluates the parsed day once per row; Catalyst copies
    # the parse into every predicate that mentions it.
    return F.year(F.col(PARSED)).isin(list(range(start, end + 1)))


def _label_pairs(raw: DataFrame, columns: tuple[str, ...]) -> DataFrame:
    return raw.select(
        F.explode(
            F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("raw_value")) for c in columns])
        ).alias("p")
    ).select("p.column_name", "p.raw_value")


def label_dictionary(raw: DataFrame, columns: tuple[str, ...] = LABEL_COLUMNS) -> DataFrame | None:
    """Checkpointed (column_name, raw_value, clean_value) of every distinct non-null label.

    Returns None when there are more than ``BROADCAST_ROWS`` distinct labels.
    """
    ensure_checkpoint_dir(raw.sparkSession)
    distinct = _label_pairs(raw, columns).where(F.col("raw_value").isNotNull()).distinct()
    staged = distinct.select(
        "column_name", "raw_value", normalise_label("raw_value").alias("clean_value")
    ).checkpoint(eager=True)
    return staged if staged.count() <= BROADCAST_ROWS else None


def normalise_columns(df: DataFrame, columns: tuple[str, ...], dictionary: DataFrame | None) -> DataFrame:
    """Replace each label column by its normalised form, through the dictionary when given."""
    if dictionary is None:
        return df.withColumns({c: normalise_label(c) for c in columns})
    out = df
    for c in columns:
        entries = dictionary.where(F.col("column_name") == c).select(
            F.col("raw_value").alias(c), F.col("clean_value").alias(f"_clean_{c}")
        )
        out = out.join(F.broadcast(entries), c, "left")
    return out.withColumns({c: F.coalesce(F.col(f"_clean_{c}"), F.lit(UNKNOWN)) for c in columns}).drop(
        *[f"_clean_{c}" for c in columns]
    )


def count_by_labels(
    rows: DataFrame, keys: Sequence[str], dictionary: DataFrame | None, staging: str | None = None
) -> DataFrame:
    """Rows counted per ``keys`` and clean maker, model, state, colour and fuel, from rows with raw labels.

    Every clean label stands as a small number while rows are counted, so each row is
    grouped once and the shuffle carries no text; the names return with the counts.
    With ``staging`` the counts are written to a staging folder of that name, still as numbers.
    Without a ``dictionary`` of the labels, as there are too many, the texts themselves are grouped.
    """
    count = F.count(F.lit(1)).alias("registration_count")
    if dictionary is None:
        counted = normalise_columns(rows, COUNTED_LABELS, None).groupBy(*keys, *COUNTED_LABELS).agg(count)
        return stage(counted, staging) if staging else counted
    number = F.dense_rank().over(Window.partitionBy("column_name").orderBy("clean_value"))
    # A missing label has no entry; it counts as Unknown, which a feed may also spell out.
    number = F.when(F.col("clean_value") == UNKNOWN, 0).otherwise(number)
    numbered = dictionary.withColumn("number", number).checkpoint(eager=True)
    for c in COUNTED_LABELS:
        entries = numbered.where(F.col("column_name") == c)
        rows = rows.join(F.broadcast(entries.select(F.col("raw_value").alias(c), F.col("number").alias(f"_n_{c}"))), c, "left")
    numbers = [F.coalesce(F.col(f"_n_{c}"), F.lit(0)).alias(f"_n_{c}") for c in COUNTED_LABELS]
    counted = rows.groupBy(*keys, *numbers).agg(count)
    if staging:
        counted = stage(counted, staging)
    for c in COUNTED_LABELS:
        entries = numbered.where(F.col("column_name") == c)
        names = entries.select(F.col("number").alias(f"_n_{c}"), F.col("clean_value").alias(c)).distinct()
        counted = counted.join(F.broadcast(names), f"_n_{c}", "left")
    return counted.select(*keys, *[F.coalesce(c, F.lit(UNKNOWN)).alias(c) for c in COUNTED_LABELS], "registration_count")


def dated_rows(raw: DataFrame, start: int, end: int) -> DataFrame:
    """Rows that cleaning keeps, with their day and their labels as they came."""
    parsed = with_parsed_date(raw).where(_in_range(start, end))
    return parsed.select(F.col(PARSED).alias("date_reg"), *LABEL_COLUMNS, F.col("file_year"))


def clean_registrations(raw: DataFrame, start: int, end: int, dictionary: DataFrame | None = None) -> DataFrame:
    """Clean rows: parsed DATE, year within [start, end], normalised labels.

    Rows whose date does not parse, or falls outside the range, are dropped.
    Identical rows stay separate rows: nothing is deduplicated.  Without a
    ``dictionary`` one is built from ``raw`` (one extra pass over the labels).
    """
    if dictionary is None:
        dictionary = label_dictionary(raw)
    return normalise_columns(dated_rows(raw, start, end), LABEL_COLUMNS, dictionary).select(*CLEAN_COLUMNS)


def survey(
    raw: DataFrame, start: int, end: int, columns: Sequence[str] = LABEL_COLUMNS
) -> tuple[DataFrame | None, CleanCounts]:
    """The label dictionary and the row counts before and after cleaning, in one pass.

    Every row counts once per label and once for its file year and whether it is kept; the
    executors add these up before the shuffle.  Without a dictionary (above
    ``BROADCAST_ROWS`` labels) the first value is None.
    """
    ensure_checkpoint_dir(raw.sparkSession)
    kept = F.concat_ws(" ", F.col("file_year"), F.coalesce(_in_range(start, end), F.lit(False)).cast("int"))
    values = {**{c: F.col(c) for c in columns}, "": kept}
    pairs = F.array(*[F.struct(F.lit(name).alias("column_name"), value.alias("raw_value")) for name, value in values.items()])
    found = with_parsed_date(raw).select(F.inline(pairs)).groupBy("column_name", "raw_value").agg(F.count(F.lit(1)).alias("rows"))
    found = found.withColumn("clean_value", normalise_label("raw_value")).checkpoint(eager=True)
    before: dict[int, int] = {}
    after: dict[int, int] = {}
    for row in found.where("column_name = ''").collect():  # two for each file year
        year, is_kept = map(int, row["raw_value"].split(" "))
        before[year] = before.get(year, 0) + row["rows"]
        after[year] = after.get(year, 0) + row["rows"] * is_kept
    counts = CleanCounts(sum(before.values()), sum(after.values()), before, after)
    labels = found.where("column_name != '' AND raw_value IS NOT NULL").drop("rows")
    return (labels if labels.count() <= BROADCAST_ROWS else None), counts


def require_rows(counts: CleanCounts, start: int, end: int) -> CleanCounts:
    """Report the row counts before and after cleaning; fail when no row is left."""
    log.info("cleaning %s-%s: %s rows -> %s rows", start, end, counts.before, counts.after)
    if counts.after == 0:
        raise EmptyCleanError(
            f"cleaning left no rows: {counts.before} raw rows, none with a valid date in {start}-{end}"
        )
    return counts


# Labels that reach a dimension; ``type`` does not, so it is not carried into counts.
COUNTED_LABELS = ("maker", "model", "state", "colour", "fuel")


def clean_label_counts(
    raw: DataFrame, start: int, end: int, raw_rows: dict[int, int] | None = None
) -> tuple[DataFrame, CleanCounts]:
    """Clean rows counted per (date, maker, model, state, colour, fuel), and the row counts.

    A first pass over the raw rows finds their labels and the row counts per file year
    (``survey``).  A second one drops rows with a bad or out-of-range date and groups the others
    once by day and clean labels, which stand as numbers meanwhile (``count_by_labels``); the
    counts are staged under the shared folder.  ``raw_rows`` are the rows per file year
    before cleaning, as counted when the sources were chosen.  Fails when cleaning leaves no row.
    """
    day = [DAY_COLUMN] if DAY_COLUMN in raw.columns else []
    dictionary, found = survey(raw.select("date_reg", *COUNTED_LABELS, "file_year", *day), start, end, COUNTED_LABELS)
    before = dict(raw_rows or found.before_by_year)
    after = {year: n for year, n in found.after_by_year.items() if n}
    counts = require_rows(CleanCounts(sum(before.values()), found.after, before, after), start, end)
    kept = with_parsed_date(raw).where(_in_range(start, end)).select(F.col(PARSED).alias("date_reg"), *COUNTED_LABELS)
    return count_by_labels(kept, ("date_reg",), dictionary, staging="label-counts"), counts


def clean_row_counts(raw: DataFrame, start: int, end: int, columns: Sequence[str]) -> DataFrame:
    """Clean rows counted per ``columns``: any of ``date_reg``, ``file_year`` and the labels.

    Only those columns and the date are read.  Rows are counted per raw label first,
    so each label is normalised once per combination, not once per row.  The counts
    (``registration_count``) are staged.  Fails when cleaning leaves no row.
    """
    day = [DAY_COLUMN] if DAY_COLUMN in raw.columns else []
    parsed = with_parsed_date(raw.select("date_reg", *day, *[c for c in columns if c != "date_reg"]))
    keys = [F.col(PARSED).alias(c) if c == "date_reg" else F.col(c) for c in columns]
    counted = parsed.where(_in_range(start, end)).groupBy(*keys).agg(F.count(F.lit(1)).alias("registration_count"))
    labels = {c: normalise_label(c) for c in columns if c in LABEL_COLUMNS}
    if labels:
        counted = counted.withColumns(labels).groupBy(*columns).agg(F.sum("registration_count").alias("registration_count"))
    counted = stage(counted, "clean-row-counts")
    if counted.isEmpty():
        raise EmptyCleanError(f"cleaning left no rows: none has a valid date in {start}-{end}")
    return counted


NOT_A_DATE = "not a date"
OUTSIDE_YEARS = "outside years"


def rejection(start: int, end: int):
    """Why cleaning drops a row with its parsed day: a reason, or null for a row that stays."""
    return F.when(F.col(PARSED).isNull(), NOT_A_DATE).when(~_in_range(start, end), OUTSIDE_YEARS)


def unparsed_dates(raw: DataFrame) -> DataFrame:
    """One row per (file_year, raw date text) that fails to parse, with its row count.

    Null is kept as a value.  Dates that parse but fall outside the year range are
    not listed: they are valid dates, dropped later by the range.
    """
    day = [DAY_COLUMN] if DAY_COLUMN in raw.columns else []
    return (
        with_parsed_date(raw.select("date_reg", "file_year", *day))
        .where(F.col(PARSED).isNull())
        .groupBy("file_year", F.col("date_reg").alias("raw_value"))
        .agg(F.count(F.lit(1)).alias("rows"))
    )


def label_map(raw: DataFrame, columns: tuple[str, ...] = LABEL_COLUMNS) -> DataFrame:
    """Every raw label of the text columns with its normalised form and row count.

    The six columns are unpivoted and grouped (partial aggregation on the
    executors), and the normalisation runs once per distinct raw value.
    """
    counted = _label_pairs(raw, columns).groupBy("column_name", "raw_value").agg(F.count(F.lit(1)).alias("rows"))
    return counted.select(
        "column_name", "raw_value", normalise_label("raw_value").alias("clean_value"), "rows"
    )


def maker_spellings(raw: DataFrame, start: int, end: int) -> DataFrame:
    """Clean makers that several raw spellings merge into, with those spellings.

    Rows are those that survive cleaning.  Spellings are sorted by code point with
    null last; makers with a single spelling are left out.  The rows are first
    counted per (raw spelling) and only the distinct spellings are grouped per
    maker, so no maker's rows are ever gathered in one task.
    """
    day = [DAY_COLUMN] if DAY_COLUMN in raw.columns else []
    kept = with_parsed_date(raw.select("date_reg", "maker", *day)).where(_in_range(start, end))
    per_spelling = kept.groupBy(F.col("maker").alias("raw")).agg(F.count(F.lit(1)).alias("rows"))
    per_maker = per_spelling.groupBy(normalise_label("raw").alias("maker")).agg(
        F.array_sort(F.collect_list("raw")).alias("named"),
        F.max(F.col("raw").isNull().cast("int")).alias("has_null"),
        F.count(F.lit(1)).alias("n_spellings"),
        F.sum("rows").alias("rows"),
    )
    spellings = F.when(
        F.col("has_null") == 1, F.concat(F.col("named"), F.array(F.lit(None).cast("string")))
    ).otherwise(F.col("named"))
    return per_maker.where(F.col("n_spellings") >= 2).select(
        "maker",
        spellings.alias("spellings"),
        F.col("n_spellings").cast("int").alias("n_spellings"),
        F.col("rows").cast("long").alias("rows"),
    )


def cross_year_rows(counts: DataFrame) -> DataFrame:
    """Clean rows whose date's year differs from the file year that carried them.

    ``counts`` holds clean rows counted per ``date_reg`` and ``file_year``.
    """
    year = F.year("date_reg")
    return (
        counts.select("file_year", year.alias("year"), "registration_count")
        .where(F.col("year") != F.col("file_year"))
        .groupBy("file_year", "year")
        .agg(F.sum("registration_count").alias("rows"))
    )


# DuckDB statements of the cleaning operators over the source tables by name.
_WS_SQL = r"[\s\x{0b}\p{Z}\x{1c}-\x{1f}\x{85}]"
_CASED_SQL = r"\p{Lu}\p{Ll}\p{Lt}"
_ISO_DAY_SQL = r"^\d{4}-\d{2}-\d{2}([ T]\d{1,2}:\d{2}(:\d{2}(\.\d+)?)?)?$"


def normalise_sql(col: str) -> str:
    """The label normalisation as a DuckDB expression."""
    trimmed = f"regexp_replace({col}, '^{_WS_SQL}+|{_WS_SQL}+$', '', 'g')"
    collapsed = f"regexp_replace(replace(replace({trimmed}, '_', ' '), '-', ' '), '{_WS_SQL}+', ' ', 'g')"
    runs = f"regexp_extract_all({collapsed}, '[{_CASED_SQL}]+|[^{_CASED_SQL}]+')"
    return (
        f"CASE WHEN {col} IS NULL THEN 'Unknown' ELSE "
        f"array_to_string(list_transform({runs}, lambda w: upper(w[1]) || lower(w[2:])), '') END"
    )


def parse_date_sql(col: str) -> str:
    """The registration date parse as a DuckDB expression."""
    t = f"regexp_replace({col}, '^{_WS_SQL}+|{_WS_SQL}+$', '', 'g')"
    return f"CASE WHEN regexp_matches({t}, '{_ISO_DAY_SQL}') THEN CAST(try_strptime(substr({t}, 1, 10), '%Y-%m-%d') AS DATE) END"


def clean_rows_sql(start: int, end: int) -> str:
    from platestar.sources.raw import raw_rows_sql

    labels = ", ".join(f"{normalise_sql(c)} AS {c}" for c in LABEL_COLUMNS)
    return f"""
SELECT d AS date_reg, {labels}, file_year FROM (
  SELECT *, {parse_date_sql('date_reg')} AS d FROM ({raw_rows_sql(start, end)})
) WHERE d IS NOT NULL AND year(d) BETWEEN {start} AND {end}
"""


def _raw_sql() -> str:
    from platestar.sources.raw import EXTRACT_YEARS_SQL

    return EXTRACT_YEARS_SQL


CLEAN_REGISTRATIONS_SQL = clean_rows_sql(2019, 2026)

PARSE_REGISTRATION_DATES_SQL = f"""
SELECT file_year, date_reg AS raw_value, COUNT(*) AS rows
FROM ({_raw_sql()})
WHERE ({parse_date_sql('date_reg')}) IS NULL
GROUP BY file_year, date_reg
"""

NORMALISE_LABELS_SQL = " UNION ALL ".join(
    f"""SELECT '{c}' AS column_name, raw_value, {normalise_sql('raw_value')} AS clean_value, COUNT(*) AS rows
FROM (SELECT {c} AS raw_value FROM ({_raw_sql()})) GROUP BY raw_value"""
    for c in LABEL_COLUMNS
)

MAKER_SPELLING_AUDIT_SQL = f"""
WITH kept AS (
  SELECT maker AS raw FROM ({_raw_sql()})
  WHERE ({parse_date_sql('date_reg')}) IS NOT NULL AND year({parse_date_sql('date_reg')}) BETWEEN 2019 AND 2026
), per AS (SELECT raw, COUNT(*) AS n FROM kept GROUP BY raw)
SELECT {normalise_sql('raw')} AS maker,
       list_sort(list(raw) FILTER (WHERE raw IS NOT NULL))
         || CASE WHEN COUNT(*) FILTER (WHERE raw IS NULL) > 0 THEN [NULL::VARCHAR] ELSE [] END AS spellings,
       CAST(COUNT(*) AS INTEGER) AS n_spellings, CAST(SUM(n) AS BIGINT) AS rows
FROM per GROUP BY 1 HAVING COUNT(*) >= 2
"""

CROSS_YEAR_ROWS_SQL = f"""
SELECT file_year, CAST(year(date_reg) AS INTEGER) AS year, COUNT(*) AS rows
FROM ({CLEAN_REGISTRATIONS_SQL}) WHERE year(date_reg) <> file_year
GROUP BY 1, 2
"""
