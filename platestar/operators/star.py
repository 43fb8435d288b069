"""Star schema construction: calendar, dimensions, key lookup and the fact.

The build aggregates the clean rows once, by date and the five labels, and
checkpoints that grouped result.  Everything after it (dimensions, key lookup,
numbering, gates) reads the grouped rows instead of the raw feed, so the raw
feed is cleaned and scanned once.  Partial aggregation on the executors means a
maker holding a third of all rows never sends more than one row per distinct
combination and partition into the shuffle.

Dimensions are the distinct values numbered 1..n in code-point order.  They are
counted before use: a dimension under ``BROADCAST_ROWS`` rows is numbered with a
single window and broadcast into the key lookup; a larger one is numbered with
the distributed numbering of ``keys.number_rows`` and joined with a shuffle.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from platestar.functions.dates import calendar_columns, date_key
from platestar.functions.labels import normalise_label
from platestar.operators.cleaning import EmptyCleanError
from platestar.operators.keys import number_rows, number_small, number_weighted
from platestar.session import BROADCAST_ROWS, ensure_checkpoint_dir

# Transaction rows expanded from one aggregated row in one step; larger counts
# are first split into blocks of this size, which are spread over tasks.
EXPAND_BLOCK = 100_000

# Rows with at most this many copies are expanded without being moved to another task.
EXPAND_IN_PLACE = 100

FACT_KEYS = ("date_key", "model_key", "state_key", "colour_key", "fuel_key")
FACT_COLUMNS = ("registration_key", *FACT_KEYS, "registration_count")
LABELS = ("maker", "model", "state", "colour", "fuel")

# Attribute dimensions: (table, key column, label column).
ATTRIBUTE_DIMENSIONS = (
    ("dim_state", "state_key", "state"),
    ("dim_colour", "colour_key", "colour"),
    ("dim_fuel", "fuel_key", "fuel"),
)

CALENDAR_COLUMNS = (
    "date_key", "full_date", "year", "quarter", "quarter_name", "month_number", "month_name",
    "month_year", "month_year_sort", "day_of_month", "day_name", "is_weekend",
)


@dataclass(frozen=True)
class Dimension:
    """A numbered dimension and whether it is small enough to broadcast."""

    frame: DataFrame
    rows: int

    @property
    def small(self) -> bool:
        return self.rows <= BROADCAST_ROWS

    def for_join(self) -> DataFrame:
        return F.broadcast(self.frame) if self.small else self.frame


def calendar_between(spark: SparkSession, first: dt.date, last: dt.date) -> DataFrame:
    """One row per day from ``first`` to ``last`` inclusive, with reporting labels."""
    days = spark.range(1).select(F.explode(F.sequence(F.lit(first), F.lit(last))).alias("d"))
    return days.select(*calendar_columns("d"))


def date_bounds(df: DataFrame, column: str = "date_reg") -> tuple[dt.date, dt.date]:
    """Earliest and latest date; fails when there are none."""
    row = df.agg(F.min(column).alias("lo"), F.max(column).alias("hi")).first()
    if row is None or row["lo"] is None:
        raise EmptyCleanError("no clean rows: the calendar would be empty")
    return row["lo"], row["hi"]


def build_calendar(clean: DataFrame) -> DataFrame:
    """Date dimension: every day from the first to the last clean date, no padding."""
    first, last = date_bounds(clean)
    return calendar_between(clean.sparkSession, first, last)








def build_dimensions(grouped: DataFrame, raw_labels: bool = False) -> tuple[Dimension | None, dict[str, Dimension]]:
    """The model, state, colour and fuel dimensions from one distinct pass.

    Dimensions whose labels ``grouped`` lacks are left out (the model one is None then).
    Members of all four are collected as (dimension, a, b) rows in one
    aggregation and checkpointed; each dimension is then counted and numbered,
    small ones with one window per dimension, large ones distributed.
    With ``raw_labels`` the labels of ``grouped`` are still to be normalised, which is
    done once for each distinct member.
    """
    specs = [("dim_model", "model_key", ["maker", "model"])] + [
        (table, key, [label]) for table, key, label in ATTRIBUTE_DIMENSIONS
    ]
    specs = [spec for spec in specs if set(spec[2]) <= set(grouped.columns)]
    members = [
        F.struct(
            F.lit(table).alias("dimension"),
            F.col(columns[0]).alias("a"),
            (F.col(columns[1]) if len(columns) > 1 else F.lit(None).cast("string")).alias("b"),
        )
        for table, _, columns in specs
    ]
    ensure_checkpoint_dir(grouped.sparkSession)
    distinct = grouped.select(F.explode(F.array(*members)).alias("m")).select("m.*").distinct()
    if raw_labels:
        # The checkpoint keeps Spark from merging both distincts, which would normalise every row.
        distinct = distinct.checkpoint(eager=True).select("dimension", normalise_label("a").alias("a"), normalise_label("b").alias("b")).distinct()
    distinct = distinct.checkpoint(eager=True)
    sizes = {r["dimension"]: int(r["count"]) for r in distinct.groupBy("dimension").count().collect()}
    dims = {}
    for table, key, columns in specs:
        part = distinct.where(F.col("dimension") == table)
        named = part.select(F.col("a").alias(columns[0]), *([F.col("b").alias(columns[1])] if len(columns) > 1 else []))
        rows = sizes.get(table, 0)
        numbered = number_small(named, columns, key) if rows <= BROADCAST_ROWS else number_rows(named, columns, key)
        dims[table] = Dimension(numbered.select(key, *columns), rows)
    return dims.pop("dim_model", None), dims


def attribute_dimensions_long(dims: dict[str, Dimension]) -> DataFrame:
    """The attribute dimensions as one table of (dimension, key, value)."""
    frames = [
        dims[table].frame.select(F.lit(label).alias("dimension"), F.col(key).alias("key"), F.col(label).alias("value"))
        for table, key, label in ATTRIBUTE_DIMENSIONS
    ]
    out = frames[0]
    for frame in frames[1:]:
        out = out.unionByName(frame)
    return out


def attach_keys(rows: DataFrame, model: Dimension, attributes: dict[str, Dimension]) -> DataFrame:
    """Replace labels with surrogate keys and the date with its yyyyMMdd key.

    Lookups are left joins, so a label without a member gets a null key rather
    than losing its row; the orphan gate counts such nulls.  Small dimensions are
    broadcast, so the rows are never shuffled for the lookup.
    """
    keyed = rows.join(model.for_join(), ["maker", "model"], "left")
    for table, key, label in ATTRIBUTE_DIMENSIONS:
        keyed = keyed.join(attributes[table].for_join(), [label], "left")
    keep = [c for c in keyed.columns if c not in ("date_reg", *LABELS, "type", "file_year")]
    return keyed.select(date_key("date_reg").alias("date_key"), *[c for c in keep if c != "date_key"])




def aggregated_fact(keyed: DataFrame) -> DataFrame:
    """Fact at the aggregated grain, keyed 1..n in ascending order of the five keys.

    ``keyed`` holds one row per distinct label combination, and labels map one to
    one onto keys, so no second aggregation is needed.
    """
    numbered = number_rows(keyed.select(*FACT_KEYS, "registration_count"), list(FACT_KEYS), "registration_key")
    return numbered.select(*FACT_COLUMNS)


def expand_counts(rows: DataFrame, count: str = "registration_count", position: str | None = None) -> DataFrame:
    """One row per unit of ``count``: each row repeated ``count`` times, the count dropped.

    With ``position`` each copy also carries its index 0..count-1 in that column.
    Rows with up to ``EXPAND_IN_PLACE`` copies expand where they are.  Larger counts are
    cut into blocks of ``EXPAND_BLOCK`` that are spread over tasks, so a row standing for
    millions of registrations never expands in one task.
    """
    others = [c for c in rows.columns if c != count]
    few = rows.where(F.col(count) <= EXPAND_IN_PLACE).select(
        *others, F.lit(0).cast("long").alias("_start"), F.col(count).cast("long").alias("_size")
    )
    many = rows.where(F.col(count) > EXPAND_IN_PLACE)
    n_blocks = F.call_function("div", F.col(count) + (EXPAND_BLOCK - 1), F.lit(EXPAND_BLOCK))
    blocks = many.select(*others, count, F.explode(F.sequence(F.lit(0).cast("long"), n_blocks - 1)).alias("_block"))
    start = F.col("_block") * EXPAND_BLOCK
    size = F.least(F.col(count) - start, F.lit(EXPAND_BLOCK).cast("long"))
    spread = blocks.select(*others, start.alias("_start"), size.alias("_size"))
    spread = spread.repartition(spread.sparkSession.sparkContext.defaultParallelism)
    copies = few.unionAll(spread).select(
        *others, "_start", F.explode(F.sequence(F.lit(0).cast("long"), F.col("_size") - 1)).alias("_i")
    )
    if position is None:
        return copies.select(*others)
    return copies.select(*others, (F.col("_start") + F.col("_i")).alias(position))


def transaction_fact(keyed: DataFrame) -> DataFrame:
    """Fact at transaction grain: one row per clean registration, count 1.

    Each aggregated row gets the first key of its block of transaction rows (a
    running sum of counts in key order), then expands into that many rows with
    consecutive keys.
    """
    first = number_weighted(
        keyed.select(*FACT_KEYS, "registration_count"), list(FACT_KEYS), "first_key", "registration_count"
    )
    rows = expand_counts(first, position="_n")
    return rows.select(
        (F.col("first_key") + F.col("_n")).alias("registration_key"), *FACT_KEYS,
        F.lit(1).cast("long").alias("registration_count"),
    )


@dataclass(frozen=True)
class StarBuild:
    """The six tables of a freshly built star, with the counted dimension sizes."""

    dim_date: DataFrame
    dim_model: Dimension
    attributes: dict[str, Dimension]
    fact: DataFrame

    def tables(self) -> dict[str, DataFrame]:
        return {
            "dim_date": self.dim_date,
            "dim_model": self.dim_model.frame,
            "dim_state": self.attributes["dim_state"].frame,
            "dim_colour": self.attributes["dim_colour"].frame,
            "dim_fuel": self.attributes["dim_fuel"].frame,
            "fact_registration": self.fact,
        }


def build_star(grouped: DataFrame, aggregate: bool = True) -> StarBuild:
    """Calendar, four dimensions and the fact from clean label counts.

    ``grouped`` holds one row per (date_reg, maker, model, state, colour, fuel)
    with its ``registration_count`` (see ``cleaning.clean_label_counts``); the
    calendar, dimensions and fact are all derived from it.  The gates (every
    label found its member, the fact accounts for every clean row) run over the
    built fact, see ``quality.check_fact``.
    """
    dim_date = build_calendar(grouped)
    model, attributes = build_dimensions(grouped)
    keyed = attach_keys(grouped, model, attributes)
    fact = aggregated_fact(keyed) if aggregate else transaction_fact(keyed)
    return StarBuild(dim_date.select(*CALENDAR_COLUMNS), model, attributes, fact)


# DuckDB statements of the star operators over the clean rows of 2019-2026.
def _clean_sql(start: int = 2019, end: int = 2026) -> str:
    from platestar.operators.cleaning import clean_rows_sql

    return clean_rows_sql(start, end)


def warehouse_sql(start: int, end: int) -> dict[str, str]:
    """Statements of the six tables a load of [start, end] builds, keyed by table name."""
    clean = f"clean AS ({_clean_sql(start, end)})"
    dims = f"""{clean},
dim_model AS (SELECT ROW_NUMBER() OVER (ORDER BY maker, model) AS model_key, maker, model
              FROM (SELECT DISTINCT maker, model FROM clean)),
dim_state AS (SELECT ROW_NUMBER() OVER (ORDER BY state) AS state_key, state FROM (SELECT DISTINCT state FROM clean)),
dim_colour AS (SELECT ROW_NUMBER() OVER (ORDER BY colour) AS colour_key, colour FROM (SELECT DISTINCT colour FROM clean)),
dim_fuel AS (SELECT ROW_NUMBER() OVER (ORDER BY fuel) AS fuel_key, fuel FROM (SELECT DISTINCT fuel FROM clean)),
keyed AS (
  SELECT CAST(strftime(c.date_reg, '%Y%m%d') AS INTEGER) AS date_key, m.model_key, s.state_key, co.colour_key, fu.fuel_key
  FROM clean c
  LEFT JOIN dim_model m ON c.maker = m.maker AND c.model = m.model
  LEFT JOIN dim_state s ON c.state = s.state
  LEFT JOIN dim_colour co ON c.colour = co.colour
  LEFT JOIN dim_fuel fu ON c.fuel = fu.fuel
)"""
    days = f"""{clean},
days AS (SELECT CAST(range AS DATE) AS d FROM range((SELECT MIN(date_reg) FROM clean),
                                                   (SELECT MAX(date_reg) FROM clean) + INTERVAL 1 DAY, INTERVAL 1 DAY))"""
    return {
        "dim_date": f"""WITH {days}
SELECT CAST(strftime(d, '%Y%m%d') AS INTEGER) AS date_key, d AS full_date, CAST(year(d) AS INTEGER) AS year,
       CAST(quarter(d) AS INTEGER) AS quarter, 'Q' || quarter(d) AS quarter_name, CAST(month(d) AS INTEGER) AS month_number,
       strftime(d, '%b') AS month_name, strftime(d, '%b %Y') AS month_year,
       CAST(strftime(d, '%Y%m') AS INTEGER) AS month_year_sort, CAST(day(d) AS INTEGER) AS day_of_month,
       strftime(d, '%a') AS day_name, isodow(d) >= 6 AS is_weekend
FROM days""",
        "dim_model": f"WITH {dims} SELECT CAST(model_key AS BIGINT) AS model_key, maker, model FROM dim_model",
        "dim_state": f"WITH {dims} SELECT CAST(state_key AS BIGINT) AS state_key, state FROM dim_state",
        "dim_colour": f"WITH {dims} SELECT CAST(colour_key AS BIGINT) AS colour_key, colour FROM dim_colour",
        "dim_fuel": f"WITH {dims} SELECT CAST(fuel_key AS BIGINT) AS fuel_key, fuel FROM dim_fuel",
        "keyed": f"""WITH {dims} SELECT date_key, CAST(model_key AS BIGINT) AS model_key, CAST(state_key AS BIGINT) AS state_key,
       CAST(colour_key AS BIGINT) AS colour_key, CAST(fuel_key AS BIGINT) AS fuel_key FROM keyed""",
        "fact_registration": f"""WITH {dims}, g AS (
  SELECT date_key, model_key, state_key, colour_key, fuel_key, COUNT(*) AS registration_count
  FROM keyed GROUP BY ALL
)
SELECT CAST(ROW_NUMBER() OVER (ORDER BY date_key, model_key, state_key, colour_key, fuel_key) AS BIGINT)
         AS registration_key,
       date_key, CAST(model_key AS BIGINT) AS model_key, CAST(state_key AS BIGINT) AS state_key,
       CAST(colour_key AS BIGINT) AS colour_key, CAST(fuel_key AS BIGINT) AS fuel_key,
       CAST(registration_count AS BIGINT) AS registration_count
FROM g""",
        "fact_transactions": f"""WITH {dims}
SELECT CAST(ROW_NUMBER() OVER (ORDER BY date_key, model_key, state_key, colour_key, fuel_key) AS BIGINT)
         AS registration_key,
       date_key, CAST(model_key AS BIGINT) AS model_key, CAST(state_key AS BIGINT) AS state_key,
       CAST(colour_key AS BIGINT) AS colour_key, CAST(fuel_key AS BIGINT) AS fuel_key,
       CAST(1 AS BIGINT) AS registration_count
FROM keyed""",
    }


_WAREHOUSE_SQL = warehouse_sql(2019, 2026)
BUILD_CALENDAR_SQL = _WAREHOUSE_SQL["dim_date"]
BUILD_MODEL_DIMENSION_SQL = _WAREHOUSE_SQL["dim_model"]
BUILD_ATTRIBUTE_DIMENSIONS_SQL = " UNION ALL ".join(
    f"SELECT '{label}' AS dimension, {key} AS key, {label} AS value FROM ({_WAREHOUSE_SQL[table]})"
    for table, key, label in ATTRIBUTE_DIMENSIONS
)
ATTACH_DIMENSION_KEYS_SQL = _WAREHOUSE_SQL["keyed"]
