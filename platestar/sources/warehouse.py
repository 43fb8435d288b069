"""Warehouse storage: reading a star, writing all six tables as one version.

A warehouse root holds one folder per table (``<root>/<table>.parquet``).  A
root written by ``write_star`` holds versions instead: every load writes the six
tables into a fresh ``v-<time>-<id>`` folder, dimensions first, and only then
creates that version's ``_COMMITTED`` marker.  Readers take the newest committed
version, so a load stopped half way is never read, and old and new keys never
mix.  Older versions stay on disk until their owner removes them.

The marker lists the folders of every table.  A version may therefore keep tables, or
single years of the fact, of an earlier one instead of writing them again.
"""

from __future__ import annotations

import datetime as dt
import json
import uuid
from collections.abc import Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from platestar.operators.star import BROADCAST_ROWS
from platestar.session import list_names, path_exists, read_text, touch

FACT_COLUMNS = (
    "registration_key", "date_key", "model_key", "state_key", "colour_key", "fuel_key", "registration_count",
)
DIMENSION_TABLES = ("dim_date", "dim_model", "dim_state", "dim_colour", "dim_fuel")
TABLES = (*DIMENSION_TABLES, "fact_registration")
COMMITTED = "_COMMITTED"
VERSION_PREFIX = "v-"

# Which dimension holds each report attribute, and the fact key that reaches it.
ATTRIBUTE_TABLE = {
    "full_date": "dim_date", "year": "dim_date", "quarter": "dim_date", "quarter_name": "dim_date",
    "month_number": "dim_date", "month_name": "dim_date", "month_year": "dim_date",
    "month_year_sort": "dim_date", "day_of_month": "dim_date", "day_name": "dim_date", "is_weekend": "dim_date",
    "maker": "dim_model", "model": "dim_model",
    "state": "dim_state", "colour": "dim_colour", "fuel": "dim_fuel",
}
TABLE_KEY = {
    "dim_date": "date_key", "dim_model": "model_key", "dim_state": "state_key",
    "dim_colour": "colour_key", "dim_fuel": "fuel_key", "fact_registration": "registration_key",
}


# Attributes that a share of the market never narrows its whole by.
MODEL_ATTRIBUTES = ("maker", "model")


@dataclass(frozen=True)
class Star:
    """The six warehouse tables, with the dimensions known to be small enough to broadcast.

    ``location`` is the folder it was read from, unless rows were chosen since.
    ``picked`` holds the makers and models of a selection, and ``unpicked`` the star
    without them: the market that shares are measured against.
    """

    tables: Mapping[str, DataFrame]
    small: frozenset = field(default_factory=frozenset)
    picked: Mapping[str, Sequence] = field(default_factory=dict)
    unpicked: Star | None = None
    location: str | None = None

    @property
    def market(self) -> Star:
        """The star under the same selection but for makers and models."""
        return self.unpicked or self

    @property
    def fact(self) -> DataFrame:
        return self.tables["fact_registration"]

    def dim(self, name: str) -> DataFrame:
        return self.tables[name]

    def dim_for_join(self, name: str) -> DataFrame:
        """A dimension prepared for a join: broadcast when its size was checked small."""
        df = self.tables[name]
        return F.broadcast(df) if name in self.small else df

    def join_dims(self, fact: DataFrame, dims: list[str] | tuple[str, ...]) -> DataFrame:
        """Inner-join the fact to the named dimensions only, on their keys."""
        out = fact
        for name in dims:
            out = out.join(self.dim_for_join(name), TABLE_KEY[name], "inner")
        return out

    def where(self, filters: Mapping[str, Sequence]) -> Star:
        """The star under a selection: ``{attribute: wanted values}``, such as years, states or fuels.

        Only fact rows whose keys lead to wanted members stay, so every report
        dataset can be taken under the selection.  Selected makers and models don't
        narrow ``market``.  Measures that look back a year need the earlier days: give
        them the year themselves.
        """
        market = self.market._narrowed({a: v for a, v in filters.items() if a not in MODEL_ATTRIBUTES})
        picked = dict(self.picked)
        for attribute in MODEL_ATTRIBUTES:
            if attribute in filters:
                wanted = list(filters[attribute])
                picked[attribute] = [v for v in picked.get(attribute, wanted) if v in wanted]
        if not picked:
            return market
        return Star(market._narrowed(picked).tables, self.small, picked, market)

    def _narrowed(self, filters: Mapping[str, Sequence]) -> Star:
        tables = dict(self.tables)
        for attribute, values in filters.items():
            name = ATTRIBUTE_TABLE[attribute]
            tables[name] = tables[name].where(F.col(attribute).isin(list(values)))
        chosen = Star(tables, self.small)
        for name in sorted({ATTRIBUTE_TABLE[a] for a in filters}):
            key = TABLE_KEY[name]
            tables["fact_registration"] = tables["fact_registration"].join(chosen.dim_for_join(name).select(key), key, "left_semi")
        return Star(tables, self.small)

    def spark(self) -> SparkSession:
        return self.fact.sparkSession


def table_path(root: str, table: str) -> str:
    return f"{root.rstrip('/')}/{table}.parquet"


def committed_versions(spark: SparkSession, root: str) -> list[str]:
    """Committed version folders of a versioned root, oldest first."""
    names = [n for n in list_names(spark, root) if n.startswith(VERSION_PREFIX)]
    return [n for n in sorted(names) if path_exists(spark, f"{root.rstrip('/')}/{n}/{COMMITTED}")]


def current_location(spark: SparkSession, root: str) -> str:
    """Folder holding the current tables: the newest committed version, or the root itself."""
    versions = committed_versions(spark, root)
    return f"{root.rstrip('/')}/{versions[-1]}" if versions else root.rstrip("/")


def table_folders(spark: SparkSession, location: str) -> dict[str, list[str]]:
    """The folders that hold each table of a plain root or of one version.

    A version without a list in its marker holds all its tables itself.
    """
    marker = f"{location}/{COMMITTED}"
    text = read_text(spark, marker) if path_exists(spark, marker) else ""
    if not text.startswith("{"):
        return {name: [table_path(location, name)] for name in TABLES}
    root = location.rsplit("/", 1)[0]
    # Folders inside the warehouse are listed relative to it, so that it can be moved.
    return {
        name: [f if f.startswith("/") or ":/" in f else f"{root}/{f}" for f in found]
        for name, found in json.loads(text)["tables"].items()
    }


def fact_years(spark: SparkSession, location: str) -> dict[str, str] | None:
    """The folder of every year of a version's fact, by its name ``year=...``; None for a fact without years."""
    years = {}
    for folder in table_folders(spark, location)["fact_registration"]:
        name = folder.rsplit("/", 1)[1]
        inside = [name] if name.startswith("year=") else [n for n in list_names(spark, folder) if n.startswith("year=")]
        if not inside:
            return None
        years.update({n: folder if n == name else f"{folder}/{n}" for n in inside})
    return years


def small_dimensions(tables: Mapping[str, DataFrame]) -> frozenset:
    """Dimensions with at most ``BROADCAST_ROWS`` rows.

    All five are counted in one job, and each count reads at most
    ``BROADCAST_ROWS + 1`` rows, so the check stays cheap even when a dimension
    turns out to be large.
    """
    probes = [tables[name].limit(BROADCAST_ROWS + 1).select(F.lit(name).alias("table")) for name in DIMENSION_TABLES]
    union = probes[0]
    for probe in probes[1:]:
        union = union.unionAll(probe)
    sizes = {r["table"]: r["count"] for r in union.groupBy("table").count().collect()}
    return frozenset(name for name in DIMENSION_TABLES if sizes.get(name, 0) <= BROADCAST_ROWS)


def read_star(spark: SparkSession, root: str) -> Star:
    """Read the six tables of a warehouse root (versioned or plain)."""
    location = current_location(spark, root)
    folders = table_folders(spark, location)
    tables = {name: spark.read.parquet(*folders[name]) for name in TABLES}
    fact = tables["fact_registration"]
    tables["fact_registration"] = fact.select(*[c for c in FACT_COLUMNS if c in fact.columns])
    return Star(tables, small_dimensions(tables), location=location)


def new_version(root: str) -> str:
    stamp = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%d%H%M%S%f")
    return f"{root.rstrip('/')}/{VERSION_PREFIX}{stamp}-{uuid.uuid4().hex[:8]}"


def write_star(
    spark: SparkSession,
    root: str,
    tables: Mapping[str, DataFrame],
    fact_in_key_order: bool = False,
    kept: Mapping[str, Sequence[str]] | None = None,
    version: str | None = None,
) -> str:
    """Write a new version of the six tables, dimensions first, then commit it.

    The fact is laid out partitioned by year and ordered by date, model and state
    within each file, so a read of one year or a narrow key range skips the rest.
    ``fact_in_key_order`` says the fact's partitions already hold contiguous,
    sorted key ranges (as a freshly numbered fact does), so no new range
    shuffle is needed.  ``kept`` names folders of earlier versions that belong to a table,
    beside what ``tables`` has of it or instead of it.  Returns the version folder.
    """
    version = version or new_version(root)
    kept = kept or {}
    folders = {name: list(kept.get(name, [])) for name in {**dict.fromkeys(TABLES), **kept}}
    # The dimensions are small, independent jobs: submit them together, and start
    # the fact only once all of them are written.
    with ThreadPoolExecutor(max_workers=len(DIMENSION_TABLES)) as pool:
        writes = [
            pool.submit(tables[name].write.mode("overwrite").parquet, table_path(version, name))
            for name in DIMENSION_TABLES
            if name in tables
        ]
        for done in writes:
            done.result()
    if "fact_registration" in tables:
        write_fact_layout(tables["fact_registration"], table_path(version, "fact_registration"), fact_in_key_order)
    for name in tables:
        written = table_path(version, name)
        if name == "fact_registration" and kept.get(name):
            folders[name] += [f"{written}/{n}" for n in list_names(spark, written) if n.startswith("year=")]
        else:
            folders[name].append(written)
    commit(spark, version, folders)
    return version


def commit(spark: SparkSession, version: str, folders: Mapping[str, Sequence[str]]) -> None:
    """Make a version the newest one, with the folders of its tables."""
    inside = version.rsplit("/", 1)[0] + "/"
    listed = {name: [f.removeprefix(inside) for f in found] for name, found in folders.items()}
    touch(spark, f"{version}/{COMMITTED}", json.dumps({"time": dt.datetime.now(dt.timezone.utc).isoformat(), "tables": listed}))


def fact_year(col: str = "date_key"):
    return F.call_function("div", F.col(col), F.lit(10000)).cast("int")


def write_fact_layout(fact: DataFrame, path: str, in_key_order: bool = False) -> None:
    """Write a fact partitioned by year, sorted by date, model and state within files.

    Rows are range-partitioned on (date_key, model_key, state_key), so every task
    writes one contiguous, sorted slice and a year or day holding a large share
    of the rows is spread over several tasks rather than one.  A fact whose
    partitions already are such slices (``in_key_order``) keeps its partitions.
    ``year`` is stored only as the partition folder.  Rows are neither added,
    dropped nor changed.
    """
    with_year = fact.withColumn("year", fact_year())
    if not in_key_order:
        with_year = with_year.repartitionByRange("date_key", "model_key", "state_key")
    (
        with_year.sortWithinPartitions("year", "date_key", "model_key", "state_key")
        .write.mode("overwrite")
        .partitionBy("year")
        .parquet(path)
    )


# DuckDB statement of the partitioned-fact report over the fact by name.
WRITE_PARTITIONED_FACT_SQL = """
SELECT CAST(date_key // 10000 AS INTEGER) AS year, COUNT(*) AS fact_rows,
       CAST(SUM(registration_count) AS BIGINT) AS registrations
FROM fact_registration GROUP BY 1
"""
