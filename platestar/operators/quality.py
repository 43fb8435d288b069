"""Data-quality gates and checks over a star.

Each gate is one aggregate over the table it guards: only a handful of numbers
reach the driver.  Gates raise ``GateError`` with the failing figures; the
``*_report`` functions return the same figures as DataFrames for inspection.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# (fact key column, dimension table, dimension key column)
FACT_REFERENCES = (
    ("date_key", "dim_date", "date_key"),
    ("model_key", "dim_model", "model_key"),
    ("state_key", "dim_state", "state_key"),
    ("colour_key", "dim_colour", "colour_key"),
    ("fuel_key", "dim_fuel", "fuel_key"),
)

# (table, key column) of every warehouse table.
TABLE_KEYS = (
    ("dim_date", "date_key"),
    ("dim_model", "model_key"),
    ("dim_state", "state_key"),
    ("dim_colour", "colour_key"),
    ("dim_fuel", "fuel_key"),
    ("fact_registration", "registration_key"),
)


class GateError(RuntimeError):
    """A quality gate failed; nothing should be written."""


def null_keys(keyed: DataFrame, keys: tuple[str, ...]) -> dict[str, int]:
    """Null count of each key column, in one aggregate."""
    row = keyed.agg(*[F.count_if(F.col(k).isNull()).alias(k) for k in keys]).first()
    return {k: int(row[k]) for k in keys}


def require_no_null_keys(keyed: DataFrame, keys: tuple[str, ...]) -> None:
    """Fail when a key lookup left a null, naming each column and its count."""
    counts = null_keys(keyed, keys)
    bad = {k: n for k, n in counts.items() if n}
    if bad:
        detail = ", ".join(f"{k}: {n} rows" for k, n in bad.items())
        raise GateError(f"rows failed to find a dimension member ({detail})")


def require_no_orphans(report: DataFrame) -> DataFrame:
    """Fail, naming each key column of an ``orphan_report`` with orphans and their number."""
    found = {r["key_column"]: r["orphan_rows"] for r in report.collect() if r["orphan_rows"]}
    if found:
        raise GateError("fact keys without a dimension row: " + ", ".join(f"{k} ({n} rows)" for k, n in found.items()))
    return report


def orphan_report(tables: Mapping[str, DataFrame], dim_is_small: Mapping[str, bool] | None = None) -> DataFrame:
    """Per fact key column: fact rows whose key is null or matches no dimension row.

    One pass over the fact: it is left-joined to the distinct keys of all five
    dimensions (small ones broadcast), each join adding a flag, and one
    aggregate counts the rows and registrations without a match per key.
    """
    fact = tables["fact_registration"].select(*[k for k, _, _ in FACT_REFERENCES], "registration_count")
    for fact_key, dim_name, dim_key in FACT_REFERENCES:
        keys = tables[dim_name].select(F.col(dim_key).alias(fact_key), F.lit(True).alias(f"_has_{fact_key}")).distinct()
        if dim_is_small is None or dim_is_small.get(dim_name, False):
            keys = F.broadcast(keys)
        fact = fact.join(keys, fact_key, "left")
    count = F.col("registration_count")
    figures = fact.agg(
        *[F.count_if(F.col(f"_has_{k}").isNull()).alias(f"rows_{k}") for k, _, _ in FACT_REFERENCES],
        *[
            F.coalesce(F.sum(F.when(F.col(f"_has_{k}").isNull(), count)), F.lit(0)).alias(f"regs_{k}")
            for k, _, _ in FACT_REFERENCES
        ],
    )
    per_key = F.array(
        *[
            F.struct(
                F.lit(k).alias("key_column"),
                F.col(f"rows_{k}").cast("long").alias("orphan_rows"),
                F.col(f"regs_{k}").cast("long").alias("orphan_registrations"),
            )
            for k, _, _ in FACT_REFERENCES
        ]
    )
    return figures.select(F.explode(per_key).alias("o")).select("o.*")


def orphan_fact_rows(fact: DataFrame, dim_model: DataFrame, small: bool = True) -> DataFrame:
    """Fact rows whose model key has no row in the model dimension."""
    keys = dim_model.select("model_key").distinct()
    return fact.join(F.broadcast(keys) if small else keys, "model_key", "left_anti").select(*fact.columns)


def check_fact(spark: SparkSession, source_rows: int, fact: DataFrame, keys: tuple[str, ...]) -> DataFrame:
    """Null-key and reconciliation gates in one aggregate over the fact.

    Fails naming every key column with nulls (a label without a dimension
    member), then unless the fact's total equals ``source_rows``.  Returns the
    reconciliation row.
    """
    figures = fact.agg(
        F.count(F.lit(1)).alias("n"),
        F.sum("registration_count").alias("total"),
        *[F.count_if(F.col(k).isNull()).alias(k) for k in keys],
    ).first()
    bad = {k: figures[k] for k in keys if figures[k]}
    if bad:
        detail = ", ".join(f"{k}: {n} rows" for k, n in bad.items())
        raise GateError(f"rows failed to find a dimension member ({detail})")
    fact_rows, total = int(figures["n"]), int(figures["total"] or 0)
    report = spark.createDataFrame(
        [(source_rows, fact_rows, total, total == source_rows)],
        "source_rows BIGINT, fact_rows BIGINT, fact_total BIGINT, matched BOOLEAN",
    )
    return require_reconciled(report)


def reconcile(spark: SparkSession, source_rows: int, fact: DataFrame) -> DataFrame:
    """One row comparing the clean row count with the fact's rows and total."""
    row = fact.agg(F.count(F.lit(1)).alias("n"), F.sum("registration_count").alias("total")).first()
    fact_rows, total = int(row["n"]), int(row["total"] or 0)
    return spark.createDataFrame(
        [(source_rows, fact_rows, total, total == source_rows)],
        "source_rows BIGINT, fact_rows BIGINT, fact_total BIGINT, matched BOOLEAN",
    )


def require_reconciled(report: DataFrame) -> DataFrame:
    row = report.first()
    if not row["matched"]:
        raise GateError(
            f"reconciliation failed: {row['source_rows']} clean source rows but the fact totals {row['fact_total']}"
        )
    return report


def table_key_report(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Per table given: rows, null keys and the number of key values that repeat."""
    frames = []
    for table, key in TABLE_KEYS:
        if table not in tables:
            continue
        per_key = tables[table].groupBy(key).agg(F.count(F.lit(1)).alias("n"))
        frames.append(
            per_key.agg(
                F.lit(table).alias("table_name"),
                F.lit(key).alias("key_column"),
                F.coalesce(F.sum("n"), F.lit(0)).cast("long").alias("rows"),
                F.coalesce(F.sum(F.when(F.col(key).isNull(), F.col("n"))), F.lit(0)).cast("long").alias("null_keys"),
                F.count_if(F.col(key).isNotNull() & (F.col("n") > 1)).cast("long").alias("repeated_keys"),
            )
        )
    out = frames[0]
    for frame in frames[1:]:
        out = out.unionByName(frame)
    return out


def require_unique_keys(report: DataFrame) -> DataFrame:
    rows = report.collect()
    bad = [r for r in rows if r["null_keys"] or r["repeated_keys"]]
    if bad:
        detail = ", ".join(
            f"{r['table_name']}.{r['key_column']}: {r['null_keys']} null, {r['repeated_keys']} repeated" for r in bad
        )
        raise GateError(f"table keys are not unique and non-null ({detail})")
    return report


def days_without_registrations(dim_date: DataFrame, fact: DataFrame) -> DataFrame:
    """Calendar days that no fact row refers to (orphan model keys count as rows)."""
    used = fact.select("date_key").distinct()
    return dim_date.join(used, "date_key", "left_anti").select("date_key", "full_date", "day_name", "is_weekend")


# DuckDB statements of the checks over tables of the warehouse's names.
CHECK_ORPHAN_KEYS_SQL = " UNION ALL ".join(
    f"""SELECT '{fk}' AS key_column, COUNT(*) AS orphan_rows,
       CAST(COALESCE(SUM(f.registration_count), 0) AS BIGINT) AS orphan_registrations
FROM fact_registration f WHERE f.{fk} IS NULL OR f.{fk} NOT IN (SELECT {dk} FROM {dim} WHERE {dk} IS NOT NULL)"""
    for fk, dim, dk in FACT_REFERENCES
)

CHECK_TABLE_KEYS_SQL = " UNION ALL ".join(
    f"""SELECT '{table}' AS table_name, '{key}' AS key_column,
       (SELECT COUNT(*) FROM {table}) AS rows,
       (SELECT COUNT(*) FROM {table} WHERE {key} IS NULL) AS null_keys,
       (SELECT COUNT(*) FROM (SELECT {key} FROM {table} WHERE {key} IS NOT NULL GROUP BY {key} HAVING COUNT(*) > 1))
         AS repeated_keys"""
    for table, key in TABLE_KEYS
)

ORPHAN_FACT_ROWS_SQL = """
SELECT f.* FROM fact_registration f
WHERE NOT EXISTS (SELECT 1 FROM dim_model m WHERE m.model_key = f.model_key)
"""

DAYS_WITHOUT_REGISTRATIONS_SQL = """
SELECT d.date_key, d.full_date, d.day_name, d.is_weekend FROM dim_date d
WHERE NOT EXISTS (SELECT 1 FROM fact_registration f WHERE f.date_key = d.date_key)
"""
