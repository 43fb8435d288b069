"""Dense surrogate keys in sort order, without gathering rows in one task.

A global ``row_number()`` over an unpartitioned window moves every row to one
task.  That is fine for a dimension whose size has been counted, and
``number_small`` does exactly that.  For anything that grows with the data,
``number_rows`` instead:

1. range-partitions and sorts the rows by the key order (Spark samples the sort
   columns, so a value that holds a third of all rows is still spread over
   several partitions when later sort columns tell its rows apart);
2. numbers rows inside each partition in that order;
3. checkpoints the result into the shared checkpoint folder, so that the
   partition numbering used below can never change on a recomputation;
4. adds to every row the total size of all earlier partitions, taken from a
   table with one row per partition, which is broadcast.  The same per-partition
   summary proves that the keys are unique and dense.

With a weight column the key becomes ``1 + sum of the weights of all earlier
rows``: the first transaction key of an aggregated row.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from platestar.session import ensure_checkpoint_dir

PART = "_part"
BEFORE = "_before"

# monotonically_increasing_id() keeps the partition index in the upper 31 bits
# and the position inside the partition in the lower 33 bits.
_POSITION_BITS = 33


def number_small(df: DataFrame, order: Sequence[str | Column], key: str) -> DataFrame:
    """Key 1..n in the given order, for a table whose size is known to be small."""
    window = Window.orderBy(*order)
    return df.select(F.row_number().over(window).cast("long").alias(key), *df.columns)


def _offset_table(spark, sizes: list[tuple[int, int]]) -> DataFrame:
    """Per partition, the total size of all earlier partitions (one row per partition)."""
    offsets, running = [], 0
    for part, size in sorted(sizes):
        offsets.append((part, running))
        running += size
    return spark.createDataFrame(offsets, f"{PART} INT, _offset LONG")


class NumberingError(RuntimeError):
    """Numbered positions are not exactly 0..n-1 in some partition."""


def number_rows(df: DataFrame, order: Sequence[str], key: str) -> DataFrame:
    """Key 1..n in ascending order of ``order``, for tables of any size.

    Rows equal in every order column receive consecutive keys in an unspecified
    order among themselves.  The result is checkpointed.

    Each partition's positions are summarised (count, smallest, largest) in one
    small job; the summary, one row per partition, yields the offsets and proves
    the numbering: positions running exactly 0..count-1 in every partition give
    disjoint, gap-free key ranges, so the keys are unique and dense without a
    shuffle of the keys themselves.
    """
    spark = df.sparkSession
    ensure_checkpoint_dir(spark)
    columns = df.columns
    part = F.spark_partition_id()
    position = F.monotonically_increasing_id() - F.shiftleft(part.cast("long"), _POSITION_BITS)
    staged = (
        df.orderBy(*order)
        .select(*columns, part.alias(PART), position.alias(BEFORE))
        .checkpoint(eager=True)
    )
    summary = staged.groupBy(PART).agg(
        F.count(F.lit(1)).alias("n"), F.min(BEFORE).alias("lo"), F.max(BEFORE).alias("hi")
    ).collect()
    for row in summary:
        if row["lo"] != 0 or row["hi"] != row["n"] - 1:
            raise NumberingError(f"partition {row[PART]}: positions {row['lo']}..{row['hi']} for {row['n']} rows")
    table = _offset_table(spark, [(row[PART], row["n"]) for row in summary])
    return staged.join(F.broadcast(table), PART).select(
        (F.col("_offset") + F.col(BEFORE) + 1).cast("long").alias(key), *columns
    )


def _running_weight(weight: str):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        from pyspark import TaskContext

        part = TaskContext.get().partitionId()
        carried = 0
        for batch in batches:
            sums = batch[weight].cumsum()
            before = sums - batch[weight] + carried
            carried += int(batch[weight].sum())
            yield batch.assign(**{PART: part, BEFORE: before.astype("int64")})

    return run


def number_weighted(df: DataFrame, order: Sequence[str], key: str, weight: str) -> DataFrame:
    """Key = 1 + sum of ``weight`` over all rows earlier in ``order``.

    Used to give each aggregated row the first key of the block of transaction
    rows it stands for.  The running sum inside a partition is a vectorised
    cumulative sum over Arrow batches; partitions are stitched together as in
    ``number_rows``.  The result is checkpointed.

    As there, a summary per partition proves the numbering: blocks that begin at 0, end at
    the partition's total and hold no weight below 1 give the expanded rows unique, dense keys.
    """
    spark = df.sparkSession
    ensure_checkpoint_dir(spark)
    columns = df.columns
    schema = T.StructType(
        df.schema.fields + [T.StructField(PART, T.IntegerType()), T.StructField(BEFORE, T.LongType())]
    )
    staged = df.orderBy(*order).mapInPandas(_running_weight(weight), schema).checkpoint(eager=True)
    sizes = staged.groupBy(PART).agg(
        F.sum(weight).alias("n"), F.min(BEFORE).alias("lo"), F.max(F.col(BEFORE) + F.col(weight)).alias("hi"),
        F.min(weight).alias("least"),
    ).collect()
    for row in sizes:
        if row["lo"] != 0 or row["hi"] != row["n"] or row["least"] < 1:
            raise NumberingError(f"partition {row[PART]}: blocks {row['lo']}..{row['hi']} for {row['n']} rows")
    table = _offset_table(spark, [(row[PART], int(row["n"])) for row in sizes])
    return staged.join(F.broadcast(table), PART).select(
        (F.col("_offset") + F.col(BEFORE) + 1).cast("long").alias(key), *columns
    )
