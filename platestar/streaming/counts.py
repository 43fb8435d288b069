"""Incremental registration counts from a feed of weekly refreshes.

The feed is a folder that receives one Parquet file (or folder of files) per
refresh, each holding the rows that refresh first published, in the typed
layout.  Structured Streaming reads it file by file and hands each micro-batch to
``foreachBatch``, which cleans the rows the same way as a batch load, counts them
per group and writes those counts under ``<sink>/added/epoch=<n>``.  The value of
a group is the sum of what all epochs added to it, so a row published months late
still raises its own day or month, and the stream keeps no running state: a
batch costs as much as its own rows, however long the stream has lived.

Epochs are written in overwrite mode, so a batch replayed after a failure
replaces its own output instead of adding to it.  The query's checkpoint keeps
the offsets durable, so a restart resumes where the last committed batch ended,
losing and double-counting nothing.  Every ``COMPACT_EVERY`` epochs the sums are
folded into a snapshot, so a reader combines the newest snapshot with the few
epochs written since.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from platestar.functions.arithmetic import percent
from platestar.functions.dates import month_key
from platestar.functions.labels import normalise_label
from platestar.operators.cleaning import COUNTED_LABELS, count_by_labels, label_dictionary
from platestar.session import list_names, path_exists, touch

# Schema of a refresh file: the typed registration layout.
FEED_SCHEMA = T.StructType(
    [
        T.StructField("date_reg", T.TimestampNTZType()),
        T.StructField("type", T.StringType()),
        T.StructField("maker", T.StringType()),
        T.StructField("model", T.StringType()),
        T.StructField("colour", T.StringType()),
        T.StructField("fuel", T.StringType()),
        T.StructField("state", T.StringType()),
        T.StructField("file_year", T.IntegerType()),
        T.StructField("published_at", T.TimestampNTZType()),
    ]
)

DAY_KEYS = ("date_reg", "maker", "model", "state", "colour", "fuel")
MONTH_KEYS = ("month_year_sort", "maker")


def read_feed(spark: SparkSession, feed: str, files_per_batch: int = 1) -> DataFrame:
    """The refresh folder (searched recursively) as a stream, oldest file first."""
    return (
        spark.readStream.schema(FEED_SCHEMA)
        .option("maxFilesPerTrigger", files_per_batch)
        .option("recursiveFileLookup", "true")
        .parquet(feed)
    )


def clean_stream(rows: DataFrame, start: int, end: int) -> DataFrame:
    """Clean rows of a typed feed: the registration day, year in range, normalised labels."""
    day = F.to_date("date_reg")
    labels = [normalise_label(c).alias(c) for c in ("maker", "model", "state", "colour", "fuel")]
    return rows.select(day.alias("date_reg"), *labels).where(F.year("date_reg").isin(list(range(start, end + 1))))


# Every this many epochs the sums are folded into a snapshot, so that readers need
# the newest snapshot and only the epochs written after it.
COMPACT_EVERY = 50


def _snapshot_epochs(spark: SparkSession, sink: str) -> list[int]:
    names = list_names(spark, f"{sink}/totals")
    epochs = [int(n.split("=", 1)[1]) for n in names if n.startswith("epoch=")]
    return sorted(e for e in epochs if path_exists(spark, f"{sink}/totals/epoch={e}/_COMPLETE"))


def current_values(spark: SparkSession, sink: str, keys: tuple[str, ...], value: str, before: int | None = None) -> DataFrame:
    """The value of every group: the newest snapshot plus what later epochs added.

    Only epochs after the snapshot are read (partition pruning on the epoch), so
    the cost does not grow with the life of the stream.  With ``before`` only
    snapshots of earlier epochs are used.
    """
    snapshots = [e for e in _snapshot_epochs(spark, sink) if before is None or e < before]
    added = spark.read.parquet(f"{sink}/added")
    if snapshots:
        base = spark.read.parquet(f"{sink}/totals/epoch={snapshots[-1]}").select(*keys, value)
        added = added.where(F.col("epoch") > snapshots[-1]).select(*keys, value).unionByName(base)
    return added.groupBy(*keys).agg(F.sum(value).cast("long").alias(value))


def compact(spark: SparkSession, sink: str, keys: tuple[str, ...], value: str, epoch: int) -> None:
    """Write the current values as the snapshot of ``epoch`` (complete once its marker exists)."""
    target = f"{sink}/totals/epoch={epoch}"
    current_values(spark, sink, keys, value, before=epoch).write.mode("overwrite").parquet(target)
    touch(spark, f"{target}/_COMPLETE")


def _add(counts: DataFrame, sink: str, keys: tuple[str, ...], epoch: int) -> None:
    """Store what one epoch adds to the counts."""
    counts.write.mode("overwrite").parquet(f"{sink}/added/epoch={epoch}")
    if epoch > 0 and epoch % COMPACT_EVERY == 0:
        compact(counts.sparkSession, sink, keys, "registrations", epoch)


def _revise_months(spark: SparkSession, sink: str, epoch: int) -> None:
    """Re-emit every month that an epoch touched.

    A late row changes its month's total and so every maker's share of that
    month; the revision holds the whole month, recomputed from the current
    counts, under ``<sink>/revisions/epoch=<n>``.
    """
    touched = spark.read.parquet(f"{sink}/added/epoch={epoch}").select("month_year_sort").distinct()
    current = current_values(spark, sink, MONTH_KEYS, "registrations")
    revised = with_month_share(current.join(touched, "month_year_sort", "left_semi"))
    revised.write.mode("overwrite").parquet(f"{sink}/revisions/epoch={epoch}")


def run_counts(
    rows: DataFrame, checkpoint: str, name: str, write: Callable[[DataFrame, int], None], until_done: bool = True
) -> StreamingQuery:
    """Start a stream over the refreshes in ``rows`` that hands every micro-batch and its epoch to ``write``.

    With ``until_done`` the query processes every file present and stops
    (``availableNow``); otherwise it keeps polling the feed.
    """
    writer = rows.writeStream.queryName(name).option("checkpointLocation", checkpoint).foreachBatch(write)
    writer = writer.trigger(availableNow=True) if until_done else writer.trigger(processingTime="1 minute")
    return writer.start()


def _kept(rows: DataFrame, start: int, end: int) -> DataFrame:
    """Rows of a typed feed dated in [start, end], with their day and raw labels."""
    return rows.withColumn("date_reg", F.to_date("date_reg")).where(F.year("date_reg").isin(list(range(start, end + 1))))


def day_counts(rows: DataFrame, start: int, end: int) -> DataFrame:
    """Clean registrations of a batch of refreshes per day and label combination."""
    kept = _kept(rows, start, end)
    counts = count_by_labels(kept, ("date_reg",), label_dictionary(kept, COUNTED_LABELS))
    return counts.select(*DAY_KEYS, F.col("registration_count").alias("registrations"))


def month_counts(rows: DataFrame, start: int, end: int) -> DataFrame:
    """Clean registrations of a batch of refreshes per month and maker; each raw spelling is normalised once a month."""
    month = month_key("date_reg").alias("month_year_sort")
    spelt = _kept(rows, start, end).groupBy(month, F.col("maker").alias("spelling")).agg(F.count(F.lit(1)).alias("n"))
    return spelt.groupBy("month_year_sort", normalise_label("spelling").alias("maker")).agg(F.sum("n").alias("registrations"))


def with_month_share(counts: DataFrame) -> DataFrame:
    """Each maker's percentage of its month, rounded to 2 places, halves away from zero."""
    month_total: Column = F.sum("registrations").over(Window.partitionBy("month_year_sort"))
    return counts.withColumn("_month", month_total).select(
        "month_year_sort", "maker", F.col("registrations").cast("long").alias("registrations"),
        percent("registrations", "_month").alias("market_share_pct"),
    )


def stream_fact_counts(
    spark: SparkSession, feed: str, state: str, start: int, end: int, files_per_batch: int = 1
) -> DataFrame:
    """Run the day-level counts over every refresh in ``feed`` and return the current counts.

    ``state`` holds the query's checkpoint and its output; running again with
    the same ``state`` resumes and only processes refreshes that arrived since.
    ``files_per_batch`` should be the number of files that a refresh consists of.
    """
    sink = f"{state}/sink"

    def write(batch: DataFrame, epoch: int) -> None:
        _add(day_counts(batch, start, end), sink, DAY_KEYS, epoch)

    run_counts(read_feed(spark, feed, files_per_batch), f"{state}/progress", "fact_counts", write).awaitTermination()
    return current_values(spark, sink, DAY_KEYS, "registrations")


def stream_maker_monthly(
    spark: SparkSession, feed: str, state: str, start: int, end: int, files_per_batch: int = 1
) -> DataFrame:
    """Run the monthly maker counts over every refresh in ``feed``; return counts and shares.

    ``state`` and ``files_per_batch`` are as in ``stream_fact_counts``.
    """
    sink = f"{state}/sink"

    def write(batch: DataFrame, epoch: int) -> None:
        _add(month_counts(batch, start, end), sink, MONTH_KEYS, epoch)
        _revise_months(batch.sparkSession, sink, epoch)

    run_counts(read_feed(spark, feed, files_per_batch), f"{state}/progress", "maker_monthly", write).awaitTermination()
    return with_month_share(current_values(spark, sink, MONTH_KEYS, "registrations"))
