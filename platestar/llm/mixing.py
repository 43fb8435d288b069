"""Mix sources to target weights by repeating whole documents.

Each source gets a share of the wanted words by its weight.  A source may be
repeated only so often; what its share has beyond that goes to the others by
weight, until no source is above its limit.  A target of 1.4 times a source's
size takes every document once and a seeded sample worth 0.4 of the words again.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from platestar.llm.columns import others
from platestar.llm.words import WORD_PATTERN
from platestar.session import stage

# The plan holds one row per source and is made on the driver.
MAX_SOURCES = 1_000_000
# A sample is drawn in passes, each of which takes a run of slices of what is left of a
# source.  Slices grow from single documents by 1/256 each, so a run ends close to the
# need however many documents are left.
GROWTH = 256
# A sample is complete when it lacks at most this part of its source's target, or no document fits.
TOLERANCE = 1e-4
# Passes in a row without a slice that fits, after which a source is left as it is.
MISSES = 3
# Plans of up to this many sources are broadcast; longer ones are joined by a shuffle.
SMALL_PLAN = 10_000


def word_count(text: str) -> Column:
    """Words of a text; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD_PATTERN)), F.lit(0)).cast("long")


def fill_to_caps(weights: Sequence[float], caps: Sequence[float], total: float) -> list[float]:
    """Split ``total`` by weight, none above its cap; the excess is shared again by weight.

    If all caps together are below ``total``, everyone gets its cap.
    """
    given = [0.0] * len(weights)
    open_ = [i for i, w in enumerate(weights) if w > 0]
    left = total
    while open_:
        whole = sum(weights[i] for i in open_)
        full = [i for i in open_ if left * weights[i] / whole >= caps[i]]
        if not full:
            for i in open_:
                given[i] = left * weights[i] / whole
            break
        for i in full:
            given[i] = float(caps[i])
        left = max(0.0, left - sum(caps[i] for i in full))
        closed = set(full)
        open_ = [i for i in open_ if i not in closed]
    return given


def cycle_weights(sources: list[str | None], weights: Sequence[float] = (3, 1, 2)) -> list[float]:
    """Weights by the order of the sources' code points, null last, repeating."""
    order = sorted(range(len(sources)), key=lambda i: (sources[i] is None, sources[i] or ""))
    out = [0.0] * len(sources)
    for rank, i in enumerate(order):
        out[i] = float(weights[rank % len(weights)])
    return out


def _mixed(
    docs: DataFrame, weigh: Callable[[list[str | None]], list[float]], share: float, max_epochs: float, seed: int, key: str
) -> DataFrame:
    """Every row of ``docs`` as a struct ``_row``, with a struct ``_mix`` that tells what the mix takes of it."""
    spark = docs.sparkSession
    drawn = F.xxhash64(F.lit(seed), F.coalesce(F.col(f"`{key}`").cast("string"), F.md5("text")))
    sized = docs.select(F.struct("*").alias("_row"), "source", word_count("text").alias("_size"), drawn.alias("_draw"))
    slim = stage(sized.select("source", F.col("_size").alias("size"), "_draw"), "mixing")
    sizes = slim.groupBy("source").agg(F.sum("size").alias("size")).limit(MAX_SOURCES + 1).collect()
    if len(sizes) > MAX_SOURCES:
        raise ValueError(f"more than {MAX_SOURCES} sources: group them first")
    names, totals = [r["source"] for r in sizes], [r["size"] for r in sizes]
    targets = fill_to_caps(weigh(names), [max_epochs * n for n in totals], share * sum(totals))
    plan = {
        name: {"size": n, "target": t, "whole": int(t // n) if n else 0, "left": t % n if n else 0.0, "runs": [], "misses": 0}
        for name, n, t in zip(names, totals, targets, strict=True)
    }
    _draw_samples(slim, plan)
    copies = (F.col("_whole") + F.when(_sampled(F.col("_size")), 1).otherwise(0)).cast("int")
    mix = F.struct(
        F.col("_size").alias("size"),
        F.col("_source_size").alias("source_size"),
        F.col("_target").alias("target"),
        copies.alias("copies"),
        (F.col("_size") * copies).alias("taken"),
    )
    planned = sized.join(_plan_table(spark, plan), F.col("source").eqNullSafe(F.col("_source")))
    return planned.select("_row", mix.alias("_mix"))


def mix_sources(
    docs: DataFrame,
    weigh: Callable[[list[str | None]], list[float]] = cycle_weights,
    share: float = 1.5,
    max_epochs: float = 2.0,
    seed: int = 0,
    key: str = "doc_id",
) -> DataFrame:
    """``docs`` with what the mix takes of each.

    Adds ``size`` (words), ``source_size``, ``target`` (words its source should
    give), ``copies`` (times that the document is taken) and ``taken`` (words); existing
    columns of these names are replaced.  The mix has ``share`` times the words of
    ``docs``; no source, and so no document, is taken more than ``max_epochs``
    times, rounded up.  What is taken of a source is below its target by at most
    ``TOLERANCE`` of it or by less than the smallest document that was left out; a document
    larger than what its source still needs is passed over.  Documents without words take
    no part in reaching a target.
    A null source is one of its own.  Rows that repeat a key are taken alike.  An
    empty table gives an empty result.
    """
    rest = [F.col(f"_row.`{c}`") for c in others(docs, ("size", "source_size", "target", "copies", "taken"))]
    return _mixed(docs, weigh, share, max_epochs, seed, key).select(*rest, "_mix.*")


def mixed_corpus(
    docs: DataFrame,
    weigh: Callable[[list[str | None]], list[float]] = cycle_weights,
    share: float = 1.5,
    max_epochs: float = 2.0,
    seed: int = 0,
    key: str = "doc_id",
) -> DataFrame:
    """The mix itself: the rows of ``docs``, each as often as ``mix_sources`` takes it."""
    taken = _mixed(docs, weigh, share, max_epochs, seed, key).where("_mix.copies > 0")
    return taken.select("_row", F.explode(F.sequence(F.lit(1), "_mix.copies"))).select("_row.*")


def _slice(number: Column) -> Column:
    """Slice of a document in the pass of that number; the highest slices hold the fewest documents."""
    drawn = F.shiftrightunsigned(F.xxhash64("_draw", number), 11) + 1
    return F.floor(-F.log(drawn / F.lit(float(1 << 53))) * GROWTH).cast("int")


def _sampled(size: Column) -> Column:
    """Whether a pass so far has taken the document."""
    return F.exists("_runs", lambda r: (size <= r["most"]) & _slice(r["number"]).between(r["low"], r["high"]))


def _small(table: DataFrame, rows: int) -> DataFrame:
    """A table of one row per source, sent to every task if it is small, so that a large source needs no shuffle."""
    return F.broadcast(table) if rows <= SMALL_PLAN else table


def _plan_table(spark: SparkSession, plan: dict) -> DataFrame:
    rows = [(s, p["size"], float(p["target"]), p["whole"], p["runs"], float(p["left"])) for s, p in plan.items()]
    runs = "ARRAY<STRUCT<number: INT, most: DOUBLE, low: INT, high: INT>>"
    schema = f"_source STRING, _source_size LONG, _target DOUBLE, _whole INT, _runs {runs}, _left DOUBLE"
    return _small(spark.createDataFrame(rows, schema), len(rows))


def _draw_samples(slim: DataFrame, plan: dict) -> None:
    """Draw from each source until its sample is complete.

    A pass looks only at documents that fit into what the sample still needs.  It skips
    the first slices if they are too large and takes the run after them that fits.
    """
    number, open_ = 0, plan
    while open_ := {s: p for s, p in open_.items() if p["left"] > TOLERANCE * p["target"] and p["misses"] < MISSES}:
        table = _plan_table(slim.sparkSession, open_)
        free = slim.join(table, slim["source"].eqNullSafe(table["_source"]))
        free = free.where((F.col("size") > 0) & (F.col("size") <= F.col("_left")) & ~_sampled(F.col("size")))
        slices = free.groupBy("source", _slice(F.lit(number)).alias("_slice")).agg(F.sum("size").alias("size"), F.max("_left").alias("_left"))
        own = Window.partitionBy("source")
        slices = slices.withColumn("_high", F.max(F.when(F.col("size") <= F.col("_left"), F.col("_slice"))).over(own))
        running = slices.where("_high IS NULL OR _slice <= _high").withColumn("_sum", F.sum("size").over(own.orderBy(F.desc("_slice"))))
        fits = F.col("_sum") <= F.col("_left")
        run = [F.min(F.when(fits, F.col("_slice"))).alias("low"), F.max("_high").alias("high"), F.max(F.when(fits, F.col("_sum"))).alias("taken")]
        found = {r["source"]: r for r in running.groupBy("source").agg(*run).collect()}
        open_ = {s: p for s, p in open_.items() if s in found}
        for source, p in open_.items():
            r = found[source]
            if r["high"] is None:
                p["misses"] += 1
            else:
                p["runs"].append((number, float(p["left"]), r["low"], r["high"]))
                p["left"] -= r["taken"]
                p["misses"] = 0
        number += 1
