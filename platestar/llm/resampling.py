"""Draw the documents that resemble a target collection most.

Importance resampling over hashed word features: every run of words falls into one of
a fixed number of buckets, and a bucket's gain says how much more frequent it is in the
target texts than in all documents.  A document weighs the sum of the gains of its
features.  Noise from a hash of its key turns the highest scores into a random draw in
proportion to the weights.

The weights come from bit-sliced sums.  The counts of a document become bit planes with
one bit per bucket: plane ``i`` holds bit ``i`` of every count.  The gains become planes
too, the last of which is negative (two's complement).  The weight is the number of
common bits of each pair of planes times its power of two: exact, and done on 64 buckets
at a time.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from platestar.llm import words
from platestar.operators.keys import number_rows
from platestar.session import stage

BUCKETS = 10_000
SCALE = 1000
LEAST_WORDS = 20
PERCENT = 10
SEED = "2024"


def features(texts: words.Texts, buckets: int, longest: int = 1) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Text and bucket of every run of one to ``longest`` words, and the number of words of each text."""
    data, limits = words.lowered(texts)
    inside = ~words.SIGNS[data]
    if longest > 1:  # one space between words, so that runs are stretches of the buffer
        data = np.where(inside, data, np.uint8(0x20))
        kept = inside.copy()
        kept[1:] |= inside[:-1]
        limits = np.concatenate([[0], np.cumsum(kept)])[limits]
        data, inside = data[kept], inside[kept]
    text, start, end = words.runs(inside, limits)
    owners, hashes = [], []
    for width in range(1, longest + 1):
        n = max(len(text) - width + 1, 0)
        whole = np.flatnonzero(text[:n] == text[width - 1 :][:n])
        owners.append(text[whole])
        hashes.append(words.crc32_stretches(data, start[whole], end[whole + width - 1]))
    n_words = np.bincount(text, minlength=len(limits) - 1)
    return np.concatenate(owners), (np.concatenate(hashes) % np.uint32(buckets)).astype(np.int64), n_words


def gain_planes(gains: np.ndarray) -> np.ndarray:
    """Bit planes of signed integers, 64 buckets to a word; the last plane counts as negative."""
    n_planes = int(np.abs(gains).max(initial=0)).bit_length() + 1
    bits = gains[None, :] >> np.arange(n_planes)[:, None] & 1
    padded = np.zeros((n_planes, -(-len(gains) // 64) * 64), np.uint8)
    padded[:, : len(gains)] = bits
    return np.packbits(padded, axis=1, bitorder="little").view(np.uint64)


def weigh(text: np.ndarray, bucket: np.ndarray, n_texts: int, planes: np.ndarray) -> np.ndarray:
    """Sum of the gains of each text's features."""
    width = planes.shape[1]
    cells, counts = np.unique(text * (width * 64) + bucket, return_counts=True)
    weights = np.zeros(n_texts, np.int64)
    signs = np.ones(len(planes), np.int64)
    signs[-1] = -1
    for i in range(int(counts.max(initial=0)).bit_length()):
        held = cells[counts >> i & 1 == 1]
        if not len(held):
            continue
        place, first = np.unique(held >> 6, return_index=True)
        bits = np.bitwise_or.reduceat(np.uint64(1) << (held & 63).astype(np.uint64), first)
        # Only texts with a count this high have a plane here.
        some, row = np.unique(place // width, return_inverse=True)
        plane = np.zeros((len(some), width), np.uint64)
        plane[row, place % width] = bits
        for j, gain in enumerate(planes):
            common = np.bitwise_count(plane & gain).sum(axis=1, dtype=np.int64)
            weights[some] += signs[j] * (common << (i + j))
    return weights


def bucket_totals(docs: DataFrame, buckets: int = BUCKETS, longest: int = 1) -> np.ndarray:
    """How many features of all texts fall into each bucket."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(buckets, np.int64)
        for batch in batches:
            for at, upto in words.chunks(batch.column(0)):
                texts = words.texts_of(batch.column(0).slice(at, upto - at))
                totals += np.bincount(features(texts, buckets, longest)[1], minlength=buckets)
        some = np.flatnonzero(totals)
        yield pa.RecordBatch.from_arrays([pa.array(some), pa.array(totals[some])], names=["bucket", "n"])

    found = docs.select("text").mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n"))
    totals = np.zeros(buckets, np.int64)
    for row in found.collect():  # one row per bucket at most
        totals[row["bucket"]] = row["n"]
    return totals


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Scaled log ratio of each bucket's share of the target to its share of the corpus, one added to every count."""
    buckets, all_corpus, all_target = len(corpus), float(corpus.sum()), float(target.sum())
    return np.array(
        [
            math.floor(SCALE * math.log((t + 1) * (all_corpus + buckets) / ((s + 1) * (all_target + buckets))))
            for s, t in zip(corpus.astype(float).tolist(), target.astype(float).tolist(), strict=True)
        ],
        np.int64,
    )


def draw_like_target(
    docs: DataFrame,
    target: DataFrame,
    percent: int = PERCENT,
    buckets: int = BUCKETS,
    longest: int = 1,
    least_words: int = LEAST_WORDS,
    seed: str = SEED,
    key: str = "doc_id",
) -> DataFrame:
    """One row per document: its key, ``n_features``, ``weight``, ``score`` and ``rank``.

    ``target`` holds the texts to resemble in its column ``text``.  Of the documents with
    at least ``least_words`` words, ``percent`` in a hundred are drawn, rounded down: those
    of the highest scores, ties going to the smaller key.  They are ranked from 1 on, all
    others have no rank.  A null text has no features and weighs 0; a null key draws its
    noise like an empty one and comes first among ties.  Repeated rows are ranked one by one.
    Without target texts all buckets count by their rarity alone.  Empty tables give no rows.
    """
    planes = gain_planes(bucket_gains(bucket_totals(docs, buckets, longest), bucket_totals(target, buckets, longest)))

    def measure(array: pa.Array) -> pa.Array:
        parts = [(np.zeros(0, np.int64),) * 3]
        for at, upto in words.chunks(array):
            text, bucket, n_words = features(words.texts_of(array.slice(at, upto - at)), buckets, longest)
            parts.append((n_words, np.bincount(text, minlength=upto - at), weigh(text, bucket, upto - at, planes)))
        columns = [pa.array(np.concatenate(column)) for column in zip(*parts, strict=True)]
        return pa.StructArray.from_arrays(columns, names=["n_words", "n_features", "weight"])

    measured = F.arrow_udf(measure, "n_words long, n_features long, weight long")
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(f"`{key}`").cast("string"), F.lit(""))), 256)
    even = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / 4294967296.0
    noise = F.floor(-float(SCALE) * F.log(-F.log(even)))
    scored = docs.select(F.col(f"`{key}`").alias("_key"), measured("text").alias("_m"), noise.alias("_noise"))
    able = F.col("_m.n_words") >= least_words
    scored = stage(
        scored.select(
            "_key",
            F.col("_m.n_features").alias("n_features"),
            F.col("_m.weight").alias("weight"),
            (F.col("_m.weight") + F.col("_noise")).alias("score"),
            (~able).alias("_short"),
        ),
        "scores",
    )
    n_drawn = scored.where("NOT _short").count() * percent // 100
    ordered = number_rows(scored.withColumn("_down", -F.col("score")), ["_short", "_down", "_key"], "_place")
    rank = F.when(F.col("_place") <= n_drawn, F.col("_place"))
    return ordered.select(F.col("_key").alias(key), "n_features", "weight", "score", rank.alias("rank"))
