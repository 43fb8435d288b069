"""Dense keys in sort order, without gathering rows in one task, against brute force."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from platestar.operators.keys import number_rows, number_weighted
from platestar.operators.star import expand_counts


def skewed_rows(n: int, seed: int = 7):
    """Invented keys where one value holds a third of all rows."""
    rng = random.Random(seed)
    out = []
    for i in range(n):
        a = 5 if i % 3 == 0 else rng.randint(0, 40)
        out.append((a, rng.randint(0, 9), rng.randint(1, 4)))
    return out


def test_number_rows_is_dense_and_ordered(spark):
    data = skewed_rows(3000)
    df = spark.createDataFrame(data, "a INT, b INT, w INT").repartition(7)
    keyed = number_rows(df, ["a", "b"], "k").collect()
    assert sorted(r["k"] for r in keyed) == list(range(1, len(data) + 1))
    by_key = sorted(keyed, key=lambda r: r["k"])
    order = [(r["a"], r["b"]) for r in by_key]
    assert order == sorted(order)


def test_number_weighted_gives_first_key_of_each_block(spark):
    data = sorted({(a, b): w for a, b, w in skewed_rows(500)}.items())
    df = spark.createDataFrame([(a, b, w) for (a, b), w in data], "a INT, b INT, w INT").repartition(5)
    got = {(r["a"], r["b"]): r["k"] for r in number_weighted(df, ["a", "b"], "k", "w").collect()}
    running, want = 1, {}
    for (a, b), w in data:
        want[(a, b)] = running
        running += w
    assert got == want


def test_expand_counts_repeats_rows(spark):
    df = spark.createDataFrame([("x", 3), ("y", 1), ("z", 250_001)], "v STRING, registration_count LONG")
    counts = {r["v"]: r["count"] for r in expand_counts(df).groupBy("v").count().collect()}
    assert counts == {"x": 3, "y": 1, "z": 250_001}
    assert expand_counts(df).columns == ["v"]


def test_keys_survive_recomputation(spark):
    df = spark.createDataFrame(skewed_rows(1000), "a INT, b INT, w INT")
    keyed = number_rows(df, ["a", "b", "w"], "k")
    first = sorted((r["k"], r["a"], r["b"], r["w"]) for r in keyed.collect())
    again = sorted((r["k"], r["a"], r["b"], r["w"]) for r in keyed.where(F.lit(True)).collect())
    assert first == again


def test_few_copies_are_expanded_where_they_are(spark):
    df = spark.range(0, 400, 1, 4).select("id", F.spark_partition_id().alias("part"), F.lit(2).cast("long").alias("registration_count"))
    copies = expand_counts(df.localCheckpoint()).withColumn("now", F.spark_partition_id()).collect()
    assert len(copies) == 800 and all(r["part"] == r["now"] for r in copies)
