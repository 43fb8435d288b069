"""Documents drawn by their likeness to target texts, against a plain computation.  All texts are made up for the tests."""

from __future__ import annotations

import hashlib
import math
import re
import zlib
from collections import Counter

import numpy as np
import pytest

from platestar.llm import resampling
from tests.llm.test_texts import ODD, prose

TEXTS = [*ODD, *(prose(3 + 11 * i % 150, i) for i in range(60)), "Ünder 5 o'clock ZÜGE " * 9, "to " * 70_000]
TARGET = [*(prose(60, 900 + i, "to ve za mo".split()) for i in range(20)), None, ""]


def plain_features(text: str | None, longest: int) -> list[int]:
    lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    found = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)
    runs = [" ".join(found[i : i + w]) for w in range(1, longest + 1) for i in range(len(found) - w + 1)]
    return [zlib.crc32(run.encode()) % resampling.BUCKETS for run in runs]


def plain_draw(rows: list[tuple], longest: int) -> list[tuple]:
    source, target = (Counter(b for t in texts for b in plain_features(t, longest)) for texts in ([t for _, t in rows], TARGET))
    n, m = source.total(), target.total()
    gain = {b: math.floor(1000 * math.log((target[b] + 1) * (n + 10000) / ((source[b] + 1) * (m + 10000)))) for b in source}
    out = []
    for key, text in rows:
        h = int(hashlib.sha256(f"2024:{'' if key is None else key}".encode()).hexdigest()[:8], 16)
        found = plain_features(text, longest)
        weight = sum(gain[b] for b in found)
        out.append((key, len(found), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296))), len(plain_features(text, 1)) >= 20))
    able = sorted((r for r in out if r[4]), key=lambda r: (-r[3], r[0] is not None, r[0] or 0))
    places = {id(r): i for i, r in enumerate(able[: len(able) * 10 // 100], 1)}
    return [(*r[:4], places.get(id(r))) for r in out]


@pytest.mark.parametrize("longest", [1, 2])
def test_draw_equals_a_plain_one(spark, longest):
    rows = [*enumerate(TEXTS), (7, prose(40, 1)), (None, prose(40, 2))]
    docs = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "'mine' AS score", "'mine' AS _key")
    target = spark.createDataFrame([(t,) for t in TARGET], "text string")
    got = resampling.draw_like_target(docs, target, longest=longest)
    assert got.columns == ["doc_id", "n_features", "weight", "score", "rank"]
    assert sorted(map(tuple, got.collect()), key=str) == sorted(plain_draw(rows, longest), key=str)


def test_no_documents_or_no_target(spark):
    docs = spark.createDataFrame([(1, prose(30, 1))], "doc_id long, text string")
    assert resampling.draw_like_target(docs.limit(0), docs).count() == 0
    assert resampling.draw_like_target(docs, docs.limit(0), percent=100).first()["rank"] == 1


def test_planes_give_exact_sums():
    draw = np.random.default_rng(1)
    gains = draw.integers(-9000, 9000, 1000)
    gains[:3] = 0, -8192, 8192
    text, bucket = draw.integers(0, 50, 40_000), draw.zipf(1.3, 40_000) % 1000
    want = np.bincount(text, gains[bucket], minlength=51).astype(int)
    assert (resampling.weigh(text, bucket, 51, resampling.gain_planes(gains)) == want).all()
