"""A quality classifier trained without labels.

Overlapping heuristics label texts, ``votes`` estimates from all texts how far to
trust each heuristic, and the resulting probabilities train a linear scorer.  Its
features are shares of hashed three-byte sequences and a few shares of odd words
and characters, so it also judges texts on which every heuristic abstains.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from platestar.llm import rules, votes, words
from platestar.llm.columns import unused

BUCKETS = 1 << 11
# Texts that the scorer is trained on at most, drawn by a hash of the text; copies count once.
TRAINING_TEXTS = 5_000
SHARES = ("repeated", "distinct", "symbols", "exclaims", "capitals")
WIDTH = BUCKETS + len(SHARES)


def labellers() -> dict[str, Column]:
    """Heuristic labels from the counts of a text: 1 good, -1 bad, 0 abstains."""
    c = {name: F.col(name) for name in rules.COUNTS}
    n = c["n_words"]
    odd = c["n_symbols"] + c["n_exclaims"]
    size = n + F.floor(c["n_unspaced"] / rules.UNSPACED_WORD)
    calm = (size >= 5) & (50 * odd < size) & (3 * c["n_upper"] < c["n_letters"])
    bad = {
        "label_noise": (size >= 5) & (5 * odd > size),
        "label_symbols": (n >= 5) & (20 * odd > c["word_chars"]),
        "label_shouting": (n >= 5) & (2 * c["n_upper"] > c["n_letters"]),
        "label_stuck": (n >= 40) & (2 * c["n_repeat_words"] > n) & (5 * c["n_distinct_words"] < 2 * n),
        "label_few_words": (n >= 40) & (n < 5000) & (10 * c["n_distinct_words"] < n),
    }
    good = {
        "label_calm": calm & (10 * c["n_repeat_words"] < 3 * n),
        "label_rich": calm & (3 * c["n_distinct_words"] > n) & (5 * c["n_repeat_words"] < 2 * n),
    }
    return {name: F.when(when, -1).otherwise(0) for name, when in bad.items()} | {
        name: F.when(when, 1).otherwise(0) for name, when in good.items()
    }


def _buckets(data: np.ndarray) -> np.ndarray:
    a = data.astype(np.uint32)
    return (((a[:-2] << 16) | (a[1:-1] << 8) | a[2:]) * np.uint32(0x9E3779B1)) >> np.uint32(32 - 11)


def _shares(array: pa.Array) -> np.ndarray:
    """The features of ``SHARES`` for each text."""
    c = dict(zip(rules.COUNTS, (f.to_numpy(zero_copy_only=False).astype(float) for f in rules.measure(array).flatten()), strict=True))
    n, letters = np.maximum(c["n_words"], 1), np.maximum(c["n_letters"], 1)
    size = n + c["n_unspaced"] // rules.UNSPACED_WORD
    return np.stack(
        [c["n_repeat_words"] / n, c["n_distinct_words"] / n, np.minimum(c["n_symbols"] / size, 1), np.minimum(c["n_exclaims"] / size, 1), c["n_upper"] / letters],
        axis=1,
    )


def features(array: pa.Array) -> np.ndarray:
    """One row of ``WIDTH`` features per text: shares between 0 and 1, scaled to similar weight."""
    out = np.zeros((len(array), WIDTH), np.float32)
    for at, upto in words.chunks(array):
        data, limits = words.texts_of(array.slice(at, upto - at))
        if len(data) > 2:
            buckets = _buckets(data)
            for i in range(upto - at):
                own = buckets[limits[i] : max(limits[i + 1] - 2, limits[i])]
                if len(own):
                    out[at + i, :BUCKETS] = np.bincount(own, minlength=BUCKETS) * (30 / len(own))
    out[:, BUCKETS:] = _shares(array) * 3
    return out


class Scorer(NamedTuple):
    """A linear scorer over ``features``."""

    weights: np.ndarray
    bias: float

    def score(self, array: pa.Array) -> np.ndarray:
        """Probability that each text is good, without building its feature row."""
        linear = _shares(array) @ self.weights[BUCKETS:] * 3 + self.bias
        for at, upto in words.chunks(array):
            data, limits = words.texts_of(array.slice(at, upto - at))
            if len(data) > 2:
                sums = np.concatenate([[0.0], np.cumsum(self.weights[_buckets(data)])])
                last = np.minimum(np.maximum(limits[1:] - 2, limits[:-1]), len(sums) - 1)
                first = np.minimum(limits[:-1], last)
                linear[at:upto] += (sums[last] - sums[first]) * 30 / np.maximum(last - first, 1)
        return 1 / (1 + np.exp(-np.clip(linear, -50, 50)))


def train(x: np.ndarray, target: np.ndarray, steps: int = 300, rate: float = 0.05, decay: float = 1e-4) -> Scorer:
    """Logistic regression on soft targets, both classes with the same total weight."""
    weights, bias = np.zeros(x.shape[1], np.float32), 0.0
    if not len(x):
        return Scorer(weights, bias)
    good, bad = max(target.sum(), 1e-3), max((1 - target).sum(), 1e-3)
    balance = target / good + (1 - target) / bad
    balance /= balance.sum()
    moments = np.zeros((2, len(weights) + 1))
    for step in range(1, steps + 1):
        p = 1 / (1 + np.exp(-np.clip(x @ weights + bias, -50, 50)))
        error = ((p - target) * balance).astype(np.float32)
        slope = np.append(error @ x + decay * weights, error.sum())
        moments[0] = 0.9 * moments[0] + 0.1 * slope
        moments[1] = 0.999 * moments[1] + 0.001 * slope**2
        move = rate * moments[0] / (1 - 0.9**step) / (np.sqrt(moments[1] / (1 - 0.999**step)) + 1e-8)
        weights = weights - move[:-1].astype(np.float32)
        bias -= float(move[-1])
    return Scorer(weights, bias)


def fit(docs: DataFrame, text: str = "text", training_texts: int = TRAINING_TEXTS) -> Scorer:
    """Train on ``docs`` alone: weak labels from all texts, the scorer from a bounded sample.

    The sample is drawn by a hash of the text, so reruns agree; it holds about
    ``training_texts`` different texts at most.
    """
    texts = docs.select(F.col(text).alias("_text")).where("_text IS NOT NULL")
    label = labellers()
    model = votes.fit_votes(texts.select(rules.count_texts("_text").alias("_counts")).select("_counts.*"), label)
    different = texts.agg(F.count_distinct(F.xxhash64("_text"))).first()[0]
    share = min(1.0, training_texts / max(different, 1))

    def feature_row(array: pa.Array) -> pa.Array:
        return pa.array([row.tobytes() for row in features(array)], pa.binary())

    drawn = F.pmod(F.xxhash64("_text"), F.lit(1_000_000)) < int(share * 1_000_000)
    chosen = texts.where(drawn).dropDuplicates(["_text"])
    labelled = chosen.select("_text", rules.count_texts("_text").alias("_counts")).select("_text", "_counts.*")
    some = sum((F.abs(vote) for vote in label.values()), F.lit(0)) > 0
    row = [F.arrow_udf(feature_row, "binary")("_text").alias("x"), votes.probability(model, list(label.values())).alias("p")]
    rows = labelled.where(some).select(*row).collect()
    x = np.frombuffer(b"".join(r["x"] for r in rows), np.float32).reshape(-1, WIDTH)
    return train(x, np.array([r["p"] for r in rows]))


def quality(docs: DataFrame, text: str = "text", scorer: Scorer | None = None) -> Column:
    """Score from 0 to 1 for the texts of ``docs``; without a scorer, one is fitted on them first."""
    known = docs.sparkSession.sparkContext.broadcast(scorer or fit(docs, text))

    def score(array: pa.Array) -> pa.Array:
        return pa.array(known.value.score(array))

    return F.when(F.length(text) > 0, F.arrow_udf(score, "double")(F.coalesce(text, F.lit("")))).otherwise(0.0)


def score_quality(docs: DataFrame, text: str = "text", scorer: Scorer | None = None) -> DataFrame:
    """``docs`` with ``quality_score`` (0 to 1) and ``quality_kept`` (at least one half).

    A null or empty text scores 0 and isn't kept.  Repeated rows score alike, an
    empty table gives an empty result, and existing columns of these two names are
    replaced.
    """
    scored = docs.withColumn("quality_score", quality(docs, text, scorer))
    return scored.withColumn("quality_kept", F.col("quality_score") >= 0.5)


def drop_poor(docs: DataFrame, text: str = "text", scorer: Scorer | None = None) -> DataFrame:
    """The rows of ``docs`` whose text scores at least one half, with unchanged columns."""
    own = unused(docs, "_score")
    return docs.select("*", quality(docs, text, scorer).alias(own)).where(F.col(own) >= 0.5).drop(own)
