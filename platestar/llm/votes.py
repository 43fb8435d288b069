"""Weak supervision: how far to trust labellers that vote without a known truth.

Each labeller votes 1 (good), -1 (bad) or 0 (abstains).  A labeller should abstain
unless it has seen something that speaks for or against a row.
Expectation-maximisation finds how often each one is right when it votes, so that
the observed votes are most likely; good and bad rows are taken to be equally
likely before any vote.  Only the distinct vote patterns and their counts are
needed, at most 3 to the power of the number of labellers, so all rows take part
while the driver sees a small table.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MAX_LABELLERS = 10
# A labeller is taken to have been right 8 times and wrong 2 times before any row is seen.
RIGHT, WRONG = 8.0, 2.0
# No labeller is trusted less or more than this; all are meant to beat a coin.
LEAST, MOST = 0.55, 0.99


class VoteModel(NamedTuple):
    """How often each labeller is right, and the log odds that its vote adds."""

    accuracy: list[float]
    weight: list[float]


def fit(patterns: np.ndarray, counts: np.ndarray, rounds: int = 200) -> VoteModel:
    """Expectation-maximisation over vote patterns (one row each) with their counts."""
    counts = np.asarray(counts, float)
    patterns = np.asarray(patterns, float)
    good, bad = patterns > 0, patterns < 0
    accuracy = np.full(patterns.shape[1], RIGHT / (RIGHT + WRONG))
    for _ in range(rounds):
        p = 1 / (1 + np.exp(-patterns @ np.log(accuracy / (1 - accuracy))))
        right = (counts * p) @ good + (counts * (1 - p)) @ bad
        cast = counts @ (good | bad)
        better = np.clip((right + RIGHT) / (cast + RIGHT + WRONG), LEAST, MOST)
        moved = np.abs(better - accuracy).max(initial=0)
        accuracy = better
        if moved < 1e-7:
            break
    return VoteModel(accuracy.tolist(), np.log(accuracy / (1 - accuracy)).tolist())


def fit_votes(df: DataFrame, votes: Mapping[str, Column]) -> VoteModel:
    """Fit on the votes of every row of ``df``, counted by pattern."""
    if len(votes) > MAX_LABELLERS:
        raise ValueError(f"at most {MAX_LABELLERS} labellers, as vote patterns are gathered")
    rows = df.select(*[vote.alias(name) for name, vote in votes.items()]).groupBy(*votes).count().collect()
    table = np.array([[r[v] for v in votes] for r in rows], float).reshape(len(rows), len(votes))
    return fit(table, np.array([r["count"] for r in rows], float))


def probability(model: VoteModel, votes: Sequence[Column]) -> Column:
    """Posterior probability that a row is good, from its votes; one half without any."""
    odds = sum((vote * weight for vote, weight in zip(votes, model.weight, strict=True)), F.lit(0.0))
    return 1 / (1 + F.exp(-odds))
