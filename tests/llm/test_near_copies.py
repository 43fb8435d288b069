"""Near copies with repeated passages, and at other similarities than the default.

All texts are made up for the tests.
"""

from __future__ import annotations

from collections import Counter

import pytest

from platestar.llm import near_copies
from tests.llm.test_corpus import edited
from tests.llm.test_texts import prose


def with_repeats(seed: int) -> list[str]:
    """A text, and the same with a passage at its end that stands there eight times."""
    text = prose(174, seed)
    return [text, text + f" {prose(26, seed + 1000)}" * 8]


def repeated_and_extended(seed: int) -> list[str]:
    """A text with a passage that stands there eight times, and the same with new words at its end."""
    text = prose(60, seed) + f" {prose(30, seed + 1000)}" * 8
    return [text, f"{text} {prose(40, seed + 2000)}"]


def counted_similarity(one: str, two: str) -> float:
    """Smaller counts over larger counts of all five-word runs, straight from the definition."""
    x, y = (Counter(zip(*(t.split()[i:] for i in range(5)))) for t in (one, two))
    return sum((x & y).values()) / sum((x | y).values())


def test_shingles_weigh_as_much_as_they_occur():
    texts = [t for i in range(5) for t in (*repeated_and_extended(i), *with_repeats(i))]
    want = {(i, j) for j in range(len(texts)) for i in range(j) if counted_similarity(texts[i], texts[j]) >= 0.8}
    assert set(near_copies.similar_pairs(texts, repeats=True)) == want
    assert len(want) == 5


@pytest.mark.parametrize(
    ("texts", "similarity", "repeats"),
    [
        ([t for i in range(40) for t in with_repeats(i)], 0.8, False),
        ([t for i in range(40) for t in (prose(200, i), edited(prose(200, i), 11, i))], 0.5, False),
        ([t for i in range(40) for t in (prose(200, i), edited(prose(200, i), 11, i))], 0.5, True),
        ([t for i in range(40) for t in repeated_and_extended(i)], 0.8, True),
    ],
)
def test_all_pairs_are_found(spark, texts, similarity, repeats):
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r["doc_id"]: r["group_id"] for r in near_copies.group_copies(docs, similarity=similarity, repeats=repeats).collect()}
    pairs = set(near_copies.similar_pairs(texts, similarity, repeats))
    assert len(pairs) > 30
    assert {(group, doc) for doc, group in got.items() if doc != group} == pairs
