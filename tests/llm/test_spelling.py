"""Spelling variants against a comparison of all words.  All texts are made up for the tests."""

from __future__ import annotations

import random
import re
from collections import Counter

import pyarrow as pa
import pytest

from platestar.llm import spelling
from tests.llm.test_texts import ODD, prose


def one_apart(a: str, b: str) -> bool:
    if len(a) > len(b):
        a, b = b, a
    if len(b) - len(a) > 1 or a == b:
        return False
    at = next((i for i, x in enumerate(a) if x != b[i]), len(a))
    return a[at + (len(a) == len(b)) :] == b[at + 1 :]


def plain_groups(texts: list[str | None], least_letters: int) -> list[tuple]:
    lower = (re.sub("[A-Z]", lambda m: m[0].lower(), t or "") for t in texts)
    count = Counter(w for t in lower for w in re.findall("[A-Za-zÀ-ÿ]+", t) if len(w) >= least_letters)
    count = {w: n for w, n in count.items() if n >= 3}
    near = {w: sorted((v for v in count if one_apart(v, w)), key=lambda v: (-count[v], v)) for w in count}
    form = {w: v[0] for w, v in near.items() if v and count[v[0]] >= 2 * count[w]}
    out = []
    for w in count:
        root = w
        while root in form:
            root = form[root]
        out.append((w, form.get(w), root, count[w], len(near[w]), count.get(form.get(w))))
    return sorted(out)


def misspelled(seed: int) -> str:
    """Words with letters left out, doubled and replaced."""
    draw, out = random.Random(seed), []
    for word in re.split("[ .\n]+", prose(400, seed)):
        at = draw.randrange(len(word) + 1)
        out.append(draw.choice([word] * 9 + [word[:at] + word[at + 1 :], word[:at] + draw.choice("aeéßÿz") + word[at:], word[:at] + "É" + word[at + 1 :]]))
    return " ".join(out)


TEXTS = [*ODD, *map(misspelled, range(30)), "aaaaa Aaaaaa aaaaaaa5aaaaaaaa " * 3, f"{'xy' * 700} {'xy' * 700}x {'yx' * 700} " * 3]


@pytest.mark.parametrize(("least_letters", "part"), [(5, 1 << 20), (1, 200)])
def test_groups_equal_a_comparison_of_all_words(spark, monkeypatch, least_letters, part):
    """Also with blocks that are split into parts."""
    monkeypatch.setattr(spelling, "PART_LETTERS", part)
    docs = spark.createDataFrame([(t, "mine") for t in TEXTS], "text string, word string").coalesce(2)
    want = plain_groups(TEXTS, least_letters)
    assert len(want) > 500 and sum(w[1] != w[2] for w in want) > 20
    got = sorted(map(tuple, spelling.group_variants(docs, least_letters).collect()))
    assert got == want


def test_texts_without_words(spark):
    docs = spark.createDataFrame([(None,), ("",), ("a b 12345",)], "text string")
    assert spelling.group_variants(docs).count() == 0
    assert spelling.group_variants(docs.limit(0)).count() == 0


def test_blocks_are_never_cut(spark, monkeypatch):
    vocabulary = spelling.count_words(spark.createDataFrame([(t,) for t in TEXTS], "text string"))
    batches = spelling._blocks(vocabulary).sort("length", "block", "spelled").toArrow().to_batches(max_chunksize=70)
    found = []
    for together in (1 << 19, 900):
        monkeypatch.setattr(spelling, "TOGETHER", together)
        parts = list(spelling._scan(iter(batches)))
        found.append((len(parts), sorted(map(str, pa.Table.from_batches(parts).to_pylist()))))
    assert found[0][0] == 1 < found[1][0] and found[0][1] == found[1][1]
