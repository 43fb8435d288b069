"""License notices in documents, against a plain search.  All documents are made up for the tests."""

from __future__ import annotations

import random
import re

import pytest

from platestar.llm import licenses
from tests.llm.test_texts import ODD, prose

MIT, ISC, BSD, GPL, APACHE = licenses.TEXTS


def plain_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def plain_scan(text: str | None) -> tuple:
    found = plain_words(text)
    places = [(i, label) for phrase, label in licenses.PHRASES.items() for i in range(len(found)) if found[i : i + len(phrase.split())] == phrase.split()]
    starts = [i for i, _ in places]
    return len(found), len(places), min(starts, default=None), max(starts, default=None), ",".join(sorted({label for _, label in places}))


def with_phrases(seed: int) -> str:
    """Words of the phrases in random order, whole phrases among them."""
    draw = random.Random(seed)
    parts = [*licenses.PHRASES, *"under the mit license apache version 2 cc by nc".split()]
    return "".join(p.upper() + draw.choice([" ", "-", ", ", "\n"]) for p in draw.choices(parts, k=draw.randint(1, 80)))


def test_base_phrases_equal_a_plain_search(spark):
    texts = [*ODD, *map(with_phrases, range(60)), with_phrases(3), "cc by nc " * 20_000, "é under the mit licensé"]
    rows = [*enumerate(texts), (5, with_phrases(1)), (None, "cc by nc")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "'mine' AS text_id", "'mine' AS labels")
    got = licenses.scan_licenses(docs).collect()
    found = [(r["doc_id"], r["n_words"], r["n_base"], r["first_word"], r["last_word"], r["base_labels"]) for r in got]
    assert sorted(found, key=str) == sorted([(k, *plain_scan(t)) for k, t in rows], key=str)
    assert all(set(filter(None, r["base_labels"].split(","))) <= set(r["labels"].split(",")) and 0 <= r["score"] <= 1 for r in got)
    assert licenses.scan_licenses(docs.limit(0)).count() == 0


def edited(text: str, every: int) -> str:
    """Every so many words one is replaced, doubled or left out, in turn."""
    out = text.split()
    for n, i in enumerate(range(every, len(out), every)):
        out[i] = ("other", f"{out[i]} {out[i]}", "")[n % 3]
    return " ".join(out)


@pytest.mark.parametrize(
    ("text", "labels"),
    [
        (f"{prose(50, 1)} {MIT} {prose(50, 2)}", "mit"),
        (f"{prose(50, 1)} {edited(MIT, 17)} {prose(50, 2)} {ISC}", "isc,mit"),
        (f"{BSD} {edited(GPL, 14)}", "bsd,gpl"),
        (edited(MIT, 3), ""),
        (" ".join(MIT.split()[:30]), ""),
        ("Licensed under the GNU General Public License, version 3.", "gpl-3"),
        (f"See the Apache License, Version 2.0; {APACHE}", "apache-2"),
        ("the license of the apache, in version 2", ""),
    ],
)
def test_whole_and_edited_license_texts(spark, text, labels):
    row = licenses.scan_licenses(spark.createDataFrame([(1, text)], "doc_id long, text string")).first()
    assert row["labels"] == labels and (row["score"] >= licenses.SHARE) == bool(labels)


def test_short_templates_are_refused(spark):
    with pytest.raises(ValueError, match="3 words"):
        licenses.scan_licenses(spark.createDataFrame([(1, "a")], "doc_id long, text string"), {"mit license": "mit"})
