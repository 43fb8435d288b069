"""Text measures, quality rules, classifier, languages and fingerprints.

All texts are made up for the tests.
"""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from platestar.llm import classifier, fingerprints, languages, rules, votes, words

SYLLABLES = "ba ke li mo nu ra si to ve za".split()


def prose(n: int, seed: int, syllables: list[str] = SYLLABLES) -> str:
    draw = random.Random(seed)
    out = ["".join(draw.choices(syllables, k=draw.randint(1, 3))) for _ in range(n)]
    return "\n".join(" ".join(out[i : i + 12]).capitalize() + "." for i in range(0, n, 12))


ODD = [None, "", " \n\t", "a", "ä ö\u00a0ü", "x " * 30_000, "y" * 200_000, "a b c d e f g h " * 3, "same line\nsame line\n same line"]


def plain_counts(text: str | None) -> dict[str, int]:
    text = text or ""
    found = re.findall(words.WORD_PATTERN, text)
    runs = Counter(tuple(found[i : i + 8]) for i in range(len(found) - 7))
    covered = {j for i in range(len(found) - 7) if runs[tuple(found[i : i + 8])] > 1 for j in range(i, i + 8)}
    lines = [x for x in text.split("\n") if re.search(words.WORD_PATTERN, x)]
    return {
        "n_words": len(found),
        "word_chars": sum(map(len, found)),
        "n_symbols": len(re.findall(r"[#*$%&|<>]", text)),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": len(covered),
        "n_distinct_words": len(set(found)),
    }


def test_counts_equal_a_plain_count():
    texts = [*ODD, *(prose(n, n) for n in range(0, 200, 7)), prose(50, 1) * 2]
    for text, got in zip(texts, rules.measure(pa.array(texts)).to_pylist(), strict=True):
        want = plain_counts(text)
        assert {k: got[k] for k in want} == want


def test_words_in_small_stretches_have_the_same_hashes(monkeypatch):
    texts = words.texts_of(pa.array([prose(300, 3), "z" * 500, prose(40, 4)]))
    whole = words.split(texts)
    monkeypatch.setattr(words, "STRETCH", 64)
    assert (words.split(texts).hash == whole.hash).all()
    assert len(set(whole.hash.tolist())) == len(set(" ".join([prose(300, 3), "z" * 500, prose(40, 4)]).split()))


def test_votes_find_the_unreliable_labeller():
    draw = np.random.default_rng(3)
    truth = np.where(draw.random(20_000) < 0.5, 1, -1)
    right = np.array([0.95, 0.9, 0.6])
    cast = np.where(draw.random((20_000, 3)) < right, truth[:, None], -truth[:, None])
    patterns, counts = np.unique(cast, axis=0, return_counts=True)
    assert np.abs(np.array(votes.fit(patterns, counts).accuracy) - right).max() < 0.05


@pytest.fixture(scope="module")
def mixed(spark):
    """Mostly prose, some junk, some odd rows; column names that the operators use themselves."""
    rows = [(i, prose(60 + i % 50, i), "good") for i in range(150)]
    rows += [(200 + i, prose(60, 999 + i).upper().replace(" ", "!! "), "bad") for i in range(15)]
    rows += [(300 + i, prose(60, 1999 + i).replace(" ", "### "), "bad") for i in range(15)]
    rows += [(400 + i, text, "odd") for i, text in enumerate(ODD)] + [(None, prose(60, 1), "good")] * 2
    df = spark.createDataFrame(rows, "doc_id long, text string, kind string")
    return df.withColumns({"kept": F.lit("mine"), "quality": F.lit(1), "_x": F.lit(2)})


@pytest.mark.parametrize("drop", [rules.drop_rejected, classifier.drop_poor])
def test_filters_keep_prose_and_drop_junk(mixed, drop):
    kept = drop(mixed)
    assert kept.columns == mixed.columns
    count = {r["kind"]: r["count"] for r in kept.groupBy("kind").count().collect()}
    assert count["good"] == 152 and "bad" not in count
    assert drop(mixed.limit(0)).count() == 0


def test_scores_replace_clashing_columns(mixed):
    scored = rules.score_rules(mixed)
    assert dict(scored.dtypes)["kept"] == "boolean" and "_x" in scored.columns
    assert scored.count() == mixed.count()
    null = scored.where("doc_id = 400").first()
    assert (null["n_words"], null["base_failed"], null["kept"]) == (0, True, False)
    assert classifier.score_quality(mixed).where("doc_id IN (400, 401)").agg(F.max("quality_score")).first()[0] == 0


def test_classifier_on_labelled_documents(spark, data_dir):
    docs = spark.read.parquet(f"{data_dir}/sf0.01/documents.parquet")
    labels = spark.read.parquet(f"{data_dir}/sf0.01/labels.parquet")
    scored = classifier.score_quality(docs).join(labels, "doc_id")
    right = scored.agg(F.avg((F.col("quality_kept") == (F.col("quality") == 1)).cast("int"))).first()[0]
    assert right > 0.97


OTHER = "sch ung ein ver ach tz".split()


def test_languages_follow_a_switch_and_mark_the_unknown(spark):
    texts = [prose(80, i) for i in range(40)] + [prose(80, i, OTHER) for i in range(40)]
    model = languages.train(texts, ["xa"] * 40 + ["xb"] * 40, steps=80)
    both = (prose(40, 501) + "\n" + prose(40, 502, OTHER)).lower()
    _, likely = languages.label_words(model, pa.array([both]))
    assert likely[:35, 0].min() > 0.5 and likely[-35:, 1].min() > 0.5
    odd = spark.createDataFrame([(None, 1), ("", 2), ("12 .. 3", 3), (prose(90, 700, OTHER), 4)], "text string, score int")
    got = [(r["lang_pred"], r["score"]) for r in languages.predict_languages(odd, model).collect()]
    assert got[:3] == [("und", 0.0)] * 3 and got[3][0] == "xb" and 0.9 < got[3][1] <= 1
    nothing = languages.fit(odd.select("text", F.lit(None).cast("string").alias("lang")))
    assert {r["lang_pred"] for r in languages.predict_languages(odd, nothing).collect()} == {"und"}
    assert languages.predict_languages(odd.limit(0), model).count() == 0


def test_forward_backward_equals_all_paths():
    draw = np.random.default_rng(1)
    scores, moves = draw.normal(size=(1, 4, 3)), draw.normal(size=(3, 3))
    marginal, pairs = languages.forward_backward(scores, moves, np.ones((1, 4), bool))
    want, seen, total = np.zeros((4, 3)), np.zeros((3, 3)), 0.0
    for path in np.ndindex(3, 3, 3, 3):
        weight = np.exp(sum(scores[0, t, y] for t, y in enumerate(path)) + sum(moves[a, b] for a, b in zip(path, path[1:])))
        total += weight
        for t, y in enumerate(path):
            want[t, y] += weight
        for a, b in zip(path, path[1:]):
            seen[a, b] += weight
    assert np.allclose(marginal[0], want / total) and np.allclose(pairs, seen / total)


def test_held_out_language_accuracy(spark, data_dir):
    docs = spark.read.parquet(f"{data_dir}/sf0.01/documents.parquet").withColumn("out", F.pmod("doc_id", F.lit(4)) == 2)
    found = languages.predict_languages(docs.where("out"), languages.fit(docs.where("NOT out")))
    assert found.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0] > 0.97


def test_fingerprints_tell_texts_apart_and_locate_edits():
    texts = [*ODD, *(prose(100, i) for i in range(30)), prose(100, 3) + " ", prose(100, 3)]
    roots = [f.split(".")[0] for f in fingerprints.fingerprints(pa.array(texts)).to_pylist()]
    for a, x in zip(texts, roots, strict=True):
        for b, y in zip(texts, roots, strict=True):
            assert ((a or "") == (b or "")) == (x == y)
    lines = prose(240, 5).split("\n")
    changed = [*lines[:7], "Something else here.", *lines[8:]]
    before, after = fingerprints.fingerprints(pa.array(["\n".join(lines), "\n".join(changed)])).to_pylist()
    assert fingerprints.edited_paragraphs(before, after) == [7]
    assert 0.85 < fingerprints.likeness(before, after) < 1
    other = fingerprints.fingerprints(pa.array([prose(240, 77)]))[0].as_py()
    assert fingerprints.likeness(before, other) < 0.3 and fingerprints.likeness(before, before) == 1


def test_fingerprint_columns(spark):
    df = spark.createDataFrame([("a b", "a b"), (None, ""), ("x", None)], "a string, b string")
    rows = df.select(fingerprints.fingerprint_likeness(fingerprints.fingerprint("a"), fingerprints.fingerprint("b")).alias("l")).collect()
    assert [r["l"] for r in rows] == [1.0, 1.0, 0.0]
