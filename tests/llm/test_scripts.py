"""Quality of texts in other scripts than Latin.  All texts are made up for the tests."""

from __future__ import annotations

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from platestar.llm import classifier, rules
from tests.llm.test_texts import prose

SCRIPTS = {
    "Cyrillic": prose(80, 1, "ба ке ли мо ну ра си то".split()),
    "Greek": prose(80, 2, "βα κε λι μο νυ ρα σι το".split()),
    "Arabic": prose(80, 3, "با كي لي مو نو را سي تو".split()),
    "Han": "\n".join(prose(20, i, "天 地 人 山 水 火 木 金".split()).replace(" ", "") + "。" for i in range(30)),
}


def test_letters_of_all_scripts_are_counted():
    got = rules.measure(pa.array(["Äb ß1", "Жук", "漢字 a", "\U00020000", "", None])).to_pylist()
    assert [(r["n_letters"], r["n_upper"], r["n_unspaced"]) for r in got] == [(3, 1, 0), (3, 1, 0), (3, 0, 2), (1, 0, 1), (0, 0, 0), (0, 0, 0)]


@pytest.mark.parametrize("script", SCRIPTS)
def test_clean_texts_get_good_votes_only(spark, script):
    counted = spark.createDataFrame([(SCRIPTS[script],)], "text string").select(rules.count_texts("text").alias("c")).select("c.*")
    for votes in (rules.rule_votes(), classifier.labellers()):
        cast = counted.select(F.array(*votes.values()).alias("votes")).first()["votes"]
        assert max(cast) == 1 and min(cast) == 0
