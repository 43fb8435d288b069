"""Training samples of texts with many copies.  All texts are made up for the tests."""

from __future__ import annotations

from pyspark.sql import functions as F

from platestar.llm import classifier, languages
from tests.llm.test_texts import OTHER, prose


def test_copies_do_not_empty_the_sample(spark):
    texts = [(prose(40, i), "xa") for i in range(60)] + [(prose(40, i, OTHER), "xb") for i in range(60)]
    docs = spark.createDataFrame(texts, "text string, lang string")
    copied = spark.range(100_000).select(F.lit(prose(40, 99, OTHER)).alias("text"), F.lit("xb").alias("lang"))
    assert languages.fit(docs.union(copied), per_language=20).labels == ["xa", "xb"]
    assert classifier.fit(docs.union(copied.limit(20_000)), training_texts=40).weights.any()
