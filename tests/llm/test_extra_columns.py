"""Extra columns whose names clash with those of the operators keep their values.  All texts are made up for the tests."""

from __future__ import annotations

import time

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from platestar.llm import classifier, extraction, languages, mixing, near_copies, packing, rules, url_filter
from tests.llm.test_texts import prose

CLASHES = ["_name", "_grams", "_size", "_mix", "_source", "_counts", "_score", "_found", "_row", "_key", "_letters", "a.b"]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, prose(60 + i, i % 30), "ab"[i % 2], "xy"[i % 2]) for i in range(40)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, lang string")
    return docs.select("*", *[F.concat(F.lit(f"{name} "), "doc_id").alias(name) for name in CLASHES]).checkpoint()


def unchanged(found) -> bool:
    wrong = [F.count_if(~F.col(f"`{name}`").eqNullSafe(F.concat(F.lit(f"{name} "), "doc_id"))) for name in CLASHES]
    rows = found.agg(F.count("*"), *wrong).first()
    return rows[0] > 0 and not any(rows[1:])


def test_operators_keep_them(docs):
    urls = docs.withColumn("url", F.format_string("https://host%s.com/a", "doc_id"))
    pages = docs.withColumn("html", F.concat(F.lit("<p>"), "text"))
    for found in (
        near_copies.drop_copies(docs),
        url_filter.judge_urls(urls),
        mixing.mix_sources(docs),
        rules.score_rules(docs),
        classifier.score_quality(docs),
        languages.predict_languages(docs, languages.fit(docs)),
        extraction.extract_text(pages.withColumnRenamed("text", "Text")),
    ):
        assert unchanged(found)


def test_pipeline_stages_keep_them(spark, docs):
    for _, stage in corpus_pipeline.STAGES[:-1]:
        found = stage(spark, docs, "")
        assert found.columns == docs.columns and unchanged(found)
    assert packing.pack_documents(docs).count() > 0


def test_long_paths_take_no_longer_than_their_length(spark):
    pages = spark.createDataFrame([("https://host.com/" + "ab/" * 17_000,)], "url string")
    url_filter.judge_urls(pages).collect()
    judged = url_filter.judge_urls(pages)
    start = time.monotonic()
    assert judged.first()["verdict"] == "allow"
    assert time.monotonic() - start < 5
