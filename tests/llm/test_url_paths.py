"""URLs that only their path gives away.  All addresses are made up for the tests."""

from __future__ import annotations

from platestar.llm import url_filter


def test_paths_tell_on_their_own(spark):
    urls = {
        "https://host.com/casino/poker-bonus": "block",
        "https://my-place.com/en/viagra-pills": "block",
        "https://host.com/museum/painting-history": "allow",
        "https://my-place.com/en/2": "allow",
    }
    pages = spark.createDataFrame([(u,) for u in urls], "url string")
    assert {r["url"]: r["verdict"] for r in url_filter.judge_urls(pages).collect()} == urls
