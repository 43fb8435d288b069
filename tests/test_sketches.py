"""Estimates stay within their stated error of the exact answers."""

from __future__ import annotations

from pyspark.sql import functions as F

from platestar import jobs
from platestar.operators import sketches


def test_distinct_models_within_five_percent(spark, data_dir):
    root = f"{data_dir}/sf0.01"
    est = {r["maker"]: r["est_models"] for r in jobs.approx_distinct_models_by_maker(spark, root).collect()}
    clean = jobs.clean_registrations(spark, root)
    exact = {r["maker"]: r["n"] for r in clean.groupBy("maker").agg(F.count_distinct("model").alias("n")).collect()}
    assert set(est) == set(exact)
    for maker, n in exact.items():
        assert abs(est[maker] - n) <= max(1, 0.05 * n), maker


def test_heavy_hitters_match_brute_force(spark, data_dir):
    root = f"{data_dir}/sf0.01"
    got = {(r["maker"], r["model"]): r["est_share"] for r in jobs.approx_top_models(spark, root).collect()}
    rows = [(r["maker"], r["model"]) for r in jobs.clean_registrations(spark, root).select("maker", "model").collect()]
    counts = {}
    for pair in rows:
        counts[pair] = counts.get(pair, 0) + 1
    total = len(rows)
    must = {p for p, n in counts.items() if n / total >= 0.02}
    may = {p for p, n in counts.items() if n / total >= 0.015}
    assert must <= set(got) <= may
    for pair, share in got.items():
        assert abs(share - counts[pair] / total) <= 0.001


def test_models_on_market_match_brute_force(spark, data_dir):
    root = f"{data_dir}/sf0.01"
    models = {}
    for row in jobs.clean_registrations(spark, root).select("date_reg", "maker", "model").distinct().collect():
        models.setdefault(row.date_reg.year * 12 + row.date_reg.month - 1, set()).add((row.maker, row.model))
    got = {r["month_year_sort"]: (r["month_models"], r["year_models"]) for r in jobs.models_on_market(spark, root).collect()}
    want = {}
    for month, own in models.items():
        year = set().union(*(models.get(month - back, set()) for back in range(12)))
        want[month // 12 * 100 + month % 12 + 1] = (len(own), len(year))
    assert got == want


def test_stored_months_serve_any_period_and_stay_close_when_large(spark):
    """Made-up months of 40,000 models each, half of them shared with the next month."""
    rows = spark.range(80_000).selectExpr(
        "explode(array(0, 1)) AS m", "id", "'Acme' AS maker"
    ).selectExpr("make_date(2024, 11 + m, 1) AS date_reg", "maker", "string(id div 2 + m * 20000) AS model")
    months = sketches.monthly_model_sketches(rows)
    assert abs(sketches.models_between(months, 202411, 202412).first()[0] - 60_000) < 3_000
    assert abs(sketches.models_between(months, 202412, 202503).first()[0] - 40_000) < 2_000
    assert sketches.models_between(months, 202501, 202503).first()[0] == 0
