"""Streaming counts equal the batch counts, survive a restart and take late rows."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from platestar.streaming import counts

T = dt.datetime


def refresh_rows(spark, rows):
    return spark.createDataFrame(rows, counts.FEED_SCHEMA)


# Invented registrations published by three weekly refreshes; the third holds a
# row published months after its date, a repeated row, a null date and a row
# outside the year range.
WEEK_1 = [
    (T(2024, 1, 3), "suv", "MERBOK", "SERI-ANGSA", "white", "petrol", "TALUNA", 2024, T(2024, 1, 8, 2)),
    (T(2024, 1, 3), "suv", "merbok", "SERI ANGSA", "white", "petrol", "TALUNA", 2024, T(2024, 1, 8, 2)),
    (T(2024, 1, 4), "mpv", "SELASIH", "830D", "blue", "diesel", "ALTAVIA", 2024, T(2024, 1, 8, 2)),
]
WEEK_2 = [
    (T(2024, 1, 10), "mpv", "SELASIH", "830D", "blue", "diesel", "ALTAVIA", 2024, T(2024, 1, 15, 2)),
]
WEEK_3 = [
    (T(2024, 1, 3), "suv", "MERBOK", "SERI-ANGSA", "white", "petrol", "TALUNA", 2024, T(2024, 5, 6, 2)),
    (T(2024, 4, 30), "suv", "MERBOK", "KELIP", None, "hybrid_petrol", "TALUNA", 2024, T(2024, 5, 6, 2)),
    (T(2024, 4, 30), "suv", "MERBOK", "KELIP", None, "hybrid_petrol", "TALUNA", 2024, T(2024, 5, 6, 2)),
    (None, "suv", "MERBOK", "KELIP", "red", "petrol", "TALUNA", 2024, T(2024, 5, 6, 2)),
    (T(2061, 4, 30), "suv", "MERBOK", "KELIP", "red", "petrol", "TALUNA", 2024, T(2024, 5, 6, 2)),
]


def batch_counts(spark, rows):
    return counts.clean_stream(refresh_rows(spark, rows), 2019, 2026).groupBy(*counts.DAY_KEYS).count()


def as_dict(df, value):
    return {tuple(r[k] for k in counts.DAY_KEYS): r[value] for r in df.collect()}


def test_counts_equal_batch_and_resume_after_restart(spark, tmp_path):
    feed, state = str(tmp_path / "feed"), str(tmp_path / "state")
    refresh_rows(spark, WEEK_1).coalesce(1).write.parquet(f"{feed}/refresh-001")
    refresh_rows(spark, WEEK_2).coalesce(1).write.parquet(f"{feed}/refresh-002")
    first = counts.stream_fact_counts(spark, feed, state, 2019, 2026)
    assert as_dict(first, "registrations") == as_dict(batch_counts(spark, WEEK_1 + WEEK_2), "count")

    # A restart with one more refresh processes only the new file; the late row
    # raises the count of its own old day.
    refresh_rows(spark, WEEK_3).coalesce(1).write.parquet(f"{feed}/refresh-003")
    second = counts.stream_fact_counts(spark, feed, state, 2019, 2026)
    want = as_dict(batch_counts(spark, WEEK_1 + WEEK_2 + WEEK_3), "count")
    assert as_dict(second, "registrations") == want
    assert want[(dt.date(2024, 1, 3), "Merbok", "Seri Angsa", "Taluna", "White", "Petrol")] == 3

    # Running again with nothing new changes nothing.
    assert as_dict(counts.stream_fact_counts(spark, feed, state, 2019, 2026), "registrations") == want


def test_monthly_shares_revise_old_months(spark, tmp_path):
    feed, state = str(tmp_path / "feed"), str(tmp_path / "state")
    for i, rows in enumerate([WEEK_1, WEEK_2, WEEK_3], start=1):
        refresh_rows(spark, rows).coalesce(1).write.parquet(f"{feed}/refresh-{i:03d}")
    out = counts.stream_maker_monthly(spark, feed, state, 2019, 2026)
    got = {(r["month_year_sort"], r["maker"]): (r["registrations"], r["market_share_pct"]) for r in out.collect()}
    assert got == {
        (202401, "Merbok"): (3, 60.0),
        (202401, "Selasih"): (2, 40.0),
        (202404, "Merbok"): (2, 100.0),
    }
    revisions = spark.read.parquet(f"{state}/sink/revisions")
    january = revisions.where(F.col("month_year_sort") == 202401)
    # January is re-emitted by the first batch and again when the late row arrives.
    assert january.select("epoch").distinct().count() >= 2


def test_snapshots_keep_current_values(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(counts, "COMPACT_EVERY", 1)
    feed, state = str(tmp_path / "feed"), str(tmp_path / "state")
    for i, rows in enumerate([WEEK_1, WEEK_2, WEEK_3], start=1):
        refresh_rows(spark, rows).coalesce(1).write.parquet(f"{feed}/refresh-{i:03d}")
    out = counts.stream_fact_counts(spark, feed, state, 2019, 2026)
    assert counts._snapshot_epochs(spark, f"{state}/sink") == [1, 2]
    assert as_dict(out, "registrations") == as_dict(batch_counts(spark, WEEK_1 + WEEK_2 + WEEK_3), "count")


def test_day_counts_keep_no_running_state(spark, tmp_path):
    feed, state = str(tmp_path / "feed"), tmp_path / "progress"
    for i, rows in enumerate([WEEK_1, WEEK_2, WEEK_3], start=1):
        refresh_rows(spark, rows).coalesce(1).write.parquet(f"{feed}/refresh-{i:03d}")
    out = counts.stream_fact_counts(spark, feed, str(state), 2019, 2026)
    assert as_dict(out, "registrations") == as_dict(batch_counts(spark, WEEK_1 + WEEK_2 + WEEK_3), "count")
    # A batch costs as much as its own rows only while no groups of earlier ones are kept open.
    assert not [p for p in state.rglob("state") if any(p.iterdir())]


def test_monthly_counts_keep_no_running_state(spark, tmp_path):
    feed, state = str(tmp_path / "feed"), tmp_path / "progress"
    for i, rows in enumerate([WEEK_1, WEEK_3], start=1):
        refresh_rows(spark, rows).coalesce(1).write.parquet(f"{feed}/refresh-{i:03d}")
    out = counts.stream_maker_monthly(spark, feed, str(state), 2019, 2026)
    got = {(r["month_year_sort"], r["maker"]): r["registrations"] for r in out.collect()}
    assert got == {(202401, "Merbok"): 3, (202401, "Selasih"): 1, (202404, "Merbok"): 2}
    assert not [p for p in state.rglob("state") if any(p.iterdir())]
