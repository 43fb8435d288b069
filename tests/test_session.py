"""Shared folders come from the session and job outputs are stable per source."""

from __future__ import annotations

from platestar import session


def test_output_folders_are_stable_per_source(spark):
    base = session.shared_dir(spark)
    a = session.output_dir(spark, "landing", "/data/feeds")
    assert a.startswith(base) or spark.conf.get(session.OUTPUT_DIR_CONF, None)
    assert a == session.output_dir(spark, "landing", "/data/feeds/")
    assert a != session.output_dir(spark, "landing", "/data/other")
    assert session.staging_dir(spark, "x") != session.staging_dir(spark, "x")


def test_output_folder_setting_is_honoured(spark, tmp_path):
    spark.conf.set(session.OUTPUT_DIR_CONF, str(tmp_path))
    try:
        assert session.output_dir(spark, "warehouse", "/data/feeds").startswith(f"{tmp_path}/warehouse/")
    finally:
        spark.conf.unset(session.OUTPUT_DIR_CONF)


def test_markers_round_trip(spark, tmp_path):
    marker = str(tmp_path / "m" / "_DONE")
    assert not session.path_exists(spark, marker)
    session.touch(spark, marker, "ready")
    assert session.path_exists(spark, marker)
    assert session.read_text(spark, marker) == "ready"
    assert session.list_names(spark, str(tmp_path / "m")) == ["_DONE"] or "_DONE" in session.list_names(
        spark, str(tmp_path / "m")
    )
