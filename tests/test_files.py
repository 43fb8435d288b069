"""Yearly CSV and Parquet files as sources, and the command-line load."""

from __future__ import annotations

import pytest

from platestar.__main__ import main
from platestar.plans import load
from platestar.sources.files import file_report, read_year_files, undamaged
from platestar.sources.warehouse import read_star
from tests import fixtures

# The same invented rows as tests/fixtures.py, as the yearly CSV files would hold them.
CSV_2023 = """ Date ,MAKER,Model,State
2023-01-15,ACME,ZIP,Johor
2023-01-15,ACME,ZIP,Johor
2023-02-28,ACME,CX-5,Selangor
2023-11-05,ROLLS-ROYCE,GHOST,Selangor
not-a-date,ACME,ZIP,Johor
2018-12-31,ACME,ZIP,Johor
"""

CSV_2024 = """date_reg,type,maker,model,colour,fuel,state
2024-01-10,motokar,ACME,ZIP,white,petrol,Johor
2024-02-29,motokar,ACME,ZIP,white,petrol,Rakan Niaga
2024-02-29,motokar,ROLLS ROYCE,GHOST,black,hybrid_petrol,W.P. KUALA LUMPUR
2024-12-31,motokar,ACME,ZIP,,petrol,Johor
2024-12-31,jip,BMW,320I,black,diesel,Selangor
"""

CSV_2025 = """date_reg,type,model,maker,colour,fuel,state
2025-01-10,motokar,ZIP,ACME,white,petrol,Johor
2025-02-28,motokar,CX-5,ACME,red,electric,Selangor
2025-02-28,jip,CX_5,ACME,red,electric,Selangor
2025-02-28,jip,ZIP,acme,white,petrol,Rakan Niaga
2025-02-28,jip,320I,BMW,black,electric,Selangor
"""


def write_files(folder):
    folder.mkdir(parents=True, exist_ok=True)
    for year, text in ((2023, CSV_2023), (2024, CSV_2024), (2025, CSV_2025)):
        (folder / f"cars_{year}.csv").write_text(text)
    # A Parquet file that cannot be read: the year falls back to its CSV file.
    (folder / "cars_2025.parquet").write_text("not parquet")


def test_yearly_csv_files_load_like_the_tables(spark, tmp_path):
    files = tmp_path / "files"
    write_files(files)
    from_files = load.stage(spark, str(files), fixtures.START, fixtures.END, files=True)
    tables_root = fixtures.write_feed(spark, str(tmp_path / "tables"))
    from_tables = load.stage(spark, tables_root, fixtures.START, fixtures.END)
    assert from_files.counts.after == 14
    assert from_files.choice.skipped == (2022,)
    for name in ("dim_model", "dim_state", "dim_colour", "dim_fuel", "fact_registration"):
        assert sorted(map(tuple, from_files.tables[name].collect())) == sorted(map(tuple, from_tables.tables[name].collect()))


def test_one_damaged_part_sends_the_year_to_its_csv(spark, tmp_path):
    """The only part whose end is missing is not the one Spark takes the schema from."""
    files = tmp_path / "files"
    write_files(files)
    (files / "cars_2025.parquet").unlink()
    spark.range(30).selectExpr("'2025-01-01' AS date_reg", "'A' AS maker", "'B' AS model", "'C' AS state").repartition(3).write.parquet(
        str(files / "cars_2025.parquet")
    )
    rows, found = read_year_files(spark, str(files), 2022, 2025)
    assert found.chosen[2025] == "parquet" and rows.where("file_year = 2025").count() == 30
    part = sorted((files / "cars_2025.parquet").glob("part-*"))[-1]
    part.write_bytes(part.read_bytes()[:-10])
    (part.parent / f".{part.name}.crc").unlink()
    rows, found = read_year_files(spark, str(files), 2022, 2025)
    assert rows.where("file_year = 2025").count() == 5
    assert sorted(map(tuple, file_report(spark, found).collect())) == [(2022, None, False), (2023, "csv", False), (2024, "csv", False), (2025, "csv", True)]


def test_a_failing_storage_stops_the_load(spark, tmp_path, monkeypatch):
    write_files(tmp_path / "files")

    def fail(spark, path):
        raise OSError("no connection")

    monkeypatch.setattr("platestar.sources.files.read_csv", fail)
    with pytest.raises(OSError, match="no connection"):
        read_year_files(spark, str(tmp_path / "files"), 2022, 2025)


def test_command_line_load_writes_a_version(spark, tmp_path, capsys):
    files = tmp_path / "files"
    write_files(files)
    warehouse = tmp_path / "wh"
    assert main(["--source", str(files), "--warehouse", str(warehouse), "--years", "2022", "2025", "--files"]) == 0
    out = capsys.readouterr().out
    assert "written:" in out and "fact_registration" in out
    assert read_star(spark, str(warehouse)).fact.count() == 12


def test_nanosecond_parquet_timestamps_are_read(spark, tmp_path):
    import datetime as dt

    import pyarrow as pa
    import pyarrow.parquet as pq

    folder = tmp_path / "nanos"
    folder.mkdir()
    table = pa.table(
        {
            "date_reg": pa.array(
                [dt.datetime(2024, 1, 5, 10, 30, 15), dt.datetime(2024, 12, 31), None], type=pa.timestamp("ns")
            ),
            "maker": ["ACME", "BMW", "ACME"],
            "model": ["ZIP", "320I", "ZIP"],
            "state": ["Johor", "Selangor", "Johor"],
        }
    )
    pq.write_table(table, str(folder / "cars_2024.parquet"))
    rows, found = read_year_files(spark, str(folder), 2024, 2024, with_day=True)
    assert found.chosen == {2024: "parquet"}
    got = sorted((r["date_reg"], r["_day"]) for r in rows.collect() if r["date_reg"] is not None)
    assert got == [
        ("2024-01-05 10:30:15", dt.date(2024, 1, 5)),
        ("2024-12-31 00:00:00", dt.date(2024, 12, 31)),
    ]


def test_any_bytes_may_end_a_file_that_was_cut_off(spark, tmp_path):
    # Made-up bytes: those in the place of the footer's length name more than a file can hold.
    (tmp_path / "cut.parquet").write_bytes(b"PAR1" + b"x" * 100 + (2_176_930_816).to_bytes(4, "little") + b"PAR1")
    assert not undamaged(spark, str(tmp_path / "cut.parquet"))
