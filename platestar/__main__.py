"""Command-line load: ``python -m platestar --source DIR --warehouse DIR [options]``.

Extracts and cleans the selected years, builds the star, runs the gates and,
unless ``--dry-run`` is given, writes the six tables as a new version of the
warehouse.  Prints the load profile; a dry run also prints the first fact rows
and the top makers.  ``--database`` publishes the report views in that catalog
database.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession

from platestar.plans import catalog, load


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="platestar", description=__doc__.splitlines()[0])
    parser.add_argument("--source", required=True, help="folder with the source tables or yearly files")
    parser.add_argument("--warehouse", required=True, help="warehouse folder (versions are written inside)")
    parser.add_argument("--years", nargs=2, type=int, metavar=("START", "END"), default=(2019, 2026))
    parser.add_argument("--dry-run", action="store_true", help="build and check, write nothing")
    parser.add_argument("--transactions", action="store_true", help="one fact row per registration")
    parser.add_argument("--files", action="store_true", help="sources are cars_<year>.parquet/.csv files")
    parser.add_argument("--database", help="catalog database to publish the report views in")
    parser.add_argument("--focus", default="Merbok", help="maker the focus views filter on")
    args = parser.parse_args(argv)

    spark = SparkSession.builder.appName("platestar-load").getOrCreate()
    start, end = args.years
    if args.dry_run:
        staged = load.stage(spark, args.source, start, end, not args.transactions, args.files)
        load.fact_preview(staged).orderBy("registration_key").show(truncate=False)
        load.top_clean_makers(staged.grouped).show(truncate=False)
    else:
        version, staged = load.load_warehouse(
            spark, args.source, args.warehouse, start, end, not args.transactions, args.files
        )
        print(f"written: {version}")
        if args.database:
            catalog.register_report_views(spark, version, args.database, args.focus)
    load.load_profile(spark, staged).show(50, truncate=False)
    if staged.choice.skipped:
        print(f"skipped years without a source: {list(staged.choice.skipped)}")
    return 0


if __name__ == "__main__":
    sys.exit(main())
