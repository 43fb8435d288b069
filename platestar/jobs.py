"""Ready-made jobs: each takes ``(spark, root)`` and returns a DataFrame.

``root`` is a folder holding the source tables (``registrations``,
``registrations_csv``, ``registrations_legacy``) and a loaded warehouse
(``dim_date``, ``dim_model``, ``dim_state``, ``dim_colour``, ``dim_fuel``,
``fact_registration``), one Parquet folder each.  Parameters take the values
below; call the underlying operators directly to change them.  Jobs that write
(loads, landed copies, streaming progress, exports) write under
``session.output_dir``, inside the shared checkpoint folder unless
``platestar.output.dir`` is set.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import uuid

from pyspark.sql import DataFrame, SparkSession

from platestar.functions.dates import calendar_columns
from platestar.operators import cleaning, merges, quality, sketches, star as star_ops
from platestar.plans import acceptance, catalog, dashboard, feed, load, measures, refresh, repair, reports, trends, views
from platestar.session import output_dir
from platestar.sources import indexed, jdbc, landing, raw
from platestar.sources.warehouse import Star, current_location, read_star, write_fact_layout
from platestar.streaming import late

START, END = 2019, 2026
FOCUS = "Merbok"
NON_GEOGRAPHIC = ["Dealer Online"]
DRILL_MAKER, DRILL_MODEL = "Merbok", "Seri Angsa"
AS_OF = dt.date(2026, 7, 31)
# Holds the report views over the warehouse that the loads write.
LOADED_DATABASE = "loaded_registrations"
# Holds those over the warehouse of the recurring load.
REFRESHED_DATABASE = "refreshed_registrations"


def _star(spark: SparkSession, root: str) -> Star:
    return read_star(spark, root)


def _raw(spark: SparkSession, root: str, start: int = START, end: int = END) -> DataFrame:
    return raw.extract_years(spark, root, start, end)


def _clean(spark: SparkSession, root: str, start: int = START, end: int = END) -> DataFrame:
    _, _, clean = load.clean_input(spark, root, start, end)
    return clean


def _counts(spark: SparkSession, root: str, *columns: str) -> DataFrame:
    rows = raw.extract_years(spark, root, START, END, with_day=True)
    return cleaning.clean_row_counts(rows, START, END, columns)


# Sources and cleaning ---------------------------------------------------------


def validate_source_columns(spark: SparkSession, root: str) -> DataFrame:
    """Per selected file year: chosen source, its columns, missing and defaulted ones."""
    return raw.validate_source_columns(spark, root, START, END)


def extract_years(spark: SparkSession, root: str) -> DataFrame:
    """Conformed raw rows of 2019-2026, one per source row."""
    return _raw(spark, root)


def parse_registration_dates(spark: SparkSession, root: str) -> DataFrame:
    """Raw date texts that do not parse, per file year, with their row counts."""
    return cleaning.unparsed_dates(_raw(spark, root))


def normalise_labels(spark: SparkSession, root: str) -> DataFrame:
    """Every raw label of the six text columns with its normalised form."""
    return cleaning.label_map(_raw(spark, root))


def clean_registrations(spark: SparkSession, root: str) -> DataFrame:
    """Clean rows of 2019-2026; fails when none is left."""
    return _clean(spark, root)


def maker_spelling_audit(spark: SparkSession, root: str) -> DataFrame:
    """Clean makers that several raw spellings merge into."""
    return cleaning.maker_spellings(raw.extract_years(spark, root, START, END, with_day=True), START, END)


def cross_year_rows(spark: SparkSession, root: str) -> DataFrame:
    """Clean rows dated in another year than their file, per (file year, year)."""
    return cleaning.cross_year_rows(_counts(spark, root, "file_year", "date_reg"))


# Star construction ------------------------------------------------------------


def build_calendar(spark: SparkSession, root: str) -> DataFrame:
    """Date dimension over the clean rows' first to last day."""
    return star_ops.build_calendar(_counts(spark, root, "date_reg"))


def build_model_dimension(spark: SparkSession, root: str) -> DataFrame:
    """Distinct (maker, model) pairs numbered in code-point order."""
    model, _ = star_ops.build_dimensions(_counts(spark, root, "maker", "model"))
    return model.frame


def build_attribute_dimensions(spark: SparkSession, root: str) -> DataFrame:
    """State, colour and fuel dimensions as (dimension, key, value)."""
    _, attributes = star_ops.build_dimensions(_counts(spark, root, "state", "colour", "fuel"))
    return star_ops.attribute_dimensions_long(attributes)


def attach_dimension_keys(spark: SparkSession, root: str) -> DataFrame:
    """Every clean row with its five surrogate keys, before aggregation.

    The dimensions are broadcast to the clean rows, which are never shuffled or grouped.
    """
    choice, _, clean = load.clean_input(spark, root, START, END)
    kept = cleaning.dated_rows(raw.extract_years(spark, root, START, END, choice, with_day=True), START, END)
    model, attributes = star_ops.build_dimensions(kept, raw_labels=True)
    return star_ops.attach_keys(clean, model, attributes).select(*star_ops.FACT_KEYS)


# Loads ----------------------------------------------------------------------------


def _load(spark: SparkSession, root: str, start: int, end: int, aggregate: bool = True) -> DataFrame:
    """Replace the warehouse, point the report views at it, and return the fact as written."""
    version, _ = load.load_warehouse(spark, root, output_dir(spark, "warehouse", root), start, end, aggregate)
    catalog.register_report_views(
        spark, version, LOADED_DATABASE, FOCUS, db_location=output_dir(spark, "loaded-catalog", root)
    )
    return load.written_fact(spark, version)


def load_warehouse(spark: SparkSession, root: str) -> DataFrame:
    """Whole load of 2019-2026 at the aggregated grain; returns the fact as written."""
    return _load(spark, root, START, END)


def load_warehouse_transaction_grain(spark: SparkSession, root: str) -> DataFrame:
    """Whole load keeping one fact row per clean registration."""
    return _load(spark, root, START, END, aggregate=False)


def reload_year_range(spark: SparkSession, root: str) -> DataFrame:
    """Whole load restricted to 2023-2026, replacing every table."""
    return _load(spark, root, 2023, 2026)


def dry_run_fact_preview(spark: SparkSession, root: str) -> DataFrame:
    """First ten fact rows of a checked but unwritten load."""
    return load.fact_preview(load.stage(spark, root, START, END))


def dry_run_top_makers(spark: SparkSession, root: str) -> DataFrame:
    """Ten makers with the most clean rows, before any load."""
    return load.top_clean_makers(_counts(spark, root, "maker"), 10)


def load_profile(spark: SparkSession, root: str) -> DataFrame:
    """Row counts per source year before and after cleaning, and per table."""
    return load.load_profile(spark, load.stage(spark, root, START, END))


def reconcile_counts(spark: SparkSession, root: str) -> DataFrame:
    """Clean row count against the fact's rows and total."""
    return load.stage(spark, root, START, END).reconciliation


def raw_maker_monthly_share(spark: SparkSession, root: str) -> DataFrame:
    """Maker monthly shares computed end to end from the raw files."""
    counts = _counts(spark, root, "date_reg", "maker")
    return views.monthly_shares(counts.select("maker", "registration_count", *calendar_columns("date_reg")))


# Quality over the given warehouse ------------------------------------------------------


def check_orphan_keys(spark: SparkSession, root: str, strict: bool = False) -> DataFrame:
    """Per fact key column: rows and registrations whose key finds no dimension row.

    ``strict`` fails instead when there are any.
    """
    star = _star(spark, root)
    report = quality.orphan_report(star.tables, {n: n in star.small for n in star.tables})
    return quality.require_no_orphans(report) if strict else report


def check_table_keys(spark: SparkSession, root: str) -> DataFrame:
    """Per table: rows, null keys and repeated keys; fails when there are any of the last two."""
    report = quality.table_key_report(_star(spark, root).tables)
    quality.require_unique_keys(report)
    return report


def orphan_fact_rows(spark: SparkSession, root: str) -> DataFrame:
    """Fact rows whose model key is missing from the model dimension."""
    star = _star(spark, root)
    return quality.orphan_fact_rows(star.fact, star.dim("dim_model"), "dim_model" in star.small)


def days_without_registrations(spark: SparkSession, root: str) -> DataFrame:
    """Calendar days no fact row refers to."""
    star = _star(spark, root)
    return quality.days_without_registrations(star.dim("dim_date"), star.fact)


# Views ---------------------------------------------------------------------------------


def registrations_flat(spark: SparkSession, root: str) -> DataFrame:
    return views.registrations_flat(_star(spark, root))


def maker_monthly(spark: SparkSession, root: str) -> DataFrame:
    return views.maker_monthly(_star(spark, root))


def focus_model_yoy(spark: SparkSession, root: str) -> DataFrame:
    return views.focus_model_yoy(_star(spark, root), FOCUS)


def state_penetration(spark: SparkSession, root: str) -> DataFrame:
    return views.state_penetration(_star(spark, root), FOCUS)


def fuel_mix(spark: SparkSession, root: str) -> DataFrame:
    return views.fuel_mix(_star(spark, root))


def dq_checks(spark: SparkSession, root: str) -> DataFrame:
    return views.dq_checks(_star(spark, root))


# Measures ---------------------------------------------------------------------------


def total_registrations(spark: SparkSession, root: str) -> DataFrame:
    """Total registrations per year and maker."""
    return measures.evaluate(_star(spark, root), ["total"], by=["year", "maker"])


def focus_registrations(spark: SparkSession, root: str) -> DataFrame:
    """Focus maker's registrations per year and state; the maker filter given is overridden."""
    out = measures.evaluate(
        _star(spark, root), ["focus"], by=["year", "state"], filters={"maker": ["Selasih"]}, focus=FOCUS
    )
    return out.withColumnRenamed("focus", "focus_registrations")


def focus_market_share(spark: SparkSession, root: str) -> DataFrame:
    """Focus maker's share of the whole market per year and state, for one model."""
    return measures.evaluate(
        _star(spark, root), ["focus_share"], by=["year", "state"], filters={"model": [DRILL_MODEL]}, focus=FOCUS
    )


def ytd_registrations(spark: SparkSession, root: str) -> DataFrame:
    """Year-to-date registrations at the end of each calendar month."""
    return measures.evaluate(_star(spark, root), ["ytd"], by=["month_year_sort"])


def prior_year_registrations(spark: SparkSession, root: str) -> DataFrame:
    """Registrations of the same days one year earlier, per calendar month."""
    return measures.evaluate(_star(spark, root), ["prior_year"], by=["month_year_sort"])


def yoy_growth(spark: SparkSession, root: str) -> DataFrame:
    """Year-over-year growth per year and fuel."""
    return measures.evaluate(_star(spark, root), ["yoy_growth"], by=["year", "fuel"])


def model_share_of_market(spark: SparkSession, root: str) -> DataFrame:
    """Each model's share of the whole market per year."""
    out = measures.evaluate(_star(spark, root), ["share_of_market"], by=["year", "maker", "model"])
    return out.withColumnRenamed("share_of_market", "share")


def yearly_measures(spark: SparkSession, root: str) -> DataFrame:
    """All headline measures per calendar year."""
    return measures.evaluate(
        _star(spark, root), ["total", "focus", "focus_share", "ytd", "prior_year", "yoy_growth"], by=["year"],
        focus=FOCUS,
    )


def monthly_measures(spark: SparkSession, root: str) -> DataFrame:
    """Total, year to date, prior year and growth per calendar month."""
    return measures.evaluate(_star(spark, root), ["total", "ytd", "prior_year", "yoy_growth"], by=["month_year_sort"])


# Report datasets ----------------------------------------------------------------------


def kpi_summary(spark: SparkSession, root: str) -> DataFrame:
    return reports.kpi_summary(_star(spark, root))


def monthly_trend(spark: SparkSession, root: str) -> DataFrame:
    return reports.monthly_trend(_star(spark, root))


def top_makers(spark: SparkSession, root: str) -> DataFrame:
    return reports.top_makers(_star(spark, root), 10)


def fuel_trend(spark: SparkSession, root: str) -> DataFrame:
    return reports.fuel_trend(_star(spark, root))


def registrations_by_state(spark: SparkSession, root: str) -> DataFrame:
    return reports.registrations_by_state(_star(spark, root), NON_GEOGRAPHIC)


def focus_share_trend(spark: SparkSession, root: str) -> DataFrame:
    return reports.focus_share_trend(_star(spark, root), FOCUS)


def focus_model_mix(spark: SparkSession, root: str) -> DataFrame:
    return reports.focus_model_mix(_star(spark, root), FOCUS)


def focus_share_by_state(spark: SparkSession, root: str) -> DataFrame:
    return reports.focus_share_by_state(_star(spark, root), FOCUS, NON_GEOGRAPHIC)


def focus_colour_preference(spark: SparkSession, root: str) -> DataFrame:
    return reports.focus_colour_preference(_star(spark, root), FOCUS)


def model_monthly_trend(spark: SparkSession, root: str) -> DataFrame:
    return reports.model_monthly_trend(_star(spark, root), DRILL_MAKER, DRILL_MODEL)


def model_top_states(spark: SparkSession, root: str) -> DataFrame:
    return reports.model_top_states(_star(spark, root), DRILL_MAKER, DRILL_MODEL, 5, NON_GEOGRAPHIC)


def focus_share_as_of(spark: SparkSession, root: str) -> DataFrame:
    return reports.focus_share_as_of(_star(spark, root), FOCUS, AS_OF)


def focus_model_standing(spark: SparkSession, root: str) -> DataFrame:
    return reports.focus_model_standing(_star(spark, root), FOCUS)


def headline_findings(spark: SparkSession, root: str) -> DataFrame:
    return reports.headline_findings(_star(spark, root), FOCUS)


# Sketches ---------------------------------------------------------------------------


def approx_distinct_models_by_maker(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct models per clean maker, within 5%."""
    return sketches.distinct_models_by_maker(_clean(spark, root))


def approx_top_models(spark: SparkSession, root: str) -> DataFrame:
    """(maker, model) pairs holding at least 2% of clean registrations."""
    return sketches.heavy_hitter_models(_counts(spark, root, "maker", "model"), 0.02)


def late_registrations_by_month(spark: SparkSession, root: str) -> DataFrame:
    """Per registration month: rows, rows published late (28 days' grace), last publication."""
    rows = raw.read_source(spark, root, "registrations")
    return late.late_by_month(rows, START, END, grace_days=28)


# Sinks, publishing and incremental loads ------------------------------------------------

REPORT_DATABASE = "registration_reports"
JDBC_URL_CONF = "platestar.jdbc.url"
JDBC_DRIVER_CONF = "platestar.jdbc.driver"


def land_yearly_sources(spark: SparkSession, root: str) -> DataFrame:
    """Land each selected year's source once as a columnar copy; reuse copies on reruns."""
    done = landing.land_yearly_sources(spark, root, output_dir(spark, "landing", root), START, END)
    return landing.landing_report(spark, done)


def export_warehouse_jdbc(spark: SparkSession, root: str) -> DataFrame:
    """Copy the six warehouse tables into the database named by ``platestar.jdbc.url``.

    Without that setting the target is an in-memory Derby database inside this
    Spark application, which only this application's own process can see.
    """
    url = spark.conf.get(JDBC_URL_CONF, None)
    properties = {}
    if url is None:
        if not spark.sparkContext.master.startswith("local"):
            raise ValueError(f"set {JDBC_URL_CONF}: a database inside the application can't be reached by executors")
        name = hashlib.sha1(root.encode("utf-8")).hexdigest()[:12]
        url = f"jdbc:derby:memory:warehouse_{name};create=true"
        properties["driver"] = "org.apache.derby.jdbc.EmbeddedDriver"
    driver = spark.conf.get(JDBC_DRIVER_CONF, None)
    if driver:
        properties["driver"] = driver
    return jdbc.export_warehouse(spark, _star(spark, root).tables, url, properties)


def register_report_views(spark: SparkSession, root: str) -> DataFrame:
    """Create the report database if absent and (re)create its six views over the warehouse."""
    location = current_location(spark, root)
    return catalog.register_report_views(
        spark, location, REPORT_DATABASE, FOCUS, db_location=output_dir(spark, "catalog", root)
    )


def write_partitioned_fact(spark: SparkSession, root: str) -> DataFrame:
    """Write the fact partitioned by year and sorted by date, model and state; report each year."""
    path = f"{output_dir(spark, 'partitioned-fact', root)}/{uuid.uuid4().hex}"
    write_fact_layout(_star(spark, root).fact, path)
    return load.partitioned_fact_summary(spark, path)


def refresh_current_year(spark: SparkSession, root: str) -> DataFrame:
    """Replace 2026 in the warehouse with the newest 2026 file; return the merged warehouse by label."""
    merged = refresh.refresh_year(spark, root, _star(spark, root), 2026, output_dir(spark, "refreshed", root))
    return refresh.flattened_counts(read_star(spark, merged.version))


def dashboard_refresh(spark: SparkSession, root: str) -> DataFrame:
    """Refresh and publish every dataset of the three report pages; list what was written."""
    return dashboard.refresh_dashboard(
        spark, _star(spark, root), output_dir(spark, "dashboard", root), FOCUS, NON_GEOGRAPHIC
    )


def maker_monthly_yoy(spark: SparkSession, root: str) -> DataFrame:
    """Each maker's monthly registrations against the same days a year earlier."""
    return reports.maker_monthly_yoy(_star(spark, root))


def unknown_labels_in_file(spark: SparkSession, root: str) -> DataFrame:
    """Labels of the newest 2026 file that the warehouse dimensions do not know yet."""
    return refresh.unknown_labels(spark, root, _star(spark, root), 2026)


def state_fuel_mix(spark: SparkSession, root: str) -> DataFrame:
    """Electric, hybrid and other fuels' share of each geographic state's year."""
    return reports.state_fuel_mix(_star(spark, root), exclude=NON_GEOGRAPHIC)


def model_lifecycle(spark: SparkSession, root: str) -> DataFrame:
    """First, last and peak month of each focus model."""
    return reports.model_lifecycle(_star(spark, root), FOCUS)


def colour_trend(spark: SparkSession, root: str) -> DataFrame:
    """Each colour's share of registrations per year, overall and for the focus maker."""
    return trends.colour_trend(_star(spark, root), FOCUS)


def state_monthly_trend(spark: SparkSession, root: str) -> DataFrame:
    """Registrations per geographic state and month."""
    return trends.state_monthly_trend(_star(spark, root), NON_GEOGRAPHIC)


def makers_against_focus(spark: SparkSession, root: str) -> DataFrame:
    """Each maker's yearly registrations and share beside the focus maker's."""
    return trends.makers_against_focus(_star(spark, root), FOCUS)


def body_type_trend(spark: SparkSession, root: str) -> DataFrame:
    """Each body type's share of registrations per year, from the raw feed."""
    return trends.body_type_trend(raw.extract_years(spark, root, START, END, with_day=True), START, END)


def filtered_overview(spark: SparkSession, root: str) -> DataFrame:
    """The market overview page for one year, two states and two fuels."""
    return trends.filtered_overview(
        _star(spark, root), END, ["Valdora", "Dealer Online"], ["Electric", "Hybrid Petrol"], NON_GEOGRAPHIC
    )


def filtered_focus_page(spark: SparkSession, root: str) -> DataFrame:
    """The focus maker's page for one year, petrol cars and two models; its shares stay those of the whole market."""
    chosen = {"year": [2025], "fuel": ["Petrol"], "maker": [FOCUS], "model": [DRILL_MODEL, "Bakawali"]}
    return trends.filtered_focus_page(_star(spark, root).where(chosen), FOCUS, NON_GEOGRAPHIC)


def repair_warehouse(spark: SparkSession, root: str) -> DataFrame:
    """The fact without unresolved keys and repeated combinations, numbered anew and written beside its quarantine."""
    repaired = repair.repair_fact(spark, _star(spark, root), output_dir(spark, "repaired", root))
    return read_star(spark, repaired.version).fact


def scheduled_refresh(spark: SparkSession, root: str) -> DataFrame:
    """The recurring load: land 2026 again, take all other years from their copies, rebuild and publish the warehouse."""
    landed, warehouse = output_dir(spark, "scheduled-landing", root), output_dir(spark, "scheduled-warehouse", root)
    version, _ = load.refresh_warehouse(spark, root, landed, warehouse, START, END, refresh=[END])
    place = output_dir(spark, "scheduled-catalog", root)
    catalog.register_report_views(spark, version, REFRESHED_DATABASE, FOCUS, db_location=place)
    return spark.table(f"{REFRESHED_DATABASE}.vw_registrations")


def store_clean_feed(spark: SparkSession, root: str) -> DataFrame:
    """Store the clean rows of the feed for later jobs, and return the rejected ones with their reasons."""
    folder = output_dir(spark, "clean-feed", root)
    feed.store_clean_feed(spark, raw.extract_years(spark, root, START, END, with_day=True), folder, START, END)
    return feed.read_rejected(spark, folder)


def feed_warehouse_differences(spark: SparkSession, root: str) -> DataFrame:
    """Months and models that a reload from the feed would change in the warehouse."""
    return feed.warehouse_differences(_counts(spark, root, "date_reg", "maker", "model"), _star(spark, root))


def month_completeness(spark: SparkSession, root: str) -> DataFrame:
    """How complete each month was after every refresh of the feed."""
    return late.month_completeness(raw.read_source(spark, root, "registrations"), START, END)


def findings_by_refresh(spark: SparkSession, root: str) -> DataFrame:
    """The headline shares as every refresh of the feed would have given them."""
    return late.findings_by_refresh(raw.read_source(spark, root, "registrations"), FOCUS, START, END)


def uat_kpi_check(spark: SparkSession, root: str) -> DataFrame:
    """Log every yearly measure beside the same figure from the flat view, before the report is published."""
    return acceptance.log_kpi_check(spark, _star(spark, root), FOCUS, output_dir(spark, "acceptance-log", root))


def index_fact(spark: SparkSession, root: str) -> DataFrame:
    """Store the fact for lookups by date, model or state, and fetch one model's rows from it."""
    star = _star(spark, root)
    path = f"{output_dir(spark, 'indexed-fact', root)}/{uuid.uuid4().hex}"
    indexed.write_indexed_fact(star.fact, path)
    return indexed.read_model(spark, path, star, DRILL_MAKER, "Layang X")


def models_on_market(spark: SparkSession, root: str) -> DataFrame:
    """Different models registered in each month and in the year up to it, from stored monthly sketches."""
    path = f"{output_dir(spark, 'monthly-models', root)}/{uuid.uuid4().hex}"
    sketches.monthly_model_sketches(_counts(spark, root, "date_reg", "maker", "model")).write.parquet(path)
    return sketches.models_on_market(spark.read.parquet(path))


def missed_label_merges(spark: SparkSession, root: str) -> DataFrame:
    """Clean names that differ only in accents, punctuation or spacing, with the most frequent spelling."""
    return merges.missed_merges(raw.extract_years(spark, root, START, END, with_day=True), START, END)
