"""Cleaning once and producing the stored yearly reports.

Each job takes a data folder (see :mod:`wayfarer.plans.inputs`) and,
optionally, the years to run and where to store. Stores are Parquet tables
partitioned by ``Year``; a run replaces exactly the partitions of the years
it produced and leaves every other year as it was, so runs for single years,
reruns and restarts after a failure all converge to the same store. Without
an explicit location a job stores under a new folder in the session's shared
checkpoint folder.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wayfarer.operators import reports
from wayfarer.operators.cleaning import clean, rejected
from wayfarer.plans import inputs
from wayfarer.schema import SOURCE_FILE, USED_COLUMNS
from wayfarer.sources.exports import read_export_csv, with_year
from wayfarer.sources.store import files_in, read_years, run_folder, write_table, write_years

Report = Callable[[DataFrame], DataFrame]


def _years_filter(df: DataFrame, years: Sequence[int] | None) -> DataFrame:
    """Keep export lines of the given years with a prefix test Parquet can push down."""
    if years is None:
        return df
    cond = F.lit(False)
    for y in years:
        cond = cond | F.col(SOURCE_FILE).startswith(f"{int(y):04d}")
    return df.where(cond)


def export_years(spark: SparkSession, folder: str, years: Sequence[int] | None = None) -> list[int]:
    """The years a run covers: those that have export lines, of the chosen ones when given."""
    return inputs.export_years(_years_filter(inputs.reservations(spark, folder), years))


def cleaned_for(spark: SparkSession, folder: str, years: Sequence[int] | None = None) -> DataFrame:
    """Cleaned reservations of a data folder, restricted to export years when given.

    Read from the session's stored cleaned table if it uses one for the folder.
    """
    if inputs.cleaned_store(spark, folder):
        stored = inputs.cleaned(spark, folder)
        return stored if years is None else stored.where(F.col("Year").isin([int(y) for y in years]))
    return clean_exports(spark, folder, years)


def clean_exports(spark: SparkSession, folder: str, years: Sequence[int] | None = None) -> DataFrame:
    """Cleaned reservations, always from the raw exports."""
    raw = _years_filter(inputs.reservations(spark, folder), years)
    return clean(raw, inputs.centroids(spark, folder))


# --- the eight yearly reports, as functions of the cleaned table -------------

def report_distance_by_customer_state(c: DataFrame) -> DataFrame:
    return reports.distance_by(c, "CustomerState")


def report_distance_by_customer_zip(c: DataFrame) -> DataFrame:
    return reports.distance_by(c, "CustomerZIP")


def report_distance_by_facility_state(c: DataFrame) -> DataFrame:
    return reports.distance_by(c, "FacilityState")


def report_distance_by_facility_zip(c: DataFrame) -> DataFrame:
    return reports.distance_by(c, "FacilityZIP")


def report_short_stay_distance_stats(c: DataFrame) -> DataFrame:
    return reports.cohort_distance_stats(c, reports.short_cohort())


def report_long_stay_distance_stats(c: DataFrame) -> DataFrame:
    return reports.cohort_distance_stats(c, reports.long_cohort())


def report_equipment_totals(c: DataFrame) -> DataFrame:
    return reports.equipment_totals(c)


def report_nights_counts(c: DataFrame) -> DataFrame:
    return reports.nights_counts(c)


YEARLY_REPORTS: dict[str, Report] = {
    "distance_by_customer_state": report_distance_by_customer_state,
    "distance_by_customer_zip": report_distance_by_customer_zip,
    "distance_by_facility_state": report_distance_by_facility_state,
    "distance_by_facility_zip": report_distance_by_facility_zip,
    "short_stay_distance_stats": report_short_stay_distance_stats,
    "long_stay_distance_stats": report_long_stay_distance_stats,
    "equipment_totals": report_equipment_totals,
    "nights_counts": report_nights_counts,
}


def run_report(
    spark: SparkSession,
    folder: str,
    report: Report,
    years: Sequence[int] | None = None,
    store: str | None = None,
    name: str = "report",
) -> DataFrame:
    """Compute ``report`` for ``years`` (all by default), store it by Year and return the store."""
    path = store or run_folder(spark, name)
    result = report(cleaned_for(spark, folder, years))
    write_years(result, path, years=export_years(spark, folder, years))
    return read_years(spark, path, schema=result.schema)


# --- jobs over a data folder --------------------------------------------------

def clean_reservations(spark: SparkSession, folder: str, years: Sequence[int] | None = None,
                       store: str | None = None, quarantine: str | None = None,
                       rebalance: bool = False) -> DataFrame:
    """Clean the exports of the chosen years into the Year-partitioned cleaned table.

    Returns the stored table. Rerunning some years replaces only those years.
    With ``quarantine``, the dropped lines and the first check each fails are
    written there, beside the cleaned table, for the same years. ``rebalance``
    evens out the files per year when the exports mix years (see
    :func:`wayfarer.sources.store.write_years`).
    """
    path = store or run_folder(spark, "cleaned")
    covered = export_years(spark, folder, years)
    result = clean_exports(spark, folder, years)
    write_years(result, path, rebalance=rebalance, years=covered)
    if quarantine:
        raw = _years_filter(inputs.reservations(spark, folder), years)
        write_years(rejected(raw), quarantine, years=covered)
    return read_years(spark, path, schema=result.schema)


def clean_csv_exports(spark: SparkSession, exports: str, centroids: DataFrame, files: Sequence[str] | None = None,
                      store: str | None = None, lines_store: str | None = None, view: str | None = None) -> DataFrame:
    """Clean a folder of yearly CSV exports, or chosen files of it, into the Year-partitioned cleaned table.

    Each file's columns are matched by its own header; a file needs those
    that cleaning uses. The lines are stored first, as text and with their Year,
    so the CSV files are parsed once and the table of lines serves other jobs too.
    With ``view``, SQL users of the session find the cleaned table under that name.

    A chosen file that doesn't exist is an error. Years whose files aren't chosen
    keep what the stores hold for them.
    """
    base = exports.rstrip("/")
    lines = with_year(read_export_csv(spark, base if files is None else [f"{base}/{f}" for f in files], required=USED_COLUMNS))
    names = files_in(spark, base) if files is None else files
    covered = {int(year) for year in (name.rsplit("/", 1)[-1][:4] for name in names) if year.isdigit()}
    kept = lines_store or run_folder(spark, "export_lines")
    write_years(lines, kept, years=covered)
    stored = read_years(spark, kept, sorted(covered), schema=lines.schema)
    result = clean(stored, centroids)
    path = store or run_folder(spark, "cleaned")
    write_years(result, path, years=covered)
    table = read_years(spark, path, schema=result.schema)
    if view:
        table.createOrReplaceTempView(view)
    return table


def distance_by_customer_state(spark: SparkSession, folder: str,
                               years: Sequence[int] | None = None,
                               store: str | None = None) -> DataFrame:
    """Mean travel distance per Year and customer state, stored by Year."""
    return run_report(spark, folder, report_distance_by_customer_state, years, store,
                      "distance_by_customer_state")


def distance_by_customer_zip(spark: SparkSession, folder: str,
                             years: Sequence[int] | None = None,
                             store: str | None = None) -> DataFrame:
    """Mean travel distance per Year and customer ZIP, stored by Year."""
    return run_report(spark, folder, report_distance_by_customer_zip, years, store,
                      "distance_by_customer_zip")


def distance_by_facility_state(spark: SparkSession, folder: str,
                               years: Sequence[int] | None = None,
                               store: str | None = None) -> DataFrame:
    """Mean travel distance per Year and facility state (null state is a group), stored by Year."""
    return run_report(spark, folder, report_distance_by_facility_state, years, store,
                      "distance_by_facility_state")


def distance_by_facility_zip(spark: SparkSession, folder: str,
                             years: Sequence[int] | None = None,
                             store: str | None = None) -> DataFrame:
    """Mean travel distance per Year and facility ZIP (null ZIP is a group), stored by Year."""
    return run_report(spark, folder, report_distance_by_facility_zip, years, store,
                      "distance_by_facility_zip")


def short_stay_distance_stats(spark: SparkSession, folder: str,
                              years: Sequence[int] | None = None,
                              store: str | None = None) -> DataFrame:
    """Yearly distance statistics of stays under three nights, Alaskan customers excluded."""
    return run_report(spark, folder, report_short_stay_distance_stats, years, store,
                      "short_stay_distance_stats")


def long_stay_distance_stats(spark: SparkSession, folder: str,
                             years: Sequence[int] | None = None,
                             store: str | None = None) -> DataFrame:
    """Yearly distance statistics of stays of three nights or more, Alaskan customers excluded."""
    return run_report(spark, folder, report_long_stay_distance_stats, years, store,
                      "long_stay_distance_stats")


def equipment_totals(spark: SparkSession, folder: str, years: Sequence[int] | None = None,
                     store: str | None = None) -> DataFrame:
    """Yearly totals of the 14 equipment columns, stored by Year."""
    return run_report(spark, folder, report_equipment_totals, years, store, "equipment_totals")


def nights_counts(spark: SparkSession, folder: str, years: Sequence[int] | None = None,
                  store: str | None = None) -> DataFrame:
    """Reservations per Year and stay length, stored by Year, ordered by Year and length."""
    out = run_report(spark, folder, report_nights_counts, years, store, "nights_counts")
    return out.orderBy("Year", "LengthOfStay")


def report_years_rerun(spark: SparkSession, folder: str, years: Sequence[int] | None = None,
                       store: str | None = None,
                       report: Report = report_distance_by_customer_state) -> DataFrame:
    """Recompute a stored yearly report for ``years`` only and return the whole store.

    Years in ``years`` that have data are replaced; all other stored years,
    and chosen years without data, keep their rows. The write swaps whole
    partitions at commit, so a rerun after a stop at any point converges to
    the same store.
    """
    return run_report(spark, folder, report, years, store, "report_rerun")


def read_stored_reports(spark: SparkSession, folder: str, years: Sequence[int] | None = None,
                        store: str | None = None) -> DataFrame:
    """Read a stored yearly report back for ``years`` (all by default).

    Only the chosen years' partitions are listed and read. Without a store
    the mean-distance-by-customer-state report is first produced for all years.
    """
    if store is None:
        store = run_folder(spark, "distance_by_customer_state")
        distance_by_customer_state(spark, folder, store=store)
    return read_years(spark, store, years)


def all_yearly_reports(spark: SparkSession, folder: str, years: Sequence[int] | None = None,
                       root: str | None = None) -> DataFrame:
    """Clean once, then produce the eight yearly reports, each in its own store.

    The cleaned table is written first (``<root>/cleaned``), unless the session
    uses a stored one for the folder; lost executors then recompute from it
    rather than from the raw exports. One grouping-sets
    aggregate over it computes all eight reports in a single scan; that small
    result is staged (``<root>/combined``) and split into one Year-partitioned
    store per report (``<root>/<report>``). Returns one row per report and
    Year with the stored row count.
    """
    base = (root or run_folder(spark, "yearly_reports")).rstrip("/")
    covered = export_years(spark, folder, years)
    c = cleaned_for(spark, folder, years)
    if not inputs.cleaned_store(spark, folder):
        write_years(c, f"{base}/cleaned", years=covered)
        c = read_years(spark, f"{base}/cleaned", years, schema=c.schema)
    combined, _ = reports.yearly_reports_one_pass(c)
    staged = f"{base}/combined"
    write_table(combined, staged)
    views = reports.yearly_report_views(spark.read.parquet(staged))
    summaries = []
    for name in YEARLY_REPORTS:
        path = f"{base}/{name}"
        write_years(views[name], path, years=covered)
        stored = read_years(spark, path, years, schema=views[name].schema)
        summaries.append(
            stored.groupBy("Year").agg(F.count(F.lit(1)).alias("rows")).select(
                F.lit(name).alias("report"), F.lit(path).alias("path"), "Year", "rows"
            )
        )
    out = summaries[0]
    for s in summaries[1:]:
        out = out.unionByName(s)
    return out


def append_export(spark: SparkSession, lines: DataFrame, centroids: DataFrame,
                  store: str) -> DataFrame:
    """Clean newly arrived export lines and add them to the cleaned store.

    Only the Year partitions of the new lines are written; loading the same
    file again replaces that year with the same rows, so reloads and
    restarts after a partial load leave the store as after one load.
    """
    new = clean(lines, centroids)
    write_years(new, store, years=inputs.export_years(lines))
    return read_years(spark, store, schema=new.schema)


def append_new_year(spark: SparkSession, folder: str, store: str | None = None,
                    source_file: str | None = None) -> DataFrame:
    """Add the latest export file to a cleaned store holding the earlier files.

    Without a store, the earlier files are cleaned into a new one first;
    without ``source_file`` the latest file name is taken as the new one.
    """
    raw = inputs.reservations(spark, folder)
    if source_file is None:
        # One row per export file: a tiny aggregate.
        source_file = raw.agg(F.max(SOURCE_FILE)).first()[0]
    cents = inputs.centroids(spark, folder)
    if store is None:
        store = run_folder(spark, "cleaned")
        earlier = raw.where(F.col(SOURCE_FILE) != F.lit(source_file))
        write_years(clean(earlier, cents), store)
    new_lines = raw.where(F.col(SOURCE_FILE) == F.lit(source_file))
    return append_export(spark, new_lines, cents, store)
