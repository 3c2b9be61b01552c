"""Jobs over the raw exports: stacking, profiling, validation, dedup and merge.

These read the export table as text and never type more than the columns a
check needs. Profiles are one scan each; dedup and merge are one shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from wayfarer.operators import cleaning, dedup, profiling
from wayfarer.plans import inputs
from wayfarer.plans.yearly import export_years
from wayfarer.sources.dimensions import LOOKUPS, facility_dimension, read_dimension_csv, typed_lookup, with_managers
from wayfarer.sources.exports import with_year
from wayfarer.sources.store import (
    current_version_path,
    next_version_path,
    read_years,
    run_folder,
    write_table,
    write_years,
)


def combine_yearly_exports(spark: SparkSession, folder: str,
                           store: str | None = None) -> DataFrame:
    """All export lines as one text table with a Year column, stored by Year.

    Columns are aligned by name. Every line is kept, repeats included.
    """
    path = store or run_folder(spark, "exports")
    lines = with_year(inputs.reservations(spark, folder))
    write_years(lines, path, years=export_years(spark, folder))
    return read_years(spark, path, schema=lines.schema)


def dedup_reservations(spark: SparkSession, folder: str, store: str | None = None) -> DataFrame:
    """Export lines with exact repeats removed, written as a table."""
    path = store or run_folder(spark, "exports_distinct")
    write_table(dedup.distinct_lines(inputs.reservations(spark, folder)), path)
    return spark.read.parquet(path)


def upsert_reservations(spark: SparkSession, folder: str, store: str | None = None) -> DataFrame:
    """Merge the exports into a table keyed by reservation id; the latest file wins.

    ``store`` is a versioned table (see :mod:`wayfarer.sources.store`). The
    current version, if any, takes part in the merge and the result becomes
    the next version, so merging files one by one in year order, all at
    once, or again after a stopped run gives the same table.
    """
    root = store or run_folder(spark, "exports_merged")
    incoming = inputs.reservations(spark, folder)
    current = current_version_path(spark, root)
    merged = (dedup.upsert(spark.read.parquet(current), incoming) if current
              else dedup.latest_per_id(incoming))
    out = next_version_path(spark, root)
    write_table(merged, out)
    return spark.read.parquet(out)


def null_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Present values per export column and Year."""
    return profiling.null_profile(inputs.reservations(spark, folder))


def sparse_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Export columns empty in some or all years, or under one percent filled."""
    return profiling.sparse_columns(inputs.reservations(spark, folder))


def validate_raw_exports(spark: SparkSession, folder: str) -> DataFrame:
    """Present and unparseable values per checked column and Year; fails on missing columns."""
    raw = spark.read.parquet(inputs.table_path(folder, "reservations"))
    return profiling.validate_exports(raw)


def zip_normalization_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Every distinct raw customer ZIP text, its normalised code and line count."""
    return profiling.zip_audit(inputs.reservations(spark, folder), "CustomerZIP")


def top_value_row(spark: SparkSession, folder: str, column: str = "Marinaboat") -> DataFrame:
    """The export line with the largest value of an equipment column."""
    return profiling.top_value_row(inputs.reservations(spark, folder), column)


def table_preview(spark: SparkSession, folder: str, k: int = 5) -> DataFrame:
    """The first ``k`` export lines of each Year by reservation id."""
    return profiling.preview(inputs.reservations(spark, folder), k)


def table_inventory(spark: SparkSession, folder: str,
                    names: Sequence[str] = ("reservations", "facilities", "zip_centroids",
                                            "us_states", "organizations")) -> DataFrame:
    """Columns, types and row counts of the input tables, and lines per export file."""
    tables = {n: spark.read.parquet(inputs.table_path(folder, n)) for n in names}
    return profiling.inventory(spark, tables)


def cleaning_retention(spark: SparkSession, folder: str) -> DataFrame:
    """Per Year: lines before cleaning, after the required-field filter, kept, and running total."""
    return cleaning.retention(inputs.reservations(spark, folder))


def rejected_reservations(spark: SparkSession, folder: str, store: str | None = None
                          ) -> DataFrame:
    """Export lines cleaning drops with the first failing check, stored by Year."""
    path = store or run_folder(spark, "rejected")
    dropped = cleaning.rejected(inputs.reservations(spark, folder))
    write_years(dropped, path, years=export_years(spark, folder))
    out = read_years(spark, path, schema=dropped.schema)
    return out.select("HistoricalReservationID", "SourceFile", "Year", "reason")


def recover_dropped_reservations(spark: SparkSession, folder: str) -> DataFrame:
    """Dropped export lines that are whole once facility, location or state come from other columns and tables."""
    return cleaning.recovered(inputs.reservations(spark, folder), inputs.centroids(spark, folder),
                              inputs.facilities(spark, folder))


def reexport_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Columns whose value changed between the yearly files that export the same reservation."""
    return dedup.reexport_changes(inputs.reservations(spark, folder))


def load_facility_dimension(spark: SparkSession, folder: str, store: str | None = None
                            ) -> DataFrame:
    """The typed facility dimension with parsed stay limits, written as a table."""
    path = store or run_folder(spark, "facility_dimension")
    write_table(facility_dimension(inputs.facilities(spark, folder)), path)
    return spark.read.parquet(path)


def load_lookup_exports(spark: SparkSession, exports: str, store: str | None = None) -> DataFrame:
    """Load a folder of lookup tables in CSV files (``facilities.csv`` and so on) into typed tables under ``store``.

    Returns every facility with its managing unit and agency.
    """
    root = (store or run_folder(spark, "lookups")).rstrip("/")
    for name, fields in LOOKUPS.items():
        text = read_dimension_csv(spark, f"{exports.rstrip('/')}/{name}.csv")
        write_table(typed_lookup(text, fields), inputs.table_path(root, name))
    return with_managers(inputs.facilities(spark, root), inputs.organizations(spark, root))
