"""Locating the input tables of a data folder.

A data folder holds one Parquet table per name: ``reservations`` (the
stacked yearly exports), ``zip_centroids``, ``facilities``, ``us_states`` and
``organizations``. The exports may also lie in a folder ``reservations`` as one
CSV file a year, as the booking system writes them. Jobs take the folder as an
argument and read only the columns their plans use; Parquet column pruning and
filter pushdown do the rest.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wayfarer.functions.parsing import year_of_source
from wayfarer.operators.cleaning import clean
from wayfarer.schema import CLEAN_COLUMNS, SOURCE_FILE
from wayfarer.sources.exports import read_export_csv, read_export_table
from wayfarer.sources.store import path_exists, read_years, stored_years


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def reservations(spark: SparkSession, folder: str) -> DataFrame:
    """Export lines from the stacked table, or without one from the yearly CSV files."""
    stacked, yearly = table_path(folder, "reservations"), f"{folder.rstrip('/')}/reservations"
    if not path_exists(spark, stacked) and path_exists(spark, yearly):
        return read_export_csv(spark, yearly)
    return read_export_table(spark, stacked)


def centroids(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, "zip_centroids"))


def facilities(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, "facilities"))


def reservation_customers(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, "reservation_customers"))


def us_states(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, "us_states"))


def organizations(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, "organizations"))


# Session settings naming a stored cleaned table (written by clean_reservations or
# all_yearly_reports) that jobs read instead of cleaning the raw exports again, and
# the data folder whose reservations it holds.
CLEANED_STORE_CONF = "wayfarer.cleanedStore"
CLEANED_FOLDER_CONF = "wayfarer.cleanedStore.folder"


def use_cleaned_store(spark: SparkSession, folder: str, store: str | None) -> None:
    """Let this session's jobs over ``folder`` read its cleaned reservations from ``store``.

    Raises ValueError if the store lacks a year that the folder has exports of.
    Jobs over other folders clean their own exports. None ends the use of a store.
    """
    if store is None:
        spark.conf.unset(CLEANED_STORE_CONF)
        spark.conf.unset(CLEANED_FOLDER_CONF)
        return
    lacking = set(export_years(reservations(spark, folder))) - stored_years(spark, store)
    if lacking:
        raise ValueError(f"{store} lacks the years {sorted(lacking)} of {folder}")
    spark.conf.set(CLEANED_STORE_CONF, store)
    spark.conf.set(CLEANED_FOLDER_CONF, folder.rstrip("/"))


def cleaned_store(spark: SparkSession, folder: str) -> str | None:
    """The stored cleaned table that the session uses for a data folder, if any."""
    if spark.conf.get(CLEANED_FOLDER_CONF, None) != folder.rstrip("/"):
        return None
    return spark.conf.get(CLEANED_STORE_CONF, None)


def export_years(lines: DataFrame) -> list[int]:
    """The years that export lines come from, by their file names."""
    found = lines.select(year_of_source(SOURCE_FILE).alias("y")).distinct()
    return sorted(r["y"] for r in found.where("y is not null").collect())


def cleaned(spark: SparkSession, folder: str) -> DataFrame:
    """The cleaned reservations of a data folder.

    A lazy plan over the raw exports, unless the session uses a stored
    cleaned table for the folder (:func:`use_cleaned_store`): at scale the
    exports are then parsed and geocoded once, and every job scans the stored
    table, pruned to the columns and years it needs.
    """
    store = cleaned_store(spark, folder)
    if store:
        return read_years(spark, store).select(*CLEAN_COLUMNS)
    return clean(reservations(spark, folder), centroids(spark, folder))
