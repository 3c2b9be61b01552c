"""Rewriting partitions that many small appends have split into small files."""

from __future__ import annotations

import uuid
from collections.abc import Iterable

from pyspark.sql import SparkSession

from wayfarer.sources import store

TARGET_BYTES = 256 << 20


def data_files(spark: SparkSession, path: str) -> dict[str, int]:
    """Size in bytes of every data file in a folder and the folders in it, without hidden ones."""
    fs, p, _ = store._fs(spark, path)
    found = {}
    for st in fs.listStatus(p):
        name = st.getPath()
        if name.getName()[0] in "._":
            continue
        found |= data_files(spark, str(name)) if st.isDirectory() else {str(name): st.getLen()}
    return found


def compact_years(spark: SparkSession, path: str, years: Iterable[int] | None = None,
                  target_bytes: int = TARGET_BYTES, partition: str = "Year") -> dict[int, int]:
    """Rewrite partitions of a store as files of about ``target_bytes`` each; returns files written by year.

    A partition smaller than that becomes one file. Those with no more files than
    needed, years that aren't chosen and years that the store lacks stay
    untouched. Rows don't change.

    The new files are complete before they take the old ones' place (see
    :func:`wayfarer.sources.store.pending_swaps`), so a run stopped at any point
    neither loses nor doubles a row for readers through
    :func:`~wayfarer.sources.store.read_years`, and the next run carries on. A
    partition that gets other files in the meantime keeps them all, and the run
    ends with an error. One run at a time writes to a store.

    The old files stay under ``_swaps`` in the store. Once the run has ended,
    that folder may be deleted to free their space.
    """
    path = path.rstrip("/")
    store.finish_swaps(spark, path)
    present = store.stored_years(spark, path, partition)
    swap, written = f"{path}/{store.SWAPS}/{uuid.uuid4().hex[:12]}", {}
    for year in sorted(present if years is None else present & set(years)):
        name = f"{partition}={year}"
        before = data_files(spark, f"{path}/{name}")
        wanted = max(1, round(sum(before.values()) / target_bytes))
        if len(before) <= wanted:
            continue
        # Appends may have added folders of their own and columns that older files lack.
        rows = spark.read.option("recursiveFileLookup", True).option("mergeSchema", True).parquet(f"{path}/{name}")
        (rows.coalesce(1) if wanted == 1 else rows.repartition(wanted)).write.parquet(f"{swap}/new/{name}")
        if data_files(spark, f"{path}/{name}") != before:
            raise RuntimeError(f"{path}/{name} changed while it was rewritten; it stays as it is")
        store.move(spark, f"{path}/{name}", f"{swap}/old/{name}")
        store.move(spark, f"{swap}/new/{name}", f"{path}/{name}")
        written[year] = wanted
    return written
