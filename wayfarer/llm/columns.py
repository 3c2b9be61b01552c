"""Column expressions and small DataFrame helpers shared by the corpus operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wayfarer.sources.store import run_folder

SPACES = " \t\n\x0b\f\r"
SPACE_RUN = r"[\x20\x09-\x0D]+"


def words(text: Column) -> Column:
    """Array of the words of a text: runs of characters other than ASCII white space."""
    trimmed = F.btrim(text, F.lit(SPACES))
    return F.when(F.length(trimmed) > 0, F.split(trimmed, SPACE_RUN)).otherwise(
        F.array().cast("array<string>"))


def row_key(*columns: str) -> Column:
    """64-bit key of a row's identifying columns.

    Rows that agree in all of them share the key, so they are treated as one
    document. Nulls are hashed by position and never match a value.
    """
    return F.xxhash64(*[part for c in columns for part in (F.col(c), F.col(c).isNull())])


def staged(df: DataFrame, name: str, partition: str | None = None) -> DataFrame:
    """Write ``df`` as a table in the session's shared folder and read it back.

    With ``partition``, the rows of each of its values lie in a folder of their own.

    Cuts the lineage: a lost executor costs a read of the table, not a
    recomputation of everything before it.
    """
    path = run_folder(df.sparkSession, name)
    (df.write.partitionBy(partition) if partition else df.write).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
