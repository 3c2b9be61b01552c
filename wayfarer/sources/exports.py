"""Reading the yearly reservation exports.

Exports arrive either as one CSV file per year (``<year>.csv``, header line,
57 columns) or already stacked into one table with a ``SourceFile`` column.
Both are read with an explicit all-text schema: no schema inference pass, and
every field keeps the exact text the export wrote, so typing is done once by
the cleaning rules instead of differently per file.
"""

from __future__ import annotations

from collections.abc import Collection, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wayfarer.functions.parsing import year_of_source
from wayfarer.schema import EXPORT_COLUMNS, RAW_SCHEMA, SOURCE_FILE
from wayfarer.sources.store import files_in, path_exists


class ExportLayoutError(ValueError):
    """An export lacks expected columns."""


def check_layout(columns: Collection[str], required: Sequence[str] = EXPORT_COLUMNS) -> None:
    """Fail when any of the required export columns (all 57 by default) is missing."""
    missing = [c for c in required if c not in set(columns)]
    if missing:
        raise ExportLayoutError(f"export lacks columns: {', '.join(missing)}")


def conform(df: DataFrame, required: Sequence[str] = EXPORT_COLUMNS) -> DataFrame:
    """Align an export by column name to the standard layout.

    Columns are matched by name, never by position, and cast to the stored
    types (the id to bigint, the rest to text). Extra columns are dropped;
    columns that are missing but not required are null.
    """
    present = set(df.columns)
    check_layout(present, required)
    return df.select(*[
        (F.col(f.name) if f.name in present else F.lit(None)).cast(f.dataType).alias(f.name) for f in RAW_SCHEMA.fields])


def text_of_either(c: str) -> Column:
    """A field that was read as Latin-1, taken as UTF-8 if its bytes are valid UTF-8. ASCII is the same in both."""
    name = f"`{c}`"
    return F.expr(
        f"CASE WHEN octet_length({name}) = char_length({name}) THEN {name} "
        f"ELSE coalesce(try_validate_utf8(cast(encode({name}, 'ISO-8859-1') AS string)), {name}) END AS {name}")


def read_export_table(spark: SparkSession, path: str) -> DataFrame:
    """Read the stacked export table (Parquet) in the standard layout.

    Columns are bound by name: when the stored columns have the standard
    types they are selected as they are, otherwise each is cast. Missing
    columns fail either way.
    """
    stored = spark.read.parquet(path)
    check_layout(stored.columns)
    types = {f.name: f.dataType for f in stored.schema.fields}
    if all(types.get(f.name) == f.dataType for f in RAW_SCHEMA.fields):
        return stored.select(*[f.name for f in RAW_SCHEMA.fields])
    return conform(stored)


def read_export_csv(
    spark: SparkSession,
    paths: str | Sequence[str],
    encoding: str | None = None,
    required: Sequence[str] = EXPORT_COLUMNS,
) -> DataFrame:
    """Read yearly CSV exports with header lines as text, one row per line.

    Every column is read as text (no type inference pass). Each file's
    columns are named by its own header line and aligned to the standard
    layout by name, so files whose columns come in a different order stack
    correctly; a file lacking a required column fails. A folder stands for the files in
    it, and a path that doesn't exist is an error. ``SourceFile`` is the file name.

    Without an ``encoding``, UTF-8 and Latin-1 files may stand side by side:
    each value is taken as UTF-8 if it is valid UTF-8, else as Latin-1. That
    needs no second pass over the files.
    """
    given = [paths] if isinstance(paths, str) else list(paths)
    for path in given:
        if not path_exists(spark, path):
            raise FileNotFoundError(path)
    files = [file for path in given for file in files_in(spark, path)]
    parts = []
    for path in files:
        df = (
            spark.read.option("header", True)
            .option("inferSchema", False)
            .option("escape", '"')
            .option("encoding", encoding or "ISO-8859-1")
            .csv(path)
        )
        values = df.columns if encoding else [text_of_either(c) for c in df.columns]
        parts.append(conform(df.select(*values, F.col("_metadata.file_name").alias(SOURCE_FILE)), required))
    if not parts:
        raise ValueError(f"no exports in {given}")
    return reduce(DataFrame.union, parts)  # all in the standard layout by now


def stack_exports(parts: Sequence[DataFrame]) -> DataFrame:
    """Union exports by column name, keeping every line; missing columns fail."""
    if not parts:
        raise ValueError("no exports to stack")
    out = conform(parts[0])
    for p in parts[1:]:
        out = out.unionByName(conform(p))
    return out


def with_year(df: DataFrame) -> DataFrame:
    """Add ``Year``, the integer of the file name's first four characters, in front."""
    return df.select(year_of_source(SOURCE_FILE).alias("Year"), *df.columns)


