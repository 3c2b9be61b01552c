"""Profiling and data-quality checks over the raw exports.

All profiles are single scans: per-column presence and validity become
conditional counts inside one ``groupBy("Year")`` (a wide row of partial
counters per task), and the result is unpivoted to one row per column
afterwards, on the aggregated rows only.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wayfarer.functions.parsing import (
    is_present,
    normalize_zip,
    parse_date,
    parse_double,
    parse_int,
    parse_money,
    year_of_source,
)
from wayfarer.schema import EQUIPMENT, EXPORT_COLUMNS, SOURCE_FILE
from wayfarer.sources.exports import check_layout

# Export columns with a typing rule, and the rule that checks them.
CHECKED_COLUMNS: dict[str, str] = {
    "FacilityID": "int",
    "NumberOfPeople": "int",
    **{c: "int" for c in EQUIPMENT},
    "FacilityLongitude": "decimal",
    "FacilityLatitude": "decimal",
    "TotalPaid": "money",
    "StartDate": "date",
    "EndDate": "date",
    "CustomerZIP": "zip",
    "FacilityZIP": "zip",
}

_RULES = {
    "int": parse_int,
    "decimal": parse_double,
    "money": parse_money,
    "date": parse_date,
    "zip": normalize_zip,
}


def _text(c: str) -> Column:
    return F.col(c).cast("string")


def _per_year_counts(raw: DataFrame, named: dict[str, Column]) -> DataFrame:
    year = year_of_source(SOURCE_FILE).alias("Year")
    return raw.groupBy(year).agg(
        F.count(F.lit(1)).alias("_rows"),
        *[F.count_if(v).alias(k) for k, v in named.items()],
    )


def null_profile(raw: DataFrame, columns: Sequence[str] = EXPORT_COLUMNS) -> DataFrame:
    """Lines per Year and, for every export column, how many carry a value.

    A value is present when it is not null and not blank. One scan.
    """
    counts = _per_year_counts(raw, {c: is_present(_text(c)) for c in columns})
    long = counts.unpivot(["Year", "_rows"], list(columns), "column_name", "present")
    return long.select(
        "Year", "column_name", F.col("_rows").alias("rows"), F.col("present").cast("bigint")
    )


def sparse_columns(raw: DataFrame, columns: Sequence[str] = EXPORT_COLUMNS) -> DataFrame:
    """Columns empty in some or all years, or under one percent filled overall."""
    prof = null_profile(raw, columns)
    # The profile has one row per column and Year, so a column's row count is the year count.
    agg = prof.groupBy("column_name").agg(
        F.count(F.lit(1)).alias("n_years"),
        F.count_if(F.col("present") == 0).alias("years_empty"),
        (F.sum("present") / F.sum("rows")).alias("fill_ratio"),
        F.array_sort(
            F.collect_list(F.when(F.col("present") == 0, F.col("Year")))
        ).alias("empty_years"),
    )
    return agg.select(
        "column_name",
        F.col("years_empty").cast("bigint").alias("years_empty"),
        (F.col("years_empty") == F.col("n_years")).alias("empty_every_year"),
        "fill_ratio",
        (F.col("fill_ratio") < 0.01).alias("under_one_percent"),
        F.col("empty_years").cast("array<int>").alias("empty_years"),
    )


def validate_exports(raw: DataFrame, rules: dict[str, str] = CHECKED_COLUMNS) -> DataFrame:
    """Per Year and checked column: values present, and present values that fail to parse.

    Fails at once when the export lacks any expected column.
    """
    check_layout(raw.columns)
    named: dict[str, Column] = {}
    for c, rule in rules.items():
        present = is_present(_text(c))
        named[f"p_{c}"] = present
        named[f"i_{c}"] = present & _RULES[rule](_text(c)).isNull()
    counts = _per_year_counts(raw, named)
    stack = F.explode(
        F.array(
            *[
                F.struct(
                    F.lit(c).alias("column_name"),
                    F.col(f"p_{c}").alias("present"),
                    F.col(f"i_{c}").alias("invalid"),
                )
                for c in rules
            ]
        )
    ).alias("s")
    return counts.select("Year", stack).select(
        "Year", "s.column_name",
        F.col("s.present").cast("bigint").alias("present"),
        F.col("s.invalid").cast("bigint").alias("invalid"),
    )


def zip_audit(raw: DataFrame, column: str = "CustomerZIP") -> DataFrame:
    """Every distinct raw ZIP text with its normalised code and line count."""
    counts = raw.groupBy(F.col(column).alias("raw_zip")).agg(F.count(F.lit(1)).alias("Lines"))
    return counts.select("raw_zip", normalize_zip("raw_zip").alias("normalized"), "Lines")


def top_value_row(raw: DataFrame, column: str = "Marinaboat") -> DataFrame:
    """The export line with the largest parsed value of ``column``.

    Nulls rank last; ties go to the smaller id, then the smaller file name.
    Spark plans ``orderBy(...).limit(1)`` as a per-task top-1 and a final
    merge, never a full sort.
    """
    v = parse_int(column)
    return (
        raw.select("HistoricalReservationID", SOURCE_FILE, "FacilityID", "Park", v.alias("value"))
        .orderBy(
            F.col("value").desc_nulls_last(),
            F.col("HistoricalReservationID").asc_nulls_last(),
            F.col(SOURCE_FILE).asc_nulls_last(),
        )
        .limit(1)
    )


def preview(raw: DataFrame, k: int = 5) -> DataFrame:
    """The first ``k`` export lines of each Year by reservation id, ranked 1..k.

    Different lines sharing an id are ordered by their other columns in
    export order (nulls first), so the choice is deterministic.
    Each year's k-th id is found first from the ids alone, so only the few
    lines up to it are sorted at full width.
    """
    year = year_of_source(SOURCE_FILE)
    place = F.struct(F.col("HistoricalReservationID").isNull().alias("none"), "HistoricalReservationID")
    by_id = Window.partitionBy("Year").orderBy(F.col("HistoricalReservationID").asc_nulls_last())
    last = (
        raw.select(year.alias("Year"), "HistoricalReservationID")
        .withColumn("rank", F.row_number().over(by_id)).where(F.col("rank") <= k)
        .groupBy(F.col("Year").alias("_year")).agg(F.max(place).alias("_last"))
    )
    ties = [F.col(c).asc_nulls_first() for c in raw.columns if c != "HistoricalReservationID"]
    w = Window.partitionBy("Year").orderBy(
        F.col("HistoricalReservationID").asc_nulls_last(), *ties)
    # One row per export year is broadcast.
    first_lines = raw.withColumn("Year", year).join(
        F.broadcast(last), F.col("Year").eqNullSafe(F.col("_year"))).where(place <= F.col("_last"))
    ranked = first_lines.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
    return ranked.select("rank", "Year", *raw.columns)


def inventory(spark: SparkSession, tables: dict[str, DataFrame], lines_of: str = "reservations"
              ) -> DataFrame:
    """Columns, types and row counts of each table, plus lines per export file.

    Column lists come from the schemas; every row count is one distributed
    count. The per-file line counts are one ``groupBy`` on the file name.
    """
    parts: list[DataFrame] = []
    rows = []
    for name, df in tables.items():
        for pos, field in enumerate(df.schema.fields, start=1):
            rows.append((name, field.name, pos, field.dataType.simpleString()))
    schema_rows = spark.createDataFrame(
        rows, "table_name string, column_name string, position int, data_type string"
    )
    counts = None
    for name, df in tables.items():
        c = df.groupBy().agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(name).alias("_t"), "row_count"
        )
        counts = c if counts is None else counts.unionByName(c)
    parts.append(
        schema_rows.join(F.broadcast(counts), schema_rows.table_name == counts._t, "left")
        .drop("_t")
    )
    if lines_of in tables:
        per_file = tables[lines_of].groupBy(SOURCE_FILE).agg(F.count(F.lit(1)).alias("row_count"))
        parts.append(
            per_file.select(
                F.concat(F.lit(lines_of + "/"), F.coalesce(F.col(SOURCE_FILE), F.lit(""))).alias(
                    "table_name"),
                F.lit(None).cast("string").alias("column_name"),
                F.lit(0).alias("position"),
                F.lit(None).cast("string").alias("data_type"),
                "row_count",
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select("table_name", "column_name", "position", "data_type", "row_count")
