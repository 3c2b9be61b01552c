"""Trend, map and ranking tables built on the cleaned reservations.

Windows here always run over aggregated rows (one per year and state, or per
facility and ZIP), never over raw reservation lines. Top-k ranks use
``row_number() <= k``, which Spark plans with a partial per-task group limit
before the shuffle, so a facility with a huge number of ZIPs ships only its
local top k from each task.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wayfarer.operators.reports import DISTANCE, NIGHTS
from wayfarer.schema import EQUIPMENT, EQUIPMENT_FAMILIES
from wayfarer.sources.dimensions import state_codes

# Map bands are this many miles wide.
BAND_MILES = 500.0
# Top of the last regular band: customer-state and facility-state maps.
CUSTOMER_MAP_TOP = 3500.0
FACILITY_MAP_TOP = 2000.0


def equipment_mix(
    clean_df: DataFrame,
    families: Mapping[str, Sequence[str]] = EQUIPMENT_FAMILIES,
    columns: Sequence[str] = EQUIPMENT,
) -> DataFrame:
    """Yearly percentage share of each equipment family among all equipment units.

    Yearly column sums are taken with nulls as 0 before families are added
    up, so an empty column never blanks a family. All shares are null when
    a year reports no units.
    """
    sums = clean_df.groupBy("Year").agg(
        *[F.coalesce(F.sum(c), F.lit(0)).cast("bigint").alias(c) for c in columns]
    )
    fam = {
        name: sum((F.col(c) for c in members[1:]), F.col(members[0]))
        for name, members in families.items()
    }
    totals = sums.select("Year", *[v.alias(k) for k, v in fam.items()])
    whole = sum((F.col(k) for k in list(fam)[1:]), F.col(list(fam)[0]))
    return totals.select(
        "Year",
        *[
            F.when(whole != 0, 100.0 * F.col(k) / whole).alias(k)
            for k in fam
        ],
    )


def distance_by_equipment_family(
    clean_df: DataFrame, families: Mapping[str, Sequence[str]] = EQUIPMENT_FAMILIES
) -> DataFrame:
    """Mean distance and stay of reservations reporting each equipment family, per Year.

    A row belongs to a family when its members add up (nulls as 0) to more
    than 0; one row can count for several families. The family memberships
    become one array per row that is exploded before the aggregate, so the
    table is still read once.
    """
    tags = [
        F.when(
            sum((F.coalesce(F.col(c), F.lit(0)) for c in members[1:]),
                F.coalesce(F.col(members[0]), F.lit(0))) > 0,
            F.lit(name),
        )
        for name, members in families.items()
    ]
    tagged = clean_df.select(
        "Year", DISTANCE, NIGHTS,
        F.explode(F.array_compact(F.array(*tags))).alias("family"),
    )
    return tagged.groupBy("Year", "family").agg(
        F.count(F.lit(1)).alias("Reservations"),
        F.avg(DISTANCE).alias("AvgDistance"),
        F.avg(NIGHTS).alias("AvgNights"),
    )


def band(value: str, top: float, width: float = BAND_MILES):
    """Band number of a mean distance: k for [width*(k-1), width*k), the top edge
    closing the last band, values above the top one overflow band, null for null."""
    n = int(round(top / width))
    v = F.col(value)
    return (
        F.when(v.isNull(), F.lit(None).cast("int"))
        .when(v > top, F.lit(n + 1))
        .when(v == top, F.lit(n))
        .otherwise((F.floor(v / width) + 1).cast("int"))
    )


def state_map_bands(
    clean_df: DataFrame,
    states: DataFrame,
    state_col: str,
    top: float,
) -> DataFrame:
    """Per-year state map table: mean distance for the listed states, with bands.

    Rows whose state is not one of the listed codes (exact match) drop out
    through a semi-join against the broadcast allow-list.
    """
    codes = state_codes(states)
    kept = clean_df.join(codes, clean_df[state_col] == codes["code"], "left_semi")
    means = kept.groupBy("Year", state_col).agg(F.avg(DISTANCE).alias("AvgDistance"))
    return means.select(
        "Year", state_col, "AvgDistance", band("AvgDistance", top).alias("Band")
    ).orderBy("Year", state_col)


def state_year_change(clean_df: DataFrame, states: DataFrame) -> DataFrame:
    """Mean distance per listed customer state and Year with the change since the previous year.

    The previous year is the latest earlier Year with a row for the state.
    """
    codes = state_codes(states)
    kept = clean_df.join(codes, clean_df["CustomerState"] == codes["code"], "left_semi")
    means = kept.groupBy("Year", "CustomerState").agg(F.avg(DISTANCE).alias("AvgDistance"))
    # One row per state and year: the window partitions are a dozen rows each.
    w = Window.partitionBy("CustomerState").orderBy("Year")
    return means.select(
        "Year", "CustomerState", "AvgDistance",
        F.lag("Year").over(w).alias("PrevYear"),
        (F.col("AvgDistance") - F.lag("AvgDistance").over(w)).alias("Change"),
    )


def facility_distance_rank(clean_df: DataFrame) -> DataFrame:
    """Rank facilities within each facility state and Year by mean customer distance.

    Rank 1 is the largest mean; null means rank last; ties go to the smaller
    FacilityID. Rows without a facility state are left out.
    """
    per = (
        clean_df.where(F.col("FacilityState").isNotNull())
        .groupBy("Year", "FacilityState", "FacilityID")
        .agg(F.avg(DISTANCE).alias("AvgDistance"), F.count(F.lit(1)).alias("Reservations"))
    )
    w = Window.partitionBy("Year", "FacilityState").orderBy(
        F.col("AvgDistance").desc_nulls_last(), F.col("FacilityID").asc()
    )
    return per.select(
        "Year", "FacilityState", "FacilityID", "AvgDistance", "Reservations",
        F.row_number().over(w).alias("rank"),
    )


def top_origin_zips(clean_df: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` home ZIPs sending the most reservations to each facility, all years.

    Equal counts are ordered by ZIP ascending.
    """
    counts = clean_df.groupBy("FacilityID", "CustomerZIP").agg(
        F.count(F.lit(1)).alias("Reservations")
    )
    w = Window.partitionBy("FacilityID").orderBy(
        F.col("Reservations").desc(), F.col("CustomerZIP").asc()
    )
    ranked = counts.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
    return ranked.select("FacilityID", "rank", "CustomerZIP", "Reservations")


def party_size_by_distance_band(clean_df: DataFrame, width: float = BAND_MILES) -> DataFrame:
    """Per Year and distance band of ``width`` miles: reservations, their share of
    the year's located reservations, and the mean party size."""
    b = F.floor(F.col(DISTANCE) / width).cast("int")
    counts = (
        clean_df.where(F.col(DISTANCE).isNotNull())
        .groupBy("Year", b.alias("band"))
        .agg(F.count(F.lit(1)).alias("Reservations"),
             F.avg("NumberOfPeople").alias("AvgPartySize"))
    )
    # Over the aggregated bands of a year only (a few dozen rows).
    year_total = F.sum("Reservations").over(Window.partitionBy("Year"))
    return counts.select(
        "Year", "band",
        (F.col("band") * F.lit(width)).cast("double").alias("band_start"),
        "Reservations",
        (F.col("Reservations") / year_total).alias("share"),
        "AvgPartySize",
    )
