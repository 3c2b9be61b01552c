"""Lookup tables the reservations join to, prepared for cheap joins.

Each loader prunes the table to the columns a join needs and states the size
bound that makes a broadcast safe. Where the bound follows from the key's
shape (five-digit ZIPs, two-letter state codes) the table is filtered to that
shape so the bound holds whatever the input holds. Tables with no such bound
are broadcast only after a row count shows they are small; otherwise the join
is left to a shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from wayfarer.functions.parsing import first_digit_run, trimmed

# At most 10^5 five-digit codes exist, so the centroid lookup stays under a
# few megabytes whatever the input holds.
ZIP_KEY_PATTERN = r"^[0-9]{5}$"
# At most 26^2 two-letter codes.
STATE_KEY_PATTERN = r"^[A-Za-z]{2}$"
# Dimension tables with more rows than this are joined by shuffle instead.
BROADCAST_ROW_LIMIT = 2_000_000


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Mark ``df`` for broadcast when a count shows at most ``max_rows`` rows.

    Larger tables come back unmarked so the join falls back to a shuffle
    (which adaptive execution may still turn into a broadcast at run time).
    """
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df


def centroid_lookup(centroids: DataFrame) -> DataFrame:
    """ZIP centroid table as ``(zip, lat, lng, zip_state)`` for a broadcast join.

    The table holds each code once, so the join never multiplies
    reservation rows. Rows whose key is not five digits can never match a
    cleaned ZIP and are dropped, which bounds the lookup at 10^5 rows (a few
    megabytes) whatever the input holds; it is always broadcast.
    """
    keyed = centroids.where(F.col("zip").rlike(ZIP_KEY_PATTERN))
    return F.broadcast(
        keyed.select("zip", "lat", "lng", F.col("state").alias("zip_state"))
    )


def read_centroids(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path)


def read_dimension_csv(spark: SparkSession, path: str, encoding: str = "UTF-8") -> DataFrame:
    """Read a dimension table exported as CSV with a header line, all columns as text.

    Fields may hold quoted line breaks and doubled quotes (HTML descriptions).
    In a file whose lines end in CR LF, such breaks within fields become LF.
    """
    return (
        spark.read.option("header", True).option("multiLine", True)
        .option("escape", '"').option("encoding", encoding).csv(path)
    )


# Columns and types of the lookup tables that a booking system exports as CSV files.
LOOKUPS = {
    "facilities": (
        "FacilityID bigint, LegacyFacilityID string, OrgFacilityID string, ParentOrgID bigint, ParentRecAreaID bigint, "
        "FacilityName string, FacilityDescription string, FacilityTypeDescription string, FacilityUseFeeDescription string, "
        "FacilityPhone string, FacilityEmail string, FacilityLatitude double, FacilityLongitude double, StayLimit string, "
        "Reservable boolean, Enabled boolean, LastUpdatedDate timestamp"),
    "organizations": (
        "OrgID bigint, OrgName string, OrgAbbrevName string, OrgType string, OrgParentID bigint, LastUpdatedDate timestamp"),
    "zip_centroids": "zip string, state string, lat double, lng double",
    "us_states": "States string, StateName string",
}


def typed_lookup(text: DataFrame, fields: str) -> DataFrame:
    """Columns of a text table by name, with the types of ``fields``; empty text and values that don't fit are null.

    Text keeps its white space, leading zeros and line breaks. Timestamps
    without an offset are in the session's time zone.
    """
    schema = StructType.fromDDL(fields)
    return text.select(*[F.nullif(F.col(f.name), F.lit("")).try_cast(f.dataType).alias(f.name) for f in schema])


def with_managers(facilities: DataFrame, organizations: DataFrame) -> DataFrame:
    """Every facility with the names of the unit that manages it and of that unit's agency."""
    units = organizations.select("OrgID", F.col("OrgName").alias("UnitName")).join(agency_lookup(organizations), "OrgID")
    units = broadcast_if_small(units.withColumnRenamed("OrgID", "_unit"))
    return facilities.join(units, F.col("ParentOrgID") == F.col("_unit"), "left").drop("_unit")


def state_codes(states: DataFrame, column: str = "States") -> DataFrame:
    """The allow-list of state codes as one column ``code``; at most 676 rows."""
    return F.broadcast(
        states.select(F.col(column).alias("code"))
        .where(F.col("code").rlike(STATE_KEY_PATTERN))
        .distinct()
    )


def facility_dimension(facilities: DataFrame) -> DataFrame:
    """Typed facility dimension with a parsed stay limit.

    FacilityName is trimmed (Unicode kept); a location of exactly (0, 0)
    means unknown and becomes null; StayLimitDays is the first run of digits
    in the free-text StayLimit.
    """
    unknown = F.coalesce(
        (F.col("FacilityLatitude") == 0) & (F.col("FacilityLongitude") == 0), F.lit(False)
    )
    return facilities.select(
        F.col("FacilityID").cast("bigint").alias("FacilityID"),
        trimmed("FacilityName").alias("FacilityName"),
        F.col("FacilityTypeDescription"),
        F.col("ParentOrgID").cast("bigint").alias("ParentOrgID"),
        F.when(~unknown, F.col("FacilityLatitude")).alias("FacilityLatitude"),
        F.when(~unknown, F.col("FacilityLongitude")).alias("FacilityLongitude"),
        first_digit_run("StayLimit").alias("StayLimitDays"),
        F.col("Reservable"),
        F.col("Enabled"),
    )


def agency_lookup(organizations: DataFrame) -> DataFrame:
    """Map every organisation id to its managing agency's name: ``(OrgID, AgencyName)``.

    An organisation without a parent is its own agency; a sub-unit maps to
    its parent. One level of nesting, as the organisation table has.
    """
    orgs = organizations.select("OrgID", "OrgName", "OrgParentID")
    parents = orgs.select(F.col("OrgID").alias("pid"), F.col("OrgName").alias("pname"))
    parents = broadcast_if_small(parents)
    joined = orgs.join(parents, orgs.OrgParentID == parents.pid, "left")
    return joined.select(
        "OrgID",
        F.when(F.col("OrgParentID").isNull(), F.col("OrgName"))
        .otherwise(F.col("pname"))
        .alias("AgencyName"),
    )


__all__ = [
    "BROADCAST_ROW_LIMIT",
    "LOOKUPS",
    "agency_lookup",
    "broadcast_if_small",
    "centroid_lookup",
    "facility_dimension",
    "read_centroids",
    "read_dimension_csv",
    "state_codes",
    "typed_lookup",
    "with_managers",
]
