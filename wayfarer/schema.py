"""Column names and groupings of the yearly reservation exports.

The export layout is fixed by the booking system; the names below must match
it exactly (including its misspelling ``OffRoadlAllTerrainVehicle``).
"""

from __future__ import annotations

from pyspark.sql import types as T

# The 57 export columns, in the order the booking system writes them.
EXPORT_COLUMNS: tuple[str, ...] = (
    "HistoricalReservationID", "OrderNumber",
    "Agency", "OrgID", "CodeHierarchy", "RegionCode", "RegionDescription",
    "ParentLocationID", "ParentLocation",
    "LegacyFacilityID", "Park", "SiteType", "UseType", "ProductID", "EntityType", "EntityID",
    "FacilityID", "FacilityZIP", "FacilityState", "FacilityLongitude", "FacilityLatitude",
    "CustomerZIP", "CustomerState", "CustomerCountry",
    "Tax", "UseFee", "TranFee", "AttrFee", "TotalBeforeTax", "TotalPaid",
    "StartDate", "EndDate", "OrderDate",
    "NumberOfPeople",
    "Tent", "Popup", "Trailer", "RVMotorhome", "Boat", "HorseTrailer", "Car", "FifthWheel",
    "Van", "CanoeKayak", "BoatTrailer", "Motorcycle", "Truck", "Bus", "Bicycle", "Snowmobile",
    "OffRoadlAllTerrainVehicle", "PowerBoat", "PickupCamper", "LargeTentOver9x12", "SmallTent",
    "Marinaboat",
    "LatLongPoint",
)

# Name of the column that records which yearly file (``<year>.csv``) a line came from.
SOURCE_FILE = "SourceFile"

# Export columns as stored in the combined export table: the id is a bigint,
# everything else text exactly as the export wrote it, then the file name.
RAW_SCHEMA = T.StructType(
    [T.StructField("HistoricalReservationID", T.LongType(), True)]
    + [T.StructField(c, T.StringType(), True) for c in EXPORT_COLUMNS[1:]]
    + [T.StructField(SOURCE_FILE, T.StringType(), True)]
)

# The same columns all as text, the way a CSV export is read before typing.
TEXT_SCHEMA = T.StructType(
    [T.StructField(c, T.StringType(), True) for c in EXPORT_COLUMNS]
)

# The 14 equipment columns the analysis projects and sums.
EQUIPMENT: tuple[str, ...] = (
    "Tent", "Popup", "Trailer", "RVMotorhome", "Boat", "Car", "FifthWheel", "Van",
    "CanoeKayak", "BoatTrailer", "PowerBoat", "PickupCamper", "LargeTentOver9x12", "SmallTent",
)

# Five equipment families and the columns each one adds up.
EQUIPMENT_FAMILIES: dict[str, tuple[str, ...]] = {
    "RV": ("RVMotorhome", "FifthWheel"),
    "Tent": ("Tent", "SmallTent", "LargeTentOver9x12"),
    "Camper": ("PickupCamper", "Trailer", "Popup"),
    "Watercraft": ("BoatTrailer", "PowerBoat", "Boat", "CanoeKayak"),
    "Car": ("Car", "Van"),
}

# A cleaned line is dropped when any of these is null after typing.
REQUIRED: tuple[str, ...] = (
    "OrderNumber", "FacilityID", "FacilityLongitude", "FacilityLatitude",
    "CustomerZIP", "CustomerState", "StartDate", "EndDate",
)

# Stays of this many nights or more are treated as implausible and dropped.
MAX_NIGHTS_EXCLUSIVE = 17

# Export columns that cleaning reads.
USED_COLUMNS: tuple[str, ...] = (
    "OrderNumber", "UseType", "FacilityID", "FacilityZIP", "FacilityState", "FacilityLongitude", "FacilityLatitude",
    "CustomerZIP", "CustomerState", "TotalPaid", "StartDate", "EndDate", "NumberOfPeople", *EQUIPMENT,
)

# Columns of the cleaned reservations table, in order.
CLEAN_COLUMNS: tuple[str, ...] = (
    "Year", "OrderNumber", "UseType", "FacilityID", "FacilityZIP", "FacilityState",
    "FacilityLongitude", "FacilityLatitude", "CustomerZIP", "CustomerState", "TotalPaid",
    "StartDate", "EndDate", "NumberOfPeople", *EQUIPMENT,
    "LengthOfStay", "CustomerLatitude", "CustomerLongitude", "DistanceTraveled",
)
