-- The first five export lines of each year by reservation id; different lines with
-- the same id are ordered by their other columns, nulls first.
WITH r AS (
    SELECT CAST(row_number() OVER (PARTITION BY TRY_CAST(substr(SourceFile, 1, 4) AS INTEGER)
                                   ORDER BY HistoricalReservationID NULLS LAST,
                                            OrderNumber NULLS FIRST, Agency NULLS FIRST,
                                            OrgID NULLS FIRST, CodeHierarchy NULLS FIRST,
                                            RegionCode NULLS FIRST, RegionDescription NULLS FIRST,
                                            ParentLocationID NULLS FIRST, ParentLocation NULLS FIRST,
                                            LegacyFacilityID NULLS FIRST, Park NULLS FIRST,
                                            SiteType NULLS FIRST, UseType NULLS FIRST,
                                            ProductID NULLS FIRST, EntityType NULLS FIRST,
                                            EntityID NULLS FIRST, FacilityID NULLS FIRST,
                                            FacilityZIP NULLS FIRST, FacilityState NULLS FIRST,
                                            FacilityLongitude NULLS FIRST,
                                            FacilityLatitude NULLS FIRST, CustomerZIP NULLS FIRST,
                                            CustomerState NULLS FIRST, CustomerCountry NULLS FIRST,
                                            Tax NULLS FIRST, UseFee NULLS FIRST, TranFee NULLS FIRST,
                                            AttrFee NULLS FIRST, TotalBeforeTax NULLS FIRST,
                                            TotalPaid NULLS FIRST, StartDate NULLS FIRST,
                                            EndDate NULLS FIRST, OrderDate NULLS FIRST,
                                            NumberOfPeople NULLS FIRST, Tent NULLS FIRST,
                                            Popup NULLS FIRST, Trailer NULLS FIRST,
                                            RVMotorhome NULLS FIRST, Boat NULLS FIRST,
                                            HorseTrailer NULLS FIRST, Car NULLS FIRST,
                                            FifthWheel NULLS FIRST, Van NULLS FIRST,
                                            CanoeKayak NULLS FIRST, BoatTrailer NULLS FIRST,
                                            Motorcycle NULLS FIRST, Truck NULLS FIRST,
                                            Bus NULLS FIRST, Bicycle NULLS FIRST,
                                            Snowmobile NULLS FIRST,
                                            OffRoadlAllTerrainVehicle NULLS FIRST,
                                            PowerBoat NULLS FIRST, PickupCamper NULLS FIRST,
                                            LargeTentOver9x12 NULLS FIRST, SmallTent NULLS FIRST,
                                            Marinaboat NULLS FIRST, LatLongPoint NULLS FIRST,
                                            SourceFile NULLS FIRST) AS INTEGER) AS rank,
           TRY_CAST(substr(SourceFile, 1, 4) AS INTEGER) AS Year, *
    FROM reservations
)
SELECT * FROM r WHERE rank <= 5
